"""Spreading an input over the cluster before CPU-heavy row-by-row work."""

from __future__ import annotations

from pyspark.sql import DataFrame

TASKS_PER_SPLIT = 8


def spread_rows(df: DataFrame) -> DataFrame:
    """``df`` over at least one task per core of the cluster, and several for each of its file splits.

    Parsing and cleaning landed payloads is CPU work per row, which costs far more than a shuffle of the
    rows.  File splits say little about it: a row group is read by one task however many splits its
    file has, and the payloads of a split are many times larger than their compressed form.  Meant
    for file scans, whose splits are known without running anything; the splits of a stream's batches are
    not, so that these go to one task per core.  Rows are dealt round robin.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming:
        return df.repartition(cores)
    splits = df.rdd.getNumPartitions()
    return df.repartition(cores if splits < cores else splits * TASKS_PER_SPLIT)
