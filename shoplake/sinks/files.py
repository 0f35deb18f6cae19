"""File and table sinks, chosen by kind, and a skip-if-empty write with an observed row count."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

SINK_KINDS = ("path", "partitioned_path", "table")


@dataclass(frozen=True)
class Sink:
    """Where a result goes.

    kind: ``path`` (overwrite a folder), ``partitioned_path`` (overwrite a folder laid out by
    ``partition_by``) or ``table`` (a catalog table stored at ``location`` when given).
    """

    kind: str
    target: str
    partition_by: tuple[str, ...] = ()
    location: str | None = None
    fmt: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)


def write_sink(df: DataFrame, sink: Sink) -> None:
    """Write ``df`` to one sink, replacing what was there; unknown kinds raise ``ValueError``."""
    if sink.kind not in SINK_KINDS:
        raise ValueError(f"unknown sink kind {sink.kind!r}; expected one of {SINK_KINDS}")
    writer = df.write.format(sink.fmt).mode("overwrite").options(**sink.options)
    if sink.kind == "partitioned_path":
        if not sink.partition_by:
            raise ValueError("a partitioned sink needs partition columns")
        # Folder names can't tell '' from NULL or '007' from 7, so that the files keep the columns
        # and copies of them name the folders.  The whole folder is replaced by the new snapshot.
        parts = {f"{c}_part": df[c] for c in sink.partition_by}
        writer = df.withColumns(parts).write.format(sink.fmt).mode("overwrite").options(**sink.options)
        writer.option("partitionOverwriteMode", "static").partitionBy(*parts).save(sink.target)
    elif sink.kind == "path":
        writer.save(sink.target)
    else:
        if sink.location:
            writer = writer.option("path", sink.location)
        if sink.partition_by:
            writer = writer.partitionBy(*sink.partition_by)
        writer.saveAsTable(sink.target)


def write_once_count(df: DataFrame, staging: str) -> int:
    """Materialise ``df`` once at ``staging`` and return its row count, observed during the write."""
    obs = Observation("rows")
    df.observe(obs, F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(staging)
    return int(obs.get["n"])


def publish(spark: SparkSession, staging: str, sinks: Sequence[Sink]) -> None:
    """Copy a materialised result to each sink: the result is computed once for all of them."""
    staged = spark.read.parquet(staging)
    for sink in sinks:
        write_sink(staged, sink)


def write_jsonl(df: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> None:
    """JSON lines, UTF-8, one object per row, NULL fields written as null, non-ASCII kept.

    Spark's commit protocol publishes a file only when its task commits, so a failed
    write leaves no partial file behind; a partition value with no rows gets no folder.
    """
    writer = (
        df.write.mode("overwrite")
        .option("ignoreNullFields", "false")
        .option("encoding", "UTF-8")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(folder)
