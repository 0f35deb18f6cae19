"""Keyed upsert (MERGE without a transactional table format)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert(target: DataFrame, delta: DataFrame, key: str) -> DataFrame:
    """``target`` after merging ``delta`` on ``key``: matched rows are replaced by the delta row,
    unmatched delta rows are added, nothing is deleted.  NULL keys never match.

    A key that the target holds several times keeps as many rows, each of them the delta's.
    Target rows with a NULL key are set aside before the join: they can never match,
    and as one join key they would all hash to the same task.
    """
    columns = target.columns
    k = F.col(key)
    stored = target.filter(k.isNotNull())
    replacement = delta.filter(k.isNotNull()).select(key, F.struct(*columns).alias("_new"))
    merged = stored.join(replacement, key, "left").select(
        *(F.when(F.col("_new").isNotNull(), F.col("_new")[c]).otherwise(F.col(c)).alias(c) for c in columns))
    added = delta.join(stored.select(key), key, "left_anti")
    return merged.unionByName(target.filter(k.isNull()).select(*columns)).unionByName(added.select(*columns))
