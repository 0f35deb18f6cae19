"""Keep the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_latest(df: DataFrame, key: str, order: Sequence[Column], columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` (compared left to right, NULL lowest), or its ``columns``.

    Name the ``columns`` where only some are needed: the aggregate shuffles all that it returns.

    Written as ``max_by`` over an aggregate rather than ``row_number() OVER (PARTITION BY key)``:
    the aggregate combines map-side, so a key with very many copies never lands whole in one task.
    """
    cols = df.columns if columns is None else columns
    return (
        df.groupBy(key)
        .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*order)).alias("_latest"))
        .select(*[F.col(f"_latest.{c}").alias(c) for c in cols])
    )
