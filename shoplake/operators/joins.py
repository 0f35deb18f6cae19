"""Joins whose small side is broadcast only after its size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a side may have to be broadcast by these helpers.
MAX_BROADCAST_ROWS = 200_000


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (counts at most max_rows + 1 of them)."""
    return df.limit(max_rows + 1).count() <= max_rows


def checked_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when it is provably small, else unchanged (a shuffle join;
    adaptive execution may still broadcast it or split skewed keys at run time)."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df
