"""Ordered sequences per key: the next row, the first row, without one task per hot key.

A plain ``lead() OVER (PARTITION BY key ORDER BY ...)`` sends every row of a key
to one task; a shopper account that owns a third of all purchases would then be
one task over a third of the data.  ``next_in_order`` splits such hot keys into
time chunks that are contiguous in the order, computes ``lead`` inside each
chunk, and carries the first row of every chunk into the previous chunk as a
marker row so that the last row of a chunk still sees its true successor.
Only keys with more than ``rows_per_chunk`` rows are split.  A key whose rows bunch
into a short period overfills some equal-width chunks; those chunks alone are
split again into equal-width sub-chunks of their own span, of time or, within one instant, of
the number that orders its rows, until none is overfull (a chunk is named by
its path of chunk numbers, ordered like the rows it covers).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_CHUNK = 1_000_000
MAX_HOT_KEYS = 100_000
# Chunks to split that are broadcast; more of them are joined by a shuffle.
MAX_SPLIT_CHUNKS = 100_000

_PLACE = "decimal(38,0)"
_CHUNK, _GHOST, _NEXT, _HOT = "_chunk", "_ghost_row", "_next_row", "_hot_key"


def _hot_key_table(df: DataFrame, key: str, t_us, rows_per_chunk: int, max_hot_keys: int) -> DataFrame | None:
    """Keys with more rows than ``rows_per_chunk`` with the start and width of their time chunks.

    The statistics are partial aggregates (map-side combined), so computing them
    never gathers a key's rows in one place.  Returns None when no key is hot.
    """
    stats = (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"), F.min(t_us).alias("_t0"), F.max(t_us).alias("_t1"))
        .filter(F.col("_n") > rows_per_chunk)
        .select(
            key,
            "_t0",
            F.greatest(
                F.lit(1).cast("long"),
                F.ceil((F.col("_t1") - F.col("_t0") + 1) / F.ceil(F.col("_n") / F.lit(rows_per_chunk))),
            ).alias("_width"),
        )
    )
    hot = stats.limit(max_hot_keys + 1).collect()
    if not hot:
        return None
    if len(hot) <= max_hot_keys:
        small = df.sparkSession.createDataFrame(hot, stats.schema)
        return F.broadcast(small)
    # More hot keys than a broadcast may carry: join on the aggregate itself and let
    # adaptive execution choose the strategy and split skewed partitions.
    return stats


def _assign_chunks(df: DataFrame, key: str, t_us, tie, hot: DataFrame, splits: list[DataFrame]) -> DataFrame:
    """``df`` with ``_chunk`` (array of chunk numbers, one per pass) and ``_hot_key``.

    Rows of keys that are not hot get ``[0, 0, ...]``; a chunk that a pass does not split
    gets 0 appended, so all paths of a key have the same length and order like their rows.
    """
    joined = df.join(hot, key, "left")
    first = F.coalesce(F.floor((t_us - F.col("_t0")) / F.col("_width")).cast("long"), F.lit(0).cast("long"))
    rows = joined.withColumn(_CHUNK, F.array(first)).withColumn(_HOT, F.col("_width").isNotNull())
    rows = rows.drop("_t0", "_width")
    for level in splits:
        place = F.when(F.col("_by_tie"), tie.cast(_PLACE)).otherwise(t_us.cast(_PLACE))
        sub = F.coalesce(F.floor((place - F.col("_s0")) / F.col("_swidth")).cast("long"), F.lit(0).cast("long"))
        rows = (
            rows.join(level, [key, _CHUNK], "left")
            .withColumn(_CHUNK, F.concat(F.col(_CHUNK), F.array(sub)))
            .drop("_s0", "_swidth", "_by_tie")
        )
    return rows


def _split_overfull(rows: DataFrame, key: str, t_us, tie, hot: DataFrame, rows_per_chunk: int) -> list[DataFrame]:
    """Per pass, the chunks holding more than ``rows_per_chunk`` rows, with the start and width of their sub-chunks.

    A chunk is split by time, or by ``tie`` when all its rows are of one instant; rows equal in both stay together.
    Counting rows per chunk is a partial aggregate over the key and order columns only.  Each pass at least halves
    the span of a chunk, so that the passes come to an end.
    """
    splits: list[DataFrame] = []
    while True:
        chunked = _assign_chunks(rows.join(hot.select(key), key, "left_semi"), key, t_us, tie, hot, splits)
        by_tie = F.col("_c1") == F.col("_c0")
        low = F.when(by_tie, F.col("_n0")).otherwise(F.col("_c0"))
        span = F.when(by_tie, F.col("_n1")).otherwise(F.col("_c1")) - low
        over = (
            chunked.groupBy(key, _CHUNK)
            .agg(F.count(F.lit(1)).alias("_n"), F.min(t_us.cast(_PLACE)).alias("_c0"), F.max(t_us.cast(_PLACE)).alias("_c1"),
                 F.min(tie.cast(_PLACE)).alias("_n0"), F.max(tie.cast(_PLACE)).alias("_n1"))
            .filter((F.col("_n") > rows_per_chunk) & (span > 0))
            .select(key, _CHUNK, low.alias("_s0"), by_tie.alias("_by_tie"),
                    F.greatest(F.lit(1).cast(_PLACE), F.ceil((span + 1) / F.ceil(F.col("_n") / F.lit(rows_per_chunk))).cast(_PLACE)).alias("_swidth"))
        )
        found = over.limit(MAX_SPLIT_CHUNKS + 1).collect()
        if not found:
            return splits
        small = len(found) <= MAX_SPLIT_CHUNKS
        splits.append(F.broadcast(rows.sparkSession.createDataFrame(found, over.schema)) if small else over.checkpoint())


def next_in_order(
    df: DataFrame,
    key: str,
    time_col: str,
    tie_col: str,
    carry: Sequence[str],
    prefix: str = "next_",
    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
    max_hot_keys: int = MAX_HOT_KEYS,
    stats_from: DataFrame | None = None,
) -> DataFrame:
    """Add ``prefix + c`` for ``c`` in ``carry`` (and ``time_col``): the values of the row that
    follows each row within its ``key`` in (``time_col``, ``tie_col``) order; NULL for the last row.

    ``time_col`` must be a non-NULL timestamp and (key, time_col, tie_col) unique.
    ``tie_col`` must be a whole number.
    ``stats_from`` may give a cheaper frame with the same keys, times and ties (for example before
    de-duplication) to size the chunks from; it only affects how work is split, never the result.
    """
    carried = list(dict.fromkeys([time_col, tie_col, *carry]))
    t_us, tie = F.unix_micros(F.col(time_col)), F.col(tie_col)
    sized = stats_from if stats_from is not None else df
    hot = _hot_key_table(sized, key, t_us, rows_per_chunk, max_hot_keys)

    if hot is None:
        rows = df.withColumn(_CHUNK, F.array(F.lit(0).cast("long"))).withColumn(_GHOST, F.lit(False))
    else:
        splits = _split_overfull(sized.select(key, time_col, tie_col), key, t_us, tie, hot, rows_per_chunk)
        rows = _assign_chunks(df, key, t_us, tie, hot, splits).withColumn(_GHOST, F.lit(False))
        # First row of every chunk of a hot key, placed at the end of the previous chunk.
        order = F.struct(F.col(time_col), F.col(tie_col))
        heads = (
            rows.filter(F.col(_HOT))
            .groupBy(key, _CHUNK)
            .agg(F.min_by(F.struct(*[F.col(c) for c in carried]), order).alias("_head"))
        )
        ghosts = (
            heads.withColumn(_CHUNK, F.lag(_CHUNK).over(Window.partitionBy(key).orderBy(_CHUNK)))
            .filter(F.col(_CHUNK).isNotNull())
            .select(key, _CHUNK, "_head.*")
            .withColumn(_GHOST, F.lit(True))
        )
        rows = rows.drop(_HOT).unionByName(ghosts, allowMissingColumns=True)

    w = Window.partitionBy(key, _CHUNK).orderBy(F.col(time_col), F.col(tie_col))
    out = rows.withColumn(_NEXT, F.lead(F.struct(*[F.col(c) for c in carried])).over(w)).filter(~F.col(_GHOST))
    next_cols = [F.col(f"{_NEXT}.{c}").alias(prefix + c) for c in dict.fromkeys([*carry, time_col])]
    return out.select(*[c for c in df.columns], *next_cols)


def first_in_order(
    df: DataFrame, key: str, time_col: str, tie_col: str, carry: Sequence[str], count_as: str = "n_rows"
) -> DataFrame:
    """One row per key: the ``carry`` columns of its first row in (time, tie) order and its row count.

    A single aggregate with partial aggregation: no key's rows are gathered in one task.
    """
    carried = list(dict.fromkeys([*carry, time_col]))
    first = F.min_by(F.struct(*[F.col(c) for c in carried]), F.struct(F.col(time_col), F.col(tie_col)))
    return (
        df.groupBy(key)
        .agg(first.alias("_first"), F.count(F.lit(1)).alias(count_as))
        .select(key, *[F.col(f"_first.{c}").alias(c) for c in carried], count_as)
    )
