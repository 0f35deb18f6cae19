"""Quality rules on repetition inside a text, found with a suffix array over its words.

The suffixes of each text are sorted by prefix doubling.  Neighbours in that order share the
longest common prefixes, and the deepest lcp interval around a suffix is the longest
substring starting there that the text repeats.  The union of these maximal repeats gives the
part of a text that is repetition.

Defined results: a NULL, empty or blank text has no words and fails the base rule; repeated
rows are judged alike, each for itself; further columns pass through ``keep_unrepetitive``
untouched, whatever their names; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.llm.textarrays import Texts, mix, passes, prefix_sums, run_hashes, small_batches
from shoplake.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50  # of words in repeated windows of WINDOW_WORDS words
WINDOW_WORDS = 3
# Long repeats: substrings of at least LONG_WORDS words.  A text fails when they cover more than
# MAX_COVERED of its words, or when one of them has more than LONGEST_ALLOWED words and more than
# MAX_LONGEST of the text's.  A passage that stands twice covers twice its length, so that the second
# limit only acts by itself below half of the first.
LONG_WORDS = 8
MAX_COVERED = 0.35
LONGEST_ALLOWED = 200
MAX_LONGEST = 0.1

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_CODE_POINT = np.ones(256, bool)
_CODE_POINT[0x80:0xC0] = False

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "covered_words", "longest_repeat")


def longest_repeats(words: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """For each word, the length in words of the longest substring from there that its text holds twice.

    ``words`` are word hashes of several texts end to end, ``rows`` the text of each; repeats
    never span two texts.
    """
    n = len(words)
    if not n:
        return np.zeros(0, np.int64)
    keys = mix(words + rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys)
    rank = np.empty(n + 1, np.int64)
    rank[n] = -1
    text_end = np.searchsorted(rows, rows, "right")

    def group(sorted_keys: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Rank of each group of equal keys: the place of its first member in the suffix array."""
        first = np.ones(len(sorted_keys), bool)
        first[1:] = sorted_keys[1:] != sorted_keys[:-1]
        return np.maximum.accumulate(np.where(first, at, 0))

    places = np.arange(n)
    rank[order] = group(keys[order], places)
    step = 1
    while True:
        ranks = rank[order]
        tied = np.zeros(n, bool)
        same = ranks[1:] == ranks[:-1]
        tied[1:] |= same
        tied[:-1] |= same
        at = np.flatnonzero(tied)
        if not len(at):
            break
        suffixes = order[at]
        after = suffixes + step
        second = np.where(after < text_end[suffixes], rank[np.minimum(after, n)], -1) + 1
        keys = rank[suffixes] * (n + 1) + second
        by = np.argsort(keys)
        order[at] = suffixes[by]
        rank[suffixes[by]] = group(keys[by], at)
        step *= 2
    # Neighbours differ within ``step`` words.  Halving it finds how many they share.
    a, b = order[:-1], order[1:]
    most = np.where(rows[a] == rows[b], np.minimum(text_end[a] - a, text_end[b] - b), 0)
    shared, sums = np.zeros(n - 1, np.int64), prefix_sums(words)
    while step := step // 2:
        at = np.flatnonzero(shared + step <= most)
        from_a, from_b = a[at] + shared[at], b[at] + shared[at]
        shared[at[run_hashes(sums, from_a, step) == run_hashes(sums, from_b, step)]] += step
    repeats = np.zeros(n, np.int64)
    repeats[order[:-1]] = shared
    repeats[order[1:]] = np.maximum(repeats[order[1:]], shared)
    return repeats


def covered(repeats: np.ndarray, least: int) -> np.ndarray:
    """Which words lie in the union of all repeats of at least ``least`` words."""
    n = len(repeats)
    begin = np.flatnonzero(repeats >= least)
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, begin, 1)
    np.subtract.at(change, begin + repeats[begin], 1)
    return np.cumsum(change[:n]) > 0


def measure(texts: Texts) -> dict[str, np.ndarray]:
    """The measures of each text."""
    n, sums = len(texts), texts.hashes()
    starts, ends = texts.words()
    rows = texts.row_of(starts)

    def per_row(values: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(rows, values, n).astype(np.int64)

    points = texts.counted(_CODE_POINT)
    symbols = texts.counted(_SYMBOL)
    repeats = longest_repeats(texts.span_hashes(sums, starts, ends), rows)
    long = np.where(repeats >= LONG_WORDS, repeats, 0)
    longest = np.zeros(n, np.int64)
    np.maximum.at(longest, rows, long)

    line_starts, line_ends = texts.lines()
    worded = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[worded], line_ends[worded]
    line_rows = texts.row_of(line_starts)
    lines = texts.span_hashes(sums, line_starts, line_ends) + line_rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    first = np.unique(mix(lines), return_index=True)[1]
    return {
        "n_words": per_row(),
        "word_chars": per_row(points[ends] - points[starts]),
        "n_symbols": symbols[texts.offsets[1:]] - symbols[texts.offsets[:-1]],
        "n_dup_lines": np.bincount(line_rows, minlength=n) - np.bincount(line_rows[first], minlength=n),
        "n_repeat_words": per_row(covered(repeats, WINDOW_WORDS)),
        "covered_words": per_row(covered(repeats, LONG_WORDS)),
        "longest_repeat": longest,
    }


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in passes(batch.column(batch.num_columns - 1)):
            kept = batch.slice(texts.first_row, len(texts))
            yield pa.RecordBatch.from_arrays(
                kept.columns + [pa.array(v, pa.int64()) for v in measure(texts).values()], [*batch.schema.names, *MEASURES]
            )


def base_failed() -> Column:
    """Too short, or mostly repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def too_repetitive() -> Column:
    """Long repeats cover too much of the text, or one of them is too long."""
    return (F.col("covered_words") > MAX_COVERED * F.col("n_words")) | (F.col("longest_repeat") > F.greatest(F.lit(LONGEST_ALLOWED), MAX_LONGEST * F.col("n_words")))


def repetition_measures(docs: DataFrame, carried: list[str], text: str = "text") -> DataFrame:
    """The ``carried`` columns and the measures of every row's whole text."""
    small_batches(docs.sparkSession)
    rows = docs.select(*carried, F.col(text).alias("_text"))
    return rows.mapInArrow(_measured, T.StructType(rows.schema.fields + [T.StructField(m, T.LongType()) for m in MEASURES]))


def keep_unrepetitive(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the base rule and the limits on repetition, all columns as they came."""
    rows = docs.select(F.struct("*").alias("row"), F.col("text").alias("text"))
    return repetition_measures(rows, ["row"]).filter(~base_failed() & ~too_repetitive()).select("row.*")


def repetition_query(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol, duplicate-line and repetition measures of every document, and whether it is kept."""
    measured = repetition_measures(read_table(spark, folder, "documents"), ["doc_id"])
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed().alias("base_failed"), (~base_failed() & ~too_repetitive()).alias("kept"),
        "covered_words", "longest_repeat",
    )
