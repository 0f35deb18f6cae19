"""Draw the documents that resemble a target collection, by importance resampling over hashed word features.

A bucket's gain is how much likelier its features are in the target texts than in the corpus; a
document's weight is the sum over its features.  Gumbel noise from a hash of the document's id
turns the weights into scores, whose highest are a draw without replacement in proportion to the
likelihood ratios.

The cutoff is found by counting, not by sorting the corpus: the scores are stored once, and halving
the range of scores, then that of the ids tied at the cutoff, leaves exactly the rows to draw.  Only
these are sorted, in ranges.

Defined results: a NULL or blank text has no features, weight 0 and is never drawn; a NULL id is
hashed as an empty one and loses ties; equal rows are judged alike, and when the cutoff falls between them
as many are drawn as there is room for; an empty corpus gives an empty result; other columns are not read.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.llm.rows import stored
from shoplake.llm.textarrays import passes, small_batches
from shoplake.sources.tables import read_table

BUCKETS = 10_000
LONGEST_RUN = 1  # of words in a feature
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024
# Thresholds that one job counts at; 15 are worth four halvings.
THRESHOLDS = 15

# Words are runs of digits, letters and all that isn't ASCII; only A-Z change case.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_SCORED = "doc_id bigint, n_words bigint, n_features bigint, weight bigint, score bigint"


def _text_buckets(column: pa.Array | pa.ChunkedArray, buckets: int, longest_run: int) -> Iterator[tuple[int, np.ndarray]]:
    """Number of words and the bucket of every feature, for each text of a column."""
    for texts in passes(column):
        data = texts.data.tobytes().translate(_WORD_BYTES)
        for begin, end in zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist()):
            words = data[begin:end].split()
            hashes = [np.fromiter(map(zlib.crc32, words), np.int64, len(words))]
            for run in range(2, longest_run + 1):
                hashes.append(np.array([zlib.crc32(b" ".join(words[i:i + run])) for i in range(len(words) - run + 1)], np.int64))
            yield len(words), np.concatenate(hashes) % buckets


def feature_counts(texts: DataFrame, buckets: int = BUCKETS, longest_run: int = LONGEST_RUN) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches):
        found = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, hashed in _text_buckets(batch.column(0), buckets, longest_run):
                found += np.bincount(hashed, minlength=buckets)
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found[at])], ["bucket", "n"])

    small_batches(texts.sparkSession)
    counts = np.zeros(buckets, np.int64)
    # One row for each bucket at most.
    for bucket, n in texts.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log likelihood ratio of each bucket, every bucket holding one feature more than counted."""
    s, t, extra = float(corpus.sum()), float(target.sum()), len(corpus)
    return np.array([math.floor(1000 * math.log((float(b) + 1) * (s + extra) / ((float(a) + 1) * (t + extra)))) for a, b in zip(corpus, target)], np.int64)


def noise(doc_id: int | None, seed: int = SEED) -> int:
    """Thousandths of a Gumbel variate that depends on the id alone."""
    h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def scored(docs: DataFrame, gains: np.ndarray, longest_run: int = LONGEST_RUN, seed: int = SEED) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score) of every document."""
    def score(batches):
        for batch in batches:
            ids = batch.column(0).to_pylist()
            rows = [(i, n, len(b), int(gains[b].sum())) for i, (n, b) in zip(ids, _text_buckets(batch.column(1), len(gains), longest_run))]
            columns = [list(c) for c in zip(*rows)] or [[]] * 4
            columns.append([w + noise(i, seed) for i, _, _, w in rows])
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "n_words", "n_features", "weight", "score"])

    small_batches(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(score, _SCORED)


def cutoff(rows: DataFrame, value: Column, wanted: int) -> int:
    """The greatest number that at least ``wanted`` of the rows reach; there must be that many rows."""
    low, high = rows.agg(F.min(value), F.max(value)).first()
    while low < high:
        step = -(-(high - low) // (THRESHOLDS + 1))
        steps = range(low + step, high + 1, step)
        reached = rows.agg(*(F.count_if(value >= F.lit(t)) for t in steps)).first()
        passed = sum(n >= wanted for n in reached)
        low, high = low + passed * step, min(high, low + (passed + 1) * step - 1)
    return low


def ranked(rows: DataFrame, order: list[Column]) -> DataFrame:
    """``rows`` with ``rank`` from 1 in ``order``: ranges are sorted apart, and each begins after the rows of those before."""
    placed = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()), "ranges")
    part = F.shiftright("at", 33)
    sizes = placed.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    begins = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("begin"))
    # One row for each shuffle partition.
    joined = placed.withColumn("part", part).join(F.broadcast(begins), "part")
    return joined.select(*rows.columns, (F.col("begin") + F.col("at").bitwiseAND((1 << 33) - 1) + 1).alias("rank"))


def resampled(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS,
              buckets: int = BUCKETS, longest_run: int = LONGEST_RUN, seed: int = SEED) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) of every document; ``rank`` is NULL for those not drawn.

    Draws ``percent`` of the documents with ``least_words`` words or more, rounded down."""
    gains = bucket_gains(feature_counts(docs, buckets, longest_run), feature_counts(target, buckets, longest_run))
    scores = stored(scored(docs, gains, longest_run, seed), "scores")
    fit = F.col("n_words") >= least_words
    wanted = scores.filter(fit).count() * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not wanted:
        return scores.select(*columns, F.lit(None).cast("bigint").alias("rank"))
    least = cutoff(scores.filter(fit), F.col("score"), wanted)
    tied = scores.filter(fit & (F.col("score") == least))
    early = F.bitwise_not(F.coalesce("doc_id", F.lit(2**63 - 1)))  # greater for smaller ids
    last = cutoff(tied, early, wanted - scores.filter(fit & (F.col("score") > least)).count())
    drawn = fit & ((F.col("score") > least) | ((F.col("score") == least) & (early >= last)))
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last(), F.col("n_features"), F.col("weight")]
    ranks = ranked(scores.filter(drawn).select(*columns), order)
    room = F.when(F.col("rank") <= wanted, F.col("rank")).alias("rank")
    return ranks.select(*columns, room).union(scores.filter(~drawn).select(*columns, F.lit(None).cast("bigint")))


def resampling_query(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the texts of ``benchmark``."""
    return resampled(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
