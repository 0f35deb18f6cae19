"""Exact duplicate texts, found with a cuckoo-filter index of live digests.

Every text is reduced to its SHA-256 digest.  An index keeps 16-bit fingerprints of the live
digests in a cuckoo filter; a digest the filter does not know is new without a further look,
and a hit is verified against the full digests stored in the same bucket.  Digests can be
deleted again, and a filter that overflows is rebuilt at twice the size from the stored keys.

The index runs twice.  Beside the scan it folds copies within a task, so that a text landed
a million times leaves each task once; it holds a bounded number of digests and deletes the
half of them, in bucket order, as it hands them on.  After a shuffle by digest it folds what the tasks found.

Defined results: NULL counts as the empty text; of equal texts the row with the largest
doc_id stays, and one of them when rows tie on it; a NULL doc_id is smaller than any other;
an empty table gives an empty result; further columns are carried untouched.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.rows import keep_rows, stored, text_key
from shoplake.sources.tables import read_table

SLOTS = 4
MAX_KICKS = 200
LIVE_PER_TASK = 200_000  # digests an index beside the scan holds before it hands half of them on
DIGESTS_PER_BUCKET = 500_000  # rows of one partition after the shuffle, on average

GROUPS = "digest binary, keep_id bigint, group_size bigint"


class CuckooIndex:
    """Live digests with the largest id and the number of rows of each.

    ``marks`` is the filter: buckets of four 16-bit fingerprints, each of which may stand in
    either of two buckets.  ``stored`` holds the full entries by the digest's first bucket.
    """

    def __init__(self, buckets: int = 1 << 10):
        self._allocate(buckets)
        self.live = 0

    def _allocate(self, buckets: int) -> None:
        self.mask = buckets - 1
        self.marks = [[] for _ in range(buckets)]
        self.stored = [{} for _ in range(buckets)]

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(digest[:2], "little") or 1
        first = int.from_bytes(digest[2:8], "little") & self.mask
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return (bucket ^ (mark * 0x5BD1E995)) & self.mask

    def find(self, digest: bytes) -> list | None:
        """The entry of a live digest: the filter decides most misses, stored keys verify each hit."""
        mark, first, second = self._places(digest)
        if mark in self.marks[first] or mark in self.marks[second]:
            return self.stored[first].get(digest)
        return None

    def insert(self, digest: bytes, entry: list) -> None:
        """Add a digest that is not live."""
        self.stored[self._places(digest)[1]][digest] = entry
        self.live += 1
        if not self._mark(digest):
            self._grow()

    def delete(self, digest: bytes) -> list | None:
        """Remove a live digest and return its entry."""
        mark, first, second = self._places(digest)
        entry = self.stored[first].pop(digest, None)
        if entry is not None:
            self.marks[first if mark in self.marks[first] else second].remove(mark)
            self.live -= 1
        return entry

    def _mark(self, digest: bytes) -> bool:
        mark, first, second = self._places(digest)
        for bucket in (first, second):
            if len(self.marks[bucket]) < SLOTS:
                self.marks[bucket].append(mark)
                return True
        bucket = second
        for kick in range(MAX_KICKS):
            slots = self.marks[bucket]
            slots[kick % SLOTS], mark = mark, slots[kick % SLOTS]
            bucket = self._other(bucket, mark)
            if len(self.marks[bucket]) < SLOTS:
                self.marks[bucket].append(mark)
                return True
        return False

    def _grow(self) -> None:
        """Rebuild from the stored keys with twice the buckets, again if that overflows too."""
        entries = list(self)
        buckets = 2 * len(self.marks)
        while True:
            self._allocate(buckets)
            for digest, entry in entries:
                self.stored[self._places(digest)[1]][digest] = entry
            if all(self._mark(digest) for digest, _ in entries):
                return
            buckets *= 2

    def __iter__(self) -> Iterator[tuple[bytes, list]]:
        for bucket in self.stored:
            yield from bucket.items()

    def add(self, digest: bytes, doc_id: int | None, rows: int) -> None:
        """Count ``rows`` more rows of a text; the largest id stays."""
        entry = self.find(digest)
        if entry is None:
            self.insert(digest, [doc_id, rows])
            return
        entry[1] += rows
        if doc_id is not None and (entry[0] is None or doc_id > entry[0]):
            entry[0] = doc_id


def _batch(entries: list[tuple[bytes, list]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([d for d, _ in entries], pa.binary()), pa.array([e[0] for _, e in entries], pa.int64()),
         pa.array([e[1] for _, e in entries], pa.int64())], ["digest", "keep_id", "group_size"])


def _folded(most_live: int | None):
    """Fold equal digests of a partition; with ``most_live``, hand entries on early to stay within it."""
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = CuckooIndex()
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                index.add(*row)
            if most_live and index.live > most_live:
                passed = [d for (d, _), _ in zip(index, range(most_live // 2))]
                yield _batch([(d, index.delete(d)) for d in passed])
        entries = list(index)
        for k in range(0, len(entries), 10_000):
            yield _batch(entries[k:k + 10_000])
    return fold


def text_digest(text: str = "text") -> Column:
    return F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))


def duplicate_groups(digests: DataFrame) -> DataFrame:
    """One row per different text of (doc_id, digest): the id that stays and the number of rows."""
    spark = digests.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), digests.count() // DIGESTS_PER_BUCKET + 1)
    local = digests.select("digest", "doc_id", F.lit(1).cast("bigint").alias("rows")).mapInArrow(_folded(LIVE_PER_TASK), GROUPS)
    return local.repartition(parts, "digest").mapInArrow(_folded(None), GROUPS)


def deduplicate(digests: DataFrame) -> DataFrame:
    """A row per row of (doc_id, digest): the id that stays in its place, the group's size, whether it is kept."""
    copies = digests.groupBy("doc_id", "digest").count()
    rows = copies.join(duplicate_groups(digests), "digest").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("count"))))
    return rows.select("doc_id", "digest", "keep_id", "group_size",
                       (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"))


def keep_distinct_texts(docs: DataFrame) -> DataFrame:
    """The row of ``docs`` that stays of each text, all columns as they came."""
    digests = stored(docs.select("doc_id", text_digest().alias("digest"), text_key().alias("text_key")), "digests")
    kept = deduplicate(digests).filter("kept").select(F.col("doc_id").alias("id"), F.col("digest").alias("sha"))
    same = digests.doc_id.eqNullSafe(kept.id) & (digests.digest == kept.sha)
    return keep_rows(docs, digests.join(kept, same, "left_semi"))


def exact_duplicates_query(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one that stays of its equal texts, and the number of copies."""
    docs = read_table(spark, folder, "documents")
    rows = deduplicate(stored(docs.select("doc_id", text_digest().alias("digest")), "digests"))
    return rows.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
