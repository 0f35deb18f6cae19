"""Near-duplicate documents: fast similarity sketches, banding, and a check on the full shingle sets.

A document's set holds its distinct shingles of four words.  The sketch has SKETCH places,
filled in rounds: in each round every shingle falls into one hashed place, and a place takes
the least value of the first round that reaches it.  From round SKETCH on each place is
served in turn, so all are full after twice as many rounds, and places agree between two
documents about as often as their sets do, with concentration bounds.

Documents with the same set are one node from there on.  Nodes that agree on a whole band
share a bucket.  Each is compared with the bucket's smallest and largest node; what these
comparisons leave in different components is then compared by its differences from the middle of
its group.  A link counts when the sets' Jaccard similarity is at least 0.8, counted on all shingles.

Defined results: with fewer than four words the whole sequence is the only shingle; a NULL,
empty or blank text has no shingles and is linked with nothing; A-Z match a-z; a NULL doc_id
never names a component that has another id; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.llm.components import connected
from shoplake.llm.rows import keep_rows, stored, text_key
from shoplake.llm.textarrays import Texts, mix, passes, small_batches
from shoplake.sources.tables import read_table

WORDS = 4
MIN_PERCENT = 80
# 24 bands of 5 places: a pair of similarity 0.8 misses all bands about seven times in 100,000.
BANDS, PLACES = 24, 5
SKETCH = BANDS * PLACES
# Sets are similar enough when their differences cost no more than the members of both allow.
DIFFERENCE_COSTS, MEMBER_ALLOWS = 100 + MIN_PERCENT, 100 - MIN_PERCENT

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_ROW_BITS = np.uint64(54)  # shingle hashes keep 54 bits, above them stands the row within a pass
_SEEDS = mix(np.arange(1, 2 * SKETCH + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def shingle_sets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every text in order, and where each text's hashes begin (and the end)."""
    texts = Texts(texts.first_row, _LOWER[texts.data], texts.offsets)
    starts, ends = texts.words()
    rows = texts.row_of(starts)
    words = texts.span_hashes(texts.hashes(), starts, ends)
    counts = np.bincount(rows, minlength=len(texts))
    first = np.concatenate([[0], np.cumsum(counts)])
    full = len(words) - WORDS + 1
    hashes = np.zeros(max(full, 0), np.uint64)
    for k in range(WORDS if full > 0 else 0):
        hashes = mix(hashes + words[k:k + full])
    inside = np.flatnonzero(rows[:max(full, 0)] == rows[WORDS - 1:])
    hashes, owners = hashes[inside], rows[inside]
    for row in np.flatnonzero((counts > 0) & (counts < WORDS)):
        whole = np.array([counts[row]], np.uint64)
        for word in words[first[row]:first[row + 1]]:
            whole = mix(whole + word)
        hashes, owners = np.append(hashes, whole), np.append(owners, row)
    keys = np.sort((owners.astype(np.uint64) << _ROW_BITS) | (hashes >> (np.uint64(64) - _ROW_BITS)))
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    owners = (keys >> _ROW_BITS).astype(np.int64)
    return keys & ((np.uint64(1) << _ROW_BITS) - np.uint64(1)), np.searchsorted(owners, np.arange(len(texts) + 1))


def sketches(hashes: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """A row of SKETCH values for every text; texts without shingles keep the highest value."""
    n, sizes = len(begins) - 1, np.diff(begins)
    empty = np.uint64(0xFFFFFFFFFFFFFFFF)
    places = np.full((n, SKETCH), empty, np.uint64)
    going = np.flatnonzero(sizes)  # texts with places to fill; the hashes of the others are dropped
    owners = np.repeat(np.arange(len(going)), sizes[going])
    for turn in range(2 * SKETCH):
        value = mix(hashes ^ _SEEDS[turn])
        at = (value % np.uint64(SKETCH)).astype(np.int64) if turn < SKETCH else turn - SKETCH
        at = owners * SKETCH + at
        now = places[going]
        free = now.ravel()[at] == empty
        np.minimum.at(now.ravel(), at[free], value[free] >> np.uint64(1))
        places[going] = now
        unfilled = (now == empty).any(1)
        if not unfilled.any():
            break
        hashes, owners = hashes[unfilled[owners]], (np.cumsum(unfilled) - 1)[owners[unfilled[owners]]]
        going = going[unfilled]
    return places


def set_names(hashes: np.ndarray, begins: np.ndarray) -> list[bytes | None]:
    """Sixteen bytes that name each set whatever the order of its members; None for an empty set."""
    halves = []
    for seed in (0x243F6A8885A308D3, 0x13198A2E03707344):
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes ^ np.uint64(seed)), dtype=np.uint64)])
        halves.append(mix(sums[begins[1:]] - sums[begins[:-1]]))
    names = np.ascontiguousarray(np.stack(halves, 1)).tobytes()
    return [names[16 * k:16 * k + 16] if size else None for k, size in enumerate(np.diff(begins))]


def _arrays(values: np.ndarray, begins: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(values.view(np.int64)))


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in passes(batch.column(2)):
            hashes, begins = shingle_sets(texts)
            places = sketches(hashes, begins).reshape(len(texts), BANDS, PLACES)
            bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(texts), BANDS)).copy()
            for k in range(PLACES):
                bands = mix(bands + places[:, :, k])
            full = np.diff(begins) > 0
            kept = batch.slice(texts.first_row, len(texts))
            yield pa.RecordBatch.from_arrays(
                [kept.column(0), kept.column(1), pa.array(set_names(hashes, begins), pa.binary()), pa.array(np.diff(begins), pa.int64()),
                 _arrays(bands[full].ravel(), np.concatenate([[0], np.cumsum(full * BANDS)]))],
                ["doc_id", "text_key", "name", "n_shingles", "bands"])


def _with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in passes(batch.column(1)):
            hashes, begins = shingle_sets(texts)
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(texts.first_row, len(texts)), _arrays(hashes, begins)], ["node", "members"])


def similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the node pairs (a, b) whose sets are similar enough.

    ``sets`` has each node, the size n of its set, and its members, or in their place its differences
    from a set that both nodes of a pair are held against: two sets differ where those do.
    """
    both = (pairs.join(sets.select(F.col("node").alias("a"), F.col("n").alias("n_a"), F.col("members").alias("x")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("n").alias("n_b"), F.col("members").alias("y")), "b"))
    differences = F.size("x") + F.size("y") - 2 * F.size(F.array_intersect("x", "y"))
    return both.filter(differences * DIFFERENCE_COSTS <= (F.col("n_a") + F.col("n_b")) * MEMBER_ALLOWS).select("a", "b")


def _near_in_size(n: str, m: str) -> Column:
    """Sets of other sizes can't be similar enough, whatever they hold."""
    return F.least(n, m) * 100 >= F.greatest(n, m) * MIN_PERCENT


def links_across(groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Enough links (a, b) to join all roots of a group that have similar sets; ``groups`` is (group, node, root).

    Many sets may resemble each other a little less than it takes.  To tell them apart without comparing
    all pairs, each is held against the group's middle: the shingles that over half of its sets have.
    A set's slack is what its size allows less what its differences from the middle cost.

    * Two sets whose slack adds up to zero or more are similar, and each of them is so with the set of
      most slack.  Links to that one set stand for all of these.
    * Any other similar sets must share differences, the more the less slack they have.  So they share one
      after which both have enough left, with the rarest first.  Only pairs that meet there are compared.
    """
    sizes = groups.groupBy("group").agg(F.count("*").alias("sets"))
    full = stored(groups.join(sizes, "group").join(sets, "node"), "grouped")
    # Few shingles pass, so that little of a large group comes together in one task.
    common = full.select("group", "sets", F.explode("members").alias("s")).groupBy("group", "sets", "s").count().filter("2 * count > sets")
    middle = common.groupBy("group").agg(F.collect_list("s").alias("middle"))
    held = (full.join(middle, "group", "left").withColumn("middle", F.coalesce("middle", F.array().cast("array<bigint>")))
            .withColumn("members", F.concat(F.array_except("members", "middle"), F.array_except("middle", "members"))).drop("middle")
            .withColumn("slack", F.col("n") * MEMBER_ALLOWS - F.size("members") * DIFFERENCE_COSTS))
    held = stored(held, "differences")
    best = held.groupBy("group").agg(F.max(F.struct("slack", "node", "root")).alias("best"))
    sure = F.col("slack") + F.col("best.slack") >= 0
    held = held.join(best, "group")
    certain = held.filter(sure & (F.col("node") != F.col("best.node"))).select(F.least("node", "best.node").alias("a"), F.greatest("node", "best.node").alias("b"))

    own = ["group", "node", "root", "n", "slack", "most"]
    differences = held.withColumn("root", F.when(sure, F.col("best.root")).otherwise(F.col("root"))).withColumn("most", F.col("best.slack")).select(*own, F.explode("members").alias("s"))
    shared = differences.groupBy("group", "s").agg(F.count("*").alias("count"), F.min("root").alias("low"), F.max("root").alias("high")).filter("low != high")
    ranked = (differences.join(shared.select("group", "s", "count"), ["group", "s"]).groupBy(*own)
              .agg(F.sort_array(F.collect_list(F.struct("count", "s"))).alias("ranked")))
    places = (ranked.select(*own, F.size("ranked").alias("size"), F.posexplode("ranked").alias("place", "at"))
              .select(*own, F.col("at.s").alias("s"), ((F.col("size") - F.col("place")) * 2 * DIFFERENCE_COSTS).alias("left"))
              .filter("slack + most + left >= 0").drop("most"))
    places = stored(places, "places")
    others = places.select("group", "s", *(F.col(c).alias(f"{c}_b") for c in ("node", "root", "n", "slack", "left")))
    meeting = places.join(others, ["group", "s"]).filter(
        (F.col("root") < F.col("root_b")) & _near_in_size("n", "n_b") & (F.col("slack") + F.col("slack_b") + F.least("left", "left_b") >= 0))
    pairs = meeting.select(F.least("node", "node_b").alias("a"), F.greatest("node", "node_b").alias("b")).distinct()
    return certain.union(similar(pairs, held))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """A row per document: doc_id, text_key, n_shingles, and the smallest doc_id of its component."""
    small_batches(docs.sparkSession)
    sketched = stored(docs.select("doc_id", text_key().alias("text_key"), "text")
                      .mapInArrow(_sketched, "doc_id bigint, text_key bigint, name binary, n_shingles bigint, bands array<bigint>")
                      .withColumn("row", F.monotonically_increasing_id()), "sketches")
    # A node stands for all documents with one set and has the number of the first of their rows.
    nodes = sketched.filter("name is not null").groupBy("name").agg(F.min("row").alias("node"))
    members = stored(sketched.join(nodes, "name", "left").drop("name"), "members")

    heads = members.filter("row = node")
    in_band = heads.select("node", F.col("n_shingles").alias("n"), F.explode("bands").alias("band"))
    ends = in_band.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high")).filter("low != high")
    buckets = stored(in_band.join(ends, "band"), "buckets")
    shared = heads.join(buckets.select("node").distinct(), "node", "left_semi").select("node", "doc_id", "text_key")
    texts = docs.select(F.col("doc_id").alias("id"), text_key().alias("key"), "text")
    sets = stored(texts.join(shared, texts.id.eqNullSafe(shared.doc_id) & (texts.key == shared.text_key))
                  .select("node", "text").mapInArrow(_with_sets, "node bigint, members array<bigint>").withColumn("n", F.size("members")), "sets")

    sizes = buckets.select(F.col("node").alias("end"), F.col("n").alias("n_end")).distinct()
    stars = (buckets.select("node", "n", F.explode(F.array("low", "high")).alias("end")).filter("node != end").distinct()
             .join(sizes, "end").filter(_near_in_size("n", "n_end"))
             .select(F.least("node", "end").alias("a"), F.greatest("node", "end").alias("b")).distinct())
    links = stored(similar(stars, sets), "similar")
    roots = connected(links)
    placed = buckets.select("band", "node", "low").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    split = placed.groupBy("band").agg(F.min("root").alias("least"), F.max("root").alias("most")).filter("least != most").select("band")
    apart = stored(placed.join(split, "band", "left_semi").select("node", "root", "low").distinct(), "apart")
    # Buckets that have a node in common form one group.
    group = connected(apart.select(F.col("node").alias("a"), F.col("low").alias("b"))).withColumnRenamed("root", "group")
    groups = apart.select("node", "root").distinct().join(group, "node", "left").withColumn("group", F.coalesce("group", "node"))
    more = stored(links_across(groups, sets), "similar")
    if not more.isEmpty():
        roots = connected(roots.toDF("a", "b").union(more))
    rooted = members.drop("bands").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    first = rooted.filter("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rooted.join(first, "root", "left").select("doc_id", "text_key", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "root")


def keep_one_of_similar(docs: DataFrame) -> DataFrame:
    """One row of each component of near duplicates, with the smallest doc_id, all columns as they came."""
    heads = near_duplicates(docs).filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
    one = F.row_number().over(Window.partitionBy("root", F.when(F.col("root").isNull(), F.struct("doc_id", "text_key"))).orderBy("text_key"))
    return keep_rows(docs, heads.withColumn("place", one).filter("place = 1").select("doc_id", "text_key"))


def near_duplicates_query(spark: SparkSession, folder: str) -> DataFrame:
    """For every document its number of shingles, its component of near duplicates, and whether it is kept."""
    rows = near_duplicates(read_table(spark, folder, "documents"))
    return rows.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
