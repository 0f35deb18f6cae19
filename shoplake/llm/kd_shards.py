"""Shards of near equal size whose documents are alike, by a k-d tree over their metadata.

A node of the tree is a set of documents that is to fill a number of shards.  It is cut across
its widest dimension at the weighted median: the place that leaves to each side the bytes of
its shards.  The median is found by distributed histograms that close in on the cut, for all
nodes of a level at once; the driver sees a row per node.  Cutting ends when a node is one shard.

Dimensions are positions from 0 to 1: source and language by a hash, length on a log scale.
Documents that tie on a dimension are ordered by a hash, so that a source which holds a third of
all rows is cut like any other.

Defined results: a NULL text has no bytes; NULL metadata takes place 0; equal rows are told
apart by their place in the table; an empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.llm.rows import stored
from shoplake.sources.tables import read_table

SHARDS = 40
ROW_BYTES = 16  # what a row takes besides its text
BINS = 4096
NEAR = 0.002  # of a shard's bytes: a cut this close to its place is not refined
ROWS_PER_SLOT_GROUP = 100_000

_PLACE_BITS, _TIE_BITS = 16, 40


def dimensions() -> dict[str, Column]:
    """Each metadata dimension of a document as a number from 0 to 1."""
    return {
        "by_source": F.coalesce(F.crc32(F.col("source").cast("binary")) / F.lit(2.0**32), F.lit(0.0)),
        "by_lang": F.coalesce(F.crc32(F.col("lang").cast("binary")) / F.lit(2.0**32), F.lit(0.0)),
        "by_length": F.least(F.lit(0.999), F.log1p(F.coalesce(F.length("text"), F.lit(0))) / 24),
    }


@dataclass
class Node:
    """Documents for the shards first .. first + shards - 1; once cut, the sides of keys below and from ``cut``."""

    first: int
    shards: int
    dimension: str = ""
    cut: int = 0
    below: Node | None = None
    above: Node | None = None

    def shard(self) -> Column:
        """The shard of a row, by the cuts on the way down."""
        if not self.below:
            return F.lit(self.first)
        return F.when(F.col(self.dimension) < self.cut, self.below.shard()).otherwise(self.above.shard())


def _cut_level(points: DataFrame, root: Node, nodes: list[Node], names: list[str], near: float) -> list[Node]:
    """Cut every node of a level and return their sides."""
    placed = points.withColumn("node", root.shard())
    spans = placed.groupBy("node").agg(F.sum("size").alias("size"), *(f(n).alias(f"{f.__name__}_{n}") for n in names for f in (F.min, F.max)))
    found = {r["node"]: r for r in spans.collect()}
    open_at = {}
    for node in nodes:
        row = found.get(node.first)
        width = {n: (row[f"max_{n}"] >> _TIE_BITS) - (row[f"min_{n}"] >> _TIE_BITS) if row else 0 for n in names}
        node.dimension = max(names, key=width.__getitem__)
        if row:
            low, high = row[f"min_{node.dimension}"], row[f"max_{node.dimension}"] + 1
            open_at[node.first] = node, low, high, row["size"] * (node.shards // 2) / node.shards
    while open_at:
        at = F.lit(None)
        for first, (node, low, high, _) in open_at.items():
            key, step = F.col(node.dimension), -(-(high - low) // BINS)
            inside = (F.col("node") == first) & (key >= low) & (key < high)
            at = F.when(inside, F.floor((key - low) / F.lit(step))).otherwise(at)
        bins = placed.withColumn("bin", at.cast("bigint")).filter("bin is not null").groupBy("node", "bin").agg(F.sum("size").alias("size"))
        upto = F.sum("size").over(Window.partitionBy("node").orderBy("bin"))
        wanted = F.element_at(F.create_map(*(F.lit(x) for f, v in open_at.items() for x in (f, float(v[3])))), F.col("node"))
        crossed = bins.withColumn("upto", upto).filter(F.col("upto") >= wanted).groupBy("node").agg(F.min(F.struct("bin", "size", "upto")).alias("x"))
        rows, again = {r["node"]: r["x"] for r in crossed.collect()}, {}
        for first, (node, low, high, left) in open_at.items():
            step, x = -(-(high - low) // BINS), rows[first]
            begin = low + x["bin"] * step
            left -= x["upto"] - x["size"]
            if step > 1 and x["size"] > near:
                again[first] = node, begin, min(begin + step, high), left
            else:
                node.cut = begin + step if 2 * left > x["size"] else begin
        open_at = again
    for node in nodes:
        half = node.shards // 2
        node.below, node.above = Node(node.first, half), Node(node.first + half, node.shards - half)
    return [side for node in nodes for side in (node.below, node.above) if side.shards > 1]


def kd_sharded(docs: DataFrame, carried: dict[str, str], shards: int = SHARDS) -> DataFrame:
    """The ``carried`` columns (name: SQL expression) of every row with its ``size``, ``shard``, and ``slot``, gapless from 0 in each shard."""
    places = {n: F.floor(c * 2**_PLACE_BITS).cast("bigint") for n, c in dimensions().items()}
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES).cast("bigint")
    rows = docs.select(*(F.expr(c).alias(n) for n, c in carried.items()), size.alias("size"), *(c.alias(n) for n, c in places.items()))
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "points")
    tie = F.shiftrightunsigned(F.xxhash64("row"), 64 - _TIE_BITS)
    points = rows.withColumns({n: F.shiftleft(n, _TIE_BITS) + tie for n in places})
    total, n_rows = points.agg(F.sum("size"), F.count("*")).first()
    root = Node(0, shards)
    level = [root] if shards > 1 and n_rows else []
    while level:
        level = _cut_level(points, root, level, list(places), NEAR * total / shards)
    # A shard's rows are numbered in groups, which are as many as there is need for.
    groups = n_rows // (shards * ROWS_PER_SLOT_GROUP) + 1
    placed = points.withColumn("shard", root.shard()).withColumn("part", F.pmod(F.xxhash64("row"), F.lit(groups)))
    counts = placed.groupBy("shard", "part").agg(F.count("*").alias("n"))
    begins = counts.select("shard", "part", (F.sum("n").over(Window.partitionBy("shard").orderBy("part")) - F.col("n")).alias("begin"))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("row"))
    return placed.withColumn("place", place).join(begins, ["shard", "part"]).select(*carried, "size", "shard", (F.col("begin") + F.col("place") - 1).alias("slot"))


def kd_sharding_query(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, shards being near equal in bytes."""
    carried = {"doc_id": "doc_id", "text_crc32": "crc32(coalesce(text, ''))"}
    return kd_sharded(read_table(spark, folder, "documents"), carried).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
