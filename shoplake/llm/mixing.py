"""Mix sources to target weights, with an exact number of words from each.

Every source gets a share of all words by its weight, up to MOST_TIMES its own size; what a small
source can't fill is shared among the others.  A source's documents are dealt into blocks by
a hash.  The mixture draws whole passes over a source's blocks, and for the last part of its
target a random choice of blocks, of which one is cut between two documents.

A splitting tree deals the drawn blocks out among the output shards.  It works on quotas alone, the
number of blocks of each source.  At each node half of all blocks go to the left, and how many of
these are of which source is a draw from the multivariate hypergeometric distribution, as if the
blocks themselves had been drawn without replacement.  Each shard then takes its quotas from the
sources' permuted blocks, one after the other, so that no two shards take the same.  Rows are
shuffled within their shard.

Everything is a DataFrame expression.  Defined results: a NULL or blank text has no words and is
never drawn; a NULL source is a source, the last one; of equal rows each is drawn for itself;
an empty table gives an empty mixture.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.llm.rows import stored, text_key
from shoplake.sources.tables import read_table

WEIGHTS = (5, 2, 1)  # of the sources in order, again and again
MOST_TIMES = 3
BLOCK_WORDS = 1_000_000
LEAST_BLOCKS = 64  # of each source, so that small sources too are spread over the shards
SHARD_WORDS = 200_000_000
TASKS_PER_SHARD = 16  # that sort and write its rows
SPREAD_NODES = 64  # of the splitting tree, from which on its nodes are dealt out to tasks
SEED = 20


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame) -> DataFrame:
    """(source, source_size, target): shares of all words by weight, none above MOST_TIMES its source's size."""
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weighed = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), (place - 1) % len(WEIGHTS) + 1))
    # Sources meet their limit in the order of size over weight; the first that doesn't sets the share of the rest.
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("source_size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) * MOST_TIMES
    onwards = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = weighed.withColumn("level", (F.sum("source_size").over(everything) - before) / onwards)
    limited = level.withColumn("free", F.col("level") * F.col("weight") < F.col("source_size") * MOST_TIMES)
    shared = F.min(F.when(F.col("free"), F.struct(F.col("source_size") / F.col("weight"), "level"))).over(everything)["level"]
    most = (F.col("source_size") * MOST_TIMES).cast("double")
    return limited.select("source", "source_size", F.least(most, F.coalesce(shared * F.col("weight"), most)).alias("target"))


def hypergeometric(total: Column, own: Column, slots: Column, *name: Column) -> Column:
    """How many of ``own`` marked items are among ``slots`` items drawn from ``total`` without replacement.

    Goes once through all possible counts and keeps each with its share of the probability so far;
    the chances come from a hash of ``name`` and the count.
    """
    least = F.greatest(F.lit(0).cast("bigint"), slots - (total - own))

    def step(state: Column, k: Column) -> Column:
        weight, before = state["weight"], state["sum"]
        together = F.greatest(weight, before) + F.log1p(F.exp(-F.abs(weight - before)))
        chance = (F.pmod(F.xxhash64(F.lit(SEED), *name, k), F.lit(1 << 52)) + 0.5) / float(1 << 52)
        # From the probability of k to that of k + 1; there is no further one where a factor is 0.
        up = F.log(F.greatest((own - k).cast("double") * (slots - k), F.lit(1.0)))
        down = F.log((k + 1).cast("double") * (total - own - slots + k + 1))
        return F.struct((weight + up - down).alias("weight"), together.alias("sum"),
                        F.when(chance < F.exp(weight - together), k).otherwise(state["count"]).alias("count"))

    start = F.struct(F.lit(0.0).alias("weight"), F.lit(-1e300).alias("sum"), least.alias("count"))
    return F.aggregate(F.sequence(least, F.least(own, slots)), start, step)["count"]


def _halved(nodes: DataFrame, level: int) -> DataFrame:
    """Both children of each node (shard, quotas) of the splitting tree."""
    total = F.aggregate("quotas", F.lit(0).cast("bigint"), lambda n, s: n + s["quota"])

    def draw(state: Column, s: Column) -> Column:
        left = hypergeometric(state["total"], s["quota"], state["slots"], F.lit(level), F.col("shard"), s["source"])
        return F.transform(F.array(left), lambda x: F.struct(
            (state["total"] - s["quota"]).alias("total"), (state["slots"] - x).alias("slots"), F.concat(state["left"], F.array(x)).alias("left")))[0]

    def side(of: Callable[[Column, Column], Column]) -> Column:
        return F.zip_with("quotas", "left", lambda s, x: F.struct(s["source"].alias("source"), of(s["quota"], x).alias("quota")))

    start = F.struct(total.alias("total"), F.floor(total / 2).alias("slots"), F.array().cast("array<bigint>").alias("left"))
    children = F.array(F.struct((2 * F.col("shard")).alias("shard"), side(lambda quota, x: x).alias("quotas")),
                       F.struct((2 * F.col("shard") + 1).alias("shard"), side(lambda quota, x: quota - x).alias("quotas")))
    return nodes.withColumn("left", F.aggregate("quotas", start, draw)["left"]).select(F.explode(children).alias("node")).select("node.*")


def shard_quotas(quotas: DataFrame, shards: int) -> DataFrame:
    """(shard, source, quota) for (source, quota): blocks of each source for every shard, a power of two of them."""
    all_sources = F.array_sort(F.collect_list(F.struct("source", F.col("quota").cast("bigint").alias("quota"))))
    nodes, level = quotas.agg(all_sources.alias("quotas")).select(F.lit(0).alias("shard"), "quotas"), 1
    while level < shards:
        nodes, level = _halved(nodes, level), 2 * level
        if level == SPREAD_NODES:
            nodes = nodes.repartition(SPREAD_NODES, "shard")
    return nodes.select("shard", F.inline("quotas"))


def drawn_blocks(blocks: DataFrame, shards: int) -> DataFrame:
    """(source, block, room, whole, shards) for blocks of (source, block, words, source_size, target).

    The mixture takes a block's first ``room`` words in the last of its passes and all of them in
    the ``whole`` passes before; ``shards`` has a number for each pass.
    """
    by_source = Window.partitionBy("source")
    at_random = by_source.orderBy(F.xxhash64(F.lit(SEED), "block"), "block")
    rows = (blocks.withColumn("whole", F.floor(F.col("target") / F.greatest("source_size", F.lit(1))))
            .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
            .withColumn("room", F.col("rest") - (F.sum("words").over(at_random) - F.col("words"))))
    times = F.col("whole") + F.when(F.col("room") > 0, 1).otherwise(0)
    passes = F.array(*map(F.lit, range(1, MOST_TIMES + 1)))
    permuted = by_source.orderBy(F.xxhash64(F.lit(SEED + 1), "block", "turn"), "block", "turn")
    rows = rows.withColumn("turn", F.explode(F.filter(passes, lambda k: k <= times))).withColumn("place", F.row_number().over(permuted).cast("bigint"))
    quotas = shard_quotas(rows.groupBy("source").agg(F.count("*").alias("quota")), shards).filter("quota > 0")
    upto = F.sum("quota").over(by_source.orderBy("shard"))
    places = quotas.withColumn("upto", upto).select(F.col("source").alias("of"), "shard", F.explode(F.sequence(F.col("upto") - F.col("quota") + 1, "upto")).alias("at"))
    taken = rows.join(places, F.col("source").eqNullSafe(F.col("of")) & (F.col("place") == F.col("at")))
    return taken.groupBy("source", "block").agg(
        F.max("room").alias("room"), F.max("whole").alias("whole"),
        F.transform(F.array_sort(F.collect_list(F.struct("turn", "shard"))), lambda x: x["shard"]).alias("shards"))


def draws(docs: DataFrame) -> DataFrame:
    """A row per document: doc_id, text_key, size, source_size, target, and the shards that take it, once for each time."""
    sizes = stored(docs.select("doc_id", text_key().alias("text_key"), "source", word_count().alias("size")), "sizes")
    targets = stored(source_targets(sizes), "targets")
    total = targets.agg(F.sum("source_size")).first()[0] or 0
    shards = 1 << max(total // SHARD_WORDS, 1).bit_length()
    n_blocks = F.greatest(F.lit(LEAST_BLOCKS), F.ceil(F.col("source_size") / BLOCK_WORDS))
    named = targets.withColumnRenamed("source", "of")
    dealt = (sizes.join(named, F.col("source").eqNullSafe(F.col("of"))).drop("of")
             .withColumn("block", F.pmod(F.xxhash64("doc_id", "text_key"), n_blocks)))
    blocks = dealt.groupBy("source", "block", "source_size", "target").agg(F.sum("size").alias("words"))
    taken = drawn_blocks(blocks, shards).withColumnsRenamed({"source": "of", "block": "part"})
    # Within a block, documents come in the order of a hash; the cut goes to the nearer end of the one it meets.
    order = Window.partitionBy("source", "block").orderBy(F.xxhash64("text_key", "doc_id"), "doc_id", "text_key")
    before = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2
    rows = dealt.withColumn("before", before).join(taken, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("part")), "left")
    times = F.col("whole") + F.when(F.col("before") < F.col("room"), 1).otherwise(0)
    shards_of = F.when((F.col("size") > 0) & F.col("shards").isNotNull(), F.slice("shards", F.lit(1), times.cast("int")))
    return rows.select("doc_id", "text_key", "size", "source_size", "target", F.coalesce(shards_of, F.array().cast("array<int>")).alias("shards"))


def mixture(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the mixture takes, repeated as often as it takes them, with their ``shard``.

    A shard's rows lie in random order, in TASKS_PER_SHARD parts that are random choices of them.
    """
    drawn = (draws(docs).filter(F.size("shards") > 0).select("doc_id", "text_key", "shards")
             .groupBy("doc_id", "text_key").agg(F.collect_list("shards").alias("of_rows")))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), text_key().alias("key"))
    copy = F.row_number().over(Window.partitionBy("id", "key").orderBy(F.lit(0)))
    taken = rows.join(drawn, rows.id.eqNullSafe(drawn.doc_id) & (rows.key == drawn.text_key)).withColumn("copy", copy)
    each = taken.select("row", "key", F.posexplode(F.get("of_rows", F.col("copy") - 1)).alias("turn", "shard"))
    part = F.pmod(F.xxhash64("key", "turn", F.lit(SEED + 1)), F.lit(TASKS_PER_SHARD))
    return each.repartition("shard", part).sortWithinPartitions("shard", F.xxhash64("key", "turn", F.lit(SEED))).select("row.*", "shard")


def mixing_query(spark: SparkSession, folder: str) -> DataFrame:
    """For every document its size in words, its source's size and target, and the words that the mixture takes of it."""
    rows = draws(read_table(spark, folder, "documents"))
    return rows.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "shards")
