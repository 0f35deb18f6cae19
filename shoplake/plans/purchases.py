"""Purchase analysis: sequences, exclusivity, first purchase, revenue ranking and gaps.

Every function here takes DataFrames and returns a DataFrame; the ``*_query``
wrappers at the end read the tables of a data folder.  Purchases arrive as raw
text rows (see ``shoplake.sources.purchases``): copies of a transaction count
once, and analyses that depend on time order skip rows with unreadable dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.operators.joins import checked_broadcast
from shoplake.operators.sequence import DEFAULT_ROWS_PER_CHUNK, first_in_order, next_in_order
from shoplake.operators.ranking import top_n_per_group
from shoplake.sources.purchases import (
    dated_purchases,
    distinct_transactions,
    purchase_quarantine,
    timed_rows,
    typed_purchases,
)
from shoplake import schemas
from shoplake.session import run_folder
from shoplake.sources.tables import read_source, read_table

# The two products whose purchase sequence the pair analyses follow.
PRODUCT_A = "Lumo Phone"
PRODUCT_B = "Lumo Buds"

# Fixed catalogue ids of purchase names, matched on the lower-cased, untrimmed name.
NAME_TO_PRODUCT_ID = {"lumo phone": 5, "lumo buds": 6, "lumo book": 7, "lumo slate": 8}

SHOPPER_COLUMNS = ("customer_id", "customer_name", "location")


def with_shoppers(result: DataFrame, shoppers: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Inner join on customer_id: every shoppers row of an id gives one row, unknown ids drop."""
    return result.join(shoppers.select(*SHOPPER_COLUMNS), "customer_id").select(*SHOPPER_COLUMNS, *extra)


def next_item_per_purchase(raw: DataFrame, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Every dated purchase with the name and time of the same customer's following purchase."""
    seq = next_in_order(
        dated_purchases(raw), "customer_id", "transaction_time", "txn_no", ["product_name"],
        rows_per_chunk=rows_per_chunk, stats_from=timed_rows(raw),
    )
    return seq.select(
        "transaction_id", "customer_id", "product_name", "transaction_time",
        "next_product_name", "next_transaction_time",
    )


def next_item_after(raw: DataFrame, shoppers: DataFrame, item_a: str = PRODUCT_A, item_b: str = PRODUCT_B,
                    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Shoppers whose purchase right after an ``item_a`` purchase was ``item_b`` (exact names),
    one row per occurrence and shoppers row."""
    seq = next_item_per_purchase(raw, rows_per_chunk)
    hits = seq.filter((F.col("product_name") == item_a) & (F.col("next_product_name") == item_b))
    return with_shoppers(hits.select("customer_id"), shoppers)


def only_items(raw: DataFrame, shoppers: DataFrame, item_a: str = PRODUCT_A, item_b: str = PRODUCT_B) -> DataFrame:
    """Shoppers whose distinct non-NULL purchased names are exactly {item_a, item_b}.

    Three boolean aggregates per customer keep a constant-size buffer and combine map-side;
    copies of a purchase cannot change a set, so no de-duplication shuffle is needed.
    """
    name = F.col("product_name")
    buyers = (
        raw.filter(name.isNotNull())
        .groupBy("customer_id")
        .agg(
            F.bool_or(name == item_a).alias("has_a"),
            F.bool_or(name == item_b).alias("has_b"),
            F.bool_and(name.isin(item_a, item_b)).alias("only_ab"),
        )
        .filter("has_a AND has_b AND only_ab")
        .select("customer_id")
    )
    return with_shoppers(buyers, shoppers)


def first_purchase_per_customer(raw: DataFrame) -> DataFrame:
    """Each customer's first dated purchase (time, then transaction number) and purchase count."""
    return first_in_order(
        dated_purchases(raw), "customer_id", "transaction_time", "txn_no",
        ["transaction_id", "product_name"], count_as="n_purchases",
    ).select("customer_id", "transaction_id", "product_name", "transaction_time", "n_purchases")


def items_after_first(raw: DataFrame, shoppers: DataFrame) -> DataFrame:
    """First product of each customer and the sorted distinct names bought after that purchase.

    Two aggregation levels and no join: per (customer, name) the number of purchases and the
    earliest one; then per customer the first purchase is the name group with the earliest
    purchase, and a name belongs to the later set when it was bought more than once, or once
    but not as the first purchase.  The per-customer list holds one entry per distinct name.
    """
    order = F.struct("transaction_time", "txn_no")
    per_name = (
        dated_purchases(raw)
        .groupBy("customer_id", "product_name")
        .agg(F.count(F.lit(1)).alias("n"), F.min(order).alias("earliest"))
    )
    per_customer = (
        per_name.groupBy("customer_id")
        .agg(
            F.min_by("product_name", "earliest").alias("first_product"),
            F.min("earliest").alias("first_order"),
            F.sum("n").alias("n_purchases"),
            F.collect_list(F.struct("product_name", "n", "earliest")).alias("names"),
        )
        .filter(F.col("n_purchases") > 1)
    )
    later = F.filter(
        "names",
        lambda x: x["product_name"].isNotNull() & ((x["n"] > 1) | (x["earliest"] != F.col("first_order"))),
    )
    result = per_customer.select(
        "customer_id", "first_product",
        F.sort_array(F.transform(later, lambda x: x["product_name"])).alias("products_after_first_purchase"),
    )
    return with_shoppers(result, shoppers, ("first_product", "products_after_first_purchase"))


def distinct_items_per_customer(raw: DataFrame) -> DataFrame:
    """Sorted distinct non-NULL product names per customer (copies and dates do not matter)."""
    return (
        raw.groupBy("customer_id")
        .agg(F.sort_array(F.collect_set("product_name")).alias("items"))
        .select("customer_id", "items", F.size("items").cast("long").alias("n_items"))
    )


def products_bought_together(raw: DataFrame, rows_per_part: int = 1000) -> DataFrame:
    """For every two products, how many customers bought both, and their share of each product's customers.

    Names compare in lower case without outer spaces.  A customer's distinct products are paired in parts of
    ``rows_per_part``, so that the pairs of an account that buys everything are made by many tasks.
    """
    name = F.lower(F.trim("product_name"))
    bought = raw.select("customer_id", name.alias("product")).filter("product <> ''").distinct()
    sized = bought.withColumn("parts", F.ceil(F.count(F.lit(1)).over(Window.partitionBy("customer_id")) / F.lit(rows_per_part)).cast("int"))
    a = sized.select("customer_id", F.col("product").alias("product_a"), F.pmod(F.xxhash64("product"), "parts").cast("int").alias("part"))
    b = sized.select("customer_id", F.col("product").alias("product_b"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    pairs = a.join(b, ["customer_id", "part"]).filter("product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("n_customers"))
    buyers = bought.groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    for side in "ab":
        pairs = pairs.join(buyers.select(F.col("product").alias(f"product_{side}"), F.col("n").alias(f"n_{side}")), f"product_{side}")
    return pairs.select("product_a", "product_b", "n_customers", *((F.col("n_customers") / F.col(f"n_{s}")).alias(f"share_of_{s}") for s in "ab"))


def return_after_first_product(raw: DataFrame) -> DataFrame:
    """By the product that customers bought first: how many came back on a later day, and after how many days.

    A customer's first day is found before the first later one, both by aggregates that combine before they shuffle."""
    first = first_purchase_per_customer(raw).select("customer_id", F.lower(F.trim("product_name")).alias("first_product"),
                                                    F.to_date("transaction_time").alias("first_day"))
    days = timed_rows(raw).select("customer_id", F.to_date("transaction_time").alias("day")).distinct()
    again = days.join(first, "customer_id").filter("day > first_day").groupBy("customer_id").agg(F.min("day").alias("next_day"))
    gap = F.date_diff("next_day", "first_day")
    return first.join(again, "customer_id", "left").groupBy("first_product").agg(
        F.count(F.lit(1)).alias("n_customers"), F.count("next_day").alias("n_returned"), F.avg(gap).alias("avg_days_to_return"))


def catalogue_lookup(spark: SparkSession, products: DataFrame) -> DataFrame:
    """lower-case purchase name -> (product_id, category, price), from the fixed id mapping."""
    mapping = spark.createDataFrame(list(NAME_TO_PRODUCT_ID.items()), "name_key string, product_id long")
    return mapping.join(checked_broadcast(products.select("product_id", "category", "price")), "product_id")


def mapped_purchases(raw: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct purchases whose lower-cased name maps to a catalogue id, with category and price.

    The mapping join (a handful of rows, broadcast) runs before the de-duplication, so only
    mapped purchases are shuffled.
    """
    lookup = checked_broadcast(catalogue_lookup(raw.sparkSession, products))
    mapped = raw.join(lookup, F.lower(F.col("product_name")) == F.col("name_key")).select(
        "transaction_id", "customer_id", "product_name", "product_id", "category", "price")
    return distinct_transactions(mapped)


def revenue_by_product(raw: DataFrame, products: DataFrame) -> DataFrame:
    """Exact list-price revenue and purchase count per (purchase name as written, category)."""
    return (
        mapped_purchases(raw, products)
        .groupBy("product_name", "category")
        .agg(F.sum("price").alias("total_revenue"), F.count(F.lit(1)).alias("n_purchases"))
    )


def top3_revenue(raw: DataFrame, products: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` products with the highest revenue per category; ties by name ascending."""
    ranked = top_n_per_group(
        revenue_by_product(raw, products), ["category"],
        [F.col("total_revenue").desc(), F.col("product_name").asc()], n,
    )
    return ranked.select("category", "product_name", "total_revenue")


def pair_gaps(raw: DataFrame, item_a: str = PRODUCT_A, item_b: str = PRODUCT_B,
              rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Among a customer's A and B purchases only (names compared lower-cased), every A purchase
    directly followed by a B purchase, with the whole seconds between them."""
    a, b = item_a.lower(), item_b.lower()
    ab = dated_purchases(raw).filter(F.lower("product_name").isin(a, b))
    seq = next_in_order(ab, "customer_id", "transaction_time", "txn_no", ["transaction_id", "product_name"],
                        rows_per_chunk=rows_per_chunk,
                        stats_from=timed_rows(raw).filter(F.lower("product_name").isin(a, b)))
    pairs = seq.filter((F.lower("product_name") == a) & (F.lower("next_product_name") == b))
    return pairs.select(
        "customer_id",
        F.col("transaction_id").alias("a_transaction_id"),
        F.col("next_transaction_id").alias("b_transaction_id"),
        (F.unix_timestamp("next_transaction_time") - F.unix_timestamp("transaction_time")).alias("gap_secs"),
    )


def avg_gap_between(raw: DataFrame, shoppers: DataFrame, item_a: str = PRODUCT_A, item_b: str = PRODUCT_B,
                    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Per customer the mean gap from A to the next B, in seconds and in days (2 decimals, half up)."""
    avg = (
        pair_gaps(raw, item_a, item_b, rows_per_chunk)
        .groupBy("customer_id")
        .agg(F.avg(F.col("gap_secs").cast("double")).alias("avg_secs_between_purchase"))
        .withColumn("avg_days_between_purchase", F.round(F.col("avg_secs_between_purchase") / 86400.0, 2))
    )
    return with_shoppers(avg, shoppers, ("avg_secs_between_purchase", "avg_days_between_purchase"))


# ---------------------------------------------------------------- folder readers

def _purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "purchases")


def _shoppers(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "shoppers")


def products_bought_together_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return products_bought_together(_purchases(spark, base_dir))


def return_after_first_product_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return return_after_first_product(_purchases(spark, base_dir))


def _products(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "products")


def next_item_per_purchase_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return next_item_per_purchase(_purchases(spark, base_dir))


def first_purchase_per_customer_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return first_purchase_per_customer(_purchases(spark, base_dir))


def distinct_items_per_customer_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return distinct_items_per_customer(_purchases(spark, base_dir))


def phone_buds_pairs_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return pair_gaps(_purchases(spark, base_dir))


def revenue_by_product_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue_by_product(_purchases(spark, base_dir), _products(spark, base_dir))


def product_id_mapping_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return mapped_purchases(_purchases(spark, base_dir), _products(spark, base_dir))


def typed_purchases_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return typed_purchases(_purchases(spark, base_dir))


def purchase_quarantine_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return purchase_quarantine(_purchases(spark, base_dir))


def csv_purchases_roundtrip_query(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Raw purchases exported as CSV text files (header row) and read back with the all-text
    schema, then typed: the text-file path of the purchase workflows.  White space is kept on
    write so names with trailing or double spaces survive."""
    folder = folder or f"{run_folder(spark, 'purchases-csv')}/purchases"
    (_purchases(spark, base_dir).write.mode("overwrite").option("header", "true")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(folder))
    raw = read_source(spark, "csv", folder, schema=schemas.PURCHASES_RAW)
    return typed_purchases(raw)
