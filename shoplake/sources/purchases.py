"""Raw purchase rows -> typed, de-duplicated purchases, and the quarantine of unreadable dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The three textual forms of a purchase time, all UTC.
DATE_ONLY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
DATE_TIME_Z = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"


def parse_purchase_time(text: Column) -> Column:
    """UTC timestamp of a purchase date text; NULL for NULL, empty, other forms and impossible dates."""
    return (
        F.when(text.rlike(DATE_ONLY), F.try_to_timestamp(text, F.lit("yyyy-MM-dd")))
        .when(text.rlike(DATE_TIME), F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")))
        .when(text.rlike(DATE_TIME_Z), F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss'Z'")))
    )


def transaction_number(transaction_id: Column) -> Column:
    """Transaction id read as a number, the tie-break between purchases at the same instant."""
    return transaction_id.try_cast("decimal(38,0)")


def distinct_transactions(raw: DataFrame) -> DataFrame:
    """One row per transaction_id: landed copies of a purchase count once.

    Copies of a transaction are exact copies of the row, so a plain ``distinct`` over the
    columns is enough: a hash aggregate with map-side combine, so a purchase copied many
    times is collapsed before the shuffle instead of piling into one task.
    """
    return raw.distinct()


def typed_purchases(raw: DataFrame) -> DataFrame:
    """transaction_id, customer_id, product_name as stored, and the parsed UTC transaction_time."""
    return distinct_transactions(raw).select(
        "transaction_id", "customer_id", "product_name",
        parse_purchase_time(F.col("transaction_date")).alias("transaction_time"),
    )


def dated_purchases(raw: DataFrame) -> DataFrame:
    """Typed purchases that have a readable time, with the numeric tie-break ``txn_no``."""
    return (
        typed_purchases(raw)
        .filter(F.col("transaction_time").isNotNull())
        .withColumn("txn_no", transaction_number(F.col("transaction_id")))
    )


def timed_rows(raw: DataFrame) -> DataFrame:
    """customer_id, product_name, parsed time and ``txn_no`` of every landed row with a readable date,
    copies included: a cheap input for sizing work per customer (no de-duplication shuffle)."""
    return (
        raw.select("customer_id", "product_name", parse_purchase_time(F.col("transaction_date")).alias("transaction_time"),
                   transaction_number(F.col("transaction_id")).alias("txn_no"))
        .filter(F.col("transaction_time").isNotNull())
    )


def purchase_quarantine(raw: DataFrame) -> DataFrame:
    """Distinct purchases whose date cannot be read, with reason 'missing' (NULL/empty) or 'invalid'."""
    date = F.col("transaction_date")
    return (
        distinct_transactions(raw)
        .filter(parse_purchase_time(date).isNull())
        .select(
            "transaction_id", "customer_id", "product_name", "transaction_date",
            F.when(date.isNull() | (date == ""), F.lit("missing")).otherwise(F.lit("invalid")).alias("reason"),
        )
    )
