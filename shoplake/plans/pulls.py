"""From the chat service's recorded answers to the final tables."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators.spread import spread_rows
from shoplake.plans.incremental import listing_items
from shoplake.plans.ingest import STATUS
from shoplake.plans.merges import ChatStores, merge_conversations, merge_tags, new_stores
from shoplake.session import run_folder
from shoplake.sinks.logs import append_run_log
from shoplake.sources.answers import Landing, land_answers
from shoplake.sources.tables import read_table

BROKEN = "broken"
COUNTS = ("n_listed", "n_details", "n_exports", "n_in_tags", "n_in_conversations")


def write_landing(spark: SparkSession, landing: Landing, folder: str) -> Landing:
    """Write what landed as parquet tables of ``folder`` and read them back, so that later steps see the same rows."""
    def kept(name: str, rows: DataFrame) -> DataFrame:
        rows.write.mode("errorifexists").parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    return Landing(kept("pulls", landing.pulls), kept("listing_pages", landing.listing_pages),
                   kept("chat_details", landing.details), kept("chat_exports", landing.exports))


def ingest_pulls(spark: SparkSession, responses: DataFrame, stores: ChatStores) -> DataFrame:
    """Land all pulls, merge them into both stores, and report per pull what broke and what arrived."""
    started, run_id = dt.datetime.now(dt.timezone.utc), f"pulls-{uuid.uuid4().hex[:12]}"
    landing = write_landing(spark, land_answers(responses), f"{stores.landing}/{run_id}")
    merge_tags(spark, spread_rows(landing.details.drop("pull_id")), stores, run_id)
    merge_conversations(spark, spread_rows(landing.exports.drop("pull_id")), stores, run_id)

    page_pull = landing.listing_pages.select("page_id", "pull_id")
    listed = listing_items(landing.listing_pages).join(page_pull, "page_id").filter("chat_id IS NOT NULL").select("pull_id", "chat_id").distinct()
    for name, table in (("in_tags", stores.tags), ("in_conversations", stores.conversations)):
        held = table.read(spark).select(F.col("chat_id").alias("_id")).filter("_id IS NOT NULL").distinct()
        listed = listed.join(held, F.col("chat_id") == F.col("_id"), "left").withColumnRenamed("_id", name)
    counted = [listed.groupBy("pull_id").agg(F.count("chat_id").alias("n_listed"), F.count("in_tags").alias("n_in_tags"),
                                             F.count("in_conversations").alias("n_in_conversations")),
               landing.details.groupBy("pull_id").agg(F.count(F.lit(1)).alias("n_details")),
               landing.exports.groupBy("pull_id").agg(F.count(F.lit(1)).alias("n_exports"))]
    report = landing.pulls
    for counts in counted:
        report = report.join(counts, "pull_id", "left")
    report = report.select("pull_id", "department_id", "missing_page", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in COUNTS),
                           "n_failed_attempts").checkpoint()
    # One row for each pull, of which a department has a few a day.
    append_run_log(spark, stores.run_log, [(started, r.department_id, STATUS if r.missing_page is None else BROKEN, None, None, r.n_listed,
                                            f"{stores.landing}/{run_id}", f"{run_id}/{r.pull_id}") for r in report.collect()])
    return report


# ---------------------------------------------------------------- folder readers

def live_api_ingest_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every payload that lands from the recorded answers: its kind, pull and chat (NULL for a listing page), time and body."""
    landing = write_landing(spark, land_answers(read_table(spark, base_dir, "api_responses")), run_folder(spark, "answers"))
    pages = landing.listing_pages.select(F.lit("listing_pages").alias("landed_as"), "pull_id", F.lit(None).cast("string").alias("chat_id"), "fetched_at", "body")
    payloads = [rows.select(F.lit(name).alias("landed_as"), "pull_id", "chat_id", "fetched_at", "body")
                for name, rows in (("chat_details", landing.details), ("chat_exports", landing.exports))]
    return pages.union(payloads[0]).union(payloads[1])


def api_pull_run_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest_pulls(spark, read_table(spark, base_dir, "api_responses"), new_stores(spark, base_dir, "pulls"))
