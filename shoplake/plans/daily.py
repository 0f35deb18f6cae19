"""Daily jobs over the chat stores: the full refresh, yesterday's chats, and chats that earlier runs missed."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.plans.incremental import closed_items, instant, next_window, yesterday_window
from shoplake.plans.ingest import STATUS, inputs, landed_for
from shoplake.plans.merges import ChatStores, MergeReport, merge_conversations, merge_tags, new_stores
from shoplake.sinks.logs import append_run_log
from shoplake.sinks.store import DayTable
from shoplake.sources.landed import read_landed

RETENTION_DAYS = 30
NOON = dt.datetime(2024, 12, 31, 12, tzinfo=dt.timezone.utc)


def _per_day(spark: SparkSession, table: DayTable, label: str, merged: MergeReport) -> DataFrame:
    """Rows, chats and rows that a merge added or replaced, for each day of a store."""
    refreshed = merged.chats.select(F.col("chat_id").alias("_id"))
    rows = table.read(spark).select("chat_id", F.col(table.day_col).alias("day"))
    return (rows.join(refreshed, F.col("chat_id") == F.col("_id"), "left").groupBy("day")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("chat_id").alias("n_chats"), F.count("_id").alias("n_refreshed"))
            .select(F.lit(label).alias("store"), "day", "n_rows", "n_chats", "n_refreshed"))


def refresh_stores(spark: SparkSession, details: DataFrame, exports: DataFrame, stores: ChatStores, today: dt.date,
                   keep_days: int = RETENTION_DAYS) -> DataFrame:
    """Merge landed payloads into both stores, drop days older than ``keep_days``, and report what each day holds."""
    started, run_id = dt.datetime.now(dt.timezone.utc), f"refresh-{uuid.uuid4().hex[:12]}"
    tags = merge_tags(spark, details, stores, run_id)
    conversations = merge_conversations(spark, exports, stores, run_id)
    for table in (stores.tags, stores.conversations):
        table.drop_days_before(spark, today - dt.timedelta(days=keep_days))
    append_run_log(spark, stores.run_log, [(started, None, STATUS, None, None, conversations.staged, None, run_id)])
    return _per_day(spark, stores.tags, "tag_store", tags).union(_per_day(spark, stores.conversations, "conversation_store", conversations))


def ingest_yesterday(spark: SparkSession, pages: DataFrame, details: DataFrame, exports: DataFrame, stores: ChatStores,
                     now: dt.datetime) -> DataFrame:
    """Merge the closed chats of yesterday, in local time, for all departments at once; one row per department.

    The window depends on the clock alone, so that a run can do without the mark of the tags table."""
    started, run_id, window = dt.datetime.now(dt.timezone.utc), f"yesterday-{uuid.uuid4().hex[:12]}", yesterday_window(now)
    in_window = F.col("start_time").between(instant(window.from_time), instant(window.to_time))
    # Checkpointed: the ids drive both merges and the report.
    listed = closed_items(pages).filter(in_window).select("department_id", "chat_id").distinct().checkpoint()
    counts = listed
    if listed.isEmpty():
        counts = counts.withColumns({"details": F.lit(None), "exports": F.lit(None)})
    else:
        ids = listed.select("chat_id").distinct()
        merged = {"details": merge_tags(spark, landed_for(details, ids), stores, run_id),
                  "exports": merge_conversations(spark, landed_for(exports, ids), stores, run_id)}
        for name, report in merged.items():
            counts = counts.join(report.landed.withColumn(name, F.lit(1)), "chat_id", "left")
    per_department = counts.groupBy(F.col("department_id").alias("_id")).agg(
        F.count(F.lit(1)).alias("n"), F.count("details").alias("d"), F.count("exports").alias("e"))
    departments = pages.select("department_id").distinct().join(per_department, F.col("department_id").eqNullSafe(F.col("_id")), "left")
    number = {c: F.coalesce(c, F.lit(0)).cast("bigint") for c in "nde"}
    report = departments.select(
        "department_id", F.lit(window.label).alias("label"), instant(window.from_time).alias("from_time"), instant(window.to_time).alias("to_time"),
        F.lit(window.from_ms).cast("bigint").alias("from_ms"), F.lit(window.to_ms).cast("bigint").alias("to_ms"),
        number["n"].alias("num_conversations"), number["d"].alias("n_details"), number["e"].alias("n_exports")).checkpoint()
    append_run_log(spark, stores.run_log, [(started, r.department_id, STATUS, window.from_time, window.to_time, r.num_conversations, None, run_id)
                                           for r in report.collect()])
    return report


def _held(ids: DataFrame, prefix: str, stores: ChatStores) -> DataFrame:
    """``ids`` with whether each store has a row of the chat."""
    spark = ids.sparkSession
    for name, table in (("tags", stores.tags), ("conversation", stores.conversations)):
        stored = table.read(spark).select(F.col("chat_id").alias("_id")).filter("_id IS NOT NULL").distinct()
        ids = ids.join(stored, F.col("chat_id") == F.col("_id"), "left").withColumn(f"{prefix}_{name}", F.col("_id").isNotNull()).drop("_id")
    return ids


def recover_missed(spark: SparkSession, pages: DataFrame, details: DataFrame, exports: DataFrame, stores: ChatStores,
                   now: dt.datetime) -> DataFrame:
    """Merge what has landed of closed chats that lie before the next window and that a store lacks.

    No later run would list them: the window only moves forward.  One row for each, with what the stores
    had and have of it; those still without a row in a store have never landed there in readable form."""
    started, run_id = dt.datetime.now(dt.timezone.utc), f"recovery-{uuid.uuid4().hex[:12]}"
    window = next_window(stores.tags.read(spark), now)
    passed = closed_items(pages).groupBy("chat_id").agg(F.min("start_time").alias("start_time")).filter(
        F.col("start_time") < instant(window.from_time))
    # Checkpointed before the merges change the stores.
    missed = _held(passed, "had", stores).filter("NOT (had_tags AND had_conversation)").checkpoint()
    n = missed.count()
    if n:
        merge_tags(spark, landed_for(details, missed), stores, run_id)
        merge_conversations(spark, landed_for(exports, missed), stores, run_id)
    append_run_log(spark, stores.run_log, [(started, None, STATUS, None, window.from_time, n, None, run_id)])
    return _held(missed, "has", stores)


# ---------------------------------------------------------------- folder readers

def daily_store_refresh_query(spark: SparkSession, base_dir: str, today: dt.date = NOON.date()) -> DataFrame:
    stores = new_stores(spark, base_dir, "daily-refresh")
    return refresh_stores(spark, read_landed(spark, base_dir, "chat_details"), read_landed(spark, base_dir, "chat_exports"), stores, today)


def yesterday_ingest_run_query(spark: SparkSession, base_dir: str, now: dt.datetime = NOON) -> DataFrame:
    return ingest_yesterday(spark, *inputs(spark, base_dir), new_stores(spark, base_dir, "yesterday"), now)


def missed_chats_recovery_query(spark: SparkSession, base_dir: str, now: dt.datetime = NOON) -> DataFrame:
    return recover_missed(spark, *inputs(spark, base_dir), new_stores(spark, base_dir, "missed-chats"), now)
