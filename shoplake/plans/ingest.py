"""Incremental chat ingestion runs over landed listings and payloads.

One run for a department: compute the pull window from the tags table's
high-water mark (yesterday's window when that fails), select the department's
closed chats listed in the window, land their raw and flattened payloads as
JSON lines under ``date=<window label>``, merge tags then conversations, and
append one run log row.  A window with no listed chats writes nothing but the
log row.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from shoplake import schemas
from shoplake.plans import chats as C
from shoplake.plans.incremental import DEFAULT_DEPARTMENT, DEFAULT_NOW, Window, closed_in_window, following_window, next_window
from shoplake.plans.merges import ChatStores, merge_conversations, merge_tags, new_stores
from shoplake.sinks.files import write_jsonl
from shoplake.sinks.logs import append_run_log, log_frame
from shoplake.sources.landed import read_landed
from shoplake.sources.tables import read_table

_log = logging.getLogger(__name__)

STATUS = "closed"


def landed_for(landed: DataFrame, ids: DataFrame) -> DataFrame:
    """Landed rows of the listed chats (a semi join; the id list is small and broadcast by AQE)."""
    return landed.join(ids.select("chat_id"), "chat_id", "left_semi")


def land_run(spark: SparkSession, stores: ChatStores, window: Window, run_id: str,
             details: DataFrame, exports: DataFrame) -> str:
    """Raw details, raw exports and flattened conversations as JSON lines under date=<label>."""
    folder = f"{stores.landing}/date={window.label.isoformat()}/run_id={run_id}"
    write_jsonl(details.select("chat_id", "fetched_at", "run_id", "body"), f"{folder}/details")
    write_jsonl(exports.select("chat_id", "fetched_at", "run_id", "body"), f"{folder}/chats")
    write_jsonl(C.flattened_exports(exports).select(*schemas.STAGED_COLUMNS), f"{folder}/transformed")
    return folder


def ingest_run(spark: SparkSession, pages: DataFrame, details: DataFrame, exports: DataFrame,
               stores: ChatStores, department_id: str, window: Window) -> DataFrame:
    """One run for the chats of ``department_id`` in ``window``; returns its run log row (also appended)."""
    started = dt.datetime.now(dt.timezone.utc)
    run_id = f"run-{uuid.uuid4().hex[:12]}"
    listed = closed_in_window(pages, department_id, window.from_time, window.to_time)
    # Checkpointed: the id list drives several writes and must not be recomputed differently.
    listed = listed.checkpoint()
    n = listed.count()
    landing_uri = None
    if n > 0:
        run_details = landed_for(details, listed)
        run_exports = landed_for(exports, listed)
        landing_uri = land_run(spark, stores, window, run_id, run_details, run_exports)
        merge_tags(spark, run_details, stores, run_id)
        merge_conversations(spark, run_exports, stores, run_id)
    row = (started, department_id, STATUS, window.from_time, window.to_time, n, landing_uri, run_id)
    return append_run_log(spark, stores.run_log, [row])


def inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (read_landed(spark, base_dir, "listing_pages"), read_landed(spark, base_dir, "chat_details"),
            read_landed(spark, base_dir, "chat_exports"))


def backfill(spark: SparkSession, pages: DataFrame, details: DataFrame, exports: DataFrame,
             stores: ChatStores, department_id: str, now: dt.datetime) -> DataFrame:
    """Repeat runs, each window after the one before, until a window reaches ``now``.  One log row per run.

    The first window starts at the mark of the tags table.  Windows without chats are logged and passed."""
    end = now.replace(tzinfo=dt.timezone.utc) if now.tzinfo is None else now
    window = next_window(stores.tags.read(spark), now)
    rows = [tuple(ingest_run(spark, pages, details, exports, stores, department_id, window).first())]
    while window.to_time < end:
        window = following_window(window, now)
        rows.append(tuple(ingest_run(spark, pages, details, exports, stores, department_id, window).first()))
    return log_frame(spark, rows, schemas.RUN_LOG)


def all_departments(spark: SparkSession, pages: DataFrame, details: DataFrame, exports: DataFrame,
                    stores: ChatStores, now: dt.datetime) -> DataFrame:
    """One run per department found on the listing pages, in ascending order and over the same window;
    a failing department gets a row with status ``failed`` and does not stop the others."""
    departments = [r[0] for r in pages.select("department_id").distinct().orderBy("department_id").collect()]
    window = next_window(stores.tags.read(spark), now)
    rows = []
    for dept in departments:
        try:
            rows.append(tuple(ingest_run(spark, pages, details, exports, stores, dept, window).first()))
        except Exception as exc:  # keep going with the next department
            _log.error("run for %s failed: %s", dept, exc)
            failed = (dt.datetime.now(dt.timezone.utc), dept, "failed", window.from_time, window.to_time, 0, None, None)
            rows.append(tuple(append_run_log(spark, stores.run_log, [failed]).first()))
    return log_frame(spark, rows, schemas.RUN_LOG)


# ---------------------------------------------------------------- folder readers

def chat_ingest_run_query(spark: SparkSession, base_dir: str, department_id: str = DEFAULT_DEPARTMENT,
                          now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    stores = new_stores(spark, base_dir, "ingest")
    window = next_window(stores.tags.read(spark), now)
    return ingest_run(spark, *inputs(spark, base_dir), stores, department_id, window)


def zero_run_log_query(spark: SparkSession, base_dir: str, department_id: str = DEFAULT_DEPARTMENT,
                       now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """The run's log row when its window lists no closed chats of the department; else no rows.

    Such a run has no use for the stores, so that none are made for it."""
    pages, details, exports = inputs(spark, base_dir)
    window = next_window(read_table(spark, base_dir, "tag_store"), now)
    if not closed_in_window(pages, department_id, window.from_time, window.to_time).isEmpty():
        return log_frame(spark, [], schemas.RUN_LOG)
    stores = new_stores(spark, base_dir, "zero-run", tags=False, conversations=False)
    return ingest_run(spark, pages, details, exports, stores, department_id, window)


def chat_backfill_catchup_query(spark: SparkSession, base_dir: str, department_id: str = "dept-billing",
                                now: dt.datetime = dt.datetime(2025, 1, 3, 12, tzinfo=dt.timezone.utc)) -> DataFrame:
    stores = new_stores(spark, base_dir, "backfill")
    return backfill(spark, *inputs(spark, base_dir), stores, department_id, now)


def all_departments_run_query(spark: SparkSession, base_dir: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    stores = new_stores(spark, base_dir, "all-departments")
    return all_departments(spark, *inputs(spark, base_dir), stores, now)
