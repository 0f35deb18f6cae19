"""Landed API payloads: readable / quarantined split and per-table counters.

A landed row is readable when its body is valid JSON with an object at the top
(``{}`` and ``{"data": null}`` included).  Everything else (cut-off payloads,
arrays, bare strings) goes to quarantine and never stops the other rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions import json as J
from shoplake.operators.spread import spread_rows
from shoplake.sources.tables import read_table

PAYLOAD = "_payload"
LANDED_SOURCES = ("chat_details", "chat_exports")


def read_landed(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Landed table ``name`` of ``base_dir``, spread over the cluster's cores for parsing."""
    return spread_rows(read_table(spark, base_dir, name))


def with_payload(landed: DataFrame) -> DataFrame:
    """Add the parsed body, enclosed in an array (see ``parse_enclosed``), and the readability flag ``_readable``.

    Each body is parsed once.  The parse comes out of a one-row generator (``inline`` of a
    one-element array), which filters on readability cannot be pushed below: pushed down,
    they would parse every body a second time, and do it ahead of any spreading of the rows.
    """
    parsed = landed.select("*", F.inline(F.array(F.struct(J.parse_enclosed(F.col("body")).alias(PAYLOAD)))))
    return parsed.withColumn("_readable", J.encloses_object(F.col("body"), F.col(PAYLOAD)))


def readable(landed: DataFrame) -> DataFrame:
    """Readable rows with their parsed body, enclosed in an array, in ``_payload``."""
    return with_payload(landed).filter("_readable").drop("_readable")


def quarantined(landed: DataFrame, source: str) -> DataFrame:
    """Unreadable rows: source, chat_id, fetched_at, run_id, body as stored."""
    return (
        with_payload(landed).filter(~F.col("_readable"))
        .select(F.lit(source).alias("source"), "chat_id", "fetched_at", "run_id", "body")
    )


def payload_quarantine(details: DataFrame, exports: DataFrame) -> DataFrame:
    return quarantined(details, "chat_details").unionByName(quarantined(exports, "chat_exports"))


def counters(landed: DataFrame, source: str) -> DataFrame:
    """One row: landed rows, readable rows, bad rows, distinct readable chats, distinct runs.

    Distinct counts run as two-level aggregates, so no chat id is gathered in one task.
    """
    flagged = with_payload(landed).select("chat_id", "run_id", "_readable")
    return flagged.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("_readable")).alias("n_readable"),
        F.count_distinct(F.when(F.col("_readable"), F.col("chat_id"))).alias("n_chats"),
        F.count_distinct("run_id").alias("n_runs"),
    ).select(
        F.lit(source).alias("source"), "n_rows", "n_readable",
        (F.col("n_rows") - F.col("n_readable")).alias("n_bad"), "n_chats", "n_runs",
    )


def payload_quarantine_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return payload_quarantine(read_landed(spark, base_dir, "chat_details"), read_landed(spark, base_dir, "chat_exports"))


def run_counters_query(spark: SparkSession, base_dir: str) -> DataFrame:
    parts = [counters(read_landed(spark, base_dir, s), s) for s in LANDED_SOURCES]
    return parts[0].unionByName(parts[1])
