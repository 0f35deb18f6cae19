"""Incremental pull windows: high-water mark, next window, yesterday's window, listings in a window."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions import json as J
from shoplake.functions.timefmt import LOCAL_TZ, local_date
from shoplake.sources.landed import PAYLOAD, read_landed
from shoplake.sources.tables import read_table


def _one_ms() -> Column:
    return F.expr("INTERVAL 0.001 SECOND")


def instant(now: dt.datetime) -> Column:
    if now.tzinfo is None:
        now = now.replace(tzinfo=dt.timezone.utc)
    return F.lit(now).cast("timestamp")


def high_water_mark(tags: DataFrame, now: dt.datetime) -> DataFrame:
    """One row: the greatest non-NULL start_time of the tags table, else ``now`` minus 24 hours."""
    return tags.agg(
        F.coalesce(F.max("start_time"), instant(now) - F.expr("INTERVAL 24 HOURS")).alias("last_start_time")
    )


def incremental_window(tags: DataFrame, now: dt.datetime, tz: str = LOCAL_TZ) -> DataFrame:
    """One row: from_time = mark + 1 ms, to_time = min(from_time + 1 day - 1 ms, now), both in epoch
    ms as well, and label = the local date of from_time."""
    frm = F.col("last_start_time") + _one_ms()
    to = F.least(frm + F.expr("INTERVAL 1 DAY") - _one_ms(), instant(now))
    return high_water_mark(tags, now).select(frm.alias("from_time"), to.alias("to_time")).select(
        "from_time", "to_time",
        F.unix_millis("from_time").alias("from_ms"), F.unix_millis("to_time").alias("to_ms"),
        local_date(F.col("from_time"), tz).alias("label"),
    )


@dataclass(frozen=True)
class Window:
    from_time: dt.datetime
    to_time: dt.datetime
    label: dt.date

    @property
    def from_ms(self) -> int:
        return _epoch_ms(self.from_time)

    @property
    def to_ms(self) -> int:
        return _epoch_ms(self.to_time)


def _epoch_ms(t: dt.datetime) -> int:
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return int((t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(milliseconds=1))


def yesterday_window(now: dt.datetime, tz: str = LOCAL_TZ) -> Window:
    """Yesterday in local time, [00:00:00.000, 23:59:59.999], as UTC instants; label = that day."""
    if now.tzinfo is None:
        now = now.replace(tzinfo=dt.timezone.utc)
    local_today = now.astimezone(ZoneInfo(tz)).date()
    day = local_today - dt.timedelta(days=1)
    start = dt.datetime.combine(day, dt.time(0), tzinfo=ZoneInfo(tz)).astimezone(dt.timezone.utc)
    end = start + dt.timedelta(days=1) - dt.timedelta(milliseconds=1)
    return Window(start, end, day)


def next_window(tags: DataFrame, now: dt.datetime, tz: str = LOCAL_TZ) -> Window:
    """The incremental window as Python values (one row); falls back to yesterday when it fails."""
    try:
        # As numbers: collected timestamps would be in the time zone of this machine.
        row = incremental_window(tags, now, tz).select(F.unix_micros("from_time"), F.unix_micros("to_time"), "label").first()
        return Window(_from_micros(row[0]), _from_micros(row[1]), row["label"])
    except Exception:  # an unreadable mark must not stop the daily run
        return yesterday_window(now, tz)


def following_window(window: Window, now: dt.datetime, tz: str = LOCAL_TZ) -> Window:
    """The window that starts 1 ms after ``window`` ends, a day long or up to ``now``."""
    now = now.replace(tzinfo=dt.timezone.utc) if now.tzinfo is None else now
    start = window.to_time + dt.timedelta(milliseconds=1)
    end = min(start + dt.timedelta(days=1) - dt.timedelta(milliseconds=1), now)
    return Window(start, end, start.astimezone(ZoneInfo(tz)).date())


def _from_micros(n: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=n)


# ------------------------------------------------------------------ listings

# What is read of a listing page's items.
LISTING_ITEMS = "array<struct<id: string, status: string, start_time: variant>>"


def listing_items(pages: DataFrame) -> DataFrame:
    """One row per listing item: page_id, department_id, id (text), status, start_time (epoch ms)."""
    parsed, payload = pages.withColumn(PAYLOAD, J.parse_enclosed(F.col("body"))), F.col(PAYLOAD)
    items = F.when(J.is_alone(payload), F.try_variant_get(payload, f"{J.ENCLOSED}.data", LISTING_ITEMS))
    exploded = parsed.select("page_id", "department_id", F.explode(items).alias("_item"))

    def to_timestamp(ms: Column) -> Column:
        return F.when(ms.between(-62_135_596_800_000, 253_402_300_799_999), F.timestamp_millis(ms))

    return exploded.select(
        "page_id", "department_id",
        F.col("_item.id").alias("chat_id"),
        F.col("_item.status").alias("status"),
        J.let(J.coerce_integer(F.col("_item.start_time")), to_timestamp).alias("start_time"),
    )


def listed_chat_ids(pages: DataFrame) -> DataFrame:
    """Distinct listed ids with their number of listings and the department of their first page."""
    return (
        listing_items(pages).filter(F.col("chat_id").isNotNull())
        .groupBy("chat_id")
        .agg(F.count(F.lit(1)).alias("n_listings"), F.min_by("department_id", "page_id").alias("department_id"))
    )


def closed_items(pages: DataFrame) -> DataFrame:
    """Listing items of closed chats that have an id and a start time."""
    return listing_items(pages).filter((F.col("status") == "closed") & F.col("chat_id").isNotNull() & F.col("start_time").isNotNull())


def closed_in_window(pages: DataFrame, department_id: str, from_time: dt.datetime,
                     to_time: dt.datetime) -> DataFrame:
    """Closed listed chats of one department whose start lies in [from_time, to_time], with their
    earliest listed start.  The department filter reaches the page scan."""
    items = closed_items(pages.filter(F.col("department_id") == department_id))
    return (
        items.filter(F.col("start_time").between(instant(from_time), instant(to_time)))
        .groupBy("chat_id").agg(F.min("start_time").alias("start_time"))
    )


def listed_chats_per_day(pages: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    return (
        closed_items(pages).withColumn("day", local_date(F.col("start_time"), tz))
        .groupBy("department_id", "day")
        .agg(F.count_distinct("chat_id").alias("n_chats"), F.count(F.lit(1)).alias("n_items"))
    )


# ---------------------------------------------------------------- folder readers

# Default instant for the window queries: the day after the last chat of the landed period.
DEFAULT_NOW = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
DEFAULT_DEPARTMENT = "dept-sales"


def high_water_mark_query(spark: SparkSession, base_dir: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    return high_water_mark(read_table(spark, base_dir, "tag_store"), now)


def incremental_window_query(spark: SparkSession, base_dir: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    return incremental_window(read_table(spark, base_dir, "tag_store"), now)


def listed_chat_ids_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return listed_chat_ids(read_landed(spark, base_dir, "listing_pages"))


def listed_chats_per_day_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return listed_chats_per_day(read_landed(spark, base_dir, "listing_pages"))


def closed_window_listing_query(
    spark: SparkSession, base_dir: str, department_id: str = DEFAULT_DEPARTMENT,
    from_time: dt.datetime = dt.datetime(2024, 11, 1, tzinfo=dt.timezone.utc),
    to_time: dt.datetime = dt.datetime(2024, 11, 30, 23, 59, 59, 999000, tzinfo=dt.timezone.utc),
) -> DataFrame:
    return closed_in_window(read_landed(spark, base_dir, "listing_pages"), department_id, from_time, to_time)
