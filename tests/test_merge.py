"""Keep-latest, keyed upsert and the day-partitioned store on invented rows."""

from __future__ import annotations

import dataclasses
import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplake.operators.latest import keep_latest
from shoplake.operators.upsert import upsert
from shoplake.session import run_folder
from shoplake.sinks.store import DayTable, path_exists
from pyspark.sql import types as T

D = dt.datetime


def test_keep_latest_nulls_last_then_later_start(spark):
    rows = [("a", None, D(2024, 1, 1), "x"), ("a", D(2024, 1, 2), D(2024, 1, 1), "y"),
            ("b", D(2024, 1, 5), D(2024, 1, 1), "p"), ("b", D(2024, 1, 5), D(2024, 1, 2), "q"),
            ("c", None, None, "m"), ("c", None, None, "n")]
    df = spark.createDataFrame(rows, "k string, end_t timestamp, start_t timestamp, body string")
    got = {r.k: r.body for r in keep_latest(df, "k", [F.col("end_t"), F.col("start_t"), F.col("body")]).collect()}
    assert got == {"a": "y", "b": "q", "c": "n"}


def test_keep_latest_returns_only_the_named_columns(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 2, "y"), ("b", 1, "z")], "k string, at int, body string")
    latest = keep_latest(df, "k", [F.col("at"), F.col("body")], ["k", "at"])
    assert latest.columns == ["k", "at"]
    assert sorted(map(tuple, latest.collect())) == [("a", 2), ("b", 1)]


def test_upsert_replaces_keeps_inserts(spark):
    target = spark.createDataFrame([("1", "old"), ("2", "keep"), (None, "nullkey")], "k string, v string")
    delta = spark.createDataFrame([("1", "new"), ("3", "ins"), (None, "nulldelta")], "k string, v string")
    got = sorted(map(tuple, upsert(target, delta, "k").collect()), key=repr)
    assert got == sorted([("1", "new"), ("2", "keep"), (None, "nullkey"), ("3", "ins"), (None, "nulldelta")], key=repr)
    once = upsert(target, delta.filter("k IS NOT NULL"), "k")
    twice = upsert(once, delta.filter("k IS NOT NULL"), "k")
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("t", T.TimestampType()),
                       T.StructField("v", T.StringType())])


def _table(spark, label):
    root = run_folder(spark, label)
    return DayTable("store", root, f"t_{label.replace('-', '_')}", SCHEMA, "t", "day", "k"), root


def test_store_merge_moves_a_chat_to_its_new_day(spark):
    table, root = _table(spark, "store-move")
    initial = spark.createDataFrame(
        [("1", D(2024, 1, 1, 10), "a"), ("2", D(2024, 1, 2, 10), "b"), ("3", D(2024, 1, 2, 11), "c"),
         ("4", None, "d")], SCHEMA)
    table.create_if_missing(spark, initial)
    delta = spark.createDataFrame([("1", D(2024, 1, 3, 9), "a2"), ("5", None, "e")], SCHEMA)
    table.merge(spark, delta, f"{root}/scratch1")
    got = sorted(map(tuple, table.read(spark).collect()), key=repr)
    assert got == sorted([("1", D(2024, 1, 3, 9), "a2", dt.date(2024, 1, 3)),
                          ("2", D(2024, 1, 2, 10), "b", dt.date(2024, 1, 2)),
                          ("3", D(2024, 1, 2, 11), "c", dt.date(2024, 1, 2)),
                          ("4", None, "d", None), ("5", None, "e", None)], key=repr)
    # The same merge again changes nothing.
    table.merge(spark, delta, f"{root}/scratch2")
    assert sorted(map(tuple, table.read(spark).collect()), key=repr) == got
    assert spark.read.table(table.table).count() == 5


def test_store_dated_read_and_retention(spark):
    table, root = _table(spark, "store-retention")
    initial = spark.createDataFrame(
        [("1", D(2024, 1, 1, 10), "a"), ("2", D(2024, 1, 20, 10), "b"), ("3", None, "c")], SCHEMA)
    table.create_if_missing(spark, initial)
    with pytest.raises(ValueError):
        table.read_days(spark, None, None)
    assert [r.k for r in table.read_days(spark, dt.date(2024, 1, 10), None).collect()] == ["2"]
    dropped = table.drop_days_before(spark, dt.date(2024, 1, 10))
    assert dropped == [dt.date(2024, 1, 1)]
    assert sorted(r.k for r in table.read(spark).collect()) == ["2", "3"]
    assert not path_exists(spark, f"{table.location}/day=2024-01-01") and path_exists(spark, f"{table.location}/day=2024-01-20")
    plan = table.read_days(spark, dt.date(2024, 1, 10), dt.date(2024, 1, 31))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan


def test_a_merge_stopped_between_two_days_loses_nothing(spark, monkeypatch):
    initial = spark.createDataFrame(
        [("1", D(2024, 1, 1, 10), "a"), ("2", D(2024, 1, 2, 10), "b"), ("3", D(2024, 1, 3, 11), "c"), ("4", D(2024, 1, 3, 12), "d")], SCHEMA)
    delta = spark.createDataFrame([("1", D(2024, 1, 2, 9), "A"), ("3", D(2024, 1, 3, 9), "C")], SCHEMA)
    whole, root = _table(spark, "store-whole")
    whole.create_if_missing(spark, initial)
    whole.merge(spark, delta, f"{root}/merge")
    want = sorted(map(tuple, whole.read(spark).collect()))

    stopped, root = _table(spark, "store-stopped")
    stopped.create_if_missing(spark, initial)

    def stop_midway(self, spark, staging, emptied):
        """Leaves one day without its rows, as when a writer ends between removing old files and moving new ones in."""
        spark.createDataFrame([], SCHEMA).write.mode("overwrite").parquet(f"{self.location}/day=2024-01-03")
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(DayTable, "_put_in_place", stop_midway)
        with pytest.raises(RuntimeError, match="stopped"):
            stopped.merge(spark, delta, f"{root}/merge-1")
    assert {r.k for r in stopped.read(spark).collect()} == {"1", "2"}
    stopped.merge(spark, delta, f"{root}/merge-2")
    assert sorted(map(tuple, stopped.read(spark).collect())) == want
    stopped.create_if_missing(spark)  # a note that was dealt with isn't followed again
    assert sorted(map(tuple, stopped.read(spark).collect())) == want


def test_a_table_without_rows_is_created_and_merged_into(spark):
    table, root = _table(spark, "store-empty")
    table.create_if_missing(spark)
    assert table.read(spark).count() == 0 and table.read(spark).schema.fieldNames() == ["k", "t", "v", "day"]
    table.merge(spark, spark.createDataFrame([], SCHEMA), f"{root}/merge-0")
    table.merge(spark, spark.createDataFrame([("1", D(2024, 1, 1), "a"), ("2", None, "b")], SCHEMA), f"{root}/merge-1")
    table.merge(spark, spark.createDataFrame([("2", D(2024, 1, 2), "B")], SCHEMA), f"{root}/merge-2")
    assert sorted(map(tuple, table.read(spark).select("k", "v", "day").collect())) == [("1", "a", dt.date(2024, 1, 1)), ("2", "B", dt.date(2024, 1, 2))]
    assert table.days(spark) == [dt.date(2024, 1, 1), dt.date(2024, 1, 2)]


def test_a_merge_reads_only_the_days_it_touches(spark, monkeypatch):
    table, root = _table(spark, "store-touched")
    table.create_if_missing(spark, spark.createDataFrame([(str(k), D(2024, 1, 1 + k % 20), "old") for k in range(200)], SCHEMA))
    plans = []
    replace_days = DayTable._replace_days
    monkeypatch.setattr(DayTable, "_replace_days", lambda self, spark, rows, *rest: (plans.append(rows), replace_days(self, spark, rows, *rest)))
    table.read_index(spark)
    with monkeypatch.context() as patch:  # after the index is made, nothing asks for all rows of the table
        patch.setattr(DayTable, "rebuild_index", None)
        table.merge(spark, spark.createDataFrame([("5", D(2024, 1, 3), "new"), ("300", D(2024, 1, 4), "new")], SCHEMA), f"{root}/merge-1")
        table.merge(spark, spark.createDataFrame([("5", D(2024, 1, 9), "newer")], SCHEMA), f"{root}/merge-2")
    plan = plans[0]._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and all(f"2024-01-{d:02d}" in plan or str((dt.date(2024, 1, d) - dt.date(1970, 1, 1)).days) in plan for d in (3, 4, 6))
    assert {r.day.day for r in plans[0].select("day").distinct().collect()} <= {3, 4, 6}
    got = {r.k: (r.v, r.day.day) for r in table.read(spark).collect()}
    assert got == {**{str(k): ("old", 1 + k % 20) for k in range(200)}, "5": ("newer", 9), "300": ("new", 4)}


def test_rows_of_a_day_are_clustered(spark):
    root = run_folder(spark, "store-clustered")
    table = DayTable("store", root, "t_store_clustered", SCHEMA, "t", "day", "k", ("v",))
    table.create_if_missing(spark, spark.createDataFrame([(str(k), D(2024, 1, 1), f"v{k % 4}") for k in range(400)], SCHEMA))
    files = spark.read.parquet(table.location).groupBy(F.input_file_name()).agg(F.min("v").alias("first"), F.max("v").alias("last")).collect()
    ranges = sorted((r["first"], r["last"]) for r in files)
    assert len(ranges) > 1 and all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))


def test_a_folder_that_the_catalog_does_not_know_is_registered(spark):
    table, root = _table(spark, "store-known")
    table.create_if_missing(spark, spark.createDataFrame([("1", D(2024, 1, 1), "a"), ("2", None, "b")], SCHEMA))
    again = dataclasses.replace(table, database="t_store_known_again")
    again.create_if_missing(spark, spark.createDataFrame([("3", D(2024, 1, 1), "c")], SCHEMA))
    assert sorted(r.k for r in again.read(spark).collect()) == ["1", "2"]
