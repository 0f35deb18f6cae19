"""Rows and values that jobs must neither lose nor change, on invented rows."""

from __future__ import annotations

import datetime as dt
import json
import os
import time

import pytest

from shoplake import schemas
from shoplake.operators.upsert import upsert
from shoplake.plans.incremental import next_window
from shoplake.plans.ingest import backfill
from shoplake.plans.merges import new_stores
from shoplake.sinks.files import Sink, write_sink
from shoplake.sources.landed import quarantined, readable

UTC = dt.timezone.utc


def test_every_stored_copy_of_an_id_is_replaced(spark):
    stored = spark.createDataFrame([("1", "old"), ("1", "older"), ("2", "keep"), (None, "x")], "k string, v string")
    delta = spark.createDataFrame([("1", "new"), ("3", "added")], "k string, v string")
    want = sorted([("1", "new"), ("1", "new"), ("2", "keep"), ("3", "added"), (None, "x")], key=repr)
    once = upsert(stored, delta, "k")
    assert sorted(map(tuple, once.collect()), key=repr) == want
    assert sorted(map(tuple, upsert(once, delta, "k").collect()), key=repr) == want


def test_text_after_the_json_object_makes_a_body_bad(spark):
    # Bodies corrupted on purpose.
    bad = ['{"a":1} xyz', '{"a":1}{"b":2}', '{"a":1}}', '{"a":1},{"b":2}', '{"a":1}]', '{"a":1', "[1]", "", '{"a":1},0']
    good = ['{"a":1}', ' {"a":[1,0]} \n', "{}", '{"data":null}']
    landed = spark.createDataFrame([(str(k), None, "r", b) for k, b in enumerate(bad + good)], schemas.LANDED)
    assert sorted(r.body for r in quarantined(landed, "t").collect()) == sorted(bad)
    assert sorted(r.body for r in readable(landed).collect()) == sorted(good)


def test_partitioned_sink_keeps_values(spark, tmp_path):
    rows = [(1, "007"), (2, ""), (3, None), (4, "7")]
    write_sink(spark.createDataFrame(rows, "id int, location string"), Sink("partitioned_path", str(tmp_path / "out"), ("location",)))
    assert sorted(map(tuple, spark.read.parquet(str(tmp_path / "out")).select("id", "location").collect())) == rows


def test_window_is_the_same_in_every_time_zone(spark):
    tags = spark.createDataFrame([(dt.datetime(2024, 12, 1, 5, 0, 0, 1000, UTC),)], "start_time timestamp")
    windows = []
    for zone in ("Africa/Lagos", "UTC"):
        os.environ["TZ"] = zone
        time.tzset()
        windows.append(next_window(tags, dt.datetime(2024, 12, 9)))
    assert windows[0] == windows[1] and windows[0].from_time == dt.datetime(2024, 12, 1, 5, 0, 0, 2000, UTC)


@pytest.fixture
def chat_folder(spark, tmp_path):
    """Four days of invented chats after a store that ends before them."""
    def ms(day, hour=12):
        return int(dt.datetime(2024, 11, day, hour, tzinfo=UTC).timestamp() * 1000)

    at = dt.datetime(2024, 11, 9, tzinfo=UTC)
    chats = [(f"{day}{k}", ms(day, 6 * k)) for day in range(2, 6) for k in range(1, 4)]
    pages = [(1, "dept-a", at, json.dumps({"data": [{"id": i, "status": "closed", "department_id": "dept-a", "start_time": t} for i, t in chats]}))]
    details = [(i, at, "r", json.dumps({"data": {"chat_id": "s" + i, "type": "chat", "start_time": t - 3_600_000, "end_time": t, "tags": []}})) for i, t in chats]
    exports = [(i, at, "r", json.dumps({"url": None, "data": {"id": i, "visitor_details": {"time": {"start_time": t, "end_time": t}}, "messages": []}})) for i, t in chats]
    old = dt.datetime(2024, 11, 1, 23, tzinfo=UTC)
    tables = {"listing_pages": pages, "chat_details": details, "chat_exports": exports,
              "tag_store": [("old", "s", "chat", old, old, None, None, [], None)], "conversation_store": [("old", old, old, *[None] * 7, "[]", old, 0, 0)]}
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path), {i for i, _ in chats}


def test_backfill_reaches_now_in_windows_that_do_not_overlap(spark, chat_folder):
    folder, ids = chat_folder
    pages, details, exports = (spark.read.parquet(f"{folder}/{n}.parquet") for n in ("listing_pages", "chat_details", "chat_exports"))
    stores = new_stores(spark, folder, "backfill-test")
    runs = backfill(spark, pages, details, exports, stores, "dept-a", dt.datetime(2024, 11, 5, 20)).collect()
    assert len(runs) >= 4 and runs[-1].to_time == dt.datetime(2024, 11, 5, 20)
    assert all(a.to_time < b.from_time for a, b in zip(runs, runs[1:]))
    assert sum(r.num_conversations for r in runs) == len(ids)
    assert {r.chat_id for r in stores.tags.read(spark).collect()} == ids | {"old"}
    assert {r.chat_id for r in stores.conversations.read(spark).collect()} == ids | {"old"}
