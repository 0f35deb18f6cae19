"""Every kind of source and sink by value, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import uuid

import pytest
from pyspark.sql import functions as F

from shoplake.functions import json as J
from shoplake.functions.text import clean_html, register_clean_html
from shoplake.functions.timefmt import iso_utc_text
from shoplake.plans.incremental import next_window
from shoplake.plans.merges import landing_files_by_date_query
from shoplake.session import run_folder
from shoplake.sinks.files import Sink, publish, write_jsonl, write_sink
from shoplake.sinks.staging import load_staging
from shoplake.sources.tables import read_source
from tests.helpers import landed

ROWS = [(1, "a b"), (2, None), (3, "é\n")]
SCHEMA = "id bigint, v string"


def test_table_sink_and_source(spark):
    name, where = f"sink_{uuid.uuid4().hex[:8]}", run_folder(spark, "table-sink")
    write_sink(spark.createDataFrame(ROWS, SCHEMA), Sink("table", name, location=where))
    assert sorted(map(tuple, read_source(spark, "table", name).collect())) == ROWS
    write_sink(spark.createDataFrame(ROWS[:1], SCHEMA), Sink("table", name, location=where))
    assert list(map(tuple, read_source(spark, "table", name).collect())) == ROWS[:1]


def test_result_goes_to_every_sink(spark, tmp_path):
    spark.createDataFrame(ROWS, SCHEMA).write.parquet(str(tmp_path / "staged"))
    publish(spark, str(tmp_path / "staged"), [Sink("path", str(tmp_path / "a")), Sink("path", str(tmp_path / "b"), fmt="orc")])
    assert sorted(map(tuple, read_source(spark, "parquet", str(tmp_path / "a")).collect())) == ROWS
    assert sorted(map(tuple, spark.read.orc(str(tmp_path / "b")).collect())) == ROWS


def test_unknown_kinds_are_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="unknown source kind"):
        read_source(spark, "xml", str(tmp_path))
    with pytest.raises(ValueError, match="unknown sink kind"):
        write_sink(spark.createDataFrame(ROWS, SCHEMA), Sink("queue", str(tmp_path / "x")))
    assert not (tmp_path / "x").exists()


def test_json_lines_keep_values_and_malformed_lines_are_set_apart(spark, tmp_path):
    folder = str(tmp_path / "lines")
    write_jsonl(spark.createDataFrame(ROWS, SCHEMA).coalesce(1), folder)
    lines = [line for f in (tmp_path / "lines").glob("*.json") for line in f.read_text(encoding="utf-8").splitlines()]
    assert sorted(map(json.loads, lines), key=lambda r: r["id"]) == [{"id": i, "v": v} for i, v in ROWS] and "é" in "".join(lines)
    (tmp_path / "lines" / "more.json").write_text('{"id": 4, "v": "x"}\n{"id": 5, "v"\n')
    read = read_source(spark, "json", folder, spark.createDataFrame([], f"{SCHEMA}, _corrupt_record string").schema).cache()
    assert sorted(map(tuple, read.filter("_corrupt_record IS NULL").select("id", "v").collect())) == [*ROWS, (4, "x")]
    assert [r[0] for r in read.filter("_corrupt_record IS NOT NULL").select("_corrupt_record").collect()] == ['{"id": 5, "v"']
    read.unpersist()


def test_a_failed_load_leaves_the_staging_table_as_it_was(spark):
    table, root, schema = f"staging_{uuid.uuid4().hex[:8]}", run_folder(spark, "failed-load"), spark.createDataFrame([], "id bigint").schema
    load_staging(spark, spark.createDataFrame([("1",), ("2",)], "id string"), table, root, schema)
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        load_staging(spark, spark.createDataFrame([("3",), ("three",)], "id string"), table, root, schema)
    assert sorted(r.id for r in spark.read.table(table).collect()) == [1, 2]


def test_landing_files_are_named_for_the_local_date(spark, tmp_path):
    late = dt.datetime(2024, 10, 1, 23, 30, tzinfo=dt.timezone.utc)  # already the next day in Lagos
    exports = landed(spark, [{"data": {"id": 5, "messages": []}}, "{cut off"], fetched=[late, late])
    exports.write.parquet(str(tmp_path / "chat_exports.parquet"))
    exports.write.parquet(str(tmp_path / "chat_details.parquet"))
    rows = landing_files_by_date_query(spark, str(tmp_path)).collect()
    assert [(r.chat_id, str(r.date), r.run_timestamp) for r in rows] == [("5", "2024-10-02", late.replace(tzinfo=None))]


def test_window_falls_back_to_yesterday(spark):
    unreadable = spark.createDataFrame([("not a time",)], "other string")
    window = next_window(unreadable, dt.datetime(2024, 12, 9, 23, 30))
    assert (window.label, window.from_time, window.to_ms - window.from_ms) == (
        dt.date(2024, 12, 9), dt.datetime(2024, 12, 8, 23, tzinfo=dt.timezone.utc), 86_399_999)


def test_clean_html_in_sql_text(spark):
    texts = ["it&#39;s &apos;ok&apos; &amp;quot; &quot;x&quot;", "a &nbsp;b&#160;\t\n\r\f c \u000b d\\n", "", None, "&#x27;&#x2019;''\"\""]
    register_clean_html(spark)
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    both = df.select(clean_html(F.col("t")).alias("a"), F.expr("clean_html(t)").alias("b")).collect()
    assert [r.a for r in both] == [r.b for r in both]
    assert both[0].b == "it's 'ok' &quot; \"x\"" and both[1].b == "a b c \u000b d\\n"


def test_values_of_json_fields_and_times_as_text(spark):
    body = '{"a": 1.50, "b": {"z": 1, "y": [true, null]}, "c": "t", "d": null, "e": 12345678901234567890, "f": ""}'
    v = F.parse_json(F.lit(body))
    got = spark.range(1).select(*(J.text(v, f"$.{k}").alias(k) for k in "abcdefg")).first()
    assert (got.a, json.loads(got.b), got.c, got.d, got.e, got.f, got.g) == ("1.5", {"z": 1, "y": [True, None]}, "t", None, "12345678901234567890", "", None)
    times = spark.createDataFrame([(dt.datetime(2024, 2, 29, 23, 59, 59, 123000),), (dt.datetime(2024, 1, 1),), (None,)], "t timestamp")
    assert [r[0] for r in times.select(iso_utc_text(F.col("t"))).collect()] == ["2024-02-29T23:59:59.123000+00:00", "2024-01-01T00:00:00+00:00", None]
