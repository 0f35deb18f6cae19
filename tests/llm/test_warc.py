"""Archives written and read back, and archives whose records name each other in another way."""

from __future__ import annotations

import base64
import gzip
import hashlib

from pyspark.sql import functions as F

from shoplake.llm import warc

SCHEMA = "page_id bigint, url string, html string"


def test_round_trip(spark, tmp_path):
    # Payloads made up to look like the format's own marks.
    pages = [(3, "http://a/ b\n", "same"), (1, None, "same"), (2, "http://c", "é\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"), (5, "http://e", None),
             (4, "http://d", ""), (7, "http://g", "x" * 300_000), (9, "http://h", "twice"), (9, "http://h", "twice"), (None, "http://n", "no id")]
    spark.createDataFrame(pages, SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    found = warc.archived_pages_query(spark, str(tmp_path)).collect()
    want = []
    for page_id, _, html in pages:
        data = (html or "").encode()
        first = min((p for p, _, h in pages if (h or "") == (html or "")), key=lambda p: p or 0)
        own = page_id == first
        want.append((page_id, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "response" if own else "revisit", None if own else first))
    assert sorted(map(str, (tuple(r)[:5] for r in found))) == sorted(map(str, want))


def test_any_record_may_be_the_one_that_others_name(spark, tmp_path):
    def record(kind, name, to, block):
        head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: {name}\r\n" + (f"WARC-Concurrent-To: {to}\r\n" if to else "")
        return (head + f"Content-Length: {len(block)}\r\n\r\n{block}\r\n\r\n").encode()

    one = record("warcinfo", "<i>", None, "about") + record("request", "<q>", None, "GET / HTTP/1.1\r\n\r\n") + record("metadata", "<m>", "<q>", "via: x")
    two = record("response", "<r>", "<q>", "HTTP/1.1 200 OK\r\n\r\nbody") + record("response", "<alone>", None, "HTTP/1.1 200 OK\r\n\r\n")
    for k, data in enumerate((one, two)):
        (tmp_path / f"{k}.warc.gz").write_bytes(gzip.compress(data))
    rows = warc.read_captures(spark, str(tmp_path)).filter(F.col("response.type").isNotNull()).collect()
    found = {r.response.record_id: (r.request.record_id, r.metadata.block, bytes(r.response.payload)) for r in rows}
    assert found == {"<r>": ("<q>", "via: x", b"body"), "<alone>": (None, None, b"")}


def test_names_over_several_steps_make_one_capture(spark, tmp_path):
    def record(kind, name, to, block):
        head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: {name}\r\n" + "".join(f"WARC-Concurrent-To: {t}\r\n" for t in to)
        return (head + f"Content-Length: {len(block)}\r\n\r\n{block}\r\n\r\n").encode()

    http = "HTTP/1.1 200 OK\r\n\r\n"
    records = [record("request", "<q1>", [], "GET 1"), record("response", "<r1>", ["<q1>"], http + "one"), record("metadata", "<m1>", ["<r1>"], "via: 1"),
               # One metadata record names both others, which don't name anything.
               record("metadata", "<m2>", ["<q2>", "<r2>"], "via: 2"), record("response", "<r2>", [], http + "two"), record("request", "<q2>", [], "GET 2"),
               # Two responses to one request, and a request that was never answered.
               record("request", "<q3>", [], "GET 3"), record("response", "<r3>", ["<q3>"], http + "a"), record("response", "<r4>", ["<q3>"], http + "b"),
               record("request", "<q5>", [], "GET 5"), record("metadata", "<m5>", ["<q5>"], "via: 5")]
    for k, data in enumerate(records):
        (tmp_path / f"{k}.warc.gz").write_bytes(gzip.compress(data))
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    found = {(r.request.block, r.response.payload and bytes(r.response.payload), r.metadata.block)
             for r in warc.read_captures(spark, str(tmp_path)).collect()}
    assert found == {("GET 1", b"one", "via: 1"), ("GET 2", b"two", "via: 2"), ("GET 3", b"a", None), ("GET 3", b"b", None), ("GET 5", None, "via: 5")}
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == before


def test_archives_are_bounded_by_bytes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 200_000)
    pages = spark.range(40).selectExpr("id AS capture_id", "'http://a' AS uri", "repeat(cast(id AS string), 20000) AS payload").coalesce(1)
    warc.write_archives(pages, str(tmp_path / "archives"))
    sizes = [len(gzip.decompress(f.read_bytes())) for f in (tmp_path / "archives").glob("*.gz")]
    assert len(sizes) > 4 and max(sizes) < 400_000
    assert warc.read_captures(spark, str(tmp_path / "archives")).count() == 40


def test_no_captures(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], "capture_id bigint, uri string, payload string"), str(tmp_path / "none"))
    assert warc.read_captures(spark, str(tmp_path / "none")).count() == 0
