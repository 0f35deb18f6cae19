"""WARC archives of captures: written with repeated payloads as revisits, read back one row per capture.

A capture has three records: the request, the response (or, where another capture holds an equal
payload, a revisit that refers to it), and metadata.  Request and metadata name the response by
WARC-Concurrent-To.  Reading takes any archive: the records of a capture may name each other in any
direction, over several steps and in whatever files they lie.  Records that are connected by such
names are one capture, which becomes one nested row.

Archives are written by Spark's text writer: a row holds a capture's records, and the line
separator is the two line breaks that end a record.  Each file is one gzip stream.

Defined results: a NULL payload is empty; equal payloads are equal SHA-1 digests; of those the
smallest capture id is the response, and rows that tie on it all are; equal captures
come back as often as they were written; a capture without a request, response or metadata has
NULL in its fields; of several requests or metadata records of a capture that with the smallest identifier counts,
and of several responses each has a row; an empty table gives archives without records, and no rows.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from shoplake.llm.components import connected
from shoplake.llm.rows import stored
from shoplake.session import run_folder
from shoplake.sources.tables import read_table

ARCHIVE_BYTES = 256 << 20  # of payload in an archive, about; readers hold one archive in memory
WRITTEN = "2024-01-01T00:00:00Z"  # the date of records whose capture time isn't known
HEADER_BYTES = 1500  # of a capture's three records, about
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"

NAMES = "type string, record_id string, concurrent_to array<string>, block string"
MAIN = ("response", "revisit")
RESPONSES = "type string, record_id string, refers_to string, uri string, digest string, payload binary, payload_bytes bigint"


def payload_digest(payload: Column) -> Column:
    """Upper-case base32 of the payload's SHA-1."""
    hexed = F.sha1(payload)
    # Five hex digits are four base32 digits; Spark counts them 0-9A-V, WARC A-Z2-7.
    fours = [F.lpad(F.conv(F.substr(hexed, F.lit(k), F.lit(5)), 16, 32), 4, "0") for k in range(1, 41, 5)]
    return F.translate(F.concat(*fours), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(kind: str, record_id: Column, headers: dict[str, Column], block: Column) -> Column:
    """A record's text without the line breaks that end it; headers that are NULL are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")) for name, value in headers.items()]
    return F.concat(F.lit(f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Date: {WRITTEN}\r\nWARC-Record-ID: "), record_id, F.lit("\r\n"),
                    *(F.coalesce(line, F.lit("")) for line in lines),
                    F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit("\r\n\r\n"), block)


def write_archives(captures: DataFrame, folder: str) -> None:
    """Write (capture_id, uri, payload) to archives in a new folder."""
    payload = F.coalesce("payload", F.lit(""))
    rows = captures.select("capture_id", F.regexp_replace("uri", r"\s", "%20").alias("uri"), payload.alias("payload"), payload_digest(payload).alias("digest"))
    firsts = rows.groupBy("digest").agg(F.min("capture_id").alias("first_id"))
    rows = rows.join(firsts, "digest")

    def name(kind: str, capture: str) -> Column:
        return F.concat(F.lit(f"<urn:{kind}:"), F.coalesce(F.col(capture).cast("string"), F.lit("")), F.lit(":"), F.col("digest"), F.lit(">"))

    own, uri = name("capture", "capture_id"), {"WARC-Target-URI": F.col("uri")}
    digest = {"WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest"))}
    concurrent = {"WARC-Concurrent-To": own}
    refers = {"WARC-Refers-To": name("capture", "first_id"), "WARC-Profile": F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")}
    response = F.when(F.col("capture_id").eqNullSafe(F.col("first_id")), _record("response", own, uri | digest, F.concat(F.lit(HTTP), "payload"))).otherwise(
        _record("revisit", own, uri | digest | refers, F.lit(HTTP)))
    request = _record("request", name("request", "capture_id"), uri | concurrent, F.concat(F.lit("GET "), F.coalesce("uri", F.lit("/")), F.lit(" HTTP/1.1\r\n\r\n")))
    metadata = _record("metadata", name("metadata", "capture_id"), uri | concurrent, F.concat(F.lit("payload-bytes: "), F.octet_length("payload").cast("string"), F.lit("\r\n")))
    records = rows.select(F.concat_ws("\r\n\r\n", request, response, metadata))
    mean = captures.agg(F.avg(F.octet_length("payload"))).first()[0] or 0
    per_file = max(int(ARCHIVE_BYTES / (mean + HEADER_BYTES)), 1)
    records.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", per_file).text(folder)


def parse_records(archive: io.BufferedIOBase) -> Iterator[tuple[dict[str, list[str]], bytes]]:
    """The headers and the block of each record; the block's length comes from its header, never from its text."""
    while line := archive.readline():
        if not line.startswith(b"WARC/"):
            continue
        headers: dict[str, list[str]] = {}
        while (line := archive.readline().strip()):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers.setdefault(name.strip().lower(), []).append(value.strip())
        yield headers, archive.read(int(headers["content-length"][0]))


def _name(headers: dict[str, list[str]], block: bytes) -> tuple | None:
    """A row of NAMES for a record that belongs to a capture."""
    kind = headers["warc-type"][0]
    if kind not in (*MAIN, "request", "metadata"):
        return None
    return kind, headers["warc-record-id"][0], headers.get("warc-concurrent-to", []), None if kind in MAIN else block.decode("utf-8", "replace")


def _response(headers: dict[str, list[str]], block: bytes) -> tuple | None:
    """A row of RESPONSES for a response or revisit."""
    kind, payload = headers["warc-type"][0], None
    if kind not in MAIN:
        return None
    refers_to, uri, digest = (headers.get(h, [None])[0] for h in ("warc-refers-to", "warc-target-uri", "warc-payload-digest"))
    if kind == "response":
        payload = block.partition(b"\r\n\r\n")[2]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return kind, headers["warc-record-id"][0], refers_to, uri, digest and digest.removeprefix("sha1:"), payload, None if payload is None else len(payload)


def _records(files: DataFrame, row_of: Callable[[dict, bytes], tuple | None], schema: str) -> DataFrame:
    """The rows that ``row_of`` makes of the records of archives."""
    arrow = to_arrow_schema(T.StructType.fromDDL(schema))

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, f.type) for column, f in zip(zip(*rows, strict=True), arrow, strict=True)], schema=arrow)

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archives in batches:
            for content in archives.column(0):
                rows, held = [], 0
                for headers, block in parse_records(gzip.open(pa.BufferReader(content.as_buffer()))):
                    if row := row_of(headers, block):
                        rows.append(row)
                        held += len(block)
                    if held > 8 << 20 or len(rows) >= 10_000:
                        yield batch(rows)
                        rows, held = [], 0
                if rows:
                    yield batch(rows)

    return files.mapInArrow(parsed, schema)


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """A nested row per capture of the archives in a folder: uri, request, response, metadata.

    Archives are parsed twice: first for the names of their records, which say what belongs
    together, then for the payloads, which move once.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("content")
    names = stored(_records(files, _name, NAMES), "records")
    links = names.select(F.col("record_id").alias("a"), F.explode("concurrent_to").alias("b"))
    members = names.join(connected(links), F.col("record_id") == F.col("node"), "left").withColumn("capture", F.coalesce("root", "record_id"))

    def first(kind: str) -> Column:
        return F.min(F.when(F.col("type") == kind, F.struct("record_id", "block"))).alias(kind)

    sides = members.filter(~F.col("type").isin(*MAIN)).groupBy("capture").agg(first("request"), first("metadata"))
    mains = members.filter(F.col("type").isin(*MAIN)).select("capture", F.col("record_id").alias("main")).distinct()
    around = mains.join(sides, "capture", "left").drop("capture")
    responses = _records(files, _response, RESPONSES)
    parts = [c for c in responses.columns if c != "uri"]
    answered = responses.join(around, F.col("record_id") == F.col("main"), "left").select("uri", "request", F.struct(*parts).alias("response"), "metadata")
    alone = sides.join(mains, "capture", "left_anti").select("request", "metadata")
    fields = {"request": ["record_id", "block"], "response": parts, "metadata": ["record_id", "block"]}
    return answered.unionByName(alone, allowMissingColumns=True).select(
        "uri", *(F.struct(*(f"{name}.{f}" for f in inner)).alias(name) for name, inner in fields.items()))


def archived_pages_query(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page and read it back: payload size and digest, and which page a revisit refers to."""
    archives = run_folder(spark, "archives")
    write_archives(read_table(spark, folder, "pages").select(F.col("page_id").alias("capture_id"), F.col("url").alias("uri"), F.col("html").alias("payload")), archives)

    def page(record_id: str) -> Column:
        return F.regexp_extract(record_id, r"^<urn:capture:(-?\d+):", 1).try_cast("bigint")

    length = F.regexp_extract("metadata.block", r"payload-bytes: (\d+)", 1).try_cast("bigint")
    return read_captures(spark, archives).select(
        page("response.record_id").alias("page_id"), F.coalesce("response.payload_bytes", length).alias("payload_bytes"),
        F.col("response.digest").alias("payload_digest"), F.col("response.type").alias("record_type"), page("response.refers_to").alias("refers_to"), "uri")
