"""Remove from every document the passages of at least LENGTH bytes that a document with a smaller id holds too.

Suffixes must be compared across the whole corpus, yet only where texts agree.  Every string of
LENGTH bytes contains an anchor: of its strings of ANCHOR bytes the one with the least hash.  Equal
strings have equal anchors, so that three steps suffice:

1. Anchors that stand in two different texts are found by a shuffle of their hashes.
2. Around each of those, the bytes of all strings that have this anchor (a context) go to the
   task of the anchor, without the anchor itself, which is the same in all.  Equal contexts of an anchor are one;
   only where an anchor has different ones are their suffixes sorted.
3. Bucket-pointer refinement sorts them: suffixes are put into buckets by their first STEP bytes,
   and buckets are refined by the buckets of the suffixes that start where the sorted part ends; each
   refinement doubles the sorted length and serves the next, up to LENGTH.  Suffixes left in a bucket
   begin with the same LENGTH bytes, and the bucket's smallest document keeps them.

Of documents with the same text only the one with the smallest id takes part; the others lose
everything, if they are long enough.  Defined results: a NULL text is empty; a NULL doc_id is
smaller than any other; rows with the same doc_id don't remove each other's text, and each loses only
what it holds itself; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.llm.rows import text_key
from shoplake.llm.textarrays import Texts, passes, small_batches
from shoplake.sources.tables import read_table

LENGTH = 50
ANCHOR = 16
STEP = 8
SORTED_BYTES = 8 << 20  # contexts that are settled together
SETTLED = -(1 << 62)
NO_ID = -(1 << 63)  # stands for NULL
FILLER = b"\xff" * (ANCHOR - 8)  # with the anchor's name, stands for an anchor; no text has such bytes
TWIN_BITS = 40  # of a start lie below the number that tells rows of one id apart

_PLACE_BITS = np.uint64(26)
_PLACES = (np.uint64(1) << _PLACE_BITS) - np.uint64(1)
# Anchors go by 48 bits of their hash: of all that is moved, their names take most, and chance matches are found out later.
_SHORT = (np.uint64(1) << np.uint64(48)) - np.uint64(1)


def contexts(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First and last start of each run of strings with one anchor, in order, and the anchor's place and hash."""
    n = len(texts.data)
    none = np.zeros(0, np.int64)
    if n < LENGTH:
        return none, none, none, np.zeros(0, np.uint64)
    hashes = texts.window_hashes(ANCHOR)
    least, width, window = (hashes & ~_PLACES) | (np.arange(len(hashes), dtype=np.uint64) & _PLACES), 1, LENGTH - ANCHOR + 1
    while width < window:
        step = min(width, window - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    # Strings that would run over the end of their text lie between any two texts.
    ends = texts.offsets[1:]
    over = np.zeros(n + 1, np.int32)
    np.add.at(over, np.maximum(ends - LENGTH + 1, texts.offsets[:-1]), 1)
    np.add.at(over, ends, -1)
    whole = np.cumsum(over)[:len(least)] == 0
    places = least & _PLACES
    new = np.append(True, places[1:] != places[:-1])
    first = np.flatnonzero(whole & (new | ~np.append(False, whole[:-1])))
    last = np.flatnonzero(whole & (np.append(new[1:], True) | ~np.append(whole[1:], False)))
    anchors = first + ((places[first] - first.astype(np.uint64)) & _PLACES).astype(np.int64)
    return first, last, anchors, hashes[anchors] & _SHORT


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch.column(0).to_numpy()
        for texts in passes(batch.column(1)):
            first, _, _, hashes = contexts(texts)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(keys[texts.first_row + texts.row_of(first)])], ["anchor", "text_key"])


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by anchor and text, those whose anchor has two texts or more."""
    held, known = (np.zeros(0, np.int64), np.zeros(0, np.int64)), None  # the last anchor's only text so far; or the anchor, once it has two
    for batch in batches:
        anchors, keys = (np.concatenate([h, c.to_numpy()]) for h, c in zip(held, batch.columns, strict=True))
        if not len(anchors):
            continue
        begins = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
        ends = np.append(begins[1:], len(anchors))
        several = (keys[begins] != keys[ends - 1]) | (anchors[begins] == known if known is not None else False)
        wanted = np.repeat(several, ends - begins)
        last = slice(begins[-1], begins[-1] + (0 if several[-1] else 1))
        held, known = (anchors[last], keys[last]), anchors[-1] if several[-1] else None
        yield pa.RecordBatch.from_arrays([pa.array(anchors[wanted]), pa.array(keys[wanted])], ["anchor", "text_key"])


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress the texts, which are in the last column, for their way through shuffles."""
    pack = zstandard.ZstdCompressor(level=3, write_content_size=True).compress
    for batch in batches:
        for texts in passes(batch.column(2)):
            ends = texts.offsets.tolist()
            found = pa.array([pack(texts.data[a:b]) for a, b in zip(ends, ends[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([*(c.slice(texts.first_row, len(texts)) for c in batch.columns[:2]), found], ["id", "text_key", "packed"])


def _unpacked(column: pa.Array) -> pa.Array:
    unpack = zstandard.ZstdDecompressor().decompress
    return pa.array([unpack(t.as_py()) for t in column], pa.large_binary()).cast(pa.large_string())


def _around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The contexts of the anchors that a text shares; each begins with the number of bytes before its anchor."""
    for batch in batches:
        ids, shared, twins = batch.column(0).to_numpy(), batch.column(2), batch.column(3).to_numpy().astype(np.int64) << TWIN_BITS
        for texts in passes(_unpacked(batch.column(1))):
            first, last, anchors, hashes = contexts(texts)
            rows = texts.row_of(first)
            mine = [np.isin(hashes[slice(*np.searchsorted(rows, [r, r + 1]))].view(np.int64), shared[texts.first_row + r].values.to_numpy()) for r in range(len(texts))]
            wanted = np.flatnonzero(np.concatenate(mine))
            data, owners = texts.data.tobytes(), texts.first_row + rows[wanted]
            found = [bytes((at - a,)) + data[a:at] + data[at + ANCHOR:b + LENGTH]
                     for a, at, b in zip(first[wanted].tolist(), anchors[wanted].tolist(), last[wanted].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[wanted].view(np.int64)), pa.array(ids[owners]), pa.array(first[wanted] - texts.offsets[rows[wanted]] + twins[owners]),
                 pa.array(found, pa.binary())], ["anchor", "id", "start", "context"])


def equal_strings(data: np.ndarray) -> np.ndarray:
    """For every start in ``data``, the number of a bucket that it shares with the starts of equal strings of LENGTH bytes.

    Strings that run over the end are compared as if zeros followed.
    """
    n = len(data)
    padded = np.concatenate([data, np.zeros(LENGTH, np.uint8)]).astype(np.uint64)
    keys = np.zeros(n, np.uint64)
    for k in range(STEP):
        keys = (keys << np.uint64(8)) | padded[k:k + n]
    order, bucket, length = np.argsort(keys), np.full(n + LENGTH, n, np.int64), STEP
    sorted_keys, at = keys[order], np.arange(n)
    while True:
        new = np.append(True, sorted_keys[1:] != sorted_keys[:-1])
        bucket[order] = np.maximum.accumulate(np.where(new, at, 0))
        if length == LENGTH:
            return bucket[:n]
        # Only suffixes that aren't alone in their bucket are sorted on.
        tied = np.flatnonzero(~new | ~np.append(new[1:], True))
        order, at = order[tied], at[tied]
        step = min(length, LENGTH - length)
        keys = bucket[order] * (n + 1) + bucket[order + step]
        by = np.argsort(keys)
        order, sorted_keys, length = order[by], keys[by], length + step
        if not len(order):
            return bucket[:n]


def _settled(anchors: np.ndarray, ids: np.ndarray, starts: np.ndarray, found: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Spans of the strings that a smaller document holds, as rows of (id, begin, end), and the first row of each context.

    The rows are sorted by anchor and document, and hold all of their anchors' contexts.
    """
    coded = found.dictionary_encode()
    # Different anchors may stand in equal surroundings, such as numbers in a form letter; these are different contexts.
    group = np.cumsum(np.append(False, anchors[1:] != anchors[:-1]))
    _, first, place = np.unique(group * len(coded.dictionary) + coded.indices.to_numpy(), return_index=True, return_inverse=True)
    surroundings = coded.indices.to_numpy()[first]
    sizes = pc.binary_length(coded.dictionary).to_numpy().astype(np.int64)[surroundings] + ANCHOR - 1
    # Between least and most lies the smallest document that holds a context's string, for all its strings.
    least, most = ids[first].copy(), ids[first].copy()
    different, counts = np.unique(anchors[first], return_counts=True)
    several = np.flatnonzero(np.isin(anchors[first], different[counts > 1]))
    detail = np.full(len(first), -1)
    if len(several):
        around, names = coded.dictionary.take(pa.array(surroundings[several])).to_pylist(), anchors[first][several].tolist()
        whole = (c[1:c[0] + 1] + FILLER + name.to_bytes(8, signed=True) + c[c[0] + 1:] for c, name in zip(around, names, strict=True))
        data = np.frombuffer(b"".join(whole), np.uint8)
        n_strings = sizes[several] - LENGTH + 1
        begins, at = np.cumsum(sizes[several]) - sizes[several], np.cumsum(n_strings) - n_strings
        strings = np.arange(n_strings.sum()) + np.repeat(begins - at, n_strings)
        bucket, smallest = equal_strings(data)[strings], np.full(len(data), np.iinfo(np.int64).max)
        np.minimum.at(smallest, bucket, np.repeat(ids[first][several], n_strings))
        holder = smallest[bucket]
        least[several], most[several], detail[several] = np.minimum.reduceat(holder, at), np.maximum.reduceat(holder, at), at
    every = ids > most[place]
    spans = [np.stack([ids[every], starts[every], starts[every] + sizes[place[every]]], 1)]
    for k in np.flatnonzero(~every & (ids > least[place])):
        at, n = detail[place[k]], sizes[place[k]] - LENGTH + 1
        again = np.flatnonzero(np.diff(np.concatenate([[0], holder[at:at + n] < ids[k], [0]])))
        spans.append(np.stack([np.full(len(again) // 2, ids[k]), starts[k] + again[::2], starts[k] + again[1::2] - 1 + LENGTH], 1))
    return np.concatenate(spans), first


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of the strings that a smaller document holds, from contexts sorted by anchor and document."""
    def settle(rows: pa.Table) -> tuple[pa.RecordBatch, pa.Table]:
        anchors, ids, starts = (rows.column(k).to_numpy() for k in range(3))
        spans, first = _settled(anchors, ids, starts, rows.column(3).combine_chunks())
        spans = spans[spans[:, 1] >= 0]
        # Of an anchor that goes on, its contexts so far are kept, with a start that says they are settled.
        kept = rows.take(pa.array(np.sort(first[anchors[first] == anchors[-1]])))
        return (pa.RecordBatch.from_arrays([pa.array(spans[:, k]) for k in range(3)], ["id", "begin", "end"]),
                kept.set_column(2, "start", pa.array(np.full(len(kept), SETTLED))))

    waiting = None
    for batch in batches:
        new = pa.Table.from_batches([batch])
        waiting = pa.concat_tables([waiting, new]) if waiting else new
        if waiting.nbytes > SORTED_BYTES:
            anchors = waiting.column(0).to_numpy()
            whole = int(np.searchsorted(anchors, anchors[-1]))
            if whole:
                yield settle(waiting.slice(0, whole))[0]
                waiting = waiting.slice(whole)
            elif waiting.column(2).to_numpy()[-1] != SETTLED:
                spans, waiting = settle(waiting)
                yield spans
    if waiting:
        yield settle(waiting)[0]


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the spans out of every text."""
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        sizes, removed, counts, kept = [], [], [], []
        for packed, copy, spans in zip(*(batch.column(k) for k in (1, 2, 3)), strict=True):
            data = unpack(packed.as_py())
            cuts = [(0, len(data))] if copy.as_py() and len(data) >= LENGTH else sorted((s["begin"], s["end"]) for s in spans.as_py() or [])
            parts, at, n = [], 0, 0
            for begin, end in cuts:
                if begin > at or not n:
                    parts.append(data[at:begin])
                    n += 1
                at = max(at, end)
            parts.append(data[at:])
            rest = b"".join(parts)
            sizes.append(len(data))
            removed.append(len(data) - len(rest))
            counts.append(n)
            kept.append(rest)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(counts, pa.int64()), pa.array(kept, pa.binary())],
                                         ["id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and the ``kept`` bytes of every row."""
    def of_same_row(texts: DataFrame, found: DataFrame) -> Column:
        # As a range, so that the id takes no part in how rows are dealt out, and lists by text key needn't move again.
        return (texts.text_key == found.text_key) & texts.id.between(found.id, found.id)

    small_batches(docs.sparkSession)
    plain = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), text_key().alias("text_key"), "text")
    anchors = plain.select("text_key", "text").mapInArrow(_anchors, "anchor bigint, text_key bigint")
    shared = anchors.repartition("anchor").sortWithinPartitions("anchor", "text_key").mapInArrow(_shared, "anchor bigint, text_key bigint")
    per_text = shared.groupBy("text_key").agg(F.collect_set("anchor").alias("shared"))
    firsts = plain.groupBy("text_key", F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest")).agg(F.min("id").alias("id"))
    firsts = firsts.select("id", "text_key", (F.row_number().over(Window.partitionBy("id").orderBy("text_key", "digest")) - 1).alias("twin"))
    # Both joins below move the texts by their key alone, and as no column has NULLs, Spark does it once for both.
    rows = plain.mapInArrow(_packed, "id bigint not null, text_key bigint not null, packed binary not null")
    wanted = firsts.join(per_text, "text_key").select("id", "text_key", "twin", "shared")
    around = rows.join(wanted, of_same_row(rows, wanted)).select(rows.id, "packed", "shared", "twin").mapInArrow(
        _around, "anchor bigint, id bigint, start bigint, context binary")
    spans = around.repartition("anchor").sortWithinPartitions("anchor", "id").mapInArrow(_repeats, "id bigint, begin bigint, end bigint")
    place = (1 << TWIN_BITS) - 1
    span = F.struct(F.col("begin").bitwiseAND(place).alias("begin"), F.col("end").bitwiseAND(place).alias("end"))
    by_doc = spans.groupBy("id", F.shiftright("begin", TWIN_BITS).cast("int").alias("twin")).agg(F.collect_list(span).alias("spans"))
    cuts = firsts.join(by_doc, ["id", "twin"], "left").select("id", "text_key", F.lit(False).alias("copy"), "spans")
    cut = rows.join(cuts, of_same_row(rows, cuts), "left").select(rows.id, "packed", F.coalesce("copy", F.lit(True)), "spans").mapInArrow(
        _without, "id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    return cut.select(F.nullif("id", F.lit(NO_ID)).alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept")


def repeated_bytes_query(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how much of it smaller documents hold, and a digest of the rest."""
    rows = without_repeats(read_table(spark, folder, "documents"))
    return rows.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
