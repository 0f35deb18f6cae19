"""Byte-level BPE: whole texts to token ids and back, for any tokenizer file of that kind.

A text is cut at the file's added tokens and then into pieces by the byte-level pattern.  Within
a piece, a segment tree holds the merge rank of every adjacent pair of tokens.  Its root names the
lowest rank, and of equal ranks the leftmost pair; merging it updates three leaves, each in
logarithmic time, until no pair can be merged.  Pieces recur, so each worker remembers the
ids of the pieces it has met.

Defined results: NULL counts as the empty text, which has no tokens; ids are stored as
little-endian unsigned 32-bit integers, the form in which training files hold them; bytes that
aren't valid UTF-8 decode to U+FFFD; an empty table gives an empty result.
"""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.textarrays import small_batches
from shoplake.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
# The split pattern of byte-level tokenizers; the letters after an apostrophe are English endings.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
REMEMBERED = 1_000_000  # pieces a worker remembers before it starts afresh

_NO_MERGE = 1 << 62


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class Codec(dict):
    """A tokenizer's vocabulary and merges; as a mapping, the packed ids of each piece of text."""

    def __init__(self, spec: dict):
        super().__init__()
        letters, vocab = byte_letters(), spec["model"]["vocab"]
        self.words = {i: bytes(letters[c] for c in token) for token, i in vocab.items()}
        self.of_byte = [vocab[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.ranks = {(vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(merges)}
        self.made = [vocab[a + b] for a, b in merges]
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.words |= {i: content.encode() for content, i in added.items()}
        self.added = {content: struct.pack("<I", i) for content, i in added.items()}
        names = "|".join(map(regex.escape, sorted(added, key=len, reverse=True)))
        self.cut = regex.compile(f"({names})") if added else None

    def merged(self, data: bytes) -> list[int]:
        """Token ids of one piece.

        ``least`` is the segment tree: the keys of adjacent pairs stand at its leaves, from ``size`` on, and
        the smallest key of each subtree above them.  A key is rank * n + place.
        """
        n, ranks = len(data), self.ranks.get
        ids = [self.of_byte[b] for b in data]
        if n == 1:
            return ids
        size = 1 << (n - 2).bit_length()
        least = [_NO_MERGE] * (2 * size)
        for k, pair in enumerate(zip(ids, ids[1:])):
            if (rank := ranks(pair)) is not None:
                least[size + k] = rank * n + k
        for k in range(size - 1, 0, -1):
            left, right = least[2 * k], least[2 * k + 1]
            least[k] = left if left < right else right
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        while least[1] != _NO_MERGE:
            rank, a = divmod(least[1], n)
            b = after[a]
            c = after[a] = after[b]
            ids[a], ids[b] = self.made[rank], -1
            changed = [a + size]
            least[a + size] = _NO_MERGE
            if c < n:
                before[c] = a
                least[b + size] = _NO_MERGE
                changed.append(b + size)
                if (rank := ranks((ids[a], ids[c]))) is not None:
                    least[a + size] = rank * n + a
            if (z := before[a]) >= 0:
                rank = ranks((ids[z], ids[a]))
                least[z + size] = _NO_MERGE if rank is None else rank * n + z
                changed.append(z + size)
            for k in changed:
                while k > 1:
                    k >>= 1
                    left, right = least[2 * k], least[2 * k + 1]
                    new = left if left < right else right
                    if least[k] == new:
                        break
                    least[k] = new
        return [i for i in ids if i >= 0]

    def __missing__(self, piece: str) -> bytes:
        ids = self.merged(piece.encode())
        if len(self) >= REMEMBERED:
            self.clear()
        self[piece] = packed = struct.pack(f"<{len(ids)}I", *ids)
        return packed

    def encode(self, text: str) -> bytes:
        parts = self.cut.split(text) if self.cut else [text]
        return b"".join(self.added[part] if k % 2 else b"".join(map(self.__getitem__, PIECES.findall(part))) for k, part in enumerate(parts))

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.words.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def codec_functions(spark: SparkSession, path: str) -> tuple[Callable[[str], Column], Callable[[str], Column]]:
    """Column functions that encode a text column to packed ids, and decode such a column, by the tokenizer file at ``path``."""
    small_batches(spark)
    with open(path, encoding="utf-8") as file:
        codec = spark.sparkContext.broadcast(Codec(json.load(file)))

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array([codec.value.encode(t.as_py() or "") for t in texts], pa.binary())

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return pa.array([codec.value.decode(i.as_py() or b"") for i in ids], pa.string())

    return encode, decode


def tokenized(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and the packed ``ids`` of every row's whole text."""
    encode, _ = codec_functions(docs.sparkSession, path)
    return docs.select("doc_id", encode("text").alias("ids")).withColumn("n_tokens", (F.length("ids") / 4).cast("bigint"))


def bpe_round_trip_query(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    encode, decode = codec_functions(spark, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    ids = read_table(spark, folder, "documents").select("doc_id", encode("text").alias("ids"))
    return ids.select("doc_id", "ids", decode("ids").alias("decoded")).select(
        "doc_id", (F.length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )
