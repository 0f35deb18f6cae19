"""Personal data in documents: patterns, and a skip-chain conditional random field that adds other mentions of what they find.

Patterns find e-mail and IP addresses, card and phone numbers.  People also write the same number
or address in a form that no pattern takes.  A conditional random field labels the words of a
document with a kind or with none.  Adjacent words share a potential; so do distant words that
repeat each other, or resemble each other by their last digits or the part before the @.  A number
written in groups of digits counts as a whole.  Loopy
message passing carries a label from one mention to others.  Every mention of what a pattern has matched
is linked directly with a matched one, so that their number doesn't matter.  Words that patterns have matched
are observed.  Words without a digit or @ are never personal data of these kinds, so that
they send no messages and need no place in the graph.

The potentials are trained on what the patterns find in all documents: labels by the form of a word, and
by pairs of adjacent and of linked words, as smoothed log ratios (piecewise training).  A word without
a label that is linked with a labelled one may be the very mention that patterns miss, and is not counted.

Defined results: a NULL or empty text has no spans; equal rows have equal spans; spans of the patterns
are never removed, and added ones overlap none; an empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.llm.textarrays import small_batches
from shoplake.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
NONE = len(KINDS)  # the label of all other words
ROUNDS = 10
LEAST_BELIEF = 0.8
# Counts added to what training finds: a form never seen is no personal data, and linked words mostly agree.
FORM_PRIOR = np.array([0.2] * NONE + [1.0])
NEXT_PRIOR = np.full((NONE + 1, NONE + 1), 1.0)
LINK_PRIOR = np.full((NONE + 1, NONE + 1), 0.01) + 20 * np.eye(NONE + 1)

# A match starts where its run of characters does, or where the match before it ended.
PATTERNS = {
    "email": regex.compile(r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
    "ip": regex.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": regex.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
WORD = regex.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")
GROUP = regex.compile(r"[0-9().,;:+-]+")

SPANS = "array<struct<start: int, kind: int, end: int, added: boolean>>"


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    return sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def valid(kind: str, found: str) -> bool:
    if kind == "ip":
        parts = [p.lstrip("0") or p[:1] for p in found.split(".")]
        return len(parts) == 4 and all(p.isdecimal() and len(p) <= 3 and int(p) <= 255 for p in parts)
    if kind == "card":
        return 14 <= len(digits := _digits(found)) <= 19 and luhn(digits)
    return kind == "email" or 10 <= len(_digits(found)) <= 15


def matched(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of what the patterns find."""
    return sorted((m.start(), k, m.end()) for k, kind in enumerate(KINDS) for m in PATTERNS[kind].finditer(text) if valid(kind, m[0]))


def form(word: str, follows: bool) -> str:
    """What a word looks like, in one of a bounded number of ways."""
    digits = _digits(word)
    marks = "".join(str(min(word.count(c), 4)) for c in "@+(.-")
    checked = 14 <= len(digits) <= 19 and luhn(digits) or word.count(".") == 3 and valid("ip", word.strip(".,;:")) if set(word) <= set("0123456789.,;: -") and digits else False
    return f"{min(len(digits), 20)}/{marks}/{int(any(c.isalpha() for c in word))}{int(bool(checked))}{int(follows)}"


def likeness(word: str) -> str | None:
    """Words with the same likeness are mentions of one thing."""
    if "@" in word:
        return word[:word.index("@") + 1].strip("<>(),;:\"'").lower()
    digits = _digits(word)
    return digits[-7:] if len(digits) >= 7 else None


def grouped(text: str, groups: list[tuple[int, int]], known: dict[str, set[str]]) -> tuple[int, str] | None:
    """Start and likeness of the longest mention of a ``known`` number that the last of some adjacent groups of digits ends."""
    digits, found = "", None
    for start, end in reversed(groups):
        digits = _digits(text[start:end]) + digits
        if len(digits) >= 7 and any(number.endswith(digits.lstrip("0")) for number in known.get(digits[-7:], ())):
            found = start, digits[-7:]
        if len(digits) > 20:
            break
    return found


class Graph:
    """The words of several texts that may be personal data, with the edges between them."""

    def __init__(self, texts: list[str | None]):
        self.spans, self.words, self.forms, self.labels, self.next, self.links = [], [], [], [], [], []
        for row, text in enumerate(texts):
            spans = matched(text) if text and ("@" in text or regex.search("[0-9]", text)) else []
            self.spans.append(spans)
            self._add(row, text, spans) if text else None

    def _add(self, row: int, text: str, spans: list[tuple[int, int, int]]) -> None:
        mentions, seen, at, end_before = {}, 0, len(self.words), None
        known, groups = {}, []
        for start, kind, end in spans:
            if KINDS[kind] in ("card", "phone"):
                digits = _digits(text[start:end])
                known.setdefault(digits[-7:], set()).add(digits)
        for m in WORD.finditer(text):
            start, end = m.span()
            while seen < len(spans) and spans[seen][2] <= start:
                seen += 1
            inside = seen < len(spans) and spans[seen][0] < end
            follows = end_before == start - 1
            if follows:
                self.next.append((at - 1, at))
            like = likeness(m[0])
            if inside and KINDS[spans[seen][1]] in ("card", "phone"):
                groups = []
                if spans[seen][2] <= end:
                    like = _digits(text[spans[seen][0]:spans[seen][2]])[-7:]
            elif known and GROUP.fullmatch(m[0]):
                groups = [*(groups[-20:] if follows else []), (start, end)]
                if mention := grouped(text, groups, known):
                    start, like = mention
            else:
                groups = []
            if like:
                mentions.setdefault(like, []).append(at)
            self.words.append((row, start, end))
            self.forms.append(form(text[start:end], follows))
            self.labels.append(spans[seen][1] if inside else NONE)
            at, end_before = at + 1, end
        for same in mentions.values():
            # With the last matched mention before it, or the first of all; without any, with the mention before it.
            to = next((k for k in same if self.labels[k] != NONE), None)
            chained, before = to is None, same[0] if to is None else to
            for k in same:
                if k != before:
                    self.links.append((min(before, k), max(before, k)))
                if chained or self.labels[k] != NONE:
                    before = k


def _ratios(counts: np.ndarray) -> np.ndarray:
    """Log of how much oftener two labels meet than chance would have it."""
    share = counts / counts.sum()
    return np.log(share / np.outer(share.sum(1), share.sum(0)))


def beliefs(own: np.ndarray, edges: np.ndarray, potentials: np.ndarray) -> np.ndarray:
    """Marginal label probabilities of every word by loopy sum-product message passing.

    ``own`` has a row of log potentials for each word, ``edges`` pairs of words, ``potentials`` a matrix for each edge.
    """
    there, back = np.zeros((len(edges), own.shape[1])), np.zeros((len(edges), own.shape[1]))
    a, b = edges[:, 0], edges[:, 1]
    total = own.copy()
    for _ in range(ROUNDS if len(edges) else 0):
        new_there = np.logaddexp.reduce((total[a] - back)[:, :, None] + potentials, 1)
        new_back = np.logaddexp.reduce((total[b] - there)[:, None, :] + potentials, 2)
        there, back = (x - np.logaddexp.reduce(x, 1, keepdims=True) for x in (new_there, new_back))
        total = own.copy()
        np.add.at(total, b, there)
        np.add.at(total, a, back)
    return np.exp(total - np.logaddexp.reduce(total, 1, keepdims=True))


class Field:
    """Trained potentials; they add spans to those of the patterns."""

    def __init__(self, counts: dict[tuple[str, str], int]):
        self.forms, pairs = {}, {"next": NEXT_PRIOR.copy(), "link": LINK_PRIOR.copy()}
        for (kind, key), n in counts.items():
            if kind == "form":
                name, label = key.split(":")
                self.forms.setdefault(name, FORM_PRIOR.copy())[int(label)] += n
            else:
                a, b = map(int, key.split(":"))
                pairs[kind][a, b] += n
        self.next, self.link = _ratios(pairs["next"]), _ratios(pairs["link"])

    def spans(self, texts: list[str | None]) -> list[list[tuple[int, int, int, bool]]]:
        """(start, kind, end, added) of every text."""
        graph = Graph(texts)
        found = [[(*span, False) for span in spans] for spans in graph.spans]
        labels = np.array(graph.labels, int)
        rows = np.array([row for row, _, _ in graph.words], int)
        # Only a text with both a match and a link has anything to pass on.
        linked = {int(rows[a]) for a, _ in graph.links}
        judged = np.isin(rows, [row for row, spans in enumerate(graph.spans) if spans and row in linked])
        if not judged.any():
            return found
        own = np.log([(c := self.forms.get(f, FORM_PRIOR)) / c.sum() for f in graph.forms])
        known = np.flatnonzero(labels != NONE)
        own[known] = -1e6  # more than all messages to a matched word can outweigh
        own[known, labels[known]] = 0.0
        edges = np.array(graph.next + graph.links)
        potentials = np.concatenate([np.broadcast_to(p, (len(e), *p.shape)) for p, e in ((self.next, graph.next), (self.link, graph.links))])
        edges, potentials = edges[judged[edges[:, 0]]], potentials[judged[edges[:, 0]]]
        belief = beliefs(own, edges, potentials)
        for k in np.flatnonzero(judged & (labels == NONE) & (belief[:, :NONE].max(1) >= LEAST_BELIEF)):
            row, start, end = graph.words[k]
            if all(e <= start or s >= end for s, _, e, _ in found[row]):
                found[row].append((start, int(belief[k].argmax()), end, True))
        return [sorted(spans) for spans in found]


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()
    for batch in batches:
        graph = Graph(batch.column(0).to_pylist())
        labels = graph.labels
        mixed = [(a, b) for a, b in graph.links if (labels[a] == NONE) != (labels[b] == NONE)]
        open_words = {a if labels[a] == NONE else b for a, b in mixed}
        counts.update(("form", f"{f}:{label}") for k, (f, label) in enumerate(zip(graph.forms, labels, strict=True)) if k not in open_words)
        edges = [("next", e) for e in graph.next] + [("link", e) for e in graph.links]
        counts.update((kind, f"{labels[a]}:{labels[b]}") for kind, (a, b) in edges if a not in open_words and b not in open_words)
    yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in counts], pa.string()), pa.array([k for _, k in counts], pa.string()), pa.array(counts.values(), pa.int64())], ["kind", "key", "n"])


def trained(docs: DataFrame) -> Field:
    """Count the labels that the patterns give over all documents; the driver gets one row per form and label."""
    rows = docs.select("text").mapInArrow(_counted, "kind string, key string, n bigint").groupBy("kind", "key").agg(F.sum("n").alias("n"))
    return Field({(r["kind"], r["key"]): r["n"] for r in rows.collect()})


def personal_data(docs: DataFrame, *carried: str) -> DataFrame:
    """The ``carried`` columns of every row and its ``spans``, in order: start and end in code points, kind as a place in KINDS."""
    small_batches(docs.sparkSession)
    field = docs.sparkSession.sparkContext.broadcast(trained(docs))
    rows = docs.select(*carried, F.col("text").alias("_text"))
    schema = T.StructType([*rows.schema.fields[:-1], *T.StructType.fromDDL(f"spans {SPANS}").fields])
    arrow = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("added", pa.bool_())]))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = field.value.spans(batch.column(batch.num_columns - 1).to_pylist())
            rows = [[dict(zip(("start", "kind", "end", "added"), s, strict=True)) for s in each] for each in spans]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(rows, arrow)], [*batch.schema.names[:-1], "spans"])

    return rows.mapInArrow(label, schema)


def named(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def personal_data_query(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: how much the patterns find of each kind, and all spans."""
    rows = personal_data(read_table(spark, folder, "documents"), "doc_id")
    base = F.filter("spans", lambda s: ~s["added"])
    kinds = F.transform(base, lambda s: s["kind"])
    return rows.select("doc_id", *((F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{kind}") for k, kind in enumerate(KINDS)),
                       F.sha2(named(base), 256).alias("base_sha256"), named(F.col("spans")).alias("spans"))
