"""Removed bytes against a plain search for every string, and the sort against a dictionary."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from shoplake.llm import repeated_bytes as rb


def plain(rows) -> dict:
    first: dict = {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        for p in range(len(data) - 49):
            first.setdefault(data[p:p + 50], i)
    out = {}
    for i, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 2, bool)
        for p in range(len(data) - 49):
            if first[data[p:p + 50]] < i:
                gone[p + 1:p + 51] = True
        runs = int((gone[1:] & ~gone[:-1]).sum())
        out[i] = (len(data), int(gone.sum()), runs, bytes(b for b, g in zip(data, gone[1:-1], strict=True) if not g))
    return out


def test_buckets_hold_equal_strings():
    rng = np.random.default_rng(2)
    data = np.concatenate([part := rng.integers(97, 99, 300), part[40:200], np.full(200, 97), part]).astype(np.uint8)
    bucket, padded = rb.equal_strings(data), data.tobytes() + bytes(rb.LENGTH)
    seen: dict = {}
    for p in range(len(data)):
        assert seen.setdefault(padded[p:p + rb.LENGTH], bucket[p]) == bucket[p]
    assert len(set(seen.values())) == len(seen)


def test_anchors_with_many_contexts_are_settled_in_parts(monkeypatch):
    rng = random.Random(6)
    middles = [bytes(rng.randrange(97, 123) for _ in range(60)) for _ in range(3)]
    rows = [(k // 40, k % 40, 1000 * k, bytes([5]) + bytes([97 + rng.randrange(2)]) * 5 + middles[k // 40][:rng.choice([50, 60])]) for k in range(120)]
    batches = [pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows[k:k + 7], strict=True)], ["anchor", "id", "start", "context"]) for k in range(0, 120, 7)]

    def spans():
        found = [tuple(r.values()) for b in rb._repeats(iter(batches)) for r in b.to_pylist()]
        return {(i, p) for i, begin, end in found for p in range(begin, end)}

    whole = spans()
    monkeypatch.setattr(rb, "SORTED_BYTES", 300)
    assert whole and spans() == whole


def test_removed_bytes_match_a_plain_search(make_docs, prose, odd_texts):
    rng, passages = random.Random(4), [prose(rng_words, 70 + rng_words) for rng_words in (9, 12, 30, 80)]
    texts = [t for t in odd_texts if len(t or "") < 20_000]
    for k in range(60):
        parts = [prose(rng.randrange(1, 40), 200 + k)] + [p[rng.randrange(20):len(p) - rng.randrange(20)] for p in rng.sample(passages, rng.randrange(3))]
        rng.shuffle(parts)
        texts.append(rng.choice(["", " ", "é"]).join(parts))
    texts += ["a" * 49, "b" + "a" * 49, "a" * 50, "a" * 120, "ab" * 70, texts[20], texts[20]]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    found = {r.doc_id: tuple(r)[1:4] + (bytes(r.kept),) for r in rb.without_repeats(make_docs(rows)).collect()}
    want = plain(rows)
    for i, text in rows:
        assert found[i] == want[i], (i, (text or "")[:60])


def test_odd_tables(make_docs, prose):
    text = prose(40, 1)
    found = [tuple(r)[:4] for r in rb.without_repeats(make_docs([(None, text), (3, text), (3, "x " + text), (4, None)])).collect()]
    n = len(text.encode())
    assert sorted(map(str, found)) == sorted(map(str, [(None, n, 0, 0), (3, n, n, 1), (3, n + 2, n, 1), (4, 0, 0, 0)]))
    assert rb.without_repeats(make_docs([(1, text)]).limit(0)).count() == 0


def test_rows_of_one_id_lose_only_what_they_hold(make_docs, prose):
    passage, other = prose(30, 1), prose(40, 2)
    found = {r.n_bytes: r for r in rb.without_repeats(make_docs([(1, passage), (5, "a " + passage), (5, other + " and more")])).collect()}
    assert found[len(passage) + 2].n_removed == len(passage)
    assert found[len(other) + 9].n_removed == 0 and found[len(other) + 9].kept.decode() == other + " and more"


def test_strings_that_differ_only_in_their_anchor_are_different(make_docs):
    form = "the report with the number {} was closed by the desk on the same day as it was opened, thanks."
    numbers = random.Random(1)
    rows = [(k, form.format(numbers.randrange(1000))) for k in range(3000)]
    found = {r.doc_id: tuple(r)[1:4] + (bytes(r.kept),) for r in rb.without_repeats(make_docs(rows)).collect()}
    assert found == plain(rows)
