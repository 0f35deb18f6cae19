"""Exact duplicates against a plain grouping, and the cuckoo index against a set."""

from __future__ import annotations

import hashlib
import random

from shoplake.llm import exact_dedup


def test_index_holds_what_a_set_holds():
    rng, index, live = random.Random(1), exact_dedup.CuckooIndex(buckets=2), {}
    digests = [hashlib.sha256(str(k).encode()).digest() for k in range(3000)]
    for _ in range(20_000):
        digest = rng.choice(digests)
        if digest in live and rng.random() < 0.5:
            assert index.delete(digest) == live.pop(digest)
        elif digest not in live:
            live[digest] = [rng.randrange(9), 1]
            index.insert(digest, live[digest])
        assert index.find(digest) == live.get(digest)
    assert dict(index) == live and index.live == len(live)
    assert index.delete(b"\0" * 32) is None


def test_a_full_index_hands_entries_on(monkeypatch):
    import pyarrow as pa
    digests = [hashlib.sha256(str(k % 50).encode()).digest() for k in range(400)]
    batches = [pa.RecordBatch.from_arrays([pa.array(digests[k:k + 20]), pa.array(range(k, k + 20)), pa.array([1] * 20)], ["d", "i", "n"]) for k in range(0, 400, 20)]
    local = [r for b in exact_dedup._folded(10)(iter(batches)) for r in b.to_pylist()]
    total: dict = {}
    for r in local:
        old = total.get(r["digest"], (-1, 0))
        total[r["digest"]] = (max(old[0], r["keep_id"]), old[1] + r["group_size"])
    assert total == {digests[k]: (350 + k, 8) for k in range(50)}


def test_groups_match_a_plain_grouping(make_docs, odd_texts, spark):
    rows = list(enumerate(odd_texts * 3)) + [(5, "one"), (None, "only null id"), (None, "one"), (7, "same row"), (7, "same row")]
    docs = make_docs(rows)
    groups: dict = {}
    for doc_id, text in rows:
        groups.setdefault(text or "", []).append(doc_id)
    digests = docs.select("doc_id", exact_dedup.text_digest().alias("digest"))
    found = exact_dedup.deduplicate(digests).collect()
    by_digest = {hashlib.sha256(t.encode()).digest(): ids for t, ids in groups.items()}
    assert len(found) == len(rows)
    for r in found:
        ids = by_digest[bytes(r.digest)]
        assert r.group_size == len(ids) and r.keep_id == max((i for i in ids if i is not None), default=None)
    assert sum(r.kept for r in found) == len(groups)

    kept = exact_dedup.keep_distinct_texts(docs)
    assert kept.columns == docs.columns
    assert sorted((r.text or "" for r in kept.collect())) == sorted(groups)
    assert exact_dedup.keep_distinct_texts(docs.limit(0)).count() == 0
