"""Sizes, slots and likeness of the shards."""

from __future__ import annotations

import random
from collections import defaultdict

from shoplake.llm.kd_shards import kd_sharded

CARRIED = {"doc_id": "doc_id", "source": "source"}


def test_shards_are_near_equal_and_alike(make_docs):
    rng = random.Random(5)
    rows = [(k, "x" * rng.choice([20, 100, 900]), "en", "hot" if k % 3 == 0 else f"s{k % 40}", 1) for k in range(4000)]
    rows += [(k, "same", "en", "hot", 1) for k in range(300)] + [(None, None, None, None, None)] * 5
    found = kd_sharded(make_docs(rows), CARRIED, 10).collect()
    assert len(found) == len(rows)
    shards = defaultdict(list)
    for r in found:
        shards[r.shard].append(r)
    assert sorted(shards) == list(range(10))
    sizes = [sum(r["size"] for r in s) for s in shards.values()]
    assert sum(sizes) == sum(len(r[1] or "") + 16 for r in rows)
    assert max(sizes) - min(sizes) < 4 * 916
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in shards.values())
    # A shard holds far fewer sources than the 41 that a random one would.
    assert sum(len({r.source for r in s}) for s in shards.values()) < 120


def test_few_rows(make_docs):
    docs = make_docs([(1, "a" * 5000), (2, "b")])
    assert sorted(r["size"] for r in kd_sharded(docs, CARRIED, 8).collect()) == [17, 5016]
    assert kd_sharded(docs.limit(0), CARRIED, 8).count() == 0
    assert {r.shard for r in kd_sharded(docs, CARRIED, 1).collect()} == {0}
