"""Targets against a plain sharing loop, exact totals, and disjoint draws."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shoplake.llm import mixing


def plain_targets(sizes: dict) -> dict:
    """Share all words by weight; stop a source at its limit and share the excess, until none is above."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: mixing.WEIGHTS[k % 3] for k, s in enumerate(names)}
    target, free, left = {}, set(names), float(sum(sizes.values()))
    while free:
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if share[s] >= 3 * sizes[s]}
        if not over:
            return target | share
        for s in over:
            target[s] = 3.0 * sizes[s]
            left -= target[s]
        free -= over
    return target


def made(seed: int, sources: dict) -> list:
    rng, rows = random.Random(seed), []
    for source, n in sources.items():
        for _ in range(n):
            words = rng.choice([1, 5, 40, 200])
            rows.append((len(rows), " ".join(rng.choice("abcdef") for _ in range(words)), "en", source, 1))
    return rows


@pytest.mark.parametrize("sources", [{"a": 300, "b": 20, "c": 400, "é": 3, "Z": 90, None: 200}, {"x": 50}, {"tiny": 1, "huge": 800}])
def test_each_source_meets_its_target(make_docs, sources):
    rows = [*made(1, sources), (10_000, None, "en", next(iter(sources)), None), (10_001, " \n", "en", "blank", 2)]
    size = {r[0]: len((r[1] or "").split()) for r in rows}
    totals = Counter()
    for r in rows:
        totals[r[3]] += size[r[0]]
    want = plain_targets(totals)
    source_of = {r[0]: r[3] for r in rows}
    found = mixing.draws(make_docs(rows)).collect()
    taken = Counter()
    for r in found:
        source = source_of[r.doc_id]
        assert (r.size, r.source_size) == (size[r.doc_id], totals[source])
        assert r.target == pytest.approx(want[source]) and len(r.shards) <= 3
        taken[source] += r.size * len(r.shards)
    for source, target in want.items():
        assert abs(taken[source] - target) <= 200, source
    assert len(found) == len(rows)
    again = mixing.draws(make_docs(rows[::-1])).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, found))


def test_mixture_repeats_whole_rows(make_docs, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_WORDS", 2000)
    rows = made(2, {"a": 300, "b": 60}) + [(5000, "same row here", "en", "a", 1)] * 2
    docs = make_docs(rows)
    drawn = Counter()
    for r in mixing.draws(docs).collect():
        drawn[r.doc_id] += len(r.shards)
    mixed = mixing.mixture(docs)
    assert mixed.columns == [*docs.columns, "shard"]
    found = mixed.collect()
    assert Counter(r.doc_id for r in found) == +drawn
    assert {tuple(r)[:5] for r in found} <= set(rows)
    assert mixing.mixture(docs.limit(0)).count() == 0


def test_shards_share_the_drawn_blocks_evenly(spark):
    blocks = spark.createDataFrame([(s, b, 14 + b, 2054, t) for s, t in (("a", 5200.0), (None, 700.0)) for b in range(52)],
                                   "source string, block bigint, words bigint, source_size bigint, target double")
    rows = mixing.drawn_blocks(blocks, 8).collect()
    per_shard = Counter(shard for r in rows for shard in r.shards)
    assert len(per_shard) == 8 and max(per_shard.values()) - min(per_shard.values()) <= 1
    assert {len(r.shards) - r.whole for r in rows} <= {0, 1}


def test_quotas_are_hypergeometric(spark):
    cases = [(20, 7, 10), (9, 9, 4), (30, 3, 29), (12, 0, 5), (5000, 2500, 2500)]
    rows = spark.createDataFrame(cases, "total bigint, own bigint, slots bigint").withColumn("id", F.explode(F.sequence(F.lit(1), F.lit(2000))))
    drawn = rows.withColumn("x", mixing.hypergeometric(*map(F.col, ("total", "own", "slots", "id"))))
    found = {tuple(r)[:3]: r for r in drawn.groupBy("total", "own", "slots").agg(F.avg("x").alias("mean"), F.var_pop("x").alias("var"), F.min("x"), F.max("x")).collect()}
    for total, own, slots in cases:
        _, _, _, mean, var, least, most = found[total, own, slots]
        share = own / total
        want = slots * share * (1 - share) * (total - slots) / (total - 1)
        assert max(0, slots - total + own) <= least and most <= min(own, slots)
        assert abs(mean - slots * share) <= 5 * (want / 2000) ** 0.5 and abs(var - want) <= 0.2 * want


def test_shards_split_every_quota_exactly(spark):
    quotas = {"a": 700, None: 33, "b": 1, "c": 0, "d": 290}
    rows = mixing.shard_quotas(spark.createDataFrame(list(quotas.items()), "source string, quota int"), 128).collect()
    per_source, per_shard = Counter(), Counter()
    for r in rows:
        assert r.quota >= 0
        per_source[r.source] += r.quota
        per_shard[r.shard] += r.quota
    assert dict(per_source) == quotas and set(per_shard) == set(range(128)) and set(per_shard.values()) == {8}
