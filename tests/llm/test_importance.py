"""Draws compared with a plain computation over the same rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shoplake.llm import importance


def features(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[i:i + r]) for r in range(1, longest + 1) for i in range(len(words) - r + 1)]


def plain_draw(rows, target, percent, least, buckets, longest):
    def counted(texts):
        return Counter(zlib.crc32(f.encode()) % buckets for t in texts for f in features(t, longest)[1])
    s, t = counted(r[1] for r in rows), counted(target)
    def gain(b):
        return math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
    out = []
    for doc_id, text in rows:
        words, found = features(text, longest)
        weight = sum(gain(zlib.crc32(f.encode()) % buckets) for f in found)
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        out.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), len(words)])
    fit = sorted((r for r in out if r[4] >= least), key=lambda r: (-r[3], r[0] is None, r[0]))
    ranks = {id(r): k for k, r in enumerate(fit[:len(fit) * percent // 100], 1)}
    return sorted(((*r[:4], ranks.get(id(r))) for r in out), key=repr)


@pytest.mark.parametrize("longest", [1, 2])
def test_same_draw_as_sorting_all_scores(spark, make_docs, prose, odd_texts, longest):
    rng = random.Random(3)
    rows = [(k, prose(rng.randrange(60), k)) for k in range(300)] + list(enumerate(odd_texts, 1000)) + [(None, prose(40, 9)), (7, None)]
    target = [prose(50, k) for k in range(20)] + [None, "É2 ab_CD"]
    got = importance.resampled(make_docs(rows), spark.createDataFrame([(t,) for t in target], "text string"), 30, 20, 97, longest)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, got.collect()), key=repr) == plain_draw(rows, target, 30, 20, 97, longest)


def test_equal_rows_at_the_cutoff(spark, make_docs, prose):
    docs = make_docs([(5, prose(30, 1))] * 10)
    drawn = importance.resampled(docs, docs.select("text"), 35).filter("rank is not null")
    assert sorted(r["rank"] for r in drawn.collect()) == [1, 2, 3]


@pytest.mark.parametrize("wanted", [1, 2, 57, 399, 400])
def test_cutoff_is_the_value_at_that_rank(spark, wanted):
    rng = random.Random(wanted)
    values = [rng.choice([-5, 0, 3, rng.randrange(-10**6, 10**12)]) for _ in range(400)]
    rows = spark.createDataFrame([(v,) for v in values], "v bigint")
    assert importance.cutoff(rows, F.col("v"), wanted) == sorted(values, reverse=True)[wanted - 1]


def test_empty_tables(make_docs, prose):
    docs = make_docs([(1, prose(30, 1)), (2, "short")])
    assert importance.resampled(docs.limit(0), docs).count() == 0
    assert [r["rank"] for r in importance.resampled(docs, docs.limit(0)).collect()] == [None, None]
