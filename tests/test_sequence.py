"""next_in_order against a brute-force sequence, with hot keys split into chunks."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplake.operators import sequence
from shoplake.operators.sequence import first_in_order, next_in_order

BASE = dt.datetime(2024, 1, 1)


def _rows(seed: int):
    rnd = random.Random(seed)
    rows = []
    for i in range(400):
        # One key holds most rows; times repeat so that ties are broken by the number.
        key = "hot" if rnd.random() < 0.6 else f"k{rnd.randrange(12)}"
        t = BASE + dt.timedelta(days=rnd.randrange(40), seconds=rnd.choice([0, 0, 0, rnd.randrange(86400)]))
        rows.append((key, t, i * 7 % 401, rnd.choice(["a", "b", None])))
    return rows


def _brute(rows):
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    out = {}
    for seq in by_key.values():
        seq.sort(key=lambda r: (r[1], r[2]))
        for a, b in zip(seq, seq[1:] + [None]):
            out[a[2]] = (b[3], b[1]) if b else (None, None)
    return out


def test_next_in_order_matches_brute_force_with_chunks(spark):
    for seed in (1, 2):
        rows = _rows(seed)
        df = spark.createDataFrame(rows, "k string, t timestamp, n long, v string")
        for chunk in (5, 1_000_000):
            got = next_in_order(df, "k", "t", "n", ["v"], rows_per_chunk=chunk).collect()
            assert len(got) == len(rows)
            assert {r.n: (r.next_v, r.next_t) for r in got} == _brute(rows)


def test_next_in_order_equals_window_lead(spark):
    rows = _rows(3)
    df = spark.createDataFrame(rows, "k string, t timestamp, n long, v string")
    w = Window.partitionBy("k").orderBy("t", "n")
    lead = df.select("n", F.lead("v").over(w).alias("v2")).collect()
    got = next_in_order(df, "k", "t", "n", ["v"], rows_per_chunk=3).select("n", "next_v").collect()
    assert sorted(map(tuple, lead), key=repr) == sorted(map(tuple, got), key=repr)


def test_first_in_order(spark):
    rows = _rows(4)
    df = spark.createDataFrame(rows, "k string, t timestamp, n long, v string")
    got = {r.k: (r.n, r.n_rows) for r in first_in_order(df, "k", "t", "n", ["n", "v"]).collect()}
    expected = {}
    for r in sorted(rows, key=lambda r: (r[1], r[2])):
        n, c = expected.get(r[0], (r[2], 0))
        expected[r[0]] = (n, c + 1)
    assert got == expected


def _bunched_rows(seed: int):
    """A hot key with a few rows spread over a year and most rows inside one hour."""
    rnd = random.Random(seed)
    rows = []
    for i in range(300):
        if i < 10:
            t = BASE + dt.timedelta(days=rnd.randrange(365))
        elif i < 290:
            t = BASE + dt.timedelta(days=200, seconds=rnd.randrange(3600))
        else:
            t = BASE + dt.timedelta(days=100)  # one instant shared by several rows
        rows.append(("hot" if i % 10 else f"k{i % 3}", t, i, rnd.choice(["a", "b", None])))
    return rows


def _largest_chunk(df, target: int) -> int:
    t_us, tie = F.unix_micros("t"), F.col("n")
    hot = sequence._hot_key_table(df, "k", t_us, target, 100)
    splits = sequence._split_overfull(df.select("k", "t", "n"), "k", t_us, tie, hot, target)
    return sequence._assign_chunks(df, "k", t_us, tie, hot, splits).groupBy("k", "_chunk").count().agg(F.max("count")).first()[0]


def test_next_in_order_splits_bunched_chunks(spark):
    rows = _bunched_rows(5)
    df = spark.createDataFrame(rows, "k string, t timestamp, n long, v string")
    assert _largest_chunk(df, 20) <= 20
    for chunk in (4, 20, 1_000_000):
        got = next_in_order(df, "k", "t", "n", ["v"], rows_per_chunk=chunk).collect()
        assert len(got) == len(rows)
        assert {r.n: (r.next_v, r.next_t) for r in got} == _brute(rows)


@pytest.mark.parametrize("most_broadcast", [100_000, 0])
def test_purchases_of_one_day_are_split_by_their_numbers(spark, monkeypatch, most_broadcast):
    monkeypatch.setattr(sequence, "MAX_SPLIT_CHUNKS", most_broadcast)
    rnd = random.Random(6)
    numbers = rnd.sample(range(100), 60) + rnd.sample(range(10**15, 10**15 + 10**4), 140)
    rows = [("hot", BASE, n, str(n % 7)) for n in numbers] + [("other", BASE, 10**16, "x")]
    df = spark.createDataFrame(rows, "k string, t timestamp, n long, v string")
    assert _largest_chunk(df, 25) <= 25
    got = next_in_order(df, "k", "t", "n", ["v"], rows_per_chunk=25).collect()
    assert {r.n: (r.next_v, r.next_t) for r in got} == _brute(rows) and len(got) == len(rows)
