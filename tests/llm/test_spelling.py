"""Near words and groups compared with a comparison of all words."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

from shoplake.llm.spelling import near_words, spelling_groups, word_counts


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[k + (len(a) >= len(b)):] == b[k + (len(b) >= len(a)):]


def plain_groups(counts, least, ratio):
    words = {w: n for w, n in counts.items() if n >= least}
    out = {}
    for w, n in words.items():
        near = sorted((x for x in words if one_edit(w, x)), key=lambda x: (-words[x], x))
        form = near[0] if near and words[near[0]] >= ratio * n else None
        out[w] = (form, n, len(near), words.get(form))
    def root(w):
        return root(out[w][0]) if out[w][0] else w
    return {w: (v[0], root(w), *v[1:]) for w, v in out.items()}


def test_groups_equal_a_comparison_of_all_words(spark):
    rng = random.Random(1)
    letters = "abeÀéÿx"
    words = {"".join(rng.choice(letters) for _ in range(rng.randrange(6, 10))) for _ in range(150)}
    for w in list(words) * 4:  # replaced, inserted and deleted letters at either end and inside
        at = rng.randrange(len(w))
        words |= {w[:at] + rng.choice(letters) + w[at + 1:], w[:at] + rng.choice(letters) + w[at:], w + "a", w[:at] + w[at + 1:]}
    counts = {w: int(5 ** rng.uniform(0, 6)) for w in sorted(words) if len(w) >= 6}
    table = spark.createDataFrame(list(counts.items()), "word string, n bigint")
    got = {r.word: tuple(r)[1:] for r in spelling_groups(table).collect()}
    expected = plain_groups(counts, 5, 5)
    assert got == expected
    assert any(v[0] and v[0] != v[1] for v in expected.values())  # forms that have forms


def test_signatures_are_not_broadcast(spark, capsys):
    few = spark.range(1000).selectExpr("concat('spelling', id) AS word")  # as small to Spark as a stored table of words
    near_words(few).explain()
    assert "SortMergeJoin" in (plan := capsys.readouterr().out) and "Broadcast" not in plan


def test_long_words_and_empty_tables(spark):
    long = "ab" * 20_000
    table = spark.createDataFrame([(long,), (long[:-1],), (long + "c",)], "word string")
    assert {tuple(r) for r in near_words(table).collect()} == {(long[:-1], long), (long, long + "c")}
    assert spelling_groups(table.selectExpr("word", "1L AS n")).count() == 0


def test_counts_equal_a_plain_count(make_docs, odd_texts):
    rows = list(enumerate(odd_texts)) + [(k, "Éclair ÀÉÎ×ab naïveté Schrödinger_Größen o'clocks ABCDEFG " * (k % 5)) for k in range(20, 90)] + [(None, "abcdefg")]
    expected = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            word = run if h % 199 else run[:h % len(run)] + run[h % len(run) + 1:]
            expected[word] += len(word) >= 6
    assert {r.word: r.n for r in word_counts(make_docs(rows)).collect()} == {w: n for w, n in expected.items() if n}
