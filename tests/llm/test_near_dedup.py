"""Components of near duplicates against all pairs compared one by one."""

from __future__ import annotations

import random
import re

from shoplake.llm import near_dedup


def shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return frozenset()
    return frozenset([tuple(words)]) if len(words) < 4 else frozenset(tuple(words[i:i + 4]) for i in range(len(words) - 3))


def plain_components(rows) -> dict:
    sets, root = {i: shingles(t) for i, t in rows}, {i: i for i, _ in rows}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            both = len(sets[a] & sets[b])
            if sets[a] and sets[b] and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                x, y = sorted((top(a), top(b)))
                root[y] = x
    return {i: (len(sets[i]), top(i)) for i in ids}


def edited(text: str, share: float, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(f"new{rng.random()}" if rng.random() < share else w for w in text.split(" "))


def test_components_match_all_pairs(make_docs, prose, odd_texts):
    rng = random.Random(3)
    texts = list(odd_texts)
    for family in range(6):  # copies of copies, from almost equal to just too different
        base = prose(rng.choice([60, 200, 700]), 100 + family)
        texts += [base.upper()] + [edited(base, rng.choice([0.003, 0.01, 0.02, 0.03, 0.05]), 10 * family + k) for k in range(12)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    docs = make_docs(rows)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_duplicates(docs).collect()}
    assert found == plain_components(rows)

    kept = near_dedup.keep_one_of_similar(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for _, c in found.values()})


def test_many_texts_around_a_missing_middle(make_docs, prose):
    """Most of these resemble each other a little too little, and their common origin isn't there."""
    base = prose(120, 5)
    rows = list(enumerate(edited(base, share, 1000 * k + n) for k, share in enumerate([0.005, 0.015, 0.03, 0.045]) for n in range(40)))
    rows += [(200 + n, edited(edited(base, 0.05, n % 4), 0.01, 7000 + n)) for n in range(24)]  # families that share their edits
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_duplicates(make_docs(rows)).collect()}
    want = plain_components(rows)
    assert found == want and len({c for _, c in want.values()}) > 20


def test_links_across_alone(spark):
    """Without any links found before, groups of sets are joined just as by comparing all pairs."""
    rng = random.Random(8)
    sets = {}
    for group in range(3):  # the first two have no middle in common
        base = set(rng.sample(range(10_000), 60))
        for n in range(60):
            gone = set(rng.sample(sorted(base), rng.randint(0, 9)))
            sets[100 * group + n] = (base - gone) | set(rng.sample(range(10_000 + 40 * group), len(gone)))
    table = spark.createDataFrame([(k, sorted(v), len(v)) for k, v in sets.items()], "node bigint, members array<bigint>, n int")
    groups = spark.createDataFrame([(k // 200, k, k) for k in sets], "group bigint, node bigint, root bigint")
    links = {(r.a, r.b) for r in near_dedup.links_across(groups, table).collect()}
    true = {(a, b) for a in sets for b in sets if a < b and a // 200 == b // 200 and 10 * len(sets[a] & sets[b]) >= 8 * len(sets[a] | sets[b])}

    def roots(pairs):
        root = {k: k for k in sets}
        for a, b in sorted(pairs):
            old, new = root[b], root[a]
            root = {k: new if r == old else r for k, r in root.items()}
        return {frozenset(k for k in sets if root[k] == r) for r in set(root.values())}

    assert links <= true and roots(links) == roots(true) and len(links) < len(true)


def test_odd_tables(make_docs):
    docs = make_docs([(None, "a b c d e"), (3, "A B c d e"), (3, "A B c d e"), (None, None)])
    found = near_dedup.near_duplicates(docs).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in found) == [("3", "3"), ("3", "3"), ("None", "3"), ("None", "None")]
    assert len(near_dedup.keep_one_of_similar(docs).collect()) == 2
    assert near_dedup.keep_one_of_similar(docs.limit(0)).count() == 0
