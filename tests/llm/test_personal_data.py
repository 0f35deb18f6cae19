"""Patterns against a plain search, message passing against full enumeration, and other mentions of a number.

All addresses and numbers are made up.
"""

from __future__ import annotations

import hashlib
import itertools
import re

import numpy as np

from shoplake.llm import personal_data as pd_

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
TEXTS = ["mail a.b@c.de_x@y.org, or _@-.- and x@y", "1.2.3.4.5.6.7.8 999.1.1.1 0001.2.3.4 10.0.0.255", "4539 1488 0343 6467 4539-1488-0343-6467 45391488034364671234567",
         "+1 (301) 555-0346 and +44.20.7946.0958 or +12", "é 漢 4539148803436467 \n+1 (301) 555-0346.", "@@@ 1-1 +1-2 a@b.c@d.e", None, "", "no data", "12 " * 3000, "x" * 50_000 + " a@b.cd"]


def test_patterns_match_a_plain_search():
    for text in TEXTS:
        want = sorted((m.start(), k, m.end()) for k, kind in enumerate(pd_.KINDS) for m in re.finditer(PLAIN[kind], (text or "")[-3000:]) if pd_.valid(kind, m[0]))
        shift = max(len(text or "") - 3000, 0)
        assert pd_.matched(text or "") == [(s + shift, k, e + shift) for s, k, e in want], text[:60]


def test_messages_give_exact_marginals_on_a_tree():
    rng = np.random.default_rng(1)
    own, edges, potentials = rng.normal(size=(5, 3)), np.array([(0, 1), (1, 2), (1, 3), (3, 4)]), rng.normal(size=(4, 3, 3))
    want = np.zeros((5, 3))
    for labels in itertools.product(range(3), repeat=5):
        weight = np.exp(sum(own[i, x] for i, x in enumerate(labels)) + sum(p[labels[a], labels[b]] for (a, b), p in zip(edges, potentials, strict=True)))
        want[range(5), labels] += weight
    assert np.allclose(pd_.beliefs(own, edges, potentials), want / want.sum(1, keepdims=True))


def test_other_mentions_are_added(make_docs, prose):
    rows = [(k, prose(30, k) + f" +1 ({300 + k}) 555-{1000 + k} " + prose(30, k + 500) + f" v{k}.2 in 20{10 + k % 9}") for k in range(40)]
    rows += [(100, "Call +1 (212) 555-0188 today. " + prose(40, 9) + " or 212-555-0188 later; order 4111111111111112 of 5550188x is 12,345.67"),
             (101, "no phone: 212-555-0188 and 999.999.1.1 and 2390409500648961"), (102, None), (103, "")]
    found = {r.doc_id: r.spans for r in pd_.personal_data(make_docs(rows), "doc_id").collect()}
    text = rows[40][1]
    assert [text[s.start:s.end] for s in found[100] if s.added] == ["212-555-0188", "5550188x"]
    assert [text[s.start:s.end] for s in found[100] if not s.added] == ["+1 (212) 555-0188"]
    assert found[101] == found[102] == found[103] == []
    assert all(len(found[k]) == 1 and not found[k][0].added for k in range(40))
    assert pd_.personal_data(make_docs(rows).limit(0), "doc_id").count() == 0


def test_query_counts_each_kind(make_docs, tmp_path, spark):
    make_docs(list(enumerate(TEXTS))).write.parquet(str(tmp_path / "documents.parquet"))
    for r in pd_.personal_data_query(spark, str(tmp_path)).collect():
        spans = [(pd_.KINDS[k], s, e) for s, k, e in pd_.matched(TEXTS[r.doc_id] or "")]
        joined = ",".join(f"{k}:{s}:{e}" for k, s, e in spans)
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(sum(s[0] == k for s in spans) for k in pd_.KINDS)
        assert r.base_sha256 == hashlib.sha256(joined.encode()).hexdigest() and set(joined.split(",")) <= set(r.spans.split(","))


def test_numbers_in_groups_are_linked_with_other_forms():
    field = pd_.Field({})
    for first, others in {"+44 20 7946 0958": ["020-7946-0958", "020 7946 0958"], "4539 1488 0343 6467": ["4539.1488.0343.6467", "4539. 1488. 0343. 6467"]}.items():
        for other in others:
            text = f"Write {first} down or take {other} instead of 7946 0959"
            assert [text[s:e] for s, _, e, added in field.spans([text])[0] if added] == [other], other


def test_a_label_reaches_every_mention():
    text = "Call +1 (212) 555-0188" + " or else 212-555-0188" * 1000
    assert sum(added for *_, added in pd_.Field({}).spans([text])[0]) == 1000


def test_numbers_with_many_dots_are_no_addresses(make_docs):
    texts = ["see pages 3...5", "5...10 1..2.3 1-2.3.4.5 1.2.3. .1.2.3", "0" * 5000 + ".1.2.3 and 1.2.3." + "9" * 5000, "1.2.3.4 ٣.1.2.3"]
    found = {r.doc_id: [s.kind for s in r.spans] for r in pd_.personal_data(make_docs(list(enumerate(texts))), "doc_id").collect()}
    assert found == {0: [], 1: [1], 2: [1], 3: [1]}


def test_spans_do_not_depend_on_the_other_texts():
    texts = ["follow @site.org now", "Call +1 (212) 555-0188 or 212-555-0188", "mail ann@site.org", "again 212-555-0188", "@site.org and @site.org", *TEXTS]
    field = pd_.Field({("form", f"{pd_.form('@site.org', True)}:0"): 50})
    assert field.spans(texts) == [field.spans([t])[0] for t in texts]
