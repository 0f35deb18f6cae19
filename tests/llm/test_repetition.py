"""Repetition measures against a plain count, and the rows that the rules keep."""

from __future__ import annotations

import random
import re

import numpy as np

from shoplake.llm import repetition
from shoplake.llm.textarrays import mix


def counted(text: str | None) -> dict[str, int]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)

    def covered(size: int) -> int:
        seen, at = {}, set()
        for i in range(len(words) - size + 1):
            seen.setdefault(tuple(words[i:i + size]), []).append(i)
        for places in seen.values():
            if len(places) > 1:
                at |= {i + k for i in places for k in range(size)}
        return len(at)

    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": covered(3), "covered_words": covered(repetition.LONG_WORDS)}


def test_measures_match_a_plain_count(make_docs, odd_texts):
    docs = make_docs(list(enumerate(odd_texts)))
    found = {r.doc_id: r.asDict() for r in repetition.repetition_measures(docs, ["doc_id"]).collect()}
    for k, text in enumerate(odd_texts):
        want = counted(text)
        assert {m: found[k][m] for m in want} == want, (k, (text or "")[:40])
    assert found[8]["longest_repeat"] == 299


def test_longest_repeat_matches_a_plain_search():
    rng = random.Random(8)
    for _ in range(60):
        texts = [[rng.randrange(rng.choice([1, 2, 5])) for _ in range(rng.randrange(25))] for _ in range(4)]
        words = np.array([w for t in texts for w in t], np.uint64)
        found = repetition.longest_repeats(mix(words + np.uint64(1)), np.repeat(np.arange(4), [len(t) for t in texts]))
        want = [max((k for k in range(1, len(t) - i + 1) if any(t[j:j + k] == t[i:i + k] for j in range(len(t) - k + 1) if j != i)), default=0)
                for t in texts for i in range(len(t))]
        assert found.tolist() == want


def test_one_long_repeat_is_enough(make_docs, prose):
    passage = prose(260, 5)
    docs = make_docs([(1, " ".join([prose(900, 6), passage, prose(900, 7), passage])), (2, " ".join([prose(900, 6), prose(260, 8), prose(900, 7), passage]))])
    measured = {r.doc_id: r for r in repetition.repetition_measures(docs, ["doc_id"]).collect()}
    assert measured[1].longest_repeat >= 260 and measured[1].covered_words < repetition.MAX_COVERED * measured[1].n_words
    assert [r.doc_id for r in repetition.keep_unrepetitive(docs).collect()] == [2]


def test_kept_rows_keep_their_columns(make_docs, prose):
    passage = prose(300, 5)
    rows = [(1, prose(100, 4), "en", "s", 1, 7), (2, passage + " " + passage, "en", "s", 1, 8), (3, None, "en", None, None, None)]
    docs = make_docs(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, n_words bigint")
    kept = repetition.keep_unrepetitive(docs)
    assert kept.columns == docs.columns
    assert [tuple(r) for r in kept.collect()] == rows[:1]
    assert repetition.keep_unrepetitive(docs.limit(0)).count() == 0


def test_a_long_text_may_repeat_a_passage(make_docs, prose):
    passage = prose(201, 5)
    docs = make_docs([(1, " ".join([prose(2500, 6), passage, prose(2500, 7), passage]))])
    assert repetition.keep_unrepetitive(docs).count() == 1
