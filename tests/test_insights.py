"""Unanswered questions and offered articles, against a plain count over random chats made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from shoplake import schemas
from shoplake.plans.insights import article_outcomes, repeat_contacts, unanswered_questions
from tests.helpers import T0, landed

MISS = "Sorry, I couldn&#39;t find any answer"


def chats():
    rng = random.Random(8)
    for k in range(300):
        texts = {"visitor": ["where is it?", "where  is it?", " hi", None], "bot": [MISS, "ok", None], "operator": ["hello", MISS], None: ["x"]}
        said = []
        for _ in range(rng.randrange(9)):
            sender = rng.choice(list(texts))
            said.append((sender, rng.choice(texts[sender]), rng.choice([None, [], ["a"], ["b", None, "b"], ["a", "A"]])))
        yield str(k), said, rng.choice([None, 2, 5])


def body(chat, said, rating):
    messages = [{"sequence_id": str(i), "type": "text", "sender": {"type": s}, "message": {"text": t}, "meta": {"display_card": {"articles": a}}} for i, (s, t, a) in enumerate(said)]
    return {"url": None, "data": {"id": chat, "messages": [*messages, {"type": "info", "message": {"mode": "feedback", "rating": rating}}]}}


def test_insights_equal_a_plain_count(spark):
    every = list(chats())
    old = [body(c, [("visitor", "an older export", ["a"]), ("bot", MISS, None)], 1) for c, _, _ in every[:20]]
    exports = landed(spark, [body(*c) for c in every] + old + [body(*every[3])], [c[0] for c in every] + [c[0] for c in every[:20]] + ["3"],
                     [T0] * len(every) + [T0 - dt.timedelta(days=1)] * 20 + [T0])
    asked, articles = defaultdict(lambda: [0, 0, set()]), defaultdict(lambda: [0, 0, 0, []])
    for chat, said, rating in every:
        rows = [(s, " ".join(t.replace("  ", " ").split(" "))) for s, t, _ in said if t is not None]
        for i, (sender, text) in enumerate(rows):
            if sender == "visitor":
                rest = rows[i + 1:]
                until = next((k for k, r in enumerate(rest) if r[0] == "visitor"), len(rest))
                missed = any(r == ("bot", MISS) for r in rest[:until])
                asked[text][0] += 1
                asked[text][1] += missed
                asked[text][2] |= {chat} if missed else set()
        for article in {a for *_, found in said for a in found or [] if a}:
            first = next(i for i, m in enumerate(said) if article in (m[2] or []))
            found = articles[article]
            found[0] += sum((m[2] or []).count(article) for m in said)
            found[1] += 1
            found[2] += any(m[0] == "operator" for m in said[first + 1:])
            found[3] += [rating] if rating else []
    got = {r.question: (r.n_asked, r.n_unanswered, round(r.unanswered_share, 9), r.n_chats) for r in unanswered_questions(exports).collect()}
    assert got == {q: (n, m, round(m / n, 9), len(c)) for q, (n, m, c) in asked.items() if m} and len(got) == 2
    got = {r.article: (r.n_offers, r.n_chats, r.n_to_operator, r.n_rated, round(r.avg_happiness_rating, 9)) for r in article_outcomes(exports).collect()}
    assert got == {a: (n, c, o, len(r), round(sum(r) / len(r), 9)) for a, (n, c, o, r) in articles.items()} and len(got) == 3


def test_repeat_contacts_equal_a_comparison_of_all_rows(spark):
    rng, rows = random.Random(9), []
    for _ in range(500):
        # Made-up addresses; few chats and instants, so that many rows share them.
        visitor = rng.choice([None, "", " ", " Ann@x.invalid", "ann@x.invalid", "bo@x.invalid", "cy@x.invalid ", *(f"v{k}@x.invalid" for k in range(20))])
        start = rng.choice([None, *(T0 + dt.timedelta(hours=7 * rng.randrange(12)) for _ in range(9))])
        rows.append((rng.choice([None, "1", "1", "2", "3"]), start, visitor, rng.choice([None, "bot", "operator"]), rng.randrange(2)))
    table = spark.createDataFrame([(c, t, *[None] * 4, v, *[None] * 2, by, None, None, bad, 0) for c, t, v, by, bad in rows], schemas.CONVERSATIONS)
    kept = [(c, t, v.strip(" ").lower(), by, bad) for c, t, v, by, bad in rows if c and t and v and v.strip(" ")]
    want = defaultdict(lambda: [0, []])
    for c, t, v, by, bad in kept:
        later = [u for d, u, w, *_ in kept if w == v and u > t and d != c]
        want[by, bad][0] += 1
        want[by, bad][1] += [(min(later) - t).total_seconds() / 86_400] if later else []
    got = {(r.chat_closed_by, r.contains_unmatched_response): (r.n_chats, r.n_returned, round(r.avg_days_to_return, 9)) for r in repeat_contacts(table).collect()}
    assert got == {k: (n, len(d), round(sum(d) / len(d), 9)) for k, (n, d) in want.items()}
