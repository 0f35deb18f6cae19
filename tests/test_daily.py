"""Whole merge and daily jobs on a few chats made up for the tests, starting from stores that hold little or nothing."""

from __future__ import annotations

import datetime as dt
import itertools
import json

import pytest

from shoplake import schemas
from shoplake.plans import daily, ingest, merges, pulls, reports
from shoplake.plans.merges import ChatStores
from shoplake.session import run_folder
from shoplake.sources.answers import land_answers

UTC = dt.timezone.utc


def day(d: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2024, 12, d, hour, tzinfo=UTC)


def ms(t: dt.datetime) -> int:
    return int(t.timestamp() * 1000)


def details(chat, start, at=None, tags=("billing",)):
    return chat, at or day(30), "r", json.dumps({"data": {"chat_id": f"s{chat}", "type": "chat", "start_time": ms(start), "end_time": ms(start) + 1000, "tags": list(tags)}})


def export(chat, start, at=None, text="hi", rating=None):
    messages = [{"sequence_id": "1", "type": "text", "sender": {"type": "bot"}, "message": {"text": text}}]
    if rating:
        messages.append({"sequence_id": "2", "type": "info", "message": {"mode": "feedback", "rating": rating}})
    return chat, at or day(30), "r", json.dumps({"url": None, "data": {"id": chat, "visitor_details": {"time": {"start_time": ms(start)}}, "messages": messages}})


def listing(page, department, chats):
    items = [{"id": c, "status": status, "department_id": department, "start_time": ms(start)} for c, start, status in chats]
    return page, department, day(31), json.dumps({"data": items})


@pytest.fixture
def landed(spark):
    def make(pages=(), details=(), exports=()):
        return (spark.createDataFrame(list(pages), schemas.LISTING_PAGES), spark.createDataFrame(list(details), schemas.LANDED),
                spark.createDataFrame(list(exports), schemas.LANDED))
    return make


@pytest.fixture
def stores(spark, request):
    """Empty stores, as a first deployment has them."""
    root = run_folder(spark, "daily-test")
    return ChatStores(root, f"daily_test_{root[-12:]}").create_if_missing(spark)


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect() if columns else df.collect()), key=repr)


def test_both_merges_by_value(spark, landed, stores):
    cut_off = ("4", day(30), "r", '{"data": {"chat_id"')
    _, d, e = landed(details=[details("1", day(3), tags=["a", "", "b"]), details("1", day(2)), details("2", day(4)), cut_off],
                     exports=[export("1", day(3), at=day(10), text="old"), export("1", day(3), at=day(11), text="Sorry, I couldn&#39;t find  any answer", rating=4),
                              export("2", day(4), text="I will transfer you to a live chat"), cut_off])
    log = merges.merge_all(spark, d, e, stores)
    assert rows(stores.tags.read(spark), "chat_id", "tags", "start_date") == [("1", ["a", "b"], dt.date(2024, 12, 3)), ("2", ["billing"], dt.date(2024, 12, 4))]
    found = {r.chat_id: r for r in stores.conversations.read(spark).collect()}
    assert found["1"].chat == '[{"id":"1","sender":"bot","message":"Sorry, I couldn\'t find any answer","meta":{"articles":null,"flow_rating":null}}]'
    assert (found["1"].contains_unmatched_response, found["1"].happiness_rating, found["2"].asked_to_speak_with_agent) == (1, 4, 1)
    assert rows(spark.read.parquet(stores.quarantine), "source", "chat_id", "body") == [(s, "4", cut_off[3]) for s in ("chat_details", "chat_exports")]
    assert spark.read.table(f"{stores.database}.conversations_staging").count() == 3
    stored_log = spark.read.parquet(stores.run_log)
    assert rows(stored_log, "run_id", "num_conversations") == rows(log, "run_id", "num_conversations") == [(log.first().run_id, 3)]
    by_tag = {r.tag: (r.n_chats, r.n_unmatched, r.n_rated, r.avg_happiness_rating) for r in reports.outcomes_by_tag(stores.conversations.read(spark), stores.tags.read(spark)).collect()}
    assert by_tag == {"a": (1, 1, 1, 4.0), "b": (1, 1, 1, 4.0), "billing": (1, 0, 0, None)}


def test_backfill_passes_quiet_days(spark, landed, stores):
    stores.tags.merge(spark, spark.createDataFrame([("old", "s", "chat", day(1, 0), None, None, None, [], None)], schemas.TAGS), stores.scratch("seed"))
    chats = [("1", day(2), "closed"), ("2", day(6), "closed")]
    tables = landed([listing(1, "dept-a", chats)], [details(c, t) for c, t, _ in chats], [export(c, t) for c, t, _ in chats])
    runs = ingest.backfill(spark, *tables, stores, "dept-a", day(8)).collect()
    assert [r.num_conversations for r in runs] == [0, 1, 0, 0, 0, 1, 0, 0]
    assert all(b.from_time - a.to_time == dt.timedelta(milliseconds=1) for a, b in zip(runs, runs[1:]))
    assert runs[-1].to_time.replace(tzinfo=UTC) == day(8)
    assert [r[0] for r in rows(stores.conversations.read(spark), "chat_id")] == ["1", "2"]


def test_departments_share_one_window(spark, landed, stores):
    stores.tags.merge(spark, spark.createDataFrame([("old", "s", "chat", day(1), None, None, None, [], None)], schemas.TAGS), stores.scratch("seed"))
    chats = {"dept-a": [("1", day(2, 11), "closed")], "dept-b": [("2", day(1, 13), "closed"), ("3", day(2, 10), "open")], "dept-c": []}
    every = [c for found in chats.values() for c in found]
    tables = landed([listing(k, d, c) for k, (d, c) in enumerate(chats.items())], [details(c, t) for c, t, _ in every], [export(c, t) for c, t, _ in every])
    runs = ingest.all_departments(spark, *tables, stores, day(9)).collect()
    assert [(r.department_id, r.num_conversations) for r in runs] == [("dept-a", 1), ("dept-b", 1), ("dept-c", 0)]
    assert len({(r.from_time, r.to_time) for r in runs}) == 1


def test_refresh_drops_expired_days_and_can_run_again(spark, landed, stores):
    _, d, e = landed(details=[details("1", day(1)), details("2", day(20)), details("3", day(20))], exports=[export("2", day(20))])
    stores.tags.merge(spark, spark.createDataFrame([("old", "s", "chat", day(2), None, None, None, [], None), ("kept", "s", "chat", day(20), None, None, None, [], None),
                                                    ("no time", "s", "chat", None, None, None, None, [], None)], schemas.TAGS), stores.scratch("seed"))
    want = [("conversation_store", dt.date(2024, 12, 20), 1, 1, 1), ("tag_store", None, 1, 1, 0), ("tag_store", dt.date(2024, 12, 20), 3, 3, 2)]
    for _ in range(2):
        assert rows(daily.refresh_stores(spark, d, e, stores, dt.date(2025, 1, 10))) == want
    assert stores.tags.days(spark) == [dt.date(2024, 12, 20)]


def test_yesterday_is_a_local_day_for_all_departments(spark, landed, stores):
    chats = {"dept-a": [("1", day(29, 23), "closed"), ("2", day(30, 22), "closed"), ("3", day(30, 23), "closed"), ("4", day(29, 22), "closed")], "dept-b": []}
    tables = landed([listing(k, d, c) for k, (d, c) in enumerate(chats.items())], [details("1", day(29, 23)), ("2", day(30), "r", "cut off")],
                    [export("1", day(29, 23)), export("2", day(30, 22)), export("3", day(30, 23))])
    found = daily.ingest_yesterday(spark, *tables, stores, day(31))
    assert rows(found, "department_id", "label", "from_ms", "to_ms", "num_conversations", "n_details", "n_exports") == [
        ("dept-a", dt.date(2024, 12, 30), ms(day(29, 23)), ms(day(30, 23)) - 1, 2, 1, 2), ("dept-b", dt.date(2024, 12, 30), ms(day(29, 23)), ms(day(30, 23)) - 1, 0, 0, 0)]
    assert [r[0] for r in rows(stores.conversations.read(spark), "chat_id")] == ["1", "2"]
    assert spark.read.parquet(stores.run_log).count() == 2


def test_chats_that_the_window_passed_are_recovered(spark, landed, stores):
    seed = [("mark", day(20)), ("has tags", day(5))]
    stores.tags.merge(spark, spark.createDataFrame([(c, "s", "chat", t, None, None, None, [], None) for c, t in seed], schemas.TAGS), stores.scratch("seed"))
    chats = [("has tags", day(5), "closed"), ("late", day(6), "closed"), ("late", day(7), "closed"), ("never landed", day(8), "closed"), ("open", day(8), "open"), ("next", day(21), "closed")]
    tables = landed([listing(1, "dept-a", chats)], [details(c, t) for c, t, _ in chats if c != "never landed"], [export(c, t) for c, t, _ in chats if c != "never landed"])
    found = daily.recover_missed(spark, *tables, stores, day(31))
    assert rows(found) == [("has tags", day(5).replace(tzinfo=None), True, False, True, True), ("late", day(6).replace(tzinfo=None), False, False, True, True),
                           ("never landed", day(8).replace(tzinfo=None), False, False, False, False)]
    assert {r[0] for r in rows(stores.tags.read(spark), "chat_id")} == {"mark", "has tags", "late"}


response_ids = itertools.count(1)


def answer(pull, endpoint, asked_for, attempt=1, status=200, body=None):
    page, chat = (asked_for, None) if endpoint == "list" else (None, asked_for)
    return next(response_ids), pull, endpoint, f"dept-{pull}", page, chat, attempt, status, day(30), body


def page(*ids):
    return json.dumps({"data": [{"id": i, "status": "closed", "start_time": ms(day(3))} for i in ids]})


def test_recorded_answers_become_landed_rows(spark, stores):
    full = [f"x{k}" for k in range(99)]
    responses = [
        # Complete after retries; the second chat's export never came, and a later success doesn't count.
        answer(1, "list", 1, 1, 503, "<html>"), answer(1, "list", 1, 2, None), answer(1, "list", 1, 3, 200, page("1", 2, None)),
        answer(1, "details", "1", 1, 200, details("1", day(3))[3]), answer(1, "details", "1", 2, 200, details("1", day(9))[3]), answer(1, "details", "2", 1, 200, details("2", day(3))[3]),
        answer(1, "export", "1", 1, 200, export("1", day(3))[3]), answer(1, "export", "2", 1, 404, "{}"),
        # A gap after a full page, though a later page has an answer.
        answer(2, "list", 1, 1, 200, page(*full)), answer(2, "list", 2, 1, 500, None), answer(2, "list", 3, 1, 200, page("9")), answer(2, "details", "x1", 1, 200, details("x1", day(3))[3]),
        # Ends with a full page that was never followed by another request; has no answer at all; ends with an empty page.
        answer(3, "list", 1, 1, 200, page(*full)), answer(4, "list", 1, 1, 429, None), answer(5, "list", 1, 1, 200, page(*full)), answer(5, "list", 2, 1, 200, page()),
        # A page whose text was cut off is no answer.
        answer(6, "list", 1, 1, 200, '{"data": ['),
    ]
    table = spark.createDataFrame(responses, schemas.API_RESPONSES)
    want = [(1, "dept-1", None, 2, 2, 1, 2, 1, 3), (2, "dept-2", 2, 0, 0, 0, 0, 0, 1), (3, "dept-3", 2, 0, 0, 0, 0, 0, 0), (4, "dept-4", 1, 0, 0, 0, 0, 0, 1),
            (5, "dept-5", None, 99, 0, 0, 0, 0, 0), (6, "dept-6", 1, 0, 0, 0, 0, 0, 0)]
    for _ in range(2):
        assert rows(pulls.ingest_pulls(spark, table, stores)) == want
    assert rows(stores.tags.read(spark), "chat_id", "start_date") == [("1", dt.date(2024, 12, 3)), ("2", dt.date(2024, 12, 3))]
    assert rows(land_answers(table).listing_pages, "pull_id") == [(1,), (5,), (5,)]
    assert {(r.department_id, r.status) for r in spark.read.parquet(stores.run_log).collect()} == {(f"dept-{k}", "closed" if k in (1, 5) else "broken") for k in range(1, 7)}
