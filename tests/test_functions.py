"""Column functions and payload flattening on invented edge payloads."""

from __future__ import annotations

import datetime as dt
import itertools
import re

from pyspark.sql import functions as F

from shoplake.functions.text import RUN_SIGNS, WHITESPACE_RUN, asked_to_speak_with_agent, clean_html, contains_in_order, contains_unmatched_response, url_chat_id
from shoplake.plans import chats
from tests.helpers import landed

UTC = dt.timezone.utc


def _naive(y, mo, d, h=0, mi=0, s=0, us=0):
    return dt.datetime(y, mo, d, h, mi, s, us)


def test_epoch_coerce_seconds_millis_and_junk(spark):
    values = [1700000000, "1700000000123", 99999999999, 100000000000, "3.5", 3.7, None, "x", " 12 ", True]
    bodies = [{"data": {"start_time": v, "end_time": v}} for v in values]
    got = chats.epoch_coerce(landed(spark, bodies)).orderBy(F.col("chat_id").cast("int")).collect()
    starts = [r.start_time for r in got]
    assert starts[0] == _naive(2023, 11, 14, 22, 13, 20)
    assert starts[1] == _naive(2023, 11, 14, 22, 13, 20, 123000)
    assert starts[2] == _naive(5138, 11, 16, 9, 46, 39)
    assert starts[3] == _naive(1973, 3, 3, 9, 46, 40)
    assert starts[4] is None
    assert starts[5] == _naive(1970, 1, 1, 0, 0, 3)
    assert starts[6] is None and starts[7] is None
    assert starts[8] == _naive(1970, 1, 1, 0, 0, 12)
    assert starts[9] is None


def test_clean_html_replacements_run_once(spark):
    cases = [("a&#39;b", "a'b"), ("&quot;x&quot;", '"x"'), ("&amp;quot;", "&quot;"), ("a&nbsp;&nbsp;b", "a b"),
             ("a b", "a b"), ("a\t\n b", "a b"), ("a\u000bb", "a\u000bb"), (None, None),
             ("&apos;&#x27;&#x2019;", "'''"), ("x\r\n\f y", "x y")]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r[0] for r in df.select(clean_html(F.col("s"))).collect()]
    assert got == [e for _, e in cases]


def test_entities_are_found_without_patterns(spark):
    """In long chats a pattern takes much longer than a plain search; only runs of white space need one."""
    assert str(clean_html(F.col("s"))).count("regexp_replace") == 1


def test_cleaning_leaves_single_spaces_alone():
    """Replacing every space of a long chat by itself takes longer than all else in the cleaning."""
    assert re.sub(WHITESPACE_RUN, "_", " a b  c\td \u00a0e\u00a0f\n ") == " a b_c_d_e_f_"


def test_every_run_of_white_space_has_a_sign():
    """Only texts with a sign are searched for runs."""
    texts = ["".join(t) for n in range(4) for t in itertools.product("a \t\n\r\f\u00a0\u000b", repeat=n)]
    assert all(bool(re.search(WHITESPACE_RUN, t)) == any(sign in t for sign in RUN_SIGNS) for t in texts)


def test_url_chat_id(spark):
    df = spark.createDataFrame(
        [("h/conversations/77/export?x", "9"), ("h/other", "9"), (None, "9"), ("", "9"),
         ("a/conversations/5", "9"), ("a/conversations/6/x/conversations/7/export", "9")], "u string, f string")
    got = [r[0] for r in df.select(url_chat_id(F.col("u"), F.col("f"))).collect()]
    assert got == ["77", "9", "9", "9", "5", "6/x/conversations/7"]


def test_tag_names_keep_order_and_repeats(spark):
    bodies = [{"data": {"tags": [{"name": "a"}, "b", "", {"name": None}, 7, "a", {"id": 3}, {"name": 5}]}},
              {"data": {"tags": None}}, {"data": {"tags": "x"}}, {"data": {}}]
    got = [r.tags for r in chats.tag_name_lists(landed(spark, bodies)).orderBy("chat_id").collect()]
    assert got == [["a", "b", "a"], [], [], []]
    assert [r.tags for r in chats.flattened_details(landed(spark, bodies)).orderBy("chat_id").collect()] == got


def test_flatten_details_without_data_still_gives_a_row(spark):
    bodies = ["{}", '{"data": null}', '{"data": {"chat_id": 12, "type": "chat", "visitor": null}}', '{"cut": ']
    got = chats.flattened_details(landed(spark, bodies, chat_ids=["5", "6", "7", "8"])).orderBy("chat_id").collect()
    assert [r.chat_id for r in got] == ["5", "6", "7"]
    assert got[0].system_chat_id is None and got[0].tags == [] and got[0].start_time is None
    assert got[2].system_chat_id == "12" and got[2].type == "chat" and got[2].phone is None


def _export(messages, **visitor):
    return {"url": None, "data": {"id": 42, "visitor_details": visitor, "messages": messages}}


def _text(seq, text, **extra):
    m = {"type": "text", "sender": {"type": "visitor"}, "message": {"text": text}, **extra}
    if seq is not ...:
        m["sequence_id"] = seq
    return m


def test_messages_sorted_by_sequence_number_with_stable_ties(spark):
    msgs = [_text("10", "ten"), _text("2", "two"), _text("zz", "junk"), _text(..., "missing"), _text(1, "one"),
            {"type": "info", "sequence_id": "0", "message": {"mode": "other"}}]
    got = chats.chat_messages(landed(spark, [_export(msgs)])).first().chat
    assert [m.message for m in got] == ["junk", "missing", "one", "two", "ten"]
    assert [m.id for m in got] == ["zz", None, "1", "2", "10"]


def test_messages_are_read_in_one_look_up(spark):
    """A look-up by path for each field of each message walks and copies the payload over and over."""
    plan = chats.flattened_exports(landed(spark, [_export([_text("1", "a")])]))._jdf.queryExecution().optimizedPlan().toString()
    assert not re.search(r"\$\.(messages|sequence_id|sender|message|meta)\b", plan)


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_payloads_are_not_copied_whole(spark):
    """Taking a parsed payload out of anything builds it anew, which costs about as much as parsing it."""
    payloads = landed(spark, [{"data": {"id": 1}}])
    for flat in (chats.flattened_exports(payloads), chats.flattened_details(payloads)):
        assert "$[0].data" in _plan(flat) and not re.search(r"\$\[0\], VariantType", _plan(flat))


def test_times_are_read_once(spark):
    """Nothing that is used twice inside a lambda is kept, so that each use would read the value again."""
    times = chats.epoch_coerce(landed(spark, [{"data": {"start_time": 1, "end_time": 2}}]))
    assert _plan(times.select("start_time")).count("data.start_time") == 1


def test_flow_rating_only_for_happiness_cards(spark):
    msgs = [_text("1", "a", meta={"card_data": {"type": "happiness-rating", "value": 4}}),
            _text("2", "b", meta={"card_data": {"type": "other", "value": 4}}),
            _text("3", "c", meta={"display_card": {"articles": ["kb-1", "kb-2"]}})]
    rows = chats.flow_ratings(landed(spark, [_export(msgs)])).orderBy("sequence_id").collect()
    assert [r.flow_rating for r in rows] == [4, None, None]
    chat = chats.chat_messages(landed(spark, [_export(msgs)])).first().chat
    assert chat[2].meta.articles == ["kb-1", "kb-2"] and chat[0].meta.flow_rating == 4


def test_last_feedback_and_closer_take_the_last_message(spark):
    msgs = [{"type": "info", "sequence_id": "1", "message": {"mode": "feedback", "rating": 5, "message": "ok"}},
            {"type": "info", "sequence_id": "2", "message": {"mode": "feedback", "rating": None}},
            {"type": "info", "sequence_id": "3", "message": {"mode": "chatclosed", "chat_close_by": "bot"}},
            {"type": "info", "sequence_id": "4", "message": {"mode": "chatclosed"}}]
    df = landed(spark, [_export(msgs), _export([])])
    fb = chats.last_feedback(df).orderBy("chat_id").collect()
    assert (fb[0].happiness_rating, fb[0].feedback) == (None, None)
    closer = chats.last_closer(df).orderBy("chat_id").collect()
    assert closer[0].chat_closed_by is None and closer[1].chat_closed_by is None


def test_operating_system_fallbacks(spark):
    bodies = [_export([], Operating_system="", os="Linux"), _export([], os=""), _export([]),
              _export([], operating_system="iOS", os="Linux"), _export([], Operating_system="Win", os="Linux")]
    got = [r.operating_system for r in chats.operating_system_pick(landed(spark, bodies)).orderBy("chat_id").collect()]
    assert got == ["Linux", "", None, "iOS", "Win"]


def test_phrase_flags_on_cleaned_text(spark):
    bodies = [_export([_text("1", "Sorry, I couldn&#39;t find any order")]),
              _export([_text("1", "please transfer me"), _text("2", "this chat")]),
              _export([_text("1", "nothing here")])]
    got = chats.phrase_flags(landed(spark, bodies)).orderBy("chat_id").collect()
    assert [(r.contains_unmatched_response, r.asked_to_speak_with_agent) for r in got] == [(1, 0), (0, 1), (0, 0)]


def test_phrase_pieces_are_found_in_order_and_in_one_pass(spark):
    # Made-up texts; with the long ones a search that tries every place of every piece would not end.
    pieces = ("sorry", "i", "couldn", "t", "find", "any")
    cases = [("sorry, i couldn't find any", True), ("any find t couldn i sorry", False), ("sorry\ni\ncouldn\nt\nfind\nany", True),
             ("find any sorry i couldn't find it, nor any", True), ("sorrycouldnifindtany", False), ("", False), (None, None),
             ("sorry i couldn't find one. " * 3000, False), ("sorry i couldn't find one. " * 3000 + "any", True)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    assert [r[0] for r in df.select(contains_in_order(F.col("s"), pieces)).collect()] == [e for _, e in cases]
    long = df.filter("length(s) > 1000").select(contains_unmatched_response(F.col("s")), asked_to_speak_with_agent(F.repeat(F.lit("transfer "), 100_000)))
    assert [tuple(r) for r in long.collect()] == [(0, 0), (1, 0)]


def test_chat_json_text_escapes(spark):
    msgs = [_text("1", 'a\rb\u0001c\td\ne"f\\gé\u001f')]
    got = chats.chat_json(landed(spark, [_export(msgs), _export([])])).orderBy("chat_id").collect()
    assert got[0].chat_json == (
        '[{"id":"1","sender":"visitor","message":"a\\u000db\\u0001c\\td\\ne\\"f\\\\gé\\u001f",'
        '"meta":{"articles":null,"flow_rating":null}}]')
    assert got[1].chat_json == "[]"


def test_unwrapped_payload_and_url_id(spark):
    body = {"url": "https://x/conversations/77/export", "id": 5, "visitor_details": {"question": {"q": 1}},
            "messages": []}
    row = chats.flattened_exports(landed(spark, [body, {"data": {}, "id": 9}])).orderBy("chat_id").collect()
    assert row[0].chat_id == "77" and row[0].first_message == '{"q":1}'
    assert row[1].chat_id == "9"
