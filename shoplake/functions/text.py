"""Text cleaning, phrase flags, conversation ids from URLs, and compact JSON text of chats."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.json import let

# Entity replacements of the cleaning step, applied once each, in this order.
ENTITIES = (("&#39;", "'"), ("&#x27;", "'"), ("&#x2019;", "'"), ("&apos;", "'"), ("&quot;", '"'), ("&amp;", "&"),
            ("&nbsp;", " "), ("&#160;", " "))
# Runs of white space that are no single space already: space, tab, newline, carriage return, form feed
# and no-break space (not U+000B).
WHITESPACE_RUN = r"[ \t\n\r\f\u00a0](?:(?<! )|(?=[ \t\n\r\f\u00a0]))[ \t\n\r\f\u00a0]*"
# Every such run holds one of these.
RUN_SIGNS = ("  ", "\t", "\n", "\r", "\f", "\u00a0")

# Pieces of the two flags' phrases, looked for in this order in the lower-cased cleaned chat text.
UNMATCHED_RESPONSES = (("sorry", "i", "couldn", "t", "provide", "any"), ("sorry", "i", "couldn", "t", "find", "any"))
AGENT_REQUEST = ("transfer", "chat")

CONVERSATION_MARKER = "/conversations/"
EXPORT_MARKER = "/export"


def _contains_any(text: Column, pieces: Sequence[str]) -> Column:
    return reduce(or_, [text.contains(piece) for piece in pieces])


def _replace_in(text: Column, old: str, new: str) -> Column:
    """``text`` with every ``old`` replaced; a text without one is not copied."""
    return let(text, lambda t: F.when(t.contains(old), F.replace(t, F.lit(old), F.lit(new))).otherwise(t))


def clean_html(s: Column) -> Column:
    """Replace apostrophe, quote, ampersand and no-break-space entities, then collapse white space.

    Each replacement runs once over the whole text, so ``&amp;quot;`` ends as ``&quot;``.
    Plain searches find the few entities of a long text much faster than patterns do.
    """
    replaced = s
    for entity, text in ENTITIES:
        replaced = _replace_in(replaced, entity, text)
    with_runs = F.when(s.contains("&"), replaced).otherwise(s)
    return let(with_runs, lambda t: F.when(_contains_any(t, RUN_SIGNS), F.regexp_replace(t, WHITESPACE_RUN, " ")).otherwise(t))


def register_clean_html(spark: SparkSession) -> None:
    """Offer ``clean_html`` to SQL text, as a SQL function that Spark inlines into the query."""
    cleaned = "s"
    for entity, text in ENTITIES:
        quoted = '"\'"' if text == "'" else f"'{text}'"
        cleaned = f"replace({cleaned}, '{entity}', {quoted})"
    cleaned = f"regexp_replace(CASE WHEN contains(s, '&') THEN {cleaned} ELSE s END, r'{WHITESPACE_RUN}', ' ')"
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION clean_html(s STRING) RETURNS STRING RETURN {cleaned}")


def contains_in_order(text: Column, pieces: Sequence[str]) -> Column:
    """True when ``text`` holds all ``pieces`` (letters only), each after the end of the one before.

    Every piece is taken where it first occurs, which leaves most room for the rest, and never tried elsewhere.
    LIKE tries all combinations of places, which takes hours for long chats that lack only the last piece.
    Most texts lack a piece, which a plain search finds much faster than the pattern; long pieces are the rarest.
    """
    in_order = text.rlike(r"(?s)\A" + "".join(f"(?>.*?{piece})" for piece in pieces))
    held = [text.contains(piece) for piece in sorted(set(pieces), key=lambda p: (-len(p), p))]
    return reduce(and_, [*held, in_order])


def contains_unmatched_response(cleaned: Column) -> Column:
    """1 when the bot said it could not help (ordered pieces anywhere in the text), else 0."""
    t = F.lower(cleaned)
    hit = contains_in_order(t, UNMATCHED_RESPONSES[0]) | contains_in_order(t, UNMATCHED_RESPONSES[1])
    return F.when(hit, F.lit(1)).otherwise(F.lit(0)).cast("long")


def asked_to_speak_with_agent(cleaned: Column) -> Column:
    """1 when 'transfer' and later 'chat' occur in the text, else 0."""
    return F.when(contains_in_order(F.lower(cleaned), AGENT_REQUEST), F.lit(1)).otherwise(F.lit(0)).cast("long")


def url_chat_id(url: Column, fallback: Column) -> Column:
    """Text after the first '/conversations/' of the URL up to the first '/export' after it;
    ``fallback`` when the URL is NULL, empty or has no such marker."""
    start = F.instr(url, CONVERSATION_MARKER)
    rest = F.substr(url, start + F.lit(len(CONVERSATION_MARKER)))
    from_url = F.substring_index(rest, EXPORT_MARKER, 1)
    return F.when(F.coalesce(start > 0, F.lit(False)), from_url).otherwise(fallback)


# Escapes that Spark's JSON writer emits differently from the stored chat text: carriage
# return, backspace and form feed as \u escapes, and upper-case hex digits in lower case.
_NOT_ESCAPED = r"(?<!\\)((?:\\\\)*)"
_ESCAPE_FIXES = (
    (r"\\r", r"\\u000d"),
    (r"\\b", r"\\u0008"),
    (r"\\f", r"\\u000c"),
    (r"\\u000B", r"\\u000b"),
    (r"\\u000E", r"\\u000e"),
    (r"\\u000F", r"\\u000f"),
    (r"\\u001A", r"\\u001a"),
    (r"\\u001B", r"\\u001b"),
    (r"\\u001C", r"\\u001c"),
    (r"\\u001D", r"\\u001d"),
    (r"\\u001E", r"\\u001e"),
    (r"\\u001F", r"\\u001f"),
)


def compact_json(col: Column) -> Column:
    """Compact JSON text with NULL fields written as null, non-ASCII kept, newline and tab as
    ``\\n`` / ``\\t`` and other control characters as ``\\u`` with four lower-case hex digits."""
    js = F.to_json(col, {"ignoreNullFields": "false"})
    fixed = js
    for pattern, repl in _ESCAPE_FIXES:
        fixed = F.regexp_replace(fixed, _NOT_ESCAPED + pattern, "$1" + repl)
    needs_fix = _contains_any(js, ("\\r", "\\b", "\\f", "\\u00")) & js.rlike(r"\\[rbf]|\\u00[01][0-9A-F]")
    return F.when(needs_fix, fixed).otherwise(js)
