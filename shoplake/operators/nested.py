"""Flattening of landed conversation payloads into relational rows, without Python UDFs.

Details payloads become tags records; chat exports become conversation records
with their text messages ordered by sequence id.  All work is expression-level
on the parsed VARIANT body, row by row, so it scales with the input splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions import json as J
from shoplake.functions.text import compact_json, url_chat_id
from shoplake.functions.timefmt import epoch_to_timestamp
from shoplake.sources.landed import PAYLOAD

_D, _V, _ORDERED = "_d", "_v", "_ordered"

# What is read of payloads.  Values that may be of several JSON types stay VARIANT.
DETAILS_RECORD = ("struct<chat_id: string, type: string, start_time: variant, end_time: variant, "
                  "visitor: struct<phone: string, email: string>, tags: array<variant>, reference_id: string>")
MESSAGE_RECORD = ("struct<sequence_id: string, type: string, sender: struct<type: string>, "
                  "message: struct<text: string, mode: string, rating: variant, message: string, chat_close_by: string>, "
                  "meta: struct<card_data: struct<type: string, value: variant>, display_card: struct<articles: array<string>>>>")
EXPORT_RECORD = f"struct<id: string, visitor_details: variant, messages: array<{MESSAGE_RECORD}>>"


# ------------------------------------------------------------------ details -> tags

def tag_names(tags: Column) -> Column:
    """Names of a mixed tag list: objects give their string ``name``, strings give themselves,
    anything else is dropped; then NULL and empty names are dropped.  Order and repeats kept."""
    arr = F.coalesce(tags, F.array().cast("array<variant>"))

    def string(v: Column) -> Column:
        return F.when(F.schema_of_variant(v) == "STRING", J.text(v))

    names = F.transform(arr, lambda t: F.coalesce(string(t), J.let(J.get(t, "$.name"), string)))
    return F.filter(names, lambda n: n.isNotNull() & (n != ""))


def flatten_details(readable_details: DataFrame, *also: str) -> DataFrame:
    """One tags record per readable details row (repeats kept), plus fetched_at, body and the columns ``also``."""
    d = F.col(_D)
    with_d = readable_details.withColumn(_D, J.data_or_null(F.col(PAYLOAD), DETAILS_RECORD))
    return with_d.select(
        "chat_id",
        d["chat_id"].alias("system_chat_id"),
        d["type"].alias("type"),
        epoch_to_timestamp(d["start_time"]).alias("start_time"),
        epoch_to_timestamp(d["end_time"]).alias("end_time"),
        d["visitor"]["phone"].alias("phone"),
        d["visitor"]["email"].alias("email"),
        tag_names(d["tags"]).alias("tags"),
        d["reference_id"].alias("ticket_id"),
        "fetched_at",
        "body",
        *also,
    )


# ------------------------------------------------------------------ exports -> conversations

def sequence_number(m: Column) -> Column:
    """Sequence id read as an integer (integer or digit string); missing or unreadable -> 0."""
    return F.coalesce(J.integer_of_text(m["sequence_id"]), F.lit(0).cast("long"))


def messages(export: Column) -> Column:
    """The messages of an export record in payload order; none when it has no list of them."""
    return F.coalesce(export["messages"], F.array().cast(f"array<{MESSAGE_RECORD}>"))


def _ordered_messages(msgs: Column) -> Column:
    """Messages sorted by sequence number, ties in payload order."""
    keys = F.sort_array(F.transform(msgs, lambda m, i: F.struct(sequence_number(m).alias("s"), i.alias("i"))))
    return F.transform(keys, lambda k: F.element_at(msgs, k["i"] + 1))


def flow_rating(m: Column) -> Column:
    """card value as an integer when the card type is exactly 'happiness-rating', else NULL."""
    card = m["meta"]["card_data"]
    return F.when(card["type"] == "happiness-rating", J.coerce_integer(card["value"]))


def _message_record(m: Column) -> Column:
    return F.struct(
        m["sequence_id"].alias("id"),
        m["sender"]["type"].alias("sender"),
        m["message"]["text"].alias("message"),
        F.struct(m["meta"]["display_card"]["articles"].alias("articles"), flow_rating(m).alias("flow_rating")).alias("meta"),
    )


def text_messages(ordered: Column) -> Column:
    """Ordered text messages as array<struct<id, sender, message, meta<articles, flow_rating>>>."""
    return F.transform(F.filter(ordered, lambda m: m["type"] == "text"), _message_record)


def _last_info(ordered: Column, mode: str) -> Column:
    """The last message of type 'info' with message.mode exactly ``mode`` (NULL when none)."""
    infos = F.filter(ordered, lambda m: (m["type"] == "info") & (m["message"]["mode"] == mode))
    return F.try_element_at(infos, F.lit(-1))["message"]


def operating_system(v: Column) -> Column:
    """First non-empty of Operating_system, operating_system; else os as it is."""
    first = J.text(v, "$.Operating_system")
    second = J.text(v, "$.operating_system")
    return (F.when(first.isNotNull() & (first != ""), first)
            .when(second.isNotNull() & (second != ""), second)
            .otherwise(J.text(v, "$.os")))


def export_frame(readable_exports: DataFrame) -> DataFrame:
    """Readable export rows with ``_url``, ``_d`` (unwrapped payload), ``_v`` (visitor details),
    ``_ordered`` (messages in sequence order) and what the last feedback and chat-closed messages
    say (``_feedback``, ``_closed``), each found once."""
    p, d = F.col(PAYLOAD), F.col(_D)
    base = readable_exports.withColumns({_D: J.unwrap_data(p, EXPORT_RECORD), "_url": J.text(p, f"{J.ENCLOSED}.url")})
    base = base.withColumns({_V: d["visitor_details"], "_messages": messages(d)})
    ordered = base.withColumn(_ORDERED, _ordered_messages(F.col("_messages"))).drop("_messages")
    return ordered.withColumns({"_feedback": _last_info(F.col(_ORDERED), "feedback"), "_closed": _last_info(F.col(_ORDERED), "chatclosed")})


def conversation_columns() -> dict[str, Column]:
    """The twelve flattened conversation columns over an ``export_frame``, by name, in table order."""
    d, v, ordered = F.col(_D), F.col(_V), F.col(_ORDERED)
    feedback, closed = F.col("_feedback"), F.col("_closed")
    fallback = F.coalesce(d["id"], F.lit(""))
    cols = {
        "chat_id": url_chat_id(F.col("_url"), fallback),
        "chat_start_time": epoch_to_timestamp(J.get(v, "$.time.start_time")),
        "chat_end_time": epoch_to_timestamp(J.get(v, "$.time.end_time")),
        "operating_system": operating_system(v),
        "first_message": J.text(v, "$.question"),
        "visitor_name": J.text(v, "$.visitor_name"),
        "visitor_email": J.text(v, "$.email"),
        "happiness_rating": J.coerce_integer(feedback["rating"]),
        "feedback": feedback["message"],
        "chat_closed_by": closed["chat_close_by"],
        "chat": text_messages(ordered),
        "run_timestamp": F.col("fetched_at"),
    }
    return {name: col.alias(name) for name, col in cols.items()}


def flatten_chat(readable_exports: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One conversation record per readable export row (repeats kept); ``keep`` adds landed columns."""
    cols = conversation_columns().values()
    return export_frame(readable_exports).select(*cols, *[F.col(c).alias(f"landed_{c}") for c in keep])


def chat_json_text(chat: Column) -> Column:
    """The message array as compact JSON text, as the final table stores it before cleaning."""
    return compact_json(chat)
