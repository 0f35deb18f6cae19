"""Declared schemas of every table the jobs read or write.

Sources are read with these schemas, never with inference, so a change in the
landed data shows up as a failed or quarantined row instead of a silently new
column type.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, TS, D = T.StringType(), T.LongType(), T.TimestampType(), T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Raw purchase export: every column is text, exactly as the shop writes it.
PURCHASES_RAW = _struct(("transaction_id", S), ("customer_id", S), ("product_name", S), ("transaction_date", S))

SHOPPERS = _struct(("customer_id", S), ("customer_name", S), ("join_date", D), ("location", S))

PRODUCTS = _struct(("product_id", L), ("product_name", S), ("category", S), ("price", T.DecimalType(18, 2)))

# Landed API payloads: one JSON text per row with where and when it was fetched.
LANDED = _struct(("chat_id", S), ("fetched_at", TS), ("run_id", S), ("body", S))
LISTING_PAGES = _struct(("page_id", L), ("department_id", S), ("fetched_at", TS), ("body", S))

# Recorded answers of the chat service, one for each try of a request.
API_RESPONSES = _struct(
    ("response_id", L), ("pull_id", L), ("endpoint", S), ("department_id", S), ("page", L), ("chat_id", S),
    ("attempt", L), ("status", L), ("received_at", TS), ("body", S),
)

MESSAGE_META = _struct(("articles", T.ArrayType(S)), ("flow_rating", L))
MESSAGE = _struct(("id", S), ("sender", S), ("message", S), ("meta", MESSAGE_META))
CHAT = T.ArrayType(MESSAGE)

TAGS = _struct(
    ("chat_id", S), ("system_chat_id", S), ("type", S), ("start_time", TS), ("end_time", TS),
    ("phone", S), ("email", S), ("tags", T.ArrayType(S)), ("ticket_id", S),
)
TAG_COLUMNS = TAGS.fieldNames()

# Conversations as staged: the chat is still the typed message array.
CONVERSATIONS_STAGED = _struct(
    ("chat_id", S), ("chat_start_time", TS), ("chat_end_time", TS), ("operating_system", S),
    ("first_message", S), ("visitor_name", S), ("visitor_email", S), ("happiness_rating", L),
    ("feedback", S), ("chat_closed_by", S), ("chat", CHAT), ("run_timestamp", TS),
)
STAGED_COLUMNS = CONVERSATIONS_STAGED.fieldNames()

# Final conversations: chat becomes cleaned JSON text, plus two phrase flags.
CONVERSATIONS = _struct(
    ("chat_id", S), ("chat_start_time", TS), ("chat_end_time", TS), ("operating_system", S),
    ("first_message", S), ("visitor_name", S), ("visitor_email", S), ("happiness_rating", L),
    ("feedback", S), ("chat_closed_by", S), ("chat", S), ("run_timestamp", TS),
    ("contains_unmatched_response", L), ("asked_to_speak_with_agent", L),
)
CONVERSATION_COLUMNS = CONVERSATIONS.fieldNames()

JOB_LOG = _struct(("job_name", S), ("run_timestamp", TS), ("status", S), ("record_count", L), ("remarks", S))

RUN_LOG = _struct(
    ("run_timestamp", TS), ("department_id", S), ("status", S), ("from_time", TS), ("to_time", TS),
    ("num_conversations", L), ("landing_uri", S), ("run_id", S),
)

QUARANTINE = _struct(("source", S), ("chat_id", S), ("fetched_at", TS), ("run_id", S), ("body", S))

# Table names inside a data folder.
TABLES = {
    "purchases": PURCHASES_RAW,
    "shoppers": SHOPPERS,
    "products": PRODUCTS,
    "listing_pages": LISTING_PAGES,
    "chat_details": LANDED,
    "chat_exports": LANDED,
    "tag_store": TAGS,
    "conversation_store": CONVERSATIONS,
    "api_responses": API_RESPONSES,
}
