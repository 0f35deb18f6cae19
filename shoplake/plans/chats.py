"""Single-step chat queries over landed payloads: flattening, fields, cleaning and keep-latest.

Functions take DataFrames; the ``*_query`` wrappers read a data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake import schemas
from shoplake.functions import json as J
from shoplake.functions.text import asked_to_speak_with_agent, clean_html, contains_unmatched_response
from shoplake.functions.timefmt import epoch_to_timestamp, iso_utc_text
from shoplake.operators import nested as N
from shoplake.operators.latest import keep_latest
from shoplake.operators.spread import spread_rows
from shoplake.sources.landed import PAYLOAD, read_landed, readable
from shoplake.sources.tables import read_table


def flattened_details(details: DataFrame) -> DataFrame:
    """Readable details rows flattened to tags records (with fetched_at and body)."""
    return N.flatten_details(readable(details))


def latest_tags(details: DataFrame) -> DataFrame:
    """One tags record per chat: latest end_time, then start_time (NULLs last), fetched_at, body."""
    flat = flattened_details(details)
    order = [F.col("end_time"), F.col("start_time"), F.col("fetched_at"), F.col("body")]
    return keep_latest(flat, "chat_id", order, schemas.TAG_COLUMNS)


def flattened_exports(exports: DataFrame) -> DataFrame:
    """Readable export rows flattened to the twelve staged conversation columns, plus the body."""
    frame = N.export_frame(readable(exports))
    return frame.select(*N.conversation_columns().values(), "body")


def latest_conversations(exports: DataFrame) -> DataFrame:
    """One staged conversation per flattened chat id: latest run_timestamp, ties to greatest body."""
    return keep_latest(flattened_exports(exports), "chat_id",
                       [F.col("run_timestamp"), F.col("body")], schemas.STAGED_COLUMNS)


def finalise_conversations(staged: DataFrame) -> DataFrame:
    """Staged conversations -> final columns: chat as cleaned JSON text and the two phrase flags."""
    cleaned = staged.withColumn("chat", N.chat_json_text(F.col("chat"))).withColumn("chat", clean_html(F.col("chat")))
    return cleaned.select(
        *schemas.STAGED_COLUMNS,
        contains_unmatched_response(F.col("chat")).alias("contains_unmatched_response"),
        asked_to_speak_with_agent(F.col("chat")).alias("asked_to_speak_with_agent"),
    )


def _exports_with(exports: DataFrame, *cols) -> DataFrame:
    return N.export_frame(readable(exports)).select("chat_id", "fetched_at", *cols)


def chat_messages(exports: DataFrame) -> DataFrame:
    return _exports_with(exports, N.text_messages(F.col("_ordered")).alias("chat"))


def flow_ratings(exports: DataFrame) -> DataFrame:
    """One row per text message: its sequence id as text and its happiness-rating card value."""
    frame = readable(exports).withColumn("_d", J.unwrap_data(F.col(PAYLOAD), N.EXPORT_RECORD))
    texts = F.filter(N.messages(F.col("_d")), lambda m: m["type"] == "text")
    return (
        frame.select("chat_id", "fetched_at", F.explode(texts).alias("_m"))
        .select("chat_id", "fetched_at", F.col("_m.sequence_id"),
                N.flow_rating(F.col("_m")).alias("flow_rating"))
    )


def _pick(exports: DataFrame, names: tuple[str, ...], landed_id_as: str = "chat_id") -> DataFrame:
    """Landed chat id, fetched_at and the named flattened conversation columns."""
    frame = N.export_frame(readable(exports))
    cols = N.conversation_columns()
    return frame.select(F.col("chat_id").alias(landed_id_as), "fetched_at", *[cols[n] for n in names])


def last_feedback(exports: DataFrame) -> DataFrame:
    return _pick(exports, ("happiness_rating", "feedback"))


def last_closer(exports: DataFrame) -> DataFrame:
    return _pick(exports, ("chat_closed_by",))


def operating_system_pick(exports: DataFrame) -> DataFrame:
    return _pick(exports, ("operating_system",))


def url_chat_ids(exports: DataFrame) -> DataFrame:
    return _pick(exports, ("chat_id",), landed_id_as="landed_chat_id")


def chat_json(exports: DataFrame) -> DataFrame:
    return _exports_with(exports, N.chat_json_text(N.text_messages(F.col("_ordered"))).alias("chat_json"))


def phrase_flags(exports: DataFrame) -> DataFrame:
    frame = _exports_with(exports, N.chat_json_text(N.text_messages(F.col("_ordered"))).alias("_json"))
    frame = frame.withColumn("_clean", clean_html(F.col("_json")))
    return frame.select(
        "chat_id", "fetched_at",
        contains_unmatched_response(F.col("_clean")).alias("contains_unmatched_response"),
        asked_to_speak_with_agent(F.col("_clean")).alias("asked_to_speak_with_agent"),
    )


def iso_times(exports: DataFrame) -> DataFrame:
    frame = N.export_frame(readable(exports))
    v = F.col("_v")
    return frame.select(
        "chat_id", "fetched_at",
        iso_utc_text(epoch_to_timestamp(J.get(v, "$.time.start_time"))).alias("start_text"),
        iso_utc_text(epoch_to_timestamp(J.get(v, "$.time.end_time"))).alias("end_text"),
    )


def epoch_coerce(details: DataFrame) -> DataFrame:
    p = F.col(PAYLOAD)
    return readable(details).select(
        "chat_id", "fetched_at",
        epoch_to_timestamp(J.get(p, f"{J.ENCLOSED}.data.start_time")).alias("start_time"),
        epoch_to_timestamp(J.get(p, f"{J.ENCLOSED}.data.end_time")).alias("end_time"),
    )


def tag_name_lists(details: DataFrame) -> DataFrame:
    p = F.col(PAYLOAD)
    return readable(details).select("chat_id", "fetched_at", N.tag_names(F.try_variant_get(p, f"{J.ENCLOSED}.data.tags", "array<variant>")).alias("tags"))


def clean_stored_chats(conversation_store: DataFrame) -> DataFrame:
    return conversation_store.select("chat_id", clean_html(F.col("chat")).alias("chat"))


# ---------------------------------------------------------------- folder readers

def _details(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_landed(spark, base_dir, "chat_details")


def _exports(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_landed(spark, base_dir, "chat_exports")


def flatten_details_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return flattened_details(_details(spark, base_dir)).select(*schemas.TAG_COLUMNS, "fetched_at")


def tag_names_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return tag_name_lists(_details(spark, base_dir))


def epoch_coerce_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return epoch_coerce(_details(spark, base_dir))


def keep_latest_tags_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_tags(_details(spark, base_dir))


def flatten_chat_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return flattened_exports(_exports(spark, base_dir)).select(*schemas.STAGED_COLUMNS)


def chat_messages_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return chat_messages(_exports(spark, base_dir))


def flow_rating_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return flow_ratings(_exports(spark, base_dir))


def last_feedback_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return last_feedback(_exports(spark, base_dir))


def last_closer_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return last_closer(_exports(spark, base_dir))


def operating_system_pick_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return operating_system_pick(_exports(spark, base_dir))


def url_chat_id_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return url_chat_ids(_exports(spark, base_dir))


def iso_utc_text_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return iso_times(_exports(spark, base_dir))


def chat_json_text_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return chat_json(_exports(spark, base_dir))


def phrase_flags_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return phrase_flags(_exports(spark, base_dir))


def keep_latest_conversations_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_conversations(_exports(spark, base_dir))


def clean_html_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_stored_chats(spread_rows(read_table(spark, base_dir, "conversation_store")))
