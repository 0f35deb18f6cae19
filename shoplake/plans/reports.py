"""Insight reports over the final tables and the landed payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.text import register_clean_html
from shoplake.functions.timefmt import local_date
from shoplake.plans.incremental import listing_items
from shoplake.sources.landed import read_landed, with_payload
from shoplake.sources.tables import read_table


def daily_flag_rates(conversations: DataFrame) -> DataFrame:
    """Per UTC day of chat start: chats, bot misses, agent requests, their shares and ratings."""
    rated = F.col("happiness_rating").isNotNull()
    return (
        conversations.filter(F.col("chat_start_time").isNotNull())
        .groupBy(F.to_date("chat_start_time").alias("chat_date"))
        .agg(
            F.count(F.lit(1)).alias("n_chats"),
            F.sum("contains_unmatched_response").cast("long").alias("n_unmatched"),
            F.sum("asked_to_speak_with_agent").cast("long").alias("n_agent_requests"),
            F.count_if(rated).alias("n_rated"),
            F.avg("happiness_rating").alias("avg_happiness_rating"),
        )
        .select(
            "chat_date", "n_chats", "n_unmatched", "n_agent_requests",
            (F.col("n_unmatched") / F.col("n_chats")).alias("unmatched_share"),
            (F.col("n_agent_requests") / F.col("n_chats")).alias("agent_share"),
            "n_rated", "avg_happiness_rating",
        )
    )


def closer_counts_by_os(conversations: DataFrame) -> DataFrame:
    """Chats, agent requests and mean rating per (operating_system, chat_closed_by); NULL is a group."""
    return conversations.groupBy("operating_system", "chat_closed_by").agg(
        F.count(F.lit(1)).alias("n_chats"),
        F.sum("asked_to_speak_with_agent").cast("long").alias("n_agent_requests"),
        F.avg("happiness_rating").alias("avg_happiness_rating"),
    )


FIRST_QUESTIONS = """
    SELECT clean_html(first_message) AS question, count(*) AS n_chats, sum(contains_unmatched_response) AS n_unmatched,
           sum(asked_to_speak_with_agent) AS n_agent_requests
    FROM {conversations} WHERE first_message IS NOT NULL GROUP BY ALL"""


def first_questions(conversations: DataFrame) -> DataFrame:
    """What visitors ask first, cleaned, and how often the bot failed on each question."""
    register_clean_html(conversations.sparkSession)
    return conversations.sparkSession.sql(FIRST_QUESTIONS, conversations=conversations)


def outcomes_by_tag(conversations: DataFrame, tags: DataFrame) -> DataFrame:
    """Per tag, how many chats carried it, how often the bot failed or an agent was asked for, and their ratings.

    Chats pair with their tag records on chat_id; a tag repeated in one record counts once."""
    carried = tags.select("chat_id", F.explode(F.array_distinct("tags")).alias("tag")).filter("chat_id IS NOT NULL AND tag IS NOT NULL")
    return conversations.join(carried, "chat_id").groupBy("tag").agg(
        F.count(F.lit(1)).alias("n_chats"),
        F.sum("contains_unmatched_response").cast("long").alias("n_unmatched"),
        F.sum("asked_to_speak_with_agent").cast("long").alias("n_agent_requests"),
        F.count("happiness_rating").alias("n_rated"),
        F.avg("happiness_rating").alias("avg_happiness_rating"),
    )


def tag_counts_by_day(tags: DataFrame) -> DataFrame:
    """Chats carrying each exact tag per UTC day of start; a tag repeated in one row counts once."""
    return (
        tags.filter(F.col("start_time").isNotNull())
        .select(F.to_date("start_time").alias("start_date"), F.explode(F.array_distinct("tags")).alias("tag"))
        .groupBy("start_date", "tag")
        .agg(F.count(F.lit(1)).alias("n_chats"))
    )


def conversation_with_tags(conversations: DataFrame, tags: DataFrame) -> DataFrame:
    """Inner join on chat_id (NULL never matches); repeated ids on either side multiply."""
    conv = conversations.select(
        "chat_id", "chat_start_time", "operating_system", "chat_closed_by", "happiness_rating",
        "contains_unmatched_response", "asked_to_speak_with_agent")
    tag = tags.select("chat_id", "type", "tags", "ticket_id")
    return conv.join(tag, "chat_id")


def missing_payloads(pages: DataFrame, details: DataFrame, exports: DataFrame) -> DataFrame:
    """Listed ids lacking a readable details row or a readable export row.

    One aggregate over the union of (id, kind) marks instead of two outer joins: a single
    shuffle by id, combined map-side, whatever the number of repeats of an id.
    """
    listed = listing_items(pages).filter(F.col("chat_id").isNotNull()).select(
        "chat_id", F.lit(1).alias("listed"), F.lit(0).alias("det"), F.lit(0).alias("exp"))

    def marks(landed: DataFrame, det: int, exp: int) -> DataFrame:
        return with_payload(landed).filter("_readable").select(
            "chat_id", F.lit(0).alias("listed"), F.lit(det).alias("det"), F.lit(exp).alias("exp"))

    allmarks = listed.unionByName(marks(details, 1, 0)).unionByName(marks(exports, 0, 1))
    return (
        allmarks.groupBy("chat_id")
        .agg(F.max("listed").alias("listed"), F.max("det").alias("det"), F.max("exp").alias("exp"))
        .filter((F.col("listed") == 1) & ((F.col("det") == 0) | (F.col("exp") == 0)))
        .select("chat_id", (F.col("det") == 1).alias("has_details"), (F.col("exp") == 1).alias("has_export"))
    )


def lagos_date_label(tags: DataFrame) -> DataFrame:
    return tags.select("chat_id", "start_time", local_date(F.col("start_time")).alias("local_date"),
                       F.to_date("start_time").alias("utc_date"))


# ---------------------------------------------------------------- folder readers

def daily_flag_rates_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_flag_rates(read_table(spark, base_dir, "conversation_store"))


def closer_counts_by_os_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return closer_counts_by_os(read_table(spark, base_dir, "conversation_store"))


def tag_counts_by_day_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return tag_counts_by_day(read_table(spark, base_dir, "tag_store"))


def conversation_with_tags_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return conversation_with_tags(read_table(spark, base_dir, "conversation_store"),
                                  read_table(spark, base_dir, "tag_store"))


def missing_payloads_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return missing_payloads(read_landed(spark, base_dir, "listing_pages"),
                            read_landed(spark, base_dir, "chat_details"),
                            read_landed(spark, base_dir, "chat_exports"))


def lagos_date_label_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return lagos_date_label(read_table(spark, base_dir, "tag_store"))


def first_question_report_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return first_questions(read_table(spark, base_dir, "conversation_store"))
