"""What chats say about the bot: questions it could not answer, articles it offered instead, and visitors who came back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.functions.text import clean_html, contains_unmatched_response
from shoplake.plans.chats import latest_conversations
from shoplake.sources.landed import read_landed
from shoplake.sources.tables import read_table


def unanswered_questions(exports: DataFrame) -> DataFrame:
    """Visitor messages, cleaned, after which the bot admitted a miss before the visitor wrote again: how often and in how many chats.

    A chat falls into turns, each with a visitor message and what follows it.  The window over a chat needs
    no shuffle of its own, as the latest exports already lie together by chat."""
    messages = latest_conversations(exports).select("chat_id", F.posexplode(F.filter("chat", lambda m: m["message"].isNotNull())).alias("at", "m"))
    said = messages.select("chat_id", "at", F.col("m.sender").alias("sender"), clean_html(F.col("m.message")).alias("text"))
    asked = F.coalesce(F.col("sender") == "visitor", F.lit(False))
    turns = said.withColumn("turn", F.count_if(asked).over(Window.partitionBy("chat_id").orderBy("at"))).filter("turn > 0")
    missed = (F.col("sender") == "bot") & (contains_unmatched_response(F.col("text")) == 1)
    by_turn = turns.groupBy("chat_id", "turn").agg(F.min_by("text", "at").alias("question"), F.coalesce(F.bool_or(missed), F.lit(False)).alias("missed"))
    return by_turn.groupBy("question").agg(
        F.count(F.lit(1)).alias("n_asked"), F.count_if("missed").alias("n_unanswered"), F.avg(F.col("missed").cast("int")).alias("unanswered_share"),
        F.count_distinct(F.when(F.col("missed"), F.col("chat_id"))).alias("n_chats")).filter("n_unanswered > 0")


def article_outcomes(exports: DataFrame) -> DataFrame:
    """Per help article: offers, chats that offer it, those where an operator wrote after the first offer, and their ratings."""
    last_operator = F.array_max(F.transform("chat", lambda m, k: F.when(m["sender"] == "operator", k)))
    chats = latest_conversations(exports).select("chat_id", "happiness_rating", last_operator.alias("last_operator"), F.posexplode("chat").alias("at", "m"))
    offers = chats.select("chat_id", "happiness_rating", "last_operator", "at", F.explode("m.meta.articles").alias("article")).filter("article IS NOT NULL")
    by_chat = offers.groupBy("article", "chat_id").agg(
        F.count(F.lit(1)).alias("n"), F.any_value("happiness_rating").alias("rating"),
        F.coalesce(F.any_value("last_operator") > F.min("at"), F.lit(False)).alias("to_operator"))
    return by_chat.groupBy("article").agg(
        F.sum("n").alias("n_offers"), F.count(F.lit(1)).alias("n_chats"), F.count_if("to_operator").alias("n_to_operator"),
        F.count("rating").alias("n_rated"), F.avg("rating").alias("avg_happiness_rating"))


def repeat_contacts(conversations: DataFrame) -> DataFrame:
    """By who closed a chat and whether the bot failed: how many visitors wrote again in another chat, and after how many days.

    A visitor's rows are first reduced to one for each instant.  Of an instant only the least and greatest chat id
    matter: when they are equal, all of it is one chat, which is no return for rows of that same chat.
    """
    visitor = F.lower(F.trim("visitor_email"))
    rows = conversations.select("chat_id", "chat_start_time", "chat_closed_by", "contains_unmatched_response", visitor.alias("visitor")).filter(
        "chat_id IS NOT NULL AND chat_start_time IS NOT NULL AND visitor <> ''")
    instants = rows.groupBy("visitor", F.col("chat_start_time").alias("at")).agg(F.min("chat_id").alias("least"), F.max("chat_id").alias("greatest"))
    in_order, backwards = Window.partitionBy("visitor").orderBy("at"), Window.partitionBy("visitor").orderBy(F.col("at").desc())
    instants = instants.withColumn("only", F.when(F.col("least") == F.col("greatest"), F.col("least")))
    changed = F.col("only").isNull() | ~F.col("only").eqNullSafe(F.lag("only").over(in_order))
    later = (instants.withColumn("change", F.when(changed, F.col("at")))
             .select("visitor", F.col("at").alias("chat_start_time"), F.lead("at").over(in_order).alias("next"), F.lead("only").over(in_order).alias("next_only"),
                     F.min("change").over(backwards.rowsBetween(Window.unboundedPreceding, -2)).alias("next_change")))
    # When the next instant is all of the row's own chat, the first change after it is another chat's.
    back = F.when(F.col("next_only") == F.col("chat_id"), F.col("next_change")).otherwise(F.col("next"))
    days = (F.unix_micros(back) - F.unix_micros("chat_start_time")) / F.lit(86_400_000_000)
    return rows.join(later, ["visitor", "chat_start_time"]).groupBy("chat_closed_by", "contains_unmatched_response").agg(
        F.count(F.lit(1)).alias("n_chats"), F.count(back).alias("n_returned"), F.avg(days).alias("avg_days_to_return"))


def repeat_contacts_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return repeat_contacts(read_table(spark, base_dir, "conversation_store"))


def unanswered_questions_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return unanswered_questions(read_landed(spark, base_dir, "chat_exports"))


def article_outcomes_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return article_outcomes(read_landed(spark, base_dir, "chat_exports"))
