"""Landing what the chat service answered, from recorded responses.

A pull asks for the listing of closed chats page by page, until a page isn't full, and then for details
and export of every chat.  Failed requests are tried again, so that a request has several responses; its
first successful one is the answer.  A pull that lacks the answer to a page it needed is broken: its listing
isn't complete, so nothing of it lands.  A chat without an answer is only missing from what lands.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions import json as J
from shoplake.operators.spread import spread_rows

PAGE_ITEMS = 99  # of a full listing page
OK = 200


@dataclass(frozen=True)
class Landing:
    """Landed rows, each with its pull_id, and the state of every pull."""

    pulls: DataFrame          # pull_id, department_id, missing_page, n_failed_attempts
    listing_pages: DataFrame  # pull_id, page_id, department_id, fetched_at, body
    details: DataFrame        # pull_id, chat_id, fetched_at, run_id, body
    exports: DataFrame


def answers(responses: DataFrame, endpoint: str, asked_for: str) -> DataFrame:
    """The first successful response to each request of ``endpoint``; what it asked for is in the column ``asked_for``."""
    good = responses.filter((F.col("endpoint") == endpoint) & (F.col("status") == OK) & F.col("body").isNotNull() & F.col(asked_for).isNotNull())
    first = F.min_by(F.struct("response_id", "department_id", "received_at", "body"), F.struct("attempt", "response_id"))
    return good.groupBy("pull_id", asked_for).agg(first.alias("a")).select("pull_id", asked_for, "a.*")


def listing_answers(responses: DataFrame) -> DataFrame:
    """Answered listing pages with their number of items; a page whose body isn't a JSON object has no answer."""
    pages = answers(responses, "list", "page").withColumn("_v", J.only_value(J.parse_enclosed(F.col("body"))))
    items = F.size(F.coalesce(F.try_variant_get("_v", "$.data", "array<variant>"), F.array().cast("array<variant>")))
    return pages.filter(J.is_object(F.col("body"), F.col("_v"))).withColumn("n_items", items).drop("_v")


def pull_states(responses: DataFrame, pages: DataFrame) -> DataFrame:
    """One row per pull: its department, the page that broke it (NULL when complete), its last page and failed attempts.

    A pull needs page 1 and the page after each full one, up to the first that isn't full."""
    pulls = responses.groupBy("pull_id").agg(
        F.min_by("department_id", "response_id").alias("department_id"),
        F.count_if(F.coalesce(F.col("status") != OK, F.lit(True))).alias("n_failed_attempts"))
    full = F.col("n_items") >= PAGE_ITEMS
    needed = pages.filter(full).select("pull_id", (F.col("page") + 1).alias("page")).union(pulls.select("pull_id", F.lit(1).cast("bigint")))
    missing = needed.join(pages, ["pull_id", "page"], "left_anti").groupBy("pull_id").agg(F.min("page").alias("missing"))
    last = pages.filter(~full & (F.col("page") >= 1)).groupBy("pull_id").agg(F.min("page").alias("last_page"))
    broken = F.when(F.col("last_page").isNull() | (F.col("missing") < F.col("last_page")), F.col("missing"))
    return pulls.join(missing, "pull_id", "left").join(last, "pull_id", "left").select(
        "pull_id", "department_id", broken.alias("missing_page"), "last_page", "n_failed_attempts")


def land_answers(responses: DataFrame) -> Landing:
    """Listing pages, details and exports of all complete pulls, in the form in which they land."""
    responses = spread_rows(responses)
    pages = listing_answers(responses)
    pulls = pull_states(responses, pages)
    whole = pulls.filter("missing_page IS NULL").select("pull_id", "last_page")
    landed = pages.join(whole, "pull_id").filter(F.col("page").between(1, F.col("last_page")))

    def payloads(endpoint: str) -> DataFrame:
        return answers(responses, endpoint, "chat_id").join(whole, "pull_id", "left_semi").select(
            "pull_id", "chat_id", F.col("received_at").alias("fetched_at"), F.concat(F.lit("pull-"), "pull_id").alias("run_id"), "body")

    return Landing(pulls.drop("last_page"),
                   landed.select("pull_id", F.col("response_id").alias("page_id"), "department_id", F.col("received_at").alias("fetched_at"), "body"),
                   payloads("details"), payloads("export"))
