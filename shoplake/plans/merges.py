"""Merge jobs: landed payloads -> quarantine, staging, keep-latest -> upsert into the final tables.

The final tags and conversations tables are day-partitioned (see ``DayTable``);
each merge rewrites only the days it touches.  Tags are merged before
conversations, as the chat desk's reports expect tag records to be at least as
fresh as the conversations that refer to them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake import schemas
from shoplake.functions.timefmt import local_date
from shoplake.operators import nested as N
from shoplake.operators.latest import keep_latest
from shoplake.plans import chats as C
from shoplake.plans.reports import outcomes_by_tag
from shoplake.session import run_folder
from shoplake.sinks.files import write_jsonl
from shoplake.sinks.logs import append_run_log
from shoplake.sinks.staging import Load, load_readable, load_staging
from shoplake.sinks.store import DayTable
from shoplake.sources.landed import read_landed, with_payload
from shoplake.sources.tables import read_table
from pyspark.sql import types as T

STAGED_TAGS = T.StructType([*schemas.TAGS.fields, T.StructField("fetched_at", T.TimestampType()),
                            T.StructField("body", T.StringType())])
STAGED_CONVERSATIONS = T.StructType([*schemas.CONVERSATIONS_STAGED.fields, T.StructField("body", T.StringType()),
                                     T.StructField("landed_chat_id", T.StringType())])


@dataclass(frozen=True)
class ChatStores:
    """Where one deployment of the chat pipeline keeps its tables, logs and landing files."""

    root: str
    database: str

    @property
    def tags(self) -> DayTable:
        return DayTable("tags", self.root, self.database, schemas.TAGS, "start_time", "start_date", "chat_id")

    @property
    def conversations(self) -> DayTable:
        return DayTable("conversations", self.root, self.database, schemas.CONVERSATIONS,
                        "chat_start_time", "chat_date", "chat_id", ("operating_system", "chat_closed_by"))

    @property
    def staging_root(self) -> str:
        return f"{self.root}/staging"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def run_log(self) -> str:
        return f"{self.root}/run_log"

    @property
    def landing(self) -> str:
        return f"{self.root}/landing"

    def scratch(self, label: str) -> str:
        return f"{self.root}/_scratch/{label}-{uuid.uuid4().hex[:12]}"

    def create_if_missing(self, spark: SparkSession, tags: DataFrame | None = None,
                          conversations: DataFrame | None = None) -> ChatStores:
        self.tags.create_if_missing(spark, tags)
        self.conversations.create_if_missing(spark, conversations)
        return self


def new_stores(spark: SparkSession, base_dir: str, label: str, tags: bool = True,
               conversations: bool = True) -> ChatStores:
    """Fresh stores in a new run folder, seeded with the final tables of ``base_dir``."""
    root = run_folder(spark, label)
    stores = ChatStores(root, f"{label.replace('-', '_')}_{uuid.uuid4().hex[:8]}")
    if tags:
        stores.tags.create_if_missing(spark, read_table(spark, base_dir, "tag_store"))
    if conversations:
        stores.conversations.create_if_missing(spark, read_table(spark, base_dir, "conversation_store"))
    return stores


@dataclass(frozen=True)
class MergeReport:
    """Counts of a merge, the ids of the chats that it added or replaced, and those under which readable payloads landed."""

    source: str
    quarantined: int
    staged: int
    chats: DataFrame
    landed: DataFrame


def _staged(spark: SparkSession, landed: DataFrame, source: str, stores: ChatStores, run_id: str) -> Load:
    """Parse landed payloads once: the readable ones flattened into a staging table, the others to quarantine."""
    parsed = with_payload(landed).withColumn("_bad", F.when(~F.col("_readable"), F.struct("chat_id", "fetched_at", "run_id", "body")))
    if source == "chat_details":
        flat, table, schema = N.flatten_details(parsed, "_bad"), "tags_staging", STAGED_TAGS
    else:
        flat, table, schema = N.export_frame(parsed).select(*N.conversation_columns().values(), "body", F.col("chat_id").alias("landed_chat_id"), "_bad"), "conversations_staging", STAGED_CONVERSATIONS
    load = load_readable(spark, flat, "_bad", f"{stores.database}.{table}", stores.staging_root, schema)
    if load.set_aside is not None:
        (load.set_aside.select(F.lit(source).alias("source"), "*", F.lit(run_id).alias("quarantine_run_id"))
         .write.mode("append").partitionBy("source").parquet(stores.quarantine))
    return load


def merge_tags(spark: SparkSession, details: DataFrame, stores: ChatStores, run_id: str) -> MergeReport:
    """Flatten details, quarantine the unreadable, stage, keep the latest per chat, upsert into tags."""
    load = _staged(spark, details, "chat_details", stores, run_id)
    order = [F.col("end_time"), F.col("start_time"), F.col("fetched_at"), F.col("body")]
    kept = keep_latest(load.rows, "chat_id", order, schemas.TAG_COLUMNS)
    stores.tags.merge(spark, kept, stores.scratch("tags-merge"))
    return MergeReport("chat_details", load.n_set_aside, load.n_rows, *[load.rows.select("chat_id").distinct()] * 2)


def merge_conversations(spark: SparkSession, exports: DataFrame, stores: ChatStores, run_id: str) -> MergeReport:
    """Flatten exports, quarantine the unreadable, stage, keep the latest per chat, clean, flag, upsert."""
    load = _staged(spark, exports, "chat_exports", stores, run_id)
    kept = keep_latest(load.rows, "chat_id", [F.col("run_timestamp"), F.col("body")], schemas.STAGED_COLUMNS)
    final = C.finalise_conversations(kept)
    stores.conversations.merge(spark, final, stores.scratch("conversations-merge"))
    return MergeReport("chat_exports", load.n_set_aside, load.n_rows, load.rows.select("chat_id").distinct(),
                       load.rows.select(F.col("landed_chat_id").alias("chat_id")).distinct())


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def merge_all(spark: SparkSession, details: DataFrame, exports: DataFrame, stores: ChatStores,
              department_id: str | None = None) -> DataFrame:
    """Tags, then conversations; appends one run log row and returns it."""
    run_id = f"merge-{uuid.uuid4().hex[:12]}"
    started = _now()
    merge_tags(spark, details, stores, run_id)
    report = merge_conversations(spark, exports, stores, run_id)
    row = (started, department_id, "closed", None, None, report.staged, None, run_id)
    return append_run_log(spark, stores.run_log, [row])


# ---------------------------------------------------------------- whole-job queries

def _landed(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_landed(spark, base_dir, "chat_details"), read_landed(spark, base_dir, "chat_exports")


def merge_tags_job_query(spark: SparkSession, base_dir: str) -> DataFrame:
    stores = new_stores(spark, base_dir, "merge-tags", conversations=False)
    details, _ = _landed(spark, base_dir)
    run_id = f"merge-{uuid.uuid4().hex[:12]}"
    started = _now()
    report = merge_tags(spark, details, stores, run_id)
    append_run_log(spark, stores.run_log, [(started, None, "closed", None, None, report.staged, None, run_id)])
    return stores.tags.read(spark).select(*schemas.TAG_COLUMNS)


def merge_conversations_job_query(spark: SparkSession, base_dir: str) -> DataFrame:
    stores = new_stores(spark, base_dir, "merge-conversations")
    merge_all(spark, *_landed(spark, base_dir), stores)
    return stores.conversations.read(spark).select(*schemas.CONVERSATION_COLUMNS)


def bot_outcomes_by_tag_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both merges, then how the bot did per chat tag."""
    stores = new_stores(spark, base_dir, "outcomes-by-tag")
    merge_all(spark, *_landed(spark, base_dir), stores)
    return outcomes_by_tag(stores.conversations.read(spark), stores.tags.read(spark))


def tags_partitioned_by_day_query(spark: SparkSession, base_dir: str) -> DataFrame:
    stores = new_stores(spark, base_dir, "tags-by-day", conversations=False)
    details, _ = _landed(spark, base_dir)
    merge_tags(spark, details, stores, f"merge-{uuid.uuid4().hex[:12]}")
    return spark.read.table(stores.tags.table).select(*schemas.TAG_COLUMNS, "start_date")


def conversations_partitioned_by_day_query(spark: SparkSession, base_dir: str) -> DataFrame:
    stores = new_stores(spark, base_dir, "conversations-by-day")
    merge_all(spark, *_landed(spark, base_dir), stores)
    return spark.read.table(stores.conversations.table).select(*schemas.CONVERSATION_COLUMNS, "chat_date")


def conversation_rerun_idempotent_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The conversations merge replayed a second time over the same exports (result of the replay)."""
    stores = new_stores(spark, base_dir, "conversations-rerun", tags=False)
    _, exports = _landed(spark, base_dir)
    merge_conversations(spark, exports, stores, "first")
    merge_conversations(spark, exports, stores, "replay")
    return stores.conversations.read(spark).select(*schemas.CONVERSATION_COLUMNS)


def staging_load_conversations_query(spark: SparkSession, base_dir: str) -> DataFrame:
    root = run_folder(spark, "staging-load")
    table = f"staging_conversations_{uuid.uuid4().hex[:8]}"
    _, exports = _landed(spark, base_dir)
    return load_staging(spark, C.flattened_exports(exports).select(*schemas.STAGED_COLUMNS), table, root,
                        schemas.CONVERSATIONS_STAGED)


def landing_files_by_date_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flattened conversations written as JSON lines into date=<local date of fetch> folders, read back."""
    folder = f"{run_folder(spark, 'landing')}/transformed"
    _, exports = _landed(spark, base_dir)
    flat = C.flattened_exports(exports).select(*schemas.STAGED_COLUMNS)
    dated = flat.withColumn("date", F.date_format(local_date(F.col("run_timestamp")), "yyyy-MM-dd"))
    write_jsonl(dated, folder, ["date"])
    schema = T.StructType([*schemas.CONVERSATIONS_STAGED.fields, T.StructField("date", T.StringType())])
    return (spark.read.schema(schema).option("mode", "FAILFAST")
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(folder))


def retention_30d_query(spark: SparkSession, base_dir: str, today: dt.date = dt.date(2025, 1, 1),
                        days: int = 30) -> DataFrame:
    """Expired day partitions (older than ``today`` - ``days``) dropped; the remaining rows."""
    stores = new_stores(spark, base_dir, "retention", tags=False)
    stores.conversations.drop_days_before(spark, today - dt.timedelta(days=days))
    return stores.conversations.read(spark).select(*schemas.CONVERSATION_COLUMNS)


def dated_read_query(spark: SparkSession, base_dir: str, from_date: dt.date | None = dt.date(2024, 11, 1),
                     to_date: dt.date | None = dt.date(2024, 11, 30)) -> DataFrame:
    stores = new_stores(spark, base_dir, "dated-read", tags=False)
    return stores.conversations.read_days(spark, from_date, to_date).select(*schemas.CONVERSATION_COLUMNS)
