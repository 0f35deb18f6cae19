"""Final tables stored as day-partitioned parquet, merged one changed day at a time.

A merge reads only the day partitions it touches (the days of the incoming rows
and of the stored rows they replace), writes their new contents to the run's
staging folder, and then replaces exactly those partitions in the table with a
dynamic partition overwrite.  A day that a merge empties (its only chats moved
to another day) loses its partition.  Reads of the staging copy
never overlap the overwrite of the table, so no file is read while replaced.

Beside the table lies an index of the days of each key, in buckets of keys, so that finding the rows
that a merge replaces doesn't take a scan of the table.

Replacing days is not one atomic step.  Before it begins, a note beside the table says where
the complete staged copy is; it goes when all days are in place.  Whoever opens or changes the
table next first finishes what a note still asks for, so a stop in the middle loses no chat.
A table has one writer at a time.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.operators.upsert import upsert

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def file_system(spark: SparkSession, location: str):
    """Hadoop's FileSystem and Path objects of ``location``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def path_exists(spark: SparkSession, location: str) -> bool:
    """True when ``location`` exists on its file system."""
    files, path = file_system(spark, location)
    return bool(files.exists(path))


def write_note(spark: SparkSession, location: str, content: dict) -> None:
    """Write a small JSON file that appears complete or not at all."""
    files, path = file_system(spark, location)
    _, part = file_system(spark, f"{location}.part")
    out = files.create(part)
    out.write(bytearray(json.dumps(content).encode()))
    out.close()
    if not files.rename(part, path):
        raise OSError(f"cannot write {location}")


@dataclass(frozen=True)
class DayTable:
    """Table ``database.name``, partitioned by ``day_col`` = UTC date of ``time_col``, clustered by ``cluster_by``.

    The database lives in the folder ``root``, and the table in a folder of its name there.
    """

    name: str
    root: str
    database: str
    schema: T.StructType
    time_col: str
    day_col: str
    key: str
    cluster_by: tuple[str, ...] = ()
    index_buckets: int = 16

    @property
    def table(self) -> str:
        return f"{self.database}.{self.name}"

    @property
    def location(self) -> str:
        return f"{self.root.rstrip('/')}/{self.name}"

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def stored_schema(self) -> T.StructType:
        return T.StructType([*self.schema.fields, T.StructField(self.day_col, T.DateType(), True)])

    def with_day(self, df: DataFrame) -> DataFrame:
        return df.select(*self.columns).withColumn(self.day_col, F.to_date(F.col(self.time_col)))

    def _laid_out(self, df: DataFrame) -> DataFrame:
        """Rows of a day together, ordered by the clustering columns (file statistics then let
        readers skip files on them).  A range partitioning on (day, clustering columns, key)
        splits a large day over many tasks instead of sending it whole to one."""
        order = [self.day_col, *self.cluster_by, self.key]
        parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return df.repartitionByRange(parts, *order).sortWithinPartitions(*order)

    def exists(self, spark: SparkSession) -> bool:
        return spark.catalog.tableExists(self.table)

    def create_if_missing(self, spark: SparkSession, initial: DataFrame | None = None) -> None:
        """Create the table with its declared columns and partitions, and with the rows of ``initial`` if it is new.

        Spark manages a new table's files, so that dropping a partition removes them.  A folder that
        holds a table which this catalog doesn't know is never overwritten, only registered.
        """
        if not self.exists(spark):
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.root}'")
            files, path = file_system(spark, self.location)
            known = files.exists(path) and len(files.listStatus(path)) > 0
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.stored_schema.fields)
            spark.sql(f"CREATE TABLE {self.table} ({columns}) USING parquet PARTITIONED BY ({self.day_col})"
                      + (f" LOCATION '{self.location}'" if known else ""))
            if known:
                spark.sql(f"ALTER TABLE {self.table} RECOVER PARTITIONS")
            elif initial is not None:
                self._insert(self._laid_out(self.with_day(initial)))
        self.finish_replacing(spark)

    def read(self, spark: SparkSession) -> DataFrame:
        """All stored rows with the day column."""
        spark.catalog.refreshTable(self.table)
        return spark.read.table(self.table)

    def read_days(self, spark: SparkSession, from_date: dt.date | None, to_date: dt.date | None) -> DataFrame:
        """Rows whose day is within [from_date, to_date]; at least one bound is required.

        The bounds are on the partition column, so only partitions in range are listed and read.
        """
        if from_date is None and to_date is None:
            raise ValueError(f"a read of {self.table} needs a from_date or a to_date")
        day = F.col(self.day_col)
        cond = F.lit(True)
        if from_date is not None:
            cond = cond & (day >= F.lit(from_date))
        if to_date is not None:
            cond = cond & (day <= F.lit(to_date))
        return self.read(spark).filter(cond)

    def days(self, spark: SparkSession) -> list[dt.date]:
        """The days that have a partition, from the catalog alone."""
        names = [r[0].split("=", 1)[1] for r in spark.sql(f"SHOW PARTITIONS {self.table}").collect()]
        return [dt.date.fromisoformat(n) for n in names if n not in (NULL_PARTITION, "null")]

    def _insert(self, rows: DataFrame) -> None:
        """Replace the partitions that ``rows`` has rows of."""
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").insertInto(self.table)

    def _drop_partitions(self, spark: SparkSession, parts: Sequence[str]) -> None:
        specs = ", ".join(f"PARTITION ({self.day_col} = {'null' if p == NULL_PARTITION else repr(p)})" for p in parts)
        if specs:
            spark.sql(f"ALTER TABLE {self.table} DROP IF EXISTS {specs}")

    # ------------------------------------------------------------ replacing days

    def _replace_days(self, spark: SparkSession, new_rows: DataFrame, days: Sequence[dt.date | None],
                      staging: str) -> None:
        """Replace the partitions of ``days`` by ``new_rows`` (which hold only rows of those days).

        The new contents are written to ``staging`` first (the days present are observed during
        that write); the table's partitions are then replaced from the staged copy.
        """
        obs = Observation("staged-days")
        (self._laid_out(new_rows).observe(obs, F.collect_set(F.coalesce(F.col(self.day_col).cast("string"),
                                                                           F.lit(NULL_PARTITION))).alias("days"))
         .write.mode("overwrite").partitionBy(self.day_col).parquet(staging))
        present = set(obs.get["days"])
        parts = [NULL_PARTITION if day is None else day.isoformat() for day in days]
        emptied = [part for part in parts if part not in present]
        note = f"{self._notes}/{uuid.uuid4().hex}.json"
        write_note(spark, note, {"staging": staging, "emptied": emptied})
        self._put_in_place(spark, staging, emptied)
        files, path = file_system(spark, note)
        files.delete(path, False)

    @property
    def _notes(self) -> str:
        return f"{self.location}_replacing"

    def _put_in_place(self, spark: SparkSession, staging: str, emptied: Sequence[str]) -> None:
        """Replace days by their staged contents; doing so again changes nothing."""
        # Files of the staged copy are already laid out by day; no further shuffle is needed.
        self._insert(spark.read.schema(self.stored_schema).parquet(staging))
        self._drop_partitions(spark, emptied)

    def finish_replacing(self, spark: SparkSession) -> None:
        """Put in place what a stopped merge had staged.  Its note stays, with one beside it that says done."""
        files, folder = file_system(spark, self._notes)
        names = {f.getPath().getName() for f in files.listStatus(folder)} if files.exists(folder) else set()
        for name in sorted(n for n in names if n.endswith(".json") and f"{n}.done" not in names):
            note = spark.read.schema("staging string, emptied array<string>").json(f"{self._notes}/{name}").first()
            self._put_in_place(spark, note.staging, note.emptied)
            write_note(spark, f"{self._notes}/{name}.done", {})

    # ------------------------------------------------------------ index of days by key

    @property
    def _index(self) -> str:
        return f"{self.location}_index"

    def _indexed(self, rows: DataFrame) -> DataFrame:
        """(key, day, bucket) of the rows with a key."""
        return rows.filter(F.col(self.key).isNotNull()).select(self.key, self.day_col, self._bucket().alias("bucket"))

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.index_buckets)).cast("int")

    def read_index(self, spark: SparkSession) -> DataFrame:
        """Every day that a key has, or once had, rows of; made from the table when there is none."""
        if not path_exists(spark, f"{self._index}/_SUCCESS"):
            self.rebuild_index(spark)
        key = self.schema[self.key]
        return spark.read.schema(T.StructType([key, T.StructField(self.day_col, T.DateType()), T.StructField("bucket", T.IntegerType())])).parquet(self._index)

    def rebuild_index(self, spark: SparkSession) -> None:
        """Write the index anew from the table, without days that are gone and in few files."""
        rows = self._indexed(self.read(spark)).distinct().repartition("bucket")
        rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("bucket").parquet(self._index)

    def merge(self, spark: SparkSession, delta: DataFrame, staging: str) -> None:
        """Upsert ``delta`` (unique keys, table columns) on the table's key, reading and rewriting only touched days.

        The incoming rows are written once to ``staging`` first, so the touched days and the
        rewritten partitions come from the same rows even if the sources change meanwhile,
        and the (possibly expensive) delta is computed only once.  The days that hold rows to be
        replaced come from the index, of which only the buckets of incoming keys are read.
        """
        self.finish_replacing(spark)
        key = self.key
        index, obs = self.read_index(spark), Observation("incoming")
        (self.with_day(delta).observe(obs, F.collect_set(F.coalesce(F.col(self.day_col).cast("string"), F.lit(NULL_PARTITION))).alias("days"),
                                      F.collect_set(F.when(F.col(key).isNotNull(), self._bucket())).alias("buckets"))
         .write.mode("overwrite").parquet(f"{staging}/incoming"))
        # One entry for each day of the calendar at most, and one for each bucket.
        days = {None if d == NULL_PARTITION else dt.date.fromisoformat(d) for d in obs.get["days"]}
        if not days:
            return
        incoming = spark.read.schema(self.stored_schema).parquet(f"{staging}/incoming")
        known = index.filter(F.col("bucket").isin(obs.get["buckets"]))
        keys = incoming.select(key).filter(F.col(key).isNotNull())
        days |= {r[0] for r in known.join(keys, key, "left_semi").select(self.day_col).distinct().collect()}
        # First the index, then the table: a stop in between leaves entries of days without such rows, which do no harm.
        there = known.select(F.col(key).alias("_key"), F.col(self.day_col).alias("_day"))
        new = self._indexed(incoming).join(there, (F.col(key) == F.col("_key")) & F.col(self.day_col).eqNullSafe(F.col("_day")), "left_anti")
        new.repartition("bucket").write.mode("append").partitionBy("bucket").parquet(self._index)
        merged = upsert(self.read(spark).filter(self._in_days(days)), incoming, key)
        self._replace_days(spark, merged, list(days), f"{staging}/days")

    def _in_days(self, days: Collection[dt.date | None]) -> Column:
        """A filter on the partition column alone."""
        day, dates = F.col(self.day_col), [d for d in days if d is not None]
        found = day.isin(dates) if dates else F.lit(False)
        return found | day.isNull() if None in days else found

    def drop_days_before(self, spark: SparkSession, cutoff: dt.date) -> list[dt.date]:
        """Drop every day partition earlier than ``cutoff``; NULL-day rows stay.  Returns the days."""
        self.finish_replacing(spark)
        expired = sorted(day for day in self.days(spark) if day < cutoff)
        self._drop_partitions(spark, [day.isoformat() for day in expired])
        if expired:
            self.rebuild_index(spark)
        return expired
