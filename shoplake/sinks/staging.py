"""Staging tables replaced atomically under a declared schema.

A load writes the new contents to a fresh folder first; only when that write
has succeeded is the catalog table pointed at the new folder.  A row that does
not fit the declared schema fails the write (ANSI casts, or FAILFAST JSON
parsing), so the table keeps its previous contents.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WRITERS = "spark.sql.maxConcurrentOutputFileWriters"


def _switch(spark: SparkSession, table: str, folder: str, schema: T.StructType) -> None:
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
    else:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet LOCATION '{folder}'")
    spark.sql(f"REFRESH TABLE {table}")


def _typed(df: DataFrame, schema: T.StructType) -> list[Column]:
    return [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]


def load_staging(spark: SparkSession, df: DataFrame, table: str, root: str, schema: T.StructType) -> DataFrame:
    """Replace staging table ``table`` by ``df`` cast to ``schema`` (strict casts); returns the table."""
    folder = f"{root.rstrip('/')}/{table}/load-{uuid.uuid4().hex[:12]}"
    df.select(_typed(df, schema)).write.mode("errorifexists").parquet(folder)
    _switch(spark, table, folder, schema)
    return spark.read.table(table)


@dataclass(frozen=True)
class Load:
    """A staging table after a load, and what the load set aside."""

    rows: DataFrame
    n_rows: int
    set_aside: DataFrame | None
    n_set_aside: int


def load_readable(spark: SparkSession, df: DataFrame, aside: str, table: str, root: str, schema: T.StructType) -> Load:
    """Like ``load_staging``, in one pass that also sets rows aside: those with a value in the struct ``aside``.

    What makes a row readable is often as costly as all else about it, so that both parts are written at once.
    """
    folder, n = f"{root.rstrip('/')}/{table}/load-{uuid.uuid4().hex[:12]}", Observation("load")
    bad = F.col(aside).isNotNull()
    rows = df.select(*_typed(df, schema), aside, (~bad).alias("readable")).observe(
        n, F.count_if(F.col("readable")).alias("good"), F.count_if(~F.col("readable")).alias("bad"))
    # With a writer for each of the two parts, the rows needn't be sorted by part first.
    before = spark.conf.get(WRITERS)
    spark.conf.set(WRITERS, "2")
    try:
        rows.write.mode("errorifexists").partitionBy("readable").parquet(folder)
    finally:
        spark.conf.set(WRITERS, before)
    if not n.get["good"]:
        spark.createDataFrame([], schema).write.parquet(f"{folder}/readable=true")
    _switch(spark, table, f"{folder}/readable=true", schema)
    left_out = spark.read.parquet(f"{folder}/readable=false").select(f"{aside}.*") if n.get["bad"] else None
    return Load(spark.read.table(table), n.get["good"], left_out, n.get["bad"])
