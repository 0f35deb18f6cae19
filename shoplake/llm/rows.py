"""Keep chosen rows of a table of documents without moving anything but their keys twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.session import run_folder


def text_key() -> Column:
    """With doc_id, tells rows apart that differ in their text."""
    return F.xxhash64(F.coalesce(F.col("text"), F.lit("")))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the shared run folder and read it again, which ends its lineage there."""
    place = run_folder(df.sparkSession, label)
    df.write.parquet(place)
    return df.sparkSession.read.parquet(place)


def keep_rows(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` named by ``kept`` (doc_id, text_key), one for each name, all columns as they came."""
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), text_key().alias("key"))
    named = rows.join(kept, rows.id.eqNullSafe(kept.doc_id) & (rows.key == kept.text_key), "left_semi")
    one = F.row_number().over(Window.partitionBy("id", "key").orderBy(F.lit(0)))
    return named.withColumn("copy", one).filter("copy = 1").select("row.*")
