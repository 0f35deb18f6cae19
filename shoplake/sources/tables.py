"""Generic sources: named tables of a folder, and a small dispatch over file formats."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake import schemas
from shoplake.session import configure


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` (a parquet file or folder) of ``base_dir``, cast to its declared schema.

    The cast is a projection, so Catalyst still prunes columns and pushes filters into the scan.
    The session's job settings (UTC time zone among them) are applied first: every job
    reads through here, and instants and dates are only right in UTC.
    """
    configure(spark)
    df = spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
    schema = schemas.TABLES.get(name)
    if schema is None:
        return df
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def all_text_schema(columns: Iterable[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


SOURCE_KINDS = ("csv", "parquet", "json", "table")


def read_source(spark: SparkSession, kind: str, location: str, schema: T.StructType | None = None,
                options: Mapping[str, str] | None = None) -> DataFrame:
    """Read one source by kind.

    * ``csv``: header row gives the names; without a schema every column is text (no inference).
    * ``parquet``: the file's own schema.
    * ``json``: JSON lines; with a schema, malformed lines land in ``_corrupt_record`` when that
      column is declared, otherwise the read uses the given ``mode`` option.
    * ``table``: a catalog table by name.
    Unknown kinds raise ``ValueError`` before anything is read.
    """
    opts = dict(options or {})
    if kind == "csv":
        reader = spark.read.option("header", "true").option("inferSchema", "false").options(**opts)
        return reader.schema(schema).csv(location) if schema is not None else reader.csv(location)
    if kind == "parquet":
        reader = spark.read.options(**opts)
        return reader.schema(schema).parquet(location) if schema is not None else reader.parquet(location)
    if kind == "json":
        reader = spark.read.options(**opts)
        return reader.schema(schema).json(location) if schema is not None else reader.json(location)
    if kind == "table":
        return spark.read.table(location)
    raise ValueError(f"unknown source kind {kind!r}; expected one of {SOURCE_KINDS}")
