"""Append-only job and run logs."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession

from shoplake import schemas

_log = logging.getLogger(__name__)


def log_frame(spark: SparkSession, rows: Sequence[Row | tuple], schema=schemas.JOB_LOG) -> DataFrame:
    return spark.createDataFrame(list(rows), schema)


def append_job_log(spark: SparkSession, log_path: str, rows: Sequence[Row | tuple]) -> DataFrame:
    """Append job log rows (job_name, run_timestamp, status, record_count, remarks) and return them."""
    df = log_frame(spark, rows, schemas.JOB_LOG)
    df.write.mode("append").parquet(log_path)
    return df


def append_run_log(spark: SparkSession, log_path: str, rows: Sequence[Row | tuple]) -> DataFrame:
    """Append ingestion run log rows, laid out by day of run_timestamp, and return them.

    A failing log write is reported and swallowed: the run itself has already succeeded.
    """
    df = log_frame(spark, rows, schemas.RUN_LOG)
    try:
        (df.selectExpr("*", "to_date(run_timestamp) AS run_date")
         .write.mode("append").partitionBy("run_date").parquet(log_path))
    except Exception as exc:  # the log is best effort by design
        _log.warning("run log append to %s failed: %s", log_path, exc)
    return df
