"""Small builders for invented landed rows used by the unit tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from shoplake import schemas

T0 = dt.datetime(2024, 10, 1, 12, 0, tzinfo=dt.timezone.utc)


def landed(spark: SparkSession, bodies, chat_ids=None, fetched=None) -> DataFrame:
    """Landed rows with the given bodies (dicts are serialised, strings kept as they are)."""
    rows = []
    for i, body in enumerate(bodies):
        text = body if isinstance(body, str) else json.dumps(body, ensure_ascii=False)
        chat_id = chat_ids[i] if chat_ids else str(i)
        at = fetched[i] if fetched else T0 + dt.timedelta(minutes=i)
        rows.append((chat_id, at, "run-1", text))
    return spark.createDataFrame(rows, schemas.LANDED)
