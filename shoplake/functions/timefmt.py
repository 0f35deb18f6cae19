"""Epoch-like values, ISO-8601 UTC text and local calendar dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplake.functions.json import coerce_integer, let

# Integers below this are epoch seconds, from it on epoch milliseconds.
SECONDS_LIMIT = 100_000_000_000
# Representable range of timestamps, in epoch milliseconds (years 1 to 9999).
_MIN_MS, _MAX_MS = -62_135_596_800_000, 253_402_300_799_999

LOCAL_TZ = "Africa/Lagos"


def epoch_to_timestamp(x: Column) -> Column:
    """UTC timestamp of an epoch-like VARIANT value (seconds or milliseconds); NULL when unreadable."""
    def to_ms(n: Column) -> Column:
        return F.when(n < SECONDS_LIMIT, F.try_multiply(n, F.lit(1000))).otherwise(n)

    def to_timestamp(ms: Column) -> Column:
        return F.when(ms.between(_MIN_MS, _MAX_MS), F.timestamp_millis(ms))

    return let(coerce_integer(x), lambda n: let(to_ms(n), to_timestamp))


def iso_utc_text(ts: Column) -> Column:
    """YYYY-MM-DDTHH:MM:SS[.ffffff]+00:00, fraction only when the microseconds are not zero.

    Assumes the session time zone is UTC (see ``shoplake.session``)."""
    fraction = F.when(F.unix_micros(ts) % 1_000_000 != 0, F.concat(F.lit("."), F.date_format(ts, "SSSSSS")))
    return F.when(
        ts.isNotNull(),
        F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"), F.coalesce(fraction, F.lit("")), F.lit("+00:00")),
    )


def local_date(ts: Column, tz: str = LOCAL_TZ) -> Column:
    """Calendar date of a UTC instant in time zone ``tz``."""
    return F.to_date(F.from_utc_timestamp(ts, tz))


def utc_date(ts: Column) -> Column:
    return F.to_date(ts)
