"""Time helpers that do not depend on the session time zone (all results are UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MICROS_PER_HOUR = 3_600_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_hour_of_day(ts) -> Column:
    """Hour of day (0-23) of a timestamp in UTC."""
    return F.pmod(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def utc_date_of_millis(ms) -> Column:
    """UTC calendar date of epoch milliseconds."""
    return F.date_from_unix_date(F.floor(_col(ms) / F.lit(MS_PER_DAY)).cast("int"))


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp."""
    return utc_date_of_millis(F.unix_millis(_col(ts)))


def epoch_millis_text(ts) -> Column:
    """Epoch milliseconds of a timestamp, as decimal text."""
    return F.unix_millis(_col(ts)).cast("string")
