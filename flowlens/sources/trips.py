"""Raw 17-field trip CSV lines to typed trips.

A line is valid when, after removing carriage returns, it splits on commas into exactly
17 fields, the pick-up and drop-off times (fields 2 and 3) parse as
``yyyy-MM-dd HH:mm:ss`` in UTC and the coordinates (fields 6-9) and the total (field 16)
parse as numbers. Header lines, blank lines, short lines and unparsable lines are kept
with an ``error`` and null trip columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import decimal_number, first_error, nulls_on_error, utc_timestamp

TRIP_FIELD_COUNT = 17

TRIP_COLUMNS = [
    "medallion", "license_id", "pickup_time", "dropoff_time",
    "pickup_lon", "pickup_lat", "dropoff_lon", "dropoff_lat", "total",
]


def _field(i: int) -> Column:
    return F.get(F.col("_f"), i)


def _number(i: int) -> Column:
    return decimal_number(_field(i))


def _amount(i: int) -> Column:
    """A money field: empty text reads as 0."""
    text = _field(i)
    return F.when(text == "", F.lit(0.0).cast("float")).otherwise(decimal_number(text))


def _typed(lines: DataFrame, line_col: str, keep) -> DataFrame:
    clean = F.translate(F.col(line_col), "\r", "")
    fields = lines.select(*keep, F.split(clean, ",", -1).alias("_f"))
    # The typed fields come out of a one-element generator, so later filters on them stay
    # above it and every field is parsed exactly once per line.
    typed = F.struct(
        (F.size("_f") == TRIP_FIELD_COUNT).alias("_ok"),
        _field(0).alias("medallion"),
        _field(1).alias("license_id"),
        utc_timestamp(_field(2)).alias("pickup_time"),
        utc_timestamp(_field(3)).alias("dropoff_time"),
        _number(6).alias("pickup_lon"),
        _number(7).alias("pickup_lat"),
        _number(8).alias("dropoff_lon"),
        _number(9).alias("dropoff_lat"),
        _number(16).alias("total"),
        _field(10).alias("_payment"),
        _amount(14).alias("_tip"),
        _amount(15).alias("_tolls"),
        _amount(16).alias("_fare"),
    )
    return fields.select(*keep, F.inline(F.array(typed)))


def _valid(lines: DataFrame, line_col: str, keep) -> DataFrame:
    typed = _typed(lines, line_col, keep)
    ok = F.col("_ok")
    for c in TRIP_COLUMNS[2:]:
        ok = ok & F.col(c).isNotNull()
    return typed.where(ok)


def parse_trip_lines(lines: DataFrame, line_col: str = "line", keep=("file", "line_no")) -> DataFrame:
    """Typed trips plus ``error`` for every line; ``keep`` columns are copied through."""
    df = _typed(lines, line_col, keep)
    error = first_error(
        (F.col("_ok"), "expected 17 fields"),
        (F.col("pickup_time").isNotNull(), "bad pickup time"),
        (F.col("dropoff_time").isNotNull(), "bad dropoff time"),
        (F.col("pickup_lon").isNotNull() & F.col("pickup_lat").isNotNull(), "bad pickup coordinates"),
        (F.col("dropoff_lon").isNotNull() & F.col("dropoff_lat").isNotNull(), "bad dropoff coordinates"),
        (F.col("total").isNotNull(), "bad total"),
    )
    df = df.withColumn("_e", error)
    typed = {c: F.col(c) for c in TRIP_COLUMNS}
    return df.select(*keep, *nulls_on_error(F.col("_e"), typed), F.col("_e").alias("error"))


def valid_trips(lines: DataFrame, line_col: str = "line", keep=("file", "line_no")) -> DataFrame:
    """Only the valid trips, without the error column (each field is parsed once)."""
    return _valid(lines, line_col, keep).select(*keep, *TRIP_COLUMNS)


def valid_trip_fares(lines: DataFrame, line_col: str = "line", keep=("file", "line_no")) -> DataFrame:
    """Fare fields of the valid trip lines: medallion, licence, pick-up time (UTC),
    payment type (text as is), tip, tolls and total; an empty amount reads as 0."""
    return _valid(lines, line_col, keep).select(
        *keep, "medallion", "license_id", F.col("pickup_time").alias("start_time"),
        F.col("_payment").alias("payment_type"), F.col("_tip").alias("tip"), F.col("_tolls").alias("tolls"),
        F.col("_fare").alias("total_fare"))
