"""Eight-field fare CSV lines: ride_id, taxi_id, driver_id, start_time, payment_type, tip,
tolls, total_fare."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import INTEGER_TEXT, decimal_number, first_error, nulls_on_error, utc_timestamp

FARE_FIELDS = ["ride_id", "taxi_id", "driver_id", "start_time", "payment_type", "tip", "tolls", "total_fare"]


def parse_fare_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """Typed fares plus ``error`` per line; wrong field counts and bad numbers are errors.

    Fields are split on commas keeping empty ones; times are ``yyyy-MM-dd HH:mm:ss`` UTC;
    an empty tip, tolls or total reads as 0.
    """
    df = lines.select(F.split(F.col(column), ",", -1).alias("_f"))

    def fld(i):
        return F.get(F.col("_f"), i)

    def ident(i):
        return F.when(fld(i).rlike(INTEGER_TEXT), fld(i).try_cast("long"))

    def amount(i):
        return F.when(fld(i) == "", F.lit(0.0).cast("float")).otherwise(decimal_number(fld(i)))

    typed = {
        "ride_id": ident(0),
        "taxi_id": ident(1),
        "driver_id": ident(2),
        "start_time": utc_timestamp(fld(3)),
        "payment_type": fld(4),
        "tip": amount(5),
        "tolls": amount(6),
        "total_fare": amount(7),
    }
    error = first_error(
        (F.size("_f") == 8, "expected 8 fields"),
        (typed["ride_id"].isNotNull() & typed["taxi_id"].isNotNull() & typed["driver_id"].isNotNull(), "bad id"),
        (typed["start_time"].isNotNull(), "bad start time"),
        (typed["tip"].isNotNull() & typed["tolls"].isNotNull() & typed["total_fare"].isNotNull(), "bad amount"),
    )
    df = df.withColumn("_e", error)
    return df.select(*nulls_on_error(F.col("_e"), typed), F.col("_e").alias("error"))
