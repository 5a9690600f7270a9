"""Car telemetry payloads from topic records: ``car_id,speed,acceleration,epoch_ms`` as UTF-8 text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import DECIMAL_TEXT, INTEGER_TEXT, first_error, nulls_on_error

CAR_COLUMNS = ["car_id", "speed", "acceleration", "ts"]
# Epoch milliseconds accepted as a timestamp: years 0001 to 9999.
_MIN_MS, _MAX_MS = -62135596800000, 253402300799999


def decode_car_messages(messages: DataFrame, keep=("topic", "partition", "offset")) -> DataFrame:
    """Typed car events plus ``error`` for every topic record; ``keep`` columns are copied.

    A value is well formed when its text splits on commas into exactly four untrimmed
    fields: a non-empty car id, an integer speed, a decimal acceleration and integer epoch
    milliseconds. The record key is not used.
    """
    text = F.col("value").cast("string")
    df = messages.select(*keep, F.col("value").alias("_raw"), text.alias("_text"), F.split(text, ",", -1).alias("_f"))

    def fld(i):
        return F.get(F.col("_f"), i)

    speed = fld(1).try_cast("int")
    accel = fld(2).try_cast("double")
    millis = fld(3).try_cast("long")
    error = first_error(
        (F.col("_raw").isNotNull() & (F.length("_raw") > 0), "empty value"),
        (F.is_valid_utf8(F.col("_text")), "value is not UTF-8"),
        (F.size("_f") == 4, "expected 4 fields"),
        (fld(0) != "", "empty car id"),
        (fld(1).rlike(INTEGER_TEXT) & speed.isNotNull(), "speed is not an integer"),
        (fld(2).rlike(DECIMAL_TEXT) & accel.isNotNull(), "acceleration is not a number"),
        (fld(3).rlike(INTEGER_TEXT) & millis.between(_MIN_MS, _MAX_MS), "time is not epoch milliseconds"),
    )
    df = df.withColumn("_e", error)
    typed = {
        "car_id": fld(0),
        "speed": speed,
        "acceleration": accel,
        "ts": F.timestamp_millis(F.when(F.col("_e").isNull(), millis)),
    }
    return df.select(*keep, *nulls_on_error(F.col("_e"), typed), F.col("_e").alias("error"))


def well_formed_cars(messages: DataFrame, extra=()) -> DataFrame:
    """Only the decoded events of well-formed records: car_id, speed, acceleration, ts (+ ``extra``)."""
    decoded = decode_car_messages(messages, keep=("topic", "partition", "offset", *extra))
    return decoded.where(F.col("error").isNull()).select(*CAR_COLUMNS, *extra)
