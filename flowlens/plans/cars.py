"""Connected-car jobs over ``car_messages`` (topic records) and ``car_events`` (telemetry)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import telemetry as T
from ..sources.cars import decode_car_messages as _decode
from ..sources.cars import well_formed_cars
from ..tables import read_table


def _messages(spark, data_dir):
    return read_table(spark, data_dir, "car_messages")


def decode_car_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic record decoded, malformed ones with the reason."""
    return _decode(_messages(spark, data_dir))


def fast_vehicles(spark: SparkSession, data_dir: str, speed: float = 70, acceleration: float = 10) -> DataFrame:
    """Cars whose top speed and mean acceleration are both above the limits."""
    return T.fast_vehicles(well_formed_cars(_messages(spark, data_dir)), speed, acceleration)


def average_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean speed and message count per car."""
    return T.average_speed(well_formed_cars(_messages(spark, data_dir)))


def live_car_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fleet's board after all messages (see ``streaming.jobs.live_car_board`` for the running form)."""
    return T.car_board(well_formed_cars(_messages(spark, data_dir)))


def car_speed_windows(spark: SparkSession, data_dir: str, size: str = "4 seconds") -> DataFrame:
    """Mean speed per car over tumbling 4-second event-time windows."""
    return T.speed_windows(well_formed_cars(_messages(spark, data_dir)), size)


def speed_sliding(spark: SparkSession, data_dir: str, size: str = "4 seconds", slide: str = "1 second") -> DataFrame:
    """Mean speed per car over 4-second windows sliding by 1 second."""
    return T.speed_windows(well_formed_cars(_messages(spark, data_dir)), size, slide)


def speed_by_arrival_time(spark: SparkSession, data_dir: str, size: str = "4 seconds") -> DataFrame:
    """Mean speed per car over 4-second windows of the broker (arrival) time."""
    cars = well_formed_cars(_messages(spark, data_dir), extra=("timestamp",))
    return T.speed_windows(cars, size, time_col="timestamp")


def late_car_readings(spark: SparkSession, data_dir: str, size: str = "4 seconds", delay_seconds: float = 3.0) -> DataFrame:
    """Windowed mean speed over on-time readings and the number of readings that arrived more
    than 3 seconds behind the watermark (arrival order: broker time, partition, offset)."""
    cars = well_formed_cars(_messages(spark, data_dir), extra=("timestamp", "partition", "offset"))
    return T.windowed_speed_without_late(cars, size, delay_seconds)


def fast_cars_to_topic(spark: SparkSession, data_dir: str, min_speed: float = 70) -> DataFrame:
    """Records faster than the limit, keyed by car id with the original payload as value."""
    cars = well_formed_cars(_messages(spark, data_dir), extra=("value",))
    return T.fast_cars(cars, min_speed).select(
        F.col("car_id").alias("key"), F.col("value").cast("string").alias("value"), "car_id", "speed", "ts"
    )


def cars_append_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The decoded car events appended to the car table (see ``streaming.sinks.append_to_table``)."""
    return well_formed_cars(_messages(spark, data_dir))


def driving_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Driving segments between stops with their summary."""
    return T.driving_segments(read_table(spark, data_dir, "car_events"))
