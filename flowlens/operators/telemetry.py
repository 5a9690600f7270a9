"""Connected-car analytics: speed aggregates, windows, late readings and driving segments.

Decoded car events carry ``car_id, speed, acceleration, ts``; raw telemetry rows
(``car_events``) carry ``car_id, ts, speed, throttle``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .prefix import running_aggregates, time_bucket


def fast_vehicles(cars: DataFrame, speed: float = 70, acceleration: float = 10) -> DataFrame:
    """Max speed and mean acceleration per car; keeps cars strictly above both limits."""
    stats = cars.groupBy("car_id").agg(F.max("speed").alias("max_speed"), F.avg("acceleration").alias("avg_acceleration"))
    return stats.where((F.col("max_speed") > speed) & (F.col("avg_acceleration") > acceleration))


def average_speed(cars: DataFrame) -> DataFrame:
    """Running mean speed and message count per car, no window."""
    return cars.groupBy("car_id").agg(F.avg(F.col("speed").cast("double")).alias("avg_speed"), F.count(F.lit(1)).alias("n"))


def car_board(cars: DataFrame) -> DataFrame:
    """Per car the number of readings, top and mean speed, mean acceleration, and the newest reading
    (ties: the fastest, then the largest acceleration). Neither order nor lateness matters."""
    last = F.max(F.struct("ts", "speed", "acceleration"))
    board = cars.groupBy("car_id").agg(
        F.count(F.lit(1)).alias("readings"), F.max("speed").alias("max_speed"), F.avg("speed").alias("avg_speed"),
        F.avg("acceleration").alias("avg_acceleration"), last.alias("_last"))
    return board.select("car_id", "readings", "max_speed", "avg_speed", "avg_acceleration", F.col("_last.ts").alias("last_ts"),
                        F.col("_last.speed").alias("last_speed"), F.col("_last.acceleration").alias("last_acceleration"))


def fast_cars(cars: DataFrame, min_speed: float = 70) -> DataFrame:
    """Events strictly faster than ``min_speed``."""
    return cars.where(F.col("speed") > min_speed)


def speed_windows(cars: DataFrame, size: str = "4 seconds", slide: str | None = None, time_col: str = "ts",
                  watermark: str | None = None) -> DataFrame:
    """Mean speed and count per car over tumbling (or sliding) windows of ``time_col``."""
    if watermark:
        cars = cars.withWatermark(time_col, watermark)
    w = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    out = cars.groupBy("car_id", w.alias("w")).agg(F.avg(F.col("speed").cast("double")).alias("avg_speed"),
                                                    F.count(F.lit(1)).alias("n"))
    return out.select("car_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "avg_speed", "n")


def flag_late(events: DataFrame, event_time: str, arrival: list[str], delay_seconds: float,
              bucket_micros: int = 60_000_000) -> DataFrame:
    """Add ``late``: the event time is more than ``delay_seconds`` behind the largest event
    time seen among events that arrived earlier (the watermark), in ``arrival`` order.

    The running maximum is computed per arrival-time bucket and carried across buckets
    through a small per-bucket table, so no task sees the whole stream.
    """
    first = arrival[0]
    df = events.withColumn("_b", time_bucket(F.col(first), bucket_micros))
    per_bucket = df.groupBy("_b").agg(F.max(event_time).alias("_bmax"))
    carry = per_bucket.select("_b", F.max("_bmax").over(
        Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"))
    inside = Window.partitionBy("_b").orderBy(*arrival).rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_run", F.max(event_time).over(inside)).join(F.broadcast(carry), "_b")
    seen = F.greatest("_carry", "_run")
    watermark = seen - F.make_interval(secs=F.lit(delay_seconds))
    return df.withColumn("late", F.coalesce(F.col(event_time) < watermark, F.lit(False))).drop("_b", "_run", "_carry")


def windowed_speed_without_late(cars: DataFrame, size: str = "4 seconds", delay_seconds: float = 3.0,
                                arrival=("timestamp", "partition", "offset")) -> DataFrame:
    """Mean speed per car and window over on-time readings, with the number of late readings left out."""
    flagged = flag_late(cars, "ts", list(arrival), delay_seconds)
    out = flagged.groupBy("car_id", F.window("ts", size).alias("w")).agg(
        F.avg(F.when(~F.col("late"), F.col("speed").cast("double"))).alias("avg_speed"),
        F.count_if(~F.col("late")).alias("n"),
        F.count_if(F.col("late")).alias("late"),
    )
    return out.select("car_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "avg_speed", "n", "late")


def driving_segments(events: DataFrame) -> DataFrame:
    """Runs of non-zero speed with a stop immediately before and after, per car.

    Events of a car are ordered by (ts, speed, throttle); identical rows count once. Each
    run gets the number of stops before it as its id; a run is a segment when at least one
    stop precedes it and another follows. One stop can close one run and open the next.
    The running stop count is carried per (car, minute), so a busy car is not one task.
    """
    rows = events.dropDuplicates().select("car_id", "ts", "speed", "throttle")
    rows = rows.withColumn("_stop", (F.col("speed") == 0).cast("long"))
    rows = running_aggregates(rows, ["car_id"], ["ts", "speed", "throttle"], [("_stops", "sum", "_stop")], "ts")
    total = rows.groupBy("car_id").agg(F.sum("_stop").alias("_total"))
    moving = rows.where(F.col("speed") != 0).join(total, "car_id").where(
        (F.col("_stops") >= 1) & (F.col("_stops") < F.col("_total"))
    )
    return moving.groupBy("car_id", "_stops").agg(
        F.min("ts").alias("start_time"),
        F.count(F.lit(1)).cast("int").alias("events"),
        F.max("speed").cast("int").alias("max_speed"),
        F.stddev_pop(F.col("throttle").cast("double")).alias("_s"),
    ).select(
        "car_id", "start_time", "events", "max_speed",
        F.when(F.col("_s") < 2.5, "calm").when(F.col("_s") < 5, "busy").otherwise("crazy").alias("erraticness"),
    )
