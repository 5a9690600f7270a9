"""Operators whose output depends on earlier decisions per key: the driver work-time
monitor and the online travel-time regression."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geo import CITY_GRID, Grid, cell_id, great_circle_km, initial_bearing_deg
from .prefix import running_aggregates
from .rides import both_in_bounds

SHIFT_SCHEMA = "license_id string, pickup_us long, dropoff_us long, total double, status string, shift_us long"


def scan_shifts(batches, work_hours: float = 12, restart_hours: float = 20):
    """Sequential shift rule over trips sorted by licence, then processing order.

    With s the licence's current shift start and p a trip's pick-up: no shift yet or
    p - s above ``restart_hours`` starts a shift at p ('new_shift'); p - s above
    ``work_hours`` is a 'violation' of that shift; other trips have no status. Times are
    epoch microseconds. The only state is one number, so a licence of any size streams
    through in Arrow batches.
    """
    work, restart = round(work_hours * 3_600_000_000), round(restart_hours * 3_600_000_000)
    current, start = None, None
    for trips in batches:
        statuses, starts = [], []
        for lic, p in zip(trips["license_id"], trips["pickup_us"]):
            status = None
            if start is None or lic != current or p - start > restart:
                current, start, status = lic, p, "new_shift"
            elif p - start > work:
                status = "violation"
            statuses.append(status)
            starts.append(start)
        yield trips[["license_id", "pickup_us", "dropoff_us", "total"]].assign(
            status=pd.Series(statuses, dtype=object, index=trips.index), shift_us=pd.Series(starts, dtype="int64", index=trips.index))


def trip_shifts(trips: DataFrame, work_hours: float = 12, restart_hours: float = 20) -> DataFrame:
    """Every trip with its status and the start of the shift it belongs to, as epoch microseconds.

    Trips of a licence are processed in drop-off order (ties by pick-up, then file and line).
    They are hash-partitioned by licence and sorted inside each partition, then one ordered
    pass per partition applies the rule; only the columns it needs travel to Python.
    """
    cols = trips.where(F.col("license_id").isNotNull()).select(
        "license_id", F.unix_micros("pickup_time").alias("pickup_us"), F.unix_micros("dropoff_time").alias("dropoff_us"),
        F.col("total").cast("double").alias("total"), "file", "line_no")
    ordered = cols.repartition("license_id").sortWithinPartitions("license_id", "dropoff_us", "pickup_us", "file", "line_no")

    def run(batches):
        return scan_shifts(batches, work_hours, restart_hours)

    return ordered.mapInPandas(run, SHIFT_SCHEMA)


def working_time_monitor(trips: DataFrame, work_hours: float = 12, restart_hours: float = 20) -> DataFrame:
    """Shift starts with their end, and trips that break the work/rest rule, per licence."""
    untotalled = trips.withColumn("total", F.lit(None).cast("double"))
    reported = trip_shifts(untotalled, work_hours, restart_hours).where(F.col("status").isNotNull())
    return reported.select(
        "license_id", F.timestamp_micros("pickup_us").alias("pickup_time"), F.timestamp_micros("dropoff_us").alias("dropoff_time"),
        "status", F.timestamp_micros("shift_us").alias("shift_start"),
        F.timestamp_micros(F.col("shift_us") + F.lit(round(work_hours * 3_600_000_000))).alias("shift_end"))


def shift_statement(trips: DataFrame, work_hours: float = 12, restart_hours: float = 20) -> DataFrame:
    """One row per driver shift: trips, last drop-off, driving minutes, takings and rule violations."""
    shifts = trip_shifts(trips, work_hours, restart_hours).groupBy("license_id", "shift_us").agg(
        F.count(F.lit(1)).alias("trips"), F.timestamp_micros(F.max("dropoff_us")).alias("last_dropoff"),
        (F.sum(F.col("dropoff_us") - F.col("pickup_us")) / F.lit(60_000_000.0)).alias("driving_minutes"),
        F.sum("total").alias("total"), F.count_if(F.col("status") == "violation").alias("violations"))
    return shifts.select("license_id", F.timestamp_micros("shift_us").alias("shift_start"), "trips", "last_dropoff",
                         "driving_minutes", "total", "violations")


def travel_time_prediction(rides: DataFrame, grid: Grid = CITY_GRID) -> DataFrame:
    """Predicted travel minutes of each cleansed ride at its START.

    Rides are grouped by destination cell and 45-degree sector of the bearing from
    destination to origin. Each START is answered by least squares of minutes on distance
    over the group's rides that ended strictly before it; null until two distinct distances
    are known. Running sums are carried per (group, minute) so a busy group is not one task.
    """
    clean = rides.where(both_in_bounds(grid))
    feats = clean.select(
        "ride_id", "is_start", "start_time", "end_time",
        great_circle_km("start_lon", "start_lat", "end_lon", "end_lat").alias("x"),
        F.floor(initial_bearing_deg("end_lon", "end_lat", "start_lon", "start_lat") / 45).cast("int").alias("sector"),
        cell_id("end_lon", "end_lat", grid).alias("cell"),
    )
    minutes = (F.unix_micros("end_time") - F.unix_micros("start_time")) / F.lit(60_000_000.0)
    examples = feats.where(~F.col("is_start")).dropDuplicates(["ride_id"]).select(
        "cell", "sector", F.col("end_time").alias("t"), F.lit(1).alias("kind"), F.lit(None).cast("long").alias("ride_id"),
        F.col("x"), minutes.alias("y"))
    asks = feats.where(F.col("is_start")).dropDuplicates(["ride_id"]).select(
        "cell", "sector", F.col("start_time").alias("t"), F.lit(0).alias("kind"), "ride_id",
        F.col("x"), F.lit(None).cast("double").alias("y"))
    both = asks.unionByName(examples)
    ex = F.col("kind") == 1
    both = both.select(
        "*",
        F.when(ex, 1).otherwise(0).alias("_n"),
        F.when(ex, F.col("x")).alias("_x"),
        F.when(ex, F.col("y")).alias("_y"),
        F.when(ex, F.col("x") * F.col("x")).alias("_xx"),
        F.when(ex, F.col("x") * F.col("y")).alias("_xy"),
    )
    specs = [("n", "sum", "_n"), ("sx", "sum", "_x"), ("sy", "sum", "_y"), ("sxx", "sum", "_xx"),
             ("sxy", "sum", "_xy"), ("lo", "min", "_x"), ("hi", "max", "_x")]
    run = running_aggregates(both, ["cell", "sector"], ["t", "kind"], specs, "t")
    q = run.where(F.col("kind") == 0)
    n, sx, sy, sxx, sxy = (F.col(c) for c in ("n", "sx", "sy", "sxx", "sxy"))
    slope = F.try_divide(n * sxy - sx * sy, n * sxx - sx * sx)
    intercept = (sy - slope * sx) / n
    pred = F.when(F.col("hi") > F.col("lo"), F.round(intercept + slope * F.col("x")))
    return q.select("ride_id", pred.cast("int").alias("predicted_minutes"))
