"""Taxi ride and fare operators: cleansing, grid cells, popular places, tips, long rides.

Ride events carry ``ride_id, is_start, start_time, end_time, start_lon, start_lat,
end_lon, end_lat, passenger_cnt, taxi_id, driver_id``; a START event happens at its start
time and place, an END event at its end time and place. Fares carry ``ride_id, taxi_id,
driver_id, start_time, payment_type, tip, tolls, total_fare``. All functions work on batch
and streaming DataFrames unless noted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geo import (
    CITY_GRID,
    Grid,
    cell_center_lat,
    cell_center_lon,
    cell_id,
    great_circle_km,
    in_bounds,
    initial_bearing_deg,
)
from ..functions.timeutil import epoch_millis_text, utc_hour_of_day

RIDE_COLUMNS = [
    "ride_id", "is_start", "start_time", "end_time", "start_lon", "start_lat",
    "end_lon", "end_lat", "passenger_cnt", "taxi_id", "driver_id",
]
FARE_COLUMNS = ["ride_id", "taxi_id", "driver_id", "start_time", "payment_type", "tip", "tolls", "total_fare"]


def event_time(is_start="is_start"):
    """Start time for START events, end time for END events."""
    flag = F.col(is_start)
    return F.when(flag, F.col("start_time")).when(~flag, F.col("end_time"))


def ride_event_position(rides: DataFrame) -> DataFrame:
    """The time and place that matter for each event: start for START, end for END."""
    flag = F.col("is_start")

    def pick(start, end):
        return F.when(flag, F.col(start)).when(~flag, F.col(end))

    return rides.select(
        "ride_id", "is_start",
        pick("start_time", "end_time").alias("event_time"),
        pick("start_lon", "end_lon").alias("lon"),
        pick("start_lat", "end_lat").alias("lat"),
    )


def both_in_bounds(grid: Grid = CITY_GRID):
    return in_bounds("start_lon", "start_lat", grid) & in_bounds("end_lon", "end_lat", grid)


def cleanse_rides(rides: DataFrame, grid: Grid = CITY_GRID) -> DataFrame:
    """Keep events whose start and end points both lie inside the bounding box (a pure row filter)."""
    return rides.where(both_in_bounds(grid))


def ride_cells(rides: DataFrame, grid: Grid = CITY_GRID) -> DataFrame:
    """Bounds flags and grid cells of each event's start and end points."""
    return rides.select(
        "ride_id", "is_start",
        in_bounds("start_lon", "start_lat", grid).alias("start_in_bounds"),
        in_bounds("end_lon", "end_lat", grid).alias("end_in_bounds"),
        cell_id("start_lon", "start_lat", grid).alias("start_cell"),
        cell_id("end_lon", "end_lat", grid).alias("end_cell"),
    )


def ride_geometry(rides: DataFrame) -> DataFrame:
    """Great-circle distance (km) and the bearing from destination to origin (degrees)."""
    return rides.select(
        "ride_id", "is_start",
        great_circle_km("start_lon", "start_lat", "end_lon", "end_lat").alias("distance_km"),
        initial_bearing_deg("end_lon", "end_lat", "start_lon", "start_lat").alias("direction_deg"),
    )


def place_cells(rides: DataFrame, grid: Grid = CITY_GRID) -> DataFrame:
    """Cleansed events with their event time and the cell of the place that matters."""
    flag = F.col("is_start")
    lon = F.when(flag, F.col("start_lon")).otherwise(F.col("end_lon"))
    lat = F.when(flag, F.col("start_lat")).otherwise(F.col("end_lat"))
    return cleanse_rides(rides, grid).select(
        "is_start", event_time().alias("event_time"), cell_id(lon, lat, grid).alias("cell")
    )


def popular_places(
    rides: DataFrame,
    threshold: int = 20,
    size: str = "15 minutes",
    slide: str = "5 minutes",
    grid: Grid = CITY_GRID,
    strictly_above: bool = False,
    watermark: str | None = None,
) -> DataFrame:
    """Departures and arrivals per cell over sliding windows, kept when busy.

    Busy means ``n >= threshold`` (``n > threshold`` with ``strictly_above``). Reports the cell
    centre, both window bounds, ``is_start`` and ``n``. On a stream pass ``watermark`` (the
    disorder bound) to emit each window once, after the watermark passes its end.
    """
    placed = place_cells(rides, grid)
    if watermark:
        placed = placed.withWatermark("event_time", watermark)
    counts = placed.groupBy("cell", "is_start", F.window("event_time", size, slide).alias("w")).agg(
        F.count(F.lit(1)).alias("n")
    )
    keep = F.col("n") > threshold if strictly_above else F.col("n") >= threshold
    return counts.where(keep).select(
        cell_center_lon(F.col("cell"), grid).alias("lon"),
        cell_center_lat(F.col("cell"), grid).alias("lat"),
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "is_start",
        "n",
    )


def place_documents(places: DataFrame, index: str = "nyc-places", doc_type: str = "popular-locations") -> DataFrame:
    """Shape popular places as search documents with string fields.

    ``time`` is the window end in epoch milliseconds, ``location`` is "lat,lon" of the cell
    centre (float text in shortest round-trip form), ``is_start`` is 'true'/'false', ``cnt``
    is the count.
    """
    return places.select(
        F.lit(index).alias("index"),
        F.lit(doc_type).alias("doc_type"),
        epoch_millis_text("window_end").alias("time"),
        F.concat_ws(",", F.col("lat").cast("string"), F.col("lon").cast("string")).alias("location"),
        F.when(F.col("is_start"), F.lit("true")).otherwise(F.lit("false")).alias("is_start"),
        F.col("n").cast("string").alias("cnt"),
    )


def hourly_tips(fares: DataFrame, size: str = "1 hour", watermark: str | None = None) -> DataFrame:
    """Tip total per driver and tumbling event-time window of the fare start time."""
    if watermark:
        fares = fares.withWatermark("start_time", watermark)
    return fares.groupBy(F.window("start_time", size).alias("w"), "driver_id").agg(
        F.sum(F.col("tip").cast("double")).alias("tips")
    ).select(F.col("w.end").alias("window_end"), "driver_id", "tips")


def hourly_top_driver(tips: DataFrame) -> DataFrame:
    """Per window, the single driver with the largest total; ties to the lowest driver id,
    null totals rank last. One small aggregate per window (no sort of the window's rows)."""
    rank_key = F.struct(
        F.col("tips").isNull().alias("missing"),
        (-F.col("tips")).alias("neg_tips"),
        F.col("driver_id").alias("driver_id"),
        F.col("tips").alias("tips"),
    )
    best = tips.groupBy("window_end").agg(F.min(rank_key).alias("best"))
    return best.select("window_end", F.col("best.driver_id").alias("driver_id"), F.col("best.tips").alias("tips"))


def tips_by_pickup_cell(rides: DataFrame, fares: DataFrame, grid: Grid = CITY_GRID) -> DataFrame:
    """Tips and fares per pick-up cell and UTC hour of day, over START events joined to fares.

    Identical repeated rows count once on both sides.
    """
    starts = rides.where(F.col("is_start")).dropDuplicates()
    starts = starts.where(in_bounds("start_lon", "start_lat", grid)).select(
        "ride_id",
        cell_id("start_lon", "start_lat", grid).alias("cell"),
        utc_hour_of_day("start_time").alias("hour"),
    )
    paid = fares.dropDuplicates().select("ride_id", "tip", "total_fare")
    pairs = starts.join(paid, "ride_id")
    return pairs.groupBy("cell", "hour").agg(
        F.count_distinct("ride_id").alias("rides"),
        F.sum(F.col("tip").cast("double")).alias("tips"),
        F.sum(F.col("total_fare").cast("double")).alias("fares"),
    )


def long_rides(rides: DataFrame, limit_minutes: int = 120) -> DataFrame:
    """START events with no END of the same ride strictly within ``limit_minutes`` of the start.

    Rides that never end are included. One row per ride (the earliest distinct START row).
    """
    starts = rides.where(F.col("is_start")).dropDuplicates()
    rest = [c for c in RIDE_COLUMNS if c not in ("ride_id", "start_time")]
    first = starts.groupBy("ride_id").agg(F.min(F.struct("start_time", *rest)).alias("r"))
    first = first.select("ride_id", "r.*").select(*RIDE_COLUMNS)
    ends = rides.where(~F.col("is_start")).select(F.col("ride_id").alias("e_id"), F.col("end_time").alias("e_end"))
    cond = (F.col("ride_id") == F.col("e_id")) & (
        F.col("e_end") < F.col("start_time") + F.make_interval(mins=F.lit(limit_minutes))
    )
    return first.join(ends, cond, "left_anti")


def area_hourly_average(trips: DataFrame, size: str = "1 hour", grid: Grid = CITY_GRID, watermark: str | None = None) -> DataFrame:
    """Mean total per drop-off cell and tumbling event-time window of the drop-off time."""
    if watermark:
        trips = trips.withWatermark("dropoff_time", watermark)
    area = cell_id("dropoff_lon", "dropoff_lat", grid).alias("area")
    return trips.groupBy(area, F.window("dropoff_time", size).alias("w")).agg(
        F.avg(F.col("total").cast("double")).alias("avg_total")
    ).select("area", F.col("w.start").alias("hour_start"), "avg_total")


def area_hour_of_day_average(trips: DataFrame, grid: Grid = CITY_GRID) -> DataFrame:
    """Mean total per drop-off cell and UTC hour of day (revised as data arrives on a stream)."""
    return trips.groupBy(
        cell_id("dropoff_lon", "dropoff_lat", grid).alias("area"),
        utc_hour_of_day("dropoff_time").alias("hour_of_day"),
    ).agg(F.avg(F.col("total").cast("double")).alias("avg_total"))
