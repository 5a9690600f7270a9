"""Taxi jobs over ``trip_lines``, ``ride_events`` and ``ride_fares``.

Trip lines are raw CSV text; ride events and fares are already typed. The jobs cover the
trip parser, grid aggregates, popular places, tips, long rides and the replay converters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.geo import register_geo_functions
from ..operators import hotspots
from ..operators import rides as R
from ..operators.histogram import equal_width_histogram
from ..operators.numbering import number_rows
from ..sources.trips import parse_trip_lines, valid_trip_fares, valid_trips
from ..tables import read_table


def _trip_lines(spark, data_dir):
    return read_table(spark, data_dir, "trip_lines")


def _rides(spark, data_dir):
    return read_table(spark, data_dir, "ride_events")


def _fares(spark, data_dir):
    return read_table(spark, data_dir, "ride_fares")


def read_trip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip line typed, with ``error`` set on header, blank, short and unparsable lines."""
    return parse_trip_lines(_trip_lines(spark, data_dir))


def area_hourly_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean trip total per drop-off cell and epoch-aligned hour of drop-off time."""
    return R.area_hourly_average(valid_trips(_trip_lines(spark, data_dir)))


def area_hour_of_day_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean trip total per drop-off cell and UTC hour of day."""
    return R.area_hour_of_day_average(valid_trips(_trip_lines(spark, data_dir)))


def trip_total_histogram(spark: SparkSession, data_dir: str, buckets: int = 16) -> DataFrame:
    """Equal-width histogram of the totals of valid trips."""
    return equal_width_histogram(valid_trips(_trip_lines(spark, data_dir)), "total", buckets)


def numbered_trips(lines: DataFrame) -> DataFrame:
    """Valid trips numbered 1..N in (file, line_no) order, the ride id of the replay files."""
    trips = valid_trips(lines)
    return number_rows(trips, [F.col("file"), F.col("line_no")], "ride_id")


def trips_to_ride_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """A START and an END event per numbered trip, for replay.

    START carries the pick-up time as event time and the epoch as other time; END carries
    the drop-off time and the pick-up time.
    """
    trips = numbered_trips(_trip_lines(spark, data_dir))
    epoch = F.timestamp_seconds(F.lit(0))
    events = F.array(
        F.struct(F.lit("START").alias("event"), F.col("pickup_time").alias("event_time"), epoch.alias("other_time")),
        F.struct(F.lit("END").alias("event"), F.col("dropoff_time").alias("event_time"), F.col("pickup_time").alias("other_time")),
    )
    return trips.select(
        "ride_id", F.inline(events),
        F.col("pickup_lon").alias("start_lon"), F.col("pickup_lat").alias("start_lat"),
        F.col("dropoff_lon").alias("end_lon"), F.col("dropoff_lat").alias("end_lat"),
        F.col("medallion").alias("taxi"), F.col("license_id").alias("driver"),
    )


def normalize_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare records of valid trips, numbered like the replay ride events."""
    fares = valid_trip_fares(_trip_lines(spark, data_dir))
    numbered = number_rows(fares, [F.col("file"), F.col("line_no")], "ride_id")
    return numbered.select(
        "ride_id", "medallion", "license_id", "start_time", "payment_type", "tip", "tolls", "total_fare"
    )


def ride_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounds flags and grid cells of every ride event."""
    return R.ride_cells(_rides(spark, data_dir))


def ride_cleansing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride events whose start and end both lie in the city box."""
    return R.cleanse_rides(_rides(spark, data_dir))


def ride_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance and direction of every ride event."""
    return R.ride_geometry(_rides(spark, data_dir))


def ride_event_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event time and place of every ride event."""
    return R.ride_event_position(_rides(spark, data_dir))


def register_ride_table(rides: DataFrame, name: str = "rides", watermark: str | None = None) -> DataFrame:
    """Expose ride events as a SQL table with an ``event_time`` column (watermarked on streams)."""
    table = rides.withColumn("event_time", R.event_time())
    if watermark:
        table = table.withWatermark("event_time", watermark)
    table.createOrReplaceTempView(name)
    return table


def register_fare_table(fares: DataFrame, name: str = "fares", watermark: str | None = None) -> DataFrame:
    """Expose fares as a SQL table; their event time is ``start_time``."""
    table = fares.withWatermark("start_time", watermark) if watermark else fares
    table.createOrReplaceTempView(name)
    return table


START_CELL_COUNTS_SQL = """
SELECT cell_id(start_lon, start_lat) AS cell,
       cell_lon(cell_id(start_lon, start_lat)) AS lon,
       cell_lat(cell_id(start_lon, start_lat)) AS lat,
       count(*) AS n
FROM {table}
WHERE is_start AND in_bounds(start_lon, start_lat)
GROUP BY cell_id(start_lon, start_lat)
"""


def geo_sql_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride START events per start cell, counted through the SQL geo functions."""
    register_geo_functions(spark)
    register_ride_table(_rides(spark, data_dir), "flowlens_rides")
    return spark.sql(START_CELL_COUNTS_SQL.format(table="flowlens_rides"))


POPULAR_PLACES_SQL = """
SELECT cell_lon(cell) AS lon, cell_lat(cell) AS lat, w.start AS window_start, w.end AS window_end, is_start, n
FROM (
  SELECT cell, is_start, window(event_time, '15 minutes', '5 minutes') AS w, count(*) AS n
  FROM (
    SELECT is_start, event_time,
           CASE WHEN is_start THEN cell_id(start_lon, start_lat) ELSE cell_id(end_lon, end_lat) END AS cell
    FROM {table}
    WHERE in_bounds(start_lon, start_lat) AND in_bounds(end_lon, end_lat)
  )
  GROUP BY cell, is_start, window(event_time, '15 minutes', '5 minutes')
  HAVING count(*) > {threshold}
)
"""


def popular_places_sql(spark: SparkSession, data_dir: str, threshold: int = 20) -> DataFrame:
    """Popular places written in SQL over the registered ride table: counts strictly above the threshold."""
    register_geo_functions(spark)
    register_ride_table(_rides(spark, data_dir), "flowlens_rides")
    return spark.sql(POPULAR_PLACES_SQL.format(table="flowlens_rides", threshold=int(threshold)))


def popular_places(spark: SparkSession, data_dir: str, threshold: int = 20) -> DataFrame:
    """Busy cells (n >= threshold) per 15-minute window sliding by 5 minutes."""
    places = R.popular_places(_rides(spark, data_dir), threshold)
    return places.select("lon", "lat", "window_end", "is_start", "n")


def places_with_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells with at least two departures or arrivals per sliding 15-minute window."""
    return popular_places(spark, data_dir, threshold=2)


def popular_places_to_index(spark: SparkSession, data_dir: str, threshold: int = 20) -> DataFrame:
    """Popular places as search documents for the places index."""
    return R.place_documents(R.popular_places(_rides(spark, data_dir), threshold))


def hourly_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tip total per driver and hour."""
    return R.hourly_tips(_fares(spark, data_dir))


def hourly_top_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """The driver with the largest tip total in each hour."""
    return R.hourly_top_driver(R.hourly_tips(_fares(spark, data_dir)))


TIPS_ABOVE_SQL = """
SELECT window.end AS window_end, driver_id, sum(CAST(tip AS DOUBLE)) AS tips
FROM {table}
GROUP BY window(start_time, '1 hour'), driver_id
HAVING sum(CAST(tip AS DOUBLE)) > {threshold}
"""


def hourly_tips_above(spark: SparkSession, data_dir: str, threshold: float = 50.0) -> DataFrame:
    """SQL over the fare table: hourly tip totals per driver strictly above the threshold."""
    register_fare_table(_fares(spark, data_dir), "flowlens_fares")
    return spark.sql(TIPS_ABOVE_SQL.format(table="flowlens_fares", threshold=float(threshold)))


def tips_by_pickup_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tips and fares per pick-up cell and hour of day."""
    return R.tips_by_pickup_cell(_rides(spark, data_dir), _fares(spark, data_dir))


def long_rides(spark: SparkSession, data_dir: str, limit_minutes: int = 120) -> DataFrame:
    """Rides with no END within two hours of their START."""
    return R.long_rides(_rides(spark, data_dir), limit_minutes)


def order_ride_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ride event log with a gapless position in replay order."""
    rides = _rides(spark, data_dir).withColumn("event_time", R.event_time())
    order = [F.col(c).asc_nulls_first() for c in ["event_time"] + R.RIDE_COLUMNS]
    numbered = number_rows(rides, order, "position")
    return numbered.select("position", "event_time", *R.RIDE_COLUMNS)


def ride_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spots where at least 30 rides start, or end, within 25 m."""
    return hotspots.ride_hotspots(_rides(spark, data_dir))
