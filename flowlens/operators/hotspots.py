"""Places where rides start or end most densely, by true distance on the ground."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.distance import euclidean
from ..functions.geo import CITY_GRID, EARTH_RADIUS_KM, Grid
from .density_grid import dbscan_grid
from .rides import cleanse_rides, ride_event_position

#: Starts and ends are clustered in one go, this far apart, in metres.
_APART = 1e8


def on_plane(lon: Column, lat: Column, grid: Grid, radius: float) -> list[Column]:
    """A place as metres east, north and up from the middle of ``grid``, through the ground.

    Straight distances grow with those on the ground. Across a city the third number hardly changes.
    """
    east, north = F.radians(lon.cast("double")), F.radians(lat.cast("double"))
    x, y, z = F.cos(north) * F.cos(east), F.cos(north) * F.sin(east), F.sin(north)
    lon0, lat0 = math.radians((grid.west + grid.east) / 2), math.radians((grid.south + grid.north) / 2)
    axes = [(-math.sin(lon0), math.cos(lon0), 0.0), (-math.sin(lat0) * math.cos(lon0), -math.sin(lat0) * math.sin(lon0), math.cos(lat0)),
            (math.cos(lat0) * math.cos(lon0), math.cos(lat0) * math.sin(lon0), math.sin(lat0))]
    return [radius * (a * x + b * y + c * z) for a, b, c in axes]


def ride_hotspots(rides: DataFrame, metres: float = 25.0, min_rides: int = 30) -> DataFrame:
    """``is_start, hotspot, rides, cores, lon, lat``: density clusters of the places where rides start, and of those
    where they end. A hotspot is named by the lowest ride among its cores.

    Of several rows of one ride and kind the earliest counts. Great-circle distance is turned into straight distance
    through the ground, so dense spots are clustered by cells, without looking at all their pairs.
    """
    first = ride_event_position(cleanse_rides(rides)).where("ride_id IS NOT NULL").groupBy("ride_id", "is_start").agg(
        F.min(F.struct("event_time", "lon", "lat")).alias("_first")).select("ride_id", "is_start", "_first.lon", "_first.lat")
    radius = EARTH_RADIUS_KM * 1000
    east, north, up = on_plane(F.col("lon"), F.col("lat"), CITY_GRID, radius)
    points = first.select(
        (F.col("ride_id") * 2 + F.col("is_start").cast("int") + 2).alias("point_id"), "is_start", "lon", "lat",
        F.array(east + F.when(F.col("is_start"), _APART).otherwise(0.0), north, up).alias("coords"))
    chord = 2 * radius * math.sin(metres / 2 / radius)
    labels = dbscan_grid(points.select("point_id", "coords"), chord, min_rides, euclidean, 2, extra_dims=1, stretch=1e-3).where("kind <> 'noise'")
    return labels.join(points.select("point_id", "is_start", "lon", "lat"), "point_id").groupBy("is_start", "cluster").agg(
        F.count(F.lit(1)).alias("rides"), F.count_if(F.col("kind") == "core").alias("cores"),
        F.avg(F.col("lon").cast("double")).alias("lon"), F.avg(F.col("lat").cast("double")).alias("lat"),
    ).select("is_start", F.floor(F.col("cluster") / 2 - 1).alias("hotspot"), "rides", "cores", "lon", "lat")
