"""Point-set jobs over the ``points`` table: radius joins, neighbour statistics,
density-based clustering and its exploratory histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.distance import manhattan
from ..operators import clustering as C
from ..operators import spatial as S
from ..operators.histogram import equal_width_histogram
from ..tables import read_table

EPS = 1e-4
MIN_PTS = 3


def _points(spark, data_dir):
    return read_table(spark, data_dir, "points").select("point_id", "coords")


def radius_self_join(spark: SparkSession, data_dir: str, eps: float = EPS) -> DataFrame:
    """All pairs of different points within eps."""
    return S.radius_self_join(_points(spark, data_dir), eps)


def neighbor_counts(spark: SparkSession, data_dir: str, eps: float = EPS) -> DataFrame:
    """Points within eps of every point, itself included."""
    return S.neighbor_counts(_points(spark, data_dir), eps)


def isolated_points(spark: SparkSession, data_dir: str, eps: float = EPS) -> DataFrame:
    """Points with no other point within eps."""
    return S.isolated_points(_points(spark, data_dir), eps)


def dbscan_clusters(spark: SparkSession, data_dir: str, eps: float = EPS, min_pts: int = MIN_PTS) -> DataFrame:
    """Cluster, border and noise labels of every point."""
    return C.dbscan(_points(spark, data_dir), eps, min_pts)


def dbscan_core_only(spark: SparkSession, data_dir: str, eps: float = EPS, min_pts: int = MIN_PTS) -> DataFrame:
    """Cluster labels with border points treated as noise."""
    return C.dbscan_core_only(_points(spark, data_dir), eps, min_pts)


def dbscan_noise(spark: SparkSession, data_dir: str, eps: float = EPS, min_pts: int = MIN_PTS) -> DataFrame:
    """The noise points of the clustering, with their coordinates."""
    points = _points(spark, data_dir)
    noise, _ = C.split_noise(points, C.dbscan(points, eps, min_pts))
    return noise


def dbscan_predict(spark: SparkSession, data_dir: str, eps: float = EPS, min_pts: int = MIN_PTS) -> DataFrame:
    """Every point scored as a probe against the clustering of all points."""
    points = _points(spark, data_dir)
    model = points.join(C.dbscan(points, eps, min_pts).select("point_id", "cluster"), "point_id")
    return C.dbscan_predict(model, points, eps, min_pts)


def dbscan_manhattan(spark: SparkSession, data_dir: str, eps: float = EPS, min_pts: int = MIN_PTS) -> DataFrame:
    """DBSCAN under Manhattan distance."""
    return C.dbscan(_points(spark, data_dir), eps, min_pts, metric=manhattan)


def nearest_neighbor_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distance from every point to its nearest other point."""
    return S.nearest_neighbor_distance(_points(spark, data_dir))


def nearest_neighbor_histogram(spark: SparkSession, data_dir: str, buckets: int = 16) -> DataFrame:
    """Histogram of nearest-neighbour distances, for choosing eps; points with NaN coordinates are left out."""
    distances = S.nearest_neighbor_distance(_points(spark, data_dir))
    return equal_width_histogram(distances.where(~F.isnan("distance")), "distance", buckets)


def neighbor_count_histogram(spark: SparkSession, data_dir: str, eps: float = EPS, buckets: int = 16) -> DataFrame:
    """Histogram of neighbour counts within eps, for choosing min_pts."""
    return equal_width_histogram(S.neighbor_counts(_points(spark, data_dir), eps), "n", buckets)


def point_bounding_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum and maximum in every dimension."""
    return S.bounding_box(_points(spark, data_dir))


#: Radius and core size at which the crowds of a city's points stand out.
CROWD_EPS, CROWD_MIN_PTS = 25.0, 30


def crowd_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density clusters of the crowded point set, at a radius where real clusters form."""
    return C.dbscan(read_table(spark, data_dir, "crowd_points"), CROWD_EPS, CROWD_MIN_PTS)


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, centre, extent and radius of every density cluster of the crowded point set."""
    return C.cluster_profiles(read_table(spark, data_dir, "crowd_points"), crowd_clusters(spark, data_dir))


def crowd_neighbor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points of the crowded set within 25 m of every point, and whether it stands alone."""
    counts = S.neighbor_counts(read_table(spark, data_dir, "crowd_points"), CROWD_EPS)
    return counts.select("point_id", "n", (F.col("n") == 1).alias("isolated"))
