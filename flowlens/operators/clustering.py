"""Density-based clustering (DBSCAN, Ester et al., KDD 1996) as Spark joins.

A point is core when at least ``min_pts`` points (itself included) lie within ``eps``.
Cores linked by chains of core-to-core neighbour pairs form a cluster named by its lowest
core point id; a non-core point with a core neighbour is a border point of the lowest
such cluster; everything else is noise (cluster 0). Point ids must be positive.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.distance import euclidean
from ..session import cut_lineage
from .density_grid import counts_within, dbscan_grid
from .graph import connected_components
from .spatial import Metric, by_dimensions, candidate_pairs, counts_from_pairs, is_placed, measures_coordinates, pivot_place, radius_self_join

NOISE = 0


def dbscan(points: DataFrame, eps: float = 1e-4, min_pts: int = 3, metric: Metric = euclidean,
           borders: bool = True, grid_dims: int = 2) -> DataFrame:
    """``point_id, cluster, kind`` ('core', 'border' or 'noise') for every point.

    For Euclidean or Manhattan distance over one to three coordinates the grid method of
    ``density_grid`` is used, which never forms all pairs of a dense cluster; any other
    true metric falls back to ``dbscan_pairs``. Points with different numbers of coordinates are never neighbours, and
    points with a null, NaN or infinite one have none.
    """
    pts = points.select("point_id", "coords")
    lonely = "core" if min_pts <= 1 else "noise"
    cluster = F.col("point_id") if min_pts <= 1 else F.lit(NOISE)
    labels = [pts.where(~is_placed(F.col("coords"))).select("point_id", cluster.cast("long").alias("cluster"), F.lit(lonely).alias("kind"))]
    on_grid = eps > 0 and measures_coordinates(metric)
    for dims, part in by_dimensions(pts):
        labels.append(dbscan_grid(part, eps, min_pts, metric, dims, borders) if on_grid and dims <= 3
                      else dbscan_pairs(part, eps, min_pts, metric, borders, min(dims, grid_dims)))
    return reduce(DataFrame.unionByName, labels)


def dbscan_pairs(points: DataFrame, eps: float = 1e-4, min_pts: int = 3, metric: Metric = euclidean,
                 borders: bool = True, grid_dims: int = 2) -> DataFrame:
    """DBSCAN for any true metric through the neighbour pairs, computed once and kept
    in the checkpoint folder; cores are merged by connected components over core-to-core
    pairs, borders take the minimum cluster among their core neighbours."""
    pts = points.select("point_id", "coords")
    pairs = cut_lineage(radius_self_join(pts, eps, metric, grid_dims).select("a_id", "b_id"))
    counts = counts_from_pairs(pts, pairs)
    core = counts.select("point_id", (F.col("n") >= min_pts).alias("core"))
    flags_a = core.select(F.col("point_id").alias("a_id"), F.col("core").alias("a_core"))
    flags_b = core.select(F.col("point_id").alias("b_id"), F.col("core").alias("b_core"))
    flagged = pairs.join(flags_a, "a_id").join(flags_b, "b_id")
    core_edges = flagged.where(F.col("a_core") & F.col("b_core")).select(F.col("a_id").alias("src"), F.col("b_id").alias("dst"))
    comps = connected_components(core_edges).select(F.col("node").alias("point_id"), F.col("component").alias("cluster"))
    core_labels = core.where("core").join(comps, "point_id", "left").select(
        "point_id", F.coalesce("cluster", "point_id").alias("cluster"))
    core_labels = cut_lineage(core_labels)
    labels = core_labels.select("point_id", "cluster", F.lit("core").alias("kind"))
    if borders:
        one_way = flagged.where(F.col("a_core") & ~F.col("b_core")).select(F.col("a_id").alias("c"), F.col("b_id").alias("p"))
        other_way = flagged.where(~F.col("a_core") & F.col("b_core")).select(F.col("b_id").alias("c"), F.col("a_id").alias("p"))
        links = one_way.union(other_way)
        border = links.join(core_labels.withColumnRenamed("point_id", "c"), "c").groupBy(
            F.col("p").alias("point_id")).agg(F.min("cluster").alias("cluster"))
        labels = labels.unionByName(border.select("point_id", "cluster", F.lit("border").alias("kind")))
    rest = pts.select("point_id").join(labels.select("point_id"), "point_id", "left_anti")
    return labels.unionByName(rest.select("point_id", F.lit(NOISE).cast("long").alias("cluster"), F.lit("noise").alias("kind")))


def dbscan_core_only(points: DataFrame, eps: float = 1e-4, min_pts: int = 3, metric: Metric = euclidean) -> DataFrame:
    """DBSCAN where border points count as noise: ``point_id, cluster``."""
    return dbscan(points, eps, min_pts, metric, borders=False).select("point_id", "cluster")


def split_noise(points: DataFrame, labelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(noise points with coords, clustered points with coords and cluster)."""
    joined = points.select("point_id", "coords").join(labelled.select("point_id", "cluster"), "point_id")
    return (joined.where(F.col("cluster") == NOISE).select("point_id", "coords"),
            joined.where(F.col("cluster") != NOISE))


def cluster_profiles(points: DataFrame, labelled: DataFrame) -> DataFrame:
    """Size, core points, centre, extent and radius of every cluster of ``labelled`` (see ``dbscan``); noise has none."""
    members = cut_lineage(labelled.where(F.col("cluster") != NOISE).join(points.select("point_id", "coords"), "point_id"))
    axes = members.select("cluster", "kind", F.posexplode("coords").alias("axis", "x")).groupBy("cluster", "axis").agg(
        F.count(F.lit(1)).alias("points"), F.count_if(F.col("kind") == "core").alias("cores"),
        F.avg("x").alias("center"), F.min("x").alias("low"), F.max("x").alias("high"))
    # One row per axis and cluster, so the lists are as short as a point's coordinates.
    listed = F.sort_array(F.collect_list(F.struct("axis", "center", "low", "high")))
    boxes = axes.groupBy("cluster").agg(F.max("points").alias("points"), F.max("cores").alias("cores"), listed.alias("_axes")).select(
        "cluster", "points", "cores", *[F.col(f"_axes.{c}").alias(c) for c in ("center", "low", "high")])
    reach = members.join(boxes.select("cluster", "center"), "cluster").groupBy("cluster").agg(
        F.max(euclidean(F.col("coords"), F.col("center"))).alias("radius"))
    return boxes.join(reach, "cluster")


def dbscan_predict(model: DataFrame, probes: DataFrame, eps: float = 1e-4, min_pts: int = 3,
                   metric: Metric = euclidean, borders: bool = True, dense_threshold: int = 256) -> DataFrame:
    """Assign probes to clusters of a labelled model ``(point_id, coords, cluster)``.

    With neighbours = model points within ``eps`` (a probe's own copy included), the first
    rule that holds: a cluster with at least ``min_pts - 1`` neighbours; any neighbouring
    cluster when borders are allowed; -1 (a new cluster) with at least ``min_pts - 1`` noise
    neighbours; else 0. Among eligible clusters the one with most neighbours wins, ties to
    the lowest id.
    """
    on_grid = eps > 0 and measures_coordinates(metric)
    counts = []
    for dims, part in by_dimensions(probes.select("point_id", "coords")):
        known = model.select("point_id", "coords", "cluster").where(is_placed(F.col("coords")) & (F.size("coords") == dims))
        if on_grid and dims <= 3:
            near = counts_within(part, known, eps, metric, dims, label="cluster", dense_threshold=dense_threshold)
            counts.append(near.select(F.col("probe_id").alias("a_id"), F.col("label").alias("cluster"), "k"))
        else:
            place = F.col("coords") if measures_coordinates(metric) else pivot_place(known, metric)
            pairs = candidate_pairs(part.withColumn("place", place), known.withColumn("place", place), eps, metric,
                                    min(dims, 2) if measures_coordinates(metric) else 3, "place")
            labelled = pairs.join(known.select(F.col("point_id").alias("b_id"), "cluster"), "b_id")
            counts.append(labelled.groupBy("a_id", "cluster").agg(F.count(F.lit(1)).alias("k")))
    if not counts:
        return probes.select("point_id", F.lit(0).cast("long").alias("predicted"))
    per = reduce(DataFrame.unionByName, counts)
    need = min_pts - 1
    clustered = F.col("cluster") != NOISE
    rank = F.struct((-F.col("k")).alias("neg_k"), F.col("cluster").alias("cluster"))
    best = per.groupBy("a_id").agg(
        F.min(F.when(clustered & (F.col("k") >= need), rank)).alias("strong"),
        F.min(F.when(clustered, rank)).alias("any"),
        F.sum(F.when(~clustered, F.col("k"))).alias("noise"),
    )
    choice = F.when(F.col("strong").isNotNull(), F.col("strong.cluster"))
    if borders:
        choice = choice.when(F.col("any").isNotNull(), F.col("any.cluster"))
    choice = choice.when(F.coalesce(F.col("noise"), F.lit(0)) >= need, F.lit(-1)).otherwise(F.lit(0))
    scored = best.select(F.col("a_id").alias("point_id"), choice.cast("long").alias("predicted"))
    missing = probes.select("point_id").join(scored.select("point_id"), "point_id", "left_anti").select(
        "point_id", F.lit(0).cast("long").alias("predicted"))
    return scored.unionByName(missing)
