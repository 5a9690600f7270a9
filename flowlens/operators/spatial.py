"""Radius joins, neighbour counts, nearest neighbours and bounds of point sets.

Points are ``(point_id bigint, coords array<double>)``. Distance joins are equi-joins on a
grid of cells at least ``eps`` wide over the first (up to three) coordinates: one side stays
in its own cell, the other is copied into the 3^g cells around its own, and the exact
distance filter runs on the candidates. No pair of distant points is ever formed, and a
dense cell is split by adaptive skew-join handling instead of one task taking all pairs.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.distance import euclidean, for_length, manhattan
from ..session import cut_lineage

Metric = Callable[[Column, Column], Column]


def is_placed(coords: Column) -> Column:
    """Whether a point has coordinates and all of them are finite numbers; others are near nothing."""
    finite = F.forall(coords, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.coalesce((F.size(coords) > 0) & finite, F.lit(False))


def by_dimensions(points: DataFrame) -> list[tuple[int, DataFrame]]:
    """``(number of coordinates, points that have it)``; only those can be near each other. Unplaced points are left out."""
    placed = points.where(is_placed(F.col("coords")))
    sizes = sorted(row[0] for row in placed.select(F.size("coords")).distinct().collect())
    return [(size, placed.where(F.size("coords") == size)) for size in sizes]


def pivot_place(points: DataFrame, metric: Metric, pivots: int = 3) -> Column:
    """Distances of ``coords`` to a few of the points, which lie far apart.

    By the triangle inequality two points differ in none of them by more than their distance. So they can stand in
    for the coordinates on a grid under any true metric, also one that is smaller than a coordinate's difference.
    """
    chosen: list[Column] = []
    for _ in range(pivots):
        away = F.array_min(F.array(*(metric(F.col("coords"), pivot) for pivot in chosen))) if chosen else F.lit(0.0)
        row = points.agg(F.max_by("coords", F.struct(away, "point_id"))).first()
        if row[0] is None:
            return F.array(*[F.lit(0.0)] * pivots)
        chosen.append(F.array(*map(F.lit, row[0])))
    return F.array(*(metric(F.col("coords"), pivot) for pivot in chosen))


def measures_coordinates(metric: Metric) -> bool:
    """Whether a metric is known to be at least the largest coordinate difference."""
    return metric is euclidean or metric is manhattan


def _cells(coords: Column, side: float, dims: int) -> list[Column]:
    return [F.floor(F.coalesce(F.get(coords, i), F.lit(0.0)) / F.lit(side)).alias(f"_g{i}") for i in range(dims)]


def _side(eps: float) -> float:
    # Slightly wider than eps so points exactly eps apart never land two cells apart by rounding.
    return eps * (1 + 1e-6) if eps > 0 else 1.0


def candidate_pairs(home: DataFrame, spread: DataFrame, eps: float, metric: Metric = euclidean,
                    grid_dims: int = 2, place: str = "coords") -> DataFrame:
    """All (a from ``home``, b from ``spread``) with ``metric(a, b) <= eps``, including a == b
    when both tables hold the same point. Returns ``a_id, b_id, distance``.

    Cells are cut from ``place``, in no element of which two points may differ by more than their distance."""
    side = _side(eps)
    h = home.select(F.col("point_id").alias("a_id"), F.col("coords").alias("a_c"), *_cells(F.col(place), side, grid_dims))
    offsets = F.array(*[F.array(*[F.lit(o) for o in combo])
                        for combo in itertools.product((-1, 0, 1), repeat=grid_dims)])
    s = spread.select(F.col("point_id").alias("b_id"), F.col("coords").alias("b_c"),
                      *_cells(F.col(place), side, grid_dims), F.explode(offsets).alias("_o"))
    s = s.select("b_id", "b_c", *[(F.col(f"_g{i}") + F.get(F.col("_o"), i)).alias(f"_g{i}") for i in range(grid_dims)])
    keys = [f"_g{i}" for i in range(grid_dims)]
    joined = h.join(s, keys)
    dist = metric(F.col("a_c"), F.col("b_c"))
    return joined.select("a_id", "b_id", dist.alias("distance")).where(F.col("distance") <= F.lit(eps))


def _forward_offsets(dims: int) -> list[tuple[int, ...]]:
    """The cell itself plus one of each pair of opposite neighbour offsets."""
    out = []
    for combo in itertools.product((-1, 0, 1), repeat=dims):
        if all(c == 0 for c in combo) or next(c for c in combo if c != 0) > 0:
            out.append(combo)
    return out


def self_pairs(points: DataFrame, eps: float, metric: Metric = euclidean, grid_dims: int = 2, place: str = "coords") -> DataFrame:
    """Neighbour pairs of one table, each cross-cell pair found once: ``a_id, b_id, distance,
    same_cell``. Points are copied to their own cell and half of the neighbouring cells
    ((3^g + 1) / 2 copies instead of 3^g); pairs inside one cell appear in both orders and
    every point pairs with itself once. Cells are cut from ``place``; see ``pivot_place``."""
    side = _side(eps)
    h = points.select(F.col("point_id").alias("a_id"), F.col("coords").alias("a_c"), *_cells(F.col(place), side, grid_dims))
    offsets = F.array(*[F.array(*[F.lit(o) for o in combo]) for combo in _forward_offsets(grid_dims)])
    s = points.select(F.col("point_id").alias("b_id"), F.col("coords").alias("b_c"),
                      *_cells(F.col(place), side, grid_dims), F.explode(offsets).alias("_o"))
    same = F.forall(F.col("_o"), lambda o: o == 0)
    s = s.select("b_id", "b_c", same.alias("same_cell"),
                 *[(F.col(f"_g{i}") + F.get(F.col("_o"), i)).alias(f"_g{i}") for i in range(grid_dims)])
    joined = h.join(s, [f"_g{i}" for i in range(grid_dims)])
    dist = metric(F.col("a_c"), F.col("b_c"))
    return joined.select("a_id", "b_id", dist.alias("distance"), "same_cell").where(F.col("distance") <= F.lit(eps))


def radius_lookup(points: DataFrame, probes: DataFrame, eps: float, metric: Metric = euclidean,
                  grid_dims: int = 2) -> DataFrame:
    """Stored points within ``eps`` of each probe: ``probe_id, point_id, distance``."""
    pairs = candidate_pairs(probes, points, eps, metric, grid_dims)
    return pairs.select(F.col("a_id").alias("probe_id"), F.col("b_id").alias("point_id"), "distance")


def metric_pairs(points: DataFrame, eps: float, metric: Metric = euclidean, grid_dims: int = 2) -> DataFrame:
    """``self_pairs`` of placed points under any true metric: measures other than the built-in ones use a grid over the
    distances to pivots."""
    placed = points.select("point_id", "coords").where(is_placed(F.col("coords")))
    if measures_coordinates(metric):
        return self_pairs(placed, eps, metric, grid_dims)
    return self_pairs(placed.withColumn("place", pivot_place(placed, metric)), eps, metric, 3, "place")


def radius_self_join(points: DataFrame, eps: float = 1e-4, metric: Metric = euclidean, grid_dims: int = 2) -> DataFrame:
    """Every unordered pair of different points within ``eps``, written with a_id < b_id. ``metric`` may be any true metric."""
    pairs = metric_pairs(points, eps, metric, grid_dims)
    keep = F.when(F.col("same_cell"), F.col("a_id") < F.col("b_id")).otherwise(F.col("a_id") != F.col("b_id"))
    return pairs.where(keep).select(F.least("a_id", "b_id").alias("a_id"), F.greatest("a_id", "b_id").alias("b_id"),
                                    "distance")


def neighbor_counts(points: DataFrame, eps: float = 1e-4, metric: Metric = euclidean, grid_dims: int = 2,
                    dense_threshold: int = 256) -> DataFrame:
    """Points within ``eps`` of each point, itself included (so at least 1).

    Euclidean and Manhattan distance over one to three coordinates count crowded regions
    by sub-cells (``density_grid.counts_within``); other measures count neighbour pairs. Points with a null, NaN or
    infinite coordinate have no neighbours, and points with different numbers of coordinates aren't neighbours.
    """
    from .density_grid import counts_within

    everyone = points.select("point_id", "coords")
    counts = [everyone.where(~is_placed(F.col("coords"))).select("point_id", F.lit(1).cast("long").alias("n"))]
    on_grid = eps > 0 and measures_coordinates(metric)
    for dims, part in by_dimensions(everyone):
        if on_grid and dims <= 3:
            found = counts_within(part, part, eps, metric, dims, dense_threshold=dense_threshold)
            counts.append(found.groupBy(F.col("probe_id").alias("point_id")).agg(F.sum("k").alias("n")))
        else:
            pairs = metric_pairs(part, eps, metric, min(dims, grid_dims))
            ends = pairs.select(F.col("a_id").alias("point_id")).union(pairs.where(~F.col("same_cell")).select(F.col("b_id").alias("point_id")))
            counts.append(ends.groupBy("point_id").agg(F.count(F.lit(1)).alias("n")))
    return reduce(DataFrame.unionByName, counts)


def isolated_points(points: DataFrame, eps: float = 1e-4, metric: Metric = euclidean, grid_dims: int = 2) -> DataFrame:
    """Points with no other point within ``eps``."""
    return neighbor_counts(points, eps, metric, grid_dims).where(F.col("n") == 1).select("point_id")


def counts_from_pairs(points: DataFrame, pairs: DataFrame) -> DataFrame:
    """Neighbour counts (self included) from an unordered pair list a_id < b_id."""
    ends = pairs.select(F.col("a_id").alias("point_id")).union(pairs.select(F.col("b_id").alias("point_id")))
    per = ends.groupBy("point_id").agg(F.count(F.lit(1)).alias("_k"))
    return points.select("point_id").join(per, "point_id", "left").select(
        "point_id", (F.coalesce("_k", F.lit(0)) + 1).alias("n"))


#: Points whose neighbours are sought among all others directly, once no more are left.
LAST_POINTS = 200


def nearest_neighbor_distance(points: DataFrame, metric: Metric = euclidean, start_radius: float | None = None,
                              grid_dims: int = 2, growth: float = 3.0) -> DataFrame:
    """Exact distance from each point to its nearest other point with as many coordinates; null if there is none.

    Points with a null, NaN or infinite coordinate are at distance NaN from all others, which therefore never
    have them as their nearest.
    """
    everyone = points.select("point_id", "coords")
    if len(everyone.take(2)) < 2:
        return everyone.select("point_id", F.lit(None).cast("double").alias("distance"))
    nan = F.lit(float("nan"))
    unplaced = everyone.where(~is_placed(F.col("coords")))
    beside = {row[0] for row in unplaced.select(F.size("coords")).distinct().collect()}
    unplaced = unplaced.select("point_id", nan.alias("distance"))
    found = []
    for dims, part in by_dimensions(everyone):
        nearest = _nearest_in_space(part, dims, metric, start_radius, min(dims, grid_dims), growth)
        found.append(nearest.fillna(float("nan"), ["distance"]) if dims in beside else nearest)
    return reduce(DataFrame.unionByName, found, unplaced)


def _usual_spacing(points: DataFrame, dims: int) -> float:
    """About how far apart points would lie if the middle nine tenths of them were spread evenly. Outliers don't count."""
    row = points.agg(F.count(F.lit(1)), *(F.percentile_approx(F.get("coords", i), [0.05, 0.95], 1000) for i in range(min(dims, 2)))).first()
    widths = [high - low for low, high in row[1:]]
    widest = max(widths)
    if widest == 0:
        return 1e-9
    area = widest * max(*widths, 1e-12) if len(widths) == 1 else max(widths[0], 1e-12) * max(widths[1], 1e-12)
    return max((area / row[0]) ** 0.5, 1e-9)


def _nearest_in_space(pts: DataFrame, dims: int, metric: Metric, start_radius: float | None, grid_dims: int, growth: float) -> DataFrame:
    """Nearest-neighbour distances of placed points with ``dims`` coordinates each.

    Points sharing their coordinates with another point are at distance 0 and are settled
    by one aggregate over the coordinates, so a large group of copies never meets itself
    pair by pair. The others search the distinct coordinates in rounds: round k looks within
    radius r_k, and a point with any other coordinate within r_k has its exact nearest
    neighbour among them; unresolved points go to the next round with a larger radius. The first radius is an
    eighth of the usual spacing unless given, so points in dense clusters resolve early among few candidates. The last
    ``LAST_POINTS``, which may lie far out, are compared with all others in one pass.
    """
    copies = cut_lineage(pts.groupBy("coords").agg(F.count(F.lit(1)).alias("_m"), F.min("point_id").alias("_rep")))
    distinct = copies.select(F.col("_rep").alias("point_id"), "coords")
    found = pts.join(copies.where(F.col("_m") > 1).select("coords"), "coords", "left_semi").select("point_id", F.lit(0.0).alias("distance"))
    todo = cut_lineage(pts.join(copies.where(F.col("_m") == 1).select("coords"), "coords", "left_semi").select("point_id", "coords"))
    radius = start_radius or _usual_spacing(distinct, dims) / 8 if todo.take(1) else 0.0
    # A single point's own coordinates appear once among the distinct ones, under its own id.
    while len(todo.take(LAST_POINTS + 1)) > LAST_POINTS:
        pairs = candidate_pairs(distinct, todo, radius, for_length(metric, dims), grid_dims).where(F.col("a_id") != F.col("b_id"))
        best = cut_lineage(pairs.groupBy(F.col("b_id").alias("point_id")).agg(F.min("distance").alias("distance")))
        found = found.unionByName(best)
        todo = cut_lineage(todo.join(best.select("point_id"), "point_id", "left_anti"))
        radius *= growth
    left = F.broadcast(todo.select(F.col("point_id").alias("b_id"), F.col("coords").alias("b_c")))
    away = F.when(F.col("point_id") != F.col("b_id"), metric(F.col("coords"), F.col("b_c")))
    last = distinct.join(left).groupBy(F.col("b_id").alias("point_id")).agg(F.min(away).alias("distance"))
    return found.unionByName(last)


def bounding_box(points: DataFrame) -> DataFrame:
    """Minimum and maximum per dimension index, NaN ignored."""
    values = points.select(F.posexplode("coords").alias("dim", "v"))
    keep = F.when(~F.isnan("v"), F.col("v"))
    return values.groupBy(F.col("dim").cast("int").alias("dim")).agg(F.min(keep).alias("lo"), F.max(keep).alias("hi"))
