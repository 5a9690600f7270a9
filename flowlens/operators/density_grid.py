"""Exact DBSCAN on a grid of cells whose diameter is at most eps (after Gunawan, and Gan and
Tao, "DBSCAN Revisited", SIGMOD 2015), for Euclidean and Manhattan distance in up to three
dimensions.

Any two points of one cell are neighbours, so:

* every point of a *dense* cell (at least ``min_pts`` points) is core, with no pair checks;
* a point of a *sparse* cell is compared with the points around it only. Cells are joined in
  blocks: every point is sent to its own block, and sparse ones also to the blocks beside it.
  A block holds few sparse points, so comparisons grow with the number of points. Pairs are
  counted or reduced to pairs of cells where they are found, and never stored;
* the cores of one cell belong to one cluster, so clusters are connected components of a
  graph of cells, each named by its lowest core. Two dense cells are linked when a pair of
  their occupied boxes is within eps at its farthest corners. Where that stays open and the
  cells aren't in one cluster anyway, smaller boxes decide, and at last the points of the
  few boxes left.

No step forms all pairs of a dense cluster, and no cluster is gathered in one task.
"""

from __future__ import annotations

import itertools
import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.distance import euclidean, for_length, manhattan
from ..session import cut_lineage
from .graph import connected_components

SUB_DIVISIONS = 4
#: A block is this many times eps wide.
_BLOCK = 4
#: The smallest boxes are 2 ** _BOX_BITS to a cell's side.
_BOX_BITS = 6


def cell_side(eps: float, dims: int, metric) -> float | None:
    """Side of a cell whose diameter under ``metric`` is below eps, or None when unknown."""
    if metric is euclidean:
        side = eps / math.sqrt(dims)
    elif metric is manhattan:
        side = eps / dims
    else:
        return None
    return side * (1 - 1e-9)


def _offsets(dims: int, reach: int) -> list[tuple[int, ...]]:
    return [o for o in itertools.product(range(-reach, reach + 1), repeat=dims) if any(o)]


def _gaps_metric(metric, gaps: list[Column]) -> Column:
    zeros = F.array(*[F.lit(0.0) for _ in gaps])
    return metric(F.array(*gaps), zeros)


def dbscan_grid(points: DataFrame, eps: float, min_pts: int, metric, dims: int, borders: bool = True, extra_dims: int = 0,
                stretch: float = 0.0) -> DataFrame:
    """``point_id, cluster, kind`` for every point; see the module description.

    The grid is cut from the first ``dims`` coordinates. There may be ``extra_dims`` more if they add little: ``stretch``
    is the share by which the distance over all of them can exceed that over the first.
    """
    exact = for_length(metric, dims + extra_dims)
    side = cell_side(eps / (1 + stretch), dims, metric)
    if side is None or not 1 <= dims <= 3 or eps <= 0:
        raise ValueError("grid DBSCAN needs Euclidean or Manhattan distance, 1-3 dimensions and eps > 0")
    reach = int(math.floor(eps / side)) + 1
    g = [f"g{i}" for i in range(dims)]
    x = [f"x{i}" for i in range(dims + extra_dims)]
    cells = [F.floor(F.col(n) / F.lit(side)).alias(c) for n, c in zip(x, g)]
    pts = points.select("point_id", *[F.get(F.col("coords"), i).alias(n) for i, n in enumerate(x)]).select("*", *cells)
    # A dense cell is named by its lowest point; points of sparse cells have no name yet.
    dense_cells = pts.groupBy(*g).agg(F.min("point_id").alias("node"), F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_pts).drop("_n")
    pts = cut_lineage(pts.join(dense_cells, g, "left").select("point_id", *x, "node"))
    dense, sparse = pts.where("node IS NOT NULL"), pts.where("node IS NULL").drop("node")

    def meet(these: DataFrame, sparse_ones: DataFrame) -> DataFrame:
        """Every pair within eps of a point of ``these`` (``a_`` columns) and one of ``sparse_ones``."""
        block = lambda place: F.floor(place / F.lit(_BLOCK * eps))
        here = these.select(*[F.col(c).alias("a_" + c) for c in these.columns], *[block(F.col(n)).alias(c) for n, c in zip(x, g)])
        around, widest = sparse_ones, F.lit(eps * (1 + 1e-9))
        for n, c in zip(x, g):
            around = around.withColumn(c, F.explode(F.sequence(block(F.col(n) - widest), block(F.col(n) + widest))))
        return here.join(around, g).where(exact(F.array(*["a_" + n for n in x]), F.array(*x)) <= F.lit(eps))

    # A sparse point is its own neighbour too, so each one is counted.
    counted = meet(pts.select(*x), sparse).groupBy("point_id", *x).agg((F.count(F.lit(1)) >= min_pts).alias("core"))
    # A sparse cell has fewer than min_pts points, and is named by its lowest core.
    lowest = F.min(F.when(F.col("core"), F.col("point_id"))).over(Window.partitionBy(*g))
    sparse = cut_lineage(counted.select("*", *cells).withColumn("node", lowest).select("point_id", *x, "node", "core"))

    cores = dense.select(*x, "node").union(sparse.where("core").select(*x, "node"))
    touching = meet(cores, sparse if borders else sparse.where("core")).select(
        F.when(~F.col("core"), F.col("point_id")).alias("border"), F.when(F.col("core"), F.col("node")).alias("src"), F.col("a_node").alias("dst"))
    touching = cut_lineage(touching.where("border IS NOT NULL OR src <> dst").distinct())
    clusters = _join_cells(touching.where("border IS NULL").select("src", "dst"), dense, eps, metric, side, dims, reach, exact, stretch)

    core_rows = dense.select("point_id", "node").union(sparse.where("core").select("point_id", "node")).join(clusters, "node", "left").select(
        "point_id", F.coalesce("cluster", "node").alias("cluster"), F.lit("core").alias("kind"))
    border = touching.where("border IS NOT NULL").select(F.col("border").alias("point_id"), F.col("dst").alias("node")).join(
        clusters, "node", "left").groupBy("point_id").agg(F.min(F.coalesce("cluster", "node")).alias("cluster"))
    others = sparse.where(~F.col("core")).select("point_id").join(border, "point_id", "left").select(
        "point_id", F.coalesce("cluster", F.lit(0).cast("long")).alias("cluster"),
        F.when(F.col("cluster").isNull(), "noise").otherwise("border").alias("kind"))
    return core_rows.unionByName(others)


def _join_cells(links: DataFrame, dense: DataFrame, eps: float, metric, side: float, dims: int, reach: int, exact, stretch: float) -> DataFrame:
    """``node, cluster`` of every cell that is linked to another: by ``links``, or as neighbouring dense cells."""
    g = [f"g{i}" for i in range(dims)]
    h = [f"h{i}" for i in range(dims)]
    smallest = side / 2 ** _BOX_BITS
    boxed = dense.select("*", *[F.floor(F.col(f"x{i}") / F.lit(smallest)).alias(n) for i, n in enumerate(h)])

    def apart(a: list[Column], b: list[Column], bits: int) -> tuple[Column, Column]:
        """Whether two boxes are surely within eps, and whether they can be. A hundredth of a box allows for rounding."""
        box, steps = smallest * 2 ** bits, [F.abs(p - q).cast("double") for p, q in zip(a, b)]
        far = _gaps_metric(metric, [(d + 1.01) * F.lit(box) for d in steps])
        near = _gaps_metric(metric, [F.greatest(d - 1.01, F.lit(0.0)) * F.lit(box) for d in steps])
        return far <= F.lit(eps / (1 + stretch) * (1 - 1e-9)), near <= F.lit(eps)

    # Each dense cell with its occupied boxes, SUB_DIVISIONS to a side, meets half of the cells around it.
    bits = _BOX_BITS - int(math.log2(SUB_DIVISIONS))
    boxes = F.collect_set(F.struct(*[F.shiftright(n, bits).alias(n) for n in h]))
    cells = cut_lineage(boxed.select("node", *[F.floor(F.col(f"x{i}") / F.lit(side)).alias(n) for i, n in enumerate(g)], *h).groupBy("node", *g).agg(boxes.alias("boxes")))
    half = F.array(*[F.array(*[F.lit(v) for v in o]) for o in _offsets(dims, reach) if o > (0,) * dims])
    left = cells.select(F.col("node").alias("src"), F.col("boxes").alias("a"), F.explode(half).alias("_o"), *g)
    left = left.select("src", "a", *[(F.col(n) + F.get(F.col("_o"), i)).alias(n) for i, n in enumerate(g)])
    sure = F.exists("a", lambda p: F.exists("boxes", lambda q: apart([p[n] for n in h], [q[n] for n in h], bits)[0]))
    pairs = cut_lineage(left.join(cells, g).select("src", F.col("node").alias("dst"), sure.alias("sure")))

    first = connected_components(links.union(pairs.where("sure").select("src", "dst"))).select("node", F.col("component").alias("cluster"))
    first = cut_lineage(first)
    side_of = lambda end: first.select(F.col("node").alias(end), F.col("cluster").alias(end + "_in"))
    open_pairs = pairs.where(~F.col("sure")).join(side_of("src"), "src", "left").join(side_of("dst"), "dst", "left").select(
        "src", "dst", F.coalesce("src_in", "src").alias("src_in"), F.coalesce("dst_in", "dst").alias("dst_in")).where("src_in <> dst_in")
    open_pairs = cut_lineage(open_pairs)
    if open_pairs.isEmpty():
        return first

    # Boxes that can hold a link are cut in four along each side, until one surely does or none can.
    ends = ["src", "dst", "src_in", "dst_in"]
    concerned = open_pairs.select(F.col("src").alias("node")).union(open_pairs.select(F.col("dst").alias("node"))).distinct()
    boxed = cut_lineage(boxed.join(concerned, "node", "left_semi"))
    found, known = [], []
    while bits >= 0:
        level = boxed.select("node", *[F.shiftright(n, bits).alias(n) for n in h]).distinct()
        for end, mark in (("src", "a_"), ("dst", "b_")):
            inner = level.select(F.col("node").alias(end), *[F.col(n).alias(mark + n) for n in h],
                                 *[F.shiftright(n, 2).alias(mark + "up_" + n) for n in h])
            open_pairs = open_pairs.join(inner, [end, *[mark + "up_" + n for n in known]])
        surely, maybe = apart([F.col("a_" + n) for n in h], [F.col("b_" + n) for n in h], bits)
        tried = cut_lineage(open_pairs.select(*ends, *["a_" + n for n in h], *["b_" + n for n in h], surely.alias("sure"), maybe.alias("near")).where("near"))
        linked = tried.where("sure").select("src_in", "dst_in").distinct()
        found.append(linked)
        open_pairs = tried.where(~F.col("sure")).join(linked, ["src_in", "dst_in"], "left_anti").select(
            *ends, *[F.col(m + n).alias(m + ("up_" if bits else "") + n) for m in ("a_", "b_") for n in h])
        known, bits = h, bits - 2
    for end, mark in (("src", "a_"), ("dst", "b_")):
        inside = boxed.select(F.col("node").alias(end), *[F.col(n).alias(mark + n) for n in h], F.array(*[c for c in boxed.columns if c.startswith("x")]).alias(mark + "c"))
        open_pairs = open_pairs.join(inside, [end, *[mark + n for n in h]])
    found.append(open_pairs.where(exact(F.col("a_c"), F.col("b_c")) <= F.lit(eps)).select("src_in", "dst_in").distinct())
    second = connected_components(reduce(DataFrame.union, found), "src_in", "dst_in").select(F.col("node").alias("cluster"), "component")
    nodes = first.union(second.select("cluster", "cluster")).distinct()
    return nodes.join(second, "cluster", "left").select("node", F.coalesce("component", "cluster").alias("cluster"))


def counts_within(probes: DataFrame, model: DataFrame, eps: float, metric, dims: int, label: str | None = None,
                  dense_threshold: int = 256) -> DataFrame:
    """``probe_id, label, k``: how many model points (per label) lie within eps of each probe.

    Probes whose cell holds fewer than ``dense_threshold`` model points compare with the
    model points around them through the eps-wide grid join. Probes in crowded cells work on occupied
    sub-cells instead: a sub-cell wholly within eps adds its count at once, one wholly
    beyond eps adds nothing, and only the points of sub-cells crossing the eps boundary are
    compared one by one. Crowded regions therefore cost per probe the number of nearby
    sub-cells, not the number of nearby points.
    """
    side = cell_side(eps, dims, metric)
    if side is None or not 1 <= dims <= 3 or eps <= 0:
        raise ValueError("grid counting needs Euclidean or Manhattan distance, 1-3 dimensions and eps > 0")
    exact = for_length(metric, dims)
    sub = side / SUB_DIVISIONS
    reach = int(math.floor(eps / side)) + 1
    g, h, x, y = ([f"{n}{i}" for i in range(dims)] for n in "ghxy")
    lab = F.col(label) if label else F.lit(0).cast("long")

    def placed(rows: DataFrame, name: str, at: list[str], *others: Column) -> DataFrame:
        """Points with plain coordinates and their sub-cells."""
        coords = [F.get(F.col("coords"), i) for i in range(dims)]
        return rows.select(F.col("point_id").alias(name), *others, *[c.alias(n) for c, n in zip(coords, at)],
                           *[F.floor(c / F.lit(sub)).alias(n) for c, n in zip(coords, h)])

    cell = [F.shiftright(n, int(math.log2(SUB_DIVISIONS))).alias(c) for n, c in zip(h, g)]
    m = cut_lineage(placed(model, "q", y, lab.alias("label")))
    crowded = m.groupBy(*cell).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= dense_threshold).drop("_n")
    p = placed(probes, "probe_id", x).select("probe_id", *x, *cell)

    # Probes in uncrowded cells use the eps-wide grid join (3^d copies of each probe).
    from .spatial import candidate_pairs

    sparse_probes = p.join(crowded, g, "left_anti").select(F.col("probe_id").alias("point_id"), F.array(*x).alias("coords"))
    # Model points go by their label here, so that pairs are counted where they are found. Labels belong to an id: points
    # that share one count once for each label the id has.
    labelled = m.select("q", F.array(*y).alias("coords")).join(m.select("q", F.col("label").alias("point_id")), "q")
    sparse = candidate_pairs(labelled, sparse_probes, eps, exact, dims)
    sparse_counts = sparse.groupBy(F.col("b_id").alias("probe_id"), F.col("a_id").alias("label")).agg(F.count(F.lit(1)).alias("k"))

    # A crowded cell holds more points than there are sub-cells around it, so the sub-cells are brought to the points.
    around = F.array(*[F.array(*[F.lit(v) for v in o]) for o in itertools.product(range(-reach, reach + 1), repeat=dims)])
    beside = crowded.select(*g, F.explode(around).alias("_o")).select(*g, *[(F.col(n) + F.get(F.col("_o"), i)).alias("_" + n) for i, n in enumerate(g)])
    near_gap, far_gap = [], []
    for at, n in zip(x, h):
        lo = F.col(n).cast("double") * F.lit(sub)
        hi = (F.col(n) + 1).cast("double") * F.lit(sub)
        near_gap.append(F.greatest(lo - F.col(at), F.col(at) - hi, F.lit(0.0)))
        far_gap.append(F.greatest(F.abs(F.col(at) - lo), F.abs(F.col(at) - hi)))
    maybe = _gaps_metric(exact, near_gap) <= F.lit(eps * (1 + 1e-9))
    surely = _gaps_metric(exact, far_gap) <= F.lit(eps * (1 - 1e-9))

    def reached(boxes: DataFrame) -> DataFrame:
        """Every probe in a crowded cell with each of the sub-cells that its radius may touch."""
        boxes = boxes.select("*", *[c.alias("_" + n) for c, n in zip(cell, g)])
        return p.join(beside.join(boxes, ["_" + n for n in g]).drop(*["_" + n for n in g]), g).where(maybe)

    bulk = reached(m.groupBy(*h, "label").agg(F.count(F.lit(1)).alias("_k"))).where(surely).select("probe_id", "label", "_k")
    edge = (reached(m.select(*h).distinct()).where(~surely).select("probe_id", *x, *h).join(m.select(*y, *h, "label"), h)
            .where(exact(F.array(*x), F.array(*y)) <= F.lit(eps)).select("probe_id", "label", F.lit(1).cast("long").alias("_k")))
    dense_counts = bulk.union(edge).groupBy("probe_id", "label").agg(F.sum("_k").alias("k"))
    return sparse_counts.unionByName(dense_counts)
