"""Graph algorithms over edge DataFrames ``(src, dst, weight)``: weight normalisation,
weighted PageRank and connected components. Iterations are Spark joins and aggregates;
lineage is cut with reliable checkpoints so long loops keep short plans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage


def normalize_edge_weights(edges: DataFrame) -> DataFrame:
    """Divide each edge weight by the total weight leaving its source (self-loops included)."""
    totals = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    return edges.join(totals, "src").select(
        "src", "dst", (F.col("weight").cast("double") / F.col("_out")).alias("weight")
    )


def edge_vertices(edges: DataFrame) -> DataFrame:
    """Every vertex on an edge, once."""
    return edges.select(F.col("src").alias("vertex")).union(edges.select(F.col("dst").alias("vertex"))).distinct()


def weighted_pagerank(edges: DataFrame, iterations: int = 2, damping: float = 0.85, checkpoint_every: int = 5) -> DataFrame:
    """Weighted PageRank; ranks start at 1.0 and each round sets
    ``rank(v) = (1 - d)/N + d * sum(rank(u) * w(u, v))`` over normalised weights, all vertices
    at once. Rank of vertices without out-links is not redistributed."""
    norm = normalize_edge_weights(edges)
    vertices = edge_vertices(edges)
    n = vertices.select(F.count(F.lit(1)).cast("double")).scalar()
    ranks = vertices.withColumn("rank", F.lit(1.0))
    for i in range(iterations):
        flow = norm.join(ranks.withColumnRenamed("vertex", "src"), "src").groupBy("dst").agg(
            F.sum(F.col("rank") * F.col("weight")).alias("_in")
        )
        ranks = vertices.join(flow.withColumnRenamed("dst", "vertex"), "vertex", "left").select(
            "vertex", (F.lit(1.0 - damping) / n + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("rank")
        )
        if checkpoint_every and (i + 1) % checkpoint_every == 0 and i + 1 < iterations:
            ranks = cut_lineage(ranks)
    return ranks


def _symmetric(e: DataFrame) -> DataFrame:
    return e.select(F.col("u").alias("x"), F.col("v").alias("y")).union(
        e.select(F.col("v").alias("x"), F.col("u").alias("y"))
    )


def _canonical(pairs: DataFrame) -> DataFrame:
    return pairs.where(F.col("p") != F.col("q")).select(
        F.greatest("p", "q").alias("u"), F.least("p", "q").alias("v")
    ).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    adj = _symmetric(e)
    low = adj.groupBy("x").agg(F.min("y").alias("m"))
    low = low.select("x", F.least("x", "m").alias("m"))
    out = adj.where(F.col("y") > F.col("x")).join(low, "x").select(F.col("y").alias("p"), F.col("m").alias("q"))
    return _canonical(out)


def _small_star(e: DataFrame) -> DataFrame:
    # Canonical edges have u > v, so v is always the smaller neighbour of u.
    low = e.groupBy("u").agg(F.min("v").alias("m"))
    to_min = e.join(low, "u").select(F.col("v").alias("p"), F.col("m").alias("q"))
    self_to_min = low.select(F.col("u").alias("p"), F.col("m").alias("q"))
    return _canonical(to_min.union(self_to_min))


def _is_star_forest(e: DataFrame) -> bool:
    """True when every node with a smaller neighbour has exactly one, and no such centre is
    itself a leaf: then each component is one star around its minimum. One small job."""
    two_centres = e.groupBy("u").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("u")
    centre_is_leaf = e.select(F.col("v").alias("u")).join(e.select("u"), "u", "left_semi")
    return two_centres.union(centre_is_leaf).isEmpty()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component)`` for every node on an edge; component is the smallest node of its
    connected component (edges taken as undirected).

    Alternating large-star and small-star rounds (Kiveris et al., "Connected Components in
    MapReduce and Beyond", SoCC 2014) turn each component into a star around its minimum in
    O(log n) rounds; no component is ever gathered into one task.
    """
    pairs = edges.select(F.col(src).alias("p"), F.col(dst).alias("q")).where(
        F.col("p").isNotNull() & F.col("q").isNotNull()
    )
    nodes = pairs.select(F.col("p").alias("node")).union(pairs.select(F.col("q").alias("node"))).distinct()
    e = cut_lineage(_canonical(pairs))
    while not _is_star_forest(e):
        e = cut_lineage(_small_star(_large_star(e)))
    label = e.groupBy("u").agg(F.min("v").alias("component"))
    return nodes.join(label.withColumnRenamed("u", "node"), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )
