"""Exact top-k search by inner product over a pivot-distance index.

Vectors are rounded to whole numbers, so scores are exact. One more coordinate makes all of them
equally long; then the highest inner product is the smallest distance, and the triangle inequality
holds. Every vector is keyed by its nearest pivot and its distance from it, and the sorted index is
cut into annuli: runs of vectors around one pivot. A query's best scores among a sample of vectors
bound the distance worth looking at, which leaves a range of annuli around each pivot. They are
searched nearest first, until the bound, tightened by what is found, rules the rest out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.session import cut_lineage

#: Vectors that serve as pivots, and vectors whose scores give the first bounds.
PIVOTS, SAMPLE = 64, 2048
#: Vectors in an annulus and queries searched together, at most.
ANNULUS, QUERY_BLOCK = 512, 128
#: Distances are floating-point numbers; bounds allow for this much error.
ROUNDING = 1e-6


def whole_vectors(vectors: DataFrame, vector_id: str, embedding: str, levels: int) -> DataFrame:
    """``(id, v)``: each component x as floor(levels * x); vectors that are null, or hold null or non-finite
    components, and rows without id are left out."""
    x = F.transform(embedding, lambda c: c.cast("double"))
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vectors.where(F.col(vector_id).isNotNull() & F.col(embedding).isNotNull() & F.coalesce(finite, F.lit(False))).select(
        F.col(vector_id).cast("long").alias("id"), F.transform(x, lambda c: F.floor(c * levels)).alias("v")
    )


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Rows of numbers, shorter ones filled up with zeros."""
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    values = lists.flatten().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = values
    return out


class Space:
    """The pivots and the sample, and the length that the added coordinate gives all vectors."""

    def __init__(self, sample: list[tuple[int, list[int]]], width: int, longest: int):
        self.width, self.longest = width, float(longest)
        self.ids = np.array([i for i, _ in sample], np.int64)
        self.sample = np.zeros((len(sample), width), np.int64)
        for row, (_, v) in zip(self.sample, sample):
            row[: len(v)] = v
        self.exact_floats = longest < 1 << 52

    def scores(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Inner products. Floating point is exact up to 2^53, which longest vectors' products can't exceed then."""
        if self.exact_floats:
            return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
        return a @ b.T

    def pivot_distances(self, v: np.ndarray, queries: bool) -> np.ndarray:
        """Distances to the pivots; a query has 0 as its added coordinate, and so is not equally long."""
        pivots = self.sample[:PIVOTS].astype(np.float64)
        v = v.astype(np.float64)
        extra = lambda x: np.sqrt(np.maximum(0, self.longest - (x * x).sum(1)))
        own = np.zeros(len(v)) if queries else extra(v)
        square = (v * v).sum(1)[:, None] + (own**2)[:, None] + self.longest - 2 * (v @ pivots.T + own[:, None] * extra(pivots))
        return np.sqrt(np.maximum(0, square))

    def reach(self, squares: np.ndarray, score: np.ndarray) -> np.ndarray:
        """How far from a query of this squared length vectors of at least this score can be."""
        far = np.sqrt(np.maximum(0, squares + self.longest - 2 * score.astype(np.float64)))
        return far + ROUNDING * (1 + np.sqrt(self.longest))


def build_index(data: DataFrame, space) -> DataFrame:
    """Annuli ``(pivot, near, far, ids, vectors)``, sorted by distance within their pivot."""

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = _matrix(batch.column(1), space.value.width)
            away = space.value.pivot_distances(v, queries=False)
            pivot = away.argmin(1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(pivot.astype(np.int32)), pa.array(away[np.arange(len(v)), pivot]),
                                              pa.array([row.tobytes() for row in v], pa.binary())], ["id", "pivot", "away", "v"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pivot, away, ids = (batch.column(i).to_numpy(zero_copy_only=False) for i in (1, 2, 0))
            rows = batch.column(3).to_pylist()
            edges = np.flatnonzero(np.diff(pivot)) + 1
            for first, end in zip([0, *edges.tolist()], [*edges.tolist(), len(rows)]):
                for at in range(first, end, ANNULUS):
                    to = min(end, at + ANNULUS)
                    if to > at:
                        yield pa.RecordBatch.from_arrays([
                            pa.array([pivot[at]], pa.int32()), pa.array([away[at]]), pa.array([away[to - 1]]),
                            pa.array([ids[at:to].tobytes()], pa.binary()), pa.array([b"".join(rows[at:to])], pa.binary()),
                        ], ["pivot", "near", "far", "ids", "vectors"])

    parts = int(data.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        data.mapInArrow(key, "id long, pivot int, away double, v binary")
        .repartitionByRange(parts, "pivot", "away", "id").sortWithinPartitions("pivot", "away", "id")
        .mapInArrow(cut, "pivot int, near double, far double, ids binary, vectors binary")
    )


def _ask(queries: DataFrame, space, k: int) -> DataFrame:
    """For each block of queries and each pivot, the range of distances from the pivot to look at."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        s = space.value
        for batch in batches:
            all_ids, all_v = batch.column(0).to_numpy(), _matrix(batch.column(1), s.width)
            away = s.pivot_distances(all_v, queries=True)
            order = np.argsort(away.argmin(1), kind="stable")  # queries near one pivot ask for similar ranges
            for at in range(0, len(order), QUERY_BLOCK):
                part = order[at: at + QUERY_BLOCK]
                ids, v, d = all_ids[part], all_v[part], away[part]
                known = s.scores(v, s.sample).astype(np.float64)
                known[ids[:, None] == s.ids] = -np.inf
                bound = np.sort(known, 1)[:, -k] if known.shape[1] >= k else np.full(len(v), -np.inf)
                far = s.reach((v.astype(np.float64) ** 2).sum(1), bound)
                for pivot in range(d.shape[1]):
                    yield pa.RecordBatch.from_arrays([
                        pa.array([pivot], pa.int32()), pa.array([(d[:, pivot] - far).min()]), pa.array([(d[:, pivot] + far).max()]),
                        pa.array([ids.tobytes()], pa.binary()), pa.array([v.tobytes()], pa.binary()),
                        pa.array([bound.tobytes()], pa.binary()), pa.array([d[:, pivot].tobytes()], pa.binary()),
                    ], ["q_pivot", "q_near", "q_far", "q_ids", "q_vectors", "q_bounds", "q_away"])

    return queries.mapInArrow(ask, "q_pivot int, q_near double, q_far double, q_ids binary, q_vectors binary, q_bounds binary, q_away binary")


def _best(query: np.ndarray, score: np.ndarray, vector: np.ndarray, k: int) -> np.ndarray:
    """Places of each query's k best, ties to the smaller vector id."""
    order = np.lexsort((vector, -score, query))
    q = query[order]
    first = np.searchsorted(q, q)
    return order[np.arange(len(q)) - first < k]


def _expand(space, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        s = space.value
        for batch in batches:
            # Pairs of a query block with an annulus, put together by block.
            blocks: dict[tuple, list[int]] = {}
            q_ids, pivots = batch.column("q_ids").to_pylist(), batch.column("q_pivot").to_pylist()
            for i, name in enumerate(zip(q_ids, pivots)):
                blocks.setdefault(name, []).append(i)
            near, far = batch.column("near").to_numpy(), batch.column("far").to_numpy()
            for rows in blocks.values():
                read = lambda name, i, kind: np.frombuffer(batch.column(name)[i].as_py(), kind)
                ids, bound = read("q_ids", rows[0], np.int64), read("q_bounds", rows[0], np.float64).copy()
                v, away = read("q_vectors", rows[0], np.int64).reshape(-1, s.width), read("q_away", rows[0], np.float64)
                squares = (v.astype(np.float64) ** 2).sum(1)
                gap = lambda i: np.maximum(0, np.maximum(near[i] - away, away - far[i]))
                found = [np.empty(0, np.int64)] * 3
                for i in sorted(rows, key=lambda i: gap(i).min()):
                    asks = np.flatnonzero(gap(i) <= s.reach(squares, bound))
                    if not len(asks):
                        continue
                    others, w = read("ids", i, np.int64), read("vectors", i, np.int64).reshape(-1, s.width)
                    scores = s.scores(v[asks], w)
                    a, b = np.nonzero((scores >= bound[asks, None]) & (ids[asks, None] != others))
                    found = [np.concatenate(x) for x in zip(found, (asks[a], scores[a, b], others[b]))]
                    keep = _best(*found, k)
                    found = [x[keep] for x in found]
                    full = np.flatnonzero(np.bincount(found[0], minlength=len(ids)) == k)
                    last = np.searchsorted(found[0], full, "right") - 1
                    bound[full] = np.maximum(bound[full], found[1][last])
                yield pa.RecordBatch.from_arrays([pa.array(ids[found[0]]), pa.array(found[2]), pa.array(found[1])], ["query_id", "vec_id", "score"])

    return search


def top_k(vectors: DataFrame, is_query, k: int = 5, vector_id: str = "vec_id", embedding: str = "embedding", levels: int = 256) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each row for which ``is_query`` holds, the ``k`` other rows of the
    highest inner product, fewer if there are fewer; ties go to the smaller id.

    Components are rounded down to multiples of 1/``levels`` and scores are in units of their square. Shorter
    vectors are filled up with zeros. Vectors that are null or hold null or non-finite components take no part,
    as do rows without id. Of equal vectors only the ``k`` + 1 smallest ids can be among anyone's best, so only
    they are indexed. Without vectors the result is empty. Ids are taken to be unique.
    """
    spark = vectors.sparkSession
    data = whole_vectors(vectors, vector_id, embedding, levels)
    size = data.agg(F.max(F.size("v")), F.max(F.aggregate("v", F.lit(0).cast("long"), lambda a, x: a + x * x)), F.count("*")).first()
    sample = data.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).collect()
    space = spark.sparkContext.broadcast(Space([(r["id"], r["v"]) for r in sample], size[0] or 0, size[1] or 0))
    copies = Window.partitionBy("v").orderBy("id")
    distinct = data.withColumn("_copy", F.row_number().over(copies)).where(F.col("_copy") <= k + 1).select("id", "v")
    index = cut_lineage(build_index(distinct, space))
    asked = _ask(whole_vectors(vectors.where(is_query), vector_id, embedding, levels), space, k)
    pairs = asked.join(index, (F.col("q_pivot") == F.col("pivot")) & (F.col("far") >= F.col("q_near")) & (F.col("near") <= F.col("q_far")))
    found = pairs.mapInArrow(_expand(space, k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
