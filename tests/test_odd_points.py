"""Point searches beside null, NaN and infinite coordinates, outliers, mixed dimensions, and under a great-circle metric."""

import math
import random

import pytest
from pyspark.sql import functions as F

from flowlens.operators import clustering as C
from flowlens.operators import spatial as S

NAN, INF = float("nan"), float("inf")


def placed(c):
    return bool(c) and all(x is not None and math.isfinite(x) for x in c)


def distance(a, b):
    return math.dist(a, b) if placed(a) and placed(b) and len(a) == len(b) else INF


def brute_counts(points, eps, away=distance):
    return {i: 1 + sum(j != i and away(a, b) <= eps for j, b in points) for i, a in points}


def brute_clusters(points, eps, min_pts, away=distance):
    where, counts = dict(points), brute_counts(points, eps, away)
    near = {i: [j for j, b in points if j != i and away(a, b) <= eps] for i, a in points}
    label = {}
    for i in sorted(i for i in where if counts[i] >= min_pts):
        todo = [] if i in label else [i]
        while todo:
            j = todo.pop()
            if j not in label:
                label[j] = i
                todo += [k for k in near[j] if counts[k] >= min_pts]
    out = {i: (label[i], "core") for i in label}
    for i in where:
        if i not in out:
            around = [label[j] for j in near[i] if j in label]
            out[i] = (min(around), "border") if around else (0, "noise")
    return out


@pytest.fixture(scope="module")
def odd_points():
    draw = random.Random(3)
    rows = [[draw.gauss(0, 2), draw.gauss(0, 2)] for _ in range(150)] + [[draw.gauss(0, 1)] for _ in range(40)]
    rows += [[draw.gauss(0, 1) for _ in range(3)] for _ in range(40)] + [[draw.gauss(0, 1) for _ in range(5)] for _ in range(30)]
    rows += [[NAN, 0.0], [0.0, None], [INF, 0.0], [-INF, INF], [NAN] * 3, [], None, [1e9, -1e9], [0.0] * 4] * 2
    return [(i + 1, c) for i, c in enumerate(rows)]


def test_counts_and_clusters_of_odd_points(spark, odd_points):
    df = spark.createDataFrame(odd_points, "point_id long, coords array<double>").repartition(4)
    assert {r.point_id: r.n for r in S.neighbor_counts(df, 0.9).collect()} == brute_counts(odd_points, 0.9)
    got = C.dbscan(df, 0.9, 5)
    assert {r.point_id: (r.cluster, r.kind) for r in got.collect()} == brute_clusters(odd_points, 0.9, 5)
    predicted = C.dbscan_predict(df.join(got, "point_id"), df, 0.9, 5)
    assert predicted.count() == len(odd_points)


def test_nearest_neighbours_of_odd_points(spark, odd_points):
    df = spark.createDataFrame(odd_points + [(900, [0.0] * 6)], "point_id long, coords array<double>").repartition(4)
    got = {r.point_id: r.distance for r in S.nearest_neighbor_distance(df).collect()}
    for i, a in odd_points:
        if placed(a):
            assert got[i] == pytest.approx(min(distance(a, b) for j, b in odd_points if j != i))
        else:
            assert math.isnan(got[i])
    assert got[900] is None and len(got) == len(odd_points) + 1


def test_far_outliers_need_few_rounds(spark, monkeypatch):
    draw = random.Random(4)
    points = [(i, [draw.random(), draw.random()]) for i in range(1, 3000)] + [(5000, [1e12, 1e12]), (5001, [-1e12, 5.0])]
    rounds = []
    search = S.candidate_pairs
    monkeypatch.setattr(S, "candidate_pairs", lambda *a, **k: rounds.append(1) or search(*a, **k))
    got = {r.point_id: r.distance for r in S.nearest_neighbor_distance(spark.createDataFrame(points, "point_id long, coords array<double>")).collect()}
    assert len(rounds) < 8 and len(got) == 3001
    for i, a in points[::300] + points[-2:]:
        assert got[i] == pytest.approx(min(math.dist(a, b) for j, b in points if j != i))


def test_clusters_under_a_great_circle_metric(spark):
    """A degree is much more than a kilometre, so a grid over the coordinates would miss pairs across longitude 180."""
    def kilometres(a, b):
        lon1, lat1, lon2, lat2 = (F.radians(F.get(c, i)) for c in (a, b) for i in (0, 1))
        half = F.pow(F.sin((lat2 - lat1) / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin((lon2 - lon1) / 2), 2)
        return 2 * 6371.0 * F.asin(F.sqrt(F.least(half, F.lit(1.0))))

    def brute(a, b):
        lon1, lat1, lon2, lat2 = map(math.radians, (*a, *b))
        half = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
        return 2 * 6371.0 * math.asin(math.sqrt(min(half, 1)))

    draw = random.Random(5)
    centres = [(179.99, 10.0), (-74.0, 40.7), (20.0, 89.9)]
    rows = []
    for i in range(240):
        lon, lat = centres[i % 3]
        rows.append((i + 1, [(lon + draw.gauss(0, 0.02) / math.cos(math.radians(lat)) + 180) % 360 - 180, lat + draw.gauss(0, 0.02)]))
    df = spark.createDataFrame(rows, "point_id long, coords array<double>")
    got = {r.point_id: (r.cluster, r.kind) for r in C.dbscan(df, 1.0, 6, metric=kilometres).collect()}
    assert got == brute_clusters(rows, 1.0, 6, brute) and len({c for c, _ in got.values()}) > 2


def test_counts_of_points_that_share_an_id(spark):
    from flowlens.functions.distance import euclidean
    from flowlens.operators.density_grid import counts_within
    draw = random.Random(5)
    # Made-up points, some with the id of another or none, and labels that differ between points of one id.
    model = [(i % 25 if i % 7 else None, [draw.uniform(0, 3), draw.uniform(0, 3)], i % 3 or None) for i in range(60)]
    probes = [(i % 15, [draw.uniform(0, 3), draw.uniform(0, 3)]) for i in range(20)]
    want = {}
    for i, a in probes:
        for j, b, _ in model:
            for label in (label for k, _, label in model if j is not None and k == j and math.dist(a, b) <= 0.8):
                want[i, label] = want.get((i, label), 0) + 1
    got = counts_within(spark.createDataFrame(probes, "point_id long, coords array<double>"),
                        spark.createDataFrame(model, "point_id long, coords array<double>, cluster long"), 0.8, euclidean, 2, "cluster")
    assert {(r.probe_id, r.label): r.k for r in got.collect()} == want


def test_neighbour_pairs_are_counted_where_they_are_found(spark, odd_points):
    df = spark.createDataFrame([p for p in odd_points if placed(p[1]) and len(p[1]) == 2], "point_id long, coords array<double>")

    def above_pairs(node, above):
        """What the pairs within the radius go through next, leaving out projections."""
        if node.nodeName() == "Join" and "a_c" in node.condition().toString():
            yield next(name for name in reversed(above) if name not in ("Project", "Filter"))
        for i in range(node.children().size()):
            yield from above_pairs(node.children().apply(i), [*above, node.nodeName()])

    assert set(above_pairs(S.neighbor_counts(df, 0.9)._jdf.queryExecution().optimizedPlan(), [])) == {"Aggregate"}
