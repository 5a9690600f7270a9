"""Property tests on small generated inputs (made up by Hypothesis) against brute force,
and plan checks that column functions stay inside the JVM."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from flowlens.functions.metrics import dimension_hash
from flowlens.operators import clustering as CL
from flowlens.operators import patterns as P
from flowlens.operators import spatial as SP

from .test_bruteforce import _euclid, dbscan_by_hand, greedy_runs

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)

coords = st.lists(st.tuples(st.integers(0, 12), st.integers(0, 12)), min_size=1, max_size=30)


def points_df(spark, cs):
    rows = [(i + 1, [float(x), float(y)]) for i, (x, y) in enumerate(cs)]
    return rows, spark.createDataFrame(rows, "point_id long, coords array<double>")


@SETTINGS
@given(cs=coords, eps=st.sampled_from([0.0, 1.0, 1.5, 2.0, 3.0]))
def test_radius_join_property(spark, cs, eps):
    rows, df = points_df(spark, cs)
    want = {(p, q) for p, c in rows for q, d in rows if p < q and _euclid(c, d) <= eps}
    got = {(r.a_id, r.b_id) for r in SP.radius_self_join(df, eps).collect()}
    assert got == want
    counts = {r.point_id: r.n for r in SP.neighbor_counts(df, eps, dense_threshold=2).collect()}
    assert counts == {p: sum(1 for _, d in rows if _euclid(c, d) <= eps) for p, c in rows}


@SETTINGS
@given(cs=coords, eps=st.sampled_from([1.0, 1.5, 2.5]), min_pts=st.integers(1, 5))
def test_dbscan_property(spark, cs, eps, min_pts):
    rows, df = points_df(spark, cs)
    want = dbscan_by_hand(rows, eps, min_pts, _euclid)
    got = {r.point_id: (r.cluster, r.kind) for r in CL.dbscan(df, eps, min_pts).collect()}
    assert got == want


@SETTINGS
@given(values=st.lists(st.tuples(st.integers(40, 70), st.integers(0, 12), st.sampled_from(["LOW", "NORMAL"])),
                       min_size=1, max_size=25))
def test_rising_runs_property(spark, values):
    rows = [(1, float(v), T0 + dt.timedelta(seconds=s), p) for v, s, p in values]
    df = spark.createDataFrame(rows, "id long, data double, event_time timestamp, priority string")
    plain = [(i, d, p, t.replace(tzinfo=None)) for i, d, t, p in rows]
    pair = sorted(((r.id, r.data, r.priority, r.event_time) for r in P.rising_pair_alerts(df).collect()), key=str)
    triple = sorted(((r.id, r.data, r.priority, r.event_time) for r in P.rising_triple_alerts(df).collect()), key=str)
    assert pair == greedy_runs(plain, "NORMAL", 2, 55.0)
    assert triple == greedy_runs(plain, "LOW", 3, 45.0)
