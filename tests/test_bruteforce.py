"""Jobs without plain-SQL form checked against straightforward Python versions on the
sf0.01 tables (and the table copy full of nulls and repeats)."""

import math
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from flowlens.functions.distance import euclidean, manhattan
from flowlens.operators import calls as C
from flowlens.operators import clustering as CL
from flowlens.operators import density_grid
from flowlens.operators import graph as G
from flowlens.operators import joins as J
from flowlens.operators import mail as M
from flowlens.operators import patterns as P
from flowlens.operators import spatial as SP
from flowlens.operators import stateful as S
from flowlens.operators import telemetry as T
from flowlens.operators.histogram import equal_width_histogram
from flowlens.operators.numbering import number_rows
from flowlens.plans.mail import REPLY_BOTS
from flowlens.sources.trips import valid_trips
from flowlens.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def greedy_runs(rows, priority, run_length, first_min, within_s=10.0):
    by_id = defaultdict(list)
    for r in set(rows):
        if r[2] == priority:
            by_id[r[0]].append(r)
    out = []
    for events in by_id.values():
        events.sort(key=lambda r: (r[3], r[1] is None, r[1]))
        i = 0
        while i + run_length <= len(events):
            run = events[i:i + run_length]
            vals = [e[1] for e in run]
            ok = (None not in vals and vals[0] >= first_min and all(a < b for a, b in zip(vals, vals[1:]))
                  and (run[-1][3] - run[0][3]).total_seconds() < within_s)
            if ok:
                out.append(run[-1])
                i += run_length
            else:
                i += 1
    return sorted(out, key=str)


def test_rising_runs_match_greedy_scan(spark, data_dir):
    m = read_table(spark, data_dir, "measures")
    rows = [tuple(r) for r in m.select("id", "data", "priority", "event_time").collect()]
    pair = sorted((tuple(r) for r in P.rising_pair_alerts(m).collect()), key=str)
    triple = sorted((tuple(r) for r in P.rising_triple_alerts(m).collect()), key=str)
    assert pair == greedy_runs(rows, "NORMAL", 2, 55.0)
    assert triple == greedy_runs(rows, "LOW", 3, 45.0)


def test_driving_segments_match_scan(spark, data_dir):
    ev = read_table(spark, data_dir, "car_events")
    rows = sorted(set(tuple(r) for r in ev.select("car_id", "ts", "speed", "throttle").collect()),
                  key=lambda r: (r[0], r[1], r[2], r[3]))
    want = []
    by_car = defaultdict(list)
    for r in rows:
        by_car[r[0]].append(r)
    for car, events in by_car.items():
        stops = [i for i, e in enumerate(events) if e[2] == 0]
        for a, b in zip(stops, stops[1:]):
            run = events[a + 1:b]
            if run:
                th = [e[3] for e in run]
                mean = sum(th) / len(th)
                sd = math.sqrt(sum((x - mean) ** 2 for x in th) / len(th))
                label = "calm" if sd < 2.5 else "busy" if sd < 5 else "crazy"
                want.append((car, run[0][1], len(run), int(max(e[2] for e in run)), label))
    got = [tuple(r) for r in T.driving_segments(ev).collect()]
    assert sorted(got) == sorted(want)


def test_working_time_monitor_matches_scan(spark, data_dir):
    trips = valid_trips(read_table(spark, data_dir, "trip_lines"))
    rows = [tuple(r) for r in trips.select("license_id", "pickup_time", "dropoff_time", "file", "line_no").collect()]
    by_lic = defaultdict(list)
    for r in rows:
        by_lic[r[0]].append(r)
    want = []
    for lic, ts in by_lic.items():
        ts.sort(key=lambda r: (r[2], r[1], r[3], r[4]))
        start = None
        for _, p, d, _, _ in ts:
            if start is None or (p - start).total_seconds() > 20 * 3600:
                start = p
                want.append((lic, p, d, "new_shift"))
            elif (p - start).total_seconds() > 12 * 3600:
                want.append((lic, p, d, "violation"))
    got = [tuple(r)[:4] for r in S.working_time_monitor(trips).collect()]
    assert sorted(got) == sorted(want)


def dbscan_by_hand(points, eps, min_pts, dist):
    ids = [p for p, _ in points]
    coords = dict(points)
    nbrs = {p: [q for q in ids if dist(coords[p], coords[q]) <= eps] for p in ids}
    core = {p for p in ids if len(nbrs[p]) >= min_pts}
    parent = {p: p for p in core}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for p in core:
        for q in nbrs[p]:
            if q in core:
                a, b = find(p), find(q)
                if a != b:
                    parent[max(a, b)] = min(a, b)
    label = {}
    groups = defaultdict(list)
    for p in core:
        groups[find(p)].append(p)
    for members in groups.values():
        for p in members:
            label[p] = (min(members), "core")
    for p in ids:
        if p not in core:
            cl = [label[q][0] for q in nbrs[p] if q in core]
            label[p] = (min(cl), "border") if cl else (0, "noise")
    return label


def _euclid(a, b):
    return math.sqrt(sum((x - y) ** 2 for x, y in zip(a, b)))


def _manhattan(a, b):
    return sum(abs(x - y) for x, y in zip(a, b))


@pytest.mark.parametrize("metric,pyfunc", [(euclidean, _euclid), (manhattan, _manhattan)])
def test_dbscan_matches_brute_force(spark, sf01, metric, pyfunc):
    pts_df = read_table(spark, sf01, "points").select("point_id", "coords")
    pts = [(r.point_id, list(r.coords)) for r in pts_df.collect()]
    eps, min_pts = 60.0, 5
    want = dbscan_by_hand(pts, eps, min_pts, pyfunc)
    got = {r.point_id: (r.cluster, r.kind) for r in CL.dbscan(pts_df, eps, min_pts, metric).collect()}
    assert got == want
    assert len({c for c, k in want.values() if k == "core"}) > 3


@pytest.mark.parametrize("threshold", [1, 256])
def test_dbscan_predict_matches_rules(spark, sf01, threshold):
    pts_df = read_table(spark, sf01, "points").select("point_id", "coords")
    pts = [(r.point_id, list(r.coords)) for r in pts_df.collect()]
    eps, min_pts = 60.0, 5
    labels = dbscan_by_hand(pts, eps, min_pts, _euclid)
    model = pts_df.join(spark.createDataFrame([(p, c) for p, (c, _) in labels.items()], "point_id long, cluster long"), "point_id")
    got = {r.point_id: r.predicted for r in CL.dbscan_predict(model, pts_df, eps, min_pts,
                                                               dense_threshold=threshold).collect()}
    for p, c in pts:
        counts = defaultdict(int)
        for q, d in pts:
            if _euclid(c, d) <= eps:
                counts[labels[q][0]] += 1
        clusters = sorted(((-k, cl) for cl, k in counts.items() if cl != 0))
        strong = [x for x in clusters if -x[0] >= min_pts - 1]
        if strong:
            want = strong[0][1]
        elif clusters:
            want = clusters[0][1]
        elif counts.get(0, 0) >= min_pts - 1:
            want = -1
        else:
            want = 0
        assert got[p] == want, p


def test_nearest_neighbour_over_several_rounds(spark, sf01):
    pts_df = read_table(spark, sf01, "points").select("point_id", "coords")
    pts = [(r.point_id, list(r.coords)) for r in pts_df.collect()]
    got = {r.point_id: r.distance for r in SP.nearest_neighbor_distance(pts_df, start_radius=0.5).collect()}
    for p, c in pts[:200]:
        want = min(_euclid(c, d) for q, d in pts if q != p)
        assert got[p] == pytest.approx(want, abs=1e-9)


def test_radius_join_has_no_cartesian_product(spark, sf01):
    pts = read_table(spark, sf01, "points").select("point_id", "coords")
    plan = SP.radius_self_join(pts, 25.0)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def union_find_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_components_match_union_find(spark, data_dir):
    edges = M.reply_edges(read_table(spark, data_dir, "mails"), REPLY_BOTS)
    want = union_find_components([(r.src, r.dst) for r in edges.collect()])
    got = {r.node: r.component for r in G.connected_components(edges).collect()}
    assert got == want


def test_components_on_a_long_chain(spark):
    n = 300
    edges = spark.createDataFrame([(i + 1, i) for i in range(n)] + [(1000 + i, 1001 + i) for i in range(5)], "src long, dst long")
    got = {r.node: r.component for r in G.connected_components(edges).collect()}
    assert all(got[i] == 0 for i in range(n + 1)) and all(got[1000 + i] == 1000 for i in range(6))


def test_pagerank_matches_power_iteration(spark, data_dir):
    edges = M.reply_edges(read_table(spark, data_dir, "mails"), REPLY_BOTS)
    e = [(r.src, r.dst, r.weight) for r in edges.collect()]
    out = defaultdict(float)
    for s, _, w in e:
        out[s] += w
    verts = {s for s, _, _ in e} | {d for _, d, _ in e}
    rank = dict.fromkeys(verts, 1.0)
    for _ in range(3):
        inflow = defaultdict(float)
        for s, d, w in e:
            inflow[d] += rank[s] * w / out[s]
        rank = {v: 0.15 / len(verts) + 0.85 * inflow[v] for v in verts}
    got = {r.vertex: r.rank for r in G.weighted_pagerank(edges, iterations=3).collect()}
    assert got.keys() == rank.keys()
    assert all(got[v] == pytest.approx(rank[v], rel=1e-9) for v in verts)


def test_pairing_and_reconciliation(spark, data_dir):
    rides = read_table(spark, data_dir, "ride_events")
    fares = read_table(spark, data_dir, "ride_fares")
    start_ids = {r.ride_id for r in rides.where("is_start").select("ride_id").collect()}
    fare_ids = {r.ride_id for r in fares.select("ride_id").collect()}
    paired = J.pair_rides_fares(rides, fares).collect()
    assert sorted(r.ride_id for r in paired) == sorted((start_ids & fare_ids) - {None})
    rec = J.reconcile_rides_fares(rides, fares).collect()
    status = defaultdict(set)
    for r in rec:
        status[r.ride_id].add(r.status)
    assert {i for i, s in status.items() if "fare_only" in s} >= (fare_ids - start_ids)
    assert {i for i, s in status.items() if "ride_only" in s} >= (start_ids - fare_ids)
    assert len(rec) == len({(r.ride_id, r.status) for r in rec})


def test_keyed_session_and_sliding_windows(spark, sf01):
    m = read_table(spark, sf01, "measures")
    rows = [(r.id, r.event_time, r.data) for r in m.collect()]
    got = {(r.id, r.window_start): (r.window_end, r.total) for r in P.keyed_window_sum(m, "session", gap="5 seconds").collect()}
    by_id = defaultdict(list)
    for i, t, d in rows:
        by_id[i].append((t, d))
    want = {}
    for i, evs in by_id.items():
        evs.sort()
        start, last, total = evs[0][0], evs[0][0], 0.0
        for t, d in evs:
            if (t - last).total_seconds() >= 5:
                want[(i, start)] = (last, total)
                start, total = t, 0.0
            last = t
            total += d * 2
        want[(i, start)] = (last, total)
    assert got.keys() == want.keys()
    for k, (end, total) in want.items():
        assert got[k][1] == pytest.approx(total)
        assert (got[k][0] - end).total_seconds() == 5
    sliding = P.keyed_window_sum(m, "sliding", "1 minute", "30 seconds")
    assert sliding.agg(F.sum("total")).first()[0] == pytest.approx(2 * 2 * sum(d for _, _, d in rows))


def test_numbering_is_gapless_and_ordered(spark, sf01):
    rides = read_table(spark, sf01, "ride_events")
    order = [F.col("start_time").asc_nulls_first(), F.col("ride_id"), F.col("is_start")]
    got = [tuple(r) for r in number_rows(rides.select("start_time", "ride_id", "is_start"), order, "pos", partitions=5)
           .orderBy("pos").collect()]
    assert [r[3] for r in got] == list(range(1, len(got) + 1))
    keys = [(r[0], r[1], r[2]) for r in got]
    assert keys == sorted(keys, key=lambda k: (k[0] is not None, k[0], k[1], k[2]))


def test_histogram_edges(spark):
    const = spark.createDataFrame([(2.0,), (2.0,)], "x double")
    assert [tuple(r) for r in equal_width_histogram(const, "x", 4).collect()] == [(0, 2.0, 2.0, 2)]
    vals = spark.createDataFrame([(float(i),) for i in range(11)], "x double")
    rows = sorted(tuple(r) for r in equal_width_histogram(vals, "x", 5).collect())
    assert [r[3] for r in rows] == [2, 2, 2, 2, 3] and rows[-1][2] == 10.0
    bad = spark.createDataFrame([(1.0,), (float("nan"),)], "x double")
    with pytest.raises(Exception):
        equal_width_histogram(bad, "x", 4).collect()
    with pytest.raises(Exception):
        equal_width_histogram(spark.createDataFrame([], "x double"), "x", 4).collect()


def test_sketch_quantiles_within_one_percent(spark, sf01):
    events = read_table(spark, sf01, "call_events")
    merged = C.merge_pdd_sketches(C.pdd_sketches(events)).collect()
    samples = C.pdd_samples(events).withColumn("day", F.to_date(F.timestamp_millis("event_time"))).collect()
    groups = defaultdict(list)
    for s in samples:
        groups[(s.day, s.country, s.carrier)].append(s.pdd)
    for r in merged:
        vals = sorted(groups[(r.day, r.country, r.carrier)])
        assert r.samples == len(vals)
        for q, got in ((0.5, r.median), (0.9, r.p90), (0.99, r.p99)):
            target = max(math.ceil(q * len(vals)), 1)
            lo = sum(v < got for v in vals) + 1
            hi = sum(v <= got for v in vals)
            assert lo - 0.01 * len(vals) - 1 <= target <= hi + 0.01 * len(vals) + 1


def test_call_json_round_trip(spark, sf01):
    events = read_table(spark, sf01, "call_events")
    back = C.call_events_to_json(events).select(F.from_json("json", events.schema).alias("r")).select("r.*")
    assert back.exceptAll(events).count() == 0 and events.exceptAll(back).count() == 0


def test_protobuf_round_trip(spark, sf01):
    from flowlens.sources.protobuf import decode_call_events, encode_call_events
    events = read_table(spark, sf01, "call_events")
    decoded = decode_call_events(encode_call_events(events))
    ok = decoded.where("error IS NULL").drop("error")
    assert ok.count() == events.count()
    assert ok.exceptAll(events).count() == 0
    odd = events.limit(3).withColumn("event_type", F.lit("no_such_type"))
    assert decode_call_events(encode_call_events(odd)).where("error IS NOT NULL").count() == 3


def test_protobuf_round_trip_of_unset_and_wrong_fields(spark):
    from flowlens.sources.protobuf import CALL_EVENT_SCHEMA, decode_call_events, encode_call_events
    # Made up for the test: defaults, nulls on every level, and values that the messages can't hold.
    good = [
        (0, None, "", None, "unknown_call_event", ("", "pdd", (0.0,), None), ("br", None, "telco_a", "")),
        (5, 2**62, "a", "r", "signaling_event", (None, "call_state", None, ("busy",)), (None, None, None, None)),
        (5, 2**62, "a", "r", "signaling_event", (None, "call_state", None, ("busy",)), (None, None, None, None)),
        (None, None, None, None, None, (None, None, (None,), (None,)), None),
        (None, None, None, None, None, None, None),
    ]
    bad = [
        (-1, 1, "b", "r", "signaling_event", None, None),
        (1, 1, "c", "r", "no_such_type", None, ("xx", None, None, None)),
        (1, 1, "d", "r", None, (None, None, None, ("asleep",)), None),
    ]
    events = spark.createDataFrame(good + bad, CALL_EVENT_SCHEMA).withColumn("source", F.lit("feed"))
    encoded = encode_call_events(events)
    assert encoded.columns == [*events.columns, "payload", "error"]
    assert encoded.drop("payload", "error").exceptAll(events).isEmpty()
    assert encode_call_events(events, keep=["source"]).columns == ["source", "payload", "error"]
    decoded = decode_call_events(encoded.unionByName(encoded.limit(1).withColumn("payload", F.lit(None).cast("binary"))).unionByName(
        encoded.limit(1).withColumn("payload", F.lit(b"\xff"))))
    assert decoded.drop("error").schema == CALL_EVENT_SCHEMA
    rows = [tuple(row) for row in decoded.collect()]
    by_text = lambda rows: sorted(rows, key=repr)
    plain = lambda v: tuple(map(plain, v)) if isinstance(v, tuple) else v
    assert by_text(plain(r[:-1]) for r in rows if r[-1] is None) == by_text(good)
    failed = sorted(r[-1] for r in rows if r[-1] is not None)
    assert all(set(r[:-1]) == {None} for r in rows if r[-1] is not None)
    assert failed[0].startswith("decode: Error parsing message")
    assert failed[1:] == ["decode: no payload", "encode: Value out of range: -1", "encode: event_type: 'no_such_type' is not a CallEventType value",
                          "encode: state: 'asleep' is not a CallState value"]


def test_protobuf_round_trip_hands_on_only_the_records(spark, sf01):
    from flowlens.plans.calls import call_events_protobuf_round_trip
    plan = call_events_protobuf_round_trip(spark, sf01)._jdf.queryExecution().optimizedPlan()
    encoding = plan.children().head()
    while encoding.nodeName() != "MapInArrow":
        encoding = encoding.children().head()
    assert [encoding.output().apply(i).name() for i in range(encoding.output().size())] == ["payload", "error"]


def test_late_readings_flag_matches_scan(spark, sf01):
    from flowlens.sources.cars import well_formed_cars
    cars = well_formed_cars(read_table(spark, sf01, "car_messages"), extra=("timestamp", "partition", "offset"))
    flagged = T.flag_late(cars, "ts", ["timestamp", "partition", "offset"], 3.0).collect()
    rows = sorted(flagged, key=lambda r: (r.timestamp, r.partition, r.offset))
    seen = None
    for r in rows:
        late = seen is not None and (seen - r.ts).total_seconds() > 3.0
        assert r.late == late
        seen = r.ts if seen is None else max(seen, r.ts)


@pytest.mark.parametrize("metric,pyfunc", [(euclidean, _euclid), (manhattan, _manhattan)])
def test_radius_pairs_and_counts_across_cells(spark, sf01, metric, pyfunc):
    pts_df = read_table(spark, sf01, "points").select("point_id", "coords")
    pts = [(r.point_id, list(r.coords)) for r in pts_df.collect()]
    eps = 150.0
    want_pairs = {(p, q) for p, c in pts for q, d in pts if p < q and pyfunc(c, d) <= eps}
    got_pairs = {(r.a_id, r.b_id) for r in SP.radius_self_join(pts_df, eps, metric).collect()}
    assert got_pairs == want_pairs and len(want_pairs) > 1000
    counts = defaultdict(lambda: 1)
    for p, q in want_pairs:
        counts[p] += 1
        counts[q] += 1
    got = {r.point_id: r.n for r in SP.neighbor_counts(pts_df, eps, metric).collect()}
    assert got == {p: counts[p] for p, _ in pts}


@pytest.mark.parametrize("eps,min_pts", [(25.0, 30), (120.0, 4), (8.0, 2)])
def test_grid_dbscan_equals_pair_dbscan_and_brute_force(spark, sf01, eps, min_pts):
    pts_df = read_table(spark, sf01, "points").select("point_id", "coords")
    pts = [(r.point_id, list(r.coords)) for r in pts_df.collect()]
    want = dbscan_by_hand(pts, eps, min_pts, _euclid)
    got = {r.point_id: (r.cluster, r.kind) for r in CL.dbscan(pts_df, eps, min_pts).collect()}
    assert got == want
    pairs = {r.point_id: (r.cluster, r.kind) for r in CL.dbscan_pairs(pts_df, eps, min_pts).collect()}
    assert pairs == want


def test_grid_dbscan_on_a_dense_blob(spark):
    import random
    rnd = random.Random(7)
    # A made-up dense blob, a loose ring around it and scattered noise.
    pts = [(i + 1, [rnd.uniform(0, 3), rnd.uniform(0, 3)]) for i in range(400)]
    pts += [(1000 + i, [10 * math.cos(i / 10), 10 * math.sin(i / 10)]) for i in range(63)]
    pts += [(5000 + i, [rnd.uniform(-50, 50), rnd.uniform(-50, 50)]) for i in range(60)]
    df = spark.createDataFrame(pts, "point_id long, coords array<double>")
    for eps, min_pts in ((1.5, 5), (2.0, 3)):
        want = dbscan_by_hand(pts, eps, min_pts, _euclid)
        got = {r.point_id: (r.cluster, r.kind) for r in CL.dbscan(df, eps, min_pts).collect()}
        assert got == want


@pytest.mark.parametrize("dims", [1, 2, 3])
@pytest.mark.parametrize("metric,pyfunc", [(euclidean, _euclid), (manhattan, _manhattan)])
def test_dense_cells_almost_eps_apart(spark, metric, pyfunc, dims):
    rnd = random.Random(dims)
    # Made-up crowds in a row. The gaps between them are just above or just below eps, at places that no grid line favours.
    pts, start = [], 0.123
    for gap in (0.999, 1.001, 0.97, 1.03, 0):
        crowd = [[start + rnd.uniform(0, 0.2), *[rnd.uniform(0, 0.02) for _ in range(dims - 1)]] for _ in range(25)]
        crowd += [[start, *[0.01] * (dims - 1)], [start + 0.2, *[0.01] * (dims - 1)]]
        pts += [(len(pts) + i + 1, c) for i, c in enumerate(crowd)]
        start += 0.2 + gap
    pts = [(len(pts) + 1 - i, c) for i, c in pts]
    want = dbscan_by_hand(pts, 1.0, 5, pyfunc)
    got = {r.point_id: (r.cluster, r.kind) for r in CL.dbscan(spark.createDataFrame(pts, "point_id long, coords array<double>"), 1.0, 5, metric).collect()}
    assert got == want and len({cluster for cluster, _ in want.values()}) == 3


def test_grid_dbscan_keeps_no_pairs(spark, monkeypatch):
    rnd = random.Random(3)
    # Made-up points with about 60 neighbours each, in cells that hold fewer than min_pts.
    pts = [(i + 1, [rnd.uniform(0, 7), rnd.uniform(0, 7)]) for i in range(1000)]
    kept = []

    def keep(df, cut=density_grid.cut_lineage):
        out = cut(df)
        kept.append(out.count())
        return out

    monkeypatch.setattr(density_grid, "cut_lineage", keep)
    got = {r.point_id: (r.cluster, r.kind) for r in CL.dbscan(spark.createDataFrame(pts, "point_id long, coords array<double>"), 1.0, 40).collect()}
    assert got == dbscan_by_hand(pts, 1.0, 40, _euclid)
    assert max(kept) <= 3 * len(pts)


@pytest.mark.parametrize("threshold", [1, 3, 256])
@pytest.mark.parametrize("metric,pyfunc", [(euclidean, _euclid), (manhattan, _manhattan)])
def test_grid_counts_match_brute_force(spark, sf01, metric, pyfunc, threshold):
    pts_df = read_table(spark, sf01, "points").select("point_id", "coords")
    pts = [(r.point_id, list(r.coords)) for r in pts_df.collect()]
    eps = 90.0
    want = {p: sum(1 for _, d in pts if pyfunc(c, d) <= eps) for p, c in pts}
    got = {r.point_id: r.n for r in SP.neighbor_counts(pts_df, eps, metric, dense_threshold=threshold).collect()}
    assert got == want


def test_grid_counts_on_a_dense_blob(spark):
    import random
    rnd = random.Random(11)
    # A made-up crowded blob with scattered points around it.
    pts = [(i + 1, [rnd.uniform(0, 2), rnd.uniform(0, 2)]) for i in range(600)]
    pts += [(1000 + i, [rnd.uniform(-6, 8), rnd.uniform(-6, 8)]) for i in range(80)]
    df = spark.createDataFrame(pts, "point_id long, coords array<double>")
    eps = 0.7
    want = {p: sum(1 for _, d in pts if _euclid(c, d) <= eps) for p, c in pts}
    got = {r.point_id: r.n for r in SP.neighbor_counts(df, eps, dense_threshold=20).collect()}
    assert got == want


def test_metric_records_round_trip(spark, sf01):
    from flowlens.sources.protobuf import decode_metric_aggregation, encode_metric_aggregations
    metrics = C.call_metrics(read_table(spark, sf01, "call_events"))
    rows = {r.dimension_hash + str(r.window_start): r for r in metrics.collect()}
    for rec in encode_metric_aggregations(metrics).collect():
        back = decode_metric_aggregation(bytes(rec.payload))
        row = rows[back["dimension_hash"] + str(back["window_start"])]
        assert back["samples"] == row.samples and back["stats"]["p99"] == row.stats.p99
        assert back["histogram"]["bin6"] == row.histogram.bin6
        assert back["dimensions"]["route"] == row.dimensions.route


def test_session_sums_equal_spark_session_windows(spark, data_dir):
    m = read_table(spark, data_dir, "measures")
    got = P.session_sum(m, "id", "data", "event_time", "5 seconds", 2.0)
    spark_sessions = (m.where("id IS NOT NULL AND event_time IS NOT NULL")
                      .groupBy("id", F.session_window("event_time", "5 seconds").alias("w"))
                      .agg(F.sum(F.col("data") * 2.0).alias("total"))
                      .select("id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "total"))
    from .compare import assert_same_bag, spark_rows
    assert_same_bag(spark_rows(got), spark_rows(spark_sessions), rel=1e-9, abs_tol=1e-6, label="sessions")


def test_session_gap_boundary(spark):
    import datetime as dt
    t0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [(1, 1.0, t0 + dt.timedelta(seconds=s), "LOW") for s in (0, 5, 9, 13.9, 13.9)]
    df = spark.createDataFrame(rows, "id long, data double, event_time timestamp, priority string")
    got = sorted((r.total, (r.window_end - r.window_start).total_seconds())
                 for r in P.session_sum(df, "id", "data", "event_time", "5 seconds").collect())
    assert got == [(1.0, 5.0), (4.0, 13.9)]


def test_nearest_neighbour_with_a_large_group_of_copies(spark):
    import random
    rnd = random.Random(5)
    # Made-up points: 300 copies of one coordinate, a few near it, and scattered ones.
    pts = [(i + 1, [5.0, 5.0]) for i in range(300)]
    pts += [(1000 + i, [5.0 + rnd.uniform(-1, 1), 5.0 + rnd.uniform(-1, 1)]) for i in range(20)]
    pts += [(2000 + i, [rnd.uniform(-100, 100), rnd.uniform(-100, 100)]) for i in range(40)]
    df = spark.createDataFrame(pts, "point_id long, coords array<double>")
    got = {r.point_id: r.distance for r in SP.nearest_neighbor_distance(df).collect()}
    for p, c in pts:
        want = min(_euclid(c, d) for q, d in pts if q != p)
        assert got[p] == pytest.approx(want, abs=1e-9), p
    lone = spark.createDataFrame([(1, [1.0, 2.0])], "point_id long, coords array<double>")
    assert SP.nearest_neighbor_distance(lone).first().distance is None


def test_nearest_neighbour_beside_nan_coordinates(spark):
    nan = float("nan")
    pts = [(1, [0.5, 0.5]), (2, [1.99, 1.99]), (3, [-1.1, 0.5]), (4, [-1.1, 0.4]), (5, [nan, 0.5]), (6, [nan, 0.5])]
    df = spark.createDataFrame(pts, "point_id long, coords array<double>")
    got = {r.point_id: r.distance for r in SP.nearest_neighbor_distance(df).collect()}
    for p, c in pts[:4]:
        assert got[p] == pytest.approx(min(_euclid(c, d) for q, d in pts[:4] if q != p)), p
    assert len(got) == 6 and math.isnan(got[5]) and math.isnan(got[6])
    assert all(math.isnan(r.distance) for r in SP.nearest_neighbor_distance(df.where("point_id IN (1, 5)")).collect())


def test_numbering_spreads_identical_rows(spark):
    # Made-up log: a third of the rows are copies of one row.
    rows = [(1, "same")] * 300 + [(i, f"r{i}") for i in range(600)]
    df = spark.createDataFrame(rows, "k long, v string")
    numbered = number_rows(df, [F.col("k"), F.col("v")], "pos", partitions=6)
    sizes = [r[1] for r in numbered.groupBy(F.spark_partition_id()).count().collect()]
    assert max(sizes) < 300
    got = [(r.k, r.v) for r in numbered.orderBy("pos").collect()]
    assert got == sorted(rows) and numbered.agg(F.max("pos")).first()[0] == len(rows)
