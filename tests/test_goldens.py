"""Small hand-worked cases: each input is made up for the test, the expected values are
worked out by hand from the rules the jobs implement."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from flowlens.functions.text import tokenize
from flowlens.operators import calls as C
from flowlens.operators import clustering as CL
from flowlens.operators import joins as J
from flowlens.operators import mail as M
from flowlens.operators import patterns as P
from flowlens.operators import rides as R
from flowlens.operators import stateful as S
from flowlens.operators import telemetry as T
from flowlens.sources import envelopes as E

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 2, 8, 0, tzinfo=UTC)


def test_tokenize_drops_punctuated_and_stop_words(spark):
    words = spark.createDataFrame([("The cat, the Cat sat",), ("café au lait  ok",), (None,)], "t string").select(
        tokenize("t").alias("w")).collect()
    assert [r.w for r in words] == [["cat", "sat"], ["au", "lait", "ok"], []]


def test_tf_idf_plain_ratio(spark):
    mails = spark.createDataFrame([("1", "cat cat dog"), ("2", "cat"), ("3", "the")], "message_id string, body string")
    mails = mails.select("message_id", F.lit("2024-01-01-00:00:00").alias("sent"), F.lit("a <a@x>").alias("sender"),
                         F.lit("s").alias("subject"), "body", F.lit("null").alias("reply_to"))
    got = {(r.message_id, r.word): r.score for r in M.tf_idf(mails).collect()}
    assert got == {("1", "cat"): 3.0, ("1", "dog"): 3.0, ("2", "cat"): 1.5}


def measures(spark, rows):
    data = [(1, v, T0 + dt.timedelta(seconds=i), p) for i, (v, p) in enumerate(rows)]
    return spark.createDataFrame(data, "id long, data double, event_time timestamp, priority string")


def test_rising_pairs_do_not_overlap(spark):
    df = measures(spark, [(55.0, "NORMAL"), (60.0, "NORMAL"), (65.0, "NORMAL"), (70.0, "NORMAL")])
    assert sorted(r.data for r in P.rising_pair_alerts(df).collect()) == [60.0, 70.0]


def test_rising_triple(spark):
    df = measures(spark, [(v, "LOW") for v in (44.0, 45.0, 46.0, 47.0, 48.0)])
    assert [r.data for r in P.rising_triple_alerts(df).collect()] == [47.0]


def test_rising_pair_respects_window(spark):
    df = spark.createDataFrame([(1, 56.0, T0, "NORMAL"), (1, 57.0, T0 + dt.timedelta(seconds=10), "NORMAL")],
                               "id long, data double, event_time timestamp, priority string")
    assert P.rising_pair_alerts(df).count() == 0


def ride(rid, start, end, is_start):
    return (rid, is_start, start, end, -73.98, 40.75, -73.95, 40.78, 1, 10, 20)


RIDE_DDL = ("ride_id long, is_start boolean, start_time timestamp, end_time timestamp, start_lon float, start_lat float, "
            "end_lon float, end_lat float, passenger_cnt short, taxi_id long, driver_id long")


def test_long_rides_limit_is_strict(spark):
    epoch = dt.datetime(1970, 1, 1, tzinfo=UTC)
    rows = []
    for rid, minutes in ((1, 119), (2, 120), (3, 121)):
        rows.append(ride(rid, T0, epoch, True))
        rows.append(ride(rid, T0, T0 + dt.timedelta(minutes=minutes), False))
    rows.append(ride(4, T0, epoch, True))
    got = sorted(r.ride_id for r in R.long_rides(spark.createDataFrame(rows, RIDE_DDL)).collect())
    assert got == [2, 3, 4]


def test_driving_segments_need_stops_on_both_sides(spark):
    speeds = [5, 0, 10, 20, 0, 30, 0, 40]
    rows = [("c", T0 + dt.timedelta(seconds=i), float(s), float(i)) for i, s in enumerate(speeds)]
    df = spark.createDataFrame(rows, "car_id string, ts timestamp, speed float, throttle float")
    got = sorted((r.events, r.max_speed) for r in T.driving_segments(df).collect())
    assert got == [(1, 30), (2, 20)]


def test_working_time_rule(spark):
    rows = [("L", T0 + dt.timedelta(hours=h), T0 + dt.timedelta(hours=h, minutes=5), "f", i)
            for i, h in enumerate((0, 12, 13, 20, 21))]
    df = spark.createDataFrame(rows, "license_id string, pickup_time timestamp, dropoff_time timestamp, file string, line_no long")
    got = sorted((r.pickup_time, r.status) for r in S.working_time_monitor(df).collect())
    hours = [(int((p - T0.replace(tzinfo=None)).total_seconds() // 3600), s) for p, s in got]
    assert hours == [(0, "new_shift"), (13, "violation"), (20, "violation"), (21, "new_shift")]


LINE = [(1, [0.0]), (2, [1.0]), (3, [2.0]), (4, [10.0])]


def test_dbscan_line(spark):
    pts = spark.createDataFrame(LINE, "point_id long, coords array<double>")
    got = {r.point_id: (r.cluster, r.kind) for r in CL.dbscan(pts, 1.0, 3).collect()}
    assert got == {1: (2, "border"), 2: (2, "core"), 3: (2, "border"), 4: (0, "noise")}
    core = {r.point_id: r.cluster for r in CL.dbscan_core_only(pts, 1.0, 3).collect()}
    assert core == {1: 0, 2: 2, 3: 0, 4: 0}


def test_asof_enrichment_example(spark):
    base = dt.datetime(2026, 3, 2, tzinfo=UTC)
    versions = [(base + dt.timedelta(milliseconds=t), 7, f"v{t}") for t in (0, 500, 1500, 1600, 2100)]
    trades = [(base + dt.timedelta(milliseconds=t), 7, f"t{t}") for t in (1000, 1200, 1500, 1700, 1800, 2000)]
    v = spark.createDataFrame(versions, "ts timestamp, customer_id long, customer_info string")
    t = spark.createDataFrame(trades, "ts timestamp, customer_id long, trade_info string")
    got = sorted((r.trade_info, r.customer_info) for r in J.trade_enrichment(t, v).collect())
    assert [c for _, c in got] == ["v500", "v500", "v1500", "v1600", "v1600", "v1600"]
    lonely = spark.createDataFrame([(base, 8, "x")], "ts timestamp, customer_id long, trade_info string")
    assert J.trade_enrichment(lonely, v).first().customer_info == "No customer info available"


CALL_DDL = ("event_time long, logged_event_time long, event_id string, route_id string, event_type string, "
            "signaling_event struct<name:string,event_type:string,pdd:struct<pdd:float>,call_state:struct<state:string>>, "
            "event_dimensions struct<country:string,direction:string,carrier:string,route:string>")
BASE_MS = 1_772_409_600_000  # 2026-03-02 00:00 UTC
# Invented delays as (event id, seconds after BASE_MS, delay). d4 is delivered twice, and events without id all count.
PDD_EVENTS = [("d1", 10, 0.5), ("d2", 70, 1.5), ("d3", 130, 2.5), ("d4", 190, 3.5), ("d4", 190, 3.5), ("d5", 400, 9.25),
              (None, 700, 4.0), (None, 700, 4.0)]


def pdd_rows():
    dims = ("fr", "inbound", "telco_c", "r9")
    return [(BASE_MS + sec * 1000, BASE_MS + sec * 1000 + 7, event_id, "r9", "signaling_event", ("gauge", "pdd", (pdd,), None), dims)
            for event_id, sec, pdd in PDD_EVENTS]


def test_call_metrics_of_hand_worked_windows(spark):
    first, second, third = sorted(C.call_metrics(spark.createDataFrame(pdd_rows(), CALL_DDL)).collect(), key=lambda r: r.window_start)
    assert [r.samples for r in (first, second, third)] == [4, 1, 2]
    assert (first.window_start, first.window_end, first.window_interval) == (BASE_MS, BASE_MS + 300_000, "5m")
    assert (first.stats.p99, first.stats.mean, first.stats.variance, first.stats.sd) == (3.5, 2.0, 1.67, 1.29)
    assert (second.stats.p99, second.stats.variance) == (9.25, 0.0)
    assert tuple(first.histogram) == (0, 0, 0, 1, 1, 2)
    assert all(len(r.dimension_hash) == 22 for r in (first, second, third))


def test_dedupe_keeps_state_transitions(spark):
    states = ["initialized", "ringing", "answered", "progress", "progress", "completed"]
    rows = [(1000 + i, 2000 + i, "cs-1", "r", "signaling_event", ("s", "call_state", None, (s,)), None)
            for i, s in enumerate(states)]
    rows.append(rows[0])
    df = spark.createDataFrame(rows, CALL_DDL)
    assert C.dedupe_call_events(df).count() == 6
    assert C.dedupe_call_events(df, state_keys=("event_id",)).count() == 1


def test_metric_rounding_goes_up_at_half(spark):
    from flowlens.functions.metrics import round_metric
    row = spark.createDataFrame([(-0.125, 2.675, 1.005)], "a double, b double, c double").select(
        round_metric("a").alias("a"), round_metric("b").alias("b")).first()
    assert row.a == -0.12


def test_event_window_labels(spark):
    from flowlens.functions.metrics import event_window, interval_label
    df = spark.createDataFrame([(3_600_000 * 5 + 61_000 * 7,)], "t long")
    s, e = event_window("t", 7)
    row = df.select(s.alias("s"), e.alias("e")).first()
    assert (row.s, row.e) == (3_600_000 * 5 + 7 * 60_000, 3_600_000 * 5 + 14 * 60_000)
    assert [interval_label(m) for m in (5, 60, 90, 1440, 2880)] == ["5m", "1h", "1h", "1d", "2d"]
    with pytest.raises(ValueError):
        event_window("t", 0)


def envelope(spark, rows):
    return spark.createDataFrame(rows, "headers map<string,string>, body binary")


def test_csv_document_typed(spark):
    df = envelope(spark, [({"stream": "employees"}, b"42,Zo\xc3\xab,false,0.25"), ({"stream": "employees"}, b"x,Ida,true,1"),
                          ({"stream": "employees"}, b"")])
    out = E.csv_to_documents(df).collect()
    assert out[0].document == '{"id":42,"name":"Zoë","currentEmployee":false,"leaves":0.25}'
    assert out[0].error is None
    assert out[1].document is None and out[1].error
    assert out[2].document is None and out[2].error


def _zigzag(n):
    n = (n << 1) ^ (n >> 63)
    out = bytearray()
    while True:
        b = n & 0x7F
        n >>= 7
        if n:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def _avro_user(name, gender, ident):
    data = _zigzag(len(name.encode())) + name.encode()
    data += (_zigzag(0) + _zigzag(len(gender)) + gender.encode()) if gender is not None else _zigzag(1)
    data += (_zigzag(0) + _zigzag(ident)) if ident is not None else _zigzag(1)
    return data


def test_avro_users(spark):
    # Invented user records in bare Avro binary, plus a truncated and a padded one.
    users = [(70, "Ida", "x"), (None, "Bo Öz", None)]
    rows = [({"stream": "users"}, _avro_user(n, g, i)) for i, n, g in users]
    rows.append(({"stream": "users"}, _avro_user("Kim", "y", 71)[:-1]))
    rows.append(({"stream": "users"}, _avro_user("Ute", "z", 72) + b"\x00"))
    out = E.avro_to_documents(envelope(spark, rows)).collect()
    assert [r.document for r in out[:2]] == ['{"name":"Ida","gender":"x","id":70}', '{"name":"Bo Öz","gender":null,"id":null}']
    assert out[2].error and out[3].error and out[2].document is None


def test_json_bodies(spark):
    rows = [({"stream": "activity"}, b'{"a": 1, "a": 2}'), ({"stream": "activity"}, b"1 2"),
            ({"stream": "activity"}, b'{"a": NaN}'), ({"stream": "activity"}, b"\xff"), ({"stream": "activity"}, b"[1]")]
    out = E.json_to_documents(envelope(spark, rows)).collect()
    assert [r.error is None for r in out] == [True, False, False, False, True]
    assert out[0].document == '{"a": 1, "a": 2}'


def test_routing(spark):
    rows = [({"index": "i1", "type": "t1", "id": "7", "stream": "s"}, b"x"), ({"stream": "s"}, b"x"),
            ({"index": "", "id": ""}, b"x")]
    df = envelope(spark, rows)
    by_headers = [(r["index"], r.doc_type, r.doc_id) for r in E.route_by_headers(df, "cfg", "doc").collect()]
    assert by_headers == [("i1", "t1", "7"), ("cfg", "doc", None), ("", "doc", None)]
    defaults = [(r["index"], r.doc_type) for r in E.route_by_headers(df, " ", None).collect()]
    assert defaults[1] == ("default", "default")
    static = {(r["index"], r.doc_type, r.doc_id) for r in E.route_static(df, "idx", "").collect()}
    assert static == {("idx", "default", None)}


def test_alert_lines(spark):
    rows = [({"stream": "alerts"}, b"5,disk full,Europe,FR,extra"), ({"stream": "alerts"}, b" 5,a,b,c"),
            ({"stream": "alerts"}, b"5,a,b")]
    out = E.decode_alerts(envelope(spark, rows)).collect()
    assert (out[0].id, out[0].msg, out[0].continent, out[0].country, out[0].error) == (5, "disk full", "Europe", "FR", None)
    assert out[1].error and out[2].error and out[1].id is None
