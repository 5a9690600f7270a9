"""Streaming forms agree with batch, honour watermarks and write exactly once."""

import datetime as dt
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from flowlens.operators import joins as J
from flowlens.operators import patterns as P
from flowlens.operators import telemetry as T
from flowlens.operators.prefix import running_count
from flowlens.streaming import jobs as SJ
from flowlens.streaming import sinks as SK
from flowlens.streaming.ordered_state import process_in_event_time_order
from flowlens.streaming.sources import read_table_stream, read_text_stream
from flowlens.streaming.timed_state import monitor_shifts, pair_streams
from flowlens.tables import read_table

from .test_goldens import CALL_DDL, pdd_rows

BASE_FAR = 1_900_000_000_000

FAR = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="flowlens-test-")


def files_stream(spark, df, folder, chunks=1, sentinel=None):
    """Write ``df`` (plus a far-future ``sentinel`` row that flushes the watermark) as files
    and read them back as a stream, one file per trigger."""
    data = df.unionByName(sentinel) if sentinel is not None else df
    data.coalesce(chunks).write.parquet(folder)
    return spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(folder)


def run_memory(sdf, name, folder, mode="append"):
    q = (sdf.writeStream.format("memory").queryName(name).outputMode(mode)
         .option("checkpointLocation", os.path.join(folder, "ck-" + name)).start())
    q.processAllAvailable()
    q.stop()
    return q


def bag(df):
    return sorted(tuple(r) for r in df.collect())


def test_running_counts_stream_equals_batch(spark, sf01, scratch):
    m = read_table(spark, sf01, "measures")
    sentinel = spark.createDataFrame([(-1, 0.0, FAR, "LOW")], m.schema)
    stream = files_stream(spark, m, os.path.join(scratch, "m"), sentinel=sentinel)
    run_memory(SJ.running_count_stream(stream), "rc_stream", scratch)
    got = spark.table("rc_stream").where("id <> -1")
    assert bag(got) == bag(running_count(m, "id", "event_time"))


def test_monitor_stream_equals_batch(spark, sf01, scratch):
    m = read_table(spark, sf01, "measures")
    sentinel = spark.createDataFrame([(-1, 0.0, FAR, "LOW")], m.schema)
    stream = files_stream(spark, m, os.path.join(scratch, "m"), sentinel=sentinel)
    run_memory(SJ.measure_warnings_stream(stream), "mw_stream", scratch)
    assert bag(spark.table("mw_stream").where("id <> -1")) == bag(P.measure_warnings(m))


def test_trade_enrichment_stream_equals_batch(spark, sf01, scratch):
    trades = read_table(spark, sf01, "trades").dropDuplicates()
    custs = read_table(spark, sf01, "customer_updates").dropDuplicates()
    s1 = spark.createDataFrame([(FAR, -1, "x")], trades.schema)
    s2 = spark.createDataFrame([(FAR, -1, "x")], custs.schema)
    out = SJ.trade_enrichment_stream(files_stream(spark, trades, os.path.join(scratch, "t"), sentinel=s1),
                                     files_stream(spark, custs, os.path.join(scratch, "c"), sentinel=s2))
    run_memory(out, "te_stream", scratch)
    assert bag(spark.table("te_stream").where("customer_id <> -1")) == bag(J.trade_enrichment(trades, custs))


def test_call_metrics_update_mode_golden(spark, scratch):
    events = spark.createDataFrame(pdd_rows(), CALL_DDL).orderBy("event_time")
    folder = os.path.join(scratch, "calls")
    rows = events.collect()
    for i in range(0, len(rows), 3):
        spark.createDataFrame(rows[i:i + 3], events.schema).coalesce(1).write.mode("append").parquet(folder)
    stream = spark.readStream.schema(events.schema).option("maxFilesPerTrigger", 1).parquet(folder)
    run_memory(SJ.call_metrics_stream(stream), "metrics_stream", scratch, mode="update")
    final = {}
    for r in spark.table("metrics_stream").collect():
        final[r.window_start] = max(final.get(r.window_start, (0, 0.0)), (r.samples, r.stats.p99))
    assert [final[k] for k in sorted(final)][:2] == [(4, 3.5), (1, 9.25)]


def test_late_readings_are_dropped_and_counted_across_restarts(spark, scratch):
    folder, log = os.path.join(scratch, "cars"), os.path.join(scratch, "late")
    base = 1_772_000_000_000
    listener = SJ.LateRowLog(spark, log)
    spark.streams.addListener(listener)
    # Invented payloads: (car, second, speed), each in a batch of its own. The last of each run is far behind the others.
    for run in ([(1, 40, 33), (7, 95, 61), (7, 96, 62), (1, 41, 88)], [(7, 99, 63), (1, 42, 89)]):
        for i, (car, sec, speed) in enumerate(run):
            value = f"car{car},{speed},0.5,{base + sec * 1000}".encode()
            spark.createDataFrame([(None, value, "cars", 0, i, FAR, 0)],
                                  "key binary, value binary, topic string, partition int, offset long, "
                                  "timestamp timestamp, timestampType int").coalesce(1).write.mode("append").parquet(folder)
        stream = read_table_stream(spark, folder, max_files_per_trigger=1)
        query = SJ.late_car_speed_windows(stream).writeStream.format("parquet").option("path", os.path.join(scratch, "out")).option(
            "checkpointLocation", os.path.join(scratch, "ck")).start()
        query.processAllAvailable()
        query.stop()
    out = spark.read.parquet(os.path.join(scratch, "out"))
    assert [r.avg_speed for r in out.where("car_id = 'car1'").collect()] == [33.0]
    for _ in range(60):  # progress reports arrive a little later
        if os.path.isdir(log) and [r.late for r in SJ.late_rows(spark, log).collect()] == [2]:
            break
        time.sleep(0.5)
    spark.streams.removeListener(listener)
    assert [(r.query, r.late) for r in SJ.late_rows(spark, log).collect()] == [(query.id, 2)]


def test_pairs_form_however_late_the_partner_is(spark, scratch):
    # Invented rides and fares, one file per batch: copies on both sides, and a fare long after its ride.
    rides = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, "c"), (3, "d")], "id long, place string")
    folders = [os.path.join(scratch, name) for name in ("rides", "fares")]
    rides.coalesce(1).write.parquet(folders[0])
    fares = [[(9, 1.0)], [(2, 5.0), (2, 5.0)], [(1, 7.5)], [(1, 7.5), (None, 3.0)]]
    for run in (fares[:2], fares[2:]):
        for rows in run:
            spark.createDataFrame(rows, "id long, tip double").coalesce(1).write.mode("append").parquet(folders[1])
        left = spark.readStream.schema("id long, place string").parquet(folders[0])
        right = spark.readStream.schema("id long, tip double").option("maxFilesPerTrigger", 1).parquet(folders[1])
        query = pair_streams(left, right, "id").writeStream.format("parquet").option("path", os.path.join(scratch, "out")).option(
            "checkpointLocation", os.path.join(scratch, "ck")).start()
        query.processAllAvailable()
        query.stop()
    assert bag(spark.read.parquet(os.path.join(scratch, "out"))) == [(1, "a", 7.5), (2, "b", 5.0)]


def test_idle_licences_leave_no_state(spark, scratch):
    folder = os.path.join(scratch, "trips")
    hour = lambda h: dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc) + dt.timedelta(hours=h)
    trips = [[("A", 0, 1), ("B", 2, 3), ("A", 13, 14)], [("B", 27, 28)], [("C", 60, 61)]]  # licence, pick-up and drop-off hour
    schema = "license_id string, pickup_time timestamp, dropoff_time timestamp, file string, line_no long"
    for rows in trips:
        spark.createDataFrame([(lic, hour(p), hour(d), "f", i) for i, (lic, p, d) in enumerate(rows)], schema).coalesce(1).write.mode("append").parquet(folder)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("latestFirst", "false").parquet(folder)
    query = run_memory(monitor_shifts(stream, "0 seconds"), "idle_shifts", scratch)
    got = [(r.license_id, r.status, r.shift_start) for r in spark.table("idle_shifts").orderBy("dropoff_time").collect()]
    naive = lambda h: hour(h).astimezone().replace(tzinfo=None)
    assert got == [("A", "new_shift", naive(0)), ("B", "new_shift", naive(2)), ("A", "violation", naive(0)), ("B", "new_shift", naive(27))]
    last = [o for p in query.recentProgress for o in p["stateOperators"]][-1]
    assert last["numRowsTotal"] <= 3  # only what the waiting trip of C needs


def test_buffered_doubles_stay_exact(spark, scratch):
    def step(key, carry, rows, watermark_us):
        return None, [(r["x"],) for r in rows]

    folder = os.path.join(scratch, "doubles")
    start = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    for row in [(1, start, 0.1234567890123456), (1, start, None), (2, FAR, 0.0)]:
        spark.createDataFrame([row], "id long, ts timestamp, x double").coalesce(1).write.mode("append").parquet(folder)
    stream = spark.readStream.schema("id long, ts timestamp, x double").option("maxFilesPerTrigger", 1).parquet(folder)
    schema = spark.createDataFrame([], "x double").schema
    run_memory(process_in_event_time_order(stream, ["id"], "ts", "1 second", ["ts", "x"], ["ts", "x"], step, None, schema), "exact_doubles", scratch)
    assert {r.x for r in spark.table("exact_doubles").collect()} == {0.1234567890123456, None}


def test_word_count_stream(spark, scratch):
    folder = os.path.join(scratch, "lines")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.txt"), "w") as fh:
        fh.write("a b  c \n\n   \nA a\n")
    q = SJ.word_count_query(read_text_stream(spark, folder), "wc_stream")
    q.processAllAvailable()
    q.stop()
    got = {r.word: r.n for r in spark.table("wc_stream").collect()}
    assert got == {"a": 2, "b": 1, "": 2, "c": 1, "A": 1}


def test_append_to_table_checks_columns_and_writes_once(spark, sf01, scratch):
    spark.sql("DROP TABLE IF EXISTS flowlens_cars_test")
    spark.sql("CREATE TABLE flowlens_cars_test (ts TIMESTAMP, car_id STRING, acceleration DOUBLE, speed INT) USING parquet")
    msgs = read_table(spark, sf01, "car_messages")
    stream = files_stream(spark, msgs, os.path.join(scratch, "msgs"), chunks=1)
    cars = SJ.decoded_cars(stream).select("car_id", "speed", "acceleration", "ts")
    ck = os.path.join(scratch, "ck-cars")
    for _ in range(2):
        q = SK.append_to_table(cars, "flowlens_cars_test", ck)
        q.processAllAvailable()
        q.stop()
    from flowlens.sources.cars import well_formed_cars
    want = well_formed_cars(msgs)
    assert spark.table("flowlens_cars_test").count() == want.count()
    with pytest.raises(ValueError):
        SK.append_to_table(cars.withColumnRenamed("speed", "velocity"), "flowlens_cars_test", ck)


def test_append_partitioned_creates_partitions(spark, sf01, scratch):
    from flowlens.sources import envelopes as E
    spark.sql("DROP TABLE IF EXISTS flowlens_alerts_test")
    spark.sql("DROP TABLE IF EXISTS flowlens_alerts_test_committed_batches")
    env = read_table(spark, sf01, "envelopes")
    stream = files_stream(spark, env, os.path.join(scratch, "env"))
    alerts = E.decode_alerts(E.of_stream(stream, "alerts")).where("error IS NULL").drop("error")
    ck = os.path.join(scratch, "ck-alerts")
    for _ in range(2):
        q = SK.append_partitioned(alerts, "flowlens_alerts_test", ["continent", "country"], ck)
        q.processAllAvailable()
        q.stop()
    want = E.decode_alerts(E.of_stream(env, "alerts")).where("error IS NULL").drop("error")
    got = spark.table("flowlens_alerts_test")
    assert bag(got.select("id", "msg", "continent", "country")) == bag(want)
    q = SK.append_partitioned(alerts, "flowlens_alerts_test", ["continent", "country"], ck + "-2")  # a second query adds its rows
    q.processAllAvailable()
    q.stop()
    spark.catalog.refreshTable("flowlens_alerts_test")
    assert spark.table("flowlens_alerts_test").count() == 2 * want.count()
    parts = {tuple(r) for r in spark.sql("SHOW PARTITIONS flowlens_alerts_test").collect()}
    assert len(parts) == want.select("continent", "country").distinct().count()
    with pytest.raises(ValueError):
        SK.check_partition_columns(alerts.withColumn("tags", F.array("msg")), ["tags"])


def test_append_partitioned_completes_a_batch_cut_short(spark, scratch):
    # A crash is staged: the commit of the batch is taken back, and one of its rows was never written.
    for name in ("flowlens_cut_test", "flowlens_cut_test_rejects"):
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    folder, ck = os.path.join(scratch, "cut"), os.path.join(scratch, "ck-cut")
    rows = [(1, "a"), (1, "a"), (2, "a"), (3, "b"), (4, None)]
    spark.createDataFrame(rows, "id int, place string").coalesce(1).write.parquet(folder)
    stream = read_table_stream(spark, folder)

    def run(**options):
        q = SK.append_partitioned(stream, "flowlens_cut_test", ["place"], options.pop("checkpoint", ck), **options)
        q.processAllAvailable()
        q.stop()
        spark.catalog.refreshTable("flowlens_cut_test")
        return sorted(tuple(r) for r in spark.table("flowlens_cut_test").select("id", F.coalesce("place", F.lit("-"))).collect())

    want = sorted((i, p or "-") for i, p in rows)
    assert run() == want
    for name in ("0", ".0.crc"):
        os.remove(os.path.join(ck, "commits", name))
    assert run() == want
    spark.sql("ALTER TABLE flowlens_cut_test DROP PARTITION (place = 'b')")
    for name in ("0", ".0.crc"):
        os.remove(os.path.join(ck, "commits", name))
    assert run() == want
    spark.sql("ALTER TABLE flowlens_cut_test DROP PARTITION (place = 'b')")
    assert len(run(checkpoint=ck + "-2", auto_create=False)) == 2 * 4
    assert [r.id for r in spark.table("flowlens_cut_test_rejects").collect()] == [3]


def test_olap_table_replaces_replayed_batch(spark, sf01, scratch):
    spark.sql("DROP TABLE IF EXISTS flowlens_counts_test")
    m = read_table(spark, sf01, "measures")
    counts = running_count(m, "id", "event_time")
    folder = os.path.join(scratch, "counts")
    counts.write.parquet(folder)
    stream = read_table_stream(spark, folder)
    q = SK.write_olap_table(stream, "flowlens_counts_test", os.path.join(scratch, "ck-olap"))
    q.processAllAvailable()
    q.stop()
    table = spark.table("flowlens_counts_test")
    batch, writer = table.select("batch_id", "writer").first()
    # Replay the same batch id by hand: its rows are replaced, not added.
    again = counts.withColumn("date", F.to_date("event_time")).withColumn("batch_id", F.lit(batch).cast("long")).withColumn("writer", F.lit(writer))
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    again.select(*table.columns).write.insertInto("flowlens_counts_test", overwrite=True)
    assert spark.table("flowlens_counts_test").count() == counts.count()
    # A second query starts at batch 0 again, and must add its rows.
    q = SK.write_olap_table(stream, "flowlens_counts_test", os.path.join(scratch, "ck-olap-2"))
    q.processAllAvailable()
    q.stop()
    assert spark.table("flowlens_counts_test").count() == 2 * counts.count()


def test_bulk_requests_respect_limits(spark, sf01):
    from flowlens.plans import ingest
    docs = ingest.csv_envelopes_to_index(spark, sf01)
    reqs = SK.bulk_requests(docs.repartition(3), max_actions=7, max_bytes=900).collect()
    assert all(r.actions <= 7 and (r.bytes <= 900 or r.actions == 1) for r in reqs)
    assert sum(r.actions for r in reqs) == docs.where("document IS NOT NULL").count()
    lines = "".join(r.body for r in reqs).splitlines()
    assert len(lines) == 2 * sum(r.actions for r in reqs)


def test_topic_files_round_trip(spark, sf01, scratch):
    from flowlens.streaming.sources import read_topic
    msgs = read_table(spark, sf01, "car_messages")
    stream = files_stream(spark, msgs, os.path.join(scratch, "in"))
    out_folder = os.path.join(scratch, "topic")
    q = SJ.fast_cars_to_topic(stream, os.path.join(scratch, "ck-topic"), folder=out_folder)
    q.processAllAvailable()
    q.stop()
    back = spark.read.parquet(out_folder)
    want = T.fast_cars(__import__("flowlens.sources.cars", fromlist=["x"]).well_formed_cars(msgs), 70).count()
    assert back.count() == want
    again = read_topic(spark, "fast-cars", folder=out_folder)
    assert again.isStreaming


def ride_streams(spark, data_dir, folder):
    from flowlens.operators.rides import RIDE_COLUMNS
    rides = read_table(spark, data_dir, "ride_events").select(*RIDE_COLUMNS)
    fares = read_table(spark, data_dir, "ride_fares")
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    s_ride = spark.createDataFrame([(-1, True, FAR, epoch, -73.9, 40.7, -73.9, 40.7, 1, 0, 0)], rides.schema)
    s_fare = spark.createDataFrame([(-1, 0, 0, FAR, "CSH", 0.0, 0.0, 0.0)], fares.schema)
    return (rides, fares, files_stream(spark, rides, os.path.join(folder, "r"), sentinel=s_ride),
            files_stream(spark, fares, os.path.join(folder, "f"), sentinel=s_fare))


def test_popular_places_stream_equals_batch(spark, sf01, scratch):
    from flowlens.operators import rides as R
    rides, _, rstream, _ = ride_streams(spark, sf01, scratch)
    run_memory(SJ.popular_places_stream(rstream, threshold=2), "pp_stream", scratch)
    assert bag(spark.table("pp_stream")) == bag(R.popular_places(rides, 2))


def test_long_rides_stream_equals_batch(spark, sf01, scratch):
    from flowlens.operators import rides as R
    rides, _, rstream, _ = ride_streams(spark, sf01, scratch)
    run_memory(SJ.long_rides_stream(rstream), "lr_stream", scratch)
    got = {r.ride_id for r in spark.table("lr_stream").where("ride_id <> -1").collect()}
    assert got == {r.ride_id for r in R.long_rides(rides).collect()}


def test_pair_and_reconcile_streams(spark, sf01, scratch):
    rides, fares, rstream, fstream = ride_streams(spark, sf01, scratch)
    run_memory(SJ.pair_rides_fares_stream(rstream, fstream), "pair_stream", scratch)
    got = {r.ride_id for r in spark.table("pair_stream").where("ride_id <> -1").collect()}
    assert got == {r.ride_id for r in J.pair_rides_fares(rides, fares).collect()}
    rides, fares, rstream, fstream = ride_streams(spark, sf01, os.path.join(scratch, "again"))
    run_memory(SJ.reconcile_rides_fares_stream(rstream, fstream), "rec_stream", scratch)
    got = {(r.ride_id, r.status) for r in spark.table("rec_stream").where("ride_id <> -1").collect()}
    want = {(r.ride_id, r.status) for r in J.reconcile_rides_fares(rides, fares).collect()}
    assert got == want


def test_travel_time_stream_matches_batch(spark, sf01, scratch):
    from flowlens.operators import stateful as S
    rides, _, rstream, _ = ride_streams(spark, sf01, scratch)
    run_memory(SJ.travel_time_prediction_stream(rstream), "tt_stream", scratch)
    got = {r.ride_id: r.predicted_minutes for r in spark.table("tt_stream").where("ride_id <> -1").collect()}
    want = {r.ride_id: r.predicted_minutes for r in S.travel_time_prediction(rides).collect()}
    assert got.keys() == want.keys()
    assert all((got[k] is None) == (want[k] is None) for k in want)
    assert all(abs(got[k] - want[k]) <= 1 for k in want if want[k] is not None)


def test_hourly_top_driver_stream_matches_batch(spark, sf01, scratch):
    from flowlens.operators import rides as R
    _, fares, _, fstream = ride_streams(spark, sf01, scratch)
    run_memory(SJ.hourly_top_driver_stream(fstream), "top_stream", scratch)
    got = bag(spark.table("top_stream").where("driver_id <> 0"))
    assert got == bag(R.hourly_top_driver(R.hourly_tips(fares)))


def test_topic_sink_restart_neither_loses_nor_repeats(spark, sf01, scratch):
    rides = read_table(spark, sf01, "ride_events")
    landing = os.path.join(scratch, "landing")
    first, second = rides.randomSplit([0.5, 0.5], seed=3)
    first.write.parquet(os.path.join(landing, "part=1"))
    stream = spark.readStream.schema(rides.schema).parquet(os.path.join(landing, "*"))
    out, ck = os.path.join(scratch, "topic"), os.path.join(scratch, "ck")
    q = SJ.ride_cleansing_to_topic(stream, ck, folder=out)
    q.processAllAvailable()
    q.stop()
    second.write.parquet(os.path.join(landing, "part=2"))
    q = SJ.ride_cleansing_to_topic(spark.readStream.schema(rides.schema).parquet(os.path.join(landing, "*")), ck, folder=out)
    q.processAllAvailable()
    q.stop()
    from flowlens.operators.rides import cleanse_rides
    assert spark.read.parquet(out).count() == cleanse_rides(rides).count()


def test_search_index_files_hold_every_document(spark, sf01, scratch):
    from flowlens.plans import ingest
    env = read_table(spark, sf01, "envelopes")
    stream = files_stream(spark, env, os.path.join(scratch, "env"))
    from flowlens.sources import envelopes as E
    docs = E.index_documents(E.csv_to_documents(E.of_stream(stream, "employees")), "employees", "doc")
    out = os.path.join(scratch, "bulk")
    q = SK.write_search_index(docs, os.path.join(scratch, "ck-es"), folder=out, max_actions=50)
    q.processAllAvailable()
    q.stop()
    lines = [r.value for r in spark.read.text(out).collect()]
    want = ingest.csv_envelopes_to_index(spark, sf01).where("document IS NOT NULL").count()
    assert len(lines) == 2 * want
    assert sum(1 for line in lines if line.startswith('{"index"')) == want


def test_working_time_monitor_stream_matches_batch(spark, sf01, scratch):
    from flowlens.operators import stateful as S
    from flowlens.sources.trips import valid_trips
    lines = read_table(spark, sf01, "trip_lines")
    trips = valid_trips(lines).orderBy("dropoff_time")
    folder = os.path.join(scratch, "trips")
    rows = lines.collect()
    sentinel = ",".join(["m", "L-END", "2030-01-01 00:00:00", "2030-01-01 00:00:01", "1", "1", "-73.9", "40.7",
                         "-73.9", "40.7", "CSH", "1", "0", "0", "0", "0", "1"])
    spark.createDataFrame(rows + [("z.csv", 1, sentinel)], lines.schema).write.parquet(folder)
    stream = spark.readStream.schema(lines.schema).parquet(folder)
    run_memory(SJ.working_time_monitor_stream(stream), "shift_stream", scratch)
    got = bag(spark.table("shift_stream").where("license_id <> 'L-END'"))
    assert got == bag(S.working_time_monitor(trips))


def test_dedupe_and_area_streams(spark, sf01, scratch):
    from flowlens.operators import calls as C
    from flowlens.operators import rides as R
    from flowlens.sources.trips import valid_trips
    events = read_table(spark, sf01, "call_events").where("event_id IS NOT NULL AND event_time IS NOT NULL")
    run_memory(SJ.dedupe_call_events_stream(files_stream(spark, events, os.path.join(scratch, "ev"))), "dd_stream", scratch)
    assert spark.table("dd_stream").count() == C.dedupe_call_events(events).count()
    lines = read_table(spark, sf01, "trip_lines")
    far = ",".join(["m", "x", "2030-01-01 00:00:00", "2030-01-01 00:00:01", "1", "1", "-73.9", "40.7",
                    "-73.9", "40.7", "CSH", "1", "0", "0", "0", "0", "1"])
    ordered = valid_trips(lines).orderBy("dropoff_time").select("file", "line_no").join(lines, ["file", "line_no"])
    data = spark.createDataFrame(ordered.orderBy("file", "line_no").collect() + [("z.csv", 1, far)], lines.schema)
    stream = files_stream(spark, data, os.path.join(scratch, "tl"))
    run_memory(SJ.area_hourly_average_stream(stream), "area_stream", scratch)
    got = spark.table("area_stream").where("hour_start < '2029-01-01'")
    want = R.area_hourly_average(valid_trips(lines))
    assert bag(got) == bag(want)


def test_car_fanout_writes_both_sinks(spark, sf01, scratch):
    msgs = read_table(spark, sf01, "car_messages")
    stream = files_stream(spark, msgs, os.path.join(scratch, "msgs"))
    queries = SJ.car_speed_windows_fanout(stream, os.path.join(scratch, "ck-console"), os.path.join(scratch, "ck-topic"),
                                          topic_folder=os.path.join(scratch, "speeds"))
    for q in queries:
        q.processAllAvailable()
        q.stop()
    assert len(queries) == 2
    assert spark.read.parquet(os.path.join(scratch, "speeds")).count() > 0


def test_envelope_decoders_on_a_stream(spark, sf01, scratch):
    from flowlens.sources import envelopes as E
    env = read_table(spark, sf01, "envelopes")
    stream = files_stream(spark, env, os.path.join(scratch, "env"))
    decoded = E.json_to_documents(E.of_stream(stream, "activity")).select("document", "error").unionByName(
        E.avro_to_documents(E.of_stream(stream, "users")).select("document", "error"))
    run_memory(decoded, "env_stream", scratch)
    want = E.json_to_documents(E.of_stream(env, "activity")).select("document", "error").unionByName(
        E.avro_to_documents(E.of_stream(env, "users")).select("document", "error"))
    from .compare import assert_same_bag, spark_rows
    assert_same_bag(spark_rows(spark.table("env_stream")), spark_rows(want), label="envelopes")


def test_metrics_published_as_records(spark, scratch):
    from flowlens.sources.protobuf import decode_metric_aggregation
    rows = pdd_rows()
    # An invented far-future event closes every earlier window.
    rows.append((BASE_FAR, BASE_FAR, "far", *rows[0][3:]))
    events = spark.createDataFrame(rows, CALL_DDL)
    stream = files_stream(spark, events, os.path.join(scratch, "calls"))
    out = os.path.join(scratch, "metrics")
    q = SJ.metrics_to_topic(SJ.call_metrics_stream(stream), os.path.join(scratch, "ck-m"), folder=out)
    q.processAllAvailable()
    q.stop()
    decoded = [decode_metric_aggregation(bytes(r.value)) for r in spark.read.parquet(out).collect()]
    assert [(d["samples"], d["stats"]["p99"]) for d in decoded if d["samples"] > 2] == [(4, 3.5)]
    assert (1, 9.25) in [(d["samples"], d["stats"]["p99"]) for d in decoded]


def test_ordered_files_and_saved_clustering(spark, sf01, scratch):
    import glob

    from flowlens.operators import clustering as CL
    from flowlens.sources.delimited import save_clustering, write_ordered
    rides = read_table(spark, sf01, "ride_events").select("ride_id", "start_time")
    out = os.path.join(scratch, "ordered")
    write_ordered(rides, out, ["start_time", "ride_id"], partitions=4)
    times = []
    for f in sorted(glob.glob(os.path.join(out, "part-*"))):
        times += [(r.start_time, r.ride_id) for r in spark.read.parquet(f).collect()]
    assert len(times) == rides.count() and times == sorted(times)
    pts = read_table(spark, sf01, "points").select("point_id", "coords")
    labels = CL.dbscan(pts, 60.0, 5)
    save_clustering(pts, labels, os.path.join(scratch, "model"), {"eps": 60.0, "min_pts": 5, "metric": "euclidean"})
    lines = spark.read.text(os.path.join(scratch, "model", "labels")).collect()
    assert len(lines) == pts.count() and all(len(r.value.split(",")) == 3 for r in lines)
    settings = spark.read.json(os.path.join(scratch, "model", "settings")).first()
    assert settings.eps == 60.0 and settings.min_pts == 5
