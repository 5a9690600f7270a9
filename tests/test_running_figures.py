"""Exact quantiles, running aggregates on streams and document vectors."""

import math
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from flowlens.operators import calls as C
from flowlens.operators import quantiles
from flowlens.operators import rides as R
from flowlens.operators import telemetry as T
from flowlens.operators.embedding import document_vectors
from flowlens.operators.quantiles import exact_quantiles
from flowlens.sources.trips import valid_trips
from flowlens.streaming import jobs as SJ
from flowlens.tables import read_table

from .compare import assert_same_bag, spark_rows
from .test_goldens import CALL_DDL, pdd_rows
from .test_streaming import bag, files_stream, run_memory, scratch

QS = [("low", 0.0), ("q1", 0.25), ("mid", 0.5), ("q95", 0.95), ("top", 1.0)]


def by_sorting(values, q):
    return sorted(values)[max(1, math.ceil(q * len(values))) - 1]


@pytest.mark.parametrize("large", [0, 600, 10_000])
def test_quantiles_of_a_group_that_spans_all_ranges(spark, monkeypatch, large):
    monkeypatch.setattr(quantiles, "LARGE_GROUP", large)
    rnd = random.Random(5)
    # One group holds most values; others are tiny, have one value only, or have no name.
    rows = [("big", None, rnd.gauss(0, 9)) for _ in range(5000)] + [("same", 1, 2.5)] * 700 + [(None, 1, float(i)) for i in range(7)]
    rows += [("one", 2, -1.0), ("none", 2, None), ("big", 3, 0.0), ("big", 3, 4.0)]
    got = {(r.a, r.b): tuple(r)[2:] for r in exact_quantiles(spark.createDataFrame(rows, "a string, b int, x double"), ["a", "b"], "x", QS).collect()}
    groups = defaultdict(list)
    for a, b, x in rows:
        if x is not None:
            groups[a, b].append(x)
    assert got == {k: tuple(by_sorting(v, q) for _, q in QS) for k, v in groups.items()}


@pytest.mark.parametrize("broadcast", [0, 100])
def test_call_metrics_are_the_same_for_large_groups(spark, monkeypatch, broadcast):
    draw = random.Random(8)
    # Made-up events: two large groups, one of them without a country, small groups, no ids or the same one, and no time.
    rows = [(draw.choice([0, 0, 0, 300_000, None]), None if i % 9 == 0 else f"e{i - i % 2}", f"r{i % 2}", draw.choice(["br", "br", "ca", None]), draw.choice([-1.5, 0.25, 0.5, draw.uniform(0, 3)]))
            for i in range(0, 900)]
    # Copies with one id are equal, so that it doesn't matter which one is kept.
    same = {}
    rows = [same.setdefault(r[1], r) if r[1] else r for r in rows]
    events = spark.createDataFrame(rows, "event_time long, event_id string, route_id string, country string, pdd double").select(
        "event_time", "event_id", "route_id", F.struct(F.lit("pdd").alias("event_type"), F.struct("pdd").alias("pdd")).alias("signaling_event"),
        F.struct("country", F.lit("inbound").alias("direction"), F.lit("telco_a").alias("carrier"), F.col("route_id").alias("route")).alias("event_dimensions"))
    want = sorted(map(repr, C.call_metrics(events).collect()))
    monkeypatch.setattr(quantiles, "LARGE_GROUP", 60)
    monkeypatch.setattr(quantiles, "MOST_BROADCAST", broadcast)
    assert len(want) > 15 and sorted(map(repr, C.call_metrics(events).collect())) == want


def test_call_metrics_deal_out_the_samples_of_small_groups_once(spark, sf01):
    plan = C.call_metrics(read_table(spark, sf01, "call_events"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_quantiles_with_nan_and_of_nothing(spark):
    rows = spark.createDataFrame([(1, float("nan")), (1, 3.0), (1, float("-inf"))], "k int, x double")
    row = exact_quantiles(rows, ["k"], "x", QS).first()
    assert row.low == float("-inf") and row.mid == 3.0 and math.isnan(row.top)
    assert exact_quantiles(rows.limit(0), ["k"], "x", QS).count() == 0


def test_call_quantiles_equal_the_built_in_ones(spark, sf01):
    events = read_table(spark, sf01, "call_events")
    samples = C.with_day(C.pdd_samples(events))
    built_in = samples.groupBy("route_id", "day").agg(*C.quantile_columns()).select("route_id", "day", *[n for n, _ in C.QUANTILES])
    got = C.pdd_quantiles(events)
    assert got.count() == built_in.count() > 0
    assert_same_bag(spark_rows(got.drop("samples")), spark_rows(built_in), rel=0, abs_tol=0, label="quantiles")


def test_windows_of_seven_minutes_leave_the_state(spark, scratch):
    # A made-up event far in the future closes all earlier windows.
    rows = spark.createDataFrame(pdd_rows(), CALL_DDL)
    folder = os.path.join(scratch, "calls")
    hour = 3_600_000
    for i in range(3):
        later = rows.withColumn("event_time", rows.event_time + i * 5 * hour).selectExpr(
            "event_time", "logged_event_time", f"concat(event_id, '-{i}') AS event_id", *rows.columns[3:])
        later.select(*rows.columns).coalesce(1).write.mode("append").parquet(folder)
    stream = spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 1).parquet(folder)
    query = run_memory(SJ.call_metrics_stream(stream, window_minutes=7), "seven_stream", scratch, mode="update")
    removed = [op["numRowsRemoved"] for p in query.recentProgress for op in p["stateOperators"] if op["operatorName"] == "stateStoreSave"]
    assert sum(removed) > 0
    batch = {r.window_start: r.samples for r in C.call_metrics(rows, 7).collect()}
    streamed = {r.window_start: r.samples for r in spark.table("seven_stream").collect()}
    assert batch.items() <= streamed.items()


def test_fast_vehicles_in_complete_mode(spark, sf01, scratch):
    messages = read_table(spark, sf01, "car_messages")
    cars = SJ.decoded_cars(messages)
    stream = files_stream(spark, messages, os.path.join(scratch, "cars"), chunks=2)
    run_memory(SJ.fast_vehicles_stream(stream, 30, 0.1), "fast_stream", scratch, mode="complete")
    want = T.fast_vehicles(cars, 30, 0.1)
    assert want.count() > 0
    assert_same_bag(spark_rows(spark.table("fast_stream")), spark_rows(want), rel=1e-9, abs_tol=1e-9, label="fast vehicles")


def test_running_means_in_update_mode(spark, sf01, scratch):
    messages = read_table(spark, sf01, "car_messages")
    stream = files_stream(spark, messages.repartition(2), os.path.join(scratch, "cars"), chunks=2)
    run_memory(SJ.average_speed_stream(stream), "speed_stream", scratch, mode="update")
    newest = {}
    for r in spark.table("speed_stream").collect():
        newest[r.car_id] = max(newest.get(r.car_id, (0, 0.0)), (r.n, round(r.avg_speed, 9)))
    assert newest == {r.car_id: (r.n, round(r.avg_speed, 9)) for r in T.average_speed(SJ.decoded_cars(messages)).collect()}

    lines = read_table(spark, sf01, "trip_lines")
    run_memory(SJ.area_hour_of_day_average_stream(files_stream(spark, lines, os.path.join(scratch, "trips"))), "hours_stream", scratch, mode="update")
    assert_same_bag(spark_rows(spark.table("hours_stream")), spark_rows(R.area_hour_of_day_average(valid_trips(lines))), rel=1e-9, abs_tol=1e-9, label="hours of day")


def test_document_vectors_tell_topics_apart(spark):
    # Invented texts on two topics that share no word.
    topics = ["river boat harbour sail tide".split(), "oven bread flour yeast dough".split()]
    rnd = random.Random(3)
    docs = [(i, [rnd.choice(topics[i % 2]) for _ in range(40)]) for i in range(400)] + [(1000, [])]
    table = spark.createDataFrame(docs, "id int, words array<string>")
    got = {r.id: r.vector for r in document_vectors(table, "id", size=8, max_iter=4, partitions=4).collect()}
    assert len(got) == 401 and got[1000] == [0.0] * 8

    def cosine(a, b):
        return sum(x * y for x, y in zip(a, b)) / math.hypot(*a) / math.hypot(*b)

    assert cosine(got[0], got[2]) > cosine(got[0], got[1]) and cosine(got[1], got[3]) > cosine(got[1], got[2])
