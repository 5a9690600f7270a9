"""Greedy choice of rising runs, against a plain scan."""

import random

from pyspark.sql import functions as F

from flowlens.operators import patterns as P


def scan(numbers, length):
    free, picks = 0, []
    for n in sorted(numbers):
        if n >= free:
            picks.append(n)
            free = n + length
    return picks


def test_disjoint_runs_match_a_scan(spark, monkeypatch):
    monkeypatch.setattr(P, "STRETCH", 8)  # many stretches
    draw = random.Random(1)
    for length in (2, 3):
        ids = {i: draw.sample(range(1, 400), draw.randint(1, 390)) for i in range(40)} | {None: [1, 2, 3, 30, 31], 99: list(range(1, 300))}
        rows = [(i, n, float(n)) for i, numbers in ids.items() for n in numbers]
        runs = spark.createDataFrame(rows, "id long, idx long, data double").withColumn("event_time", F.timestamp_seconds("idx")).repartition(5)
        got = {}
        for r in P.first_disjoint_runs(runs, length).collect():
            got.setdefault(r.id, []).append(r.idx)
            assert r.data == r.idx
        assert {i: sorted(n) for i, n in got.items()} == {i: scan(numbers, length) for i, numbers in ids.items()}


def test_a_very_long_rise_finishes(spark):
    count = 1_000_000
    rise = spark.range(count).select(F.lit(7).cast("long").alias("id"), (F.col("id") + 60).cast("double").alias("data"),
                                     F.lit("LOW").alias("priority"), F.timestamp_millis(F.col("id") * 5 + 1_772_000_000_000).alias("event_time"))
    row = P.rising_triple_alerts(rise).agg(F.count("*"), F.min("data"), F.max("data")).first()
    assert tuple(row) == (count // 3, 62.0, 60.0 + 3 * (count // 3) - 1)
