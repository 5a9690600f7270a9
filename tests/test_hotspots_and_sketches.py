"""Ride hotspots against brute force, and quantiles read from stored sketches against exact ranks."""

import datetime as dt
import math
import random
from collections import defaultdict

from pyspark.sql import functions as F

from flowlens.operators import sketch_table as S
from flowlens.operators.hotspots import ride_hotspots
from flowlens.operators.rides import RIDE_COLUMNS

from .test_odd_points import brute_clusters


def metres(a, b):
    lon1, lat1, lon2, lat2 = map(math.radians, (*a, *b))
    half = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6_371_000.0 * math.asin(math.sqrt(half))


def test_hotspots_match_brute_force(spark):
    draw, at = random.Random(1), dt.datetime(2026, 3, 2)
    spots = [(-73.98, 40.75), (-73.98, 40.7503), (-73.9, 40.7)]
    rows = []
    for i in range(1, 260):
        lon, lat = draw.choice(spots)
        place = lambda: (lon + draw.gauss(0, 0.0002), lat + draw.gauss(0, 0.0002))
        for is_start in (True, False):
            rows.append((i, is_start, at, at, *place(), *place(), 1, 5, 6))
    rows += [(1, True, at + dt.timedelta(hours=1), at, -73.9, 40.8, -73.9, 40.8, 1, 5, 6), (900, True, at, at, 0.0, 0.0, -73.9, 40.7, 1, 5, 6)]
    schema = ["bigint", "boolean", "timestamp", "timestamp", *["double"] * 4, "int", "bigint", "bigint"]
    df = spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in zip(RIDE_COLUMNS, schema)))
    got = {(r.is_start, r.hotspot): (r.rides, r.cores, round(r.lon, 9), round(r.lat, 9)) for r in ride_hotspots(df, 25, 8).collect()}
    want = {}
    for is_start in (True, False):
        points = [(r[0], r[4:6] if is_start else r[6:8]) for r in rows[:-2] if r[1] == is_start]
        members = defaultdict(list)
        for i, (cluster, kind) in brute_clusters(points, 25, 8, metres).items():
            if kind != "noise":
                members[cluster].append((dict(points)[i], kind))
        for cluster, found in members.items():
            mean = [round(sum(c[axis] for c, _ in found) / len(found), 9) for axis in (0, 1)]
            want[is_start, cluster] = (len(found), sum(kind == "core" for _, kind in found), *mean)
    assert got == want and len(want) > 3


def test_stored_sketches_give_quantiles_of_past_days(spark, tmp_path):
    draw = random.Random(2)
    days = [dt.date(2026, 3, d) for d in (1, 2, 3, 8, 9, 20)]
    rows = [(day, country, draw.lognormvariate(0, 1)) for day in days for country, n in (("DE", 3000), (None, 40)) for _ in range(n)]
    samples = spark.createDataFrame(rows, "day date, country string, pdd double")
    folder = str(tmp_path / "sketches")
    for addition in (0, 1, 1):  # the last one again, as after a restart
        S.add_samples(samples.where(F.pmod(F.xxhash64("pdd"), F.lit(2)) == addition), folder, addition, ["day", "country"], "pdd")
    table = S.against_days_before(S.read_sketches(spark, folder, ["day", "country"]), ["country"]).collect()
    assert len(table) == 12

    def close(value, q, values):
        if not values:
            return value is None
        ranks = [i + 1 for i, x in enumerate(sorted(values)) if x == value]
        return any(abs(rank - math.ceil(q * len(values))) <= 0.01 * len(values) for rank in ranks)

    for r in table:
        own = [x for day, country, x in rows if day == r.day and country == r.country]
        past = [x for day, country, x in rows if 0 < (r.day - day).days <= 7 and country == r.country]
        assert (r.samples, r.base_samples) == (len(own), len(past))
        assert close(r.median, 0.5, own) and close(r.p90, 0.9, own) and close(r.base_median, 0.5, past) and close(r.base_p90, 0.9, past)


def test_sketches_of_a_stream_add_up(spark, tmp_path):
    source, folder = str(tmp_path / "samples"), str(tmp_path / "sketches")
    for part in range(3):
        spark.range(100).select(F.lit("x").alias("route"), (F.col("id") + part * 100).cast("double").alias("pdd")).coalesce(1).write.mode("append").parquet(source)
    stream = spark.readStream.schema("route string, pdd double").option("maxFilesPerTrigger", 1).parquet(source)
    S.add_stream(stream, folder, str(tmp_path / "checkpoint"), ["route"], "pdd", {"availableNow": True}).awaitTermination()
    row = S.read_sketches(spark, folder, ["route"]).select("samples", S.quantile("sketch", 0.5).alias("median")).first()
    assert tuple(row) == (300, 149.0)
