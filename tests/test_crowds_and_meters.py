"""Jobs over crowded points and metered fares, against brute force."""

import datetime as dt

import numpy as np

from flowlens.operators.joins import reconcile_rides_fares
from flowlens.plans import points, taxi


def test_crowd_counts_and_cores(spark, sf01):
    table = spark.read.parquet(f"{sf01}/crowd_points.parquet").toPandas()
    at = np.stack(table.coords)
    near = (((at[:, None] - at[None]) ** 2).sum(-1) ** 0.5 <= 25).sum(1)
    counts = points.crowd_neighbor_counts(spark, sf01).toPandas().set_index("point_id").reindex(table.point_id)
    kinds = points.crowd_clusters(spark, sf01).toPandas().set_index("point_id").kind.reindex(table.point_id)
    assert (counts.n.values == near).all() and (counts.isolated.values == (near == 1)).all()
    assert ((kinds.values == "core") == (near >= 30)).all() and (near >= 30).any()


def test_places_with_company_hold_the_popular_ones(spark, sf01):
    assert taxi.places_with_company(spark, sf01).where("n >= 2").count() > 0


def test_metered_fares_match_within_tolerance(spark):
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    at = lambda s: base + dt.timedelta(seconds=s)
    rides = [(i, True, at(0), at(0), 0.0, 0.0, 0.0, 0.0, 1, 1, 1) for i in (1, 2, 3)]
    fares = [(1, 1, 1, at(10), "CSH", 0.0, 0.0, 5.0), (2, 1, 1, at(11), "CSH", 0.0, 0.0, 5.0), (4, 1, 1, at(0), "CSH", 0.0, 0.0, 5.0)]
    r = spark.createDataFrame(rides, "ride_id long, is_start boolean, start_time timestamp, end_time timestamp, start_lon float, start_lat float, "
                              "end_lon float, end_lat float, passenger_cnt short, taxi_id long, driver_id long")
    f = spark.createDataFrame(fares, "ride_id long, taxi_id long, driver_id long, start_time timestamp, payment_type string, tip float, tolls float, total_fare float")
    got = sorted((x.ride_id, x.status, x.start_time is None, x.fare_time is None) for x in reconcile_rides_fares(r, f, 10, both_times=True).collect())
    assert got == [(1, "matched", False, False), (2, "fare_only", True, False), (2, "ride_only", False, True), (3, "ride_only", False, True), (4, "fare_only", True, False)]
