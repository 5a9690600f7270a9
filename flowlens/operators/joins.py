"""Joins of ride events with fares, and the as-of join of trades with customer versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .prefix import MINUTE_MICROS, time_bucket

RIDE_SIDE = ["start_lon", "start_lat", "end_lon", "end_lat", "passenger_cnt"]
FARE_SIDE = ["payment_type", "tip", "tolls", "total_fare"]


def pair_rides_fares(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """Each ride's START event with its fare on ride id; unpaired rows produce nothing.

    Redelivered copies are dropped first; one row per ride id on each side, so the join
    is one-to-one and both sides are already partitioned on the join key.
    """
    starts = rides.where(F.col("is_start") & F.col("ride_id").isNotNull()).dropDuplicates(["ride_id"])
    paid = fares.where(F.col("ride_id").isNotNull()).dropDuplicates(["ride_id"]).select("ride_id", *FARE_SIDE)
    return starts.join(paid, "ride_id").select(
        "ride_id", "taxi_id", "driver_id", "start_time", *RIDE_SIDE, *FARE_SIDE
    )


def reconcile_rides_fares(rides: DataFrame, fares: DataFrame, tolerance_seconds: float = 0.0, both_times: bool = False) -> DataFrame:
    """Pair START events with fares (equal ride id, start times at most ``tolerance_seconds``
    apart) and report the rest as 'ride_only' or 'fare_only'. One row per ride id and status; with ``both_times`` one per match or lone row,
    ``start_time`` being the ride's own time and ``fare_time`` the fare's."""
    r = rides.where(F.col("is_start")).dropDuplicates().select(
        F.col("ride_id").alias("r_id"), F.col("taxi_id").alias("r_taxi"), F.col("driver_id").alias("r_driver"),
        F.col("start_time").alias("r_start"), *RIDE_SIDE)
    f = fares.dropDuplicates().select(
        F.col("ride_id").alias("f_id"), F.col("taxi_id").alias("f_taxi"), F.col("driver_id").alias("f_driver"),
        F.col("start_time").alias("f_start"), *FARE_SIDE)
    gap = F.abs(F.unix_micros("r_start") - F.unix_micros("f_start"))
    cond = (F.col("r_id") == F.col("f_id")) & (gap <= F.lit(int(tolerance_seconds * 1_000_000)))
    both = r.join(f, cond, "full_outer")
    status = F.when(F.col("r_id").isNotNull() & F.col("f_id").isNotNull(), "matched").when(
        F.col("r_id").isNotNull(), "ride_only").otherwise("fare_only")
    out = both.select(
        F.coalesce("r_id", "f_id").alias("ride_id"),
        F.coalesce("r_taxi", "f_taxi").alias("taxi_id"),
        F.coalesce("r_driver", "f_driver").alias("driver_id"),
        *([F.col("r_start").alias("start_time"), F.col("f_start").alias("fare_time")] if both_times
          else [F.coalesce("r_start", "f_start").alias("start_time")]),
        *RIDE_SIDE, *FARE_SIDE, status.alias("status"),
    )
    return out if both_times else out.dropDuplicates(["ride_id", "status"])


def asof_enrich(events: DataFrame, versions: DataFrame, key: str, ts: str, value: str, default: str,
                out: str | None = None, bucket_micros: int = MINUTE_MICROS) -> DataFrame:
    """Give each event the ``value`` of the latest version with the same ``key`` and a time at
    or before the event's, else ``default``.

    Events and versions are unioned and ordered per (key, time bucket), versions before
    events at equal times; of several versions at one time the largest value wins. Each bucket only sees its own rows; the latest version of earlier
    buckets comes from a small per-(key, bucket) table, so a hot key is spread over its
    buckets instead of landing in one task.
    """
    out = out or value
    b = "_bucket"
    ev_cols = events.columns
    ev = events.select(F.col(key).alias("_k"), F.col(ts).alias("_t"), F.lit(1).alias("_tag"),
                       F.struct(*ev_cols).alias("_ev"), F.lit(None).cast("string").alias("_v"))
    ver = versions.select(F.col(key).alias("_k"), F.col(ts).alias("_t"), F.lit(0).alias("_tag"),
                          F.lit(None).cast(ev.schema["_ev"].dataType).alias("_ev"), F.col(value).cast("string").alias("_v"))
    both = ev.unionByName(ver).withColumn(b, time_bucket(F.col("_t"), bucket_micros))
    latest = both.groupBy("_k", b).agg(
        F.max(F.when(F.col("_tag") == 0, F.struct(F.col("_t").alias("t"), F.col("_v").alias("v")))).alias("_last"))
    earlier = Window.partitionBy("_k").orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carry = latest.select(F.col("_k").alias("_ck"), F.col(b).alias("_cb"),
                          F.max("_last").over(earlier).getField("v").alias("_carry"))
    inside = Window.partitionBy("_k", b).orderBy("_t", "_tag", "_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    current = both.withColumn("_cur", F.last("_v", ignorenulls=True).over(inside)).where(F.col("_tag") == 1)
    joined = current.join(carry, (F.col("_k") == F.col("_ck")) & F.col(b).eqNullSafe(F.col("_cb")), "left")
    return joined.select("_ev.*", F.coalesce("_cur", "_carry", F.lit(default)).alias(out))


def trade_enrichment(trades: DataFrame, customers: DataFrame) -> DataFrame:
    """Each distinct trade with the customer information valid at its time."""
    return asof_enrich(trades.dropDuplicates(), customers.dropDuplicates(), "customer_id", "ts",
                       "customer_info", "No customer info available")


TRIP_FIELDS = ["taxi_id", "driver_id", "start_time", "passenger_cnt", "start_lon", "start_lat", "end_lon", "end_lat"]
FARE_FIELDS = ["taxi_id", "driver_id", "start_time", "payment_type", "tip", "tolls", "total_fare"]


def ride_ledger(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """Every ride once, with its start, end, duration and fare, and flags for what is missing.

    The earliest START row, END row and fare of a ride count. All three are picked by one
    aggregate over both tables, so rows are reduced before the only shuffle. Trip details
    come from the START row, else from the END row; taxi, driver and start time else from the fare.
    """
    def earliest(time: str, fields: list[str]):
        return F.struct(F.col(time).isNull().alias("late"), F.col(time).alias("at"), F.struct(*fields).alias("row"))

    events = rides.select("ride_id", F.when(F.col("is_start"), earliest("start_time", TRIP_FIELDS)).alias("_start"),
                          F.when(~F.col("is_start"), earliest("end_time", TRIP_FIELDS)).alias("_end"))
    paid = fares.select("ride_id", earliest("start_time", FARE_FIELDS).alias("_fare"))
    found = events.unionByName(paid, allowMissingColumns=True).groupBy("ride_id").agg(
        *[F.min(c).alias(c) for c in ("_start", "_end", "_fare")])
    has = {c: F.col(f"_{c}").isNotNull() for c in ("start", "end", "fare")}

    def detail(name: str):
        value = F.when(has["start"], F.col(f"_start.row.{name}")).when(has["end"], F.col(f"_end.row.{name}"))
        return (value.otherwise(F.col(f"_fare.row.{name}")) if name in FARE_FIELDS else value).alias(name)

    rows = found.select("ride_id", *[detail(c) for c in TRIP_FIELDS], F.col("_end.at").alias("end_time"),
                        *[F.col(f"_fare.row.{c}").alias(c) for c in FARE_FIELDS[3:]],
                        *[flag.alias(f"has_{c}") for c, flag in has.items()])
    minutes = (F.unix_micros("end_time") - F.unix_micros("start_time")) / F.lit(60_000_000.0)
    return rows.select("ride_id", "taxi_id", "driver_id", "start_time", "end_time", minutes.alias("minutes"), *TRIP_FIELDS[4:],
                       "passenger_cnt", *FARE_FIELDS[3:], "has_start", "has_end", "has_fare")
