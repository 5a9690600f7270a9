"""Running totals per key that stay spread out when one key holds a large share of the rows.

A plain running window partitioned by key puts every row of a hot key into one task. Here
each key's timeline is cut into time buckets (one minute by default): totals per
(key, bucket) are prefixed per key, and the running window only spans one bucket of one
key. A task therefore holds at most one key-minute of rows, and the carried table holds at
most one row per key and minute of the time span.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MINUTE_MICROS = 60_000_000


def time_bucket(ts: Column, bucket_micros: int = MINUTE_MICROS) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(bucket_micros))


def cumulative_sum(df: DataFrame, keys: list[str], order: str, value: str, out: str,
                   bucket_micros: int = MINUTE_MICROS) -> DataFrame:
    """Add ``out`` = sum of ``value`` over rows of the same key with ``order`` at or before this row's.

    Rows with equal ``order`` must be pre-aggregated (one row per key and order value).
    """
    b = "_bucket"
    with_bucket = df.withColumn(b, time_bucket(F.col(order), bucket_micros))
    totals = with_bucket.groupBy(*keys, b).agg(F.sum(value).alias("_bt"))
    earlier = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*keys, b, F.coalesce(F.sum("_bt").over(earlier), F.lit(0)).alias("_carry"))
    running = Window.partitionBy(*keys, b).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = with_bucket.withColumn("_run", F.sum(value).over(running))
    joined = inside.join(carry, [*keys, b])
    return joined.withColumn(out, F.col("_carry") + F.col("_run")).drop(b, "_carry", "_run")


def running_count(df: DataFrame, key: str, ts: str, bucket_micros: int = MINUTE_MICROS) -> DataFrame:
    """One row per distinct (key, ts): ``n`` = rows of that key at or before ``ts``.

    Rows with a null key or time are ignored. Rows are first counted per (key, ts), so only
    distinct times reach the window.
    """
    per_time = df.where(F.col(key).isNotNull() & F.col(ts).isNotNull()).groupBy(key, ts).agg(
        F.count(F.lit(1)).alias("_c")
    )
    return cumulative_sum(per_time, [key], ts, "_c", "n", bucket_micros).select(key, ts, "n")


_AGGS = {"sum": F.sum, "min": F.min, "max": F.max}


def _combine(kind: str, carry: Column, run: Column) -> Column:
    if kind == "sum":
        return F.coalesce(carry, F.lit(0)) + F.coalesce(run, F.lit(0))
    return F.least(carry, run) if kind == "min" else F.greatest(carry, run)


def running_aggregates(df: DataFrame, keys: list[str], order: list[str], specs: list[tuple[str, str, str]],
                       ts: str, bucket_micros: int = MINUTE_MICROS, include_current: bool = True) -> DataFrame:
    """Add running aggregates over rows of the same key up to and including each row in
    ``order`` (only the rows before it with ``include_current=False``); ``specs`` are
    (output, kind, column) with kind 'sum', 'min' or 'max'.

    ``ts`` (a timestamp that ``order`` starts with) cuts each key into time buckets; the
    running window spans one bucket and earlier buckets arrive through a carried total.
    Null keys form their own group.
    """
    b = "_bucket"
    with_bucket = df.withColumn(b, time_bucket(F.col(ts), bucket_micros))
    totals = with_bucket.groupBy(*keys, b).agg(*[_AGGS[k](c).alias(f"_t_{o}") for o, k, c in specs])
    earlier = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*[F.col(k).alias(f"_ck_{k}") for k in keys], F.col(b).alias("_cb"),
                          *[_AGGS[k](f"_t_{o}").over(earlier).alias(f"_c_{o}") for o, k, _ in specs])
    last = Window.currentRow if include_current else -1
    running = Window.partitionBy(*keys, b).orderBy(*order).rowsBetween(Window.unboundedPreceding, last)
    inside = with_bucket.select("*", *[_AGGS[k](c).over(running).alias(f"_r_{o}") for o, k, c in specs])
    cond = F.col(b).eqNullSafe(F.col("_cb"))
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_ck_{k}"))
    joined = inside.join(carry, cond)
    out = joined.select(*df.columns, *[_combine(k, F.col(f"_c_{o}"), F.col(f"_r_{o}")).alias(o) for o, k, _ in specs])
    return out
