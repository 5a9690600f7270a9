"""Call signalling analytics: deduplication, post-dial-delay (PDD) statistics per window
and dimension set, quantile sketches, reporting windows and exports.

Call events carry ``event_time, logged_event_time`` (epoch ms), ``event_id, route_id,
event_type``, a nested ``signaling_event`` (name, event_type, pdd.pdd, call_state.state)
and ``event_dimensions`` (country, direction, carrier, route).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.metrics import (
    DIMENSIONS,
    call_state_code,
    dimension_hash,
    event_window,
    interval_label,
    round_metric,
)
from ..functions.timeutil import utc_date_of_millis
from ..session import cut_lineage
from .quantiles import exact_quantiles

CALL_COLUMNS = ["event_time", "logged_event_time", "event_id", "route_id", "event_type", "signaling_event", "event_dimensions"]
QUANTILES = (("min", 0.0), ("p25", 0.25), ("median", 0.5), ("p75", 0.75), ("p90", 0.9), ("p95", 0.95), ("p99", 0.99), ("max", 1.0))
SPLITS = (-2.0, -1.0, 0.0, 1.0, 2.0)


def dedupe_call_events(events: DataFrame, state_keys: Sequence[str] = ("event_id", "event_time"),
                       keys: Sequence[str] = ("event_id",)) -> DataFrame:
    """Drop redelivered copies, keeping the one logged first (null log times last).

    Call-state events are keyed by ``state_keys`` so distinct transitions sharing an id
    survive; other events by ``keys``. Events without an id are all kept. The choice is an
    aggregate per key, so copies are reduced before the shuffle.
    """
    is_state = F.coalesce(F.col("signaling_event.event_type") == "call_state", F.lit(False))
    key_cols = []
    for k in sorted(set(state_keys) | set(keys)):
        in_state, in_other = k in state_keys, k in keys
        if in_state and in_other:
            key_cols.append(F.col(k).alias(f"_k_{k}"))
        elif in_state:
            key_cols.append(F.when(is_state, F.col(k)).alias(f"_k_{k}"))
        else:
            key_cols.append(F.when(~is_state, F.col(k)).alias(f"_k_{k}"))
    has_id = F.col("event_id").isNotNull()
    keyed = events.where(has_id).select(is_state.alias("_state"), *key_cols, *CALL_COLUMNS)
    pick = F.min(F.struct(F.col("logged_event_time").isNull().alias("_late"), F.col("logged_event_time").alias("_t"),
                          F.struct(*CALL_COLUMNS).alias("row")))
    kept = keyed.groupBy("_state", *[c for c in keyed.columns if c.startswith("_k_")]).agg(pick.alias("_best"))
    kept = kept.select("_best.row.*")
    return kept.unionByName(events.where(~has_id).select(*CALL_COLUMNS))


def pdd_samples(events: DataFrame, extra: Sequence[str] = (), keep_without_id: bool = False) -> DataFrame:
    """Post-dial-delay samples: pdd events with a value, one per event id, flattened. Events without an
    id count as one, or with ``keep_without_id`` each.

    On a stream the caller deduplicates within the watermark instead (``extra`` passes the
    event-time column through)."""
    pdd = events.where((F.col("signaling_event.event_type") == "pdd") & F.col("signaling_event.pdd.pdd").isNotNull())
    pdd = pdd.select(
        "event_id", "event_time", "route_id", *extra,
        F.col("signaling_event.pdd.pdd").cast("double").alias("pdd"),
        *[F.col(f"event_dimensions.{d}").alias(d) for d in DIMENSIONS],
    )
    if events.isStreaming:
        return pdd
    without = pdd.where("event_id IS NULL")
    pdd = (pdd.where("event_id IS NOT NULL") if keep_without_id else pdd).dropDuplicates(["event_id"])
    return pdd.union(without) if keep_without_id else pdd


def exact_quantile(column: str, q: float) -> Column:
    """The smallest value v with at least ceil(q*n) values <= v (the minimum for q = 0)."""
    return F.expr(f"percentile_disc({q!r}) WITHIN GROUP (ORDER BY `{column}`)")


def quantile_columns(column: str = "pdd", rounded: bool = True) -> list[Column]:
    out = []
    for name, q in QUANTILES:
        c = F.min(column) if q == 0 else F.max(column) if q == 1 else exact_quantile(column, q)
        out.append((round_metric(c) if rounded else c).alias(name))
    return out


def moment_columns(column: str = "pdd") -> list[Column]:
    """Mean, sample variance (n - 1) and its square root; 0 for a single sample. Rounded."""
    x = F.col(column)
    return [
        round_metric(F.avg(x)).alias("mean"),
        round_metric(F.coalesce(F.var_samp(x), F.lit(0.0))).alias("variance"),
        round_metric(F.coalesce(F.stddev_samp(x), F.lit(0.0))).alias("sd"),
    ]


def split_histogram_columns(column: str = "pdd", splits: Sequence[float] = SPLITS) -> list[Column]:
    """Counts (as doubles) in (-inf, s1), [s1, s2), ..., [sk, inf), one pass."""
    x = F.col(column)
    edges = [None, *splits, None]
    cols = []
    for i in range(len(splits) + 1):
        lo, hi = edges[i], edges[i + 1]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (x >= F.lit(lo))
        if hi is not None:
            cond = cond & (x < F.lit(hi))
        cols.append(F.count_if(cond).cast("double").alias(f"bin{i + 1}"))
    return cols


def with_day(samples: DataFrame) -> DataFrame:
    return samples.withColumn("day", utc_date_of_millis("event_time"))


def with_quantiles(samples: DataFrame, keys: Sequence[str], others: Sequence[Column], column: str = "pdd") -> DataFrame:
    """One row per ``keys`` with the aggregates ``others`` and the rounded quantiles of ``column``."""
    found = exact_quantiles(samples, keys, column, QUANTILES, others)
    return found.withColumns({name: round_metric(name) for name, _ in QUANTILES})


def pdd_quantiles(events: DataFrame) -> DataFrame:
    """Exact rounded quantiles of PDD per route and UTC day."""
    s = cut_lineage(with_day(pdd_samples(events)).select("route_id", "day", "pdd"))
    return with_quantiles(s, ["route_id", "day"], [F.count(F.lit(1)).alias("samples")])


def pdd_moments(events: DataFrame) -> DataFrame:
    """Exact mean, sample variance and standard deviation of PDD per route and UTC day."""
    s = with_day(pdd_samples(events))
    out = s.groupBy("route_id", "day").agg(F.count(F.lit(1)).alias("samples"), *moment_columns())
    return out.select("route_id", "day", "samples", "mean", "variance", "sd")


def pdd_split_histogram(events: DataFrame, splits: Sequence[float] = SPLITS) -> DataFrame:
    """PDD counts between split points per route and UTC day."""
    s = with_day(pdd_samples(events))
    return s.groupBy("route_id", "day").agg(*split_histogram_columns("pdd", splits))


def call_metrics(events: DataFrame, window_minutes: int = 5, splits: Sequence[float] = SPLITS,
                 event_ts: str | None = None) -> DataFrame:
    """PDD metrics per reporting window and dimension set: sample count, rounded quantiles
    and moments, split-point histogram, dimensions and their hash key.

    On a stream pass ``event_ts``, a watermarked timestamp column: the state of a window is dropped once
    the watermark passes it, or the end of its hour if the interval doesn't divide one.
    """
    start, end = event_window("event_time", window_minutes)
    keys = ["window_start", "window_end", *DIMENSIONS]
    others = [F.count(F.lit(1)).cast("int").alias("samples"), *moment_columns(), *split_histogram_columns("pdd", splits)]
    if event_ts:
        s = pdd_samples(events, extra=(event_ts,)).withColumn("window_start", start).withColumn("window_end", end)
        span = window_minutes if window_minutes > 60 or 60 % window_minutes == 0 else 60
        agg = s.groupBy(F.window(event_ts, f"{span} minutes"), *keys).agg(*quantile_columns(), *others)
    else:
        s = pdd_samples(events, keep_without_id=True).withColumn("window_start", start).withColumn("window_end", end)
        s = cut_lineage(s.select(*keys, "pdd"))
        agg = with_quantiles(s, keys, others)
    stat_names = [n for n, _ in QUANTILES] + ["mean", "sd", "variance"]
    return agg.select(
        F.lit("pdd").alias("metric"),
        "window_start",
        "window_end",
        F.lit(interval_label(window_minutes)).alias("window_interval"),
        "samples",
        F.struct(*stat_names).alias("stats"),
        F.struct(*[f"bin{i + 1}" for i in range(len(splits) + 1)]).alias("histogram"),
        F.struct(*DIMENSIONS).alias("dimensions"),
        dimension_hash(*DIMENSIONS).alias("dimension_hash"),
    )


def pdd_sketches(events: DataFrame, window_minutes: int = 5, k: int = 512) -> DataFrame:
    """A mergeable KLL quantile sketch of PDD per window and dimension set."""
    s = pdd_samples(events)
    start, _ = event_window("event_time", window_minutes)
    return sketch_by_group(s.withColumn("window_start", start), ["window_start", *DIMENSIONS], "pdd", k)


def merge_pdd_sketches(sketches: DataFrame, keys: Sequence[str] = ("country", "carrier"),
                       quantiles=(("median", 0.5), ("p90", 0.9), ("p99", 0.99))) -> DataFrame:
    """Roll stored sketches up to UTC days per ``keys`` and read quantiles from the merged sketch."""
    merged = sketches.withColumn("day", utc_date_of_millis("window_start")).groupBy("day", *keys).agg(
        F.sum("samples").alias("samples"), F.kll_merge_agg_double("sketch").alias("_sk")
    )
    return merged.select("day", *keys, "samples",
                         *[F.kll_sketch_get_quantile_double("_sk", F.lit(q)).alias(n) for n, q in quantiles])


def event_window_labels(events: DataFrame, minutes: int = 5) -> DataFrame:
    """Each event with its UTC reporting window and interval label."""
    start, end = event_window("event_time", minutes)
    return events.where(F.col("event_time").isNotNull()).select(
        "event_id", "event_time", start.alias("window_start"), end.alias("window_end"),
        F.lit(interval_label(minutes)).alias("window_interval"),
    )


def dimension_keys(events: DataFrame) -> DataFrame:
    """Every distinct dimension set with its hash key and number of events."""
    dims = events.where(F.col("event_dimensions").isNotNull()).select(
        *[F.col(f"event_dimensions.{d}").alias(d) for d in DIMENSIONS])
    counts = dims.groupBy(*DIMENSIONS).agg(F.count(F.lit(1)).alias("events"))
    return counts.select(*DIMENSIONS, dimension_hash(*DIMENSIONS).alias("dimension_hash"), "events")


def call_state_summary(events: DataFrame) -> DataFrame:
    """Call-state transitions per state (distinct rows), with the state's numeric code."""
    states = events.where(F.col("signaling_event.event_type") == "call_state").dropDuplicates()
    counts = states.groupBy(F.col("signaling_event.call_state.state").alias("state")).agg(
        F.count(F.lit(1)).alias("events"))
    return counts.select("state", call_state_code("state").cast("int").alias("code"), "events")


def call_events_to_json(events: DataFrame) -> DataFrame:
    """One JSON object per event; nested structs as objects, null fields omitted."""
    return events.select("event_id", F.to_json(F.struct(*CALL_COLUMNS)).alias("json"))


def sketch_by_group(df: DataFrame, keys: Sequence[str], column: str, k: int = 512) -> DataFrame:
    """A storable, mergeable KLL quantile sketch of ``column`` per group, with the exact count."""
    return df.groupBy(*keys).agg(F.count(column).alias("samples"),
                                 F.kll_sketch_agg_double(F.col(column).cast("double"), F.lit(k)).alias("sketch"))


def pdd_trends(events: DataFrame) -> DataFrame:
    """How the delay of every dimension set changes from day to day: the least-squares slope, in
    seconds a day, through the daily means. A set with samples on one day only has no slope."""
    samples = with_day(pdd_samples(events.where(F.col("event_time").isNotNull()), keep_without_id=True))
    days = samples.groupBy(*DIMENSIONS, "day").agg(F.count(F.lit(1)).alias("_n"), F.sum("pdd").alias("_sum"))
    slope = F.regr_slope(F.col("_sum") / F.col("_n"), F.unix_date("day").cast("double"))
    return days.groupBy(*DIMENSIONS).agg(
        F.sum("_n").alias("samples"), F.count(F.lit(1)).alias("days"), F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        (F.sum("_sum") / F.sum("_n")).alias("mean"), F.when(F.count(F.lit(1)) > 1, slope).alias("trend"))


def call_records(events: DataFrame) -> DataFrame:
    """One record per call from its state events: dimensions, start and end, states in order, outcome, ringing and talking time.

    Copies that agree in time and state count once. Dimensions are those of the call's earliest event.
    """
    state = F.col("signaling_event.call_state.state")
    states = events.where((F.col("signaling_event.event_type") == "call_state") & F.col("event_id").isNotNull() & F.col("event_time").isNotNull() & state.isNotNull())
    dims = [F.col(f"event_dimensions.{d}") for d in DIMENSIONS]
    # A flag before each dimension puts nulls last among events of the same time.
    ranked = [part for d, name in zip(dims, DIMENSIONS) for part in (d.isNull().alias(f"no_{name}"), d.alias(name))]
    calls = states.groupBy("event_id").agg(
        F.min(F.struct("event_time", *ranked)).alias("_first"), F.max("event_time").alias("ended"),
        F.sort_array(F.collect_set(F.struct("event_time", state.alias("state")))).alias("_states"),
        F.min(F.when(state == "answered", F.col("event_time"))).alias("_answered"))
    return calls.select(
        "event_id", *(F.col(f"_first.{d}").alias(d) for d in DIMENSIONS), F.col("_first.event_time").alias("started"), "ended",
        F.col("_states.state").alias("states"), F.element_at("_states.state", -1).alias("outcome"),
        (F.col("_answered") - F.col("_first.event_time")).alias("ring_ms"), (F.col("ended") - F.col("_answered")).alias("talk_ms"))
