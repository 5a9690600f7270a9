"""Event patterns over keyed, time-ordered measurements: thresholds, rising runs and alerts.

Measurements carry ``id, data, event_time, priority``. The rising-run rules look at
adjacent events of one id after filtering by priority; matches never share events and are
chosen greedily in time order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .prefix import running_aggregates

PRIORITIES = ("LOW", "NORMAL", "HIGH")
#: Events of one id whose runs are picked in one pass.
STRETCH = 1024
MEASURE_COLUMNS = ["id", "data", "priority", "event_time"]


def split_by_priority(measures: DataFrame, priorities=PRIORITIES) -> DataFrame:
    """Rows whose priority is one of the known ones, tagged with ``stream`` = priority."""
    return measures.where(F.col("priority").isin(list(priorities))).withColumn("stream", F.col("priority"))


def priority_stream(measures: DataFrame, priority: str) -> DataFrame:
    """One of the split streams."""
    return measures.where(F.col("priority") == priority)


def threshold_alerts(measures: DataFrame, min_value: float = 50.0, priority: str = "HIGH") -> DataFrame:
    """A warning for every distinct ``priority`` row with ``data >= min_value``."""
    rows = measures.dropDuplicates().where((F.col("priority") == priority) & (F.col("data") >= min_value))
    return rows.select(*MEASURE_COLUMNS)


def rising_run_alerts(measures: DataFrame, priority: str, run_length: int, first_min: float,
                      within_seconds: float = 10.0) -> DataFrame:
    """Warn on runs of ``run_length`` adjacent ``priority`` events of one id that rise strictly,
    start at ``data >= first_min`` and span strictly less than ``within_seconds``; emit the last
    event of each run.

    Events of an id are ordered by (event_time, data) after keeping only ``priority`` rows
    and numbered per id with counts carried per (id, minute), so a busy sensor is spread over
    its minutes. Each event then meets the next ``run_length - 1`` events through a group of at
    most ``run_length`` rows keyed by (id, position). Of runs that share events, ``first_disjoint_runs`` takes
    the first.
    """
    rows = measures.dropDuplicates().where(F.col("priority") == priority).select("id", "data", "event_time")
    rows = rows.withColumn("_one", F.lit(1))
    numbered = running_aggregates(rows, ["id"], ["event_time", "data"], [("_idx", "sum", "_one")], "event_time")
    offsets = F.array(*[F.lit(k) for k in range(run_length)])
    spread = numbered.select("id", F.explode(offsets).alias("_k"), "_idx", "data", "event_time").select(
        "id", (F.col("_idx") - F.col("_k")).alias("_anchor"),
        F.struct(F.col("_k").alias("k"), F.col("data").alias("data"), F.col("event_time").alias("t")).alias("_e"))
    runs = spread.groupBy("id", "_anchor").agg(F.sort_array(F.collect_list("_e")).alias("_run"))
    runs = runs.where((F.size("_run") == run_length) & (F.get(F.col("_run"), 0).getField("k") == 0))
    ev = [F.get(F.col("_run"), k) for k in range(run_length)]
    cond = ev[0].getField("data") >= F.lit(first_min)
    for a, b in zip(ev, ev[1:]):
        cond = cond & (b.getField("data") > a.getField("data"))
    span = F.unix_micros(ev[-1].getField("t")) - F.unix_micros(ev[0].getField("t"))
    cond = cond & (span < F.lit(int(within_seconds * 1_000_000)))
    cands = runs.where(F.coalesce(cond, F.lit(False))).select(
        "id", F.col("_anchor").alias("idx"), ev[0].getField("t").alias("_t0"),
        ev[-1].getField("data").alias("data"), ev[-1].getField("t").alias("event_time"))
    picks = first_disjoint_runs(cands, run_length)
    return picks.select("id", "data", F.lit(priority).alias("priority"), "event_time")


def first_disjoint_runs(runs: DataFrame, length: int) -> DataFrame:
    """Runs ``(id, idx, data, event_time)`` of ``length`` events, taken greedily per id in the order of their first
    event's number ``idx``: those that share an event with an earlier pick are left out.

    Numbers are cut into stretches of ``STRETCH``. What a stretch hands on is only how many of the next events are
    taken, which depends on how many of its own were taken before: a short table per stretch. Chaining these tables
    tells where each stretch begins, and all stretches then pick their runs side by side.
    """
    taken = lambda items, start: F.aggregate(items, start, lambda free, run: F.when(run["at"] >= free, run["at"] + length).otherwise(free))
    at = F.pmod("idx", F.lit(STRETCH)).cast("int").alias("at")
    stretches = runs.groupBy("id", F.floor(F.col("idx") / STRETCH).alias("stretch")).agg(
        F.sort_array(F.collect_list(F.struct(at, "data", "event_time"))).alias("runs"))
    hands_on = F.array(*(F.greatest(taken("runs", F.lit(start)) - STRETCH, F.lit(0)) for start in range(length)))
    tables = stretches.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("stretch", hands_on.alias("next")))).alias("tables"))

    def follow(done: Column, table: Column) -> Column:
        start = F.when(table["stretch"] == done["stretch"] + 1, done["next"]).otherwise(F.lit(0))
        return F.struct(table["stretch"].alias("stretch"), F.get(table["next"], start).alias("next"),
                        F.array_append(done["starts"], F.struct(table["stretch"].alias("stretch"), start.alias("start"))).alias("starts"))

    begin = F.struct(F.lit(-2).cast("long").alias("stretch"), F.lit(0).alias("next"), F.array().cast("array<struct<stretch:bigint,start:int>>").alias("starts"))
    starts = tables.select(F.col("id").alias("_id"), F.inline(F.aggregate("tables", begin, follow)["starts"])).withColumnRenamed("stretch", "_stretch")
    placed = stretches.join(starts, F.col("id").eqNullSafe(F.col("_id")) & (F.col("stretch") == F.col("_stretch")))

    def pick(done: Column, run: Column) -> Column:
        return F.when(run["at"] >= done["free"], F.struct((run["at"] + length).alias("free"), F.array_append(done["picks"], run).alias("picks"))).otherwise(done)

    none = F.struct(F.col("start").alias("free"), F.array().cast(stretches.schema["runs"].dataType).alias("picks"))
    return placed.select("id", "stretch", F.inline(F.aggregate("runs", none, pick)["picks"])).select(
        "id", (F.col("stretch") * STRETCH + F.col("at")).alias("idx"), "data", "event_time")


def rising_pair_alerts(measures: DataFrame, first_min: float = 55.0, within_seconds: float = 10.0) -> DataFrame:
    """Two adjacent NORMAL events rising from at least ``first_min``; emits the second."""
    return rising_run_alerts(measures, "NORMAL", 2, first_min, within_seconds)


def rising_triple_alerts(measures: DataFrame, first_min: float = 45.0, within_seconds: float = 10.0) -> DataFrame:
    """Three adjacent LOW events rising strictly from at least ``first_min``; emits the third."""
    return rising_run_alerts(measures, "LOW", 3, first_min, within_seconds)


def measure_warnings(measures: DataFrame) -> DataFrame:
    """The bag union of threshold, rising-pair and rising-triple warnings."""
    distinct = measures.dropDuplicates()
    return (
        threshold_alerts(distinct)
        .unionByName(rising_pair_alerts(distinct))
        .unionByName(rising_triple_alerts(distinct))
    )


def session_sum(rows: DataFrame, key: str, value: str, ts: str, gap: str, factor: float = 1.0) -> DataFrame:
    """Sessions per key: an event starts a session when the key's previous event is ``gap`` or
    more earlier; a session ends ``gap`` after its last event. Sums ``value * factor``.

    The previous event time and the running session number are carried per (key, minute),
    so a key with a large share of the events is split over its minutes rather than sorted
    in one task as a session operator would.
    """
    gap_us = F.expr(f"INTERVAL {gap}")
    base = rows.where(F.col(key).isNotNull() & F.col(ts).isNotNull()).select(key, ts, value)
    base = base.withColumn("_t", F.col(ts))
    prev = running_aggregates(base, [key], [ts], [("_prev", "max", "_t")], ts, include_current=False)
    starts = prev.withColumn("_start", F.when(F.col("_prev").isNull() | (F.col(ts) >= F.col("_prev") + gap_us), 1)
                             .otherwise(0).cast("long"))
    # Among events at one time the session start comes first.
    starts = starts.withColumn("_later", 1 - F.col("_start"))
    numbered = running_aggregates(starts, [key], [ts, "_later"], [("_session", "sum", "_start")], ts)
    sums = numbered.groupBy(key, "_session").agg(
        F.min(ts).alias("window_start"), F.max(ts).alias("_last"),
        F.sum(F.col(value) * F.lit(factor)).alias("total"))
    return sums.select(key, "window_start", (F.col("_last") + gap_us).alias("window_end"), "total")


def keyed_window_sum(measures: DataFrame, kind: str = "tumbling", size: str = "1 minute", slide: str | None = None,
                     gap: str | None = None, factor: float = 2.0, key: str = "id", value: str = "data",
                     ts: str = "event_time") -> DataFrame:
    """Multiply values by ``factor`` and sum per key under a tumbling, sliding or session window."""
    if kind == "session":
        if measures.isStreaming:
            w = F.session_window(ts, gap or size)
        else:
            return session_sum(measures, key, value, ts, gap or size, factor)
    elif kind == "tumbling":
        w = F.window(ts, size)
    elif kind == "sliding":
        w = F.window(ts, size, slide or size)
    else:
        raise ValueError(f"unknown window kind {kind!r}")
    sums = measures.groupBy(key, w.alias("w")).agg(F.sum(F.col(value) * F.lit(factor)).alias("total"))
    return sums.select(key, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "total")
