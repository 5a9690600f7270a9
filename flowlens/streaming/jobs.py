"""Streaming forms of the jobs. Each function takes streaming DataFrames (see
``streaming.sources``) and returns a streaming DataFrame or a started query.

Batch and streaming share the operators; only watermarks, output modes and stateful
steps differ here.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from ..operators import calls as C
from ..operators import mail as M
from ..operators import rides as R
from ..operators import telemetry as T
from ..operators.joins import FARE_SIDE, RIDE_SIDE
from ..sources.cars import decode_car_messages
from ..sources.protobuf import encode_metric_aggregations
from ..sources.rejects import rejected_payloads
from ..sources.trips import valid_trips
from .ordered_state import process_in_event_time_order
from .sinks import SinkSpec, write_fanout, write_topic
from .timed_state import monitor_shifts, pair_streams

RIDE_DISORDER = "60 seconds"


def ride_stream_with_event_time(rides: DataFrame, delay: str = RIDE_DISORDER) -> DataFrame:
    """Ride events with ``event_time`` and a watermark allowing ``delay`` of disorder."""
    return rides.withColumn("event_time", R.event_time()).withWatermark("event_time", delay)


def ride_cleansing_to_topic(rides: DataFrame, checkpoint: str, topic: str = "cleansed-rides", **sink) -> object:
    """Cleanse a ride stream and publish kept events as JSON, keyed by ride id."""
    kept = R.cleanse_rides(ride_stream_with_event_time(rides))
    payload = kept.select("ride_id", F.to_json(F.struct(*R.RIDE_COLUMNS)).alias("value"))
    return write_topic(payload, topic, checkpoint, key="ride_id", value="value", **sink)


def popular_places_stream(rides: DataFrame, threshold: int = 20) -> DataFrame:
    """Popular places on a stream: each window once, after the watermark passes its end."""
    return R.popular_places(rides, threshold, watermark=RIDE_DISORDER)


def hourly_tips_stream(fares: DataFrame) -> DataFrame:
    """Hourly tips on a fare stream, each hour once after it closes."""
    return R.hourly_tips(fares, watermark=RIDE_DISORDER)


def area_hourly_average_stream(trip_lines: DataFrame) -> DataFrame:
    """Hourly means per drop-off cell on a stream of trip lines, drop-off time ascending."""
    return R.area_hourly_average(valid_trips(trip_lines), watermark="0 seconds")


def area_hour_of_day_average_stream(trip_lines: DataFrame) -> DataFrame:
    """Mean total per drop-off cell and hour of day on a stream of trip lines, for update mode: every
    trigger returns the means that it changed. State is bounded by the number of cells times 24."""
    return R.area_hour_of_day_average(valid_trips(trip_lines))


def word_count_query(lines: DataFrame, query_name: str, mode: str = "complete"):
    """Running word counts of a text stream into an in-memory table, complete or update mode."""
    counts = M.word_count(lines, "value")
    return counts.writeStream.format("memory").queryName(query_name).outputMode(mode).start()


def decoded_cars(messages: DataFrame) -> DataFrame:
    """Well-formed car events of a topic stream."""
    decoded = decode_car_messages(messages, keep=("topic", "partition", "offset", "value", "timestamp"))
    return decoded.where(F.col("error").isNull())


def fast_vehicles_stream(messages: DataFrame, speed: float = 70, acceleration: float = 10) -> DataFrame:
    """Cars whose top speed and mean acceleration so far are above the limits, for complete mode: every
    trigger returns the whole list, so a car leaves it once its mean drops."""
    return T.fast_vehicles(decoded_cars(messages), speed, acceleration)


def average_speed_stream(messages: DataFrame) -> DataFrame:
    """Running mean speed per car, for update mode: every trigger returns the cars heard of since the last one."""
    return T.average_speed(decoded_cars(messages))


def fast_cars_to_topic(messages: DataFrame, checkpoint: str, topic: str = "fast-cars", min_speed: float = 70,
                       continuous: str | None = "1 second", **sink):
    """Low-latency filter: records faster than ``min_speed`` go to a topic keyed by car id.

    A map-and-filter plan, so a continuous trigger can run it record by record where the
    sink supports it (Kafka); otherwise micro-batches are used.
    """
    fast = T.fast_cars(decoded_cars(messages), min_speed).select(
        "car_id", F.col("value").cast("string").alias("value"))
    trigger = {"continuous": continuous} if continuous and sink.get("bootstrap_servers") else None
    return write_topic(fast, topic, checkpoint, key="car_id", value="value", trigger=trigger, **sink)


def car_speed_windows_fanout(messages: DataFrame, console_checkpoint: str, topic_checkpoint: str,
                             topic_folder: str | None = None, bootstrap_servers: str | None = None,
                             topic: str = "car-speeds", size: str = "4 seconds", delay: str = "3 seconds"):
    """Windowed mean speed sent to the console (update mode, 1 s trigger) and to a topic
    (10 s trigger), each query with its own checkpoint."""
    windows = T.speed_windows(decoded_cars(messages), size, watermark=delay)
    console = SinkSpec("console", console_checkpoint, "update", {"truncate": "false"}, {"processingTime": "1 second"})
    queries = write_fanout(windows, [console])
    payload = windows.select(F.col("car_id"), F.to_json(F.struct("*")).alias("value"))
    mode = "update" if bootstrap_servers else "append"
    queries.append(write_topic(payload, topic, topic_checkpoint, key="car_id", value="value",
                               bootstrap_servers=bootstrap_servers, folder=topic_folder,
                               trigger={"processingTime": "10 seconds"}, output_mode=mode))
    return queries


def speed_processing_time(messages: DataFrame, size: str = "4 seconds", clock=None) -> DataFrame:
    """Windowed mean speed by arrival (processing) time; ``clock`` is an injectable column
    standing in for ``current_timestamp()``."""
    cars = decoded_cars(messages).withColumn("_arrival", clock if clock is not None else F.current_timestamp())
    return T.speed_windows(cars, size, time_col="_arrival")


def hourly_top_driver_stream(fares: DataFrame) -> DataFrame:
    """Per hour, the driver with the largest tip total: a second time-window aggregation over
    the closed hourly totals (chained stateful operators in append mode; ``window_time``
    carries the event time from the first window into the second)."""
    tips = (fares.withWatermark("start_time", RIDE_DISORDER)
            .groupBy(F.window("start_time", "1 hour").alias("w"), "driver_id")
            .agg(F.sum(F.col("tip").cast("double")).alias("tips")))
    key = F.struct(F.col("tips").isNull().alias("missing"), (-F.col("tips")).alias("neg_tips"),
                   F.col("driver_id").alias("driver_id"), F.col("tips").alias("tips"))
    best = tips.groupBy(F.window(F.window_time("w"), "1 hour").alias("_hour")).agg(F.min(key).alias("best"))
    return best.select(F.col("_hour.end").alias("window_end"), F.col("best.driver_id").alias("driver_id"),
                       F.col("best.tips").alias("tips"))


def late_car_speed_windows(messages: DataFrame, size: str = "4 seconds", delay: str = "3 seconds") -> DataFrame:
    """Windowed mean speed that leaves out readings behind the watermark. Count them with
    a ``LateRowLog``."""
    return T.speed_windows(decoded_cars(messages), size, watermark=delay)


class LateRowLog(StreamingQueryListener):
    """Writes down how many rows each batch of the session's queries dropped as late.

    Add it with ``spark.streams.addListener``. Every batch with such rows has a folder of its own below ``folder``, so a
    batch that is run again after a restart counts once.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        late = sum(operator.numRowsDroppedByWatermark for operator in progress.stateOperators)
        if late:
            self.spark.range(1).select(F.lit(late).cast("long").alias("late")).write.mode("overwrite").parquet(
                f"{self.folder}/query={progress.id}/batch={progress.batchId}")


def late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """``query, late``: the rows that each query dropped as late, over all its runs."""
    return spark.read.schema("late long, query string, batch long").parquet(folder).groupBy("query").agg(F.sum("late").alias("late"))


def dedupe_call_events_stream(events: DataFrame, delay: str = "10 minutes", keep_time: bool = False) -> DataFrame:
    """Redelivered call events dropped while their key is within the watermark delay
    (call-state events keyed by id and time, others by id). Events without an id are all kept.
    ``keep_time`` keeps the watermarked ``_ts`` column for later stateful steps."""
    is_state = F.coalesce(F.col("signaling_event.event_type") == "call_state", F.lit(False))
    keyed = events.withColumn("_ts", F.timestamp_millis("event_time")).withColumn(
        "_key_time", F.when(is_state, F.col("event_time"))).withColumn("_own_key", F.when(F.col("event_id").isNull(), F.uuid()))
    deduped = keyed.withWatermark("_ts", delay).dropDuplicatesWithinWatermark(["event_id", "_key_time", "_own_key"])
    return deduped.drop("_key_time", "_own_key") if keep_time else deduped.drop("_ts", "_key_time", "_own_key")


def call_metrics_stream(events: DataFrame, window_minutes: int = 5, delay: str = "10 minutes") -> DataFrame:
    """PDD metrics per window and dimension set for update-mode output, over events
    deduplicated within a 10-minute watermark."""
    deduped = dedupe_call_events_stream(events, delay, keep_time=True)
    return C.call_metrics(deduped, window_minutes, event_ts="_ts")


def metrics_to_topic(metrics: DataFrame, checkpoint: str, topic: str = "metrics", **sink):
    """Publish metrics as protobuf ``MetricAggregation`` records keyed by dimension hash.
    Kafka takes the updates as they change; the file fallback needs append mode."""
    payload = encode_metric_aggregations(metrics)
    mode = "update" if sink.get("bootstrap_servers") else "append"
    return write_topic(payload, topic, checkpoint, key="dimension_hash", value="payload", output_mode=mode, **sink)


def pair_rides_fares_stream(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """START events with their fares on ride id. A row waits until its partner arrives, however late, and the
    match uses up its state; copies of a paired row are dropped for an hour."""
    starts = rides.where("is_start").select("ride_id", "taxi_id", "driver_id", "start_time", *RIDE_SIDE)
    return pair_streams(starts, fares.select("ride_id", *FARE_SIDE), "ride_id")


def reconcile_rides_fares_stream(rides: DataFrame, fares: DataFrame, tolerance_seconds: float = 0.0,
                                 delay: str = RIDE_DISORDER) -> DataFrame:
    """Watermarked full outer join of START events and fares: pairs are 'matched'; a side still
    alone once the watermark passes its time (plus the tolerance) is emitted as 'ride_only'
    or 'fare_only' and its state is dropped."""
    tol = F.expr(f"INTERVAL {float(tolerance_seconds)} SECONDS")
    r = (rides.where("is_start").withWatermark("start_time", delay).dropDuplicatesWithinWatermark()
         .select(F.col("ride_id").alias("r_id"), F.col("taxi_id").alias("r_taxi"), F.col("driver_id").alias("r_driver"),
                 F.col("start_time").alias("r_start"), "start_lon", "start_lat", "end_lon", "end_lat", "passenger_cnt"))
    f = (fares.withWatermark("start_time", delay).dropDuplicatesWithinWatermark()
         .select(F.col("ride_id").alias("f_id"), F.col("taxi_id").alias("f_taxi"), F.col("driver_id").alias("f_driver"),
                 F.col("start_time").alias("f_start"), *R.FARE_COLUMNS[4:]))
    cond = ((F.col("r_id") == F.col("f_id")) & (F.col("r_start") >= F.col("f_start") - tol)
            & (F.col("r_start") <= F.col("f_start") + tol))
    both = r.join(f, cond, "full_outer")
    status = F.when(F.col("r_id").isNotNull() & F.col("f_id").isNotNull(), "matched").when(
        F.col("r_id").isNotNull(), "ride_only").otherwise("fare_only")
    return both.select(
        F.coalesce("r_id", "f_id").alias("ride_id"), F.coalesce("r_taxi", "f_taxi").alias("taxi_id"),
        F.coalesce("r_driver", "f_driver").alias("driver_id"), F.coalesce("r_start", "f_start").alias("start_time"),
        "start_lon", "start_lat", "end_lon", "end_lat", "passenger_cnt", *R.FARE_COLUMNS[4:], status.alias("status"))


def long_rides_stream(rides: DataFrame, limit_minutes: int = 120, delay: str = RIDE_DISORDER) -> DataFrame:
    """START events with no END within the limit, emitted once the watermark passes
    start + limit (a watermarked left outer interval join)."""
    starts = rides.where("is_start").withWatermark("start_time", delay).alias("s")
    ends = (rides.where(~F.col("is_start")).select(F.col("ride_id").alias("e_id"), F.col("end_time").alias("e_end"))
            .withWatermark("e_end", delay))
    limit = F.expr(f"INTERVAL {int(limit_minutes)} MINUTES")
    cond = ((F.col("ride_id") == F.col("e_id")) & (F.col("e_end") >= F.col("start_time"))
            & (F.col("e_end") < F.col("start_time") + limit))
    joined = starts.join(ends, cond, "left_outer")
    return joined.where(F.col("e_id").isNull()).select(*R.RIDE_COLUMNS)


RUNNING_COUNT_SCHEMA = StructType([StructField("id", LongType()), StructField("event_time", TimestampType()),
                                   StructField("n", LongType())])


def _count_step(key, carry, rows, watermark_us):
    n = carry or 0
    out = []
    i = 0
    while i < len(rows):
        t = rows[i]["event_time"]
        j = i
        while j < len(rows) and rows[j]["event_time"] == t:
            j += 1
        n += j - i
        out.append((key[0], t, n))
        i = j
    return n, out


def running_count_stream(measures: DataFrame, delay: str = "3 seconds") -> DataFrame:
    """Cumulative count per id at each distinct event time, independent of batch boundaries:
    rows are released in time order once the watermark passes them; no timeout on counts."""
    rows = measures.where(F.col("id").isNotNull() & F.col("event_time").isNotNull()).select("id", "event_time")
    return process_in_event_time_order(rows, ["id"], "event_time", delay, ["event_time"], ["event_time"],
                                       _count_step, 0, RUNNING_COUNT_SCHEMA)


WARNING_SCHEMA = StructType([StructField("id", LongType()), StructField("data", DoubleType()),
                             StructField("priority", StringType()), StructField("event_time", TimestampType())])


def _rising_rule(tail, r, run_length, first_min, within_us):
    """Greedy scan of one event: returns (matched, new tail of unconsumed events)."""
    window = tail + [[r["event_time"], r["data"]]]
    if len(window) == run_length:
        vals = [w[1] for w in window]
        if (all(v is not None for v in vals) and vals[0] >= first_min
                and all(a < b for a, b in zip(vals, vals[1:])) and window[-1][0] - window[0][0] < within_us):
            return True, []
    return False, window[-(run_length - 1):]


# Rules of the measurement monitor per priority: run length and first minimum (None: threshold rule).
MONITOR_RULES = {"HIGH": (1, None), "NORMAL": (2, 55.0), "LOW": (3, 45.0)}


def _warning_step(threshold: float, within_us: int):
    def step(key, carry, rows, watermark_us):
        _, priority = key
        run_length, first_min = MONITOR_RULES[priority]
        tail = carry or []
        out = []
        for r in rows:
            if first_min is None:
                if r["data"] is not None and r["data"] >= threshold:
                    out.append((key[0], r["data"], priority, r["event_time"]))
                continue
            matched, tail = _rising_rule(tail, r, run_length, first_min, within_us)
            if matched:
                out.append((key[0], r["data"], priority, r["event_time"]))
        return (tail or None), out
    return step


def measure_warnings_stream(measures: DataFrame, delay: str = "3 seconds", threshold: float = 50.0,
                            within_seconds: float = 10.0) -> DataFrame:
    """The measurement monitor on a stream: the split streams (keyed by id and priority) go
    through one stateful step that applies the threshold rule to HIGH, the rising-pair rule
    to NORMAL and the rising-triple rule to LOW events, each in event-time order; per-key
    pattern state survives restarts."""
    rows = measures.where(F.col("priority").isin(list(MONITOR_RULES))).select("id", "priority", "data", "event_time")
    step = _warning_step(threshold, int(within_seconds * 1_000_000))
    return process_in_event_time_order(rows, ["id", "priority"], "event_time", delay, ["event_time", "data"],
                                       ["event_time", "data"], step, None, WARNING_SCHEMA,
                                       dedupe=["id", "priority", "data", "event_time"])


SEGMENT_SCHEMA = StructType([StructField("car_id", StringType()), StructField("start_time", TimestampType()),
                             StructField("events", IntegerType()), StructField("max_speed", IntegerType()),
                             StructField("erraticness", StringType())])


def _segment_step(key, carry, rows, watermark_us):
    seen_stop, run = (carry or [False, None])
    out = []
    for r in rows:
        if r["speed"] == 0:
            if seen_stop and run is not None:
                start, n, top, s1, s2 = run
                var = max(s2 / n - (s1 / n) ** 2, 0.0)
                sd = math.sqrt(var)
                label = "calm" if sd < 2.5 else "busy" if sd < 5 else "crazy"
                out.append((key[0], start, n, int(top), label))
            seen_stop, run = True, None
        elif seen_stop:
            th = float(r["throttle"])
            if run is None:
                run = [r["ts"], 0, r["speed"], 0.0, 0.0]
            run = [run[0], run[1] + 1, max(run[2], r["speed"]), run[3] + th, run[4] + th * th]
    return [seen_stop, run], out


def driving_segments_stream(car_events: DataFrame, delay: str = "2 seconds") -> DataFrame:
    """Driving segments on a telemetry stream; per-car state is a few numbers, not the run."""
    return process_in_event_time_order(car_events, ["car_id"], "ts", delay, ["ts", "speed", "throttle"],
                                       ["ts", "speed", "throttle"], _segment_step, None, SEGMENT_SCHEMA,
                                       dedupe=["car_id", "ts", "speed", "throttle"])


ENRICHED_SCHEMA = StructType([StructField("ts", TimestampType()), StructField("customer_id", LongType()),
                              StructField("trade_info", StringType()), StructField("customer_info", StringType())])


def _enrich_step(key, carry, rows, watermark_us):
    latest = carry
    out = []
    for r in rows:
        if r["tag"] == 0:
            latest = [r["ts"], r["info"]]
        else:
            out.append((r["ts"], key[0], r["info"], latest[1] if latest else "No customer info available"))
    return latest, out


def trade_enrichment_stream(trades: DataFrame, customers: DataFrame, delay: str = "1 second") -> DataFrame:
    """As-of enrichment on streams: trades wait until the watermark passes them; per customer
    only the latest version older than the watermark is kept."""
    both = trades.select("ts", "customer_id", F.lit(1).alias("tag"), F.col("trade_info").alias("info")).unionByName(
        customers.select("ts", "customer_id", F.lit(0).alias("tag"), F.col("customer_info").alias("info")))
    return process_in_event_time_order(both, ["customer_id"], "ts", delay, ["ts", "tag", "info"],
                                       ["ts", "tag", "info"], _enrich_step, None, ENRICHED_SCHEMA)


def working_time_monitor_stream(trip_lines: DataFrame, delay: str = "0 seconds") -> DataFrame:
    """The work-time monitor on a stream of trip lines in drop-off order. A timer clears a licence's state
    28 hours after its shift start, whether or not it is heard from again."""
    return monitor_shifts(valid_trips(trip_lines).select("license_id", "pickup_time", "dropoff_time", "file", "line_no"), delay)


PREDICTION_SCHEMA = StructType([StructField("ride_id", LongType()), StructField("predicted_minutes", IntegerType())])


def _prediction_step(key, carry, rows, watermark_us):
    n, sx, sy, sxx, sxy, lo, hi = carry or [0, 0.0, 0.0, 0.0, 0.0, None, None]
    out = []
    for r in rows:
        x = r["x"]
        if r["kind"] == 1:
            if x is None:
                continue
            y = (r["end_time"] - r["start_time"]) / 60_000_000
            n, sx, sy, sxx, sxy = n + 1, sx + x, sy + y, sxx + x * x, sxy + x * y
            lo = x if lo is None else min(lo, x)
            hi = x if hi is None else max(hi, x)
        else:
            pred = None
            if lo is not None and hi > lo and x is not None:
                b = (n * sxy - sx * sy) / (n * sxx - sx * sx)
                a = (sy - b * sx) / n
                pred = int(math.floor(a + b * x + 0.5))
            out.append((r["ride_id"], pred))
    return [n, sx, sy, sxx, sxy, lo, hi], out


def travel_time_prediction_stream(rides: DataFrame, delay: str = RIDE_DISORDER) -> DataFrame:
    """Travel-time prediction on a ride stream: one least-squares model per (destination cell,
    sector) kept in keyed state (sums only), trained by END events and queried by START
    events in event-time order."""
    from ..functions.geo import cell_id, great_circle_km, initial_bearing_deg

    clean = R.cleanse_rides(rides)
    feats = clean.select(
        "ride_id", "start_time", "end_time",
        F.when(F.col("is_start"), 0).otherwise(1).alias("kind"),
        F.when(F.col("is_start"), F.col("start_time")).otherwise(F.col("end_time")).alias("t"),
        great_circle_km("start_lon", "start_lat", "end_lon", "end_lat").alias("x"),
        F.floor(initial_bearing_deg("end_lon", "end_lat", "start_lon", "start_lat") / 45).cast("int").alias("sector"),
        cell_id("end_lon", "end_lat").alias("cell"),
    )
    return process_in_event_time_order(feats, ["cell", "sector"], "t", delay,
                                       ["t", "kind", "ride_id", "start_time", "end_time", "x"], ["t", "kind", "ride_id"],
                                       _prediction_step, None, PREDICTION_SCHEMA,
                                       timestamp_columns=("start_time", "end_time"), dedupe=["ride_id", "kind"])


def live_car_board(messages: DataFrame, checkpoint: str, folder: str, trigger: dict | None = None):
    """Keep the fleet's board: every batch adds the new rows of the cars it heard from to ``folder``.

    Running figures live in checkpointed state, so a restart counts no message twice; a batch
    written again repeats rows that ``read_board`` folds together.
    """
    cars = decode_car_messages(messages).where("error IS NULL")

    def write_batch(changed: DataFrame, batch_id: int) -> None:
        changed.withColumn("revision", F.lit(batch_id).cast("long")).write.mode("append").parquet(folder)

    writer = T.car_board(cars).writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def read_board(board: DataFrame, key: str = "car_id") -> DataFrame:
    """The newest revision of every row of a board."""
    columns = [c for c in board.columns if c not in (key, "revision")]
    return board.groupBy(key).agg(F.max_by(F.struct(*columns), "revision").alias("_row")).select(key, "_row.*")


def quarantine_rejects(envelopes: DataFrame, car_messages: DataFrame, checkpoint: str, folder: str, trigger: dict | None = None):
    """Store every payload that a decoder rejects in ``folder``, by feed, while the feeds run on. The file
    sink's log keeps a restart from adding rejects twice; count them with ``groupBy("feed").count()``."""
    writer = rejected_payloads(envelopes, car_messages).writeStream.partitionBy("feed").format("parquet").option(
        "path", folder).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()
