"""Call signalling jobs over the ``call_events`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import calls as C
from ..operators import lateness, sketch_table
from ..session import scratch_path
from ..sources.protobuf import decode_call_events, encode_call_events
from ..tables import read_table


def _events(spark, data_dir):
    return read_table(spark, data_dir, "call_events")


def dedupe_call_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call events without redelivered copies."""
    return C.dedupe_call_events(_events(spark, data_dir))


def call_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """PDD metrics per 5-minute window and dimension set."""
    return C.call_metrics(_events(spark, data_dir))


def pdd_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact PDD quantiles per route and day."""
    return C.pdd_quantiles(_events(spark, data_dir))


def pdd_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """PDD mean, variance and standard deviation per route and day."""
    return C.pdd_moments(_events(spark, data_dir))


def pdd_split_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """PDD counts between split points per route and day."""
    return C.pdd_split_histogram(_events(spark, data_dir))


def pdd_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mergeable PDD sketches per 5-minute window and dimension set."""
    return C.pdd_sketches(_events(spark, data_dir))


def merge_pdd_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily PDD quantiles per country and carrier from merged 5-minute sketches."""
    return C.merge_pdd_sketches(C.pdd_sketches(_events(spark, data_dir)))


def pdd_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rise or fall of the PDD of every dimension set from day to day."""
    return C.pdd_trends(_events(spark, data_dir))


def event_window_labels(spark: SparkSession, data_dir: str, minutes: int = 5) -> DataFrame:
    """Reporting window and label of every call event."""
    return C.event_window_labels(_events(spark, data_dir), minutes)


def dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash key and event count of every distinct dimension set."""
    return C.dimension_keys(_events(spark, data_dir))


def call_state_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitions per call state with the state's code."""
    return C.call_state_summary(_events(spark, data_dir))


def call_events_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call events exported as JSON records."""
    return C.call_events_to_json(_events(spark, data_dir))


def call_events_protobuf_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call events encoded as protobuf records and decoded back, with encode/decode errors."""
    return decode_call_events(encode_call_events(_events(spark, data_dir), keep=[]))


def call_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per call: where it went, how long it rang and lasted, and how it ended."""
    return C.call_records(_events(spark, data_dir))


def watermark_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events that watermark delays of 3 s, 60 s and 10 min would lose, per day."""
    return lateness.watermark_losses(_events(spark, data_dir))


def pdd_against_last_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's PDD per country and carrier beside the seven days before, from a stored table of sketches."""
    keys, folder = ["country", "carrier"], scratch_path(spark, "pdd-sketches")
    events = C.dedupe_call_events(_events(spark, data_dir))
    samples = C.with_day(C.pdd_samples(events, keep_without_id=True)).where(F.col("day").isNotNull() & ~F.isnan("pdd"))
    sketch_table.add_samples(samples, folder, 0, ["day", *keys], "pdd")
    return sketch_table.against_days_before(sketch_table.read_sketches(spark, folder, ["day", *keys]), keys)
