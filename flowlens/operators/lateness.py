"""How late events arrive behind the newest event seen before them, for choosing a stream's watermark delay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timeutil import utc_date_of_millis
from .prefix import running_aggregates

#: Watermark delays to compare, in milliseconds.
DELAYS = {"lost_3s": 3_000, "lost_60s": 60_000, "lost_10m": 600_000}


def event_lateness(events: DataFrame) -> DataFrame:
    """``event_time, logged_event_time, lateness``: by how many milliseconds each event lies behind the newest of those
    logged strictly before it; 0 if it doesn't. Events without either time are left out.

    The newest event so far is carried from minute to minute, so no task sees all events.
    """
    timed = events.where("event_time IS NOT NULL AND logged_event_time IS NOT NULL").select("event_time", "logged_event_time")
    moments = timed.groupBy("logged_event_time").agg(F.max("event_time").alias("_newest")).withColumn("_at", F.timestamp_millis("logged_event_time"))
    before = running_aggregates(moments, [], ["_at"], [("_seen", "max", "_newest")], "_at", include_current=False)
    late = F.greatest(F.coalesce(F.col("_seen") - F.col("event_time"), F.lit(0)), F.lit(0))
    return timed.join(before.select("logged_event_time", "_seen"), "logged_event_time").select("event_time", "logged_event_time", late.alias("lateness"))


def watermark_losses(events: DataFrame) -> DataFrame:
    """Per UTC day of logging: the events, how many of them each delay of ``DELAYS`` would lose, and the largest lateness."""
    late = event_lateness(events).withColumn("day", utc_date_of_millis("logged_event_time"))
    return late.groupBy("day").agg(
        F.count(F.lit(1)).alias("events"), *(F.count_if(F.col("lateness") > delay).alias(name) for name, delay in DELAYS.items()),
        F.max("lateness").alias("max_late_ms"))
