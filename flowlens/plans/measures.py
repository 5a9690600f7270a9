"""Measurement monitor jobs over the ``measures`` table: split streams, alerts, window sums
and running counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.timeutil import utc_date
from ..operators import patterns as P
from ..operators.prefix import running_count
from ..tables import read_table


def _measures(spark, data_dir):
    return read_table(spark, data_dir, "measures")


def split_by_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """LOW, NORMAL and HIGH streams, tagged by ``stream``."""
    return P.split_by_priority(_measures(spark, data_dir)).select("id", "data", "priority", "event_time", "stream")


def threshold_alerts(spark: SparkSession, data_dir: str, min_value: float = 50.0) -> DataFrame:
    """HIGH measurements at or above the limit."""
    return P.threshold_alerts(_measures(spark, data_dir), min_value)


def rising_pair_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rising NORMAL pairs."""
    return P.rising_pair_alerts(_measures(spark, data_dir))


def rising_triple_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rising LOW triples."""
    return P.rising_triple_alerts(_measures(spark, data_dir))


def measure_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All warnings of the measurement monitor."""
    return P.measure_warnings(_measures(spark, data_dir))


def keyed_window_sum(spark: SparkSession, data_dir: str, kind: str = "tumbling", size: str = "1 minute",
                     slide: str | None = None, gap: str | None = None, factor: float = 2.0) -> DataFrame:
    """Doubled measurements summed per id and window (tumbling 1 minute by default)."""
    return P.keyed_window_sum(_measures(spark, data_dir), kind, size, slide, gap, factor)


def running_count_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative measurement count per id at each distinct event time."""
    return running_count(_measures(spark, data_dir), "id", "event_time")


def running_count_to_olap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running counts with the derived UTC date column of the analytic table."""
    counts = running_count(_measures(spark, data_dir), "id", "event_time")
    return counts.withColumn("date", utc_date("event_time"))
