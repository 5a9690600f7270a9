"""Ride jobs that pair streams or keep per-key state: ride/fare pairing, reconciliation,
trade enrichment, the work-time monitor and travel-time prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import joins as J
from ..operators import stateful as S
from ..sources.trips import valid_trips
from ..tables import read_table


def pair_rides_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ride's START event paired with its fare."""
    return J.pair_rides_fares(read_table(spark, data_dir, "ride_events"), read_table(spark, data_dir, "ride_fares"))


def reconcile_rides_fares(spark: SparkSession, data_dir: str, tolerance_seconds: float = 0.0) -> DataFrame:
    """Matched pairs plus unmatched rides and fares."""
    return J.reconcile_rides_fares(read_table(spark, data_dir, "ride_events"), read_table(spark, data_dir, "ride_fares"),
                                   tolerance_seconds)


def reconcile_metered_fares(spark: SparkSession, data_dir: str, tolerance_seconds: float = 10.0) -> DataFrame:
    """Reconciliation with fares timed by the taxi meters' own clocks, which are a few seconds off."""
    return J.reconcile_rides_fares(read_table(spark, data_dir, "ride_events"), read_table(spark, data_dir, "meter_fares"),
                                   tolerance_seconds, both_times=True)


def trade_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades with the customer information valid at trade time."""
    return J.trade_enrichment(read_table(spark, data_dir, "trades"), read_table(spark, data_dir, "customer_updates"))


def working_time_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift starts and work-rule violations per driver licence."""
    return S.working_time_monitor(valid_trips(read_table(spark, data_dir, "trip_lines")))


def driver_shift_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """A statement per driver shift: trips, driving time, takings and breaches of the working-time rule."""
    return S.shift_statement(valid_trips(read_table(spark, data_dir, "trip_lines")))


def ride_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rides of the event and fare tables, each once, with what is missing."""
    return J.ride_ledger(read_table(spark, data_dir, "ride_events"), read_table(spark, data_dir, "ride_fares"))


def travel_time_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted travel minutes of every cleansed ride at its start."""
    return S.travel_time_prediction(read_table(spark, data_dir, "ride_events"))
