"""A stored table of mergeable quantile sketches: events are added once, and quantiles of any days are read from it.

Each addition writes partial sketches into a folder of its own, so older ones are never built again. Readers merge
the partial sketches of a day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .calls import sketch_by_group

#: Accuracy of the sketches: ranks are off by about 0.3 % of the samples.
SKETCH_SIZE = 1024


def add_samples(samples: DataFrame, folder: str, addition: int | str, keys: Sequence[str], value: str) -> None:
    """Add ``samples`` to the table in ``folder``. An addition that is written again replaces its earlier rows."""
    sketch_by_group(samples, keys, value, SKETCH_SIZE).write.mode("overwrite").parquet(f"{folder.rstrip('/')}/addition={addition}")


def add_stream(samples: DataFrame, folder: str, checkpoint: str, keys: Sequence[str], value: str, trigger: dict | None = None) -> StreamingQuery:
    """Add the samples of a stream as they arrive, one addition per micro-batch."""
    writer = samples.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: add_samples(batch, folder, f"stream-{batch_id}", keys, value))
    return (writer.trigger(**trigger) if trigger else writer).start()


def read_sketches(spark: SparkSession, folder: str, keys: Sequence[str]) -> DataFrame:
    """``keys, samples, sketch``: one merged sketch per group."""
    return merged(spark.read.parquet(folder), keys)


def merged(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    return sketches.groupBy(*keys).agg(F.sum("samples").alias("samples"), F.kll_merge_agg_double("sketch").alias("sketch"))


def quantile(sketch: str, q: float) -> Column:
    """The quantile ``q`` of a sketch column; null without a sketch."""
    return F.when(F.col(sketch).isNotNull(), F.kll_sketch_get_quantile_double(sketch, F.lit(q)))


def against_days_before(sketches: DataFrame, keys: Sequence[str], days: int = 7) -> DataFrame:
    """Each day's samples, median and 90th percentile per ``keys``, and those of the ``days`` calendar days before.

    ``sketches`` holds one sketch per day and ``keys``; null keys are a group of their own.
    """
    today = sketches.select("day", *keys, "samples", quantile("sketch", 0.5).alias("median"), quantile("sketch", 0.9).alias("p90"))
    later = sketches.select(F.explode(F.sequence(F.date_add("day", 1), F.date_add("day", days))).alias("day"), *keys, "samples", "sketch")
    before = merged(later, ["day", *keys]).select(
        *(F.col(k).alias(f"_{k}") for k in ("day", *keys)), F.col("samples").alias("base_samples"),
        quantile("sketch", 0.5).alias("base_median"), quantile("sketch", 0.9).alias("base_p90"))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in ("day", *keys)]
    return today.join(before, same, "left").select(
        *today.columns, F.coalesce("base_samples", F.lit(0)).alias("base_samples"), "base_median", "base_p90")
