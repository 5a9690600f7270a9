"""Gapless 1-based numbering of a table in a total order, without a single-partition window.

The table is range-partitioned on the sort key and sorted inside each partition; each
row's number is the count of rows in earlier partitions plus its position inside its
own partition. Only one row per partition (the per-partition count) is combined
globally, so the work stays spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage

_PARTITION_BITS = 33


def number_rows(df: DataFrame, order: list[Column], name: str = "row_number", partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1..N in the order given by ``order`` (Column sort expressions)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Rows equal in every sort column are interchangeable; a row id as the last key lets the
    # range partitioner split a large group of them instead of sending it to one partition.
    keyed = df.withColumn("_tie", F.monotonically_increasing_id())
    full = [*order, F.col("_tie")]
    ordered = keyed.repartitionByRange(n, *full).sortWithinPartitions(*full).drop("_tie")
    tagged = ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), _PARTITION_BITS)
    )
    # The range partitioner samples its bounds anew whenever it is planned, so the placed rows are
    # kept: offsets counted from one placement wouldn't fit the rows of another.
    tagged = cut_lineage(tagged)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = tagged.join(F.broadcast(offsets), "_pid")
    return numbered.withColumn(name, F.col("_offset") + F.col("_local") + 1).drop("_pid", "_local", "_offset")
