"""Equal-width histograms from the minimum to the maximum of a column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def equal_width_histogram(values: DataFrame, column: str, buckets: int = 16) -> DataFrame:
    """One row per bucket: ``bucket`` (0-based), ``lo``, ``hi``, ``n``; empty buckets included.

    With m = min and M = max, bucket i covers [m + i*w, m + (i+1)*w) for w = (M - m)/buckets,
    the last one closed at M. Constant input gives one bucket [m, m]. Null values are skipped;
    NaN or infinite values, or no values at all, make the job fail.
    """
    if buckets < 1:
        raise ValueError("buckets must be positive")
    spark = values.sparkSession
    x = F.col(column).cast("double")
    xs = values.select(x.alias("_x"))
    bad = F.count_if(F.isnan("_x") | (F.abs(F.col("_x")) == F.lit(float("inf"))))
    # One row of bounds, checked; joining it on a constant key broadcasts a single row.
    stats = xs.agg(F.min("_x").alias("_m"), F.max("_x").alias("_mx"), F.count("_x").alias("_n"), bad.alias("_bad"))
    stats = stats.select(
        F.when(F.col("_n") == 0, F.raise_error(F.lit("histogram of no values")))
        .when(F.col("_bad") > 0, F.raise_error(F.lit("histogram input holds NaN or infinite values")))
        .otherwise(F.col("_m")).alias("_m"),
        "_mx", F.lit(0).alias("_key"),
    )
    m, big_m = F.col("_m"), F.col("_mx")
    width = (big_m - m) / F.lit(float(buckets))

    def lo_of(i):
        return m + i * width

    def hi_of(i):
        return F.when(i == buckets - 1, big_m).otherwise(m + (i + 1) * width)

    with_bounds = xs.where(F.col("_x").isNotNull()).withColumn("_key", F.lit(0)).join(F.broadcast(stats), "_key")
    guess = F.least(F.greatest(F.floor(F.try_divide(F.col("_x") - m, width)), F.lit(0)), F.lit(buckets - 1)).cast("int")
    guessed = with_bounds.select("_x", "_m", "_mx", guess.alias("_g"))
    g = F.col("_g")
    # Move a value across a bucket edge when rounding put it on the wrong side of the edges reported.
    fixed = (
        F.when((g > 0) & (F.col("_x") < lo_of(g)), g - 1)
        .when((g < buckets - 1) & (F.col("_x") >= hi_of(g)), g + 1)
        .otherwise(g)
    )
    bucket = F.when(m == big_m, F.lit(0)).otherwise(fixed)
    counts = guessed.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
    frame = spark.range(buckets).select(F.col("id").cast("int").alias("bucket"), F.lit(0).alias("_key"))
    frame = frame.join(F.broadcast(stats), "_key").where((F.col("bucket") == 0) | (m != big_m))
    frame = frame.select(
        "bucket",
        F.when(m == big_m, m).otherwise(lo_of(F.col("bucket"))).alias("lo"),
        F.when(m == big_m, big_m).otherwise(hi_of(F.col("bucket"))).alias("hi"),
    )
    return (
        frame.join(F.broadcast(counts), "bucket", "left")
        .select("bucket", "lo", "hi", F.coalesce("n", F.lit(0)).cast("long").alias("n"))
    )
