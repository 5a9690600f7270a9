"""Comma-separated coordinate lines of any dimension to points with unique positive ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def parse_point_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """``point_id, coords, error`` per line.

    ``point_id`` is ``monotonically_increasing_id() + 1``: unique and positive across all
    files of one read, since each input split numbers its rows in its own id range.
    """
    parts = F.split(F.col(column), ",", -1)
    nums = F.transform(parts, lambda p: F.when(F.trim(p) != "", p.try_cast("double")))
    ok = F.forall(nums, lambda v: v.isNotNull()) & (F.size(nums) > 0)
    df = lines.select(nums.alias("_c"), ok.alias("_ok"))
    return df.select(
        (F.monotonically_increasing_id() + 1).alias("point_id"),
        F.when(F.col("_ok"), F.col("_c")).alias("coords"),
        F.when(~F.col("_ok"), F.lit("unparsable coordinate")).alias("error"),
    )


def read_point_lines(spark, path: str) -> DataFrame:
    """Well-formed points from text files of comma-separated coordinates."""
    parsed = parse_point_lines(spark.read.text(path))
    return parsed.where(F.col("error").isNull()).select("point_id", "coords")
