"""Distance measures between coordinate arrays, as Column expressions (higher-order SQL
functions, no Python). Any callable ``(Column, Column) -> Column`` that obeys the triangle inequality
works as a metric."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def euclidean(a: Column, b: Column) -> Column:
    """Square root of the summed squared differences; null when the lengths differ."""
    squares = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda acc, v: acc + v))


def manhattan(a: Column, b: Column) -> Column:
    """Sum of absolute differences; null when the lengths differ."""
    diffs = F.zip_with(a, b, lambda x, y: F.abs(x - y))
    return F.aggregate(diffs, F.lit(0.0), lambda acc, v: acc + v)


def for_length(metric, length: int):
    """``metric`` for points of ``length`` coordinates each. The built-in ones are then plain arithmetic, which Spark compiles."""
    differences = lambda a, b: [F.get(a, i) - F.get(b, i) for i in range(length)]
    if metric is euclidean:
        return lambda a, b: F.sqrt(reduce(lambda total, d: total + d * d, differences(a, b), F.lit(0.0)))
    if metric is manhattan:
        return lambda a, b: reduce(lambda total, d: total + F.abs(d), differences(a, b), F.lit(0.0))
    return metric
