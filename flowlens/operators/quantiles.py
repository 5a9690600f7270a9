"""Exact quantiles per group, however many values a group has.

Most groups are small: their values are sorted as one list, in the same aggregate as the group's other figures.
Groups of more than ``LARGE_GROUP`` values are ranked instead. Equal values are counted first. The counts are dealt
out by ranges of (group, value), so a large group spans many tasks. A value's rank is then the running count inside
its range plus what the group has in earlier ranges.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage


#: Values of a group that may be held as one list.
LARGE_GROUP = 10_000
#: Keys of large groups that are sent to every task; more are joined like any table.
MOST_BROADCAST = 100_000


def exact_quantiles(rows: DataFrame, keys: Sequence[str], column: str, quantiles: Sequence[tuple[str, float]],
                    others: Sequence[Column] = ()) -> DataFrame:
    """``keys``, one column per ``(name, q)``: the smallest value v with at least ceil(q * n) values <= v
    (the minimum for q = 0), and the ``others``, which are further aggregates of the group.

    Null values don't count, and groups without others are left out. Null keys form groups of their own;
    NaN is the largest value. ``rows`` are read more than once.
    """
    sizes = rows.groupBy(*[F.col(k).alias(f"_large_{k}") for k in keys]).agg(F.count(column).alias("_n"))
    large = cut_lineage(sizes.where(F.col("_n") > LARGE_GROUP).drop("_n"))
    found = large.count()
    if not found:
        return _listed_quantiles(rows, keys, column, quantiles, others)
    if found <= MOST_BROADCAST:
        large = F.broadcast(large)
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_large_{k}")) for k in keys])
    small = _listed_quantiles(rows.join(large, same, "left_anti"), keys, column, quantiles, others)
    rest = rows.join(large, same, "left_semi")
    ranked = _ranked_quantiles(rest, keys, column, quantiles)
    if others:
        ranked = rest.groupBy(*keys).agg(*others).join(ranked.withColumnsRenamed({k: f"_large_{k}" for k in keys}), same)
    return small.unionByName(ranked.select(small.columns))


def _listed_quantiles(rows: DataFrame, keys: Sequence[str], column: str, quantiles: Sequence[tuple[str, float]],
                      others: Sequence[Column]) -> DataFrame:
    """``exact_quantiles`` of groups whose values fit a list."""
    groups = rows.groupBy(*keys).agg(F.sort_array(F.collect_list(column)).alias("_values"), *others).where(F.size("_values") > 0)
    rank = lambda q: F.greatest(F.ceil(F.size("_values") * F.lit(float(q))), F.lit(1)).cast("int")
    return groups.select("*", *[F.element_at("_values", rank(q)).alias(name) for name, q in quantiles]).drop("_values")


def _ranked_quantiles(rows: DataFrame, keys: Sequence[str], column: str, quantiles: Sequence[tuple[str, float]]) -> DataFrame:
    """``exact_quantiles`` of groups of any size."""
    values = rows.where(F.col(column).isNotNull()).groupBy(*keys, F.col(column).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
    dealt = cut_lineage(values.repartitionByRange(*keys, "_value").withColumn("_range", F.spark_partition_id()))
    group = Window.partitionBy(*[F.col(f"_of_{k}") for k in keys])
    earlier = group.orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    per_range = dealt.groupBy(*[F.col(k).alias(f"_of_{k}") for k in keys], F.col("_range").alias("_at")).agg(F.sum("_n").alias("_sum"))
    # A range splits at most the groups at its two ends, so this has at most two rows a range.
    split = per_range.select(
        "*", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"), F.sum("_sum").over(group).alias("_all"),
    ).where("_all > _sum").drop("_sum")
    same = F.col("_range") == F.col("_at")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_of_{k}"))
    inside = Window.partitionBy(*keys, "_range")
    ranked = dealt.select(
        "*", F.sum("_n").over(inside.orderBy("_value").rowsBetween(Window.unboundedPreceding, 0)).alias("_run"),
        F.sum("_n").over(inside).alias("_own"),
    ).join(F.broadcast(split), same, "left")
    rank = F.col("_run") + F.coalesce("_before", F.lit(0))
    total = F.coalesce("_all", "_own")
    return ranked.groupBy(*keys).agg(*[F.min(F.when(rank >= F.ceil(total * F.lit(float(q))), F.col("_value"))).alias(name) for name, q in quantiles])
