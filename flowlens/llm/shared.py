"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.session import cut_lineage


def bounded_lookup(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` written to the shared checkpoint folder and, if it has at most ``max_rows`` rows,
    marked for broadcasting. A larger table stays a normal join side.

    Give tables with short rows only: the row count is what bounds the size.
    """
    kept = cut_lineage(df)
    return F.broadcast(kept) if kept.count() <= max_rows else kept


def unit_hash(*parts: Column) -> Column:
    """A number in [0, 1) drawn from the hash of ``parts``, the same in every run."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
