"""Mixing sources to target weights.

Words are summed per source, the mix's size is shared out by source weights, and a source's
repetition rate is its target over its size. Each document is then taken floor(rate) times,
plus once more with a probability equal to the fraction, drawn from a hash of its id. Several
such draws are totalled in one pass, and every source uses the one closest to its target: in a
source of few documents, a single draw can be far off.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.llm.shared import bounded_lookup, unit_hash, word_count
from flowlens.session import cut_lineage

#: Weights given to the sources in order of their names, over and over.
WEIGHTS = (5, 2, 1)
#: Size of the mix as a share of all words.
MIX_SHARE = 1.5
#: Most times that a document may be taken.
MAX_REPEATS = 2
#: Draws that each source chooses from.
DRAWS = 16
#: Most source rows that are sent to every executor; more are joined by a shuffle.
BROADCAST_SOURCES = 100_000


def source_targets(sized: DataFrame, source: str = "source", size: str = "size", weights: tuple[int, ...] = WEIGHTS,
                   mix_share: float = MIX_SHARE, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``(source, source_size, target, rate)`` for every source.

    Sources are weighted in code-point order of their names, a null name last. A target above
    ``max_repeats`` times its source's size is cut to that, and the excess is shared among the
    others by weight until none is above. A source without words has target and rate 0.
    """
    sizes = sized.groupBy(F.col(source).alias("source")).agg(F.sum(size).alias("source_size"))
    # One row per source from here on, so windows over all of them are small.
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighted = sizes.withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1)).withColumn(
        "_cap", F.col("source_size") * max_repeats
    )
    everything = Window.partitionBy()
    # Least room for its weight first: if a source is above its cap, so are all before it.
    by_room = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    before, onward = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing)
    capped = weighted.withColumn("_total", F.sum("source_size").over(everything) * F.lit(mix_share)).withColumn(
        "_capped",
        F.col("_cap") * F.sum("_weight").over(onward)
        <= F.col("_weight") * (F.col("_total") - F.coalesce(F.sum("_cap").over(before), F.lit(0))),
    )
    open_weight = F.sum(F.when(~F.col("_capped"), F.col("_weight"))).over(everything)
    open_total = F.col("_total") - F.coalesce(F.sum(F.when(F.col("_capped"), F.col("_cap"))).over(everything), F.lit(0))
    target = F.when(F.col("_capped"), F.col("_cap").cast("double")).otherwise(open_total * F.col("_weight") / open_weight)
    return capped.select(
        "source", "source_size", target.alias("target"),
        F.when(F.col("source_size") > 0, target / F.col("source_size")).otherwise(0.0).alias("rate"),
    )


def copies(rate: Column, *key: Column) -> Column:
    """How many times to take a row: floor(rate), and one more with the fraction's probability."""
    whole = F.floor(rate)
    return (whole + (unit_hash(*key) < rate - whole).cast("int")).cast("int")


def closest_draws(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with the number of the ``draw`` whose words come closest to each source's target.

    ``sized`` holds ``(doc_id, _source, size)``. Ties go to the lower number.
    """
    named = targets.select(F.col("source").alias("_from"), F.col("rate").alias("_rate"), F.col("target").alias("_target"))
    tried = [F.sum(F.col("size") * copies(F.col("_rate"), F.lit(i), F.col("doc_id"))) for i in range(DRAWS)]
    misses = F.array(*[F.struct(F.abs(total - F.first("_target")).alias("off"), F.lit(i).alias("draw")) for i, total in enumerate(tried)])
    best = sized.join(named, F.col("_source").eqNullSafe(F.col("_from"))).groupBy("_from").agg(F.array_min(misses)["draw"].alias("draw"))
    return targets.join(best, F.col("source").eqNullSafe(F.col("_from"))).drop("_from")


def _plan(docs: DataFrame, doc_id: str, text: str, source: str, shares: dict) -> tuple[DataFrame, DataFrame]:
    """The sizes of all documents, and the target, rate and draw of all sources."""
    # Texts are read once; later passes need only their sizes.
    sized = cut_lineage(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("_source"), word_count(F.col(text)).alias("size")))
    targets = bounded_lookup(source_targets(sized, "_source", **shares), BROADCAST_SOURCES)
    return sized, bounded_lookup(closest_draws(sized, targets), BROADCAST_SOURCES)


def plan_mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", **shares) -> DataFrame:
    """``(doc_id, size, source_size, target, copies)``: how often the mix takes each document.

    Null and empty texts have size 0. Rows that repeat an id are taken equally often. An empty
    table gives an empty plan. Only the three named columns are read, so others may have any name.
    """
    sized, sources = _plan(docs, doc_id, text, source, shares)
    return sized.join(sources, F.col("_source").eqNullSafe(F.col("source"))).select(
        "doc_id", "size", "source_size", "target", copies(F.col("rate"), F.col("draw"), F.col("doc_id")).alias("copies")
    )


def mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", **shares) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as the mix takes it."""
    _, sources = _plan(docs, doc_id, text, source, shares)
    named = sources.select(F.col("source").alias("_from"), F.col("rate").alias("_rate"), F.col("draw").alias("_draw"))
    taken = copies(F.col("_rate"), F.col("_draw"), F.col(doc_id))
    return (
        docs.join(named, F.col(source).eqNullSafe(F.col("_from")))
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(True), taken)))
        .select(*docs.columns)
    )
