"""From raw documents to packed training rows.

``STAGES`` are applied in turn, each to what its predecessor kept. All but the last return the
columns of the documents they are given, others than ``doc_id``, ``text`` and ``source`` unread.

Documents with a null or empty text pass all filters and add no tokens of their own. Rows that repeat
both id and text count as near-duplicates, so one of them stays. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm import jobs, mixing, near_duplicates, packing, phrase_index, toxicity
from flowlens.session import scratch_path
from flowlens.tables import read_table


#: Benchmark items of fewer bytes are too common to tell a leak: an item of one word would remove every document with it.
MIN_ITEM_BYTES = 30


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that score as toxic."""
    model = toxicity.fit_toxicity(docs, jobs.training_labels(spark, data_dir))
    return toxicity.score_toxicity(docs, model, name="_score").where(F.col("_score") < jobs.TOXIC_SCORE).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that hold passages of the benchmark's items, very short items aside."""
    items = read_table(spark, data_dir, "benchmark").where(F.octet_length("text") >= MIN_ITEM_BYTES)
    found = phrase_index.find_benchmark(docs, items, slack=0)
    return found.where(F.col("n_hit") == 0).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each document as often as its source's weight asks for."""
    return mixing.mix(docs)


def pack_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Turn the texts into packed rows of token ids."""
    return packing.pack_tokens(docs, jobs.vocabulary_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark),
    ("source mixing", mix_sources),
    ("token packing", pack_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written to the shared folder and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
