"""Word embeddings of documents with Spark ML's distributed Word2Vec."""

from __future__ import annotations

from pyspark.ml.feature import Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame


def document_vectors(docs: DataFrame, id_col: str, words_col: str = "words", size: int = 3,
                     min_count: int = 0, seed: int = 42, max_iter: int = 1, partitions: int | None = None) -> DataFrame:
    """Fit Word2Vec on the word lists and give each document the mean vector of its words
    (zeros for a document without words). Returns ``(id_col, vector array<double>)``.

    Training runs in ``partitions`` tasks (the session's shuffle partitions by default) whose vectors are
    averaged after every iteration. The vocabulary is held by the driver, so raise ``min_count`` for
    corpora with very many distinct words; rarer words have no vector.
    """
    partitions = partitions or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    model = Word2Vec(vectorSize=size, minCount=min_count, seed=seed, maxIter=max_iter, numPartitions=partitions,
                     inputCol=words_col, outputCol="_vec").fit(docs.select(words_col))
    return model.transform(docs.select(id_col, words_col)).select(id_col, vector_to_array("_vec").alias("vector"))
