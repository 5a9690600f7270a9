"""Jobs over the corpus tables: ``(spark, data_dir) -> DataFrame``, each over whole tables."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm import hash_ring, mixing, near_duplicates, packing, phrase_index, pivot_search, pseudonyms, sequences, site_lines, suffix_dedup, token_alignment, toxicity, vector_codes
from flowlens.llm.shared import bounded_lookup
from flowlens.tables import read_table

SHARDS = 16
#: Labels whose sums are sent to every executor; more are joined by a shuffle.
MAX_LABELS = 100_000
TOXIC_SCORE = 0.7
#: Key of the pseudonyms when the session doesn't set ``flowlens.pseudonym.key``.
DEFAULT_KEY = "flowlens"


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents out to 16 shards whose row counts differ by one at most."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.encode("text", "UTF-8")).alias("text_crc32"),
    )
    placed = hash_ring.shard_rows(docs, "doc_id", SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes that holds half as many words again as the corpus."""
    plan = mixing.plan_mix(read_table(spark, data_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels open to training; the others, a third chosen by the id's checksum, are held out."""
    return read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))


def held_out(doc_id):
    return F.coalesce(F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % 3 == 1, F.lit(False))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, by a model fitted on labels that aren't held out."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(docs, training_labels(spark, data_dir))
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def pseudonymize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal numbers, dates and addresses replaced by linked pseudonyms."""
    key = spark.conf.get("flowlens.pseudonym.key", DEFAULT_KEY)
    return pseudonyms.pseudonymize(read_table(spark, data_dir, "documents"), key)


def drop_boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text of every web page without the lines that are frequent on its site."""
    pages = read_table(spark, data_dir, "pages").select(
        "page_id", site_lines.host_of(F.col("url")).alias("host"), site_lines.visible_lines(F.col("html")).alias("lines")
    )
    return site_lines.drop_site_boilerplate(pages).select(
        "page_id", "host", F.array_join("lines", "\n").alias("text"), "n_lines", "n_dropped"
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token ids, packed into rows of 2,048."""
    return packing.pack_tokens(read_table(spark, data_dir, "documents"), vocabulary_path())


def vocabulary_path() -> str:
    """The rank file of the default vocabulary, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 1,024 tokens."""
    packed = sequences.pack_sequences(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def tokenizer_file(name: str) -> str:
    """A vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def align_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenisers match in every document, and how usual its id pairs are in the corpus."""
    aligned = token_alignment.align_tokens(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                           tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    weighed = token_alignment.weigh_links(aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "links"))
    return weighed.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages of ten words in every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = phrase_index.find_benchmark(docs, read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
                        F.size("near_items").cast("long").alias("n_near_items"))


def search_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors of highest inner product for every fiftieth vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return pivot_search.top_k(vectors, F.col("vec_id") % 50 == 0, k=5)


def compress_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector as eight codes, with its error and that of all vectors of its label."""
    codes, books = vector_codes.compress_vectors(read_table(spark, data_dir, "embeddings"), keep=("label",))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    labels = bounded_lookup(codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")), MAX_LABELS)
    return codes.join(labels, codes["label"].eqNullSafe(labels["_label"])).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates of every document."""
    return near_duplicates.label_near_duplicates(read_table(spark, data_dir, "documents"))


def remove_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur more than once."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    left = suffix_dedup.remove_repeats(docs)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return left.select("doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"),
                       F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
