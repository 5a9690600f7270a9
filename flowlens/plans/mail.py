"""Mail archive jobs over the ``mails`` table: counts, reply graph, words, TF-IDF and graph ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import graph as G
from ..operators import mail as M
from ..operators.embedding import document_vectors
from ..session import scratch_path
from ..sources.delimited import read_edges, write_delimited
from ..tables import read_table

# Bot senders left out of the reply graph.
REPLY_BOTS = ("tracker-bot@issues.example.org", "commits@scm.example.org")
# Bot senders left out of the member of the month.
MEMBER_BOTS = ("tracker-bot@issues.example.org", "commits@scm.example.org", "ci-robot@builds.example.org")


def _mails(spark, data_dir):
    return read_table(spark, data_dir, "mails")


def mail_month_sender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month and bare address of every mail."""
    return M.month_sender(_mails(spark, data_dir))


def mail_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mails per month and sender address, bots included."""
    return M.mail_count(_mails(spark, data_dir))


def reply_graph(spark: SparkSession, data_dir: str, bots=REPLY_BOTS) -> DataFrame:
    """Who replied to whom how often, without bots."""
    return M.reply_graph(_mails(spark, data_dir), bots)


def mail_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every discussion thread of the archive with its opener, span and size."""
    return M.mail_threads(_mails(spark, data_dir))


def member_of_the_month(spark: SparkSession, data_dir: str, bots=MEMBER_BOTS) -> DataFrame:
    """Most active non-bot sender per month, ties kept."""
    return M.member_of_the_month(_mails(spark, data_dir), bots)


def tokenize_mails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relevant words of every mail body."""
    return M.tokenize_mails(_mails(spark, data_dir))


def term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each relevant word per mail."""
    return M.term_frequency(_mails(spark, data_dir))


def document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mails containing each relevant word."""
    return M.document_frequency(_mails(spark, data_dir))


def mail_tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF with the plain ratio N / df."""
    return M.tf_idf(_mails(spark, data_dir))


def count_lines_containing(spark: SparkSession, data_dir: str, needles=("a", "b")) -> DataFrame:
    """Body lines containing each needle."""
    return M.count_lines_containing(M.body_lines(_mails(spark, data_dir)), needles)


def word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts of body lines split on single spaces (the batch form of the running count)."""
    return M.word_count(M.body_lines(_mails(spark, data_dir)))


def normalize_edge_weights(spark: SparkSession, data_dir: str, bots=REPLY_BOTS) -> DataFrame:
    """Reply-graph edges with weights divided by the source's outgoing total."""
    return G.normalize_edge_weights(M.reply_edges(_mails(spark, data_dir), bots))


def reply_pagerank(spark: SparkSession, data_dir: str, iterations: int = 2, damping: float = 0.85,
                   bots=REPLY_BOTS) -> DataFrame:
    """Weighted PageRank of people over the reply graph.

    The edge list is written as tab-separated text and read back, as a graph tool would
    exchange it; the ranks come back as a DataFrame (see ``write_delimited`` to save them).
    """
    folder = scratch_path(spark, "reply-edges")
    write_delimited(M.reply_edges(_mails(spark, data_dir), bots), folder, sep="\t")
    edges = read_edges(spark, folder)
    return G.weighted_pagerank(edges, iterations, damping)


def reply_components(spark: SparkSession, data_dir: str, bots=REPLY_BOTS) -> DataFrame:
    """People linked by replies, grouped under the smallest address of their component."""
    edges = M.reply_edges(_mails(spark, data_dir), bots)
    return G.connected_components(edges).select(F.col("node").alias("address"), "component")


def mail_document_vectors(spark: SparkSession, data_dir: str, size: int = 3) -> DataFrame:
    """Word2Vec vectors of size 3 averaged over each distinct mail's words."""
    words = M.tokenize_mails(_mails(spark, data_dir).dropDuplicates())
    return document_vectors(words, "message_id", "words", size=size, min_count=0)
