"""Mail archive analytics: counts per month and sender, reply graph, words and TF-IDF.

Mails carry ``message_id, sent, sender, subject, body, reply_to``. Identical repeated rows
are redeliveries and count once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import STOP_WORDS, mail_month, sender_address, split_on_spaces, tokenize
from .graph import connected_components


def distinct_mails(mails: DataFrame, *columns: str) -> DataFrame:
    """One row per mail with the named columns only, so that bodies are neither read nor shuffled.
    Rows of one ``message_id`` are copies."""
    return mails.select("message_id", *columns).dropDuplicates()


def month_sender(mails: DataFrame) -> DataFrame:
    """Month and bare address of every mail."""
    return mails.select("message_id", mail_month("sent").alias("month"), sender_address("sender").alias("address"))


def mail_count(mails: DataFrame) -> DataFrame:
    """Mails per (month, address), bots included."""
    return month_sender(distinct_mails(mails, "sent", "sender")).groupBy("month", "address").agg(F.count(F.lit(1)).alias("n"))


def exclude_senders(df: DataFrame, addresses: Sequence[str], column: str = "address") -> DataFrame:
    """Drop rows whose address is one of ``addresses`` (exact match)."""
    return df.where(~F.col(column).isin(list(addresses))) if addresses else df


def reply_graph(mails: DataFrame, bots: Sequence[str] = ()) -> DataFrame:
    """Replies per directed pair (replier -> author), bot senders removed on both sides."""
    distinct = distinct_mails(mails, "sender", "reply_to")
    originals = exclude_senders(
        distinct.select("message_id", sender_address("sender").alias("address")), bots
    ).select(F.col("message_id").alias("orig_id"), F.col("address").alias("author"))
    replies = exclude_senders(
        distinct.where(F.col("reply_to").isNotNull() & ~F.col("reply_to").isin("null", ""))
        .select("reply_to", sender_address("sender").alias("address")),
        bots,
    ).select("reply_to", F.col("address").alias("replier"))
    pairs = replies.join(originals, replies.reply_to == originals.orig_id)
    return pairs.groupBy("replier", "author").agg(F.count(F.lit(1)).alias("n"))


def mail_threads(mails: DataFrame) -> DataFrame:
    """Discussion threads: mails joined by chains of replies, with the mail that opened each, its subject,
    the numbers of mails and people, and the first and last time. Replies to unknown mails link nothing."""
    rows = distinct_mails(mails, "sent", "sender", "subject", "reply_to").where(F.col("message_id").isNotNull())
    replies = rows.where(F.col("reply_to").isNotNull() & ~F.col("reply_to").isin("null", "")).select(
        F.col("message_id").alias("src"), F.col("reply_to").alias("dst"))
    links = replies.join(rows.select(F.col("message_id").alias("dst")), "dst", "left_semi")
    threads = connected_components(links).withColumnRenamed("node", "message_id")
    placed = rows.join(threads, "message_id", "left").withColumn("_thread", F.coalesce("component", "message_id"))
    first = F.min(F.struct(F.col("sent").isNull().alias("late"), "sent", "message_id", "subject"))
    return placed.groupBy("_thread").agg(
        first.alias("_first"), F.count_distinct("message_id").alias("mails"), F.count_distinct(sender_address("sender")).alias("people"),
        F.min("sent").alias("first_sent"), F.max("sent").alias("last_sent"),
    ).select(F.col("_first.message_id").alias("opener"), F.col("_first.subject").alias("subject"), "mails", "people", "first_sent", "last_sent")


def member_of_the_month(mails: DataFrame, bots: Sequence[str] = ()) -> DataFrame:
    """Each month's most active non-bot sender; all ties kept."""
    counts = exclude_senders(month_sender(distinct_mails(mails, "sent", "sender")), bots)
    counts = counts.where(F.col("month").isNotNull() & F.col("address").isNotNull())
    counts = counts.groupBy("month", "address").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("month").agg(F.max("n").alias("n"))
    return counts.join(best, ["month", "n"]).select("month", "address", "n")


def tokenize_mails(mails: DataFrame, stop_words=STOP_WORDS) -> DataFrame:
    """The relevant lower-case words of every body, in order."""
    return mails.select("message_id", tokenize("body", stop_words).alias("words"))


def term_frequency(mails: DataFrame, stop_words=STOP_WORDS) -> DataFrame:
    """Occurrences of each relevant word in each mail (distinct rows of one id add up)."""
    words = tokenize_mails(mails.dropDuplicates(), stop_words)
    return words.select("message_id", F.explode("words").alias("word")).groupBy("message_id", "word").agg(
        F.count(F.lit(1)).alias("tf")
    )


def document_frequency(mails: DataFrame, stop_words=STOP_WORDS) -> DataFrame:
    """Number of distinct mails containing each relevant word."""
    words = tokenize_mails(mails.dropDuplicates(), stop_words)
    pairs = words.select("message_id", F.explode(F.array_distinct("words")).alias("word")).dropDuplicates()
    return pairs.groupBy("word").agg(F.count(F.lit(1)).alias("df"))


def tf_idf(mails: DataFrame, stop_words=STOP_WORDS) -> DataFrame:
    """tf * N / df with no logarithm; N counts every distinct message id, even mails without words."""
    distinct = mails.dropDuplicates()
    tf = term_frequency(distinct, stop_words)
    df = document_frequency(distinct, stop_words)
    n_docs = distinct.select(F.count_distinct("message_id")).scalar()
    return tf.join(df, "word").select(
        "message_id", "word", (F.col("tf").cast("double") * n_docs / F.col("df")).alias("score")
    )


def body_lines(mails: DataFrame) -> DataFrame:
    """Every line of every non-null body (split on '\\n'); an empty body is one empty line."""
    return mails.where(F.col("body").isNotNull()).select(F.explode(F.split("body", "\n", -1)).alias("line"))


def count_lines_containing(lines: DataFrame, needles: Sequence[str] = ("a", "b"), column: str = "line") -> DataFrame:
    """Lines containing each needle (case-sensitive substring), all needles in one pass."""
    counts = [F.count_if(F.col(column).contains(F.lit(n))).alias(f"c{i}") for i, n in enumerate(needles)]
    pairs = F.array(*[F.struct(F.lit(n).alias("needle"), F.col(f"c{i}").alias("n")) for i, n in enumerate(needles)])
    return lines.agg(*counts).select(F.inline(pairs))


def word_count(lines: DataFrame, column: str = "line") -> DataFrame:
    """Counts of the words of lines split on single spaces (works as a running count on streams)."""
    words = lines.select(F.explode(split_on_spaces(column)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def reply_edges(mails: DataFrame, bots: Sequence[str] = ()) -> DataFrame:
    """The reply graph as weighted edges ``src -> dst`` with weight = number of replies."""
    return reply_graph(mails, bots).select(
        F.col("replier").alias("src"), F.col("author").alias("dst"), F.col("n").cast("double").alias("weight")
    )
