"""Which tokens of two tokenisers cover the same text, and how often each pair of ids does so.

Both tokenisers cut a text into tokens with known ends, counted in bytes. Where a token of both ends, the text
can be cut too: a galloping intersection of the two sorted lists of ends finds these places. The shorter list
drives; each of its ends is sought in the longer list from the last match on, first in doubling steps, then by
binary search. The places' ranks in both lists slice the tokens into groups, and every token of a group is
linked with every token of the other tokeniser there.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.llm.byte_pairs import Encoder, load_vocabulary
from flowlens.llm.shared import bounded_lookup
from flowlens.session import scratch_path, spread_for_python

#: Id pairs whose counts are sent to every executor; more are joined by a shuffle.
MAX_BROADCAST_PAIRS = 1_000_000
#: A group with more links than this is counted by distinct ids instead of link by link.
LARGE_GROUP = 1 << 16

ALIGNED_SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, links array<struct<pair: long, times: long>>"


def common_ranks(short: list[int], long: list[int]) -> tuple[list[int], list[int]]:
    """Ranks, in both sorted lists, of the numbers they share."""
    in_short, in_long, at, size = [], [], 0, len(long)
    for rank, end in enumerate(short):
        if at < size and long[at] < end:
            step = 1
            while at + step < size and long[at + step] < end:
                step *= 2
            at = bisect_left(long, end, at + step // 2 + 1, min(size, at + step))
        if at == size:
            break
        if long[at] == end:
            in_short.append(rank)
            in_long.append(at)
            at += 1
    return in_short, in_long


def cut_groups(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of tokens of each tokeniser in every group."""
    a, b = ends_a.tolist(), ends_b.tolist()
    ranks_a, ranks_b = common_ranks(a, b) if len(a) <= len(b) else common_ranks(b, a)[::-1]
    return np.diff(ranks_a, prepend=-1), np.diff(ranks_b, prepend=-1)


def link_pairs(a: np.ndarray, b: np.ndarray, in_a: np.ndarray, in_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct id pairs, as ``a * 2^32 + b``, that are linked in a text, and how many links each has."""
    large = in_a * in_b > LARGE_GROUP
    pairs, times = [], []
    for group in np.flatnonzero(large):
        first_a, first_b = in_a[:group].sum(), in_b[:group].sum()
        ids_a, n_a = np.unique(a[first_a: first_a + in_a[group]], return_counts=True)
        ids_b, n_b = np.unique(b[first_b: first_b + in_b[group]], return_counts=True)
        pairs.append(((ids_a[:, None] << 32) + ids_b).ravel())
        times.append((n_a[:, None] * n_b).ravel())
    partners = np.repeat(np.where(large, 0, in_b), in_a)  # of each token of a
    first = np.repeat(np.cumsum(in_b) - in_b, in_a)
    places = np.arange(partners.sum()) + np.repeat(first - (np.cumsum(partners) - partners), partners)
    pairs.append((np.repeat(a, partners) << 32) + b[places])
    if len(pairs) == 1:
        return np.unique(pairs[0], return_counts=True)
    times.append(np.ones(len(pairs[-1]), np.int64))
    distinct, where = np.unique(np.concatenate(pairs), return_inverse=True)
    total = np.zeros(len(distinct), np.int64)
    np.add.at(total, where, np.concatenate(times))
    return distinct, total


class Writer:
    """Writes groups as text, ``a1,a2|b1;a3|b2,b3``, from ready-made parts for each id."""

    def __init__(self, size_a: int, size_b: int):
        self.first_b = 2 * size_a
        self.parts = np.array([f"{i}{mark}" for size, last in ((size_a, "|"), (size_b, ";")) for i in range(size) for mark in ("," + last)], object)

    def write(self, a: np.ndarray, b: np.ndarray, in_a: np.ndarray, in_b: np.ndarray) -> str:
        end_a, end_b = np.cumsum(in_a), np.cumsum(in_b)
        part_a, part_b = 2 * a, 2 * b + self.first_b
        part_a[end_a - 1] += 1
        part_b[end_b - 1] += 1
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.repeat(end_b - in_b, in_a)] = part_a
        order[np.arange(len(b)) + np.repeat(end_a, in_b)] = part_b
        return "".join(self.parts[order].tolist())[:-1]


def piece_bytes(model) -> list[bytes]:
    """The bytes that each id of a sentence-piece model stands for."""
    size = model.get_piece_size()
    return [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(map(model.id_to_piece, range(size)))]


def align_tokens(docs: DataFrame, byte_vocabulary: str, piece_model: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The groups and links of every text, tokenised by a byte-level ``tokenizer.json`` (a) and a sentence-piece model (b).

    b puts a space before a text; a gets it too. Special tokens' strings in a text are plain text. ``groups`` lists
    the ids of each group, and ``links`` the distinct linked id pairs, ``a * 2^32 + b``, with their number of links.
    A null or empty text, or one whose tokens don't spell it (b has its own sign for a space), has no tokens: its
    counts are 0, ``groups`` and ``links`` empty. Rows are taken one by one, repeated ones and those without id too.
    Only the two named columns are read. The driver reads both files and sends them to the executors.
    """
    ranks, _ = load_vocabulary(byte_vocabulary)
    with open(piece_model, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast((ranks, file.read()))
    kind = pa.list_(pa.struct([("pair", pa.int64()), ("times", pa.int64())]))
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        ids, proto = shared.value
        encoder = Encoder(ids)
        model = sentencepiece.SentencePieceProcessor(model_proto=proto)
        spelled_b = piece_bytes(model)
        length_a, length_b = np.zeros(max(ids.values()) + 1, np.int64), np.array(list(map(len, spelled_b)))
        for token, i in ids.items():
            length_a[i] = len(token)
        writer = Writer(len(length_a), len(length_b))

        def one(text: str, b: list[int]) -> tuple:
            whole = f" {text}"
            if text and b"".join([spelled_b[i] for i in b]) == whole.encode():  # a always spells its text
                a, b = encoder.encode(whole).astype(np.int64), np.array(b, np.int64)
                in_a, in_b = cut_groups(np.cumsum(length_a[a]), np.cumsum(length_b[b]))
                return len(a), len(b), len(in_a), int(in_a @ in_b), writer.write(a, b, in_a, in_b), link_pairs(a, b, in_a, in_b)
            return 0, 0, 0, 0, "", (np.empty(0, np.int64),) * 2

        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                texts = [text or "" for text in part.column(1).to_pylist()]
                columns = list(zip(*map(one, texts, model.encode(texts, num_threads=1))))
                found = columns.pop()
                links = pa.StructArray.from_arrays([np.concatenate([f[i] for f in found]).astype(np.int64) for i in (0, 1)], ["pair", "times"])
                offsets = np.cumsum([0, *(len(f[0]) for f in found)]).astype(np.int32)
                arrays = [part.column(0), *(pa.array(c, pa.int64()) for c in columns[:4]), pa.array(columns[4], pa.string()),
                          pa.ListArray.from_arrays(offsets, links).cast(kind)]
                yield pa.RecordBatch.from_arrays(arrays, names)

    read = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return spread_for_python(read).mapInArrow(align, ALIGNED_SCHEMA)


def weigh_links(aligned: DataFrame, max_broadcast: int = MAX_BROADCAST_PAIRS) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` in place of ``links``.

    An id pair counts the rows that hold it linked. ``count_sum`` adds up the counts of a row's links, and ``n_best``
    is the number of links whose count is the highest of their first id, ties included. The rows are written to the
    shared scratch folder first, so leave out long columns that aren't needed.
    """
    spark = aligned.sparkSession
    path = scratch_path(spark, "aligned-tokens")
    aligned.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    stored = spark.read.parquet(path)
    links = stored.select("_row", F.inline("links"))
    counts = links.groupBy("pair").agg(F.count("*").alias("rows"))
    best = F.max("rows").over(Window.partitionBy(F.shiftright("pair", 32)))
    counts = bounded_lookup(counts.select("pair", "rows", (F.col("rows") == best).alias("best")), max_broadcast)
    weights = links.join(counts, "pair").groupBy("_row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("rows")).alias("count_sum"))
    return stored.drop("links").join(weights, "_row", "left").drop("_row").fillna(0, ["n_best", "count_sum"])
