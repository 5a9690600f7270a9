"""Vectors compressed to one code per part: the index of the nearest entry in the part's codebook.

Vectors are rounded to whole numbers and cut into equal parts. Each part's codebook is fitted in rounds: every
part goes to its nearest entry, and every entry moves to the mean of its parts. Blocks of vectors keep a metric
tree per part, built once, which adds up whole balls instead of single vectors in each round.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.metric_tree import build_tree, nearest_entries
from flowlens.session import cut_lineage, spread_for_python

#: Vectors that share their trees.
BLOCK = 8192
#: Rounded components beyond this are cut off, so squared distances fit a long integer.
LARGEST = 1 << 27


def whole_vectors(vectors: DataFrame, embedding: str, levels: int, keep: list[str]) -> DataFrame:
    """``(kept, v)``: the columns to keep, and each component x as floor(levels * x)."""
    x = F.transform(embedding, lambda c: c.cast("double"))
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = F.transform(x, lambda c: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(c * levels))).cast("long"))
    return vectors.where(F.col(embedding).isNotNull() & F.coalesce(finite, F.lit(False))).select(F.struct(*keep).alias("kept"), whole.alias("v"))


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Rows of numbers, shorter ones filled up with zeros."""
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _index(data: DataFrame, parts: int, width: int) -> DataFrame:
    """Blocks of vectors: their kept columns, and a tree per part."""

    def block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches).combine_chunks()
        kept, v = table.column(0).combine_chunks(), _matrix(table.column(1).combine_chunks(), parts * width)
        trees = [build_tree(v[:, at: at + width]) for at in range(0, parts * width, width)]
        return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(kept)], pa.int32()), kept), pa.array([pickle.dumps(trees)], pa.binary())],
                                          ["kept", "trees"])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                held.append(batch.slice(at, BLOCK))
                rows += len(held[-1])
                if rows >= BLOCK:
                    yield block(held)
                    held, rows = [], 0
        if rows:
            yield block(held)

    return spread_for_python(data).mapInArrow(build, f"kept array<{data.schema['kept'].dataType.simpleString()}>, trees binary")


def _refine(index: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round; entries without parts stay."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            for trees in batch.column(0):
                for part, tree in enumerate(pickle.loads(trees.as_py())):
                    sums, counts, _ = nearest_entries(tree, books[part])
                    total[part] += sums
                    count[part] += counts
        cells = np.broadcast_to(count[:, :, None], books.shape)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(books.size)), pa.array(total.ravel()), pa.array(cells.ravel())], ["cell", "total", "n"])

    sums = index.select("trees").mapInArrow(gather, "cell long, total long, n long").groupBy("cell").agg(F.sum("total"), F.sum("n"))
    refined = books.copy()
    for cell, total, n in sums.collect():  # one row per component of the codebooks
        if n:
            refined.flat[cell] = total // n
    return refined


def _encode(index: DataFrame, books: np.ndarray, kept_type) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for kept, trees in zip(batch.column(0), batch.column(1)):
                codes = np.empty((len(kept), len(books)), np.uint8)
                error = np.zeros(len(kept), np.int64)
                for part, tree in enumerate(pickle.loads(trees.as_py())):
                    _, _, owner = nearest_entries(tree, books[part])
                    codes[tree.order, part] = owner
                    error[tree.order] += ((tree.points - books[part][owner]) ** 2).sum(1)
                yield pa.RecordBatch.from_arrays([kept.values, pa.array([row.tobytes() for row in codes], pa.binary()), pa.array(error)], ["kept", "codes", "error"])

    return index.mapInArrow(encode, f"kept {kept_type.simpleString()}, codes binary, error long").select("kept.*", "codes", "error")


def compress_vectors(vectors: DataFrame, vector_id: str = "vec_id", embedding: str = "embedding", keep: tuple[str, ...] = (), parts: int = 8,
                     entries: int = 16, rounds: int = 6, levels: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """``(codes, codebooks)``: a row ``(vector_id, *keep, codes, error)`` per vector, with a byte per part and the
    squared distance, and the codebooks by part, entry (256 at most) and position.

    Codebooks start as the parts of the vectors with the smallest ids. Means are rounded down, and ties go to the entry
    with the lower index. Components are in units of 1/``levels``, and those beyond 2^27 units are cut off. Vectors that
    are null or hold null or non-finite components are left out; shorter ones are filled up with zeros. Repeated rows
    count as often as they occur, and rows without id come last. Without vectors both results are empty.
    """
    data = whole_vectors(vectors, embedding, levels, [vector_id, *keep])
    longest = data.agg(F.max(F.size("v"))).first()[0] or 0
    width = -(-longest // parts)
    smallest = data.select(F.col("kept")[vector_id].alias("id"), "v").orderBy(F.col("id").asc_nulls_last(), "v").limit(entries).collect()
    books = np.zeros((parts, len(smallest), width), np.int64)
    for entry, row in enumerate(smallest):
        books[:, entry] = np.pad(np.array(row["v"], np.int64), (0, parts * width - len(row["v"]))).reshape(parts, width)
    index = cut_lineage(_index(data, parts, width))
    for _ in range(rounds):
        books = _refine(index, books)
    return _encode(index, books, data.schema["kept"].dataType), books
