"""Benchmark passages in training documents, found through positional indexes.

Every task keeps an inverted index of the documents it holds: for each term of the benchmark,
the sorted list of its positions. A passage is looked up from its rarest term on: that term's
positions, less its place in the passage, are the candidates, and the other terms' lists, moved
by their own places, are intersected with them in order of rising length. With slack, words may
stand a few places off, which gives proximity matches. Documents are never shuffled, so a
passage shared by a third of them is no harder than any other.

The benchmark goes to the executors in blocks of bounded size, one pass over the documents each.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.session import cut_lineage

#: Words of a window; windows start at every word of an item.
WINDOW = 10
#: How many places a word may be off in a proximity match.
SLACK = 3
#: Most benchmark characters in a block; an item is never split, so one longer item is a block of its own.
BLOCK_CHARS = 32_000_000
#: Windows that are looked up together.
SLICE_WINDOWS = 200_000
#: Characters of documents that are indexed together.
CHUNK_CHARS = 4_000_000

_WORDS = bytes(i + 32 if 65 <= i < 91 else i if 48 <= i < 58 or 97 <= i < 123 or i >= 128 else 32 for i in range(256))


def words(text: bytes | None) -> list[bytes]:
    """Runs of digits, letters a to z and characters beyond ASCII, after lower-casing A to Z."""
    return (text or b"").translate(_WORDS).split()


@dataclass
class Passages:
    """Distinct windows of benchmark items, kept as places in the items' joined terms, and the items of each window."""

    terms: dict[bytes, int]
    text: np.ndarray
    width: int
    first: np.ndarray
    item_starts: np.ndarray
    items: np.ndarray
    names: list[str]

    def windows(self, start: int = 0, end: int | None = None) -> np.ndarray:
        """Term numbers of some of the windows, one row each; -1 beyond a short window's end."""
        return self.text[self.first[start:end, None] + np.arange(self.width)].astype(np.int64)


def passages(items: Iterable[tuple[str, bytes | None]], window: int = WINDOW) -> Passages:
    """The distinct windows of ``items``; an item of fewer words, but not none, is one window."""
    terms: dict[bytes, int] = {}
    number: dict[str, int] = {}
    text, starts, owners, size = [], [], [], 0
    gap = np.full(window, -1, np.int32)
    for name, content in items:
        ids = np.array([terms.setdefault(w, len(terms)) for w in words(content)], np.int32)
        own = number.setdefault(name, len(number))
        if len(ids):
            starts.append(np.arange(size, size + max(1, len(ids) - window + 1)))
            owners.append(np.full(len(starts[-1]), own, np.int32))
            text += [ids, gap]
            size += len(ids) + window
    text = np.concatenate([*text, gap])
    first = np.concatenate([np.empty(0, np.int64), *starts])
    owner = np.concatenate([np.empty(0, np.int32), *owners])
    # Windows are numbered by their first words, one word more each time, until equal numbers mean equal windows.
    kind = np.zeros(len(first), np.int64)
    for place in range(window):
        _, kind = np.unique(kind * (len(terms) + 1) + text[first + place] + 1, return_inverse=True)
    order = np.lexsort((owner, kind))
    kind, owner, first = kind[order], owner[order], first[order]
    new_window = np.diff(kind, prepend=-1) != 0
    new_item = new_window | (np.diff(owner, prepend=-1) != 0)
    return Passages(terms, text, window, first[new_window], np.append(np.flatnonzero(new_window[new_item]), new_item.sum()),
                    owner[new_item], list(number))


class PositionalIndex:
    """Sorted positions of every benchmark term in a run of documents."""

    def __init__(self, texts: list[bytes | None], terms: dict[bytes, int]):
        found = [words(t) for t in texts]
        self.lengths = np.array([len(f) for f in found], np.int64)
        self.owner = np.repeat(np.arange(len(texts)), self.lengths)
        ids = np.array([terms.get(w, -1) for f in found for w in f], np.int64)
        self.span = len(ids) + 1
        places = np.flatnonzero(ids >= 0)
        # Term and position in one number: a term's list is a run of this sorted array.
        self.postings = np.sort(ids[places] * self.span + places)
        self.starts = np.searchsorted(self.postings, np.arange(len(terms) + 1) * self.span)

    def find_all(self, known: Passages, slack: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """``find`` for all windows, a slice at a time."""
        parts = []
        for at in range(0, max(1, len(known.first)), SLICE_WINDOWS):
            window, start = self.find(known.windows(at, at + SLICE_WINDOWS), slack)
            parts.append((window + at, start))
        return np.concatenate([w for w, _ in parts]), np.concatenate([s for _, s in parts])

    def find(self, windows: np.ndarray, slack: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """``(window, first position)`` of the windows' occurrences inside one document. With ``slack``, each word
        may be that many places off its place relative to the window's rarest word."""
        sizes = np.where(windows >= 0, np.diff(self.starts)[windows], self.span)
        able = np.flatnonzero(sizes.min(1, initial=self.span) > 0) if len(self.postings) else np.empty(0, np.int64)
        order = np.argsort(sizes[able], axis=1, kind="stable")
        rarest = windows[able, order[:, 0]] if len(able) else np.empty(0, np.int64)
        counts = self.starts[rarest + 1] - self.starts[rarest]
        row = np.repeat(np.arange(len(able)), counts)
        within = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        seat = self.postings[self.starts[rarest][row] + within] - rarest[row] * self.span
        start = seat - order[row, 0] if len(row) else seat
        for turn in range(1, windows.shape[1]):
            place = order[row, turn]
            term = windows[able[row], place]
            wanted = start + place
            at = np.searchsorted(self.postings, term * self.span + np.maximum(wanted - slack, 0))
            hit = self.postings[np.minimum(at, len(self.postings) - 1)] - term * self.span if len(row) else wanted
            near = (hit >= wanted - slack) & (hit <= wanted + slack)
            near &= self.owner[np.clip(hit, 0, self.span - 2)] == self.owner[seat]
            keep = near | (term < 0)
            row, start, seat = row[keep], start[keep], seat[keep]
        return able[row], start


def _items_of(found: np.ndarray, owner: np.ndarray, known: Passages, docs: int) -> list[list[str]]:
    """Names of the items that each document has windows of."""
    counts = np.diff(known.item_starts)[found]
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    pairs = np.unique(np.repeat(owner, counts) * len(known.names) + known.items[np.repeat(known.item_starts[found], counts) + within])
    names: list[list[str]] = [[] for _ in range(docs)]
    for pair in pairs.tolist():
        names[pair // len(known.names)].append(known.names[pair % len(known.names)])
    return names


def match_passages(texts: list[bytes | None], known: Passages, slack: int = SLACK) -> list[dict]:
    """For each text its word count, the hit words as runs ``[first, end)``, and the items found exactly and nearby."""
    index = PositionalIndex(texts, known.terms)
    window, start = index.find_all(known)
    edges = np.zeros(index.span + 1, np.int64)
    np.add.at(edges, start, 1)
    length = (known.text[known.first[window, None] + np.arange(known.width)] >= 0).sum(1)
    np.add.at(edges, start + length, -1)
    hit = np.concatenate([[0], np.cumsum(edges[:-2]) > 0, [0]]).astype(np.int8)
    first = np.cumsum(index.lengths) - index.lengths
    items = _items_of(window, index.owner[start], known, len(texts))
    near_window, near_start = index.find_all(known, slack) if slack else (window, start)
    near_owner = index.owner[np.clip(near_start, 0, max(0, index.span - 2))]
    near = _items_of(near_window, near_owner, known, len(texts))
    rows = []
    for i, (at, n) in enumerate(zip(first.tolist(), index.lengths.tolist())):
        runs = []
        if items[i]:
            own = np.diff(np.concatenate([[0], hit[at + 1: at + 1 + n], [0]]))
            runs = np.stack([np.flatnonzero(own == 1), np.flatnonzero(own == -1)], 1).ravel().tolist()
        rows.append({"_words": n, "_runs": runs, "_items": items[i], "_near": near[i]})
    return rows


def _search_block(docs: DataFrame, text: str, known: Passages, slack: int) -> DataFrame:
    """Add the matches of one block of the benchmark to those of earlier blocks."""
    shared = docs.sparkSession.sparkContext.broadcast(known)
    added = pa.schema([("_words", pa.int64()), ("_runs", pa.list_(pa.int64())), ("_items", pa.list_(pa.string())), ("_near", pa.list_(pa.string()))])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(text))
            texts = column.cast(pa.binary() if column.type == pa.string() else pa.large_binary()).to_pylist()
            rows, part, size = [], [], 0
            for i, one in enumerate(texts):
                part.append(one)
                size += len(one or b"")
                if size >= CHUNK_CHARS or i + 1 == len(texts):
                    rows += match_passages(part, shared.value, slack)
                    part, size = [], 0
            names = [n for n in batch.schema.names if n not in added.names]
            new = []
            for field in added:
                values = [r[field.name] for r in rows]
                if field.name in batch.schema.names and field.name != "_words":
                    before = batch.column(batch.schema.get_field_index(field.name)).to_pylist()
                    values = [a + b for a, b in zip(before, values)]
                new.append(pa.array(values, field.type))
            yield pa.RecordBatch.from_arrays([*(batch.column(batch.schema.get_field_index(n)) for n in names), *new], [*names, *added.names])

    names = [c for c in docs.columns if c not in added.names]
    schema = docs.select(*names, F.lit(0).cast("long").alias("_words"), F.array().cast("array<bigint>").alias("_runs"),
                         F.array().cast("array<string>").alias("_items"), F.array().cast("array<string>").alias("_near")).schema
    return docs.mapInArrow(search, schema)


def _hit_words(runs):
    """Words in the union of runs, which several blocks may have found."""
    pairs = F.array_sort(F.transform(F.sequence(F.lit(0), F.size(runs) - 2, F.lit(2)), lambda i: F.struct(runs[i].alias("a"), runs[i + 1].alias("b"))))
    step = lambda acc, x: F.struct(
        (acc["n"] + F.greatest(F.lit(0).cast("long"), x["b"] - F.greatest(x["a"], acc["end"]))).alias("n"), F.greatest(x["b"], acc["end"]).alias("end"))
    total = F.aggregate(pairs, F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")), step, lambda acc: acc["n"])
    return F.when(F.size(runs) > 0, total).otherwise(F.lit(0).cast("long"))


def find_benchmark(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
                   slack: int = SLACK, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Add ``n_words``, ``n_hit`` (words inside a benchmark window), ``items`` (sorted ids, as strings, of the items
    with windows in the text) and ``near_items`` (the same with slack), replacing columns of these names.

    Texts are searched whole. Null and empty texts have no words; items without words or id are left out. Rows
    that repeat an item id count as one item. An empty benchmark hits nothing.
    """
    result = ["n_words", "n_hit", "items", "near_items"]
    held = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).cast("binary").alias("text")).where("id IS NOT NULL AND text IS NOT NULL")
    size = held.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_chars))
    rows = docs.drop(*result)
    for block in range(blocks):
        items = held.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toLocalIterator()
        if block:
            rows = cut_lineage(rows)  # one block in an executor's memory at a time
        rows = _search_block(rows, text, passages((r["id"], bytes(r["text"])) for r in items), slack)
    own = [c for c in rows.columns if c not in ("_words", "_runs", "_items", "_near")]
    return rows.select(*own, F.col("_words").alias("n_words"), _hit_words(F.col("_runs")).alias("n_hit"),
                       F.array_sort(F.array_distinct("_items")).alias("items"), F.array_sort(F.array_distinct("_near")).alias("near_items"))
