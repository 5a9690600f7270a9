"""Token sequences of fixed length, packed first-fit decreasing in random groups of documents.

Documents are dealt out at random, so every group holds short and long ones alike, and each group is
packed on its own. Whole sequences are cut off long documents; what remains of each document is placed
longest first, each into the first sequence with enough room. A tournament tree over the sequences' room
finds it: every node knows the most room below it. Gaps that are left are then closed by cutting the
documents of the emptiest sequences.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.byte_pairs import Encoder, load_vocabulary

SEQUENCE_TOKENS = 1024
#: Tokens in a group of documents; bounds a task's memory.
GROUP_TOKENS = 4_000_000
#: The id that ends a document.
END_ID = 0

PIECE_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class Piece(NamedTuple):
    """``length`` tokens of document ``doc`` (its place in the group) from ``start`` on."""

    doc: int
    start: int
    length: int


class Room:
    """A tournament tree over ``count`` sequences with ``most`` tokens of room each."""

    def __init__(self, count: int, most: int):
        self.leaves = 1 << max(0, count - 1).bit_length()
        self.most = [most] * (2 * self.leaves)

    def take(self, need: int) -> int:
        """The first sequence with room for ``need`` tokens, which are taken."""
        most, node = self.most, 1
        while node < self.leaves:
            node *= 2
            if most[node] < need:
                node += 1
        found = node - self.leaves
        most[node] -= need
        while node > 1:
            node //= 2
            most[node] = max(most[2 * node], most[2 * node + 1])
        return found


def first_fit_decreasing(pieces: list[Piece], size: int) -> list[list[Piece]]:
    """Sequences of at most ``size`` tokens; no piece is longer than that."""
    room, sequences = Room(len(pieces), size), []
    for piece in sorted(pieces, key=lambda p: -p.length):
        at = room.take(piece.length)
        if at == len(sequences):
            sequences.append([])
        sequences[at].append(piece)
    return sequences


def _fill(gap: int, source: list[Piece]) -> list[Piece]:
    """Up to ``gap`` tokens taken off the end of ``source``."""
    taken = []
    while gap and source:
        doc, start, length = source.pop()
        kept = max(0, length - gap)
        if kept:
            source.append(Piece(doc, start, kept))
        taken.append(Piece(doc, start + kept, length - kept))
        gap -= length - kept
    return taken


def close_gaps(sequences: list[list[Piece]], size: int) -> list[list[Piece]]:
    """The same tokens in full sequences: the emptiest ones are used up to fill the others. The last one that
    isn't full is cut into sequences whose lengths are powers of two."""
    used = lambda sequence: sum(piece.length for piece in sequence)
    full = [s for s in sequences if used(s) == size]
    rest = sorted((s for s in sequences if used(s) < size), key=used)
    while rest:
        fullest = rest.pop()
        gap, left = size - used(fullest), 0
        while gap and left < len(rest):
            moved = _fill(gap, rest[left])
            fullest += moved
            gap -= used(moved)
            left += not rest[left]
        rest = rest[left:]
        if gap:
            while fullest:
                full.append(_fill(1 << (used(fullest).bit_length() - 1), fullest))
        else:
            full.append(fullest)
    return full


def pack_group(lengths: list[int], size: int) -> list[list[Piece]]:
    """Sequences that hold each token of documents of these lengths once."""
    whole = [[Piece(doc, at, size)] for doc, n in enumerate(lengths) for at in range(0, n - size + 1, size)]
    rests = [Piece(doc, n - n % size, n % size) for doc, n in enumerate(lengths) if n % size]
    return whole + close_gaps(first_fit_decreasing(rests, size), size)


def pack_sequences(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text", size: int = SEQUENCE_TOKENS,
                   seed: int = 0) -> DataFrame:
    """Tokenise whole texts with the byte-level ``tokenizer.json`` at ``vocabulary`` and pack them.

    One row per piece of a document: its ids (little-endian unsigned integers of 4 bytes), where it starts in its
    document of ``doc_tokens`` ids, and where in its sequence. Sequences hold ``size`` ids but for a few per group,
    whose lengths are smaller powers of two, so none needs padding if ``size`` is a power of two. Special tokens'
    strings in a text become special tokens.

    Every document ends with the id 0; a null or empty text is that id alone. Repeated rows and rows without id are
    packed like others: groups are drawn from the rows' places in the input, not from their content. An empty table
    gives no rows. Only the two named columns are read. The driver reads the vocabulary and sends it to the executors.
    """
    shared = docs.sparkSession.sparkContext.broadcast(load_vocabulary(vocabulary))
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def flush(doc_ids: list, tokens: list[np.ndarray], first: int) -> Iterator[pa.RecordBatch]:
        sequences = pack_group([len(t) for t in tokens], size)
        for at in range(0, len(sequences), 1000):
            rows = []
            for sequence_id, sequence in enumerate(sequences[at: at + 1000], first + at):
                offset = 0
                for doc, start, length in sequence:
                    rows.append((doc_ids[doc], start, length, tokens[doc][start: start + length].tobytes(), len(tokens[doc]), sequence_id, offset))
                    offset += length
            kinds = [pa.binary() if name == "ids" else pa.int64() for name in names]
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names)
        return len(sequences)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(*shared.value)
        doc_ids, tokens, held, next_id = [], [], 0, None
        for batch in batches:
            if next_id is None and len(batch):
                next_id = batch.column(2)[0].as_py()  # row numbers of a partition start at a multiple of 2^33
            for doc, one in zip(batch.column(0).to_pylist(), batch.column(1)):
                doc_ids.append(doc)
                tokens.append(np.append(encoder.encode(one.as_py() or ""), END_ID).astype("<u4"))
                held += len(tokens[-1])
                if held >= GROUP_TOKENS:
                    next_id += yield from flush(doc_ids, tokens, next_id)
                    doc_ids, tokens, held = [], [], 0
        if tokens:
            yield from flush(doc_ids, tokens, next_id)

    dealt = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), F.monotonically_increasing_id().alias("row"))
    dealt = dealt.repartition(F.xxhash64("row", F.lit(seed)))
    return dealt.select("doc_id", "text", F.monotonically_increasing_id().alias("row")).mapInArrow(pack, PIECE_SCHEMA)
