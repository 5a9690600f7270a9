"""Token ids packed into rows of equal length, ready to be read as matrices.

Every document is tokenised and closed with an end token. Documents longer than a row are split
into segments, of which all but the last fill a row. The segments of a chunk of documents are
placed best-fit decreasing: longest first, each into the row with the least room that still
holds it. A segment tree over the possible amounts of room finds that row in logarithmic time.
No document is shuffled: each task packs the documents it reads, chunk by chunk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.byte_pairs import Encoder, load_ranks

ROW_TOKENS = 2048
#: Tokens that a task gathers before it packs them; bounds its memory.
CHUNK_TOKENS = 4_000_000

PACKED_SCHEMA = ("ids binary, positions binary, cu_seqlens array<int>, doc_ids array<bigint>, doc_offsets array<int>, "
                 "n_tokens int")


class RoomTree:
    """The amounts of room, 0 to ``most``, that some open row has; finds the least one that suffices."""

    def __init__(self, most: int):
        self.size = 1 << most.bit_length()
        self.used = bytearray(2 * self.size)
        self.rows: list[list[int]] = [[] for _ in range(most + 1)]

    def add(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        node = room + self.size
        while node and not self.used[node]:
            self.used[node] = 1
            node >>= 1

    def take(self, need: int) -> tuple[int, int] | None:
        """``(room, row)`` of a row with the least room of at least ``need``, which is removed; None if there is none."""
        node = need + self.size
        if not self.used[node]:
            while node > 1 and (node & 1 or not self.used[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node if self.used[2 * node] else 2 * node + 1
        room = node - self.size
        row = self.rows[room].pop()
        if not self.rows[room]:
            self.used[node] = 0
            while node > 1 and not self.used[node ^ 1]:
                node >>= 1
                self.used[node] = 0
        return room, row


def pack_lengths(lengths: np.ndarray, row_tokens: int) -> list[list[int]]:
    """Best-fit decreasing: the segments of each row, by their index in ``lengths`` (each 1 to ``row_tokens``)."""
    rows: list[list[int]] = []
    tree = RoomTree(row_tokens)
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        room, row = tree.take(need) or (row_tokens, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(i)
        if room > need:
            tree.add(room - need, row)
    return rows


def pack_documents(docs: list[tuple[int | None, np.ndarray]], row_tokens: int, pad_id: int) -> Iterator[dict]:
    """Rows holding all tokens of ``docs`` (id, tokens), padded to ``row_tokens``.

    ``cu_seqlens`` are the segments' cumulative lengths from 0, ``positions`` each token's place in its
    segment, starting anew at every segment, and ``doc_offsets`` where in its document a segment starts.
    """
    segments = [(doc, at, tokens[at: at + row_tokens]) for doc, tokens in docs for at in range(0, len(tokens), row_tokens)]
    counting = np.arange(row_tokens, dtype=np.uint32)
    for row in pack_lengths(np.array([len(s[2]) for s in segments], np.int64), row_tokens):
        parts = [segments[i] for i in row]
        lengths = [len(tokens) for _, _, tokens in parts]
        total = sum(lengths)
        ids, positions = np.full(row_tokens, pad_id, "<u4"), np.zeros(row_tokens, "<u4")
        ids[:total] = np.concatenate([tokens for _, _, tokens in parts])
        positions[:total] = np.concatenate([counting[:n] for n in lengths])
        yield {
            "ids": ids, "positions": positions, "cu_seqlens": np.concatenate([[0], np.cumsum(lengths)]).tolist(),
            "doc_ids": [doc for doc, _, _ in parts], "doc_offsets": [at for _, at, _ in parts], "n_tokens": total,
        }


def pack_tokens(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text", row_tokens: int = ROW_TOKENS) -> DataFrame:
    """Tokenise whole texts with the rank file ``vocabulary`` and pack them.

    The driver reads the file and sends it to the executors. ``ids`` and ``positions`` hold ``row_tokens``
    little-endian unsigned integers, of 2 bytes each if all ids and positions fit, else of 4: the rows'
    buffers, one after the other, are a matrix. The end token (the first free id) closes each document and
    pads rows. A null or empty text is just its end token, so every document has a segment. An empty
    table gives no rows. Only the two named columns are read.
    """
    ranks = load_ranks(vocabulary)
    end = max(ranks.values(), default=-1) + 1
    width = np.dtype("<u2" if max(end, row_tokens) < 1 << 16 else "<u4")
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    schema = pa.schema([("ids", pa.binary()), ("positions", pa.binary()), ("cu_seqlens", pa.list_(pa.int32())),
                        ("doc_ids", pa.list_(pa.int64())), ("doc_offsets", pa.list_(pa.int32())), ("n_tokens", pa.int32())])

    def flush(held: list) -> Iterator[pa.RecordBatch]:
        rows = []
        for row in pack_documents(held, row_tokens, end):
            rows.append(row | {k: row[k].astype(width).tobytes() for k in ("ids", "positions")})
            if len(rows) == 1000:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows = []
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        held, tokens = [], 0
        for batch in batches:
            for doc, one in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encoder.encode(one.as_py() or ""), np.uint32(end))
                held.append((doc, ids))
                tokens += len(ids)
                if tokens >= CHUNK_TOKENS:
                    yield from flush(held)
                    held, tokens = [], 0
        yield from flush(held)

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(pack, PACKED_SCHEMA)
