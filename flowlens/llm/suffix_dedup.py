"""Removal of long byte strings that occur more than once, by suffix sorting.

Sorting the suffixes of a whole corpus moves every byte many times over, so the corpus is first cut
down without losing a repeat. In every window of the wanted length, the 64 bytes of least hash are
its anchor; equal windows have equal anchors. Anchors that occur once rule their windows out. The
others' windows are cut out as pieces, equal pieces are kept once, and pieces of one anchor meet in
one task. There the difference-cover algorithm sorts their suffixes: it names the sampled triples by
their rank, recurses on the names, merges the remaining suffixes in, and compares neighbours.

An anchor shared by very many different pieces is dealt out over blocks that are sorted separately.
Windows are then also counted across its blocks by their hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.shared import bounded_lookup
from flowlens.session import cut_lineage

#: Bytes of a string that counts as repeated, and of an anchor.
MIN_BYTES, ANCHOR = 400, 64
#: Different pieces of an anchor that are sorted together.
BLOCK_PIECES = 1000
#: Most anchors divided into blocks whose names are sent to every executor; more are joined by a shuffle.
DIVIDED_ANCHORS = 100_000
#: Anchors of at least so many runs are kept without an exact count, up to a number of anchors.
FREQUENT_RUNS, FREQUENT_ANCHORS = 5_000, 500
#: Bytes sorted together, unless one block of an anchor has more.
SORT_BYTES = 1_000_000
#: Bytes of text whose anchors are found together.
CHUNK_BYTES = 4_000_000
#: Most intervals that are sent to every executor; more are joined by a shuffle.
BROADCAST_INTERVALS = 2_000_000

_BASE = 0x9E3779B97F4A7C15


def window_hashes(letters: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` bytes, built from runs of doubling length."""
    part = letters.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93) + np.uint64(0x2545F4914F6CDD1D)
    whole, done, size, power = None, 0, 1, _BASE
    while True:
        if length & size:
            if whole is None:
                whole = part
            else:
                n = len(letters) - done - size + 1
                whole = whole[:n] * np.uint64(power) + part[done: done + n]
            done += size
        if done == length:
            break
        part = part[:-size] * np.uint64(power) + part[size:]
        size, power = 2 * size, power * power % (1 << 64)
    whole = (whole ^ (whole >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    return whole ^ (whole >> np.uint64(29))


def anchors(texts: list[bytes], length: int = MIN_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(text number, anchor hash, first start, end)``: runs of window starts that share their anchor."""
    sizes = np.array([len(t) for t in texts])
    letters = np.frombuffer(b"".join(texts), np.uint8)
    empty = np.empty(0, np.int64)
    if len(letters) < length:
        return empty, empty, empty, empty
    ends = np.cumsum(sizes)
    hashes = window_hashes(letters, ANCHOR)
    bits = np.uint64(len(letters).bit_length())
    # Hash above, place below: the least is the leftmost place of the least hash.
    least = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64)
    reach, span = length - ANCHOR + 1, 1
    while 2 * span <= reach:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    rest = reach - span
    if rest:
        least = np.minimum(least[:-rest], least[rest:])
    place = (least & np.uint64((1 << int(bits)) - 1)).astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), sizes)[: len(place)]
    inside = np.arange(len(place)) + length <= ends[owner]
    place[~inside] = -1
    edge = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    stop = np.append(edge[1:], len(place))
    keep = place[edge] >= 0
    edge, stop = edge[keep], stop[keep]
    begin = (ends - sizes)[owner[edge]]
    return owner[edge], hashes[place[edge]].astype(np.int64), edge - begin, stop - begin


def suffix_ranks(text: np.ndarray, depth: int, covered: int = 1) -> np.ndarray:
    """Ranks (from 1) of the suffixes of ``text`` (numbers from 1 on) by the difference cover {1, 2} modulo 3.

    The order is right for suffixes that differ within ``depth`` symbols of the original text, of which a
    symbol here covers ``covered``; others may come in any order.
    """
    n = len(text)
    s = np.concatenate([text, np.zeros(4, np.int64)])
    ones, twos = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sample = np.concatenate([ones, twos])
    base = int(s.max()) + 1
    triples = (s[sample] * base + s[sample + 1]) * base + s[sample + 2]
    order = np.argsort(triples, kind="stable")
    ordered = triples[order]
    names = np.empty(len(sample), np.int64)
    names[order] = np.cumsum(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(sample) else order
    if len(sample) and names[order[-1]] < len(sample):
        if 3 * covered < depth:
            names = suffix_ranks(names, depth, 3 * covered)
        else:
            names[order] = np.arange(1, len(sample) + 1)
    ranks = np.zeros(n + 4, np.int64)
    ranks[sample] = names
    # The other suffixes follow from their first symbol and the rank of what comes after it.
    large = n + 4
    zeros = np.arange(0, n, 3)
    by_one = s[zeros] * large + ranks[zeros + 1]
    turn = np.argsort(by_one, kind="stable")
    zeros, by_one = zeros[turn], by_one[turn]
    in_order = np.empty(len(sample), np.int64)
    in_order[names - 1] = sample
    in_order = in_order[in_order < n]
    one, two = in_order[in_order % 3 == 1], in_order[in_order % 3 == 2]
    by_two = (s[zeros] * base + s[zeros + 1]) * large + ranks[zeros + 2]
    before = np.searchsorted(s[one] * large + ranks[one + 1], by_one) + np.searchsorted((s[two] * base + s[two + 1]) * large + ranks[two + 2], by_two)
    result = np.empty(n, np.int64)
    before = np.maximum.accumulate(before) if len(before) else before
    result[zeros] = before + np.arange(1, len(zeros) + 1)
    result[in_order] = np.arange(1, len(in_order) + 1) + np.searchsorted(before, np.arange(len(in_order)), "right")
    return result


def repeated_starts(pieces: list[bytes], length: int = MIN_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """``(offset of each piece, class of each place)``: places whose next ``length`` bytes occur elsewhere in
    ``pieces`` have the same class number, from 1, as those others; all other places have 0."""
    joined = b"\0".join([*pieces, b""])
    offsets = np.concatenate([[0], np.cumsum([len(p) + 1 for p in pieces])])
    letters = np.frombuffer(joined, np.uint8)
    text = letters.astype(np.int64) + 1
    text[offsets[1:] - 1] = 0 + 1
    owner_end = np.repeat(offsets[1:] - 1, np.diff(offsets))
    order = np.empty(len(text), np.int64)
    order[suffix_ranks(text, length) - 1] = np.arange(len(text))
    order = order[order + length <= owner_end[order]]
    eight = np.concatenate([letters, np.zeros(8, np.uint8)]).astype(np.uint64)
    for size in (1, 2, 4):
        eight = eight[:-size] | (eight[size:] << np.uint64(8 * size))
    alike = np.arange(len(order) - 1) if len(order) else order
    for at in [*range(0, length - 7, 8), length - 8]:
        alike = alike[eight[order[alike] + at] == eight[order[alike + 1] + at]]
    classes = np.zeros(len(text), np.int64)
    same = np.zeros(len(order) + 1, bool)
    same[alike + 1] = True  # equal to the one before
    number = np.cumsum(~same[:-1]) if len(order) else order
    member = same[:-1] | same[1:]
    classes[order[member]] = number[member]
    return offsets, classes


def _mark(length: int):
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, texts = batch.column(0).to_numpy(), batch.column(1).to_pylist()
            first, size = 0, 0
            for i, text in enumerate(texts):
                size += len(text)
                if size < CHUNK_BYTES and i + 1 < len(texts):
                    continue
                owner, anchor, start, end = anchors(texts[first: i + 1], length)
                cuts = np.searchsorted(owner, np.arange(i + 2 - first)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(cuts), pa.array(x.astype(kind))) for x, kind in ((anchor, np.int64), (start, np.int32), (end, np.int32))]
                yield pa.RecordBatch.from_arrays([pa.array(keys[first: i + 1]), *lists], ["key", "anchors", "starts", "ends"])
                first, size = i + 1, 0

    return mark


def _runs(flags: np.ndarray) -> list[int]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return edges.tolist()


FOUND = pa.schema([("anchor", pa.int64()), ("piece", pa.int64()), ("runs", pa.list_(pa.int32())), ("part", pa.int32()), ("windows", pa.binary())])
FOUND_DDL = "anchor long, piece long, runs array<int>, part int, windows binary"


def _sort_pieces(length: int):
    """For each piece the runs ``[first, end)`` of starts whose window occurs again.

    An anchor divided into n blocks also gets up to n rows per block without a piece: ``windows`` holds the
    (hash, piece, start) of one window of each kind in the block, parted by hash."""

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size, last = 0, None

        def flush() -> pa.RecordBatch:
            offsets, classes = repeated_starts([h[4] for h in held], length)
            rows, kinds = [], {}
            for (anchor, piece, several, blocks, data), at in zip(held, offsets):
                own = classes[at: at + len(data) - length + 1]
                rows.append({"anchor": anchor, "piece": piece, "runs": _runs((own > 0) | several)})
                if blocks > 1:
                    hashes = window_hashes(np.frombuffer(data, np.uint8), length).astype(np.int64)
                    kinds.setdefault((anchor, blocks), []).append((np.stack([hashes, np.full(len(own), piece), np.arange(len(own))], 1), own))
            for (anchor, blocks), parts in kinds.items():
                windows, own = (np.concatenate(x) for x in zip(*parts))
                firsts = np.unique(own, return_index=True)[1]
                windows = np.concatenate([windows[own == 0], windows[firsts[own[firsts] > 0]]])
                part = windows[:, 0] % blocks
                order = np.argsort(part, kind="stable")
                cuts = np.searchsorted(part[order], np.arange(blocks + 1))
                rows += [{"anchor": anchor, "part": i, "windows": windows[order[cuts[i]: cuts[i + 1]]].tobytes()} for i in range(blocks)]
            return pa.RecordBatch.from_pylist(rows, FOUND)

        for batch in batches:
            for row in zip(*(batch.column(n).to_pylist() for n in ("anchor", "piece", "several", "blocks", "data", "block"))):
                if size >= SORT_BYTES and (row[0], row[5]) != last:
                    yield flush()
                    held, size = [], 0
                last = (row[0], row[5])
                held.append(row[:5])
                size += len(row[4])
        if held:
            yield flush()

    return sort


def _match_blocks(table: pa.Table) -> pa.Table:
    """Starts of one part of an anchor's windows that occur in several of its blocks."""
    windows = np.frombuffer(b"".join(table["windows"].to_pylist()), np.int64).reshape(-1, 3)
    _, kind, counts = np.unique(windows[:, 0], return_inverse=True, return_counts=True)
    again = windows[counts[kind] > 1]
    again = again[np.lexsort((again[:, 2], again[:, 1]))]
    edges = np.flatnonzero(np.diff(again[:, 1])) + 1
    rows = [{"anchor": table["anchor"][0].as_py(), "piece": int(w[0, 1]), "runs": [x for i in w[:, 2].tolist() for x in (i, i + 1)]}
            for w in np.split(again, edges) if len(w)]
    return pa.Table.from_pylist(rows, pa.schema([FOUND.field(i) for i in range(3)]))


def _small(df: DataFrame, lists: str) -> DataFrame:
    """``df``, materialised, and marked for broadcasting if its lists are short enough in total."""
    kept = cut_lineage(df)
    total = kept.agg(F.sum(F.size(lists) + 1)).first()[0] or 0
    return F.broadcast(kept) if total <= BROADCAST_INTERVALS else kept


def _frequent_anchors(runs: DataFrame) -> list[int]:
    """Anchors of very many runs, at most FREQUENT_ANCHORS, from a sketch of fixed size."""
    counted = runs.agg(F.expr(f"approx_top_k(anchor, {FREQUENT_ANCHORS}, {20 * FREQUENT_ANCHORS})")).first()[0] or []
    return [x["item"] for x in counted if x["count"] >= FREQUENT_RUNS]


def repeated_windows(docs: DataFrame, text: str = "text", length: int = MIN_BYTES) -> DataFrame:
    """``(key, runs)``: per distinct text (key: ``xxhash64`` of it) the runs ``{first, end}`` of starts of repeated windows."""
    rows = docs.where(F.octet_length(text) >= length).select(F.xxhash64(text).alias("key"), F.col(text).cast("binary").alias("data"))
    marked = rows.mapInArrow(_mark(length), "key long, anchors array<bigint>, starts array<int>, ends array<int>")
    marked = cut_lineage(marked.groupBy("key").agg(
        F.first("anchors").alias("anchors"), F.first("starts").alias("starts"), F.first("ends").alias("ends"), F.count(F.lit(1)).alias("copies")
    ))
    runs = marked.select("key", "copies", F.explode(F.arrays_zip("anchors", "starts", "ends")).alias("r")).select(
        "key", "copies", F.col("r.anchors").alias("anchor"), F.col("r.starts").alias("start"), F.col("r.ends").alias("end"))
    # Very frequent anchors are repeated for sure: their runs needn't meet in one task to be counted.
    frequent = F.col("anchor").isin(_frequent_anchors(runs))
    others = runs.where(~frequent)
    repeated = others.groupBy("anchor").agg(F.sum("copies").alias("n")).where("n > 1").select("anchor")
    wanted = others.join(repeated, "anchor").select(*runs.columns).union(runs.where(frequent)).groupBy("key").agg(
        F.first("copies").alias("copies"), F.collect_list(F.struct("anchor", "start", "end")).alias("wanted"))

    cut = F.substring("data", F.col("w.start") + 1, F.col("w.end") - F.col("w.start") + length - 1)
    pieces = cut_lineage(
        rows.join(wanted, "key").select("key", "copies", "data", F.explode("wanted").alias("w"))
        .select("key", "copies", F.col("w.anchor").alias("anchor"), F.col("w.start").alias("start"), cut.alias("data"))
        .withColumn("piece", F.xxhash64("data"))
    )
    # Copies of a text bring the same rows, so a piece is repeated if any two rows have it.
    distinct = pieces.groupBy("anchor", "piece").agg(F.first("data").alias("data"), (F.count(F.lit(1)) > 1).alias("several"))
    divided = bounded_lookup(
        pieces.groupBy("anchor").agg(F.count_distinct("piece").alias("kinds")).where(F.col("kinds") > BLOCK_PIECES)
        .select("anchor", F.ceil(F.col("kinds") / BLOCK_PIECES).cast("int").alias("_blocks")), DIVIDED_ANCHORS)
    dealt = distinct.join(divided, "anchor", "left").withColumn("blocks", F.coalesce("_blocks", F.lit(1))).drop("_blocks").withColumn(
        "block", F.pmod("piece", F.col("blocks")).cast("int"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = cut_lineage(
        dealt.repartition(parts, "anchor", "block").sortWithinPartitions("anchor", "block")
        .mapInArrow(_sort_pieces(length), FOUND_DDL)
    )
    across = found.where("part IS NOT NULL").select("anchor", "part", "windows").groupBy("anchor", "part").applyInArrow(
        _match_blocks, "anchor long, piece long, runs array<int>")
    pairs = F.transform(F.sequence(F.lit(0), F.size("runs") - 2, F.lit(2)), lambda i: F.struct(
        F.col("runs")[i].alias("first"), F.col("runs")[i + 1].alias("end")))
    within = found.where("part IS NULL").select("anchor", "piece", "runs").union(across).where(F.size("runs") > 0).select(
        "anchor", "piece", F.explode(pairs).alias("run"))
    starts = pieces.select("key", "anchor", "piece", "start").distinct()
    return starts.join(within, ["anchor", "piece"]).groupBy("key").agg(
        F.array_sort(F.collect_set(F.struct((F.col("start") + F.col("run.first")).alias("first"), (F.col("start") + F.col("run.end")).alias("end")))).alias("runs"))


def _covered(runs, length: int):
    """The maximal byte spans ``{first, end}`` covered by windows that start in sorted ``runs``."""
    one = lambda r: F.array(F.struct(r["first"].alias("first"), (r["end"] + length - 1).alias("end")))

    def add(spans, r):
        last = F.element_at(spans, -1)
        grown = F.array(F.struct(last["first"].alias("first"), F.greatest(last["end"], r["end"] + length - 1).alias("end")))
        return F.when(r["first"] <= last["end"], F.concat(F.slice(spans, 1, F.size(spans) - 1), grown)).otherwise(F.concat(spans, one(r)))

    return F.aggregate(F.slice(runs, 2, F.greatest(F.size(runs) - 1, F.lit(0))), one(runs[0]), add)


def remove_repeats(docs: DataFrame, text: str = "text", length: int = MIN_BYTES) -> DataFrame:
    """Add ``spans``, the byte ranges ``{first, end}`` of ``text`` covered by strings of ``length`` bytes that also start
    anywhere else, and ``kept``, the other bytes. Columns of these names are replaced.

    Texts are taken as UTF-8; a cut may fall inside a character, hence the binary ``kept``. Matches never cross
    documents. A null text is empty. Repeated rows are documents of their own, so their long texts go entirely.
    """
    found = _small(repeated_windows(docs, text, length).select(F.col("key").alias("_key"), _covered(F.col("runs"), length).alias("_spans")), "_spans")
    data = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    none = F.array().cast("array<struct<first:int,end:int>>")
    rows = docs.drop("spans", "kept").join(found, F.xxhash64(text) == F.col("_key"), "left")
    start = F.struct(F.lit(b"").alias("kept"), F.lit(0).alias("at"))
    gap = lambda acc, to: F.substring(data, acc["at"] + 1, to - acc["at"])
    kept = F.aggregate("_spans", start, lambda acc, s: F.struct(F.concat(acc["kept"], gap(acc, s["first"])).alias("kept"), s["end"].alias("at")),
                       lambda acc: F.concat(acc["kept"], gap(acc, F.octet_length(data))))
    own = [c for c in docs.columns if c not in ("spans", "kept")]
    return rows.select(*own, F.coalesce("_spans", none).alias("spans"), F.when(F.col("_spans").isNull(), data).otherwise(kept).alias("kept"))
