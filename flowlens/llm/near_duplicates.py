"""Groups of near-duplicate texts by ProbMinHash.

A text is the weighted set of its shingles of five words, a shingle's weight being how often it
occurs. Signatures estimate the probability Jaccard similarity of two such sets, which is the
plain Jaccard similarity if all weights are equal. Texts that agree in a whole band of their
signature share a bucket. Links are found in two steps, neither of which lists all pairs:

1. Every text is compared with one leader of each of its buckets, drawn anew for every bucket.
   That joins all but a few members of a large group, at a cost in proportion to its size.
2. Buckets that still hold several groups are searched for the links between them, in blocks.

All links are checked by the exact similarity of the two shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.shared import bounded_lookup
from flowlens.operators.graph import connected_components
from flowlens.session import cut_lineage

#: Texts at least this similar are linked.
SIMILARITY = 0.8

#: Consecutive words of a shingle.
SHINGLE_WORDS = 5
#: Signature registers: BANDS bands of ROWS registers each.
BANDS, ROWS = 20, 5
REGISTERS = BANDS * ROWS
#: Characters of texts that are hashed together.
CHUNK_CHARS = 4_000_000
#: Most candidate texts whose keys are sent to every executor; more are joined by a shuffle.
BROADCAST_TEXTS = 1_000_000
#: Members of a bucket that are compared in one go.
BLOCK = 500
#: A shingle's low bits hold its count in stored sets.
COUNT_BITS = 20

_WORDS = np.array([i + 32 if 65 <= i < 91 else i if 48 <= i < 58 or 97 <= i < 123 or i >= 128 else 32 for i in range(256)], np.uint8)
_BASE = 0x9E3779B97F4A7C15


def scramble(x: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit numbers whose bits look random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(text number, shingle, count)`` of the distinct shingles of each text, sorted by text and shingle.
    At most 2^20 texts at a time; shingles are 44-bit hashes.

    A text of fewer words than a shingle, but not none, is one shingle.
    """
    letters = _WORDS[np.frombuffer(b" ".join([b"", *(t or b"" for t in texts), b""]), np.uint8)]
    ends = np.cumsum([len(t or b"") + 1 for t in texts])
    blank = letters == 32
    first = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
    last = np.flatnonzero(~blank[:-1] & blank[1:]) + 1
    if not len(first):
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64)
    # A word's hash is the sum of letter times power, moved back to power 0 by the inverse powers.
    inverse = pow(_BASE, -1, 1 << 64)
    powers = np.cumprod(np.full(len(letters), _BASE, np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(letters * powers, dtype=np.uint64)])
    back = np.cumprod(np.full(len(letters), inverse, np.uint64))
    word = scramble((sums[last] - sums[first]) * back[first])
    owner = np.searchsorted(ends, first, "left")
    counts = np.bincount(owner, minlength=len(texts))
    starts = np.cumsum(counts) - counts
    mixed = np.zeros(len(word), np.uint64)
    left = counts[owner] - (np.arange(len(word)) - starts[owner])
    for i in range(SHINGLE_WORDS):
        part = np.zeros(len(word), np.uint64)
        part[: len(word) - i] = word[i:]
        mixed = np.where(left > i, scramble(mixed + part + np.uint64(i + 1)), mixed)
    whole = (left >= SHINGLE_WORDS) | (left == counts[owner])
    # Text number and shingle in one number, so one plain sort is enough.
    both = np.sort((owner[whole].astype(np.uint64) << np.uint64(64 - COUNT_BITS)) | (mixed[whole] >> np.uint64(COUNT_BITS)))
    new = np.flatnonzero(np.concatenate([[True], both[1:] != both[:-1]]))
    kept = both[new]
    return (kept >> np.uint64(64 - COUNT_BITS)).astype(np.int64), kept & np.uint64((1 << 64 - COUNT_BITS) - 1), np.diff(np.append(new, len(both)))


def signatures(owner: np.ndarray, shingle: np.ndarray, count: np.ndarray, texts: int) -> np.ndarray:
    """ProbMinHash signatures, one row of REGISTERS shingles per text.

    Each shingle arrives again and again after exponential waits, at a rate of its count, each time at
    a random register, and a register keeps its first arrival. Two texts then agree in a register with
    a probability equal to their probability Jaccard similarity. A shingle is done once its next
    arrival is later than anything its text's registers still wait for.
    """
    first = np.full(texts * REGISTERS, np.inf)
    arrivals = []
    live, state, time = np.arange(len(owner)), scramble(shingle), np.zeros(len(owner))
    while len(live):
        state = scramble(state + np.uint64(_BASE))
        wait = -np.log(((state >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53))
        time = time + wait / count[live]
        register = owner[live] * REGISTERS + (scramble(state ^ np.uint64(0x5851F42D4C957F2D)) % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(first, register, time)
        arrivals.append((register, time, live))
        going = time < first.reshape(texts, REGISTERS).max(1)[owner[live]]
        live, state, time = live[going], state[going], time[going]
    result = np.zeros(texts * REGISTERS, np.uint64)
    for register, time, row in arrivals:
        kept = time == first[register]
        result[register[kept]] = shingle[row[kept]]
    return result.reshape(texts, REGISTERS)


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Probability Jaccard similarity of two stored sets: for each common shingle, 1 over the sum over all
    shingles of the larger of the two weights, each relative to that shingle's weight in the same text."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    low = np.uint64(COUNT_BITS)
    mask = np.uint64((1 << COUNT_BITS) - 1)
    names_a, names_b = a >> low, b >> low
    at = np.minimum(np.searchsorted(names_b, names_a), len(b) - 1)
    common = names_b[at] == names_a
    if not common.any():
        return 0.0
    x, y = (a & mask).astype(np.float64), (b & mask).astype(np.float64)
    x_common, y_common = x[common], y[at[common]]
    x_only, y_only = x[~common].sum(), y.sum() - y_common.sum()
    # max(x/xd, y/yd) is x/xd where x/y >= xd/yd: sorted by that ratio, prefix sums give every d's total.
    ratio = x_common / y_common
    order = np.argsort(ratio)
    ratio, x_common, y_common = ratio[order], x_common[order], y_common[order]
    split = np.searchsorted(ratio, ratio, "left")
    below = np.concatenate([[0], np.cumsum(y_common)])[split]
    above = x_common.sum() - np.concatenate([[0], np.cumsum(x_common)])[split]
    return float((1 / ((above + x_only) / x_common + (below + y_only) / y_common)).sum())


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    for batch in batches:
        keys, texts = batch.column(0).to_numpy(), batch.column(1).to_pylist()
        first, size = 0, 0
        for i, text in enumerate(texts):
            size += len(text)
            if size >= CHUNK_CHARS or i + 1 == len(texts):
                yield keys[first: i + 1], texts[first: i + 1]
                first, size = i + 1, 0


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Band hashes; texts without words have none."""
    for keys, texts in _chunks(batches):
        found = signatures(*shingles(texts), len(texts))
        some = found.any(1)
        band = np.zeros((len(texts), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
        for row in range(ROWS):
            band = scramble(band * np.uint64(_BASE) + found[:, row::ROWS])
        yield pa.RecordBatch.from_arrays([
            pa.array(keys[some]), pa.array(list(band[some].astype(np.int64)), pa.list_(pa.int64())),
        ], ["key", "bands"])


def _collect_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for keys, texts in _chunks(batches):
        owner, shingle, count = shingles(texts)
        stored = (shingle << np.uint64(COUNT_BITS)) | np.minimum(count, (1 << COUNT_BITS) - 1).astype(np.uint64)
        ends = np.searchsorted(owner, np.arange(len(texts) + 1))
        sets = [stored[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])]
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(sets, pa.binary())], ["key", "shingles"])


def _verify(threshold: float):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [[np.frombuffer(x, np.uint64) for x in batch.column(i).to_pylist()] for i in (2, 3)]
            near = np.array([similarity(a, b) >= threshold for a, b in zip(*sets)], bool)
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(near)), batch.column(1).filter(pa.array(near))], ["src", "dst"])

    return verify


def _link_groups(threshold: float):
    """Links that join the groups of one block of a bucket."""

    def link(table: pa.Table) -> pa.Table:
        groups = table["component"].to_numpy()
        # The largest group comes first: its members needn't be compared with each other.
        _, number, members = np.unique(groups, return_inverse=True, return_counts=True)
        table = table.take(pa.array(np.lexsort((number, -members[number]))))
        groups, band = table["component"].to_numpy(), table["band"][0].as_py()
        bands = np.array(table["bands"].to_pylist(), np.int64)
        sets = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]
        ends = np.cumsum([len(x) for x in sets])
        starts = ends - [len(x) for x in sets]
        flat = np.concatenate(sets)
        names, place = np.unique(flat >> np.uint64(COUNT_BITS), return_inverse=True)
        weight = (flat & np.uint64((1 << COUNT_BITS) - 1)).astype(np.float64)
        share = weight / np.repeat(np.add.reduceat(weight, starts), ends - starts)
        own, root, links = np.zeros(len(names)), groups.copy(), []
        for i in range(1, len(groups)):
            other = np.flatnonzero(root[:i] != root[i])
            # Texts that share several bands meet in several buckets; the first of these compares them.
            other = other[(bands[other] == bands[i]).argmax(1) == band]
            if not len(other):
                continue
            # Two texts are never more similar than the sum of the smaller shares of their common shingles.
            mine = slice(starts[i], ends[i])
            own[place[mine]] = share[mine]
            most = np.add.reduceat(np.minimum(share[:starts[i]], own[place[:starts[i]]]), starts[:i])[other]
            own[place[mine]] = 0
            for j in other[np.argsort(-most)][: np.count_nonzero(most >= threshold - 1e-9)]:
                if root[i] != root[j] and similarity(sets[i], sets[j]) >= threshold:
                    links.append((groups[i], groups[j]))
                    root[root == root[j]] = root[i]
        return pa.table({"src": pa.array([a for a, _ in links], pa.int64()), "dst": pa.array([b for _, b in links], pa.int64())})

    return link


def near_duplicate_groups(docs: DataFrame, text: str = "text", threshold: float = SIMILARITY) -> DataFrame:
    """``(key, component)`` for the texts that have near-duplicates; a text's key is ``xxhash64`` of it."""
    texts = docs.where(F.col(text).isNotNull()).select(F.xxhash64(text).alias("key"), F.col(text).cast("binary").alias("text"))
    signed = texts.mapInArrow(_sign, "key long, bands array<bigint>")
    signed = cut_lineage(signed.groupBy("key").agg(F.first("bands").alias("bands")))
    members = signed.select("key", F.posexplode("bands").alias("band", "bucket"))
    leaders = members.groupBy("bucket").agg(
        F.min(F.struct(F.xxhash64("key", "bucket").alias("draw"), "key"))["key"].alias("leader"), F.count(F.lit(1)).alias("size")
    ).where("size > 1")
    shared = cut_lineage(members.join(leaders, "bucket"))
    wanted = bounded_lookup(shared.select("key").distinct(), BROADCAST_TEXTS)
    sets = cut_lineage(
        texts.join(wanted, "key", "left_semi").mapInArrow(_collect_shingles, "key long, shingles binary")
        .groupBy("key").agg(F.first("shingles").alias("shingles"))
    )
    pairs = shared.where("key <> leader").select("key", "leader").distinct()
    links = (
        pairs.join(sets.withColumnRenamed("shingles", "a"), "key")
        .join(sets.select(F.col("key").alias("leader"), F.col("shingles").alias("b")), "leader")
        .select("key", "leader", "a", "b").mapInArrow(_verify(threshold), "src long, dst long")
    )
    grouped = cut_lineage(connected_components(cut_lineage(links)).withColumnRenamed("node", "key"))

    placed = shared.join(grouped, "key", "left").select("band", "bucket", "key", "size", F.coalesce("component", "key").alias("component"))
    several = placed.groupBy("bucket").agg(F.min("component").alias("_a"), F.max("component").alias("_b")).where("_a <> _b").select("bucket")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    block = F.pmod(F.xxhash64("key"), blocks).cast("int")
    apart = (
        placed.join(several, "bucket").withColumn("_block", block)
        .withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("band", "bucket", F.least("_block", "_other").alias("_i"), F.greatest("_block", "_other").alias("_j"), "key", "component")
        .join(signed, "key").join(sets, "key")
    )
    more = apart.groupBy("bucket", "_i", "_j").applyInArrow(_link_groups(threshold), "src long, dst long")
    joined = connected_components(cut_lineage(more.distinct())).select(F.col("node").alias("_old"), F.col("component").alias("_new"))
    everyone = shared.select("key").distinct().join(grouped, "key", "left").select("key", F.coalesce("component", "key").alias("component"))
    final = everyone.join(joined, F.col("component") == F.col("_old"), "left")
    return cut_lineage(final.select("key", F.coalesce("_new", "component").alias("component")))


def label_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = SIMILARITY) -> DataFrame:
    """``(doc_id, class_id, class_size)`` for every row: its class's smallest id and number of rows.

    Equal texts share a class, as do texts joined by a chain of links of at least ``threshold``. Texts without
    words are equal only to the same text. Null texts are documents of their own. Rows that repeat an id are
    counted each. An empty table gives an empty result.
    """
    groups = near_duplicate_groups(docs, text, threshold)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("key"), F.col(text).isNull().alias("_null"))
    named = rows.join(groups, "key", "left").select("doc_id", F.coalesce("component", "key").alias("_class"), "_null")
    classes = named.where("NOT _null").groupBy("_class").agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("class_size"))
    found = named.where("NOT _null").join(classes, "_class").select("doc_id", "class_id", "class_size")
    return found.union(named.where("_null").select("doc_id", "doc_id", F.lit(1).cast("long")))


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = SIMILARITY) -> DataFrame:
    """``docs`` without the rows whose class has a smaller id. Rows that repeat both id and text are kept once.

    Only ids and text hashes are joined; texts move only if there are such repeated rows or the list of
    rows to drop is too long to broadcast.
    """
    groups = near_duplicate_groups(docs, text, threshold).withColumnRenamed("key", "_key")
    rows = docs.where(F.col(text).isNotNull()).select(F.col(doc_id).alias("_id"), F.xxhash64(text).alias("_key"))
    named = rows.join(groups, "_key", "left").select("_id", "_key", F.coalesce("component", "_key").alias("_class"))
    first = named.groupBy("_class").agg(F.min(F.struct(F.col("_id").isNull(), "_id", "_key")).alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    own = F.struct(F.col("_id").isNull(), "_id", "_key")
    placed = cut_lineage(named.join(first, "_class").select("_id", "_key", own.eqNullSafe(F.col("_first")).alias("_stays")))
    dropped = bounded_lookup(placed.where("NOT _stays").select("_id", "_key").distinct(), BROADCAST_TEXTS)
    kept = docs.join(dropped, F.col(doc_id).eqNullSafe(F.col("_id")) & (F.xxhash64(text) == F.col("_key")), "left_anti")
    repeats = placed.where("_stays").groupBy("_id", "_key").count().where("count > 1")
    return kept if repeats.isEmpty() else kept.dropDuplicates([doc_id, text])
