"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

The ring has a fixed number of cells. Every shard owns several virtual nodes on it, and a
key belongs to the shard of the first virtual node clockwise from its cell. A shard takes
no more than its share of the rows: keys that find it full go on clockwise to the next
shard with room. The shares add up to the number of rows, so shard sizes differ by one row
at most, while most keys stay where the plain ring puts them when a shard is added.

Only the row counts of the ring's cells, a fixed number of them, reach the driver. Rows are
numbered within their cell, and the cell's plan turns that number into a shard and a place.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RING_CELLS = 1 << 16
VIRTUAL_NODES = 64


def ring_owners(shards: int, virtual_nodes: int = VIRTUAL_NODES, cells: int = RING_CELLS) -> tuple[list[int], list[int]]:
    """Sorted cells of all virtual nodes, and the shard that owns each of them."""
    nodes = sorted(
        (int.from_bytes(hashlib.sha256(f"{shard}/{node}".encode()).digest()[:8], "big") % cells, shard)
        for shard in range(shards)
        for node in range(virtual_nodes)
    )
    return [cell for cell, _ in nodes], [shard for _, shard in nodes]


def plan_loads(counts: dict[int, int], shards: int, virtual_nodes: int = VIRTUAL_NODES,
               cells: int = RING_CELLS) -> list[tuple[int, int, int, int, int]]:
    """Deal the rows of each ring cell out to shards: ``(cell, first, last, shard, place)`` says
    that the cell's rows numbered ``first`` to ``last`` go to ``shard``, from ``place`` on."""
    places, owners = ring_owners(shards, virtual_nodes, cells)
    total = sum(counts.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    filled = [0] * shards
    left: dict[int, int] = {}
    plan = []

    def take(cell: int, shard: int, wanted: int) -> int:
        n = min(wanted, room[shard] - filled[shard])
        if n:
            first = counts[cell] - left[cell] + 1
            plan.append((cell, first, first + n - 1, shard, filled[shard]))
            filled[shard] += n
            left[cell] -= n
        return n

    # First every shard takes its own keys, then those still waiting walk on clockwise.
    for cell in sorted(counts):
        left[cell] = counts[cell]
        take(cell, owners[bisect_left(places, cell) % len(places)], left[cell])
    for cell in sorted(c for c, n in left.items() if n):
        node = bisect_left(places, cell)
        while left[cell]:
            node += 1
            take(cell, owners[node % len(places)], left[cell])
    return plan


def shard_rows(df: DataFrame, key: str, shards: int, virtual_nodes: int = VIRTUAL_NODES) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (the row's gapless number in its shard, from 0).

    A null key is a key like any other. Rows that repeat a key share a ring cell, yet are
    separate rows and may go to neighbouring shards. An empty table gives an empty table.
    ``shard`` and ``slot`` replace columns of these names.
    """
    rows = df.drop("shard", "slot").withColumn("_cell", F.pmod(F.xxhash64(F.col(key)), F.lit(RING_CELLS)).cast("int"))
    counts = {r["_cell"]: r["count"] for r in rows.groupBy("_cell").count().collect()}  # RING_CELLS rows at most
    plan = df.sparkSession.createDataFrame(
        plan_loads(counts, shards, virtual_nodes), "_cell int, _first long, _last long, shard int, _place long"
    )
    runs = plan.groupBy("_cell").agg(F.collect_list(F.struct("_first", "_last", "shard", "_place")).alias("_runs"))
    others = [F.col(c) for c in rows.columns if c not in ("_cell", key)]
    comparable = [c for c, t in df.dtypes if c not in (key, "shard", "slot") and not t.startswith(("map", "variant"))]
    in_cell = Window.partitionBy("_cell").orderBy(key, *comparable)
    run = F.filter("_runs", lambda r: F.col("_row").between(r["_first"], r["_last"]))[0]
    return (
        rows.withColumn("_row", F.row_number().over(in_cell))
        .join(F.broadcast(runs), "_cell")
        .withColumn("_run", run)
        .select(F.col(key), *others, F.col("_run.shard").alias("shard"),
                (F.col("_run._place") + F.col("_row") - F.col("_run._first")).alias("slot"))
        .select(*[c for c in df.columns if c not in ("shard", "slot")], "shard", "slot")
    )
