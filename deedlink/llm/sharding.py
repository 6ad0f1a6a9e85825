"""Shards from a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many points on a ring. A document belongs to the first point
clockwise of its own position; when that shard is full, it goes on to the next
one. Shards therefore end up equally full, while adding a shard moves little
more than the rows the new shard takes.

The ring is divided into a fixed number of cells. Only the number of rows in
each cell is brought to the driver, which decides how many rows of a cell go
to which shard; the rows themselves are placed by one shuffle of narrow rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deedlink.llm.numbering import numbered
from deedlink.sources.tables import read_table

RING_CELLS = 1 << 15
VIRTUAL_NODES = 128
# Slots that follow a given order are numbered in stretches of 2^14 of its values.
STRETCH_BITS = 14


def clockwise_shards(shards: int, virtual_nodes: int, cells: int) -> list[tuple[int, list[int]]]:
    """The ring's points in order: (last cell of the arc, shards in the order met from it)."""
    points = {}
    for shard in range(shards):
        for node in range(virtual_nodes):
            digest = hashlib.sha256(f"shard {shard} node {node}".encode()).digest()
            points.setdefault(int.from_bytes(digest[:8], "big") % cells, shard)
    owners = sorted(points.items())
    out = []
    for i, (cell, _) in enumerate(owners):
        met: dict[int, None] = {}
        for k in range(len(owners)):
            met.setdefault(owners[(i + k) % len(owners)][1])
            if len(met) == shards:
                break
        # A shard whose points were all taken by others still has its turn, last.
        out.append((cell, [*met, *(s for s in range(shards) if s not in met)]))
    return out


def place_cells(rows: dict[int, int], shards: int, virtual_nodes: int, cells: int,
                slack: float) -> list[tuple[int, int, int, int, int]]:
    """Divide each cell's rows over the shards: (cell, from, to, shard, first slot).

    Rows ``from`` up to but not including ``to`` of a cell go to ``shard``.
    Every cell first fills its own shard; what finds it full moves on by one
    shard at a time. Without slack the capacities add up to the number of
    rows, so that all shards end full, at most one row apart.
    """
    total = sum(rows.values())
    if slack:
        room = [int(-(-total * (1 + slack) // shards))] * shards
    else:
        room = [total // shards + (s < total % shards) for s in range(shards)]
    ring = clockwise_shards(shards, virtual_nodes, cells)
    left, at = [], 0
    for cell in sorted(rows):
        while at < len(ring) and ring[at][0] < cell:
            at += 1
        left.append((cell, 0, rows[cell], ring[at % len(ring)][1]))
    used, placed = [0] * shards, []
    for turn in range(shards):
        rest = []
        for cell, start, end, order in left:
            shard = order[turn]
            take = min(end - start, room[shard] - used[shard])
            if take:
                placed.append((cell, start, start + take, shard, used[shard]))
                used[shard] += take
            if start + take < end:
                rest.append((cell, start + take, end, order))
        left = rest
    return placed


def assign_shards(docs: DataFrame, shards: int, key: Sequence[str] = ("doc_id",), order: Column | None = None,
                  slack: float = 0.0, virtual_nodes: int = VIRTUAL_NODES, cells: int = RING_CELLS) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... within the shard).

    ``key`` places a row on the ring; rows with equal keys, nulls included,
    share a position and may be divided when their shard is full. ``slack`` is
    the share by which a shard may exceed the mean; with none, row counts
    differ by at most one. ``order`` (a long, not negative) makes the slots of
    every shard follow it; without it they follow the ring. Columns of
    ``docs`` called ``shard`` or ``slot`` are replaced. No rows in, no rows out.
    """
    # The caller's columns travel in one struct, so that no name can clash.
    rows = docs.drop("shard", "slot").select(
        F.struct("*").alias("row"), F.struct(*key).alias("key"),
        F.pmod(F.xxhash64(*key), F.lit(1 << 40)).alias("at"),
        (F.lit(0) if order is None else order).cast("long").alias("order"))
    rows = rows.withColumn("cell", F.pmod("at", F.lit(cells)).cast("int"))
    counts = {r["cell"]: r["count"] for r in rows.groupBy("cell").count().collect()}
    pieces = place_cells(counts, shards, virtual_nodes, cells, slack)
    # At most one row for each cell and shard, so small enough for every task.
    pieces = F.broadcast(docs.sparkSession.createDataFrame(
        pieces, "cell int, start long, end long, shard int, first long"))

    ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy("cell").orderBy("at", "key")) - 1)
    placed = (ranked.join(pieces, "cell").filter("rank >= start AND rank < end")
              .select("row", "key", "order", "shard", (F.col("first") + F.col("rank") - F.col("start")).alias("slot")))
    if order is not None:
        stretch = F.shiftright("order", STRETCH_BITS)
        placed = numbered(placed.drop("slot"), ["shard"], stretch, ["order", "key"], "slot")
    return placed.select("row.*", "shard", "slot")


def document_shards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen shards of the documents table with equal row counts.

    ``size`` is the text's length in UTF-8 bytes plus one; a null text has no
    bytes, and the checksum of none, which is 0.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(docs, 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long"),
        F.lit(None).cast("int").alias("grown_shard"))
