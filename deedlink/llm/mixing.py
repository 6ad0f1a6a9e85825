"""Mixing sources to target weights by proportionate-fair scheduling.

Each source is cut into blocks. A source with weight w (a share of 1) may give
its j-th block no earlier than slot (j-1)/w and must have given it by slot j/w.
Taking, slot by slot, the released block with the earliest deadline keeps every
source less than one block away from its target in every prefix of the mix.

The driver plans the blocks, and each row finds its slot by a join. Blocks grow
with the data, so that their number, and with it the plan, stays bounded.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedlink.llm.numbering import numbered
from deedlink.operators.lookup import checked_broadcast
from deedlink.sources.tables import read_table

# Blocks are made larger than BLOCK_ROWS if there were more than this many.
MOST_BLOCKS = 1 << 18
BLOCK_ROWS = 16
BROADCAST_ROWS = 1_000_000
TEMPERATURE = 0.5
NUMBERING_CELLS = 1_024


def fair_schedule(weights: Mapping[int, float], blocks: Mapping[int, int]) -> Iterator[tuple[int, int, int, int, int]]:
    """(source, block, release, deadline, slot) for all ``blocks`` of each source, in the order of their slots.

    With a share of w, block j (from 0) is released at slot j/w, rounded down,
    and due before slot (j+1)/w, rounded up. Slots in which no block is released,
    because sources have run out, stay empty.
    """
    if any(w <= 0 for w in weights.values()):
        raise ValueError("weights must be positive")
    total = math.fsum(weights.values())
    every = {s: total / w for s, w in weights.items()}  # slots from one block to the next

    def released(source: int, block: int) -> tuple[int, int, int]:
        # A place that is whole but for a rounding error counts as whole.
        return math.floor(block * every[source] * (1 + 1e-12)), source, block

    waiting = [released(s, 0) for s in weights if blocks.get(s)]
    heapq.heapify(waiting)
    ready: list[tuple[int, int, int, int]] = []
    slot = 0
    while waiting or ready:
        if not ready:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            release, source, block = heapq.heappop(waiting)
            heapq.heappush(ready, (math.ceil((block + 1) * every[source] * (1 - 1e-12)), source, block, release))
        due, source, block, release = heapq.heappop(ready)
        yield source, block, release, due, slot
        if block + 1 < blocks[source]:
            heapq.heappush(waiting, released(source, block + 1))
        slot += 1


def tempered_weights(docs: DataFrame, source_col: str = "source",
                     temperature: float = TEMPERATURE) -> tuple[dict[str, float], float | None]:
    """Target weights proportional to each source's row count to the power ``temperature``.

    Below 1 this lifts small sources. The second value is the weight of the rows
    without a source, None if there are none.
    """
    sizes = docs.groupBy(F.col(source_col).cast("string").alias("source")).count().collect()
    weights = {r["source"]: float(r["count"]) ** temperature for r in sizes}
    other = weights.pop(None, None)
    return weights, other


def mix_sources(docs: DataFrame, weights: Mapping[str, float], other_weight: float | None, id_col: str = "doc_id",
                source_col: str = "source", block_rows: int = BLOCK_ROWS, most_blocks: int = MOST_BLOCKS) -> DataFrame:
    """Add to every row its place in the mix.

    ``mix_block`` numbers the blocks of its source, ``mix_release`` and
    ``mix_deadline`` bound the slot of the block, ``mix_slot`` is the slot it got and
    ``mix_position`` orders the whole mix. Sources without a weight, null
    included, are mixed as one source of weight ``other_weight``; the job fails
    if there are such rows and that weight is None. Every row
    appears once: a source that runs out leaves its slots empty and the others
    keep their order, so the target holds up to the end of the first source to
    run out. Within a source, rows are shuffled by a hash of ``id_col``.
    Blocks have ``block_rows`` rows, or more if there were over ``most_blocks``.
    Columns of ``docs`` with these names are replaced. No rows in, no rows out.
    """
    spark = docs.sparkSession
    new = ["mix_block", "mix_release", "mix_deadline", "mix_slot", "mix_position"]
    # Sources are numbered, so that a real source may have any name; 0 is the rest.
    number = {s: i + 1 for i, s in enumerate(sorted(weights))}
    targets = {number[s]: w for s, w in weights.items()} | ({} if other_weight is None else {0: other_weight})
    names = checked_broadcast(spark.createDataFrame(pa.table({  # one row for each weight
        "name": pa.array(number, pa.string()), "part": pa.array(number.values(), pa.int64())})), BROADCAST_ROWS)
    rest = F.raise_error("a source has no target weight").cast("long") if other_weight is None else F.lit(0).cast("long")
    part = F.coalesce("part", rest).alias("part")
    sizes = docs.select(F.col(source_col).cast("string").alias("name")).groupBy("name").count().join(names, "name", "left")
    sizes = {r["part"]: r["rows"] for r in sizes.groupBy(part).agg(F.sum("count").alias("rows")).collect()}
    block_rows = max(block_rows, -(-sum(sizes.values()) // most_blocks))
    blocks = {s: -(-n // block_rows) for s, n in sizes.items()}
    plan = np.array(list(fair_schedule(targets, blocks)), np.int64).reshape(-1, 5)
    schedule = checked_broadcast(spark.createDataFrame(pa.table(dict(zip(  # one row for each block
        ["part", "mix_block", "mix_release", "mix_deadline", "mix_slot"], plan.T)))), BROADCAST_ROWS)

    rows = docs.drop(*new).select(F.struct("*").alias("row"), F.col(source_col).cast("string").alias("name"),
                                  F.xxhash64(id_col).alias("hash"), F.col(id_col).alias("id"))
    rows = rows.join(names, "name", "left").select("row", "hash", "id", part)
    cell = F.pmod("hash", F.lit(NUMBERING_CELLS)).cast("int")
    rows = numbered(rows, ["part"], cell, ["hash", "id"], "number")
    placed = rows.withColumn("mix_block", F.floor(F.col("number") / block_rows)).join(schedule, ["part", "mix_block"])
    return placed.select("row.*", *new[:-1], (F.col("mix_slot") * block_rows + F.col("number") % block_rows).alias(new[-1]))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with their places in a mix to tempered source weights."""
    return mix_sources(docs, *tempered_weights(docs))


def source_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in a mix of its sources."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source")
    return mixed_documents(docs)
