"""Near duplicates of documents by their sets of word shingles, with HyperMinHash sketches.

1. Each text becomes a sketch of 128 registers. A register describes the
   smallest hash that fell into its bucket by its count of leading zeros and
   the bits that follow, in two bytes.
2. Texts with equal shingle sets are one class and go on as one.
3. Bands of four registers bring similar classes together. Inside a band's
   group, the sketches estimate the similarity, corrected for registers that
   agree by chance; what may reach the threshold forms a cluster.
4. Inside each cluster, full shingle sets confirm the links.
5. Confirmed links give the connected components.

Groups and clusters of any size are divided into blocks, so that no task holds
more than two. Each block first meets one member of its group, and only members
not linked to it go on to meet the other blocks. Inside a task, members already
linked to each other are not compared again, so it returns at most one link for
each member, not one for each pair.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedlink.operators.components import connected_components
from deedlink.sinks.intermediate import stored
from deedlink.operators.lookup import checked_broadcast
from deedlink.sources.tables import read_table

REGISTERS = 128
BAND_REGISTERS = 4
MANTISSA_BITS = 10
EMPTY = 0xFFFF
# Members of a block of sketches, and shingles of a block of full sets.
BLOCK_SKETCHES = 1_024
BLOCK_SHINGLES = 1_000_000
# Standard errors below the threshold at which a pair is still confirmed in full.
MARGIN = 4.0
BROADCAST_MEMBERS = 1_000_000
# Full shingle sets a task holds before it passes them on.
SETS_AT_ONCE = 256


def scrambled(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of the splitmix64 generator)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``words`` words.

    Words are what white space (ASCII) separates, with A-Z in lower case. A
    text with fewer words is one shingle; one without words has none.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    size = min(words, len(hashes))
    out = np.full(len(hashes) - size + 1, size, np.uint64)
    for i in range(size):
        out = scrambled(out * np.uint64(0x9E3779B97F4A7C15) + hashes[i:len(hashes) - size + 1 + i])
    return np.unique(out)


def registers(shingles: np.ndarray) -> np.ndarray:
    """The HyperMinHash sketch of a shingle set: 128 two-byte registers."""
    bucket = (shingles >> np.uint64(57)).astype(np.int64)
    # 53 bits are exact as a float, whose exponent and mantissa are what is kept.
    rest = ((shingles >> np.uint64(4)) & np.uint64((1 << 53) - 1)).astype(np.float64)
    lowest = np.full(REGISTERS, np.inf)
    np.minimum.at(lowest, bucket, rest)
    mantissa, exponent = np.frexp(np.where(np.isinf(lowest), 1, np.maximum(lowest, 1)))
    zeros = 53 - exponent
    bits = ((2 * mantissa - 1) * (1 << MANTISSA_BITS)).astype(np.int64)
    return np.where(np.isinf(lowest), EMPTY, (zeros << MANTISSA_BITS) | bits).astype("<u2")


@functools.cache
def chance_agreement() -> float:
    """Probability that registers of unrelated sets agree: the same leading zeros, then the same bits."""
    octaves = np.exp2(np.arange(-40.0, 8.0))
    same = [np.sum((np.exp(-s * octaves) - np.exp(-2 * s * octaves)) ** 2) for s in np.exp2(np.arange(0, 1, 0.05))]
    return float(np.mean(same)) / (1 << MANTISSA_BITS)


def may_reach(threshold: float, one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Which sketches in ``many`` could belong to sets as similar to ``one`` as ``threshold``."""
    filled = np.sum((many != EMPTY) | (one != EMPTY), axis=1)
    agree = np.sum((many == one) & (one != EMPTY), axis=1)
    chance = chance_agreement()
    similarity = (agree / np.maximum(filled, 1) - chance) / (1 - chance)
    error = np.sqrt(threshold * (1 - threshold) / np.maximum(filled, 1))
    return similarity >= threshold - MARGIN * error


def spanning_links(size: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that join what ``linked`` links into components: (member, first member).

    ``linked(i, rest)`` tells which of the members ``rest`` are linked to member i.
    Members found are followed up in turn, against those not yet found.
    """
    out, rest = [], np.arange(size)
    while len(rest):
        first, rest = rest[0], rest[1:]
        queue = [first]
        while queue and len(rest):
            hit = linked(queue.pop(), rest)
            queue.extend(rest[hit])
            out.extend((int(m), int(first)) for m in rest[hit])
            rest = rest[~hit]
    return out


def sketched(docs: DataFrame, words: int) -> DataFrame:
    """(id, n_shingles, digest of the set, registers) for ``docs`` (id, text)."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, sketches = [], [], []
            for text in batch.column("text"):
                s = shingle_set(text.as_py(), words)
                sizes.append(len(s))
                digests.append(xxhash.xxh3_128_digest(s.tobytes()))
                sketches.append(registers(s).tobytes())
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id"), "n_shingles": pa.array(sizes, pa.int64()),
                "digest": pa.array(digests, pa.binary()), "registers": pa.array(sketches, pa.binary())})

    return docs.mapInArrow(sketch, f"id {docs.schema['id'].dataType.simpleString()}, n_shingles long, "
                                    "digest binary, registers binary")


def by_full_sets(group: list[bytes], percent: int) -> list[tuple[int, int]]:
    """Links that connect the shingle sets in ``group`` that share ``percent`` percent of their union."""
    sets = [np.frombuffer(s, np.uint64) for s in group]
    sizes = np.array([len(s) for s in sets])
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    numbered = np.split(flat, np.cumsum(sizes)[:-1])
    marked = np.zeros(flat.max() + 1, bool)

    def linked(i: int, rest: np.ndarray) -> np.ndarray:
        marked[numbered[i]] = True
        out = (100 * sizes[rest] >= percent * sizes[i]) & (100 * sizes[i] >= percent * sizes[rest])
        for k in np.flatnonzero(out):
            both = np.count_nonzero(marked[numbered[rest[k]]])
            out[k] = 100 * both >= percent * (sizes[i] + sizes[rest[k]] - both)
        marked[numbered[i]] = False
        return out

    return spanning_links(len(group), linked)


def linked_members(met: DataFrame, group: str, links: Callable[[list[bytes]], list[tuple[int, int]]],
                   centred: bool = False) -> DataFrame:
    """Links (a, b) between digests that ``links`` finds among the members in each row of ``met``, a list with its group.

    If ``centred``, each member that no links connect to the first of its row gets
    a row too, with the group, the member as a, and no b.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups, a, b = [], [], []
            for name, digests, payloads in zip(*[batch.column(c) for c in (group, "digests", "payloads")]):
                digests = digests.as_py()
                pairs = links(payloads.as_py())
                heads = list(range(len(digests)))
                for i, j in pairs:  # every member is linked to the first of its component
                    heads[max(i, j)] = min(i, j)
                apart = [d for d, head in zip(digests, heads) if head and centred]
                groups += [None] * len(pairs) + [name.as_py()] * len(apart)
                a += [digests[i] for i, _ in pairs] + apart
                b += [digests[j] for _, j in pairs] + [None] * len(apart)
            yield pa.RecordBatch.from_pydict({
                group: pa.array(groups, batch.column(group).type), "a": pa.array(a, pa.binary()), "b": pa.array(b, pa.binary())})

    return met.select(group, F.col("met.digest").alias("digests"), F.col("met.payload").alias("payloads")).mapInArrow(
        find, f"{group} {met.schema[group].dataType.simpleString()}, a binary, b binary")


def linked_within(members: DataFrame, group: str, links: Callable[[list[bytes]], list[tuple[int, int]]]) -> DataFrame:
    """Links (a, b) that connect the members (digest, payload) of each group as ``links`` links them.

    ``blocks`` says into how many blocks a row's group is to be divided. A group of
    one block is one task. In larger ones, each block first meets one member of
    the group, its centre. Copies of one text are mostly linked to it and done.
    Only the others go on to meet every block, so the work grows with the size of
    a group of copies, not with its square.
    """
    one = F.struct("digest", "payload")
    small = members.filter("blocks = 1").groupBy(group).agg(F.collect_list(one).alias("met")).filter(F.size("met") > 1)
    found = stored(linked_members(small, group, links).select("a", "b"), "links")
    large = stored(members.filter("blocks > 1").withColumn("own", F.pmod(F.xxhash64("digest", F.lit(7)), F.col("blocks"))),
                   "large-groups")
    centres = stored(large.groupBy(group).agg(F.min_by(one, "digest").alias("centre"), F.count(F.lit(1)).alias("size")),
                     "centres")
    met = large.groupBy(group, "own").agg(F.collect_list(one).alias("met")).join(centres, group)
    near = stored(linked_members(met.withColumn("met", F.concat(F.array("centre"), "met")), group, links, centred=True),
                  "centre-links")

    apart = near.filter("b IS NULL").select(group, F.col("a").alias("digest")).distinct()
    apart = stored(large.join(apart, [group, "digest"], "left_semi"), "members-apart")
    sizes = apart.groupBy(group).agg(F.count(F.lit(1)).alias("apart"))
    sizes = stored(sizes.join(centres.select(group, "size"), group), "sizes-apart")
    parts = F.ceil(F.col("blocks") * F.col("apart") / F.col("size"))

    def every(blocks: Column) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), blocks.cast("long") - 1))

    again = apart.join(sizes, group).withColumn("part", F.pmod(F.xxhash64("digest", F.lit(11)), parts)).withColumn(
        "own", every(F.col("blocks")))
    others = large.join(sizes, group).withColumn("part", every(parts))
    columns = [group, "own", "part", "digest", "payload"]
    met = again.select(columns).unionByName(others.select(columns)).groupBy(group, "own", "part").agg(
        F.collect_list(one).alias("met"))
    rest = stored(linked_members(met, group, links).select("a", "b"), "links")
    return found.unionByName(near.filter("b IS NOT NULL").select("a", "b")).unionByName(rest)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                    percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their sets of ``words``-word shingles share at
    least ``percent`` percent of their union. ``component_id`` is the smallest
    id reachable over links, the document's own included, and that document is
    kept. Texts without words, null included, are linked with nothing. Rows that
    repeat an id are linked by their texts like any others. A row with a null id
    is linked only to rows with the same shingles. Other columns are ignored,
    whatever their names; no rows in, no rows out.
    """
    threshold = percent / 100
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sketches = stored(sketched(texts, words), "sketches")
    classes = stored(sketches.filter("n_shingles > 0").groupBy("digest").agg(
        F.min("id").alias("first"), F.first("registers").alias("registers"),
        F.first("n_shingles").alias("n_shingles")), "shingle-sets")

    # Bands that at least two classes share, with the sketches of their members.
    width = 2 * BAND_REGISTERS
    band = F.explode(F.sequence(F.lit(0), F.lit(REGISTERS // BAND_REGISTERS - 1))).alias("band")
    part = F.substring("registers", F.col("band") * width + 1, F.lit(width))
    keys = (classes.select("digest", "registers", band).withColumn("part", part)
            .filter(F.col("part") != F.lit(b"\xff" * width))
            .select("digest", F.xxhash64("band", "part").alias("key")))
    shared = stored(keys.groupBy("key").agg(F.count(F.lit(1)).alias("size")).filter("size > 1"), "shared-bands")
    members = stored(keys.join(shared, "key"), "band-members").join(classes.select("digest", "registers"), "digest")
    members = members.select("key", "digest", F.col("registers").alias("payload"),
                             F.ceil(F.col("size") / BLOCK_SKETCHES).alias("blocks"))

    def by_sketch(group: list) -> list[tuple[int, int]]:
        table = np.frombuffer(b"".join(group), "<u2").reshape(len(group), REGISTERS)
        return spanning_links(len(group), lambda i, rest: may_reach(threshold, table[i], table[rest]))

    clusters = stored(connected_components(linked_within(members, "key", by_sketch)), "clusters")

    # Full sets, only of classes in a cluster.
    clustered = stored(classes.select("digest", "first", "n_shingles").join(
        clusters.withColumnRenamed("id", "digest"), "digest"), "cluster-members")
    sizes = stored(clustered.groupBy("component").agg(F.sum("n_shingles").alias("total")), "cluster-sizes")
    clustered = stored(clustered.join(sizes, "component").select(F.col("first").alias("id"), "component", "total"),
                       "cluster-documents")

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, SETS_AT_ONCE):
                batch = whole.slice(at, SETS_AT_ONCE)
                sets = [shingle_set(t.as_py(), words).tobytes() for t in batch.column("text")]
                yield pa.RecordBatch.from_pydict({
                    "digest": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
                    "component": batch.column("component"), "total": batch.column("total"),
                    "shingles": pa.array(sets, pa.binary())})

    sets = texts.join(checked_broadcast(clustered, BROADCAST_MEMBERS), "id").select(
        "text", "component", "total").mapInArrow(
        full_sets, "digest binary, component binary, total long, shingles binary")
    sets = stored(sets.select("component", "digest", F.col("shingles").alias("payload"),
                              F.ceil(F.col("total") / BLOCK_SHINGLES).alias("blocks")), "full-sets")
    links = linked_within(sets, "component", lambda g: by_full_sets(g, percent))
    components = stored(connected_components(links), "components")

    linked = classes.join(components, F.col("digest") == F.col("id"), "left").select(
        "digest", "first", F.coalesce("component", "digest").alias("component"))
    lowest = stored(linked.groupBy("component").agg(F.min("first").alias("component_id")), "lowest-ids")
    roots = stored(linked.join(lowest, "component").select("digest", "component_id"), "set-components")
    found = sketches.join(roots, "digest", "left").select(
        F.col("id").alias(id_col), "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))
    return found.withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))


def near_duplicate_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, by shingles of four words."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words=4)
