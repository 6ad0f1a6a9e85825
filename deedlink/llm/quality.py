"""Text quality by an n-gram language model trained on trusted text.

The model is an interpolated modified Kneser-Ney model of five characters. It
grows with the text: its counts come from every trusted document and stay in
tables, divided among the tasks. Each different sequence of the documents is
joined with the counts of all orders once, which gives its surprise. A document
is scored where it lies, without moving its text: the surprises are stored by
block of documents, and a task reads those of the block it is at.

A fifth of the trusted documents is left out of the training and sets the
limits: a document is kept if its perplexity is no higher than that of nearly all
of these in its language.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedlink.sinks.intermediate import stored, stored_in_folders
from deedlink.operators.lookup import checked_broadcast
from deedlink.sources.fetch import open_folder
from deedlink.sources.tables import read_table

ORDER = 5
# The share of trusted documents that the limits keep, and one in how many of them sets the limits.
KEPT_QUANTILE = 0.999
HELD_OUT = 5
# Few documents rarely show how high good text can get: with n of them, the
# limits are raised by this over the square root of n.
FEW_HELD_OUT = 3.0
# Every text is scored as if this many typical characters came with it, so
# that a few characters alone do not condemn a short text.
PRIOR_CHARS = 20
BROADCAST_LABELS = 1_000_000
REPEAT = "\x01"
# Documents of a file that share one table of surprises, and characters that a task handles at a time.
BLOCK_ROWS = 1 << 15
PIECE_CHARS = 2_000_000
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def with_repeats_marked(text: str) -> str:
    """``text`` with ``REPEAT`` for the space between two equal words."""
    words = text.split(" ")
    if not any(map(operator.eq, words, words[1:])):
        return text
    marks = [REPEAT if one == other else " " for one, other in zip(words, words[1:])]
    return "".join(part for pair in zip(words, [*marks, ""]) for part in pair)


def numbers(characters: Sequence[np.ndarray]) -> np.ndarray:
    """One 64-bit number for each sequence, given its first characters, its second ones and so on."""
    out = np.zeros(len(characters[0]), np.uint64)
    for codes in characters:
        out *= FACTOR
        out += codes
    return out.view(np.int64)


def sequences(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every sequence of ``ORDER`` characters that ends at a character of ``texts``.

    Returns the characters of all texts in one row, where in it each sequence starts, its number and how many
    sequences each text has. Line ends stand before each text.
    """
    padded = ["\n" * (ORDER - 1) + with_repeats_marked(text).replace("\0", " ") for text in texts]
    codes = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    lengths = np.array([len(text) for text in padded])
    inside = np.ones(len(codes), bool)
    inside[(np.cumsum(lengths)[:, None] - np.arange(1, ORDER)).ravel()] = False  # these would reach into the next text
    start = np.flatnonzero(inside[:len(codes) - ORDER + 1]).astype(np.int32)
    return codes, start, numbers(np.lib.stride_tricks.sliding_window_view(codes, ORDER).T)[start], lengths - ORDER + 1


def characters_of(texts: pa.Array) -> bytes:
    """The characters of all ``texts`` in one row, four bytes each, without a Python object for each text."""
    return pc.binary_join(pa.ListArray.from_arrays([0, len(texts)], texts), "")[0].as_py().encode("utf-32-le")


def pieces(blocks: pa.Array, texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Consecutive texts of one block, about ``PIECE_CHARS`` characters at a time. Null texts count as empty."""
    current, piece, size = None, [], 0
    for block, text in zip(blocks.to_pylist(), texts):
        text = text.as_py() or ""
        if piece and (block != current or size + len(text) > PIECE_CHARS):
            yield current, piece
            piece, size = [], 0
        current = block
        piece.append(text)
        size += len(text)
    if piece:
        yield current, piece


def sequence_counts(texts: DataFrame, *by: str) -> DataFrame:
    """(``by``, gram, count) over the columns ``block`` and ``text``; ``by`` may name the block."""
    def counted(block: int, piece: list[str]) -> pa.RecordBatch:
        characters, start, number, _ = sequences(piece)
        place, different = pd.factorize(number)
        first = np.empty(len(different), np.int32)
        first[place] = start  # any place where it stands
        grams = characters[first[:, None] + np.arange(ORDER, dtype=np.int32)].view(f"<U{ORDER}").ravel()
        return pa.RecordBatch.from_pydict({
            "block": np.full(len(grams), block, np.int64), "gram": pa.array(grams, pa.string()),
            "count": np.bincount(place, minlength=len(grams)).astype(np.int64)})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, piece in pieces(batch.column("block"), batch.column("text")):
                yield counted(block, piece)
        pa.default_memory_pool().release_unused()  # the process stays for other tasks

    return texts.select("block", "text").mapInArrow(count, "block long, gram string, count long").groupBy(
        *by, "gram").agg(F.sum("count").alias("count"))


def discounts(grams: DataFrame) -> list[float]:
    """What is taken off counts of 1, 2 and more, from how many sequences have counts of 1 to 4."""
    n1, n2, n3, n4 = grams.agg(*[F.count_if(F.col("count") == i) for i in (1, 2, 3, 4)]).first()
    if not (n1 and n2 and n3):  # too little text to estimate them
        return [0.5, 0.5, 0.5]
    y = n1 / (n1 + 2 * n2)
    return [max(0.0, i - (i + 1) * y * more / n) for i, n, more in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]


class Level(NamedTuple):
    """What the model knows of one order: its sequences (gram, count, off) and their contexts (context, total, freed)."""
    grams: DataFrame
    contexts: DataFrame


def train(texts: DataFrame) -> list[Level]:
    """The counts of sequences of 1 to ``ORDER`` characters in the column ``text``; ``block`` may be anything.

    Orders below the highest count the different characters before a sequence, not its occurrences.
    """
    grams = stored(sequence_counts(texts), "sequence-counts")
    levels = []
    for order in range(ORDER, 0, -1):
        one, two, more = discounts(grams)
        off = F.when(F.col("count") == 1, one).when(F.col("count") == 2, two).otherwise(more)
        known = grams.select("gram", "count", off.alias("off"))
        contexts = known.groupBy(F.substring("gram", 1, order - 1).alias("context")).agg(
            F.sum("count").alias("total"), F.sum("off").alias("freed"))
        levels.append(Level(known, stored(contexts, "context-totals")))
        if order > 1:
            grams = stored(grams.groupBy(F.substring("gram", 2, order).alias("gram")).count(), "continuation-counts")
    return levels[::-1]


def surprises(grams: DataFrame, levels: list[Level]) -> DataFrame:
    """(gram, surprise): how many bits the last character of each different ``gram`` costs after those before it.

    Characters that the model never met share the chance of one.
    """
    wanted = [stored(grams.select("gram").distinct(), "wanted-sequences")]
    for order in range(ORDER - 1, 0, -1):
        wanted.append(wanted[-1].select(F.substring("gram", 2, order).alias("gram")).distinct())
    chances = None
    for order, (level, rows) in enumerate(zip(levels, reversed(wanted)), 1):
        rows = rows.withColumn("context", F.substring("gram", 1, order - 1)).join(level.contexts, "context", "left").join(
            level.grams, "gram", "left")
        if chances is None:
            rows = rows.withColumn("lower", F.lit(1 / (level.grams.count() + 1)))
        else:
            rows = rows.withColumn("rest", F.substring("gram", 2, order)).join(
                chances.select(F.col("gram").alias("rest"), F.col("chance").alias("lower")), "rest")
        share = F.coalesce((F.col("count") - F.col("off")) / F.col("total"), F.lit(0.0))
        chance = share + F.coalesce(F.col("freed") / F.col("total"), F.lit(1.0)) * F.col("lower")
        chances = stored(rows.select("gram", chance.alias("chance")), "sequence-chances")
    return chances.select("gram", (-F.log2(F.greatest("chance", F.lit(1e-12)))).cast("float").alias("surprise"))


def perplexity(folder: str) -> Callable[[Column, Column], Column]:
    """A column function of block and text: the perplexity of the text per character.

    ``folder`` holds (gram, surprise) for every sequence of a block in ``block=<number>``.
    """
    typical = float(np.log2(10))

    def known(block: int) -> tuple[pd.Index, np.ndarray]:
        """The numbers of a block's sequences and, in the same order, their surprises."""
        store, root = open_folder(folder)
        table = pq.read_table(f"{root}/block={block}", columns=["gram", "surprise"], filesystem=store,
                              partitioning=None, use_threads=False)
        characters = np.frombuffer(b"".join(map(characters_of, table["gram"].chunks)), "<u4").reshape(-1, ORDER)
        return pd.Index(numbers(characters.T)), table["surprise"].to_numpy()

    def scored(piece: list[str], table: Callable[[], tuple[pd.Index, np.ndarray]]) -> np.ndarray:
        _, _, number, length = sequences(piece)
        bits = np.zeros(len(piece))
        if len(number):
            places, surprise = table()
            place = places.get_indexer(number)
            if place.min() < 0:
                raise ValueError("the documents changed while they were judged")
            bits = np.bincount(np.repeat(np.arange(len(piece)), length), surprise[place], len(piece))
        return 2 ** ((bits + PRIOR_CHARS * typical) / (length + PRIOR_CHARS))

    @F.arrow_udf("double")
    def score(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        table = functools.lru_cache(maxsize=1)(known)
        for blocks, texts in columns:
            found = [scored(piece, functools.partial(table, block)) for block, piece in pieces(blocks, texts)]
            yield pa.array(np.concatenate([np.empty(0), *found]))
        table.cache_clear()
        pa.default_memory_pool().release_unused()  # the process stays for other tasks

    return score


def in_blocks(docs: DataFrame) -> DataFrame:
    """(row, block): ``docs`` with the same block number for rows that lie together in a file, however often they are read."""
    row, place = F.struct("*").alias("row"), F.floor(F.col("_metadata.row_index") / BLOCK_ROWS)
    block = F.xxhash64("_metadata.file_path", place).alias("block")
    try:
        return docs.select(row, block)
    except AnalysisException:  # not read from Parquet files
        return stored(docs, "documents-to-judge").select(row, block)


def judged(docs: DataFrame, labels: DataFrame, quantile: float = KEPT_QUANTILE) -> DataFrame:
    """``docs`` with ``perplexity``, ``perplexity_limit`` and ``quality_kept`` added.

    ``docs`` needs doc_id, text and lang. Trusted are the documents that
    ``labels`` (doc_id, quality, toxic) calls good and not toxic. A language
    without held-out trusted documents, null included, has the highest limit of
    all languages; without any at all, everything is kept. Columns of ``docs``
    with the new names are replaced. Repeated rows are judged alike; no rows in,
    no rows out.
    """
    rows = in_blocks(docs.drop("perplexity", "perplexity_limit", "quality_kept")).withColumn(
        "language", F.coalesce("row.lang", F.lit("")))
    texts = rows.select("block", "language", "row.doc_id", "row.text")
    good = labels.filter("quality = 1 AND coalesce(toxic, 0) = 0").select("doc_id").distinct()
    trusted = texts.join(checked_broadcast(good, BROADCAST_LABELS), "doc_id", "left_semi")
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(HELD_OUT)) == 0
    levels = train(trusted.filter(~held_out))
    grams = stored(sequence_counts(texts, "block").select("block", "gram"), "block-sequences")
    score = perplexity(stored_in_folders(grams.join(surprises(grams, levels), "gram"), "block-surprises", "block"))

    scores = trusted.filter(held_out).select("language", score("block", "text").alias("score"))
    limits = stored(scores.groupBy("language").agg(
        (F.percentile_approx("score", quantile, 10_000) * (1 + FEW_HELD_OUT / F.sqrt(F.count(F.lit(1))))).alias("limit")),
        "language-limits")
    highest = limits.agg(F.max("limit")).first()[0]
    found = rows.withColumn("perplexity", score("block", "row.text")).join(
        checked_broadcast(limits), "language", "left").select(
        "row.*", "perplexity", F.coalesce("limit", F.lit(highest).cast("double")).alias("perplexity_limit"))
    return found.withColumn("quality_kept", F.coalesce(F.col("perplexity") <= F.col("perplexity_limit"), F.lit(True)))


def document_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of every document, and whether it is low enough for its language."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    return judged(docs, read_table(spark, data_dir, "labels")).drop("text")
