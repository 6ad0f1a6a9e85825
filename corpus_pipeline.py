"""From raw documents to training shards, in five stages.

Each stage takes the documents that the one before it kept, and its result is
written as Parquet before the next one reads it, so a stage that fails can be
repeated alone. Documents are dropped only for what they are (low quality, a
near copy, benchmark text); mixing and sharding place all that remain.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedlink.llm.decontamination import WINDOW_WORDS, contamination, words_of
from deedlink.llm.mixing import mixed_documents
from deedlink.llm.near_dedup import near_duplicates
from deedlink.llm.quality import judged
from deedlink.llm.sharding import assign_shards
from deedlink.sinks.intermediate import stored
from deedlink.operators.lookup import checked_broadcast
from deedlink.sources.tables import read_table

SHARDS = 16
BROADCAST_KEYS = 1_000_000


def without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents in ``rows`` (document, key) whose key is not in ``dropped`` (key); those without a key stay."""
    keys = stored(dropped.select("key").distinct(), "dropped-documents")
    return rows.join(checked_broadcast(keys, BROADCAST_KEYS), "key", "left_anti").select("document.*")


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that read like trusted text of their language.

    Rows are judged one by one, so repeated ones share their fate; null and empty
    texts are judged as empty text.
    """
    rows = docs.select(F.struct("*").alias("document"), "doc_id", "text", "lang")
    return judged(rows, read_table(spark, sf_dir, "labels")).filter("quality_kept").select("document.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near duplicates, and one of fully repeated rows.

    Ids may be missing or repeated, so rows are told apart by a number.
    """
    rows = stored(docs.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("key")),
                  "numbered-documents")
    copies = near_duplicates(rows.select(F.struct("document.doc_id", "key").alias("id"), "document.text"), "id")
    # Texts without words are near copies of nothing, but their rows may be repeated.
    wordless = rows.filter(~F.coalesce("document.text", F.lit("")).rlike(r"\S"))
    first = wordless.groupBy("document").agg(F.min("key").alias("key"))
    repeated = wordless.select("key").join(first.select("key"), "key", "left_anti")
    return without(rows, copies.filter("NOT kept").select("id.key").union(repeated))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item, exactly or nearly; the text alone decides.

    Items shorter than a passage say too little: a one-word answer stands in many clean documents.
    """
    items = read_table(spark, sf_dir, "benchmark").filter(F.size(words_of(F.col("text"))) >= WINDOW_WORDS)
    rows = docs.select(F.struct("*").alias("document"), F.md5("text").alias("key"))
    found = contamination(rows.select("key", "document.text"), items, "key")
    return without(rows, found.filter("nearly_contaminated"))


def mix_in_order(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, in an order in which every stretch has the target share of each source.

    Documents without a source are mixed as a source of their own; repeated rows all stay.
    """
    mixed = mixed_documents(docs.select(F.struct("*").alias("document"), "doc_id", "source"))
    return mixed.repartitionByRange("mix_position").sortWithinPartitions("mix_position").select("document.*")


def reading_order(docs: DataFrame) -> Column | None:
    """The place of each row in the files ``docs`` was read from, None if it was not read from files."""
    part = F.regexp_extract(F.col("_metadata.file_name"), r"part-(\d+)", 1)
    order = F.shiftleft(F.coalesce(F.try_to_number(part, F.lit("9" * 18)).cast("long"), F.lit(0)), 36)
    order = order + F.col("_metadata.row_index")
    try:
        docs.select(order)
    except AnalysisException:
        return None
    return order


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their ``shard`` and ``slot``; the slots of a shard follow the mixed order.

    Repeated rows get slots of their own. Columns of ``docs`` with these names are replaced.
    """
    return assign_shards(docs, SHARDS, order=reading_order(docs))


STAGES = [
    ("quality classifier", keep_good_text),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mixing", mix_in_order),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents table through all stages."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
