"""Exact duplicates by progressive refinement: length, then prefix, then full text.

Most documents are told apart by their length or their first characters, so
only documents that agree on both with another one have their full text
hashed into groups. Only narrow rows are shuffled, never the texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedlink.sinks.intermediate import stored
from deedlink.operators.lookup import checked_broadcast
from deedlink.sources.tables import read_table

PREFIX_CHARS = 256


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     prefix_chars: int = PREFIX_CHARS) -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id``, ``group_size``, ``kept``
    and the SHA-256 of its text as lowercase hex in ``text_sha256``.

    Texts are equal when they are identical; a null text counts as empty. Of
    equal texts the row with the largest id stays. Rows that repeat an id with
    the same text are counted one by one and share that id's fate. A row with
    a null id stays only if all ids of its group are null. Other columns of
    ``docs`` are ignored, whatever their names; no rows in, no rows out.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    rows = rows.select("id", "text", F.octet_length("text").alias("bytes"),
                       F.xxhash64(F.substring("text", 1, prefix_chars)).alias("prefix"))

    # Groups still open after each step: several rows of one length, then
    # several of those with one prefix. Each count is combined before it moves.
    outline = stored(rows.select("bytes", "prefix"), "text-outlines")
    lengths = outline.groupBy("bytes").count().filter("count > 1").select("bytes")
    open_groups = (outline.join(checked_broadcast(lengths), "bytes", "left_semi")
                   .groupBy("bytes", "prefix").count().filter("count > 1")
                   .select("bytes", "prefix", F.lit(True).alias("open")))
    open_groups = stored(open_groups, "open-groups")

    digests = rows.select("id", "bytes", "prefix", F.unhex(F.sha2("text", 256)).alias("digest"))
    digests = stored(digests.join(checked_broadcast(open_groups), ["bytes", "prefix"], "left")
                     .select("id", "digest", F.col("open").isNotNull().alias("open")), "text-digests")

    groups = (digests.filter("open").groupBy("digest")
              .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .filter("group_size > 1"))
    # Stored, so that a group holding a large share of the rows can be split in the join.
    groups = stored(groups, "equal-texts")
    alone = digests.filter(~F.col("open")).select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "digest")
    compared = digests.filter("open").join(groups, "digest", "left").select(
        "id", F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"), "digest")
    return alone.unionByName(compared).select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def exact_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of the equal texts in the documents table stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))
