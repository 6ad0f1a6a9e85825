"""Lines that repeat across documents, exactly or but for one character.

Two lines are one edit apart when deleting one character from either, or from
the longer one, leaves the same text. So every line is hashed with a stretch
left out, and lines with an equal rest are compared further. The stretch
starts as half of the line and shrinks to a single character; at each step
only lines that share a rest with a different line go on. That finds the same
pairs as hashing every single deletion of every line, from far fewer rows.

Lines that share a single-character deletion are all within one edit of each
other, so the earliest of them decides for the rest: it is compared with each,
and no other pairs are listed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedlink.sinks.intermediate import stored
from deedlink.operators.lookup import checked_broadcast
from deedlink.sources.tables import read_table

# Shorter lines are compared as they are, since one character changes much of them.
MIN_CHARS = 20
PARTS = 16
BROADCAST_LINES = 200_000


def left_out(stretches: DataFrame, parts: int) -> DataFrame:
    """Divide each stretch (columns low, high) into ``parts`` and hash the line without each.

    ``span`` is the length of the longer line of a pair. A line of that length
    leaves out the stretch itself; a line one character shorter leaves out one
    character less, so that both rests can be equal.
    """
    width = F.ceil((F.col("high") - F.col("low")) / parts).cast("int")
    pieces = F.explode(F.sequence("low", F.col("high") - 1, width)).alias("start")
    cut = stretches.select("digest", "line", "span", "high", width.alias("width"), pieces)
    cut = cut.withColumn("end", F.least(F.col("start") + F.col("width"), F.col("high")))
    resume = F.col("end") - (F.col("span") - F.char_length("line"))
    rest = F.xxhash64("span", "start", "end", F.substring("line", F.lit(1), F.col("start")),
                      F.substring("line", resume + 1, F.char_length("line")))
    return cut.select("digest", "span", F.col("start").alias("low"), F.col("end").alias("high"), rest.alias("rest"))


def shared(keys: DataFrame) -> DataFrame:
    """The rows of ``keys`` whose rest at least two different lines have."""
    groups = keys.groupBy("rest").agg(F.min("digest").alias("one"), F.max("digest").alias("other"))
    return keys.join(stored(groups.filter("one <> other").select("rest"), "shared-rests"), "rest", "left_semi")


def earlier_within_one_edit(lines: DataFrame, first: DataFrame) -> DataFrame:
    """(digest, earliest): the earliest line that equals it but for one character, if earlier than itself.

    ``lines`` has digest and line, ``first`` one row per digest with the place
    where it first occurs.
    """
    spans = F.explode(F.array(F.char_length("line"), F.char_length("line") + 1)).alias("span")
    whole = lines.select("digest", "line", spans).select("*", F.lit(0).alias("low"), F.col("span").alias("high"))
    open_ = stored(shared(left_out(whole, 2)).select("digest", "span", "low", "high").distinct(), "shared-halves")
    few = checked_broadcast(open_.select("digest").distinct(), BROADCAST_LINES)
    texts = stored(lines.join(few, "digest", "left_semi").groupBy("digest").agg(F.first("line").alias("line")),
                   "similar-lines")
    done = []
    while True:
        # A stretch of one character is as small as it gets; wider ones are divided again.
        done.append(open_.filter("high - low = 1"))
        wider = open_.filter("high - low > 1")
        if wider.isEmpty():
            break
        open_ = stored(shared(left_out(wider.join(texts, "digest"), PARTS)).select(
            "digest", "span", "low", "high").distinct(), "shared-stretches")
    single = done[0]
    for more in done[1:]:
        single = single.unionByName(more)
    keys = stored(left_out(single.distinct().join(texts, "digest"), 1).join(first, "digest"), "shared-deletions")
    earliest = stored(keys.groupBy("rest").agg(F.min(F.struct("place", F.col("digest").alias("other"))).alias("first")),
                      "earliest-lines")
    pairs = stored(keys.join(earliest, "rest").filter("first.place < place").select(
        "digest", "first.other", F.col("first.place").alias("earliest")).distinct(), "line-pairs")
    # Equal hashes only suggest a pair; the texts decide.
    others = texts.select(F.col("digest").alias("other"), F.col("line").alias("other_line"))
    return (pairs.join(texts, "digest").join(others, "other").filter(F.levenshtein("line", "other_line", 1) >= 0)
            .groupBy("digest").agg(F.min("earliest").alias("earliest")))


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` without lines that an earlier one equals but for at most one character.

    Adds ``n_lines`` and ``n_lines_dropped``. Earlier means a smaller id, then a
    smaller line number. An edit is one character inserted, deleted or replaced.
    Lines of fewer than ``min_chars`` characters go only if an earlier line is
    exactly equal; blank lines always stay. Null texts stay null with no lines; a text may end up empty.
    Rows that repeat an id and its text are one document, so both keep the same
    lines; rows with a null id come first. Columns of ``docs`` with the new
    names are replaced. No rows in, no rows out.
    """
    names = [c for c in docs.columns if c not in ("n_lines", "n_lines_dropped")]
    texts = docs.select(
        F.struct(*[F.col(c) for c in names if c != text_col]).alias("row"), F.col(id_col).alias("id"),
        F.col(text_col).alias("text"), F.xxhash64(id_col, text_col).alias("key"))
    split = F.split("text", "\n", -1)
    lines = (texts.select("id", "key", F.posexplode(split).alias("number", "line"))
             .filter(F.col("line").rlike(r"(?U)\S"))
             .select("key", F.struct("id", "number").alias("place"), "line", F.unhex(F.md5("line")).alias("digest")))
    places = stored(lines.select("key", "place", "digest"), "line-places")
    first = stored(places.groupBy("digest").agg(F.min("place").alias("place")), "first-lines")
    long = lines.filter(F.char_length("line") >= min_chars).select("digest", "line")
    near = stored(earlier_within_one_edit(long, first), "later-lines")
    fate = stored(first.join(near, "digest", "left").select(
        "digest", F.col("place").alias("first"), F.col("earliest").isNotNull().alias("late")), "line-fates")
    dropped = (places.join(fate, "digest").filter("late OR place <> first")
               .groupBy("key").agg(F.collect_set("place.number").alias("dropped")))
    dropped = stored(dropped, "dropped-lines")

    parts = texts.select("row", "key", split.alias("lines")).join(dropped, "key", "left")
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped"))
    rest = F.transform(kept, lambda i: F.element_at("lines", i + 1))
    text = F.array_join(F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(rest), "\n")
    return parts.select(
        *[text.alias(c) if c == text_col else F.col("row").getField(c).alias(c) for c in names],
        F.coalesce(F.greatest(F.size("lines"), F.lit(0)), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).alias("n_lines_dropped"))


def documents_without_repeated_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table without lines that earlier documents have."""
    return without_repeated_lines(read_table(spark, data_dir, "documents"))
