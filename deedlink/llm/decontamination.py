"""Benchmark passages in documents, found with a positional inverted index.

A passage is a window of consecutive words of a test item. Most words of a
window are common, but nearly every window has a word that is rare in the
documents. Only the two rarest words of each window get postings (document,
position, word); a window can only start where both postings agree on the
start. Those few places are then checked word for word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deedlink.sinks.intermediate import stored
from deedlink.operators.lookup import checked_broadcast
from deedlink.sources.tables import read_table

# Words are runs of digits, letters and all characters beyond ASCII; this is what stands between them.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WINDOW_WORDS = 10
# How many places a word may be off in a near match.
SLOP = 1
BROADCAST_ROWS = 1_000_000


def words_of(text: Column) -> Column:
    """The words of a text in order, with A-Z (and no other letters) in lower case."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))
    return F.array_remove(F.split(lowered, GAP), "")


def item_windows(items: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    """(window, terms, n, items): every ``size`` consecutive words, once, with the items that hold them.

    An item with fewer words is one window. Items without an id are not listed.
    """
    words = items.select(F.col(id_col).cast("string").alias("item"), words_of(F.col(text_col)).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - size + 1))
    windows = (words.filter(F.size("words") > 0).select("item", "words", F.explode(starts).alias("from"))
               .select("item", F.slice("words", F.col("from"), F.lit(size)).alias("terms"))
               .groupBy("terms").agg(F.collect_set("item").alias("items")))
    return windows.select(F.monotonically_increasing_id().alias("window"), "terms", F.size("terms").alias("n"), "items")


def passage_matches(docs: DataFrame, windows: DataFrame, slop: int = 0) -> DataFrame:
    """(key, window, start, n, exact): where windows of test items occur in ``docs`` (key, text).

    With ``slop`` 0 these are exact phrases. Otherwise each word may stand up to
    ``slop`` places before or after its own, which finds passages with words
    inserted or swapped, but none that lack a word of the window; one passage may
    then match at several starts. ``exact`` tells which matches are exact phrases.
    """
    terms = windows.select("window", "n", F.posexplode("terms").alias("offset", "term"))
    vocabulary = checked_broadcast(terms.select("term").distinct(), BROADCAST_ROWS)
    frequency = (docs.select(F.explode(words_of(F.col("text"))).alias("term"))
                 .join(vocabulary, "term", "left_semi").groupBy("term").count())

    # The two rarest words of each window; a word that no document has rules it out.
    rarest = Window.partitionBy("window").orderBy("count", "offset")
    ranked = (terms.join(frequency, "term", "left").withColumn("count", F.coalesce("count", F.lit(0)))
              .withColumn("rank", F.row_number().over(rarest)).filter("rank <= 2"))
    pair = stored(ranked.groupBy("window").agg(
        F.min("count").alias("count"),
        F.min_by(F.struct("offset", "term"), "rank").alias("first"),
        F.max_by(F.struct("offset", "term"), "rank").alias("second")).filter("count > 0"), "rarest-words")
    rare = pair.select("first.term").union(pair.select("second.term")).distinct()

    postings = stored(docs.select("key", F.posexplode(words_of(F.col("text"))).alias("pos", "term"))
                      .join(checked_broadcast(rare, BROADCAST_ROWS), "term"), "postings")
    firsts = checked_broadcast(pair.select(F.col("first.term").alias("term"), "first.offset", "second", "window"),
                               BROADCAST_ROWS)
    shift = F.explode(F.sequence(F.lit(-slop), F.lit(slop))).alias("shift")
    starts = (postings.join(firsts, "term")
              .select("key", "window", "second", (F.col("pos") - F.col("offset")).alias("start"), shift)
              .select("key", "window", "start", F.col("second.term").alias("term"),
                      (F.col("start") + F.col("second.offset") + F.col("shift")).alias("pos"))
              .filter(F.col("start") >= -slop))
    starts = stored(starts.join(postings, ["key", "pos", "term"], "left_semi")
                    .select("key", "window", "start").distinct(), "possible-starts")

    # Every word of the documents with possible starts, against every word of the windows.
    within = checked_broadcast(starts.select("key").distinct(), BROADCAST_ROWS)
    actual = (docs.join(within, "key", "left_semi")
              .select("key", F.posexplode(words_of(F.col("text"))).alias("pos", "actual"))
              .groupBy("key", "pos").agg(F.first("actual").alias("actual")))
    expected = (starts.join(checked_broadcast(windows.select("window", "n", "terms"), BROADCAST_ROWS), "window")
                .select("key", "window", "start", "n", F.posexplode("terms").alias("offset", "term"))
                .select("*", shift).withColumn("pos", F.col("start") + F.col("offset") + F.col("shift")))
    seen = F.bit_or(F.expr("shiftleft(1L, offset)"))
    in_place = F.bit_or(F.expr("if(shift = 0, shiftleft(1L, offset), 0L)"))
    return (expected.join(actual, ["key", "pos"]).filter("actual = term")
            .groupBy("key", "window", "start", "n").agg(seen.alias("seen"), in_place.alias("in_place"))
            .filter("bit_count(seen) = n")
            .select("key", "window", "start", "n", F.expr("bit_count(in_place) = n").alias("exact")))


def items_of(window_sets: DataFrame, windows: DataFrame) -> DataFrame:
    """(found, items): the items, sorted as text, that any window of each distinct array ``found`` comes from.

    Many documents hold the same passages, so their items are put together once.
    """
    distinct = stored(window_sets.distinct().withColumn("set", F.md5(F.col("found").cast("string"))), "window-sets")
    names = distinct.select("set", F.explode("found").alias("window")).join(windows.select("window", "items"), "window")
    names = names.groupBy("set").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    return stored(distinct.join(names, "set").drop("set"), "window-set-items")


def contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", size: int = WINDOW_WORDS,
                  slop: int = SLOP) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_words``, ``n_hit``, ``items``, ``contaminated``, near matches.

    ``n_hit`` counts the words inside any exact occurrence of a window of
    ``size`` words (at most 60) of an item; ``items`` lists the items they come
    from, sorted as text. ``near_items`` and ``nearly_contaminated`` say the same of
    windows whose words may each be up to ``slop`` places off, exact ones
    included. Null and empty texts have no words and match nothing.
    Items without an id count as hits but are not listed. Rows that repeat an id
    are judged each by its own text. Other columns are ignored, whatever their
    names. Without items nothing is contaminated; no rows in, no rows out.
    """
    if size > 60:
        raise ValueError("a window has at most 60 words")
    # Rows are told apart by id and text, since ids may repeat.
    texts = docs.select(F.xxhash64(id_col, text_col).alias("key"), F.col(id_col).alias("id"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    windows = stored(item_windows(items, item_col, item_text_col, size), "item-windows")
    found = stored(passage_matches(texts.select("key", "text"), windows, slop), "occurrences")
    places = F.explode(F.sequence(F.col("start"), F.col("start") + F.col("n") - 1)).alias("pos")
    hits = found.filter("exact").select("key", places).distinct().groupBy("key").agg(F.count(F.lit(1)).alias("n_hit"))
    listed = stored(found.groupBy("key").agg(
        F.sort_array(F.collect_set(F.when(F.col("exact"), F.col("window")))).alias("exact"),
        F.sort_array(F.collect_set("window")).alias("near")), "document-windows")
    names = items_of(listed.select(F.explode(F.array("exact", "near")).alias("found")), windows)
    exact, near = (names.select(F.col("found").alias(c), F.col("items").alias(n)) for c, n in (("exact", "items"), ("near", "near_items")))
    listed = listed.join(exact, "exact", "left").join(near, "near", "left").select("key", "items", "near_items")
    report = stored(listed.join(hits, "key", "left"), "contaminated-documents")
    counted = texts.select("key", "id", F.size(F.array_remove(F.split("text", GAP), "")).cast("long").alias("n_words"))
    return counted.join(report, "key", "left").select(
        F.col("id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.col("n_hit").isNotNull().alias("contaminated"),
        F.coalesce("near_items", F.array().cast("array<string>")).alias("near_items"),
        F.col("near_items").isNotNull().alias("nearly_contaminated"))


def contaminated_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document comes from the benchmark's items."""
    found = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated",
                        F.size("near_items").cast("long").alias("n_near_items"), "nearly_contaminated")
