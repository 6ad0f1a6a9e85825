"""Spelling variants: words one edit apart, found by asymmetric chunks.

To compare two words, the longer one is cut into two disjoint chunks, its first
and its second half. One edit touches only one of them, so the other half stands
unchanged in the shorter word, at the same place or one place further left. The
shorter word therefore offers its positional grams of those lengths. Only grams
at its start and at its end can meet a half within one place, so no others are
made. Words that share a half are verified by their edit distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedlink.operators.skew import salted_join
from deedlink.sinks.intermediate import stored

WORD_CHARS = r"A-Za-zÀ-ÿ"
MIN_CHARS = 5
MIN_OCCURRENCES = 3
# How many times more often than a word its standard form must occur.
FORM_RATIO = 2


def document_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every occurrence of a word in ``docs``: its document's id and ``word``.

    Words are runs of Latin letters; only A-Z become lower case. Null and empty
    texts have none.
    """
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    runs = F.explode(F.split(F.translate(text_col, upper, upper.lower()), f"[^{WORD_CHARS}]+"))
    return docs.select(id_col, runs.alias("word")).filter("word <> ''")


def half(span: Column, side: int, word: Column) -> Column:
    """What ``word`` holds where a word of ``span`` letters has its first (0) or second (1) half."""
    first = F.floor(span / 2).cast("int")
    text = F.left(word, first) if side == 0 else F.right(word, span - first)
    return F.struct(F.lit(side).alias("side"), F.xxhash64(span, F.lit(side), text).alias("key"))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of words (columns ``word`` and ``other``, each with its count) exactly one edit apart, in both orders.

    ``words`` has one row per ``word`` with its count ``n``. An edit inserts,
    deletes or replaces one character.
    """
    word, size = F.col("word"), F.char_length("word")
    chunks = F.explode(F.array(half(size, 0, word), half(size, 1, word)))
    grams = F.explode(F.array(*[half(size + longer, side, word) for longer in (0, 1) for side in (0, 1)]))
    cut = stored(words.select(F.col("word").alias("long"), F.col("n").alias("long_n"), chunks.alias("h"))
                 .select("long", "long_n", "h.*"), "word-chunks")
    offered = stored(words.select(F.col("word").alias("short"), F.col("n").alias("short_n"), grams.alias("h"))
                     .select("short", "short_n", "h.*"), "word-grams")
    longer = F.char_length("long") - F.char_length("short")
    first = F.floor(F.char_length("long") / 2).cast("int")
    pairs = salted_join(cut, offered, ["side", "key"]).filter(
        ((longer == 1) | ((longer == 0) & (F.col("long") < F.col("short"))))
        # Words that share both halves were found by the first.
        & ((F.col("side") == 0) | (F.left("long", first) != F.left("short", first)))
        & (F.levenshtein("long", "short", 1) == 1))
    pairs = stored(pairs.select("long", "long_n", "short", "short_n"), "near-words")
    names = ["word", "n", "other", "other_n"]
    return pairs.toDF(*names).unionByName(pairs.select("short", "short_n", "long", "long_n").toDF(*names))


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where each word of ``forms`` (columns word and form) ends when forms are followed.

    Each pass doubles the number of steps taken. Forms must not lead in a circle.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(further, "root", "left"), "word-roots")
        if moved.filter("next IS NOT NULL").isEmpty():
            return roots
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(occurrences: DataFrame, word_col: str = "word", min_chars: int = MIN_CHARS,
                      min_occurrences: int = MIN_OCCURRENCES) -> DataFrame:
    """Each word with the more frequent spelling it varies: word, form, root, n, n_near and form_n.

    ``occurrences`` has a row for each time a word occurs. Words that are shorter
    than ``min_chars``, rarer than ``min_occurrences`` or null are left out. The
    form is the most frequent word one edit away (ties: the first in code-point
    order) if it occurs at least twice as often, else null; ``root`` is the end of
    the chain of forms. No rows in, no rows out.
    """
    counted = occurrences.groupBy(F.col(word_col).alias("word")).agg(F.count(F.lit(1)).alias("n"))
    words = stored(counted.filter((F.char_length("word") >= min_chars) & (F.col("n") >= min_occurrences)), "word-counts")
    best = near_words(words).groupBy("word", "n").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("rarity"), "other")).alias("best"))
    is_form = -F.col("best.rarity") >= FORM_RATIO * F.col("n")
    best = stored(best.select("word", "n_near", F.when(is_form, F.col("best.other")).alias("form"),
                              F.when(is_form, -F.col("best.rarity")).alias("form_n")), "word-forms")
    roots = last_forms(best.filter("form IS NOT NULL"))
    return words.join(best, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        "form_n")
