"""Joins of nearly equal texts, without comparing all pairs.

The longer of two texts is cut in two halves. One edit touches only one of them,
so the other half opens or closes the shorter text as well. Texts therefore meet
where they share a first or a second half, and only those that do are compared.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedlink.operators.skew import salted_join
from deedlink.sinks.intermediate import stored


def _halves(text: str) -> Column:
    """The halves that a text offers to texts as long as itself and to those one character longer."""
    size = F.char_length(text)
    offers = []
    for longer in (0, 1):
        first = F.floor((size + longer) / 2).cast("int")
        for side, part in enumerate((F.left(text, first), F.right(text, size + longer - first))):
            offers.append(F.struct((size + longer).alias("_span"), F.lit(side).alias("_side"), part.alias("_half")))
    return F.explode(F.array(*offers))


def join_within_one_edit(left: DataFrame, right: DataFrame, on: Sequence[str], text: str) -> DataFrame:
    """Pairs of rows equal in ``on`` whose ``text`` is equal or one edit apart, with their ``distance``.

    The texts come back as ``text`` and ``near_text``; both tables should hold no
    other columns and no repeated rows. An edit inserts, deletes or replaces one
    character. Null and empty texts match nothing.
    """
    on = list(on)
    left, right = (df.filter(F.col(text) != "").select(*on, text) for df in (left, right))
    keys = [*on, "_span", "_side", "_half"]
    offered = stored(left.select(*on, text, _halves(text).alias("_h")).select(*on, text, "_h.*"), "text-halves")
    near = right.withColumnRenamed(text, "near_text")
    asked = stored(near.select(*on, "near_text", _halves("near_text").alias("_h")).select(*on, "near_text", "_h.*"),
                   "text-halves")
    first = F.floor(F.col("_span") / 2).cast("int")
    distance = F.levenshtein(text, "near_text", 1)
    pairs = salted_join(offered, asked, keys).filter(
        (F.greatest(F.char_length(text), F.char_length("near_text")) == F.col("_span"))
        # Texts that share both halves were found by the first.
        & ((F.col("_side") == 0) | (F.left(text, first) != F.left("near_text", first))) & (distance >= 0))
    return pairs.select(*on, text, "near_text", distance.alias("distance"))
