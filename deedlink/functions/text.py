"""Text expressions: address keys, postcode parts, labels and file names.

All are built from native Spark functions so they run inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_key_chars(c: ColumnLike) -> Column:
    """Lower-case and remove every space (U+0020) and comma; other characters stay."""
    return F.translate(F.lower(_col(c)), " ,", "")


def address_key(*parts: ColumnLike) -> Column:
    """Normalized address key: each part null->'', lower-cased, spaces and commas
    removed, concatenated without a separator. Never null.

    Joining without a separator is deliberate: it lets four sales fields
    (flat, house, street, postcode) equal two certificate fields (address,
    postcode). The price is that parts '1','23' and '12','3' collide.
    """
    return F.concat_ws("", *[strip_key_chars(p) for p in parts])


def address_numbers(*parts: ColumnLike) -> Column:
    """House and flat numbers of an address, in order: its words that hold a digit or are a single letter.

    Words are parted by commas and white space (no-break spaces included) and
    compared in lower case. An address without any gives empty text.
    """
    words = F.split(F.concat_ws(" ", *[_col(p) for p in parts]), r"(?U)[\s,]+")
    return F.lower(F.array_join(F.filter(words, lambda w: w.rlike(r"[0-9]|^[A-Za-z]\z")), " "))


def trim_white(c: ColumnLike) -> Column:
    """Remove white space at both ends, Unicode white space (such as a no-break
    space) included."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def null_to_empty(c: ColumnLike) -> Column:
    """A missing value as empty text."""
    return F.coalesce(_col(c), F.lit(""))


def postcode_district(c: ColumnLike) -> Column:
    """Outward part of a postcode: text before the first space, whole value if none."""
    return F.substring_index(_col(c), " ", 1)


def compact_postcode(c: ColumnLike) -> Column:
    """Postcode compared loosely: lower-cased with spaces removed."""
    return F.translate(F.lower(_col(c)), " ", "")


def clean_label(c: ColumnLike) -> Column:
    """Scraped label: text before the first '[' with every newline removed, untrimmed."""
    return F.translate(F.substring_index(_col(c), "[", 1), "\n", "")


def file_stem(c: ColumnLike) -> Column:
    """File name without its last four characters (a three-letter extension and dot)."""
    c = _col(c)
    return F.left(c, F.length(c) - 4)


def archive_year(c: ColumnLike) -> Column:
    """Year of an archive name such as 'non-domestic-2010.zip' or 'display-2023-04.zip'.

    'non-' becomes 'non', the extension is dropped and the second '-' token is
    read as an integer; anything else gives null.
    """
    stem = file_stem(F.replace(_col(c), F.lit("non-"), F.lit("non")))
    return F.split_part(stem, F.lit("-"), F.lit(2)).try_cast("int")


def path_segment(c: ColumnLike, n: int) -> Column:
    """The n-th (1-based) '/'-separated segment of an object path, '' if absent."""
    return F.split_part(_col(c), F.lit("/"), F.lit(n))


def top_folder(c: ColumnLike) -> Column:
    """Object path before its first '/' (the whole path if there is none)."""
    return F.substring_index(_col(c), "/", 1)


def dataset_family(c: ColumnLike) -> Column:
    """'<family>-<year>' without the final '-<year>'."""
    return F.regexp_replace(_col(c), r"-[0-9]+$", "")


def dataset_year(c: ColumnLike) -> Column:
    """The trailing year of a '<family>-<year>' dataset name."""
    return F.regexp_extract(_col(c), r"-([0-9]+)$", 1).try_cast("int")
