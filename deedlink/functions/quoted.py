"""Strict parsing of fully quoted CSV lines, as the monthly update files deliver them.

Every field opens and closes with a double quote; an inner quote appears only
as a doubled pair; fields are separated by commas; a comma inside quotes
belongs to the field. The patterns use possessive quantifiers so Java's regex
engine runs in linear time without deep recursion on long lines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from deedlink.functions.text import ColumnLike, _col

# One quoted field, its inside captured as group 1.
QUOTED_FIELD = r'"([^"]*+(?:""[^"]*+)*+)"'
_FIELD = r'"[^"]*+(?:""[^"]*+)*+"'


def fields_pattern(n: int) -> str:
    """Pattern of a whole line made of exactly ``n`` quoted fields."""
    return rf"^{_FIELD}(?:,{_FIELD}){{{n - 1}}}\z"


# A whole line made of one or more quoted fields.
ANY_FIELDS_PATTERN = rf"^{_FIELD}(?:,{_FIELD})*+\z"
BLANK_PATTERN = r"^\s*\z"


def is_well_formed(line: ColumnLike, n: int) -> Column:
    """True when the line is exactly ``n`` quoted fields."""
    return _col(line).rlike(fields_pattern(n))


def quoted_fields(line: ColumnLike) -> Column:
    """Array of field values of a well-formed line: doubled quotes made single,
    an empty inside as null. Only meaningful where ``is_well_formed`` holds."""
    raw = F.regexp_extract_all(_col(line), F.lit(QUOTED_FIELD), F.lit(1))
    return F.transform(raw, lambda v: F.when(v != "", F.replace(v, F.lit('""'), F.lit('"'))))


def malformed_reason(line: ColumnLike, n: int) -> Column:
    """Why a line is not a well-formed ``n``-field record; null when it is one.

    'blank' for an empty or white-space line, 'field_count' for a line of
    properly quoted fields of the wrong number, 'unparseable' otherwise.
    """
    line = _col(line)
    return (F.when(line.isNull() | line.rlike(BLANK_PATTERN), F.lit("blank"))
            .when(line.rlike(fields_pattern(n)), F.lit(None).cast("string"))
            .when(line.rlike(ANY_FIELDS_PATTERN), F.lit("field_count"))
            .otherwise(F.lit("unparseable")))
