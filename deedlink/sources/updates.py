"""Monthly update files: raw CSV lines parsed strictly into sale records.

Each line is checked against the quoting rule on the JVM (one regular
expression) and split into the 16 positional fields; lines that fail are set
aside with a reason instead of being loaded or silently dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedlink.domain import SALE_COLUMNS
from deedlink.functions.quoted import is_well_formed, malformed_reason, quoted_fields
from deedlink.operators.ordered import with_dense_ids

LINE_COLUMNS = ["line_id", "release_month", "line"]


def parse_update_lines(lines: DataFrame) -> DataFrame:
    """Well-formed lines as line_id, release_month and the 16 sale fields (text;
    an empty quoted field is null). Repeated lines are kept."""
    n = len(SALE_COLUMNS)
    fields = lines.filter(is_well_formed("line", n)).select(
        "line_id", "release_month", quoted_fields("line").alias("_fields"))
    return fields.select("line_id", "release_month",
                         *[F.get(F.col("_fields"), i).alias(c) for i, c in enumerate(SALE_COLUMNS)])


def quarantine_update_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not well-formed records, unchanged, with a reason:
    'blank', 'field_count' or 'unparseable'."""
    reasoned = lines.withColumn("reason", malformed_reason("line", len(SALE_COLUMNS)))
    return reasoned.filter(F.col("reason").isNotNull()).select(*LINE_COLUMNS, "reason")


def read_update_file(spark: SparkSession, path: str, release_month: str, first_line_id: int = 0) -> DataFrame:
    """Read one delivered update file as (line_id, release_month, line).

    Line ids follow the file order: text splits are ordered by offset and the
    dense id operator numbers partitions in order.
    """
    text = spark.read.text(path).withColumnRenamed("value", "line")
    with_ids = with_dense_ids(text, "line_id", first_line_id)
    return with_ids.select("line_id", F.lit(release_month).cast("date").alias("release_month"), "line")
