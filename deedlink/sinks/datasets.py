"""A table delivered in datasets, each of which a later delivery may replace.

Every delivery is written to a folder of its own. A small log, written last, says
which datasets it brought; readers take each dataset from its latest delivery. So
a delivery replaces its own datasets whole, even by none rows, and leaves the
others untouched. One that fails half way changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedlink.session import path_exists
from deedlink.sinks.files import write_parquet_by_dataset


@dataclass(frozen=True)
class DatasetTable:
    """The folder of the table, its columns as a schema, and the column that names a row's dataset."""
    root: str
    schema: str
    column: str = "dataset"
    max_file_rows: int = 1_000_000

    def latest(self, spark: SparkSession) -> dict[str, str]:
        """The delivery that each dataset was last brought by."""
        if not path_exists(spark, f"{self.root}/log"):
            return {}
        log = spark.read.schema("at long, delivery string, dataset string").json(f"{self.root}/log")
        return {r["dataset"]: r["delivery"] for r in log.orderBy("at").collect()}

    def deliver(self, rows: DataFrame, datasets: Sequence[str]) -> None:
        """Replace ``datasets`` by ``rows``, which must belong to them; those without rows become empty."""
        spark, delivery = rows.sparkSession, uuid.uuid4().hex[:12]
        write_parquet_by_dataset(rows.filter(F.col(self.column).isin(list(datasets))),
                                 f"{self.root}/rows/delivery={delivery}", self.max_file_rows, column=self.column)
        log = f"{self.root}/log"
        at = spark.read.schema("at long").json(log).agg(F.max("at")).first()[0] + 1 if path_exists(spark, log) else 0
        entries = spark.createDataFrame([(at, delivery, d) for d in datasets], "at long, delivery string, dataset string")
        entries.coalesce(1).write.mode("append").json(log)

    def read(self, spark: SparkSession) -> DataFrame:
        """The rows of every dataset as last delivered. Other deliveries are not read."""
        current = [f"{delivery}/{dataset}" for dataset, delivery in self.latest(spark).items()]
        rows = (spark.read.schema(f"{self.schema}, delivery string, {self.column} string")
                .parquet(f"{self.root}/rows") if current else spark.createDataFrame(
                    [], f"{self.schema}, delivery string, {self.column} string"))
        return rows.filter(F.concat_ws("/", "delivery", self.column).isin(current)).drop("delivery")
