"""Intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deedlink.session import work_dir


# Folders of the intermediate tables that this process has made and not removed.
_made: list[str] = []


def remove_folder(spark: SparkSession, path: str) -> bool:
    """Remove a folder that the caller has made in this run."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True))


def remove_stored(spark: SparkSession) -> int:
    """Remove the intermediate tables that this process made, and return how many.

    Call it once every result that was computed from them is saved: tables read
    from them cannot be read any more.
    """
    removed = 0
    while _made:
        removed += remove_folder(spark, _made.pop())
    return removed


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    Later steps then read the stored rows instead of computing them again, a
    lost executor costs only its own tasks, and because the table is a plain
    scan, adaptive execution can split its hot keys in a join.
    """
    path = work_dir(df.sparkSession, name)
    _made.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_in_folders(df: DataFrame, name: str, column: str) -> str:
    """Write ``df`` once as Parquet with a folder for each value of ``column``, and return where.

    Tasks can then read the rows of one value themselves.
    """
    path = work_dir(df.sparkSession, name)
    _made.append(path)
    df.hint("rebalance", column).write.partitionBy(column).parquet(path)
    return path


def stored_by_key(df: DataFrame, name: str, key: str, buckets: int | None = None) -> DataFrame:
    """Like ``stored``, but divided and sorted by ``key``, for a table that many joins on ``key`` share.

    Such a join shuffles only its other side. There are as many buckets as the
    session has shuffle partitions, unless told otherwise.
    """
    spark = df.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = work_dir(spark, name)
    _made.append(path)
    table = path.rsplit("/", 1)[-1].replace("-", "_")
    df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(table)
    return spark.table(table)
