"""Reading the corpus tables and small helpers the operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_corpus(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One corpus table, ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def whole_row(df: DataFrame) -> Column:
    """All columns as one struct, so helper columns beside it can't clash with them."""
    return F.struct(*[F.col("`" + c.replace("`", "``") + "`") for c in df.columns])


def _folder(spark: SparkSession, path: str):
    """A folder's path and file system, for Spark's JVM."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def folder_bytes(spark: SparkSession, path: str) -> int:
    hadoop_path, fs = _folder(spark, path)
    return int(fs.getContentSummary(hadoop_path).getLength())


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a staging folder. Callers pass only folders they wrote in the same run."""
    hadoop_path, fs = _folder(spark, path)
    fs.delete(hadoop_path, True)
