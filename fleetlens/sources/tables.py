"""Stored tables: Parquet under one root folder, one ``<name>.parquet`` per table.

Reads always apply the declared schema, so a scan needs no inference and keeps column
pruning and filter push-down. Writes never touch an existing table in place. They go to
a new location, which the caller then treats as the current table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.schemas import INPUT_TABLES, STORED_TABLES
from fleetlens.sources.store import table_parts


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Scan one table under ``root`` with its declared schema. Where jobs have committed
    changes of the stored tables to ``root``, this is their current version."""
    schema = schema or INPUT_TABLES[name]
    paths = table_parts(spark, root, name) if name in STORED_TABLES else [table_path(root, name)]
    return spark.read.schema(schema).parquet(*paths)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def load_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Open ``vehicles``, ``drivers`` and ``evaluations`` under ``root``.

    A table that does not exist is created empty with its schema. An existing table is
    read, never rewritten.
    """
    tables = {}
    for name, schema in STORED_TABLES.items():
        path = table_path(root, name)
        if not _exists(spark, path):
            spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
        tables[name] = spark.read.schema(schema).parquet(path)
    return tables


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name, row_count``, every stored row counted."""
    frames = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.col("row_count")
        )
        for name, df in tables.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
