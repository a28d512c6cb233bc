"""Monthly archive of evaluations.

Every evaluation is written once, unchanged, into the folder of the month of its
``evaluated_at`` (``month=YYYY-MM-01``). Each write of the archive is a new committed
attempt below the archive folder, and readers use the newest one. A rerun therefore
replaces every month's files as readers see them, never adds copies, and deletes
nothing. Rows are not shuffled by month: each task writes its own files for the months
it holds, so a busy month is written by many tasks. The report is computed from the
files as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions import month_start, points
from fleetlens.plans.storage import latest_attempt, new_attempt
from fleetlens.schemas import EVALUATIONS

ARCHIVE_SCHEMA = T.StructType(list(EVALUATIONS.fields) + [T.StructField("month", T.DateType(), True)])


def write_evaluation_archive(evaluations: DataFrame, path: str) -> str:
    """Write a new archive attempt below ``path`` and return its folder."""
    target = new_attempt(path)
    (
        evaluations.withColumn("month", month_start("evaluated_at"))
        # Months meet in few files each, and busy months are split.
        .repartitionByRange("month", "evaluation_id")
        .write.mode("errorifexists")
        .partitionBy("month")
        .parquet(target)
    )
    return target


def archive_report(archive: DataFrame) -> DataFrame:
    """Rows and points checksum per archived month."""
    return archive.groupBy("month").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum(points()).cast("long").alias("points_sum")
    )


def read_archive(spark, path: str) -> DataFrame:
    """The archive as of its newest committed write."""
    latest = latest_attempt(spark, path)
    if latest is None:
        return spark.createDataFrame([], ARCHIVE_SCHEMA)
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(latest)
