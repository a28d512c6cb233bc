"""Per-driver score totals kept up to date by merging batches instead of recomputing.

Totals (evaluation count, points, latest time) are sums and maxima, so a batch of newly
accepted evaluations merges by a union and one grouped aggregate over the totals. The
seqs already merged are recorded next to the totals. A batch is first reduced to its
unmerged seqs, so merging the same batch twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import points
from fleetlens.operators.changes import classify_evaluation_submissions, distinct_submissions
from fleetlens.operators.scoring import driver_totals, mean_of_points

TOTAL_COLUMNS = ["driver_id", "evaluation_count", "points_sum", "last_evaluated_at"]


def stored_totals(drivers: DataFrame, evaluations: DataFrame) -> DataFrame:
    return driver_totals(evaluations).join(drivers.select("driver_id"), "driver_id", "left_semi").select(*TOTAL_COLUMNS)


def accepted_batch(drivers: DataFrame, submissions: DataFrame) -> DataFrame:
    """Submissions accepted as ``record_evaluations`` accepts them, one per seq, with
    ``evaluated_at`` = submission time."""
    marked = classify_evaluation_submissions(drivers, distinct_submissions(submissions))
    return marked.filter(F.col("reason").isNull()).select(
        "seq", "driver_id", points().alias("points"), F.col("submitted_at").alias("evaluated_at")
    )


def merge_batch(totals: DataFrame, batch: DataFrame) -> DataFrame:
    """Totals after adding ``batch`` (``driver_id, points, evaluated_at`` rows)."""
    delta = batch.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("evaluation_count"),
        F.sum("points").cast("long").alias("points_sum"),
        F.max("evaluated_at").alias("last_evaluated_at"),
    )
    return (
        totals.select(*TOTAL_COLUMNS)
        .unionByName(delta)
        .groupBy("driver_id")
        .agg(
            F.sum("evaluation_count").cast("long").alias("evaluation_count"),
            F.sum("points_sum").cast("long").alias("points_sum"),
            F.max("last_evaluated_at").alias("last_evaluated_at"),
        )
    )


def scorecard_totals(totals: DataFrame) -> DataFrame:
    return totals.select(
        "driver_id",
        "evaluation_count",
        "points_sum",
        mean_of_points("points_sum", "evaluation_count").alias("mean_score"),
        "last_evaluated_at",
    )
