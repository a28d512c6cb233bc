"""Evaluations over time: monthly trends, per-driver sequences, rankings at past moments
and cohorts.

Per-driver sequences (rolling means, gaps) use the chunked windows of
``fleetlens.plans.windows``, so a driver with a tenth of all evaluations is processed by
many tasks. First and last ``k`` evaluations use grouped limits that Spark applies before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import days_between, month_start, ntz_literal, points, seconds_between
from fleetlens.operators.scoring import driver_totals, mean_of_points
from fleetlens.plans.numbering import number_rows
from fleetlens.plans.windows import chunked_window
from fleetlens.schemas import CRITERIA


def _ts(value) -> F.Column:
    return ntz_literal(value)


def monthly_evaluation_trend(evaluations: DataFrame) -> DataFrame:
    """Per calendar month: evaluations, mean score and distinct drivers evaluated."""
    grouped = evaluations.groupBy(month_start("evaluated_at").alias("month")).agg(
        F.count(F.lit(1)).alias("evaluation_count"),
        F.sum(points()).cast("long").alias("_p"),
        F.count_distinct("driver_id").alias("driver_count"),
    )
    return grouped.select(
        "month", "evaluation_count", mean_of_points("_p", "evaluation_count").alias("mean_score"), "driver_count"
    )


def driver_monthly_means(evaluations: DataFrame) -> DataFrame:
    """Per non-null driver id and month: evaluations and mean score."""
    grouped = (
        evaluations.filter(F.col("driver_id").isNotNull())
        .groupBy("driver_id", month_start("evaluated_at").alias("month"))
        .agg(F.count(F.lit(1)).alias("evaluation_count"), F.sum(points()).cast("long").alias("_p"))
    )
    return grouped.select(
        "driver_id", "month", "evaluation_count", mean_of_points("_p", "evaluation_count").alias("mean_score")
    )


def rolling_driver_mean(evaluations: DataFrame, w: int = 5) -> DataFrame:
    """At every evaluation of a driver, the mean over it and up to ``w - 1`` before it."""
    rows = evaluations.filter(F.col("driver_id").isNotNull()).select(
        "evaluation_id", "driver_id", "evaluated_at", points().alias("_p")
    )
    out = chunked_window(
        rows,
        ["driver_id"],
        [F.asc("evaluated_at"), F.asc("evaluation_id")],
        lookback=w - 1,
        columns=lambda spec: {
            "_sum": F.sum("_p").over(spec.rowsBetween(-(w - 1), 0)),
            "window_count": F.count(F.lit(1)).over(spec.rowsBetween(-(w - 1), 0)).cast("int"),
        },
    )
    return out.select(
        "evaluation_id", "driver_id", "window_count", mean_of_points("_sum", "window_count").alias("rolling_mean")
    )


def evaluation_gaps(evaluations: DataFrame) -> DataFrame:
    """Time since the same driver's previous evaluation, for every evaluation but the first."""
    rows = evaluations.filter(F.col("driver_id").isNotNull()).select("evaluation_id", "driver_id", "evaluated_at")
    out = chunked_window(
        rows,
        ["driver_id"],
        [F.asc("evaluated_at"), F.asc("evaluation_id")],
        lookback=1,
        columns=lambda spec: {
            "previous_evaluation_id": F.lag("evaluation_id").over(spec),
            "_prev_at": F.lag("evaluated_at").over(spec),
        },
    )
    return out.filter(F.col("previous_evaluation_id").isNotNull()).select(
        "evaluation_id",
        "driver_id",
        "previous_evaluation_id",
        seconds_between("evaluated_at", "_prev_at").alias("gap_seconds"),
    )


def overdue_drivers(drivers: DataFrame, evaluations: DataFrame, as_of="2026-07-01 00:00:00", days: int = 90) -> DataFrame:
    """Stored drivers whose latest evaluation before ``as_of`` is older than ``days`` days,
    or who have none."""
    cutoff = _ts(as_of)
    latest = (
        evaluations.filter(F.col("driver_id").isNotNull() & (F.col("evaluated_at") < cutoff))
        .groupBy("driver_id")
        .agg(F.max("evaluated_at").alias("last_evaluated_at"))
    )
    joined = drivers.select("driver_id", "name").join(latest, "driver_id", "left")
    limit = cutoff - F.make_dt_interval(days=F.lit(days))
    return joined.filter(F.col("last_evaluated_at").isNull() | (F.col("last_evaluated_at") < limit)).select(
        "driver_id", "name", "last_evaluated_at", days_between(cutoff, F.col("last_evaluated_at")).alias("days_since")
    )


def ranking_as_of(drivers: DataFrame, evaluations: DataFrame, as_of="2025-07-01 00:00:00") -> DataFrame:
    """The ranking of current drivers counting only evaluations made before ``as_of``."""
    counted = evaluations.filter(F.col("evaluated_at") < _ts(as_of))
    totals = driver_totals(counted).join(drivers.select("driver_id"), "driver_id", "left_semi")
    with_mean = totals.withColumn("mean_score", mean_of_points("points_sum", "evaluation_count"))
    ranked = number_rows(with_mean, [F.desc("mean_score"), F.asc("driver_id")], name="position", stage_input=True)
    return ranked.select("position", "driver_id", "mean_score", "evaluation_count")


def ranking_changes(
    drivers: DataFrame, evaluations: DataFrame, before="2025-01-01 00:00:00", after="2026-01-01 00:00:00"
) -> DataFrame:
    """Position of each driver at two moments and how far it moved (positive: up)."""
    b = ranking_as_of(drivers, evaluations, before).select("driver_id", F.col("position").alias("position_before"))
    a = ranking_as_of(drivers, evaluations, after).select("driver_id", F.col("position").alias("position_after"))
    both = b.join(a, "driver_id", "full_outer")
    return both.select(
        "driver_id", "position_before", "position_after", (F.col("position_before") - F.col("position_after")).alias("change")
    )


def most_improved_drivers(drivers: DataFrame, evaluations: DataFrame, k: int = 3) -> DataFrame:
    """Mean of each driver's last ``k`` evaluations minus that of the first ``k``, for
    stored drivers with at least ``2k`` evaluations."""
    rows = evaluations.filter(F.col("driver_id").isNotNull()).select("driver_id", "evaluation_id", "evaluated_at", points().alias("_p"))
    first = Window.partitionBy("driver_id").orderBy(F.asc("evaluated_at"), F.asc("evaluation_id"))
    last = Window.partitionBy("driver_id").orderBy(F.desc("evaluated_at"), F.desc("evaluation_id"))
    firsts = (
        rows.withColumn("_r", F.row_number().over(first))
        .filter(F.col("_r") <= k)
        .groupBy("driver_id")
        .agg(F.sum("_p").alias("_pf"))
    )
    lasts = (
        rows.withColumn("_r", F.row_number().over(last))
        .filter(F.col("_r") <= k)
        .groupBy("driver_id")
        .agg(F.sum("_p").alias("_pl"))
    )
    counts = rows.groupBy("driver_id").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= 2 * k)
    # Drivers come last: until here each task keeps k rows of a driver at most.
    counts = counts.join(drivers.select("driver_id"), "driver_id", "left_semi")
    joined = counts.join(firsts, "driver_id").join(lasts, "driver_id")
    denom = float(len(CRITERIA) * k)
    first_mean = F.col("_pf").cast("double") / F.lit(denom)
    last_mean = F.col("_pl").cast("double") / F.lit(denom)
    return joined.select(
        "driver_id", first_mean.alias("first_mean"), last_mean.alias("last_mean"), (last_mean - first_mean).alias("improvement")
    )


def registration_cohorts(drivers: DataFrame, evaluations: DataFrame) -> DataFrame:
    """Drivers per registration month, how many were evaluated and how they scored."""
    totals = driver_totals(evaluations)
    joined = drivers.select("driver_id", "registered_on").join(totals, "driver_id", "left")
    grouped = joined.groupBy(F.trunc("registered_on", "month").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("driver_count"),
        F.count("evaluation_count").alias("evaluated_driver_count"),
        F.coalesce(F.sum("evaluation_count"), F.lit(0)).cast("long").alias("evaluation_count"),
        F.sum("points_sum").alias("_p"),
    )
    return grouped.select(
        "cohort_month",
        "driver_count",
        "evaluated_driver_count",
        "evaluation_count",
        mean_of_points("_p", "evaluation_count").alias("mean_score"),
    )


def first_evaluation_latency(drivers: DataFrame, evaluations: DataFrame) -> DataFrame:
    """Days from registration (midnight) to the first evaluation; negative when the first
    evaluation comes before the registration day."""
    first = (
        evaluations.filter(F.col("driver_id").isNotNull())
        .groupBy("driver_id")
        .agg(F.min("evaluated_at").alias("first_evaluated_at"))
    )
    joined = drivers.select("driver_id", "registered_on").join(first, "driver_id", "inner")
    return joined.select(
        "driver_id",
        "registered_on",
        "first_evaluated_at",
        days_between("first_evaluated_at", F.col("registered_on").cast("timestamp_ntz")).alias("latency_days"),
    )
