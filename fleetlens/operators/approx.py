"""Fast estimates: distinct evaluators, quantiles of driver means, heavy hitters and a
sampled system mean.

Each uses Spark's mergeable sketches or its own sampling. The map side builds small
sketches and only they cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import month_start, points
from fleetlens.operators.scoring import mean_of_points, stored_driver_totals

QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)


def approx_evaluator_count(evaluations: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null evaluator texts per month (HyperLogLog++)."""
    return evaluations.groupBy(month_start("evaluated_at").alias("month")).agg(
        F.approx_count_distinct("evaluator", rsd).cast("double").alias("evaluator_count")
    )


def approx_driver_mean_quantiles(
    drivers: DataFrame, evaluations: DataFrame, quantiles=QUANTILES, accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of the mean score of every evaluated stored driver.

    ``percentile_approx`` keeps a Greenwald-Khanna summary per partition. Its rank error
    is at most ``n / accuracy``.
    """
    means = stored_driver_totals(drivers, evaluations).select(
        mean_of_points("points_sum", "evaluation_count").alias("m")
    )
    summary = means.agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("m", list(quantiles), accuracy).alias("q"),
    )
    entries = F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("quantile"), F.col("q").alias("mean_score"))
    return summary.filter(F.col("n") > 0).select(F.inline(entries))


def approx_top_evaluated_drivers(evaluations: DataFrame, share: float = 0.01) -> DataFrame:
    """Driver ids (orphans included) holding at least ``share`` of all evaluations.

    The per-driver counts are a map-side-combined aggregate, so they are exact at little
    more cost than a sketch. The threshold uses the total count.
    """
    total = evaluations.count()
    counts = (
        evaluations.filter(F.col("driver_id").isNotNull())
        .groupBy("driver_id")
        .agg(F.count(F.lit(1)).cast("double").alias("evaluation_count"))
    )
    return counts.filter(F.col("evaluation_count") >= F.lit(share * total))


def sampled_system_mean(evaluations: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """System mean estimated from a Bernoulli sample of evaluations (same seed and data,
    same sample)."""
    # By a hash of the id, so the sample doesn't depend on how the files are split.
    place = F.pmod(F.xxhash64("evaluation_id", F.lit(seed)), F.lit(1_000_000))
    sample = evaluations.filter(place < F.lit(round(fraction * 1_000_000)))
    agg = sample.agg(F.count(F.lit(1)).alias("sample_count"), F.sum(points()).cast("long").alias("_p"))
    return agg.select("sample_count", mean_of_points("_p", "sample_count").alias("mean_score"))
