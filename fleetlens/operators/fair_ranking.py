"""Driver scores freed from the habits of their evaluators.

Some evaluators give fives, others threes. Every evaluation is modelled as the overall mean
plus an effect of its driver plus an effect of its evaluator, and both effects are
fitted together by penalised least squares. A driver who mostly met strict evaluators
gains, one who met generous ones loses.

The evaluations are first summed up per (driver, evaluator). Driver effects follow from
evaluator effects, so only the latter are solved for, by conjugate gradients on tables:
each round multiplies the system with a vector through two joins and grouped sums over the
pairs. Vectors are tables with one row per evaluator, written once a round; only their
sums reach the Spark driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import points
from fleetlens.operators.scoring import mean_of_points
from fleetlens.plans.numbering import number_rows
from fleetlens.plans.workspace import materialize
from fleetlens.schemas import CRITERIA

# Scores are compared at this many decimals, so rounding errors don't decide ties.
_DECIMALS = 9


def _sums(df: DataFrame, **sums: str) -> dict[str, float]:
    row = df.agg(*[F.expr(f"sum({s})").alias(name) for name, s in sums.items()]).first()
    return {name: float(row[name] or 0) for name in sums}


def _evaluator_effects(pairs: DataFrame, drivers: DataFrame, penalty: float, tolerance: float) -> DataFrame:
    """``evaluator, effect`` that minimise the penalised squares, in points.

    ``pairs`` has ``n`` evaluations and their ``excess`` points over the mean for each driver
    and evaluator, ``drivers`` the same sums for each driver. No eigenvalue of the system is
    below ``penalty``, so the residual's length over ``penalty`` bounds the error.
    """

    def through_drivers(per_driver: DataFrame) -> DataFrame:
        shares = per_driver.select("driver_id", (F.col("total") / (F.col("weight") + F.lit(penalty))).alias("share"))
        return pairs.join(shares, "driver_id").groupBy("evaluator").agg(F.sum(F.expr("n * share")).alias("passed"))

    weights = pairs.groupBy("evaluator").agg(
        (F.sum("n") + F.lit(penalty)).alias("weight"), F.sum("excess").alias("excess")
    )
    start = weights.join(through_drivers(drivers.select("driver_id", "weight", F.col("excess").alias("total"))), "evaluator")
    state = materialize(
        start.selectExpr("evaluator", "weight", "0D AS effect", "excess - passed AS residual", "(excess - passed) / weight AS step"),
        "fair-ranking",
    )
    now = _sums(state, scaled="residual * residual / weight", squared="residual * residual")
    enough = penalty * tolerance + 1e-13 * math.sqrt(now["squared"])
    while math.sqrt(now["squared"]) > enough:
        per_driver = (
            pairs.join(state.select("evaluator", "step"), "evaluator")
            .groupBy("driver_id")
            .agg(F.sum(F.expr("n * step")).alias("total"), F.sum("n").alias("weight"))
        )
        state = materialize(
            state.join(through_drivers(per_driver), "evaluator").withColumn("product", F.expr("weight * step - passed")).drop("passed"),
            "fair-ranking",
        )
        length = now["scaled"] / _sums(state, curvature="step * product")["curvature"]
        state = state.withColumns(
            {
                "effect": F.col("effect") + F.lit(length) * F.col("step"),
                "residual": F.col("residual") - F.lit(length) * F.col("product"),
            }
        ).drop("product")
        before = now["scaled"]
        now = _sums(state, scaled="residual * residual / weight", squared="residual * residual")
        state = state.withColumn("step", F.expr("residual / weight") + F.lit(now["scaled"] / before) * F.col("step"))
    return state.select("evaluator", "effect")


def fair_driver_ranking(
    drivers: DataFrame, evaluations: DataFrame, penalty: float = 1.0, tolerance: float = 1e-7
) -> DataFrame:
    """Evaluated stored drivers, ranked by their mean score without evaluator effects.

    ``penalty`` draws effects towards zero: a driver or evaluator with few evaluations gets a
    small one. It must be positive. ``tolerance`` bounds the error of the effects, in points.
    Evaluators are told apart by their exact text; those without one are a group.
    """
    if penalty <= 0:
        raise ValueError("penalty must be positive")
    pairs = (
        evaluations.join(drivers.select("driver_id"), "driver_id", "left_semi")
        .select("driver_id", F.coalesce(F.concat(F.lit("="), "evaluator"), F.lit("")).alias("evaluator"), points().alias("p"))
        .groupBy("driver_id", "evaluator")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("p").alias("points"))
    )
    pairs = materialize(pairs, "fair-ranking")
    total = _sums(pairs, n="n", points="points")
    mean = total["points"] / total["n"] if total["n"] else 0.0
    # Exactly zero where all evaluations have equal points.
    pairs = pairs.withColumn("excess", F.col("points") - F.col("n") * F.lit(mean))
    totals = pairs.groupBy("driver_id").agg(
        F.sum("n").alias("weight"), F.sum("points").alias("points"), F.sum("excess").alias("excess")
    )
    effects = _evaluator_effects(pairs, totals, float(penalty), tolerance)
    habits = pairs.join(effects, "evaluator").groupBy("driver_id").agg(F.sum(F.expr("n * effect")).alias("habit"))
    own = (F.col("excess") - F.col("habit")) / (F.col("weight") + F.lit(float(penalty))) / F.lit(len(CRITERIA))
    overall = total["points"] / (total["n"] * len(CRITERIA)) if total["n"] else 0.0
    scored = totals.join(habits, "driver_id").select(
        "driver_id",
        (F.lit(overall) + F.round(own, _DECIMALS)).alias("adjusted_score"),
        mean_of_points("points", "weight").alias("mean_score"),
        F.col("weight").alias("evaluation_count"),
    )
    ranked = number_rows(scored, [F.desc("adjusted_score"), F.asc("driver_id")], name="position", stage_input=True)
    return ranked.select("position", "driver_id", "adjusted_score", "mean_score", "evaluation_count")
