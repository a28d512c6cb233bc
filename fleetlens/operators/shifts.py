"""Lasting changes in a driver's scores: the moment that best parts a better from a worse stretch.

For each place in a driver's sequence, the split's gain follows from running sums alone. These are
built from chunks of each sequence, so a driver with a tenth of all evaluations is worked on by
many tasks. Sums stay exact integers; only the last divisions are in floating point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import points
from fleetlens.operators.scoring import mean_of_points
from fleetlens.plans.numbering import number_rows
from fleetlens.plans.windows import DEFAULT_CHUNK_ROWS

#: Gains closer than this are equal, and the earliest split counts.
_EQUAL_GAIN = 1e-9


def _exact(a: str, b: str) -> Column:
    """The product of two long columns, which may pass 64 bits."""
    return F.col(a).cast("decimal(19,0)") * F.col(b).cast("decimal(19,0)")


def performance_shifts(
    drivers: DataFrame, evaluations: DataFrame, min_side: int = 5, chunk_rows: int = DEFAULT_CHUNK_ROWS
) -> DataFrame:
    """Per stored driver with a change: the first evaluation after the best split of the sequence,
    with count and mean score on either side.

    The best split leaves the least squared deviation from the two sides' means; each side has at
    least ``min_side`` evaluations. ``explained`` is the share of all squared deviation that it
    removes. Drivers with fewer evaluations, or equal means at every split, give no row.
    """
    rows = evaluations.select("driver_id", "evaluation_id", "evaluated_at", points().cast("long").alias("points"))
    rows = rows.join(drivers.select("driver_id"), "driver_id", "left_semi")
    numbered = number_rows(rows, ["evaluated_at", "evaluation_id"], ["driver_id"], "place")
    numbered = numbered.withColumn("chunk", F.floor((F.col("place") - 1) / F.lit(chunk_rows)))

    # One row for each driver and chunk.
    chunks = numbered.groupBy("driver_id", "chunk").agg(
        F.count("*").alias("n"), F.sum("points").alias("sum"), F.sum(F.col("points") * F.col("points")).alias("squares")
    )
    whole = Window.partitionBy("driver_id")
    earlier = whole.orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select(
        "driver_id",
        "chunk",
        F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("sum_before"),
        *[F.sum(c).over(whole).alias(f"all_{c}") for c in ("n", "sum", "squares")],
    ).filter(F.col("all_n") >= 2 * min_side)

    within = Window.partitionBy("driver_id", "chunk").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    splits = (
        numbered.withColumn("sum_in_chunk", F.coalesce(F.sum("points").over(within), F.lit(0)))
        .join(chunks, ["driver_id", "chunk"])
        .withColumn("before", F.col("place") - 1)
        .withColumn("after", F.col("all_n") - F.col("before"))
        .filter((F.col("before") >= min_side) & (F.col("after") >= min_side))
        .withColumn("sum_before", F.col("sum_before") + F.col("sum_in_chunk"))
    )
    apart = (_exact("before", "all_sum") - _exact("all_n", "sum_before")).cast("double")
    sides = F.col("before").cast("double") * F.col("after") * F.col("all_n")
    splits = splits.withColumn("gain", apart * apart / sides).filter("gain > 0")

    greatest = splits.groupBy("driver_id").agg(F.max("gain").alias("greatest"))
    best = splits.join(greatest, "driver_id").filter(F.col("gain") >= F.col("greatest") * (1 - _EQUAL_GAIN))
    kept = [c for c in splits.columns if c != "driver_id"]
    best = best.groupBy("driver_id").agg(F.min_by(F.struct(*kept), "place").alias("s")).select("driver_id", "s.*")
    deviation = (_exact("all_n", "all_squares") - _exact("all_sum", "all_sum")).cast("double") / F.col("all_n")
    return best.select(
        "driver_id",
        "evaluation_id",
        F.col("evaluated_at").alias("shifted_at"),
        F.col("before").alias("before_count"),
        F.col("after").alias("after_count"),
        mean_of_points("sum_before", "before").alias("before_mean"),
        mean_of_points(F.col("all_sum") - F.col("sum_before"), "after").alias("after_mean"),
        F.least(F.lit(1.0), F.col("gain") / deviation).alias("explained"),
    )
