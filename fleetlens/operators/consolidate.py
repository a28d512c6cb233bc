"""Merge vehicles and drivers that are stored twice and drop repeated evaluations.

The steps depend on each other: drivers are compared after their vehicles were merged,
evaluations after their drivers were. Each step yields its *replacements*, the removed
ids with the id that takes their place (``removed_id, kept_id``). They are few against
the tables, so applying them needs no shuffle of the big side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.quality import duplicate_evaluations, name_key, normalised_plate
from fleetlens.operators.scoring import driver_totals, mean_of_points
from fleetlens.plans.workspace import materialize


def _repeated(rows: DataFrame, id_column: str, keys: list[str]) -> DataFrame:
    """Replacements of all but the smallest id among rows with equal ``keys``. The keys of
    repeated rows are joined back, so a large group is never gathered."""
    kept = rows.groupBy(*keys).agg(F.min(id_column).alias("kept_id"), F.max(id_column).alias("_last"))
    kept = kept.filter(F.col("kept_id") < F.col("_last")).drop("_last")
    return rows.join(kept, keys).filter(F.col(id_column) > F.col("kept_id")).select(
        F.col(id_column).alias("removed_id"), "kept_id"
    )


def repeated_vehicles(vehicles: DataFrame) -> DataFrame:
    """Vehicles whose plates are equal once trimmed and upper-cased; blank plates never are."""
    keyed = vehicles.select("vehicle_id", normalised_plate().alias("key")).filter(F.col("key") != "")
    return _repeated(keyed, "vehicle_id", ["key"])


def repeated_drivers(drivers: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Drivers of one stored vehicle whose names are equal but for case, spacing and accent
    encoding. Drivers without a stored vehicle are never merged, nor are blank names."""
    keyed = (
        drivers.join(vehicles.select("vehicle_id"), "vehicle_id", "left_semi")
        .select("driver_id", "vehicle_id", name_key("name").alias("key"))
        .filter(F.col("key") != "")
    )
    return _repeated(keyed, "driver_id", ["key", "vehicle_id"])


def repeated_evaluations(evaluations: DataFrame) -> DataFrame:
    """Evaluations submitted again within a minute, replaced by the first of their chain."""
    found = duplicate_evaluations(evaluations)
    return last_replacements(found.select(F.col("evaluation_id").alias("removed_id"), F.col("original_id").alias("kept_id")))


def last_replacements(replacements: DataFrame) -> DataFrame:
    """Follow replacements that were replaced themselves to the id that stays. Every round
    doubles the steps followed, so long chains take few rounds."""
    while True:
        replacements = materialize(replacements, "replacements")
        following = replacements.select(F.col("removed_id").alias("kept_id"), F.col("kept_id").alias("_next"))
        if replacements.join(following, "kept_id", "left_semi").isEmpty():
            return replacements
        replacements = replacements.join(following, "kept_id", "left").select(
            "removed_id", F.coalesce("_next", "kept_id").alias("kept_id")
        )


def without(table: DataFrame, id_column: str, replacements: DataFrame) -> DataFrame:
    """``table`` without the removed rows."""
    return table.join(replacements.select(F.col("removed_id").alias(id_column)), id_column, "left_anti")


def moved(table: DataFrame, reference: str, replacements: DataFrame) -> DataFrame:
    """``table`` with references to removed ids turned to the ids that replace them."""
    to = replacements.select(F.col("removed_id").alias(reference), F.col("kept_id").alias("_to"))
    return (
        table.join(to, reference, "left")
        .withColumn(reference, F.coalesce("_to", reference))
        .select(*table.columns)
    )


def merged_drivers(drivers: DataFrame, evaluations: DataFrame, replacements: DataFrame) -> DataFrame:
    """The remaining drivers with every id they stand for and the figures of their
    remaining evaluations."""
    merged = replacements.groupBy(F.col("kept_id").alias("driver_id")).agg(F.collect_list("removed_id").alias("_merged"))
    totals = driver_totals(evaluations).select("driver_id", "evaluation_count", "points_sum")
    own = F.array("driver_id")
    return (
        drivers.join(merged, "driver_id", "left")
        .join(totals, "driver_id", "left")
        .select(
            "driver_id",
            "name",
            "vehicle_id",
            F.coalesce(F.sort_array(F.concat(own, "_merged")), own).alias("merged_ids"),
            F.coalesce("evaluation_count", F.lit(0)).cast("long").alias("evaluation_count"),
            mean_of_points("points_sum", "evaluation_count").alias("mean_score"),
        )
    )
