"""Fleet views: totals, listings, rosters, selection indexes and per-group rankings.

Stored text is compared exactly (case, accents and spaces matter) everywhere, as the
form stores it. Joins go from the many side aggregated to one row per key, so a pool
vehicle shared by many drivers adds no skew to a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import vehicle_caption
from fleetlens.operators.scoring import driver_totals, mean_of_points
from fleetlens.plans.numbering import number_rows
from fleetlens.schemas import OWNED, RENTED


def fleet_summary(vehicles: DataFrame) -> DataFrame:
    """One row: vehicles, owned (exactly 'Próprio'), rented (exactly 'Alugado') and the
    number of distinct vehicle types; an empty fleet gives zeros."""
    return vehicles.agg(
        F.count(F.lit(1)).alias("vehicle_count"),
        F.count_if(F.col("ownership") == OWNED).cast("long").alias("owned_count"),
        F.count_if(F.col("ownership") == RENTED).cast("long").alias("rented_count"),
        F.count_distinct("vehicle_type").alias("type_count"),
    )


def vehicle_listing(vehicles: DataFrame) -> DataFrame:
    """All vehicles with all columns, numbered 1..n in byte order of plate."""
    return number_rows(vehicles, [F.asc("plate"), F.asc("vehicle_id")], name="list_position")


def vehicle_report(vehicles: DataFrame) -> DataFrame:
    """The fleet report: vehicles without ids under Portuguese column names, by plate.

    ``orderBy`` range-partitions on the plate, so the sorted report is written in parallel
    and its part files follow plate order.
    """
    return vehicles.select(
        F.col("plate").alias("Placa"),
        F.col("model").alias("Modelo"),
        F.col("vehicle_type").alias("Tipo"),
        F.col("ownership").alias("Status"),
        F.col("city").alias("Cidade"),
        F.col("model_year").alias("Ano"),
    ).orderBy("Placa")


def write_vehicle_report(vehicles: DataFrame, path: str) -> None:
    """Write the report to a new folder ``path`` (an existing folder is an error)."""
    vehicle_report(vehicles).write.mode("errorifexists").parquet(path)


def driver_roster(drivers: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Every driver with the vehicle's plate, model, type and city, numbered by name."""
    numbered = number_rows(drivers, [F.asc("name"), F.asc("driver_id")], name="roster_position")
    joined = numbered.join(
        vehicles.select("vehicle_id", "plate", "model", "vehicle_type", "city"), "vehicle_id", "left"
    )
    return joined.select(
        "driver_id",
        "name",
        "plate",
        "model",
        "vehicle_type",
        "city",
        "registered_on",
        vehicle_caption(fallback="Veículo não encontrado").alias("vehicle_caption"),
        F.coalesce(F.nullif(F.col("city"), F.lit("")), F.lit("N/A")).alias("city_text"),
        "roster_position",
    )


def first_vehicle_by_plate(vehicles: DataFrame):
    """Id of the vehicle with the smallest plate (a scalar), or None for no vehicles."""
    row = vehicles.agg(F.min_by("vehicle_id", "plate").alias("v")).first()
    return None if row is None else row["v"]


def driver_details(drivers: DataFrame, vehicles: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Drivers looked up by id with vehicle, caption and the vehicle an edit form preselects:
    the driver's own when it is stored, else the first vehicle by plate."""
    selected = drivers if ids is None else drivers.join(ids.select("driver_id"), "driver_id", "left_semi")
    fallback = first_vehicle_by_plate(vehicles)
    joined = selected.join(
        vehicles.select("vehicle_id", "plate", "model", F.lit(True).alias("_known")), "vehicle_id", "left"
    )
    default_id = F.when(F.col("_known"), F.col("vehicle_id")).otherwise(F.lit(fallback).cast("long"))
    return joined.select(
        "driver_id",
        "name",
        "vehicle_id",
        "plate",
        "model",
        "registered_on",
        vehicle_caption().alias("vehicle_caption"),
        default_id.alias("default_vehicle_id"),
    )


def vehicle_labels(vehicles: DataFrame) -> DataFrame:
    """Selection index ``plate - model (city)`` -> vehicle id; when labels collide, the
    vehicle with the greatest plate wins."""
    label = F.concat(F.col("plate"), F.lit(" - "), F.col("model"), F.lit(" ("), F.col("city"), F.lit(")"))
    return (
        vehicles.select(label.alias("label"), "vehicle_id", "plate")
        .groupBy("label")
        .agg(F.max_by("vehicle_id", F.struct("plate", "vehicle_id")).alias("vehicle_id"))
    )


def driver_label_column() -> F.Column:
    return F.concat(
        F.col("name"),
        F.lit(" - "),
        F.coalesce(F.col("plate"), F.lit("None")),
        F.lit(" "),
        F.coalesce(F.col("model"), F.lit("None")),
    )


def driver_labels(drivers: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Selection index ``name - plate model`` -> driver id; equal labels collapse to the
    greatest driver id."""
    joined = drivers.select("driver_id", "name", "vehicle_id").join(
        vehicles.select("vehicle_id", "plate", "model"), "vehicle_id", "left"
    )
    return joined.groupBy(driver_label_column().alias("label")).agg(F.max("driver_id").alias("driver_id"))


def _drivers_per_vehicle(drivers: DataFrame) -> DataFrame:
    return (
        drivers.filter(F.col("vehicle_id").isNotNull())
        .groupBy("vehicle_id")
        .agg(F.count(F.lit(1)).alias("driver_count"))
    )


def drivers_per_vehicle(vehicles: DataFrame, drivers: DataFrame) -> DataFrame:
    """Drivers assigned to each stored vehicle, zero included."""
    return vehicles.select("vehicle_id", "plate").join(_drivers_per_vehicle(drivers), "vehicle_id", "left").select(
        "vehicle_id", "plate", F.coalesce(F.col("driver_count"), F.lit(0)).cast("long").alias("driver_count")
    )


def city_fleet_summary(vehicles: DataFrame, drivers: DataFrame) -> DataFrame:
    """Per stored city (exact text): vehicles, owned, rented, distinct types and drivers."""
    per_vehicle = vehicles.join(_drivers_per_vehicle(drivers), "vehicle_id", "left")
    return per_vehicle.groupBy("city").agg(
        F.count(F.lit(1)).alias("vehicle_count"),
        F.count_if(F.col("ownership") == OWNED).cast("long").alias("owned_count"),
        F.count_if(F.col("ownership") == RENTED).cast("long").alias("rented_count"),
        F.count_distinct("vehicle_type").alias("type_count"),
        F.coalesce(F.sum("driver_count"), F.lit(0)).cast("long").alias("driver_count"),
    )


def fleet_mix(vehicles: DataFrame) -> DataFrame:
    """Vehicle counts per (type, ownership), subtotals per type (ownership NULL) and a
    grand total (both NULL)."""
    return vehicles.rollup("vehicle_type", "ownership").agg(F.count(F.lit(1)).alias("vehicle_count"))


def fleet_age_profile(vehicles: DataFrame, drivers: DataFrame, evaluations: DataFrame) -> DataFrame:
    """Per stored model year: vehicles, drivers assigned, their evaluations and mean."""
    totals = driver_totals(evaluations)
    per_vehicle = (
        drivers.filter(F.col("vehicle_id").isNotNull())
        .select("driver_id", "vehicle_id")
        .join(totals, "driver_id", "left")
        .groupBy("vehicle_id")
        .agg(
            F.count(F.lit(1)).alias("d"),
            F.sum("evaluation_count").alias("e"),
            F.sum("points_sum").alias("p"),
        )
    )
    by_year = (
        vehicles.select("vehicle_id", "model_year")
        .join(per_vehicle, "vehicle_id", "left")
        .groupBy("model_year")
        .agg(
            F.count(F.lit(1)).alias("vehicle_count"),
            F.coalesce(F.sum("d"), F.lit(0)).cast("long").alias("driver_count"),
            F.coalesce(F.sum("e"), F.lit(0)).cast("long").alias("evaluation_count"),
            F.sum("p").alias("_points"),
        )
    )
    return by_year.select(
        "model_year",
        "vehicle_count",
        "driver_count",
        "evaluation_count",
        mean_of_points("_points", "evaluation_count").alias("mean_score"),
    )


def _ranked_with(drivers: DataFrame, vehicles: DataFrame, evaluations: DataFrame, group: str) -> DataFrame:
    totals = driver_totals(evaluations).join(drivers.select("driver_id", "vehicle_id"), "driver_id", "inner")
    joined = totals.join(vehicles.select("vehicle_id", group), "vehicle_id", "left").withColumn(
        "mean_score", mean_of_points("points_sum", "evaluation_count")
    )
    ranked = number_rows(
        joined, [F.desc("mean_score"), F.asc("driver_id")], partition_by=[group], name="position", stage_input=True
    )
    return ranked.select("driver_id", group, "position", "mean_score", "evaluation_count")


def ranking_by_city(drivers: DataFrame, vehicles: DataFrame, evaluations: DataFrame) -> DataFrame:
    """Evaluated drivers ranked within the city of their current vehicle (NULL city for
    no or unknown vehicle forms one group). A city holding most drivers is still numbered
    by many tasks."""
    return _ranked_with(drivers, vehicles, evaluations, "city")


def ranking_by_vehicle_type(drivers: DataFrame, vehicles: DataFrame, evaluations: DataFrame) -> DataFrame:
    """Evaluated drivers ranked within the exact type text of their current vehicle."""
    return _ranked_with(drivers, vehicles, evaluations, "vehicle_type")
