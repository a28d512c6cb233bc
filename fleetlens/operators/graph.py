"""Groups of drivers linked through vehicles they hold or held (connected components).

Graph: drivers are nodes; two drivers are linked when they share a vehicle id, either
the stored one or one set by an 'update' in the change log. Components come from
min-label propagation over the driver-vehicle edges. Each round is two grouped ``min``
aggregates (driver -> vehicle -> driver) with partial aggregation, so a pool vehicle
shared by many drivers is combined map-side. Labels are written to the shared checkpoint
folder after every round: that cuts the growing lineage and survives a lost executor.
Each round also follows every label to that driver's own label (pointer jumping). The
loop stops when no label changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.plans.workspace import materialize


def driver_vehicle_edges(drivers: DataFrame, changes: DataFrame) -> DataFrame:
    stored = drivers.select("driver_id")
    held = drivers.filter(F.col("vehicle_id").isNotNull()).select("driver_id", "vehicle_id")
    edited = (
        changes.filter((F.col("action") == "update") & F.col("vehicle_id").isNotNull())
        .select("driver_id", "vehicle_id")
        .join(stored, "driver_id", "left_semi")
    )
    return held.unionByName(edited).distinct()


def vehicle_sharing_groups(drivers: DataFrame, changes: DataFrame) -> DataFrame:
    """Per stored driver: ``group_id`` (smallest driver id of its group) and group size."""
    edges = materialize(driver_vehicle_edges(drivers, changes), "sharing-edges")
    labels = materialize(drivers.select("driver_id", F.col("driver_id").alias("label")), "sharing-labels")
    while True:
        per_vehicle = edges.join(labels, "driver_id").groupBy("vehicle_id").agg(F.min("label").alias("vl"))
        reached = edges.join(per_vehicle, "vehicle_id").groupBy("driver_id").agg(F.min("vl").alias("nl"))
        stepped = labels.join(reached, "driver_id", "left").select(
            "driver_id",
            "label",
            F.least(F.col("label"), F.coalesce(F.col("nl"), F.col("label"))).alias("_nl"),
        )
        # Pointer jumping: a label is a driver of the same group, so that driver's label
        # is a valid label too. Following it shortens long chains quickly.
        jumped = stepped.alias("s").join(
            stepped.select(F.col("driver_id").alias("_via"), F.col("_nl").alias("_jl")),
            F.col("s._nl") == F.col("_via"),
            "left",
        )
        updated = jumped.select(
            "driver_id",
            F.least(F.col("_nl"), F.coalesce(F.col("_jl"), F.col("_nl"))).alias("label"),
            (F.least(F.col("_nl"), F.coalesce(F.col("_jl"), F.col("_nl"))) < F.col("label")).alias("_changed"),
        )
        updated = materialize(updated, "sharing-labels")
        if updated.filter(F.col("_changed")).limit(1).count() == 0:
            labels = updated.drop("_changed")
            break
        labels = updated.drop("_changed")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select("driver_id", F.col("label").alias("group_id"), "group_size")
