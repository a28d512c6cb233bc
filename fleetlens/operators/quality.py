"""Data-quality reports over the stored tables: dangling keys, rule breaks, conflicts
between plates that differ only in spacing or case, double submissions and namesakes.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions import clean_text, criteria_bad, seconds_between
from fleetlens.plans.workspace import materialize
from fleetlens.schemas import CRITERIA, MAX_MODEL_YEAR, MIN_MODEL_YEAR, OWNERSHIP_VALUES, VEHICLE_TYPES


def orphan_evaluations(evaluations: DataFrame, drivers: DataFrame) -> DataFrame:
    """Evaluations with no driver id ('null_driver') or an id of no stored driver
    ('unknown_driver')."""
    known = drivers.select("driver_id", F.lit(True).alias("_known"))
    joined = evaluations.select("evaluation_id", "driver_id").join(known, "driver_id", "left")
    issue = F.when(F.col("driver_id").isNull(), F.lit("null_driver")).when(
        F.col("_known").isNull(), F.lit("unknown_driver")
    )
    return joined.select("evaluation_id", "driver_id", issue.alias("issue")).filter(F.col("issue").isNotNull())


def unevaluated_drivers(drivers: DataFrame, evaluations: DataFrame) -> DataFrame:
    """Stored drivers that no evaluation names.

    The evaluated ids are reduced to distinct values first (deduplicated map-side), so a
    driver with a tenth of all evaluations is one row on the anti-join's right side.
    """
    evaluated = evaluations.filter(F.col("driver_id").isNotNull()).select("driver_id").distinct()
    return drivers.select("driver_id", "name", "registered_on").join(evaluated, "driver_id", "left_anti")


def dangling_vehicle_refs(drivers: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Drivers whose non-null vehicle id is not a stored vehicle."""
    return (
        drivers.filter(F.col("vehicle_id").isNotNull())
        .select("driver_id", "vehicle_id")
        .join(vehicles.select("vehicle_id"), "vehicle_id", "left_anti")
        .select("driver_id", "vehicle_id")
    )


def normalised_plate() -> F.Column:
    return F.upper(clean_text("plate"))


def plate_conflicts(vehicles: DataFrame) -> DataFrame:
    """Plates that are equal once trimmed of Unicode white space and upper-cased but are
    stored as different vehicles."""
    grouped = vehicles.select(normalised_plate().alias("norm_plate"), "vehicle_id").groupBy("norm_plate").agg(
        F.count(F.lit(1)).alias("vehicle_count"), F.sort_array(F.collect_list("vehicle_id")).alias("vehicle_ids")
    )
    return grouped.filter(F.col("vehicle_count") >= 2)


def vehicle_domain_violations(vehicles: DataFrame) -> DataFrame:
    """Stored vehicles breaking the registration form's rules, with one flag per rule."""
    flags = vehicles.select(
        "vehicle_id",
        (~F.col("vehicle_type").isin(*VEHICLE_TYPES)).alias("bad_type"),
        (~F.col("ownership").isin(*OWNERSHIP_VALUES)).alias("bad_ownership"),
        (~F.col("model_year").between(MIN_MODEL_YEAR, MAX_MODEL_YEAR)).alias("bad_year"),
        ((F.col("plate") == "") | (F.col("model") == "") | (F.col("city") == "")).alias("missing_field"),
    )
    return flags.filter(F.col("bad_type") | F.col("bad_ownership") | F.col("bad_year") | F.col("missing_field"))


def score_domain_violations(evaluations: DataFrame) -> DataFrame:
    """Stored evaluations with a score outside 1..5, naming the offending criteria."""
    return (
        evaluations.select("evaluation_id", "driver_id", criteria_bad().alias("bad_criteria"))
        .filter(F.size("bad_criteria") > 0)
    )


def _epoch_micros(ts: str) -> F.Column:
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(ts))


def duplicate_evaluations(evaluations: DataFrame, window_seconds: int = 60) -> DataFrame:
    """Evaluations recorded again moments after an identical one (double submission).

    A later evaluation B repeats an earlier A when driver, scores, comment and evaluator
    are equal (NULL equals NULL), A has the smaller id, and B was recorded within
    ``window_seconds`` after A.

    Plan: a band join on narrow rows. Time is cut into buckets one window wide. A is
    offered to its own bucket and the next, and B looks only in its own, so rows are paired
    only when close in time, never across a whole group. The join key is the bucket plus
    a 64-bit hash of the content, so the join shuffles ids, times and hashes, not comment
    text. The few candidate pairs are then checked for exact content equality against
    the stored rows, so a hash collision cannot create a match.
    """
    width = int(window_seconds) * 1_000_000
    content = ["driver_id", *CRITERIA, "comment", "evaluator"]
    # Null markers keep (NULL, 'x') and ('x', NULL) apart in the hash.
    content_hash = F.xxhash64(*[F.col(c) for c in content], *[F.col(c).isNull() for c in content])
    narrow = evaluations.select(
        "evaluation_id",
        "evaluated_at",
        content_hash.alias("_h"),
        F.floor(_epoch_micros("evaluated_at") / F.lit(width)).cast("long").alias("_bucket"),
    )
    earlier = narrow.select(
        F.col("evaluation_id").alias("a_id"),
        F.col("evaluated_at").alias("a_at"),
        F.col("_h").alias("a_h"),
        F.explode(F.array(F.col("_bucket"), F.col("_bucket") + 1)).alias("a_bucket"),
    )
    candidates = narrow.join(
        earlier,
        (F.col("_bucket") == F.col("a_bucket"))
        & (F.col("_h") == F.col("a_h"))
        & (F.col("a_id") < F.col("evaluation_id"))
        & (F.col("a_at") <= F.col("evaluated_at"))
        & (F.col("evaluated_at") <= F.col("a_at") + F.make_dt_interval(secs=F.lit(window_seconds))),
        "inner",
    ).select("evaluation_id", "a_id", seconds_between("evaluated_at", "a_at").alias("delay"))
    # Written once, their size is known, and few ids needn't shuffle the comments.
    candidates = materialize(candidates, "double-submissions")
    b_side = evaluations.select("evaluation_id", *content)
    a_side = evaluations.select(F.col("evaluation_id").alias("a_id"), *[F.col(c).alias(f"a_{c}") for c in content])
    verified = candidates.join(b_side, "evaluation_id").join(a_side, "a_id").filter(
        F.expr(" AND ".join(f"`{c}` <=> `a_{c}`" for c in content))
    )
    best = verified.groupBy("evaluation_id").agg(
        F.max("a_id").alias("original_id"), F.max_by("delay", "a_id").alias("delay_seconds")
    )
    return best


@F.pandas_udf(T.StringType())
def name_key(names: pd.Series) -> pd.Series:
    """Composed (NFC), case-folded name with white-space runs collapsed to one space."""

    def key(s):
        if s is None:
            return None
        return " ".join(unicodedata.normalize("NFC", s).casefold().split())

    return names.map(key)


def namesake_drivers(drivers: DataFrame) -> DataFrame:
    """Groups of two or more drivers whose names match ignoring case, spacing and accent
    encoding. Unicode normalisation has no Spark built-in, so a vectorised (Arrow) UDF
    computes the key; grouping and counting stay in Spark."""
    keyed = drivers.select("driver_id", name_key("name").alias("name_key")).filter(F.col("name_key") != "")
    grouped = keyed.groupBy("name_key").agg(
        F.count(F.lit(1)).alias("driver_count"), F.sort_array(F.collect_list("driver_id")).alias("driver_ids")
    )
    return grouped.filter(F.col("driver_count") >= 2)
