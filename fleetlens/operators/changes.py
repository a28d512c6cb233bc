"""Batches that change the stored tables: form submissions, driver edits, cascading
deletes and the driver change log.

Operators are pure: they return the classified batch (accepted with new ids, or
rejected with the first reason that applies) or the new table. ``fleetlens.jobs`` writes
them. Reasons, in order of precedence: ``missing_field``, ``out_of_domain``,
``unknown_parent``, ``duplicate_plate``.

Ids are ``last_id`` plus the rank of the accepted row by ``seq``. ``last_id`` is the
largest stored id unless the caller passes one (deleted ids are never reused).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import default_evaluator, points, scores_in_domain
from fleetlens.operators.imports import first_claims, max_id
from fleetlens.plans.numbering import number_rows
from fleetlens.plans.windows import chunked_window
from fleetlens.schemas import (
    CRITERIA,
    DUPLICATE_PLATE,
    MAX_MODEL_YEAR,
    MIN_MODEL_YEAR,
    MISSING_FIELD,
    OUT_OF_DOMAIN,
    OWNERSHIP_VALUES,
    UNKNOWN_PARENT,
    VEHICLE_TYPES,
)

DELETED_DRIVER = "deleted_driver"


def _blank(c: str) -> F.Column:
    return F.col(c).isNull() | (F.col(c) == "")


def _assign_ids(marked: DataFrame, id_col: str, last_id: int) -> DataFrame:
    """Number the accepted rows. Rejected ones go along, so the judgement is worked out once."""
    judged = marked.withColumn("_accepted", F.col("reason").isNull())
    numbered = number_rows(judged, ["seq"], ["_accepted"], name="_rank", stage_input=True)
    new_id = F.when(F.col("_accepted"), F.col("_rank") + F.lit(last_id))
    return numbered.withColumn(id_col, new_id).drop("_accepted", "_rank")


def _known(parent: DataFrame, key: str, flag: str) -> DataFrame:
    return parent.select(key).distinct().withColumn(flag, F.lit(True))


def register_vehicles(vehicles: DataFrame, submissions: DataFrame, last_id: int | None = None) -> DataFrame:
    """Classify vehicle form submissions; the plate is upper-cased but not trimmed."""
    if last_id is None:
        last_id = max_id(vehicles, "vehicle_id")
    s = submissions.withColumn("plate", F.upper(F.col("plate")))
    missing = _blank("plate") | _blank("model") | _blank("city")
    in_domain = (
        F.coalesce(F.col("vehicle_type").isin(*VEHICLE_TYPES), F.lit(False))
        & F.coalesce(F.col("ownership").isin(*OWNERSHIP_VALUES), F.lit(False))
        & F.coalesce(F.col("model_year").between(MIN_MODEL_YEAR, MAX_MODEL_YEAR), F.lit(False))
    )
    s = s.withColumn("reason", F.when(missing, F.lit(MISSING_FIELD)).when(~in_domain, F.lit(OUT_OF_DOMAIN)))
    claims = first_claims(s.filter(F.col("reason").isNull()), "plate", ["seq"], vehicles.select("plate"))
    marked = s.join(claims, "seq", "left").withColumn(
        "reason", F.coalesce(F.col("reason"), F.when(F.col("_accept").isNull(), F.lit(DUPLICATE_PLATE)))
    ).drop("_accept")
    return _assign_ids(marked, "vehicle_id", last_id)


def register_drivers(
    drivers: DataFrame, vehicles: DataFrame, submissions: DataFrame, last_id: int | None = None
) -> DataFrame:
    """Classify driver registrations: a name (a single space passes) and a stored vehicle
    are required; accepted drivers are registered on the day of submission."""
    if last_id is None:
        last_id = max_id(drivers, "driver_id")
    s = submissions.join(_known(vehicles, "vehicle_id", "_vehicle"), "vehicle_id", "left")
    reason = F.when(_blank("name") | F.col("vehicle_id").isNull(), F.lit(MISSING_FIELD)).when(
        F.col("_vehicle").isNull(), F.lit(UNKNOWN_PARENT)
    )
    marked = s.withColumn("reason", reason).drop("_vehicle")
    out = _assign_ids(marked, "driver_id", last_id)
    return out.withColumn(
        "registered_on", F.when(F.col("reason").isNull(), F.col("submitted_at").cast("date"))
    )


def accepted_drivers(registered: DataFrame) -> DataFrame:
    """Accepted rows of ``register_drivers`` in the stored ``drivers`` layout."""
    return registered.filter(F.col("reason").isNull()).select("driver_id", "name", "vehicle_id", "registered_on")


def distinct_submissions(submissions: DataFrame) -> DataFrame:
    """One row per ``seq``: redelivered copies carry the same content and collapse."""
    return submissions.dropDuplicates(["seq"])


def classify_evaluation_submissions(drivers: DataFrame, submissions: DataFrame) -> DataFrame:
    """Submissions (already one per ``seq``) with their first reason; no ids yet."""
    s = submissions.join(_known(drivers, "driver_id", "_driver"), "driver_id", "left")
    reason = (
        F.when(F.col("driver_id").isNull(), F.lit(MISSING_FIELD))
        .when(~scores_in_domain(), F.lit(OUT_OF_DOMAIN))
        .when(F.col("_driver").isNull(), F.lit(UNKNOWN_PARENT))
    )
    return s.withColumn("reason", reason).drop("_driver").withColumn("evaluator", default_evaluator())


def record_evaluations(
    drivers: DataFrame, evaluations: DataFrame, submissions: DataFrame, last_id: int | None = None
) -> DataFrame:
    """Classify evaluation submissions; redeliveries of one ``seq`` count once. Accepted
    rows get ids, their points and ``evaluated_at`` = submission time."""
    if last_id is None:
        last_id = max_id(evaluations, "evaluation_id")
    marked = classify_evaluation_submissions(drivers, distinct_submissions(submissions))
    out = _assign_ids(marked, "evaluation_id", last_id)
    ok = F.col("reason").isNull()
    return out.withColumn("points", F.when(ok, points())).withColumn(
        "evaluated_at", F.when(ok, F.col("submitted_at"))
    )


def accepted_evaluations(recorded: DataFrame) -> DataFrame:
    """Accepted rows of ``record_evaluations`` in the stored ``evaluations`` layout."""
    return recorded.filter(F.col("reason").isNull()).select(
        "evaluation_id", "driver_id", *CRITERIA, "comment", "evaluator", "evaluated_at"
    )


def _edit_reasons(drivers: DataFrame, vehicles: DataFrame, edits: DataFrame) -> DataFrame:
    e = edits.join(_known(vehicles, "vehicle_id", "_vehicle"), "vehicle_id", "left").join(
        _known(drivers, "driver_id", "_driver"), "driver_id", "left"
    )
    reason = F.when(_blank("name") | F.col("vehicle_id").isNull(), F.lit(MISSING_FIELD)).when(
        F.col("_vehicle").isNull() | F.col("_driver").isNull(), F.lit(UNKNOWN_PARENT)
    )
    return e.withColumn("reason", reason).drop("_vehicle", "_driver")


def _apply_last_edit(drivers: DataFrame, valid_edits: DataFrame) -> DataFrame:
    """Replace name and vehicle with those of the valid edit with the largest ``seq``.

    The last edit per driver is a grouped ``max_by`` with partial aggregation, so a driver
    edited very often adds no skew; the join back is one row per driver.
    """
    last = valid_edits.groupBy("driver_id").agg(
        F.max_by(F.struct("name", "vehicle_id"), "seq").alias("_new")
    )
    joined = drivers.join(last, "driver_id", "left")
    edited = F.col("_new").isNotNull()
    return joined.select(
        "driver_id",
        F.when(edited, F.col("_new.name")).otherwise(F.col("name")).alias("name"),
        F.when(edited, F.col("_new.vehicle_id")).otherwise(F.col("vehicle_id")).alias("vehicle_id"),
        "registered_on",
    )


def update_drivers(drivers: DataFrame, vehicles: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply the 'update' rows of the change log. Returns the new drivers table and the
    invalid edits with their reason."""
    edits = _edit_reasons(drivers, vehicles, changes.filter(F.col("action") == "update"))
    new = _apply_last_edit(drivers, edits.filter(F.col("reason").isNull()))
    rejected = edits.filter(F.col("reason").isNotNull()).select("seq", "driver_id", "name", "vehicle_id", "reason")
    return new, rejected


def delete_ids(changes: DataFrame) -> DataFrame:
    return changes.filter(F.col("action") == "delete").select("driver_id").distinct()


def delete_drivers(drivers: DataFrame, evaluations: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove the listed drivers and every evaluation carrying their ids (even where no
    such driver is stored). Both tables are filtered by the same id set."""
    ids = ids.select("driver_id").distinct()
    return drivers.join(ids, "driver_id", "left_anti"), evaluations.join(ids, "driver_id", "left_anti")


def surviving_ids(drivers: DataFrame, evaluations: DataFrame) -> DataFrame:
    """``(table_name, id)`` of every remaining driver and evaluation."""
    return drivers.select(F.lit("drivers").alias("table_name"), F.col("driver_id").alias("id")).unionByName(
        evaluations.select(F.lit("evaluations").alias("table_name"), F.col("evaluation_id").alias("id"))
    )


def replay_driver_changes(
    drivers: DataFrame, vehicles: DataFrame, evaluations: DataFrame, changes: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Replay a change log in ``seq`` order: a delete removes the driver for good (later
    changes to it do nothing); an update applies when the driver still exists and the
    edit is valid. Returns new drivers, new evaluations and the rejected changes.

    Order only matters relative to each driver's first delete, so the replay is
    set-based: a per-driver ``min(seq)`` of deletes, then the last valid earlier edit.
    """
    stored = _known(drivers, "driver_id", "_stored")
    first_delete = (
        changes.filter(F.col("action") == "delete").groupBy("driver_id").agg(F.min("seq").alias("_deleted_at"))
    )
    c = changes.join(first_delete, "driver_id", "left").join(stored, "driver_id", "left")
    c = c.join(_known(vehicles, "vehicle_id", "_vehicle"), "vehicle_id", "left")
    after_delete = F.col("_deleted_at").isNotNull() & (F.col("seq") > F.col("_deleted_at"))
    is_update = F.col("action") == "update"
    reason = (
        F.when(F.col("_stored").isNull(), F.lit(UNKNOWN_PARENT))
        .when(after_delete, F.lit(DELETED_DRIVER))
        .when(is_update & (_blank("name") | F.col("vehicle_id").isNull()), F.lit(MISSING_FIELD))
        .when(is_update & F.col("_vehicle").isNull(), F.lit(UNKNOWN_PARENT))
        .when(~F.col("action").isin("update", "delete"), F.lit("unknown_action"))
    )
    c = c.withColumn("reason", reason)
    gone = first_delete.join(stored, "driver_id", "inner").select("driver_id")
    applied_updates = c.filter(F.col("reason").isNull() & is_update)
    new_drivers = _apply_last_edit(drivers.join(gone, "driver_id", "left_anti"), applied_updates)
    # A delete naming no stored driver does nothing, so only deleted stored drivers lose
    # their evaluations.
    new_evaluations = evaluations.join(gone, "driver_id", "left_anti")
    rejected = c.filter(F.col("reason").isNotNull()).select(
        "seq", "changed_at", "action", "driver_id", "name", "vehicle_id", "reason"
    )
    return new_drivers, new_evaluations, rejected


def driver_vehicle_history(drivers: DataFrame, vehicles: DataFrame, changes: DataFrame) -> DataFrame:
    """Vehicle periods per stored driver: the stored assignment from the registration day,
    then one period per applied update. Each period ends where the next begins, or at
    the driver's delete."""
    stored = _known(drivers, "driver_id", "_stored")
    first_delete = changes.filter(F.col("action") == "delete").groupBy("driver_id").agg(
        F.min("seq").alias("_deleted_seq"), F.min_by("changed_at", "seq").alias("_deleted_at")
    )
    updates = (
        changes.filter(F.col("action") == "update")
        .join(stored, "driver_id", "inner")
        .join(first_delete, "driver_id", "left")
        .join(_known(vehicles, "vehicle_id", "_vehicle"), "vehicle_id", "inner")
        .filter(~_blank("name"))
        .filter(F.col("_deleted_seq").isNull() | (F.col("seq") < F.col("_deleted_seq")))
        .select("driver_id", "seq", "name", "vehicle_id", F.col("changed_at").alias("valid_from"))
    )
    initial = drivers.select(
        "driver_id",
        F.lit(None).cast("long").alias("seq"),
        "name",
        "vehicle_id",
        F.col("registered_on").cast("timestamp_ntz").alias("valid_from"),
    )
    periods = initial.unionByName(updates)
    # Newest first, so the previous row in this order is the next period in time.
    with_next = chunked_window(
        periods,
        ["driver_id"],
        [F.desc_nulls_last("seq")],
        lookback=1,
        columns=lambda spec: {"_next_from": F.lag("valid_from").over(spec)},
    )
    ends = with_next.join(first_delete.select("driver_id", "_deleted_at"), "driver_id", "left")
    return ends.select(
        "driver_id",
        "seq",
        "name",
        "vehicle_id",
        "valid_from",
        F.coalesce(F.col("_next_from"), F.col("_deleted_at")).alias("valid_to"),
    )


def driver_period_scores(
    drivers: DataFrame, vehicles: DataFrame, evaluations: DataFrame, changes: DataFrame
) -> DataFrame:
    """Mean score of each driver per vehicle period: every evaluation goes to the period
    (from ``driver_vehicle_history``) in force when it was made. The first period also
    takes evaluations made before the registration day. Periods with no evaluation give
    no row.

    This is a range join (the evaluation time falls in ``[valid_from, valid_to)``). Each
    period is offered to the calendar months it covers, and the join is an equi-join on
    ``(driver_id, month)`` plus the range test. An evaluation thus meets only the periods
    of its own driver and month, never all of them, and a busy driver is spread over
    its months.
    """
    history = driver_vehicle_history(drivers, vehicles, changes)
    span = evaluations.agg(
        F.min("evaluated_at").alias("lo"), F.max("evaluated_at").alias("hi")
    ).first()
    if span["lo"] is None:
        return history.select(
            "driver_id", "seq", "vehicle_id", "valid_from", "valid_to",
            F.lit(0).cast("long").alias("evaluation_count"), F.lit(None).cast("double").alias("mean_score"),
        ).limit(0)
    first_month = F.lit(span["lo"].date().replace(day=1))
    last_month = F.lit(span["hi"].date().replace(day=1))
    # The first period has no lower bound for matching.
    start = F.when(F.col("seq").isNull(), F.lit(None).cast("timestamp_ntz")).otherwise(F.col("valid_from"))
    periods = history.withColumn("_start", start)
    from_month = F.greatest(F.coalesce(F.trunc(F.col("_start").cast("date"), "month"), first_month), first_month)
    to_month = F.least(F.coalesce(F.trunc(F.col("valid_to").cast("date"), "month"), last_month), last_month)
    offered = periods.filter(from_month <= to_month).withColumn(
        "_month", F.explode(F.sequence(from_month, to_month, F.expr("INTERVAL 1 MONTH")))
    )
    evals = evaluations.filter(F.col("driver_id").isNotNull()).select(
        F.col("driver_id").alias("_d"),
        "evaluated_at",
        points().alias("_p"),
        F.trunc(F.col("evaluated_at").cast("date"), "month").alias("_m"),
    )
    matched = evals.join(
        offered,
        (F.col("_d") == F.col("driver_id"))
        & (F.col("_m") == F.col("_month"))
        & (F.col("_start").isNull() | (F.col("evaluated_at") >= F.col("_start")))
        & (F.col("valid_to").isNull() | (F.col("evaluated_at") < F.col("valid_to"))),
        "inner",
    )
    grouped = matched.groupBy("driver_id", "seq", "vehicle_id", "valid_from", "valid_to").agg(
        F.count(F.lit(1)).alias("evaluation_count"), F.sum("_p").cast("long").alias("_points")
    )
    return grouped.select(
        "driver_id",
        "seq",
        "vehicle_id",
        "valid_from",
        "valid_to",
        "evaluation_count",
        F.try_divide(F.col("_points").cast("double"), (F.col("evaluation_count") * F.lit(len(CRITERIA))).cast("double")).alias("mean_score"),
    )
