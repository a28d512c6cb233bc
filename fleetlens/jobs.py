"""Runnable jobs: each takes a Spark session and the root folder of the stored tables
and input batches (``<root>/<table>.parquet``) and returns the result DataFrame.

Jobs that write take an optional output folder. Without one they write a new run folder
below the cluster's shared checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from fleetlens.operators import approx, archive, changes, consolidate, fair_ranking, fleet, graph, imports, incremental, quality, scoring, shifts, standardize, terms, timeline
from fleetlens.plans.storage import committed_attempt, committed_versions, file_states, version_name, write_once
from fleetlens.plans.workspace import run_folder
from fleetlens.streaming import evaluations as streams
from fleetlens.sources import tables as stored_tables
from fleetlens.sources import workbooks
from fleetlens.sources.store import Change
from fleetlens.sources.tables import read_table, table_path


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# --- stored tables -----------------------------------------------------------------


def load_tables(spark: SparkSession, root: str) -> DataFrame:
    """Open (creating when absent) the three stored tables and count their rows."""
    return stored_tables.table_counts(stored_tables.load_tables(spark, root))


# --- scoring -----------------------------------------------------------------------


def driver_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Every evaluated stored driver, ranked 1..n by mean score, then driver id."""
    return scoring.driver_ranking(_t(spark, root, "drivers"), _t(spark, root, "vehicles"), _t(spark, root, "evaluations"))


def fair_driver_ranking(spark: SparkSession, root: str, penalty: float = 1.0) -> DataFrame:
    """Evaluated stored drivers, ranked by their mean score freed from the habits of generous
    and strict evaluators."""
    return fair_ranking.fair_driver_ranking(_t(spark, root, "drivers"), _t(spark, root, "evaluations"), penalty)


def top_drivers(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` best-ranked drivers for the podium view."""
    return scoring.top_drivers(_t(spark, root, "drivers"), _t(spark, root, "vehicles"), _t(spark, root, "evaluations"), k)


def driver_scorecards(spark: SparkSession, root: str, ids: DataFrame | None = None) -> DataFrame:
    """Per evaluated stored driver: seven criterion means, overall mean, stars, count
    and latest evaluation time. ``ids`` (``driver_id``) limits it to some drivers."""
    return scoring.driver_scorecards(_t(spark, root, "drivers"), _t(spark, root, "evaluations"), ids)


def criterion_profile(spark: SparkSession, root: str) -> DataFrame:
    """Seven labelled criterion means per evaluated driver, in fixed order (radar
    charts)."""
    return scoring.criterion_profile(_t(spark, root, "drivers"), _t(spark, root, "evaluations"))


def driver_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """One row per evaluated stored driver with headline figures, the seven criterion
    means and the ids of the newest evaluations."""
    return scoring.driver_dashboard(_t(spark, root, "drivers"), _t(spark, root, "vehicles"), _t(spark, root, "evaluations"))


def evaluation_history(spark: SparkSession, root: str, ids: DataFrame | None = None) -> DataFrame:
    """Every evaluation of a non-null driver id with its points and mean, numbered per
    driver from the newest (``history_rank``). ``ids`` (``driver_id``) limits it to some drivers."""
    return scoring.evaluation_history(_t(spark, root, "evaluations"), ids)


def recent_evaluations(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The ``n`` newest evaluations of each driver with their display captions."""
    return scoring.recent_evaluations(_t(spark, root, "evaluations"), n)


def recent_evaluation_texts(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The ``n`` newest evaluations of each driver opened up: every criterion as a labelled
    ``n/5`` text, then the comment."""
    return scoring.recent_evaluation_texts(_t(spark, root, "evaluations"), n)


def system_overview(spark: SparkSession, root: str) -> DataFrame:
    """Exactly one row: number of drivers, of evaluations and the overall mean score."""
    return scoring.system_overview(_t(spark, root, "drivers"), _t(spark, root, "evaluations"))


def criterion_system_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean of each criterion over all evaluations, orphans included; seven rows."""
    return scoring.criterion_system_means(_t(spark, root, "evaluations"))


def score_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Histogram of stored score values per criterion, out-of-range values included."""
    return scoring.score_distribution(_t(spark, root, "evaluations"))


def all_fives_share(spark: SparkSession, root: str) -> DataFrame:
    """Per exact evaluator text, how often all seven scores were left at five."""
    return scoring.all_fives_share(_t(spark, root, "evaluations"))


def weakest_criterion(spark: SparkSession, root: str) -> DataFrame:
    """Per evaluated stored driver, the criterion with the lowest mean; the earlier
    criterion wins a tie."""
    return scoring.weakest_criterion(_t(spark, root, "drivers"), _t(spark, root, "evaluations"))


def criterion_leaders(spark: SparkSession, root: str, min_count: int = 5) -> DataFrame:
    """The best eligible driver on each criterion (highest mean, then more evaluations,
    then smaller id) among stored drivers with at least ``min_count`` evaluations."""
    return scoring.criterion_leaders(_t(spark, root, "drivers"), _t(spark, root, "evaluations"), min_count)


def criterion_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every pair of criteria over all evaluations (21 rows)."""
    return scoring.criterion_correlation(_t(spark, root, "evaluations"))


def driver_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Spread of each stored driver's per-evaluation means (drivers with two or more)."""
    return scoring.driver_consistency(_t(spark, root, "drivers"), _t(spark, root, "evaluations"))


def evaluator_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per exact evaluator text (NULL is one group): evaluations given, drivers covered,
    mean score given and first and last evaluation time."""
    return scoring.evaluator_activity(_t(spark, root, "evaluations"))


def evaluator_bias(spark: SparkSession, root: str, min_count: int = 20) -> DataFrame:
    """How far each active evaluator's mean lies above (or below) the system mean."""
    return scoring.evaluator_bias(_t(spark, root, "evaluations"), min_count)


# --- fleet -------------------------------------------------------------------------


def fleet_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row: vehicles, owned (exactly 'Próprio'), rented (exactly 'Alugado') and the
    number of distinct vehicle types; an empty fleet gives zeros."""
    return fleet.fleet_summary(_t(spark, root, "vehicles"))


def vehicle_listing(spark: SparkSession, root: str) -> DataFrame:
    """All vehicles with all columns, numbered 1..n in byte order of plate."""
    return fleet.vehicle_listing(_t(spark, root, "vehicles"))


def driver_roster(spark: SparkSession, root: str) -> DataFrame:
    """Every driver with the vehicle's plate, model, type and city, numbered by name."""
    return fleet.driver_roster(_t(spark, root, "drivers"), _t(spark, root, "vehicles"))


def driver_details(spark: SparkSession, root: str, ids: DataFrame | None = None) -> DataFrame:
    """Drivers looked up by id with vehicle, caption and the vehicle an edit form
    preselects: the driver's own when it is stored, else the first vehicle by plate. ``ids`` (``driver_id``) limits it to some drivers."""
    return fleet.driver_details(_t(spark, root, "drivers"), _t(spark, root, "vehicles"), ids)


def vehicle_labels(spark: SparkSession, root: str) -> DataFrame:
    """Selection index ``plate - model (city)`` -> vehicle id; when labels collide, the
    vehicle with the greatest plate wins."""
    return fleet.vehicle_labels(_t(spark, root, "vehicles"))


def driver_labels(spark: SparkSession, root: str) -> DataFrame:
    """Selection index ``name - plate model`` -> driver id; equal labels collapse to the
    greatest driver id."""
    return fleet.driver_labels(_t(spark, root, "drivers"), _t(spark, root, "vehicles"))


def drivers_per_vehicle(spark: SparkSession, root: str) -> DataFrame:
    """Drivers assigned to each stored vehicle, zero included."""
    return fleet.drivers_per_vehicle(_t(spark, root, "vehicles"), _t(spark, root, "drivers"))


def city_fleet_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per stored city (exact text): vehicles, owned, rented, distinct types and
    drivers."""
    return fleet.city_fleet_summary(_t(spark, root, "vehicles"), _t(spark, root, "drivers"))


def fleet_mix(spark: SparkSession, root: str) -> DataFrame:
    """Vehicle counts per (type, ownership), subtotals per type (ownership NULL) and a
    grand total (both NULL)."""
    return fleet.fleet_mix(_t(spark, root, "vehicles"))


def fleet_age_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per stored model year: vehicles, drivers assigned, their evaluations and mean."""
    return fleet.fleet_age_profile(_t(spark, root, "vehicles"), _t(spark, root, "drivers"), _t(spark, root, "evaluations"))


def ranking_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Evaluated drivers ranked within the city of their current vehicle (NULL city for
    no or unknown vehicle forms one group)."""
    return fleet.ranking_by_city(_t(spark, root, "drivers"), _t(spark, root, "vehicles"), _t(spark, root, "evaluations"))


def ranking_by_vehicle_type(spark: SparkSession, root: str) -> DataFrame:
    """Evaluated drivers ranked within the exact type text of their current vehicle."""
    return fleet.ranking_by_vehicle_type(
        _t(spark, root, "drivers"), _t(spark, root, "vehicles"), _t(spark, root, "evaluations")
    )


# --- data quality ------------------------------------------------------------------


def orphan_evaluations(spark: SparkSession, root: str) -> DataFrame:
    """Evaluations with no driver id ('null_driver') or an id of no stored driver
    ('unknown_driver')."""
    return quality.orphan_evaluations(_t(spark, root, "evaluations"), _t(spark, root, "drivers"))


def unevaluated_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Stored drivers that no evaluation names."""
    return quality.unevaluated_drivers(_t(spark, root, "drivers"), _t(spark, root, "evaluations"))


def dangling_vehicle_refs(spark: SparkSession, root: str) -> DataFrame:
    """Drivers whose non-null vehicle id is not a stored vehicle."""
    return quality.dangling_vehicle_refs(_t(spark, root, "drivers"), _t(spark, root, "vehicles"))


def plate_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Plates that are equal once trimmed of Unicode white space and upper-cased but are
    stored as different vehicles."""
    return quality.plate_conflicts(_t(spark, root, "vehicles"))


def vehicle_domain_violations(spark: SparkSession, root: str) -> DataFrame:
    """Stored vehicles breaking the registration form's rules, with one flag per rule."""
    return quality.vehicle_domain_violations(_t(spark, root, "vehicles"))


def score_domain_violations(spark: SparkSession, root: str) -> DataFrame:
    """Stored evaluations with a score outside 1..5, naming the offending criteria."""
    return quality.score_domain_violations(_t(spark, root, "evaluations"))


def duplicate_evaluations(spark: SparkSession, root: str, window_seconds: int = 60) -> DataFrame:
    """Evaluations recorded again moments after an identical one (double submission)."""
    return quality.duplicate_evaluations(_t(spark, root, "evaluations"), window_seconds)


def namesake_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Groups of two or more drivers whose names match ignoring case, spacing and accent
    encoding."""
    return quality.namesake_drivers(_t(spark, root, "drivers"))


# --- over time ---------------------------------------------------------------------


def monthly_evaluation_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per calendar month: evaluations, mean score and distinct drivers evaluated."""
    return timeline.monthly_evaluation_trend(_t(spark, root, "evaluations"))


def driver_monthly_means(spark: SparkSession, root: str) -> DataFrame:
    """Per non-null driver id and month: evaluations and mean score."""
    return timeline.driver_monthly_means(_t(spark, root, "evaluations"))


def rolling_driver_mean(spark: SparkSession, root: str, w: int = 5) -> DataFrame:
    """At every evaluation of a driver, the mean over it and up to ``w - 1`` before it."""
    return timeline.rolling_driver_mean(_t(spark, root, "evaluations"), w)


def evaluation_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Time since the same driver's previous evaluation, for every evaluation but the
    first."""
    return timeline.evaluation_gaps(_t(spark, root, "evaluations"))


def performance_shifts(spark: SparkSession, root: str, min_side: int = 5) -> DataFrame:
    """The moment that best parts a better from a worse stretch in each driver's scores."""
    return shifts.performance_shifts(_t(spark, root, "drivers"), _t(spark, root, "evaluations"), min_side)


def overdue_drivers(spark: SparkSession, root: str, as_of="2026-07-01 00:00:00", days: int = 90) -> DataFrame:
    """Stored drivers whose latest evaluation before ``as_of`` is older than ``days``
    days, or who have none."""
    return timeline.overdue_drivers(_t(spark, root, "drivers"), _t(spark, root, "evaluations"), as_of, days)


def ranking_as_of(spark: SparkSession, root: str, as_of="2025-07-01 00:00:00") -> DataFrame:
    """The ranking of current drivers counting only evaluations made before ``as_of``."""
    return timeline.ranking_as_of(_t(spark, root, "drivers"), _t(spark, root, "evaluations"), as_of)


def ranking_changes(
    spark: SparkSession, root: str, before="2025-01-01 00:00:00", after="2026-01-01 00:00:00"
) -> DataFrame:
    """Position of each driver at two moments and how far it moved (positive: up)."""
    return timeline.ranking_changes(_t(spark, root, "drivers"), _t(spark, root, "evaluations"), before, after)


def most_improved_drivers(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Mean of each driver's last ``k`` evaluations minus that of the first ``k``, for
    stored drivers with at least ``2k`` evaluations."""
    return timeline.most_improved_drivers(_t(spark, root, "drivers"), _t(spark, root, "evaluations"), k)


def registration_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Drivers per registration month, how many were evaluated and how they scored."""
    return timeline.registration_cohorts(_t(spark, root, "drivers"), _t(spark, root, "evaluations"))


def first_evaluation_latency(spark: SparkSession, root: str) -> DataFrame:
    """Days from registration (midnight) to the first evaluation; negative when the
    first evaluation comes before the registration day."""
    return timeline.first_evaluation_latency(_t(spark, root, "drivers"), _t(spark, root, "evaluations"))


# --- estimates ---------------------------------------------------------------------


def approx_evaluator_count(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct non-null evaluator texts per month (HyperLogLog++)."""
    return approx.approx_evaluator_count(_t(spark, root, "evaluations"))


def approx_driver_mean_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of the mean score of every evaluated stored driver."""
    return approx.approx_driver_mean_quantiles(_t(spark, root, "drivers"), _t(spark, root, "evaluations"))


def approx_top_evaluated_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Driver ids (orphans included) holding at least ``share`` of all evaluations."""
    return approx.approx_top_evaluated_drivers(_t(spark, root, "evaluations"))


def sampled_system_mean(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """System mean estimated from a Bernoulli sample of evaluations (same seed and data,
    same sample)."""
    return approx.sampled_system_mean(_t(spark, root, "evaluations"), fraction, seed)


def comment_terms(spark: SparkSession, root: str) -> DataFrame:
    """Per word in evaluation comments: how many evaluations have it and how they score."""
    return terms.comment_terms(_t(spark, root, "evaluations"))


# --- imports -----------------------------------------------------------------------


def check_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """Status of every uploaded workbook: 'unreadable', 'missing_columns' (with the
    missing required headers, in required order) or 'ok'."""
    return imports.check_workbooks(_t(spark, root, "workbook_files"))


def import_preview(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The first ``n`` raw staged rows of every valid workbook (grouped limit below the
    shuffle, so a large file forwards at most ``n`` rows per task)."""
    return imports.import_preview(_t(spark, root, "workbook_files"), _t(spark, root, "staged_vehicle_rows"), n)


def import_vehicles(spark: SparkSession, root: str) -> DataFrame:
    """Classification of every staged row: ``source_file, source_row, reason,
    vehicle_id, plate, model_year``."""
    return imports.import_vehicles(_t(spark, root, "staged_vehicle_rows"), _t(spark, root, "vehicles"))


def import_errors(spark: SparkSession, root: str) -> DataFrame:
    """One message per rejected row, naming its sheet row: ``Linha 5: invalid_year``."""
    return imports.import_errors(import_vehicles(spark, root))


def import_summary(spark: SparkSession, root: str) -> DataFrame:
    """Accepted and rejected row counts per file."""
    return imports.import_summary(import_vehicles(spark, root))


def _input_version(*tables: DataFrame) -> str:
    """Names the content of the tables' files, so a job run again in the same output folder
    tells a rerun from new input."""
    spark = tables[0].sparkSession
    files = sorted({f for table in tables for f in table.inputFiles()})
    return hashlib.sha256("\n".join(map(str, file_states(spark, files))).encode()).hexdigest()[:32]


def current_table(spark: SparkSession, root: str, name: str, out: str) -> DataFrame:
    """A stored table (``vehicles``, ``drivers`` or ``evaluations``) as the jobs run in ``out``
    have left it. The next batch in ``out`` is checked and numbered against it."""
    return Change(spark, root, out, "read").table(name)


def _publish(spark: SparkSession, root: str, out: str, name: str, steps: Callable[[Change], None]) -> Change:
    """Run ``steps`` as one change of the stored tables in ``out``.

    A change that was stopped before is finished with the batch it had; what has come in
    since then follows in a change of its own.
    """
    while True:
        change = Change(spark, root, out, name)
        steps(change)
        change.commit()
        if not (change.resumed and change.changed):
            return change


def _import_workbooks(change: Change, files: DataFrame, staged: DataFrame) -> None:
    """Import the workbooks that pass the header check; one that failed may come again."""
    change.begin("import_vehicle_workbooks")
    checks = change.new_rows(imports.check_workbooks(files), ["source_file", "status"], "file_checks")
    if checks is None:
        return
    checks = change.judged(checks, "file_checks")
    rows = staged.join(checks.filter(F.col("status") == "ok"), "source_file", "left_semi")
    classified = change.judged(
        imports.classify_staged(rows, change.table("vehicles"), change.last_id("vehicles"))
    )
    change.append("vehicles", imports.accepted_vehicles(classified))
    change.write("rejected", imports.import_errors(classified))
    change.write("summary", imports.import_summary(classified))


def _import_result(change: Change, files: DataFrame) -> DataFrame:
    change.begin("import_vehicle_workbooks")
    return change.judgement(files, ["source_file"]).select(*imports.CLASSIFIED_COLUMNS)


def import_vehicle_workbooks(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """End-to-end import of uploaded workbooks into ``out``.

    Writes ``file_checks`` (status and missing headers per file), ``classified`` (every row
    of the passing files with reason and id), ``vehicles_added`` (accepted rows in the
    stored layout, the rows appended to the fleet), ``rejected`` and ``summary``. Each is
    written once; a rerun after a stop reuses what was committed, so ids stay the same
    and no vehicle is appended twice.
    """
    out = out or run_folder(spark, "import_vehicle_workbooks")
    files, staged = _t(spark, root, "workbook_files"), _t(spark, root, "staged_vehicle_rows")
    change = _publish(
        spark, root, out, "import_vehicle_workbooks", lambda change: _import_workbooks(change, files, staged)
    )
    return _import_result(change, files)


def import_workbook_folder(spark: SparkSession, folder: str, root: str, out: str | None = None) -> DataFrame:
    """The same end-to-end import, reading the ``.xlsx`` files under ``folder`` directly
    (headers and rows decoded in parallel), against the stored vehicles under ``root``."""
    out = out or run_folder(spark, "import_workbook_folder")
    files, staged = workbooks.read_workbook_headers(spark, folder), workbooks.read_workbooks(spark, folder)
    change = _publish(
        spark, root, out, "import_workbook_folder", lambda change: _import_workbooks(change, files, staged)
    )
    return _import_result(change, files)


def read_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """The staged rows of every readable workbook in the table of uploads."""
    return workbooks.read_uploads(spark.read.parquet(table_path(root, "workbook_uploads")))


# --- changes -----------------------------------------------------------------------


def _register_vehicles(change: Change, submissions: DataFrame) -> None:
    change.begin("register_vehicles")
    batch = change.new_rows(submissions, ["seq"])
    if batch is not None:
        result = change.judged(
            changes.register_vehicles(change.table("vehicles"), batch, change.last_id("vehicles"))
        )
        change.append("vehicles", imports.accepted_vehicles(result))
        change.write("rejected", result.filter(F.col("reason").isNotNull()))


def register_vehicles(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Classify the vehicle submissions; append accepted vehicles and write rejects."""
    out = out or run_folder(spark, "register_vehicles")
    submissions = _t(spark, root, "vehicle_submissions")
    change = _publish(spark, root, out, "register_vehicles", lambda change: _register_vehicles(change, submissions))
    return change.judgement(submissions, ["seq"]).select("seq", "reason", "vehicle_id", "plate")


def _register_drivers(change: Change, submissions: DataFrame) -> None:
    change.begin("register_drivers")
    batch = change.new_rows(submissions, ["seq"])
    if batch is not None:
        result = change.judged(
            changes.register_drivers(
                change.table("drivers"), change.table("vehicles"), batch, change.last_id("drivers")
            )
        )
        change.append("drivers", changes.accepted_drivers(result))
        change.write("rejected", result.filter(F.col("reason").isNotNull()))


def register_drivers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Classify the driver registrations; append accepted drivers and write rejects. A
    vehicle that an earlier job accepted in ``out`` is a stored vehicle."""
    out = out or run_folder(spark, "register_drivers")
    submissions = _t(spark, root, "driver_submissions")
    change = _publish(spark, root, out, "register_drivers", lambda change: _register_drivers(change, submissions))
    return change.judgement(submissions, ["seq"]).select(
        "seq", "reason", "driver_id", "name", "vehicle_id", "registered_on"
    )


def _record_evaluations(change: Change, submissions: DataFrame) -> None:
    change.begin("record_evaluations")
    batch = change.new_rows(submissions, ["seq"])
    if batch is not None:
        result = change.judged(
            changes.record_evaluations(
                change.table("drivers"), change.table("evaluations"), batch, change.last_id("evaluations")
            )
        )
        change.append("evaluations", changes.accepted_evaluations(result))
        change.write("rejected", result.filter(F.col("reason").isNotNull()))


def record_evaluations(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Classify evaluation submissions; append accepted evaluations and write rejects. A
    driver that an earlier job accepted in ``out`` is a stored driver, a deleted one isn't."""
    out = out or run_folder(spark, "record_evaluations")
    submissions = _t(spark, root, "evaluation_submissions")
    change = _publish(spark, root, out, "record_evaluations", lambda change: _record_evaluations(change, submissions))
    return change.judgement(submissions, ["seq"]).select(
        "seq", "reason", "evaluation_id", "driver_id", "points", "evaluator", "evaluated_at"
    )


def _update_drivers(change: Change, log: DataFrame) -> None:
    log = change.new_changes(log)
    if log is not None:
        drivers, rejected = changes.update_drivers(change.table("drivers"), change.table("vehicles"), log)
        change.write("rejected", rejected)
        change.replace("drivers", drivers)


def update_drivers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply the edits of the change log; write the new drivers table, which holds every
    driver accepted in ``out`` too, and the invalid edits."""
    out = out or run_folder(spark, "update_drivers")
    log = _t(spark, root, "driver_changes")
    return _publish(spark, root, out, "update_drivers", lambda change: _update_drivers(change, log)).table("drivers")


def _delete_drivers(change: Change, log: DataFrame) -> None:
    log = change.new_changes(log)
    if log is not None:
        ids = change.write("deleted_ids", changes.delete_ids(log))
        drivers, evaluations = changes.delete_drivers(change.table("drivers"), change.table("evaluations"), ids)
        change.replace("drivers", drivers)
        change.replace("evaluations", evaluations)


def delete_drivers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Cascade the deletes of the change log; write new drivers and evaluations tables and
    list the surviving ids."""
    out = out or run_folder(spark, "delete_drivers")
    log = _t(spark, root, "driver_changes")
    change = _publish(spark, root, out, "delete_drivers", lambda change: _delete_drivers(change, log))
    return changes.surviving_ids(change.table("drivers"), change.table("evaluations"))


def _apply_driver_changes(change: Change, log: DataFrame) -> None:
    change.begin("apply_driver_changes")
    log = change.new_changes(log)
    if log is not None:
        drivers, evaluations, rejected = changes.replay_driver_changes(
            change.table("drivers"), change.table("vehicles"), change.table("evaluations"), log
        )
        change.write("rejected", rejected)
        change.replace("drivers", drivers)
        change.replace("evaluations", evaluations)


def apply_driver_changes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Replay the driver change log into ``out``: new drivers and evaluations tables and the
    rejected changes. The last applied ``seq`` is committed with them, so a rerun replays
    only later changes."""
    out = out or run_folder(spark, "apply_driver_changes")
    log = _t(spark, root, "driver_changes")
    change = _publish(spark, root, out, "apply_driver_changes", lambda change: _apply_driver_changes(change, log))
    return change.table("drivers")


def daily_intake(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Take in a day's work in one run: workbooks, new vehicles, new drivers, driver changes
    and evaluations, in this order. Returns every driver stored at the end with the plate
    of its vehicle, its evaluation count and mean score.

    Each step sees what the steps before it stored, so a driver can be registered with a
    vehicle of the same day and then be changed and evaluated. All tables are published
    together at the end. ``out`` is the fleet's store: pass the same one every day, with
    the day's batches in ``root``, and read it with any query as its ``root``. Running the
    same day again, after its end or after a stop, stores nothing twice.
    """
    out = out or run_folder(spark, "daily_intake")

    def steps(change: Change) -> None:
        _import_workbooks(change, _t(spark, root, "workbook_files"), _t(spark, root, "staged_vehicle_rows"))
        _register_vehicles(change, _t(spark, root, "vehicle_submissions"))
        _register_drivers(change, _t(spark, root, "driver_submissions"))
        _apply_driver_changes(change, _t(spark, root, "driver_changes"))
        _record_evaluations(change, _t(spark, root, "evaluation_submissions"))

    change = _publish(spark, root, out, "daily_intake", steps)
    return scoring.driver_standings(change.table("drivers"), change.table("vehicles"), change.table("evaluations"))


def _consolidate(change: Change) -> None:
    vehicles, drivers, evaluations = (change.table(name) for name in ("vehicles", "drivers", "evaluations"))
    same_vehicle = change.judged(consolidate.repeated_vehicles(vehicles), "replaced_vehicles")
    vehicles = consolidate.without(vehicles, "vehicle_id", same_vehicle)
    drivers = consolidate.moved(drivers, "vehicle_id", same_vehicle)
    same_driver = change.judged(consolidate.repeated_drivers(drivers, vehicles), "replaced_drivers")
    drivers = consolidate.without(drivers, "driver_id", same_driver)
    evaluations = consolidate.moved(evaluations, "driver_id", same_driver)
    same_evaluation = change.judged(consolidate.repeated_evaluations(evaluations), "replaced_evaluations")
    evaluations = consolidate.without(evaluations, "evaluation_id", same_evaluation)
    change.replace("vehicles", vehicles)
    change.replace("drivers", drivers)
    change.replace("evaluations", evaluations)


def consolidate_fleet(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge vehicles stored twice, then drivers registered twice, and drop evaluations
    submitted twice. Returns the remaining drivers with all ids they stand for.

    Commits the three cleaned tables to ``out`` together. ``replaced_vehicles``,
    ``replaced_drivers`` and ``replaced_evaluations`` hold every removed id with the id that
    replaces it.
    """
    out = out or run_folder(spark, "consolidate_fleet")
    change = _publish(spark, root, out, "consolidate_fleet", _consolidate)
    replaced = consolidate.last_replacements(change.judgements("replaced_drivers"))
    return consolidate.merged_drivers(change.table("drivers"), change.table("evaluations"), replaced)


def _standardize(change: Change) -> None:
    vehicles = change.table("vehicles")
    changed = change.write("repairs", standardize.repairs(vehicles))
    change.replace("vehicles", standardize.repaired(vehicles, changed))


def standardize_fleet(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Repair the spellings of types, ownerships and cities in the vehicles table. ``repairs`` in
    ``out`` holds each changed value with its vehicle, column, old and new text."""
    out = out or run_folder(spark, "standardize_fleet")
    change = _publish(spark, root, out, "standardize_fleet", _standardize)
    return change.table("vehicles").select("vehicle_id", "vehicle_type", "ownership", "city")


def driver_vehicle_history(spark: SparkSession, root: str) -> DataFrame:
    """Vehicle periods per stored driver: the stored assignment from the registration
    day, then one period per applied update."""
    return changes.driver_vehicle_history(
        _t(spark, root, "drivers"), _t(spark, root, "vehicles"), _t(spark, root, "driver_changes")
    )


def vehicle_sharing_groups(spark: SparkSession, root: str) -> DataFrame:
    """Per stored driver: ``group_id`` (smallest driver id of its group) and group size."""
    return graph.vehicle_sharing_groups(_t(spark, root, "drivers"), _t(spark, root, "driver_changes"))


# --- outputs -----------------------------------------------------------------------


def vehicle_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the fleet report (plate order) to ``out`` and read it back."""
    out = out or run_folder(spark, "vehicle_report")
    vehicles = _t(spark, root, "vehicles")
    return write_once(fleet.vehicle_report(vehicles), f"{out}/{_input_version(vehicles)}")


def evaluation_archive(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Archive evaluations by month into ``out``; report rows and points per month."""
    out = out or run_folder(spark, "evaluation_archive")
    archive.write_evaluation_archive(_t(spark, root, "evaluations"), out)
    return archive.archive_report(archive.read_archive(spark, out))


# --- incremental and streaming -----------------------------------------------------


def evaluation_cube(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write evaluation figures for every mix of month, city, vehicle type and ownership, with all
    subtotals, to ``out`` and read them back."""
    out = out or run_folder(spark, "evaluation_cube")
    cube = scoring.evaluation_cube(_t(spark, root, "evaluations"), _t(spark, root, "drivers"), _t(spark, root, "vehicles"))
    return write_once(cube, out)


def incremental_scorecards(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge the evaluation submissions into stored per-driver totals, kept in ``out``.

    ``out/totals/<n>`` holds the totals after ``n`` merges, ``out/merged/<n>`` the seqs
    merged by merge ``n``, and ``out/progress/<n>`` records that merge ``n`` is complete
    (written last). A rerun merges only seqs not merged before.
    """
    out = out or run_folder(spark, "incremental_scorecards")
    drivers = _t(spark, root, "drivers")
    progress = committed_versions(spark, f"{out}/progress")
    merged_parts = [attempt for _, attempt in committed_versions(spark, f"{out}/merged")]
    if progress:
        n = spark.read.parquet(progress[-1][1]).first()["version"]
        totals = spark.read.parquet(committed_attempt(spark, f"{out}/totals/{version_name(n)}"))
    else:
        n = 0
        totals = write_once(
            incremental.stored_totals(drivers, _t(spark, root, "evaluations")), f"{out}/totals/{version_name(0)}"
        )
    batch = incremental.accepted_batch(drivers, _t(spark, root, "evaluation_submissions"))
    if merged_parts:
        batch = batch.join(spark.read.parquet(*merged_parts).select("seq"), "seq", "left_anti")
    step = version_name(n + 1)
    if batch.isEmpty() and committed_attempt(spark, f"{out}/pending/{step}") is None:
        return incremental.scorecard_totals(totals)
    # A stopped merge left its batch here; it is finished before newer submissions.
    batch = write_once(batch, f"{out}/pending/{step}")
    write_once(incremental.merge_batch(totals, batch), f"{out}/totals/{step}")
    write_once(batch.select("seq"), f"{out}/merged/{step}")
    write_once(spark.createDataFrame([(n + 1,)], "version long"), f"{out}/progress/{step}")
    return incremental_scorecards(spark, root, out)


def evaluation_stream_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Ingest ``evaluation_submissions`` under ``root`` as a stream until caught up, and
    return every classified submission. Rerunning with the same ``out`` resumes."""
    out = out or run_folder(spark, "evaluation_stream_ingest")
    stream = streams.read_submission_table(spark, table_path(root, "evaluation_submissions"))
    last_id = imports.max_id(_t(spark, root, "evaluations"), "evaluation_id")
    streams.start_evaluation_ingest(stream, _t(spark, root, "drivers"), last_id, out).awaitTermination()
    return streams.ingested(spark, out)


def live_driver_ranking(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream the submissions into per-driver partials until caught up; rank drivers by
    stored plus streamed evaluations."""
    out = out or run_folder(spark, "live_driver_ranking")
    stream = streams.read_submission_table(spark, table_path(root, "evaluation_submissions"))
    drivers = _t(spark, root, "drivers")
    streams.start_live_ranking(stream, drivers, out).awaitTermination()
    return streams.live_ranking(spark, drivers, _t(spark, root, "evaluations"), out)


def windowed_evaluation_counts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream the submissions into hourly partial counts until caught up; merge them."""
    out = out or run_folder(spark, "windowed_evaluation_counts")
    stream = streams.read_submission_table(spark, table_path(root, "evaluation_submissions"))
    streams.start_windowed_counts(stream, out).awaitTermination()
    return streams.windowed_counts(spark, out)


# --- queries of this library's own -------------------------------------------------


def ranking_cards(spark: SparkSession, root: str) -> DataFrame:
    """The ranking as display cards: medal, name, vehicle, evaluation count text, the
    mean with two decimals and its stars, in ranking order (``position``)."""
    return scoring.ranking_cards(_t(spark, root, "drivers"), _t(spark, root, "vehicles"), _t(spark, root, "evaluations"))


def evaluator_driver_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Per (exact evaluator text, non-null driver id): evaluations given and their mean."""
    return scoring.evaluator_driver_pairs(_t(spark, root, "evaluations"))


def driver_period_scores(spark: SparkSession, root: str) -> DataFrame:
    """Mean score of each driver per vehicle period: every evaluation goes to the period
    (from ``driver_vehicle_history``) in force when it was made."""
    return changes.driver_period_scores(
        _t(spark, root, "drivers"), _t(spark, root, "vehicles"), _t(spark, root, "evaluations"), _t(spark, root, "driver_changes")
    )
