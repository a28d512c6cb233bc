"""Physical-plan checks: pruned scans, pushed filters, grouped limits below the shuffle
and no Python evaluation in the scoring plans."""

import io
from contextlib import redirect_stdout

from fleetlens import jobs
from fleetlens.operators import changes, scoring
from fleetlens.plans.numbering import _partition_count


def plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_scorecards_prune_columns_and_stay_in_jvm(spark, sf001):
    text = plan(jobs.driver_scorecards(spark, sf001))
    assert "PushedFilters: [IsNotNull(driver_id)]" in text
    scans = [line for line in text.splitlines() if line.strip().startswith("ReadSchema:") and "evaluation_id" not in line]
    assert scans and all("comment" not in s for s in scans)
    assert "EvalPython" not in text and "ArrowEvalPython" not in text


def test_top_n_per_driver_is_limited_before_the_shuffle(spark, sf001):
    text = plan(jobs.recent_evaluations(spark, sf001))
    assert "WindowGroupLimit" in text


def test_ranking_aggregates_before_joining(spark, sf001):
    text = plan(jobs.system_overview(spark, sf001))
    assert "Join" not in text
    ranking = plan(jobs.top_drivers(spark, sf001))
    assert "TakeOrderedAndProject" in ranking
    assert "partial_sum" in ranking


def test_newest_evaluations_are_found_among_short_rows(spark, sf001):
    text = plan(jobs.recent_evaluations(spark, sf001))
    limited = text.split("WindowGroupLimit\nInput", 1)[1].splitlines()[0]
    assert "points" in limited and "maintenance_cost" not in limited


def test_many_short_rows_are_numbered_in_more_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    assert _partition_count(spark.range(1000), None, None) == cores
    assert _partition_count(spark.range(20_000_000), None, None) == 20


def test_cube_multiplies_sums_and_not_drivers(spark, sf001):
    tables = [jobs.read_table(spark, sf001, name) for name in ("evaluations", "drivers", "vehicles")]
    multiplied = plan(scoring.evaluation_cube(*tables)).split(") Expand\nInput", 1)[1].splitlines()[0]
    assert "first_drivers" in multiplied and "driver_id" not in multiplied


def test_submissions_are_judged_once(spark):
    batch = spark.range(6).selectExpr("6 - id AS seq", "CASE WHEN id % 3 = 1 THEN 'missing_field' END AS reason")
    numbered = changes._assign_ids(batch, "driver_id", 10)
    assert "Range" not in plan(numbered)
    assert sorted(tuple(r) for r in numbered.collect()) == [
        (1, None, 11), (2, "missing_field", None), (3, None, 12), (4, None, 13), (5, "missing_field", None), (6, None, 14),
    ]
