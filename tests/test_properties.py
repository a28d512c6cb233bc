"""Properties that hold for any input: import conservation and idempotence, one mean
everywhere, exact positions, invariance under repartitioning, and cascading deletes."""

import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetlens.operators import changes, imports, scoring
from fleetlens.plans.numbering import number_rows
from fleetlens.sources.tables import read_table

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def root(request):
    path = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no tables at {path}")
    return path


def test_import_conserves_rows_and_is_idempotent(spark, root):
    staged = read_table(spark, root, "staged_vehicle_rows")
    vehicles = read_table(spark, root, "vehicles")
    classified = imports.classify_staged(staged, vehicles)
    assert classified.count() == staged.count()
    accepted = classified.filter(F.col("reason").isNull())
    n = accepted.count()
    assert accepted.select("plate").distinct().count() == n
    assert accepted.select("vehicle_id").distinct().count() == n
    assert accepted.join(vehicles.select("plate"), "plate", "left_semi").count() == 0
    ids = [r[0] for r in accepted.select("vehicle_id").collect()]
    top = imports.max_id(vehicles, "vehicle_id")
    assert sorted(ids) == list(range(top + 1, top + n + 1))
    grown = vehicles.unionByName(imports.accepted_vehicles(classified))
    assert imports.classify_staged(staged, grown).filter(F.col("reason").isNull()).count() == 0


def test_one_mean_everywhere_and_exact_positions(spark, root):
    drivers, vehicles, evaluations = (read_table(spark, root, t) for t in ("drivers", "vehicles", "evaluations"))
    ranking = scoring.driver_ranking(drivers, vehicles, evaluations)
    cards = scoring.driver_scorecards(drivers, evaluations)
    joined = ranking.select("driver_id", F.col("mean_score").alias("r")).join(
        cards.select("driver_id", F.col("mean_score").alias("c")), "driver_id", "full_outer"
    )
    assert joined.filter(F.col("r").isNull() | F.col("c").isNull() | (F.col("r") != F.col("c"))).count() == 0
    positions = sorted(r[0] for r in ranking.select("position").collect())
    assert positions == list(range(1, len(positions) + 1))


def test_repartitioning_changes_nothing(spark, root):
    drivers, vehicles, evaluations = (read_table(spark, root, t) for t in ("drivers", "vehicles", "evaluations"))
    a = scoring.driver_ranking(drivers, vehicles, evaluations)
    b = scoring.driver_ranking(drivers.repartition(5), vehicles.repartition(3), evaluations.repartition(11, "evaluator"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    h1 = scoring.evaluation_history(evaluations).select("evaluation_id", "history_rank")
    h2 = scoring.evaluation_history(evaluations.repartition(9)).select("evaluation_id", "history_rank")
    assert h1.exceptAll(h2).count() == 0


def test_deleted_drivers_leave_no_evaluations(spark, root):
    drivers, evaluations = read_table(spark, root, "drivers"), read_table(spark, root, "evaluations")
    ids = changes.delete_ids(read_table(spark, root, "driver_changes"))
    new_drivers, new_evaluations = changes.delete_drivers(drivers, evaluations, ids)
    assert new_evaluations.join(ids, "driver_id", "left_semi").count() == 0
    assert new_drivers.join(ids, "driver_id", "left_semi").count() == 0
    kept_orphans = evaluations.filter(F.col("driver_id").isNull()).count()
    assert new_evaluations.filter(F.col("driver_id").isNull()).count() == kept_orphans


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    rows=st.lists(
        st.tuples(st.sampled_from(["a", "b", None, "c"]), st.integers(min_value=-3, max_value=3)),
        min_size=0,
        max_size=60,
    ),
    parts=st.integers(min_value=1, max_value=6),
)
def test_numbering_matches_sorting(spark, rows, parts):
    data = [(i, g, v) for i, (g, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "id long, g string, v int")
    got = {r.id: r.n for r in number_rows(df, [F.desc("v"), F.asc("id")], ["g"], "n", num_partitions=parts).collect()}
    want = {}
    for key in {g for _, g, _ in data}:
        members = sorted((r for r in data if r[1] == key), key=lambda r: (-r[2], r[0]))
        want.update({r[0]: k + 1 for k, r in enumerate(members)})
    assert got == want
