"""Jobs that change the stored tables: later steps see earlier ones, a stopped run goes on
where it was, and cleaning merges what is stored twice. All rows are made up."""

import datetime as dt
import os
import tempfile

import pytest

from fleetlens import jobs
from fleetlens.schemas import CRITERIA, INPUT_TABLES
from fleetlens.sources import store

NOON = dt.datetime(2025, 6, 2, 12, 0)
HEADERS = ["Placa", "Modelo", "Tipo de veículo", "Próprio ou alugado", "Cidade", "Ano"]


def _root(spark, **tables):
    """A folder with all tables, empty unless given."""
    root = tempfile.mkdtemp(prefix="fleetlens-root-")
    for name, schema in INPUT_TABLES.items():
        spark.createDataFrame(tables.get(name, []), schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


def _vehicle(vehicle_id, plate):
    return (vehicle_id, plate, "Uno", "Carro", "Próprio", "Recife", 2020)


def _scores(score):
    return (score,) * len(CRITERIA)


def _evaluation(evaluation_id, driver_id, score, seconds=0, evaluator="Ana", comment=None):
    return (evaluation_id, driver_id, *_scores(score), comment, evaluator, NOON + dt.timedelta(seconds=seconds))


def _submission(seq, driver_id, score):
    return (seq, NOON, NOON, driver_id, *_scores(score), None, None)


@pytest.fixture(scope="module")
def first_day(spark):
    return _root(
        spark,
        vehicles=[_vehicle(1, "AAA-1111")],
        drivers=[(1, "Rui", 1, NOON.date()), (9, "Eva", 1, NOON.date())],
        evaluations=[_evaluation(1, 1, 4), _evaluation(8, 9, 1)],
        workbook_files=[("a.xlsx", NOON, 10, HEADERS), ("b.xlsx", NOON, 10, ["Placa"]), ("c.xlsx", NOON, 10, None)],
        staged_vehicle_rows=[
            ("a.xlsx", 2, " bbb-2222", "Gol", "Carro", "Próprio", "Natal", "2021"),
            ("a.xlsx", 3, "AAA-1111", "Gol", "Carro", "Próprio", "Natal", "2021"),
            ("b.xlsx", 2, "DDD-4444", None, None, None, None, None),
        ],
        vehicle_submissions=[
            (1, NOON, "bbb-2222", "Gol", "Carro", "Próprio", "Natal", 2021),  # came with the workbook
            (2, NOON, "ccc-3333", "Gol", "Carro", "Próprio", "Natal", 2021),
        ],
        # Vehicles 2 and 3 are accepted on the same day.
        driver_submissions=[(1, NOON, "Ivo", 2), (2, NOON, "Bia", 3), (3, NOON, "Léo", 4)],
        # Drivers 10 and 11 are Ivo and Bia.
        driver_changes=[
            (1, NOON, "update", 10, "Ivo Sá", 3), (2, NOON, "delete", 9, None, None), (3, NOON, "delete", 11, None, None)
        ],
        evaluation_submissions=[
            _submission(1, 10, 5), _submission(1, 10, 5), _submission(2, 9, 5), _submission(3, 11, 5), _submission(4, 1, 5)
        ],
    )


AFTER_FIRST_DAY = [
    (1, "Rui", 1, "AAA-1111", NOON.date(), 2, 4.5),
    (10, "Ivo Sá", 3, "CCC-3333", NOON.date(), 1, 5.0),
]


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_each_step_of_a_day_sees_the_steps_before_it(spark, first_day):
    out = tempfile.mkdtemp(prefix="fleetlens-out-")
    assert _rows(jobs.daily_intake(spark, first_day, out)) == AFTER_FIRST_DAY
    # The store is read like any folder of tables.
    assert _rows(jobs.driver_roster(spark, out).select("driver_id", "plate")) == [(1, "AAA-1111"), (10, "CCC-3333")]
    assert _rows(jobs.daily_intake(spark, first_day, out)) == AFTER_FIRST_DAY
    assert jobs.current_table(spark, first_day, "evaluations", out).count() == 3

    # Ids of deleted drivers (11) and evaluations (8) stay taken.
    second_day = _root(
        spark,
        driver_submissions=[(4, NOON, "Gil", 1)],
        evaluation_submissions=[_submission(5, 12, 3), _submission(4, 1, 5)],
    )
    got = _rows(jobs.daily_intake(spark, second_day, out))
    assert got == [*AFTER_FIRST_DAY, (12, "Gil", 1, "AAA-1111", NOON.date(), 1, 3.0)]
    ids = {r.evaluation_id for r in jobs.current_table(spark, second_day, "evaluations", out).collect()}
    assert ids == {1, 9, 10, 11}


def test_a_day_stopped_again_and_again_stores_nothing_twice(spark, first_day, monkeypatch):
    out = tempfile.mkdtemp(prefix="fleetlens-out-")
    write = store.write_once
    left = 0

    def stopping(df, path, *args):
        nonlocal left
        if store.committed_attempt(spark, path) is None:
            if left == 0:
                raise KeyboardInterrupt
            left -= 1
        return write(df, path, *args)

    monkeypatch.setattr(store, "write_once", stopping)
    stops = 0
    while True:
        left = 5
        try:
            got = _rows(jobs.daily_intake(spark, first_day, out))
            break
        except KeyboardInterrupt:
            stops += 1
            assert store.latest_commit(spark, out)[0] == 0
    assert stops >= 3
    assert got == AFTER_FIRST_DAY
    assert jobs.current_table(spark, first_day, "vehicles", out).count() == 3


def test_single_jobs_in_one_store_build_on_each_other(spark, first_day):
    out = tempfile.mkdtemp(prefix="fleetlens-out-")
    jobs.import_vehicle_workbooks(spark, first_day, out)
    jobs.register_vehicles(spark, first_day, out)
    registered = jobs.register_drivers(spark, first_day, out)
    assert _rows(registered.select("seq", "driver_id").filter("reason is null")) == [(1, 10), (2, 11)]
    updated = {r.driver_id: (r.name, r.vehicle_id) for r in jobs.update_drivers(spark, first_day, out).collect()}
    assert updated == {1: ("Rui", 1), 9: ("Eva", 1), 10: ("Ivo Sá", 3), 11: ("Bia", 3)}
    assert _rows(jobs.delete_drivers(spark, first_day, out)) == [("drivers", 1), ("drivers", 10), ("evaluations", 1)]
    recorded = {r.seq: r.reason for r in jobs.record_evaluations(spark, first_day, out).collect()}
    assert recorded == {1: None, 2: "unknown_parent", 3: "unknown_parent", 4: None}


def test_cleaning_merges_in_dependent_steps(spark):
    root = _root(
        spark,
        vehicles=[_vehicle(1, "AAA-1111"), _vehicle(2, " aaa-1111"), _vehicle(3, " "), _vehicle(4, "")],
        drivers=[
            (1, "José  Lima", 1, NOON.date()),
            (2, "JOSÉ LIMA ", 2, NOON.date()),  # the same person once vehicle 2 is vehicle 1
            (3, "Jose Lima", 1, NOON.date()),  # no accent: somebody else
            (4, "José Lima", 3, NOON.date()),
            (5, " ", 1, NOON.date()),
            (6, " ", 1, NOON.date()),
            (7, "José Lima", 99, NOON.date()),
            (8, "José Lima", 99, NOON.date()),  # an unknown vehicle is no evidence
        ],
        evaluations=[
            _evaluation(1, 1, 5),
            _evaluation(2, 2, 5, seconds=50),  # repeats 1 once driver 2 is driver 1
            _evaluation(3, 1, 5, seconds=100),  # repeats 2, which goes too
            _evaluation(4, 1, 5, seconds=200),
            _evaluation(5, 77, 2),
            _evaluation(6, 2, 3),
        ],
    )
    out = tempfile.mkdtemp(prefix="fleetlens-out-")
    got = {r.driver_id: (r.vehicle_id, r.merged_ids, r.evaluation_count) for r in jobs.consolidate_fleet(spark, root, out).collect()}
    assert got == {
        1: (1, [1, 2], 3), 3: (1, [3], 0), 4: (3, [4], 0), 5: (1, [5], 0), 6: (1, [6], 0), 7: (99, [7], 0), 8: (99, [8], 0),
    }

    def replaced(name):
        version = os.listdir(f"{out}/replaced_{name}")[0]
        return _rows(spark.read.parquet(f"{out}/replaced_{name}/{version}/*"))

    assert [replaced(n) for n in ("vehicles", "drivers", "evaluations")] == [[(2, 1)], [(2, 1)], [(2, 1), (3, 1)]]
    before = {t: _rows(jobs.current_table(spark, root, t, out).drop("comment")) for t in ("vehicles", "drivers", "evaluations")}
    assert [r[0] for r in before["evaluations"]] == [1, 4, 5, 6]
    again = {r.driver_id: (r.vehicle_id, r.merged_ids, r.evaluation_count) for r in jobs.consolidate_fleet(spark, root, out).collect()}
    assert again == got
    assert before == {t: _rows(jobs.current_table(spark, root, t, out).drop("comment")) for t in before}


def test_spellings_are_repaired_once(spark):
    def vehicle(i, kind, ownership, city):
        return (i, f"P{i}", "Uno", kind, ownership, city, 2020)

    root = _root(
        spark,
        vehicles=[
            vehicle(1, "CAMINHAO ", "proprio", "São  Paulo"),
            vehicle(2, "Caminha\u0303o", "Locado", "SAO PAULO"),
            vehicle(3, "Pickup", "Alugado", "SAO PAULO"),
            vehicle(4, "Van", "Alugado", "natal"),
            vehicle(5, "ônibus", "ALUGADO", "Natal"),
            vehicle(6, "Van", "Próprio", ""),
        ],
    )
    out = tempfile.mkdtemp(prefix="fleetlens-out-")
    want = [
        (1, "Caminhão", "Próprio", "SAO PAULO"), (2, "Caminhão", "Locado", "SAO PAULO"), (3, "Pickup", "Alugado", "SAO PAULO"),
        (4, "Van", "Alugado", "Natal"), (5, "Ônibus", "Alugado", "Natal"), (6, "Van", "Próprio", ""),
    ]
    assert _rows(jobs.standardize_fleet(spark, root, out)) == want
    repairs = spark.read.option("recursiveFileLookup", "true").parquet(f"{out}/repairs")
    assert repairs.count() == 7
    assert ("city", "natal", "Natal") in {(r.column, r.old, r.new) for r in repairs.filter("vehicle_id = 4").collect()}
    assert _rows(jobs.standardize_fleet(spark, root, out)) == want
    assert spark.read.option("recursiveFileLookup", "true").parquet(f"{out}/repairs").count() == 7
