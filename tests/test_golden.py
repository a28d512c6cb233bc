"""Hand-written fleets with known answers: ties, accents and case in sorting, missing and
dangling vehicles, orphans, label collisions and the import rules."""

import datetime as dt

import pytest

from fleetlens import schemas
from fleetlens.operators import changes, fleet, imports, scoring

D = dt.date(2025, 1, 1)


def ts(day, hour=10, minute=0):
    return dt.datetime(2025, 3, day, hour, minute)


@pytest.fixture(scope="module")
def fleet_tables(spark):
    vehicles = spark.createDataFrame(
        [
            (1, "ABC-1234", "Volkswagen Delivery", "Caminhão", "Próprio", "São Paulo", 2020),
            (2, "DEF-5678", "Mercedes Sprinter", "Van", "Alugado", "Rio de Janeiro", 2019),
            (3, "AAA-0001", "Furgão", "Van", "proprio", "", 1985),
        ],
        schemas.VEHICLES,
    )
    drivers = spark.createDataFrame(
        [(1, "Bruno", 1, D), (2, "ana", 2, D), (3, "Álvaro", None, D), (4, "Bruno", 1, D), (5, "Zeca", 99, D), (6, "Carla", 3, D)],
        schemas.DRIVERS,
    )
    rows = [
        (1, 1, [5] * 7, "Excelente", "Rita", ts(1, 8)),
        (2, 1, [3] * 7, "", "Anônimo", ts(2, 9, 30)),
        (3, 2, [4] * 7, "", "Anônimo", ts(3)),
        (4, 3, [5, 5, 5, 5, 5, 5, 4], "", "Anônimo", ts(4)),
        (5, 4, [1, 2, 3, 4, 5, 1, 2], "", "Anônimo", ts(9)),
        (6, 4, [1, 2, 3, 4, 5, 1, 2], "", "Anônimo", ts(5)),
        (7, 4, [1, 2, 3, 4, 5, 1, 2], "", "Anônimo", ts(5)),
        (8, 4, [1, 2, 3, 4, 5, 1, 2], "", "Anônimo", ts(6)),
        (9, 4, [1, 2, 3, 4, 5, 1, 2], "", "Anônimo", ts(7)),
        (10, 4, [1, 2, 3, 4, 5, 1, 2], "", "Anônimo", ts(8)),
        (11, 77, [1] * 7, "", "Anônimo", ts(10)),
        (12, 5, [2] * 7, "", "Anônimo", ts(11)),
    ]
    evaluations = spark.createDataFrame(
        [(i, d, *s, c, e, t) for i, d, s, c, e, t in rows], schemas.EVALUATIONS
    )
    return vehicles, drivers, evaluations


def test_ranking(fleet_tables):
    vehicles, drivers, evaluations = fleet_tables
    rows = scoring.driver_ranking(drivers, vehicles, evaluations).orderBy("position").collect()
    got = [(r.position, r.medal, r.driver_id, r.mean_text, len(r.stars) // len("⭐"), r.evaluation_count, r.vehicle_caption) for r in rows]
    assert got == [
        (1, "🥇", 3, "4.86", 4, 1, "Sem veículo"),
        (2, "🥈", 1, "4.00", 4, 2, "ABC-1234 - Volkswagen Delivery"),
        (3, "🥉", 2, "4.00", 4, 1, "DEF-5678 - Mercedes Sprinter"),
        (4, "4º", 4, "2.57", 2, 6, "ABC-1234 - Volkswagen Delivery"),
        (5, "5º", 5, "2.00", 2, 1, "Sem veículo"),
    ]
    assert rows[0].mean_score == pytest.approx(34 / 7)


def test_top_drivers_caps_at_k(fleet_tables):
    vehicles, drivers, evaluations = fleet_tables
    rows = scoring.top_drivers(drivers, vehicles, evaluations, k=2).orderBy("position").collect()
    assert [(r.position, r.driver_id) for r in rows] == [(1, 3), (2, 1)]


def test_system_overview(fleet_tables, spark):
    _, drivers, evaluations = fleet_tables
    r = scoring.system_overview(drivers, evaluations).collect()
    assert len(r) == 1
    assert (r[0].driver_count, r[0].evaluation_count, r[0].mean_text) == (6, 12, "2.94")
    assert r[0].mean_score == pytest.approx(247 / 84)
    empty = scoring.system_overview(drivers.limit(0), evaluations.limit(0)).collect()[0]
    assert (empty.driver_count, empty.evaluation_count, empty.mean_score) == (0, 0, 0.0)


def test_fleet_summary(fleet_tables):
    vehicles, _, _ = fleet_tables
    r = fleet.fleet_summary(vehicles).collect()[0]
    assert (r.vehicle_count, r.owned_count, r.rented_count, r.type_count) == (3, 1, 1, 2)
    e = fleet.fleet_summary(vehicles.limit(0)).collect()[0]
    assert (e.vehicle_count, e.owned_count, e.rented_count, e.type_count) == (0, 0, 0, 0)


def test_listing_and_roster_order(fleet_tables):
    vehicles, drivers, _ = fleet_tables
    listing = fleet.vehicle_listing(vehicles).orderBy("list_position").collect()
    assert [r.vehicle_id for r in listing] == [3, 1, 2]
    roster = fleet.driver_roster(drivers, vehicles).orderBy("roster_position").collect()
    assert [r.driver_id for r in roster] == [1, 4, 6, 5, 2, 3]
    na = {r.driver_id for r in roster if r.city_text == "N/A"}
    assert na == {3, 5, 6}


def test_driver_details_default_vehicle(fleet_tables, spark):
    vehicles, drivers, _ = fleet_tables
    ids = spark.createDataFrame([(3,), (5,), (1,), (77,)], "driver_id long")
    rows = {r.driver_id: r for r in fleet.driver_details(drivers, vehicles, ids).collect()}
    assert set(rows) == {1, 3, 5}
    assert rows[3].default_vehicle_id == 3 and rows[5].default_vehicle_id == 3
    assert rows[1].default_vehicle_id == 1
    assert rows[5].vehicle_caption == "Sem veículo"


def test_driver_labels_collapse_to_last(fleet_tables):
    vehicles, drivers, _ = fleet_tables
    rows = {r.label: r.driver_id for r in fleet.driver_labels(drivers, vehicles).collect()}
    assert len(rows) == 5
    assert rows["Bruno - ABC-1234 Volkswagen Delivery"] == 4
    assert rows["Álvaro - None None"] == 3


def test_scorecards_and_profile(fleet_tables):
    _, drivers, evaluations = fleet_tables
    cards = {r.driver_id: r for r in scoring.driver_scorecards(drivers, evaluations).collect()}
    assert set(cards) == {1, 2, 3, 4, 5}
    assert all(cards[1][f"mean_{c}"] == 4.0 for c in schemas.CRITERIA)
    assert cards[1].last_evaluated_text == "02/03/2025"
    profile = scoring.criterion_profile(drivers, evaluations).filter("driver_id = 4").orderBy("ordinal").collect()
    assert [r.mean_score for r in profile] == [1, 2, 3, 4, 5, 1, 2]
    assert profile[5].long_label == "Conhec. Básico de Manutenção"


def test_recent_evaluations_ties(fleet_tables):
    _, _, evaluations = fleet_tables
    rows = scoring.recent_evaluations(evaluations).filter("driver_id = 4").orderBy("recency").collect()
    assert [r.evaluation_id for r in rows] == [5, 10, 9, 8, 7]
    first = scoring.recent_evaluations(evaluations).filter("driver_id = 1 and recency = 1").collect()[0]
    assert first.caption == "⭐ 3.0 - 02/03/2025 09:30 - por Anônimo"
    assert first.comment_text is None


def test_history_rank(fleet_tables):
    _, _, evaluations = fleet_tables
    rows = scoring.evaluation_history(evaluations).filter("driver_id = 4").orderBy("history_rank").collect()
    assert [r.evaluation_id for r in rows] == [5, 10, 9, 8, 7, 6]
    assert {r.driver_id for r in scoring.evaluation_history(evaluations).collect()} == {1, 2, 3, 4, 5, 77}


def test_register_vehicles(fleet_tables, spark):
    vehicles, _, _ = fleet_tables
    now = dt.datetime(2025, 6, 1, 12)
    subs = spark.createDataFrame(
        [
            (1, now, "abc-1234", "X", "Van", "Próprio", "Recife", 2020),
            (2, now, " abc-1234", "X", "Van", "Próprio", "Recife", 2020),
            (3, now, "NEW-1", "X", "Van", "Próprio", "Recife", 1989),
            (4, now, "NEW-2", "", "Van", "Próprio", "Recife", 2020),
            (5, now, "new-2", "X", "Van", "Próprio", "Recife", 2020),
            (6, now, "NEW-2", "X", "Van", "Próprio", "Recife", 2021),
        ],
        schemas.VEHICLE_SUBMISSIONS,
    )
    got = {r.seq: (r.reason, r.vehicle_id, r.plate) for r in changes.register_vehicles(vehicles, subs).collect()}
    assert got[1] == ("duplicate_plate", None, "ABC-1234")
    assert got[2] == (None, 4, " ABC-1234")
    assert got[3][0] == "out_of_domain"
    assert got[4][0] == "missing_field"
    assert got[5] == (None, 5, "NEW-2")
    assert got[6] == ("duplicate_plate", None, "NEW-2")


def test_register_drivers_and_ids_after_delete(fleet_tables, spark):
    vehicles, drivers, evaluations = fleet_tables
    now = dt.datetime(2025, 6, 1, 12)
    subs = spark.createDataFrame(
        [(1, now, "Dora", 99), (2, now, "Eva", 2), (3, now, " ", 1), (4, now, "", 1), (5, now, "Ivo", None)],
        schemas.DRIVER_SUBMISSIONS,
    )
    remaining, _ = changes.delete_drivers(drivers, evaluations, spark.createDataFrame([(6,)], "driver_id long"))
    got = {r.seq: r for r in changes.register_drivers(remaining, vehicles, subs, last_id=6).collect()}
    assert got[1].reason == "unknown_parent"
    assert (got[2].reason, got[2].driver_id, got[2].registered_on) == (None, 7, dt.date(2025, 6, 1))
    assert (got[3].reason, got[3].driver_id) == (None, 8)
    assert got[4].reason == "missing_field" and got[5].reason == "missing_field"


def test_record_evaluations(fleet_tables, spark):
    _, drivers, evaluations = fleet_tables
    now = dt.datetime(2025, 6, 1, 12)
    good = [5] * 7
    subs = spark.createDataFrame(
        [
            (1, now, now, 1, *good, "ok", ""),
            (1, now, now, 1, *good, "ok", ""),
            (2, now, now, 1, 0, 5, 5, 5, 5, 5, 5, None, "Rita"),
            (3, now, now, 1, 6, 5, 5, 5, 5, 5, 5, None, "Rita"),
            (4, now, now, 1, None, 5, 5, 5, 5, 5, 5, None, "Rita"),
            (5, now, now, None, *good, None, None),
            (6, now, now, 77, *good, None, "rita "),
            (7, now, now, 2, *good, None, None),
        ],
        schemas.EVALUATION_SUBMISSIONS,
    )
    got = {r.seq: r for r in changes.record_evaluations(drivers, evaluations, subs).collect()}
    assert len(got) == 7
    assert (got[1].reason, got[1].evaluation_id, got[1].evaluator, got[1].points, got[1].evaluated_at) == (None, 13, "Anônimo", 35, now)
    assert [got[s].reason for s in (2, 3, 4)] == ["out_of_domain"] * 3
    assert got[5].reason == "missing_field"
    assert (got[6].reason, got[6].evaluator, got[6].points) == ("unknown_parent", "rita ", None)
    assert (got[7].evaluation_id, got[7].evaluator) == (14, "Anônimo")


def test_update_and_delete(fleet_tables, spark):
    vehicles, drivers, evaluations = fleet_tables
    t = dt.datetime(2025, 6, 1)
    log = spark.createDataFrame(
        [
            (1, t, "update", 1, "Bruno S.", 2),
            (2, t, "update", 1, "", 1),
            (3, t, "update", 77, "Ghost", 1),
            (4, t, "delete", 4, None, None),
            (5, t, "update", 4, "Late", 2),
            (6, t, "delete", 77, None, None),
        ],
        schemas.DRIVER_CHANGES,
    )
    new, rejected = changes.update_drivers(drivers, vehicles, log)
    rows = {r.driver_id: r for r in new.collect()}
    assert len(rows) == 6 and (rows[1].name, rows[1].vehicle_id, rows[1].registered_on) == ("Bruno S.", 2, D)
    assert {r.seq: r.reason for r in rejected.collect()} == {2: "missing_field", 3: "unknown_parent"}
    ranked = {r.driver_id: r for r in scoring.driver_ranking(new, vehicles, evaluations).collect()}
    assert ranked[1].plate == "DEF-5678" and ranked[1].mean_text == "4.00"

    d, e = changes.delete_drivers(drivers, evaluations, changes.delete_ids(log))
    assert d.count() == 5 and e.count() == 5
    replayed, kept, rej = changes.replay_driver_changes(drivers, vehicles, evaluations, log)
    assert sorted(r.driver_id for r in replayed.collect()) == [1, 2, 3, 5, 6]
    assert kept.count() == 6
    assert {r.seq: r.reason for r in rej.collect()}[5] == "deleted_driver"


def test_import_rules(fleet_tables, spark):
    vehicles, _, _ = fleet_tables
    f = "batch-1.xlsx"
    staged = spark.createDataFrame(
        [
            (f, 2, " ghi-9012\t", "M", "Van", "Próprio", "Recife", "2021"),
            (f, 3, "GHI-9012", "M", "Van", "Próprio", "Recife", "2022"),
            (f, 4, "abc-1234", "M", "Van", "Próprio", "Recife", "2020"),
            (f, 5, "JKL-0001", "M", "Van", "Próprio", "Recife", "abc"),
            (f, 6, "JKL-0001", "M", "Van", "Próprio", "Recife", "2020.9"),
            (f, 7, "MNO-0002", "M", "Van", "Próprio", "Recife", "1950"),
            (f, 8, "ABC-1234", "M", "Van", "Próprio", "Recife", None),
            (f, 9, None, "M", "Van", "Próprio", "Recife", "2018"),
            (f, 10, "PQR-0003　", "N/A", "Van", "Próprio", "", " +2019 "),
            (f, 11, "STU-0004", "M", "Van", "Próprio", "Recife", "٢٠٢٠"),
            (f, 12, "VWX-0005", "M", "Van", "Próprio", "Recife", "99999999999"),
        ],
        schemas.STAGED_VEHICLE_ROWS,
    )
    got = {r.source_row: (r.reason, r.vehicle_id, r.plate, r.model_year) for r in imports.import_vehicles(staged, vehicles, last_id=3).collect()}
    assert got[2] == (None, 4, "GHI-9012", 2021)
    assert got[3][0] == "duplicate_plate"
    assert got[4][0] == "duplicate_plate"
    assert got[5][0] == "invalid_year"
    assert got[6] == (None, 5, "JKL-0001", 2020)
    assert got[7] == (None, 6, "MNO-0002", 1950)
    assert got[8][0] == "invalid_year"
    assert got[9][0] == "missing_field"
    assert got[10] == (None, 7, "PQR-0003", 2019)
    assert got[11][0] == "invalid_year" and got[12][0] == "invalid_year"
    errors = {r.source_row: r.message for r in imports.import_errors(imports.import_vehicles(staged, vehicles, 3)).collect()}
    assert errors[5] == "Linha 5: invalid_year"


def test_workbook_header_check(spark):
    files = spark.createDataFrame(
        [
            ("a.xlsx", dt.datetime(2025, 1, 1), 1, ["Ano", "Placa", "Modelo", "Tipo de veículo", "Próprio ou alugado", "Cidade", "Extra"]),
            ("b.xlsx", dt.datetime(2025, 1, 1), 1, ["Placa", "Modelo", "Tipo de veículo", "Próprio ou alugado"]),
            ("c.xlsx", dt.datetime(2025, 1, 1), 1, ["placa", "Modelo", "Tipo de veículo", "Próprio ou alugado", "Cidade ", "Ano", None]),
            ("d.xlsx", dt.datetime(2025, 1, 1), 1, None),
        ],
        schemas.WORKBOOK_FILES,
    )
    got = {r.source_file: (r.status, r.missing_columns) for r in imports.check_workbooks(files).collect()}
    assert got == {
        "a.xlsx": ("ok", None),
        "b.xlsx": ("missing_columns", "Cidade, Ano"),
        "c.xlsx": ("missing_columns", "Placa, Cidade"),
        "d.xlsx": ("unreadable", None),
    }


def test_load_tables_creates_missing_and_keeps_existing(spark, tmp_path, fleet_tables):
    from fleetlens.sources import tables

    vehicles, _, _ = fleet_tables
    root = str(tmp_path)
    vehicles.write.parquet(f"{root}/vehicles.parquet")
    counts = {r.table_name: r.row_count for r in tables.table_counts(tables.load_tables(spark, root)).collect()}
    assert counts == {"vehicles": 3, "drivers": 0, "evaluations": 0}
    again = {r.table_name: r.row_count for r in tables.table_counts(tables.load_tables(spark, root)).collect()}
    assert again == counts
    assert tables.load_tables(spark, root)["evaluations"].columns == [f.name for f in schemas.EVALUATIONS.fields]


def test_driver_period_scores(fleet_tables, spark):
    vehicles, drivers, evaluations = fleet_tables
    log = spark.createDataFrame(
        [
            (1, dt.datetime(2025, 3, 2, 0, 0), "update", 1, "Bruno", 2),
            (2, dt.datetime(2025, 3, 6, 12, 0), "update", 4, "Bruno", 2),
            (3, dt.datetime(2025, 3, 7, 12, 0), "delete", 4, None, None),
        ],
        schemas.DRIVER_CHANGES,
    )
    rows = {(r.driver_id, r.seq): r for r in changes.driver_period_scores(drivers, vehicles, evaluations, log).collect()}
    # Driver 1: evaluation 1 (5s) before the move, evaluation 2 (3s) after it.
    assert rows[(1, None)].evaluation_count == 1 and rows[(1, None)].mean_score == 5.0
    assert rows[(1, 1)].evaluation_count == 1 and rows[(1, 1)].vehicle_id == 2
    # Driver 4: evaluations 6, 7, 8 before the edit; only evaluation 9 in the period that
    # the delete closes; evaluations 10 and 5 come after the delete and match no period.
    assert rows[(4, None)].evaluation_count == 3
    assert rows[(4, 2)].evaluation_count == 1
    assert rows[(4, 2)].valid_to == dt.datetime(2025, 3, 7, 12, 0)
    assert sum(r.evaluation_count for (d, _), r in rows.items() if d == 4) == 4
