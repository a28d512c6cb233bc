"""The evaluation cube against a plain count, with ids that are missing, unknown or stored twice."""

from collections import defaultdict
from datetime import date, datetime
from itertools import product

from fleetlens.operators.scoring import evaluation_cube
from fleetlens.schemas import CRITERIA

FIELDS = ["month", "city", "vehicle_type", "ownership"]
VEHICLES = [(1, "Recife", "van", "own"), (2, "Recife", "truck", None), (3, "Natal", "van", "own"), (3, "Natal", "bus", "own")]
DRIVERS = [(1, 1), (2, 1), (3, 2), (3, 3), (4, None), (5, 9), (6, 1), (6, 1), (None, 2)]
EVALUATIONS = [
    (driver, when, 1 + (driver or 0) % 5)
    for driver in [1, 1, 2, 3, 4, 5, 6, 7, None]
    for when in [datetime(2025, 1, 5), datetime(2025, 1, 9), datetime(2025, 3, 1), None][: 2 + (driver or 0) % 3]
]


def _counted():
    rows = []
    for driver, when, score in EVALUATIONS:
        for _, vehicle in [d for d in DRIVERS if d[0] == driver and driver is not None] or [(None, None)]:
            for _, *place in [v for v in VEHICLES if v[0] == vehicle] or [(None, None, None, None)]:
                rows.append((driver, score, (when and date(when.year, when.month, 1), *place)))
    cells = defaultdict(list)
    for (driver, score, values), chosen in product(rows, product([True, False], repeat=4)):
        level = ",".join(f for f, c in zip(FIELDS, chosen) if c)
        cells[level, *(v if c else None for v, c in zip(values, chosen))].append((driver, score))
    return {k: (len(v), len({d for d, _ in v} - {None}), sum(s for _, s in v) / len(v)) for k, v in cells.items()}


def test_counts_each_driver_once_in_every_selection(spark):
    evaluations = spark.createDataFrame(EVALUATIONS, "driver_id long, evaluated_at timestamp, score int")
    drivers = spark.createDataFrame(DRIVERS, "driver_id long, vehicle_id long")
    vehicles = spark.createDataFrame(VEHICLES, "vehicle_id long, city string, vehicle_type string, ownership string")
    evaluations = evaluations.selectExpr("driver_id", "evaluated_at", *[f"score AS {c}" for c in CRITERIA])
    got = evaluation_cube(evaluations, drivers, vehicles).collect()
    expected = _counted()
    assert len(got) == len(expected)
    for r in got:
        count, driver_count, mean = expected[r.level, r.month, r.city, r.vehicle_type, r.ownership]
        assert (r.evaluation_count, r.driver_count) == (count, driver_count)
        assert abs(r.mean_score - mean) < 1e-9
    assert evaluation_cube(evaluations.limit(0), drivers, vehicles).count() == 0
