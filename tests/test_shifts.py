"""Splits of short made-up sequences, worked out by hand, and of random ones by trying every split."""

import datetime as dt
import random

import pytest

from fleetlens import schemas
from fleetlens.operators.shifts import performance_shifts

START = dt.datetime(2025, 1, 1)


def _tables(spark, sequences):
    """Each driver's scores in order; all seven criteria of an evaluation are the same."""
    rows, drivers = [], []
    for driver, scores in sequences.items():
        drivers.append((driver, f"driver {driver}", None, START.date()))
        for i, score in enumerate(scores):
            rows.append((1000 * driver + i, driver, *[score] * 7, "", "x", START + dt.timedelta(days=i // 2)))
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(drivers, schemas.DRIVERS), spark.createDataFrame(rows, schemas.EVALUATIONS)


def test_splits_by_hand(spark):
    drivers, evaluations = _tables(
        spark,
        {
            1: [2] * 6 + [4] * 5,  # one clean step
            2: [3] * 20,  # no change
            3: [1] * 4 + [5] * 5,  # too few for two sides
            4: [1] * 2 + [5] * 10,  # the step lies too near the start
            5: [1] * 5 + [3] * 5 + [1] * 5,  # both steps are equal, the earlier counts
        },
    )
    orphans = evaluations.filter("driver_id = 1").selectExpr("* except (driver_id)", "99L as driver_id")
    found = performance_shifts(drivers, evaluations.unionByName(orphans)).collect()
    found = {r.driver_id: tuple(r)[1:] for r in found}
    assert sorted(found) == [1, 4, 5]
    assert found[1] == (1006, START + dt.timedelta(days=3), 6, 5, 2.0, 4.0, pytest.approx(1.0))
    assert found[4][:1] + found[4][2:6] == (4005, 5, 7, pytest.approx(3.4), 5.0)
    assert found[5][:1] + found[5][2:6] == (5005, 5, 10, 1.0, 2.0)
    assert performance_shifts(drivers, evaluations.limit(0)).count() == 0


def test_chunks_equal_trying_every_split(spark):
    rng = random.Random(4)
    sequences = {d: [rng.choice([1, 2, 3, 4, 5]) for _ in range(rng.randrange(5, 60))] for d in range(1, 25)}
    want = {}
    for driver, scores in sequences.items():
        n, gains = len(scores), {}
        for i in range(5, n - 4):
            apart = sum(scores[i:]) / (n - i) - sum(scores[:i]) / i
            gains[i] = i * (n - i) / n * apart * apart
        if gains and max(gains.values()) > 1e-12:
            want[driver] = min(i for i, gain in gains.items() if gain >= (1 - 1e-9) * max(gains.values()))
    shifts = performance_shifts(*_tables(spark, sequences), chunk_rows=7)
    assert {r.driver_id: r.before_count for r in shifts.collect()} == want
