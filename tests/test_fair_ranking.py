"""Driver scores freed from evaluator habits, against a dense solution of the same squares."""

import random

import numpy as np
import pytest

from fleetlens.operators.fair_ranking import fair_driver_ranking
from fleetlens.operators.terms import comment_terms
from fleetlens.schemas import CRITERIA


def _frames(spark, rows):
    """``rows``: driver, evaluator and the first criterion's score; the others are 3."""
    fixed = ", ".join(f"3 AS {c}" for c in CRITERIA[1:])
    evaluations = spark.createDataFrame(rows, f"driver_id long, evaluator string, {CRITERIA[0]} int").selectExpr("*", *fixed.split(", "))
    drivers = spark.createDataFrame([(d,) for d in sorted({r[0] for r in rows if r[0] and r[0] < 100})], "driver_id long")
    return drivers, evaluations


def _dense(rows, penalty):
    rows = [r for r in rows if r[0] and r[0] < 100]
    drivers, evaluators = sorted({r[0] for r in rows}), sorted({r[1] or "" for r in rows})
    a = np.zeros((len(rows), len(drivers) + len(evaluators)))
    for i, (d, e, _) in enumerate(rows):
        a[i, drivers.index(d)] = a[i, len(drivers) + evaluators.index(e or "")] = 1
    y = np.array([(r[2] + 18) / 7 for r in rows])
    x = np.linalg.solve(a.T @ a + penalty * np.eye(a.shape[1]), a.T @ (y - y.mean()))
    return {d: y.mean() + x[i] for i, d in enumerate(drivers)}


@pytest.mark.parametrize("penalty", [1.0, 0.01, 50.0])
def test_equals_the_dense_solution(spark, penalty):
    rng = random.Random(7)
    # Chains of drivers and evaluators, one of whom wrote a third of all rows.
    rows = [(d, rng.choice([None, "Ana", "Ana", f"e{d}", f"e{d + 1}"]), rng.randint(1, 5)) for d in range(1, 40) for _ in range(rng.randint(1, 9))]
    rows += [(None, "Ana", 5), (500, "Ana", 5)]  # no stored driver
    got = {r.driver_id: r for r in fair_driver_ranking(*_frames(spark, rows), penalty).collect()}
    want = _dense(rows, penalty)
    assert got.keys() == want.keys()
    assert max(abs(got[d].adjusted_score - want[d]) for d in want) < 1e-6
    ordered = sorted(got.values(), key=lambda r: (-r.adjusted_score, r.driver_id))
    assert [r.position for r in ordered] == list(range(1, len(want) + 1))


def test_equal_scores_and_new_names_change_nothing(spark):
    rows = [(d, f"e{d % 3}", 5) for d in range(1, 9)]
    mean = 23 / 7
    assert [(r.driver_id, r.adjusted_score) for r in fair_driver_ranking(*_frames(spark, rows)).orderBy("position").collect()] == [
        (d, mean) for d in range(1, 9)
    ]
    rows = [(d, f"e{d * i % 5}", i) for d in range(1, 9) for i in range(1, 6)]
    renamed = [(d, {"e0": "x", "e1": None}.get(e, f"~{e}"), s) for d, e, s in rows]
    before, after = (sorted(fair_driver_ranking(*_frames(spark, r)).collect()) for r in (rows, renamed))
    assert before == after
    drivers, evaluations = _frames(spark, rows)
    assert fair_driver_ranking(drivers, evaluations.limit(0)).count() == 0


def test_terms_of_comments(spark):
    comments = ["Pátio, pátio!", "PÁTIO limpo", "patio\nlimpo 🙂 2x", "🙂 ...", None, "", "e_f", "́x"]
    rows = [(i, c, *[5 if i == 0 else 3] * 7) for i, c in enumerate(comments)]
    evaluations = spark.createDataFrame(rows, "evaluation_id long, comment string, " + ", ".join(f"{c} int" for c in CRITERIA))
    got = {r.term: (r.evaluation_count, r.mean_score, round(r.difference, 9)) for r in comment_terms(evaluations).collect()}
    mean = (5 + 3 * 4) / 5  # the five comments with a term
    assert got == {
        "pátio": (2, 4.0, round(4 - mean, 9)), "limpo": (2, 3.0, round(3 - mean, 9)), "patio": (1, 3.0, round(3 - mean, 9)),
        "2x": (1, 3.0, round(3 - mean, 9)), "e": (1, 3.0, round(3 - mean, 9)), "f": (1, 3.0, round(3 - mean, 9)),
        "x": (1, 3.0, round(3 - mean, 9)),
    }
    assert comment_terms(evaluations.limit(0)).count() == 0
