"""Every operator that has a SQL statement gives the same rows as that SQL on DuckDB,
on the regular sample tables and on the small tables with nulls, repeated rows and keys."""

import os

import pytest

from fleetlens import jobs
from fleetlens.operators import sql_text
from tests.compare import assert_same, duck

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def scale_root(request):
    root = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if not os.path.isdir(root):
        pytest.skip(f"no tables at {root}")
    return root


@pytest.mark.parametrize("name", sql_text.available())
def test_operator_matches_sql(spark, scale_root, name):
    job = getattr(jobs, name)
    assert_same(job(spark, scale_root), duck(scale_root), sql_text.statement(name))
