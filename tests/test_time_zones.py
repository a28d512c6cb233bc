"""Zone-less timestamps give the same answers whatever the session time zone, including
across daylight saving changes."""

import pytest

from fleetlens import jobs

TIME_QUERIES = [
    "overdue_drivers",
    "ranking_as_of",
    "evaluation_gaps",
    "first_evaluation_latency",
    "monthly_evaluation_trend",
    "recent_evaluations",
    "duplicate_evaluations",
    "windowed_evaluation_counts",
]


@pytest.mark.parametrize("name", TIME_QUERIES)
def test_same_result_in_any_session_zone(spark, sf001, name):
    job = getattr(jobs, name)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = job(spark, sf001).collect()
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        local = job(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert sorted(map(tuple, utc), key=repr) == sorted(map(tuple, local), key=repr)


def test_hour_start_and_literals_ignore_daylight_saving(spark):
    import datetime as dt

    from fleetlens.functions import hour_start, ntz_literal

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        # 2018-11-04 00:00 does not exist on the clocks of this zone (the hour is skipped).
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        row = spark.createDataFrame([(dt.datetime(2018, 11, 4, 0, 30),)], "t timestamp_ntz").select(
            hour_start("t").alias("h"), ntz_literal("2026-07-01 00:00:00").alias("c"), ntz_literal(dt.datetime(2026, 7, 1)).alias("d")
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.h == dt.datetime(2018, 11, 4, 0, 0)
    assert row.c == row.d == dt.datetime(2026, 7, 1, 0, 0)
