"""Operators without a plain-SQL statement, checked against brute-force Python on the
sample tables; numbering and restart properties."""

import math
import os
import tempfile
import unicodedata

import pytest
from pyspark.sql import functions as F

from fleetlens import jobs
from fleetlens.plans.numbering import number_rows
from fleetlens.plans.storage import committed_versions
from fleetlens.schemas import CRITERIA


@pytest.fixture(scope="module")
def evals(spark, sf001):
    return [r.asDict() for r in spark.read.parquet(os.path.join(sf001, "evaluations.parquet")).collect()]


@pytest.fixture(scope="module")
def drivers(spark, sf001):
    return [r.asDict() for r in spark.read.parquet(os.path.join(sf001, "drivers.parquet")).collect()]


def test_approx_evaluator_count_within_five_percent(spark, sf001, evals):
    exact = {}
    for e in evals:
        m = e["evaluated_at"].date().replace(day=1)
        exact.setdefault(m, set())
        if e["evaluator"] is not None:
            exact[m].add(e["evaluator"])
    got = {r.month: r.evaluator_count for r in jobs.approx_evaluator_count(spark, sf001).collect()}
    assert set(got) == set(exact)
    for m, names in exact.items():
        assert abs(got[m] - len(names)) <= 0.05 * len(names)


def test_quantiles_within_one_percent_rank(spark, sf001, evals, drivers):
    stored = {d["driver_id"] for d in drivers}
    sums = {}
    for e in evals:
        if e["driver_id"] in stored:
            p, n = sums.get(e["driver_id"], (0, 0))
            sums[e["driver_id"]] = (p + sum(e[c] for c in CRITERIA), n + 1)
    means = sorted(p / (7 * n) for p, n in sums.values())
    n = len(means)
    for r in jobs.approx_driver_mean_quantiles(spark, sf001).collect():
        lo = sum(1 for m in means if m < r.mean_score)
        hi = sum(1 for m in means if m <= r.mean_score)
        target = r.quantile * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_heavy_hitters(spark, sf001, evals):
    total = len(evals)
    counts = {}
    for e in evals:
        if e["driver_id"] is not None:
            counts[e["driver_id"]] = counts.get(e["driver_id"], 0) + 1
    got = {r.driver_id: r.evaluation_count for r in jobs.approx_top_evaluated_drivers(spark, sf001).collect()}
    assert {d for d, c in counts.items() if c > 0.011 * total} <= set(got)
    assert not {d for d in got if counts[d] < 0.009 * total}
    assert all(abs(got[d] - counts[d]) <= 0.001 * total for d in got)


def test_sampled_mean_within_bound_and_repeatable(spark, sf001, evals):
    per = [sum(e[c] for c in CRITERIA) / 7 for e in evals]
    mean = sum(per) / len(per)
    s = math.sqrt(sum((x - mean) ** 2 for x in per) / len(per))
    a = jobs.sampled_system_mean(spark, sf001, fraction=0.05, seed=7).collect()[0]
    b = jobs.sampled_system_mean(spark, sf001, fraction=0.05, seed=7).collect()[0]
    assert a == b and a.sample_count > 0
    assert abs(a.mean_score - mean) <= 4 * s / math.sqrt(a.sample_count)


def test_namesakes_match_python(spark, sf001, drivers):
    groups = {}
    for d in drivers:
        key = " ".join(unicodedata.normalize("NFC", d["name"]).casefold().split())
        if key:
            groups.setdefault(key, []).append(d["driver_id"])
    want = {k: sorted(v) for k, v in groups.items() if len(v) >= 2}
    got = {r.name_key: (r.driver_count, list(r.driver_ids)) for r in jobs.namesake_drivers(spark, sf001).collect()}
    assert got == {k: (len(v), v) for k, v in want.items()}


def test_sharing_groups_match_union_find(spark, sf001, drivers):
    changes = [r.asDict() for r in spark.read.parquet(os.path.join(sf001, "driver_changes.parquet")).collect()]
    stored = {d["driver_id"] for d in drivers}
    parent = {d: d for d in stored}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    holder = {}
    links = [(d["driver_id"], d["vehicle_id"]) for d in drivers if d["vehicle_id"] is not None]
    links += [(c["driver_id"], c["vehicle_id"]) for c in changes
              if c["action"] == "update" and c["vehicle_id"] is not None and c["driver_id"] in stored]
    for d, v in links:
        if v in holder:
            a, b = find(d), find(holder[v])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            holder[v] = d
    members = {}
    for d in stored:
        members.setdefault(find(d), []).append(d)
    want = {d: (min(m), len(m)) for m in members.values() for d in m}
    got = {r.driver_id: (r.group_id, r.group_size) for r in jobs.vehicle_sharing_groups(spark, sf001).collect()}
    assert got == want


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_numbering_is_exact_whatever_the_partitioning(spark, parts):
    # Made-up rows: one group holds most rows, ties on the value are broken by id.
    rows = [(i, "hot" if i % 4 else f"g{i % 7}", (i * 37) % 11) for i in range(1, 3001)]
    df = spark.createDataFrame(rows, "id long, grp string, v int").repartition(parts)
    plain = number_rows(df, [F.desc("v"), F.asc("id")], name="pos", num_partitions=parts)
    got = sorted((r.pos, r.id) for r in plain.collect())
    want = sorted(rows, key=lambda r: (-r[2], r[0]))
    assert got == [(i + 1, r[0]) for i, r in enumerate(want)]
    grouped = number_rows(df, [F.desc("v"), F.asc("id")], partition_by=["grp"], name="pos", num_partitions=parts)
    by_group = {}
    for r in sorted(rows, key=lambda r: (-r[2], r[0])):
        by_group.setdefault(r[1], []).append(r[0])
    want_g = {i: k + 1 for ids in by_group.values() for k, i in enumerate(ids)}
    assert {r.id: r.pos for r in grouped.collect()} == want_g


def test_write_jobs_rerun_without_duplicates(spark, sf001):
    out = tempfile.mkdtemp(prefix="fleetlens-rerun-")
    first = sorted(map(tuple, jobs.import_vehicle_workbooks(spark, sf001, out).collect()), key=str)
    again = sorted(map(tuple, jobs.import_vehicle_workbooks(spark, sf001, out).collect()), key=str)
    assert first == again
    added = spark.read.parquet(committed_versions(spark, f"{out}/vehicles_added")[0][1])
    assert added.count() == added.select("vehicle_id").distinct().count() == sum(1 for r in first if r[2] is None)

    out2 = tempfile.mkdtemp(prefix="fleetlens-replay-")
    a = sorted(map(tuple, jobs.apply_driver_changes(spark, sf001, out2).collect()))
    b = sorted(map(tuple, jobs.apply_driver_changes(spark, sf001, out2).collect()))
    assert a == b

    out3 = tempfile.mkdtemp(prefix="fleetlens-merge-")
    c = sorted(map(tuple, jobs.incremental_scorecards(spark, sf001, out3).collect()))
    d = sorted(map(tuple, jobs.incremental_scorecards(spark, sf001, out3).collect()))
    assert c == d

    out4 = tempfile.mkdtemp(prefix="fleetlens-archive-")
    first_archive = sorted(map(tuple, jobs.evaluation_archive(spark, sf001, out4).collect()))
    second_archive = sorted(map(tuple, jobs.evaluation_archive(spark, sf001, out4).collect()))
    assert first_archive == second_archive


def test_stream_resumes_without_double_counting(spark, sf001):
    out = tempfile.mkdtemp(prefix="fleetlens-stream-")
    first = jobs.evaluation_stream_ingest(spark, sf001, out)
    n = first.count()
    again = jobs.evaluation_stream_ingest(spark, sf001, out)
    assert again.count() == n == again.select("seq").distinct().count()
    ids = again.filter("reason IS NULL").select("evaluation_id")
    assert ids.count() == ids.distinct().count()
