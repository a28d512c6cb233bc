"""Jobs run again in the same output folder: a rerun changes nothing, new input is taken in."""

import io
import os
import tempfile
import zipfile

from pyspark.sql import functions as F

from fleetlens import jobs
from fleetlens.operators.scoring import correlation_of_sums
from fleetlens.sources.tables import read_table
from fleetlens.sources.workbooks import parse_workbook


def _root(sf001, **tables):
    """A folder with the sample tables, some replaced."""
    root = tempfile.mkdtemp(prefix="fleetlens-root-")
    for name in os.listdir(sf001):
        if name.removesuffix(".parquet") not in tables:
            os.symlink(f"{sf001}/{name}", f"{root}/{name}")
    for name, df in tables.items():
        df.write.parquet(f"{root}/{name}.parquet")
    return root


def test_second_batch_continues_the_first(spark, sf001):
    out = tempfile.mkdtemp(prefix="fleetlens-out-")
    subs = read_table(spark, sf001, "vehicle_submissions")
    first = jobs.register_vehicles(spark, _root(sf001, vehicle_submissions=subs.filter("seq % 2 = 0")), out).collect()
    # The second batch also repeats the first one's plates.
    second_root = _root(sf001, vehicle_submissions=subs.withColumn("seq", F.col("seq") + 10**6))
    second = jobs.register_vehicles(spark, second_root, out).collect()
    ids = [{r.vehicle_id for r in rows if r.reason is None} for rows in (first, second)]
    plates = [{r.plate for r in rows if r.reason is None} for rows in (first, second)]
    assert ids[0] and ids[1] and max(ids[0]) < min(ids[1])
    assert not plates[0] & plates[1]
    now = jobs.current_table(spark, second_root, "vehicles", out)
    assert now.count() == read_table(spark, sf001, "vehicles").count() + len(ids[0]) + len(ids[1])


def test_scorecards_after_an_idle_rerun(spark, sf001):
    out = tempfile.mkdtemp(prefix="fleetlens-out-")
    subs = read_table(spark, sf001, "evaluation_submissions")
    some = _root(sf001, evaluation_submissions=subs.filter("seq % 2 = 0"))
    for root in (some, some):
        jobs.incremental_scorecards(spark, root, out)
    got = jobs.incremental_scorecards(spark, sf001, out)
    want = jobs.incremental_scorecards(spark, sf001)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_correlation_of_a_trillion_evaluations(spark):
    n = 10**12
    sums = [("a", "b", n, 3 * n, 3 * n, 11 * n, 11 * n, 10 * n)]
    df = spark.createDataFrame(sums, "criterion_a string, criterion_b string, n long, sa long, sb long, qa long, qb long, pab long")
    assert abs(correlation_of_sums(df).first().correlation - 0.5) < 1e-12


def test_workbook_without_positions():
    main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as book:
        book.writestr("xl/workbook.xml", f'<workbook {main} xmlns:r="{rel}"><sheets><sheet r:id="a"/></sheets></workbook>')
        book.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="a" Target="worksheets/one.xml"/></Relationships>',
        )
        book.writestr(
            "xl/worksheets/one.xml",
            f"<worksheet {main}><sheetData><row><c><v>1</v></c><c/><c><v>3</v></c></row><row><c><v>4</v></c></row></sheetData></worksheet>",
        )
    assert parse_workbook(content.getvalue()) == [(1, {0: "1", 2: "3"}), (2, {0: "4"})]
