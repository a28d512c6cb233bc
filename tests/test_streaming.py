"""Streaming ingest over several micro-batches and a restart: every seq is handled once,
reasons match the batch job, and accepted ids are distinct and above the stored maximum."""

import os
import tempfile

from pyspark.sql import functions as F

from fleetlens.operators import changes, imports
from fleetlens.sources.tables import read_table
from fleetlens.streaming import evaluations as streams


def test_ingest_over_batches_and_restart(spark, sf001):
    subs = read_table(spark, sf001, "evaluation_submissions")
    drivers = read_table(spark, sf001, "drivers")
    stored = read_table(spark, sf001, "evaluations")
    top = imports.max_id(stored, "evaluation_id")
    source = tempfile.mkdtemp(prefix="fleetlens-source-")
    out = tempfile.mkdtemp(prefix="fleetlens-ingest-")
    # Deliveries arrive as files in receiving order; copies of a seq share a file.
    late = F.col("received_at") > F.lit("2025-06-01 00:00:00").cast("timestamp_ntz")
    subs.filter(~late).repartitionByRange(2, "received_at").write.parquet(source, mode="append")
    first = streams.read_submission_stream(spark, source, max_files_per_trigger=1)
    streams.start_evaluation_ingest(first, drivers, top, out).awaitTermination()
    # The rest arrives later; the same output folder resumes where the first run stopped.
    subs.filter(late).write.parquet(source, mode="append")
    again = streams.read_submission_stream(spark, source, max_files_per_trigger=1)
    streams.start_evaluation_ingest(again, drivers, top, out).awaitTermination()

    got = streams.ingested(spark, out)
    assert got.count() == got.select("seq").distinct().count() == subs.select("seq").distinct().count()
    want = changes.record_evaluations(drivers, stored, subs)
    assert got.select("seq", "reason").exceptAll(want.select("seq", "reason")).count() == 0
    ids = got.filter(F.col("reason").isNull()).select("evaluation_id")
    assert ids.count() == ids.distinct().count() == want.filter(F.col("reason").isNull()).count()
    assert ids.agg(F.min("evaluation_id")).first()[0] > top
    assert len(os.listdir(f"{out}/classified")) >= 3


def _batches(spark, sf001, *filters):
    """A folder table that grows by one delivery at a time."""
    subs = read_table(spark, sf001, "evaluation_submissions").dropDuplicates(["seq"])
    folder = f"{tempfile.mkdtemp(prefix='fleetlens-source-')}/evaluation_submissions.parquet"
    for condition in filters:
        subs.filter(condition).coalesce(1).write.parquet(folder, mode="append")
        yield folder, subs


def test_each_seq_counts_once_however_late(spark, sf001):
    drivers = read_table(spark, sf001, "drivers")
    out = tempfile.mkdtemp(prefix="fleetlens-live-")
    # The newest rows come first, the rest weeks late, and some come again.
    for folder, subs in _batches(spark, sf001, "seq % 3 = 0 and seq > 50", "seq % 3 > 0 or seq <= 50", "seq % 5 = 0"):
        streams.start_windowed_counts(streams.read_submission_table(spark, folder), out).awaitTermination()
        streams.start_live_ranking(streams.read_submission_table(spark, folder), drivers, f"{out}/live").awaitTermination()
    counts = streams.windowed_counts(spark, out).agg(F.sum(F.col("submission_count") + F.col("late_count"))).first()[0]
    assert counts == subs.count()
    streamed = streams.live_ranking(spark, drivers, read_table(spark, sf001, "evaluations").limit(0), f"{out}/live")
    accepted = changes.record_evaluations(drivers, read_table(spark, sf001, "evaluations"), subs).filter("reason is null")
    assert streamed.agg(F.sum("evaluation_count")).first()[0] == accepted.count()


def test_windows_close_in_a_later_batch(spark, sf001):
    out = tempfile.mkdtemp(prefix="fleetlens-windows-")
    early = F.col("received_at") < F.lit("2025-01-01 00:00:00").cast("timestamp_ntz")
    open_windows = None
    for folder, _ in _batches(spark, sf001, early, ~early):
        streams.start_windowed_counts(streams.read_submission_table(spark, folder), out).awaitTermination()
        closed = streams.closed_window_counts(spark, out)
        if open_windows is None:
            open_windows = streams.windowed_counts(spark, out).join(closed, "window_start", "left_anti").select("window_start").collect()
    assert open_windows
    found = {r.window_start for r in closed.collect()}
    assert {r.window_start for r in open_windows} <= found


def test_each_window_closes_once_with_its_final_figures(spark, sf001):
    out = tempfile.mkdtemp(prefix="fleetlens-windows-")

    def received(start, end):
        return F.col("received_at").between(F.lit(start).cast("timestamp_ntz"), F.lit(f"{end} 23:59:59.999999").cast("timestamp_ntz"))

    steps = [received("2000-01-01", "2024-06-30"), received("2024-07-01", "2025-06-30"), received("2025-07-01", "2099-01-01")]
    for folder, subs in _batches(spark, sf001, *steps):
        streams.start_windowed_counts(streams.read_submission_table(spark, folder), out).awaitTermination()
    final = {r.window_start: (r.submission_count, r.mean_score) for r in streams.windowed_counts(spark, out).collect()}
    closed = [(r.window_start, (r.submission_count, r.mean_score)) for r in streams.closed_window_counts(spark, out).collect()]
    assert len(closed) == len(dict(closed)) > 100
    assert all(final[start] == figures for start, figures in closed)
