"""Evaluation submissions as a stream.

The source is a folder of Parquet files read with ``readStream`` and its declared schema.
Every micro-batch goes through ``foreachBatch``:

* each ``seq`` passes once, however late a copy comes. The seqs seen are kept in Spark's
  keyed state (on disk, saved as changes), so a batch costs what it brings, not what came before;
* its outputs are written once to folders named by the batch's epoch; a replayed epoch
  (after a failure) finds its committed output and adds no copies;
* values carried across epochs (the next free evaluation id) are read from earlier
  epochs only, so a replay computes the same result;
* aggregates are stored as per-epoch partials (counts and sums) that merge by
  addition, so the current result is the sum over committed epochs.

The streaming checkpoint lives in the output folder, so a restarted query resumes after
the last committed epoch; no seq is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetlens.functions import hour_start, ntz_literal, points, scores_in_domain
from fleetlens.operators.changes import classify_evaluation_submissions
from fleetlens.operators.scoring import driver_totals, mean_of_points
from fleetlens.plans.numbering import number_rows
from fleetlens.plans.storage import children, committed_attempt, committed_versions, is_folder, version_name, write_once
from fleetlens.schemas import CRITERIA, EVALUATION_SUBMISSIONS

PROGRESS = T.StructType([T.StructField("accepted", T.LongType())])
CLOCK = T.StructType([T.StructField("until", T.TimestampNTZType())])
CLASSIFIED = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("evaluation_id", T.LongType()),
        T.StructField("driver_id", T.LongType()),
        T.StructField("points", T.IntegerType()),
        T.StructField("evaluator", T.StringType()),
        T.StructField("evaluated_at", T.TimestampNTZType()),
    ]
    + [T.StructField(c, T.IntegerType()) for c in CRITERIA]
    + [T.StructField("comment", T.StringType())]
)
DRIVER_PARTIAL = T.StructType(
    [
        T.StructField("driver_id", T.LongType()),
        T.StructField("evaluation_count", T.LongType()),
        T.StructField("points_sum", T.LongType()),
    ]
)
WINDOW_PARTIAL = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("submission_count", T.LongType()),
        T.StructField("late_count", T.LongType()),
        T.StructField("points_sum", T.LongType()),
        T.StructField("valid_count", T.LongType()),
    ]
)


def read_submission_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of evaluation submissions from the Parquet files in ``folder``, as delivered."""
    reader = spark.readStream.schema(EVALUATION_SUBMISSIONS).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_submission_table(spark: SparkSession, path: str) -> DataFrame:
    """The same stream from a table at ``path``, either a folder of files or one file."""
    if is_folder(spark, path):
        return read_submission_stream(spark, path)
    folder, _, name = path.rpartition("/")
    return read_submission_stream(spark, folder, name)


def _read_epochs(spark: SparkSession, path: str, schema) -> DataFrame:
    """What all committed epochs wrote below ``path``."""
    paths = [attempt for _, attempt in committed_versions(spark, path)]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def _write_epoch(df: DataFrame, path: str, epoch: int) -> DataFrame:
    return write_once(df, f"{path}/{version_name(epoch)}")


def _previous_epoch(spark: SparkSession, path: str, schema, epoch: int) -> DataFrame:
    """What the last epoch before ``epoch`` wrote below ``path``; no rows for the first one."""
    for name in reversed(children(spark, path)):
        attempt = committed_attempt(spark, f"{path}/{name}") if int(name) < epoch else None
        if attempt is not None:
            return spark.read.schema(schema).parquet(attempt)
    return spark.createDataFrame([], schema)


_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _run(stream: DataFrame, handle, out: str, available_now: bool) -> StreamingQuery:
    """Start a query whose batches hold each ``seq`` once. There is no time limit: a copy is dropped
    however late it comes, and a first delivery counts however late it is."""
    writer = stream.dropDuplicates(["seq"]).writeStream.foreachBatch(handle)
    writer = writer.option("checkpointLocation", f"{out}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    conf = stream.sparkSession.conf
    # A query keeps the settings it starts with; the session gets its own back.
    before = {key: conf.get(key, None) for key in _STATE_SETTINGS}
    for key, value in _STATE_SETTINGS.items():
        conf.set(key, value)
    try:
        return writer.start()
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)


# --- ingest ------------------------------------------------------------------------


def start_evaluation_ingest(
    stream: DataFrame, drivers: DataFrame, stored_max_id: int, out: str, available_now: bool = True
) -> StreamingQuery:
    """Validate each micro-batch like ``record_evaluations``; append accepted rows (with
    ids above every id given before) to ``out/evaluations_added`` and write every
    classified row to ``out/classified``."""

    def handle(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        earlier = _previous_epoch(spark, f"{out}/progress", PROGRESS, epoch).first()
        used = earlier["accepted"] if earlier else 0
        marked = classify_evaluation_submissions(drivers, batch)
        accepted = number_rows(marked.filter(F.col("reason").isNull()), ["seq"], name="_rank").withColumn(
            "evaluation_id", F.col("_rank") + F.lit(stored_max_id + used)
        ).drop("_rank")
        rejected = marked.filter(F.col("reason").isNotNull()).withColumn("evaluation_id", F.lit(None).cast("long"))
        ok = F.col("reason").isNull()
        classified = accepted.unionByName(rejected).select(
            "seq",
            "reason",
            "evaluation_id",
            "driver_id",
            F.when(ok, points()).alias("points"),
            "evaluator",
            F.when(ok, F.col("submitted_at")).alias("evaluated_at"),
            *CRITERIA,
            "comment",
        )
        written = _write_epoch(classified, f"{out}/classified", epoch)
        _write_epoch(
            written.filter(F.col("reason").isNull()).select(
                "evaluation_id", "driver_id", *CRITERIA, "comment", "evaluator", "evaluated_at"
            ),
            f"{out}/evaluations_added",
            epoch,
        )
        count = written.filter(F.col("reason").isNull()).count()
        _write_epoch(spark.createDataFrame([(used + count,)], PROGRESS), f"{out}/progress", epoch)

    return _run(stream, handle, out, available_now)


def ingested(spark: SparkSession, out: str) -> DataFrame:
    """Every classified submission written by the ingest so far."""
    return _read_epochs(spark, f"{out}/classified", CLASSIFIED).select(
        "seq", "reason", "evaluation_id", "driver_id", "points", "evaluator", "evaluated_at"
    )


# --- live ranking ------------------------------------------------------------------


def start_live_ranking(stream: DataFrame, drivers: DataFrame, out: str, available_now: bool = True) -> StreamingQuery:
    """Per micro-batch, per-driver count and points of counted submissions, stored as
    partials under ``out/partials``."""

    def handle(batch: DataFrame, epoch: int) -> None:
        partial = (
            batch.filter(scores_in_domain())
            .groupBy("driver_id")
            .agg(F.count(F.lit(1)).alias("evaluation_count"), F.sum(points()).cast("long").alias("points_sum"))
            .join(drivers.select("driver_id"), "driver_id", "left_semi")
        )
        _write_epoch(partial, f"{out}/partials", epoch)

    return _run(stream, handle, out, available_now)


def live_ranking(spark: SparkSession, drivers: DataFrame, evaluations: DataFrame, out: str) -> DataFrame:
    """Current ranking: stored totals plus every committed partial."""
    stored = driver_totals(evaluations).join(drivers.select("driver_id"), "driver_id", "left_semi")
    merged = stored.select("driver_id", "evaluation_count", "points_sum").unionByName(
        _read_epochs(spark, f"{out}/partials", DRIVER_PARTIAL)
    )
    totals = merged.groupBy("driver_id").agg(
        F.sum("evaluation_count").alias("evaluation_count"), F.sum("points_sum").alias("points_sum")
    ).withColumn("mean_score", mean_of_points("points_sum", "evaluation_count"))
    ranked = number_rows(totals, [F.desc("mean_score"), F.asc("driver_id")], name="position", stage_input=True)
    return ranked.select("position", "driver_id", "mean_score", F.col("evaluation_count").cast("long"))


# --- hourly windows ----------------------------------------------------------------


def start_windowed_counts(stream: DataFrame, out: str, lateness: str = "1 hour", available_now: bool = True) -> StreamingQuery:
    """Per micro-batch and hour of submission: on-time and late counts and the on-time
    valid score sums, stored as partials. A submission is late when it was received more
    than ``lateness`` after its window closed.

    Each batch also writes the on-time figures of the windows that it closes to ``out/closed``:
    those whose limit lies before the latest receiving time so far. Batches must come in
    receiving order for these to be final. A late arrival can only add a row of zeros. Windows
    still open are handed on in ``out/open``.
    """
    limit = F.col("window_start") + F.expr("INTERVAL 1 HOUR") + F.expr(f"INTERVAL {lateness}")

    def handle(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        rows = batch.withColumn("window_start", hour_start("submitted_at"))
        late = F.col("received_at") > limit
        valid_on_time = ~late & scores_in_domain()
        partial = rows.groupBy("window_start").agg(
            F.count_if(~late).cast("long").alias("submission_count"),
            F.count_if(late).cast("long").alias("late_count"),
            F.sum(F.when(valid_on_time, points())).cast("long").alias("points_sum"),
            F.count_if(valid_on_time).cast("long").alias("valid_count"),
            F.max("received_at").alias("received_until"),
        )
        partial = _write_epoch(partial, f"{out}/partials", epoch)
        received = partial.agg(F.max("received_until").alias("until")).unionByName(
            _previous_epoch(spark, f"{out}/clock", CLOCK, epoch)
        )
        until = _write_epoch(received.agg(F.max("until").alias("until")), f"{out}/clock", epoch).first()["until"]
        on_time = ["window_start", "submission_count", "points_sum", "valid_count"]
        waiting = (
            partial.select(*on_time)
            .unionByName(_previous_epoch(spark, f"{out}/open", WINDOW_PARTIAL, epoch).select(*on_time))
            .groupBy("window_start")
            .agg(*[F.sum(c).cast("long").alias(c) for c in on_time[1:]])
        )
        closed = limit < ntz_literal(until) if until else F.lit(False)
        _write_epoch(waiting.filter(closed), f"{out}/closed", epoch)
        _write_epoch(waiting.filter(~closed), f"{out}/open", epoch)

    return _run(stream, handle, out, available_now)


def windowed_counts(spark: SparkSession, out: str) -> DataFrame:
    """Merged hourly counts over every committed partial."""
    parts = _read_epochs(spark, f"{out}/partials", WINDOW_PARTIAL)
    merged = parts.groupBy("window_start").agg(
        F.sum("submission_count").cast("long").alias("submission_count"),
        F.sum("late_count").cast("long").alias("late_count"),
        F.sum("points_sum").alias("_p"),
        F.sum("valid_count").alias("_n"),
    )
    return merged.select(
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "submission_count",
        "late_count",
        F.when(F.col("_n") > 0, mean_of_points("_p", "_n")).alias("mean_score"),
    )


def closed_window_counts(spark: SparkSession, out: str) -> DataFrame:
    """The on-time figures of the closed windows, each as the batch that closed it wrote them.
    Very late arrivals change none of them; they add to ``late_count`` in ``windowed_counts``."""
    sums = [F.sum(c).cast("long").alias(c) for c in ("submission_count", "points_sum", "valid_count")]
    closed = _read_epochs(spark, f"{out}/closed", WINDOW_PARTIAL).groupBy("window_start").agg(*sums)
    return closed.select(
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "submission_count",
        F.when(F.col("valid_count") > 0, mean_of_points("points_sum", "valid_count")).alias("mean_score"),
    )
