"""Row numbering that scales: positions 1..n in a total order, globally or per group.

A ``row_number()`` window with no ``partitionBy`` moves every row into one task, and one
partitioned by a hot key (a driver with a tenth of all evaluations, a city with a third
of all drivers) moves that whole group into one task. Instead:

1. range-partition the rows on ``(group keys, order keys)``. The order keys end in a
   unique tie-breaker, so the boundaries can split even the hottest group;
2. sort within each partition and take each row's index in its partition from
   ``monotonically_increasing_id`` (upper bits: partition, lower 33 bits: index);
3. count rows per ``(group, partition)``. That table has at most ``groups + partitions``
   rows. A running sum over the partitions of each group gives every partition's offset;
4. join the offsets back and add the index within the partition.

Range boundaries come from sampling, and the count and the join are separate reads of
the tagged rows. So the tagged rows are written once to the shared checkpoint folder,
and both reads use that copy. The range exchange has an explicit partition count, so
adaptive execution neither coalesces nor splits it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.plans.workspace import materialize

_INDEX_BITS = 33
_INDEX_MASK = (1 << _INDEX_BITS) - 1


def _cols(items: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


# Target size of one range partition. Shuffled rows are about four times their size in
# compressed Parquet.
_TARGET_PARTITION_BYTES = 128 * 1024 * 1024
_SHUFFLE_EXPANSION = 4
# Compressed sizes say little about the memory that sorting takes: short or repetitive rows
# grow tenfold and more. A partition therefore also has about this many rows at most.
_TARGET_PARTITION_ROWS = 1_000_000
# Catalyst gives rows of unknown size exabytes, and multiplies the sizes of joined tables.
# Larger estimates than this are therefore replaced by the size of a written copy.
_LARGEST_ESTIMATE = 1 << 50


def _folder_bytes(spark, path: str) -> int:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hpath).getLength())


def _estimated_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _partition_count(df: DataFrame, num_partitions: int | None, staged_path: str | None) -> int:
    """Range partitions for ``df``: about 128 MB of shuffled rows and a million rows each at
    most, and at least one per core of the cluster so small inputs still use every core. The
    size is measured on the staged copy when there is one, else taken from Catalyst's
    estimate; the rows are counted."""
    if num_partitions:
        return int(num_partitions)
    if staged_path is not None:
        size = _folder_bytes(df.sparkSession, staged_path) * _SHUFFLE_EXPANSION
    else:
        size = _estimated_bytes(df)
    cores = int(df.sparkSession.sparkContext.defaultParallelism)
    return max(1, cores, -(-size // _TARGET_PARTITION_BYTES), -(-df.count() // _TARGET_PARTITION_ROWS))


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    partition_by: Sequence[str] = (),
    name: str = "row_number",
    num_partitions: int | None = None,
    stage_input: bool = False,
) -> DataFrame:
    """Add ``name``: 1..n in ``order_by`` order within each ``partition_by`` group.

    ``order_by`` must make the order total within a group, for example by ending in a
    unique id. Otherwise equal rows are numbered in an arbitrary order. Group keys may be
    NULL; NULL forms a group of its own.

    The range boundaries are sampled in a pass of their own over ``df``. With
    ``stage_input`` the rows are first written to the checkpoint folder, so an expensive
    plan above them (such as an aggregate over all evaluations) runs once, not twice. It
    is meant for inputs much smaller than what produced them. Inputs of unknown size are
    written in any case, to measure them.
    """
    staged_path = None
    if stage_input or (not num_partitions and _estimated_bytes(df) > _LARGEST_ESTIMATE):
        df = materialize(df, "numbering-input")
        staged_path = df.inputFiles()[0].rsplit("/", 1)[0] if df.inputFiles() else None
    groups = list(partition_by)
    order = _cols(order_by)
    parts = _partition_count(df, num_partitions, staged_path)
    cols = df.columns

    ranged = df.repartitionByRange(parts, *[F.col(g) for g in groups], *order).sortWithinPartitions(
        *[F.col(g) for g in groups], *order
    )
    tagged = (
        ranged.withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftright(F.col("_mid"), _INDEX_BITS))
        .withColumn("_idx", F.col("_mid").bitwiseAND(F.lit(_INDEX_MASK)))
        .drop("_mid")
    )
    tagged = materialize(tagged, "numbering")

    per_part = tagged.groupBy(*groups, "_pid").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_idx").alias("_first")
    )
    before = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")

    if groups:
        # At most groups + partitions rows. Adaptive execution broadcasts it when its
        # measured size allows and keeps a shuffle join otherwise.
        keyed = offsets.select(
            *[F.col(g).alias(f"_k{i}") for i, g in enumerate(groups)],
            F.col("_pid").alias("_kpid"),
            "_first",
            "_before",
        )
        cond = [F.col("_pid") == F.col("_kpid")] + [
            F.col(g).eqNullSafe(F.col(f"_k{i}")) for i, g in enumerate(groups)
        ]
        joined = tagged.join(keyed, cond, "inner")
        pos = F.col("_before") + (F.col("_idx") - F.col("_first")) + F.lit(1)
        return joined.select(*cols, pos.cast("long").alias(name))

    # One row per range partition: bounded by the partition count, safe to broadcast.
    joined = tagged.join(F.broadcast(offsets), "_pid", "inner")
    pos = F.col("_before") + F.col("_idx") + F.lit(1)
    return joined.select(*cols, pos.cast("long").alias(name))
