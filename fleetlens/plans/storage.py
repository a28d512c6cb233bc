"""Restart-safe writes that never delete.

A job stopped half way may be run again. Each output goes to a new attempt folder below
its fixed location (``<path>/attempt-<time>-<id>``), in ``errorifexists`` mode, and counts
once Spark has committed it (``_SUCCESS``). A rerun reuses a committed attempt instead
of writing again, so ids assigned in a committed step are the ids every later step and
rerun sees. An attempt left half-written by a stopped run is ignored, never removed:
nothing here deletes files, whether made in an earlier run or passed in by a caller.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_ATTEMPT = "attempt-"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def file_states(spark: SparkSession, paths: list[str]) -> list[tuple[str, int, int]]:
    """Path, size and modification time of each file."""
    found = []
    for path in paths:
        fs, hpath = _fs(spark, path)
        status = fs.getFileStatus(hpath)
        found.append((path, status.getLen(), status.getModificationTime()))
    return found


def children(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below ``path`` (empty when it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def committed(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` itself holds a committed Spark output."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def committed_attempt(spark: SparkSession, path: str) -> str | None:
    """The committed attempt folder below ``path``, or None."""
    base = path.rstrip("/")
    for name in children(spark, base):
        if name.startswith(_ATTEMPT) and committed(spark, f"{base}/{name}"):
            return f"{base}/{name}"
    return None


def latest_attempt(spark: SparkSession, path: str) -> str | None:
    """The newest committed attempt below ``path`` (for outputs that a rerun supersedes)."""
    base = path.rstrip("/")
    for name in reversed(children(spark, base)):
        if name.startswith(_ATTEMPT) and committed(spark, f"{base}/{name}"):
            return f"{base}/{name}"
    return None


def new_attempt(path: str) -> str:
    return f"{path.rstrip('/')}/{_ATTEMPT}{time.time_ns():020d}-{uuid.uuid4().hex}"


def write_once(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` below ``path`` unless a committed attempt is there already; read back
    the committed rows."""
    spark = df.sparkSession
    target = committed_attempt(spark, path)
    if target is None:
        target = new_attempt(path)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
    return read_back(spark, target, df.schema)


def read_back(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def committed_versions(spark: SparkSession, path: str) -> list[tuple[str, str]]:
    """``(version name, committed attempt)`` for every version folder below ``path`` that
    has a committed attempt, in name order."""
    base = path.rstrip("/")
    out = []
    for name in children(spark, base):
        attempt = committed_attempt(spark, f"{base}/{name}")
        if attempt is not None:
            out.append((name, attempt))
    return out


def version_name(n: int) -> str:
    """Zero-padded so that name order is numeric order."""
    return f"{int(n):020d}"
