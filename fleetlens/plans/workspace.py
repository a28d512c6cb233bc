"""Shared folders for job output and for cutting long lineages.

Jobs that write (imports, archives, change replays, streams) need a location every
executor can reach. The cluster names one in ``spark.checkpoint.dir``; a job that is not
given an explicit output location writes a fresh run folder below it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster, as configured for this session."""
    root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and spark.sparkContext.master.startswith("local["):
        # One process: a folder of this machine is shared by all tasks.
        configured = tempfile.mkdtemp(prefix="fleetlens-")
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for the session "
            "or pass an explicit output location"
        )
    # Registering the folder makes Spark create its own unique folder below it, which
    # every later call then reuses.
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/fleetlens/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet to a new run folder in the shared checkpoint folder and read
    it back.

    Downstream plans then start from fixed files: lineage is cut, a lost executor costs
    only a re-read, and values computed while writing (such as partition-dependent ids)
    are the same for every later use.
    """
    path = run_folder(df.sparkSession, job)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
