"""Ordered per-group windows whose partitions stay bounded when one group is huge.

``Window.partitionBy(driver_id)`` puts a driver with a tenth of all evaluations into one
task. Here each group's rows get a 1..n ordinal first (``number_rows``, itself skew-safe).
The rows are then cut into chunks of ``chunk_rows`` consecutive ordinals. Each chunk also
receives copies of the ``lookback`` rows just before it ("halo" rows), so a frame that
reaches back at most ``lookback`` rows sees exactly what an unchunked window would see.
Windows then run per ``(group, chunk)``; halo rows are dropped afterwards.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetlens.plans.numbering import number_rows

DEFAULT_CHUNK_ROWS = 100_000


def chunked_window(
    df: DataFrame,
    group: Sequence[str],
    order_by: Sequence[Column | str],
    lookback: int,
    columns: Callable[[WindowSpec], dict[str, Column]],
    ordinal: str = "_ordinal",
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Add the window columns returned by ``columns(spec)``.

    ``spec`` orders each group by ``order_by``; frames on it must look back at most
    ``lookback`` rows and never forward. ``order_by`` must be total within a group.
    """
    chunk_rows = max(int(chunk_rows), 4 * max(lookback, 1))
    numbered = number_rows(df, order_by, partition_by=group, name=ordinal)
    chunk = F.floor((F.col(ordinal) - 1) / F.lit(chunk_rows)).cast("long")
    pos_in_chunk = (F.col(ordinal) - 1) % F.lit(chunk_rows)
    base = numbered.withColumn("_chunk", chunk).withColumn("_halo", F.lit(False))
    halo = (
        numbered.filter(pos_in_chunk >= F.lit(chunk_rows - lookback))
        .withColumn("_chunk", chunk + F.lit(1))
        .withColumn("_halo", F.lit(True))
    )
    both = base.unionByName(halo) if lookback > 0 else base
    spec = Window.partitionBy(*group, "_chunk").orderBy(F.col(ordinal))
    out = both
    for name, expr in columns(spec).items():
        out = out.withColumn(name, expr)
    return out.filter(~F.col("_halo")).drop("_chunk", "_halo")
