"""Repair spellings of stored vehicles: types and ownerships as the form has them, one name for
each city."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.schemas import OWNERSHIP_VALUES, VEHICLE_TYPES


def likeness(text: str) -> str:
    """Equal for texts that differ in case, accents and spacing only."""
    letters = (c for c in unicodedata.normalize("NFD", text) if not unicodedata.category(c).startswith("M"))
    return " ".join("".join(letters).casefold().split())


@F.pandas_udf(T.StringType())
def _likeness(texts: pd.Series) -> pd.Series:
    return texts.map(likeness, na_action="ignore")


def _spellings(vehicles: DataFrame, column: str, values: tuple[str, ...] = ()) -> DataFrame:
    """``old, new`` for every stored text of ``column`` that has a better spelling: the form's value
    or, without ``values``, the one stored on most vehicles (of equally many, the first).

    Texts are counted before they are compared, so a city with a third of all vehicles is one row."""
    texts = vehicles.groupBy(F.col(column).alias("old")).agg(F.count(F.lit(1)).alias("n"))
    texts = texts.withColumn("like", _likeness("old"))
    if values:
        form = vehicles.sparkSession.createDataFrame([(likeness(v), v) for v in values], "like string, new string")
    else:
        form = texts.groupBy("like").agg(F.min(F.struct(-F.col("n"), "old"))["old"].alias("new"))
    return texts.join(form, "like").filter(F.col("old") != F.col("new")).select("old", "new")


def repairs(vehicles: DataFrame) -> DataFrame:
    """Every changed value as ``vehicle_id, column, old, new``."""
    found = None
    for column, values in (("vehicle_type", VEHICLE_TYPES), ("ownership", OWNERSHIP_VALUES), ("city", ())):
        stored = vehicles.select("vehicle_id", F.lit(column).alias("column"), F.col(column).alias("old"))
        changed = stored.join(_spellings(vehicles, column, values), "old").select("vehicle_id", "column", "old", "new")
        found = changed if found is None else found.unionByName(changed)
    return found


def repaired(vehicles: DataFrame, changed: DataFrame) -> DataFrame:
    """``vehicles`` with the values of ``repairs``; other columns stay as they are."""
    columns = ["vehicle_type", "ownership", "city"]
    new = changed.groupBy("vehicle_id").agg(
        *[F.max(F.when(F.col("column") == c, F.col("new"))).alias(f"_{c}") for c in columns]
    )
    joined = vehicles.join(new, "vehicle_id", "left")
    return joined.withColumns({c: F.coalesce(f"_{c}", c) for c in columns}).select(*vehicles.columns)
