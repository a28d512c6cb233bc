"""Words in evaluation comments and the scores they go with."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions import points
from fleetlens.operators.scoring import mean_of_points
from fleetlens.plans.workspace import materialize

# Starts with a letter or decimal digit and runs on over letters, marks and digits.
_TERM = r"[\p{L}\p{Nd}][\p{L}\p{M}\p{Nd}]*"


@F.pandas_udf(T.StringType())
def _composed(texts: pd.Series) -> pd.Series:
    """Texts in lower case and composed form (NFC), which Spark has no function for."""

    def norm(s):
        if s is None or s.isascii():
            return s if s is None else s.lower()
        return unicodedata.normalize("NFC", unicodedata.normalize("NFC", s).lower())

    return texts.map(norm)


def comment_terms(evaluations: DataFrame) -> DataFrame:
    """Per distinct term in comments: evaluations whose comment contains it, their mean score,
    and how far that lies above or below the mean of all evaluations with a term.

    Most comments are stock phrases, so equal comments are summed up before their text is
    looked at; each text is composed and split once. A comment then gives each of its
    terms once, with the sums of all evaluations that carry it. Terms add up map-side, so
    a word in every comment is one row for each task.
    """
    texts = (
        evaluations.filter(F.col("comment").isNotNull() & (F.col("comment") != ""))
        .select("comment", points().alias("p"))
        .groupBy("comment")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("p").alias("points"))
    )
    terms = texts.select(
        F.array_distinct(F.regexp_extract_all(_composed("comment"), F.lit(f"({_TERM})"))).alias("terms"), "n", "points"
    ).filter(F.size("terms") > 0)
    # The empty term stands for every comment that has one.
    marked = terms.select(F.explode(F.concat(F.array(F.lit("")), F.col("terms"))).alias("term"), "n", "points")
    sums = materialize(
        marked.groupBy("term").agg(
            F.sum("n").cast("long").alias("evaluation_count"), F.sum("points").cast("long").alias("points")
        ),
        "comment-terms",
    )
    mean = mean_of_points("points", "evaluation_count")
    every = sums.filter(F.col("term") == "").select(mean).first()
    return sums.filter(F.col("term") != "").select(
        "term", "evaluation_count", mean.alias("mean_score"), (mean - F.lit(every[0] if every else 0.0)).alias("difference")
    )
