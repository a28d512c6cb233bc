"""Prepare a corpus for training: from raw documents to packed token sequences.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame. Its result is written as
Parquet and read again as the next stage's ``docs``. All but the last keep the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.llm.decontamination import remove_contaminated
from fleetlens.llm.line_runs import delete_repeated_runs
from fleetlens.llm.near_duplicates import keep_one_of_each_group
from fleetlens.llm.packing import pack_documents
from fleetlens.llm.quality import keep_good_documents
from fleetlens.llm.tables import read_corpus
from fleetlens.plans.workspace import materialize


def quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good_documents(docs)


def repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without later copies of repeated runs of lines."""
    return delete_repeated_runs(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return keep_one_of_each_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that don't hold benchmark passages."""
    return remove_contaminated(docs, read_corpus(spark, root, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents' token ids, packed into sequences."""
    return pack_documents(docs, with_ids=True)


STAGES = [
    ("quality", quality),
    ("repeated lines", repeated_lines),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages, from ``<root>/documents.parquet`` on."""
    docs = read_corpus(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), f"corpus-{name.replace(' ', '-')}")
    return docs
