"""Benchmark decontamination: find, and remove, benchmark passages in training documents.

Texts are compared by their lower-case words of letters and digits. Every run of
``WINDOW`` words of a benchmark item is a window; a shorter item is one window. The windows
go to all tasks as a hash table, in blocks of bounded size: a larger benchmark takes further
passes over the documents. A document's windows look up their hash there, and a match
counts only if its words are equal too.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.tables import read_corpus, whole_row
from fleetlens.plans.workspace import materialize

WINDOW = 13
#: Benchmark text that one pass holds in memory.
BLOCK_BYTES = 16 << 20
_WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
_SEPARATORS = bytes(32 if c <= 0x2F or 0x3A <= c <= 0x60 or 0x7B <= c <= 0x7F else c for c in range(256))
_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
_STEP = 0x9E3779B97F4A7C15


def words(text: str | None) -> list[bytes]:
    """Lower-case (A-Z only) words as UTF-8."""
    return (text or "").encode(errors="surrogatepass").lower().translate(_SEPARATORS).split()


class WindowIndex:
    """Hash table of the word windows of some benchmark items."""

    def __init__(self, items: list[tuple[str | None, str]]):
        self.vocabulary: dict[bytes, int] = {}
        windows: dict[int, dict[tuple[int, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
        for item_id, text in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words(text)]
            n = min(WINDOW, len(ids))
            for k in range(len(ids) - n + 1 if n else 0):
                windows[n][tuple(ids[k : k + n])].update([item_id] if item_id is not None else [])
        self.windows = {n: dict(found) for n, found in windows.items()}
        self.hashes = {n: np.unique(self._hash(np.array(list(found), np.uint64))) for n, found in self.windows.items()}

    @staticmethod
    def _hash(rows: np.ndarray) -> np.ndarray:
        total = np.zeros(len(rows), np.uint64)
        for column in rows.T:
            total = (total ^ column) * np.uint64(_STEP)
            total ^= total >> np.uint64(29)
        return total

    def scan(self, text_words: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """Which words lie in an occurring window, and the items with such windows."""
        hit, items = np.zeros(len(text_words), bool), set()
        ids = np.array([self.vocabulary.get(w, 0) for w in text_words], np.uint64)
        unknown = np.concatenate([[0], np.cumsum(ids == 0)])
        for n, table in self.windows.items():
            if len(ids) < n:
                continue
            at = np.flatnonzero(unknown[n:] == unknown[:-n])
            for k in range(0, len(at), 1 << 16):
                part = at[k : k + (1 << 16)]
                rows = ids[part[:, None] + np.arange(n)]
                for j in np.flatnonzero(np.isin(self._hash(rows), self.hashes[n])):
                    found = table.get(tuple(rows[j].tolist()))
                    if found is not None:
                        items |= found
                        hit[part[j] : part[j] + n] = True
        return hit, items


def _benchmark_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[tuple[str | None, str]]]:
    """The items in lists of at most ``block_bytes`` of text, one list at a time."""
    block, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").dropna(subset="text").toLocalIterator():
        if block and size + len(row.text) > block_bytes:
            yield block
            block, size = [], 0
        block.append((row.item_id, row.text))
        size += len(row.text)
    yield block


def scan_documents(documents: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``row`` (all columns of ``documents``), ``n_words``, ``hits`` (first and end word of
    each run of words inside benchmark windows) and ``items`` (the items found).

    A null text has no words. Benchmark rows without text are left out. Those without an
    id mark words but aren't listed in ``items``; rows that share an id are one item.
    """
    scanned = documents.select(
        whole_row(documents).alias("row"),
        F.col("text").alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<struct<first:int,end:int>>").alias("hits"),
        F.array().cast("array<string>").alias("items"),
    )
    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in scanned.schema])
    for number, block in enumerate(_benchmark_blocks(benchmark, block_bytes)):
        if number:
            scanned = materialize(scanned, "decontamination")
        index = documents.sparkSession.sparkContext.broadcast(WindowIndex(block))

        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sizes, hits, items = [], [], []
                for text, old_hits, old_items in zip(batch["text"], batch["hits"], batch["items"]):
                    text_words = words(text.as_py())
                    hit, found = index.value.scan(text_words)
                    for old in old_hits.as_py():
                        hit[old["first"] : old["end"]] = True
                    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]]))).tolist()
                    sizes.append(len(text_words))
                    hits.append([{"first": a, "end": b} for a, b in zip(edges[::2], edges[1::2])])
                    items.append(sorted(found.union(old_items.as_py())))
                new = [pa.array(sizes, pa.int64()), pa.array(hits, batch["hits"].type), pa.array(items, batch["items"].type)]
                yield pa.RecordBatch.from_arrays([batch["row"], batch["text"], *new], batch.schema.names)

        scanned = scanned.mapInArrow(run, schema)
    return scanned


def n_hit() -> Column:
    return F.aggregate("hits", F.lit(0).cast("long"), lambda a, x: a + x["end"] - x["first"])


def contaminated(min_percent: int = 5) -> Column:
    """Whether benchmark windows cover at least ``min_percent`` of a document's words."""
    return (n_hit() > 0) & (100 * n_hit() >= min_percent * F.col("n_words"))


def remove_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without the contaminated ones."""
    return scan_documents(documents, benchmark).filter(~contaminated()).select("row.*")


def remove_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` with every run of words inside benchmark windows cut from the text."""

    @F.pandas_udf("string")
    def cleaned(texts: pd.Series, hits: pd.Series) -> pd.Series:
        out = []
        for text, runs in zip(texts, hits):
            places = list(_WORD.finditer(text.translate(_LOWER))) if len(runs) else []
            for run in reversed(runs):
                text = text[: places[run["first"]].start()] + text[places[run["end"] - 1].end() :]
            out.append(text)
        return pd.Series(out, dtype=object)

    columns = [cleaned("text", "hits").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in documents.columns]
    return scan_documents(documents, benchmark).select(*columns)


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How far ``benchmark`` passages cover each of the ``documents``."""

    documents = read_corpus(spark, root, "documents").select("doc_id", "text")
    return scan_documents(documents, read_corpus(spark, root, "benchmark")).select(
        "row.doc_id",
        "n_words",
        n_hit().alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        contaminated().alias("contaminated"),
    )
