"""Best-fit packing of documents into training sequences of a fixed number of tokens.

Documents longer than a sequence are cut into full pieces behind one shorter first piece.
The plan for the rest depends only on how many pieces have each length:

1. list the patterns of up to three lengths that fill a sequence exactly;
2. fit how often to repeat each pattern to the length histogram by non-negative least
   squares, and round down;
3. pack what remains by best fit, longest first, into the fullest sequence with room.

The histogram has at most ``capacity`` rows and the plan is bounded by the number of
patterns, however large the corpus. Spark numbers the pieces of each length, and a piece's
number picks its sequence and its place from the plan.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.tables import read_corpus
from fleetlens.llm.tokens import END_ID, default_tokenizer, encoder
from fleetlens.plans.workspace import materialize

CAPACITY = 2048
_PIECES = "part int, doc_id long, piece int, start long, length long, ids_crc32 long, nth long"


def exact_patterns(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """All multisets of two or three of ``lengths`` that add up to ``capacity``, as rows in
    descending order; a pair has 0 in its last place."""
    there = np.zeros(capacity + 1, bool)
    there[lengths] = True
    there[0] = True
    found = []
    for a in lengths[lengths < capacity]:
        b = lengths[lengths <= min(a, capacity - a)]
        c = capacity - a - b
        fits = (c <= b) & there[c]
        found.append(np.stack([np.full(fits.sum(), a), b[fits], c[fits]], axis=1))
    return np.concatenate(found) if found else np.zeros((0, 3), int)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray, steps: int = 300) -> np.ndarray:
    """Non-negative least squares: repeats x >= 0 whose lengths come closest to the
    histogram, by accelerated projected gradient steps on the sparse pattern matrix."""
    x = np.zeros(len(patterns))
    if not len(patterns):
        return x
    size = len(histogram)
    weight = (patterns > 0).astype(float)
    uses = np.bincount(patterns.ravel(), weight.ravel(), size)
    # A diagonal bound of the curvature: each pattern meets at most three lengths.
    step = 1 / (uses[patterns] * weight).sum(axis=1)
    y, t = x, 1.0
    for _ in range(steps):
        error = np.bincount(patterns.ravel(), (weight * y[:, None]).ravel(), size) - histogram
        error[0] = 0
        new = np.maximum(0, y - step * error[patterns].sum(axis=1))
        t_new = (1 + (1 + 4 * t * t) ** 0.5) / 2
        y = new + (t - 1) / t_new * (new - x)
        x, t = new, t_new
    return x


def plan_sequences(histogram: np.ndarray, capacity: int = CAPACITY) -> list[tuple[int, tuple[int, ...]]]:
    """``(repeats, lengths)``: the sequences that hold all pieces counted in ``histogram``
    (``histogram[n]`` pieces of ``n`` tokens)."""
    left = histogram.astype(np.int64).copy()
    left[0] = 0
    plan = [(int(left[capacity]), (capacity,))] if left[capacity] else []
    left[capacity] = 0
    patterns = exact_patterns(np.flatnonzero(left), capacity)
    repeats = np.floor(fit_repeats(patterns, left.astype(float)) + 1e-6).astype(np.int64)
    for k in np.argsort(-repeats, kind="stable"):
        if repeats[k] < 1:
            break
        used, times = np.unique(patterns[k][patterns[k] > 0], return_counts=True)
        n = min(int(repeats[k]), int((left[used] // times).min()))
        if n > 0:
            left[used] -= n * times
            plan.append((n, tuple(int(v) for v in patterns[k] if v)))
    rooms: list[list[tuple[int, tuple[int, ...]]]] = [[] for _ in range(capacity + 1)]
    for length in np.flatnonzero(left)[::-1].tolist():
        pieces = int(left[length])
        while pieces:
            room = next((r for r in range(length, capacity) if rooms[r]), capacity)
            if room == capacity:
                # New sequences, each with as many pieces of this length as fit.
                each = min(capacity // length, pieces)
                n, held = pieces // each, (length,) * each
            else:
                count, before = rooms[room].pop()
                each = min(room // length, pieces)
                n = min(count, pieces // each)
                held = before + (length,) * each
                if count > n:
                    rooms[room].append((count - n, before))
            rooms[capacity - sum(held)].append((n, held))
            pieces -= n * each
    return plan + [x for room in rooms for x in room]


class Places:
    """Sequence and offset of the n-th piece of each length, for a plan."""

    def __init__(self, plan: list[tuple[int, tuple[int, ...]]]):
        slots: dict[int, list[tuple[int, int, int]]] = {}
        first = 0
        for repeats, lengths in plan:
            offset = 0
            for length in lengths:
                slots.setdefault(length, []).append((repeats, first, offset))
                offset += length
            first += repeats
        self.slots = {}
        for length, rows in slots.items():
            repeats, sequence, offset = np.array(rows, np.int64).T
            self.slots[length] = (np.cumsum(repeats), repeats, sequence, offset)

    def find(self, lengths: np.ndarray, nth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sequences, offsets = np.zeros(len(nth), np.int64), np.zeros(len(nth), np.int64)
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            ends, repeats, sequence, offset = self.slots[int(length)]
            slot = np.searchsorted(ends, nth[rows], side="right")
            sequences[rows] = sequence[slot] + nth[rows] - (ends[slot] - repeats[slot])
            offsets[rows] = offset[slot]
        return sequences, offsets


def cut_pieces(documents: DataFrame, tokenizer: str, capacity: int, with_ids: bool = False) -> DataFrame:
    """The pieces of every document, each numbered among the pieces of its length in its
    partition (``part``, ``nth``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(capacity + 1, np.int64).tolist()
        part, end = TaskContext.get().partitionId(), np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            for k in range(0, len(batch), 256):
                few = batch.slice(k, 256)
                rows = []
                for doc_id, text in zip(few["doc_id"].to_pylist(), few["text"]):
                    ids = encoder(tokenizer).encode(text.as_py()) + end
                    total = len(ids) // 4
                    cuts = [0, *range(total % capacity or capacity, total + 1, capacity)] if total > capacity else [0, total]
                    for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        own = ids[4 * a : 4 * b]
                        row = (part, doc_id, piece, a, b - a, zlib.crc32(own), seen[b - a])
                        rows.append((*row, own) if with_ids else row)
                        seen[b - a] += 1
                kinds = [pa.int32(), pa.int64(), pa.int32(), *[pa.int64()] * 4, *[pa.binary()] * with_ids]
                names = ["part", "doc_id", "piece", "start", "length", "ids_crc32", "nth", *["ids"] * with_ids]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    source = documents.select(F.col("doc_id").cast("long"), "text")
    return source.mapInArrow(run, _PIECES + ", ids binary" * with_ids)


def pack_documents(
    documents: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY, with_ids: bool = False
) -> DataFrame:
    """Pack ``documents`` (``doc_id, text``) into sequences of at most ``capacity`` tokens.

    Returns a row for each piece: ``doc_id, piece, start, length, ids_crc32, sequence_id,
    offset`` and, ``with_ids``, its ids as little-endian unsigned 32-bit integers. Every
    document ends in id 0; null and empty texts are that id alone. Null and repeated
    doc_ids are packed like others.
    """
    spark = documents.sparkSession
    pieces = materialize(cut_pieces(documents, tokenizer or default_tokenizer(), capacity, with_ids), "pieces")
    counts = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    histogram = np.zeros(capacity + 1, np.int64)
    for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect():
        histogram[row.length] = row.n
    places = spark.sparkContext.broadcast(Places(plan_sequences(histogram, capacity)))

    # A row for each partition and length, not for each piece.
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    names = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]
    numbered = pieces.join(starts, ["part", "length"]).select(*names, (F.col("nth") + F.col("before")).alias("nth"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = places.value.find(batch["length"].to_numpy(), batch["nth"].to_numpy())
            columns = [batch[c] for c in names] + [pa.array(x, pa.int64()) for x in found]
            yield pa.RecordBatch.from_arrays(columns, [*names, "sequence_id", "offset"])

    kinds = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return numbered.mapInArrow(run, kinds + ", ids binary" * with_ids + ", sequence_id long, offset long")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack all ``documents`` into sequences of 2048 tokens."""
    return pack_documents(read_corpus(spark, root, "documents"))
