"""Token archive: a corpus as Huffman-coded token ids, in blocks that decode alone.

Ids get canonical Huffman codes of at most ``max_bits`` bits, from their counts over the
whole corpus. The archive is a folder:

``codebook``  ``id, bits``: the code length of every id that occurs. Canonical codes follow
              from the lengths.
``blocks``    one file per range of doc_id, blocks in ascending doc_id order. A block has
              whole documents (``doc_ids, doc_tokens``), its codes (``payload``) and the bit
              offset of every ``STRIDE``-th id (``checkpoints``), from which a table-driven
              decoder runs many lanes at once. ``part`` and ``part_start`` place it.

Documents without text have the end id alone. Null doc_ids come first, and rows that share
a doc_id each keep their place. An empty corpus gives an empty archive.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.tables import folder_bytes, read_corpus, remove_folder
from fleetlens.llm.tokens import END_ID, default_tokenizer, encoder, vocabulary_size
from fleetlens.plans.workspace import run_folder

STRIDE = 256
BLOCK_IDS = 1 << 18
#: Staged ids that one file of the archive holds, about.
_PART_BYTES = 32 << 20
_BLOCKS = (
    "part int, part_start long, doc_ids array<bigint>, doc_tokens array<bigint>, payload binary, checkpoints binary"
)
_DOCUMENTS = "doc_id long, start long, n_tokens long, ids_crc32 long"


def code_lengths(counts: dict[int, int], max_bits: int = 16) -> dict[int, int]:
    """Optimal code lengths of at most ``max_bits`` (more if so many ids need it), by
    package-merge: in each round the cheapest pairs of the round before join the ids."""
    if len(counts) < 2:
        return dict.fromkeys(counts, 1)
    ids = sorted(counts, key=lambda i: (counts[i], i))
    max_bits = max(max_bits, (len(ids) - 1).bit_length())
    weights = [counts[i] for i in ids]
    rounds, merged = [], [(w, True) for w in weights]
    for _ in range(max_bits - 1):
        rounds.append(merged)
        pairs = [(merged[k][0] + merged[k + 1][0], False) for k in range(0, len(merged) - 1, 2)]
        merged = list(heapq.merge(((w, True) for w in weights), pairs, key=lambda x: x[0]))
    lengths, take = np.zeros(len(ids), int), 2 * len(ids) - 2
    for items in [merged, *reversed(rounds)]:
        single = sum(is_id for _, is_id in items[:take])
        lengths[:single] += 1
        take = 2 * (take - single)
    return dict(zip(ids, lengths.tolist()))


class Codebook:
    """Canonical codes: shorter ones first, ids of equal length in ascending order."""

    def __init__(self, lengths: dict[int, int]):
        order = sorted(lengths, key=lambda i: (lengths[i], i))
        self.width = max(lengths.values(), default=1)
        self.bits = np.zeros(max(order, default=0) + 1, np.uint8)
        self.codes = np.zeros(len(self.bits), np.uint32)
        self.table_ids = np.zeros(1 << self.width, np.uint32)
        self.table_bits = np.ones(1 << self.width, np.uint8)
        at = 0
        for i in order:
            span = 1 << (self.width - lengths[i])
            self.bits[i], self.codes[i] = lengths[i], at >> (self.width - lengths[i])
            self.table_ids[at : at + span], self.table_bits[at : at + span] = i, lengths[i]
            at += span

    def encode(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        """The codes of ``ids`` as bytes, and the bit offset of every ``STRIDE``-th."""
        sizes, codes = self.bits[ids].astype(np.int64), self.codes[ids].astype(np.uint64)
        checkpoints = (np.cumsum(sizes) - sizes)[::STRIDE].astype("<i8").tobytes()
        # Neighbours join into codes of at most 64 bits.
        for _ in range(2 if self.width <= 16 else 1):
            if len(codes) % 2:
                sizes, codes = np.append(sizes, 0), np.append(codes, np.uint64(0))
            codes = codes[::2] << sizes[1::2].astype(np.uint64) | codes[1::2]
            sizes = sizes[::2] + sizes[1::2]
        ends = np.cumsum(sizes)
        word = (ends - sizes) >> 6
        left = (word + 1) * 64 - ends  # free bits behind a code in its 64-bit word; below 0, it runs on
        over = left < 0
        data = np.zeros(int(ends[-1]) // 64 + 2, np.uint64)
        whole = np.where(over, codes >> np.maximum(-left, 0).astype(np.uint64), codes << np.maximum(left, 0).astype(np.uint64))
        first = np.flatnonzero(np.diff(word, prepend=-1))
        data[word[first]] = np.bitwise_or.reduceat(whole, first)
        data[word[over] + 1] |= codes[over] << (left[over] + 64).astype(np.uint64)
        return data.astype(">u8").tobytes()[: -(-int(ends[-1]) // 8)], checkpoints

    def decode(self, payload: bytes, checkpoints: bytes, n: int) -> np.ndarray:
        """``n`` ids; all checkpoints' stretches advance together, one id a step."""
        data = np.frombuffer(payload + bytes(4), np.uint8).astype(np.uint32)
        words = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
        at = np.frombuffer(checkpoints, "<i8").copy()
        out = np.zeros((len(at), STRIDE), np.uint32)
        last = len(words) - 1
        for step in range(min(STRIDE, n)):
            seen = (words[np.minimum(at >> 3, last)] << (at & 7).astype(np.uint32)) >> np.uint32(32 - self.width)
            out[:, step] = self.table_ids[seen]
            at += self.table_bits[seen]
        return out.ravel()[:n]


def tokenize(documents: DataFrame, tokenizer: str, kind: str = "<u4") -> DataFrame:
    """``doc_id, ids`` (numbers of ``kind``, with the end id) of every row. A last row of each
    partition has no ids, but tells how often each id occurs in it (``used, n``)."""
    names = ["doc_id", "ids", "used", "n"]
    types = [pa.int64(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int64())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end, total = np.array([END_ID], "<u4").tobytes(), np.zeros(0, np.int64)
        for batch in batches:
            for k in range(0, len(batch), 256):
                part = batch.slice(k, 256)
                texts = [np.frombuffer(encoder(tokenizer).encode(t.as_py()) + end, "<u4") for t in part["text"]]
                seen = np.bincount(np.concatenate(texts), minlength=len(total))
                seen[: len(total)] += total
                total = seen
                none = [None] * len(texts)
                columns = [part["doc_id"], [ids.astype(kind).tobytes() for ids in texts], none, none]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip([None, None, used, total[used]], types)], names)

    source = documents.select(F.col("doc_id").cast("long"), "text")
    return source.mapInArrow(run, "doc_id long, ids binary, used array<int>, n array<bigint>")


def id_counts(tokens: DataFrame) -> dict[int, int]:
    """How often each id occurs in the corpus; as many entries as the vocabulary at most."""
    counts = tokens.filter("used is not null").select(F.explode(F.arrays_zip("used", "n")).alias("c"))
    return {r.id: r.n for r in counts.groupBy(F.col("c.used").alias("id")).agg(F.sum("c.n").alias("n")).collect()}


def write_archive(documents: DataFrame, path: str, tokenizer: str | None = None, max_bits: int = 16) -> None:
    """Write the archive of ``documents`` (``doc_id, text``) to the new folder ``path``.

    The ids are staged once beside it, for counting and for coding, and removed after. They take
    16 bits each if the vocabulary allows.
    """
    spark = documents.sparkSession
    staged, tokenizer = f"{path}/staged", tokenizer or default_tokenizer()
    kind = "<u2" if vocabulary_size(tokenizer) <= 1 << 16 else "<u4"
    tokenize(documents, tokenizer, kind).write.option("compression", "zstd").parquet(staged)
    tokens = spark.read.parquet(staged)
    lengths = code_lengths(id_counts(tokens), max_bits)
    spark.createDataFrame(sorted(lengths.items()), "id long, bits int").coalesce(1).write.parquet(f"{path}/codebook")
    book, width = spark.sparkContext.broadcast(lengths), np.dtype(kind).itemsize

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, part, start = Codebook(book.value), TaskContext.get().partitionId(), 0
        doc_ids, pieces, held = [], [], 0

        def block() -> pa.RecordBatch:
            sizes = [len(p) // width for p in pieces]
            payload, checkpoints = codes.encode(np.frombuffer(b"".join(pieces), kind))
            row = [[part], [start], [doc_ids], [sizes], [payload], [checkpoints]]
            types = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary()]
            names = ["part", "part_start", "doc_ids", "doc_tokens", "payload", "checkpoints"]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row, types)], names)

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"], batch["ids"]):
                doc_ids.append(doc_id.as_py())
                pieces.append(ids.as_py())
                held += len(pieces[-1]) // width
                if held >= BLOCK_IDS:
                    yield block()
                    start, doc_ids, pieces, held = start + held, [], [], 0
        if pieces:
            yield block()

    parts = max(spark.sparkContext.defaultParallelism, folder_bytes(spark, staged) // _PART_BYTES)
    ordered = tokens.filter("ids is not null").select("doc_id", "ids").repartitionByRange(parts, "doc_id", "ids")
    ordered = ordered.sortWithinPartitions("doc_id", "ids")
    ordered.mapInArrow(run, _BLOCKS).write.parquet(f"{path}/blocks")
    remove_folder(spark, staged)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, decoded from the files."""
    lengths = {r.id: r.bits for r in spark.read.parquet(f"{path}/codebook").collect()}
    book = spark.sparkContext.broadcast(lengths)
    blocks = spark.read.schema(_BLOCKS).parquet(f"{path}/blocks")
    sizes = blocks.groupBy("part").agg(F.sum(F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each file of the archive.
    starts = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    placed = blocks.join(F.broadcast(starts), "part").withColumn("first", F.col("part_start") + F.col("before"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = Codebook(book.value)
        for batch in batches:
            for row in batch.to_pylist():
                sizes = np.array(row["doc_tokens"], np.int64)
                ends = np.cumsum(sizes)
                ids = codes.decode(row["payload"], row["checkpoints"], int(ends[-1])).astype("<u4").tobytes()
                sums = [zlib.crc32(ids[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), sizes.tolist())]
                columns = [row["doc_ids"], row["first"] + ends - sizes, sizes, sums]
                names = ["doc_id", "start", "n_tokens", "ids_crc32"]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    return placed.select("first", "doc_ids", "doc_tokens", "payload", "checkpoints").mapInArrow(run, _DOCUMENTS)


def archive_documents(spark: SparkSession, root: str) -> DataFrame:
    """Archive the token ids of ``documents`` and list what the files give back."""
    path = run_folder(spark, "token-archive")
    write_archive(read_corpus(spark, root, "documents"), path)
    return read_archive(spark, path)
