"""Align the tokens of two tokenizers and find which tokens stand for each other.

Both tokenizers cut the same bytes, so their tokens are matched by byte offsets. Where a token
of A and one of B end together, a *group* ends. Two tokens are *linked* if they share bytes.
The count of a pair of ids is how many links of the corpus hold it; for each id of B, the
pair with the highest count is its best partner.

A batch of texts is handled as flat Arrow arrays: all its tokens in one array, their byte
ends by a running sum over the lengths of whole texts, and a join of both sides on these
ends. A token of either side that ends alone goes with the next end of the other
side, so the joined table has one row for each link. Counts of pairs are added up in each
task and merged by Spark.

Spark reads rows by the thousand, whatever their size. A text's links are therefore written
to as many rows as they need at ``LINKS_A_ROW`` each, so that reading them takes the same
memory for texts of any length.

To score the texts, tasks get the pairs with the highest counts, at most ``BROADCAST_PAIRS``.
Links of all other pairs are summed up and joined to the whole table of counts.

Texts that are null or empty, or that a tokenizer doesn't give back byte for byte, have no
tokens. Rows that repeat a doc_id, or have none, are aligned each on its own. Other columns
are ignored, and no documents give no rows.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.tables import read_corpus
from fleetlens.llm.tokens import byte_signs, default_tokenizer, encoder, forget_encoders
from fleetlens.plans.workspace import materialize

PIECES_FILE = "piece_bpe_32k.model"
BROADCAST_PAIRS = 2_000_000
#: Links in one row of aligned texts, at most.
LINKS_A_ROW = 128
#: Bytes of text that a task aligns at once; a longer text is aligned whole.
_SLICE_BYTES = 500_000
_ALIGNED = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links array<long>"

#: Rows whose links a task looks at together.
_SLICE_ROWS = 4000

_vocabularies: dict[str, Vocabulary] = {}


class Vocabulary:
    """A tokenizer with the bytes of each of its tokens, as ``bytes`` and their ``lengths``."""

    def __init__(self, path: str):
        if path.endswith(".model"):
            import sentencepiece

            pieces = sentencepiece.SentencePieceProcessor(model_file=path)
            names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
            tokens = [_piece_bytes(name) for name in names]
            self.encode = lambda texts: [np.array(ids, np.int64) for ids in pieces.encode(texts, num_threads=1)]
        else:
            words = encoder(path, plain=True)
            plain = byte_signs()
            by_id = {i: name for name, i in words.tokenizer.get_vocab().items()}
            tokens = [bytes(plain[c] for c in by_id.get(i, "")) for i in range(max(by_id) + 1)]
            self.encode = lambda texts: [np.frombuffer(words.encode(" " + t), "<u4").astype(np.int64) for t in texts]
        self.bytes = pa.array(tokens, pa.large_binary())
        self.lengths = np.array([len(t) for t in tokens])


def _piece_bytes(piece: str) -> bytes:
    """A piece writes a space as U+2581 and a single byte as ``<0xHH>``."""
    single = re.fullmatch("<0x([0-9A-F]{2})>", piece)
    return bytes.fromhex(single[1]) if single else piece.replace("▁", " ").encode()


def vocabulary(path: str) -> Vocabulary:
    """This worker's copy of a tokenizer."""
    if path not in _vocabularies:
        _vocabularies[path] = Vocabulary(path)
    return _vocabularies[path]


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Some rows at a time. A worker that aligned texts before gives its tokenizers' memory back."""
    _vocabularies.clear()
    forget_encoders()
    for batch in batches:
        for start in range(0, len(batch), _SLICE_ROWS):
            yield batch.slice(start, _SLICE_ROWS)


def _tokens(vocab: Vocabulary, texts: list[str]) -> tuple[np.ndarray, np.ndarray, memoryview]:
    """All token ids of some texts, the number of ids of each text, and all their bytes."""
    ids = vocab.encode(texts)
    flat = np.concatenate(ids)
    return flat, np.array([len(i) for i in ids]), memoryview(vocab.bytes.take(pa.array(flat)).buffers()[2] or b"").cast("B")


def _written(group_a: np.ndarray, group_b: np.ndarray, a: np.ndarray, b: np.ndarray, names: pa.Array, size: int):
    """All groups as text, ``a1,a2|b1;``, with the number of characters up to each group's end.

    ``names`` holds each id followed by ``,``, by ``|`` and by ``;``, in blocks of ``size``. Tokens come
    by group, A before B, so a token stands after those of the other side in earlier groups.
    """
    last_a, last_b = np.append(np.diff(group_a) > 0, True), np.append(np.diff(group_b) > 0, True)
    # Tokens of each side before each group.
    before_a, before_b = (np.append(0, np.cumsum(np.bincount(group))) for group in (group_a, group_b))
    order = np.empty(len(a) + len(b), np.int64)
    order[np.arange(len(a)) + before_b[group_a]] = a + np.where(last_a, size, 0)
    order[np.arange(len(b)) + before_a[group_b + 1]] = b + np.where(last_b, 2 * size, 0)
    text = names.take(pa.array(order))
    offsets = np.frombuffer(text.buffers()[1], np.int64, len(text) + 1)
    ends = before_a[1:] + before_b[1:]
    return memoryview(text.buffers()[2]), offsets[ends]


def _align(texts: list[str], a_vocab: Vocabulary, b_vocab: Vocabulary, names: pa.Array, size: int):
    """For each text: tokens of A and B, groups, links, the groups' digest and the linked pairs."""
    a, a_counts, a_bytes = _tokens(a_vocab, texts)
    b, b_counts, b_bytes = _tokens(b_vocab, texts)
    parent_a, parent_b = np.repeat(np.arange(len(texts)), a_counts), np.repeat(np.arange(len(texts)), b_counts)
    sizes_a = np.bincount(parent_a, a_vocab.lengths[a], len(texts)).astype(np.int64)
    sizes_b = np.bincount(parent_b, b_vocab.lengths[b], len(texts)).astype(np.int64)
    at_a, at_b = np.append(0, np.cumsum(sizes_a)), np.append(0, np.cumsum(sizes_b))
    whole = np.zeros(len(texts), bool)
    for i, text in enumerate(texts):
        data = b" " + text.encode()
        whole[i] = a_bytes[at_a[i] : at_a[i + 1]] == data and b_bytes[at_b[i] : at_b[i + 1]] == data
    a, parent_a = a[whole[parent_a]], parent_a[whole[parent_a]]
    b, parent_b = b[whole[parent_b]], parent_b[whole[parent_b]]
    none = (0, 0, 0, 0, "", np.empty(0, np.int64))
    if not len(a):
        return [none] * len(texts)

    # Whole texts have the same bytes on both sides, so one running sum tells text and end.
    sides = [
        pa.table({"end": np.cumsum(vocab.lengths[ids]), name: np.arange(len(ids))})
        for name, vocab, ids in (("a", a_vocab, a), ("b", b_vocab, b))
    ]
    links = sides[0].join(sides[1], "end", join_type="full outer", use_threads=False)
    links = links.sort_by("end").combine_chunks()
    together = pc.and_(pc.is_valid(links["a"]), pc.is_valid(links["b"])).to_numpy()
    # The last tokens of a text end together, so none is filled from the next text.
    link_a, link_b = (pc.fill_null_backward(links[side]).to_numpy() for side in "ab")
    parent = parent_a[link_a]
    pairs = a[link_a] * len(b_vocab.lengths) + b[link_b]

    group = np.cumsum(together) - together
    group_a, group_b = np.empty(len(a), np.int64), np.empty(len(b), np.int64)
    group_a[link_a], group_b[link_b] = group, group
    text, text_ends = _written(group_a, group_b, a, b, names, size)
    n_groups = np.bincount(parent, together, len(texts)).astype(np.int64)
    n_links = np.bincount(parent, minlength=len(texts))
    n_a, n_b = np.bincount(parent_a, minlength=len(texts)), np.bincount(parent_b, minlength=len(texts))
    out, first_link, first_group, start = [], 0, 0, 0
    for i in range(len(texts)):
        if not whole[i]:
            out.append(none)
            continue
        first_group += n_groups[i]
        end = int(text_ends[first_group - 1])
        digest = hashlib.sha256(text[start : end - 1]).hexdigest()
        out.append((n_a[i], n_b[i], n_groups[i], n_links[i], digest, pairs[first_link : first_link + n_links[i]]))
        first_link, start = first_link + n_links[i], end
    return out


def align_tokens(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Per row of ``docs`` (``doc_id, text``): tokens, groups, links, the digest of the groups and, as
    ``links``, every linked pair of ids as ``id of A * size of B's vocabulary + id of B``.

    More than ``LINKS_A_ROW`` links go on in further rows, where all other columns but ``row`` are null.
    ``row`` is the same in all rows of a text, and differs between texts. It can change when Spark
    computes the rows again, so write them before using them twice.
    """

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a_vocab, b_vocab = vocabulary(a_path), vocabulary(b_path)
        size = max(len(a_vocab.lengths), len(b_vocab.lengths))
        names = pa.array([f"{i}{mark}" for mark in ",|;" for i in range(size)], pa.large_string())

        def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = batch.column("text").to_pylist()
            found = iter(_align([t for t in texts if t] or [" "], a_vocab, b_vocab, names, size))
            none = (0, 0, 0, 0, "", np.empty(0, np.int64))
            columns = list(zip(*[next(found) if t else none for t in texts]))
            n_links = np.array([len(pairs) for pairs in columns[5]])
            n_rows = np.maximum(1, -(-n_links // LINKS_A_ROW))
            text = np.repeat(np.arange(len(texts)), n_rows)
            part = np.arange(len(text)) - (np.cumsum(n_rows) - n_rows)[text]
            ends = (np.cumsum(n_links) - n_links)[text] + np.minimum((part + 1) * LINKS_A_ROW, n_links[text])
            links = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(np.concatenate(columns[5])))
            first = pa.array(text, mask=part > 0)
            figures = [batch.column("doc_id"), *[pa.array(c, pa.int64()) for c in columns[:4]], pa.array(columns[4], pa.string())]
            return pa.RecordBatch.from_arrays(
                [batch.column("row").take(pa.array(text)), *[c.take(first) for c in figures], links],
                ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"],
            )

        for batch in batches:
            # Only the texts of one slice become Python strings at a time.
            sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy().astype(np.int64)
            slices = (np.cumsum(sizes) - sizes) // _SLICE_BYTES
            starts = np.flatnonzero(np.diff(slices, prepend=-1))
            for start, end in zip(starts, np.append(starts[1:], len(batch))):
                yield rows(batch.slice(start, end - start))

    texts = docs.select(F.col("doc_id").cast("long"), "text", F.monotonically_increasing_id().alias("row"))
    return texts.mapInArrow(aligned, _ALIGNED)


def pair_counts(aligned: DataFrame, b_size: int) -> DataFrame:
    """``pair, count, best``: how many links of the corpus hold each linked pair of ids, and whether
    no other pair with its id of B has more."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _links(batches):
            links = pa.table({"pair": batch.column("links").flatten()})
            counts = links.group_by("pair").aggregate([([], "count_all")])
            yield from counts.rename_columns({"count_all": "count"}).select(["pair", "count"]).to_batches()

    counts = aligned.select("links").mapInArrow(partial, "pair long, count long").groupBy("pair").agg(
        F.sum("count").alias("count")
    )
    most = F.max("count").over(Window.partitionBy(F.col("pair") % F.lit(b_size)))
    return counts.withColumn("best", F.col("count") == most)


def _highest(counts: DataFrame, rows: int) -> DataFrame:
    """The pairs with the highest counts, at most ``rows``: all from some power of two on."""
    steps = counts.groupBy(F.floor(F.log2("count")).cast("int").alias("power")).agg(F.count(F.lit(1)).alias("n"))
    least, total = 64, 0
    for power, n in sorted(map(tuple, steps.collect()), reverse=True):
        total += n
        if total > rows:
            break
        least = power
    return counts.filter(F.floor(F.log2("count")).cast("int") >= least)


def score_alignments(aligned: DataFrame, counts: DataFrame, broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """Add ``n_best``, the links whose pair is the best of its id of B, and ``count_sum``, the counts of
    all links. ``aligned`` must be written, as its ``row`` is read twice."""
    known = _highest(counts, broadcast_pairs).orderBy("pair").toArrow()
    shared = aligned.sparkSession.sparkContext.broadcast([known.column(c).to_numpy() for c in ("pair", "count", "best")])

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, count, best = (np.append(column, 0) for column in shared.value)
        for batch in _links(batches):
            links = batch.column("links").flatten()
            # One sum for all rows of a text.
            texts = batch.column("row").dictionary_encode()
            rows, n_rows = texts.dictionary, len(texts.dictionary)
            parent = texts.indices.to_numpy()[pc.list_parent_indices(batch.column("links")).to_numpy()]
            # Each distinct pair is looked up once.
            coded = links.dictionary_encode()
            distinct, code = coded.dictionary.to_numpy(), coded.indices.to_numpy()
            at = np.searchsorted(pairs[:-1], distinct)
            found = (pairs[at] == distinct) & (at < len(pairs) - 1)
            n_best = np.bincount(parent, (best[at] * found)[code], n_rows).astype(np.int64)
            # Sums of integers, exact at any size.
            count_sum = np.zeros(n_rows, np.int64)
            np.add.at(count_sum, parent, (count[at] * found)[code])
            none = pa.nulls(n_rows, pa.int64())
            yield pa.RecordBatch.from_arrays([rows, none, pa.array(n_best), pa.array(count_sum)], ["row", "pair", "n_best", "count_sum"])
            rest = np.flatnonzero(~found[code])
            if len(rest):
                zeros = pa.array(np.zeros(len(rest), np.int64))
                yield pa.RecordBatch.from_arrays(
                    [rows.take(pa.array(parent[rest])), links.take(pa.array(rest)), zeros, zeros],
                    ["row", "pair", "n_best", "count_sum"],
                )

    parts = aligned.select("row", "links").mapInArrow(totals, "row long, pair long, n_best long, count_sum long")
    parts = materialize(parts, "alignment-scores")
    rest = parts.filter(F.col("pair").isNotNull()).select("row", "pair").join(counts, "pair").select(
        "row", F.col("best").cast("long").alias("n_best"), F.col("count").alias("count_sum")
    )
    sums = parts.filter(F.col("pair").isNull()).drop("pair").unionByName(rest).groupBy("row").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")
    )
    return aligned.filter(F.col("n_a").isNotNull()).drop("links").join(sums, "row").drop("row")


def aligned_documents(docs: DataFrame, a_path: str, b_path: str, broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """Per document: ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``."""
    aligned = materialize(align_tokens(docs, a_path, b_path), "alignment")
    counts = materialize(pair_counts(aligned, len(vocabulary(b_path).lengths)), "pair-counts")
    scored = score_alignments(aligned, counts, broadcast_pairs)
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def aligned_corpus(spark: SparkSession, root: str) -> DataFrame:
    """The documents' tokens under the byte-level and the piece tokenizer, aligned."""
    a_path = default_tokenizer()
    b_path = os.path.join(os.path.dirname(a_path), PIECES_FILE)
    return aligned_documents(read_corpus(spark, root, "documents"), a_path, b_path)
