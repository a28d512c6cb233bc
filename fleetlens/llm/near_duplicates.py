"""Near duplicates: an exact Jaccard join of documents on their five-word shingles.

Two documents link when their shingle sets have a similarity of 0.75 or more. The join finds
every link, with token-combination prefixes:

* Shingles are ordered with rare ones first. Similar sets can't differ in all of the first
  quarter of their shingles, so rare shingles in that prefix are index keys on their own.
* Frequent shingles would make huge index lists. They matter only to sets with too few rare
  ones to fill that prefix. If two such sets share no rare shingle, all they share is
  frequent, and they differ in at most a third as many places as they have shingles. In a
  prefix of 7/12 they must then have two shared shingles side by side. So pairs of
  neighbouring frequent shingles are the keys there.

Equal sets are one class from the start. A class is first compared with one other, the class
that leads most of its index lists. The set with the fewest rare shingles leads a list: among
edited copies of a text, it is the one nearest to all. That joins groups of copies without
pairing all their members. Then only classes of different groups that still share a list are
compared. Sets that meet in the list of a frequent key, and not in that of a rare shingle,
share frequent shingles only, so heavily edited copies drop out of such lists unpaired. Sets
with rare shingles enough must meet in several lists, the more the closer their sizes. Before
sets are compared, sizes and parity sketches rule out most other pairs: where the parity of a
cell differs, so do the sets.

Sets hold 64-bit shingle hashes; classes are named by a 64-bit hash of the set.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.graph import components
from fleetlens.llm.tables import read_corpus, whole_row
from fleetlens.plans.workspace import materialize

SHINGLE = 5
#: Shingles counted together in a task before those seen again go to the global count.
_COUNTED = 1 << 21
#: Frequent shingles are those with more than this part of all uses, so they are as many at most.
_FREQUENT_PART = 1_000_000
_FREQUENT_LEAST = 50
#: Sets with 1024-bit sketches; larger ones have 8192 bits.
_SHORT_SET = 1200
#: Pairs that go to all tasks at once, 32 bytes each.
_BROADCAST_PAIRS = 500_000
_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(2 * n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the text's five-word runs; of all words if they are fewer."""
    words = (text or "").encode(errors="surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    data = np.frombuffer(b" ".join(words), np.uint8)
    up, down = _power_tables(len(data) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * up[: len(data)], dtype=np.uint64)])
    gaps = np.flatnonzero(data == 32)
    n = min(SHINGLE, len(words))
    first = np.concatenate([[0], gaps + 1])[: len(words) - n + 1]
    end = np.concatenate([gaps, [len(data)]])[n - 1 :]
    hashes = (sums[end] - sums[first]) * down[first]
    hashes ^= hashes >> np.uint64(31)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return np.unique(hashes ^ (hashes >> np.uint64(29)))


def _class_of(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _sketch(shingles: np.ndarray) -> list[int]:
    bits = 10 if len(shingles) <= _SHORT_SET else 13
    odd = np.bincount((shingles >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits) & 1
    return np.packbits(odd.astype(np.uint8)).view("<i8").tolist()


def _source() -> Column:
    """Names the text of a row: its doc_id, or a hash of the text for rows without one."""
    return F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("source")


def describe(documents: DataFrame) -> DataFrame:
    """A row for each document, ``doc_id, source, n, class, sketch`` (no class without words), and
    rows with shingles that a task met repeatedly: ``shingles, uses``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met, held, size = set(), [], 0
        kinds = [*[pa.int64()] * 4, *[pa.list_(pa.int64())] * 3]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            names = ["doc_id", "source", "n", "class", "sketch", "shingles", "uses"]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

        def repeated() -> pa.RecordBatch:
            found, uses = np.unique(np.concatenate(held), return_counts=True)
            often = uses > 2
            return batch_of([(None, None, -1, None, None, found[often].view(np.int64), uses[often])])

        for batch in batches:
            rows = []
            for doc_id, source, text in zip(batch["doc_id"].to_pylist(), batch["source"].to_pylist(), batch["text"]):
                shingles = shingle_set(text.as_py())
                name = _class_of(shingles) if len(shingles) else None
                rows.append((doc_id, source, len(shingles), name, _sketch(shingles), None, None))
                if name is not None and name not in met:
                    met.add(name)
                    held.append(shingles)
                    size += len(shingles)
                if size > _COUNTED:
                    yield repeated()
                    met, held, size = set(), [], 0
            if rows:
                yield batch_of(rows)
        if held:
            yield repeated()

    schema = "doc_id long, source long, n long, class long, sketch array<long>, shingles array<long>, uses array<long>"
    return documents.select(F.col("doc_id").cast("long"), _source(), "text").mapInArrow(run, schema)


def _frequent_shingles(described: DataFrame) -> np.ndarray:
    """The frequent shingles, ``_FREQUENT_PART`` at most."""
    total = described.filter("n > 0").agg(F.sum("n")).first()[0] or 0
    used = described.filter("n < 0").select(F.explode(F.arrays_zip("shingles", "uses")).alias("s")).select("s.*")
    counts = used.groupBy("shingles").agg(F.sum("uses").alias("uses"))
    often = counts.filter(F.col("uses") > max(_FREQUENT_LEAST, total / _FREQUENT_PART)).select("shingles")
    return np.sort(often.toPandas()["shingles"].to_numpy(np.int64).view(np.uint64))


def prefix_keys(shingles: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, int]:
    """The index keys of a set, even for rare shingles and odd for frequent ones, and the number of
    its rare shingles."""
    n = len(shingles)
    single = n - -(-3 * n // 4) + 1
    at = np.searchsorted(frequent, shingles)
    often = (frequent[np.minimum(at, len(frequent) - 1)] == shingles) if len(frequent) else np.zeros(n, bool)
    rare, shared = shingles[~often], shingles[often]
    keys = [rare[:single] & ~np.uint64(1)]
    if len(rare) < single:
        # Sets under 24 shingles may be too small for neighbours; their partners have up to 31.
        if n < 32:
            keys.append(shared[: single - len(rare)] | np.uint64(1))
        if n >= 24:
            shared = shared[: n // 3 + 2 + single - len(rare)]
            keys.append((shared[:-1] * np.uint64(_BASE)) ^ shared[1:] | np.uint64(1))
    return np.concatenate(keys), len(rare)


def index_lists(documents: DataFrame, frequent: np.ndarray) -> DataFrame:
    """The index lists with two or more classes, ``key, class, rare, leader, leader_rare``: a row for
    each class but the leader, which has the fewest rare shingles."""
    known = documents.sparkSession.sparkContext.broadcast(frequent)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = set()
        for batch in batches:
            names, counts, lists = [], [], []
            for text in batch["text"]:
                shingles = shingle_set(text.as_py())
                name = _class_of(shingles)
                if len(shingles) and name not in met:
                    met.add(name)
                    names.append(name)
                    found, rare = prefix_keys(shingles, known.value)
                    counts.append(rare)
                    lists.append(found.view(np.int64))
            if len(met) > _COUNTED:
                met = set()
            columns = [pa.array(names, pa.int64()), pa.array(counts, pa.int64()), pa.array(lists, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["class", "rare", "keys"])

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keeps the classes of a key that has several; rows come sorted by key, rare and class."""
        carried = None  # the first and the last row of the key met last
        for batch in batches:
            rows = np.stack([batch[name].to_numpy() for name in ("key", "class", "rare")])
            if not rows.shape[1]:
                continue
            if carried is not None:
                rows = np.concatenate([carried, rows], axis=1)
            key, name, rare = rows
            new_key = np.concatenate([[True], key[1:] != key[:-1]])
            leader = np.maximum.accumulate(np.where(new_key, np.arange(len(key)), 0))
            follows = ~new_key & (name != np.roll(name, 1))
            if carried is not None:
                follows[:2] = False
            out = [pa.array(x[follows]) for x in (key, name, rare, name[leader], rare[leader])]
            yield pa.RecordBatch.from_arrays(out, ["key", "class", "rare", "leader", "leader_rare"])
            carried = rows[:, [leader[-1], -1]]

    listed = documents.select("text").mapInArrow(keys, "class long, rare long, keys array<long>")
    rows = listed.select(F.explode("keys").alias("key"), "class", "rare")
    rows = rows.repartition("key").sortWithinPartitions("key", "rare", "class")
    return rows.mapInArrow(shared, "key long, class long, rare long, leader long, leader_rare long")


def verified(pairs: DataFrame, classes: DataFrame, documents: DataFrame) -> DataFrame:
    """The ``pairs`` (``a, b``) of classes that link.

    Texts are shuffled, not their sets: compressed, they take a fraction of the room."""
    sides = [classes.select(*[F.col(c).alias(f"{c}_{s}") for c in ("class", "n", "sketch", "source")]) for s in "ab"]
    both = pairs.join(sides[0], F.col("a") == F.col("class_a")).join(sides[1], F.col("b") == F.col("class_b"))
    apart = F.aggregate(
        F.zip_with("sketch_a", "sketch_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda t, x: t + x
    )
    # Sets that differ in d shingles have (n_a + n_b - d) / 2 in common.
    possible = 100 * F.least("n_a", "n_b") >= 75 * F.greatest("n_a", "n_b")
    # Sketches of different sizes can't be compared.
    close = (F.size("sketch_a") != F.size("sketch_b")) | (7 * apart <= F.col("n_a") + F.col("n_b"))
    near = materialize(both.filter(possible & close).select("a", "b", "source_a", "source_b"), "candidates")
    few = near.count() <= _BROADCAST_PAIRS  # else the texts are shuffled to the pairs

    def with_text(wanted: DataFrame, side: str) -> DataFrame:
        texts = documents.select(_source().alias(f"source_{side}"), F.col("text").alias(f"text_{side}"))
        return texts.join(F.broadcast(wanted) if few else wanted, f"source_{side}").drop(f"source_{side}")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, x, x_class = None, None, None
        for batch in batches:
            linked = []
            for a, b, text_a, text_b in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), batch["text_a"], batch["text_b"]):
                text_a = text_a.as_py()
                if text_a != last:  # rows with the same first text mostly follow each other
                    last, x = text_a, shingle_set(text_a)
                    x_class = _class_of(x)
                y = shingle_set(text_b.as_py())
                # Rows may share a doc_id and yet have texts of other classes.
                if x_class == a and _class_of(y) == b:
                    common = len(np.intersect1d(x, y, True))
                    if 100 * common >= 75 * (len(x) + len(y) - common):
                        linked.append((a, b))
            columns = zip(*linked) if linked else ([], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["a", "b"])

    first = with_text(near.select("a", "source_a").distinct(), "a")
    second = with_text(near.select("a", "b", "source_b"), "b")
    return second.join(first, "a").select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def group_near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``documents`` (``doc_id, text``).

    ``component_id`` is the smallest doc_id reachable by links, its own included. Texts without
    words link with nothing. Rows without doc_id link like others, and name no component.
    """
    described = materialize(describe(documents), "shingled")
    rows = described.filter("n >= 0")
    classes = rows.filter("n > 0").groupBy("class").agg(
        F.first("n").alias("n"), F.first("sketch").alias("sketch"), F.coalesce(F.min("doc_id"), F.min("source")).alias("source")
    )
    lists = materialize(index_lists(documents, _frequent_shingles(described)), "index-lists")
    # Each class first meets the one class that leads most of its lists.
    met = lists.groupBy("class", "leader").agg(F.count("*").alias("lists"))
    stars = met.groupBy(F.col("class").alias("b")).agg(F.max_by("leader", F.struct("lists", "leader")).alias("a"))
    stars = materialize(stars.select("a", "b"), "first-pairs")
    links = materialize(verified(stars, classes, documents), "links")
    groups = components(links)

    # What is still apart but shares an index list: the smaller groups against the others.
    leaders = lists.select("key", F.col("leader").alias("class"), F.col("leader_rare").alias("rare"))
    members = lists.select("key", "class", "rare").union(leaders.distinct())
    members = members.join(classes.select("class", "n"), "class").join(groups.withColumnRenamed("node", "class"), "class", "left")
    members = members.select(
        "key",
        "class",
        "n",
        # As many shingles it can share with those of the list that it meets in no other way.
        F.when(F.col("key") % 2 == 0, F.col("n")).otherwise(F.col("n") - F.col("rare")).alias("common"),
        F.expr("rare + ceil(0.75 * n) <= n").alias("few_rare"),
        F.coalesce("component", "class").alias("component"),
    )
    largest = (
        members.groupBy("key", "component")
        .agg(F.count("*").alias("n"), F.min("n").alias("least"))
        .groupBy("key")
        .agg(F.max_by("component", "n").alias("largest"), F.count("*").alias("groups"), F.min("least").alias("least"))
        .filter("groups > 1")
    )
    # Similar sets have 3/7 of their summed sizes in common, and sizes within a quarter of each other.
    able = members.join(largest, "key").filter("7 * common >= 3 * (n + greatest(least, 0.75 * n))")
    members = materialize(able.drop("least", "groups"), "apart")
    small = members.filter("component != largest").selectExpr(
        "key", "class AS x", "component AS own", "n AS size", "common AS most", "few_rare AS also_few"
    )
    apart = members.join(small, "key").filter(
        "component != own and (component = largest or class < x) and 7 * least(common, most) >= 3 * (n + size)"
    )
    # Similar sets differ in so few places that their prefixes of rare shingles share several.
    least = F.expr("if(few_rare and also_few, 1, ceil(3 * (n + size) / 7) + 1 - ceil(0.75 * greatest(n, size)))")
    pairs = apart.select(F.least("class", "x").alias("a"), F.greatest("class", "x").alias("b"), least.alias("least"))
    pairs = pairs.groupBy("a", "b", "least").count().filter("count >= least").select("a", "b")
    more = verified(pairs.join(stars, ["a", "b"], "left_anti"), classes, documents)
    groups = components(links.union(more))

    named = rows.join(groups.withColumnRenamed("node", "class"), "class", "left").select(
        "doc_id", "n", F.coalesce("component", "class").alias("component")
    )
    smallest = named.filter("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return named.join(smallest, "component", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one_of_each_group(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each group, the first one in their order.

    Rows count each on their own, whether or not they have a doc_id or share it."""
    rows = documents.select(whole_row(documents).alias("row"), F.monotonically_increasing_id().alias("id"))
    rows = materialize(rows, "numbered-documents")
    groups = group_near_duplicates(rows.select(F.col("id").alias("doc_id"), "row.text"))
    others = groups.filter("doc_id != component_id").select(F.col("doc_id").alias("id"))
    return rows.join(others, "id", "left_anti").select("row.*")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every one of the ``documents``."""
    return group_near_duplicates(read_corpus(spark, root, "documents"))
