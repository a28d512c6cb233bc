"""Phrase mining: which words stand together more often than chance has it.

A phrase of 2 to 5 words scores by how often it occurs against how often its two parts do,
at its weakest cut. Every count is exact and taken per language over the whole corpus.

*Counting.* A phrase can only be frequent if all shorter phrases in it are, and most aren't.
So words are counted first, then pairs of frequent words, then three words in two frequent pairs.
Of pairs and threes only keys are counted, numbers made from the words. The last pass over the
texts writes out and counts the phrases whose parts are all frequent. Tasks know what is frequent
from tables of bits of fixed size: a hit by chance costs a row more to count and changes no
result. Each task adds up its texts before it sends counts.

*Estimation.* The counts are laid out as two sorted streams. In prefix order, words compared
from the left, a phrase follows its beginnings: the last phrase of ``k`` words before it
is its first ``k`` words. In suffix order, compared from the right, it follows its endings.
An extension that occurs as often as the phrase itself leaves room for no other, so it is
the phrase's next neighbour. One pass over each stream therefore finds all left, right
and extension counts, and a merge join puts the two in step; nothing is looked up.

Texts are lower-cased (A-Z only). ``.,;:!?`` and line ends part phrases, spaces and tabs part
words. Null texts have no words; a null language counts as ``und``. Repeated rows count as
often as they occur. Other columns are ignored, and an empty corpus gives no phrases.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.tables import read_corpus
from fleetlens.plans.numbering import number_rows
from fleetlens.plans.workspace import materialize

MAX_WORDS = 5
#: Phrases of 2 to so many words are counted by their keys first.
_KEYED_WORDS = 3
#: Bits of a table of frequent keys (8 MB), whatever the corpus holds.
_FILTER_BITS = 1 << 26
#: Bits of a key: so many that rare phrases seldom share one, even in a corpus of terabytes.
_KEY_BITS = 40
#: A task splits and counts so many bytes of text at once.
_CHUNK_BYTES = 10_000_000
_ROWS = 100_000

_SEPARATORS = b".,;:!?\n\x0b\x0c\r"
_PLAIN = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t" + _SEPARATORS, b"abcdefghijklmnopqrstuvwxyz " + b"\n" * len(_SEPARATORS)
)
_COUNTS = "lang string, phrase string"


def _numbered(texts: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    """The distinct words of some texts, and the number of each word in turn; 0 is the end of a piece."""
    plain = b"\n".join([b"", *texts, b""]).translate(_PLAIN).replace(b"\n", b" \n ")
    words = pc.split_pattern(pa.array([plain], pa.large_binary()), b" ").flatten().dictionary_encode()
    # The first of all is the empty word, which stands between two spaces, the second a line end.
    numbers = words.indices.to_numpy().astype(np.int64) - 1
    return words.dictionary[1:].to_pylist(), numbers[numbers >= 0]


def _word_hashes(lang: str, names: list[bytes]) -> np.ndarray:
    """As Spark's ``xxhash64(lang, word)``."""
    seed = xxhash.xxh64_intdigest(lang.encode(), 42)
    return np.fromiter((xxhash.xxh64_intdigest(name, seed) for name in names), np.uint64, len(names))


def _has(frequent: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slots = keys % _FILTER_BITS
    return (frequent[slots >> 3] >> (slots & 7) & 1).astype(bool)


def _candidates(
    lang: str, names: list[bytes], numbers: np.ndarray, frequent: tuple[np.ndarray, ...]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For phrases of one word, of two words and so on: where those start that can be frequent, and
    their keys. ``frequent`` has a table of bits for each size counted so far."""
    word_hashes = _word_hashes(lang, names)[numbers]
    at = np.flatnonzero(numbers)
    hashes = word_hashes[at]
    for size in range(1, MAX_WORDS + 1):
        keys = (hashes >> np.uint64(64 - _KEY_BITS)).astype(np.int64)
        if size <= len(frequent):
            known = _has(frequent[size - 1], keys)
            at, hashes, keys = at[known], hashes[known], keys[known]
        yield at, keys
        # A phrase goes on where another one of its size starts at the next word.
        starts = np.zeros(len(numbers), bool)
        starts[at] = True
        goes_on = starts[at + 1]
        at = at[goes_on]
        hashes = hashes[goes_on] * np.uint64(31) + word_hashes[at + size]


def _rows(lang: str, phrases: list[bytes], counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    for i in range(0, len(phrases), _ROWS):
        some = pa.array(phrases[i : i + _ROWS], pa.binary()).cast(pa.string())
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(some), pa.string()), some, pa.array(counts[i : i + _ROWS])], ["lang", "phrase", "f"]
        )


def _count_words(lang: str, names: list[bytes], numbers: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The words of one chunk. The phrase '' counts all words."""
    counts = np.bincount(numbers, minlength=len(names))
    counts[0] = counts[1:].sum()
    yield from _rows(lang, [b"", *names[1:]], counts)


def _count_keys(lang: str, names: list[bytes], numbers: np.ndarray, *frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Keys of the phrases of one chunk that have one word more than those in ``frequent``."""
    _, keys = next(islice(_candidates(lang, names, numbers, frequent), len(frequent), None))
    keys, counts = np.unique(keys, return_counts=True)
    for i in range(0, len(keys), _ROWS):
        yield pa.RecordBatch.from_arrays([pa.array(keys[i : i + _ROWS]), pa.array(counts[i : i + _ROWS])], ["key", "f"])


def _count_phrases(
    lang: str, names: list[bytes], numbers: np.ndarray, *frequent: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Phrases of two words and more of one chunk that can be frequent."""
    # Number of the phrase one word shorter that starts at each word.
    shorter, phrases = numbers.copy(), names
    for size, (at, _) in enumerate(islice(_candidates(lang, names, numbers, frequent), 1, None), 2):
        found, inverse, counts = np.unique(
            shorter[at] << 32 | numbers[at + size - 1], return_inverse=True, return_counts=True
        )
        phrases = [phrases[k >> 32] + b" " + names[k & 0xFFFFFFFF] for k in found.tolist()]
        yield from _rows(lang, phrases, counts)
        shorter[at] = inverse


def _counts(docs: DataFrame, columns: str, count: Callable[..., Iterator[pa.RecordBatch]], *frequent) -> DataFrame:
    """What ``count`` finds in the texts, chunk by chunk, with ``f`` added up by ``columns``.
    ``frequent`` are the tables of bits that ``count`` needs."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [table.value for table in frequent]
        chunks: dict[str, list[bytes]] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            while chunks:
                lang, texts = chunks.popitem()
                yield from count(lang, *_numbered(texts), *tables)

        waiting = 0
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for lang, text in zip(langs, batch.column("text").cast(pa.binary()).to_pylist()):
                if text:
                    chunks.setdefault(lang, []).append(text)
                    waiting += len(text)
                    if waiting >= _CHUNK_BYTES:
                        yield from flush()
                        waiting = 0
        yield from flush()

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    names = [column.split()[0] for column in columns.split(", ")]
    return texts.mapInArrow(counted, f"{columns}, f long").groupBy(*names).agg(F.sum("f").alias("f"))


def _frequent_bits(frequent: DataFrame):
    """The table of bits that tells tasks which keys are in ``frequent``."""
    set_bits = (
        frequent.select((F.col("key") % _FILTER_BITS).alias("slot"))
        .groupBy(F.expr("slot >> 5").alias("at"))
        .agg(F.expr("bit_or(1L << cast(slot & 31 AS int))").alias("bits"))
    )
    # At most _FILTER_BITS / 32 rows.
    found = set_bits.toArrow()
    bits = np.zeros(_FILTER_BITS // 32, "<u4")
    bits[found.column("at").to_numpy()] = found.column("bits").to_numpy().astype("<u4")
    return frequent.sparkSession.sparkContext.broadcast(bits.view(np.uint8))


def _counted_phrases(docs: DataFrame, words: DataFrame, min_count: int) -> DataFrame:
    """Counts of the phrases of two words and more whose parts are frequent."""
    word_key = F.shiftrightunsigned(F.xxhash64("lang", "phrase"), 64 - _KEY_BITS)
    frequent = [_frequent_bits(words.select(word_key.alias("key")))]
    for _ in range(2, _KEYED_WORDS + 1):
        keys = _counts(docs, "key long", _count_keys, *frequent)
        frequent.append(_frequent_bits(keys.filter(F.col("f") >= min_count)))
    return _counts(docs, _COUNTS, _count_phrases, *frequent)


def frequent_phrases(docs: DataFrame, min_count: int = 100) -> DataFrame:
    """``lang, phrase, f``: every phrase of 1 to 5 words that occurs ``min_count`` times in its
    language, and the number of all words as the phrase ''."""
    enough = F.col("f") >= min_count
    words = materialize(_counts(docs, _COUNTS, _count_words).filter(enough), "phrase-counts")
    longer = materialize(_counted_phrases(docs, words, min_count).filter(enough), "phrase-counts")
    return words.unionByName(longer)


def _stream(counts: DataFrame, words: str, part: str) -> DataFrame:
    """One pass over the counts in the order of ``words``: the counts of a phrase's first 1 to 4
    words in that order (``part``1 …), and whether an extension occurs as often."""
    order = Window.partitionBy("lang", F.col(words)[0]).orderBy(words)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    seen = [
        F.last(F.when(F.size("words") == k, F.col("f")), ignorenulls=True).over(before).alias(f"{part}{k}")
        for k in range(1, MAX_WORDS)
    ]
    longer = F.lead(F.size("words")).over(order) > F.size("words")
    covered = F.coalesce(longer & (F.lead("f").over(order) >= F.col("f")), F.lit(False))
    return counts.select("lang", "phrase", "words", "f", *seen, covered.alias(f"{part}_covered"))


def phrase_scores(counts: DataFrame) -> DataFrame:
    """Score all phrases of two words and more in a table of ``frequent_phrases``.

    ``a`` is a phrase's count, ``l`` and ``r`` those of its parts at the cut that scores lowest,
    ``n`` the words of its language, and the score ``floor(1000 * a * n / (l * r))``. Phrases that
    always stand inside the same longer one are left out.
    """
    totals = counts.filter(F.col("phrase") == "").select("lang", F.col("f").alias("n"))
    phrases = counts.filter(F.col("phrase") != "").withColumn("words", F.split("phrase", " "))
    several = F.size("words") > 1
    prefixes = _stream(phrases, "words", "l").filter(several & ~F.col("l_covered"))
    suffixes = _stream(phrases.withColumn("ending", F.reverse("words")), "ending", "r").filter(several & ~F.col("r_covered"))
    both = prefixes.join(suffixes.drop("words", "f").hint("merge"), ["lang", "phrase"]).join(totals, "lang")
    exact = "cast({} AS decimal(19, 0))"
    cuts = []
    for k in range(1, MAX_WORDS):
        rests = "CASE size(words) " + " ".join(f"WHEN {m} THEN r{m - k}" for m in range(k + 1, MAX_WORDS + 1)) + " END"
        score = f"(1000BD * {exact.format('f')} * {exact.format('n')}) div ({exact.format(f'l{k}')} * {exact.format(rests)})"
        cuts.append(f"CASE WHEN size(words) > {k} THEN struct({score} AS score, {k} AS k, l{k} AS l, {rests} AS r) END")
    best = F.expr(f"array_min(filter(array({', '.join(cuts)}), c -> c IS NOT NULL))")
    return both.withColumn("cut", best).select("lang", "phrase", F.col("f").alias("a"), "cut.l", "cut.r", "n", "cut.score")


def collocations(docs: DataFrame, min_count: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by score, then count, then text, with ``rank``."""
    scored = phrase_scores(frequent_phrases(docs, min_count))
    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    ranked = number_rows(scored, order, partition_by=["lang"], name="rank", stage_input=True)
    return ranked.filter(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def corpus_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The strongest phrases of each language in the documents."""
    return collocations(read_corpus(spark, root, "documents"))
