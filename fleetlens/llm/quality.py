"""Quality rules: documents whose characters or common words are unlike their language.

Two histograms describe a document: its characters by class, and its words by how often it
uses each common function word. The same histograms summed over all documents of a language
are that language's reference. A document is rejected if the Jensen-Shannon distance (0 equal,
1 disjoint) of either histogram from its reference passes a limit. Short documents give
noisy histograms, so each comparison has a minimum length and passes below it. So does any
document of a language with too little text for a reference. Documents without a language are
judged by their characters if their common words show one of the listed languages.

Two plain rules come first: too few words, or too many words inside repeated word windows.
Everything is column expressions; the references are one row with an entry for each language.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.tables import read_corpus, whole_row
from fleetlens.plans.workspace import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Words from which a document's characters and common words are judged.
MIN_WORDS_CHARACTERS = 50
MIN_WORDS_COMMON = 100
MAX_CHARACTER_DISTANCE = 0.25
MAX_COMMON_DISTANCE = 0.23
#: Words from which a language's documents make a reference.
MIN_REFERENCE_WORDS = 10_000
#: Frequent function words by language.
COMMON_WORDS = {
    "en": "the of and to in a is that it with",
    "fr": "le la de les et un une des en que",
    "de": "der die und das den ein von zu mit ist",
    "es": "el la de los y un una en que por",
}
_ALL_COMMON = sorted({w for words in COMMON_WORDS.values() for w in words.split()})
_BLANKS = "[\\x20\\x09-\\x0D]+"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def running(values: Column, start: Column, add: Callable[[Column, Column], Column], block: int = 64) -> Column:
    """The fold of an array up to and with each of its elements. ``add`` must be associative and
    ``start`` neutral: blocks are folded once, so long arrays don't take quadratic time."""

    def fold(part: Column, first: Column) -> Column:
        return F.aggregate(part, first, add)

    def over(values: Column) -> Column:
        blocks = F.sequence(F.lit(0), F.floor(F.size(values) / block).cast("int"))
        folded = F.transform(blocks, lambda k: fold(F.slice(values, k * block + 1, F.lit(block)), start))

        def up_to(before: Column) -> Column:
            return F.transform(
                values,
                lambda _, i: fold(
                    F.slice(values, i - i % block + 1, i % block + 1), F.get(before, F.floor(i / block).cast("int"))
                ),
            )

        before = bind(folded, lambda f: F.transform(f, lambda _, k: fold(F.slice(f, F.lit(1), k), start)))
        return bind(before, up_to)

    return bind(values, over)


def word_list(text: Column) -> Column:
    return F.filter(F.split(text, _BLANKS), lambda w: w != "")


def repeated_words(words: Column) -> Column:
    """How many words lie in three-word windows that the list has twice or more.

    Windows are compared by 64-bit hash within one text."""
    hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)),
    )

    def covered(found: Column) -> Column:
        ordered = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = bind(
            ordered,
            lambda s: F.filter(
                s,
                lambda x, k: F.coalesce(F.get(s, k - 1)["h"] == x["h"], F.lit(False))
                | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False)),
            ),
        )
        # A window adds the words up to the next repeated window, three at most.
        return bind(
            F.array_sort(F.transform(again, lambda x: x["i"])),
            lambda p: F.aggregate(
                F.transform(p, lambda at, k: F.least(F.lit(3), F.coalesce(F.get(p, k + 1) - at, F.lit(3)))),
                F.lit(0),
                lambda total, n: total + n,
            ),
        )

    several = bind(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
    return F.when(F.size(words) > 3, several).otherwise(0)


def text_measures(text: Column) -> Column:
    """``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` of a text."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))

    def of_words(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.regexp_replace(text, "[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
            bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
        )

    return bind(word_list(text), of_words)


def histograms(text: Column) -> Column:
    """``characters``: lower-case letters, capitals, digits, punctuation, others;
    ``common``: uses of each common word, and all other words."""

    def count(of: Column, kind: str) -> Column:
        return F.length(of) - F.length(F.regexp_replace(of, f"[{kind}]+", ""))

    def characters(rest: Column) -> Column:
        kinds = [count(rest, k) for k in ("\\p{Lu}", "\\p{Nd}", ".,;:!?'\"()-")]
        others = F.length(rest) - kinds[0] - kinds[1] - kinds[2]
        return F.array(count(text, "\\p{Ll}"), *kinds, others)

    def common(words: Column) -> Column:
        uses = F.filter(words, lambda w: w.isin(_ALL_COMMON))
        return bind(
            uses,
            lambda u: F.array(
                *[F.size(u) - F.size(F.array_remove(u, w)) for w in _ALL_COMMON], F.size(words) - F.size(u)
            ),
        )

    return F.struct(
        bind(F.regexp_replace(text, "[\\p{Ll}\\x20\\x09-\\x0D]+", ""), characters).alias("characters"),
        bind(word_list(F.lower(text)), common).alias("common"),
    )


def distance(a: Column, b: Column) -> Column:
    """Jensen-Shannon distance of two histograms of counts; 0 if either is empty."""

    def shares(counts: Column) -> Column:
        total = F.aggregate(counts, F.lit(0.0), lambda t, n: t + n)
        return bind(total, lambda t: F.transform(counts, lambda n: n / F.greatest(t, F.lit(1.0))))

    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    def divergence(p: Column, q: Column) -> Column:
        terms = F.zip_with(p, q, lambda x, y: part(x, y) + part(y, x))
        return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda t, x: t + x) / 2))

    empty = F.aggregate(a, F.lit(0.0), lambda t, n: t + n) * F.aggregate(b, F.lit(0.0), lambda t, n: t + n) == 0
    return F.when(empty, 0.0).otherwise(bind(shares(a), lambda p: bind(shares(b), lambda q: divergence(p, q))))


def measure(documents: DataFrame) -> DataFrame:
    """``row`` (all columns of ``documents``), the measures ``m`` and histograms ``h`` of its
    text, and its ``language``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return documents.select(
        whole_row(documents).alias("row"),
        text_measures(text).alias("m"),
        histograms(text).alias("h"),
        F.col("lang").alias("language"),
    )


def language_references(measured: DataFrame) -> DataFrame:
    """``references``, in one row: ``language, characters, common`` of each language with enough
    text, the histograms summed over all its documents."""
    sums = [F.sum(F.get(F.col("h.characters"), F.lit(i))).cast("double") for i in range(5)]
    uses = [F.sum(F.get(F.col("h.common"), F.lit(i))).cast("double") for i in range(len(_ALL_COMMON) + 1)]
    summed = measured.filter("language is not null").groupBy("language")
    summed = summed.agg(F.array(*sums).alias("characters"), F.array(*uses).alias("common"), F.sum("m.n_words").alias("n_words"))
    enough = summed.filter(F.col("n_words") >= MIN_REFERENCE_WORDS)
    return enough.agg(F.collect_list(F.struct("language", "characters", "common")).alias("references"))


def judge_quality(measured: DataFrame) -> DataFrame:
    """``row``, the measures of its text, ``base_failed``, ``character_distance``,
    ``common_distance`` and ``kept``, from the result of ``measure``.

    A null text is empty and fails for its length. Repeated rows are judged alike.
    """

    def own(reference: Column) -> Column:
        shown = reference["language"].isin(list(COMMON_WORDS)) & (
            distance(F.col("h.common"), reference["common"]) <= MAX_COMMON_DISTANCE
        )
        return F.when(F.col("language").isNull(), shown).otherwise(reference["language"] == F.col("language"))

    def nearest(histogram: str) -> Column:
        found = F.transform("own", lambda r: distance(F.col(f"h.{histogram}"), r[histogram]))
        return F.coalesce(F.array_min(found), F.lit(0.0))

    measured = measured.crossJoin(F.broadcast(language_references(measured))).withColumn("own", F.filter("references", own))
    judged = measured.select(
        "row",
        "m.*",
        nearest("characters").alias("character_distance"),
        nearest("common").alias("common_distance"),
    )
    few = F.col("n_words") < MIN_WORDS
    repeated = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    unlike = ((F.col("n_words") >= MIN_WORDS_CHARACTERS) & (F.col("character_distance") > MAX_CHARACTER_DISTANCE)) | (
        (F.col("n_words") >= MIN_WORDS_COMMON) & (F.col("common_distance") > MAX_COMMON_DISTANCE)
    )
    return judged.withColumn("base_failed", few | repeated).withColumn("kept", ~(few | repeated | unlike))


def keep_good_documents(documents: DataFrame) -> DataFrame:
    """``documents`` without those that a quality rule rejects."""
    return judge_quality(measure(documents)).filter("kept").select("row.*")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The measures and verdict of every one of the ``documents``."""
    documents = read_corpus(spark, root, "documents")
    measured = measure(documents).select(F.struct("row.doc_id").alias("row"), "m", "h", "language")
    return judge_quality(materialize(measured, "quality")).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "character_distance", "common_distance",
    )
