"""Line deduplication: delete later copies of runs of lines that repeat in the corpus.

A document is the sequence of ids (64-bit hashes) of its lines that have words. As in suffix
array construction by prefix doubling, the name of the 2^(k+1) lines from a place follows from
two names of 2^k lines, so a few doublings name every stretch. Places whose stretches share
a name are an interval of the suffix array with at least that common prefix. The intervals
are found by grouping the names, so the array itself is never sorted.

From each line, the shortest stretch of at least ``min_words`` words is named forwards and
backwards. Together these stretches cover every maximal repeated run of that many words,
and nothing else. One place of each interval, the first by doc_id and line, keeps its
lines. All others lose them, except places that overlap the kept one: they are no later copies.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.quality import bind
from fleetlens.llm.tables import read_corpus, whole_row
from fleetlens.plans.workspace import materialize

MIN_WORDS = 50
_WORD = "[^\\x20\\x09-\\x0D]+"


def _names(ids: Column, levels: int) -> Column:
    """Level k holds the name of the 2^k lines from each place; past the end they are partial
    and never used."""

    def doubled(level: int) -> Callable[[Column], Column]:
        def add_level(names: Column) -> Column:
            last, width = F.get(names, F.lit(level)), 1 << level
            longer = bind(last, lambda p: F.transform(p, lambda x, i: F.xxhash64(x, F.get(p, i + width))))
            return F.concat(names, F.array(longer))

        return add_level

    names = F.array(ids)
    for level in range(levels):
        names = bind(names, doubled(level))
    return names


def _stretches(lines: Column, min_words: int) -> Column:
    """``name, first, last`` of the shortest stretches of ``min_words`` words, from each line on
    and up to each line. ``lines`` has ``id, at, words``: the line's place and its words."""
    levels = max(0, min_words.bit_length() - 1)

    def reach(near: Column) -> Column:
        """How many lines from the first on have enough words; null if all have too few."""
        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("words"))

        def add(a: Column, x: Column) -> Column:
            more = F.struct((a["n"] + 1).alias("n"), (a["words"] + x["words"]).alias("words"))
            return F.when(a["words"] >= min_words, a).otherwise(more)

        return F.aggregate(near, start, add, lambda a: F.when(a["words"] >= min_words, a["n"]))

    def of_names(names: Column) -> Column:
        def stretch(first: Column, n: Column) -> Column:
            # Two overlapping stretches of a power of two cover n lines.
            k = F.floor(F.log2(n)).cast("int")
            level, width = F.get(names, k), F.pow(F.lit(2), k).cast("int")
            return F.struct(
                F.xxhash64(F.get(level, first), F.get(level, first + n - width), n).alias("name"),
                F.get(lines, first)["at"].alias("first"),
                F.get(lines, first + n - 1)["at"].alias("last"),
            )

        def backwards(i: Column, forwards: Column) -> Column:
            first = F.greatest(F.lit(0), i + 1 - min_words)
            n = reach(F.reverse(F.slice(lines, first + 1, i + 1 - first)))
            # Its first line may have found the same stretch.
            own = lambda n: (n > 0) & ~F.get(forwards, i + 1 - n).eqNullSafe(n)
            return bind(n, lambda n: F.when(own(n), stretch(i + 1 - n, n)))

        def both(forwards: Column) -> Column:
            return F.concat(
                F.transform(forwards, lambda n, i: F.when(n > 0, stretch(i, n))),
                F.transform(lines, lambda _, i: backwards(i, forwards)),
            )

        reached = F.transform(lines, lambda _, i: reach(F.slice(lines, i + 1, F.lit(min_words))))
        return F.filter(bind(reached, both), lambda s: s.isNotNull())

    return bind(_names(F.transform(lines, lambda x: x["id"]), levels), of_names)


def _worded_lines(text: Column) -> Column:
    """``id, at, words`` of each line with words."""
    counted = F.transform(
        F.split(text, "\n"),
        lambda line, i: F.struct(
            F.xxhash64(line).alias("id"), i.alias("at"), F.regexp_count(line, F.lit(_WORD)).alias("words")
        ),
    )
    return F.filter(counted, lambda x: x["words"] > 0)


def repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``key, runs``: for each document with later copies, which lines (``first`` to ``last``)
    to delete. ``key`` is that of ``document_key``."""
    lines = bind(_worded_lines(F.coalesce("text", F.lit(""))), lambda x: _stretches(x, min_words))
    places = documents.select("doc_id", document_key().alias("key"), F.explode(lines).alias("s"))
    place = F.struct(F.col("doc_id").isNull().alias("last_of_all"), "doc_id", "key", "s.first")
    places = materialize(places.select("s.name", place.alias("place"), "s.last"), "line-runs")
    kept = places.groupBy("name").agg(F.min(F.struct("place", "last")).alias("kept"), F.max("place").alias("end"))
    kept = kept.filter(F.col("kept.place") != F.col("end")).select("name", "kept")
    overlaps = (F.col("place.key") == F.col("kept.place.key")) & (F.col("place.first") <= F.col("kept.last"))
    return (
        places.join(kept, "name")
        .filter(~overlaps)
        .groupBy("place.key")
        .agg(F.collect_set(F.struct("place.first", "last")).alias("runs"))
    )


def document_key() -> Column:
    """A row's identity: rows of equal doc_id and text are one document, with one result."""
    return F.xxhash64(F.col("doc_id"), F.col("text"))


def mark_repeated_runs(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``row`` (all columns of ``documents``), ``kept_text`` and ``n_deleted`` (lines).

    Needs ``doc_id`` and ``text``. Lines without words inside a deleted run go with it. A text
    of which nothing with words is left becomes empty; a null text stays null. Rows without
    doc_id come after all others.
    """
    marked = documents.select(
        whole_row(documents).alias("row"), document_key().alias("key"), F.col("text").alias("text")
    ).join(repeated_lines(documents, min_words), "key", "left")

    def cut(lines: Column) -> Column:
        deleted = F.flatten(F.transform("runs", lambda r: F.sequence(r["first"], r["last"])))
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), deleted)
        return F.struct(
            F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n").alias("text"),
            (F.size(lines) - F.size(kept)).alias("deleted"),
        )

    marked = marked.withColumn("cut", F.when(F.col("runs").isNotNull(), bind(F.split("text", "\n"), cut)))
    return marked.select(
        "row",
        F.when(F.col("cut").isNull(), F.col("text"))
        .when(F.col("cut.text").rlike(_WORD), F.col("cut.text"))
        .otherwise("")
        .alias("kept_text"),
        F.coalesce(F.col("cut.deleted"), F.lit(0)).alias("n_deleted"),
    )


def delete_repeated_runs(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``documents`` without the later copies of repeated runs; documents of which nothing is
    left go."""
    marked = mark_repeated_runs(documents, min_words).filter((F.col("n_deleted") == 0) | (F.col("kept_text") != ""))
    return marked.select(*[F.col("kept_text" if c == "text" else f"row.`{c}`").alias(c) for c in documents.columns])


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every one of the ``documents`` with the text that line deduplication leaves."""
    documents = read_corpus(spark, root, "documents").select("doc_id", "text")
    return mark_repeated_runs(documents).select("row.doc_id", "n_deleted", F.col("kept_text").alias("text"))
