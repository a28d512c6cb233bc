"""Personal data: known formats, and identifiers found through the words before them.

Emails, IP addresses, card and phone numbers have patterns of their own. Others are found by
bootstrapping. Seeds are the known formats and long hexadecimal keys. The up to two words before
an identifier, on one line, are its context; identifiers in a list share that of the first. A context's confidence is the share of its distinct identifiers that are
known; a trusted context makes all identifiers behind it known. This repeats on the graph of
contexts and identifiers until a round finds nothing new.

Positions count code points, ends are exclusive. The known formats' spans always stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.quality import bind, running
from fleetlens.llm.tables import read_corpus
from fleetlens.plans.workspace import materialize

#: Possessive repeats and look-behinds keep each search linear in long runs; matches are those
#: of the plain patterns.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "other"]
_LETTERS = r"\p{L}\p{M}_@+/.\-"
_APART = rf"[^{_LETTERS}\p{{N}}]"
_WORD = rf"(?<![{_LETTERS}\p{{N}}])[{_LETTERS}]++"
#: Up to two words without digits, then a word with a digit.
_IN_CONTEXT = (
    rf"(?:(?:{_WORD}[^{_LETTERS}\p{{N}}\n]++)?{_WORD}{_APART}++)?"
    rf"(?<![{_LETTERS}\p{{N}}])[A-Za-z_@+/.-]*+[0-9][A-Za-z0-9_@+/.-]*+"
)
_IDENTIFIER = r"[A-Za-z0-9_@+/.-]*$"
_KEY = "^[0-9a-fA-F]{32,}$"
MIN_CONFIDENCE = 0.5
MIN_KNOWN = 3


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        # Leading zeros don't count towards a part's size.
        return F.forall(F.split(match, "\\."), lambda p: F.regexp_replace(p, "^0+", "").rlike("^(|[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "phone":
        return F.length(digits).between(10, 15)
    if kind == "card":

        def luhn(number: Column) -> Column:
            values = F.transform(F.split(F.reverse(number), ""), lambda d, i: d.cast("int") * (1 + i % 2))
            return F.aggregate(values, F.lit(0), lambda t, v: t + v - F.when(v > 9, 9).otherwise(0)) % 10 == 0

        return bind(digits, lambda d: F.when(F.length(d).between(14, 19), luhn(d)).otherwise(False))
    return F.lit(True)


def _matches(text: Column, pattern: str, kind: str = "") -> Column:
    """``start, text`` of the valid matches of a pattern."""

    def place(found: Column) -> Column:
        # Each match with the gap before it; the running sum is where it ends.
        sizes = F.zip_with(
            F.slice(found["gaps"], F.lit(1), F.size(found["matches"])),
            found["matches"],
            lambda gap, m: F.length(gap) + F.length(m),
        )
        placed = bind(
            sizes,
            lambda s: F.zip_with(
                running(s, F.lit(0), lambda a, x: a + x),
                found["matches"],
                lambda end, m: F.struct((end - F.length(m)).alias("start"), m.alias("text")),
            ),
        )
        return F.filter(placed, lambda m: _valid(kind, m["text"]))

    found = F.struct(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("matches"), F.split(text, pattern, -1).alias("gaps")
    )
    nothing = F.array().cast("array<struct<start:int,text:string>>")
    return F.when(text.rlike(pattern), bind(found, place)).otherwise(nothing)


def _base_spans(text: Column) -> Column:
    return F.concat(*[_as_spans(_matches(text, p, kind), k) for k, (kind, p) in enumerate(PATTERNS.items())])


def _as_spans(found: Column, kind: int) -> Column:
    return F.transform(
        found,
        lambda m: F.struct(m["start"].alias("start"), F.lit(kind).alias("kind"), (m["start"] + F.length(m["text"])).alias("end")),
    )


def _candidates(near: Column) -> Column:
    """``context, identifier, start, end`` of the matches of ``_IN_CONTEXT``."""

    def split(m: Column) -> Column:
        def parts(value: Column) -> Column:
            before = F.substring(m["text"], F.lit(1), F.length(m["text"]) - F.length(value))
            end = m["start"] + F.length(m["text"])
            return F.struct(
                F.lower(F.trim(F.regexp_replace(before, f"{_APART}+", " "))).alias("context"),
                value.alias("identifier"),
                (end - F.length(value)).alias("start"),
                end.alias("end"),
            )

        return bind(F.regexp_extract(m["text"], _IDENTIFIER, 0), parts)

    def carried(found: Column) -> Column:
        """No words of its own: an identifier follows another one, and shares its context."""

        contexts = bind(
            F.transform(found, lambda x: x["context"]),
            lambda c: running(c, F.lit(""), lambda a, x: F.when(x == "", a).otherwise(x)),
        )
        return F.zip_with(
            found,
            contexts,
            lambda x, c: F.struct(c.alias("context"), x["identifier"].alias("identifier"), x["start"].alias("start"), x["end"].alias("end")),
        )

    return bind(F.transform(near, split), lambda f: F.when(F.exists(f, lambda x: x["context"] == ""), carried(f)).otherwise(f))


def _reach(base: Column, points: Column) -> Column:
    """For each point, the largest end of the spans in ``base`` that start before it, or 0. Spans and
    points are sorted together, so long texts don't compare each with each."""
    spans = F.transform(base, lambda b: F.struct(b["start"].alias("at"), F.lit(1).alias("span"), b["end"].alias("value"), F.lit(-1).alias("i")))
    asked = F.transform(points, lambda p, i: F.struct(p.alias("at"), F.lit(0).alias("span"), F.lit(0).alias("value"), i.alias("i")))

    def answers(events: Column) -> Column:
        reached = running(F.transform(events, lambda e: e["value"]), F.lit(0), lambda a, x: F.greatest(a, x))
        both = F.zip_with(events, reached, lambda e, r: F.struct(e["i"].alias("i"), r.alias("reach")))
        return F.transform(F.array_sort(F.filter(both, lambda x: x["i"] >= 0)), lambda x: x["reach"])

    return bind(F.array_sort(F.concat(spans, asked)), answers)


def _against_base(found: Column, base: Column) -> Column:
    """Candidates that don't start inside a known format's span, and whether they overlap one."""

    def marked(found: Column) -> Column:
        inside = _reach(base, F.transform(found, lambda x: x["start"]))
        overlap = _reach(base, F.transform(found, lambda x: x["end"]))
        reached = F.zip_with(inside, overlap, lambda i, o: F.struct(i.alias("inside"), o.alias("overlap")))
        flagged = F.zip_with(
            found, reached, lambda x, r: F.struct(x.alias("m"), (r["inside"] > x["start"]).alias("inside"), (r["overlap"] > x["start"]).alias("overlaps"))
        )
        return F.filter(flagged, lambda x: ~x["inside"])

    return bind(found, marked)


def known_identifiers(candidates: DataFrame) -> DataFrame:
    """``identifier``: those reached from the seeds. ``candidates`` has ``context, identifier,
    seed``."""
    graph = materialize(candidates.groupBy("context", "identifier").agg(F.max("seed").alias("seed")), "contexts")
    known = graph.filter("seed").select("identifier").distinct()
    size = known.count()
    while True:
        marked = graph.join(known.withColumn("known", F.lit(True)), "identifier", "left")
        scores = marked.groupBy("context").agg(F.count("known").alias("known"), F.count("*").alias("all"))
        trusted = scores.filter((F.col("context") != "") & (F.col("known") >= MIN_KNOWN) & (F.col("known") >= MIN_CONFIDENCE * F.col("all")))
        found = graph.join(trusted.select("context"), "context", "left_semi").select("identifier")
        known = materialize(known.union(found).distinct(), "identifiers")
        before, size = size, known.count()
        if size == before:
            return known


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id, base, spans`` for every row of ``documents`` (``doc_id, text``).

    Both are arrays of ``start, kind, end`` in order, ``kind`` counting in ``KINDS``. ``spans``
    adds the identifiers found by context that no known format overlaps. Null texts are empty;
    rows of equal doc_id and text get equal results.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    scanned = documents.select(
        "doc_id",
        F.xxhash64("doc_id", "text").alias("key"),
        F.array_sort(_base_spans(text)).alias("base"),
        _matches(text, _IN_CONTEXT).alias("near"),
    )
    scanned = materialize(scanned, "personal-data")
    # The later groups of digits in a card or phone number are no identifiers.
    candidates = scanned.select("key", F.explode(_against_base(_candidates(F.col("near")), F.col("base"))).alias("c"))
    candidates = candidates.select("key", "c.m.*", "c.overlaps")
    candidates = candidates.withColumn("seed", F.col("overlaps") | F.col("identifier").rlike(_KEY))
    known = known_identifiers(candidates.select("context", "identifier", "seed"))
    more = (
        candidates.filter("not overlaps")
        .join(known, "identifier", "left_semi")
        .groupBy("key")
        .agg(F.collect_set(F.struct("start", F.lit(len(KINDS) - 1).alias("kind"), "end")).alias("more"))
    )
    joined = scanned.select("doc_id", "key", "base").join(more, "key", "left")
    spans = F.when(F.col("more").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", "more")))
    return joined.select("doc_id", "base", spans.alias("spans"))


def _listed(spans: str) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every one of the ``documents``."""
    found = find_personal_data(read_corpus(spark, root, "documents").select("doc_id", "text"))

    def count(kind: int) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    counts = [count(k) for k in range(len(PATTERNS))]
    return found.select("doc_id", *counts, F.sha2(_listed("base"), 256).alias("base_sha256"), _listed("spans").alias("spans"))
