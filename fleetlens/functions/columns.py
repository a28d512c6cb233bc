"""Scalar column expressions.

Every helper returns a Spark ``Column`` built from ``pyspark.sql.functions`` so the
work stays inside whole-stage code generation; nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.schemas import ANONYMOUS_EVALUATOR, CRITERIA, MAX_SCORE, MIN_SCORE

# Unicode white space as Python's str.strip() sees it: Java's Unicode \s plus the
# information separators U+001C..U+001F.
_EDGE_SPACE = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"
# A year as text: optional sign, ASCII digits, optionally a dot and more ASCII digits.
_YEAR_TEXT = r"^([+-]?[0-9]+)(\.[0-9]+)?$"


# Expressions over all criteria are written as SQL text: one call builds the whole
# expression, where composing Column objects costs one gateway call per node.


def points(criteria: tuple[str, ...] = CRITERIA) -> Column:
    """Integer sum of the criterion scores of one evaluation."""
    return F.expr(" + ".join(f"`{c}`" for c in criteria))


def scores_in_domain(criteria: tuple[str, ...] = CRITERIA) -> Column:
    """True when every score is non-null and within the form's 1..5 range."""
    checks = " AND ".join(f"coalesce(`{c}` BETWEEN {MIN_SCORE} AND {MAX_SCORE}, false)" for c in criteria)
    return F.expr(f"({checks})")


def no_null_scores(criteria: tuple[str, ...] = CRITERIA) -> Column:
    return F.expr("(" + " AND ".join(f"`{c}` IS NOT NULL" for c in criteria) + ")")


def criteria_bad(criteria: tuple[str, ...] = CRITERIA) -> Column:
    """Names of the criteria whose stored score lies outside 1..5, in criterion order."""
    flags = ", ".join(f"CASE WHEN NOT `{c}` BETWEEN {MIN_SCORE} AND {MAX_SCORE} THEN '{c}' END" for c in criteria)
    return F.expr(f"filter(array({flags}), x -> x IS NOT NULL)")


def fixed_decimals(x: Column | str, places: int) -> Column:
    """Text with exactly ``places`` decimals, rounded to nearest with exact ties to even.

    ``format_number`` rounds the exact binary value half-even, which is what Python's
    ``f"{x:.2f}"`` does; ``format_string`` and ``bround`` differ on some inputs. The
    grouping separator cannot appear because scores are far below 1000.
    """
    return F.format_number(F.col(x) if isinstance(x, str) else x, places)


def stars(x: Column | str) -> Column:
    """One star per whole point of the score (the score is truncated, 4.99 gives four)."""
    c = F.col(x) if isinstance(x, str) else x
    return F.repeat(F.lit("⭐"), F.floor(c).cast("int"))


def medal(position: Column | str) -> Column:
    """Podium medals for 1-3, then the ordinal text ``4º``, ``5º``..."""
    p = F.col(position) if isinstance(position, str) else position
    return (
        F.when(p == 1, F.lit("🥇"))
        .when(p == 2, F.lit("🥈"))
        .when(p == 3, F.lit("🥉"))
        .otherwise(F.concat(p.cast("string"), F.lit("º")))
    )


def score_out_of_five(x: Column | str) -> Column:
    """A single criterion score as shown on an evaluation: ``4/5``."""
    c = F.col(x) if isinstance(x, str) else x
    return F.concat(c.cast("string"), F.lit("/5"))


def evaluation_count_text(n: Column | str) -> Column:
    """The evaluation count as shown on a ranking card: ``12 avaliações``."""
    c = F.col(n) if isinstance(n, str) else n
    return F.concat(c.cast("string"), F.lit(" avaliações"))


def vehicle_caption(plate: str = "plate", model: str = "model", fallback: str = "Sem veículo") -> Column:
    """``plate - model``, or the fallback text when there is no plate."""
    return F.when(
        F.col(plate).isNotNull() & (F.col(plate) != ""),
        F.concat_ws(" - ", F.col(plate), F.col(model)),
    ).otherwise(F.lit(fallback))


def default_evaluator(evaluator: str = "evaluator") -> Column:
    """An evaluator left null or empty is recorded as anonymous."""
    return F.coalesce(F.nullif(F.col(evaluator), F.lit("")), F.lit(ANONYMOUS_EVALUATOR))


def clean_text(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (NULL stays NULL)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, _EDGE_SPACE, "")


def parse_year(c: Column | str) -> Column:
    """Whole-number year from cleaned text, truncating decimals; NULL when it does not parse
    or does not fit a 32-bit integer."""
    col = F.col(c) if isinstance(c, str) else c
    whole = F.regexp_extract(col, _YEAR_TEXT, 1)
    return F.when(whole != "", whole.try_cast("int"))


def ntz_literal(value) -> Column:
    """A zone-less timestamp literal from ISO text or a ``datetime``. It goes through text,
    so neither the machine's nor the session's time zone can shift it."""
    text = value if isinstance(value, str) else value.isoformat(sep=" ")
    return F.lit(text).cast("timestamp_ntz")


def zoneless_text(ts: Column | str) -> Column:
    """``dd/MM/yyyy HH:mm`` of a zone-less timestamp, whatever the session's time zone."""
    text = (F.col(ts) if isinstance(ts, str) else ts).cast("string")
    return F.regexp_replace(text, r"^(\d+)-(\d+)-(\d+) (\d+:\d+).*$", "$3/$2/$1 $4")


def hour_start(ts: Column | str) -> Column:
    """Start of the hour of a zone-less timestamp, still zone-less. ``date_trunc`` would
    return a zoned timestamp and shift the hour across daylight saving changes."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.make_timestamp_ntz(
        F.year(col), F.month(col), F.dayofmonth(col), F.hour(col), F.lit(0), F.lit(0)
    )


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month, as a date."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(col.cast("date"), "month")


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Difference of two zone-less timestamps in seconds, microseconds kept.

    ``timestamp_diff`` on TIMESTAMP_NTZ ignores the session time zone, so a daylight
    saving change between the two moments does not shift the result.
    """
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return F.timestamp_diff("MICROSECOND", b, a).cast("double") / F.lit(1_000_000.0)


def days_between(later: Column | str, earlier: Column | str) -> Column:
    """Difference of two zone-less timestamps in days, as a fraction."""
    return seconds_between(later, earlier) / F.lit(86_400.0)
