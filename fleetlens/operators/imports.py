"""Bulk vehicle import from uploaded workbooks.

Pipeline: check each workbook's header row, clean its staged rows, classify every row
(accepted with a new id, or rejected with exactly one reason), then report.

Reasons, first that applies:
``invalid_year``: the year text is not ``[+-]digits[.digits]`` within a 32-bit int;
``missing_field``: a text field is NULL (empty text and markers such as ``N/A`` are kept);
``duplicate_plate``: the cleaned plate is stored already, or an earlier valid row of the
batch (by ``source_file`` then ``source_row``) has it.

Scaling: the earliest valid row per plate is a grouped ``min`` with partial aggregation.
It is matched back on the unique ``(source_file, source_row)`` key, never on the plate,
so a plate repeated in every file causes no skew. Ids come from the skew-safe
``number_rows``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import clean_text, parse_year
from fleetlens.plans.numbering import number_rows
from fleetlens.schemas import DUPLICATE_PLATE, INVALID_YEAR, MISSING_FIELD, WORKBOOK_HEADERS

CLASSIFIED_COLUMNS = ["source_file", "source_row", "reason", "vehicle_id", "plate", "model_year"]


def check_workbooks(workbook_files: DataFrame) -> DataFrame:
    """Status of every uploaded workbook: 'unreadable', 'missing_columns' (with the
    missing required headers, in required order) or 'ok'. Headers match exactly."""
    required = F.array(*[F.lit(h) for h in WORKBOOK_HEADERS])
    missing = F.filter(required, lambda h: ~F.coalesce(F.array_contains(F.col("header_cells"), h), F.lit(False)))
    status = (
        F.when(F.col("header_cells").isNull(), F.lit("unreadable"))
        .when(F.size(missing) > 0, F.lit("missing_columns"))
        .otherwise(F.lit("ok"))
    )
    return workbook_files.select("source_file", status.alias("status"), missing.alias("_missing")).select(
        "source_file",
        "status",
        F.when(F.col("status") == "missing_columns", F.array_join("_missing", ", ")).alias("missing_columns"),
    )


def valid_workbooks(workbook_files: DataFrame) -> DataFrame:
    return check_workbooks(workbook_files).filter(F.col("status") == "ok").select("source_file")


def import_preview(workbook_files: DataFrame, staged: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` raw staged rows of every valid workbook (grouped limit below the
    shuffle, so a large file forwards at most ``n`` rows per task)."""
    rows = staged.join(valid_workbooks(workbook_files), "source_file", "left_semi")
    w = Window.partitionBy("source_file").orderBy("source_row")
    return rows.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= n).drop("_r")


def clean_staged(staged: DataFrame) -> DataFrame:
    """Strip Unicode white space from the text fields, upper-case the plate, parse the year
    and set the first validation reason (``invalid_year`` or ``missing_field``)."""
    text = ["model", "vehicle_type", "ownership", "city"]
    cleaned = staged.select(
        "source_file",
        "source_row",
        F.upper(clean_text("plate")).alias("plate"),
        *[clean_text(c).alias(c) for c in text],
        parse_year(clean_text("model_year")).alias("model_year"),
    )
    any_null = F.lit(False)
    for c in ["plate", *text]:
        any_null = any_null | F.col(c).isNull()
    reason = F.when(F.col("model_year").isNull(), F.lit(INVALID_YEAR)).when(any_null, F.lit(MISSING_FIELD))
    return cleaned.withColumn("reason", reason)


def max_id(df: DataFrame, column: str) -> int:
    """Largest stored id (0 for an empty table), as a scalar."""
    row = df.agg(F.max(column).alias("m")).first()
    return int(row["m"]) if row and row["m"] is not None else 0


def first_claims(valid: DataFrame, key: str, order: list[str], stored_keys: DataFrame) -> DataFrame:
    """Among ``valid`` rows, the earliest (by ``order``) row per ``key`` value whose key is
    not in ``stored_keys``; returned as the ``order`` columns plus ``_accept``."""
    first = valid.groupBy(key).agg(F.min(F.struct(*order)).alias("_first"))
    first = first.join(stored_keys.select(F.col(stored_keys.columns[0]).alias(key)), key, "left_anti")
    return first.select(*[F.col(f"_first.{c}").alias(c) for c in order], F.lit(True).alias("_accept"))


def classify_staged(staged: DataFrame, vehicles: DataFrame, last_id: int | None = None) -> DataFrame:
    """Every staged row, cleaned, with ``reason`` and, when accepted, a new ``vehicle_id``
    (``last_id`` + rank in file/row order; ``last_id`` defaults to the largest stored id)."""
    if last_id is None:
        last_id = max_id(vehicles, "vehicle_id")
    cleaned = clean_staged(staged)
    order = ["source_file", "source_row"]
    claims = first_claims(cleaned.filter(F.col("reason").isNull()), "plate", order, vehicles.select("plate"))
    marked = cleaned.join(claims, order, "left").withColumn(
        "reason", F.coalesce(F.col("reason"), F.when(F.col("_accept").isNull(), F.lit(DUPLICATE_PLATE)))
    )
    # Rejected rows are numbered apart and go along, so the judgement is worked out once.
    judged = marked.withColumn("_accepted", F.col("reason").isNull())
    numbered = number_rows(judged, order, ["_accepted"], name="_rank", stage_input=True)
    new_id = F.when(F.col("_accepted"), F.col("_rank") + F.lit(last_id)).alias("vehicle_id")
    return numbered.select(*order, "reason", new_id, "plate", "model", "vehicle_type", "ownership", "city", "model_year")


def import_vehicles(staged: DataFrame, vehicles: DataFrame, last_id: int | None = None) -> DataFrame:
    """Classification of every staged row: ``source_file, source_row, reason, vehicle_id,
    plate, model_year``."""
    return classify_staged(staged, vehicles, last_id).select(*CLASSIFIED_COLUMNS)


def import_errors(classified: DataFrame) -> DataFrame:
    """One message per rejected row, naming its sheet row: ``Linha 5: invalid_year``."""
    return classified.filter(F.col("reason").isNotNull()).select(
        "source_file",
        "source_row",
        "reason",
        F.concat(F.lit("Linha "), F.col("source_row").cast("string"), F.lit(": "), F.col("reason")).alias("message"),
    )


def import_summary(classified: DataFrame) -> DataFrame:
    """Accepted and rejected row counts per file."""
    return classified.groupBy("source_file").agg(
        F.count_if(F.col("reason").isNull()).cast("long").alias("accepted_count"),
        F.count_if(F.col("reason").isNotNull()).cast("long").alias("rejected_count"),
    )


def accepted_vehicles(classified: DataFrame) -> DataFrame:
    """Accepted rows in the stored ``vehicles`` layout."""
    return classified.filter(F.col("reason").isNull()).select(
        "vehicle_id", "plate", "model", "vehicle_type", "ownership", "city", "model_year"
    )
