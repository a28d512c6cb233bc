"""Declared schemas of the stored fleet tables and of the batches the jobs take in.

Identifiers are English; stored values (vehicle types, ownership, labels) stay in
Portuguese, as the users of the fleet system enter and read them.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The seven evaluation criteria, in their fixed display order.
CRITERIA = (
    "maintenance_cost",
    "fleet_availability",
    "production_targets",
    "work_safety",
    "checklist_completion",
    "maintenance_knowledge",
    "communication",
)

# Short (chart) and long (form) labels of each criterion, in the order of CRITERIA.
CRITERION_SHORT_LABELS = (
    "Custo Manutenção",
    "Disponib. Frota",
    "Metas Produção",
    "Segurança Trabalho",
    "Realiz. Checklist",
    "Conhec. Manutenção",
    "Comunicação",
)
CRITERION_LONG_LABELS = (
    "Custo de Manutenção",
    "Disponibilidade de Frota",
    "Metas de Produção",
    "Segurança do Trabalho",
    "Realização de Checklist",
    "Conhec. Básico de Manutenção",
    "Comunicação Assertiva",
)

# Values the vehicle registration form offers.
VEHICLE_TYPES = ("Caminhão", "Van", "Carro", "Moto", "Ônibus", "Outro")
OWNERSHIP_VALUES = ("Próprio", "Alugado")
OWNED = "Próprio"
RENTED = "Alugado"
MIN_MODEL_YEAR = 1990
MAX_MODEL_YEAR = 2030
MIN_SCORE = 1
MAX_SCORE = 5

# Header cells a vehicle workbook must carry, in the order they are reported when missing.
WORKBOOK_HEADERS = ("Placa", "Modelo", "Tipo de veículo", "Próprio ou alugado", "Cidade", "Ano")
# Staged column fed by each workbook header, in the order of WORKBOOK_HEADERS.
STAGED_FIELDS = ("plate", "model", "vehicle_type", "ownership", "city", "model_year")

ANONYMOUS_EVALUATOR = "Anônimo"

# Rejection reasons, shared by every write path.
MISSING_FIELD = "missing_field"
OUT_OF_DOMAIN = "out_of_domain"
UNKNOWN_PARENT = "unknown_parent"
DUPLICATE_PLATE = "duplicate_plate"
INVALID_YEAR = "invalid_year"

VEHICLES = T.StructType(
    [
        T.StructField("vehicle_id", T.LongType(), False),
        T.StructField("plate", T.StringType(), False),
        T.StructField("model", T.StringType(), False),
        T.StructField("vehicle_type", T.StringType(), False),
        T.StructField("ownership", T.StringType(), False),
        T.StructField("city", T.StringType(), False),
        T.StructField("model_year", T.IntegerType(), False),
    ]
)

DRIVERS = T.StructType(
    [
        T.StructField("driver_id", T.LongType(), False),
        T.StructField("name", T.StringType(), False),
        T.StructField("vehicle_id", T.LongType(), True),
        T.StructField("registered_on", T.DateType(), False),
    ]
)

EVALUATIONS = T.StructType(
    [T.StructField("evaluation_id", T.LongType(), False), T.StructField("driver_id", T.LongType(), True)]
    + [T.StructField(c, T.IntegerType(), False) for c in CRITERIA]
    + [
        T.StructField("comment", T.StringType(), True),
        T.StructField("evaluator", T.StringType(), True),
        T.StructField("evaluated_at", T.TimestampNTZType(), False),
    ]
)

STORED_TABLES = {"vehicles": VEHICLES, "drivers": DRIVERS, "evaluations": EVALUATIONS}

WORKBOOK_FILES = T.StructType(
    [
        T.StructField("source_file", T.StringType(), False),
        T.StructField("uploaded_at", T.TimestampNTZType(), False),
        T.StructField("size_bytes", T.LongType(), False),
        T.StructField("header_cells", T.ArrayType(T.StringType()), True),
    ]
)

STAGED_VEHICLE_ROWS = T.StructType(
    [T.StructField("source_file", T.StringType(), False), T.StructField("source_row", T.LongType(), False)]
    + [T.StructField(c, T.StringType(), True) for c in STAGED_FIELDS]
)

VEHICLE_SUBMISSIONS = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("submitted_at", T.TimestampNTZType(), False),
        T.StructField("plate", T.StringType(), True),
        T.StructField("model", T.StringType(), True),
        T.StructField("vehicle_type", T.StringType(), True),
        T.StructField("ownership", T.StringType(), True),
        T.StructField("city", T.StringType(), True),
        T.StructField("model_year", T.IntegerType(), True),
    ]
)

DRIVER_SUBMISSIONS = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("submitted_at", T.TimestampNTZType(), False),
        T.StructField("name", T.StringType(), True),
        T.StructField("vehicle_id", T.LongType(), True),
    ]
)

EVALUATION_SUBMISSIONS = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("submitted_at", T.TimestampNTZType(), False),
        T.StructField("received_at", T.TimestampNTZType(), False),
        T.StructField("driver_id", T.LongType(), True),
    ]
    + [T.StructField(c, T.IntegerType(), True) for c in CRITERIA]
    + [T.StructField("comment", T.StringType(), True), T.StructField("evaluator", T.StringType(), True)]
)

DRIVER_CHANGES = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("changed_at", T.TimestampNTZType(), False),
        T.StructField("action", T.StringType(), False),
        T.StructField("driver_id", T.LongType(), False),
        T.StructField("name", T.StringType(), True),
        T.StructField("vehicle_id", T.LongType(), True),
    ]
)

INPUT_TABLES = {
    **STORED_TABLES,
    "workbook_files": WORKBOOK_FILES,
    "staged_vehicle_rows": STAGED_VEHICLE_ROWS,
    "vehicle_submissions": VEHICLE_SUBMISSIONS,
    "driver_submissions": DRIVER_SUBMISSIONS,
    "evaluation_submissions": EVALUATION_SUBMISSIONS,
    "driver_changes": DRIVER_CHANGES,
}
