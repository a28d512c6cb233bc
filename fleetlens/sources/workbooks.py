"""Parallel reader for folders of uploaded ``.xlsx`` vehicle workbooks.

Files are listed with Spark's ``binaryFile`` source, and each file's bytes are decoded
on an executor, so many workbooks load in parallel. A workbook cannot be split, so one
file is the unit of work. Only the first sheet is read: shared and inline strings,
numbers and sparse cells; the first row is the header.

Two outputs:

* ``read_workbook_headers``: one row per file, with the header cells as read (NULL
  when the file cannot be read). It feeds ``operators.imports.check_workbooks``.
* ``read_workbooks``: every data row as all-text staged cells with lineage
  (``source_file`` relative to the folder, ``source_row`` = sheet row, the first data
  row being 2). A column whose header is missing is NULL for the whole file. An
  unreadable file gives no rows and does not fail the job.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.schemas import STAGED_FIELDS, STAGED_VEHICLE_ROWS, WORKBOOK_FILES, WORKBOOK_HEADERS

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
# Characters that XML cannot carry are written as _xHHHH_ in workbook text.
_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")

_PARSED = T.StructType(
    [
        T.StructField("source_file", T.StringType(), False),
        T.StructField("header_cells", T.ArrayType(T.StringType()), True),
        T.StructField("source_row", T.LongType(), True),
        T.StructField("cells", T.ArrayType(T.StringType()), True),
    ]
)


def _unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), text)


def _column_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if ch.isalpha():
            n = n * 26 + (ord(ch.upper()) - 64)
        else:
            break
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))


def _first_sheet_path(book: zipfile.ZipFile) -> str:
    workbook = ET.fromstring(book.read("xl/workbook.xml"))
    sheet = workbook.find(f"{_MAIN}sheets/{_MAIN}sheet")
    rel_id = sheet.get(f"{_REL}id")
    rels = ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{_PKG_REL}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise KeyError(rel_id)


def parse_workbook(content: bytes) -> list[tuple[int, dict[int, str]]]:
    """Rows of the first sheet as ``(sheet row number, {column index: text})``."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        shared = []
        if "xl/sharedStrings.xml" in book.namelist():
            root = ET.fromstring(book.read("xl/sharedStrings.xml"))
            shared = [_unescape(_text(si)) for si in root.iter(f"{_MAIN}si")]
        sheet = ET.fromstring(book.read(_first_sheet_path(book)))
    rows = []
    number = 0
    for row in sheet.iter(f"{_MAIN}row"):
        # Positions are optional: a row or cell without one follows the one before it.
        number = int(row.get("r", number + 1))
        cells, column = {}, -1
        for c in row.iter(f"{_MAIN}c"):
            column = _column_index(c.get("r")) if c.get("r") else column + 1
            kind = c.get("t")
            if kind == "inlineStr":
                node = c.find(f"{_MAIN}is")
                value = None if node is None else _unescape(_text(node))
            else:
                v = c.find(f"{_MAIN}v")
                if v is None or v.text is None:
                    value = None
                elif kind == "s":
                    value = shared[int(v.text)]
                elif kind == "b":
                    value = "True" if v.text == "1" else "False"
                else:
                    value = _unescape(v.text)
            if value is not None:
                cells[column] = value
        rows.append((number, cells))
    return rows


def _parse_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for rel, content in zip(batch["path"], batch["content"]):
            try:
                rows = parse_workbook(bytes(content))
            except Exception:
                out.append((rel, None, None, None))
                continue
            if not rows:
                out.append((rel, [], None, None))
                continue
            header_row, header = rows[0]
            width = max(header) + 1 if header else 0
            header_cells = [header.get(i) for i in range(width)]
            out.append((rel, header_cells, None, None))
            for number, cells in rows[1:]:
                out.append((rel, header_cells, number, [cells.get(i) for i in range(width)]))
        yield pd.DataFrame(out, columns=["source_file", "header_cells", "source_row", "cells"])


def _list_files(spark: SparkSession, path: str) -> DataFrame:
    """``binaryFile`` listing of the ``.xlsx`` files under ``path`` with their path
    relative to it."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", "true")
        .load(path)
    )
    # binaryFile reports qualified paths (file:/..., hdfs://...); keep what follows ``path``.
    rel = F.regexp_extract(F.col("path"), r"^.*?\Q" + path.rstrip("/") + r"\E/+(.*)$", 1)
    return files.withColumn("path", rel)


def _parsed(files: DataFrame) -> DataFrame:
    return files.select("path", "content").mapInPandas(_parse_files, _PARSED)


def read_workbook_headers(spark: SparkSession, path: str) -> DataFrame:
    """One row per ``.xlsx`` file under ``path``: name, upload time, size, header cells."""
    meta = _list_files(spark, path).select(
        F.col("path").alias("source_file"),
        F.col("modificationTime").cast("timestamp_ntz").alias("uploaded_at"),
        F.col("length").alias("size_bytes"),
    )
    heads = _parsed(_list_files(spark, path)).filter(F.col("source_row").isNull()).select("source_file", "header_cells")
    return meta.join(heads, "source_file", "left").select(*[f.name for f in WORKBOOK_FILES.fields])


def read_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """Staged rows (all text) of every readable ``.xlsx`` workbook under ``path``."""
    return _staged(_list_files(spark, path))


def read_uploads(uploads: DataFrame) -> DataFrame:
    """The same rows from a table of uploaded workbooks, ``source_file, content``."""
    return _staged(uploads.select(F.col("source_file").alias("path"), "content"))


def _staged(files: DataFrame) -> DataFrame:
    # Every data row carries its file's header, so each file is decoded once and no
    # join is needed to place the cells.
    joined = _parsed(files).filter(F.col("source_row").isNotNull())
    fields = []
    for header, field in zip(WORKBOOK_HEADERS, STAGED_FIELDS):
        pos = F.array_position(F.col("header_cells"), F.lit(header))
        fields.append(F.when(pos > 0, F.element_at(F.col("cells"), pos.cast("int"))).alias(field))
    return joined.select("source_file", "source_row", *fields).select(*[f.name for f in STAGED_VEHICLE_ROWS.fields])
