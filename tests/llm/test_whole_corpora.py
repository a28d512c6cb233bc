"""Long texts, repeated ids and all corpus stages in a row. Personal data here is made up."""

import re

import corpus_pipeline
from fleetlens.llm.line_runs import mark_repeated_runs
from fleetlens.llm.near_duplicates import keep_one_of_each_group
from fleetlens.llm.personal_data import KINDS, find_personal_data


def _luhn(digits):
    values = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(v - 9 * (v > 9) for v in values) % 10 == 0


def _known_formats(text):
    """The four formats, searched for one after the other."""
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(part) <= 255 for part in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 14 <= len(digits) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def test_personal_data_in_a_long_text(spark):
    line = "é write to ana@example.com or 10.0.0.1, 300.1.1.1 🙂 card 4111 1111 1111 1111 or 4111 1111 1111 1112, call +55 (11) 91234-5678.\n"
    text = "".join(f"{i} {line}" for i in range(2000))
    docs = spark.createDataFrame([(1, text), (2, line), (3, None)], "doc_id long, text string")
    found = {r.doc_id: [tuple(s) for s in r.base] for r in find_personal_data(docs).collect()}
    assert found == {1: _known_formats(text), 2: _known_formats(line), 3: []}
    assert KINDS[:4] == ["email", "ip", "card", "phone"] and len(found[1]) == 4 * 2000


def test_long_text_loses_its_repeated_lines_only(spark):
    own = "\n".join(f"line {i} of a long text that nobody else has" for i in range(4000))
    shared = "\n".join(f"shared words of line {i}" for i in range(20))
    docs = spark.createDataFrame([(1, shared), (2, f"{own}\n{shared}")], "doc_id long, text string")
    kept = {r.row.doc_id: r.kept_text for r in mark_repeated_runs(docs).collect()}
    assert kept == {1: shared, 2: own}


def test_a_group_keeps_one_row_even_where_ids_repeat(spark):
    a, b = ("the same words in a text about one thing and another", "something else that stands in no other text at all")
    rows = [(1, a), (2, a), (2, b), (None, a), (None, None), (3, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    kept = keep_one_of_each_group(docs).collect()
    assert sorted((r.text or "" for r in kept), reverse=True) == [a, b, "", ""]


def test_all_stages(spark, tiny):
    packed = corpus_pipeline.run(spark, tiny)
    stored = spark.read.parquet(f"{tiny}/documents.parquet")
    assert 0 < packed.select("doc_id").distinct().count() < stored.count()
    assert packed.join(stored, "doc_id", "left_anti").isEmpty()
    assert packed.groupBy("sequence_id").agg({"length": "sum"}).filter("`sum(length)` > 2048").isEmpty()
