"""The corpus operators on small tables with odd rows, against plain Python."""

import os
import random
import re
import tempfile
from collections import Counter

import numpy as np
import pytest

from fleetlens.llm import (
    decontamination,
    license_scan,
    line_runs,
    main_text,
    near_duplicates,
    packing,
    personal_data,
    quality,
    token_archive,
    url_filter,
)
from fleetlens.llm.license_wordings import full_texts, notices
from fleetlens.llm.tokens import WordEncoder, default_tokenizer, encoder

_RANDOM = random.Random(7)
_WORDS = "the of and to a ist que señor über étude alpha beta gamma delta omega sigma kappa theta".split()


def _prose(n: int) -> str:
    return " ".join(_RANDOM.choice(_WORDS) + str(_RANDOM.randrange(40)) * (_RANDOM.random() < 0.6) for _ in range(n))


LONG = "\n".join(_prose(20) for _ in range(400))
BASE = [_prose(30) for _ in range(4)]
# Invented texts: copies, shared lines, nulls, empty and blank ones, repeated rows and ids.
ROWS = [
    (1, "\n".join(BASE), "en"),
    (2, "\n".join(BASE) + " more", "en"),
    (3, "Own line\n" + BASE[1] + "\n" + BASE[2] + "\nlast line", None),
    (4, None, "en"),
    (5, "", "de"),
    (6, " \n\t ", "xx"),
    (7, LONG, "fr"),
    (7, LONG, "fr"),
    (None, "\n".join(BASE), "en"),
    (8, "a b c", "es"),
    (9, "the the the the the", "en"),
    (10, _prose(80), "en"),
]


@pytest.fixture(scope="module")
def documents(spark):
    schema = "doc_id long, text string, lang string, row string, n_words int, key long"
    return spark.createDataFrame([(*r, "own", 5, None) for r in ROWS], schema)


@pytest.fixture(scope="module")
def nothing(documents):
    return documents.limit(0)


def test_tokens_are_those_of_whole_texts():
    encode = encoder(default_tokenizer())
    for text in [*(r[1] for r in ROWS), "a  b \n\n c", "x\u00a0y\u2003 z", " lead", "tail  ", "don't we'll 3.14 🙂🙂", "a  <|endoftext|> b", "a\n\nb", "\n\n\nb\n", "a\n\n b", "é.\t\n c", "Жa, aЖ don't\n\n"]:
        want = encode.tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(encode.encode(text), "<u4").tolist() == want


def test_words_are_kept_once_whatever_signs_follow():
    encode = WordEncoder(default_tokenizer())
    encode.encode("a tree, tree. tree; tree")
    assert "tree" in encode.pieces and " tree" not in encode.letters


def test_archive_gives_every_document_back(spark, documents, nothing):
    path = tempfile.mkdtemp(prefix="fleetlens-archive-")
    token_archive.write_archive(documents, f"{path}/a")
    rows = sorted(token_archive.read_archive(spark, f"{path}/a").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 1, 2, 3, 4, 5, 6, 7, 7, 8, 9, 10]
    assert [r.start for r in rows[1:]] == np.cumsum([r.n_tokens for r in rows])[:-1].tolist()
    assert "staged" not in os.listdir(f"{path}/a")
    token_archive.write_archive(nothing, f"{path}/b")
    assert token_archive.read_archive(spark, f"{path}/b").count() == 0


def test_codes_round_trip():
    ids = np.array([_RANDOM.randrange(300) ** 2 // 300 for _ in range(5000)], np.uint32)
    counts = Counter(ids.tolist())
    lengths = token_archive.code_lengths(counts, 9)
    assert max(lengths.values()) <= 9 and sum(2.0**-n for n in lengths.values()) <= 1
    book = token_archive.Codebook(lengths)
    for n in [len(ids), 1, 2, 3, 257]:
        assert (book.decode(*book.encode(ids[:n]), n) == ids[:n]).all()
    bits = "".join(format(book.codes[i], f"0{lengths[i]}b") for i in ids.tolist())
    payload, checkpoints = book.encode(ids)
    assert "".join(format(b, "08b") for b in payload).startswith(bits) and len(payload) == -(-len(bits) // 8)


def test_packing_is_gapless_and_tight(documents, nothing):
    rows = packing.pack_documents(documents, capacity=128).collect()
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [a for a, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 128
    assert len(sequences) <= -(-sum(r.length for r in rows) // 128) + 1
    assert packing.pack_documents(nothing).count() == 0


def test_benchmark_passages(spark, documents, nothing):
    items = [("x", BASE[2]), ("short", "A, b: C!"), ("y", None), (None, "the"), ("x", BASE[2])]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    # The item without an id, "the", marks its words too.
    the = {k: decontamination.words(text).count(b"the") for k, text, _ in ROWS}
    inside = decontamination.words(BASE[2]).count(b"the")
    for size in (1 << 20, 10):  # in one pass, and one for each item
        rows = decontamination.scan_documents(documents, benchmark, size).select("row.doc_id", "items", decontamination.n_hit()).collect()
        found = {r[0]: (r[1], r[2]) for r in rows}
        assert all(found[k] == (["x"], 30 + the[k] - inside) for k in (1, None, 3))
        assert found[8] == (["short"], 3) and found[7] == ([], the[7]) and found[4] == ([], 0) and the[7] > 0
    left = {r.doc_id: r.text for r in decontamination.remove_passages(documents, benchmark).collect()}
    assert left[3].split() == ["Own", "line", *[w for w in BASE[1].split() if w != "the"], "last", "line"] and left[8] == "" and left[4] is None
    assert decontamination.remove_contaminated(documents, benchmark).columns == documents.columns
    assert decontamination.remove_contaminated(nothing, benchmark).count() == 0


def test_benchmark_passages_without_an_id(spark):
    docs = spark.createDataFrame([(1, "one two three four"), (2, "something else")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(None, "two three"), ("x", None)], "item_id string, text string")
    rows = {r.row.doc_id: (len(r.hits), r["items"]) for r in decontamination.scan_documents(docs, benchmark).collect()}
    assert rows == {1: (1, []), 2: (0, [])}
    assert [r.doc_id for r in decontamination.remove_contaminated(docs, benchmark).collect()] == [2]


def test_near_duplicates_match_all_pairs(spark, nothing, monkeypatch):
    rows = [(r[0], r[1]) for r in ROWS]
    for k in range(60):  # chains of edited copies, and short texts
        words = rows[-1][1].split() if k % 6 else _prose(_RANDOM.choice([6, 12, 25, 30, 200])).split()
        if k % 6:
            words[_RANDOM.randrange(len(words))] = "edit"
        rows.append((100 + k, " ".join(words)))
    copied = _prose(90).split()
    for k in range(60):  # many copies of one text, some edited too much to be similar
        words = list(copied)
        for _ in range(k % 8):
            words[_RANDOM.randrange(len(words))] = f"edit{k}"
        rows.append((200 + k, " ".join(words[: len(words) - k % 5 * 4])))
    # Texts without doc_id link others, and a doc_id may stand for different texts.
    words = _prose(40).split()
    chain = [words[:36], words[3:40], words]
    rows += [(300, " ".join(chain[0])), (None, " ".join(chain[2])), (301, " ".join(chain[1])), (300, _prose(50))]
    sets = []
    for _, text in rows:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    smallest = {g: min(r[0] for r, h in zip(rows, group) if h == g and r[0] is not None) for g in set(group)}
    want = Counter((r[0], len(s), smallest[g]) for r, s, g in zip(rows, sets, group))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    assert Counter(map(tuple, near_duplicates.group_near_duplicates(documents).collect())) == want
    monkeypatch.setattr(near_duplicates, "_FREQUENT_LEAST", 8)  # so more shingles are frequent
    assert Counter(map(tuple, near_duplicates.group_near_duplicates(documents).collect())) == want
    assert near_duplicates.keep_one_of_each_group(nothing).count() == 0


def test_later_copies_of_line_runs_go(documents, nothing):
    rows = line_runs.delete_repeated_runs(documents)
    assert rows.columns == documents.columns
    left = [(r.doc_id, r.text) for r in rows.collect()]
    texts = dict(left)
    assert texts[1] == "\n".join(BASE) and None not in texts
    assert texts[2] == BASE[3] + " more"
    assert texts[3] == "Own line\nlast line"
    assert texts[7] == LONG and [d for d, _ in left].count(7) == 2  # a repeated row is one document
    assert texts[4] is None and texts[5] == "" or 5 not in texts
    assert line_runs.delete_repeated_runs(nothing).count() == 0


def test_runs_that_overlap_themselves_stay(spark):
    rows = [(1, "\n".join(["same"] * 60)), (2, "\n".join(["other"] * 130))]
    marked = line_runs.mark_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.row.doc_id: r.n_deleted for r in marked} == {1: 0, 2: 80}


def test_quality_measures(documents, nothing):
    rows = quality.judge_quality(quality.measure(documents)).collect()
    for r in rows:
        words = (r.row.text or "").split()
        windows = Counter(zip(words, words[1:], words[2:]))
        hit = {i + k for i in range(len(words) - 2) for k in range(3) if windows[tuple(words[i : i + 3])] > 1}
        assert (r.n_words, r.n_repeat_words) == (len(words), len(hit))
        assert not (r.kept and r.base_failed)
    assert quality.keep_good_documents(nothing).count() == 0
    assert quality.keep_good_documents(documents).columns == documents.columns


def test_each_language_has_its_own_reference(spark):
    # Invented texts in other scripts, one language with a tenth of the other's text.
    russian, korean = " ".join(["слово", "другое", "третье"] * 60), " ".join(["한국어", "문장", "단어들"] * 60)
    rows = [(k, russian + f" {k}", "ru") for k in range(600)] + [(1000 + k, korean + f" {k}", "ko") for k in range(60)]
    rows += [(2000, korean, "xx"), (2001, korean, None), (2002, "%^~ " * 180, "ru")]
    judged = quality.judge_quality(quality.measure(spark.createDataFrame(rows, "doc_id long, text string, lang string")))
    assert [r.row.doc_id for r in judged.filter(f"character_distance > {quality.MAX_CHARACTER_DISTANCE}").collect()] == [2002]


def test_personal_data_and_contexts(spark, nothing):
    # Invented identifiers.
    key = "0123456789abcdef" * 2
    rows = [(k, f'é api token "{key}{k}" and mail jo.{k}@mail.example.org. at 10.0.0.{k}') for k in range(4)]
    rows += [(9, "new api token zz-99 here"), (10, None), (11, "call +1 (555) 010-9999 or 4111 1111 1111 1111"), (12, "300.1.1.1")]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = dict(rows)
    cut = {r.doc_id: [(personal_data.KINDS[s.kind], texts[r.doc_id][s.start : s.end]) for s in r.spans] for r in found}
    assert cut[1] == [("other", f"{key}1"), ("email", "jo.1@mail.example.org"), ("ip", "10.0.0.1")]
    assert cut[9] == [("other", "zz-99")] and cut[10] == [] and cut[12] == []
    assert cut[11] == [("phone", "+1 (555) 010-9999"), ("card", "4111 1111 1111 1111")]
    assert personal_data.find_personal_data(nothing).count() == 0


def test_identifiers_in_lists_and_forms(spark):
    # Invented identifiers.
    keys = [f"{k}a" * 16 for k in range(1, 5)]
    rows = [(k, f"our member ids: {key}") for k, key in enumerate(keys)] + [(4 + k, f"Passport: {key}") for k, key in enumerate(keys)]
    rows += [(20, "our member ids: A-101, A-102, A-103, A-104"), (21, "Some form\n\nPassport:  X1234567"), (22, "Passport: Y7654321")]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    cut = {r.doc_id: [dict(rows)[r.doc_id][s.start : s.end] for s in r.spans] for r in found}
    assert cut[20] == ["A-101", "A-102", "A-103", "A-104"]
    assert cut[21] == ["X1234567"] and cut[22] == ["Y7654321"]


def test_long_chains_of_contexts_are_followed_to_their_end(spark):
    # Invented identifiers: each context shares three with the one before.
    rows = [(f"context {k}", f"id-{i}", i < 3) for k in range(6) for i in range(3 * k, 3 * k + 6)]
    known = personal_data.known_identifiers(spark.createDataFrame(rows, "context string, identifier string, seed boolean"))
    assert {r.identifier for r in known.collect()} == {f"id-{i}" for i in range(21)}


def test_urls(spark):
    urls = ["http://a.example.com/en/1", "https://WWW.example.com/en/?q", "x://b.net/fr/x#y", "x://b.net/frx", None, "no host", "x://com", "x://bad.org/"]
    pages = spark.createDataFrame([(u, "own") for u in urls], "url string, host string")
    outcomes = spark.createDataFrame([("bad.org", True)] * 40 + [("b.net", False)] * 60, "host string, bad boolean")
    rows = {r.row.url: (r.host, r.path, r.rule, r.verdict) for r in url_filter.filter_urls(pages, outcomes, url_filter.RULES).collect()}
    assert rows[urls[0]] == ("a.example.com", "/en/1", "example.com/en/", "block")
    assert rows[urls[1]] == ("www.example.com", "/en/", "www.example.com/en/", "allow")
    assert rows[urls[2]][2:] == ("net/fr/", "block") and rows[urls[3]][2:] == (None, "allow")
    assert rows[None] == ("", "", None, "allow") == rows["no host"]
    assert rows["x://com"] == ("com", "", None, "allow") and rows["x://bad.org/"][3] == "block"
    assert url_filter.filter_urls(pages, outcomes.limit(0), []).filter("verdict = 'allow'").count() == len(urls)


def test_page_text(spark):
    article = "<nav>Home</nav><article><h1>A&amp;B</h1><p>One <b>two<br>three<p>four</p><div class='comments'>no</div></article><footer>f</footer>"
    pages = [(1, "http://a.org/1", article), (2, None, None), (3, "http://a.org/3", "")]
    # Pages without a marked article: the site's own box goes, and a copied page keeps its text.
    plain = "<div class='top'><span>Our site</span></div><div><p>Text {} is here and long enough</p><p>Shared line</p></div>"
    pages += [(10 + k, f"http://b.org/{k}", plain.format(k % 7)) for k in range(9)]
    rows = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert rows[1] == "A&B\nOne two three\nfour" and rows[2] == rows[3] == ""
    assert "Our site" not in rows[10] and rows[10].startswith("Text 0 is here")


def test_site_boxes_in_articles_and_teasers(spark):
    # Invented pages: a recurring box inside the article, and a small article beside the real text.
    boxed = "<article><p>Story {0} tells of {0} things</p><div>Read our other stories</div></article>"
    teaser = "<div><p>Report {0} is the long text of this page, with {0} details</p></div><article>Next {0}</article>"
    pages = [(k, f"http://c.org/{k}", boxed.format(k)) for k in range(8)]
    pages += [(10 + k, f"http://d.org/{k}", teaser.format(k)) for k in range(8)]
    rows = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert rows[3] == "Story 3 tells of 3 things"
    assert rows[13].startswith("Report 3 is the long text")


def test_license_notices(spark):
    texts = ["Intro. Licensed under the Apache License, Version 2.0. End", "released under an MIT license", "a license to run", None, ""]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [n.license for n in r.notices] for r in license_scan.scan_licenses(df).collect()}
    assert found == {0: ["Apache-2.0"], 1: ["MIT"], 2: [], 3: [], 4: []}
    assert license_scan.align("a b c d".split(), "x a c y b d".split())[-1] == (3, 5)
    assert re.search(r"\w", texts[0])


def test_usual_notices_and_full_license_texts():
    known = license_scan.prepare([notices(), full_texts()])

    def names(text):
        return [n["license"] for n in license_scan.scan_text(text, known, license_scan.MIN_COVERAGE)]

    gnu = "You may change it under the terms of the GNU {} License as published by the Free Software Foundation; either version {} of the License."
    assert names(gnu.format("General Public", 2)) == ["GPL-2.0"]
    assert names(gnu.format("Lesser General Public", 3)) == ["LGPL-3.0"]
    assert names(gnu.format("Affero General Public", 3)) == ["AGPL-3.0"]
    assert names("Licensed under a Creative Commons Attribution 4.0 International License.") == ["CC-BY-4.0"]
    assert names("Licensed under CC BY-NC 4.0. Released under the MIT License.") == ["CC-BY-NC-4.0", "MIT"]
    assert names("Released under the MIT License. Licensed under CC BY-NC 4.0.") == ["MIT", "CC-BY-NC-4.0"]
    assert names("Released under the house license, which the press had under review.") == []
    for license, (text,) in full_texts().items():
        assert license in names(f"Some words before.\n{text}\nSome words after."), license
    assert names(2 * full_texts()["MIT-text"][0]) == ["MIT-text"] * 2
