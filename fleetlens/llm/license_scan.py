"""License scan: find license notices in texts by patience alignment with templates.

Words that occur once in a template and once in a stretch of text are anchors. The longest
increasing subsequence of their places keeps those in the same order, and the gaps between
them are aligned in the same way. Coverage is the share of the template's words matched.
Spark passes on only texts with a word that every notice has; stretches around these words are
aligned, with room for inserted words. Templates are the usual notices and whole license texts.
Short notices differ in a word or two, so the words that name the license must all match.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.license_wordings import full_texts, notices
from fleetlens.llm.tables import read_corpus

MIN_COVERAGE = 0.75
#: Words inserted in a row that don't end a notice.
MAX_INSERTED = 12
#: Templates up to this many words are notices.
_NOTICE_WORDS = 40
_NAMES = set(
    "affero apache attribution bsd by cc commons creative general gnu lesser mit mozilla nc nd noncommercial noderivatives sa sharealike "
    "agplv3 gplv2 gplv3 lgplv2 lgplv3 1 2 3 4 5".split()
)
_KEYWORD = r"(?i)\b(licen[sc]ed?|permission|redistribution)\b"
_WORDS = re.compile(r"\w+")


def align(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Places of equal words, increasing in both lists."""
    pairs, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            pairs.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        places = {w: k for k, w in enumerate(b[b0:b1], b0) if in_b[w] == 1}
        anchors = [(k, places[w]) for k, w in enumerate(a[a0:a1], a0) if in_a[w] == 1 and w in places]
        # Patience sorting: piles hold the smallest last place for each length.
        tops, piles, before = [], [], {}
        for anchor in anchors:
            k = bisect_left(tops, anchor[1])
            before[anchor] = piles[k - 1] if k else None
            tops[k : k + 1], piles[k : k + 1] = [anchor[1]], [anchor]
        chain, at = [], piles[-1] if piles else None
        while at:
            chain.append(at)
            at = before[at]
        for i, j in chain:  # from the last anchor to the first
            pairs.append((i, j))
            todo.append((i + 1, a1, j + 1, b1))
            a1, b1 = i, j
        if chain:
            todo.append((a0, a1, b0, b1))
    return sorted(pairs)


class Template:
    """A wording of a license as words, and what a text must have to match it."""

    def __init__(self, license: str, wording: str):
        self.license = license
        self.words = [w.lower() for w in _WORDS.findall(wording)]
        self.counts = Counter(self.words)
        self.named = _NAMES.intersection(self.words) if len(self.words) <= _NOTICE_WORDS else set()
        self.keyword = next(k for k, w in enumerate(self.words) if re.fullmatch(_KEYWORD, w))

    def possible(self, counts: Counter, min_coverage: float) -> bool:
        """Whether a text with these words can reach the coverage."""
        if not all(w in counts for w in self.named):
            return False
        return sum(min(n, counts[w]) for w, n in self.counts.items()) >= min_coverage * len(self.words)

    def match(self, words: list[str], k: int, start: int, min_coverage: float) -> list[tuple[int, int]]:
        """Matched places in template and text, from ``start`` on, with the text's keyword ``k`` among
        them; empty below the coverage."""
        best, size = [], len(self.words)
        for room in (0, max(size // 2, MAX_INSERTED)):
            first = max(start, k - self.keyword - room)
            near = words[first : k - self.keyword + size + room]
            if not self.possible(Counter(near), min_coverage):
                continue
            pairs = [(i, first + j) for i, j in align(self.words, near)]
            # Words far from the rest match by chance.
            while len(pairs) > 1 and pairs[1][1] - pairs[0][1] > pairs[1][0] - pairs[0][0] + MAX_INSERTED:
                del pairs[0]
            while len(pairs) > 1 and pairs[-1][1] - pairs[-2][1] > pairs[-1][0] - pairs[-2][0] + MAX_INSERTED:
                del pairs[-1]
            enough = len(pairs) >= min_coverage * size and self.named <= {self.words[i] for i, _ in pairs}
            if enough and len(pairs) > len(best) and any(j == k for _, j in pairs):
                best = pairs
            if len(best) == size:
                break
        return best


def prepare(wordings: Iterable[dict[str, list[str]]]) -> list[Template]:
    return [Template(name, text) for group in wordings for name, texts in group.items() for text in texts]


def scan_text(text: str, templates: list[Template], min_coverage: float) -> list[dict]:
    """``license, coverage, start, end`` of the notices in a text, in order. Of several at one
    place, the one with most words matched counts."""
    places = list(_WORDS.finditer(text))
    words = [m[0].lower() for m in places]
    counts = Counter(words)
    templates = [t for t in templates if t.possible(counts, min_coverage)]
    found, end = [], 0
    for k in (k for k, w in enumerate(words) if templates and re.fullmatch(_KEYWORD, w)):
        if k < end:
            continue
        matches = [(t, t.match(words, k, end, min_coverage)) for t in templates]
        template, pairs = max(matches, key=lambda m: (len(m[1]), -len(m[0].words)))
        if pairs:
            end = pairs[-1][1] + 1
            span = {"start": places[pairs[0][1]].start(), "end": places[end - 1].end()}
            found.append({"license": template.license, "coverage": len(pairs) / len(template.words), **span})
    return found


def scan_licenses(documents: DataFrame, templates: dict[str, list[str]] | None = None, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """``doc_id, notices`` for every row of ``documents`` (``doc_id, text``).

    ``templates`` has wordings by license. A notice has ``license, coverage, start, end`` (in code
    points). Null and empty texts have
    none; repeated rows each give theirs.
    """
    kind = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int64()), ("end", pa.int64())]))

    wordings = [templates] if templates else [notices(), full_texts()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = prepare(wordings)
        for batch in batches:
            found = [scan_text(t.as_py(), known, min_coverage) if t.is_valid else [] for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, kind)], ["doc_id", "notices"])

    text = F.when(F.col("text").rlike(_KEYWORD), F.col("text"))
    schema = "doc_id long, notices array<struct<license:string,coverage:double,start:bigint,end:bigint>>"
    return documents.select(F.col("doc_id").cast("long"), text.alias("text")).mapInArrow(run, schema)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License notices in every one of the ``documents``."""
    return scan_licenses(read_corpus(spark, root, "documents"))
