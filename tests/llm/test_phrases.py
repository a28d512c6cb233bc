"""Collocations against a brute-force count of all phrases."""

import random
import re
from collections import Counter

from fleetlens.llm import phrases
from fleetlens.llm.phrases import collocations


def _brute_force(rows, min_count, top):
    f, n = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            n[lang] += len(words)
            f.update((lang, *words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    found = {p: a for p, a in f.items() if len(p) > 2 and a >= min_count}
    out = []
    for (lang, *words), a in found.items():
        if any(
            f[p] >= a and len(p) - 1 > len(words) and any(list(p[i : i + len(words)]) == words for i in range(1, len(p)))
            for p in found
            if p[0] == lang
        ):
            continue
        cuts = [(f[(lang, *words[:k])], f[(lang, *words[k:])]) for k in range(1, len(words))]
        score, _, l, r = min((1000 * a * n[lang] // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
        out.append((lang, -score, -a, " ".join(words), l, r))
    ranked, rank = [], Counter()
    for lang, score, a, phrase, l, r in sorted(out, key=lambda x: (*x[:3], x[3].encode())):
        rank[lang] += 1
        if rank[lang] <= top:
            ranked.append((lang, rank[lang], phrase, -a, l, r, n[lang], -score))
    return ranked


def test_equals_counting_every_phrase(spark):
    rng = random.Random(3)
    words = ["New", "york", "city", "é", "a", "b", "C", "\x00", " ", "the"]
    fixed = ["new york city hall", "a a a a a a", "of the people by", "x\ty  z"]
    rows = [
        (" ".join(rng.choice(fixed + words) + rng.choice(["", "", "", ".", ",\n"]) for _ in range(rng.randint(0, 60))), lang)
        for lang in ["en", "fr", None, "und"]
        for _ in range(40)
    ]
    rows += [(None, "en"), ("", "en"), ("...", None), ("one rare phrase", "xx"), *rows[:5]]
    docs = spark.createDataFrame(rows, "text string, lang string").selectExpr("*", "1 AS phrase", "2 AS f")
    for min_count, top in [(5, 1000), (20, 7)]:
        got = sorted(tuple(r) for r in collocations(docs, min_count, top).collect())
        assert got == sorted(_brute_force(rows, min_count, top))
        assert len(got) > 10
    assert collocations(docs.limit(0)).count() == 0


def test_only_phrases_with_frequent_parts_are_written_out(spark):
    names = [f"w{k}" for k in range(40)]
    rows = [(f"{a} {b}, once{i}x{j} of many {b}", "en") for i, a in enumerate(names) for j, b in enumerate(names)]
    docs = spark.createDataFrame([*rows, (None, "en"), ("", None)], "text string, lang string")
    words = spark.createDataFrame([("en", w) for w in ["of", "many", *names]], "lang string, phrase string")
    written = phrases._counted_phrases(docs, words, 30)
    assert {(r.lang, r.phrase): r.f for r in written.collect()} == {
        ("en", "of many"): 1600,
        **{("en", f"{start} {name}"): 40 for name in names for start in ("many", "of many")},
    }
