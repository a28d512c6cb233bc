"""Alignment of two tokenizers against a plain walk over all pairs of overlapping tokens."""

import hashlib
import os
import random
import re
import weakref
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from pyspark.sql import functions as F

from fleetlens.llm.token_alignment import PIECES_FILE, align_tokens, aligned_documents
from fleetlens.llm.tokens import byte_signs, default_tokenizer, encoder, forget_encoders


def _spans(ids, tokens):
    out, start = [], 0
    for i, token in zip(ids, tokens):
        out.append((i, start, start + len(token)))
        start += len(token)
    return out


def _brute_force(rows, a_path, b_path):
    a_tokenizer = Tokenizer.from_file(a_path)
    a_tokenizer.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=b_path)
    plain = byte_signs()

    def piece(i):
        name = pieces.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if re.fullmatch("<0x..>", name) else name.replace("▁", " ").encode()

    texts, links = [], Counter()
    for doc_id, text in rows:
        a = a_tokenizer.encode(" " + text, add_special_tokens=False) if text else None
        b = pieces.encode(text) if text else []
        a_bytes = [bytes(plain[c] for c in t) for t in a.tokens] if text else []
        b_bytes = [piece(i) for i in b]
        if not text or {b"".join(a_bytes), b"".join(b_bytes)} != {(" " + text).encode()}:
            texts.append((doc_id, 0, 0, 0, [], ""))
            continue
        a_spans, b_spans = _spans(a.ids, a_bytes), _spans(b, b_bytes)
        found = [(i, j) for i, s, e in a_spans for j, t, f in b_spans if s < f and t < e]
        groups, start = [], 0
        for end in sorted({e for *_, e in a_spans} & {e for *_, e in b_spans}):
            groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s < end) for side in (a_spans, b_spans)))
            start = end
        texts.append((doc_id, len(a_spans), len(b_spans), len(groups), found, hashlib.sha256(";".join(groups).encode()).hexdigest()))
        links.update(found)
    best = Counter()
    for (_, j), n in links.items():
        best[j] = max(best[j], n)
    return sorted(
        (d, a, b, g, len(f), sum(links[p] == best[p[1]] for p in f), sum(links[p] for p in f), h) for d, a, b, g, f, h in texts
    )


def test_equals_comparing_every_pair_of_tokens(spark):
    rng = random.Random(5)
    words = ["token", " ", "  ", "Größe", "naïve", "\n\n", "\t", "12345", "don't", "日本語", "🙂", "supercalifragilistic", "<|endoftext|>", "</s>", "a\0b"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 40))) for _ in range(60)]
    texts += ["", None, " ", "x ", "   ", "▁ can't be told from a space", "same", "same", "same", "é" * 300]
    rows = [(i // 2 if i > 5 else i, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS links", "2 AS row")
    a_path = default_tokenizer()
    b_path = os.path.join(os.path.dirname(a_path), PIECES_FILE)
    want = _brute_force(rows, a_path, b_path)
    assert sum(r[1] > 0 for r in want) > 60
    # With room for few pairs, most links are joined to the counts.
    for broadcast_pairs in (1000, 20):
        got = sorted(tuple(r) for r in aligned_documents(docs, a_path, b_path, broadcast_pairs).collect())
        assert got == want
    assert aligned_documents(docs.limit(0), a_path, b_path).count() == 0


def test_links_of_long_texts_are_spread_over_short_rows(spark):
    rng = random.Random(6)
    words = ["token", "Größe", "supercalifragilistic", "12345", "日本語", "don't"]
    rows = [(i, " ".join(rng.choice(words) for _ in range(n))) for i, n in enumerate((900, 3, 400, 60))] + [(7, "x " * 200 + "x"), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    a_path = default_tokenizer()
    b_path = os.path.join(os.path.dirname(a_path), PIECES_FILE)
    aligned = align_tokens(docs, a_path, b_path).select("n_links", F.size("links").alias("n")).collect()
    assert max(r.n for r in aligned) <= 200
    assert sum(r.n for r in aligned) == sum(r.n_links or 0 for r in aligned) > 3000
    want = Counter(_brute_force(rows, a_path, b_path))
    for broadcast_pairs in (1000, 20):
        assert Counter(tuple(r) for r in aligned_documents(docs, a_path, b_path, broadcast_pairs).collect()) == want


def test_forgotten_encoders_leave_memory():
    # Vocabularies loaded earlier keep their own encoders, so start with a new one.
    forget_encoders()
    left = weakref.ref(encoder(default_tokenizer(), plain=True))
    left().encode("some words")
    forget_encoders()
    assert left() is None
