"""Formatted conversations read back exactly, with the assistant's texts alone under the mask.
All turns are made up."""

import hashlib
import random
from itertools import groupby

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import AddedToken, Tokenizer

from fleetlens.llm.chat_format import ASSISTANT, CONTROLS, encode, escape, format_conversations, read_back, render, unescape
from fleetlens.llm.tokens import default_tokenizer


@given(st.text(alphabet="<|\\>turnxé\n end", max_size=40))
@settings(max_examples=300, deadline=None)
def test_escaping_is_exact(text):
    assert unescape(escape(text)) == text
    assert "<|" not in escape(text)


def test_ids_are_those_of_the_whole_text():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    tokenizer.add_special_tokens([AddedToken(c, normalized=False) for c in CONTROLS])
    text, _ = render([("user", " <|end|> a\n\n"), ("assistant", "  b <"), ("", ""), ("assistant", "<|endoftext|>é 🙂 \\")])
    ids, starts = encode(text, default_tokenizer())
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert starts[0] == 0 and starts[-1] == len(text.encode()) - len("<|end|>")


def _expected(rows):
    out = []
    for conv_id, turns in groupby(sorted(rows, key=lambda r: tuple((x is not None, x) for x in r)), key=lambda r: r[0]):
        turns = [(role or "", text or "") for _, _, role, text in turns]
        told = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss = "".join(text for role, text in turns if role == ASSISTANT)
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in (told, loss)]
        out.append((conv_id, len(turns), digests[0], len(loss), digests[1], len(render(turns)[0])))
    return sorted(out, key=str)


def test_reads_back_what_went_in(spark):
    rng = random.Random(2)
    texts = ["", None, "hello", " hi \n", "<|end|>", "<\\|text|>", "a <", "\\", "Größe 🙂", "<|endoftext|>", "### Assistant: </turn>", "x" * 500]
    rows = [
        (rng.choice([None, *range(12)]), rng.choice([None, *range(5)]), rng.choice(["user", "assistant", "system", None, "<|text|>"]), rng.choice(texts))
        for _ in range(200)
    ]
    rows += rows[:9]
    rows += [(99, i, "assistant", "long talk") for i in range(300)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS part", "2 AS ids")
    for part_chars in (1 << 24, 50):
        formatted = format_conversations(frame, default_tokenizer(), part_chars)
        got = sorted((tuple(r) for r in read_back(formatted, default_tokenizer()).collect()), key=str)
        assert got == _expected(rows)
    assert formatted.filter("conv_id = 99").count() > 10
    assert read_back(format_conversations(frame.limit(0), default_tokenizer()), default_tokenizer()).count() == 0
