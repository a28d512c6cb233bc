"""Format conversations for training: one text, its token ids and a loss mask.

A turn is written ``<|turn|>role<|text|>text<|end|>``. The three control strings are tokens of
their own, numbered after the tokenizer's vocabulary. Every control string begins with ``<|``;
there, texts and roles get a backslash after the ``<``, one more than they had, so no text can
end its turn or open another, and all of it can be read back.

A conversation is rendered whole and encoded once. Tokens and turns are then two sorted
lists of byte spans, and a binary search says for each token which assistant text it
lies in. Control tokens part the texts, so none lies across a border.

A task takes its conversations as a sorted stream. One longer than ``part_chars`` is written in
several parts of whole turns, one after the other, so no conversation is held whole.

Rows are ordered by ``turn``, then role and text, so ties and repeated rows have a fixed order
and all count. Null texts and roles are empty. Rows without a conv_id form a conversation.
Other columns are ignored, and an empty table gives no conversations.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.token_alignment import vocabulary
from fleetlens.llm.tokens import encoder

TURN, TEXT, END = CONTROLS = "<|turn|>", "<|text|>", "<|end|>"
ASSISTANT = "assistant"
PART_CHARS = 1 << 24
_FORMATTED = "conv_id long, part long, text string, ids array<int>, loss array<boolean>"
_READ_BACK = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
)
_CONTROL = re.compile("(" + "|".join(map(re.escape, CONTROLS)) + ")")
_TURNS = re.compile(re.escape(TURN) + "(.*?)" + re.escape(TEXT) + "(.*?)" + re.escape(END), re.DOTALL)
#: Tokens written to one Arrow batch.
_BATCH_TOKENS = 1_000_000


def escape(text: str) -> str:
    """``text`` without control strings: ``<|`` becomes ``<\\|``, ``<\\|`` becomes ``<\\\\|``."""
    return re.sub(r"<(\\*\|)", r"<\\\1", text) if "<" in text else text


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*\|)", r"<\1", text) if "<" in text else text


def render(turns: list[tuple[str, str]]) -> tuple[str, np.ndarray]:
    """The text of some turns and the byte spans of the assistant's texts, in order."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        start = at + len(head.encode())
        at = start + len(body.encode())
        if role == ASSISTANT:
            spans.append((start, at))
        parts += head, body, END
        at += len(END)
    return "".join(parts), np.array(spans, np.int64).reshape(-1, 2)


def encode(text: str, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of a rendered text and the byte at which each token starts."""
    words, vocab = encoder(path, plain=True), vocabulary(path)
    size = len(vocab.lengths)
    pieces = _CONTROL.split(text)
    encoded = [
        np.array([size + CONTROLS.index(piece)], "<u4").tobytes() if i % 2 else words.encode(piece)
        for i, piece in enumerate(pieces)
    ]
    ids = np.frombuffer(b"".join(encoded), "<u4").astype(np.int32)
    lengths = np.append(vocab.lengths, [len(c) for c in CONTROLS])[ids]
    return ids, np.cumsum(lengths) - lengths


def loss_mask(starts: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Whether each token starts inside one of the sorted spans."""
    if not len(spans):
        return np.zeros(len(starts), bool)
    at = np.searchsorted(spans[:, 0], starts, "right") - 1
    return (at >= 0) & (starts < spans[at, 1])


def format_conversations(conversations: DataFrame, tokenizer: str, part_chars: int = PART_CHARS) -> DataFrame:
    """``conversations`` (``conv_id, turn, role, text``) as ``conv_id, part, text, ids, loss``. ``loss`` is
    true for the tokens of the assistant's texts. The parts of a conversation are
    neighbours, in order."""

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []

        def batch_of() -> pa.RecordBatch:
            columns = list(zip(*done))
            ends = pa.array(np.append(0, np.cumsum([len(ids) for ids in columns[3]])), pa.int32())
            return pa.RecordBatch.from_arrays(
                [
                    pa.array(columns[0], pa.int64()),
                    pa.array(columns[1], pa.int64()),
                    pa.array(columns[2], pa.string()),
                    *[pa.ListArray.from_arrays(ends, pa.array(np.concatenate(c))) for c in columns[3:]],
                ],
                ["conv_id", "part", "text", "ids", "loss"],
            )

        def finish(conv_id: int | None, part: int, turns: list[tuple[str, str]]) -> None:
            text, spans = render(turns)
            ids, starts = encode(text, tokenizer)
            done.append((conv_id, part, text, ids, loss_mask(starts, spans)))

        conv_id, part, turns, chars, tokens = None, 0, [], 0, 0
        for batch in batches:
            for next_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if turns and (next_id != conv_id or chars >= part_chars):
                    finish(conv_id, part, turns)
                    part = part + 1 if next_id == conv_id else 0
                    tokens += len(done[-1][3])
                    turns, chars = [], 0
                    if tokens >= _BATCH_TOKENS:
                        yield batch_of()
                        done.clear()
                        tokens = 0
                conv_id = next_id
                turns.append((role or "", text or ""))
                chars += len(text or "")
        if turns:
            finish(conv_id, part, turns)
        if done:
            yield batch_of()

    ordered = (
        conversations.select("conv_id", "turn", "role", "text")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
    )
    return ordered.select(F.col("conv_id").cast("long"), "role", "text").mapInArrow(formatted, _FORMATTED)


def read_back(formatted: DataFrame, tokenizer: str) -> DataFrame:
    """What the output of ``format_conversations`` says: per conversation its turns and their digest
    (role, text, each followed by a line end), taken from the text, and the characters and
    digest of everything under the loss mask, decoded from the ids."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(tokenizer)
        rows: list[list] = []
        turns = loss = None

        def finished() -> pa.RecordBatch:
            columns = zip(*rows)
            fields = _READ_BACK.split(", ")
            kinds = [pa.string() if f.endswith("string") else pa.int64() for f in fields]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(columns, kinds)], [f.split()[0] for f in fields]
            )

        for batch in batches:
            for conv_id, part, text, ids, mask in zip(*(batch.column(i) for i in range(5))):
                if part.as_py() == 0:
                    turns, loss = hashlib.sha256(), hashlib.sha256()
                    rows.append([conv_id.as_py(), 0, "", 0, "", 0])
                row, text = rows[-1], text.as_py()
                for role, said in _TURNS.findall(text):
                    turns.update(f"{unescape(role)}\n{unescape(said)}\n".encode())
                    row[1] += 1
                ids, mask = ids.values.to_numpy(), mask.values.to_numpy(zero_copy_only=False)
                # Each run of tokens under the mask is one text.
                edges = np.flatnonzero(np.diff(np.concatenate([[0], mask.view(np.int8), [0]])))
                for start, end in edges.reshape(-1, 2):
                    said = unescape(b"".join(vocab.bytes.take(pa.array(ids[start:end])).to_pylist()).decode())
                    loss.update(said.encode())
                    row[3] += len(said)
                row[2], row[4] = turns.hexdigest(), loss.hexdigest()
                row[5] += len(text)
            # The last conversation may go on in the next batch.
            if len(rows) > 1:
                last = rows.pop()
                yield finished()
                rows[:] = [last]
        if rows:
            yield finished()

    return formatted.mapInArrow(read, _READ_BACK)
