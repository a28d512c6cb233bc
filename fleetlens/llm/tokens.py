"""Token ids of whole texts, with each distinct word encoded once per Python worker.

Byte-level BPE never merges across a word's leading space, so a text's ids are the ids of
its space-led words put together. Words repeat far more often than texts do; a dictionary
from word to ids replaces most of the tokenizer's work and gives the same ids. A new word
is cut once more, into its letters and the signs behind them, as the tokenizer does itself.
"""

from __future__ import annotations

import gc
import os
import re
import sys
from array import array
from collections.abc import Callable, Iterable
from operator import attrgetter

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
#: Unicode white space, as the tokenizer's own split rule has it.
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_WORDS = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
#: Pieces between spaces that depend on what stands around them.
_DEPENDENT = re.compile(f"^\\Z|^[^\\S \\n]|(?s:.)[{_SPACE}]")
#: A line break, Latin letters that the next sign surely ends, and the rest.
_PARTS = re.compile("(\\n(?!\\s))?( ?[A-Za-zªµºÀ-ÖØ-öø-ɏ]++(?![^\\x00-\\x7f]))?((?s:.*))")
#: What most pieces are: Latin letters with ASCII signs behind them.
_PLAIN = re.compile("([A-Za-zªµºÀ-ÖØ-öø-ɏ]+)([!-/:-@\\[-`{-~]*)").fullmatch
#: Entries in each dictionary of a worker; a full one is emptied and filled again.
_CACHE_WORDS = 250_000
#: Entries for the pieces between spaces, where no second tokenizer needs the worker's memory.
_CACHE_PIECES = 1_000_000
_LONG_WORD = 200

_token_id = attrgetter("id")
_encoders: dict[tuple[str, bool], WordEncoder] = {}


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def byte_signs() -> dict[str, int]:
    """The byte that each character of a byte-level token stands for: visible Latin-1 characters
    for themselves, those from U+0100 on for the other bytes in order."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(others)}


def _packed(ids: Iterable[int]) -> bytes:
    """Little-endian unsigned 32-bit numbers."""
    numbers = array("I", ids)
    if sys.byteorder == "big":
        numbers.byteswap()
    return numbers.tobytes()


class _Dependent(Exception):
    """A piece's ids depend on the white space around it."""


class _Known(dict[str, bytes]):
    """Finds the ids of new keys when they are first asked for, and keeps those of short ones."""

    def __init__(self, find: Callable[[str], bytes], entries: int = _CACHE_WORDS):
        self.find = find
        self.entries = entries

    def __missing__(self, key: str) -> bytes:
        ids = self.find(key)
        if len(self) >= self.entries:
            self.clear()
        if len(key) < _LONG_WORD:
            self[key] = ids
        return ids


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids. With ``plain``, the names of special
    tokens inside a text are ordinary text."""

    def __init__(self, path: str, plain: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain
        self.special = [] if plain else [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.signs = {b: sign for sign, b in byte_signs().items()}
        self.merge = self.tokenizer.model.tokenize
        self.letters = _Known(self._letters)
        self.others = _Known(self._any)
        self.words = _Known(self._word)
        self.pieces = _Known(self._piece, _CACHE_WORDS if plain else _CACHE_PIECES)

    def _any(self, text: str) -> bytes:
        return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _letters(self, word: str) -> bytes:
        """The ids of a word that the tokenizer's split rule leaves whole."""
        if word.isascii():
            signs = word.replace(" ", self.signs[ord(" ")])
        else:
            signs = word.encode().decode("latin-1").translate(self.signs)
        return _packed(map(_token_id, self.merge(signs)))

    def _word(self, word: str) -> bytes:
        """The ids of a word with the space or line break before it."""
        first, letters, last = _PARTS.match(word).groups()
        if not letters:
            ids = b""
        elif letters[0] == " ":
            ids = self.pieces[letters[1:]]
        else:
            ids = self.letters[letters]
        if first:
            ids = self.others[first] + ids
        return ids + self.others[last] if last else ids

    def _piece(self, piece: str) -> bytes:
        """The ids of what stands between two spaces. It follows a space, unless it starts with a line
        break or, as the first of its text, with a space."""
        if plain := _PLAIN(piece):
            letters, last = plain.groups()
            # Words are kept once, whatever signs follow them.
            return self.pieces[letters] + self.others[last] if last else self._letters(" " + letters)
        if _DEPENDENT.search(piece):
            raise _Dependent
        return self._word(piece[1:] if piece[0] == " " else piece if piece[0] == "\n" else " " + piece)

    def encode(self, text: str | None) -> bytes:
        """The ids of one whole text; None and empty texts have none."""
        if not text:
            return b""
        if any(s in text for s in self.special):
            return self._any(text)
        if not (text.endswith("\n\n") or "\n\n\n" in text or "\n\n " in text):
            pieces = text.replace("\n", " \n").split(" ")
            pieces[0] = " " + pieces[0]
            try:
                return b"".join(map(self.pieces.__getitem__, pieces))
            except _Dependent:
                pass
        return b"".join(map(self.words.__getitem__, _WORDS.findall(text)))


def encoder(path: str, plain: bool = False) -> WordEncoder:
    """This worker's encoder for a tokenizer file."""
    if (path, plain) not in _encoders:
        _encoders[path, plain] = WordEncoder(path, plain)
    return _encoders[path, plain]


def vocabulary_size(path: str) -> int:
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path).get_vocab_size()


def forget_encoders() -> None:
    """Give back the memory of this worker's encoders; the next text loads them again."""
    _encoders.clear()
    # An encoder and its dictionaries refer to each other.
    gc.collect()
