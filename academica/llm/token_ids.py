"""Token ids of texts, by a byte-level BPE vocabulary file of the tokenizers library."""

from __future__ import annotations

import contextlib
import functools
import json
import os
import re
import unicodedata
from array import array
from codecs import charmap_decode
from collections.abc import Callable

import numpy as np
from tokenizers import Tokenizer

#: Words whose ids a worker keeps at a time, besides as many that it met before.
CACHED_WORDS = 400_000


def _pieces(letter: str, digit: str, mark: str) -> Callable[[str], list[str]]:
    """Cuts a text as byte-level BPE does: its ids never reach over the end of a piece."""
    return re.compile(rf"'(?:[stmd]|re|ve|ll)| ?{letter}+| ?{digit}+| ?{mark}+|\s+(?!\S)|\s+").findall


ASCII_PIECES = _pieces("[A-Za-z]", "[0-9]", r"[^\sA-Za-z0-9]")
PIECES = _pieces(r"[^\W\d_]", r"\d", r"(?:[^\s\w]|_)")


def tokenizer_json(path: str | None = None) -> str:
    """The vocabulary file's content, to ship to tasks; by default $TOKENIZER_DIR/byte_bpe_50k.json."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as f:
        return f.read()


def _byte_letters() -> dict[int, int]:
    """Byte-level BPE writes each byte as a letter: printable ones as themselves, others from 256 up."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = [b for b in range(256) if b not in plain]
    return {b: 256 + i for i, b in enumerate(rest)}


def _classed_otherwise(c: str) -> bool:
    """Numbers like a raised two, separators that aren't white space there, and signs that only newer Unicode has."""
    return ("\x1c" <= c <= "\x1f" or c.isalnum() and not c.isalpha() and not c.isdecimal()
            or unicodedata.category(c) == "Cn")


class _Words(dict):
    """Ids, as bytes, of a piece of text: mostly a word with the space before it; found on first use.

    Raises LookupError for pieces that the tokenizer may cut elsewhere.
    """

    def __init__(self, tokenizer: Tokenizer, dtype: str):
        super().__init__()
        self.code, self.split = "H" if dtype == "<u2" else "I", tokenizer.model.tokenize
        letters = _byte_letters()
        self.letters = "".join(chr(letters.get(b, b)) for b in range(256))
        self.older: dict[str, bytes] = {}

    def __missing__(self, key: str) -> bytes:
        if len(self) >= CACHED_WORDS:           # words not used since the last time go
            self.older = dict(self)
            self.clear()
        if (out := self.older.get(key)) is None:
            out = self._encode(key)
        self[key] = out
        return out

    def _encode(self, key: str) -> bytes:
        if not (key.isalpha() or key.isascii() and key.isprintable()) and any(map(_classed_otherwise, key)):
            raise LookupError("not surely a piece")
        mapped, _ = charmap_decode(key.encode(), "strict", self.letters)
        return array(self.code, [t.id for t in self.split(mapped)]).tobytes()


class Encoder:
    """Texts to ids, the same as ``Tokenizer.encode(text, add_special_tokens=False)``.

    Byte-level BPE cuts texts into words, numbers, marks and white space before it
    looks for ids, so each such piece is encoded once and remembered.  Texts that
    hold an added token, and other kinds of tokenizer, are encoded whole.
    """

    def __init__(self, content: str):
        self.tokenizer = Tokenizer.from_str(content)
        kind = json.loads(content)
        pre = kind.get("pre_tokenizer") or {}
        self.by_piece = (kind["model"].get("type", "BPE") == "BPE" and not kind.get("normalizer")
                         and pre.get("type") == "ByteLevel" and not pre.get("add_prefix_space")
                         and pre.get("use_regex", True))
        self.added = [t["content"] for t in kind.get("added_tokens") or []]
        self.dtype = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        self.words = _Words(self.tokenizer, self.dtype)

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of ``text`` (NULL: none)."""
        if not text:
            return np.empty(0, self.dtype)
        if self.by_piece and not any(t in text for t in self.added):
            pieces = ASCII_PIECES(text) if text.isascii() else PIECES(text)
            with contextlib.suppress(LookupError):
                return np.frombuffer(b"".join(map(self.words.__getitem__, pieces)), self.dtype)
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype)


@functools.lru_cache(maxsize=2)
def encoder(content: str) -> Encoder:
    """One encoder for each vocabulary and worker process."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(content)
