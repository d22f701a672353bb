"""Encoding whole texts quickly: each distinct word is tokenized once.

Byte-level pre-tokenizers never join letters across white space, so the ids of
a text are the ids of its white-space pieces in order. A worker keeps the ids
of the pieces it has met; prose repeats its words, so most of a text is a
dictionary lookup. Plain words go straight to the vocabulary's model, other
pieces through the tokenizer's normalizer and pre-tokenizer first. Texts with
white space other than blanks, tabs and line ends, or with the strings of
special tokens, go to the tokenizer whole.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache
from unicodedata import normalize

from tokenizers import Tokenizer

#: Pieces that a worker remembers, and the longest of them; longer ones are encoded anew.
CACHE_ENTRIES = 700_000
LONGEST_CACHED = 48

_PIECES = re.compile(r"\s?\S+|\s+(?!\S)")
_RARE_CODES = (0x0B, 0x0C, *range(0x1C, 0x20), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
_RARE_SPACE = re.compile(f"[{''.join(map(chr, _RARE_CODES))}]")


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte: itself if printable, else the next free one from 256 on."""
    letters, free = {}, 256
    for b in range(256):
        if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255:
            letters[b] = chr(b)
        else:
            letters[b], free = chr(free), free + 1
    return letters


_LETTERS = _byte_letters()


class Splitter:
    """Cuts texts into pieces, and pieces into pre-tokens in the vocabulary's letters."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.folds = self.tokenizer.normalizer is not None
        self.drops_spaces = not self.tokenizer.encode(" ", add_special_tokens=False).ids

    def pieces(self, text: str) -> list[str] | None:
        """The white-space pieces of ``text``; null where it must be encoded whole."""
        if _RARE_SPACE.search(text) or any(s in text for s in self.special):
            return None
        return text.split() if self.drops_spaces else _PIECES.findall(text)

    def pre_tokens(self, piece: str) -> list[str]:
        word = piece[1:] if piece[0] == " " else piece
        if self.folds and "Σ" not in word:  # its lower case depends on the place in some libraries
            word = normalize("NFC", word).lower()
        if word.isalpha() and "Σ" not in word:
            lead = "Ġ" if piece[0] == " " else ""
            return [lead + (word if word.isascii() else word.encode().decode("latin-1").translate(_LETTERS))]
        if self.folds:
            piece = self.tokenizer.normalizer.normalize_str(piece)
        return [t for t, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(piece)]


class PieceEncoder(Splitter):
    """Token ids of texts as little-endian unsigned 32-bit integers."""

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        self.model = self.tokenizer.model
        self.known: dict[str, bytes] = {}

    def _piece(self, piece: str) -> bytes:
        if piece[-1] in ".," and piece[-2:-1].isalpha():  # punctuation never joins the letters before it
            stem = piece[:-1]
            return (self.known.get(stem) or self._piece(stem)) + (self.known.get(piece[-1]) or self._piece(piece[-1]))
        ids = array("I", [t.id for p in self.pre_tokens(piece) for t in self.model.tokenize(p)]).tobytes()
        if len(piece) <= LONGEST_CACHED:
            self.known[piece] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text``; a null text has none."""
        if not text:
            return b""
        pieces = self.pieces(text)
        if pieces is None:
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if len(self.known) > CACHE_ENTRIES:
            self.known.clear()
        get, encode = self.known.get, self._piece
        return b"".join([get(p) or encode(p) for p in pieces])


@lru_cache(maxsize=2)
def encoder(tokenizer_json: str) -> PieceEncoder:
    """One encoder for each worker process and vocabulary."""
    return PieceEncoder(tokenizer_json)


def vocabulary(path: str) -> str:
    """The vocabulary file's text, read once where the job is planned and sent to the tasks with the code."""
    with open(path, encoding="utf-8") as file:
        return file.read()
