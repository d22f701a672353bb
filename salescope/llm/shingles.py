"""Word shingles of texts as numbers, computed for many texts at once."""

from __future__ import annotations

import numpy as np

WORDS = 5

_ODD = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _STEP
    h = (h ^ (h >> np.uint64(29))) * _ODD
    return h ^ (h >> np.uint64(32))


def _powers(n: int, base: np.uint64) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, base)]), dtype=np.uint64)


#: Weights are kept for words of up to so many bytes and made anew for longer ones.
_LONGEST = 1 << 12
_RISING = _powers(_LONGEST, _ODD)


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each word's bytes: a sum of the bytes, each weighed by its place in the word."""
    lengths = ends - starts
    place = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    longest = int(lengths.max())
    rising = _RISING if longest <= _LONGEST else _powers(longest, _ODD)
    weighed = (data.astype(np.uint64) + np.uint64(1)) * rising[np.minimum(place, len(rising) - 1)]
    weighed *= ~_BLANK[data]  # blanks after a word add nothing
    return _mixed(np.add.reduceat(weighed, starts) + lengths.astype(np.uint64) * _STEP)


def shingle_sets(texts: list[str | None], exact_single: bool = False) -> list[np.ndarray]:
    """The sorted distinct 32-bit shingle hashes of each text.

    A shingle is five consecutive words; words are what stands between ASCII
    white space. A shorter text has one shingle of all its words, a text
    without words has none.

    Among many texts with a single shingle some would share 32 bits by chance.
    With ``exact_single`` such a text has both halves of a 64-bit hash instead, so
    it equals only its like; it then shares nothing countable with longer texts.
    """
    encoded = [(t or "").encode() for t in texts]
    data = np.frombuffer(b" " + b" ".join(encoded) + b" ", np.uint8)
    blank = _BLANK[data]
    starts = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
    if not len(starts):
        return [np.empty(0, np.uint32) for _ in texts]
    ends = np.flatnonzero(~blank[:-1] & blank[1:]) + 1
    words = _word_hashes(data[starts[0] :], starts - starts[0], ends - starts[0])
    count = max(len(words) - WORDS + 1, 0)
    shingles = np.zeros(count, np.uint64)
    for k in range(WORDS):
        shingles = shingles * _ODD + words[k : k + count]
    shingles = _mixed(shingles)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    borders = np.searchsorted(starts, np.cumsum([0] + [len(e) + 1 for e in encoded]) + 1)
    found = []
    for first, last in zip(borders[:-1].tolist(), borders[1:].tolist(), strict=True):
        if last - first >= WORDS:
            own, distinct = shingles[first : first + 1], np.unique(short[first : last - WORDS + 1])
        elif last > first:
            own = _mixed((words[first:last] * _RISING[last - first : 0 : -1]).sum(keepdims=True))
            distinct = (own >> np.uint64(32)).astype(np.uint32)
        else:
            own = distinct = np.empty(0, np.uint32)
        found.append(np.unique(own.view(np.uint32)) if exact_single and len(distinct) == 1 else distinct)
    return found
