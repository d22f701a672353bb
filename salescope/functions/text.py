"""Text expressions: normalisation and whole-word / whole-phrase matching.

Matching runs as Java regular expressions inside Spark (``rlike``,
``regexp_extract_all``); no Python code touches the rows.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters whose case folding yields ASCII letters that plain lower-casing
# keeps as non-ASCII (German sharp s and the Latin ligatures).
_FOLDS = {"ß": "ss", "ẞ": "ss", "ﬀ": "ff", "ﬁ": "fi", "ﬂ": "fl", "ﬃ": "ffi", "ﬄ": "ffl", "ﬅ": "st", "ﬆ": "st"}


def casefold(text: Column) -> Column:
    out = F.lower(text)
    for src, dst in _FOLDS.items():
        out = F.replace(out, F.lit(src), F.lit(dst))
    return out


def normalize(text: Column) -> Column:
    """Case-fold, replace every run of characters other than a-z/0-9 by one space, trim."""
    return F.trim(F.regexp_replace(casefold(text), r"[^a-z0-9]+", " "))


def phrase_pattern(phrases: Sequence[str]) -> str:
    """Regex matching any phrase as whole words of normalised text."""
    body = "|".join(phrases)
    return f"(^| )({body})( |$)"


def has_phrase(norm: Column, phrases: Sequence[str]) -> Column:
    """True when normalised text holds one of the phrases (regex fragments allowed)."""
    return norm.rlike(phrase_pattern(phrases))


def word_pattern(words: Sequence[str], ignore_case: bool = True) -> str:
    """Regex for raw text: a word not preceded or followed by a letter, digit or underscore."""
    flags = "(?iU)" if ignore_case else "(?U)"
    body = "|".join(re.escape(w).replace("\\ ", " ") for w in words)
    return rf"{flags}(?<!\w)({body})(?!\w)"


def has_word(text: Column, words: Sequence[str], ignore_case: bool = True) -> Column:
    return F.coalesce(text.rlike(word_pattern(words, ignore_case)), F.lit(False))


def is_blank(text: Column) -> Column:
    """True for null, empty or white-space-only text."""
    return F.coalesce(F.length(F.regexp_replace(text, r"(?U)\s", "")) == 0, F.lit(True))
