"""Toxic text found by compression distance.

Two zstandard dictionaries are trained: one on toxic text, one on ordinary
text. A window of text that compresses better with the toxic dictionary than
with the ordinary one resembles toxic text. A dictionary is made of the
fragments that tell its class from the other: character runs that occur in many
of its sampled documents and in few of the other's. Both begin with the same
short passage, and each window is compressed behind that passage. So every
window is written as matches and literals, and one more match shows as bytes
saved, even in a window too short to be worth compressing alone.

A window tells if its compressed lengths differ by at least a threshold. Some
windows of ordinary text do so by chance, and a longer text has more of them. So a
document's evidence is taken from the stretch of windows where most of them tell:
how unlikely chance makes that many there, given how many stretches the text has,
and their share of the stretch. One toxic passage counts in a text of any length,
and chance hits strewn over a long text don't. A logistic curve over both turns the
evidence into a score between 0 and 1. It is fitted on each half of the sampled
documents with dictionaries of the other half; the final dictionaries come from
all of them.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.common import stored
from salescope.llm.shingles import shingle_sets

#: Labelled documents of each class that a model is fitted on, the characters of all their texts, and of one text.
SAMPLE_DOCUMENTS = 2000
SAMPLE_CHARS = 40_000_000
TEXT_CHARS = 4_000_000

WINDOW_BYTES = 60
#: Bytes that a window shares with the one before, so that no fragment is lost at a border.
OVERLAP_BYTES = 8
#: Windows in a stretch, about 3,000 bytes.
STRETCH = 60
#: Lengths of the character runs that dictionaries are made of.
FRAGMENT_CHARS = (6, 7, 8)
#: Most fragments in a dictionary, and how surely each must tell its class (a log-likelihood ratio).
FRAGMENTS = 600
LEAST_EVIDENCE = 10.0
PASSAGE = b"= this passage stands before every window ="
#: Matches shorter than a fragment would be chance.
PARAMETERS = zstandard.ZstdCompressionParameters.from_level(
    5, min_match=6, strategy=zstandard.STRATEGY_GREEDY, write_content_size=False, write_checksum=False, write_dict_id=False
)


@dataclass(frozen=True)
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    threshold: int
    #: The share of ordinary text's windows that tell.
    chance: float
    #: Intercept and weights of the two parts of the evidence.
    curve: tuple[float, float, float]


class Distances:
    """Compressed lengths of windows under both dictionaries."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        self.compress = []
        for content in (toxic, ordinary):
            known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(compression_params=PARAMETERS)
            self.compress.append(zstandard.ZstdCompressor(dict_data=known, compression_params=PARAMETERS).compress)

    def gains(self, text: str | None) -> list[int]:
        """For each window of ``text``, the bytes that the toxic dictionary saves against the ordinary one."""
        data = re.sub(rb"[\s.,;:!?]+", b" ", f" {text or ''} ".lower().encode())
        toxic, ordinary = self.compress
        windows = [PASSAGE + data[i : i + WINDOW_BYTES] for i in range(0, len(data), WINDOW_BYTES - OVERLAP_BYTES)]
        return [len(ordinary(w)) - len(toxic(w)) for w in windows]


def _fragments(text: str) -> set[str]:
    """Character runs from the starts of words, with the blank before them."""
    words = set(re.split(r"[\s.,;:!?]+", text.lower()))
    return {f" {w} "[:n] for w in words if len(w) >= 4 for n in FRAGMENT_CHARS}


def _typical(own: Counter, own_size: int, other: Counter, other_size: int) -> bytes:
    """The fragments that surely tell a class from the other, the most telling last, where matches cost least."""
    share = own_size / (own_size + other_size)

    def telling(fragment: str) -> float:
        here, there = own[fragment], other[fragment]
        if here * other_size <= 4 * there * own_size:
            return 0.0
        return here * math.log(here / (here + there) / share) + (there and there * math.log(there / (here + there) / (1 - share)))

    found = {f: t for f in own if own[f] > 2 and (t := telling(f)) >= LEAST_EVIDENCE}
    chosen = sorted(found, key=lambda f: (-found[f], f))[:FRAGMENTS]
    return "".join(reversed(chosen)).encode()


def _dictionaries(toxic: list[str], ordinary: list[str]) -> tuple[bytes, bytes]:
    a, b = (Counter(f for t in texts for f in _fragments(t)) for texts in (toxic, ordinary))
    sizes = len(toxic), len(ordinary)
    return _typical(a, sizes[0], b, sizes[1]) + PASSAGE, _typical(b, sizes[1], a, sizes[0]) + PASSAGE


def without_copies(texts: list[str]) -> list[str]:
    """The texts without near copies of earlier ones, which would make any of their words look typical."""
    seen: set[int] = set()
    kept = []
    for text, shingles in zip(texts, shingle_sets(texts), strict=True):
        marks = set(shingles[shingles % 8 == 0].tolist())
        if 3 * len(marks & seen) <= len(marks):
            kept.append(text)
        seen |= marks
    return kept


def evidence(gains: list[int], threshold: int, chance: float) -> tuple[float, float]:
    """How surely the densest stretch has more telling windows than chance gives, damped, and their share of it."""
    before = np.concatenate([[0], np.cumsum(np.asarray(gains) >= threshold)])
    length = min(len(gains), STRETCH)
    telling = int((before[length:] - before[: len(before) - length]).max())
    expected = length * chance
    if telling <= expected:
        return 0.0, 0.0
    # The bound on a Poisson tail, as a logarithm; the best of many stretches is less of a surprise.
    surprise = telling * math.log(telling / expected) - telling + expected
    left = max(0.0, surprise - math.log(len(gains) / length))
    return math.log1p(left), telling / length * left / surprise


def _curve(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression with a small penalty, by Newton steps; classes weigh as they occur."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        penalty = np.diag([1e-6] + [1e-2] * (x.shape[1] - 1))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


def fit(toxic: list[str], ordinary: list[str], base_rate: float | None = None) -> ToxicityModel:
    """A model from texts of both classes; without texts of one of them every score is the base rate."""
    rate = base_rate if base_rate is not None else len(toxic) / max(len(toxic) + len(ordinary), 1)
    toxic, ordinary = without_copies(toxic), without_copies(ordinary)
    if len(toxic) < 2 or len(ordinary) < 2:
        return ToxicityModel(b"", b"", 1, 1.0, (math.log((rate + 1e-3) / (1 - rate + 1e-3)), 0.0, 0.0))
    halves = [(toxic[k::2], ordinary[k::2]) for k in (0, 1)]
    held = []
    for learned, kept in (halves, halves[::-1]):
        distances = Distances(*_dictionaries(*learned))
        held += [(distances.gains(t), label) for texts, label in zip(kept, (1, 0), strict=True) for t in texts]
    y = np.array([label for _, label in held], float)
    best = None
    for threshold in range(1, 7):  # the threshold whose curve explains the kept-out documents best
        ordinary_gains = np.concatenate([g for g, label in held if not label])
        chance = (np.count_nonzero(ordinary_gains >= threshold) + 1) / (len(ordinary_gains) + 1)
        x = np.array([evidence(g, threshold, chance) for g, _ in held])
        w = _curve(x, y)
        p = np.clip(1 / (1 + np.exp(-np.clip(np.column_stack([np.ones(len(x)), x]) @ w, -30, 30))), 1e-9, 1 - 1e-9)
        loss = -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))
        if best is None or loss < best[0]:
            best = (loss, threshold, chance, w)
    _, threshold, chance, w = best
    sampled = y.mean()  # classes are sampled apart, so the intercept returns to their true odds
    w[0] += math.log(rate / (1 - rate)) - math.log(sampled / (1 - sampled))
    return ToxicityModel(*_dictionaries(toxic, ordinary), threshold, chance, tuple(w.tolist()))


def fit_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id") -> ToxicityModel:
    """Fit a model on a bounded sample of the rows of ``labels`` (key, ``toxic`` 0 or 1).

    At most ``SAMPLE_DOCUMENTS`` documents of each class, picked by a hash of
    their key, take part with their whole texts, long ones as well; fewer if
    the texts of a class exceed ``SAMPLE_CHARS`` characters together. Null texts
    and labels, keys without a document and single texts of more than
    ``TEXT_CHARS`` characters take no part.
    """
    marked = labels.where(F.col("toxic").isin(0, 1) & F.col(key).isNotNull()).groupBy(key).agg(F.max("toxic").alias("_toxic"))
    ranked = marked.withColumn("_at", F.xxhash64(key))
    counts = {r["_toxic"]: r["count"] for r in marked.groupBy("_toxic").count().collect()}
    picked = [
        ranked.where(F.col("_toxic") == c).orderBy("_at", key).limit(SAMPLE_DOCUMENTS).select(F.col(key).alias("_key"), "_toxic")
        for c in (0, 1)
    ]
    texts = docs.where(F.char_length(text) <= TEXT_CHARS).select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    sample = texts.join(F.broadcast(picked[0].union(picked[1])), "_key").groupBy("_key", "_toxic").agg(F.min("_text").alias("_text"))
    sample = stored(sample.withColumn("_at", F.xxhash64("_key")), "labelled-texts")
    lengths = sorted(tuple(r) for r in sample.select("_toxic", "_at", F.char_length("_text")).collect())
    fits = F.lit(False)
    for c in (0, 1):
        own = [(at, n) for toxic, at, n in lengths if toxic == c]
        taken = [at for (at, _), chars in zip(own, accumulate(n for _, n in own), strict=True) if chars <= SAMPLE_CHARS]
        if taken:
            fits |= (F.col("_toxic") == c) & (F.col("_at") <= taken[-1])
    rows = sorted(sample.where(fits).collect(), key=lambda r: r["_key"])
    by_class: list[list[str]] = [[r["_text"] for r in rows if r["_toxic"] == c] for c in (0, 1)]
    total = sum(counts.values())
    return fit(by_class[1], by_class[0], counts.get(1, 0) / total if total else 0.0)


@lru_cache(maxsize=4)
def _distances(toxic: bytes, ordinary: bytes) -> Distances:
    return Distances(toxic, ordinary)


def scores(model: ToxicityModel, texts: Iterable[str | None]) -> list[float]:
    """The scores of whole texts; a null text scores as an empty one."""
    intercept, sure, dense = model.curve
    if not model.toxic:
        return [1 / (1 + math.exp(-intercept))] * len(list(texts))
    distances = _distances(model.toxic, model.ordinary)
    found = []
    for text in texts:
        a, b = evidence(distances.gains(text), model.threshold, model.chance)
        found.append(1 / (1 + math.exp(-max(-30.0, min(30.0, intercept + sure * a + dense * b)))))
    return found


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with the toxicity of every whole text in the column ``score``; null texts count as empty."""

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(scores(model, batch), dtype="float64")

    return docs.withColumn(score, scored(F.col(text)))


def ordinary_documents(docs: DataFrame, model: ToxicityModel, threshold: float, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with their columns unchanged."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(text).alias("_text"))
    return with_toxicity(rows, model, "_text", "_score").where(F.col("_score") < threshold).select("row.*")
