"""Finding and removing passages of test items in training texts.

Ten words in a row that a test item has too count as contamination; a shorter item has to
occur whole. The test items' word windows are broadcast as a set of hashes that
every task scans its texts against; a hit counts once its words are the same.
The broadcast has a bound: items beyond it are scanned for in further passes.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.llm.common import stored

WINDOW = 10
#: Characters of test items that are broadcast at once; one item may be longer.
BROADCAST_CHARS = 8_000_000
#: Texts are scanned together up to so many characters.
CHARS_AT_ONCE = 1 << 21

SPANS = "array<struct<first: long, last: long>>"
FOUND_TYPE = f"struct<n_words: long, spans: {SPANS}, items: array<string>>"
_SPAN = pa.struct([("first", pa.int64()), ("last", pa.int64())])

_FACTOR = 0x9E3779B97F4A7C15
#: Letters and digits in lower case and all bytes beyond ASCII; anything else parts words.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def normalised(text: str | None) -> bytes:
    """The text with words in lower case (A to Z) and a blank for every byte between them."""
    return (text or "").encode().translate(_WORD_BYTES)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` numbers in a row, from the hashes of half as many."""
    if width == 1:
        mixed = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(_FACTOR)
        return mixed ^ (mixed >> np.uint64(31))
    half = width // 2
    halves = window_hashes(words, half)
    if len(words) < width:
        return halves[:0]
    both = halves[:-half] * np.uint64(pow(_FACTOR, half, 1 << 64)) + halves[half:]
    return both if width % 2 == 0 else both[:-1] * np.uint64(_FACTOR) + window_hashes(words, 1)[width - 1 :]


class HashSet:
    """Hashes with the place of each; a bit for each prefix settles most lookups."""

    def __init__(self, hashes: np.ndarray, places: np.ndarray):
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.places = hashes[order], places[order]
        self.shift = np.uint64(64 - max(len(hashes) * 16, 256).bit_length())
        self.taken = np.zeros(1 << (64 - int(self.shift)), bool)
        self.taken[hashes >> self.shift] = True

    def pairs(self, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every index of ``asked`` whose hash is here, with each place that has this hash."""
        maybe = np.flatnonzero(self.taken[asked >> self.shift])
        first = np.searchsorted(self.hashes, asked[maybe], side="left")
        counts = np.searchsorted(self.hashes, asked[maybe], side="right") - first
        nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        return np.repeat(maybe, counts), self.places[np.repeat(first, counts) + nth]


class SharedItems:
    """Ids and texts of test items; a worker builds their index when it first scans for them."""

    def __init__(self, items: list[tuple[str | None, str]]):
        self.items = items

    @cached_property
    def _numbered(self) -> tuple[dict[bytes, int], np.ndarray, np.ndarray]:
        numbers: defaultdict[bytes, int] = defaultdict()
        numbers.default_factory = numbers.__len__
        words = [list(map(numbers.__getitem__, normalised(text).split())) for _, text in self.items]
        starts = np.array(list(accumulate(map(len, words), initial=0)))
        return dict(numbers), np.array([w for own in words for w in own], np.int64), starts

    @cached_property
    def _windows(self) -> dict[int, HashSet]:
        """By width, the windows of all items."""
        _, words, starts = self._numbered
        sets = {}
        lengths = np.minimum(np.diff(starts), WINDOW)
        for width in np.unique(lengths[lengths > 0]).tolist():
            own = [np.arange(a, b - width + 1) for a, b, n in zip(starts[:-1], starts[1:], lengths, strict=True) if n == width]
            places = np.concatenate(own)
            sets[width] = HashSet(window_hashes(words, width)[places], places)
        return sets

    def scan(self, texts: list[str | None]) -> Iterator[tuple[int, list[tuple[int, int]], list[str]]]:
        """For each text its number of words, the stretches of words that items share, and these items' ids."""
        numbers, item_words, item_starts = self._numbered
        words = [normalised(t).split() for t in texts]
        flat: list[int] = []
        for own in words:
            flat += [numbers.get(w, -1) for w in own]
            flat.append(-1)
        found, starts = np.array(flat, np.int64), np.array(list(accumulate((len(own) + 1 for own in words), initial=0)))
        depth, shared = np.zeros(len(found) + 1, np.int64), [np.empty((0, 2), np.int64)]
        for width, windows in self._windows.items():
            at, place = windows.pairs(window_hashes(found, width))
            same = np.ones(len(at), bool)
            for k in range(width):
                same &= found[at + k] == item_words[place + k]
            at, place = at[same], place[same]
            hit = np.unique(at)
            np.add.at(depth, hit, 1)
            np.add.at(depth, hit + width, -1)
            text, item = (np.searchsorted(s, x, side="right") - 1 for s, x in ((starts, at), (item_starts, place)))
            shared.append(np.unique(np.stack([text, item], axis=1), axis=0))
        hit = np.concatenate([[0], np.cumsum(depth[:-1]) > 0, [0]]).astype(np.int8)
        edges = np.flatnonzero(np.diff(hit)).reshape(-1, 2)
        spans: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for text, (a, b) in zip((np.searchsorted(starts, edges[:, 0], side="right") - 1).tolist(), edges.tolist(), strict=True):
            spans[text].append((a - int(starts[text]), b - 1 - int(starts[text])))
        items: dict[int, set[str]] = defaultdict(set)
        for text, item in np.concatenate(shared).tolist():
            if (name := self.items[item][0]) is not None:
                items[text].add(name)
        for i, own in enumerate(words):
            yield len(own), spans.get(i, []), sorted(items.get(i, ()))


def _lists(values: list[list], kind: pa.DataType) -> pa.Array:
    ends = pa.array(list(accumulate(map(len, values), initial=0)), pa.int32())
    return pa.ListArray.from_arrays(ends, pa.array([v for own in values for v in own], kind))


def _scanner(shared) -> Column:
    """A column function that scans texts for the broadcast test items."""
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found, part, chars = [], [], 0
            texts = batch.to_pylist()
            for i, text in enumerate(texts):
                part.append(text)
                chars += len(text or "")
                if chars > CHARS_AT_ONCE or i == len(texts) - 1:
                    found += shared.value.scan(part)
                    part, chars = [], 0
            n_words, spans, items = zip(*found, strict=True) if found else ((), (), ())
            spans = [[{"first": a, "last": b} for a, b in own] for own in spans]
            yield pa.StructArray.from_arrays(
                [pa.array(n_words, pa.int64()), _lists(spans, _SPAN), _lists(items, pa.string())], ["n_words", "spans", "items"]
            )

    return F.arrow_udf(scan, FOUND_TYPE)


def _slices(items: DataFrame, most_chars: int) -> Iterator[list[tuple[str | None, str]]]:
    """All items in lists of at most ``most_chars`` characters, or of a single longer item."""
    count = 1
    while True:
        part = F.pmod(F.xxhash64("id", "text"), F.lit(count))
        sizes = items.groupBy(part.alias("part")).agg(F.sum(F.char_length("text")).alias("chars"), F.count(F.lit(1)).alias("n"))
        if sizes.where((F.col("chars") > most_chars) & (F.col("n") > 1)).isEmpty():
            break
        count *= 2
    for i in range(count):
        yield [(r.id, r.text) for r in items.where(part == i).collect()]


def _scanned(rows: DataFrame, text: str, tests: DataFrame, item: str, item_text: str, most_chars: int) -> DataFrame:
    """``rows`` with ``n_words``, ``spans`` and ``items`` added."""
    context = rows.sparkSession.sparkContext
    items = tests.select(F.col(item).cast("string").alias("id"), F.col(item_text).alias("text")).where("text is not null").distinct()
    kept = rows.columns
    for i, part in enumerate(_slices(items, most_chars)):
        found = F.col("found")
        if i:  # each pass has its own broadcast
            rows = stored(rows, "scanned-texts")
        rows = rows.withColumn("found", _scanner(context.broadcast(SharedItems(part)))(F.col(text))).select(
            *kept, found["n_words"].alias("n_words"),
            *((F.concat(c, found[c]) if i else found[c]).alias(c) for c in ("spans", "items")),
        )
    return rows


def _covered(spans: Column) -> Column:
    """How many words the spans cover together."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).cast("long").alias("reach"))
    return F.aggregate(F.array_sort(spans), start, lambda done, s: F.struct(
        (done["n"] + F.greatest(s["last"] - F.greatest(done["reach"], s["first"] - 1), F.lit(0))).alias("n"),
        F.greatest(done["reach"], s["last"]).alias("reach"),
    ), lambda done: done["n"])


def shared_passages(
    docs: DataFrame, tests: DataFrame, text: str = "text", key: str = "doc_id", item: str = "item_id", item_text: str = "text",
    most_chars: int = BROADCAST_CHARS,
) -> DataFrame:
    """The words of every text that test items share, and the ids of these items.

    One row comes out for each row that goes in, repeated and null keys included: its
    key, ``n_words``, ``n_hit`` (words inside a shared window), ``spans`` (first and last word of the
    shared stretches, from 0) and ``items`` (distinct ids as strings, sorted). Null
    texts have no words; items without words occur nowhere. Words of an item
    without an id count as hit, but no id is listed for them. Other columns
    aren't read.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return _scanned(rows, "text", tests, item, item_text, most_chars).select(
        F.col("key").alias(key), "n_words", _covered(F.col("spans")).alias("n_hit"), F.array_sort("spans").alias("spans"),
        F.array_sort(F.array_distinct("items")).alias("items"),
    )


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    kept = []
    for text, own in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
        if own:
            data, at, parts = text.encode(), 0, []
            words = [m.span() for m in re.finditer(rb"[^ ]+", normalised(text))]
            for span in sorted(own, key=lambda s: s["first"]):
                parts.append(data[at : words[span["first"]][0]])
                at = max(at, words[span["last"]][1])
            text = b"".join([*parts, data[at:]]).decode()
        kept.append(text)
    return pa.array(kept, pa.string())


def without_shared_passages(
    docs: DataFrame, tests: DataFrame, whole: bool = False, text: str = "text", item: str = "item_id", item_text: str = "text",
    most_chars: int = BROADCAST_CHARS,
) -> DataFrame:
    """``docs`` without the passages that test items share; with ``whole``, without the documents that have any.

    A passage goes from its first word to its last; what stands around it stays as it is.
    All columns are kept, whatever their names.
    """
    names = [f"c{i}" for i in range(len(docs.columns))]
    own = names[docs.columns.index(text)]
    found = _scanned(docs.toDF(*names), own, tests, item, item_text, most_chars)
    if whole:
        return found.where(F.size("spans") == 0).select(*names).toDF(*docs.columns)
    cut = F.arrow_udf(_cut, "string")
    return found.withColumn(own, cut(own, "spans")).select(*names).toDF(*docs.columns)


def passage_digests(docs: DataFrame, tests: DataFrame, key: str = "doc_id") -> DataFrame:
    """Shared words and items of every text as counts, with a hash of the items' ids."""
    return shared_passages(docs, tests, key=key).select(
        key, "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
