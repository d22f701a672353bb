"""Runs: stretches of words that repeat with a period, found by catching squares.

A square is a stretch of words that its own copy follows at once. Every completed
block of ``b`` words, ``b`` a power of two, waits as a catcher for its copy
between ``2 b`` and ``4 b`` words further on. Each further word completes a
suffix of ``b`` words, which is compared with the two blocks of that size that
wait for it just then. A square of period ``p`` holds such a block in its first half,
so none is missed. A caught square is carried on to both sides as far as its
period lasts, and squares of the same stretch merge into one run.

The comparisons that words appended one by one would cause are made for many
texts at once, one array operation for each block size. Their number grows with
the words times the logarithm of the longest text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The shortest run, in words; it also has to hold its period twice.
SHORTEST = 12
#: Texts are searched together up to so many characters.
CHARS_AT_ONCE = 1 << 21

#: Every stretch that repeats for ``SHORTEST`` words holds a whole block of this size.
_SMALLEST_BLOCK = 2
_FACTOR = np.uint64(0x9E3779B97F4A7C15)

RUNS_TYPE = "struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>"
_RUN = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many of the first elements of both arrays are equal."""
    at, step, end = 0, 32, min(len(a), len(b))
    while at < end:
        differ = np.flatnonzero(a[at : min(at + step, end)] != b[at : min(at + step, end)])
        if len(differ):
            return at + int(differ[0])
        at, step = at + step, step * 4
    return end


def _squares_caught(words: np.ndarray, suffixes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of ``size`` words and their copies, as the first word of each."""
    blocks, found = suffixes[::size], []
    for back in (0, 1, 2, 3) if size == _SMALLEST_BLOCK else (2, 3):
        later = suffixes[back * size :]
        copies = np.flatnonzero(np.repeat(blocks, size)[: len(later)] == later) + back * size
        found.append((copies // size * size - back * size, copies))
    start, copy = (np.concatenate(side) for side in zip(*found, strict=True))
    start, copy = start[copy > start], copy[copy > start]
    # The words that agree go on beyond the block on one side at least.
    goes_on = (words[start - 1] == words[copy - 1]) | (words[start + size] == words[copy + size])
    return start[goes_on], copy[goes_on]


def _outside_known(start: np.ndarray, end: np.ndarray, period: np.ndarray, runs: dict[tuple[int, int], int]) -> np.ndarray:
    """Which squares aren't parts of a run with a period that divides theirs."""
    if not runs:
        return np.ones(len(start), bool)
    known = np.array([(first, last, p) for (first, last), p in sorted(runs.items())])
    reach = np.maximum.accumulate(known[:, 1])
    widest = np.maximum.accumulate(np.where(known[:, 1] == reach, np.arange(len(known)), 0))
    before = np.searchsorted(known[:, 0], start, side="right") - 1
    return (before < 0) | (reach[before] < end) | (period % known[widest[before], 2] != 0)


def find_runs(words: np.ndarray, longest: int) -> dict[tuple[int, int], int]:
    """The smallest period of every run, by its first word and the one after its last.

    ``words`` are the numbers of the words of texts of up to ``longest`` words. A
    number that occurs nowhere else stands before, between and after the texts.
    """
    runs: dict[tuple[int, int], int] = {}
    size, suffixes = _SMALLEST_BLOCK, (words.astype(np.uint64) + np.uint64(1)) * _FACTOR
    suffixes ^= suffixes >> np.uint64(29)
    suffixes = suffixes[:-1] * _FACTOR + suffixes[1:]
    while size == _SMALLEST_BLOCK or 4 * size <= longest:
        start, copy = _squares_caught(words, suffixes, size)
        new = _outside_known(start, copy + size, copy - start, runs)
        start, period = start[new], (copy - start)[new]
        order, last_period, last_end = np.lexsort((start, period)), 0, 0
        for at, p in zip(start[order].tolist(), period[order].tolist(), strict=True):
            if p == last_period and at < last_end:
                continue  # the same stretch, caught by an earlier block
            first = at - _agreeing(words[:at][::-1], words[: at + p][::-1])
            last_period, last_end = p, at + _agreeing(words[at:], words[at + p :])
            if last_end - first >= max(p, SHORTEST - p):
                runs.setdefault((first, last_end + p), p)
        if len(suffixes) <= size:
            break
        power = np.uint64(pow(int(_FACTOR), size, 1 << 64))
        suffixes = suffixes[:-size] * power + suffixes[size:]
        size *= 2
    return runs


def _searched(texts: list[str | None]) -> tuple[list[list[tuple[int, int, int]]], list[bytes]]:
    """For each text its runs (start, length, period) and its words without the repetitions."""
    words = [(t or "").encode().split() for t in texts]
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    flat: list[int] = [-1]
    for i, own in enumerate(words):
        flat += map(numbers.__getitem__, own)
        flat.append(-2 - i)
    found = find_runs(np.array(flat), max(map(len, words), default=0))
    starts = np.array(list(accumulate((len(own) + 1 for own in words), initial=1)))
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for (first, end), period in sorted(found.items()):
        i = int(np.searchsorted(starts, first, side="right")) - 1
        runs[i].append((first - int(starts[i]), end - first, period))
    for i, own in enumerate(runs):
        kept = np.ones(len(words[i]), bool) if own else None
        for start, length, period in own:
            kept[start + period : start + length] = False
        if own:
            words[i] = [words[i][k] for k in np.flatnonzero(kept)]
    return runs, [b" ".join(own) for own in words]


def _runs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        runs, collapsed, part, chars = [], [], [], 0
        texts = batch.to_pylist()
        for i, text in enumerate(texts):
            part.append(text)
            chars += len(text or "")
            if chars > CHARS_AT_ONCE or i == len(texts) - 1:
                found, kept = _searched(part)
                runs += found
                collapsed += kept
                part, chars = [], 0
        flat = [dict(zip(("start", "length", "period"), run, strict=True)) for own in runs for run in own]
        ends = pa.array(list(accumulate(map(len, runs), initial=0)), pa.int32())
        yield pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(ends, pa.array(flat, _RUN)), pa.array(collapsed, pa.binary()).cast(pa.string())],
            ["runs", "collapsed"],
        )


def repeated_runs(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The runs of every text, and the text with each run cut down to its first period.

    Words are what stands between ASCII white space. A run is a stretch with smallest
    period ``period`` that lasts at least twice its period and twelve words, and that neither
    neighbouring word extends; ``start`` counts words from 0. ``collapsed`` has one
    blank between the words that are left. One row comes out for each row that
    goes in, repeated and null keys included. A null text has no words. Other
    columns are not read.
    """
    runs = F.arrow_udf(_runs, RUNS_TYPE)
    found = docs.select(F.col(key).alias("_key"), runs(F.col(text)).alias("_found"))
    return found.select(F.col("_key").alias(key), "_found.runs", "_found.collapsed")


def longest_run(runs: Column) -> Column:
    """The longest run; the earliest of several, then that with the smallest period."""
    ranked = F.transform(runs, lambda r: F.struct(r["length"].alias("length"), -r["start"], -r["period"], r.alias("run")))
    return F.array_max(ranked)["run"]


def run_digests(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Number of runs and the longest run of every text, with hashes of all runs and of the collapsed text."""
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = longest_run(F.col("runs"))
    return repeated_runs(docs, text, key).select(
        key, F.size("runs").cast("long").alias("n_runs"), best["start"].alias("start"), best["length"].alias("length"),
        best["period"].alias("period"), F.floor(best["length"] * 1000 / best["period"]).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
