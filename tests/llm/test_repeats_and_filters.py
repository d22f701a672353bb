"""Runs of words, passages shared with test items and the filter audit against plain computations on made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from salescope.llm.contamination import passage_digests, shared_passages, without_shared_passages
from salescope.llm.filter_audit import audit_filters, document_masks
from salescope.llm.repetitions import repeated_runs, run_digests

RUN = re.compile("[^\x20\x09-\x0d]+")
WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for p in range(1, len(words) // 2 + 1):
        at = 0
        while at + p < len(words):
            end = at
            while end + p < len(words) and words[end] == words[end + p]:
                end += 1
            if end - at + p >= max(12, 2 * p):
                found.setdefault((at, end - at + p), p)
            at = end + 1
    return sorted((start, length, p) for (start, length), p in found.items())


def looping_texts() -> list[str]:
    rng, texts = random.Random(5), ["a " * 5000, "a b c " * 7]
    one, two = "x", "x y"
    while len(two) < 700:  # a Fibonacci word has as many overlapping runs as a text can have
        one, two = two, f"{two} {one}"
    texts.append(two)
    for _ in range(120):
        letters = rng.choice((1, 2, 3, 40))
        words = [str(rng.randrange(letters)) for _ in range(rng.randrange(1, 90))]
        period = rng.randrange(1, len(words) + 1)
        texts.append(" ".join(words + (words[-period:] * 6)[: rng.randrange(150)] + ["end"] * rng.randrange(3)))
    return texts


def test_runs_equal_plain_search(spark, documents, no_documents):
    extra = [(1000 + i, t, "en", "a", 0, "x", 0) for i, t in enumerate(looping_texts())]
    docs = documents.union(spark.createDataFrame(extra, documents.schema))
    want = []
    for r in docs.select("doc_id", "text").collect():
        words = RUN.findall(r.text or "")
        if len(words) < 4000:
            runs = plain_runs(words)
        else:
            runs = [(0, 5000, 1)] if words[0] == "a" else []
        dropped = {i for start, length, p in runs for i in range(start + p, start + length)}
        want.append((r.doc_id, runs, " ".join(w for i, w in enumerate(words) if i not in dropped)))
    found = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in repeated_runs(docs).collect()]
    assert sorted(found, key=str) == sorted(want, key=str)
    assert repeated_runs(no_documents).count() == 0


def test_longest_run_and_hashes(spark):
    twice = " ".join(["a b c d e f"] * 2 + ["-"] + ["g h i j k l"] * 2)
    row = run_digests(spark.createDataFrame([(1, twice), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert (row[0].n_runs, row[0].start, row[0].length, row[0].period, row[0].exponent_milli) == (2, 0, 12, 6, 2000)
    assert row[0].runs_sha256 == hashlib.sha256(b"0,12,6\n13,12,6\n").hexdigest()
    assert row[0].collapsed_sha256 == hashlib.sha256(b"a b c d e f - g h i j k l").hexdigest()
    nothing = hashlib.sha256(b"").hexdigest()
    assert tuple(row[1]) == (2, 0, None, None, None, None, nothing, nothing)


@pytest.fixture(scope="module")
def items(spark, odd_texts):
    """Made-up test items: a passage of a text, its start again, short, repeated, empty and unnamed ones."""
    words = odd_texts[9].split()
    rows = [
        (7, " ".join(words[40:65])), (10, " ".join(words[40:52]).upper()), (10, " ".join(words[40:52]).upper()), (8, "Tabs; AND"),
        (9, "one"), (11, ""), (12, None), (13, "..."), (None, " ".join(words[200:215])), (14, " ".join(words[60:69]) + " otherwise"),
    ]
    return spark.createDataFrame(rows, "item_id long, text string")


def plain_passages(text: str | None, items: list) -> tuple[int, set[int], set[str]]:
    words, hit, names = WORD.findall((text or "").translate(LOWER)), set(), set()
    for name, item in items:
        own = WORD.findall((item or "").translate(LOWER))
        width = min(len(own), 10)
        windows = {tuple(own[k : k + width]) for k in range(len(own) - width + 1)} if own else set()
        places = [k for k in range(len(words) - width + 1) if tuple(words[k : k + width]) in windows]
        hit |= {k + j for k in places for j in range(width)}
        names |= {str(name)} if places and name is not None else set()
    return len(words), hit, names


@pytest.mark.parametrize("most_chars", [10_000, 60])
def test_shared_passages_equal_plain_search(documents, items, no_documents, most_chars):
    plain = [tuple(r) for r in items.collect()]
    want = []
    for r in documents.select("doc_id", "text").collect():
        n, hit, names = plain_passages(r.text, plain)
        want.append((r.doc_id, n, len(hit), sorted(names)))
    found = shared_passages(documents, items, most_chars=most_chars)
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found.collect()), key=str) == sorted(want, key=str)
    assert sum(w[2] > 0 for w in want) >= 4
    assert shared_passages(no_documents, items).count() == 0
    assert shared_passages(documents, items.limit(0)).where("n_hit > 0 or n_words is null").count() == 0


def test_passages_and_documents_are_removed(spark, documents, items):
    docs = documents.withColumnRenamed("size", "my col")
    clean = without_shared_passages(docs, items)
    assert clean.columns == docs.columns and clean.count() == docs.count()
    assert without_shared_passages(docs, items, whole=True).count() == passage_digests(docs, items).where("not contaminated").count()
    tests = spark.createDataFrame([(1, "b C d")], "item_id long, text string")
    texts = spark.createDataFrame([("é a, B-c (d) e! b c d",), (None,), ("b c",)], "text string")
    assert [r.text for r in without_shared_passages(texts, tests).collect()] == ["é a, ) e! ", None, "b c"]


def test_audit_equals_filters_in_every_order(spark, documents, no_documents):
    labels = spark.createDataFrame([(9, 1, 0), (9, 1, 0), (3, 0, 1), (8, 1, 1), (99, 1, 1)], "doc_id long, quality int, toxic int")
    marks = {9: (True, False), 3: (False, True), 8: (True, True)}
    rows = [(r.doc_id, r.text or "", r.lang or "") for r in documents.collect()]
    last = float("inf")
    least = {t: min(last if i is None else i for i, u, _ in rows if u == t) for _, t, _ in rows}
    failed = []
    for i, text, part in rows:
        words = RUN.findall(text)
        fails = "".join(letter for letter, bad in (
            ("A", len(words) < 100), ("B", 100 * len(set(words)) < 80 * len(words)), ("C", 100 * len(re.findall("[A-Z]", text)) > 10 * len(text)),
            ("D", re.search("[#$%&*|]", text)), ("E", least[text] < (last if i is None else i)),
        ) if bad)
        failed.append((part, fails, *marks.get(i, (False, False))))
    want, shapley = {}, dict.fromkeys(itertools.product({f[0] for f in failed}, "ABCDE"), 0)
    for part, order in itertools.product({f[0] for f in failed}, itertools.permutations("ABCDE")):
        left = own = [f for f in failed if f[0] == part]
        for step, letter in enumerate(order, 1):
            gone = [f for f in left if letter in f[1]]
            left = [f for f in left if letter not in f[1]]
            shapley[part, letter] += len(gone)
            want[part, "".join(order), step] = (
                len(left), len(gone), sum(letter in f[1] for f in own) - len(gone), sum(f[1] == letter for f in own),
                sum(f[2] for f in gone), sum(f[3] for f in gone),
            )
    found = audit_filters(document_masks(documents, labels)).collect()
    assert {tuple(r)[:3]: tuple(r)[3:9] for r in found} == want and len(found) == len(want)
    assert all(r.shapley == shapley[r.part, r.filter_order[r.step - 1]] for r in found)
    assert audit_filters(document_masks(no_documents, labels)).count() == 0
