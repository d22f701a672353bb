"""Token counts, token files and packing against the tokenizers library."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from salescope.llm.packing import difference, pack, pack_documents
from salescope.llm.pieces import PieceEncoder, vocabulary
from salescope.llm.token_counts import count_tokens
from salescope.llm.token_files import Boundaries, read_token_index, write_token_files
from salescope.llm.transducer import TokenTransducer


def library_ids(path: str, texts) -> list[bytes]:
    found = Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)
    return [np.array(e.ids, "<u4").tobytes() for e in found]


def ordered(rows):
    return sorted(map(tuple, rows), key=lambda r: tuple((v is None, v) for v in r))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_piecewise_encoding_equals_the_library(tokenizers_dir, odd_texts, name):
    path = os.path.join(tokenizers_dir, name)
    encoder = PieceEncoder(vocabulary(path))
    assert [encoder.encode(t) for t in odd_texts] == library_ids(path, odd_texts)


def test_transducer_counts_random_words(tokenizers_dir):
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    rng = random.Random(4)
    words = ["".join(rng.choice("aabcdeeilnorst") for _ in range(rng.randrange(1, 40))) for _ in range(2000)]
    transducer = TokenTransducer(vocabulary(path))
    assert [transducer.count(w) for w in words] == [len(i) // 4 for i in library_ids(path, words)]


@pytest.mark.parametrize("chunk", [1 << 18, 50])
def test_counts_of_whole_and_cut_texts(documents, tokenizers_dir, chunk):
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    rows = documents.select("doc_id", "text").collect()
    sizes = [len(i) // 4 for i in library_ids(path, [r.text for r in rows])]
    want = [(r.doc_id, len((r.text or "").encode()), n, n > 100) for r, n in zip(rows, sizes, strict=True)]
    assert ordered(count_tokens(documents, path, limit=100, chunk_chars=chunk).collect()) == ordered(want)


def test_token_files_round_trip(spark, documents, no_documents, tokenizers_dir, scratch):
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    write_token_files(documents, f"{scratch}/tokens", path, 1)
    found = sorted(read_token_index(spark, f"{scratch}/tokens").collect(), key=lambda r: r.start)
    assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found]).tolist()[:-1]]
    keys = [r.key for r in found]
    assert keys == sorted(keys, key=lambda k: (k is not None, k))
    rows = documents.select("doc_id", "text").collect()
    ids = [i + b"\1\0\0\0" for i in library_ids(path, [r.text for r in rows])]
    want = [(r.doc_id, len(i) // 4, zlib.crc32(i)) for r, i in zip(rows, ids, strict=True)]
    assert ordered((r.key, r.n_tokens, r.ids_crc32) for r in found) == ordered(want)
    write_token_files(no_documents, f"{scratch}/none", path, 1)
    assert read_token_index(spark, f"{scratch}/none").count() == 0


@pytest.mark.parametrize("steps", [[1], [1] * 700, [5, 1, 100000, 1, 1], list(range(1, 900))])
def test_boundaries_select_every_position(steps):
    positions = np.cumsum(steps)
    kept = Boundaries.encode(positions)
    assert kept.all().tolist() == positions.tolist()
    assert [kept.select(i) for i in range(len(steps))] == positions.tolist()


def test_differencing_balances_and_packing_keeps_every_token():
    rng = random.Random(1)
    sizes = [rng.randrange(1, 100) for _ in range(400)]
    groups = difference(sizes, 7)
    sums = [sum(sizes[i] for i in g) for g in groups]
    assert sorted(i for g in groups for i in g) == list(range(400)) and max(sums) - min(sums) <= 2
    for sizes in ([], [5], [100, 100, 100], [99, 2, 99, 2], sizes):
        windows = pack(sizes, 100)
        assert len(windows) == -(-sum(sizes) // 100) and all(sum(p[2] for p in w) <= 100 for w in windows)
        spans = defaultdict(list)
        for item, start, length in (p for w in windows for p in w):
            spans[item] += range(start, start + length)
        assert {i: sorted(s) for i, s in spans.items()} == {i: list(range(n)) for i, n in enumerate(sizes) if n}


def test_packed_documents_hold_every_id_once(documents, no_documents, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    pieces = pack_documents(documents.where("doc_id is not null and doc_id not in (3, 9)"), path, 1, capacity=64).collect()
    rows = documents.where("doc_id is not null and doc_id not in (3, 9)").select("doc_id", "text").collect()
    ids = {r.doc_id: i + b"\1\0\0\0" for r, i in zip(rows, library_ids(path, [r.text for r in rows]), strict=True)}
    covered, windows = defaultdict(list), defaultdict(list)
    for p in pieces:
        part = ids[p.doc_id][4 * p.start : 4 * (p.start + p.length)]
        assert zlib.crc32(part) == p.ids_crc32 and p.doc_tokens == len(ids[p.doc_id]) // 4
        covered[p.doc_id] += range(p.start, p.start + p.length)
        windows[p.sequence_id] += range(p.offset, p.offset + p.length)
    assert {k: sorted(v) for k, v in covered.items()} == {k: list(range(len(i) // 4)) for k, i in ids.items()}
    assert all(sorted(w) == list(range(len(w))) and len(w) <= 64 for w in windows.values())
    assert pack_documents(no_documents, path, 1).count() == 0
