"""Packing documents into training windows by multiway differencing.

Whole windows are cut from long documents first. The rests are packed in
blocks: every rest starts as a partial partition with one filled window, and
the two partitions with the widest spread are merged again and again, the
fullest window of one onto the emptiest of the other, until one partition with
nearly equal windows is left. The number of windows rises whenever the tokens
exceed their capacity. What a window then still has over its capacity is cut
off and put into windows with room, so that padding stays below one window for
each block.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from salescope.llm.pieces import encoder, vocabulary

#: Rests of documents packed together. Bounds a task's memory and the loss to padding.
BLOCK_PIECES = 1024


def difference(sizes: list[int], windows: int) -> list[list[int]]:
    """Deal the items to ``windows`` groups with nearly equal sums; gives the items' indices by group."""
    if not sizes:
        return [[] for _ in range(windows)]
    heap = []  # (-spread, number, sums in falling order, the tree of items in each window or -1)
    for i, size in enumerate(sizes):
        sums, trees = np.zeros(windows, np.int64), np.full(windows, -1)
        sums[0], trees[0] = size, i
        heap.append((-size, i, sums, trees))
    heapq.heapify(heap)
    joined: list[tuple[int, int]] = []  # trees from len(sizes) on
    while len(heap) > 1:
        _, number, a_sums, a_trees = heapq.heappop(heap)
        _, _, b_sums, b_trees = heapq.heappop(heap)
        sums, other = a_sums + b_sums[::-1], b_trees[::-1]
        trees = np.where(a_trees < 0, other, a_trees)
        both = np.flatnonzero((a_trees >= 0) & (other >= 0))
        trees[both] = len(sizes) + len(joined) + np.arange(len(both))
        joined += zip(a_trees[both].tolist(), other[both].tolist(), strict=True)
        order = np.argsort(-sums, kind="stable")
        sums = sums[order]
        heapq.heappush(heap, (int(sums[-1] - sums[0]), number, sums - sums[-1], trees[order]))
    groups = []
    for tree in heap[0][3].tolist():
        items, open_trees = [], [tree] if tree >= 0 else []
        while open_trees:
            if (t := open_trees.pop()) < len(sizes):
                items.append(t)
            else:
                open_trees += joined[t - len(sizes)]
        groups.append(items)
    return groups


def pack(sizes: list[int], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Windows of at most ``capacity`` as lists of (item, start in the item, length)."""
    windows = -(-sum(sizes) // capacity)
    packed = [[(i, 0, sizes[i]) for i in items] for items in difference(sizes, windows)]
    over: list[tuple[int, int, int]] = []
    room = []
    for window in packed:
        rest = sum(length for _, _, length in window) - capacity
        while rest > 0:  # cut from the end of the window's longest piece
            k = max(range(len(window)), key=lambda j: window[j][2])
            item, start, length = window[k]
            cut = min(rest, length)
            over.append((item, start + length - cut, cut))
            window[k] = (item, start, length - cut)
            rest -= cut
        if rest < 0:
            room.append((window, -rest))
    for item, start, length in over:
        while length:
            window, free = room.pop()
            took = min(free, length)
            window.append((item, start, took))
            start, length = start + took, length - took
            if free > took:
                room.append((window, free - took))
    return [[piece for piece in window if piece[2]] for window in packed]


def _packed(tokenizer_json: str, end_id: int, capacity: int, key_type: pa.DataType):
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    types = [key_type] + [pa.int64()] * 6

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer_json).encode, np.array([end_id], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 33  # each task numbers its own windows
        rows: list[tuple] = []
        rests: list[tuple] = []  # (key, start, tokens of the document, ids)

        def flush() -> None:
            nonlocal sequence
            for window in pack([len(r[3]) // 4 for r in rests], capacity):
                offset = 0
                for item, start, length in window:
                    key, before, tokens, ids = rests[item]
                    crc = zlib.crc32(ids[4 * start : 4 * (start + length)])
                    rows.append((key, before + start, length, crc, tokens, sequence, offset))
                    offset += length
                sequence += 1
            rests.clear()

        def batch_of_rows() -> pa.RecordBatch:
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
            rows.clear()
            return pa.RecordBatch.from_arrays(columns, names=names)

        for batch in batches:
            for key, text in zip(batch.column(0), batch.column(1), strict=True):
                key, ids = key.as_py(), encode(text.as_py()) + end
                tokens = len(ids) // 4
                whole = tokens // capacity * capacity
                for start in range(0, whole, capacity):
                    crc = zlib.crc32(memoryview(ids)[4 * start : 4 * (start + capacity)])
                    rows.append((key, start, capacity, crc, tokens, sequence, 0))
                    sequence += 1
                if whole < tokens:
                    rests.append((key, whole, tokens, ids[4 * whole :]))
                if len(rests) >= BLOCK_PIECES:
                    flush()
                if len(rows) >= 8192:
                    yield batch_of_rows()
        flush()
        if rows:
            yield batch_of_rows()

    return run


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048, text: str = "text", key: str = "doc_id",
) -> DataFrame:
    """Put every token of every text into windows of at most ``capacity`` tokens, with little padding.

    Each document's ids are followed by ``end_id``, so a null or empty text is
    one token. Gives a row for each piece of a document: where it starts in the
    document, its length and CRC-32, the document's tokens, its window and its
    place there. Repeated rows are packed as often as they come, null keys too;
    other columns are not read. Nothing is shuffled: a task packs what it reads.
    """
    spec = vocabulary(tokenizer)
    rows = docs.selectExpr(f"cast(`{key}` as long) as doc_id", f"`{text}` as text")
    return rows.mapInArrow(
        _packed(spec, end_id, capacity, pa.int64()),
        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long",
    )
