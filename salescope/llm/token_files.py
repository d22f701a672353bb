"""Token ids of a corpus as one long array with compact document boundaries.

A token file is a Parquet table of blocks. A block holds the ids of
consecutive documents as one little-endian unsigned 32-bit array, the
documents' keys, and the documents' end positions in Elias-Fano form: the low
bits of each position side by side, the high bits in unary. That takes about
two bits more than the low bits for each document, and a position is found by
selecting a one in the unary part, helped by samples, without a table of
64-bit offsets. ``part`` and ``ids_before`` give a block's place in the whole
array.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.llm.pieces import encoder, vocabulary

#: Ids after which a block is closed; a longer document has a block of its own.
BLOCK_IDS = 1 << 21
#: One position in the unary part is kept for this many documents.
SELECT_STEP = 256


class Boundaries:
    """A rising sequence of positions in Elias-Fano form."""

    def __init__(self, count: int, low_bits: int, low: bytes, high: bytes, samples: np.ndarray | None = None):
        self.count, self.low_bits, self.low, self.high = count, low_bits, low, high
        if samples is None:
            samples = np.flatnonzero(self._high_bits())[::SELECT_STEP]
        self.samples = samples

    @classmethod
    def encode(cls, positions: np.ndarray) -> Boundaries:
        positions = positions.astype(np.int64)
        count, top = len(positions), int(positions[-1]) if len(positions) else 0
        low_bits = max(0, (top // max(count, 1)).bit_length() - 1)
        low = np.packbits((positions[:, None] >> np.arange(low_bits)) & 1, bitorder="little")
        high = np.zeros((top >> low_bits) + count + 1, np.uint8)
        high[(positions >> low_bits) + np.arange(count)] = 1
        return cls(count, low_bits, low.tobytes(), np.packbits(high, bitorder="little").tobytes())

    def _high_bits(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        return np.unpackbits(np.frombuffer(self.high, np.uint8)[start:stop], bitorder="little")

    def select(self, i: int) -> int:
        """The ``i``-th position."""
        start = int(self.samples[i // SELECT_STEP])
        wanted, byte, skipped = i % SELECT_STEP, start // 8, start % 8
        while True:  # the sample's byte is read from the sample on
            ones = np.flatnonzero(self._high_bits(byte, byte + 64)[skipped:])
            if wanted < len(ones):
                at = byte * 8 + skipped + int(ones[wanted])
                break
            wanted, byte, skipped = wanted - len(ones), byte + 64, 0
        first, value = i * self.low_bits, 0
        for k in range(self.low_bits):
            bit = first + k
            value |= (self.low[bit // 8] >> bit % 8 & 1) << k
        return (at - i) << self.low_bits | value

    def all(self) -> np.ndarray:
        """Every position at once."""
        high = np.flatnonzero(self._high_bits())[: self.count] - np.arange(self.count)
        bits = np.unpackbits(np.frombuffer(self.low, np.uint8), bitorder="little", count=self.count * self.low_bits)
        low = bits.reshape(self.count, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))
        return high.astype(np.int64) << self.low_bits | low


def _blocks(tokenizer_json: str, end_id: int, key_type: pa.DataType):
    schema = pa.schema([
        ("part", pa.int32()), ("ids_before", pa.int64()), ("n_ids", pa.int64()), ("keys", pa.list_(key_type)),
        ("low_bits", pa.int32()), ("low", pa.binary()), ("high", pa.binary()), ("ids", pa.binary()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer_json).encode, np.array([end_id], "<u4").tobytes()
        part, before, keys, parts, size = TaskContext.get().partitionId(), 0, [], [], 0

        def block() -> pa.RecordBatch:
            ends = Boundaries.encode(np.cumsum([len(p) // 4 for p in parts]))
            row = [part, before, size, keys, ends.low_bits, ends.low, ends.high, b"".join(parts)]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, schema, strict=True)], schema=schema)

        for batch in batches:
            for key, text in zip(batch.column(0), batch.column(1), strict=True):
                ids = encode(text.as_py()) + end
                if parts and size + len(ids) // 4 > BLOCK_IDS:
                    yield block()
                    before, keys, parts, size = before + size, [], [], 0
                keys.append(key.as_py())
                parts.append(ids)
                size += len(ids) // 4
        if parts:
            yield block()

    return run


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, text: str = "text", key: str = "doc_id",
) -> None:
    """Write the ids of every text, each followed by ``end_id``, in ascending order of ``key``.

    ``key`` is an integer column; null keys come first and rows with equal keys
    stand next to each other. A null or empty text has only its end id. An
    empty table gives files without blocks. Other columns are not read.
    """
    spec = vocabulary(tokenizer)
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"), F.rand(11).alias("_tie"))
    ordered = rows.repartitionByRange("key", "_tie").sortWithinPartitions("key", "_tie").select("key", "text")
    fields = "part int, ids_before long, n_ids long, keys array<long>, low_bits int, low binary, high binary, ids binary"
    ordered.mapInArrow(_blocks(spec, end_id, pa.int64()), fields).write.option("compression", "zstd").parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ends = Boundaries(len(row["keys"]), row["low_bits"], row["low"], row["high"], np.empty(0)).all()
            starts, ids = np.concatenate([[0], ends[:-1]]), memoryview(row["ids"])
            sums = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(row["keys"], pa.int64()), pa.array(starts + row["start"], pa.int64()),
                    pa.array(ends - starts, pa.int64()), pa.array(sums, pa.int64()),
                ],
                names=["key", "start", "n_tokens", "ids_crc32"],
            )


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Each document of the files at ``path``: where its ids start in the whole array, how many they are, their CRC-32."""
    blocks = spark.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("_ids"))  # a row for each task that wrote
    parts = parts.select("part", F.coalesce(F.sum("_ids").over(before), F.lit(0)).alias("_before"))
    return (
        blocks.join(F.broadcast(parts), "part")
        .select("keys", "low_bits", "low", "high", "ids", (F.col("_before") + F.col("ids_before")).alias("start"))
        .mapInArrow(_documents, "key long, start long, n_tokens long, ids_crc32 long")
    )
