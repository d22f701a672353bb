"""Token counts of whole texts by a compiled vocabulary.

The vocabulary is compiled into a transducer whose transitions carry the
number of tokens they emit (see ``transducer``). White space brings it back to
its start, so what a chunk of text does to any incoming state is described by
three parts: the letters before its first white space, the tokens of the words
inside, and the letters after its last white space. These maps compose: counts
add up, and the open ends of neighbouring chunks join to words. Texts longer
than one chunk are therefore cut anywhere, counted by many tasks, and combined
by one aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.pieces import CACHE_ENTRIES, LONGEST_CACHED, Splitter, vocabulary
from salescope.llm.transducer import transducer

#: Characters of a text that one task counts at once.
CHUNK_CHARS = 1 << 18


class TokenCounter(Splitter):
    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        if not self.drops_spaces:
            raise ValueError("chunks can only be cut for vocabularies that drop white space")
        self.transducer = transducer(tokenizer_json)
        self.known: dict[str, int] = {}

    def _piece(self, piece: str) -> int:
        if piece[-1] in ".," and piece[-2:-1].isalpha():
            return sum(self.known.get(p) or self._piece(p) for p in (piece[:-1], piece[-1]))
        n = sum(map(self.transducer.count, self.pre_tokens(piece)))
        if len(piece) <= LONGEST_CACHED:
            self.known[piece] = n
        return n

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        for special in self.special:  # each is one token wherever it stands
            if special in text:
                parts = text.split(special)
                return len(parts) - 1 + sum(map(self.count, parts))
        pieces = self.pieces(text)
        if pieces is None:
            return sum(map(self.transducer.count, self.pre_tokens(text)))
        if len(self.known) > CACHE_ENTRIES:
            self.known.clear()
        get, count = self.known.get, self._piece
        return sum([get(p) or count(p) for p in pieces])

    def chunk(self, text: str) -> tuple[int, str]:
        """Tokens of the words that lie inside ``text``, and its open ends with a blank between them."""
        first = min((i for i in (text.find(" "), text.find("\n")) if i >= 0), default=-1)
        if first < 0:
            return 0, text
        last = max(text.rfind(" "), text.rfind("\n"))
        return self.count(text[first:last]), f"{text[:first]} {text[last + 1:]}"


def _counted(tokenizer_json: str, column: str, open_ends: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer_json)
        for batch in batches:
            texts = batch.column(column)
            rest = [i for i, name in enumerate(batch.schema.names) if name != column]
            columns, names = [batch.column(i) for i in rest], [batch.schema.names[i] for i in rest]
            if open_ends:
                found = [counter.chunk(t.as_py() or "") for t in texts]
                columns += [pa.array([n for n, _ in found], pa.int64()), pa.array([e for _, e in found], pa.string())]
                names += ["_tokens", "_ends"]
            else:
                columns.append(pa.array([counter.count(t.as_py()) for t in texts], pa.int64()))
                names.append("_tokens")
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return run


_COUNTERS: dict[str, TokenCounter] = {}


def _counter(tokenizer_json: str) -> TokenCounter:
    if tokenizer_json not in _COUNTERS:
        _COUNTERS.clear()
        _COUNTERS[tokenizer_json] = TokenCounter(tokenizer_json)
    return _COUNTERS[tokenizer_json]


def count_tokens(
    docs: DataFrame, tokenizer: str, limit: int = 2048, text: str = "text", key: str = "doc_id",
    chunk_chars: int = CHUNK_CHARS,
) -> DataFrame:
    """Bytes and tokens of every text, and whether it has more than ``limit`` tokens.

    ``tokenizer`` is the path of a byte-level vocabulary file that drops white
    space. One row comes out for each row that goes in, repeated and null keys
    included; a null text counts as empty. Other columns are not read.
    """
    spec = vocabulary(tokenizer)
    rows = docs.select(
        F.col(key).alias("_key"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("_bytes"),
        F.coalesce(F.col(text), F.lit("")).alias("_text"),
    )
    kind = dict(rows.dtypes)["_key"]
    short = rows.where(F.char_length("_text") <= chunk_chars).mapInArrow(
        _counted(spec, "_text", False), f"_key {kind}, _bytes long, _tokens long"
    )
    starts = F.sequence(F.lit(0), (F.char_length("_text") - 1).cast("int"), F.lit(chunk_chars))
    chunks = (
        rows.where(F.char_length("_text") > chunk_chars)
        .withColumn("_row", F.monotonically_increasing_id())
        .select("_key", "_bytes", "_row", "_text", F.explode(starts).alias("_at"))
        .select("_key", "_bytes", "_row", "_at", F.substring("_text", F.col("_at") + 1, F.lit(chunk_chars)).alias("_text"))
        .repartition("_row", "_at")
        .mapInArrow(_counted(spec, "_text", True), f"_key {kind}, _bytes long, _row long, _at int, _tokens long, _ends string")
    )
    ends = F.array_sort(F.collect_list(F.struct("_at", "_ends")))
    long = (
        chunks.groupBy("_row", "_key", "_bytes")
        .agg(F.sum("_tokens").alias("_inside"), F.array_join(ends["_ends"], "").alias("_text"))
        .select("_key", "_bytes", "_inside", "_text")
        .mapInArrow(_counted(spec, "_text", False), f"_key {kind}, _bytes long, _inside long, _tokens long")
        .select("_key", "_bytes", (F.col("_inside") + F.col("_tokens")).alias("_tokens"))
    )
    return short.unionByName(long).select(
        F.col("_key").alias(key), F.col("_bytes").alias("n_bytes"), F.col("_tokens").alias("n_tokens"),
        (F.col("_tokens") > limit).alias("over_limit"),
    )
