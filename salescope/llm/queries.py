"""Named jobs over a folder of corpus tables: (spark, root) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.contamination import passage_digests
from salescope.llm.cover_tree import near_vectors
from salescope.llm.filter_audit import audit_filters, document_masks
from salescope.llm.jaccard_join import jaccard_groups
from salescope.llm.mixing import mix_sources
from salescope.llm.packing import pack_documents
from salescope.llm.pivot_search import quantised, top_inner_products
from salescope.llm.sharding import shard_documents
from salescope.llm.token_counts import count_tokens
from salescope.llm.token_files import read_token_index, write_token_files
from salescope.llm.toxicity import fit_toxicity, with_toxicity
from salescope.session import work_dir
from salescope.sources.tables import read_table

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
END_ID = 1
#: Documents with at least this score count as toxic.
TOXIC_FROM = 0.3


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and which exceed a window of 2,048 tokens."""
    return count_tokens(read_table(spark, root, "documents"), tokenizer_path(WORD_VOCABULARY))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in windows of 2,048 tokens with little padding, one row for each piece."""
    return pack_documents(read_table(spark, root, "documents"), tokenizer_path(BYTE_VOCABULARY), END_ID)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document a mix with source weights 1, 2, 3 takes."""
    return mix_sources(read_table(spark, root, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def document_token_index(spark: SparkSession, root: str) -> DataFrame:
    """Write the token ids of all documents as token files and list the documents found in them."""
    path = work_dir(spark, "token-files")
    write_token_files(read_table(spark, root, "documents"), path, tokenizer_path(WORD_VOCABULARY), END_ID)
    return read_token_index(spark, path).withColumnRenamed("key", "doc_id")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document by a model that never saw a quarter of the labels, which is marked as held out."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    model = fit_toxicity(docs, read_table(spark, root, "labels").where(~held_out))
    scored = with_toxicity(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of every document among those that share at least 0.8 of their five-word shingles, and its links."""
    return jaccard_groups(read_table(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """For every twentieth vector id, the 20 vectors with the highest inner products in 64ths."""
    vectors = quantised(read_table(spark, root, "embeddings"))
    return top_inner_products(vectors, vectors.where("id % 20 = 0"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's links by a cosine of at least 0.95, and the smallest id of its group."""
    return near_vectors(read_table(spark, root, "embeddings"))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 24 shards whose counts differ by one at most, equal texts together."""
    shards = shard_documents(read_table(spark, root, "documents"))
    return shards.withColumns({"law": F.lit("rows"), "grown_shard": F.lit(None).cast("int")})


def filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """What each of five quality filters removes at every place in every order, for each language."""
    return audit_filters(document_masks(read_table(spark, root, "documents"), read_table(spark, root, "labels")))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document stands in benchmark items too, and in how many."""
    return passage_digests(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
