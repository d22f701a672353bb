"""From raw documents to packed training windows, stage by stage.

Each stage gets all that the one before it kept. ``run`` writes every stage's
result as Parquet below the shared checkpoint folder and reads it back, so a
lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescope.llm.common import stored
from salescope.llm.jaccard_join import without_near_duplicates
from salescope.llm.mixing import mixed_rows
from salescope.llm.packing import pack_documents
from salescope.llm.queries import BYTE_VOCABULARY, END_ID, TOXIC_FROM, tokenizer_path
from salescope.llm.toxicity import fit_toxicity, ordinary_documents
from salescope.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that a model fitted on the labels of ``root`` doesn't find toxic."""
    return ordinary_documents(docs, fit_toxicity(docs, read_table(spark, root, "labels")), TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group that shares most of its word shingles."""
    return without_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_rows(docs)


def pack_windows(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The pieces of all documents in windows of 2,048 tokens."""
    return pack_documents(docs, tokenizer_path(BYTE_VOCABULARY), END_ID)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_to_weights),
    ("packing", pack_windows),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
