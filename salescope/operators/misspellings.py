"""Names in texts, also with one typing error.

With one character inserted, removed or replaced, the first or the second half of a name stays
whole. So a run of words is compared only with names that share a half with it:
an equi-join on halves, followed by the edit distance itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.functions.columns import DIMENSIONS
from salescope.functions.text import normalize

#: Names of fewer characters have to occur as they are.
SHORTEST = 6


def group_names(sales: DataFrame) -> DataFrame:
    """Every distinct normalised value of each dimension of each dataset."""
    values = sales.groupBy("dataset_id", *DIMENSIONS).count()
    named = F.inline(F.array(*(F.struct(F.lit(d).alias("dimension"), normalize(F.col(d)).alias("name")) for d in DIMENSIONS)))
    return values.select("dataset_id", named).where("name != ''").distinct()


def _halves(name: Column, length: Column) -> Column:
    """The first half, and the rest, of a name of ``length`` characters that begins or ends like ``name``."""
    half = F.floor(length / 2).cast("int")
    return F.array(
        F.concat(F.lit("<"), F.substring(name, F.lit(1), half)), F.concat(F.lit(">"), F.right(name, length - half))
    )


def names_in_texts(texts: DataFrame, names: DataFrame) -> DataFrame:
    """Each ``dimension`` and ``name`` of a dataset that a ``text`` about it contains, with ``edits`` 0 or 1.

    ``texts`` are normalised. A name is contained if a run of whole words equals it, or
    differs by one character where the name has six or more; blanks are characters
    too. Texts without a name have no rows.
    """
    longest = names.groupBy("dataset_id").agg(F.max(F.size(F.split("name", " "))).alias("most_words"), F.max(F.length("name")).alias("most_chars"))
    words = F.split("text", " ")
    # An error can join two words or part one, so a run may have one word more or less than the name.
    runs = F.flatten(F.transform(F.sequence(F.lit(1), F.size(words)), lambda i: F.transform(
        F.sequence(F.lit(1), F.least(F.col("most_words") + 1, F.size(words) - i + 1)), lambda n: F.array_join(F.slice(words, i, n), " ")
    )))
    run = texts.select("dataset_id", "text").where("text != ''").distinct().join(longest, "dataset_id").select(
        "dataset_id", "text", F.explode(F.array_distinct(runs)).alias("run"), "most_chars"
    ).where(F.length("run") <= F.col("most_chars") + 1)
    lengths = F.sequence(F.length("run") - 1, F.length("run") + 1)
    keyed = run.select("dataset_id", "text", "run", F.explode(F.array_distinct(F.flatten(F.transform(lengths, lambda n: _halves(F.col("run"), n))))).alias("half"))
    wanted = names.select("*", F.explode(_halves(F.col("name"), F.length("name"))).alias("half"))
    edits = F.levenshtein("run", "name", 1)
    near = keyed.join(wanted, ["dataset_id", "half"]).withColumn("edits", edits).where(
        (F.col("edits") == 0) | ((F.col("edits") == 1) & (F.length("name") >= SHORTEST))
    )
    return near.groupBy("dataset_id", "text", "dimension", "name").agg(F.min("edits").cast("int").alias("edits"))
