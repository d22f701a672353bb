"""Readable replies to questions that can't be analysed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.operators import questions as q

METRICS = ("revenue", "cost", "profit", "units", "margin")

REPLIES = {
    "forecast": "The analysis describes historical results and has no forecasting model. Ask about a past period instead.",
    "insufficient_data": "The data has nothing that this question could be answered from.",
    "unsupported": "Only questions about the figures in the data can be answered. Please put it as a short question about them.",
    "interpretation_unavailable": "The question could not be understood. Please name a figure and what you want to know about it.",
}
CLARIFY = "Please say which of these you mean: "


def replies(questions: DataFrame, datasets: DataFrame) -> DataFrame:
    """One reply for each question without an answer, with what the asker can choose from.

    A wish for a forecast comes first, then a missing dataset, then what keeps
    the question from being classified. Answerable questions have no row.
    """
    features = q.question_features(q.distinct_questions(questions))
    status = q.classify(features).select("question_id", "status")
    known = datasets.select("dataset_id", F.lit(True).alias("_known")).distinct()
    asked = features.join(status, "question_id").join(known, "dataset_id", "left").withColumn(
        "kind", F.when(F.col("forecast"), "forecast").when(F.col("_known").isNull(), "insufficient_data").otherwise(F.col("status"))
    )

    def names(values) -> Column:
        return F.array(*map(F.lit, values)).cast("array<string>")

    which_share = F.coalesce(F.col("operation") == "contribution", F.lit(False)) & F.col("dimension").isNull()
    open_choice = F.when(F.size("ambiguous") > 0, F.col("ambiguous")).when(
        which_share, names(("region", "country", "item_type", "sales_channel"))
    ).otherwise(names(METRICS))
    choices = F.when(F.col("kind") == "needs_clarification", open_choice).otherwise(names(()))
    fixed = F.coalesce(*[F.when(F.col("kind") == kind, F.lit(text)) for kind, text in REPLIES.items()])
    listed = F.concat(F.lit(CLARIFY), F.regexp_replace(F.array_join("choices", ", "), "_", " "), F.lit("."))
    return (
        asked.where("kind != 'answered'").withColumn("choices", choices)
        .select("question_id", "kind", "choices", F.coalesce(fixed, listed).alias("reply"))
    )
