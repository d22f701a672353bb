"""Using the intent that a language model replied for questions that the cue rules can't map.

A reply counts only if it passes every check: one JSON object with exactly the asked keys, names and
values. Checked replies become classified questions, which are answered like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.functions.columns import DIMENSIONS
from salescope.operators.questions import AVAILABLE_METRICS, MAX_RANKING_LIMIT

OPERATIONS = ["kpi_lookup", "ranking", "comparison", "trend", "contribution", "profitability", "anomaly", "diagnostic", "summary"]
KEYS = ["confidence", "dimension", "limit", "metric", "operation", "sort_direction"]
LEAST_CONFIDENCE = 0.7


def latest_replies(replies: DataFrame) -> DataFrame:
    """The last reply with a text for each question."""
    return replies.where("reply is not null").groupBy("question_id").agg(F.max(F.struct("received_at", "reply_id", "reply"))["reply"].alias("reply"))


def _kind(value: Column) -> Column:
    return F.schema_of_variant(value)


def replied_intents(questions: DataFrame, replies: DataFrame) -> DataFrame:
    """``questions`` with the intent of their reply: ``answered``, or a status and a ``code`` that says why not."""
    asked = questions.select("question_id", "dataset_id", "normalized_text").join(latest_replies(replies), "question_id", "left")
    # The parser stops after the first value, so what follows the object is looked at here.
    whole = F.when(F.col("reply").rlike(r"^\s*\{[^{}]*\}\s*$"), F.col("reply"))
    parts = asked.withColumns({"_json": F.try_parse_json(whole), "_keys": F.array_sort(F.json_object_keys(whole))})
    value = {k: F.try_variant_get("_json", f"$.{k}", "variant") for k in KEYS}
    text = {k: F.when(_kind(value[k]) == "STRING", F.try_variant_get("_json", f"$.{k}", "string")) for k in KEYS}
    limit = F.when(_kind(value["limit"]) == "BIGINT", F.try_variant_get("_json", "$.limit", "long"))
    confidence = F.when(_kind(value["confidence"]).rlike("^(BIGINT|DECIMAL|DOUBLE)"), F.try_variant_get("_json", "$.confidence", "double"))

    def fails(check: Column) -> Column:
        return ~F.coalesce(check, F.lit(False))

    def named(k: str, names: list[str]) -> Column:
        return (_kind(value[k]) == "VOID") | text[k].isin(names)

    code = (
        F.when(F.col("reply").isNull(), "model_unavailable")
        .when(fails((F.col("_keys") == F.array(*map(F.lit, KEYS))) & text["operation"].isin(OPERATIONS)), "invalid_model_output")
        .when(fails(named("metric", AVAILABLE_METRICS)), "invalid_model_metric")
        .when(fails(named("dimension", list(DIMENSIONS))), "invalid_model_dimension")
        .when(fails(text["sort_direction"].isin("ascending", "descending") & limit.between(1, MAX_RANKING_LIMIT)
                    & confidence.between(LEAST_CONFIDENCE, 1)), "invalid_model_output")
    )
    status = F.when(code == "model_unavailable", "interpretation_unavailable").when(code.isNotNull(), "unsupported").otherwise("answered")
    checked = parts.select("question_id", "dataset_id", "normalized_text", code.alias("code"), status.alias("status"), *(
        text[k].alias(k) for k in ("operation", "metric", "dimension", "sort_direction")
    ), limit.cast("int").alias("row_limit"))
    intent = ("operation", "metric", "dimension", "sort_direction", "row_limit")
    return checked.withColumns({c: F.when(F.col("code").isNull(), F.col(c)) for c in intent}).withColumn("secondary_metric", F.lit(None).cast("string"))
