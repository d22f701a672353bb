"""Classifying business questions into typed intents, as column expressions.

A question becomes: a guard verdict, the metrics and dimension it mentions,
an analysis operation, a ranking direction and size, its language and a
forecast flag -- then a status against the metrics the data can answer.
Every step is a native expression over one row, so the job scales with the
number of questions and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.functions.text import has_phrase, has_word, is_blank, normalize

MAX_QUESTION_CHARS = 2000
MAX_RANKING_LIMIT = 20

# Words that mark a request to change data or reach outside the analysis.
GUARD_PHRASES = ["delete", "remove", "upload", "send", "api", "shell", "terminal", "rm rf", "drop table", "insert into", "execute sql", "update( .*)? set"]

# Metric cue phrases, in metric order.
METRIC_CUES = {
    "margin": ["profit margin", "margin"],
    "revenue": ["revenue", "sales"],
    "cost": ["cost", "costs", "expense", "expenses"],
    "profit": ["profit", "profits"],
    "units": ["units", "quantity", "volume"],
    "orders": ["orders", "order count"],
}

# Dimension cue phrases, in dimension order.
DIMENSION_CUES = {
    "region": ["region", "regions", "regional", "region wise"],
    "country": ["country", "countries", "country wise"],
    "item_type": ["item type", "item types", "product", "products"],
    "sales_channel": ["sales channel", "sales channels", "channel", "channels"],
}
AREA_DIMENSIONS = ["region", "country", "sales_channel"]

# Operation cue phrases; the first rule that matches wins.
OPERATION_RULES = [
    ("diagnostic", ["why", "reason", "kyu", "kyun"]),
    ("anomaly", ["unusual", "abnormal", "anomal[a-z0-9]*", "outlier", "outliers", "anything odd"]),
    ("contribution", ["contribut[a-z0-9]*", "account for", "share", "percentage came", "hissa"]),
    ("trend", ["trend", "trending", "going up", "going down", "increasing", "decreasing", "over time"]),
    ("comparison", ["compare", "versus", "vs", "faster", "change", "changed", "badh raha", "gira"]),
]
RANKING_CUES = ["highest", "lowest", "top", "bottom", "most", "least", "best", "sabse zyada", "sabse kam"]
SUMMARY_CUES = ["summary", "overview", "performance"]
KPI_CUES = ["total", "how much", "how many", "what is", "what s", "kitna", "kitni", "margin", "units sold"]
ASCENDING_CUES = ["lowest", "least", "bottom", "smallest", "minimum"]
CLARIFY_TEXTS = ["show performance", "performance", "show me performance"]

HINGLISH_WORDS = ["kitna", "kitni", "sabse", "batao", "kyu", "kyun", "hua", "hai", "karo", "kam", "zyada"]
FORECAST_WORDS = ["will", "forecast", "predict", "double", "next year", "next quarter"]

# Metrics the sales table can answer (orders has no column).
AVAILABLE_METRICS = ["revenue", "cost", "profit", "units", "margin"]


def strings(values: list[str]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<string>")


def guard(text: Column, norm: Column) -> Column:
    return (
        F.when(is_blank(text), F.lit("empty_question"))
        .when(F.length(text) > MAX_QUESTION_CHARS, F.lit("question_too_long"))
        .when(has_phrase(norm, GUARD_PHRASES), F.lit("non_analytics_request"))
    )


def metrics(norm: Column) -> Column:
    found = [F.when(has_phrase(norm, cues), F.lit(m)) for m, cues in METRIC_CUES.items()]
    listed = F.array_compact(F.array(*found))
    return F.when(has_phrase(norm, ["profit margin"]), F.array_remove(listed, "profit")).otherwise(listed)


def dimension_matches(norm: Column) -> Column:
    return F.array_compact(F.array(*[F.when(has_phrase(norm, cues), F.lit(d)) for d, cues in DIMENSION_CUES.items()]))


def dimension(norm: Column, own: Column) -> tuple[Column, Column]:
    """(single dimension or null, ambiguous list) among a dataset's ``own`` dimensions."""
    found = F.array_intersect(dimension_matches(norm), own)
    found = F.when((F.size(found) == 0) & has_phrase(norm, ["area"]), F.array_intersect(strings(AREA_DIMENSIONS), own)).otherwise(found)
    return F.when(F.size(found) == 1, F.try_element_at(found, F.lit(1))), F.when(F.size(found) > 1, found).otherwise(strings([]))


def operation(norm: Column, metric_list: Column, single_dimension: Column, available: Column) -> Column:
    expr = None
    for op, cues in OPERATION_RULES:
        cond = has_phrase(norm, cues)
        expr = F.when(cond, F.lit(op)) if expr is None else expr.when(cond, F.lit(op))
    return (
        expr.when(single_dimension.isNotNull() & has_phrase(norm, RANKING_CUES), F.lit("ranking"))
        .when(F.size(F.array_intersect(metric_list, available)) >= 2, F.lit("comparison"))
        .when(has_phrase(norm, SUMMARY_CUES), F.lit("summary"))
        .when(has_phrase(norm, KPI_CUES), F.lit("kpi_lookup"))
    )


def sort_direction(norm: Column) -> Column:
    return F.when(has_phrase(norm, ASCENDING_CUES), F.lit("ascending")).otherwise(F.lit("descending"))


def row_limit(norm: Column) -> Column:
    """``top N`` / ``bottom N``: N capped at 20 and raised to 1; 1 when absent."""
    digits = F.regexp_extract(norm, r"(^| )(top|bottom) ([0-9]+)( |$)", 3)
    stripped = F.regexp_replace(digits, r"^0+", "")
    n = (
        F.when(digits == "", F.lit(1))
        .when(F.length(stripped) > 9, F.lit(MAX_RANKING_LIMIT))
        .otherwise(F.coalesce(stripped.try_cast("int"), F.lit(0)))
    )
    return F.greatest(F.least(n, F.lit(MAX_RANKING_LIMIT)), F.lit(1)).cast("int")


def language(text: Column) -> Column:
    return (
        F.when(F.coalesce(text.rlike("[\\u0900-\\u097F]"), F.lit(False)), F.lit("hindi"))
        .when(has_word(text, HINGLISH_WORDS), F.lit("hinglish"))
        .otherwise(F.lit("english"))
    )


def forecast(text: Column) -> Column:
    return has_word(text, FORECAST_WORDS)


def distinct_questions(questions: DataFrame) -> DataFrame:
    """One row per question id (repeated rows of a question are copies)."""
    return questions.dropDuplicates(["question_id"])


def question_features(questions: DataFrame, schemas: DataFrame | None = None) -> DataFrame:
    """Every per-question signal in one projection.

    ``schemas`` says which metrics are ``available`` and which ``dimensions`` there are
    in each dataset; questions about other datasets drop out. Without it all
    questions are about datasets with the columns of the sales table.
    """
    text = F.col("text")
    base = questions.select("question_id", "dataset_id", "text", normalize(text).alias("normalized_text"))
    if schemas is None:
        base = base.withColumns({"available": strings(AVAILABLE_METRICS), "dimensions": strings(list(DIMENSION_CUES))})
    else:
        base = base.join(schemas.select("dataset_id", "available", "dimensions"), "dataset_id")
    n = F.col("normalized_text")
    single, ambiguous = dimension(n, F.col("dimensions"))
    with_dims = base.select(
        "*",
        guard(text, n).alias("guard"),
        metrics(n).alias("metrics"),
        single.alias("dimension"),
        ambiguous.alias("ambiguous"),
        sort_direction(n).alias("sort_direction"),
        row_limit(n).alias("row_limit"),
        language(text).alias("language"),
        forecast(text).alias("forecast"),
    )
    return with_dims.withColumn("operation", operation(n, F.col("metrics"), F.col("dimension"), F.col("available")))


def classify(features: DataFrame) -> DataFrame:
    """Status and typed intent of each question; intent only when answered."""
    op = F.col("operation")
    available = F.array_intersect("metrics", "available")
    first = F.try_element_at(available, F.lit(1))
    default = F.when(op == "diagnostic", F.lit("profit")).when(op == "anomaly", F.lit("revenue"))
    metric = F.coalesce(first, F.when(F.array_contains("available", default), default))
    only_one = F.when((op == "contribution") & (F.size("dimensions") == 1), F.try_element_at("dimensions", F.lit(1)))
    dimension = F.coalesce("dimension", only_one)
    secondary = F.try_element_at(F.filter(available, lambda m: m != F.coalesce(metric, F.lit(""))), F.lit(1))
    status = (
        F.when(F.col("guard").isNotNull(), F.lit("unsupported"))
        .when(F.col("normalized_text").isin(CLARIFY_TEXTS) | (F.size("ambiguous") > 0), F.lit("needs_clarification"))
        .when(op.isNull(), F.lit("interpretation_unavailable"))
        .when(op.isin("ranking", "contribution") & dimension.isNull(), F.lit("needs_clarification"))
        .when((F.size("metrics") > 0) & first.isNull(), F.lit("insufficient_data"))
        .when(metric.isNull() & (op != "summary"), F.lit("needs_clarification"))
        .otherwise(F.lit("answered"))
    )
    code = F.when(F.col("guard").isNotNull(), F.col("guard")).when(status == "insufficient_data", F.lit("missing_metric"))
    answered = status == "answered"

    def only(c: Column) -> Column:
        return F.when(answered, c)

    return features.select(
        "question_id",
        "dataset_id",
        status.alias("status"),
        code.alias("code"),
        only(op).alias("operation"),
        only(metric).alias("metric"),
        only(secondary).alias("secondary_metric"),
        only(dimension).alias("dimension"),
        only(F.col("sort_direction")).alias("sort_direction"),
        only(F.col("row_limit")).alias("row_limit"),
        "normalized_text",
        "language",
        "forecast",
    )


CLASSIFY_COLUMNS = ("question_id", "status", "code", "operation", "metric", "secondary_metric", "dimension", "sort_direction", "row_limit")


def classify_questions(questions: DataFrame, schemas: DataFrame | None = None) -> DataFrame:
    return classify(question_features(distinct_questions(questions), schemas))
