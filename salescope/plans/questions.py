"""Question jobs: guard, cue extraction and classification of every question."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescope.operators import questions as q
from salescope.operators.replies import replies
from salescope.sources.tables import read_table


def _features(spark: SparkSession, root: str) -> DataFrame:
    return q.question_features(q.distinct_questions(read_table(spark, root, "questions")))


def question_guard(spark: SparkSession, root: str) -> DataFrame:
    return _features(spark, root).select("question_id", "normalized_text", "guard")


def question_metrics(spark: SparkSession, root: str) -> DataFrame:
    return _features(spark, root).select("question_id", "metrics")


def question_dimension(spark: SparkSession, root: str) -> DataFrame:
    return _features(spark, root).select("question_id", "dimension", "ambiguous")


def question_operation(spark: SparkSession, root: str) -> DataFrame:
    return _features(spark, root).select("question_id", "operation")


def question_direction_limit(spark: SparkSession, root: str) -> DataFrame:
    return _features(spark, root).select("question_id", "sort_direction", "row_limit")


def question_language(spark: SparkSession, root: str) -> DataFrame:
    return _features(spark, root).select("question_id", "language")


def question_forecast_flag(spark: SparkSession, root: str) -> DataFrame:
    return _features(spark, root).select("question_id", "forecast")


def classify_questions(spark: SparkSession, root: str) -> DataFrame:
    return q.classify_questions(read_table(spark, root, "questions")).select(*q.CLASSIFY_COLUMNS)


def reply_unanswerable_questions(spark: SparkSession, root: str) -> DataFrame:
    """A readable reply to every question that can't be analysed."""
    return replies(read_table(spark, root, "questions"), read_table(spark, root, "datasets"))
