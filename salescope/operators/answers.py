"""Answering classified questions from each dataset's aggregates.

Questions never meet raw rows. Each answer kind is first computed once per
(dataset, dimension, metric) key from the aggregates -- KPI totals, group
totals, monthly series -- into a table whose size is bounded per key (at
most 20 ranked groups per direction, at most 10 anomalies). Questions then
join those tables on their keys, so the fan-out per question is bounded by
the size of its answer, not by the number of groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.text import normalize
from salescope.operators import insights as ins
from salescope.operators.questions import AVAILABLE_METRICS, MAX_RANKING_LIMIT


def answered(classified: DataFrame, operation: str, datasets_with_rows: DataFrame) -> DataFrame:
    """Answered questions of one operation whose dataset has sales rows."""
    q = classified.filter((F.col("status") == "answered") & (F.col("operation") == operation))
    return q.join(datasets_with_rows.select("dataset_id").distinct(), "dataset_id", "left_semi")


def kpi_lookups(questions: DataFrame, totals: DataFrame, metrics: Sequence[str] = AVAILABLE_METRICS) -> DataFrame:
    long = ins.to_long(totals, ["dataset_id"], metrics).select("dataset_id", "metric", "value")
    joined = questions.join(long, ["dataset_id", "metric"], "left")
    ok = F.col("value").isNotNull()
    return joined.select(
        "question_id", "dataset_id", "metric", "value",
        F.when(ok, "answered").otherwise("insufficient_data").alias("status"),
        F.when(~ok, F.lit("missing_metric")).alias("code"),
    )


def ranked_groups(groups: DataFrame, limit: int = MAX_RANKING_LIMIT, metrics: Sequence[str] = AVAILABLE_METRICS) -> DataFrame:
    """Top and bottom ``limit`` groups of every (dataset, dimension, metric)."""
    long = ins.to_long(groups, ["dataset_id", "dimension", "group_value"], metrics).filter(F.col("value").isNotNull())
    key = Window.partitionBy("dataset_id", "dimension", "metric")
    desc = key.orderBy(F.col("value").desc(), F.col("group_value").asc_nulls_last())
    asc = key.orderBy(F.col("value").asc(), F.col("group_value").asc_nulls_last())
    top = long.withColumn("rank", F.row_number().over(desc)).filter(F.col("rank") <= limit).withColumn("sort_direction", F.lit("descending"))
    bottom = long.withColumn("rank", F.row_number().over(asc)).filter(F.col("rank") <= limit).withColumn("sort_direction", F.lit("ascending"))
    return top.unionByName(bottom)


def rankings(questions: DataFrame, ranked: DataFrame) -> DataFrame:
    joined = questions.join(ranked, ["dataset_id", "dimension", "metric", "sort_direction"])
    return joined.filter(F.col("rank") <= F.col("row_limit")).select(
        "question_id", F.col("rank").cast("int"), "dimension", "group_value", "metric", "value"
    )


def trends(questions: DataFrame, trend_table: DataFrame) -> DataFrame:
    """The trend of each question's metric; a dataset without dated rows has no periods and no trend."""
    joined = questions.join(trend_table, ["dataset_id", "metric"], "left")
    known = F.col("classification").isNotNull()
    return joined.select(
        "question_id", "dataset_id", "metric", F.coalesce("periods", F.lit(0)).cast("int").alias("periods"),
        F.coalesce("classification", F.lit("insufficient_data")).alias("classification"),
        F.coalesce("strength", F.lit("weak")).alias("strength"),
        F.when(known & (F.col("classification") != "insufficient_data"), "answered").otherwise("insufficient_data").alias("status"),
    )


def contributions(questions: DataFrame, groups: DataFrame, metrics: Sequence[str] = AVAILABLE_METRICS) -> DataFrame:
    """Share of the named group (whole-phrase match), else of the leader.

    Group names are matched by joining the question's word n-grams (up to
    the longest group name, in words) with normalised group values: an
    equi-join instead of testing every group against every question.
    """
    long = ins.to_long(groups, ["dataset_id", "dimension", "group_value"], metrics).filter(F.col("value").isNotNull())
    key = ["dataset_id", "dimension", "metric"]
    totals = long.groupBy(*key).agg(F.sum("value").alias("denominator"))
    leader_w = Window.partitionBy(*key).orderBy(F.col("value").desc(), F.col("group_value").asc_nulls_last())
    leaders = long.withColumn("_rn", F.row_number().over(leader_w)).filter(F.col("_rn") == 1).select(
        *key, F.col("group_value").alias("leader_value"), F.col("value").alias("leader_metric_value")
    )
    names = long.filter(F.col("group_value").isNotNull()).withColumn("gram", normalize(F.col("group_value"))).filter(F.col("gram") != "")
    max_words = names.agg(F.max(F.size(F.split("gram", " ")))).first()[0] or 1
    words = F.split(F.col("normalized_text"), " ")
    n = F.size(words)
    grams = F.flatten(
        F.transform(
            F.sequence(F.lit(1), n),
            lambda i: F.transform(
                F.sequence(F.lit(1), F.least(F.lit(max_words), n - i + 1)),
                lambda k: F.array_join(F.slice(words, i, k), " "),
            ),
        )
    )
    q = questions.filter(F.col("normalized_text") != "")
    q_grams = q.select("question_id", *key, F.explode(F.array_distinct(grams)).alias("gram"))
    named = (
        q_grams.join(names.select(*key, "gram", "group_value", "value"), [*key, "gram"])
        .groupBy("question_id")
        .agg(F.min_by(F.struct("group_value", "value"), F.col("group_value")).alias("_named"))
    )
    base = (
        questions.select("question_id", *key)
        .join(totals, key, "left")
        .join(leaders, key, "left")
        .join(named, "question_id", "left")
    )
    undefined = F.col("denominator").isNull() | (F.col("denominator") == 0)
    is_named = F.col("_named").isNotNull()
    value = F.when(is_named, F.col("_named.value")).otherwise(F.col("leader_metric_value"))
    group_value = F.when(is_named, F.col("_named.group_value")).otherwise(F.col("leader_value"))

    def unless_undefined(c):
        return F.when(~undefined, c)

    return base.select(
        "question_id",
        F.when(undefined, "insufficient_data").otherwise("answered").alias("status"),
        F.when(undefined, F.lit("undefined_contribution")).alias("code"),
        unless_undefined(group_value).alias("group_value"),
        unless_undefined(is_named).alias("named"),
        unless_undefined(value).alias("value"),
        unless_undefined(F.col("denominator")).alias("denominator"),
        unless_undefined(F.lit(100.0) * value / F.col("denominator")).alias("share"),
    )


def anomaly_points(groups: DataFrame, series: DataFrame, metrics: Sequence[str] = AVAILABLE_METRICS) -> tuple[DataFrame, DataFrame]:
    """MAD outliers of every group series and every monthly series."""
    glong = ins.to_long(groups, ["dataset_id", "dimension", "group_value"], metrics)
    grouped = ins.mad_outliers(glong, ["dataset_id", "dimension", "metric"], "group_value", [F.col("group_value").asc_nulls_last()])
    mlong = ins.to_long(series, ["dataset_id"], metrics, extra=("period_start", "period"))
    monthly = ins.mad_outliers(mlong, ["dataset_id", "metric"], "period", [F.col("period_start").asc()])
    return grouped, monthly


def anomalies(questions: DataFrame, groups: DataFrame, series: DataFrame, metrics: Sequence[str] = AVAILABLE_METRICS) -> DataFrame:
    grouped, monthly = anomaly_points(groups, series, metrics)
    with_dim = questions.filter(F.col("dimension").isNotNull()).join(grouped, ["dataset_id", "dimension", "metric"]).select(
        "question_id", F.col("group_value").alias("label"), "value", "robust_z"
    )
    no_dim = questions.filter(F.col("dimension").isNull()).join(monthly, ["dataset_id", "metric"]).select(
        "question_id", F.col("period").alias("label"), "value", "robust_z"
    )
    return with_dim.unionByName(no_dim)
