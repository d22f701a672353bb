"""The facts that answer classified questions of any kind, in one layout.

``question_facts`` gets each dataset's aggregates and gives one row for each fact,
in the order in which an answer states them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.operators import answers as ans
from salescope.operators import changes as ch
from salescope.operators import insights as ins

FACT_COLUMNS = {
    "metric": "string", "label": "string", "value": "double", "percentage": "double", "dimension": "string",
    "dimension_value": "string", "period": "string",
}


#: Metrics whose latest changes are set against each other.
RELATED = ("revenue", "cost", "profit")


def _facts(found: DataFrame, position: Column, **parts: Column) -> DataFrame:
    """Rows in the layout of facts; parts that aren't given are null."""
    return found.select("question_id", position.cast("int").alias("position"), *(
        parts.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in FACT_COLUMNS.items()
    ))


def question_facts(questions: DataFrame, totals: DataFrame, groups: DataFrame, series: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Facts of each answered question, from position 1; questions without any have no rows.

    ``questions`` are classified; ``totals``, ``groups`` and ``series`` hold the ``metrics`` of each
    dataset, of each value of its dimensions and of each month. They are read several times.
    """
    def asked(operation: str) -> DataFrame:
        return questions.where((F.col("status") == "answered") & (F.col("operation") == operation))

    def with_intent(found: DataFrame) -> DataFrame:
        return found.join(questions.select("question_id", F.col("metric"), F.col("dimension")), "question_id")

    col, one = F.col, F.lit(1)
    lookups = ans.kpi_lookups(asked("kpi_lookup"), totals, metrics).where("value is not null")
    ranked = ans.rankings(asked("ranking"), ans.ranked_groups(groups, metrics=metrics))
    trends = ans.trends(asked("trend"), ins.trend_classification(series, metrics=metrics)).where("status = 'answered'")
    shares = with_intent(ans.contributions(asked("contribution"), groups, metrics).where("status = 'answered'"))
    by_size = Window.partitionBy("question_id").orderBy(F.abs("robust_z").desc(), col("label").asc_nulls_last())
    unusual = with_intent(ans.anomalies(asked("anomaly"), groups, series, metrics)).withColumn("place", F.row_number().over(by_size))
    in_group = col("dimension").isNotNull()
    overview = asked("summary").select("question_id", "dataset_id").join(ins.to_long(totals, ["dataset_id"], metrics), "dataset_id").where("value is not null")
    by_order = Window.partitionBy("question_id").orderBy("ordinal")
    moves = (totals, ins.latest_period_comparison(series, metrics=metrics), ins.revenue_cost_profit_relation(series))
    changes = (answer(asked(operation), *moves).where("status = 'answered'") for operation, answer in (
        ("comparison", ch.comparisons), ("diagnostic", ch.diagnostics)
    ))
    margins = asked("profitability").join(totals.select("dataset_id", "margin"), "dataset_id").where("margin is not null")
    relation = ins.to_long(moves[2].withColumnsRenamed({f"{m}_change": m for m in RELATED}), ["dataset_id"], RELATED, extra=["period"])
    related = asked("profitability").select("question_id", "dataset_id").join(relation, "dataset_id")
    # The margin comes first, if there is one.
    at = F.col("ordinal") + F.col("margin").isNotNull().cast("int")
    related = related.join(totals.select("dataset_id", "margin"), "dataset_id", "left").withColumn("place", at)
    return reduce(DataFrame.unionByName, [
        _facts(margins, one, metric=F.lit("margin"), value=col("margin")),
        _facts(related, col("place"), metric=col("metric"), label=col("period"), percentage=col("value"), period=col("period")),
        _facts(lookups, one, metric=col("metric"), value=col("value")),
        _facts(ranked, col("rank"), metric=col("metric"), label=col("group_value"), value=col("value"),
               dimension=col("dimension"), dimension_value=col("group_value")),
        _facts(trends, one, metric=col("metric"), label=col("classification")),
        _facts(shares, one, metric=col("metric"), label=col("group_value"), value=col("value"), percentage=col("share"),
               dimension=col("dimension"), dimension_value=col("group_value")),
        _facts(unusual, col("place"), metric=col("metric"), label=col("label"), value=col("value"), dimension=col("dimension"),
               dimension_value=F.when(in_group, col("label")), period=F.when(~in_group, col("label"))),
        _facts(overview, F.row_number().over(by_order), metric=col("metric"), value=col("value")),
        *(_facts(found, col("position"), metric=col("metric"), label=col("period"), value=col("value"),
                 percentage=col("percentage"), period=col("period")) for found in changes),
    ])


def fact_rows(questions: DataFrame, facts: DataFrame) -> DataFrame:
    """One row for each fact of each question, and one without a fact for the others.

    Questions that count as answered but have no facts become ``insufficient_data``.
    """
    rows = questions.select("question_id", "status", "operation").join(
        facts.select("question_id", "position", "metric", "label", "value", "percentage"), "question_id", "left"
    )
    unproven = (F.col("status") == "answered") & F.col("position").isNull()
    return rows.withColumns({
        "status": F.when(unproven, F.lit("insufficient_data")).otherwise(F.col("status")), "position": F.coalesce("position", F.lit(1)),
    }).select("question_id", "position", "status", "operation", "metric", "label", "value", "percentage")


#: Why an answered question of a kind can have no facts.
NO_FACTS_CODES = {
    "kpi_lookup": "missing_metric", "ranking": "missing_group_metric", "contribution": "undefined_contribution", "anomaly": "no_anomaly_signal",
}


def answer_documents(questions: DataFrame, facts: DataFrame) -> DataFrame:
    """One document for each question: status, intent, facts in order, the evidence they rest on, and limitations.

    Each fact names its evidence: the aggregate of its dataset that it was read from, whose
    id is the same wherever that figure is used.
    """
    source = F.when(F.col("period").isNotNull() | (F.col("operation") == "trend"), "months").when(
        F.col("dimension_value").isNotNull() | F.col("dimension").isNotNull(), "groups"
    ).otherwise("totals")
    aggregate = {c: F.col(c) for c in ("dataset_id", "metric", "dimension", "dimension_value", "period")} | {"source": source}
    evidence = F.struct(ins.insight_id(*aggregate.values()).alias("evidence_id"), *(c.alias(name) for name, c in aggregate.items()))
    known = facts.withColumnsRenamed({"metric": "_metric", "dimension": "_dimension"}).join(
        questions.select("question_id", "dataset_id", "operation"), "question_id"
    ).withColumnsRenamed({"_metric": "metric", "_dimension": "dimension"}).withColumn("evidence", evidence)
    fact = F.struct(
        "position", F.coalesce("label", "metric").alias("label"), *(c for c in FACT_COLUMNS if c != "label"), F.col("evidence.evidence_id"),
    )
    listed = known.groupBy("question_id").agg(
        F.sort_array(F.collect_list(fact)).alias("facts"), F.array_sort(F.collect_set("evidence")).alias("evidence")
    )
    unproven = (F.col("status") == "answered") & F.col("facts").isNull()
    code = F.lit("insufficient_evidence")
    for operation, reason in NO_FACTS_CODES.items():
        code = F.when(F.col("operation") == operation, F.lit(reason)).otherwise(code)
    code = F.when(unproven, code).otherwise(F.col("code"))
    return questions.join(listed, "question_id", "left").select(
        "question_id", "dataset_id", "operation", "metric", "dimension",
        F.when(unproven, F.lit("insufficient_data")).otherwise(F.col("status")).alias("status"), code.alias("code"),
        *(F.coalesce(c, F.array().cast(listed.schema[c].dataType)).alias(c) for c in ("facts", "evidence")),
        F.array_compact(F.array(code, F.when(F.col("operation") == "diagnostic", F.lit("external_cause_unknown")))).alias("limitations"),
    )
