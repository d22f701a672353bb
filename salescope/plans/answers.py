"""Answer jobs: every answered question of a dataset, answered from its aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescope.operators import answers as ans
from salescope.operators import changes as ch
from salescope.operators import facts
from salescope.operators import insights as ins
from salescope.operators import questions as q
from salescope.operators import sales as ops
from salescope.operators.model_intents import replied_intents
from salescope.session import cut_lineage, work_dir
from salescope.sources.tables import read_table, sales


def _inputs(spark: SparkSession, root: str):
    """Sales rows and the classified questions, which are worked out once for all joins that follow."""
    return sales(spark, root), cut_lineage(q.classify_questions(read_table(spark, root, "questions")))


def answer_kpi_lookups(spark: SparkSession, root: str) -> DataFrame:
    rows, classified = _inputs(spark, root)
    return ans.kpi_lookups(ans.answered(classified, "kpi_lookup", rows), ops.kpi_totals(rows))


def answer_rankings(spark: SparkSession, root: str) -> DataFrame:
    rows, classified = _inputs(spark, root)
    return ans.rankings(ans.answered(classified, "ranking", rows), ans.ranked_groups(ops.grouped_kpis(rows)))


def answer_trends(spark: SparkSession, root: str) -> DataFrame:
    rows, classified = _inputs(spark, root)
    return ans.trends(ans.answered(classified, "trend", rows), ins.trend_classification(ops.monthly_series(rows)))


def answer_contributions(spark: SparkSession, root: str) -> DataFrame:
    rows, classified = _inputs(spark, root)
    return ans.contributions(ans.answered(classified, "contribution", rows), ops.grouped_kpis(rows))


def answer_anomalies(spark: SparkSession, root: str) -> DataFrame:
    rows, classified = _inputs(spark, root)
    return ans.anomalies(ans.answered(classified, "anomaly", rows), ops.grouped_kpis(rows), ops.monthly_series(rows))


def _moves(rows: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Totals, latest changes and the relation of revenue, cost and profit, by dataset."""
    series = ops.monthly_series(rows)
    return ops.kpi_totals(rows), ins.latest_period_comparison(series), ins.revenue_cost_profit_relation(series)


def answer_comparisons(spark: SparkSession, root: str) -> DataFrame:
    """Comparison questions, answered by two totals, a metric's latest change or how revenue, cost and profit moved."""
    rows, classified = _inputs(spark, root)
    return ch.comparisons(ans.answered(classified, "comparison", rows), *_moves(rows))


def answer_diagnostics(spark: SparkSession, root: str) -> DataFrame:
    """Why-questions, answered by the measured changes behind them."""
    rows, classified = _inputs(spark, root)
    return ch.diagnostics(ans.answered(classified, "diagnostic", rows), *_moves(rows))


def answer_questions(spark: SparkSession, root: str) -> DataFrame:
    """One result document per question: status, intent, facts, their evidence and limitations.

    The documents are written as JSON below the session's checkpoint folder and read back.
    """
    rows, classified = _inputs(spark, root)
    aggregates = (cut_lineage(part(rows)) for part in (ops.kpi_totals, ops.grouped_kpis, ops.monthly_series))
    docs = facts.answer_documents(classified, facts.question_facts(classified, *aggregates, q.AVAILABLE_METRICS))
    path = work_dir(spark, "answer_questions")
    docs.write.json(path)
    return spark.read.schema(docs.schema).json(path)


def model_intent_answers(spark: SparkSession, root: str) -> DataFrame:
    """Questions that the cue rules can't map, answered by the intent that a language model replied, if it passes every check."""
    rows, classified = _inputs(spark, root)
    unmapped = classified.where("status = 'interpretation_unavailable'").join(rows.select("dataset_id").distinct(), "dataset_id", "left_semi")
    asked = cut_lineage(replied_intents(unmapped, read_table(spark, root, "model_replies")))
    aggregates = (cut_lineage(part(rows)) for part in (ops.kpi_totals, ops.grouped_kpis, ops.monthly_series))
    found = facts.fact_rows(asked, facts.question_facts(asked, *aggregates, q.AVAILABLE_METRICS))
    return found.join(asked.select("question_id", "code"), "question_id").select(
        "question_id", "position", "status", "code", "operation", "metric", "label", "value", "percentage"
    )
