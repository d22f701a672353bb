"""Answers about change: two totals side by side, the latest move of a metric, and what lies behind a move.

Each dataset has at most one latest change for each metric and one relation of
revenue, cost and profit. They are folded into one small row for each dataset,
which questions join on the dataset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.functions.text import has_word
from salescope.operators import insights as ins

METRICS = ("revenue", "cost", "profit", "units", "orders", "margin")


def _moves(totals: DataFrame, changes: DataFrame, relation: DataFrame) -> DataFrame:
    """One row per dataset: totals and latest changes by metric, and the relation."""
    total = ins.to_long(totals, ["dataset_id"], [m for m in METRICS if m in totals.columns]).where("value is not null").groupBy("dataset_id").agg(
        F.map_from_entries(F.collect_list(F.struct("metric", "value"))).alias("totals")
    )
    change = F.struct("current_value", "previous_value", "percentage_change", "current_period")
    latest = changes.groupBy("dataset_id").agg(F.map_from_entries(F.collect_list(F.struct("metric", change))).alias("latest"))
    moved = relation.select("dataset_id", F.struct("period", "relation", "revenue_change", "cost_change", "profit_change").alias("moved"))
    return total.join(latest, "dataset_id", "left").join(moved, "dataset_id", "left")


def _fact(metric: Column, value=None, previous=None, percentage=None, period=None, relation=None) -> Column:
    def part(c, kind: str, name: str) -> Column:
        return (F.lit(None) if c is None else c).cast(kind).alias(name)

    return F.struct(
        metric.alias("metric"), part(value, "double", "value"), part(previous, "double", "previous_value"),
        part(percentage, "double", "percentage"), part(period, "string", "period"), part(relation, "string", "relation"),
    )


def _one_row_per_fact(answers: DataFrame, *kept: str) -> DataFrame:
    """Facts in order from position 1; a question without facts keeps one row of nulls."""
    return answers.select("*", F.posexplode_outer("facts").alias("_at", "fact")).select(
        "question_id", (F.coalesce("_at", F.lit(0)) + 1).cast("int").alias("position"),
        F.when(F.col("fact").isNotNull(), "answered").otherwise("insufficient_data").alias("status"), "fact.*", *kept,
    )


def comparisons(questions: DataFrame, totals: DataFrame, changes: DataFrame, relation: DataFrame) -> DataFrame:
    """Facts for comparison questions.

    "Faster" asks how revenue, cost and profit moved against each other; two
    named metrics are compared by their totals; one metric with its own
    previous period; what is left gets the relation as well.
    """
    asked = questions.join(_moves(totals, changes, relation), "dataset_id", "left")
    metric, second, moved = F.col("metric"), F.col("secondary_metric"), F.col("moved")
    relation_facts = F.when(moved.isNotNull(), F.array(*[
        _fact(F.lit(m), percentage=moved[f"{m}_change"], period=moved["period"], relation=moved["relation"]) for m in METRICS[:3]
    ]))
    total, latest = F.col("totals"), F.col("latest")[metric]
    facts = (
        F.when(has_word(F.col("normalized_text"), ["faster"]), relation_facts)
        .when(total[metric].isNotNull() & total[second].isNotNull(), F.array(_fact(metric, total[metric]), _fact(second, total[second])))
        .when(latest.isNotNull(), F.array(
            _fact(metric, latest["current_value"], percentage=latest["percentage_change"], period=latest["current_period"])
        ))
        .otherwise(relation_facts)
    )
    return _one_row_per_fact(asked.select("question_id", facts.alias("facts"))).drop("previous_value")


def diagnostics(questions: DataFrame, totals: DataFrame, changes: DataFrame, relation: DataFrame) -> DataFrame:
    """The latest changes of revenue, cost and the asked metric; the data never shows a cause outside itself."""
    asked = questions.join(_moves(totals, changes, relation), "dataset_id", "left")
    latest = F.col("latest")
    wanted = F.filter(
        F.array(*map(F.lit, METRICS)), lambda m: (m.isin("revenue", "cost") | m.eqNullSafe(F.col("metric"))) & latest[m].isNotNull()
    )
    facts = F.transform(wanted, lambda m: _fact(
        m, latest[m]["current_value"], latest[m]["previous_value"], latest[m]["percentage_change"], latest[m]["current_period"]
    ))
    rows = _one_row_per_fact(asked.select("question_id", facts.alias("facts"), F.col("moved.relation").alias("_relation")), "_relation")
    return rows.drop("relation").withColumnRenamed("_relation", "relation").withColumn("limitation", F.lit("external_cause_unknown"))
