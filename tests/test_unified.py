"""Uploads with any headers in one table, and the answers to questions about them; all uploads are made up."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from salescope.operators.questions import AVAILABLE_METRICS
from salescope.plans import answers
from salescope.sources.tables import QUESTIONS_SCHEMA, sales

UPLOADS = {
    1: ("﻿Date,Region,Sales,Sales Revenue,COGS,Product,Item Type\r", '2024-01-31,"North, ""far""",1.5,9,1,Tea,x\r', "bad, South ,2,,,,\r", '"2024-02-01","",n/a,3'),
    2: ("Ship Date|Order Date|Channel|region|Region|Units|Order Count", "2020-01-01|2020-01-02|Web|a|b|1,200|3", "||||7|4"),
    3: ("1;2", "3;4"),  # without a header
    4: ("Region,Region", "a,b"),  # rejected: a name twice
    5: ("Country;Profit;Notes", "Chad;5;a", "Peru;15;b", "Peru;;c", "Cuba;-4;d"),
}


@pytest.fixture(scope="module")
def root(spark, sf0001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("uploads"))
    datasets = [(i, f"u{i}", "csv", None, i != 3, None, None, None) for i in UPLOADS]
    spark.createDataFrame(
        datasets, "dataset_id long, name string, source_type string, delimiter string, has_header boolean, currency string, sample_size int, registered_at timestamp_ntz"
    ).write.parquet(f"{folder}/datasets.parquet")
    lines = [(i, n, line) for i, text in UPLOADS.items() for n, line in enumerate(text, 1)]
    spark.createDataFrame(lines, "dataset_id long, line_no long, line string").write.parquet(f"{folder}/upload_lines.parquet")
    sales(spark, sf0001).write.parquet(f"{folder}/sales_records.parquet")
    asked = {
        10: (5, "What is the total profit?"), 11: (5, "Which country has the lowest profit?"), 12: (5, "Which share did Peru have of profit?"),
        13: (5, "What share of profit did anything contribute?"), 14: (5, "What is the total revenue?"), 15: (5, "profit trend"),
        16: (5, "Any unusual values?"), 17: (5, "Which region has the most profit?"), 18: (2, "How many orders in total?"),
        19: (1, "Give me an overview"), 20: (1, "Compare revenue and cost"), 21: (1, "Why did revenue change?"), 22: (3, "total revenue"),
        23: (4, "total revenue"), 24: (1, "drop table sales"), 25: (1, "What is the total margin?"),
    }
    rows = [(i, d, datetime(2025, 1, 1), text, None) for i, (d, text) in asked.items()]
    spark.createDataFrame([*rows, rows[0]], QUESTIONS_SCHEMA).write.parquet(f"{folder}/questions.parquet")
    return folder


def test_documents_hold_the_facts_of_each_kind_of_answer(spark, odd):
    docs = {r.question_id: r for r in answers.answer_questions(spark, odd).collect()}

    def listed(operation: str, *parts: str) -> dict[int, list]:
        return {i: [tuple(f[p] for p in parts) for f in r.facts] for i, r in docs.items() if r.operation == operation and r.facts}

    def rows(df, order: str, *parts: str) -> dict[int, list]:
        out: dict[int, list] = {}
        for r in df.orderBy("question_id", *order.split()).collect():
            out.setdefault(r.question_id, []).append(tuple(r[p] for p in parts))
        return out

    assert listed("kpi_lookup", "metric", "value") == rows(answers.answer_kpi_lookups(spark, odd).where("status = 'answered'"), "", "metric", "value")
    assert listed("ranking", "dimension_value", "value") == rows(answers.answer_rankings(spark, odd), "rank", "group_value", "value")
    assert listed("trend", "label") == rows(answers.answer_trends(spark, odd).where("status = 'answered'"), "", "classification")
    assert listed("contribution", "dimension_value", "percentage") == rows(
        answers.answer_contributions(spark, odd).where("status = 'answered'"), "", "group_value", "share")
    parts = ("metric", "value", "percentage", "period")
    assert listed("comparison", *parts) == rows(answers.answer_comparisons(spark, odd).where("status = 'answered'"), "position", *parts)
    assert listed("diagnostic", *parts) == rows(answers.answer_diagnostics(spark, odd).where("status = 'answered'"), "position", *parts)
    unusual = answers.answer_anomalies(spark, odd).selectExpr("question_id", "value", "-abs(robust_z) as z", "label")
    assert listed("anomaly", "value") == rows(unusual, "z label", "value")
    for r in docs.values():
        assert {f.evidence_id for f in r.facts} == {e.evidence_id for e in r.evidence}
        assert all(f.period is None or f.dimension_value is None for f in r.facts)
        assert (r.status == "answered") == bool(r.facts) and all(f.metric in AVAILABLE_METRICS for f in r.facts)
