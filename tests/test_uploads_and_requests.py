"""Odd CSV uploads, previews, and answers about change, on small built rows."""

from __future__ import annotations

import pytest

from salescope.operators import changes

# Made-up uploads: clashing names, CRLF line ends, a long quoted field, extra fields and a numeral beyond doubles.
LINES = {
    1: ["dataset_id,Region,region", "7,North,a", "8,South,b"],
    2: ["Revenue,Cost\r", "10.5,4\r", "9" * 400 + ",6\r"],
    3: ["Notes,Units", '"' + "long, " * 4000 + 'and ""quoted""",3,5,6'],
    4: ["Units,Units", "1,2"],
}


@pytest.fixture(scope="module")
def upload_tables(spark):
    sets = [(i, f"u{i}", "csv", ",", True, None, None, None) for i in LINES]
    datasets = spark.createDataFrame(
        sets, "dataset_id long, name string, source_type string, delimiter string, has_header boolean, currency string, sample_size int, registered_at timestamp_ntz"
    )
    lines = spark.createDataFrame([(i, n + 1, t) for i, ls in LINES.items() for n, t in enumerate(ls)], "dataset_id long, line_no long, line string")
    return datasets, lines


def test_answers_about_change(spark):
    totals = spark.createDataFrame([(1, 90.0, 60.0, 30.0, 5, 33.3), (2, 9.0, None, None, 5, None)], "dataset_id long, revenue double, cost double, profit double, units long, margin double")
    moves = spark.createDataFrame(
        [(1, m, "2020-01", "2020-02", 10.0, 12.0, 20.0) for m in ("revenue", "cost", "units")] + [(2, "revenue", "2020-01", "2020-02", 4.0, 5.0, 25.0)],
        "dataset_id long, metric string, previous_period string, current_period string, previous_value double, current_value double, percentage_change double",
    )
    relation = spark.createDataFrame([(1, "2020-02", 20.0, 21.0, 3.0, "costs_faster")], "dataset_id long, period string, revenue_change double, cost_change double, profit_change double, relation string")
    asked = spark.createDataFrame([
        (1, 1, "revenue", "cost", "which of them grew faster"), (2, 1, "revenue", "cost", "compare both"), (3, 2, "revenue", "cost", "compare both"),
        (4, 1, "profit", None, "compare it"), (5, 2, "profit", None, "compare it"),
    ], "question_id long, dataset_id long, metric string, secondary_metric string, normalized_text string")
    found = [(r.question_id, r.position, r.metric, r.value, r.percentage, r.relation) for r in changes.comparisons(asked, totals, moves, relation).collect()]
    by_relation = [(i + 1, m, None, p, "costs_faster") for i, (m, p) in enumerate((("revenue", 20.0), ("cost", 21.0), ("profit", 3.0)))]
    assert sorted(found, key=str) == sorted([
        *((1, *f) for f in by_relation), (2, 1, "revenue", 90.0, None, None), (2, 2, "cost", 60.0, None, None),
        (3, 1, "revenue", 5.0, 25.0, None), *((4, *f) for f in by_relation), (5, 1, None, None, None, None),
    ], key=str)
    causes = changes.diagnostics(asked.where("question_id in (1, 5)"), totals, moves, relation).collect()
    assert sorted((r.question_id, r.metric, r.previous_value, r.relation, r.limitation) for r in causes) == [
        (1, "cost", 10.0, "costs_faster", "external_cause_unknown"), (1, "revenue", 10.0, "costs_faster", "external_cause_unknown"),
        (5, "revenue", 4.0, None, "external_cause_unknown"),
    ]
