"""Insight jobs against reference SQL, on regular and odd tables."""

from __future__ import annotations

import pytest

from salescope.plans import insights as jobs
from tests.frames import assert_same, duck

CASES = [
    ("trend_classification", jobs.TREND_CLASSIFICATION_SQL),
    ("mad_anomalies", jobs.MAD_ANOMALIES_SQL),
    ("latest_period_comparison", jobs.LATEST_PERIOD_COMPARISON_SQL),
    ("dimension_leaders", jobs.DIMENSION_LEADERS_SQL),
    ("leader_contribution", jobs.LEADER_CONTRIBUTION_SQL),
    ("revenue_cost_profit_relation", jobs.REVENUE_COST_PROFIT_RELATION_SQL),
    ("seasonal_anomalies", jobs.SEASONAL_ANOMALIES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_insight_matches_reference_sql(spark, request, name, sql, scale):
    root = request.getfixturevalue(scale)
    assert_same(getattr(jobs, name)(spark, root), duck(root, sql), rel=1e-6)
