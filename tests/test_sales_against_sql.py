"""Sales, aggregate, time-series and quality jobs against reference SQL.

Each job runs on Spark over the test tables and must return the same rows as
the DuckDB statement kept beside it, on a regular scale and on the small
table set with nulls, repeats and repeated keys.
"""

from __future__ import annotations

import pytest

from salescope.plans import sales as jobs
from tests.frames import assert_same, duck

CASES = [
    ("kpi_totals", jobs.KPI_TOTALS_SQL, None),
    ("filtered_kpis", jobs.FILTERED_KPIS_SQL, None),
    ("filter_rows", jobs.FILTER_ROWS_SQL, None),
    ("filtered_row_count", jobs.FILTERED_ROW_COUNT_SQL, None),
    ("scalar_aggregates", jobs.SCALAR_AGGREGATES_SQL, None),
    ("grouped_aggregates", jobs.GROUPED_AGGREGATES_SQL, None),
    ("multi_groupby", jobs.MULTI_GROUPBY_SQL, None),
    ("pct_share", jobs.PCT_SHARE_SQL, None),
    ("pivot_table", jobs.PIVOT_TABLE_SQL, None),
    ("ranked_group", jobs.RANKED_GROUP_SQL, ["rank"]),
    ("top_n_rows", jobs.TOP_N_ROWS_SQL, ["position"]),
    ("bottom_n_rows", jobs.BOTTOM_N_ROWS_SQL, ["position"]),
    ("sort_rows", jobs.SORT_ROWS_SQL, ["position"]),
    ("top_n_groups", jobs.TOP_N_GROUPS_SQL, None),
    ("date_group", jobs.DATE_GROUP_SQL, None),
    ("sales_time_series", jobs.SALES_TIME_SERIES_SQL, None),
    ("growth_rate", jobs.GROWTH_RATE_SQL, None),
    ("cumulative_series", jobs.CUMULATIVE_SERIES_SQL, None),
    ("pct_change", jobs.PCT_CHANGE_SQL, None),
    ("grouped_kpis", jobs.GROUPED_KPIS_SQL, None),
    ("missing_analysis", jobs.MISSING_ANALYSIS_SQL, None),
    ("duplicate_analysis", jobs.DUPLICATE_ANALYSIS_SQL, None),
    ("outlier_summary", jobs.OUTLIER_SUMMARY_SQL, None),
    ("correlation", jobs.CORRELATION_SQL, None),
    ("date_field_stats", jobs.DATE_FIELD_STATS_SQL, None),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, name, sql, key, scale):
    root = request.getfixturevalue(scale)
    got = getattr(jobs, name)(spark, root)
    assert_same(got, duck(root, sql), rel=1e-7, key=key)
