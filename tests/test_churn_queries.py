"""Churn-side queries against their reference SQL, on the sf0.01 and odd data sets."""

from __future__ import annotations

import pytest

from dialtone.operators import churn_reports as cr
from dialtone.operators import table_checks as tc
from dialtone.operators import usage_reports as ur
from dialtone.plans import churn
from tests.oracle import assert_same, duck

CASES = [
    (churn.churn_risk_score, cr.CHURN_RISK_SCORE_SQL, False),
    (churn.customer_360, cr.CUSTOMER_360_SQL, False),
    (churn.customer_support_summary, cr.CUSTOMER_SUPPORT_SUMMARY_SQL, False),
    (churn.latest_usage, cr.LATEST_USAGE_SQL, False),
    (churn.high_risk_customers, cr.HIGH_RISK_CUSTOMERS_SQL, True),
    (churn.churn_stats, cr.CHURN_STATS_SQL, False),
    (churn.churn_rate_by_plan, cr.CHURN_RATE_BY_PLAN_SQL, False),
    (churn.churn_rate_by_contract, cr.CHURN_RATE_BY_CONTRACT_SQL, False),
    (churn.churn_rate_by_state, cr.CHURN_RATE_BY_STATE_SQL, False),
    (churn.churn_rate_by_tenure_band, cr.CHURN_RATE_BY_TENURE_BAND_SQL, False),
    (churn.churn_by_registration_cohort, cr.CHURN_BY_REGISTRATION_COHORT_SQL, False),
    (churn.ticket_escalation_by_risk, cr.TICKET_ESCALATION_BY_RISK_SQL, False),
    (churn.churn_reason_breakdown, cr.CHURN_REASON_BREAKDOWN_SQL, False),
    (churn.table_counts, tc.TABLE_COUNTS_SQL, False),
    (churn.validate_churn_tables, tc.VALIDATE_CHURN_TABLES_SQL, False),
    (churn.orphan_fact_rows, tc.ORPHAN_FACT_ROWS_SQL, False),
    (churn.dedupe_usage_data, tc.DEDUPE_USAGE_DATA_SQL, False),
    (churn.customer_network_summary, ur.CUSTOMER_NETWORK_SUMMARY_SQL, False),
    (churn.monthly_usage_totals, ur.MONTHLY_USAGE_TOTALS_SQL, False),
    (churn.ticket_resolution_stats, ur.TICKET_RESOLUTION_STATS_SQL, False),
    (churn.network_quality_by_state, ur.NETWORK_QUALITY_BY_STATE_SQL, False),
    (churn.churn_feature_table, ur.CHURN_FEATURE_TABLE_SQL, False),
    (churn.gap_free_row_numbers, churn.GAP_FREE_ROW_NUMBERS_SQL, False),
]


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference_sql(spark, request, dataset, query, sql, ordered):
    data_dir = request.getfixturevalue(dataset)
    df = query(spark, data_dir)
    assert_same(df, duck(data_dir), sql, ordered=ordered)
