"""Physical plans: no Python evaluation, no cartesian products, pruned and filtered scans."""

from __future__ import annotations

import pytest

from dialtone.operators.table_checks import orphan_fact_rows
from dialtone.plans import churn, endpoints, transcripts

QUERIES = [
    churn.customer_360, churn.high_risk_customers, churn.latest_usage, churn.customer_support_summary,
    churn.churn_rate_by_plan, churn.network_quality_by_state, churn.customer_network_summary,
    churn.monthly_usage_totals, churn.orphan_fact_rows, churn.table_counts, churn.churn_reason_breakdown,
    churn.approx_latency_percentiles_by_state, transcripts.job_outcomes, transcripts.new_raw_transcriptions,
    transcripts.files_to_retry, transcripts.job_manifest, transcripts.call_summary,
    transcripts.transcript_words, transcripts.extract_transcript, endpoints.policy_summary_by_workspace,
    transcripts.speaker_overlap_seconds, churn.gap_free_row_numbers, churn.churn_by_registration_cohort,
]

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_plan_stays_in_the_jvm_without_cross_joins(spark, sf0001, query):
    plan = _plan(query(spark, sf0001))
    for node in FORBIDDEN:
        assert node not in plan, node


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_single_partition_exchanges_only_carry_aggregates(spark, sf0001, query):
    lines = [ln.strip().lstrip("+-: ") for ln in _plan(query(spark, sf0001)).splitlines()]
    for i, ln in enumerate(lines):
        if ln.startswith("Exchange SinglePartition"):
            assert lines[i + 1].startswith("HashAggregate"), lines[i + 1][:120]


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(churn.customer_support_summary(spark, sf0001))
    assert "ticket_type" not in plan and "created_date" not in plan
    plan = _plan(churn.table_counts(spark, sf0001))
    assert "ReadSchema: struct<>" in plan


def test_filters_reach_the_scan(spark, sf0001):
    plan = _plan(transcripts.call_summary(spark, sf0001))
    assert "PushedFilters: [IsNotNull(transcription_timestamp)]" in plan
    plan = _plan(transcripts.job_outcomes(spark, sf0001))
    assert "PushedFilters: [In(status, [COMPLETED,FAILED])" in plan or "In(status" in plan


def test_skewed_network_rows_are_reduced_before_the_join(spark, sf0001):
    plan = _plan(churn.network_quality_by_state(spark, sf0001))
    join_at = min(i for i in (plan.find("BroadcastHashJoin"), plan.find("SortMergeJoin")) if i >= 0)
    # The partial aggregate over the measurements sits below (after, in the text) the join.
    assert plan.find("HashAggregate", join_at) > join_at


def test_numbering_gathers_only_partition_counts(spark, sf0001):
    lines = [ln.strip().lstrip("+-: ") for ln in _plan(churn.gap_free_row_numbers(spark, sf0001)).splitlines()]
    gathered = [lines[i + 1] for i, ln in enumerate(lines) if ln.startswith("Exchange SinglePartition")]
    assert gathered and all(g.startswith("HashAggregate(keys=[_part") for g in gathered)


def test_orphan_rows_are_counted_before_the_shuffle(spark):
    customers = spark.createDataFrame([("a",), ("a",), (None,)], "customer_id string")
    rows = spark.createDataFrame([("a",), ("A",), ("A",), (None,), (None,), ("b",)], "customer_id string")
    orphans = orphan_fact_rows(customers, {"x": rows, "y": rows.limit(2)})
    assert sorted(map(tuple, orphans.collect()), key=str) == [("x", "A", 2), ("x", "b", 1), ("x", None, 2), ("y", "A", 1)]
    plan = orphans._jdf.queryExecution().sparkPlan().toString()
    assert "Join" not in plan and "partial_count" in plan
