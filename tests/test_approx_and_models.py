"""Approximate summaries against exact ranks and counts; the churn model and segments."""

from __future__ import annotations

from pyspark.sql import functions as F
from dialtone.plans import churn
from dialtone.sources.tables import read_table


def _rank_ok(values_df, group, value_col, approx_rows, q_cols):
    """Each approximate quantile is a value whose rank is within 1% of the exact rank."""
    for row in approx_rows:
        vals = values_df.filter(F.col(group) == row[group]).select(F.col(value_col).cast("double").alias("v"))
        n = vals.count()
        assert n == row["n_rows"]
        for col, q in q_cols.items():
            v = row[col]
            below = vals.filter(F.col("v") < v).count()
            at_or_below = vals.filter(F.col("v") <= v).count()
            target = q * n
            assert below - 0.01 * n <= target <= at_or_below + 0.01 * n, (row[group], col)


def test_approx_usage_quantiles(spark, sf001):
    got = churn.approx_usage_quantiles(spark, sf001).collect()
    joined = read_table(spark, sf001, "usage_data").filter("data_usage_gb IS NOT NULL").join(
        read_table(spark, sf001, "accounts").select("customer_id", "plan_type"), "customer_id")
    _rank_ok(joined, "plan_type", "data_usage_gb", got, {"p50_data_gb": 0.5, "p90_data_gb": 0.9})


def test_approx_latency_percentiles(spark, odd):
    got = churn.approx_latency_percentiles_by_state(spark, odd).collect()
    joined = read_table(spark, odd, "network_quality").filter("latency_ms IS NOT NULL").join(
        read_table(spark, odd, "customers").select("customer_id", "state"), "customer_id")
    _rank_ok(joined, "state", "latency_ms", got, {"p50_latency_ms": 0.5, "p95_latency_ms": 0.95})


def test_approx_monthly_active_customers(spark, sf001):
    got = {r.usage_month: r.active_customers for r in churn.approx_monthly_active_customers(spark, sf001).collect()}
    exact = {r.usage_month: r.n for r in read_table(spark, sf001, "usage_data").groupBy("usage_month").agg(
        F.count_distinct("customer_id").alias("n")).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)
