"""Usage, network and ticket reports, the modelling feature table and approximate summaries.

Skew: the enterprise account holds about a tenth of all network rows. Every
aggregate here is decomposable (count, sum, min, max, or a mergeable sketch),
so Spark's partial aggregation collapses the hot key to one row per map
task before the shuffle, and no single reducer receives its raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialtone.operators.churn_reports import exact_mean, pct_half_up
from dialtone.operators.skew import salted_join


def customer_network_summary(network: DataFrame) -> DataFrame:
    """Per customer: first and last measurement date, count, means and weakest signal."""
    return network.groupBy("customer_id").agg(
        F.min("measurement_date").alias("first_date"),
        F.max("measurement_date").alias("last_date"),
        F.count(F.lit(1)).alias("n_measurements"),
        exact_mean("avg_download_speed_mbps").alias("avg_download_speed_mbps"),
        exact_mean("latency_ms").alias("avg_latency_ms"),
        exact_mean("call_drop_rate").alias("avg_call_drop_rate"),
        F.min("signal_strength").alias("min_signal_strength"),
    )


def monthly_usage_totals(usage: DataFrame) -> DataFrame:
    """Per usage month over distinct usage rows: active customers and totals.

    Re-delivered rows are removed first with a distinct; the per-month
    distinct customer count then runs on the de-duplicated rows.
    """
    clean = usage.distinct()
    return clean.groupBy("usage_month").agg(
        F.count_distinct("customer_id").alias("n_customers"),
        F.sum(F.col("voice_minutes").cast("bigint")).alias("total_voice_minutes"),
        F.sum(F.col("sms_count").cast("bigint")).alias("total_sms"),
        F.sum("data_usage_gb").cast("decimal(20,2)").alias("total_data_usage_gb"),
        F.sum("roaming_charges").cast("decimal(20,2)").alias("total_roaming_charges"),
        F.sum("overage_charges").cast("decimal(20,2)").alias("total_overage_charges"),
    )


def ticket_resolution_stats(tickets: DataFrame) -> DataFrame:
    """Per (ticket type, priority): counts, resolution, rating and escalation rate."""
    return (
        tickets.groupBy("ticket_type", "priority")
        .agg(
            F.count(F.lit(1)).alias("n_tickets"),
            F.count("resolution_time_days").alias("n_with_resolution"),
            F.avg(F.col("resolution_time_days").cast("double")).alias("avg_resolution_days"),
            F.avg(F.col("satisfaction_score").cast("double")).alias("avg_satisfaction"),
            F.count_if(F.col("escalated")).alias("n_escalated"),
        )
        .select(
            "ticket_type",
            "priority",
            "n_tickets",
            "n_with_resolution",
            "avg_resolution_days",
            "avg_satisfaction",
            pct_half_up("n_escalated", "n_tickets").alias("escalation_rate_pct"),
        )
    )


def network_quality_by_state(network: DataFrame, customers: DataFrame) -> DataFrame:
    """Per (customer state, measurement month): count and exact means.

    Measurements are first reduced to partial sums per (customer, month),
    which shrinks the hot enterprise account to a few rows per month, and
    only then joined with the customers' states and re-aggregated. The join
    therefore never sees the skewed raw rows.
    """
    partial = (
        network.groupBy("customer_id", F.date_format("measurement_date", "yyyy-MM").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("avg_download_speed_mbps").alias("dl_sum"),
            F.count("avg_download_speed_mbps").alias("dl_n"),
            F.sum("latency_ms").alias("lat_sum"),
            F.count("latency_ms").alias("lat_n"),
        )
    )
    states = customers.select("customer_id", "state")
    joined = partial.join(states, "customer_id", "inner")

    def mean(s: str, n: str):
        return F.round(
            F.try_divide(F.sum(s).cast("decimal(20,2)"), F.sum(n).cast("decimal(20,0)")), 6
        ).cast("decimal(14,6)")

    return joined.groupBy("state", "month").agg(
        F.sum("n").alias("n_measurements"),
        mean("dl_sum", "dl_n").alias("avg_download_speed_mbps"),
        mean("lat_sum", "lat_n").alias("avg_latency_ms"),
    )


def churn_feature_table(
    labels: DataFrame,
    accounts: DataFrame,
    usage: DataFrame,
    tickets: DataFrame,
    network: DataFrame,
) -> DataFrame:
    """One modelling row per label: plan fields, usage, ticket and network means, and the label.

    Each fact table is aggregated per customer before joining, so every join
    is between per-customer frames and no fact row is duplicated by a join.
    """
    acc = accounts.select(
        "account_id",
        "plan_type",
        "contract_type",
        "monthly_charge",
        "tenure_months",
        "autopay_enabled",
        "num_lines",
    )
    use = usage.groupBy("customer_id").agg(
        F.avg(F.col("voice_minutes").cast("double")).alias("avg_voice_minutes"),
        F.avg(F.col("data_usage_gb").cast("double")).alias("avg_data_usage_gb"),
    )
    tix = tickets.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_tickets"),
        F.count_if(F.col("escalated")).alias("n_escalated"),
        F.avg(F.col("satisfaction_score").cast("double")).alias("avg_satisfaction"),
    )
    net = network.groupBy("customer_id").agg(
        F.avg(F.col("latency_ms").cast("double")).alias("avg_latency_ms"),
        F.avg(F.col("call_drop_rate").cast("double")).alias("avg_call_drop_rate"),
    )
    return (
        labels.select("customer_id", "account_id", "churned")
        .join(acc, "account_id", "left")
        .join(use, "customer_id", "left")
        .join(tix, "customer_id", "left")
        .join(net, "customer_id", "left")
        .select(
            "customer_id",
            "churned",
            "plan_type",
            "contract_type",
            "monthly_charge",
            "tenure_months",
            "autopay_enabled",
            "num_lines",
            "avg_voice_minutes",
            "avg_data_usage_gb",
            F.coalesce("n_tickets", F.lit(0)).cast("bigint").alias("n_tickets"),
            F.coalesce("n_escalated", F.lit(0)).cast("bigint").alias("n_escalated"),
            "avg_satisfaction",
            "avg_latency_ms",
            "avg_call_drop_rate",
        )
    )


def billing_payment_stats(payments: DataFrame) -> DataFrame:
    """Per payment method and payment month: payments, failure and late rates, mean days late.

    Rates are percentages of the group's payments, rounded half up to 2
    places from the exact ratio; ``avg_days_late`` averages late payments
    only (NULL when none was late).
    """
    grouped = payments.groupBy(
        "payment_method", F.date_format("payment_date", "yyyy-MM").alias("payment_month")
    ).agg(
        F.count(F.lit(1)).alias("n_payments"),
        F.count_if(F.col("payment_status") == "Failed").alias("n_failed"),
        F.count_if(F.col("late_payment")).alias("n_late"),
        F.avg(F.when(F.col("late_payment"), F.col("days_late").cast("double"))).alias("avg_days_late"),
        F.sum("amount").cast("decimal(20,2)").alias("total_amount"),
    )
    return grouped.select(
        "payment_method",
        "payment_month",
        "n_payments",
        pct_half_up("n_failed", "n_payments").alias("failed_pct"),
        pct_half_up("n_late", "n_payments").alias("late_pct"),
        "avg_days_late",
        "total_amount",
    )


def billing_payment_stats_sql(payments_sql: str) -> str:
    """Reference SQL (DuckDB) for ``billing_payment_stats`` over the rows of ``payments_sql``."""
    return f"""
WITH p AS ({payments_sql}),
g AS (SELECT payment_method, strftime(payment_date, '%Y-%m') AS payment_month, COUNT(*) AS n_payments,
        COUNT(*) FILTER (WHERE payment_status = 'Failed') AS n_failed,
        COUNT(*) FILTER (WHERE late_payment) AS n_late,
        AVG(CASE WHEN late_payment THEN CAST(days_late AS DOUBLE) END) AS avg_days_late,
        CAST(SUM(amount) AS DECIMAL(20,2)) AS total_amount
      FROM p GROUP BY ALL)
SELECT payment_method, payment_month, n_payments,
  CAST((20000 * n_failed + n_payments) // (2 * n_payments) AS DOUBLE) / 100 AS failed_pct,
  CAST((20000 * n_late + n_payments) // (2 * n_payments) AS DOUBLE) / 100 AS late_pct,
  avg_days_late, total_amount
FROM g
"""


def approx_usage_quantiles(usage: DataFrame, accounts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per plan type: exact row count and approximate median and 90th percentile of data usage.

    ``percentile_approx`` keeps a mergeable quantile sketch per group with
    rank error about ``1 / accuracy`` of the count, so it never gathers a
    plan's values in one place.
    """
    joined = salted_join(
        usage.filter(F.col("data_usage_gb").isNotNull()).select("customer_id", "data_usage_gb"),
        accounts.select("customer_id", "plan_type"),
        "customer_id",
    )
    value = F.col("data_usage_gb").cast("double")
    return joined.groupBy("plan_type").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.percentile_approx(value, 0.5, accuracy).alias("p50_data_gb"),
        F.percentile_approx(value, 0.9, accuracy).alias("p90_data_gb"),
    )


def approx_latency_percentiles_by_state(
    network: DataFrame, customers: DataFrame, accuracy: int = 10000
) -> DataFrame:
    """Per customer state: exact count and approximate 50th and 95th percentile latency.

    The join with customers' states is salted for hot customers (see
    ``dialtone.operators.skew``), so the enterprise account's rows are spread
    over many tasks, and the quantile sketches merge partially before the
    final shuffle.
    """
    joined = salted_join(
        network.filter(F.col("latency_ms").isNotNull()).select("customer_id", "latency_ms"),
        customers.select("customer_id", "state"),
        "customer_id",
    )
    value = F.col("latency_ms").cast("double")
    return joined.groupBy("state").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.percentile_approx(value, 0.5, accuracy).alias("p50_latency_ms"),
        F.percentile_approx(value, 0.95, accuracy).alias("p95_latency_ms"),
    )


def approx_monthly_active_customers(usage: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per usage month: HyperLogLog++ estimate of distinct customers (relative error ``rsd``)."""
    return usage.groupBy("usage_month").agg(
        F.approx_count_distinct("customer_id", rsd).alias("active_customers")
    )


def _mean6_sql(col: str, table_alias: str = "") -> str:
    """DuckDB expression: exact mean of a scale-2 decimal rounded half up to 6 places."""
    c = f"{table_alias}{col}"
    s = f"SUM(CAST({c} * 100 AS HUGEINT))"
    n = f"COUNT({c})"
    return (
        f"CASE WHEN {n} > 0 THEN CAST(CAST(sign({s}) * ((2 * abs({s}) * 10000 + {n}) // (2 * {n}))"
        f" AS DECIMAL(20,0)) * 0.000001 AS DECIMAL(14,6)) END"
    )


CUSTOMER_NETWORK_SUMMARY_SQL = f"""
SELECT customer_id, MIN(measurement_date) AS first_date, MAX(measurement_date) AS last_date,
  COUNT(*) AS n_measurements,
  {_mean6_sql("avg_download_speed_mbps")} AS avg_download_speed_mbps,
  {_mean6_sql("latency_ms")} AS avg_latency_ms,
  {_mean6_sql("call_drop_rate")} AS avg_call_drop_rate,
  MIN(signal_strength) AS min_signal_strength
FROM network_quality GROUP BY customer_id
"""

MONTHLY_USAGE_TOTALS_SQL = """
SELECT usage_month, COUNT(DISTINCT customer_id) AS n_customers,
  CAST(SUM(voice_minutes) AS BIGINT) AS total_voice_minutes, CAST(SUM(sms_count) AS BIGINT) AS total_sms,
  CAST(SUM(data_usage_gb) AS DECIMAL(20,2)) AS total_data_usage_gb,
  CAST(SUM(roaming_charges) AS DECIMAL(20,2)) AS total_roaming_charges,
  CAST(SUM(overage_charges) AS DECIMAL(20,2)) AS total_overage_charges
FROM (SELECT DISTINCT * FROM usage_data) GROUP BY usage_month
"""

TICKET_RESOLUTION_STATS_SQL = """
SELECT ticket_type, priority, COUNT(*) AS n_tickets, COUNT(resolution_time_days) AS n_with_resolution,
  AVG(CAST(resolution_time_days AS DOUBLE)) AS avg_resolution_days,
  AVG(CAST(satisfaction_score AS DOUBLE)) AS avg_satisfaction,
  CAST((20000 * COUNT(*) FILTER (WHERE escalated) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 AS escalation_rate_pct
FROM support_tickets GROUP BY ticket_type, priority
"""

NETWORK_QUALITY_BY_STATE_SQL = f"""
SELECT c.state, strftime(n.measurement_date, '%Y-%m') AS month, COUNT(*) AS n_measurements,
  {_mean6_sql("avg_download_speed_mbps", "n.")} AS avg_download_speed_mbps,
  {_mean6_sql("latency_ms", "n.")} AS avg_latency_ms
FROM network_quality n JOIN customers c ON n.customer_id = c.customer_id
GROUP BY c.state, strftime(n.measurement_date, '%Y-%m')
"""

CHURN_FEATURE_TABLE_SQL = """
WITH u AS (SELECT customer_id, AVG(CAST(voice_minutes AS DOUBLE)) AS avg_voice_minutes,
             AVG(CAST(data_usage_gb AS DOUBLE)) AS avg_data_usage_gb FROM usage_data GROUP BY customer_id),
t AS (SELECT customer_id, COUNT(*) AS n_tickets, COUNT(*) FILTER (WHERE escalated) AS n_escalated,
             AVG(CAST(satisfaction_score AS DOUBLE)) AS avg_satisfaction FROM support_tickets GROUP BY customer_id),
n AS (SELECT customer_id, AVG(CAST(latency_ms AS DOUBLE)) AS avg_latency_ms,
             AVG(CAST(call_drop_rate AS DOUBLE)) AS avg_call_drop_rate FROM network_quality GROUP BY customer_id)
SELECT l.customer_id, l.churned, a.plan_type, a.contract_type, a.monthly_charge, a.tenure_months,
  a.autopay_enabled, a.num_lines, u.avg_voice_minutes, u.avg_data_usage_gb,
  COALESCE(t.n_tickets, 0) AS n_tickets, COALESCE(t.n_escalated, 0) AS n_escalated, t.avg_satisfaction,
  n.avg_latency_ms, n.avg_call_drop_rate
FROM churn_labels l
LEFT JOIN accounts a ON a.account_id = l.account_id
LEFT JOIN u ON u.customer_id = l.customer_id
LEFT JOIN t ON t.customer_id = l.customer_id
LEFT JOIN n ON n.customer_id = l.customer_id
"""
