"""Churn report views: customer 360, risk lists, support and usage summaries, churn rates.

All joins here are equi-joins on ``customer_id``. Spark plans them as
sort-merge joins that shuffle each side once by ``customer_id`` (or
broadcasts a side whose measured size is under the broadcast threshold),
and both joins of the 360 view share that partitioning, so the second join
adds no shuffle. Aggregations are partial on the map side before the
shuffle, so the enterprise account's many rows collapse to one partial row
per task before they move.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialtone.functions.scoring import churn_score

CUSTOMER_360_COLUMNS = [
    "customer_id",
    "account_id",
    "first_name",
    "last_name",
    "age",
    "gender",
    "state",
    "city",
    "credit_score",
    "plan_type",
    "monthly_charge",
    "contract_type",
    "tenure_months",
    "autopay_enabled",
    "churned",
    "churn_probability_score",
    "churn_reason",
]


def pct_half_up(numerator: Column | str, denominator: Column | str, places: int = 2) -> Column:
    """``100 * numerator / denominator`` rounded half up from the exact ratio, as a double.

    Computed in decimal arithmetic so the rounding sees the exact quotient,
    then converted to double. NULL when the denominator is 0 or NULL.
    """
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(denominator) if isinstance(denominator, str) else denominator
    ratio = F.try_divide(num.cast("decimal(20,0)") * F.lit(100), den.cast("decimal(20,0)"))
    return F.round(ratio, places).cast("double")


def churn_risk_score(accounts: DataFrame) -> DataFrame:
    """Each account's rule-based risk score (0 to 85 in steps of 5)."""
    return accounts.select(
        "account_id",
        "customer_id",
        churn_score().alias("churn_probability_score"),
    )


def customer_accounts(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Inner join of customers with their accounts: the scoring inputs."""
    return customers.join(accounts, "customer_id", "inner")


def customer_360(customers: DataFrame, accounts: DataFrame, labels: DataFrame) -> DataFrame:
    """One wide row per (customer, account, label) triple joined on ``customer_id``.

    The score is computed from the joined account row. Customers without an
    account or a label give no row; a two-account customer gives two.
    """
    acc = accounts.select(
        "customer_id",
        "account_id",
        "plan_type",
        "monthly_charge",
        "contract_type",
        "tenure_months",
        "autopay_enabled",
    )
    lab = labels.select("customer_id", "churned", "churn_reason")
    joined = customer_accounts(customers, acc).join(lab, "customer_id", "inner")
    return joined.select(
        *[
            churn_score().alias(c) if c == "churn_probability_score" else F.col(c)
            for c in CUSTOMER_360_COLUMNS
        ]
    )


def customer_support_summary(tickets: DataFrame) -> DataFrame:
    """Per customer with tickets: counts by status and escalation, mean rating and resolution days."""
    return tickets.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_tickets"),
        F.avg(F.col("satisfaction_score").cast("double")).alias("avg_satisfaction"),
        F.count_if(F.col("status") == "Open").alias("open_tickets"),
        F.count_if(F.col("status") == "Closed").alias("closed_tickets"),
        F.avg(F.col("resolution_time_days").cast("double")).alias("avg_resolution_days"),
        F.count_if(F.col("escalated")).alias("escalated_tickets"),
    )


def exact_mean(col: str, places: int = 6) -> Column:
    """Exact mean of the non-NULL decimals of ``col``, rounded half up, NULL when none."""
    mean = F.try_divide(F.sum(col), F.count(col).cast("decimal(20,0)"))
    return F.round(mean, places).cast(f"decimal(14,{places})")


def latest_usage(usage: DataFrame) -> DataFrame:
    """Per customer: greatest usage month and means over every usage row.

    The means cover all months, not only the latest one.
    """
    return usage.groupBy("customer_id").agg(
        F.max("usage_month").alias("latest_month"),
        F.avg(F.col("voice_minutes").cast("double")).alias("avg_voice_minutes"),
        F.avg(F.col("sms_count").cast("double")).alias("avg_sms_count"),
        exact_mean("data_usage_gb").alias("avg_data_usage_gb"),
        exact_mean("roaming_charges").alias("avg_roaming_charges"),
        exact_mean("overage_charges").alias("avg_overage_charges"),
    )


def high_risk_customers(
    c360: DataFrame, support: DataFrame, threshold: int = 60
) -> DataFrame:
    """Not-yet-churned rows scoring strictly above ``threshold``, with their ticket summary.

    Customers without tickets keep NULL ticket columns (not 0). Unsorted;
    apply ``order_by_risk`` last.
    """
    risky = c360.filter((F.col("churned") == 0) & (F.col("churn_probability_score") > threshold))
    summary = support.select("customer_id", "total_tickets", "avg_satisfaction")
    return risky.join(summary, "customer_id", "left").select(
        "customer_id",
        "account_id",
        "first_name",
        "last_name",
        "plan_type",
        "monthly_charge",
        "tenure_months",
        "churn_probability_score",
        "total_tickets",
        "avg_satisfaction",
    )


def order_by_risk(high_risk: DataFrame) -> DataFrame:
    """Highest score first; customer and account ids break ties."""
    return high_risk.orderBy(
        F.col("churn_probability_score").desc(), F.col("customer_id"), F.col("account_id")
    )


def churn_stats(frame: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Total, churned and active counts and the churn percentage, overall or per ``by``."""
    aggs = [
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("churned") == 1).alias("churned"),
    ]
    grouped = frame.groupBy(*by).agg(*aggs) if by else frame.agg(*aggs)
    return grouped.select(
        *by,
        "total",
        "churned",
        (F.col("total") - F.col("churned")).alias("active"),
        pct_half_up("churned", "total").alias("churn_rate"),
    )


def tenure_band(tenure: Column | str = "tenure_months") -> Column:
    """The risk rule's tenure bands: ``under 6``, ``6-11``, ``12-36``, ``over 36`` (NULL stays NULL)."""
    t = F.col(tenure) if isinstance(tenure, str) else tenure
    return (
        F.when(t < 6, F.lit("under 6"))
        .when(t < 12, F.lit("6-11"))
        .when(t <= 36, F.lit("12-36"))
        .when(t > 36, F.lit("over 36"))
    )


def churn_rate_by_tenure_band(c360: DataFrame) -> DataFrame:
    """Churn totals and percentage per tenure band of the customer 360 rows."""
    return churn_stats(c360.withColumn("tenure_band", tenure_band()), by=["tenure_band"])


def churn_by_registration_cohort(customers: DataFrame, labels: DataFrame) -> DataFrame:
    """Per registration month: labelled customers, churners, active and churn percentage.

    Labels join their customer on ``customer_id``; labels of unknown
    customers drop out, and a customer without a registration date forms
    the NULL cohort.
    """
    cohorts = customers.select(
        "customer_id", F.date_format("registration_date", "yyyy-MM").alias("registration_month")
    )
    joined = labels.select("customer_id", "churned").join(cohorts, "customer_id", "inner")
    return churn_stats(joined, by=["registration_month"])


def risk_band(score: Column | str = "churn_probability_score") -> Column:
    """Bands of the 0-85 risk score: ``low`` (< 30), ``medium`` (30-60), ``high`` (> 60)."""
    s = F.col(score) if isinstance(score, str) else score
    return F.when(s < 30, F.lit("low")).when(s <= 60, F.lit("medium")).when(s > 60, F.lit("high"))


def ticket_escalation_by_risk(accounts: DataFrame, tickets: DataFrame) -> DataFrame:
    """Per risk band of the account: accounts, tickets, escalation rate and mean rating.

    Tickets are reduced to one row per customer first, so a customer with
    very many tickets costs one row in the join. A customer with two
    accounts counts its tickets under each account, as in the 360 view.
    """
    per_customer = tickets.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_tickets"),
        F.count_if(F.col("escalated")).alias("_escalated"),
        F.sum("satisfaction_score").alias("_rating_sum"),
        F.count("satisfaction_score").alias("_rating_n"),
    )
    scored = churn_risk_score(accounts).withColumn("risk_band", risk_band())
    joined = scored.join(per_customer, "customer_id", "left")
    banded = joined.groupBy("risk_band").agg(
        F.count(F.lit(1)).alias("n_accounts"),
        F.coalesce(F.sum("_tickets"), F.lit(0)).alias("n_tickets"),
        F.coalesce(F.sum("_escalated"), F.lit(0)).alias("n_escalated"),
        F.sum("_rating_sum").alias("_rs"),
        F.sum("_rating_n").alias("_rn"),
    )
    return banded.select(
        "risk_band",
        "n_accounts",
        F.col("n_tickets").cast("bigint").alias("n_tickets"),
        pct_half_up("n_escalated", "n_tickets").alias("escalation_rate_pct"),
        F.try_divide(F.col("_rs").cast("double"), F.col("_rn").cast("double")).alias("avg_satisfaction"),
    )


def churn_reason_breakdown(labels: DataFrame) -> DataFrame:
    """Churners per stated reason (NULL reasons form their own row) and their share."""
    per_reason = (
        labels.filter(F.col("churned") == 1)
        .groupBy("churn_reason")
        .agg(F.count(F.lit(1)).alias("churned_customers"))
    )
    # One row per distinct reason: a small frame, so the unpartitioned total is cheap.
    total = F.sum("churned_customers").over(Window.partitionBy(F.lit(0)))
    return per_reason.select(
        "churn_reason",
        "churned_customers",
        pct_half_up(F.col("churned_customers"), total).alias("share_pct"),
    )


# Reference SQL (DuckDB) for the queries above, over views named like the tables.
# Percentages round half up from exact integer arithmetic; decimal means are
# computed from exact sums so both engines round the same quotient.

CHURN_RISK_SCORE_SQL = """
SELECT account_id, customer_id,
  CAST(100 * LEAST(0.85, 0.15
    + CASE WHEN contract_type = 'Month-to-Month' THEN 0.25 WHEN contract_type = 'One Year' THEN 0.10 ELSE 0 END
    + CASE WHEN tenure_months < 6 THEN 0.25 WHEN tenure_months < 12 THEN 0.15 WHEN tenure_months > 36 THEN -0.15 ELSE 0 END
    + CASE WHEN monthly_charge > 100 THEN 0.15 ELSE 0 END
    + CASE WHEN NOT autopay_enabled THEN 0.10 ELSE 0 END) AS DECIMAL(10,2)) AS churn_probability_score
FROM accounts
"""

CUSTOMER_360_SQL = """
SELECT c.customer_id, a.account_id, c.first_name, c.last_name, c.age, c.gender, c.state, c.city,
  c.credit_score, a.plan_type, a.monthly_charge, a.contract_type, a.tenure_months, a.autopay_enabled,
  l.churned,
  CAST(100 * LEAST(0.85, 0.15
    + CASE WHEN a.contract_type = 'Month-to-Month' THEN 0.25 WHEN a.contract_type = 'One Year' THEN 0.10 ELSE 0 END
    + CASE WHEN a.tenure_months < 6 THEN 0.25 WHEN a.tenure_months < 12 THEN 0.15 WHEN a.tenure_months > 36 THEN -0.15 ELSE 0 END
    + CASE WHEN a.monthly_charge > 100 THEN 0.15 ELSE 0 END
    + CASE WHEN NOT a.autopay_enabled THEN 0.10 ELSE 0 END) AS DECIMAL(10,2)) AS churn_probability_score,
  l.churn_reason
FROM customers c
JOIN accounts a ON c.customer_id = a.customer_id
JOIN churn_labels l ON c.customer_id = l.customer_id
"""

CUSTOMER_SUPPORT_SUMMARY_SQL = """
SELECT customer_id,
  COUNT(*) AS total_tickets,
  AVG(CAST(satisfaction_score AS DOUBLE)) AS avg_satisfaction,
  COUNT(*) FILTER (WHERE status = 'Open') AS open_tickets,
  COUNT(*) FILTER (WHERE status = 'Closed') AS closed_tickets,
  AVG(CAST(resolution_time_days AS DOUBLE)) AS avg_resolution_days,
  COUNT(*) FILTER (WHERE escalated) AS escalated_tickets
FROM support_tickets
GROUP BY customer_id
"""

# Mean of cents S over C values, rounded half up to 6 places: floor((2*S*10^4 + C) / 2C) micro-units.
LATEST_USAGE_SQL = """
WITH s AS (
  SELECT customer_id, MAX(usage_month) AS latest_month,
    AVG(CAST(voice_minutes AS DOUBLE)) AS avg_voice_minutes,
    AVG(CAST(sms_count AS DOUBLE)) AS avg_sms_count,
    SUM(CAST(data_usage_gb * 100 AS HUGEINT)) AS d_s, COUNT(data_usage_gb) AS d_c,
    SUM(CAST(roaming_charges * 100 AS HUGEINT)) AS r_s, COUNT(roaming_charges) AS r_c,
    SUM(CAST(overage_charges * 100 AS HUGEINT)) AS o_s, COUNT(overage_charges) AS o_c
  FROM usage_data GROUP BY customer_id
)
SELECT customer_id, latest_month, avg_voice_minutes, avg_sms_count,
  CASE WHEN d_c > 0 THEN CAST(CAST(sign(d_s) * ((2 * abs(d_s) * 10000 + d_c) // (2 * d_c)) AS DECIMAL(20,0)) * 0.000001 AS DECIMAL(14,6)) END AS avg_data_usage_gb,
  CASE WHEN r_c > 0 THEN CAST(CAST(sign(r_s) * ((2 * abs(r_s) * 10000 + r_c) // (2 * r_c)) AS DECIMAL(20,0)) * 0.000001 AS DECIMAL(14,6)) END AS avg_roaming_charges,
  CASE WHEN o_c > 0 THEN CAST(CAST(sign(o_s) * ((2 * abs(o_s) * 10000 + o_c) // (2 * o_c)) AS DECIMAL(20,0)) * 0.000001 AS DECIMAL(14,6)) END AS avg_overage_charges
FROM s
"""

HIGH_RISK_CUSTOMERS_SQL = f"""
WITH c360 AS ({CUSTOMER_360_SQL}),
support AS (
  SELECT customer_id, COUNT(*) AS total_tickets, AVG(CAST(satisfaction_score AS DOUBLE)) AS avg_satisfaction
  FROM support_tickets GROUP BY customer_id
)
SELECT c.customer_id, c.account_id, c.first_name, c.last_name, c.plan_type, c.monthly_charge,
  c.tenure_months, c.churn_probability_score, s.total_tickets, s.avg_satisfaction
FROM c360 c LEFT JOIN support s ON c.customer_id = s.customer_id
WHERE c.churned = 0 AND c.churn_probability_score > 60
ORDER BY c.churn_probability_score DESC, c.customer_id, c.account_id
"""

CHURN_STATS_SQL = """
WITH t AS (SELECT COUNT(*) AS total, COUNT(*) FILTER (WHERE churned = 1) AS churned FROM churn_labels)
SELECT total, churned, total - churned AS active,
  CASE WHEN total > 0 THEN CAST((20000 * churned + total) // (2 * total) AS DOUBLE) / 100 END AS churn_rate
FROM t
"""


def churn_rate_by_sql(column: str) -> str:
    """Reference SQL for churn totals per ``column`` of the customer 360 rows."""
    return f"""
WITH c360 AS ({CUSTOMER_360_SQL}),
t AS (SELECT {column}, COUNT(*) AS total, COUNT(*) FILTER (WHERE churned = 1) AS churned
      FROM c360 GROUP BY {column})
SELECT {column}, total, churned, total - churned AS active,
  CAST((20000 * churned + total) // (2 * total) AS DOUBLE) / 100 AS churn_rate
FROM t
"""


CHURN_RATE_BY_PLAN_SQL = churn_rate_by_sql("plan_type")
CHURN_RATE_BY_CONTRACT_SQL = churn_rate_by_sql("contract_type")
CHURN_RATE_BY_STATE_SQL = churn_rate_by_sql("state")

CHURN_RATE_BY_TENURE_BAND_SQL = f"""
WITH c360 AS ({CUSTOMER_360_SQL}),
b AS (SELECT *, CASE WHEN tenure_months < 6 THEN 'under 6' WHEN tenure_months < 12 THEN '6-11'
                     WHEN tenure_months <= 36 THEN '12-36' WHEN tenure_months > 36 THEN 'over 36' END AS tenure_band
      FROM c360),
t AS (SELECT tenure_band, COUNT(*) AS total, COUNT(*) FILTER (WHERE churned = 1) AS churned FROM b GROUP BY tenure_band)
SELECT tenure_band, total, churned, total - churned AS active,
  CAST((20000 * churned + total) // (2 * total) AS DOUBLE) / 100 AS churn_rate
FROM t
"""

CHURN_BY_REGISTRATION_COHORT_SQL = """
WITH j AS (SELECT strftime(c.registration_date, '%Y-%m') AS registration_month, l.churned
           FROM churn_labels l JOIN customers c ON c.customer_id = l.customer_id),
t AS (SELECT registration_month, COUNT(*) AS total, COUNT(*) FILTER (WHERE churned = 1) AS churned
      FROM j GROUP BY registration_month)
SELECT registration_month, total, churned, total - churned AS active,
  CAST((20000 * churned + total) // (2 * total) AS DOUBLE) / 100 AS churn_rate
FROM t
"""

TICKET_ESCALATION_BY_RISK_SQL = f"""
WITH s AS ({CHURN_RISK_SCORE_SQL}),
b AS (SELECT *, CASE WHEN churn_probability_score < 30 THEN 'low' WHEN churn_probability_score <= 60 THEN 'medium'
                     WHEN churn_probability_score > 60 THEN 'high' END AS risk_band FROM s),
t AS (SELECT customer_id, COUNT(*) AS n, COUNT(*) FILTER (WHERE escalated) AS esc,
             SUM(satisfaction_score) AS rs, COUNT(satisfaction_score) AS rn FROM support_tickets GROUP BY customer_id),
g AS (SELECT risk_band, COUNT(*) AS n_accounts, coalesce(SUM(n), 0) AS n_tickets, coalesce(SUM(esc), 0) AS n_escalated,
             SUM(rs) AS rs, SUM(rn) AS rn
      FROM b LEFT JOIN t ON t.customer_id = b.customer_id GROUP BY risk_band)
SELECT risk_band, n_accounts, CAST(n_tickets AS BIGINT) AS n_tickets,
  CASE WHEN n_tickets > 0 THEN CAST((20000 * n_escalated + n_tickets) // (2 * n_tickets) AS DOUBLE) / 100 END AS escalation_rate_pct,
  CASE WHEN rn > 0 THEN CAST(rs AS DOUBLE) / rn END AS avg_satisfaction
FROM g
"""

CHURN_REASON_BREAKDOWN_SQL = """
WITH r AS (SELECT churn_reason, COUNT(*) AS churned_customers FROM churn_labels WHERE churned = 1 GROUP BY churn_reason),
t AS (SELECT SUM(churned_customers) AS n FROM r)
SELECT churn_reason, churned_customers,
  CAST((20000 * churned_customers + n) // (2 * n) AS DOUBLE) / 100 AS share_pct
FROM r, t
"""
