"""What was known before a customer left: point-in-time features, payments and survival by tenure."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WINDOW_DAYS = 90
USAGE_MONTHS = 3


def _mean(total: str, n: str) -> Column:
    """A mean from an exact decimal total, as a double; NULL without values."""
    return F.try_divide(F.sum(total).cast("double"), F.sum(n).cast("double"))


def training_snapshots(labels: DataFrame, usage: DataFrame, tickets: DataFrame, payments: DataFrame, network: DataFrame,
                       snapshots: Sequence[dt.date], days: int = WINDOW_DAYS) -> DataFrame:
    """One row per snapshot date and labelled customer who had not churned by then.

    Features cover the ``days`` before the snapshot, usage the three calendar months before
    it; the label tells whether the customer churned in the ``days`` from the snapshot on.
    Each fact row goes to the few snapshots whose window holds it and is summed up once.
    Rows that repeat an id count once.
    """
    dates = F.array(*map(F.lit, snapshots))

    def seen(facts: DataFrame, day: str, key: str | None = None) -> DataFrame:
        """Facts, once per ``key``, with the snapshots that they precede by at most ``days``."""
        near = facts.filter(F.col(day).between(min(snapshots) - dt.timedelta(days), max(snapshots)))
        near = near.dropDuplicates([key]) if key else near
        return near.withColumn("snapshot_date", F.explode(F.filter(
            dates, lambda s: (F.col(day) < s) & (F.col(day) >= F.date_sub(s, days)))))

    def summed(facts: DataFrame, **measures: Column) -> DataFrame:
        """Sums per customer and snapshot."""
        return facts.groupBy("customer_id", "snapshot_date").agg(*[F.sum(m).alias(name) for name, m in measures.items()])

    def counted(condition: Column) -> Column:
        return F.when(condition, F.lit(1).cast("bigint")).otherwise(0)

    month = F.to_date(F.concat("usage_month", F.lit("-01")))
    monthly = usage.select("usage_id", "customer_id", "usage_month", "voice_minutes", "data_usage_gb").dropDuplicates(["usage_id"])
    used = monthly.withColumn("snapshot_date", F.explode(F.filter(dates, lambda s: (month < F.trunc(s, "month")) & (
        month >= F.add_months(F.trunc(s, "month"), -USAGE_MONTHS)))))
    paid = payments.select("payment_id", "customer_id", "payment_date", "payment_status", "late_payment")
    measured = network.select("quality_id", "customer_id", "measurement_date", "latency_ms", "call_drop_rate")
    parts = [
        summed(seen(tickets, "created_date"), n_tickets=F.lit(1).cast("bigint"), n_escalated=counted(F.col("escalated"))),
        summed(seen(paid, "payment_date", "payment_id"), n_failed_payments=counted(F.col("payment_status") == "Failed"), n_late_payments=counted(F.col("late_payment"))),
        summed(seen(measured, "measurement_date", "quality_id"), latency=F.col("latency_ms"),
               latency_n=counted(F.col("latency_ms").isNotNull()), drops=F.col("call_drop_rate"), drops_n=counted(F.col("call_drop_rate").isNotNull())),
        summed(used, voice=F.col("voice_minutes"), voice_n=counted(F.col("voice_minutes").isNotNull()), data=F.col("data_usage_gb"),
               data_n=counted(F.col("data_usage_gb").isNotNull())),
    ]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    counts = ["n_tickets", "n_escalated", "n_failed_payments", "n_late_payments"]
    means = {"avg_latency_ms": "latency", "avg_call_drop_rate": "drops", "avg_voice_minutes": "voice", "avg_data_usage_gb": "data"}
    features = together.groupBy("customer_id", "snapshot_date").agg(
        *[F.sum(c).alias(c) for c in counts], *[_mean(total, f"{total}_n").alias(name) for name, total in means.items()])

    left = F.col("churned") == 1
    at_risk = labels.withColumn("snapshot_date", F.explode(dates)).filter(
        (F.col("churned") == 0) | (left & (F.col("churn_date") >= F.col("snapshot_date"))))
    soon = left & (F.col("churn_date") < F.date_add("snapshot_date", days))
    return at_risk.join(features, ["customer_id", "snapshot_date"], "left").select(
        "customer_id", "snapshot_date", *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in counts], *means,
        F.when(soon, 1).otherwise(0).alias("churned_next_90_days"))


def payment_failures_before_churn(labels: DataFrame, payments: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Per churned customer the payments in the ``days`` before the churn, and what active customers missed on average.

    Payments are summed up per customer and day first. The active customers' averages come
    from their totals per day, of which there are few, so no churn date meets all payments.
    """
    failed, late = F.count_if(F.col("payment_status") == "Failed"), F.count_if("late_payment")
    daily = payments.select("payment_id", "customer_id", "payment_date", "payment_status", "late_payment").dropDuplicates(["payment_id"]).groupBy(
        "customer_id", "payment_date").agg(F.count(F.lit(1)).alias("n"), failed.alias("failed"), late.alias("late"))
    churners = labels.filter((F.col("churned") == 1) & F.col("churn_date").isNotNull()).select("customer_id", "churn_date")
    active = labels.filter("churned = 0").select("customer_id").distinct()

    own = churners.distinct().join(daily, "customer_id").filter(
        (F.col("payment_date") < F.col("churn_date")) & (F.col("payment_date") >= F.date_sub("churn_date", days))).groupBy(
        "customer_id", "churn_date").agg(*[F.sum(c).alias(c) for c in ("n", "failed", "late")])

    per_day = daily.join(active, "customer_id", "left_semi").groupBy(F.col("payment_date").alias("day")).agg(
        F.sum("failed").alias("failed"), F.sum("late").alias("late"))
    asked = churners.select(F.col("churn_date").alias("day")).distinct().withColumn("asked", F.lit(True))
    before = Window.orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    windows = per_day.unionByName(asked, allowMissingColumns=True).select(
        "day", "asked", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"all_{c}") for c in ("failed", "late")]).filter("asked")
    averages = windows.crossJoin(active.agg(F.count(F.lit(1)).alias("n_active"))).select(
        F.col("day").alias("churn_date"), *[F.try_divide(f"all_{c}", "n_active").cast("double").alias(f"active_avg_{c}") for c in ("failed", "late")])

    zero = F.lit(0).cast("bigint")
    return churners.join(own, ["customer_id", "churn_date"], "left").join(averages, "churn_date").select(
        "customer_id", "churn_date", F.coalesce("n", zero).alias("n_payments"), F.coalesce("failed", zero).alias("failed_payments"),
        F.coalesce("late", zero).alias("late_payments"), "active_avg_failed", "active_avg_late")


def survival_curve(labels: DataFrame, accounts: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of the share of accounts still active after each observed tenure, per contract type.

    An account that hasn't churned counts as at risk up to its tenure and then leaves the
    estimate without lowering it.
    """
    seen = labels.select("account_id", "churned").join(accounts.select("account_id", "contract_type", "tenure_months"), "account_id")
    months = seen.groupBy("contract_type", "tenure_months").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("churned") == 1).alias("churned"))
    by_tenure = Window.partitionBy("contract_type").orderBy("tenure_months")
    at_risk = F.sum("n").over(by_tenure.rowsBetween(0, Window.unboundedFollowing))
    lasting = F.product(F.col("stayed") / F.col("at_risk")).over(by_tenure.rowsBetween(Window.unboundedPreceding, 0))
    return months.withColumn("at_risk", at_risk).withColumn("stayed", F.col("at_risk") - F.col("churned")).select(
        "contract_type", "tenure_months", "at_risk", "churned", lasting.alias("survival"))


CHURN_TRAINING_SNAPSHOTS_SQL = """
WITH s AS (SELECT CAST(unnest(generate_series(DATE '2024-04-01', DATE '2024-08-01', INTERVAL 1 MONTH)) AS DATE) AS snapshot_date),
l AS (SELECT l.*, s.snapshot_date FROM churn_labels l, s
      WHERE churned = 0 OR (churned = 1 AND churn_date >= snapshot_date)),
t AS (SELECT customer_id, snapshot_date, COUNT(*) AS n_tickets, COUNT(*) FILTER (WHERE escalated) AS n_escalated
      FROM support_tickets, s WHERE created_date < snapshot_date AND created_date >= snapshot_date - 90 GROUP BY ALL),
p AS (SELECT customer_id, snapshot_date, COUNT(*) FILTER (WHERE payment_status = 'Failed') AS n_failed_payments,
        COUNT(*) FILTER (WHERE late_payment) AS n_late_payments
      FROM (SELECT DISTINCT ON (payment_id) * FROM billing_payments), s
      WHERE payment_date < snapshot_date AND payment_date >= snapshot_date - 90 GROUP BY ALL),
q AS (SELECT customer_id, snapshot_date, AVG(CAST(latency_ms AS DOUBLE)) AS avg_latency_ms, AVG(CAST(call_drop_rate AS DOUBLE)) AS avg_call_drop_rate
      FROM (SELECT DISTINCT ON (quality_id) * FROM network_quality), s
      WHERE measurement_date < snapshot_date AND measurement_date >= snapshot_date - 90 GROUP BY ALL),
u AS (SELECT customer_id, snapshot_date, AVG(CAST(voice_minutes AS DOUBLE)) AS avg_voice_minutes, AVG(CAST(data_usage_gb AS DOUBLE)) AS avg_data_usage_gb
      FROM (SELECT DISTINCT ON (usage_id) * FROM usage_data), s
      WHERE usage_month IN (strftime(snapshot_date - INTERVAL 1 MONTH, '%Y-%m'), strftime(snapshot_date - INTERVAL 2 MONTH, '%Y-%m'),
                            strftime(snapshot_date - INTERVAL 3 MONTH, '%Y-%m')) GROUP BY ALL)
SELECT l.customer_id, l.snapshot_date, coalesce(n_tickets, 0) AS n_tickets, coalesce(n_escalated, 0) AS n_escalated,
  coalesce(n_failed_payments, 0) AS n_failed_payments, coalesce(n_late_payments, 0) AS n_late_payments,
  avg_latency_ms, avg_call_drop_rate, avg_voice_minutes, avg_data_usage_gb,
  CASE WHEN churned = 1 AND churn_date < l.snapshot_date + 90 THEN 1 ELSE 0 END AS churned_next_90_days
FROM l LEFT JOIN t USING (customer_id, snapshot_date) LEFT JOIN p USING (customer_id, snapshot_date)
LEFT JOIN q USING (customer_id, snapshot_date) LEFT JOIN u USING (customer_id, snapshot_date)
"""

PAYMENT_FAILURES_BEFORE_CHURN_SQL = """
WITH p AS (SELECT DISTINCT ON (payment_id) * FROM billing_payments),
active AS (SELECT DISTINCT customer_id FROM churn_labels WHERE churned = 0),
c AS (SELECT customer_id, churn_date FROM churn_labels WHERE churned = 1 AND churn_date IS NOT NULL)
SELECT c.customer_id, c.churn_date,
  (SELECT COUNT(*) FROM p WHERE p.customer_id = c.customer_id AND payment_date BETWEEN churn_date - 90 AND churn_date - 1) AS n_payments,
  (SELECT COUNT(*) FROM p WHERE p.customer_id = c.customer_id AND payment_date BETWEEN churn_date - 90 AND churn_date - 1
     AND payment_status = 'Failed') AS failed_payments,
  (SELECT COUNT(*) FROM p WHERE p.customer_id = c.customer_id AND payment_date BETWEEN churn_date - 90 AND churn_date - 1
     AND late_payment) AS late_payments,
  (SELECT COUNT(*) FROM p JOIN active USING (customer_id) WHERE payment_date BETWEEN churn_date - 90 AND churn_date - 1
     AND payment_status = 'Failed') / nullif((SELECT COUNT(*) FROM active), 0) AS active_avg_failed,
  (SELECT COUNT(*) FROM p JOIN active USING (customer_id) WHERE payment_date BETWEEN churn_date - 90 AND churn_date - 1
     AND late_payment) / nullif((SELECT COUNT(*) FROM active), 0) AS active_avg_late
FROM c
"""

CHURN_SURVIVAL_CURVE_SQL = """
WITH j AS (SELECT a.contract_type, a.tenure_months, l.churned FROM churn_labels l JOIN accounts a ON a.account_id = l.account_id),
m AS (SELECT contract_type, tenure_months, COUNT(*) FILTER (WHERE churned = 1) AS churned,
        (SELECT COUNT(*) FROM j k WHERE k.contract_type = j.contract_type AND k.tenure_months >= j.tenure_months) AS at_risk
      FROM j GROUP BY ALL)
SELECT contract_type, tenure_months, at_risk, churned,
  (SELECT product(1 - k.churned / k.at_risk) FROM m k WHERE k.contract_type = m.contract_type AND k.tenure_months <= m.tenure_months) AS survival
FROM m
"""
