"""The churn tables and report views of one catalog namespace: published from given tables, or generated.

Every table is first written in full beside the old one and then takes its place, so a
stopped job leaves the earlier tables readable. Only the named tables and views are
replaced; whatever else the namespace holds stays as it is.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtone.operators import churn_reports as cr
from dialtone.operators import generate as gen
from dialtone.operators.table_checks import table_counts
from dialtone.sources.namespaces import clear_staged, replace_tables, replace_views, stage_table, switch_tables

CHURN_TABLE_NAMES = [
    "customers",
    "accounts",
    "usage_data",
    "support_tickets",
    "billing_payments",
    "network_quality",
    "churn_labels",
]


def _mean(column: str) -> str:
    return f"CAST(ROUND(try_divide(SUM({column}), CAST(COUNT({column}) AS DECIMAL(20,0))), 6) AS DECIMAL(14,6))"


REPORT_VIEWS = {
    "customer_support_summary": cr.CUSTOMER_SUPPORT_SUMMARY_SQL,
    "latest_usage": f"""
SELECT customer_id, MAX(usage_month) AS latest_month,
  AVG(CAST(voice_minutes AS DOUBLE)) AS avg_voice_minutes, AVG(CAST(sms_count AS DOUBLE)) AS avg_sms_count,
  {_mean('data_usage_gb')} AS avg_data_usage_gb, {_mean('roaming_charges')} AS avg_roaming_charges,
  {_mean('overage_charges')} AS avg_overage_charges
FROM usage_data GROUP BY customer_id
""",
    "customer_360": cr.CUSTOMER_360_SQL,
    "high_risk_customers": """
SELECT c.customer_id, c.account_id, c.first_name, c.last_name, c.plan_type, c.monthly_charge,
  c.tenure_months, c.churn_probability_score, s.total_tickets, s.avg_satisfaction
FROM customer_360 c LEFT JOIN customer_support_summary s ON c.customer_id = s.customer_id
WHERE c.churned = 0 AND c.churn_probability_score > 60
ORDER BY c.churn_probability_score DESC, c.customer_id, c.account_id
""",
}


def publish_churn_namespace(spark: SparkSession, tables: Mapping[str, DataFrame], namespace: str) -> DataFrame:
    """Store the seven churn tables and the report views under their names; returns churn totals and rate."""
    stored = replace_tables(spark, namespace, {name: tables[name] for name in CHURN_TABLE_NAMES})
    replace_views(spark, namespace, REPORT_VIEWS)
    return cr.churn_stats(stored["churn_labels"])


def build_churn_dataset(spark: SparkSession, ids: DataFrame, namespace: str, num_partitions: int | None = None) -> DataFrame:
    """Generate the seven tables for the customer ids in ``ids`` (column ``id``) and publish them with the views.

    Returns one row per table with its row count, a ``total`` row, and the churn percentage
    on the ``churn_labels`` row. Later tables are generated from the stored parents, and one
    sort of the customers, stored once, numbers all four child tables.
    """
    clear_staged(spark, namespace, CHURN_TABLE_NAMES)
    customers = stage_table(gen.generate_customers(ids), namespace, "customers")
    accounts = stage_table(gen.generate_accounts(customers), namespace, "accounts")
    offsets = gen.child_offsets(customers, num_partitions=num_partitions)
    frames = {
        "usage_data": gen.generate_usage_data(customers, offsets=offsets),
        "support_tickets": gen.generate_support_tickets(customers, offsets=offsets),
        "billing_payments": gen.generate_billing_payments(customers, offsets=offsets),
        "network_quality": gen.generate_network_quality(customers, offsets=offsets),
        "churn_labels": gen.generate_churn_labels(customers, accounts),
    }
    with ThreadPoolExecutor(len(frames)) as pool:
        list(pool.map(lambda item: stage_table(item[1], namespace, item[0]), frames.items()))
    stored = switch_tables(spark, namespace, CHURN_TABLE_NAMES)
    replace_views(spark, namespace, REPORT_VIEWS)
    rate = cr.churn_stats(stored["churn_labels"]).select(F.lit("churn_labels").alias("table_name"), "churn_rate")
    return table_counts(stored).join(rate, "table_name", "left")
