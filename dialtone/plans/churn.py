"""Churn-side queries over a data folder of Parquet tables.

Each function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a lazy DataFrame. Queries that also write a table
put it in a fresh folder under the session's shared scratch folder and
return the rows read back from it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from dialtone.operators import churn_history as history
from dialtone.operators import churn_reports as cr
from dialtone.operators import table_checks as tc
from dialtone.operators import usage_reports as ur
from dialtone.operators.numbering import gap_free_row_number
from dialtone.session import fresh_folder
from dialtone.sources.sinks import create_table, create_tables
from dialtone.sources.tables import read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def churn_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based risk score of every account."""
    return cr.churn_risk_score(_t(spark, data_dir, "accounts"))


def customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile, plan, churn outcome and risk score per customer account."""
    return cr.customer_360(
        _t(spark, data_dir, "customers"),
        _t(spark, data_dir, "accounts"),
        _t(spark, data_dir, "churn_labels"),
    )


def customer_support_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticket counts, mean rating and mean resolution days per customer."""
    return cr.customer_support_summary(_t(spark, data_dir, "support_tickets"))


def latest_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest usage month and all-month usage means per customer."""
    return cr.latest_usage(_t(spark, data_dir, "usage_data"))


def high_risk_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Not-yet-churned accounts scoring above 60 with their ticket summary, riskiest first."""
    c360 = customer_360(spark, data_dir)
    support = cr.customer_support_summary(_t(spark, data_dir, "support_tickets"))
    return cr.order_by_risk(cr.high_risk_customers(c360, support))


def churn_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled, churned and active customers and the churn percentage."""
    return cr.churn_stats(_t(spark, data_dir, "churn_labels"))


def churn_rate_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn totals and percentage per plan type over the customer 360 rows."""
    return cr.churn_stats(customer_360(spark, data_dir), by=["plan_type"])


def churn_rate_by_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn totals and percentage per contract type over the customer 360 rows."""
    return cr.churn_stats(customer_360(spark, data_dir), by=["contract_type"])


def churn_rate_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn totals and percentage per customer state over the customer 360 rows."""
    return cr.churn_stats(customer_360(spark, data_dir), by=["state"])


def churn_rate_by_tenure_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn totals and percentage per tenure band (the risk rule's bands) over customer 360 rows."""
    return cr.churn_rate_by_tenure_band(customer_360(spark, data_dir))


def churn_by_registration_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn totals and percentage per customer registration month."""
    return cr.churn_by_registration_cohort(
        _t(spark, data_dir, "customers"), _t(spark, data_dir, "churn_labels")
    )


def ticket_escalation_by_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support escalation and satisfaction per churn-risk band of the accounts."""
    return cr.ticket_escalation_by_risk(
        _t(spark, data_dir, "accounts"), _t(spark, data_dir, "support_tickets")
    )


def churn_reason_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churners and their share per stated churn reason."""
    return cr.churn_reason_breakdown(_t(spark, data_dir, "churn_labels"))


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each churn table and the grand total."""
    return tc.table_counts({n: _t(spark, data_dir, n) for n in tc.CHURN_TABLES})


def validate_churn_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule failures of the churn tables; writes a quarantine table and clean tables.

    The quarantine table holds each failing row (as JSON) with its table and
    rule; every table's passing rows are written as its clean table. Returns
    the failures read back from the quarantine table.
    """
    out = fresh_folder(spark, "validated")
    tables = {n: _t(spark, data_dir, n) for n in tc.CHURN_TABLES}
    frames = {f"{out}/quarantine": tc.validate_churn_tables(tables)}
    frames.update({f"{out}/{n}_clean": tc.passing_rows(n, df) for n, df in tables.items()})
    stored = create_tables(frames)
    return stored[f"{out}/quarantine"].select("table_name", "row_id", "rule")


def orphan_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows per table and customer id that name no customer."""
    return tc.orphan_fact_rows(
        _t(spark, data_dir, "customers"),
        {n: _t(spark, data_dir, n) for n in tc.FACT_TABLES},
    )


def dedupe_usage_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the usage table without re-delivered copies and returns it."""
    clean = tc.dedupe_rows(_t(spark, data_dir, "usage_data"))
    return create_table(clean, f"{fresh_folder(spark, 'usage_clean')}/usage_data")


def customer_network_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurement span, count, means and weakest signal per customer."""
    return ur.customer_network_summary(_t(spark, data_dir, "network_quality"))


def monthly_usage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active customers and usage totals per month, copies counted once."""
    return ur.monthly_usage_totals(_t(spark, data_dir, "usage_data"))


def ticket_resolution_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticket counts, resolution, rating and escalation per ticket type and priority."""
    return ur.ticket_resolution_stats(_t(spark, data_dir, "support_tickets"))


def network_quality_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurement count and means per customer state and month."""
    return ur.network_quality_by_state(
        _t(spark, data_dir, "network_quality"), _t(spark, data_dir, "customers")
    )


def churn_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes and returns one modelling feature row per churn label."""
    features = ur.churn_feature_table(
        _t(spark, data_dir, "churn_labels"),
        _t(spark, data_dir, "accounts"),
        _t(spark, data_dir, "usage_data"),
        _t(spark, data_dir, "support_tickets"),
        _t(spark, data_dir, "network_quality"),
    )
    return create_table(features, f"{fresh_folder(spark, 'features')}/churn_features")


def gap_free_row_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every network measurement numbered 1..n in (customer, date, id) order."""
    rows = _t(spark, data_dir, "network_quality").select(
        "quality_id", "customer_id", "measurement_date"
    )
    numbered = gap_free_row_number(rows, ["customer_id", "measurement_date", "quality_id"])
    return numbered.select("row_num", "quality_id", "customer_id", "measurement_date")


def approx_usage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of monthly data usage per plan."""
    return ur.approx_usage_quantiles(
        _t(spark, data_dir, "usage_data"), _t(spark, data_dir, "accounts")
    )


def approx_latency_percentiles_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 50th and 95th percentile latency per customer state."""
    return ur.approx_latency_percentiles_by_state(
        _t(spark, data_dir, "network_quality"), _t(spark, data_dir, "customers")
    )


def approx_monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct customers with usage per month."""
    return ur.approx_monthly_active_customers(_t(spark, data_dir, "usage_data"))


GAP_FREE_ROW_NUMBERS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY customer_id, measurement_date, quality_id) AS BIGINT) AS row_num,
  quality_id, customer_id, measurement_date
FROM network_quality
"""


def billing_payment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures, lateness and amounts of billing payments per method and month; repeated rows count once."""
    return ur.billing_payment_stats(read_table(spark, data_dir, "billing_payments").distinct())


#: The first of each month for which a training row is made.
SNAPSHOTS = [dt.date(2024, month, 1) for month in range(4, 9)]


def churn_training_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes what was known of each customer at each month's start, with churn in the next 90 days, and returns it."""
    facts = [_t(spark, data_dir, name) for name in ("churn_labels", "usage_data", "support_tickets", "billing_payments", "network_quality")]
    return create_table(history.training_snapshots(*facts, SNAPSHOTS), f"{fresh_folder(spark, 'snapshots')}/churn_training_snapshots")


def payment_failures_before_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed and late payments in the 90 days before each churn, beside those of active customers."""
    return history.payment_failures_before_churn(_t(spark, data_dir, "churn_labels"), _t(spark, data_dir, "billing_payments"))


def churn_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of accounts still active after each month of tenure, per contract type."""
    return history.survival_curve(_t(spark, data_dir, "churn_labels"), _t(spark, data_dir, "accounts"))
