"""Features, payments and survival before a churn, with hand-worked rows and against SQL."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from dialtone.operators import churn_history as history
from dialtone.plans import churn
from tests.oracle import assert_same, duck

D = dt.date
LABELS = "customer_id string, account_id string, churned int, churn_date date"


@pytest.mark.parametrize("query,sql", [
    (churn.churn_training_snapshots, history.CHURN_TRAINING_SNAPSHOTS_SQL),
    (churn.payment_failures_before_churn, history.PAYMENT_FAILURES_BEFORE_CHURN_SQL),
    (churn.churn_survival_curve, history.CHURN_SURVIVAL_CURVE_SQL)])
def test_given_tables_match_sql(spark, sf001, odd, query, sql):
    for data_dir in (sf001, odd):
        assert_same(query(spark, data_dir), duck(data_dir), sql)


def facts(spark, labels, usage=(), tickets=(), payments=(), network=()):
    return [spark.createDataFrame(list(rows), schema) for rows, schema in (
        (labels, LABELS),
        (usage, "usage_id string, customer_id string, usage_month string, voice_minutes int, data_usage_gb decimal(10,2)"),
        (tickets, "customer_id string, created_date date, escalated boolean"),
        (payments, "payment_id string, customer_id string, payment_date date, payment_status string, late_payment boolean"),
        (network, "quality_id string, customer_id string, measurement_date date, latency_ms decimal(10,2), call_drop_rate decimal(10,2)"))]


def test_features_stop_the_day_before_the_snapshot(spark):
    labels = [("a", "1", 0, None), ("b", "2", 1, D(2024, 6, 29)), ("c", "3", 1, D(2024, 3, 31)), ("d", "4", 1, D(2024, 6, 30)), ("e", "5", 1, None)]
    usage = [("u1", "a", "2024-01", 10, Decimal(1)), ("u1", "a", "2024-01", 10, Decimal(1)), ("u2", "a", "2024-03", 40, None),
             ("u3", "a", "2023-12", 999, Decimal(9)), ("u4", "a", "2024-04", 999, Decimal(9))]
    tickets = [("a", D(2024, 3, 31), True), ("a", D(2024, 1, 2), False), ("a", D(2024, 1, 1), True), ("a", D(2024, 4, 1), True)]
    payments = [("p1", "a", D(2024, 3, 1), "Failed", False), ("p1", "a", D(2024, 3, 1), "Failed", False), ("p2", "a", D(2024, 4, 1), "Failed", False)]
    network = [("q1", "a", D(2024, 3, 1), Decimal(10), Decimal(2)), ("q2", "a", D(2024, 3, 2), None, Decimal(4)), ("q1", "a", D(2024, 3, 1), Decimal(10), Decimal(2))]
    got = {r.customer_id: tuple(r)[2:] for r in history.training_snapshots(*facts(spark, labels, usage, tickets, payments, network), [D(2024, 4, 1)]).collect()}
    assert got == {"a": (2, 1, 1, 0, 10.0, 3.0, 25.0, 1.0, 0), "b": (0, 0, 0, 0, None, None, None, None, 1), "d": (0, 0, 0, 0, None, None, None, None, 0)}


def test_payments_before_churn_and_of_active_customers(spark):
    labels = [("a", "1", 1, D(2024, 6, 1)), ("b", "2", 1, D(2024, 6, 1)), ("c", "3", 0, None), ("d", "4", 0, None)]
    payments = [("1", "a", D(2024, 5, 31), "Failed", False), ("2", "a", D(2024, 6, 1), "Failed", False), ("3", "a", D(2024, 3, 3), "Success", True),
                ("4", "a", D(2024, 3, 2), "Success", True), ("5", "c", D(2024, 5, 1), "Failed", False), ("5", "c", D(2024, 5, 1), "Failed", False),
                ("6", "c", D(2024, 3, 3), "Success", True), ("7", "x", D(2024, 5, 1), "Failed", False), ("8", "d", D(2024, 3, 2), "Failed", False)]
    tables = facts(spark, labels, payments=payments)
    got = sorted(map(tuple, history.payment_failures_before_churn(tables[0], tables[3]).collect()))
    assert got == [("a", D(2024, 6, 1), 2, 1, 1, 0.5, 0.5), ("b", D(2024, 6, 1), 0, 0, 0, 0.5, 0.5)]
    alone = history.payment_failures_before_churn(tables[0].filter("churned = 1"), tables[3]).first()
    assert alone.active_avg_failed is None and alone.active_avg_late is None


def test_survival_reaches_zero_only_if_all_churn(spark):
    accounts = spark.createDataFrame([(str(i), kind, months) for i, (kind, months) in enumerate(
        [("m", 1), ("m", 1), ("m", 3), ("m", 5), ("y", 2), ("y", 4)])], "account_id string, contract_type string, tenure_months int")
    labels = spark.createDataFrame([("0", 1), ("1", 0), ("2", 1), ("3", 1), ("4", 1), ("5", 0), ("9", 1)], "account_id string, churned int")
    got = sorted(map(tuple, history.survival_curve(labels, accounts).collect()))
    assert got == [("m", 1, 4, 1, 0.75), ("m", 3, 2, 1, 0.375), ("m", 5, 1, 1, 0.0), ("y", 2, 2, 1, 0.5), ("y", 4, 1, 0, 0.5)]
