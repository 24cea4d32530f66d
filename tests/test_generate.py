"""Generated churn tables: invariants, gap-free keys, repeatability, distributions."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from dialtone.operators import generate as gen
from dialtone.operators.numbering import exclusive_prefix_sum, gap_free_row_number

N = 3000


@pytest.fixture(scope="module")
def tables(spark):
    customers = gen.generate_customers(gen.id_range(spark, N)).cache()
    accounts = gen.generate_accounts(customers).cache()
    return {
        "customers": customers,
        "accounts": accounts,
        "usage_data": gen.generate_usage_data(customers).cache(),
        "support_tickets": gen.generate_support_tickets(customers).cache(),
        "billing_payments": gen.generate_billing_payments(customers).cache(),
        "network_quality": gen.generate_network_quality(customers).cache(),
        "churn_labels": gen.generate_churn_labels(customers, accounts).cache(),
    }


def _gap_free(df, key, prefix):
    nums = df.select(F.substring(key, len(prefix) + 1, 100).cast("long").alias("n"))
    agg = nums.agg(F.min("n"), F.max("n"), F.count("n"), F.count_distinct("n")).first()
    assert agg[0] == 1 and agg[1] == agg[2] == agg[3]


def _in_customer_order(df, key, order_cols):
    """Surrogate numbers equal row_number over (customer_id, child order)."""
    w = Window.orderBy(*order_cols)
    check = df.select(key, F.row_number().over(w).alias("rn"))
    bad = check.filter(F.substring(key, 4, 100).cast("long") != F.col("rn"))
    assert bad.count() == 0


def test_customers(tables):
    c = tables["customers"]
    assert c.count() == N
    assert c.select("customer_id").distinct().count() == N
    r = c.agg(F.min("age"), F.max("age"), F.min("credit_score"), F.max("credit_score"),
              F.min("registration_date"), F.max("registration_date")).first()
    assert 18 <= r[0] and r[1] <= 74 and 300 <= r[2] and r[3] <= 849
    assert dt.date(2019, 1, 1) <= r[4] and r[5] <= dt.date(2024, 9, 2)
    assert c.filter(F.col("customer_id") == "CUST000001").count() == 1


def test_accounts(tables):
    a = tables["accounts"]
    assert a.count() == N and a.select("account_id").distinct().count() == N
    r = a.agg(F.min("monthly_charge"), F.max("monthly_charge"), F.min("tenure_months"), F.max("tenure_months")).first()
    assert float(r[0]) >= 30 and float(r[1]) <= 149.99 and r[2] >= 1 and r[3] <= 71


def test_usage_data(tables):
    u = tables["usage_data"]
    _gap_free(u, "usage_id", "USG")
    _in_customer_order(u, "usage_id", ["customer_id", "usage_month"])
    per = u.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"), F.min("usage_month"), F.max("usage_month"))
    r = per.agg(F.min("n"), F.max("n"), F.count(F.lit(1)), F.min("min(usage_month)"), F.max("max(usage_month)")).first()
    assert r[0] == 4 and r[1] == 23 and r[2] == N
    assert r[3] >= "2023-01" and r[4] == "2024-12"


def test_support_tickets(tables):
    t = tables["support_tickets"]
    _gap_free(t, "ticket_id", "TKT")
    per = t.groupBy("customer_id").count()
    r = per.agg(F.min("count"), F.max("count"), F.count(F.lit(1))).first()
    assert r[0] == 1 and r[1] == 5
    assert abs(r[2] / N - 0.6) < 4 * math.sqrt(0.24 / N)
    ids = [row.customer_id for row in t.orderBy("ticket_id").select("customer_id").collect()]
    assert ids == sorted(ids)
    assert t.filter(F.col("resolved_date").isNull() != F.col("resolution_time_days").isNull()).count() == 0
    assert t.filter(~F.col("satisfaction_score").between(1, 5)).count() == 0
    assert t.filter(F.datediff("resolved_date", "created_date") != F.col("resolution_time_days")).count() == 0


def test_billing_payments(tables):
    b = tables["billing_payments"]
    _gap_free(b, "payment_id", "PAY")
    _in_customer_order(b, "payment_id", ["customer_id", "payment_date"])
    per = b.groupBy("customer_id").count().agg(F.min("count"), F.max("count")).first()
    assert per[0] == 7 and per[1] == 24
    assert b.filter((F.col("payment_status") == "Failed") & F.col("late_payment")).count() == 0
    assert b.filter(F.col("late_payment") != (F.col("days_late") > 0)).count() == 0
    gaps = b.select(
        F.datediff("payment_date", F.lag("payment_date").over(Window.partitionBy("customer_id").orderBy("payment_date"))).alias("g")
    ).filter("g IS NOT NULL").distinct().collect()
    assert [r.g for r in gaps] == [30]


def test_network_quality(tables):
    q = tables["network_quality"]
    _gap_free(q, "quality_id", "QUA")
    _in_customer_order(q, "quality_id", ["customer_id", "measurement_date"])
    per = q.groupBy("customer_id").count()
    r = per.agg(F.min("count"), F.max("count"), F.count(F.lit(1))).first()
    assert r[0] == 11 and r[1] == 80
    assert abs(r[2] / N - 0.8) < 4 * math.sqrt(0.16 / N)
    v = q.agg(F.min("signal_strength"), F.max("signal_strength"), F.min("network_availability"),
              F.max("network_availability")).first()
    assert float(v[0]) >= -110 and float(v[1]) <= -50.01 and float(v[2]) >= 95 and float(v[3]) <= 99.99


def test_churn_labels(tables):
    lab = tables["churn_labels"]
    assert lab.count() == N
    assert lab.filter((F.col("churned") == 1) != F.col("churn_date").isNotNull()).count() == 0
    assert lab.filter((F.col("churned") == 1) != F.col("churn_reason").isNotNull()).count() == 0
    assert lab.filter((F.col("churn_probability_score") % 5) != 0).count() == 0
    r = lab.agg(F.min("churn_date"), F.max("churn_date"), F.avg("churned")).first()
    assert dt.date(2024, 9, 12) <= r[0] and r[1] <= dt.date(2024, 12, 31)
    # The draws follow the score: mean churn is the mean probability.
    p = lab.agg(F.avg(F.col("churn_probability_score") / 100)).first()[0]
    assert abs(r[2] - float(p)) < 4 * math.sqrt(0.25 / N)


@pytest.mark.parametrize("partitions", [1, 4, 17])
def test_same_rows_for_any_partitioning(spark, tables, partitions):
    ids = gen.id_range(spark, N).repartition(partitions)
    customers = gen.generate_customers(ids)
    usage = gen.generate_usage_data(customers, num_partitions=partitions)
    assert usage.exceptAll(tables["usage_data"]).count() == 0
    assert tables["usage_data"].exceptAll(usage).count() == 0


def test_fan_out_counts_down_to_nothing(spark):
    df = spark.createDataFrame([(1, 3), (2, -1)], "k int, stop int")
    out = gen.fan_out(df, "i", 0, F.col("stop"))
    assert sorted((r.k, r.i) for r in out.collect()) == [(1, 0), (1, 1), (1, 2), (1, 3)]


def test_gap_free_row_number_matches_window(spark):
    # Made-up rows with repeated keys and NULLs.
    rows = [(i % 7, None if i % 11 == 0 else f"k{i % 5}", i) for i in range(500)]
    df = spark.createDataFrame(rows, "a int, b string, c int").repartition(5)
    got = gap_free_row_number(df, ["a", "b", "c"], num_partitions=6)
    want = df.withColumn(
        "row_num", F.row_number().over(Window.orderBy(F.col("a"), F.col("b").asc_nulls_first(), "c"))
    )
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    assert got.count() == 500


def test_exclusive_prefix_sum(spark):
    df = spark.createDataFrame([(k, w) for k, w in zip("dbcae", [4, 0, 2, 1, 3])], "k string, w int")
    got = {r.k: r.s for r in exclusive_prefix_sum(df, ["k"], "w", "s", num_partitions=3).collect()}
    assert got == {"a": 0, "b": 1, "c": 1, "d": 3, "e": 7}


def test_billing_payment_stats_matches_sql(spark, tables):
    import duckdb

    from dialtone.operators.usage_reports import billing_payment_stats, billing_payment_stats_sql
    from tests.oracle import assert_same

    payments = tables["billing_payments"]
    con = duckdb.connect()
    con.register("payments", payments.toPandas())
    assert_same(billing_payment_stats(payments), con, billing_payment_stats_sql("SELECT * FROM payments"))
