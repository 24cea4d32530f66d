"""Publishing into a catalog namespace: replaced by name, nothing else touched, no earlier copy left."""

from __future__ import annotations

import os
import uuid

import pytest

from dialtone.operators import churn_reports as cr
from dialtone.operators.generate import id_range
from dialtone.plans import churn_build
from dialtone.session import fresh_folder
from dialtone.sources import namespaces as ns
from dialtone.sources.tables import read_table


@pytest.fixture
def place(spark):
    folder = fresh_folder(spark, "namespace")
    return ns.create_namespace(spark, f"place_{uuid.uuid4().hex[:8]}", folder), folder


def test_replace_keeps_everything_else(spark, place):
    name, folder = place
    spark.range(3).write.saveAsTable(f"{name}.notes")
    spark.range(5).write.saveAsTable(f"{name}.t")
    spark.range(1).write.saveAsTable(f"{name}.t__next_0123456789ab")
    ns.replace_tables(spark, name, {"t": spark.table(f"{name}.t").selectExpr("id + 1 AS n")})
    assert sorted(r.n for r in spark.table(f"{name}.t").collect()) == [1, 2, 3, 4, 5]
    assert ns.objects(spark, name) == {"notes": "table", "t": "table"}
    assert sorted(os.listdir(folder)) == ["notes", "t"]


def test_a_failed_write_leaves_the_old_table(spark, place):
    name, _ = place
    spark.range(5).write.saveAsTable(f"{name}.t")
    with pytest.raises(Exception, match="made up"):
        ns.replace_tables(spark, name, {"t": spark.range(3).selectExpr("raise_error('made up') AS n")})
    assert spark.table(f"{name}.t").count() == 5


def test_append_adds_columns(spark, place):
    name, _ = place
    ns.append_rows(spark.range(1), f"{name}.t")
    got = ns.append_rows(spark.createDataFrame([("x", 7)], "word string, id long"), f"{name}.t")
    assert sorted(map(tuple, got.collect())) == [(0, None), (7, "x")]


def test_published_views_equal_the_reports(spark, place, odd):
    name, folder = place
    tables = {t: read_table(spark, odd, t) for t in churn_build.CHURN_TABLE_NAMES}
    for _ in range(2):
        churn = churn_build.publish_churn_namespace(spark, tables, name)
    assert churn.collect() == cr.churn_stats(tables["churn_labels"]).collect()
    support = cr.customer_support_summary(tables["support_tickets"])
    c360 = cr.customer_360(tables["customers"], tables["accounts"], tables["churn_labels"])
    wanted = {"customer_support_summary": support, "latest_usage": cr.latest_usage(tables["usage_data"]), "customer_360": c360,
              "high_risk_customers": cr.high_risk_customers(c360, support)} | tables
    for view, frame in wanted.items():
        stored = spark.table(f"{name}.{view}")
        assert stored.columns == frame.columns
        assert sorted(map(str, stored.collect())) == sorted(map(str, frame.collect())), view
    assert {r.object_name: r.n_rows for r in ns.contents(spark, name).collect()} == {k: f.count() for k, f in wanted.items()}
    assert sorted(os.listdir(folder)) == sorted(tables)


def test_generated_dataset_is_repeatable(spark, place):
    name, folder = place
    first = churn_build.build_churn_dataset(spark, id_range(spark, 300), name).collect()
    before = {t: sorted(map(str, spark.table(f"{name}.{t}").collect())) for t in churn_build.CHURN_TABLE_NAMES}
    second = churn_build.build_churn_dataset(spark, id_range(spark, 300), name, num_partitions=3).collect()
    assert sorted(first) == sorted(second)
    assert before == {t: sorted(map(str, spark.table(f"{name}.{t}").collect())) for t in before}
    assert sorted(os.listdir(folder)) == sorted(before)
