"""Hot keys: one key holding a third of all rows must not land in one task."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from dialtone.operators import generate as gen
from dialtone.operators.numbering import _tagged, gap_free_row_number


def _hot_rows(spark, n=30000):
    # Made-up measurements: customer HOT owns a third of the rows.
    return spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("HOT")).otherwise(F.concat(F.lit("C"), (F.col("id") % 997).cast("string"))).alias("customer_id"),
        F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") % 400).cast("int")).alias("d"),
        F.col("id").cast("string").alias("q"),
    )


def test_range_numbering_spreads_a_hot_key(spark):
    df = _hot_rows(spark)
    stored = _tagged(df, ["customer_id", "d", "q"], 8)
    sizes = [r["count"] for r in stored.groupBy("_part").count().collect()]
    assert len(sizes) >= 6
    assert max(sizes) <= 2.0 * df.count() / len(sizes)
    numbered = gap_free_row_number(df, ["customer_id", "d", "q"], num_partitions=8)
    r = numbered.agg(F.min("row_num"), F.max("row_num"), F.count_distinct("row_num")).first()
    assert tuple(r) == (1, 30000, 30000)


def test_child_tables_fan_out_over_all_cores(spark):
    customers = gen.generate_customers(gen.id_range(spark, 500))
    net = gen.generate_network_quality(customers)
    assert net.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism


def test_salted_join_equals_plain_join_and_spreads_the_hot_key(spark):
    from dialtone.operators.skew import hot_keys, salted_join

    facts = _hot_rows(spark)
    dims = spark.createDataFrame(
        [("HOT", "TX"), ("C1", "CA"), ("C1", "NY"), ("C2", None)] + [(f"C{i}", "WA") for i in range(3, 997)],
        "customer_id string, state string",
    )
    hot = hot_keys(facts, "customer_id", 64).collect()
    share = facts.filter("customer_id = 'HOT'").count() / facts.count()
    # The number of pieces follows the key's share of all rows.
    assert [(r.customer_id, r.pieces) for r in hot] == [("HOT", math.ceil(64 * share))]
    got = salted_join(facts, dims, "customer_id", partitions=64)
    want = facts.join(dims, "customer_id", "inner")
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    pieces = hot[0].pieces
    cut = facts.filter("customer_id = 'HOT'").select(F.pmod(F.xxhash64(*facts.columns), F.lit(pieces)).alias("p"))
    assert cut.distinct().count() == pieces > 1


def test_even_keys_are_not_hot(spark):
    from dialtone.operators.skew import hot_keys, salted_join

    facts = spark.range(8000).select((F.col("id") % 50).cast("string").alias("k"), "id")
    dims = spark.range(50).select(F.col("id").cast("string").alias("k"), (F.col("id") * 2).alias("v"))
    assert hot_keys(facts, "k", 8).count() == 0
    joined = salted_join(facts, dims, "k", partitions=8)
    assert joined.count() == 8000 and joined.filter(F.col("v") != F.col("k").cast("long") * 2).count() == 0
