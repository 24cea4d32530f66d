"""Property: gap-free numbering equals row_number() over the same order, for any input."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from dialtone.operators.numbering import exclusive_prefix_sums, gap_free_row_number

ROWS = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(0, 5)), st.one_of(st.none(), st.sampled_from(["a", "b", "é", ""])),
              st.integers(-3, 3)),
    min_size=0, max_size=60,
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, parts=st.integers(1, 5))
def test_numbering_matches_row_number(spark, rows, parts):
    df = spark.createDataFrame(rows, "a int, b string, w int").repartition(parts)
    order = [F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first(), F.col("w").asc_nulls_first()]
    got = gap_free_row_number(df, ["a", "b", "w"], num_partitions=parts)
    want = df.withColumn("row_num", F.row_number().over(Window.orderBy(*order)))
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    assert got.count() == len(rows)
    sums = exclusive_prefix_sums(df, ["a", "b", "w"], {"before": F.col("w")}, num_partitions=parts)
    ref = df.withColumn(
        "before", F.coalesce(F.sum("w").over(Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    # Rows tied on every sort column may take their sums in either order, so compare per tie group.
    key = ["a", "b", "w"]
    g = sums.groupBy(*key).agg(F.sort_array(F.collect_list("before")).alias("s"))
    r = ref.groupBy(*key).agg(F.sort_array(F.collect_list("before")).alias("s"))
    assert g.exceptAll(r).count() == 0 and r.exceptAll(g).count() == 0
