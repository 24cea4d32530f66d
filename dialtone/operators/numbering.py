"""Gap-free global numbering and prefix sums without a single-partition window.

``row_number() over (order by ...)`` with no ``partition by`` moves every
row into one task. Here the order is established with one range-partitioned
sort instead:

1. ``orderBy`` range-partitions and sorts the rows, so partition ``p`` holds
   a contiguous run of the global order.
2. ``monotonically_increasing_id`` then tags each row with
   ``(p << 33) + i``, where ``i`` is its 0-based position inside ``p``.
3. The tagged rows are written once to the shared scratch folder, which
   freezes the partitioning: a retried or lost task can no longer change
   which partition a row belongs to.
4. Per-partition row counts (or weight sums) form a table with one row per
   partition, a size fixed by the partition count and independent of the
   data. Its running total gives each partition's starting offset; that
   small table is broadcast back.

Only step 1 shuffles the data, and it shuffles by range, so a hot key that
spans many sort positions is spread across partitions by the later sort
columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialtone.session import fresh_folder

_LOCAL_BITS = 33
_LOCAL_MASK = (1 << _LOCAL_BITS) - 1


def _sort_cols(order_by: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_by]


def _tagged(df: DataFrame, order_by: Sequence[str | Column], num_partitions: int | None) -> DataFrame:
    """Sort by range and write the rows with their partition and in-partition position."""
    spark = df.sparkSession
    sorted_df = (
        df.repartitionByRange(num_partitions, *_sort_cols(order_by))
        if num_partitions
        else df.orderBy(*_sort_cols(order_by))
    )
    if num_partitions:
        sorted_df = sorted_df.sortWithinPartitions(*_sort_cols(order_by))
    tagged = sorted_df.withColumn("_mid", F.monotonically_increasing_id())
    path = fresh_folder(spark, "numbering")
    tagged.write.mode("errorifexists").parquet(path)
    stored = spark.read.parquet(path)
    return stored.select(
        "*",
        F.shiftright("_mid", _LOCAL_BITS).alias("_part"),
        F.col("_mid").bitwiseAND(F.lit(_LOCAL_MASK)).alias("_local"),
    ).drop("_mid")


def gap_free_row_number(
    df: DataFrame,
    order_by: Sequence[str | Column],
    name: str = "row_num",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order_by`` order, gap-free.

    Rows equal in every sort column take consecutive numbers in an
    unspecified order. The result is the same as
    ``row_number() over (order by ...)`` for any input split.
    """
    stored = _tagged(df, order_by, num_partitions)
    counts = stored.groupBy("_part").agg((F.max("_local") + 1).alias("_w"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # One row per written partition, so this window and the broadcast stay small.
    offsets = counts.select("_part", (F.sum("_w").over(running) - F.col("_w")).alias("_offset"))
    numbered = stored.join(F.broadcast(offsets), "_part", "inner")
    return numbered.withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("bigint")).drop(
        "_part", "_local", "_offset"
    )


def exclusive_prefix_sums(
    df: DataFrame,
    order_by: Sequence[str | Column],
    weights: dict[str, str | Column],
    num_partitions: int | None = None,
) -> DataFrame:
    """Add one column per entry of ``weights``: the sum of that weight over all rows
    strictly before each row in ``order_by`` order.

    All sums share one sort and one materialisation. Used to give every
    parent the first surrogate number of each kind of child, so child rows
    are numbered in a narrow projection after ``explode`` instead of sorting
    the (much larger) child tables.
    """
    names = list(weights)
    tmp = {n: f"_w{i}" for i, n in enumerate(names)}
    with_w = df.select(
        "*",
        *[
            (F.col(w) if isinstance(w, str) else w).cast("bigint").alias(tmp[n])
            for n, w in weights.items()
        ],
    )
    stored = _tagged(with_w, order_by, num_partitions)
    per_part = stored.groupBy("_part").agg(*[F.sum(tmp[n]).alias(f"{tmp[n]}_p") for n in names])
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # One row per written partition: small by construction, so the
    # unpartitioned running total and the broadcast are both bounded.
    offsets = per_part.select(
        "_part",
        *[
            (F.sum(f"{tmp[n]}_p").over(running) - F.col(f"{tmp[n]}_p")).alias(f"{tmp[n]}_o")
            for n in names
        ],
    )
    within = Window.partitionBy("_part").orderBy("_local").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = stored.select(
        "*", *[(F.sum(tmp[n]).over(within) - F.col(tmp[n])).alias(f"{tmp[n]}_b") for n in names]
    )
    out = local.join(F.broadcast(offsets), "_part", "inner").select(
        *df.columns,
        *[(F.col(f"{tmp[n]}_o") + F.col(f"{tmp[n]}_b")).cast("bigint").alias(n) for n in names],
    )
    return out


def exclusive_prefix_sum(
    df: DataFrame,
    order_by: Sequence[str | Column],
    weight: str | Column,
    name: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the sum of ``weight`` over all rows strictly before each row in ``order_by`` order."""
    return exclusive_prefix_sums(df, order_by, {name: weight}, num_partitions)
