"""Joins that stay balanced when one key holds a large share of the rows.

A sort-merge join sends every row of a key to one task. When one customer
owns a third of all measurements, that task does a third of the work.
``salted_join`` finds such hot keys first and spreads their rows:

1. Count fact rows per key (partial aggregation on the map side).
2. A key is hot when it has more rows than an even share per shuffle
   partition. There can be at most as many hot keys as partitions, so the
   hot-key table has a proven size bound and is broadcast.
3. Each hot key is cut into as many pieces as it holds even shares, so a piece
   is about one share whatever the data or the cluster. Its fact rows get the
   number of their piece from a hash of the row; all other rows are piece 0.
   Dimension rows of hot keys are repeated once per piece.
4. The join runs on (key, piece). The result equals the plain join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_keys(facts: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    """Keys holding more than an even per-partition share of ``facts``, and their ``pieces``.

    ``pieces`` is the number of even shares a key holds, rounded up. There are at
    most ``partitions`` such keys, with twice as many pieces together.

    Two scans of the key column only: one total row count (a single number
    read back) and one partial aggregation per key.
    """
    spark = facts.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    total = facts.select(key).count()
    counts = facts.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return counts.filter(F.col("_n") * parts > F.lit(total)).select(
        key, F.ceil(F.col("_n") * parts / F.lit(total)).alias("pieces"))


def salted_join(facts: DataFrame, dims: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    """Inner join of ``facts`` and ``dims`` on ``key`` with each hot key spread over tasks by its share."""
    hot = F.broadcast(hot_keys(facts, key, partitions).withColumnRenamed("pieces", "_pieces"))
    pieces = F.coalesce("_pieces", F.lit(1).cast("bigint"))
    row_hash = F.xxhash64(*[F.col(c) for c in facts.columns])
    cut_facts = facts.join(hot, key, "left").withColumn("_piece", F.pmod(row_hash, pieces)).drop("_pieces")
    cut_dims = dims.join(hot, key, "left").withColumn(
        "_piece", F.explode(F.sequence(F.lit(0).cast("bigint"), pieces - 1))).drop("_pieces")
    return cut_facts.join(cut_dims, [key, "_piece"], "inner").drop("_piece")
