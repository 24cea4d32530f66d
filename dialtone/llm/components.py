"""Connected components of an unbounded set of links, without gathering any of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtone.session import fresh_folder


def stored(df: DataFrame, reader: SparkSession | None = None, options: dict[str, str] | None = None) -> DataFrame:
    """The same rows, written to and read from the shared folder: computed once, and safe from lost executors.

    ``reader`` is the session that reads them, if not that of ``df``; ``options`` are Parquet's for writing.
    """
    path = fresh_folder(df.sparkSession, "stored")
    df.write.options(**(options or {})).parquet(path)
    return (reader or df.sparkSession).read.parquet(path)


def _large_star(links: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the node's smallest neighbour."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b")
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    moved = down.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).filter("a > b").distinct()


def _digest(links: DataFrame) -> tuple:
    """Number and sum of hashes of the links: equal for equal sets, in any order."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node in links (a, b).

    Alternates large-star and small-star steps, which take a number of rounds
    logarithmic in the size of a component. Each round's links are written to
    the shared folder, which cuts the lineage. Nodes linked only with
    themselves, and NULLs, do not appear.
    """
    now = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct())
    mark = _digest(now)
    while mark[0]:
        now = stored(_small_star(_large_star(now)))
        before, mark = mark, _digest(now)
        if before == mark:
            break
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
