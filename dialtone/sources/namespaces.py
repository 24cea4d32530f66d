"""Tables and views in a catalog namespace, replaced by name without touching anything else there.

A replacement is first written in full under a name of its own. Only then does it take
the place of the old table, whose files the catalog removes. A job that stops midway
leaves the old table readable, and the next replacement clears what was left behind.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtone.sources.sinks import widened_schema

_STAGED = "__next_"


def create_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> str:
    """Create a namespace if it is missing, in the warehouse or at ``location``."""
    place = "" if location is None else " LOCATION '" + location.replace("\\", "\\\\").replace("'", "\\'") + "'"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}{place}")
    return namespace


def objects(spark: SparkSession, namespace: str) -> dict[str, str]:
    """``table`` or ``view`` by name, for everything stored in the namespace."""
    return {t.name: "view" if t.tableType == "VIEW" else "table" for t in spark.catalog.listTables(namespace) if not t.isTemporary}


def drop_objects(spark: SparkSession, namespace: str, names: Sequence[str]) -> None:
    """Drop the named tables and views where they exist, and no others."""
    there = objects(spark, namespace)
    for name in names:
        if name in there:
            spark.sql(f"DROP {there[name].upper()} {namespace}.`{name}`")


def stage_table(df: DataFrame, namespace: str, name: str) -> DataFrame:
    """Write ``df`` in full as the next version of a table, which readers don't see yet."""
    staged = f"{namespace}.{name}{_STAGED}{uuid.uuid4().hex[:12]}"
    df.write.saveAsTable(staged)
    return df.sparkSession.table(staged)


def switch_tables(spark: SparkSession, namespace: str, names: Sequence[str]) -> dict[str, DataFrame]:
    """Put the staged version of each named table in place of the old one, and return the tables."""
    for name in names:
        versions = [t for t in objects(spark, namespace) if t.startswith(name + _STAGED)]
        if len(versions) != 1:
            raise ValueError(f"{namespace}.{name} has {len(versions)} staged versions, not one")
        drop_objects(spark, namespace, [name])
        spark.sql(f"ALTER TABLE {namespace}.`{versions[0]}` RENAME TO {namespace}.`{name}`")
    return {name: spark.table(f"{namespace}.`{name}`") for name in names}


def clear_staged(spark: SparkSession, namespace: str, names: Sequence[str]) -> None:
    """Drop versions of the named tables that a stopped job staged and never switched to."""
    left = re.compile(f"({'|'.join(map(re.escape, names))}){_STAGED}[0-9a-f]{{12}}")
    drop_objects(spark, namespace, [t for t in objects(spark, namespace) if left.fullmatch(t)])


def replace_tables(spark: SparkSession, namespace: str, frames: Mapping[str, DataFrame], max_parallel: int = 4) -> dict[str, DataFrame]:
    """Replace the named tables by ``frames``, which may read the old versions; written side by side."""
    clear_staged(spark, namespace, list(frames))
    with ThreadPoolExecutor(max_parallel) as pool:
        list(pool.map(lambda item: stage_table(item[1], namespace, item[0]), frames.items()))
    return switch_tables(spark, namespace, list(frames))


def replace_views(spark: SparkSession, namespace: str, queries: Mapping[str, str]) -> None:
    """Store each query as a view; names in it mean the tables and views of the namespace."""
    before = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(namespace)
    try:
        for name, query in queries.items():
            if objects(spark, namespace).get(name) == "table":
                drop_objects(spark, namespace, [name])
            spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS {query}")
    finally:
        spark.catalog.setCurrentDatabase(before)


def append_rows(df: DataFrame, table: str) -> DataFrame:
    """Append to a catalog table, creating it or adding new columns; stored rows are never rewritten."""
    spark = df.sparkSession
    if spark.catalog.tableExists(table):
        old = spark.table(table).schema
        schema = widened_schema(old, df.schema)
        if extra := schema.fields[len(old.fields) :]:
            spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in extra)})")
        df = df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema])
    df.write.mode("append").saveAsTable(table)
    return spark.table(table)


def contents(spark: SparkSession, namespace: str) -> DataFrame:
    """``object_name``, ``object_type`` and ``n_rows`` of every table and view in the namespace."""
    found = spark.createDataFrame([], "object_name string, object_type string, n_rows bigint")
    for name, kind in sorted(objects(spark, namespace).items()):
        rows = spark.table(f"{namespace}.`{name}`").agg(F.count(F.lit(1)).alias("n_rows"))
        found = found.union(rows.select(F.lit(name), F.lit(kind), "n_rows"))
    return found
