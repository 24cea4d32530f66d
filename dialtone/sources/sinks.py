"""Table sinks without a catalog: create, and append with schema widening.

A table is a Parquet folder at a location the caller chooses, so jobs need no
metastore and every executor writes its own files in parallel. Each sink returns
the table read back from storage, so callers continue from the stored rows rather
than from the lineage that produced them.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


def create_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new table at ``path``; fails if the table already exists."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def create_tables(frames: dict[str, DataFrame], max_parallel: int = 4) -> dict[str, DataFrame]:
    """Write several independent tables (``path -> frame``) as concurrent Spark jobs.

    Jobs submitted from separate threads share the cluster, so small
    tables do not wait for each other and large ones overlap their tails.
    Returns each table read back, keyed by path.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(max_parallel, len(frames)))) as pool:
        futures = {path: pool.submit(create_table, df, path) for path, df in frames.items()}
        return {path: f.result() for path, f in futures.items()}


def read_existing(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path`` with all appended columns merged, or None if it does not exist."""
    try:
        return spark.read.option("mergeSchema", "true").parquet(path)
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def widened_schema(current: T.StructType, batch: T.StructType) -> T.StructType:
    """The table schema after appending ``batch``: current columns, then new ones.

    A column present in both with a different type is rejected, since an
    append never rewrites existing rows.
    """
    fields = {f.name: f for f in current.fields}
    for f in batch.fields:
        if f.name in fields and fields[f.name].dataType != f.dataType:
            raise ValueError(
                f"column {f.name!r} is {fields[f.name].dataType.simpleString()} in the table "
                f"but {f.dataType.simpleString()} in the batch"
            )
    extra = [
        T.StructField(f.name, f.dataType, True) for f in batch.fields if f.name not in fields
    ]
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in current.fields] + extra)


def append_evolving(df: DataFrame, path: str) -> DataFrame:
    """Append ``df`` to the table at ``path``, creating it or adding new columns as needed.

    Existing files are never rewritten: new columns are added to the table
    schema (files written before read them as NULL), and columns the batch
    lacks are appended as NULL. An empty batch writes nothing and leaves the
    schema as it was. One writer at a time is assumed, as Parquet folders
    have no transaction log.
    """
    spark = df.sparkSession
    if df.isEmpty():
        existing = read_existing(spark, path)
        return existing if existing is not None else df
    existing = read_existing(spark, path)
    if existing is None:
        # No table yet (or an empty folder): the first batch defines the schema.
        df.write.mode("append").parquet(path)
        return spark.read.parquet(path)
    schema = widened_schema(existing.schema, df.schema)
    present = set(df.columns)
    batch = df.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )
    batch.write.mode("append").parquet(path)
    return spark.read.option("mergeSchema", "true").parquet(path).select(
        *[f.name for f in schema.fields]
    )
