"""Readers: Parquet tables in a folder, catalog tables, streams.

A "data folder" holds one Parquet file or directory per table, named
``<table>.parquet``. Reads are lazy; the column pruning and filters of the
query that uses them reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in a data folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, folder: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Table ``name`` of a data folder, optionally only some columns."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def scan_table(
    spark: SparkSession, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """A catalog table or view, or a Parquet path (anything containing '/')."""
    df = spark.read.parquet(name) if "/" in name else spark.table(name)
    return df.select(*columns) if columns else df


FILE_LISTING_SCHEMA = T.StructType(
    [
        T.StructField("file_key", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("last_modified", T.TimestampType()),
    ]
)

RAW_TRANSCRIPTIONS_SCHEMA = T.StructType(
    [
        T.StructField("job_name", T.StringType()),
        T.StructField("file_key", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("transcript_text", T.StringType()),
        T.StructField("transcript_json", T.StringType()),
        T.StructField("transcription_timestamp", T.TimestampType()),
        T.StructField("ingestion_timestamp", T.TimestampType()),
    ]
)


def stream_table(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Table ``name`` of a data folder read as a file stream with the table's own schema.

    The path is a one-name glob, which the file stream source accepts for a
    single Parquet file as well as for a folder of part files; new files
    that land in a folder table are picked up by later micro-batches.
    """
    schema = read_table(spark, folder, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{{{name}.parquet}}")
