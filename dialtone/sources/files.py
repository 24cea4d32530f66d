"""Storage readers: file listings and whole-file JSON documents.

Spark's own file sources leave out empty files and names that begin with ``_`` or ``.``.
These readers leave out nothing. Folders are listed and files are read in Spark tasks
through Arrow's file systems, which open local paths and ``file:``, ``s3:``, ``gs:``,
``abfs:`` and ``hdfs:`` locations.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtone.session import fresh_folder
from dialtone.sources.tables import FILE_LISTING_SCHEMA

READ_AT_ONCE = 16 << 20

_FOUND = "path string, is_folder boolean, size_bytes long, last_modified timestamp"


def open_location(location: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    if re.match(r"[a-zA-Z][a-zA-Z0-9+.-]*://(?!/)", location):
        return fs.FileSystem.from_uri(location)
    return fs.LocalFileSystem(), os.path.abspath(re.sub(r"^file:(//)?", "", location))


def _list_folders(root: str, recursive: bool):
    """A task that lists each folder it is given; a missing one holds nothing."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = open_location(root)
        for batch in batches:
            for folder in batch.column("path").to_pylist():
                found = store.get_file_info(fs.FileSelector(folder, recursive=recursive, allow_not_found=True))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([f.path for f in found], pa.string()), pa.array([f.type == fs.FileType.Directory for f in found], pa.bool_()),
                     pa.array([f.size for f in found], pa.int64()), pa.array([f.mtime for f in found], pa.timestamp("us", "UTC"))],
                    ["path", "is_folder", "size_bytes", "last_modified"])

    return listed


def _all_files(spark: SparkSession, location: str) -> DataFrame:
    """Every file below a location; the folders in it are listed side by side.

    A ``.name.crc`` beside a file ``name`` is a checksum that the storage client added, not a file of its own.
    """
    _, base = open_location(location)
    top = spark.createDataFrame([(base,)], "path string").mapInArrow(_list_folders(location, False), _FOUND)
    path = fresh_folder(spark, "listing")
    top.write.parquet(path)
    top = spark.read.parquet(path)
    below = top.filter("is_folder").select("path").repartition(spark.sparkContext.defaultParallelism, "path")
    found = top.union(below.mapInArrow(_list_folders(location, True), _FOUND)).filter("not is_folder").drop("is_folder")
    checked = F.regexp_extract("path", r"(?s)^(.*/)\.([^/]+)\.crc$", 1), F.regexp_extract("path", r"(?s)^(.*/)\.([^/]+)\.crc$", 2)
    sums = found.select("path", F.concat(*checked).alias("of")).filter("of <> ''")
    added = sums.join(found.select(F.col("path").alias("of")), "of", "left_semi").select("path")
    return found.join(added, "path", "left_anti")


def list_files(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """Key, base name, size and modification time of every file under ``root/prefix``.

    Keys are relative to ``root``. Empty files and hidden names are listed too. A missing
    folder gives a typed empty frame.
    """
    _, base = open_location(root)
    location = f"{root.rstrip('/')}/{prefix.strip('/')}" if prefix else root
    key = F.substring("path", len(base.rstrip("/")) + 2, 1 << 30)
    return _all_files(spark, location).select(
        key.alias("file_key"), F.substring_index("path", "/", -1).alias("file_name"), "size_bytes", "last_modified").to(FILE_LISTING_SCHEMA)


def read_transcript_docs(spark: SparkSession, folder: str) -> DataFrame:
    """One row per file of ``folder``: its base name and whole text, byte for byte.

    Trailing newlines, non-ASCII text and even broken UTF-8 survive unchanged, and an empty
    file gives an empty text. About ``READ_AT_ONCE`` bytes are held in a task at a time.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = open_location(folder)
        names, texts, held = [], [], 0
        for batch in batches:
            for path in batch.column("path").to_pylist():
                with store.open_input_stream(path) as stream:
                    texts.append(stream.read())
                names.append(path.rpartition("/")[2])
                held += len(texts[-1])
                if held >= READ_AT_ONCE:
                    yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(texts, pa.binary())], ["file_name", "content"])
                    names, texts, held = [], [], 0
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(texts, pa.binary())], ["file_name", "content"])

    files = _all_files(spark, folder).select("path").repartition("path")
    return files.mapInArrow(read, "file_name string, content binary").select(
        "file_name", F.col("content").cast("string").alias("transcript_json"))
