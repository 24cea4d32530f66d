"""Sinks (schema-widening append) and storage readers (file listing, whole documents)."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql.utils import AnalysisException

from dialtone.session import fresh_folder
from dialtone.sources.files import list_files, read_transcript_docs
from dialtone.sources.sinks import append_evolving, create_table, widened_schema


def test_append_widens_schema_and_skips_empty_batches(spark):
    path = f"{fresh_folder(spark, 'append')}/raw"
    create_table(spark.createDataFrame([("j1", "t1"), ("j1", "t1")], "job_name string, text string"), path)
    empty = spark.createDataFrame([], "job_name string, text string, language_code string")
    same = append_evolving(empty, path)
    assert same.columns == ["job_name", "text"] and same.count() == 2
    batch = spark.createDataFrame([("j2", "t2", "en-US")], "job_name string, text string, language_code string")
    out = append_evolving(batch, path)
    assert out.columns == ["job_name", "text", "language_code"]
    rows = sorted((r.job_name, r.language_code) for r in out.collect())
    assert rows == [("j1", None), ("j1", None), ("j2", "en-US")]
    partial = spark.createDataFrame([("j3",)], "job_name string")
    assert append_evolving(partial, path).filter("job_name = 'j3'").first().text is None


def test_append_rejects_type_changes(spark):
    path = f"{fresh_folder(spark, 'append')}/t"
    create_table(spark.createDataFrame([(1,)], "x int"), path)
    with pytest.raises(ValueError):
        append_evolving(spark.createDataFrame([("a",)], "x string"), path)
    a = spark.createDataFrame([], "x int, y string").schema
    assert widened_schema(a, spark.createDataFrame([], "z double").schema).names == ["x", "y", "z"]


def test_append_creates_missing_table(spark):
    path = f"{fresh_folder(spark, 'append')}/new"
    out = append_evolving(spark.createDataFrame([(1,)], "x int"), path)
    assert out.count() == 1
    empty_folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert append_evolving(spark.createDataFrame([(2,)], "x int"), empty_folder).count() == 1


def test_list_files(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(f"{root}/calls/east", exist_ok=True)
    os.makedirs(f"{root}/calls/empty-folder", exist_ok=True)
    bodies = {"calls/east/a b.wav": b"12345", "calls/east/réunion.mp3": b"xy", "top.txt": b"z", "calls/_empty": b"", ".hidden": b"h",
              ".top.txt.crc": b"sum", ".alone.crc": b"1"}
    for name, body in bodies.items():
        with open(f"{root}/{name}", "wb") as fh:
            fh.write(body)
    t = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc).timestamp()
    os.utime(f"{root}/top.txt", (t, t))
    got = {r.file_key: r for r in list_files(spark, root).collect()}
    assert set(got) == set(bodies) - {".top.txt.crc"} and got["calls/_empty"].size_bytes == 0
    assert got["calls/east/a b.wav"].size_bytes == 5 and got["calls/east/a b.wav"].file_name == "a b.wav"
    assert got["top.txt"].last_modified == dt.datetime(2024, 6, 1)
    assert {r.file_key for r in list_files(spark, root, "calls").collect()} == {
        "calls/east/a b.wav", "calls/east/réunion.mp3", "calls/_empty"}
    here = os.getcwd()
    try:
        os.chdir(os.path.dirname(root))
        rel = {r.file_key for r in list_files(spark, os.path.basename(root)).collect()}
    finally:
        os.chdir(here)
    assert rel == set(got)
    missing = list_files(spark, root, "no/such/prefix")
    assert missing.count() == 0 and missing.columns == ["file_key", "file_name", "size_bytes", "last_modified"]


def test_read_transcript_docs_is_byte_exact(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up documents: one with a newline and accents, one malformed.
    docs = {"a.json": '{"results": {"transcripts": [{"transcript": "Réunion\\nOK"}]}}\n',
            "b.json": '{"results": ', "_empty.json": "", ".hidden%20 name": "{}"}
    for name, text in docs.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    got = {r.file_name: r.transcript_json for r in read_transcript_docs(spark, folder).collect()}
    assert got == docs


def test_stored_and_expected_documents_are_compared(spark):
    from dialtone.operators.ingest import reconcile_documents

    stored = spark.createDataFrame([("a",), ("a",), ("É",), ("_x",)], "file_name string")
    log = [("j1", "COMPLETED", "s3://b/a"), ("j1", "COMPLETED", "s3://b/a"), ("j2", "COMPLETED", "s3://c/a"), ("j3", "COMPLETED", "s3://b/é"),
           ("j4", "FAILED", "s3://b/_x"), ("j5", "COMPLETED", None), ("j6", "COMPLETED", "s3://b/")]
    got = reconcile_documents(stored, spark.createDataFrame(log, "job_name string, status string, transcript_uri string"))
    assert sorted(map(tuple, got.collect())) == [("_x", "unclaimed", 0), ("a", "matched", 2), ("É", "unclaimed", 0), ("é", "missing", 1)]


def test_create_never_overwrites(spark):
    from dialtone.sources.tables import scan_table

    path = f"{fresh_folder(spark, 'create')}/t"
    create_table(spark.createDataFrame([(1,), (2,)], "x int"), path)
    with pytest.raises(AnalysisException):
        create_table(spark.createDataFrame([(3,)], "x int"), path)
    assert sorted(r.x for r in scan_table(spark, path, ["x"]).collect()) == [1, 2]
