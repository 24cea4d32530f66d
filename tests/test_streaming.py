"""Streaming jobs over small made-up inputs that arrive as several files, with restarts."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal


from dialtone.session import fresh_folder
from dialtone.streaming import jobs

T0 = dt.datetime(2025, 1, 15)
USAGE = ("usage_id string, customer_id string, usage_month string, voice_minutes int, sms_count int, "
         "data_usage_gb decimal(10,2), roaming_charges decimal(10,2), overage_charges decimal(10,2), "
         "international_calls int, peak_usage_hours int")
LOG = ("job_name string, status string, transcript_uri string, completion_time timestamp, "
       "failure_reason string, error string, polled_at timestamp")


def _drop(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, name))


def _stream(spark, folder, schema):
    return spark.readStream.schema(spark.createDataFrame([], schema).schema).option(
        "maxFilesPerTrigger", "1").option("recursiveFileLookup", "true").parquet(folder)


def _usage_row(i, month="2024-01"):
    return (f"U{i}", f"C{i % 3}", month, i, i, None, None, Decimal("1.00"), i, i)


def test_usage_dedup_drops_late_copies_across_restarts(spark):
    base = fresh_folder(spark, "t_usage")
    src, sink, ck = f"{base}/src", f"{base}/sink", f"{base}/ck"
    os.makedirs(src)
    _drop(spark, src, "b1", [_usage_row(1), _usage_row(2), _usage_row(2)], USAGE)
    _drop(spark, src, "b2", [_usage_row(3), _usage_row(1)], USAGE)
    jobs.run_to_completion(jobs.usage_dedup(_stream(spark, src, USAGE), sink, ck))
    assert sorted(r.usage_id for r in spark.read.parquet(sink).collect()) == ["U1", "U2", "U3"]
    # Restart: a later copy and one new row.
    _drop(spark, src, "b3", [_usage_row(2), _usage_row(4), _usage_row(4, "2024-02")], USAGE)
    jobs.run_to_completion(jobs.usage_dedup(_stream(spark, src, USAGE), sink, ck))
    got = sorted((r.usage_id, r.usage_month) for r in spark.read.parquet(sink).collect())
    assert got == [("U1", "2024-01"), ("U2", "2024-01"), ("U3", "2024-01"), ("U4", "2024-01"), ("U4", "2024-02")]


def test_job_outcomes_late_row_replaces_earlier_answer(spark):
    base = fresh_folder(spark, "t_outcomes")
    src, sink, ck = f"{base}/src", f"{base}/sink", f"{base}/ck"
    os.makedirs(src)
    m = dt.timedelta(minutes=1)
    _drop(spark, src, "b1", [
        ("j1", "ERROR", None, None, None, "x", T0 + m),
        ("j1", "COMPLETED", "u1", T0 + 5 * m, None, None, T0 + 5 * m),
        ("j2", "IN_PROGRESS", None, None, None, None, T0 + m),
    ], LOG)
    jobs.run_to_completion(jobs.job_outcomes(_stream(spark, src, LOG), sink, ck))
    first = {r.job_name: r.status for r in jobs.read_job_outcomes(spark, sink).collect()}
    assert first == {"j1": "COMPLETED"}
    _drop(spark, src, "b2", [
        ("j1", "FAILED", None, T0 + 2 * m, "late", None, T0 + 2 * m),
        ("j2", "COMPLETED", "u2", T0 + 3 * m, None, None, T0 + 3 * m),
        ("j2", "COMPLETED", "u2", T0 + 3 * m, None, None, T0 + 3 * m),
    ], LOG)
    jobs.run_to_completion(jobs.job_outcomes(_stream(spark, src, LOG), sink, ck))
    rows = jobs.read_job_outcomes(spark, sink).collect()
    assert {r.job_name: (r.status, r.polled_at) for r in rows} == {
        "j1": ("FAILED", T0 + 2 * m), "j2": ("COMPLETED", T0 + 3 * m)}


def test_new_audio_files_restart_emits_nothing_twice(spark):
    base = fresh_folder(spark, "t_audio")
    src, sink, ck = f"{base}/src", f"{base}/sink", f"{base}/ck"
    os.makedirs(src)
    schema = "file_key string, file_name string, size_bytes bigint, last_modified timestamp"
    _drop(spark, src, "b1", [("a/x.wav", "x.wav", 1, T0), ("a/n.txt", "n.txt", 1, T0), ("a/old.mp3", "old.mp3", 1, T0)], schema)
    raw = spark.createDataFrame([("a/old.mp3",), (None,)], "file_key string")
    jobs.run_to_completion(jobs.new_audio_files(_stream(spark, src, schema), raw, sink, ck))
    jobs.run_to_completion(jobs.new_audio_files(_stream(spark, src, schema), raw, sink, ck))
    assert [r.file_key for r in spark.read.parquet(sink).collect()] == ["a/x.wav"]
    _drop(spark, src, "b2", [("a/x.wav", "x.wav", 1, T0), ("b/y.ogg", "y.ogg", 2, T0)], schema)
    jobs.run_to_completion(jobs.new_audio_files(_stream(spark, src, schema), raw, sink, ck))
    assert sorted(r.file_key for r in spark.read.parquet(sink).collect()) == ["a/x.wav", "b/y.ogg"]


def test_call_summary_partials_match_batch(spark):
    from dialtone.operators import transcripts as tr
    from dialtone.sources.tables import RAW_TRANSCRIPTIONS_SCHEMA

    doc = ('{"results": {"transcripts": [{"transcript": "Hi"}], "speaker_labels": {"segments": ['
           '{"speaker_label": "spk_0", "start_time": "1.0", "end_time": "4.0"},'
           '{"speaker_label": "spk_1", "start_time": "5.0", "end_time": "5.5"}]}}}')
    base = fresh_folder(spark, "t_summary")
    src, sink, ck = f"{base}/src", f"{base}/sink", f"{base}/ck"
    os.makedirs(src)
    rows = [(f"j{i}", f"k{i}", f"{i}.wav", "Hi", doc, T0 + dt.timedelta(hours=i), T0) for i in range(4)]
    _drop(spark, src, "b1", rows[:2], RAW_TRANSCRIPTIONS_SCHEMA)
    _drop(spark, src, "b2", rows[2:], RAW_TRANSCRIPTIONS_SCHEMA)
    stream = spark.readStream.schema(RAW_TRANSCRIPTIONS_SCHEMA).option("maxFilesPerTrigger", "1").option(
        "recursiveFileLookup", "true").parquet(src)
    jobs.run_to_completion(jobs.call_summary_partials(stream, sink, ck))
    got = jobs.read_call_summary(spark, sink).first()
    want = tr.call_summary(tr.utterances_from_raw(spark.createDataFrame(rows, RAW_TRANSCRIPTIONS_SCHEMA))).first()
    assert tuple(got) == tuple(want)


def test_transcript_ingest_appends_each_job_once_across_restarts(spark):
    from dialtone.sources.sinks import create_table
    from dialtone.sources.tables import RAW_TRANSCRIPTIONS_SCHEMA

    base = fresh_folder(spark, "t_ingest")
    src, ck, raw_path = f"{base}/src", f"{base}/ck", f"{base}/raw"
    os.makedirs(src)
    m = dt.timedelta(minutes=1)
    submitted = spark.createDataFrame([
        (f"j{i}", "SUBMITTED", f"a/{i}.wav", f"{i}.wav", "m", T0, None) for i in range(1, 5)
    ], "job_name string, status string, file_key string, file_name string, media_uri string, "
       "submit_time timestamp, error string")
    log = spark.createDataFrame([
        (f"j{i}", "COMPLETED", f"u{i}", T0 + m, None, None, T0 + m) for i in range(1, 5)
    ], LOG)
    # Made-up result documents; u3 is deliberately truncated.
    doc = '{"results": {"transcripts": [{"transcript": "t%d"}]}}'
    docs_schema = "transcript_uri string, transcript_json string"
    create_table(spark.createDataFrame([("j0", "k0", "0.wav", "old", "{}", T0, T0)], RAW_TRANSCRIPTIONS_SCHEMA), raw_path)
    _drop(spark, src, "b1", [("u1", doc % 1), ("u2", doc % 2), ("u2", doc % 2)], docs_schema)
    _drop(spark, src, "b2", [("u3", '{"results": '), ("u1", doc % 1)], docs_schema)

    def run():
        stream = _stream(spark, src, docs_schema)
        query = jobs.transcript_ingest(stream, submitted, log, raw_path, T0, ck)
        jobs.run_to_completion(query)
        return sorted(r.job_name for r in spark.read.parquet(raw_path).collect())

    assert run() == ["j0", "j1", "j2"]
    assert run() == ["j0", "j1", "j2"]
    _drop(spark, src, "b3", [("u4", doc % 4), ("u2", doc % 2)], docs_schema)
    assert run() == ["j0", "j1", "j2", "j4"]
    texts = {r.job_name: r.transcript_text for r in spark.read.parquet(raw_path).collect()}
    assert texts["j4"] == "t4" and texts["j0"] == "old"


def test_outcomes_before_any_batch_are_empty(spark):
    out = jobs.read_job_outcomes(spark, f"{fresh_folder(spark, 't_none')}/sink")
    assert out.count() == 0 and out.columns == ["job_name", "status", "transcript_uri", "completion_time", "polled_at"]
