"""Repeated and stopped ingestion runs on a few made-up jobs with hand-worked results."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from dialtone.plans import transcript_ingest as runs
from dialtone.session import fresh_folder
from dialtone.sources import namespaces

NOON = dt.datetime(2025, 1, 1, 12, tzinfo=dt.timezone.utc)


def minutes(n):
    return NOON + dt.timedelta(minutes=n)


def document(text, segments):
    parts = ", ".join(f'{{"speaker_label": "s", "start_time": "{i}", "end_time": "{i + 1}"}}' for i in range(segments))
    return f'{{"results": {{"transcripts": [{{"transcript": "{text}"}}], "speaker_labels": {{"segments": [{parts}]}}}}}}'


@pytest.fixture
def case(spark):
    """Job a is done after 1 minute, b after 5, c never; x was ingested before and is finished again."""
    jobs = spark.createDataFrame([(j, "SUBMITTED", f"{j}.wav", f"{j}.wav", NOON) for j in "abcx"],
                                 "job_name string, status string, file_key string, file_name string, submit_time timestamp")
    log = [(j, "COMPLETED", f"u/{j}", minutes(n), None, minutes(n)) for j, n in (("a", 1), ("b", 5), ("x", 1))]
    log = spark.createDataFrame(log, "job_name string, status string, transcript_uri string, completion_time timestamp, failure_reason string, polled_at timestamp")
    docs = spark.createDataFrame([(f"u/{j}", document(j, n)) for j, n in (("a", 2), ("b", 3), ("x", 1))], "transcript_uri string, transcript_json string")
    namespace = namespaces.create_namespace(spark, f"runs_{uuid.uuid4().hex[:8]}", fresh_folder(spark, "runs"))
    raw = spark.createDataFrame([("x", "x.wav", "x.wav", "old", document("old", 1), NOON, NOON)],
                                "job_name string, file_key string, file_name string, transcript_text string, transcript_json string, "
                                "transcription_timestamp timestamp, ingestion_timestamp timestamp")
    raw.write.saveAsTable(f"{namespace}.raw_transcriptions")

    def start(n):
        return runs.ingest_transcripts(spark, jobs, log.filter(log.polled_at <= minutes(n)), docs, namespace, minutes(n))

    return namespace, start


def logged(spark, namespace):
    rows = spark.table(f"{namespace}.ingestion_runs").orderBy("run_number").selectExpr(
        "run_number", "unix_seconds(run_ts)", "appended_rows", "raw_rows", "utterance_rows").collect()
    return [(n, (t - int(NOON.timestamp())) // 60, *rest) for n, t, *rest in map(tuple, rows)]


WANTED = [(1, 2, 1, 2, 3), (2, 9, 1, 3, 6), (3, 9, 0, 3, 6)]


def test_each_run_adds_what_is_new(spark, case):
    namespace, start = case
    first = start(2)
    assert [r.job_name for r in first.collect()] == ["a"]
    assert [r.job_name for r in start(9).collect()] == ["b"]
    assert start(9).count() == 0
    assert [r.transcript_text for r in first.collect()] == ["a"]
    assert logged(spark, namespace) == WANTED
    raw = {r.job_name: r.transcript_text for r in spark.table(f"{namespace}.raw_transcriptions").collect()}
    assert raw == {"a": "a", "b": "b", "x": "old"}
    assert set(namespaces.objects(spark, namespace)) == {
        "raw_transcriptions", "call_transcripts", "speaker_utterances", "call_summary", "ingestion_runs"}


class Stopped(Exception):
    pass


def stopping(monkeypatch, where, when, after):
    """Let the ``when``-th call of a step fail, before or after its work."""
    real, calls = getattr(runs, where), []

    def step(*args, **kwargs):
        calls.append(1)
        if len(calls) == when and not after:
            raise Stopped
        result = real(*args, **kwargs)
        if len(calls) == when:
            raise Stopped
        return result

    monkeypatch.setattr(runs, where, step)


@pytest.mark.parametrize("where,when,after", [
    ("create_table", 1, True), ("append_rows", 1, False), ("append_rows", 1, True), ("replace_tables", 1, True),
    ("append_rows", 2, False), ("append_rows", 2, True)])
def test_a_stopped_run_is_completed(spark, case, monkeypatch, where, when, after):
    namespace, start = case
    with monkeypatch.context() as patch:
        stopping(patch, where, when, after)
        with pytest.raises(Stopped):
            start(2)
    start(2)
    start(9)
    start(9)
    assert logged(spark, namespace) == WANTED


def test_a_later_start_completes_the_stopped_run_first(spark, case, monkeypatch):
    namespace, start = case
    with monkeypatch.context() as patch:
        stopping(patch, "append_rows", 1, False)
        with pytest.raises(Stopped):
            start(2)
    start(9)
    assert logged(spark, namespace) == WANTED[:2]
