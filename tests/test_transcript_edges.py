"""Edge cases of the ingestion steps and transcript tables on small inputs built here.

Keys, job names and documents below are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import json


from pyspark.sql import functions as F

from dialtone.operators import ingest
from dialtone.operators import transcripts as tr
from dialtone.sources.tables import FILE_LISTING_SCHEMA, RAW_TRANSCRIPTIONS_SCHEMA

T0 = dt.datetime(2025, 1, 15, 0, 0, 0)
JOBS = "job_name string, status string, file_key string, file_name string, media_uri string, submit_time timestamp, error string"
LOG = ("job_name string, status string, transcript_uri string, completion_time timestamp, "
       "failure_reason string, error string, polled_at timestamp")
DOCS = "transcript_uri string, transcript_json string"

VALID_DOC = json.dumps({"results": {
    "transcripts": [{"transcript": "Hello. Hi."}],
    "speaker_labels": {"segments": [
        {"speaker_label": "spk_0", "start_time": "2.0", "end_time": "8.0", "items": []},
        {"speaker_label": "spk_1", "start_time": "10.0", "end_time": "13.0", "items": []}]},
    "items": [{"start_time": "2.0", "end_time": "8.0", "type": "pronunciation",
               "alternatives": [{"confidence": "0.99", "content": "Hello"}]}]}})


def _listing(spark, keys):
    rows = [(k, k.rsplit("/", 1)[-1], 10, T0) for k in keys]
    return spark.createDataFrame(rows, FILE_LISTING_SCHEMA)


def test_audio_filter_is_case_sensitive(spark):
    out = ingest.filter_audio_files(_listing(spark, ["a/x.wav", "a/Y.WAV", "a/notes.txt", "a/"]))
    assert [r.file_key for r in out.collect()] == ["a/x.wav"]


def test_job_names_formats_and_collisions(spark):
    files = _listing(spark, ["in/my call.v2.m4a", "a/x.wav", "b/x.wav", "c/noext"])
    run_ts = dt.datetime(1970, 1, 1, 0, 1, 40, tzinfo=dt.timezone.utc)
    got = {r.file_key: r for r in ingest.job_manifest(files, "s3://bucket/", run_ts).collect()}
    call = got["in/my call.v2.m4a"]
    assert call.job_name == "transcribe_my_call_v2_m4a_100"
    assert call.media_format == "mp4" and call.media_uri == "s3://bucket/in/my call.v2.m4a"
    assert (call.language_code, call.show_speaker_labels, call.max_speaker_labels) == ("en-US", True, 10)
    assert got["a/x.wav"].job_name != got["b/x.wav"].job_name
    assert got["a/x.wav"].job_name.startswith("transcribe_x_wav_100_")
    assert got["c/noext"].media_format == "mp3"


def test_no_files_and_no_raw_table(spark):
    empty = spark.createDataFrame([], FILE_LISTING_SCHEMA)
    out = ingest.unprocessed_files(ingest.filter_audio_files(empty), None)
    assert out.count() == 0 and out.schema == ingest.filter_audio_files(empty).schema
    files = _listing(spark, ["a/x.wav", "b/y.mp3"])
    assert ingest.unprocessed_files(files, None).count() == 2


def test_repeated_and_null_raw_keys_change_nothing(spark):
    files = _listing(spark, ["a/x.wav", "b/y.mp3", "c/z.ogg"])
    raw = spark.createDataFrame([("a/x.wav",), ("a/x.wav",), (None,)], "file_key string")
    assert sorted(r.file_key for r in ingest.unprocessed_files(files, raw).collect()) == ["b/y.mp3", "c/z.ogg"]
    keys = sorted(str(r.file_key) for r in ingest.processed_keys(raw).collect())
    assert keys == ["None", "a/x.wav"]


def _jobs(spark, rows):
    return spark.createDataFrame(rows, JOBS)


def test_outcomes_error_then_completed_and_deadline(spark):
    jobs = _jobs(spark, [
        ("j1", "SUBMITTED", "a/1.wav", "1.wav", "m", T0, None),
        ("j2", "SUBMITTED", "a/2.wav", "2.wav", "m", T0, None),
        ("j3", "SUBMITTED", "a/3.wav", "3.wav", "m", T0, None),
        ("j4", "FAILED", "a/4.wav", "4.wav", None, T0, "boom"),
    ])
    m = dt.timedelta(minutes=1)
    log = spark.createDataFrame([
        ("j1", "ERROR", None, None, None, "throttled", T0 + m),
        ("j1", "COMPLETED", "u1", T0 + 2 * m, None, None, T0 + 2 * m),
        ("j1", "COMPLETED", "u1", T0 + 2 * m, None, None, T0 + 2 * m),
        ("j2", "COMPLETED", "u2", T0 + 31 * m, None, None, T0 + 31 * m),
        ("j3", "FAILED", None, T0 + 3 * m, "bad audio", None, T0 + 3 * m),
        ("j3", "COMPLETED", "u3", T0 + 4 * m, None, None, T0 + 4 * m),
        ("j4", "COMPLETED", "u4", T0 + m, None, None, T0 + m),
    ], LOG)
    got = {r.job_name: r.status for r in ingest.job_outcomes(jobs, log).collect()}
    assert got == {"j1": "COMPLETED", "j2": "PENDING", "j3": "FAILED"}


def test_raw_rows_from_outcomes(spark):
    jobs = _jobs(spark, [
        ("j1", "SUBMITTED", "a/1.wav", "1.wav", "m", T0, None),
        ("j5", "SUBMITTED", "a/5.wav", "5.wav", "m", T0, None),
        ("j6", "SUBMITTED", "a/6.wav", "6.wav", "m", T0, None),
        ("j7", "SUBMITTED", "a/7.wav", "7.wav", "m", T0, None),
    ])
    outcomes = spark.createDataFrame([
        ("j1", "COMPLETED", "u1", T0, None, T0),
        ("j5", "COMPLETED", "u5", T0, None, T0),
        ("j6", "COMPLETED", "u6", T0, None, T0),
        ("j7", "COMPLETED", None, T0, None, T0),
        ("j9", "COMPLETED", "u9", T0, None, T0),
    ], "job_name string, status string, transcript_uri string, completion_time timestamp, "
       "failure_reason string, polled_at timestamp")
    docs = spark.createDataFrame([
        ("u1", VALID_DOC), ("u1", VALID_DOC),
        ("u5", '{"results": {"transcripts": [{"transcript": "cut'),  # deliberately truncated JSON
        ("u6", '{"results": {"transcripts": []}}'),
        ("u9", "{}"),
    ], DOCS)
    rows = {r.job_name: r for r in ingest.new_raw_transcriptions(outcomes, jobs, docs, T0).collect()}
    assert set(rows) == {"j1", "j9"}
    assert rows["j1"].transcript_text == "Hello. Hi." and rows["j1"].file_key == "a/1.wav"
    assert rows["j9"].file_key is None and rows["j9"].transcript_text == ""
    reasons = {r.transcript_uri: r.reason for r in tr.quarantine_bad_transcripts(docs).collect()}
    assert reasons == {"u5": "malformed", "u6": "empty_transcripts"}


def _raw(spark, rows):
    return spark.createDataFrame(rows, RAW_TRANSCRIPTIONS_SCHEMA)


def test_utterances_summary_and_empty_documents(spark):
    raw = _raw(spark, [
        ("j1", "a/1.wav", "1.wav", "Hello. Hi.", VALID_DOC, T0, T0),
        ("j2", "a/2.wav", "2.wav", "", "{}", T0, T0),
        ("j3", "a/3.wav", "3.wav", "x", VALID_DOC, None, T0),
    ])
    calls = tr.call_transcripts(raw, T0)
    assert sorted(r.job_name for r in calls.collect()) == ["j1", "j2"]
    assert calls.filter("job_name = 'j2'").first().speaker_segments is None
    utt = tr.order_utterances(tr.speaker_utterances(calls)).collect()
    assert [(u.job_name, u.duration_seconds) for u in utt] == [("j1", 6.0), ("j1", 3.0)]
    assert all(u.transcript_text == "Hello. Hi." for u in utt)
    s = tr.call_summary(tr.speaker_utterances(calls)).first()
    assert (s.total_calls, s.total_speakers, s.avg_utterance_duration_sec, s.total_audio_minutes) == (1, 2, 4.5, 0.15)


def test_speakers_count_labels_across_calls_and_bad_times(spark):
    doc_b = VALID_DOC.replace('"10.0"', '"n/a"')
    raw = _raw(spark, [
        ("j1", "k1", "1.wav", "t", VALID_DOC, T0, T0),
        ("j2", "k2", "2.wav", "t", doc_b, T0, T0),
    ])
    utt = tr.utterances_from_raw(raw)
    s = tr.call_summary(utt).first()
    assert s.total_calls == 2 and s.total_speakers == 2
    bad = utt.filter("job_name = 'j2' AND speaker_label = 'spk_1'").first()
    assert bad.start_time_seconds is None and bad.duration_seconds is None


def test_transcript_words(spark):
    raw = _raw(spark, [("j1", "k1", "1.wav", "t", VALID_DOC, T0, T0), ("j2", "k2", "2.wav", "", "{}", T0, T0)])
    words = tr.transcript_words(raw).collect()
    assert [(w.job_name, w.item_index, w.content, w.confidence) for w in words] == [("j1", 0, "Hello", 0.99)]


def test_extract_transcript_flags(spark):
    docs = spark.createDataFrame([
        ("u1", VALID_DOC), ("u2", "{}"), ("u3", '{"results": null}'), ("u4", "[1]"), ("u5", "nope"),
    ], DOCS)
    got = {r.transcript_uri: (r.usable, r.transcript_text, r.n_items, r.n_segments)
           for r in tr.extract_transcript(docs).collect()}
    assert got == {
        "u1": (True, "Hello. Hi.", 1, 2), "u2": (True, "", 0, 0), "u3": (True, "", 0, 0),
        "u4": (False, None, None, None), "u5": (False, None, None, None),
    }


def test_files_to_retry_reasons(spark):
    jobs = _jobs(spark, [
        ("j1", "SUBMITTED", "f1", "1.wav", "m", T0, None),
        ("j2", "SUBMITTED", "f2", "2.wav", "m", T0, None),
        ("j3", "FAILED", "f3", "3.wav", None, T0, "quota"),
        ("j4", "SUBMITTED", "f4", "4.wav", "m", T0, None),
        ("j5", "SUBMITTED", "f5", "5.wav", "m", T0, None),
    ])
    outcomes = spark.createDataFrame([
        ("j1", "COMPLETED", "u1", T0, None, T0), ("j2", "FAILED", None, T0, "x", T0),
        ("j4", "PENDING", None, None, None, None), ("j5", "COMPLETED", "u5", T0, None, T0),
    ], "job_name string, status string, transcript_uri string, completion_time timestamp, "
       "failure_reason string, polled_at timestamp")
    docs = spark.createDataFrame([("u1", VALID_DOC), ("u5", "{bad")], DOCS)
    got = {r.file_key: r.reason for r in ingest.files_to_retry(jobs, outcomes, docs).collect()}
    assert got == {"f2": "job_failed", "f3": "submit_failed", "f4": "timed_out", "f5": "no_result"}


def test_speaker_overlap_counts_shared_time_once(spark):
    # Made-up calls: (start, end) of each segment. c5 is stored twice.
    calls = [
        ("c1", [("0.0", "4.0"), ("2.0", "6.0"), ("10.0", "12.0")]),
        ("c2", [("0.0", "10.0"), ("2.0", "3.0"), ("3.0", "3.0")]),
        ("c3", [("NaN", "5.0"), ("1.0", "2.0")]),
        ("c4", [("1.0", "2.0")] * 3),
        ("c5", [("1.0", "2.0")]), ("c5", [("1.0", "2.0")]),
        ("c6", []),
    ]
    rows = [(job, json.dumps({"results": {"speaker_labels": {"segments": [
        {"speaker_label": f"spk_{i}", "start_time": a, "end_time": b} for i, (a, b) in enumerate(segments)]}}}),
        dt.datetime(2025, 1, 1)) for job, segments in calls]
    raw = spark.createDataFrame(rows, "job_name string, transcript_json string, transcription_timestamp timestamp")
    got = {r.job_name: (r.n_segments, r.talk_seconds, r.covered_seconds, r.overlap_seconds)
           for r in tr.speaker_overlap(raw).collect()}
    assert got == {"c1": (3, 10.0, 8.0, 2.0), "c2": (2, 11.0, 10.0, 1.0), "c3": (1, 1.0, 1.0, 0.0),
                   "c4": (3, 3.0, 1.0, 1.0), "c5": (1, 1.0, 1.0, 0.0)}


def test_manifest_names_stay_unique_when_one_name_is_hot(spark):
    from dialtone.operators.skew import hot_keys

    # Made-up listing: forty voicemail boxes share one greeting file name.
    keys = [f"voicemail/box{i}/greeting.wav" for i in range(40)] + [f"calls/c{i}.mp3" for i in range(10)]
    files = _listing(spark, keys)
    run_ts = dt.datetime(2025, 1, 20, tzinfo=dt.timezone.utc)
    manifest = ingest.job_manifest(files, "s3://bucket/", run_ts)
    named = manifest.select(F.concat(F.lit("transcribe_"), F.translate("file_name", ". ", "__")).alias("b"))
    assert hot_keys(named, "b", 8).count() == 1
    rows = manifest.collect()
    assert len(rows) == 50 and len({r.job_name for r in rows}) == 50
    greet = [r.job_name for r in rows if r.file_name == "greeting.wav"]
    assert all(len(n.rsplit("_", 1)[-1]) == 8 for n in greet)
    assert {r.job_name for r in rows if r.file_name != "greeting.wav"} == {
        f"transcribe_c{i}_mp3_1737331200" for i in range(10)}
