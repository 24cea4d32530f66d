"""Transcript and endpoint queries against their reference SQL, on the sf0.01 and odd data sets."""

from __future__ import annotations

import pytest

from dialtone.operators import ingest
from dialtone.operators import transcripts as tr
from dialtone.plans import endpoints, transcripts
from tests.oracle import assert_same, duck

CASES = [
    (transcripts.filter_audio_files, ingest.FILTER_AUDIO_FILES_SQL),
    (transcripts.processed_keys, ingest.PROCESSED_KEYS_SQL),
    (transcripts.unprocessed_files, ingest.UNPROCESSED_FILES_SQL),
    (transcripts.job_manifest, ingest.JOB_MANIFEST_SQL),
    (transcripts.job_outcomes, ingest.JOB_OUTCOMES_SQL),
    (transcripts.new_raw_transcriptions, ingest.NEW_RAW_TRANSCRIPTIONS_SQL),
    (transcripts.files_to_retry, ingest.FILES_TO_RETRY_SQL),
    (transcripts.job_turnaround, ingest.JOB_TURNAROUND_SQL),
    (transcripts.job_name_collisions, ingest.JOB_NAME_COLLISIONS_SQL),
    (transcripts.extract_transcript, tr.EXTRACT_TRANSCRIPT_SQL),
    (transcripts.quarantine_bad_transcripts, tr.QUARANTINE_BAD_TRANSCRIPTS_SQL),
    (transcripts.call_transcripts, tr.CALL_TRANSCRIPTS_SQL),
    (transcripts.speaker_utterances, tr.SPEAKER_UTTERANCES_SQL),
    (transcripts.call_summary, tr.CALL_SUMMARY_SQL),
    (transcripts.speaker_talk_time, tr.SPEAKER_TALK_TIME_SQL),
    (transcripts.transcript_words, tr.TRANSCRIPT_WORDS_SQL),
    (transcripts.speaker_overlap_seconds, tr.SPEAKER_OVERLAP_SECONDS_SQL),
    (endpoints.classify_endpoints, endpoints.CLASSIFY_ENDPOINTS_SQL),
    (endpoints.policy_summary, endpoints.POLICY_SUMMARY_SQL),
    (endpoints.policy_summary_by_workspace, endpoints.POLICY_SUMMARY_BY_WORKSPACE_SQL),
    (endpoints.audit_endpoints, endpoints.AUDIT_ENDPOINTS_SQL),
]


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference_sql(spark, request, dataset, query, sql):
    data_dir = request.getfixturevalue(dataset)
    assert_same(query(spark, data_dir), duck(data_dir), sql)


def test_utterances_are_ordered_by_job_then_numeric_start(spark, sf001):
    rows = transcripts.speaker_utterances(spark, sf001).select(
        "job_name", "start_time_seconds"
    ).collect()
    keys = [(r.job_name, float("-inf") if r.start_time_seconds is None else r.start_time_seconds) for r in rows]
    assert keys == sorted(keys)
    assert len(rows) > 0


def test_approx_call_summary_is_close_to_exact(spark, sf001):
    exact = transcripts.call_summary(spark, sf001).first()
    approx = transcripts.approx_call_summary(spark, sf001).first()
    for c in ("total_calls", "total_speakers"):
        assert abs(approx[c] - exact[c]) <= 0.05 * exact[c]
    for c in ("avg_utterance_duration_sec", "total_audio_minutes", "last_processed"):
        assert approx[c] == exact[c]
