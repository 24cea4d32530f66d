"""Call-transcript queries over a data folder of Parquet tables.

Tables: ``audio_files`` (storage listing), ``transcribe_jobs`` (job
submissions of the current run), ``job_status_log`` (status polls),
``transcript_docs`` (result documents) and ``raw_transcriptions`` (rows
appended by earlier runs). Each function takes ``(spark, data_dir)``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from dialtone.operators import dialogue, ingest
from dialtone.operators import transcripts as tr
from dialtone.session import fresh_folder
from dialtone.sources.sinks import create_table
from dialtone.sources.tables import read_table

# Run parameters of the current ingestion run.
RUN_TS = dt.datetime(2025, 1, 20, 0, 0, 0, tzinfo=dt.timezone.utc)
MEDIA_ROOT = "s3://callcenter-audio-inbox/"


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def filter_audio_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed files with an audio extension and their base names."""
    return ingest.filter_audio_files(_t(spark, data_dir, "audio_files"))


def processed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct file keys already ingested."""
    return ingest.processed_keys(_t(spark, data_dir, "raw_transcriptions"))


def unprocessed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audio files not yet in the raw transcription table."""
    return ingest.unprocessed_files(
        filter_audio_files(spark, data_dir), _t(spark, data_dir, "raw_transcriptions")
    )


def job_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One transcription request per unprocessed audio file."""
    new = create_table(unprocessed_files(spark, data_dir), f"{fresh_folder(spark, 'new_files')}/files")
    return ingest.job_manifest(new, MEDIA_ROOT, RUN_TS)


def job_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """First final status of each submitted job within 30 minutes, else PENDING."""
    return ingest.job_outcomes(
        _t(spark, data_dir, "transcribe_jobs"), _t(spark, data_dir, "job_status_log")
    )


def new_raw_transcriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """This run's raw rows: completed jobs with a usable document and their file."""
    jobs = _t(spark, data_dir, "transcribe_jobs")
    outcomes = ingest.job_outcomes(jobs, _t(spark, data_dir, "job_status_log"))
    return ingest.new_raw_transcriptions(
        outcomes, jobs, _t(spark, data_dir, "transcript_docs"), RUN_TS
    )


def extract_transcript(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usability, text and counts of every stored result document."""
    return tr.extract_transcript(_t(spark, data_dir, "transcript_docs"))


def quarantine_bad_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the unusable documents with their reason to their own table and returns it."""
    bad = tr.quarantine_bad_transcripts(_t(spark, data_dir, "transcript_docs"))
    return create_table(bad, f"{fresh_folder(spark, 'quarantine')}/bad_transcripts")


def call_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuilds the call table in full from the raw table and returns it."""
    calls = tr.call_transcripts(_t(spark, data_dir, "raw_transcriptions"), RUN_TS)
    return create_table(calls, f"{fresh_folder(spark, 'calls')}/call_transcripts")


def speaker_utterances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuilds the utterance table in full and returns it ordered by job and start time."""
    utt = tr.utterances_from_raw(_t(spark, data_dir, "raw_transcriptions"))
    stored = create_table(utt, f"{fresh_folder(spark, 'utterances')}/speaker_utterances")
    return tr.order_utterances(stored)


def call_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls, speakers, mean utterance seconds, talk minutes and latest transcription time."""
    return tr.call_summary(tr.utterances_from_raw(_t(spark, data_dir, "raw_transcriptions")))


def approx_call_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The call summary with approximate distinct counts."""
    return tr.approx_call_summary(tr.utterances_from_raw(_t(spark, data_dir, "raw_transcriptions")))


def speaker_talk_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments and talk seconds per call and speaker label."""
    return tr.speaker_talk_time(tr.utterances_from_raw(_t(spark, data_dir, "raw_transcriptions")))


def speaker_overlap_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per call: talk seconds, seconds with any speaker, and seconds with two or more."""
    return tr.speaker_overlap(_t(spark, data_dir, "raw_transcriptions"))


def transcript_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word and punctuation item of the ingested transcripts."""
    return tr.transcript_words(_t(spark, data_dir, "raw_transcriptions"))


def files_to_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submitted files with no raw row this run, and why."""
    jobs = _t(spark, data_dir, "transcribe_jobs")
    outcomes = ingest.job_outcomes(jobs, _t(spark, data_dir, "job_status_log"))
    return ingest.files_to_retry(jobs, outcomes, _t(spark, data_dir, "transcript_docs"))


def job_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submission-to-completion seconds of every completed job."""
    jobs = _t(spark, data_dir, "transcribe_jobs")
    outcomes = ingest.job_outcomes(jobs, _t(spark, data_dir, "job_status_log"))
    return ingest.job_turnaround(jobs, outcomes)


def job_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job names shared by two or more submissions."""
    return ingest.job_name_collisions(_t(spark, data_dir, "transcribe_jobs"))


def speaker_turn_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words of every speaker segment, so that a call reads as a dialogue."""
    return dialogue.speaker_turn_text(_t(spark, data_dir, "raw_transcriptions"))


def call_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every silence within each call, to spot hold times and dropped lines."""
    return dialogue.call_silences(_t(spark, data_dir, "raw_transcriptions"))


def validate_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the rules that ingested calls break, with the number of rows, to a table and returns it."""
    failures = dialogue.transcript_failures(_t(spark, data_dir, "raw_transcriptions"))
    return create_table(failures, f"{fresh_folder(spark, 'transcript_checks')}/transcript_failures")
