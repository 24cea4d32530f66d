"""Streaming queries over a data folder, each run over all available input and then stopped.

Each function starts its stream with a fresh checkpoint and sink under the
session's shared scratch folder, drains the input and returns the sink read
back. Restarting a job with the same checkpoint and sink (see
``dialtone.streaming.jobs``) resumes without loss or duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dialtone.session import fresh_folder
from dialtone.sources.tables import read_table, stream_table
from dialtone.streaming import jobs


def stream_new_audio_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """New audio files of the streamed listing, each emitted once."""
    out = fresh_folder(spark, "stream_new_audio")
    q = jobs.new_audio_files(
        stream_table(spark, data_dir, "audio_files"),
        read_table(spark, data_dir, "raw_transcriptions"),
        f"{out}/sink",
        f"{out}/checkpoint",
    )
    jobs.run_to_completion(q)
    return spark.read.parquet(f"{out}/sink")


def stream_job_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """First final status per job from the streamed poll log."""
    out = fresh_folder(spark, "stream_outcomes")
    q = jobs.job_outcomes(
        stream_table(spark, data_dir, "job_status_log"), f"{out}/sink", f"{out}/checkpoint"
    )
    jobs.run_to_completion(q)
    return jobs.read_job_outcomes(spark, f"{out}/sink")


def stream_usage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows of the streamed usage table."""
    out = fresh_folder(spark, "stream_usage")
    q = jobs.usage_dedup(stream_table(spark, data_dir, "usage_data"), f"{out}/sink", f"{out}/checkpoint")
    jobs.run_to_completion(q)
    return spark.read.parquet(f"{out}/sink")


def stream_call_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The call summary kept current over the streamed raw table."""
    out = fresh_folder(spark, "stream_summary")
    q = jobs.call_summary_partials(
        stream_table(spark, data_dir, "raw_transcriptions"), f"{out}/sink", f"{out}/checkpoint"
    )
    jobs.run_to_completion(q)
    return jobs.read_call_summary(spark, f"{out}/sink")


STREAM_JOB_OUTCOMES_SQL = """
SELECT job_name, status, transcript_uri, completion_time, polled_at FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY job_name ORDER BY polled_at, status,
    transcript_uri NULLS FIRST, completion_time NULLS FIRST) AS rn
  FROM job_status_log WHERE status IN ('COMPLETED', 'FAILED')) WHERE rn = 1
"""
