"""The incremental transcript ingestion run, made to be repeated on a schedule.

All runs work on the tables of one catalog namespace. A run takes the finished jobs whose
results aren't there yet, appends them to ``raw_transcriptions``, rebuilds the call and
utterance tables from all of it, and adds a row to ``ingestion_runs``.

The rows to append are stored first and entered in the namespace as
``ingestion_batch_<run number>_<run time>``. While that entry exists, the run is
unfinished. The next start then does what is missing under the stopped run's own number
and time: it appends the rows that aren't in the raw table, rebuilds, and logs the run
unless that was done. So a stop at any point neither loses nor repeats a row.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtone.operators import ingest
from dialtone.operators import transcripts as tr
from dialtone.session import fresh_folder
from dialtone.sources.namespaces import append_rows, drop_objects, objects, replace_tables
from dialtone.sources.sinks import create_table

RAW = "raw_transcriptions"
RUNS = "ingestion_runs"
RUN_SCHEMA = "run_number int, run_ts timestamp, appended_rows bigint, raw_rows bigint, utterance_rows bigint"

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
_BATCH = re.compile(r"ingestion_batch_(\d+)_(\d+)")


def _in_utc(time: dt.datetime) -> dt.datetime:
    return time if time.tzinfo else time.replace(tzinfo=dt.timezone.utc)


def _finished_runs(spark: SparkSession, namespace: str) -> DataFrame:
    return spark.table(f"{namespace}.{RUNS}") if RUNS in objects(spark, namespace) else spark.createDataFrame([], RUN_SCHEMA)


def _unfinished_batch(spark: SparkSession, namespace: str) -> str | None:
    return next((name for name in objects(spark, namespace) if _BATCH.fullmatch(name)), None)


def _enter_batch(spark: SparkSession, rows: DataFrame, namespace: str, run_ts: dt.datetime) -> tuple[str, DataFrame]:
    """Store the rows of a new run and enter them in the namespace; returns the entry and the stored rows."""
    path = fresh_folder(spark, "ingestion-batch")
    stored = create_table(rows, path)
    number = (_finished_runs(spark, namespace).agg(F.max("run_number")).first()[0] or 0) + 1
    name = f"ingestion_batch_{number}_{(_in_utc(run_ts) - _EPOCH) // dt.timedelta(microseconds=1)}"
    spark.catalog.createTable(f"{namespace}.{name}", path=path, source="parquet")
    return name, stored


def _complete(spark: SparkSession, namespace: str, entry: str) -> dt.datetime:
    """Do every step that the run of an entered batch still needs; returns the run's time."""
    number, micros = map(int, _BATCH.fullmatch(entry).groups())
    run_ts = _EPOCH + dt.timedelta(microseconds=micros)
    if _finished_runs(spark, namespace).filter(F.col("run_number") == number).isEmpty():
        batch = missing = spark.table(f"{namespace}.{entry}")
        if RAW in objects(spark, namespace):
            there = spark.table(f"{namespace}.{RAW}").select("job_name").distinct()
            missing = batch.join(there, "job_name", "left_anti")
        raw = append_rows(missing, f"{namespace}.{RAW}")
        utterances = replace_tables(spark, namespace, {
            "call_transcripts": tr.call_transcripts(raw, run_ts),
            "speaker_utterances": tr.utterances_from_raw(raw)})["speaker_utterances"]
        replace_tables(spark, namespace, {"call_summary": tr.call_summary(utterances)})
        run = spark.createDataFrame([(number, run_ts, batch.count(), raw.count(), utterances.count())], RUN_SCHEMA)
        append_rows(run.coalesce(1), f"{namespace}.{RUNS}")
    drop_objects(spark, namespace, [entry])
    return run_ts


def ingest_transcripts(
    spark: SparkSession,
    jobs: DataFrame,
    status_log: DataFrame,
    docs: DataFrame,
    namespace: str,
    run_ts: dt.datetime,
) -> DataFrame:
    """Run one ingestion pass into the tables of ``namespace``; returns the rows it appended.

    A run that was stopped is completed first. If it had the same ``run_ts``, this start is
    its second attempt and adds no run of its own. Only one run may work on a namespace at a time.
    """
    if (left := _unfinished_batch(spark, namespace)) is not None:
        rows = spark.table(f"{namespace}.{left}")
        if _complete(spark, namespace, left) == _in_utc(run_ts):
            return rows
    batch = ingest.new_raw_transcriptions(ingest.job_outcomes(jobs, status_log), jobs, docs, run_ts)
    if RAW in objects(spark, namespace):
        batch = batch.join(spark.table(f"{namespace}.{RAW}").select("job_name").distinct(), "job_name", "left_anti")
    entry, rows = _enter_batch(spark, batch, namespace, run_ts)
    _complete(spark, namespace, entry)
    return rows
