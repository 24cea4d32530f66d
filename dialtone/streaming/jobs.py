"""Structured Streaming versions of the incremental jobs.

Every job reads its input with the file stream source and writes through a
checkpointed sink, so a stop and restart resumes from the last committed
micro-batch: the source offsets say which files were read, the state store
holds aggregation and de-duplication state, and sinks are idempotent per
batch. ``run_to_completion`` drives a query over everything available and
stops it, which is how a scheduled incremental run uses these jobs.

Sinks:

- append-only results use the Parquet file sink, whose commit log makes
  each batch's files visible exactly once;
- upserted results (first final status per job) are written per batch into
  an ``epoch=<id>`` folder with overwrite, so a replayed batch replaces its
  own output, and readers merge the folders by key;
- appends into an existing table anti-join each batch with the table's keys
  before writing, so a replayed batch adds nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dialtone.functions import transcript_json as tj
from dialtone.operators import ingest
from dialtone.operators import transcripts as tr
from dialtone.sources.sinks import append_evolving, read_existing


def run_to_completion(query: StreamingQuery) -> None:
    """Wait until a query started with an ``availableNow`` trigger has drained its input."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def new_audio_files(
    listing: DataFrame, raw: DataFrame | None, sink: str, checkpoint: str
) -> StreamingQuery:
    """Emit each new audio file of a streamed listing once, skipping keys already ingested.

    The known keys are a static frame joined to every micro-batch (left
    outer, then keep the misses); per-key de-duplication state keeps a key
    from being emitted twice if a later listing repeats it.
    """
    audio = ingest.filter_audio_files(listing)
    if raw is not None:
        keys = raw.select(F.col("file_key").alias("_known")).filter("_known IS NOT NULL").distinct()
        audio = audio.join(keys, audio.file_key == keys._known, "left").filter(
            F.col("_known").isNull()
        ).drop("_known")
    return (
        audio.dropDuplicates(["file_key"])
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(sink)
    )


def _first_final(status_log: DataFrame) -> DataFrame:
    finals = status_log.filter(F.col("status").isin(*ingest.FINAL_STATUSES))
    return finals.groupBy("job_name").agg(
        F.min(F.struct("polled_at", "status", "transcript_uri", "completion_time")).alias("_f")
    ).select(
        "job_name",
        F.col("_f.status").alias("status"),
        F.col("_f.transcript_uri").alias("transcript_uri"),
        F.col("_f.completion_time").alias("completion_time"),
        F.col("_f.polled_at").alias("polled_at"),
    )


def job_outcomes(status_log: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Track each job's first final status from a streamed poll log.

    A streaming ``min`` over a struct led by ``polled_at`` keeps one small
    state row per job; in update mode every batch emits the jobs whose first
    final row changed, including a late row with an earlier poll time.
    """

    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/epoch={epoch}")

    return (
        _first_final(status_log)
        .writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


OUTCOME_SCHEMA = (
    "job_name string, status string, transcript_uri string, completion_time timestamp, "
    "polled_at timestamp"
)


def read_job_outcomes(spark: SparkSession, sink: str) -> DataFrame:
    """The current first final status per job from the upserted batches (empty before any)."""
    emitted = read_existing(spark, sink)
    if emitted is None:
        return spark.createDataFrame([], OUTCOME_SCHEMA)
    return _first_final(emitted.drop("epoch"))


def usage_dedup(usage: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Write the distinct rows of a streamed usage table, however late a copy arrives.

    De-duplication state holds every distinct row seen, since copies may
    come arbitrarily late; a RocksDB state store keeps it off the heap.
    """
    return (
        usage.dropDuplicates()
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(sink)
    )


def transcript_ingest(
    docs: DataFrame,
    jobs: DataFrame,
    status_log: DataFrame,
    raw_path: str,
    run_ts: dt.datetime,
    checkpoint: str,
) -> StreamingQuery:
    """Append one raw row per completed job as its result document lands.

    Each micro-batch of documents is matched with the (static) job outcomes
    and submissions, de-duplicated by job, and anti-joined with the job
    names already in the raw table before it is appended, so documents
    stored twice and replayed batches add nothing.
    """
    spark = docs.sparkSession
    outcomes = ingest.job_outcomes(jobs, status_log)
    done = outcomes.filter(
        (F.col("status") == "COMPLETED") & F.col("transcript_uri").isNotNull()
    ).select("job_name", "transcript_uri", "completion_time")
    first = ingest.first_submission(jobs)
    stamp = F.lit(run_ts).cast("timestamp")

    def write(batch: DataFrame, epoch: int) -> None:
        parsed = batch.select(
            "transcript_uri", "transcript_json", tj.parsed("transcript_json").alias("_v")
        ).filter(tj.usable(F.col("_v")))
        rows = (
            parsed.join(done, "transcript_uri", "inner")
            .join(first, "job_name", "left")
            .select(
                "job_name",
                "file_key",
                "file_name",
                tj.transcript_text(F.col("_v")).alias("transcript_text"),
                "transcript_json",
                F.col("completion_time").alias("transcription_timestamp"),
                stamp.alias("ingestion_timestamp"),
            )
            .dropDuplicates(["job_name"])
        )
        existing = read_existing(spark, raw_path)
        if existing is not None:
            rows = rows.join(existing.select("job_name").distinct(), "job_name", "left_anti")
        append_evolving(rows, raw_path)

    return (
        docs.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def call_summary_partials(raw: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Keep the call summary's parts current as raw rows arrive.

    Distinct counts do not merge across batches as numbers, so each batch
    writes its distinct job names and speaker labels plus its duration sum,
    count and latest time into ``epoch=<id>`` folders (overwritten on
    replay). ``read_call_summary`` combines them.
    """

    def write(batch: DataFrame, epoch: int) -> None:
        utt = tr.utterances_from_raw(batch)
        utt.select("job_name").distinct().write.mode("overwrite").parquet(f"{sink}/calls/epoch={epoch}")
        utt.select("speaker_label").distinct().write.mode("overwrite").parquet(
            f"{sink}/speakers/epoch={epoch}"
        )
        utt.agg(
            F.sum("duration_seconds").alias("dur_sum"),
            F.count("duration_seconds").alias("dur_n"),
            F.max("transcription_timestamp").alias("last_ts"),
        ).write.mode("overwrite").parquet(f"{sink}/totals/epoch={epoch}")

    return (
        raw.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_call_summary(spark: SparkSession, sink: str) -> DataFrame:
    """The call summary over every batch written by ``call_summary_partials``."""
    calls = read_existing(spark, f"{sink}/calls")
    speakers = read_existing(spark, f"{sink}/speakers")
    totals = read_existing(spark, f"{sink}/totals")
    if calls is None or totals is None:
        return tr.call_summary(
            spark.createDataFrame([], "job_name string, speaker_label string, "
                                      "duration_seconds double, transcription_timestamp timestamp")
        )
    parts = calls.unionByName(speakers, allowMissingColumns=True).unionByName(
        totals, allowMissingColumns=True
    )
    one = parts.agg(
        F.count_distinct("job_name").alias("total_calls"),
        F.count_distinct("speaker_label").alias("total_speakers"),
        F.sum("dur_sum").alias("s"),
        F.sum("dur_n").alias("n"),
        F.max("last_ts").alias("last_processed"),
    )
    return one.select(
        "total_calls",
        "total_speakers",
        F.round(F.try_divide(F.col("s"), F.col("n")), 2).alias("avg_utterance_duration_sec"),
        F.round(F.col("s") / 60, 2).alias("total_audio_minutes"),
        "last_processed",
    )
