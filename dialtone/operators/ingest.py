"""Incremental transcript ingestion steps as table operators.

The flow: list files, keep audio, drop keys already ingested (anti-join),
name one transcription job per file, read each job's first final status
from the poll log, and attach completed results to their submitted file.
Every step is a join or an aggregate keyed by ``file_key`` or
``job_name``; first-of-group choices use ``min`` over a struct led by the
ordering column, which is deterministic and aggregates partially on the
map side, so a job polled thousands of times costs one partial row per task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialtone.functions import transcript_json as tj

AUDIO_EXTENSIONS = (".mp3", ".mp4", ".wav", ".flac", ".m4a", ".ogg", ".webm")

# Lower-cased file extension -> media format; anything else is sent as mp3.
MEDIA_FORMATS = {
    "mp3": "mp3",
    "mp4": "mp4",
    "wav": "wav",
    "flac": "flac",
    "m4a": "mp4",
    "ogg": "ogg",
    "webm": "webm",
}
DEFAULT_MEDIA_FORMAT = "mp3"

JOB_SETTINGS = {
    "language_code": "en-US",
    "show_speaker_labels": True,
    "max_speaker_labels": 10,
    "channel_identification": False,
    "show_alternatives": False,
}

FINAL_STATUSES = ("COMPLETED", "FAILED")
POLL_WINDOW_MINUTES = 30


def base_name(key: Column | str) -> Column:
    """The part of a storage key after its last ``/`` (empty for folder markers)."""
    k = F.col(key) if isinstance(key, str) else key
    return F.substring_index(k, "/", -1)


def is_audio(key: Column | str, extensions: Sequence[str] = AUDIO_EXTENSIONS) -> Column:
    """True when the key ends, case-sensitively, in one of ``extensions``."""
    k = F.col(key) if isinstance(key, str) else key
    cond = None
    for ext in extensions:
        c = k.endswith(ext)
        cond = c if cond is None else cond | c
    return F.coalesce(cond, F.lit(False))


def filter_audio_files(listing: DataFrame, extensions: Sequence[str] = AUDIO_EXTENSIONS) -> DataFrame:
    """Listed audio files with their base name recomputed from the key."""
    return listing.filter(is_audio("file_key", extensions)).select(
        "file_key", base_name("file_key").alias("file_name"), "size_bytes", "last_modified"
    )


def processed_keys(raw: DataFrame) -> DataFrame:
    """Distinct file keys already in the raw transcription table (one NULL row if any are NULL)."""
    return raw.select("file_key").distinct()


def unprocessed_files(files: DataFrame, raw: DataFrame | None = None) -> DataFrame:
    """Files whose key equals no non-NULL key of the raw table; all files when there is none.

    Matching is by key only, so a file changed since its ingestion is not
    picked up again.
    """
    if raw is None:
        return files
    keys = raw.select("file_key").filter(F.col("file_key").isNotNull()).distinct()
    return files.join(keys, "file_key", "left_anti")


def job_manifest(
    files: DataFrame,
    root_uri: str,
    run_ts: dt.datetime,
    settings: Mapping[str, object] = JOB_SETTINGS,
) -> DataFrame:
    """One transcription request per file: unique job name, media URI and format, settings.

    The job name is ``transcribe_`` + the base name with ``.`` and space
    turned into ``_`` + ``_`` + the run's epoch second. Names shared by two
    or more files get ``_`` + the first 8 hex digits of the MD5 of the key,
    so every request has its own name. One base name (a voicemail greeting, say)
    can be shared by a large share of the files; the join on it has one row per
    name on its other side, so Spark splits such a name at run time. ``files`` is
    read twice and should be a stored table.
    """
    epoch = int(run_ts.replace(tzinfo=run_ts.tzinfo or dt.timezone.utc).timestamp())
    named = files.select(
        "file_key",
        "file_name",
        F.concat(
            F.lit("transcribe_"), F.translate("file_name", ". ", "__"), F.lit(f"_{epoch}")
        ).alias("_base"),
    )
    shared = named.groupBy("_base").agg(F.count(F.lit(1)).alias("_uses"))
    ext = F.lower(F.substring_index("file_name", ".", -1))
    formats = F.create_map(*[x for kv in MEDIA_FORMATS.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    return named.join(shared, "_base").select(
        F.when(F.col("_uses") > 1, F.concat("_base", F.lit("_"), F.left(F.md5("file_key"), F.lit(8))))
        .otherwise(F.col("_base"))
        .alias("job_name"),
        "file_key",
        "file_name",
        F.concat(F.lit(root_uri), F.col("file_key")).alias("media_uri"),
        F.coalesce(F.try_element_at(formats, ext), F.lit(DEFAULT_MEDIA_FORMAT)).alias("media_format"),
        F.lit(settings["language_code"]).alias("language_code"),
        F.lit(settings["show_speaker_labels"]).alias("show_speaker_labels"),
        F.lit(settings["max_speaker_labels"]).cast("int").alias("max_speaker_labels"),
        F.lit(settings["channel_identification"]).alias("channel_identification"),
        F.lit(settings["show_alternatives"]).alias("show_alternatives"),
    )


def submitted_jobs(jobs: DataFrame) -> DataFrame:
    """Per job name with a SUBMITTED submission: its earliest such submit time."""
    return (
        jobs.filter(F.col("status") == "SUBMITTED")
        .groupBy("job_name")
        .agg(F.min("submit_time").alias("submit_time"))
    )


def job_outcomes(
    jobs: DataFrame, status_log: DataFrame, window_minutes: int = POLL_WINDOW_MINUTES
) -> DataFrame:
    """Each submitted job's first final status within the polling window, else ``PENDING``.

    Only SUBMITTED job names are polled. ``COMPLETED`` and ``FAILED`` are
    final; ``ERROR`` is not. The first final row by ``polled_at`` counts,
    so repeated and late-arriving log rows change nothing.
    """
    submitted = submitted_jobs(jobs).withColumn(
        "_deadline", F.col("submit_time") + F.expr(f"INTERVAL {int(window_minutes)} MINUTES")
    )
    finals = status_log.filter(F.col("status").isin(*FINAL_STATUSES)).select(
        "job_name",
        F.struct(
            "polled_at", "status", "transcript_uri", "completion_time", "failure_reason"
        ).alias("_row"),
    )
    in_window = finals.join(submitted.select("job_name", "_deadline"), "job_name", "inner").filter(
        F.col("_row.polled_at") <= F.col("_deadline")
    )
    first = in_window.groupBy("job_name").agg(F.min("_row").alias("_first"))
    return submitted.join(first, "job_name", "left").select(
        "job_name",
        F.coalesce(F.col("_first.status"), F.lit("PENDING")).alias("status"),
        F.col("_first.transcript_uri").alias("transcript_uri"),
        F.col("_first.completion_time").alias("completion_time"),
        F.col("_first.failure_reason").alias("failure_reason"),
        F.col("_first.polled_at").alias("polled_at"),
    )


def usable_documents(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """One row per ``transcript_uri`` of ``wanted`` that holds a usable document, with its text.

    The store keeps the documents of all runs, so only the wanted ones are shuffled and
    parsed. Copies of one URI are identical, so any copy represents it.
    """
    one = docs.join(wanted.select("transcript_uri").distinct(), "transcript_uri", "left_semi").dropDuplicates(["transcript_uri"])
    parsed = one.select("transcript_uri", "transcript_json", tj.parsed("transcript_json").alias("_v"))
    return parsed.filter(tj.usable(F.col("_v"))).select(
        "transcript_uri", "transcript_json", tj.transcript_text(F.col("_v")).alias("transcript_text")
    )


def first_submission(jobs: DataFrame) -> DataFrame:
    """Per job name: file key and name of its earliest submission (any status)."""
    first = jobs.groupBy("job_name").agg(
        F.min(F.struct("submit_time", "file_key", "file_name")).alias("_f")
    )
    return first.select(
        "job_name", F.col("_f.file_key").alias("file_key"), F.col("_f.file_name").alias("file_name")
    )


def new_raw_transcriptions(
    outcomes: DataFrame, jobs: DataFrame, docs: DataFrame, ingested_ts: dt.datetime
) -> DataFrame:
    """Raw rows of this run: completed jobs with a usable document, matched to their file.

    A job's file is that of its earliest submission; jobs with no submission
    get NULL file columns.
    """
    done = outcomes.filter(
        (F.col("status") == "COMPLETED") & F.col("transcript_uri").isNotNull()
    ).select("job_name", "transcript_uri", "completion_time")
    with_doc = done.join(usable_documents(docs, done), "transcript_uri", "inner")
    return with_doc.join(first_submission(jobs), "job_name", "left").select(
        "job_name",
        "file_key",
        "file_name",
        "transcript_text",
        "transcript_json",
        F.col("completion_time").alias("transcription_timestamp"),
        F.lit(ingested_ts).cast("timestamp").alias("ingestion_timestamp"),
    )


def files_to_retry(jobs: DataFrame, outcomes: DataFrame, docs: DataFrame) -> DataFrame:
    """Submitted files that yield no raw row this run, with the reason from their latest submission.

    A file yields a row when a job named by any of its submissions completed with a
    usable document. The reason is ``submit_failed``, ``job_failed``,
    ``timed_out`` or ``no_result``.
    """
    completed = outcomes.filter(F.col("status") == "COMPLETED")
    good_uris = usable_documents(docs, completed).select("transcript_uri")
    yielding_jobs = completed.join(good_uris, "transcript_uri", "inner").select("job_name").distinct()
    yielded = (
        jobs.join(yielding_jobs, "job_name", "inner")
        .select("file_key")
        .distinct()
    )
    latest = jobs.groupBy("file_key").agg(
        F.max(F.struct("submit_time", "status", "job_name")).alias("_l")
    )
    pending = latest.join(yielded, "file_key", "left_anti").select(
        "file_key", F.col("_l.status").alias("_sub"), F.col("_l.job_name").alias("job_name")
    )
    with_outcome = pending.join(
        outcomes.select("job_name", F.col("status").alias("_out")), "job_name", "left"
    )
    reason = (
        F.when(F.col("_sub") == "FAILED", F.lit("submit_failed"))
        .when(F.col("_out") == "FAILED", F.lit("job_failed"))
        .when(F.col("_out") == "PENDING", F.lit("timed_out"))
        .when(F.col("_out") == "COMPLETED", F.lit("no_result"))
    )
    return with_outcome.select("file_key", reason.alias("reason"))


def job_turnaround(jobs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Seconds from earliest submission to completion for every completed job."""
    done = outcomes.filter(F.col("status") == "COMPLETED").select("job_name", "completion_time")
    return done.join(submitted_jobs(jobs), "job_name", "inner").select(
        "job_name",
        "submit_time",
        "completion_time",
        ((F.unix_micros("completion_time") - F.unix_micros("submit_time")) / F.lit(1_000_000.0)).alias(
            "turnaround_seconds"
        ),
    )


def job_name_collisions(jobs: DataFrame) -> DataFrame:
    """Job names given to two or more submissions, with submission and distinct file counts."""
    return (
        jobs.groupBy("job_name")
        .agg(
            F.count(F.lit(1)).alias("n_submissions"),
            F.count_distinct("file_key").alias("n_files"),
        )
        .filter(F.col("n_submissions") >= 2)
    )


def reconcile_documents(stored: DataFrame, status_log: DataFrame) -> DataFrame:
    """``file_name``, ``state`` and ``n_jobs`` of every result document stored or expected.

    ``stored`` has one row per file (file_name). A completed job expects the file that its
    result URI ends in. A file is ``matched``, ``missing`` (only expected) or ``unclaimed``
    (only stored); ``n_jobs`` counts the jobs that expect it. Names are compared exactly.
    """
    done = status_log.filter((F.col("status") == "COMPLETED") & F.col("transcript_uri").isNotNull())
    expected = done.select(base_name("transcript_uri").alias("file_name"), "job_name").filter("file_name <> ''").distinct().groupBy(
        "file_name").agg(F.count("job_name").alias("n_jobs"))
    there = stored.select("file_name").distinct().withColumn("stored", F.lit(True))
    state = F.when(F.col("n_jobs").isNull(), "unclaimed").when(F.col("stored"), "matched").otherwise("missing")
    return there.join(expected, "file_name", "full").select(
        "file_name", state.alias("state"), F.coalesce("n_jobs", F.lit(0).cast("bigint")).alias("n_jobs"))


# Reference SQL (DuckDB) over views named like the tables.
AUDIO_FILTER = """(ends_with(file_key, '.mp3') OR ends_with(file_key, '.mp4') OR ends_with(file_key, '.wav')
  OR ends_with(file_key, '.flac') OR ends_with(file_key, '.m4a') OR ends_with(file_key, '.ogg')
  OR ends_with(file_key, '.webm'))"""

FILTER_AUDIO_FILES_SQL = f"""
SELECT file_key, regexp_extract(file_key, '[^/]*$') AS file_name, size_bytes, last_modified
FROM audio_files WHERE {AUDIO_FILTER}
"""

PROCESSED_KEYS_SQL = "SELECT DISTINCT file_key FROM raw_transcriptions"

UNPROCESSED_FILES_SQL = f"""
SELECT f.file_key, regexp_extract(f.file_key, '[^/]*$') AS file_name, f.size_bytes, f.last_modified
FROM audio_files f
WHERE {AUDIO_FILTER}
  AND NOT EXISTS (SELECT 1 FROM raw_transcriptions r WHERE r.file_key = f.file_key)
"""

JOB_MANIFEST_SQL = f"""
WITH f AS ({UNPROCESSED_FILES_SQL}),
n AS (SELECT file_key, file_name,
        'transcribe_' || replace(replace(file_name, '.', '_'), ' ', '_') || '_1737331200' AS base FROM f),
c AS (SELECT base, COUNT(*) AS uses FROM n GROUP BY base),
e AS (SELECT n.*, c.uses, lower(regexp_extract(file_name, '[^.]*$')) AS ext FROM n JOIN c USING (base))
SELECT CASE WHEN uses > 1 THEN base || '_' || left(md5(file_key), 8) ELSE base END AS job_name,
  file_key, file_name, 's3://callcenter-audio-inbox/' || file_key AS media_uri,
  CASE WHEN ext = 'm4a' THEN 'mp4' WHEN ext IN ('mp3', 'mp4', 'wav', 'flac', 'ogg', 'webm') THEN ext ELSE 'mp3' END AS media_format,
  'en-US' AS language_code, true AS show_speaker_labels, 10 AS max_speaker_labels,
  false AS channel_identification, false AS show_alternatives
FROM e
"""

OUTCOMES_CTE = """
sub AS (SELECT job_name, MIN(submit_time) AS submit_time FROM transcribe_jobs WHERE status = 'SUBMITTED' GROUP BY job_name),
fin AS (
  SELECT l.job_name, l.status, l.transcript_uri, l.completion_time, l.failure_reason, l.polled_at,
    ROW_NUMBER() OVER (PARTITION BY l.job_name ORDER BY l.polled_at, l.status, l.transcript_uri NULLS FIRST,
                       l.completion_time NULLS FIRST, l.failure_reason NULLS FIRST) AS rn
  FROM job_status_log l JOIN sub s ON l.job_name = s.job_name
  WHERE l.status IN ('COMPLETED', 'FAILED') AND l.polled_at <= s.submit_time + INTERVAL 30 MINUTE
),
outcomes AS (
  SELECT s.job_name, coalesce(f.status, 'PENDING') AS status, f.transcript_uri, f.completion_time,
    f.failure_reason, f.polled_at, s.submit_time
  FROM sub s LEFT JOIN fin f ON f.job_name = s.job_name AND f.rn = 1
)
"""

JOB_OUTCOMES_SQL = f"""
WITH {OUTCOMES_CTE}
SELECT job_name, status, transcript_uri, completion_time, failure_reason, polled_at FROM outcomes
"""

USABLE_DOCS_CTE = """
docs AS (
  SELECT transcript_uri, ANY_VALUE(transcript_json) AS transcript_json FROM transcript_docs GROUP BY transcript_uri
),
good AS (
  SELECT transcript_uri, transcript_json,
    coalesce(CASE WHEN json_valid(transcript_json)
      THEN json_extract_string(transcript_json, '$.results.transcripts[0].transcript') END, '') AS transcript_text
  FROM docs
  WHERE CASE WHEN CASE WHEN json_valid(transcript_json) THEN json_type(transcript_json) = 'OBJECT' ELSE false END
    THEN coalesce(json_type(transcript_json, '$.results.transcripts'), 'NULL') = 'NULL'
      OR (json_type(transcript_json, '$.results.transcripts') = 'ARRAY'
          AND json_array_length(transcript_json, '$.results.transcripts') > 0)
    ELSE false END
),
first_sub AS (
  SELECT job_name, file_key, file_name FROM (
    SELECT job_name, file_key, file_name,
      ROW_NUMBER() OVER (PARTITION BY job_name ORDER BY submit_time, file_key, file_name) AS rn
    FROM transcribe_jobs) WHERE rn = 1
)
"""

NEW_RAW_TRANSCRIPTIONS_SQL = f"""
WITH {OUTCOMES_CTE}, {USABLE_DOCS_CTE}
SELECT o.job_name, fs.file_key, fs.file_name, g.transcript_text, g.transcript_json,
  o.completion_time AS transcription_timestamp, TIMESTAMPTZ '2025-01-20 00:00:00+00' AS ingestion_timestamp
FROM outcomes o JOIN good g ON g.transcript_uri = o.transcript_uri
LEFT JOIN first_sub fs ON fs.job_name = o.job_name
WHERE o.status = 'COMPLETED'
"""

INGEST_TRANSCRIPTS_SQL = f"""
WITH n AS ({NEW_RAW_TRANSCRIPTIONS_SQL})
SELECT * FROM n WHERE NOT EXISTS (SELECT 1 FROM raw_transcriptions r WHERE r.job_name = n.job_name)
"""

FILES_TO_RETRY_SQL = f"""
WITH {OUTCOMES_CTE}, {USABLE_DOCS_CTE},
yielded AS (
  SELECT DISTINCT j.file_key FROM transcribe_jobs j
  JOIN outcomes o ON o.job_name = j.job_name
  JOIN good g ON g.transcript_uri = o.transcript_uri
  WHERE j.status = 'SUBMITTED' AND o.status = 'COMPLETED'
),
latest AS (
  SELECT file_key, status, job_name FROM (
    SELECT file_key, status, job_name,
      ROW_NUMBER() OVER (PARTITION BY file_key ORDER BY submit_time DESC, status DESC, job_name DESC) AS rn
    FROM transcribe_jobs) WHERE rn = 1
)
SELECT l.file_key,
  CASE WHEN l.status = 'FAILED' THEN 'submit_failed' WHEN o.status = 'FAILED' THEN 'job_failed'
       WHEN o.status = 'PENDING' THEN 'timed_out' WHEN o.status = 'COMPLETED' THEN 'no_result' END AS reason
FROM latest l LEFT JOIN outcomes o ON o.job_name = l.job_name
WHERE l.file_key NOT IN (SELECT file_key FROM yielded)
"""

JOB_TURNAROUND_SQL = f"""
WITH {OUTCOMES_CTE}
SELECT job_name, submit_time, completion_time,
  (epoch_us(completion_time) - epoch_us(submit_time)) / 1000000.0 AS turnaround_seconds
FROM outcomes WHERE status = 'COMPLETED'
"""

JOB_NAME_COLLISIONS_SQL = """
SELECT job_name, COUNT(*) AS n_submissions, COUNT(DISTINCT file_key) AS n_files
FROM transcribe_jobs GROUP BY job_name HAVING COUNT(*) >= 2
"""
