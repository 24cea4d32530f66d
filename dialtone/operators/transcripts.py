"""Transcript tables: document parsing, call and utterance tables, word items, summaries.

All per-document work is a projection over the JSON text (parsed once per
row), so it runs in parallel over any number of documents with no shuffle.
Only the summaries aggregate, and they aggregate partially on the map side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialtone.functions import transcript_json as tj


def extract_transcript(docs: DataFrame) -> DataFrame:
    """Per stored document: usability, text, word-item and segment counts, original JSON.

    Text and counts are NULL for unusable documents (malformed JSON, not an
    object, or an empty ``transcripts`` array).
    """
    parsed = docs.select("transcript_uri", "transcript_json", tj.parsed("transcript_json").alias("_v"))
    ok = tj.usable(F.col("_v"))
    return parsed.select(
        "transcript_uri",
        ok.alias("usable"),
        F.when(ok, tj.transcript_text(F.col("_v"))).alias("transcript_text"),
        F.when(ok, tj.array_length(F.col("_v.results.items"))).alias("n_items"),
        F.when(ok, tj.array_length(F.col("_v.results.speaker_labels.segments"))).alias(
            "n_segments"
        ),
        "transcript_json",
    )


def quarantine_bad_transcripts(docs: DataFrame) -> DataFrame:
    """Documents that cannot be ingested, with reason ``malformed`` or ``empty_transcripts``."""
    parsed = docs.select("transcript_uri", "transcript_json", tj.parsed("transcript_json").alias("_v"))
    return parsed.select(
        "transcript_uri", tj.unusable_reason(F.col("_v")).alias("reason"), "transcript_json"
    ).filter(F.col("reason").isNotNull())


def call_transcripts(raw: DataFrame, processed_ts: dt.datetime | None = None) -> DataFrame:
    """Raw rows with a transcription time, speaker segments parsed into a nested column.

    ``processed_timestamp`` is ``processed_ts`` when given, else the query's
    current time.
    """
    stamp = F.lit(processed_ts).cast("timestamp") if processed_ts else F.current_timestamp()
    return raw.filter(F.col("transcription_timestamp").isNotNull()).select(
        "job_name",
        "file_key",
        "file_name",
        "transcript_text",
        tj.speaker_segments("transcript_json").alias("speaker_segments"),
        "transcription_timestamp",
        "ingestion_timestamp",
        stamp.alias("processed_timestamp"),
    )


def speaker_utterances(calls: DataFrame) -> DataFrame:
    """One row per speaker segment with numeric start, end and duration seconds.

    Every utterance carries the whole call's text; calls without segments
    give no rows. Unsorted; apply ``order_utterances`` last.
    """
    seg = calls.select(
        "job_name",
        "file_name",
        "transcript_text",
        "transcription_timestamp",
        F.explode("speaker_segments").alias("_s"),
    )
    start = tj.seconds(F.col("_s.start_time"))
    end = tj.seconds(F.col("_s.end_time"))
    return seg.select(
        "job_name",
        "file_name",
        F.col("_s.speaker_label").alias("speaker_label"),
        start.alias("start_time_seconds"),
        end.alias("end_time_seconds"),
        (end - start).alias("duration_seconds"),
        "transcript_text",
        "transcription_timestamp",
    )


def order_utterances(utterances: DataFrame) -> DataFrame:
    """Ordered by job name, then numeric start time (NULLs first)."""
    return utterances.orderBy(F.col("job_name"), F.col("start_time_seconds").asc_nulls_first())


def utterances_from_raw(raw: DataFrame) -> DataFrame:
    """Speaker utterances straight from raw rows (calls with a transcription time)."""
    return speaker_utterances(call_transcripts(raw, dt.datetime(1970, 1, 1)))


def call_summary(utterances: DataFrame) -> DataFrame:
    """Distinct calls and speaker labels, mean utterance seconds, talk minutes, latest time.

    Utterances are summed up per call and speaker first, so the distinct counts
    expand those few rows instead of every utterance.
    """
    spoken = utterances.groupBy("job_name", "speaker_label").agg(
        F.count("duration_seconds").alias("_n"),
        F.sum("duration_seconds").alias("_seconds"),
        F.max("transcription_timestamp").alias("_last"),
    )
    return spoken.agg(
        F.count_distinct("job_name").alias("total_calls"),
        F.count_distinct("speaker_label").alias("total_speakers"),
        F.round(F.try_divide(F.sum("_seconds"), F.sum("_n")), 2).alias("avg_utterance_duration_sec"),
        F.round(F.sum("_seconds") / 60, 2).alias("total_audio_minutes"),
        F.max("_last").alias("last_processed"),
    )


def approx_call_summary(utterances: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``call_summary`` with HyperLogLog++ distinct counts, for very large transcript tables.

    The distinct counts become fixed-size mergeable sketches, so the whole
    summary is one partial aggregate per task and one tiny final merge.
    """
    return utterances.agg(
        F.approx_count_distinct("job_name", rsd).alias("total_calls"),
        F.approx_count_distinct("speaker_label", rsd).alias("total_speakers"),
        F.round(F.avg("duration_seconds"), 2).alias("avg_utterance_duration_sec"),
        F.round(F.sum("duration_seconds") / 60, 2).alias("total_audio_minutes"),
        F.max("transcription_timestamp").alias("last_processed"),
    )


def speaker_talk_time(utterances: DataFrame) -> DataFrame:
    """Per call and speaker label: segment count and total talk seconds."""
    return utterances.groupBy("job_name", "speaker_label").agg(
        F.count(F.lit(1)).alias("n_segments"),
        F.sum("duration_seconds").alias("talk_seconds"),
    )


def speaker_overlap(raw: DataFrame) -> DataFrame:
    """Per call: segments, talk seconds, seconds with any speaker, and seconds with two or more.

    Three speakers over one second are three talk seconds, one covered and one
    overlapping second. Segments need a numeric start and an end after it to count;
    calls without such a segment, or without a transcription time, give no row.

    A call's segments lie together in its document, so each document is swept by
    itself: starts and ends in order of time, with a running count of open segments.
    Only one small row per document is shuffled. A document stored twice counts once;
    different documents of one job name add up.
    """
    times = F.transform(tj.speaker_segments("transcript_json"), lambda s: F.struct(
        tj.seconds(s.start_time).alias("start"), tj.seconds(s.end_time).alias("end")))
    docs = raw.filter(F.col("transcription_timestamp").isNotNull()).select(
        "job_name", F.xxhash64("transcript_json").alias("_doc"), F.filter(times, lambda s: s.end > s.start).alias("_segments")
    ).filter(F.size("_segments") > 0)
    events = F.array_sort(F.flatten(F.transform("_segments", lambda s: F.array(
        F.struct(s.start.alias("t"), F.lit(1).alias("step")), F.struct(s.end.alias("t"), F.lit(-1).alias("step"))))))

    def sweep(state: Column, event: Column) -> Column:
        gap = event.t - state.t
        return F.struct(
            event.t.alias("t"),
            (state.open + event.step).alias("open"),
            (state.talk + gap * state.open).alias("talk"),
            (state.covered + F.when(state.open > 0, gap).otherwise(0.0)).alias("covered"),
            (state.overlap + F.when(state.open > 1, gap).otherwise(0.0)).alias("overlap"),
        )

    zero = F.lit(0.0)
    start = F.struct(zero.alias("t"), F.lit(0).alias("open"), zero.alias("talk"), zero.alias("covered"), zero.alias("overlap"))
    swept = docs.select("job_name", "_doc", F.size("_segments").alias("_n"), F.aggregate(events, start, sweep).alias("_s"))
    return swept.dropDuplicates(["job_name", "_doc"]).groupBy("job_name").agg(
        F.sum("_n").alias("n_segments"),
        *[F.round(F.sum(f"_s.{c}"), 6).alias(f"{c}_seconds") for c in ("talk", "covered", "overlap")],
    )


def transcript_words(raw: DataFrame) -> DataFrame:
    """One row per word or punctuation item of every raw document, with its position."""
    items = raw.select("job_name", F.posexplode(tj.word_items("transcript_json")).alias("_i", "_w"))
    first = F.get(F.col("_w.alternatives"), 0)
    return items.select(
        "job_name",
        F.col("_i").cast("int").alias("item_index"),
        F.col("_w.type").alias("item_type"),
        first.getField("content").alias("content"),
        tj.seconds(first.getField("confidence")).alias("confidence"),
        tj.seconds(F.col("_w.start_time")).alias("start_time_seconds"),
        tj.seconds(F.col("_w.end_time")).alias("end_time_seconds"),
    )


# Reference SQL (DuckDB). Utterances are rebuilt from the raw table directly.
UTTERANCES_CTE = """
segs AS (
  SELECT job_name, file_name, transcript_text, transcription_timestamp,
    from_json(json_extract(transcript_json, '$.results.speaker_labels.segments'),
      '[{"speaker_label":"VARCHAR","start_time":"VARCHAR","end_time":"VARCHAR"}]') AS segments
  FROM raw_transcriptions WHERE transcription_timestamp IS NOT NULL
),
seg AS (
  SELECT job_name, file_name, transcript_text, transcription_timestamp, UNNEST(segments) AS s FROM segs
),
utt AS (
  SELECT job_name, file_name, s.speaker_label AS speaker_label,
    TRY_CAST(s.start_time AS DOUBLE) AS start_time_seconds,
    TRY_CAST(s.end_time AS DOUBLE) AS end_time_seconds,
    TRY_CAST(s.end_time AS DOUBLE) - TRY_CAST(s.start_time AS DOUBLE) AS duration_seconds,
    transcript_text, transcription_timestamp
  FROM seg
)
"""

SPEAKER_UTTERANCES_SQL = f"""
WITH {UTTERANCES_CTE}
SELECT * FROM utt ORDER BY job_name, start_time_seconds NULLS FIRST
"""

CALL_SUMMARY_SQL = f"""
WITH {UTTERANCES_CTE}
SELECT COUNT(DISTINCT job_name) AS total_calls, COUNT(DISTINCT speaker_label) AS total_speakers,
  round(CAST(AVG(duration_seconds) AS DECIMAL(38,9)), 2)::DOUBLE AS avg_utterance_duration_sec,
  round(CAST(SUM(duration_seconds) / 60 AS DECIMAL(38,9)), 2)::DOUBLE AS total_audio_minutes,
  MAX(transcription_timestamp) AS last_processed
FROM utt
"""

SPEAKER_TALK_TIME_SQL = f"""
WITH {UTTERANCES_CTE}
SELECT job_name, speaker_label, COUNT(*) AS n_segments, SUM(duration_seconds) AS talk_seconds
FROM utt GROUP BY job_name, speaker_label
"""

CALL_TRANSCRIPTS_SQL = """
SELECT job_name, file_key, file_name, transcript_text,
  from_json(json_extract(transcript_json, '$.results.speaker_labels.segments'),
    '[{"speaker_label":"VARCHAR","start_time":"VARCHAR","end_time":"VARCHAR","items":[{"speaker_label":"VARCHAR","start_time":"VARCHAR","end_time":"VARCHAR"}]}]') AS speaker_segments,
  transcription_timestamp, ingestion_timestamp, TIMESTAMPTZ '2025-01-20 00:00:00+00' AS processed_timestamp
FROM raw_transcriptions WHERE transcription_timestamp IS NOT NULL
"""

SPEAKER_OVERLAP_SECONDS_SQL = """
WITH docs AS (
  SELECT DISTINCT job_name, transcript_json FROM raw_transcriptions WHERE transcription_timestamp IS NOT NULL),
doc AS (
  SELECT job_name, row_number() OVER () AS doc, from_json(json_extract(transcript_json, '$.results.speaker_labels.segments'),
    '[{"start_time":"VARCHAR","end_time":"VARCHAR"}]') AS segments FROM docs),
seg AS (SELECT job_name, doc, UNNEST(segments) AS x FROM doc),
valid AS (
  SELECT job_name, doc, TRY_CAST(x.start_time AS DOUBLE) AS s, TRY_CAST(x.end_time AS DOUBLE) AS e FROM seg
  WHERE TRY_CAST(x.end_time AS DOUBLE) > TRY_CAST(x.start_time AS DOUBLE)),
ev AS (SELECT job_name, doc, s AS t, 1 AS delta FROM valid UNION ALL SELECT job_name, doc, e, -1 FROM valid),
run AS (
  SELECT job_name, SUM(delta) OVER w AS open_count, coalesce(LEAD(t) OVER w - t, 0) AS gap
  FROM ev WINDOW w AS (PARTITION BY doc ORDER BY t, delta ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
shared AS (
  SELECT job_name, coalesce(SUM(gap) FILTER (WHERE open_count > 0), 0) AS covered,
    coalesce(SUM(gap) FILTER (WHERE open_count > 1), 0) AS overlap FROM run GROUP BY job_name),
talk AS (SELECT job_name, COUNT(*) AS n_segments, SUM(e - s) AS talk FROM valid GROUP BY job_name)
SELECT job_name, n_segments, round(talk, 6) AS talk_seconds, round(covered, 6) AS covered_seconds,
  round(overlap, 6) AS overlap_seconds
FROM talk JOIN shared USING (job_name)
"""

TRANSCRIPT_WORDS_SQL = """
WITH l AS (
  SELECT job_name, from_json(json_extract(transcript_json, '$.results.items'),
    '[{"start_time":"VARCHAR","end_time":"VARCHAR","type":"VARCHAR","alternatives":[{"confidence":"VARCHAR","content":"VARCHAR"}]}]') AS items
  FROM raw_transcriptions
),
i AS (SELECT job_name, UNNEST(items) AS item, generate_subscripts(items, 1) - 1 AS pos FROM l)
SELECT job_name, CAST(pos AS INTEGER) AS item_index, item.type AS item_type,
  item.alternatives[1].content AS content,
  TRY_CAST(item.alternatives[1].confidence AS DOUBLE) AS confidence,
  TRY_CAST(item.start_time AS DOUBLE) AS start_time_seconds,
  TRY_CAST(item.end_time AS DOUBLE) AS end_time_seconds
FROM i
"""

# DuckDB evaluates both sides of AND, so every JSON function is guarded by
# json_valid inside a CASE, which only evaluates the rows it selects.
_IS_OBJECT = """CASE WHEN json_valid(transcript_json) THEN json_type(transcript_json) = 'OBJECT' ELSE false END"""

_USABLE = f"""(CASE WHEN {_IS_OBJECT} THEN
    coalesce(json_type(transcript_json, '$.results.transcripts'), 'NULL') = 'NULL'
    OR (json_type(transcript_json, '$.results.transcripts') = 'ARRAY'
        AND json_array_length(transcript_json, '$.results.transcripts') > 0)
  ELSE false END)"""

EXTRACT_TRANSCRIPT_SQL = f"""
SELECT transcript_uri, {_USABLE} AS usable,
  CASE WHEN {_USABLE} THEN coalesce(json_extract_string(transcript_json, '$.results.transcripts[0].transcript'), '') END AS transcript_text,
  CASE WHEN {_USABLE} THEN CAST(coalesce(json_array_length(transcript_json, '$.results.items'), 0) AS INTEGER) END AS n_items,
  CASE WHEN {_USABLE} THEN CAST(coalesce(json_array_length(transcript_json, '$.results.speaker_labels.segments'), 0) AS INTEGER) END AS n_segments,
  transcript_json
FROM transcript_docs
"""

QUARANTINE_BAD_TRANSCRIPTS_SQL = f"""
SELECT transcript_uri,
  CASE WHEN NOT {_IS_OBJECT} THEN 'malformed' ELSE 'empty_transcripts' END AS reason,
  transcript_json
FROM transcript_docs
WHERE NOT {_USABLE}
"""
