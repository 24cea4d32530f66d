"""How a call went: what each speaker said in turn, and where nobody spoke."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialtone.functions import transcript_json as tj


def _spoken(items: Column) -> Column:
    """The words of ``results.items`` with their place, times as written, and the punctuation up to the next word."""
    placed = F.transform(items, lambda item, i: F.struct(
        i.alias("at"), item["type"].alias("type"), item["start_time"].alias("start"), item["end_time"].alias("end"),
        F.get(item["alternatives"], F.lit(0))["content"].alias("content")))
    words = F.filter(placed, lambda item: item["type"] == "pronunciation")

    def unit(word: Column, i: Column) -> Column:
        upto = F.coalesce(F.get(words, i + 1)["at"], F.size(placed))
        after = F.filter(F.slice(placed, word["at"] + 2, upto - word["at"] - 1), lambda item: item["type"] == "punctuation")
        marks = F.array_join(F.transform(after, lambda item: item["content"]), "")
        return F.struct(word["start"].alias("start"), word["end"].alias("end"), word["at"].alias("at"),
                        word["content"].alias("word"), marks.alias("marks"))

    return F.transform(words, unit)


def _joined(units: Column) -> Column:
    """Words in order with one space between them and their punctuation right behind them."""
    start = F.struct(F.lit("").alias("text"), F.lit(False).alias("spoken"))
    return F.aggregate(units, start, lambda so_far, unit: F.struct(
        F.concat(so_far["text"], F.when(so_far["spoken"] & unit["word"].isNotNull(), " ").otherwise(""),
                 F.coalesce(unit["word"], F.lit("")), unit["marks"]).alias("text"),
        (so_far["spoken"] | unit["word"].isNotNull()).alias("spoken")), lambda done: done["text"])


def speaker_turn_text(raw: DataFrame) -> DataFrame:
    """``job_name``, ``segment_index``, ``speaker_label`` and ``segment_text`` of every speaker segment.

    A word belongs to the segments that list its start and end time, compared as written;
    punctuation follows the word before it. Repeated rows repeat their segments, and a
    segment without words has the text ``''``. Words and segments of a call meet by their
    times in a join-like grouping, so long calls take no longer per word than short ones.
    """
    calls = raw.filter(F.col("transcription_timestamp").isNotNull()).select(
        "job_name", F.monotonically_increasing_id().alias("call"),
        tj.speaker_segments("transcript_json").alias("segments"), tj.word_items("transcript_json").alias("items")
    ).filter(F.size("segments") > 0)

    nothing = F.lit(None)
    unit = "struct<at:int,word:string,marks:string>"
    segment = "struct<segment_index:int,speaker_label:string,job_name:string>"

    def part(start: Column, end: Column, spoken: Column, turn: Column) -> Column:
        return F.struct(start.cast("string").alias("start"), end.cast("string").alias("end"),
                        spoken.cast(unit).alias("unit"), turn.cast(segment).alias("turn"))

    words = F.transform(_spoken(F.coalesce("items", F.array().cast(tj.ITEMS_DOC["results"].dataType["items"].dataType))), lambda u: part(
        u["start"], u["end"], F.struct(u["at"], u["word"], u["marks"]), nothing))
    turns = F.transform("segments", lambda s, i: F.struct(i, s["speaker_label"], F.col("job_name")))
    heads = F.transform(turns, lambda turn: part(nothing, nothing, nothing, turn))
    listed = F.flatten(F.transform("segments", lambda s, i: F.transform(F.coalesce(s["items"], F.array().cast(tj.SEGMENT["items"].dataType)),
        lambda item: part(item["start_time"], item["end_time"], nothing, F.struct(i, s["speaker_label"], F.col("job_name"))))))
    parts = calls.select("call", F.inline(F.concat(heads, F.filter(F.concat(words, listed), lambda p: p["start"].isNotNull() & p["end"].isNotNull()))))

    met = parts.groupBy("call", "start", "end").agg(F.collect_set("turn").alias("turns"), F.collect_list("unit").alias("units"))
    said = met.select("call", F.explode("turns").alias("turn"), "units")
    return said.groupBy("call", "turn").agg(F.array_sort(F.flatten(F.collect_list("units"))).alias("units")).select(
        "turn.job_name", "turn.segment_index", "turn.speaker_label", _joined(F.col("units")).alias("segment_text"))


def call_silences(raw: DataFrame) -> DataFrame:
    """Every stretch between a call's first and last word in which no segment runs, with its length in seconds.

    A call is a job name; repeated rows and the order of segments change nothing. Segments
    without two plain times, or that end no later than they start, are ignored.
    """
    turn = raw.filter(F.col("transcription_timestamp").isNotNull()).select(
        "job_name", F.explode(tj.speaker_segments("transcript_json")).alias("s"))
    spans = turn.select("job_name", tj.seconds(F.col("s.start_time")).alias("start"), tj.seconds(F.col("s.end_time")).alias("end")
                        ).filter("end > start").distinct()
    earlier = Window.partitionBy("job_name").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    return spans.withColumn("quiet_from", F.max("end").over(earlier)).filter("start > quiet_from").select(
        "job_name", F.col("quiet_from").alias("silence_start_seconds"), F.col("start").alias("silence_end_seconds"),
        (F.col("start") - F.col("quiet_from")).alias("silence_seconds"))


def transcript_failures(raw: DataFrame) -> DataFrame:
    """``job_name``, ``rule`` and ``n_rows`` for every rule that rows of a call break.

    ``no_time``, ``no_file`` and ``empty_text``: a field is missing. ``file_repeated``: another
    call has the same file. ``not_json``: the document isn't one JSON object; if it is,
    ``no_speakers`` (no speaker segments) and ``bad_segment_time`` (a time that is absent,
    not a plain number, or an end before the start) are checked too. Whether a file has several jobs is found on distinct pairs, so the documents are read once and never shuffled.
    """
    doc, segments = tj.parsed("transcript_json"), tj.speaker_segments("transcript_json")
    start, end = (lambda s: tj.seconds(s["start_time"])), (lambda s: tj.seconds(s["end_time"]))
    read = raw.select("job_name", "file_key", "transcription_timestamp", (F.col("transcript_text") == "").alias("empty_text"),
                      doc.isNull().alias("not_json"), segments.alias("segments"))
    broken = {
        "no_time": F.col("transcription_timestamp").isNull(),
        "no_file": F.col("file_key").isNull(),
        "empty_text": F.col("empty_text"),
        "not_json": F.col("not_json"),
        "no_speakers": ~F.col("not_json") & F.coalesce(F.array_size("segments") == 0, F.lit(True)),
        "bad_segment_time": ~F.col("not_json") & F.exists("segments", lambda s: F.coalesce(end(s) < start(s), F.lit(True))),
    }
    rules = F.array_compact(F.array(*[F.when(condition, F.lit(rule)) for rule, condition in broken.items()]))
    found = read.select("job_name", F.explode(rules).alias("rule")).groupBy("job_name", "rule").agg(F.count(F.lit(1)).alias("n_rows"))

    pairs = raw.filter(F.col("file_key").isNotNull()).groupBy("file_key", "job_name").agg(F.count(F.lit(1)).alias("n"))
    shared = pairs.groupBy("file_key").agg((F.min("job_name") != F.max("job_name")).alias("shared")).filter("shared")
    repeated = pairs.join(shared, "file_key").groupBy("job_name").agg(F.sum("n").alias("n_rows"))
    return found.unionByName(repeated.withColumn("rule", F.lit("file_repeated")))


SEGMENTS_CTE = """
docs AS (
  SELECT row_number() OVER () AS call, job_name, transcript_json AS doc
  FROM raw_transcriptions WHERE transcription_timestamp IS NOT NULL AND json_valid(transcript_json)
),
segments AS (
  SELECT call, job_name, i AS segment_index, json_extract(doc, '$.results.speaker_labels.segments[' || i || ']') AS s
  FROM docs, LATERAL (SELECT unnest(range(coalesce(CAST(json_array_length(doc, '$.results.speaker_labels.segments') AS BIGINT), 0))) AS i)
)
"""

SPEAKER_TURN_TEXT_SQL = f"""
WITH {SEGMENTS_CTE},
items AS (
  SELECT call, i, json_extract_string(x, '$.type') AS kind, json_extract_string(x, '$.start_time') AS t0,
    json_extract_string(x, '$.end_time') AS t1, json_extract_string(x, '$.alternatives[0].content') AS content
  FROM (SELECT call, i, json_extract(doc, '$.results.items[' || i || ']') AS x
        FROM docs, LATERAL (SELECT unnest(range(coalesce(CAST(json_array_length(doc, '$.results.items') AS BIGINT), 0))) AS i))
),
owned AS (
  SELECT *, max(CASE WHEN kind = 'pronunciation' THEN i END) OVER (PARTITION BY call ORDER BY i) AS owner FROM items
),
listed AS (
  SELECT DISTINCT call, segment_index, json_extract_string(x, '$.start_time') AS t0, json_extract_string(x, '$.end_time') AS t1
  FROM (SELECT call, segment_index, unnest(CAST(json_extract(s, '$.items') AS JSON[])) AS x FROM segments)
),
said AS (
  SELECT l.call, l.segment_index, o.i, o.kind, o.content FROM listed l
  JOIN items w ON w.call = l.call AND w.t0 = l.t0 AND w.t1 = l.t1 AND w.kind = 'pronunciation'
  JOIN owned o ON o.call = w.call AND o.owner = w.i
  WHERE o.content IS NOT NULL AND o.kind IN ('pronunciation', 'punctuation')
),
spaced AS (
  SELECT *, CASE WHEN kind = 'pronunciation' AND count(*) FILTER (WHERE kind = 'pronunciation')
    OVER (PARTITION BY call, segment_index ORDER BY i) > 1 THEN ' ' ELSE '' END AS gap FROM said
),
texts AS (SELECT call, segment_index, string_agg(gap || content, '' ORDER BY i) AS segment_text FROM spaced GROUP BY ALL)
SELECT s.job_name, CAST(s.segment_index AS INTEGER) AS segment_index, json_extract_string(s.s, '$.speaker_label') AS speaker_label,
  coalesce(t.segment_text, '') AS segment_text
FROM segments s LEFT JOIN texts t USING (call, segment_index)
"""

CALL_SILENCES_SQL = f"""
WITH {SEGMENTS_CTE},
spans AS (
  SELECT DISTINCT job_name, try_cast(json_extract_string(s, '$.start_time') AS DOUBLE) AS a,
    try_cast(json_extract_string(s, '$.end_time') AS DOUBLE) AS b FROM segments
),
valid AS (SELECT * FROM spans WHERE isfinite(a) AND isfinite(b) AND b > a)
SELECT v.job_name, v.b AS silence_start_seconds, min(n.a) AS silence_end_seconds, min(n.a) - v.b AS silence_seconds
FROM (SELECT DISTINCT job_name, b FROM valid) v JOIN valid n ON n.job_name = v.job_name AND n.a > v.b
WHERE NOT EXISTS (SELECT 1 FROM valid o WHERE o.job_name = v.job_name AND o.a <= v.b AND o.b > v.b)
GROUP BY v.job_name, v.b
"""
