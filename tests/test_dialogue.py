"""Turns, silences and checks of a few made-up calls with hand-worked results."""

from __future__ import annotations

import json

import pytest

from dialtone.operators import dialogue
from dialtone.plans import transcripts
from tests.oracle import assert_same, duck

SCHEMA = "job_name string, file_key string, transcript_text string, transcript_json string, transcription_timestamp timestamp"


def call(spark, *rows):
    from pyspark.sql import functions as F

    frame = spark.createDataFrame([(*r[:3], r[3] if isinstance(r[3], str) else json.dumps(r[3]), None) for r in rows], SCHEMA)
    return frame.withColumn("transcription_timestamp", F.when(F.coalesce("file_key", F.lit("")) != "untimed", F.lit("2025-01-01").cast("timestamp")))


def word(text, start, end, kind="pronunciation"):
    return {"type": kind, "start_time": start, "end_time": end, "alternatives": [{"content": text}]}


def mark(text):
    return {"type": "punctuation", "alternatives": [{"content": text}]}


def segment(speaker, start, end, *times):
    return {"speaker_label": speaker, "start_time": start, "end_time": end, "items": [{"start_time": a, "end_time": b} for a, b in times]}


def document(segments, items=()):
    return {"results": {"speaker_labels": {"segments": segments}, "items": list(items)}}


def test_words_and_punctuation_go_to_their_segments(spark):
    items = [mark("¿"), word("Hola", "0", "1"), mark(","), mark("!"), word("yes", "1", "2"), word("Both", "2.0", "3"), mark("."),
             {"type": "pronunciation", "start_time": "3", "end_time": "4", "alternatives": []}, mark("?"), word("end", "4", "5"), word("lost", "9", "9")]
    segments = [segment("a", "0", "3", ("0", "1"), ("0", "1"), ("2.0", "3")), segment("b", "1", "5", ("2.0", "3"), ("1", "2")),
                segment("c", "3", "5", ("3", "4"), ("4", "5")), segment("d", "5", "6", ("2", "3")), {"speaker_label": "e"}]
    raw = call(spark, ("j", "f", "t", document(segments, items)), ("j", "f", "t", document(segments, items)), ("k", "f", "t", document([])),
               ("late", "untimed", "t", document(segments, items)))
    got = sorted((r.job_name, r.segment_index, r.speaker_label, r.segment_text) for r in dialogue.speaker_turn_text(raw).collect())
    texts = ["Hola,! Both.", "yes Both.", "?end", "", ""]
    assert got == sorted([("j", i, "abcde"[i], text) for i, text in enumerate(texts)] * 2)


def test_silences_lie_between_all_segments(spark):
    spans = [("8", "9"), ("0", "4"), ("1", "2"), ("4", "5"), ("4.5", "6"), ("n/a", "7"), ("6.5", "NaN"), ("7.5", "7"), ("11", "12.5")]
    segments = [segment("s", a, b) for a, b in spans]
    raw = call(spark, ("j", "f", "t", document(segments)), ("j", "f", "t", document(segments[::-1])), ("two", "f", "t", document(segments[:1])),
               ("two", "g", "t", document(segments[1:2])), ("none", "f", "t", "{}"))
    got = sorted(map(tuple, dialogue.call_silences(raw).collect()))
    assert got == [("j", 6.0, 8.0, 2.0), ("j", 9.0, 11.0, 2.0), ("two", 4.0, 8.0, 4.0)]


def test_failures_are_counted_by_rule(spark):
    fine = document([segment("s", "0", "1")])
    raw = call(spark, ("good", "a", "t", fine), ("good", "a", "t", fine), ("cut", None, "", '{"results": '), ("cut", None, "", '{"results": '),
               ("quiet", "b", "t", document([])), ("times", "untimed", "t", document([segment("s", "0", "1"), segment("s", "2", "1")])),
               ("nan", "c", "t", document([segment("s", "0", "NaN")])), ("point", "c", "t", document([segment("s", "1", "1")])))
    got = sorted(map(tuple, dialogue.transcript_failures(raw).select("job_name", "rule", "n_rows").collect()))
    assert got == sorted([
        ("cut", "no_file", 2), ("cut", "empty_text", 2), ("cut", "not_json", 2), ("quiet", "no_speakers", 1), ("times", "no_time", 1),
        ("times", "bad_segment_time", 1), ("nan", "bad_segment_time", 1), ("nan", "file_repeated", 1), ("point", "file_repeated", 1)])


@pytest.mark.parametrize("query,sql", [(transcripts.speaker_turn_text, dialogue.SPEAKER_TURN_TEXT_SQL),
                                       (transcripts.call_silences, dialogue.CALL_SILENCES_SQL)])
def test_given_calls_match_sql(spark, sf001, odd, query, sql):
    for data_dir in (sf001, odd):
        assert_same(query(spark, data_dir), duck(data_dir), sql)
