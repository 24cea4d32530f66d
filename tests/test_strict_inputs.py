"""Inputs that are easily misread: made-up documents, times and tables with hand-worked results."""

from __future__ import annotations

from pyspark.sql import functions as F

from dialtone.functions import transcript_json as tj
from dialtone.operators.table_checks import table_counts, value_rules
from dialtone.operators.transcripts import extract_transcript
from dialtone.operators.usage_reports import network_quality_by_state
from dialtone.sources.files import read_transcript_docs


def test_only_one_whole_json_object_is_usable(spark):
    # Made-up documents, most of them broken on purpose.
    whole = '{"results": {"transcripts": [{"transcript": "hello"}]}}'
    texts = {"whole": whole, "twice": whole + whole, "tail": whole + " garbage", "more": whole + ',{}', "array": "[]", "cut": whole[:-2],
             "again": '{"a": 1, "a": 2}', "null": None, "closes": '{"a":1},"~end~"] junk', "bracket": '{"a":1}] junk', "brace": '{"a":1}} junk',
             "number": "5", "word": "null", "object": '{"results": {"transcripts": {}}}', "text": '{"results": {"transcripts": "[1]"}}',
             "none": '{"results": {"transcripts": null}}', "empty": '{"results": {"transcripts": []}}', "bare": "{}"}
    docs = spark.createDataFrame(list(texts.items()), "transcript_uri string, transcript_json string")
    got = {r.transcript_uri: r.usable for r in extract_transcript(docs).collect()}
    assert got == {k: k in ("whole", "again", "none", "bare") for k in texts}


def test_the_last_of_repeated_keys_counts(spark):
    # A made-up document that states its parts twice.
    text = '{"results": 1, "results": {"transcripts": [{"transcript": "old", "transcript": "new"}], "items": 7, "items": [1, {"a": []}]}}'
    row = extract_transcript(spark.createDataFrame([("u", text)], "transcript_uri string, transcript_json string")).first()
    assert (row.usable, row.transcript_text, row.n_items, row.n_segments, row.transcript_json) == (True, "new", 2, 0, text)


def test_a_very_long_transcript_is_read_whole(spark):
    docs = spark.range(1).select(F.lit("u").alias("transcript_uri"), F.concat(
        F.lit('{"results": {"transcripts": [{"transcript": "'), F.repeat(F.lit("long word "), 2_100_000), F.lit('"}]}}')).alias("transcript_json"))
    row = extract_transcript(docs).select("usable", F.length("transcript_text").alias("n")).first()
    assert row.usable and row.n == 21_000_000


def test_times_are_plain_numbers(spark):
    df = spark.createDataFrame([("1.50",), ("NaN",), ("inf",), ("1.5d",), (" 2 ",), ("",), (None,), ("-.5e1",)], "t string")
    assert [r[0] for r in df.select(tj.seconds(F.col("t"))).collect()] == [1.5, None, None, None, 2.0, None, None, -5.0]


def test_an_empty_table_is_counted(spark):
    got = table_counts({"full": spark.range(3), "empty": spark.range(0)}).collect()
    assert sorted(map(tuple, got)) == [("empty", 0), ("full", 3), ("total", 3)]


def test_month_with_a_line_break_is_wrong(spark):
    rule = value_rules()["usage_data"]["month_format"]
    months = spark.createDataFrame([("2024-01",), ("2024-01\n",), ("2024-13",)], "usage_month string")
    assert [r[0] for r in months.select(rule).collect()] == [True, False, False]


def test_means_are_rounded_once(spark):
    rows = spark.range(20_001).select(F.lit("c").alias("customer_id"), F.lit("2024-01-05").cast("date").alias("measurement_date"), F.when(
        F.col("id") == 0, 0.01).otherwise(0).cast("decimal(10,2)").alias("avg_download_speed_mbps"))
    network = rows.withColumn("latency_ms", F.col("avg_download_speed_mbps"))
    got = network_quality_by_state(network, spark.createDataFrame([("c", "NY")], "customer_id string, state string")).first()
    assert got.avg_download_speed_mbps == 0


def test_broken_utf8_is_read(spark, tmp_path):
    (tmp_path / "a.json").write_bytes(b"{\xff}\n")
    assert [r.file_name for r in read_transcript_docs(spark, str(tmp_path)).collect()] == ["a.json"]
