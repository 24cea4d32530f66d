"""Quality measures against a plain count, and the rule model on documents of known kind."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from dialtone.llm.quality import judge_quality, measure_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n\t ", "one", "a b c d e f g h a b c d e f g h", "x y é́  z", "same\nsame\n\nsame \n", "#" * 3000, "a " * 9]


def counted(text):
    text = text or ""
    words = WORD.findall(text)
    grams = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated = {i + k for i in range(len(words) - 7) if grams[tuple(words[i : i + 8])] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(repeated))


def test_measures_equal_a_plain_count(spark):
    rng = random.Random(5)
    texts = ODD + ["".join(rng.choice(["ab ", "c", " d\n", "é", "#", "ab cd ef gh ij kl mn op "]) for _ in range(rng.randrange(200)))
                   for _ in range(60)]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, n_words long")
    for r in measure_texts(docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counted(texts[r.doc_id])


def test_rules_tell_junk_from_prose(spark):
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) for _ in range(900)]

    def prose(n):
        return ". ".join(" ".join(rng.choices(words, k=12)) for _ in range(n)) + "."

    rows = [(i, prose(8), "prose") for i in range(300)]
    rows += [(1000 + i, prose(8).replace(" ", "### "), "junk") for i in range(30)]
    rows += [(2000 + i, prose(8).replace(" ", " | "), "junk") for i in range(30)]
    judged = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, kind string")).join(
        spark.createDataFrame(rows, "doc_id long, text string, kind string").select("doc_id", "kind"), "doc_id")
    kept = {r.kind: r.share for r in judged.groupBy("kind").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept["prose"] > 0.98 and kept["junk"] < 0.1


def test_empty_table_and_empty_texts(spark):
    schema = "doc_id long, text string"
    assert judge_quality(spark.createDataFrame([], schema)).count() == 0
    got = judge_quality(spark.createDataFrame([(None, None), (1, ""), (1, "")], schema)).collect()
    assert len(got) == 3 and all(r.base_failed and not r.kept for r in got)
