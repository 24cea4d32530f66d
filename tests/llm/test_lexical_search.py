"""Search results against a plain scoring of every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from dialtone.llm.lexical_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs, items, keep):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n, total = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scored = []
        for i, c in counts:
            m = 100 - 50 + ((50 * sum(c.values()) * n) // max(total, 1))
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 20 * m))
                        for t in set(terms(text)))
            if score > 0:
                scored.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:keep], 1)]
    return out


def made_up(rng, n):
    words = [f"t{i}" for i in range(300)] + ["Été", "ÉTÉ", "a1b", "日本", "X", "x"]
    weights = [1 / (i + 1) for i in range(len(words))]
    draw = lambda k: rng.choice([" ", "-", "\n"]).join(rng.choices(words, weights, k=k))
    return [(i, draw(rng.choice([0, 1, 5, 40, 400]))) for i in range(n)]


def test_ranking_equals_plain_scoring(spark):
    rng = random.Random(5)
    docs = made_up(rng, 700)
    docs += [(1000 + i, docs[i % 9][1]) for i in range(60)] + [(2000, None), (2001, ""), (2002, "t5 " * 30_000)]
    items = [(i, made_up(rng, 5)[4][1] or "x") for i in range(20)] + [(98, "unheard of"), (99, "")]
    frame = spark.createDataFrame([(i, t, i) for i, t in docs], "doc_id long, text string, score long").repartition(5)
    got = rank_documents(frame, spark.createDataFrame(items, "item_id long, text string"), keep=10)
    assert sorted(map(tuple, got.collect())) == sorted(plain_ranking(docs, items, 10))
    again = rank_documents(frame.repartition(2), spark.createDataFrame(items, "item_id long, text string"), keep=10)
    assert sorted(again.collect()) == sorted(got.collect())


def test_repeated_queries_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "red fox"), (4, "red fox"), (5, "blue fox"), (6, "hen")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "red"), (1, "red"), (1, "blue"), (None, "hen")], "item_id long, text string")
    got = {(r.item_id, r["rank"]): r.doc_id for r in rank_documents(docs, items).collect()}
    assert got == {(1, 1): 5, (1, 2): 4, (1, 3): None, (None, 1): 6}
    assert rank_documents(docs.limit(0), items).count() == 0
    assert rank_documents(docs, items.limit(0)).count() == 0
