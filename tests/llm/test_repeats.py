"""Removed words against a plain search for earlier windows."""

from __future__ import annotations

import random

from dialtone.llm.repeats import remove_repeats


def plain(rows, length):
    first, docs = {}, sorted({(i, t or "") for i, t in rows})
    for i, t in docs:
        words = t.encode().split()
        for k in range(len(words) - length + 1):
            first.setdefault(tuple(words[k : k + length]), (i, t, k))
    out = {}
    for i, t in docs:
        words = t.encode().split()
        gone = {k + j for k in range(len(words) - length + 1) if first[tuple(words[k : k + length])] != (i, t, k) for j in range(length)}
        out[i, t] = (len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone))
    return out


def test_removed_words_equal_a_plain_search(spark):
    for seed, length in ((1, 20), (2, 9)):
        rng = random.Random(seed)
        words = ["w%d" % i for i in range(300)] + ["É"]
        shared = [rng.choices(words, k=rng.choice([length - 1, length, length + 1, 45])) for _ in range(8)]
        texts = [None, "", "a " * 70, "b", " ".join(shared[0] * 3)]
        for _ in range(120):
            parts = [rng.choices(words, k=rng.randrange(0, 30)) if rng.random() < 0.5 else rng.choice(shared) for _ in range(5)]
            texts.append(" \n".join(" ".join(p) for p in parts))
        texts += rng.choices(texts, k=30)
        rng.shuffle(texts)
        rows = list(enumerate(texts))
        docs = spark.createDataFrame(rows + rows[5:7], "doc_id long, text string").repartition(5)
        got, want = remove_repeats(docs, length).collect(), plain(rows, length)
        assert len(got) == len(rows) + 2
        for r in got:
            assert (r.n_words, r.n_removed, bytes(r.kept)) == want[r.doc_id, texts[r.doc_id] or ""]


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
