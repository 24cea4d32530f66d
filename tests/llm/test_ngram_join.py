"""Groups of similar documents against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np

from dialtone.llm.components import connected_components
from dialtone.llm.ngram_join import rarest, similar_groups


def shingles(text, k):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def groups_of(rows, k, percent):
    sets, root = {}, {}
    for i, t in rows:
        sets.setdefault(i, []).append(shingles(t, k))
        root[i] = i

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and any(x and y and 100 * len(x & y) >= percent * len(x | y) for x in sets[a] for y in sets[b]):
                x, y = sorted((top(a), top(b)))
                root[y] = x
    return {i: top(i) for i in root}


def made_up(rng):
    """Near copies with one to many changed words, exact copies, and texts sharing one line."""
    words = ["w%d" % i for i in range(400)]
    rows = []
    for _ in range(12):
        base = rng.choices(words, k=rng.choice([4, 12, 60, 150]))
        for _ in range(rng.randrange(1, 12)):
            new = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 5])):
                new[rng.randrange(len(new))] = rng.choice(words)
            rows.append(" ".join(new).replace("w1", rng.choice(["w1", "W1"])))
    line = " ".join(rng.choices(words, k=15))
    rows += [line + "\n" + " ".join(rng.choices(words, k=rng.choice([1, 40]))) for _ in range(40)]
    rows += [None, "", " \n", "one", "One", "two words", "two  words", "ÉTÉ été", "été été"]
    rng.shuffle(rows)
    return list(enumerate(rows)) + [(3, rows[3]), (5, rows[9])]


def test_groups_equal_those_of_all_pairs(spark):
    for seed, k, percent in ((1, 3, 90), (2, 5, 80), (3, 2, 60)):
        rows = made_up(random.Random(seed))
        docs = spark.createDataFrame([(i, t, i) for i, t in rows], "doc_id long, text string, n long")
        got, want = similar_groups(docs, k, percent).collect(), groups_of(rows, k, percent)
        assert len(got) == len(rows)
        assert {r.doc_id: r.component_id for r in got} == want
        assert all(r.n_shingles in {len(shingles(t, k)) for i, t in rows if i == r.doc_id} for r in got)


def test_empty_table_and_null_ids(spark):
    assert similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    got = similar_groups(spark.createDataFrame([(None, "a b c"), (None, "a b c"), (4, "a b c")], "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got.collect()) == [(0, 0), (0, 0), (4, 4)]


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(1, 2), (3, 2), (9, 9)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {1: 1, 2: 1, 3: 1}


def test_rarest_grams_match_a_full_sort():
    rng = np.random.default_rng(3)
    for n in (1, 2, 7, 300):
        grams, frequency = np.unique(rng.integers(0, 1 << 60, n)), rng.integers(0, 4, n)
        for most in {1, n // 2 + 1, n}:
            assert rarest(grams, frequency, most).tolist() == grams[np.lexsort((grams, frequency))][:most].tolist()
