"""Fingerprints and their groups against plain counts and a comparison of all pairs."""

from __future__ import annotations

import random

import pytest
import xxhash

from dialtone.llm.simhash import fingerprint, near_copies, near_fingerprints


def plain_fingerprint(text, k=3):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(prints, most):
    root = {p: p for p in prints}

    def top(p):
        while root[p] != p:
            p = root[p]
        return p

    for a in root:
        for b in root:
            if a < b and (a ^ b).bit_count() <= most:
                x, y = sorted((top(a), top(b)))
                root[y] = x
    return {p: top(p) for p in root}


def test_fingerprint_counts_every_shingle():
    rng = random.Random(1)
    for n in (0, 1, 2, 3, 4, 50, 700):
        text = rng.choice([" ", "\n\t "]).join(rng.choice(["Ab", "été", "x", "ÉTÉ", "long-word"]) for _ in range(n))
        assert fingerprint(text.encode()) == plain_fingerprint(text)
    assert fingerprint(b"A  b\nC") == fingerprint(b"a b c") != fingerprint(b"a b c d")


@pytest.mark.parametrize("most", [0, 1, 2, 3])
def test_groups_of_fingerprints_equal_those_of_all_pairs(spark, most):
    rng = random.Random(most)
    prints = {0, (1 << 64) - 1, 1 << 63}
    for _ in range(60):
        base = rng.getrandbits(64)
        for _ in range(rng.randrange(1, 8)):
            bits = rng.sample(range(rng.choice([16, 64])), rng.randrange(0, 6))
            prints.add(base ^ sum(1 << b for b in bits))
    signed = lambda p: p - (1 << 64) if p >> 63 else p
    frame = spark.createDataFrame([(signed(p),) for p in prints], "fingerprint long")
    links = [(r.a % (1 << 64), r.b % (1 << 64)) for r in near_fingerprints(frame, most).distinct().collect()]
    want = components(prints, most)
    root = {p: p for p in prints}
    for _ in range(len(prints)):
        moved = False
        for a, b in links:
            low = min(root[a], root[b])
            moved |= root[a] != low or root[b] != low
            root[a] = root[b] = low
        if not moved:
            break
    assert {p: root[p] for p in prints} == want


def test_copies_empty_texts_and_missing_ids(spark):
    long = " ".join(f"w{i}" for i in range(300))
    rows = [(7, long), (3, long.replace("w150", "W150")), (9, None), (8, " \n"), (5, "alone here"), (5, "alone here"),
            (None, long), (None, "nobody knows this one")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, fingerprint string")
    got = sorted(near_copies(docs).collect(), key=str)
    assert len(got) == len(rows)
    assert all(r.fingerprint == f"{plain_fingerprint(t):016x}" for r in got for i, t in rows if i == r.doc_id is not None)
    assert {r.doc_id: r.component_id for r in got if r.doc_id} == {7: 3, 3: 3, 9: 8, 8: 8, 5: 5}
    assert sorted(r.component_id or 0 for r in got if r.doc_id is None) == [0, 3]


def test_empty_table(spark):
    assert near_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []
