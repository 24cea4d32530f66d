"""Roots and proofs against a plain recursive tree."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from dialtone.llm.merkle import folded, prove_rows


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def climb(level):
    """The root over some nodes, and for each node its siblings from the bottom up."""
    proofs, places = [[] for _ in level], list(range(len(level)))
    while len(level) > 1:
        for i, at in enumerate(places):
            run = at // 3 * 3
            proofs[i].append("".join(level[run:at] + level[at + 1 : run + 3]))
        level, places = [digest(*level[i : i + 3]) for i in range(0, len(level), 3)], [p // 3 for p in places]
    return level[0], proofs


def plain_manifest(rows):
    """Rows are (doc_id, source, lang, n_chars, text)."""
    out, subroots = [], []
    names = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    for name in names:
        own = sorted(((r[0] is not None, r[0] or 0, leaf_of(r)) for r in rows if r[1] == name))
        subroot, proofs = climb([leaf for _, _, leaf in own])
        subroots.append(subroot)
        out += [(i if known else None, leaf, subroot, name, "".join(p)) for (known, i, leaf), p in zip(own, proofs, strict=True)]
    root, above = climb(subroots)
    return [(i, leaf, subroot, root, digest(proof, *above[names.index(name)])) for i, leaf, subroot, name, proof in out]


def made_up(n):
    sources = [None, "", "web", "Wiki", "é", "web2", "books"]
    rows = [(i * 7 % n, sources[0 if i % 11 == 0 else 2 if i % 3 else i % 7], None if i % 5 else "en", i, f"text\n{i}" if i % 13 else None)
            for i in range(n)]
    return [*rows, rows[0], rows[0], (None, "lone", None, None, "é\n"), (None, "web", "en", 1, "")]


@pytest.mark.parametrize("levels", [2, 6])
def test_proofs_equal_those_of_a_plain_tree(spark, levels):
    rows = made_up(60 if levels < 6 else 2500)
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, source string, lang string, n_chars long, text string, tree string")
    got = prove_rows(docs, received={"text": F.replace("text", F.lit("\n"), F.lit(""))}, levels=levels).withColumn(
        "proof", F.sha2(F.concat_ws("", F.zip_with("before", "after", lambda x, y: F.concat(x, y))), 256)).withColumn(
        "kept", folded(F.col("leaf"), F.col("before"), F.col("after"))).withColumn(
        "changed", folded(F.col("received_leaf"), F.col("before"), F.col("after"))).collect()
    key = lambda r: str(r)
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root, r.proof) for r in got), key=key) == sorted(plain_manifest(rows), key=key)
    assert all(r.kept == r.root for r in got)
    altered = {leaf_of(r) for r in rows if "\n" in (r[4] or "")}
    assert all((r.changed != r.root) == (r.leaf in altered) for r in got)


def test_empty_and_single_row_tables(spark):
    docs = spark.createDataFrame([(1, "a", "en", 1, "t")], "doc_id long, source string, lang string, n_chars long, text string")
    assert prove_rows(docs.limit(0)).collect() == []
    row = prove_rows(docs).first()
    assert row.leaf == row.subroot == row.root == leaf_of((1, "a", "en", 1, "t")) and not row.before
