"""A Merkle manifest of a dataset: one root digest, and for each row a proof that it belongs.

Rows are the leaves of one tree per source, and the roots of these trees are the leaves
of a last tree. Every three consecutive nodes have one parent, whose digest is that of
its children's digests. Parents are stored as records from a digest to its children. A
proof is found by descending from the root: the base-3 digits of a leaf's rank tell
which child to follow, the other children are collected, and read backwards they lead
from the leaf to the root.

Trees are built and descended six levels at a time, in blocks of 729 nodes, so the
number of passes hardly grows with the data and no task holds more than one block.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from hashlib import sha256
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialtone.llm.components import stored
from dialtone.operators.numbering import gap_free_row_number

FANOUT = 3
LEVELS = 6
DOCUMENT_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

_RECORD = "tree string, block long, size long, digest string, children array<string>"
_PATH = "subroot string, before array<string>, after array<string>"


def row_digest(values: Sequence[Column]) -> Column:
    """Digest of a row's values, each as its UTF-8 length, a colon and its text, or ``-`` if NULL."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column, before: Column, after: Column) -> Column:
    """The root that a leaf leads to, given the siblings left and right of its path, from the leaf upwards."""
    return F.aggregate(F.arrays_zip(before.alias("before"), after.alias("after")), leaf,
                       lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def _parents(nodes: pd.DataFrame, levels: int) -> pd.DataFrame:
    """The records of one block, and its top node as a record without children."""
    nodes = nodes.sort_values("position")
    tree, block, size = nodes[["tree", "block", "size"]].iloc[0]
    level, records = nodes["digest"].tolist(), []
    for _ in range(levels):
        if size <= FANOUT**levels and len(level) == 1:
            break
        runs = [level[i : i + FANOUT] for i in range(0, len(level), FANOUT)]
        level = [sha256("".join(run).encode()).hexdigest() for run in runs]
        records += zip(level, runs, strict=True)
    return pd.DataFrame([(tree, block, size, *r) for r in [*records, (level[0], None)]],
                        columns=["tree", "block", "size", "digest", "children"])


class Step(NamedTuple):
    """Some levels of all trees: the nodes below them, and the records that lead down to these."""

    nodes: DataFrame
    records: DataFrame


def build_trees(nodes: DataFrame, levels: int = LEVELS) -> tuple[list[Step], DataFrame]:
    """Steps from the leaves upwards, and ``tree`` and ``digest`` of the roots.

    ``nodes`` has tree, position (from 0, without gaps), digest and size (the tree's
    number of nodes); other columns stay in the first step.
    """
    steps, block = [], FANOUT**levels
    most = nodes.agg(F.max("size")).first()[0] or 0
    while True:
        nodes = nodes.withColumn("block", F.floor(F.col("position") / block))
        blocks = nodes.select("tree", "block", "position", "size", "digest").groupBy("tree", "block")
        found = stored(blocks.applyInPandas(lambda nodes: _parents(nodes, levels), _RECORD))
        steps.append(Step(nodes, found.filter("children is not null")))
        tops = found.filter("children is null")
        if most <= block:
            return steps, tops.select("tree", "digest")
        nodes = tops.select("tree", F.col("block").alias("position"), "digest", F.ceil(F.col("size") / block).alias("size"))
        most = -(-most // block)


def _followed(asked: pd.DataFrame, store: pd.DataFrame, levels: int) -> pd.DataFrame:
    """Descend from the top of one block to each asked position, noting the siblings on the way."""
    start, records = store[store["before"].notna()].iloc[0], store[store["children"].notna()]
    children = dict(zip(records["digest"], records["children"], strict=True))
    height = next((h for h in range(levels) if FANOUT**h >= asked["size"].iloc[0]), levels)
    reached, lefts, rights = [], [], []
    for position in (asked["position"] % FANOUT**levels).tolist():
        at, before, after = start["digest"], list(start["before"]), list(start["after"])
        for level in reversed(range(height)):
            digit = position // FANOUT**level % FANOUT
            run = list(children[at])
            before.append("".join(run[:digit]))
            after.append("".join(run[digit + 1 :]))
            at = run[digit]
        reached.append(at)
        lefts.append(before)
        rights.append(after)
    return asked.drop(columns=["block", "size"]).assign(digest=reached, subroot=start["subroot"], before=lefts, after=rights)


def descend(steps: list[Step], roots: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Every leaf of the first step with its path from the root, topmost siblings first.

    ``roots`` has tree, digest, subroot and the path (before, after) that leads to the tree's own root.
    """
    entries = roots.withColumn("block", F.lit(0).cast("long"))
    for nodes, records in reversed(steps):
        store = records.select("tree", "block", "digest", "children").unionByName(entries, allowMissingColumns=True)
        asked = nodes.drop("digest")
        kept = asked.drop("block", "size").schema
        schema = ", ".join([*[f"{f.name} {f.dataType.simpleString()}" for f in kept], "digest string", _PATH])
        found = asked.groupBy("tree", "block").cogroup(store.groupBy("tree", "block")).applyInPandas(
            lambda asked, store: _followed(asked, store, levels), schema)
        entries = found.withColumnRenamed("position", "block")
    return found


def prove_rows(docs: DataFrame, columns: Sequence[str] = DOCUMENT_COLUMNS, received: Mapping[str, Column] | None = None,
               levels: int = LEVELS) -> DataFrame:
    """``doc_id``, ``leaf``, ``subroot``, ``root`` and the proof (``before``, ``after``) of every row of ``docs``.

    ``columns`` enter a row's digest, in this order. Rows ascend by doc_id within their
    source, NULLs first, and equal ids by digest; sources ascend in the same way.
    ``before`` and ``after`` hold the digests left and right of the path, from the leaf
    upwards; ``folded`` leads a digest along them to a root. ``received`` replaces
    columns by what a receiver got; ``received_leaf`` is the digest of such a row.
    ``levels`` are built and descended at a time, and change no result.
    """
    spark = docs.sparkSession
    values = {c: docs[c] for c in columns}
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), docs["source"].cast("string")), F.lit("")).alias("tree"),
        docs["doc_id"].cast("long").alias("doc_id"), row_digest(list(values.values())).alias("digest"),
        row_digest(list((values | dict(received or {})).values())).alias("received_leaf"))
    numbered = gap_free_row_number(leaves, ["tree", "doc_id", "digest"], "number")
    trees = numbered.groupBy("tree").agg(F.min("number").alias("first"), F.count("*").alias("size"))
    nodes = stored(numbered.join(trees, "tree").withColumn("position", F.col("number") - F.col("first")).drop("number", "first"))
    steps, subroots = build_trees(nodes, levels)

    ordered = gap_free_row_number(subroots.withColumnRenamed("tree", "name"), ["name"], "number")
    top = ordered.select("name", F.lit("").alias("tree"), (F.col("number") - 1).alias("position"), "digest",
                         F.lit(ordered.count()).cast("long").alias("size"))
    top_steps, roots = build_trees(top, levels)
    root = roots.first()
    nothing = F.array().cast("array<string>")
    start = roots.select("tree", "digest", F.lit("").alias("subroot"), nothing.alias("before"), nothing.alias("after"))
    sources = descend(top_steps, start, levels).select(
        F.col("name").alias("tree"), "digest", F.col("digest").alias("subroot"), "before", "after")
    return descend(steps, sources, levels).select(
        "doc_id", F.col("digest").alias("leaf"), "received_leaf", "subroot", F.lit(root and root.digest).cast("string").alias("root"),
        F.reverse("before").alias("before"), F.reverse("after").alias("after"))
