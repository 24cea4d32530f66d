"""Ranked keyword search of a batch of queries over all documents, by hashed max-sketches.

A document's sketch has a fixed number of places. Each of its terms adds its impact
(a saturated term frequency) to the place that the term hashes to, and the largest
impact there stays. The sum of a query's term weights times the sketch is then never
below the document's true score. So documents are scored exactly in the order of
these bounds, and only until the bound falls below the worst score worth keeping.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialtone.llm.words import Words, chunks, fingerprint_words, utf8

PLACES = 2048
DOCS_AT_ONCE = 4096
QUERIES_AT_ONCE = 1000
SCORED_AT_ONCE = 64
GROUPS_OF_DOCUMENTS = 64

#: ASCII letters and digits stay, A-Z in lower case, and so do all bytes of other characters; the rest parts terms.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def _terms(texts: pa.Array) -> Words:
    """The terms of binary texts, as stable 64-bit codes."""
    return fingerprint_words(pa.array([v.as_py().translate(_TERM_BYTES) for v in texts], pa.binary()))


def _text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Rows with their number of terms, and (row, code, count) of their different terms in that order."""
    for chunk in chunks(batches):
        for at in range(0, chunk.num_rows, DOCS_AT_ONCE):
            batch = chunk.slice(at, DOCS_AT_ONCE)
            words = _terms(batch.column("text"))
            length = np.diff(words.first)
            row = np.repeat(np.arange(batch.num_rows), length)
            order = np.lexsort((words.codes, row))
            row, code = row[order], words.codes[order]
            fresh = np.flatnonzero(np.concatenate([[True], (code[1:] != code[:-1]) | (row[1:] != row[:-1])])[: len(code)])
            yield batch, length, row[fresh], code[fresh], np.diff(np.append(fresh, len(code)))


def _collection(texts: DataFrame, asked: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all terms with repeats, and the documents that hold each asked code."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, total, holding = 0, 0, np.zeros(len(asked), np.int64)
        for _, length, _, code, _ in _text_blocks(batches):
            docs, total = docs + int((length > 0).sum()), total + int(length.sum())
            at = np.minimum(np.searchsorted(asked, code), len(asked) - 1)
            holding += np.bincount(at[asked[at] == code], minlength=len(asked))
        numbers = np.concatenate([[docs, total], holding])
        some = np.flatnonzero(numbers)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(numbers[some])], ["what", "n"])

    found = dict(texts.mapInArrow(count, "what long, n long").groupBy("what").agg(F.sum("n")).collect())
    return found.get(0, 0), found.get(1, 0), np.array([found.get(i + 2, 0) for i in range(len(asked))], np.int64)


class _Best:
    """The best documents so far of one query: highest score first, then smallest id."""

    def __init__(self, keep: int):
        self.keep, self.scores, self.ids = keep, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def least(self) -> int:
        """A document with a smaller score can't enter."""
        return int(self.scores[-1]) if len(self.scores) == self.keep else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        some = scores >= self.least()
        scores, ids = np.concatenate([self.scores, scores[some]]), np.concatenate([self.ids, ids[some]])
        order = np.lexsort((ids, -scores))[: self.keep]
        self.scores, self.ids = scores[order], ids[order]


def _search(texts: DataFrame, queries: list[tuple[np.ndarray, np.ndarray]], docs: int, total: int, keep: int) -> DataFrame:
    """(query, doc_id, score) of the best documents in every task; queries are (codes, weights)."""
    asked = np.unique(np.concatenate([codes for codes, _ in queries]))
    per_place = np.zeros((len(queries), PLACES))
    for i, (codes, weights) in enumerate(queries):
        np.add.at(per_place[i], codes % np.uint64(PLACES), weights)
    terms = [(np.searchsorted(asked, codes), weights) for codes, weights in queries]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [_Best(keep) for _ in queries]
        for batch, length, row, code, count in _text_blocks(batches):
            ids = batch.column("doc_id").fill_null(np.iinfo(np.int64).max).to_numpy()
            norm = 100 - 50 + (50 * length * docs) // max(total, 1)
            impact = (1_000_000_000 * count) // (1000 * count + 20 * norm[row])
            sketch = np.zeros((len(ids), PLACES))
            np.maximum.at(sketch, (row, code % np.uint64(PLACES)), impact)
            bounds = per_place @ sketch.T  # sums of whole numbers below 2**53, so exact

            at = np.minimum(np.searchsorted(asked, code), len(asked) - 1)
            held = asked[at] == code
            places = np.append(row[held] * len(asked) + at[held], np.iinfo(np.int64).max)
            impacts = np.append(impact[held], 0)
            for (columns, weights), bound, top in zip(terms, bounds, best, strict=True):
                open_rows = np.flatnonzero(bound >= top.least())
                open_rows = open_rows[np.argsort(-bound[open_rows], kind="stable")]
                for start in range(0, len(open_rows), SCORED_AT_ONCE):
                    rows = open_rows[start : start + SCORED_AT_ONCE]
                    if bound[rows[0]] < top.least():
                        break
                    wanted = rows[:, None] * len(asked) + columns
                    near = np.searchsorted(places, wanted)
                    top.add(np.where(places[near] == wanted, impacts[near], 0) @ weights, ids[rows])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(best)), [len(b.ids) for b in best])),
             pa.array(np.concatenate([b.ids for b in best])), pa.array(np.concatenate([b.scores for b in best]))],
            ["query", "doc_id", "score"])

    return texts.mapInArrow(search, "query long, doc_id long, score long")


def rank_documents(docs: DataFrame, queries: DataFrame, keep: int = 50) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``keep`` best of ``docs`` (doc_id, text) for each query.

    ``queries`` (item_id, text) are held ``QUERIES_AT_ONCE`` at a time, each block against
    all documents. Terms are runs of ASCII letters, digits and non-ASCII characters, with
    only A-Z lower-cased, and are told apart by 64-bit codes. A rare term weighs more, a
    repeated one less and less, and long documents are discounted; all but the weights is
    integer arithmetic, so results don't depend on the partitioning. Only scores above 0
    count, ties go to the smaller doc_id, and documents without an id come last. NULL
    texts have no terms. Rows that repeat an item_id are one query with all their terms.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8().alias("text"))
    kind = queries.schema["item_id"].dataType.simpleString()
    schema = f"item_id {kind}, rank int, doc_id long, score long"
    joined = queries.select("item_id", utf8().alias("text")).distinct().groupBy("item_id").agg(
        F.array_join(F.sort_array(F.collect_list(F.col("text").cast("string"))), " ").cast("binary").alias("text"))
    parts = []
    for block in batched(joined.orderBy("item_id").toLocalIterator(), QUERIES_AT_ONCE):
        words = _terms(pa.array([bytes(r.text) for r in block], pa.binary()))
        codes = [np.unique(words.of(i)) for i in range(len(block))]
        asked = np.unique(np.concatenate(codes))
        if not len(asked):
            continue
        n, total, holding = _collection(texts, asked)
        weight = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)
        found = _search(texts, [(c, weight[np.searchsorted(asked, c)]) for c in codes], n, total, keep)
        names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(block)], f"query long, item_id {kind}")
        parts.append(found.join(F.broadcast(names), "query").drop("query"))
    if not parts:
        return spark.createDataFrame([], schema)
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    order = [F.desc("score"), F.asc("doc_id")]
    # Ranked within groups of documents first, so no task gets what all others found for one query.
    grouped = Window.partitionBy("item_id", F.pmod("doc_id", F.lit(GROUPS_OF_DOCUMENTS))).orderBy(*order)
    best = found.withColumn("rank", F.row_number().over(grouped)).filter(F.col("rank") <= keep)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order)))
    last = F.lit(int(np.iinfo(np.int64).max))
    return ranked.filter(F.col("rank") <= keep).select(
        "item_id", "rank", F.when(F.col("doc_id") != last, F.col("doc_id")).alias("doc_id"), "score")
