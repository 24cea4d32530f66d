"""Exact removal of passages that occurred before, found by seed and extend.

A window is a run of consecutive words. Each window names one short seed inside it
as its anchor: the seed with the smallest fingerprint. Equal windows name equal
anchors, so repeats meet where documents are joined on anchors. An anchor is
extended both ways as far as the windows that name it reach. If the whole extension
occurred before, all its windows are repeats at once. Only where extensions of one
anchor differ, at the ends of a repeated passage, are single windows compared.
Overlapping repeated windows add up to the maximal repeats that are cut.

Within a task, all but the first occurrence of an extension are settled on the
spot. A passage shared by a third of all documents therefore sends one row per
task to its anchor, not one per document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialtone.llm.components import stored
from dialtone.llm.words import IdFilter, chunks, fingerprint_words, mix, utf8, windows

SEED = 8
PLACES = "doc_id long, text_crc long, at int, to int"


def _anchors(codes: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Per anchor: seed, fingerprint of its extension, first and last window that name it."""
    seeds = windows(codes, SEED)
    span = length - SEED + 1
    named = np.arange(len(codes) - length + 1) + np.lib.stride_tricks.sliding_window_view(seeds, span).argmin(1)
    first = np.flatnonzero(np.diff(named, prepend=-1))
    last = np.append(first[1:], len(named)) - 1
    whole = windows(codes, length)
    extent = mix(whole[first] + mix(whole[last] + (last - first).astype(np.uint64)))
    return seeds[named[first]], extent, first, last


def _settled(key: np.ndarray, doc: np.ndarray, crc: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Rows that are not the first of their key in the order (doc, crc, at)."""
    order = np.lexsort((at, crc, doc, key))
    same = key[order][1:] == key[order][:-1]
    start = np.maximum.accumulate(np.where(np.append(True, ~same), np.arange(len(order)), 0)) if len(order) else order
    out = np.zeros(len(order), bool)
    head = order[start]
    out[order] = (doc[order] != doc[head]) | (crc[order] != crc[head]) | (at[order] != at[head])
    return out


def _rows(parts: list[tuple]) -> list[np.ndarray]:
    return [np.concatenate(x) for x in zip(*parts)]


def _batch(names: list[str], columns: list[np.ndarray]) -> pa.RecordBatch:
    ints = {"at": np.int32, "to": np.int32}
    made = [pa.array(c if c.dtype == bool else c.view(np.int64).astype(ints.get(n, np.int64))) for n, c in zip(names, columns)]
    return pa.RecordBatch.from_arrays(made, names)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[int], list[int], list[bytes], object]]:
    for batch in chunks(batches):
        texts = batch.column("text").to_pylist()
        yield batch, batch.column("doc_id").to_pylist(), [zlib.crc32(t) for t in texts], texts, fingerprint_words(batch.column("text"))


def _spread(found: DataFrame, key: str) -> DataFrame:
    """Rows of equal ``key`` together; settled rows need no company and go anywhere."""
    return found.withColumn("_at", F.when(F.col("settled"), F.xxhash64("doc_id", "at")).otherwise(F.col(key)))


def repeated_places(texts: DataFrame, length: int) -> DataFrame:
    """Windows ``at`` to ``to`` (first words, inclusive) of each text that start earlier elsewhere."""

    def seed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, ids, crcs, _, words in _texts(batches):
            parts = []
            for i, (doc, crc) in enumerate(zip(ids, crcs)):
                if len(words.of(i)) >= length:
                    s, e, a, b = _anchors(words.of(i), length)
                    parts.append((s, e, np.full(len(a), doc), np.full(len(a), crc), a, b))
            if parts:
                s, e, doc, crc, a, b = _rows(parts)
                yield _batch(["seed", "extent", "doc_id", "text_crc", "at", "to", "settled"], [s, e, doc, crc, a, b, _settled(e ^ s, doc, crc, a)])

    anchors = _spread(texts.mapInArrow(seed, f"seed long, extent long, {PLACES}, settled boolean"), "seed")
    own = Window.partitionBy("_at", "settled")
    order = Window.partitionBy("_at", "settled", "extent").orderBy("doc_id", "text_crc", "at")
    met = anchors.withColumn("ends", F.min("extent").over(own) != F.max("extent").over(own)).withColumn("nth", F.rank().over(order))
    again = F.col("settled") | (F.col("nth") > 1)
    found = stored(met.filter(again | F.col("ends")).select("doc_id", "text_crc", "at", "to", again.alias("again")))

    ends = found.filter("not again").groupBy("doc_id", "text_crc").agg(F.collect_list(F.struct("at", "to")).alias("ends"))
    wanted = IdFilter(ends.select("doc_id"))
    near = texts.mapInArrow(lambda batches: (wanted.rows(b, "doc_id") for b in batches), texts.schema)

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, ids, crcs, _, words in _texts(batches):
            parts = []
            for i, ranges in enumerate(batch.column("ends").to_pylist()):
                at = np.unique(np.concatenate([np.arange(r["at"], r["to"] + 1) for r in ranges]))
                parts.append((windows(words.of(i), length)[at], np.full(len(at), ids[i]), np.full(len(at), crcs[i]), at))
            w, doc, crc, at = _rows(parts)
            yield _batch(["window", "doc_id", "text_crc", "at", "settled"], [w, doc, crc, at, _settled(w, doc, crc, at)])

    crc = F.crc32("text")
    joined = near.withColumn("text_crc", crc).join(ends, ["doc_id", "text_crc"]).select("doc_id", "text", "ends")
    singles = _spread(joined.mapInArrow(single, "window long, doc_id long, text_crc long, at int, settled boolean"), "window")
    order = Window.partitionBy("_at", "settled").orderBy("doc_id", "text_crc", "at")
    late = singles.withColumn("nth", F.rank().over(order)).filter("settled or nth > 1")
    return found.filter("again").select("doc_id", "text_crc", "at", "to").union(late.select("doc_id", "text_crc", "at", F.col("at").alias("to")))


def remove_repeats(docs: DataFrame, length: int = 20) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the ``kept`` words of every row of ``docs`` (doc_id, text).

    A word goes if it lies in a window of ``length`` words that also starts
    earlier: in a document with a smaller id, or before in the same one. Windows
    are judged on the texts as given. Kept words are joined by one space, as UTF-8
    bytes. A NULL text has no words. Rows with equal id and text are one document;
    a NULL id counts as the smallest.
    """
    least = -(1 << 63)
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(least)).alias("doc_id"), utf8().alias("text"))
    cuts = stored(repeated_places(texts, length).groupBy("doc_id", "text_crc").agg(F.collect_list(F.struct("at", "to")).alias("cuts")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            total, removed, kept = [], [], []
            for text, ranges in zip(batch.column("text").to_pylist(), batch.column("cuts").to_pylist()):
                words = text.split()
                edge = np.zeros(len(words) + 1, np.int64)
                for r in ranges or ():
                    edge[r["at"]] += 1
                    edge[r["to"] + length] -= 1
                stay = np.cumsum(edge[:-1]) == 0
                total.append(len(words))
                removed.append(int(len(words) - stay.sum()))
                kept.append(b" ".join(compress(words, stay)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                                              pa.array(kept, pa.binary())], ["doc_id", "n_words", "n_removed", "kept"])

    joined = texts.withColumn("text_crc", F.crc32("text")).join(cuts, ["doc_id", "text_crc"], "left").select("doc_id", "text", "cuts")
    return joined.mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept binary").withColumn(
        "doc_id", F.when(F.col("doc_id") != least, F.col("doc_id")))
