"""Near copies by SimHash: texts whose 64-bit fingerprints differ in at most a few bits.

Fingerprints at distance 3 are found by meeting in the middle. Take the highest of
the four 16-bit blocks in which two of them differ, and blank it. At most two
differing bits are left, all in lower blocks, so flipping one bit in each of the two
fingerprints makes them equal. Every fingerprint therefore emits its variants, with
one block blank and at most one lower bit flipped: 100 of them, whatever the number
of documents. Fingerprints that meet in a variant are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialtone.llm.components import connected_components, stored
from dialtone.llm.words import chunks, utf8

SEED = 42
BLOCK_BITS = 16
MOST_BITS = 3
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, words_in_shingle: int = 3) -> int:
    """SimHash of UTF-8 text over its shingles, repeats included; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    size = min(words_in_shingle, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(words) - size + 1]
    ends = ends[size - 1 :]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), SHINGLES_AT_ONCE):
        places = zip(starts[at : at + SHINGLES_AT_ONCE].tolist(), ends[at : at + SHINGLES_AT_ONCE].tolist(), strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in places], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words_in_shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every row of ``docs`` (doc_id, text)."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            found = np.array([fingerprint(v.as_py(), words_in_shingle) for v in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8().alias("text"))
    return texts.mapInArrow(hashed, "doc_id long, fingerprint long")


def _variants() -> list[tuple[int, int]]:
    """The bits to flip and the bits to keep for each variant, as signed 64-bit values."""
    signed = lambda bits: bits - (1 << 64) if bits >> 63 else bits
    everything = (1 << 64) - 1
    return [(signed(flip), signed(everything ^ (((1 << BLOCK_BITS) - 1) << low)))
            for low in range(0, 64, BLOCK_BITS) for flip in [0, *(1 << bit for bit in range(low))]]


def _merged(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the groups of each pair of rows; a label is the first row of its group."""
    while len(apart := np.flatnonzero(labels[a] != labels[b])):
        a, b = a[apart], b[apart]
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        onto = np.arange(len(labels))
        np.minimum.at(onto, high, low)
        while (onto[onto] != onto).any():
            onto = onto[onto]
        labels = onto[labels]
    return labels


def _meetings(keys: np.ndarray, prints: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within rows of equal keys: each row to the first row of its group, never all pairs."""
    labels = np.arange(len(keys))
    rows, step = labels[:-1], 1
    while len(rows := rows[keys[rows] == keys[rows + step]]):
        near = rows[np.bitwise_count(prints[rows] ^ prints[rows + step]) <= most_bits]
        labels = _merged(labels, near, near + step)
        step += 1
        rows = rows[rows + step < len(keys)]
    linked = np.flatnonzero(labels != np.arange(len(keys)))
    pairs = np.unique(np.stack([prints[linked], prints[labels[linked]]]), axis=1)
    return pairs[0], pairs[1]


def near_fingerprints(distinct: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links (a, b) that join all values of the long column ``fingerprint`` at most ``most_bits`` (0 to 3) bits apart.

    Not every such pair is a link, but each one is connected through links.
    """
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"most_bits must be 0 to {MOST_BITS}")
    variants = F.array(*[F.col("fingerprint").bitwiseXOR(F.lit(flip)).bitwiseAND(F.lit(keep)) for flip, keep in _variants()])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            keys = np.concatenate([keys, batch.column("key").to_numpy()])
            prints = np.concatenate([prints, batch.column("fingerprint").to_numpy()])
            whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            if whole:
                yield pa.RecordBatch.from_arrays([*map(pa.array, _meetings(keys[:whole], prints[:whole], most_bits))], ["a", "b"])
                keys, prints = keys[whole:], prints[whole:]
        if len(keys):
            yield pa.RecordBatch.from_arrays([*map(pa.array, _meetings(keys, prints, most_bits))], ["a", "b"])

    emitted = distinct.select("fingerprint", F.explode(variants).alias("key"))
    return emitted.repartition("key").sortWithinPartitions("key").mapInArrow(compare, "a long, b long")


def near_copies(docs: DataFrame, words_in_shingle: int = 3, most_bits: int = MOST_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row of ``docs`` (doc_id, text).

    Two texts link when their fingerprints differ in at most ``most_bits`` bits;
    ``component_id`` is the smallest doc_id reachable by links. A-Z are lower-cased.
    NULL and empty texts have fingerprint 0 and link like any other. Every row stays,
    also repeated ones; a group whose ids are all NULL has a NULL component_id.
    """
    rows = stored(fingerprints(docs, words_in_shingle))
    same = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least")))
    groups = connected_components(near_fingerprints(same.select("fingerprint"), most_bits))
    placed = stored(same.join(groups, same.fingerprint == groups.node, "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")))
    smallest = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    named = placed.join(smallest, "component").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
