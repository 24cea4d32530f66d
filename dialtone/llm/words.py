"""Words of whole texts as flat arrays, with stable 64-bit fingerprints.

A word is a longest run of characters other than the space and the control
characters tab to carriage return. Texts arrive as UTF-8 in Arrow buffers and
are handled a batch at a time, so no Python object is made per word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
LONG_WORD_BYTES = 256
CHUNK_BYTES = 4 << 20

#: Only the GNU C library has this call; others give freed memory back by themselves.
_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_BYTE_MASKS = np.array([(1 << (8 * k)) - 1 for k in range(9)], dtype=np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def utf8(text: str = "text") -> Column:
    """The column as UTF-8 bytes, with NULL as the empty text."""
    return F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary")


def word_count(text: str = "text") -> Column:
    """Number of words in a text column, 0 for NULL."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all bits of the result depend on all bits of the input."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of several texts: ``first[i]:first[i + 1]`` are those of text ``i``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    codes: np.ndarray

    def of(self, i: int) -> np.ndarray:
        return self.codes[self.first[i] : self.first[i + 1]]


def fingerprint_words(column: pa.Array, fold_case: bool = False) -> Words:
    """Find and fingerprint the words of a binary Arrow array without NULLs.

    ``fold_case`` lower-cases A-Z first. Equal words get equal codes in every
    process; different ones differ except for 64-bit collisions.
    """
    lengths = np.array([len(x) for x in (v.as_buffer() for v in column)], dtype=np.int64)
    data = b"".join([v.as_buffer().to_pybytes() for v in column])
    if fold_case:
        data = data.lower()
    raw = np.frombuffer(data, np.uint8)
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    inside = ~_IS_SPACE[raw]
    fresh = np.ones(len(raw) + 1, bool)
    fresh[1:-1] = ~inside[:-1]
    fresh[bounds] = True
    starts = np.flatnonzero(inside & fresh[:-1])
    last = np.ones(len(raw), bool)
    last[:-1] = ~inside[1:] | fresh[1:-1]
    ends = np.flatnonzero(inside & last) + 1
    return Words(data, starts, ends, np.searchsorted(starts, bounds), _codes(data, starts, ends))


def _codes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    eights = np.ndarray((len(data) + 1,), dtype="<u8", buffer=data + bytes(8), strides=(1,))
    size = ends - starts
    code = mix(size.astype(np.uint64) * _ODD)
    left = np.flatnonzero(size <= LONG_WORD_BYTES)
    at = 0
    while len(left):
        take = np.minimum(size[left] - at, 8)
        code[left] = mix((code[left] ^ (eights[starts[left] + at] & _BYTE_MASKS[take])) * _ODD)
        at += 8
        left = left[size[left] > at]
    for i in np.flatnonzero(size > LONG_WORD_BYTES):
        code[i] = xxhash.xxh3_64_intdigest(data[starts[i] : ends[i]])
    return code


def spelled_codes(words: bytes) -> np.ndarray:
    """Fingerprints of words with one space between them; here a word may be other white space."""
    spaces = np.flatnonzero(np.frombuffer(words, np.uint8) == 32)
    return _codes(words, np.append(0, spaces + 1), np.append(spaces, len(words)))


def windows(codes: np.ndarray, length: int) -> np.ndarray:
    """Fingerprints of every ``length`` consecutive codes."""
    n = len(codes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(length):
        out = out * _ODD + codes[k : k + n]
    return mix(out)


def release_memory() -> None:
    """Give back what Arrow and the C library keep of freed buffers: workers live on between tasks, and it adds up over all of them."""
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)


def chunks(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches where about ``CHUNK_BYTES`` of text have gathered; a row always stays whole."""
    _forget_other_stages()
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text))
        total = np.cumsum(pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = total[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(total, before + CHUNK_BYTES, side="right")))
            yield batch.slice(at, to - at)
            at = to
        release_memory()


_kept: dict[tuple[int | None, str], Any] = {}


def _forget_other_stages() -> int | None:
    """Drop what tasks of another stage kept, which would take memory beside this one's work; returns this stage."""
    task = TaskContext.get()
    stage = task.stageId() if task else None
    if any(of != stage for of, _ in _kept):
        _kept.clear()
        release_memory()
    return stage


def kept_by_worker(key: str, make: Callable[[], Any]) -> Any:
    """What ``make`` returned for ``key``, kept between the tasks that a worker process runs for one stage.

    Only the latest one is kept, and only until the worker reads texts for another stage.
    """
    own = _forget_other_stages(), key
    if own not in _kept:
        _kept.clear()
        _kept[own] = make()
    return _kept[own]


class IdFilter:
    """Marks of a set of ids in a fixed 512 KB, to drop most other rows before a shuffle.

    It never misses an id of the set. The more ids it holds, the more others pass,
    so the exact join still follows; its size does not grow with the data.
    """

    SLOTS = 1 << 22

    def __init__(self, ids: DataFrame):
        """``ids`` has one long column."""
        slot = F.pmod(F.col(ids.columns[0]), F.lit(self.SLOTS)).cast("int").alias("slot")
        marks = np.zeros(self.SLOTS, bool)
        marks[ids.select(slot).distinct().dropna().toPandas()["slot"].to_numpy(dtype=np.int64)] = True
        self._bits = ids.sparkSession.sparkContext.broadcast(np.packbits(marks))

    def rows(self, batch: pa.RecordBatch, column: str) -> pa.RecordBatch:
        """The rows of ``batch`` whose id may be in the set."""
        ids = batch.column(column)
        slot = ids.fill_null(0).to_numpy(zero_copy_only=False) % self.SLOTS
        return batch.filter(pa.array((self._bits.value[slot >> 3] >> (7 - (slot & 7))) & 1 == 1))
