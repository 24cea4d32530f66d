"""Packing of tokenised documents into as few fixed-length sequences as possible.

Only the histogram of piece lengths matters for the plan, and it has at most one
row per length. A linear program over configurations (multisets of lengths that
fit into one sequence) covers the histogram. Multiplicative weights solve it: the
weights price the lengths, a knapsack over the capacity finds the best
configuration at these prices, and covered lengths get cheaper. The solution is
rounded down, the remainder solved again, and the last pieces go where they fit
best. If best fit alone needs fewer sequences, its plan is taken. Spark then gives every piece its place in the plan.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialtone.llm.components import stored
from dialtone.llm.tokens import END_ID, read_definition, worker_encoder
from dialtone.llm.words import chunks, utf8

#: The program is solved at least once, and again while it leaves more pieces than this.
LEFT_TO_BEST_FIT = 20_000
PIECES_PER_RANK_GROUP = 50_000


def best_configuration(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> Counter:
    """The multiset of lengths within ``capacity`` that is worth most: an unbounded knapsack."""
    worth, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fits = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for c in range(int(lengths[0]), capacity + 1):
        values = prices[: fits[c]] + worth[c - lengths[: fits[c]]]
        k = int(values.argmax())
        worth[c], choice[c] = (values[k], k) if values[k] > worth[c - 1] else (worth[c - 1], -1)
    found, c = Counter(), capacity
    while c > 0:
        k = choice[c]
        found[int(lengths[k]) if k >= 0 else 0] += k >= 0
        c -= int(lengths[k]) if k >= 0 else 1
    return +found


def cover(counts: dict[int, int], capacity: int, rounds: int = 100) -> list[tuple[Counter, float]]:
    """Configurations and how often to use each, to cover the counts: a fractional solution."""
    lengths = np.array(sorted(counts))
    need = np.array([counts[x] for x in lengths], dtype=float)
    covered, used = np.zeros(len(lengths)), []
    for _ in range(rounds):
        share = covered / need
        prices = lengths / capacity * np.exp(-4 * (share - share.min()))
        found = best_configuration(lengths, prices, capacity)
        has = np.array([found[int(x)] for x in lengths], dtype=float)
        times = max(1.0, (need[has > 0] / has[has > 0]).min() / 4, need.sum() / max(has.sum(), 1) / rounds / 4)
        times = min(times, max(1.0, (need[has > 0] / has[has > 0]).min()))
        covered += times * has
        used.append((found, times))
        if (covered >= need).all():
            break
    return used


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[Counter, int]]:
    """Configurations with whole numbers of sequences that hold exactly the given pieces."""
    left, plan = Counter({k: v for k, v in counts.items() if k < capacity and v}), []
    if counts.get(capacity):
        plan.append((Counter({capacity: 1}), counts[capacity]))
    while left:
        before = len(plan)
        for found, times in cover(left, capacity):
            n = min(int(times), *(left[x] // k for x, k in found.items()))
            if n > 0:
                plan.append((found, n))
                left -= Counter({x: k * n for x, k in found.items()})
        if len(plan) == before or left.total() <= LEFT_TO_BEST_FIT:
            break
    plan += best_fit(left, capacity)
    simple = best_fit(counts, capacity)
    return min(plan, simple, key=lambda p: sum(n for _, n in p))


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[Counter, int]]:
    """Best-fit decreasing on a histogram: alike sequences are filled together, so its cost does not grow with the counts."""
    spaces: list[int] = [capacity]
    alike: dict[int, list[tuple[Counter, int]]] = {capacity: [(Counter(), sum(counts.values()))]}
    for x in sorted((x for x, n in counts.items() if n), reverse=True):
        left = int(counts[x])
        while left:
            space = spaces[bisect_left(spaces, x)]
            found, n = alike[space].pop()
            each = min(space // x, left)
            used = min(n, left // each)
            left -= used * each
            if n > used:
                alike[space].append((found, n - used))
            if not alike[space]:
                spaces.remove(space)
            rest = space - each * x
            if not alike.get(rest):
                alike[rest] = []
                insort(spaces, rest)
            alike[rest].append((found + Counter({x: each}), used))
    return [(found, n) for rows in alike.values() for found, n in rows if found]


def _places(plan: list[tuple[Counter, int]]) -> dict[int, np.ndarray]:
    """Per length, rows (first rank, pieces a sequence, first sequence, offset) in order of rank."""
    rows: dict[int, list] = {}
    ranks, sequence = Counter(), 0
    for found, n in plan:
        offset = 0
        for x, k in found.items():
            rows.setdefault(x, []).append((ranks[x], k, sequence, offset))
            ranks[x] += k * n
            offset += k * x
        sequence += n
    return {x: np.array(r, dtype=np.int64) for x, r in rows.items()}


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int) -> DataFrame:
    """Tokenised documents, each closed by id 1, cut only where longer than ``capacity``."""
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            ids = worker_encoder(definition.value).encode(batch.column("text").to_pylist())
            rows = []
            for doc, x in zip(batch.column("doc_id").to_pylist(), ids):
                x += END_ID.to_bytes(4, "little")
                for k, at in enumerate(range(0, len(x), 4 * capacity)):
                    piece = x[at : at + 4 * capacity]
                    rows.append((doc, k, at // 4, len(piece) // 4, zlib.crc32(piece)))
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8().alias("text")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096) -> DataFrame:
    """One row per piece with its ``sequence_id`` and ``offset``.

    Every row of ``docs`` (doc_id, text) is packed, repeated rows and NULL ids
    included; a NULL or empty text is the end id alone. Sequences are gapless from
    offset 0 and never longer than ``capacity``. An empty table gives no rows.
    """
    pieces = stored(token_pieces(docs, tokenizer, capacity))
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}  # a row per length
    places = docs.sparkSession.sparkContext.broadcast(_places(plan_sequences(counts, capacity)))

    groups = sum(counts.values()) // PIECES_PER_RANK_GROUP + 1
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    before = dealt.groupBy("length", "part").count().withColumn(
        "before", F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")).drop("count")
    own = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    ranked = dealt.withColumn("own", F.row_number().over(own)).join(before, ["length", "part"]).select(
        *pieces.columns, (F.col("before") + F.col("own") - 1).alias("rank"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            sequence, offset = np.zeros(len(rank), np.int64), np.zeros(len(rank), np.int64)
            for x in np.unique(length):
                mine, rows = length == x, places.value[int(x)]
                row = rows[np.searchsorted(rows[:, 0], rank[mine], side="right") - 1]
                nth = rank[mine] - row[:, 0]
                sequence[mine] = row[:, 2] + nth // row[:, 1]
                offset[mine] = row[:, 3] + nth % row[:, 1] * x
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequence), pa.array(offset)], [*batch.schema.names[:-1], "sequence_id", "offset"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return ranked.mapInArrow(place, f"{kinds}, sequence_id long, offset long")
