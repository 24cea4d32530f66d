"""Nearest vectors through several Hilbert orderings, completed by an exact search in blocks.

Vectors are projected to a few dimensions, shifted differently for each ordering, and
sorted along a Hilbert curve, which keeps most near points near. Spark range-partitions
each ordering. A query is compared with the rows in a window around it, and the best of
all orderings are merged. Their k-th distance bounds what is still worth looking at.

In data without clusters, a curve can't reach high recall with windows of fixed size. So
rows cut into blocks along the first ordering are then visited, except where a block's
centre and radius show that it holds nothing nearer. The result is exact for any data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialtone.llm.components import stored

AXES, BITS = 8, 7
WINDOW = 64
BLOCK_ROWS = 4096
FOUND = "query_id long, vec_id long, score double"


def hilbert_keys(points: np.ndarray) -> np.ndarray:
    """Place on the Hilbert curve of each row of whole numbers below 2 ** BITS."""
    x = points.astype(np.int64).T.copy()
    for level in range(BITS - 1, 0, -1):
        bit = 1 << level
        for i in range(len(x)):
            turned = (x[i] & bit) > 0
            swap = np.where(turned, 0, (x[0] ^ x[i]) & (bit - 1))
            x[0] ^= np.where(turned, bit - 1, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(BITS - 1, 0, -1):
        turn ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for level in range(BITS - 1, -1, -1):
        for row in x:
            key = (key << 1) | ((row >> level) & 1)
    return key


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<f8").reshape(len(column), -1)


def _nearest(ids: np.ndarray, vectors: np.ndarray, own: np.ndarray, queries: np.ndarray, k: int, within: np.ndarray):
    """The k nearest of ``vectors`` for each query, no farther than ``within``, by exact distance then id."""
    near = (queries**2).sum(1)[:, None] + (vectors**2).sum(1) - 2 * queries @ vectors.T
    near[own[:, None] == ids] = np.inf
    slack = 1e-9 * (1 + np.abs(near, where=np.isfinite(near), out=np.zeros_like(near)).max(1))
    limit = within**2 + slack
    if near.shape[1] > k:
        limit = np.minimum(limit, np.partition(near, k - 1, axis=1)[:, k - 1] + 2 * slack)
    for q in range(len(queries)):
        at = np.flatnonzero((near[q] <= limit[q]) & (ids != own[q]))
        exact = np.sqrt(((vectors[at] - queries[q]) ** 2).sum(1))
        best = np.lexsort((ids[at], exact))[:k]
        yield own[q], ids[at[best]], exact[best]


def _found(rows: list[tuple]) -> pa.RecordBatch:
    owners = np.concatenate([np.full(len(i), q, np.int64) for q, i, _ in rows] or [np.zeros(0, np.int64)])
    ids, scores = (np.concatenate([r[k] for r in rows] or [np.zeros(0)]) for k in (1, 2))
    return pa.RecordBatch.from_arrays([pa.array(owners), pa.array(ids.astype(np.int64)), pa.array(scores, pa.float64())],
                                      ["query_id", "vec_id", "score"])


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, orderings: int = 4, seed: int = 11) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and Euclidean ``score`` of each query's ``k`` nearest others.

    ``vectors`` has vec_id and embedding. Ties go to the smaller vec_id. Vectors that
    are NULL, zero, or hold a NULL or non-finite number take no part, nor do those of
    another length than most, or without an id. Rows that repeat an id and a vector
    count once. With fewer than ``k`` others, all are returned.
    """
    spark = vectors.sparkSession
    numbers = F.col("embedding").cast("array<double>")
    valid = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), numbers.alias("v"), F.coalesce(is_query, F.lit(False)).alias("is_query")).filter(
        "vec_id is not null and v is not null").filter(
        F.forall("v", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists("v", lambda x: x != 0))
    sizes = valid.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    size = sizes.n if sizes else 1
    valid = valid.filter(F.size("v") == size)

    rng = np.random.default_rng(seed)
    axes = [np.linalg.qr(rng.normal(size=(size, size)))[0][:, :AXES] for _ in range(orderings)]
    spread = valid.select(F.sqrt(F.avg(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)) / size)).first()[0] or 1.0
    shifts = rng.uniform(0, 1, size=(orderings, min(AXES, size)))

    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own = np.stack(batch.column("v").to_numpy(zero_copy_only=False)).astype("<f8")
                packed = pa.array([row.tobytes() for row in own], pa.binary())
                for n in range(orderings):
                    cells = ((own @ axes[n] / spread / 8 + 0.5) * (1 << BITS) + shifts[n]).clip(0, (1 << BITS) - 1)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(own), n, np.int32)), pa.array(hilbert_keys(cells)), batch.column("vec_id"), packed, batch.column("is_query")],
                        ["ordering", "key", "vec_id", "v", "is_query"])

    keyed = stored(valid.mapInArrow(order, "ordering int, key long, vec_id long, v binary, is_query boolean").repartitionByRange(
        "ordering", "key", "vec_id").sortWithinPartitions("ordering", "key", "vec_id"))

    def look_around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows, nth = batch.column("vec_id").to_numpy(), _matrix(batch.column("v")), batch.column("ordering").to_numpy()
            found = []
            for q in np.flatnonzero(batch.column("is_query").to_numpy(zero_copy_only=False)):
                near = slice(max(0, q - WINDOW), q + WINDOW + 1)
                same = nth[near] == nth[q]
                found += _nearest(ids[near][same], rows[near][same], ids[q : q + 1], rows[q : q + 1], k, np.array([np.inf]))
            yield _found(found)

    first = stored(_best(keyed.mapInArrow(look_around, FOUND), k))
    bounds = first.groupBy("query_id").agg(F.when(F.count("*") == k, F.max("score")).alias("bound"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                ids, rows = part.column("vec_id").to_numpy(), _matrix(part.column("v"))
                bound = part.column("bound").fill_null(np.inf).to_numpy() if "bound" in part.schema.names else np.zeros(0)
                yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in (ids, rows, bound)], ["ids", "rows", "bound"])

    kinds = "ids binary, rows binary, bound binary"
    base = keyed.filter("ordering = 0")
    blocks = stored(base.select("vec_id", "v").mapInArrow(pack, kinds).drop("bound"))
    asked = base.filter("is_query").select("vec_id", "v").distinct().join(bounds, F.col("vec_id") == F.col("query_id"), "left")
    groups = stored(asked.select("vec_id", "v", "bound").coalesce(1 + asked.count() // 50_000).mapInArrow(pack, kinds).select(
        F.monotonically_increasing_id().alias("group"), F.col("ids").alias("q_ids"), F.col("rows").alias("q_rows"), "bound"))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                ids, own, bound = np.frombuffer(r["ids"], "<i8"), np.frombuffer(r["q_ids"], "<i8"), np.frombuffer(r["bound"], "<f8")
                rows, asked = (np.frombuffer(r[c], "<f8").reshape(-1, size) for c in ("rows", "q_rows"))
                centre = rows.mean(0)
                radius = np.sqrt(((rows - centre) ** 2).sum(1)).max()
                open_ = np.sqrt(((asked - centre) ** 2).sum(1)) - radius <= bound + 1e-9
                for at in range(0, int(open_.sum()), 512):
                    some = np.flatnonzero(open_)[at : at + 512]
                    yield _found(list(_nearest(ids, rows, own[some], asked[some], k, bound[some])))

    names = groups.select(F.collect_list("group")).first()[0]  # one number per 4096 queries
    spread_out = blocks.withColumn("group", F.explode(F.array(*[F.lit(x) for x in names]) if names else F.array().cast("array<bigint>")))
    rest = spread_out.join(groups, "group").repartition(max(8, 4 * len(names))).mapInArrow(visit, FOUND)
    return _best(first.select("query_id", "vec_id", "score").union(rest), k).select("query_id", "rank", "vec_id", "score")
