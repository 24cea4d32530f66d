"""Similarity join of documents on their word n-grams, and the groups it forms.

Two documents link when the Jaccard similarity of their n-gram sets reaches a
threshold. Sets are ordered rarest gram first. Any linked pair must then share
a gram among the first few of both, so only those prefixes are joined. Length,
positional and suffix filters drop most pairs that meet there, and each pair
left is compared once on its whole sets.

Equal sets are collapsed to one class before the join. The join then runs in two
steps. The first compares the members of each gram's list with one pivot, which
connects large groups of near copies at a cost linear in their size. The second
compares only pairs that are still in different groups, so no link between
groups is lost and no group is expanded into all its pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialtone.llm.components import connected_components, stored
from dialtone.llm.words import IdFilter, chunks, fingerprint_words, mix, utf8, windows

#: Grams share this many counters when their document frequency is estimated for the rare-first order.
COUNTERS = 1 << 18
#: Length of the sketches that candidate pairs are compared by before their whole sets are.
PAIR_SKETCH_BITS = 1024


def gram_sets(column: pa.Array, words_in_gram: int) -> Iterator[np.ndarray]:
    """Sorted distinct gram fingerprints of each text; a shorter text is one gram of all its words."""
    found = fingerprint_words(column, fold_case=True)
    grams = windows(found.codes, words_in_gram)
    first = found.first.tolist()
    for at, end in zip(first, first[1:]):
        if end - at < words_in_gram:
            yield windows(found.codes[at:end], end - at) if end > at else found.codes[at:end]
            continue
        own = np.sort(grams[at : end - words_in_gram + 1])
        fresh = np.ones(len(own), bool)
        np.not_equal(own[1:], own[:-1], out=fresh[1:])
        yield own[fresh]


def parities(grams: np.ndarray, bits: int) -> np.ndarray:
    """One bit per range of fingerprints: whether the set has an odd number there. ``bits`` is a power of two."""
    place = grams >> np.uint64(65 - bits.bit_length())
    odd = np.bincount(place.astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view("<i8")


def rarest(grams: np.ndarray, frequency: np.ndarray, most: int) -> np.ndarray:
    """The ``most`` grams of a sorted set with the lowest frequency, rarest first, ties by value."""
    if most < len(grams):
        last = np.partition(frequency, most - 1)[most - 1]
        chosen = np.flatnonzero(frequency <= last)
        grams, frequency = grams[chosen], frequency[chosen]
    return grams[np.argsort(frequency, kind="stable")[:most]]


def _frequencies(docs: DataFrame, words_in_gram: int) -> np.ndarray:
    """Document frequency of each counter's grams, over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in chunks(batches):
            grams = np.concatenate([*gram_sets(batch.column("text"), words_in_gram), np.zeros(0, np.uint64)])
            total += np.bincount((grams % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        used = np.flatnonzero(total)
        for at in range(0, len(used), 65536):
            part = used[at : at + 65536]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(total[part])], ["counter", "n"])

    sums = docs.select("text").mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n"))
    out = np.zeros(COUNTERS, np.int64)
    rows = sums.toPandas()  # COUNTERS rows at most
    out[rows["counter"].to_numpy(dtype=np.int64)] = rows["n"].to_numpy(dtype=np.int64)
    return out


def _least_overlap(n_a: Column, n_b: Column, percent: int) -> Column:
    """Shared grams that two sets of these sizes need, in whole numbers."""
    return F.ceil(F.lit(percent) * (n_a + n_b) / F.lit(100 + percent))


def _prefixes(docs: DataFrame, order: np.ndarray, words_in_gram: int, percent: int) -> DataFrame:
    """Per document: set size, set fingerprint, two parity sketches and the rarest grams in order."""
    shared = docs.sparkSession.sparkContext.broadcast(order)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            sizes, marks, odd_a, odd_b, firsts = [], [], [], [], []
            for grams in gram_sets(batch.column("text"), words_in_gram):
                n = len(grams)
                sketch = parities(grams, 128)
                frequency = shared.value[(grams % np.uint64(COUNTERS)).astype(np.int64)]
                sizes.append(n)
                marks.append(mix(grams + np.uint64(n)).sum(dtype=np.uint64).astype(np.int64))
                odd_a.append(sketch[0])
                odd_b.append(sketch[1])
                firsts.append(rarest(grams, frequency, n - -(-percent * n // 100) + 1).view(np.int64) if n else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(marks, pa.int64()), pa.array(odd_a, pa.int64()),
                 pa.array(odd_b, pa.int64()), pa.array(firsts, pa.list_(pa.int64()))],
                ["doc_id", "n", "mark", "odd_a", "odd_b", "prefix"])

    kinds = "doc_id long, n long, mark long, odd_a long, odd_b long, prefix array<long>"
    return docs.mapInArrow(cut, kinds)


def _passes(percent: int) -> Column:
    """Length, positional and suffix filters for a pair of prefix entries x and y.

    The positional bound holds at the first gram that both sets share, where every
    similar pair meets. The suffix filter counts the parity bits in which the sets
    differ: no more than the grams in which they differ.
    """
    need = _least_overlap(F.col("x.n"), F.col("y.n"), percent)
    apart = F.bit_count(F.col("x.odd_a").bitwiseXOR(F.col("y.odd_a"))) + F.bit_count(
        F.col("x.odd_b").bitwiseXOR(F.col("y.odd_b")))
    return (
        (F.least("x.n", "y.n") * 100 >= F.greatest("x.n", "y.n") * percent)
        & (F.least(F.col("x.n") - F.col("x.at"), F.col("y.n") - F.col("y.at")) >= need)
        & (apart <= F.col("x.n") + F.col("y.n") - 2 * need)
    )


def _verified(met: DataFrame, texts: DataFrame, words_in_gram: int, percent: int) -> DataFrame:
    """The distinct pairs (a, b) among joined entries x and y whose whole sets are similar enough."""
    pairs = stored(met.select(F.least("x.class", "y.class").alias("a"), F.greatest("x.class", "y.class").alias("b")).distinct())

    def cut(ends: DataFrame, column: str, shape: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
        """The size of the set of each text that ``ends`` (a, b) names, and what ``shape`` makes of the set."""
        wanted = IdFilter(ends.select("a").union(ends.select("b")))

        def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in chunks(wanted.rows(b, "doc_id") for b in batches):
                sets = list(gram_sets(batch.column("text"), words_in_gram))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array([len(g) for g in sets], pa.int64()), pa.array([shape(g) for g in sets], pa.list_(pa.int64()))],
                    ["class", "n", column])

        return texts.mapInArrow(grams, f"class long, n long, {column} array<long>")

    def beside(left: DataFrame, right: DataFrame, *columns: str) -> DataFrame:
        """``columns`` of ``right`` for both ends of each pair, as ``a_`` and ``b_`` columns."""
        for end in ("a", "b"):
            left = left.join(right.select(F.col("class").alias(end), *[F.col(c).alias(f"{end}_{c}") for c in columns]), end)
        return left

    # Whole sets are made, and travel, only for pairs whose long sketches allow the similarity.
    apart = F.aggregate(F.zip_with("a_odd", "b_odd", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, bits: n + bits)
    sketches = stored(cut(pairs, "odd", lambda grams: parities(grams, PAIR_SKETCH_BITS)))
    alike = stored(beside(pairs, sketches, "n", "odd").filter(
        apart <= F.col("a_n") + F.col("b_n") - 2 * _least_overlap(F.col("a_n"), F.col("b_n"), percent)).select("a", "b").distinct())
    whole = cut(alike, "grams", lambda grams: grams.view(np.int64))
    both = F.size(F.array_intersect("a_grams", "b_grams"))
    return beside(alike, whole, "grams").filter(
        both * 100 >= (F.size("a_grams") + F.size("b_grams") - both) * percent).select("a", "b")


def _repeated_ids(real: DataFrame, same_set: DataFrame) -> DataFrame:
    """Links (a, b) from an id that several different sets share to the class of each."""
    several = real.groupBy("doc_id").agg(F.min("mark").alias("least"), F.max("mark").alias("most")).filter("least <> most")
    return real.join(several, "doc_id", "left_semi").join(same_set, ["n", "mark"]).select(
        F.col("doc_id").alias("a"), F.col("class").alias("b"))


def similar_groups(docs: DataFrame, words_in_gram: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs`` (doc_id, text).

    Texts are compared as sets of ``words_in_gram``-word grams with A-Z
    lower-cased; two link when 100 * shared >= ``percent`` * union.
    ``component_id`` is the smallest doc_id reachable by links. Texts without a
    word, and NULLs, have no grams and stay alone. Rows that repeat a doc_id
    count as one document; rows with a NULL doc_id stay alone, with a NULL group.
    """
    spark = docs.sparkSession

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8().alias("text"))
    rows = stored(_prefixes(texts, _frequencies(texts, words_in_gram), words_in_gram, percent))
    real = rows.filter("n > 0 and doc_id is not null")
    same_set = stored(real.groupBy("n", "mark").agg(F.min("doc_id").alias("class")))
    classes = real.join(same_set, (real.doc_id == same_set["class"]) & (real.mark == same_set.mark) & (real.n == same_set.n)
                        ).select("class", real.n, "odd_a", "odd_b", "prefix")
    entries = classes.select("class", "n", F.posexplode("prefix").alias("at", "gram"))
    shared = entries.groupBy("gram").count().filter("count > 1").select("gram")
    met = stored(entries.join(shared, "gram").join(classes.select("class", "odd_a", "odd_b"), "class"))

    pivots = met.groupBy("gram").agg(F.min(F.struct("at", "class", "n", "odd_a", "odd_b")).alias("p")).select("gram", "p.*")
    near = met.alias("x").join(pivots.alias("y"), (F.col("x.gram") == F.col("y.gram")) & (
        F.col("x.class") != F.col("y.class")) & _passes(percent))
    links = _verified(near, texts, words_in_gram, percent).union(_repeated_ids(real, same_set))
    groups = stored(connected_components(links))

    left = met.join(groups, met["class"] == groups.node, "left").select(
        met["*"], F.coalesce("component", "class").alias("component"))
    open_grams = left.groupBy("gram").agg((F.min("component") != F.max("component")).alias("mixed")).filter("mixed")
    left = stored(left.join(open_grams, "gram").drop("mixed"))
    rest = left.alias("x").join(left.alias("y"), (F.col("x.gram") == F.col("y.gram")) & (
        F.col("x.class") < F.col("y.class")) & (F.col("x.component") != F.col("y.component")) & _passes(percent))
    more = _verified(rest, texts, words_in_gram, percent)

    # The second search joins whole groups, so it sees only the links between them.
    of = groups.select("node", "component")
    for end in ("a", "b"):
        other = "b" if end == "a" else "a"
        more = more.join(of, more[end] == of.node, "left").select(F.coalesce("component", end).alias(end), other)
    merged = connected_components(more).select(F.col("node").alias("component"), F.col("component").alias("merged"))
    found = same_set.join(groups, same_set["class"] == groups.node, "left").select(
        "n", "mark", F.coalesce("component", "class").alias("component")).join(merged, "component", "left").select(
        "n", "mark", F.coalesce("merged", "component").alias("component"))
    return rows.join(found, ["n", "mark"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))
