"""A training mixture that takes a wanted number of words from each source.

A document may belong to several sources. Documents are first summed up by
membership pattern. A minimum-cost flow then routes the patterns' words to the
sources' targets: the first use of a text is free and each further repetition
costs more, so nothing is repeated while unused text can serve. Last, documents
are picked in a seeded random order until a pattern has given its share.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialtone.llm.components import stored
from dialtone.llm.words import word_count

BUCKET_BITS = 12


def fill_targets(sizes: Sequence[int], weights: Sequence[float], total: float, most: float = 2.0) -> list[float]:
    """Shares of ``total`` by weight, none above ``most`` times its size; excess goes to the others by weight."""
    targets, free = [0.0] * len(sizes), set(range(len(sizes)))
    while free:
        unit = max(0.0, total - sum(targets)) / sum(weights[i] for i in free)
        full = {i for i in free if weights[i] * unit >= most * sizes[i]}
        for i in full or free:
            targets[i] = most * sizes[i] if full else weights[i] * unit
        free -= full or free
    return targets


def route(supply: Sequence[int], members: Sequence[Sequence[int]], targets: Sequence[float], repeats: int = 2) -> list[float]:
    """Words that each pattern gives, at least cost.

    Only repetition costs anything, and costs more each time. So the flow is
    cheapest when each level of repetition opens after the one before has
    carried all it can. ``members[p]`` lists the sources of pattern ``p``.
    """
    flow = [dict.fromkeys(m, 0.0) for m in members]
    short, spare = list(targets), [0.0] * len(supply)
    users: list[list[int]] = [[p for p, m in enumerate(members) if s in m] for s in range(len(targets))]
    for _ in range(repeats):
        spare = [a + b for a, b in zip(spare, supply)]
        for first in range(len(supply)):
            while spare[first] > 1e-6:
                came: dict[tuple[str, int], tuple[str, int] | None] = {("p", first): None}
                todo, end = deque(came), None
                while todo and end is None:
                    kind, k = here = todo.popleft()
                    if kind == "s" and short[k] > 1e-6:
                        end = here
                    for x in [("s", s) for s in members[k]] if kind == "p" else [("p", p) for p in users[k] if flow[p][k] > 1e-6]:
                        if x not in came:
                            came[x] = here
                            todo.append(x)
                if end is None:
                    break
                path = [end]
                while came[path[-1]] is not None:
                    path.append(came[path[-1]])
                steps = list(zip(path[1:], path))
                amount = min([spare[first], short[end[1]], *(flow[b[1]][a[1]] for a, b in steps if a[0] == "s")])
                for a, b in steps:
                    if a[0] == "p":
                        flow[a[1]][b[1]] += amount
                    else:
                        flow[b[1]][a[1]] -= amount
                spare[first] -= amount
                short[end[1]] -= amount
    return [sum(f.values()) for f in flow]


def mix_sources(docs: DataFrame, sources: Column, cycle: Sequence[float] = (3, 1, 2), share: float = 1.5,
                repeats: int = 2, seed: int = 17, text: str = "text") -> tuple[DataFrame, dict]:
    """All rows of ``docs`` with ``_size`` and ``_taken`` words, and size and target per source.

    ``sources`` is an array of source names per document; NULL is a source of
    its own. Sources in order of code points, NULL last, weigh ``cycle`` in turn
    and share ``share`` times all words. ``_taken`` is a whole multiple of the
    size, at most ``repeats`` times. A pattern misses its share by half a document at
    most. Texts that are NULL or empty have size 0 and take nothing. The result
    depends on the rows and the seed only. The driver holds one row per
    distinct membership pattern.
    """
    spark = docs.sparkSession
    order = F.xxhash64(F.lit(seed), F.col("doc_id"), F.xxhash64(text)).bitwiseAND(F.lit((1 << 63) - 1))
    pattern = F.to_json(F.struct(F.array_sort(F.array_distinct(sources)).alias("s")), {"ignoreNullFields": "false"})
    sized = docs.withColumns({"_pattern": pattern, "_size": word_count(text), "_order": order})
    slim = stored(sized.select("_pattern", F.array_sort(F.array_distinct(sources)).alias("_in"), "_size", "_order"))

    found = slim.groupBy("_pattern").agg(F.first("_in").alias("names"), F.sum("_size").alias("size")).orderBy("_pattern").collect()
    names = sorted({s for r in found for s in r.names}, key=lambda s: (s is None, s or ""))
    sizes = [sum(r["size"] for r in found if s in r.names) for s in names]
    targets = fill_targets(sizes, [cycle[i % len(cycle)] for i in range(len(names))], share * sum(r["size"] for r in found), repeats)
    gives = route([r["size"] for r in found], [[names.index(s) for s in r.names] for r in found], targets, repeats)
    plan = [(r._pattern, min(int(g // max(r["size"], 1)), repeats), g - min(g // max(r["size"], 1), repeats) * r["size"])
            for r, g in zip(found, gives)]
    shares = spark.createDataFrame(plan, "_pattern string, _whole int, _rest double")

    bucket = F.shiftright("_order", 63 - BUCKET_BITS)
    sums = slim.groupBy("_pattern", bucket.alias("bucket")).agg(F.sum("_size").alias("size"))
    running = F.sum("size").over(Window.partitionBy("_pattern").orderBy("bucket"))
    last = sums.withColumn("before", running - F.col("size")).join(F.broadcast(shares), "_pattern").filter(
        "before < _rest and before + size >= _rest").select("_pattern", "bucket", (F.col("_rest") - F.col("before")).alias("left"))
    near = slim.withColumn("bucket", bucket).join(F.broadcast(last), ["_pattern", "bucket"])
    near = near.groupBy("_pattern", "_order").agg(F.sum("_size").alias("size"), F.first("left").alias("left"), F.first("bucket").alias("bucket"))
    middle = F.sum("size").over(Window.partitionBy("_pattern").orderBy("_order")) - F.col("size") / 2
    cuts = near.withColumn("inside", middle <= F.col("left")).groupBy("_pattern").agg(F.coalesce(
        F.max(F.when(F.col("inside"), F.col("_order"))), F.shiftleft(F.min("bucket"), 63 - BUCKET_BITS) - 1).alias("_cut"))
    picks = shares.join(cuts, "_pattern", "left")
    times = F.col("_whole") + F.when(F.col("_order") <= F.col("_cut"), 1).otherwise(0)
    mixed = sized.join(F.broadcast(picks), "_pattern").withColumn("_taken", F.col("_size") * times)
    return mixed.drop("_pattern", "_order", "_whole", "_rest", "_cut"), {s: (n, t) for s, n, t in zip(names, sizes, targets)}
