"""Mixing overlapping sources to target weights by a min-cost flow.

Documents that belong to the same sources form one pattern.  The words of each
pattern flow to the quotas of its sources: the first use of a word is free, the
second costs one, the third two, so a document is repeated only where fresh
words run out.  The flow says how many words of each pattern to take; whole
copies go to all its documents, and the rest to those first in a seeded order.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from odocheck.llm.tables import read_table, saved
from odocheck.llm.words import WORD

#: Weights of the sources in the order of their names, repeated.
WEIGHTS = (5, 2, 1)
#: Words of the mix, as a share of all words.
SHARE = 1.5
#: How often a document may be used.
MOST_USES = 2
SEED = 20250301

Pattern = tuple[str | None, ...]


def source_targets(sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   most_uses: int = MOST_USES) -> dict[str | None, float]:
    """Words wanted of each source: by weight, but no more than it can give; what it can't give goes to the others."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    targets: dict[str | None, float] = {}
    rest, left = share * sum(sizes.values()), names
    while left:
        unit = rest / sum(weight[s] for s in left)
        full = [s for s in left if weight[s] * unit > most_uses * sizes[s]]
        if not full:
            return targets | {s: weight[s] * unit for s in left}
        targets |= {s: float(most_uses * sizes[s]) for s in full}
        rest -= sum(targets[s] for s in full)
        left = [s for s in left if s not in targets]
    return targets


def routed_words(patterns: dict[Pattern, int], targets: dict[str | None, float], most_uses: int = MOST_USES) -> dict[Pattern, int]:
    """Words to take of each pattern: the largest flow to the sources' targets, of those the one with fewest repeats.

    Successive cheapest paths over a graph of patterns and sources, which has as
    many nodes as there are sources and combinations of them, however many
    documents.
    """
    start, end = ("start",), ("end",)
    arcs: list[list] = []  # to, room, cost; the arc back is its neighbour
    out: dict[tuple, list[int]] = {start: [], end: []}

    def connect(a: tuple, b: tuple, room: int, cost: int) -> None:
        for x, y, r, c in ((a, b, room, cost), (b, a, 0, -cost)):
            out.setdefault(x, []).append(len(arcs))
            arcs.append([y, r, c])

    firsts = {}
    for pattern, size in patterns.items():
        firsts[pattern] = len(arcs)
        for use in range(most_uses):
            connect(start, ("pattern", pattern), size, use)
        for source in set(pattern):
            connect(("pattern", pattern), ("source", source), most_uses * size, 0)
    for source, target in targets.items():
        connect(("source", source), end, round(target), 0)
    while True:
        cost, came, queue, queued = {start: 0}, {}, deque([start]), {start}
        while queue:
            node = queue.popleft()
            queued.discard(node)
            for arc in out[node]:
                to, room, price = arcs[arc]
                if room and cost[node] + price < cost.get(to, float("inf")):
                    cost[to], came[to] = cost[node] + price, arc
                    if to not in queued:
                        queue.append(to)
                        queued.add(to)
        if end not in came:
            return {p: sum(arcs[a + 1][1] for a in range(i, i + 2 * most_uses, 2)) for p, i in firsts.items()}
        path, node = [], end
        while node != start:
            path.append(came[node])
            node = arcs[came[node] ^ 1][0]
        room = min(arcs[a][1] for a in path)
        for a in path:
            arcs[a][1] -= room
            arcs[a ^ 1][1] += room


def _order(seed: int):
    """A document's place in the seeded order."""
    return F.xxhash64(F.col("doc_id"), F.lit(seed))


def mixing_plan(sized: DataFrame, patterns: dict[Pattern, int], words: dict[Pattern, int], seed: int = SEED) -> DataFrame:
    """Per pattern, copies of every document (``copies``) and up to which place one more is taken (``upto``).

    ``sized`` has ``doc_id``, ``size`` and ``sources``.  The cut lies where the
    running size reaches the words wanted: first sums by 4096 ranges of the order
    show the range, then only that range's documents are sorted.
    """
    spark = sized.sparkSession
    rows = [(list(p), *divmod(words[p], size)) if size else (list(p), 0, 0) for p, size in patterns.items()]
    wanted = F.broadcast(spark.createDataFrame(rows, "sources array<string>, copies long, rest long"))
    placed = sized.select("sources", "size", _order(seed).alias("place")).withColumn("range", F.shiftright("place", 52))
    before = Window.partitionBy("sources").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    cut = (placed.groupBy("sources", "range").agg(F.sum("size").alias("words"))
           .withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
           .join(wanted, "sources").where("before <= rest AND rest < before + words")
           .select("sources", "range", "before", "rest"))
    running = Window.partitionBy("sources").orderBy("place").rangeBetween(Window.unboundedPreceding, 0)
    last = (placed.join(F.broadcast(saved(cut, "cuts")), ["sources", "range"])
            .withColumn("upto_here", F.col("before") + F.sum("size").over(running))
            .groupBy("sources")
            .agg(F.coalesce(F.max(F.when(F.col("upto_here") - F.col("size") / 2 <= F.col("rest"), F.col("place"))),
                            F.min("place") - 1).alias("upto")))
    return saved(wanted.join(last, "sources", "left").select("sources", "copies", "upto"), "mixing-plan")


def with_copies(docs: DataFrame, plan: DataFrame, seed: int = SEED) -> DataFrame:
    """The documents with the number of their copies in the mix; ``docs`` has ``doc_id`` and ``sources``."""
    return (docs.join(F.broadcast(plan), "sources")
            .withColumn("copies", F.col("copies") + F.when(_order(seed) <= F.col("upto"), 1).otherwise(0))
            .drop("upto"))


def word_count(text: str):
    """The number of words of a text column, 0 for NULL."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def total_sizes(sized: DataFrame) -> dict[Pattern, int]:
    """The words of each combination of sources: as many rows as there are combinations."""
    return {tuple(r["sources"]): r["words"] for r in sized.groupBy("sources").agg(F.sum("size").alias("words")).collect()}


def source_sizes(patterns: dict[Pattern, int]) -> dict[str | None, int]:
    """The words of each source; a document of several sources counts for each."""
    names: Iterable[str | None] = {s for p in patterns for s in p}
    return {s: sum(size for p, size in patterns.items() if s in p) for s in names}


def _plan(sized: DataFrame) -> tuple[DataFrame, dict[str | None, int], dict[str | None, float]]:
    patterns = total_sizes(sized)
    sizes = source_sizes(patterns)
    targets = source_targets(sizes)
    return mixing_plan(sized, patterns, routed_words(patterns, targets)), sizes, targets


def _sized(docs: DataFrame) -> DataFrame:
    return saved(docs.select("doc_id", word_count("text").alias("size"), F.array("source").alias("sources")), "sizes")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the mix takes of every document: ``doc_id``, ``source``, ``size``, its source's size and target, ``taken``.

    A text without words, or NULL, has size 0.  A NULL source is a source of its
    own, the last in order.  A document is taken whole, up to twice; reruns agree.
    """
    sized = _sized(read_table(spark, tables_dir, "documents"))
    plan, sizes, targets = _plan(sized)
    rows = [([s], sizes[s], targets[s]) for s in sizes]
    sources = spark.createDataFrame(rows, "sources array<string>, source_size long, target double")
    return (with_copies(sized, plan).join(F.broadcast(sources), "sources")
            .select("doc_id", F.get("sources", F.lit(0)).alias("source"), "size", "source_size", "target",
                    (F.col("copies") * F.col("size")).alias("taken")))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with their columns."""
    plan = F.broadcast(_plan(_sized(docs))[0])
    times = (plan["copies"] + F.when(_order(SEED) <= plan["upto"], 1).otherwise(0)).cast("int")
    row = F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row")
    return (docs.join(plan, F.array(docs["source"]) == plan["sources"])
            .select(row, F.explode(F.array_repeat(F.lit(1), times)).alias("copy")).select("row.*"))
