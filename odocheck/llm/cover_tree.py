"""All pairs of vectors within a cosine threshold, by dual traversal of cover trees.

On unit vectors, a cosine of at least c is a distance of at most sqrt(2 - 2c).
The top level of the tree deals the vectors to the cells of a few pivots, and
large cells to blocks.  In each block nested levels with halving radii follow:
every node's centre is also a node of the next level, and covers its vectors
within that level's radius.  Two nodes are followed down together only while
their centres are no farther apart than the threshold and both covering radii;
the cosines of the vectors that remain are computed in double precision.

The result is exact.  How much is pruned depends on the data: the work grows
with the number of block pairs whose cells the bounds can't tell apart.
Equal vectors are compared once, and a task returns numbers of links and one
link for each vector it joins to others, never all pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odocheck.llm.components import components
from odocheck.llm.tables import read_table, saved

#: Cells at the top level, at most, and vectors of a block, about.
PIVOTS, BLOCK = 64, 4096
#: Radii of the levels within a block.
RADII = (1.0, 0.5, 0.25)
#: Vectors compared at once at the last step.
ROWS = 256
#: Slack of the cosines in single precision, which only choose the pairs to compute in double precision.
ROUGH = 1e-5
#: Slack for rounding when nodes are pruned.
EPSILON = 1e-6

NODES = [f"node{k}" for k in range(len(RADII))]


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """Vectors of length one as doubles, with a digest that equal ones share; NULL where there is no direction."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units, digests = [], []
            for values in batch["embedding"]:
                one = np.array([np.nan if v is None else v for v in values.as_py() or []], np.float64)
                largest = np.abs(one).max(initial=0.0)
                fits = len(one) and np.isfinite(largest) and largest > 0
                one = one / largest if fits else one
                units.append((one / np.sqrt(one @ one) + 0.0).tobytes() if fits else None)
                digests.append(hashlib.blake2b(units[-1], digest_size=16).digest() if fits else None)
            yield pa.record_batch([batch["vec_id"], pa.array(units, pa.binary()), pa.array(digests, pa.binary())], ["vec_id", "unit", "digest"])

    return vectors.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(work, "vec_id long, unit binary, digest binary")


def _sizes(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.array([len(v) // 8 for v in column.to_pylist()], np.int64)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """The vectors as rows; shorter ones end in zeros, which changes no length and no cosine of equally long ones."""
    sizes = _sizes(column)
    out = np.zeros((len(sizes), sizes.max(initial=1)))
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.frombuffer(b"".join(column.to_pylist()), np.float64)
    return out


def _cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    width = min(a.shape[1], b.shape[1])
    return a[:, :width] @ b[:, :width].T


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * _cosines(a, b), 0))


def _in_cells(classes: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Each vector's nearest pivot and its distance."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far = _distances(_matrix(batch["unit"]), pivots)
            yield pa.record_batch([*batch.columns, pa.array(far.argmin(axis=1), pa.int32()), pa.array(far.min(axis=1))],
                                  [*batch.schema.names, "cell", "far"])

    return classes.mapInArrow(work, "vec_id long, copies long, unit binary, cell int, far double")


def levels(units: np.ndarray) -> np.ndarray:
    """For every level and vector the position of the centre that covers it."""
    out = np.zeros((len(RADII), len(units)), np.int64)
    parents = np.zeros(len(units), np.int64)
    for level, radius in enumerate(RADII):
        order = np.argsort(parents, kind="stable")
        for members in np.split(order, np.flatnonzero(np.diff(parents[order])) + 1):
            centre, left = parents[members[0]], members
            while len(left):
                near = _distances(units[left], units[centre][None])[:, 0] <= radius
                near |= left == centre
                out[level, left[near]] = centre
                left = left[~near]
                centre = left[0] if len(left) else centre
        parents = out[level]
    return out


def _planted(dealt: DataFrame) -> DataFrame:
    """Every block's tree: the id of each vector's centre at every level."""

    def plant(table: pa.Table) -> pa.Table:
        ids = table["vec_id"].to_numpy()
        for name, centres in zip(NODES, levels(_matrix(table["unit"]))):
            table = table.append_column(name, pa.array(ids[centres]))
        return table

    kinds = "vec_id long, copies long, unit binary, cell int, block int, " + ", ".join(f"{n} long" for n in NODES)
    return saved(dealt.groupBy("block").applyInArrow(plant, kinds), "cover-trees")


class _Side:
    """One block's vectors, ordered by their nodes, and per level its nodes' centres, parents and covering radii."""

    def __init__(self, table: pa.Table) -> None:
        table = table.sort_by([(n, "ascending") for n in [*NODES, "vec_id"]])
        self.ids, self.copies = table["vec_id"].to_numpy(), table["copies"].to_numpy()
        self.units, self.sizes = _matrix(table["unit"]), _sizes(table["unit"])
        self.rough = self.units.astype(np.float32)
        place = np.argsort(self.ids)
        above = np.zeros(len(self.ids), np.int64)
        self.nodes = []
        for name in NODES:
            centres, first, node = np.unique(table[name].to_numpy(), return_index=True, return_inverse=True)
            units = self.units[place[np.searchsorted(self.ids, centres, sorter=place)]]
            far = np.sqrt(np.maximum(2 - 2 * np.einsum("ij,ij->i", self.units, units[node]), 0))
            radius = np.zeros(len(centres))
            np.maximum.at(radius, node, far)
            self.nodes.append((units, above[first], radius, node))
            above = node


def near_pairs(a: _Side, b: _Side, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all vectors of two blocks with at least that cosine, by following both trees down."""
    reach = np.sqrt(2 - 2 * cosine) + EPSILON
    open_pairs = np.ones((1, 1), bool)
    na, nb = np.zeros(len(a.ids), np.int64), np.zeros(len(b.ids), np.int64)
    for (ua, pa_, ra, below_a), (ub, pb, rb, below_b) in zip(a.nodes, b.nodes):
        if 2 * len(ua) > len(na) or 2 * len(ub) > len(nb):
            break  # nodes of one vector each: comparing the vectors themselves costs less than their bounds
        na, nb = below_a, below_b
        open_pairs = open_pairs[pa_][:, pb]
        rows, columns = np.flatnonzero(open_pairs.any(axis=1)), np.flatnonzero(open_pairs.any(axis=0))
        close = _distances(ua[rows], ub[columns]) <= reach + ra[rows][:, None] + rb[columns]
        open_pairs[np.ix_(rows, columns)] &= close
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    width = min(a.units.shape[1], b.units.shape[1])
    ua, ub = a.rough[:, :width], b.rough[:, :width]
    least = np.float32(cosine - ROUGH - width * 2.0**-22)
    for start in range(0, len(na), ROWS):
        columns = np.flatnonzero(open_pairs[np.unique(na[start:start + ROWS])].any(axis=0)[nb])
        near = ua[start:start + ROWS] @ (ub if len(columns) == len(ub) else ub[columns]).T >= least
        found = np.flatnonzero(near.ravel())
        left.append(found // max(len(columns), 1) + start)
        right.append(columns[found % max(len(columns), 1)])
    x, y = np.concatenate(left), np.concatenate(right)
    sure = [np.zeros(0, bool)]
    for start in range(0, len(x), 100_000):
        i, j = x[start:start + 100_000], y[start:start + 100_000]
        sure.append((np.einsum("ij,ij->i", a.units[i, :width], b.units[j, :width]) >= cosine) & (a.sizes[i] == b.sizes[j]))
    sure = np.concatenate(sure)
    return x[sure], y[sure]


def joined(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n things the first one that the links (a[i], b[i]) lead to."""
    first = np.arange(n)
    while True:
        x, y = first[a], first[b]
        if (x == y).all():
            return first
        np.minimum.at(first, np.maximum(x, y), np.minimum(x, y))
        while (first[first] != first).any():
            first = first[first]


def _links(pairs: DataFrame, cosine: float) -> DataFrame:
    """Per block pair and vector: links to the other block's vectors, and a vector it is joined to through them."""

    def compare(table: pa.Table) -> pa.Table:
        blocks = np.unique(table["block"].to_numpy())
        sides = [_Side(table.filter(pa.array(table["block"].to_numpy() == k))) for k in blocks]
        i, j = table["i"][0].as_py(), table["j"][0].as_py()
        if i != j and len(sides) < 2:
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64()), "links": pa.array([], pa.int64())})
        a, b = sides[0], sides[-1]
        x, y = near_pairs(a, b, cosine)
        if i == j:
            x, y = x[x != y], y[x != y]
            ids, links = a.ids, np.bincount(x, a.copies[y], len(a.ids))
        else:
            ids = np.concatenate([a.ids, b.ids])
            links = np.concatenate([np.bincount(x, b.copies[y], len(a.ids)), np.bincount(y, a.copies[x], len(b.ids))])
            y = y + len(a.ids)
        first, used = joined(len(ids), x, y), links > 0
        return pa.table({"a": ids[used], "b": ids[first[used]], "links": links[used].astype(np.int64)})

    return pairs.groupBy("i", "j").applyInArrow(compare, "a long, b long, links long")


def _block_pairs(classes: DataFrame, cosine: float) -> DataFrame:
    """Every vector with each pair of blocks for which it must be compared, by the bounds of their cells."""
    spark = classes.sparkSession
    cells_wanted = min(PIVOTS, -(-classes.count() // BLOCK))
    sample = classes.orderBy(F.xxhash64("vec_id")).limit(cells_wanted).select("unit").toArrow()
    pivots = _matrix(sample["unit"])
    cells = saved(_in_cells(classes, pivots), "cells")
    facts = cells.groupBy("cell").agg(F.max("far").alias("radius"), F.count("*").alias("n")).orderBy("cell").collect()
    blocks = [-(-f["n"] // BLOCK) for f in facts]
    firsts = np.concatenate([[0], np.cumsum(blocks)]).tolist()
    far = _distances(pivots, pivots)
    reach = np.sqrt(2 - 2 * cosine) + EPSILON
    rows = [(f["cell"], firsts[k], blocks[k], [(firsts[m], firsts[m + 1] - 1) for m, g in enumerate(facts)
                                              if k == m or far[f["cell"], g["cell"]] <= reach + f["radius"] + g["radius"]])
            for k, f in enumerate(facts)]
    near = F.broadcast(spark.createDataFrame(rows, "cell int, first int, blocks int, near array<struct<f:int,l:int>>"))
    block = (F.col("first") + F.pmod(F.xxhash64("vec_id"), F.col("blocks"))).cast("int")
    planted = _planted(cells.join(near, "cell").select("vec_id", "copies", "unit", "cell", block.alias("block")))
    other = F.explode(F.flatten(F.transform("near", lambda s: F.sequence(s["f"], s["l"])))).alias("other")
    return (planted.join(near.select("cell", "near"), "cell").select("vec_id", "copies", "unit", "block", *NODES, other)
            .withColumn("i", F.least("block", "other")).withColumn("j", F.greatest("block", "other")).drop("other"))


def near_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Link all vectors whose cosine is at least ``cosine``.

    ``vectors`` needs ``vec_id`` (an integer, unique) and ``embedding`` (an array of
    numbers); other columns are ignored.  Only vectors of equal length are linked.
    Returns one row per vector: ``vec_id``, ``n_links`` (vectors linked with it
    directly), ``component_id`` (the smallest id that links reach, its own
    included) and ``kept`` (whether that is its own).  A vector that is NULL,
    empty or zero, or holds NULL or a non-finite number, is linked with nothing.
    """
    units = saved(unit_vectors(vectors), "unit-vectors")
    classes = saved(units.where("digest IS NOT NULL").groupBy("digest")
                    .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("unit").alias("unit")), "vector-classes")
    if classes.isEmpty():
        own = classes.select("digest", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("first_id"))
    else:
        compared = classes.select("vec_id", "copies", "unit")
        links = saved(_links(_block_pairs(compared, cosine), cosine), "vector-links")
        counts = links.groupBy("a").agg(F.sum("links").alias("links")).withColumnRenamed("a", "vec_id")
        ends = components(links.select("a", "b")).withColumnRenamed("node", "vec_id")
        own = saved(classes.select("digest", "vec_id", "copies").join(counts, "vec_id", "left").join(ends, "vec_id", "left")
                    .select("digest", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                            F.coalesce("component", "vec_id").alias("first_id")), "vector-groups")
    component = F.coalesce("first_id", "vec_id")
    return (units.select("vec_id", "digest").join(own, "digest", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                    (F.col("vec_id") == component).alias("kept")))


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicates among all embeddings, whatever their labels: a cosine of at least 0.95."""
    return near_vectors(read_table(spark, tables_dir, "embeddings"), 0.95)
