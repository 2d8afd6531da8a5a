"""Near-duplicate documents by bottom-k sketches of one hash function, confirmed on full shingle sets.

A document is the set of its distinct runs of ``shingle_words`` words.  Its
sketch is the ``SKETCH`` smallest hashes of that set.

1. Documents with equal sets form one class; only its smallest id goes on.
2. Retained values are listed with the documents that retain them.  Two sets as
   similar as asked share at least ``shared_values`` retained values (but for two
   pairs in a million at the very threshold), so they also meet in one of their
   rarest few: the common values of widespread passages need no list.
3. Within each list, the union sketch estimates the similarity of two documents.
   Those that look similar fall into one group.  Documents that only share a
   passage don't, so groups don't chain together as the corpus grows.
4. Groups are compared within tasks, in blocks of bounded size, every block with
   every other, and the full sets decide.  A task returns one link for each
   document that it joins to others, never all pairs.
5. The links' connected components are the groups of duplicates.

Equal texts never meet in one task, and no list, group or number of partners
is cut off.  The comparisons within a group of different but similar texts grow
with the square of its size, spread over tasks; rows grow with the size times
the number of its blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from odocheck.llm.components import components
from odocheck.llm.tables import read_table, saved, without_ids
from odocheck.llm.words import hash_shingles, hash_words, in_pieces

#: Hashes kept of each set.
SKETCH = 32
#: How many pairs at the very threshold may share fewer retained values than expected.
MISSED = 2e-6
#: A block's documents, and the words they have together, unless one document has more.
BLOCK_DOCUMENTS, BLOCK_WORDS = 512, 1_000_000
#: A list's documents that are compared at once, and the entries of lists that a task takes at a time.
LIST_DOCUMENTS, LIST_ENTRIES = 2048, 20_000
#: Columns of the incidence matrix compared at once.
MATRIX_COLUMNS = 4096

#: Takes the free places in the sketch of a small set.
FILLER = np.uint64(2**64 - 1)

SIGNATURES = "doc_id long, digest binary, n_shingles long, sketch array<long>"


def shared_values(percent: int) -> int:
    """How many retained values two sets of that similarity share at least.

    Each value of their union sketch is in both sets with the probability of their
    similarity.  Below 34 per cent, sketches may share none, and a ValueError says so.
    """
    p, fewer, least = percent / 100, 0.0, 0
    while least < SKETCH:
        fewer += comb(SKETCH, least) * p**least * (1 - p)**(SKETCH - least)
        if fewer > MISSED:
            break
        least += 1
    if not least or percent > 100:
        raise ValueError(f"near-duplicates need a similarity of 34 to 100 per cent, not {percent}")
    return least


def _sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles, ascending."""
    for _, piece in in_pieces(texts):
        hashes, bounds = hash_shingles(*hash_words(piece), shingle_words)
        for first, last in zip(bounds[:-1], bounds[1:]):
            one = np.sort(hashes[first:last])
            yield one[np.concatenate([[True], one[1:] != one[:-1]])] if len(one) else one


def signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Per document the digest and size of its shingle set and its sketch; NULL digest without words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, sizes, sketches = [], [], []
            for one in _sets(batch["text"], shingle_words):
                digests.append(hashlib.blake2b(one.tobytes(), digest_size=16).digest() if len(one) else None)
                sizes.append(len(one))
                sketches.append(one[:SKETCH].view(np.int64))
            yield pa.record_batch([batch["doc_id"], pa.array(digests, pa.binary()), pa.array(sizes, pa.int64()),
                                   pa.array(sketches, pa.list_(pa.int64()))],
                                  ["doc_id", "digest", "n_shingles", "sketch"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, SIGNATURES)


def _rare_values(classes: DataFrame, percent: int) -> DataFrame:
    """The rare retained values that each document is listed under: columns ``doc_id`` and ``value``."""
    kept = F.size("sketch")
    postings = classes.select("doc_id", F.explode("sketch").alias("value"))
    common = postings.groupBy("value").agg(F.count("*").alias("holders")).where("holders > 1")
    # Values that only one document retains are the rarest and never lead to a partner,
    # so each one takes up a place among the rarest values that have to be listed.
    rare = (postings.join(common, "value")
            .groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("holders", "value"))).alias("values"))
            .join(classes.select("doc_id", kept.alias("kept")), "doc_id")
            .withColumn("needed", F.when(F.col("kept") <= SKETCH * percent / 100, F.ceil(F.col("kept") * percent / 100))
                        .otherwise(shared_values(percent)))
            .withColumn("places", F.size("values") - F.col("needed") + 1)
            .where("places > 0")
            .select("doc_id", F.explode(F.expr("slice(values, 1, cast(places AS int))")).alias("v"))
            .select("doc_id", "v.value"))
    return saved(rare, "rare-values")


def _merged(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Each member's group, named by its first member, after the groups of a[i] and b[i] became one."""
    while len(a):
        x, y = group[a], group[b]
        low = np.arange(len(group))
        np.minimum.at(low, np.maximum(x, y), np.minimum(x, y))
        while (low[low] != low).any():
            low = low[low]
        group = low[group]
        apart = group[a] != group[b]
        a, b = a[apart], b[apart]
    return group


def _meetings(classes: DataFrame, percent: int) -> DataFrame:
    """Links that join the documents whose sketches look similar, of those that meet in a list: columns ``a`` and ``b``.

    Two documents that other links of the same task already join are not compared.
    """
    rare = _rare_values(classes, percent)
    entries = saved(_in_blocks(rare, "value", F.when(F.count("*") > 1, F.count("*") / LIST_DOCUMENTS))
                    .select("doc_id", F.xxhash64("value", "i", "j").alias("list")), "list-entries")
    parts = entries.count() // LIST_ENTRIES + 1
    least = shared_values(percent) / SKETCH - 1e-9

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("list")
        lists, (ids, rows, docs) = table["list"].to_numpy(), np.unique(table["doc_id"].to_numpy(), return_index=True, return_inverse=True)
        sketches = _sketches([np.asarray(one, np.int64).view(np.uint64) for one in table["sketch"].take(pa.array(rows)).to_numpy()])
        ends, at, step = np.searchsorted(lists, lists, "right"), np.arange(len(lists)), 1
        group, links = np.arange(len(ids)), [np.zeros((2, 0), np.int64)]
        while len(at := at[at + step < ends[at]]):
            a, b = docs[at], docs[at + step]
            apart = group[a] != group[b]
            a, b = a[apart], b[apart]
            close = _estimated(sketches, a, b) >= least
            a, b = a[close], b[close]
            links.append(ids[np.stack([a, b])])
            group, step = _merged(group, a, b), step + 1
        return pa.table(dict(zip("ab", np.concatenate(links, axis=1))))

    return (entries.hint("merge").join(classes.select("doc_id", "sketch"), "doc_id")
            .groupBy(F.pmod("list", F.lit(parts)).alias("part")).applyInArrow(compare, "a long, b long"))


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """For every two sets the size of their intersection."""
    values, places = np.unique(np.concatenate(sets), return_inverse=True)
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = np.bincount(places, minlength=len(values)) > 1
    columns = np.cumsum(shared) - 1
    use = shared[places]
    owners, columns = owners[use], columns[places[use]]
    order = np.argsort(columns, kind="stable")
    owners, columns = owners[order], columns[order]
    total = np.zeros((len(sets), len(sets)), np.float64)
    width = int(shared.sum())
    for start in range(0, width, MATRIX_COLUMNS):
        first, last = np.searchsorted(columns, [start, start + MATRIX_COLUMNS])
        has = np.zeros((len(sets), min(MATRIX_COLUMNS, width - start)), np.float32)
        has[owners[first:last], columns[first:last] - start] = 1
        total += has @ has.T
    return total.astype(np.int64)


def _sketches(sets: list[np.ndarray]) -> np.ndarray:
    """The smallest hashes of each set as rows of equal length."""
    sketches = np.full((len(sets), SKETCH), FILLER)
    for row, one in zip(sketches, sets):
        row[:len(one[:SKETCH])] = one[:SKETCH]
    return sketches


def _estimated(sketches: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The similarity of the sets of each pair (a[i], b[i]) of sketches, from the smallest hashes of its union."""
    out = np.zeros(len(a))
    for start in range(0, len(a), 50_000):
        both = np.sort(np.concatenate([sketches[a[start:start + 50_000]], sketches[b[start:start + 50_000]]], axis=1), axis=1)
        real = both != FILLER
        again = np.zeros(both.shape, bool)
        again[:, 1:] = (both[:, 1:] == both[:, :-1]) & real[:, 1:]
        rank = np.cumsum(real & ~again, axis=1)
        out[start:start + 50_000] = ((again & (rank <= SKETCH)).sum(axis=1)
                                     / np.minimum(rank[:, -1], SKETCH).clip(1))
    return out


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets are similar enough, as a square matrix: estimated on sketches, confirmed on full sets."""
    a, b = np.triu_indices(len(sets), 1)
    close = _estimated(_sketches(sets), a, b) >= shared_values(percent) / SKETCH - 1e-9
    a, b = a[close], b[close]
    out = np.zeros((len(sets), len(sets)), bool)
    used = np.unique(np.concatenate([a, b]))
    if len(used):
        place = np.zeros(len(sets), np.int64)
        place[used] = np.arange(len(used))
        inner = _overlaps([sets[i] for i in used])[place[a], place[b]]
        sizes = np.array([len(s) for s in sets])
        ok = 100 * inner >= percent * (sizes[a] + sizes[b] - inner)
        out[a[ok], b[ok]] = out[b[ok], a[ok]] = True
    return out


def _group_links(groups: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links that join the similar documents of each block pair, one for each document but the first of a set."""

    def compare(table: pa.Table) -> pa.Table:
        ids = table["doc_id"].to_numpy()
        sets = [one for chunk in table["text"].chunks for one in _sets(chunk, shingle_words)]
        near = linked(sets, percent)
        left, links = np.ones(len(ids), bool), []
        for i in np.argsort(ids, kind="stable"):
            if not left[i]:
                continue
            left[i], front = False, np.array([i])
            while len(front):
                front = np.flatnonzero(near[front].any(axis=0) & left)
                left[front] = False
                links += [(ids[j], ids[i]) for j in front]
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return groups.groupBy("component", "i", "j").applyInArrow(compare, "a long, b long")


def _in_blocks(members: DataFrame, group: str, blocks: Column) -> DataFrame:
    """Deal each group's documents to blocks, and give every two blocks of a group (or its only one) a number pair.

    ``blocks`` is an aggregate over a group: how many blocks it needs.  Groups with NULL are left out.
    """
    sizes = members.groupBy(group).agg(F.ceil(blocks).cast("int").alias("blocks")).where("blocks IS NOT NULL")
    others = F.expr("transform(sequence(0, greatest(blocks - 1, 1)), o -> struct(least(block, o) AS i, greatest(block, o) AS j))")
    return (members.join(sizes, group)
            .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
            .withColumn("pair", F.explode(F.when(F.col("blocks") == 1, F.array(F.struct(F.lit(0).alias("i"), F.lit(0).alias("j"))))
                                          .otherwise(F.filter(others, lambda p: p["i"] != p["j"]))))
            .select("doc_id", group, "pair.i", "pair.j"))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent`` per cent (34 to 100).

    ``docs`` needs ``doc_id`` (an integer, unique) and ``text``; other columns are
    ignored.  Returns one row per document: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id that links reach, its own included) and
    ``kept`` (whether that is its own).  A text with fewer words than a shingle
    has one, the whole; a text without words, or NULL, has none, is linked with
    nothing and kept.  A NULL ``doc_id`` keeps NULL in all three columns that
    depend on it.  No documents give no rows.
    """
    signed = saved(signatures(docs, shingle_words), "signatures")
    classes = saved(signed.where("digest IS NOT NULL AND doc_id IS NOT NULL").groupBy("digest")
                    .agg(F.min(F.struct("doc_id", "n_shingles", "sketch")).alias("first"))
                    .select("digest", "first.*"), "classes")
    groups = components(_meetings(classes, percent)).withColumnRenamed("node", "doc_id")
    members = groups.join(classes.select("doc_id", "n_shingles"), "doc_id")
    # How many documents have a partner grows with the corpus: the join with their texts is planned alike at every size.
    blocks = F.greatest(F.count("*") / BLOCK_DOCUMENTS, F.sum("n_shingles") / BLOCK_WORDS)
    texts = saved(_in_blocks(members, "component", blocks), "blocks").hint("merge").join(docs.select(F.col("doc_id").cast("long"), "text"), "doc_id")
    near = components(_group_links(texts, shingle_words, percent)).withColumnRenamed("node", "doc_id")
    first = saved(classes.select("digest", "doc_id").join(near, "doc_id", "left")
                  .select("digest", F.coalesce("component", "doc_id").alias("first_id")), "first-ids")
    component = F.coalesce("first_id", "doc_id")
    return (signed.join(first, "digest", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicates among all documents: 85 per cent of distinct three-word shingles in common."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=3, percent=85)


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents without near-duplicates of a smaller id: five-word shingles, a similarity of 0.8."""
    return without_ids(docs, near_duplicates(docs).where("NOT kept"), "near-duplicates", many=True)
