"""Documents that hold test items of a benchmark, also with their passages reordered, by greedy string tiling.

Runs of ``LEAST_MATCH`` words that a document shares with an item are seeds, found
by their rolling hashes.  Both sides' seeds are tables, and Spark joins them:

1. A bitmap of fixed size of all items' seeds tells at once which runs of a
   document can't be seeds, so only a few leave the document.
2. A document that holds enough of an item shares several seeds with it.  So it
   still shares one if the commonest seeds of the item, one fewer than that, are
   left out.  A question that all items begin with then leads to no candidates.
3. Each document meets its candidate items.  Seeds in step with each other make up
   longer matches.  The longest match becomes a tile, its words are marked on both
   sides, what is left of the other matches competes again, and so on.  The share of
   the item's words under tiles decides, in whatever order the passages stand.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from odocheck.llm.tables import read_table, saved, without_ids
from odocheck.llm.words import hash_shingles, hash_words, in_pieces

#: Words of the shortest match.
LEAST_MATCH = 5
#: Share of an item's words that a document must hold.
COVERAGE = 0.6
#: Bits of the map of seeds; a benchmark with more seeds than a tenth of that lets more of the documents' runs pass.
BITS = 27
#: Seeds of documents and items compared at once.
SEEDS_AT_ONCE = 1_000_000

LEAKS = "doc_id long, item_id long, item_words long, matched_words long, tiles long, coverage double"


def tiles(matches: list[tuple[int, int, int]], least: int = LEAST_MATCH) -> list[tuple[int, int, int]]:
    """Non-overlapping tiles of matches, longest first; each is (place in the document, place in the item, words)."""
    queue = [(-n, i, j) for i, j, n in matches]
    heapq.heapify(queue)
    marked_i: set[int] = set()
    marked_j: set[int] = set()
    out = []
    while queue:
        n, i, j = heapq.heappop(queue)
        free = [k for k in range(-n) if i + k not in marked_i and j + k not in marked_j]
        if len(free) == -n:
            out.append((i, j, -n))
            marked_i.update(range(i, i - n))
            marked_j.update(range(j, j - n))
            continue
        start = 0
        for end in range(1, len(free) + 1):  # the unmarked stretches compete again
            if end == len(free) or free[end] != free[end - 1] + 1:
                if end - start >= least:
                    heapq.heappush(queue, (start - end, i + free[start], j + free[start]))
                start = end
    return out


def _items(benchmark: DataFrame) -> DataFrame:
    """Every distinct item of at least ``LEAST_MATCH`` words with its number of words and the hashes of its seeds in order."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, bounds = hash_words(batch["text"])
            hashes, ends = hash_shingles(words, bounds, LEAST_MATCH)
            yield pa.record_batch([batch["item_id"], pa.array(np.diff(bounds)), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(hashes.view(np.int64)))],
                                  ["item_id", "n_words", "item_seeds"])

    rows = benchmark.where("text IS NOT NULL AND item_id IS NOT NULL").select(F.col("item_id").cast("long"), "text").distinct()
    items = rows.mapInArrow(work, "item_id long, n_words long, item_seeds array<long>").where(F.col("n_words") >= LEAST_MATCH)
    return saved(items.withColumn("item", F.monotonically_increasing_id()), "benchmark-items")


def _telling_seeds(items: DataFrame) -> DataFrame:
    """For each item the seeds that lead to it: all but the commonest ones that it can spare."""
    each = items.select("item", "n_words", F.explode("item_seeds").alias("seed"))
    holders = each.groupBy("seed").agg(F.count("*").alias("holders"))
    # Tiles of five words have one seed each, longer ones have more for each word.
    spared = F.ceil(F.ceil(COVERAGE * F.col("n_words")) / LEAST_MATCH) - 1
    common_first = Window.partitionBy("item").orderBy(F.desc("holders"), "seed")
    return (each.join(holders, "seed").withColumn("place", F.row_number().over(common_first))
            .where(F.col("place") > spared).select("seed", "item").distinct())


def _bitmap(items: DataFrame) -> np.ndarray:
    """Whether any seed begins with these ``BITS`` bits, for all of them."""
    bit = F.shiftrightunsigned("seed", 64 - BITS) + 1  # Spark numbers the bits of a bucket from 1
    parts = (items.select(F.explode("item_seeds").alias("seed")).groupBy(F.bitmap_bucket_number(bit).alias("bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect())
    out = np.zeros((1 << BITS) // 8, np.uint8)
    for part in parts:
        size = len(part["bits"])
        out[(part["bucket"] - 1) * size:part["bucket"] * size] = np.frombuffer(part["bits"], np.uint8)
    return out


def _seeds_in(docs: DataFrame, bitmap: np.ndarray) -> DataFrame:
    """Per document the runs of words that may be seeds, with their places; only documents that have any."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in in_pieces(batch["text"]):
                hashes, ends = hash_shingles(*hash_words(texts), LEAST_MATCH)
                bit = (hashes >> np.uint64(64 - BITS)).astype(np.int64)
                hits = np.flatnonzero(bitmap[bit >> 3] >> (bit & 7).astype(np.uint8) & 1)
                to = np.searchsorted(hits, ends)
                places = hits - np.repeat(ends[:-1], np.diff(to))
                some = np.flatnonzero(np.diff(to))
                bounds = pa.array(np.append(to[some], to[-1]), pa.int32())
                yield pa.record_batch([batch["doc_id"].slice(first, len(texts)).take(pa.array(some)), pa.ListArray.from_arrays(bounds, pa.array(hashes[hits].view(np.int64))),
                                       pa.ListArray.from_arrays(bounds, pa.array(places, pa.int32()))], ["doc_id", "seeds", "places"])

    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, "doc_id long, seeds array<long>, places array<int>")
    return saved(found.withColumn("row", F.monotonically_increasing_id()), "document-seeds")


def matches(seeds: pa.Array, places: pa.Array, item_seeds: pa.Array, item_words: np.ndarray) -> Iterator[tuple[int, list[tuple[int, int, int]]]]:
    """Of many pairs of a document and an item those that may share enough words, by position, with their longest matches."""
    pair = np.repeat(np.arange(len(seeds)), seeds.value_lengths().to_numpy())
    item_sizes = item_seeds.value_lengths().to_numpy()
    item_pair = np.repeat(np.arange(len(item_seeds)), item_sizes)
    item_place = np.arange(len(item_pair)) - np.repeat(np.cumsum(item_sizes) - item_sizes, item_sizes)
    _, number = np.unique(np.concatenate([seeds.flatten().to_numpy(), item_seeds.flatten().to_numpy()]), return_inverse=True)
    many = number.max(initial=0) + 1
    key, item_key = pair * many + number[:len(pair)], item_pair * many + number[len(pair):]
    order = np.argsort(item_key, kind="stable")
    first, last = (np.searchsorted(item_key[order], key, side) for side in ("left", "right"))
    times = last - first
    hit = np.repeat(np.arange(len(key)), times)
    item_hit = order[np.arange(len(hit)) - np.repeat(np.cumsum(times) - times, times) + np.repeat(first, times)]
    pair, at, place = pair[hit], places.flatten().to_numpy()[hit].astype(np.int64), item_place[item_hit]
    order = np.lexsort((at, at - place, pair))
    pair, at, place = pair[order], at[order], place[order]
    starts = np.flatnonzero(np.append(True, (np.diff(pair) != 0) | (np.diff(at) != 1) | (np.diff(place) != 1))[:len(pair)])
    sizes = np.diff(np.append(starts, len(pair))) + LEAST_MATCH - 1
    pair, at, place = pair[starts], at[starts], place[starts]
    for k in np.flatnonzero(np.bincount(pair, sizes, len(item_words)) >= COVERAGE * item_words):
        a, b = np.searchsorted(pair, [k, k + 1])
        yield int(k), list(zip(at[a:b].tolist(), place[a:b].tolist(), sizes[a:b].tolist()))


def _tiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The leaks among pairs of documents and items."""
    for batch in batches:
        sizes = np.cumsum(batch["seeds"].value_lengths().to_numpy() + batch["item_seeds"].value_lengths().to_numpy())
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(sizes, (sizes[first - 1] if first else 0) + SEEDS_AT_ONCE, "right")))
            some = batch.slice(first, last - first)
            item_words, rows = some["n_words"].to_numpy(), []
            for k, found in matches(some["seeds"], some["places"], some["item_seeds"], item_words):
                cover = tiles(found)
                words, size = sum(n for _, _, n in cover), int(item_words[k])
                if words >= COVERAGE * size:
                    rows.append((some["doc_id"][k].as_py(), some["item_id"][k].as_py(), size, words, len(cover), words / size))
            columns = list(zip(*rows)) if rows else [[]] * 6
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, [pa.int64()] * 5 + [pa.float64()])],
                                  ["doc_id", "item_id", "item_words", "matched_words", "tiles", "coverage"])
            first = last


def leaked_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every document with every test item of which it holds at least ``COVERAGE``.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``; other columns are ignored.  Returns ``doc_id``, ``item_id``,
    ``item_words``, ``matched_words``, ``tiles`` and ``coverage``.  Empty and NULL
    texts hold nothing; items of fewer than ``LEAST_MATCH`` words are found in
    nothing, as ordinary sentences hold them by chance.
    """
    items = _items(benchmark)
    found = _seeds_in(docs, _bitmap(items))
    pairs = (found.select("row", F.explode(F.array_distinct("seeds")).alias("seed"))
             .join(saved(_telling_seeds(items), "telling-seeds"), "seed").select("row", "item").distinct())
    return pairs.join(found, "row").join(items, "item").select("doc_id", "seeds", "places", "item_id", "n_words", "item_seeds").mapInArrow(_tiled, LEAKS)


def document_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that hold items of the benchmark."""
    return leaked_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no item of the benchmark."""
    return without_ids(docs, leaked_items(docs, benchmark).select("doc_id").distinct(), "leaks")
