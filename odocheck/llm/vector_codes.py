"""Vectors compressed to a few bytes: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are learnt by Lloyd's rounds on whole numbers, so that results are exact.
Most entries soon stand still, and a round makes use of that.  A part whose entry
did not move keeps its exact distance, and every other entry at rest is still no
nearer; so it is compared with the entries that moved, and nothing else.  Only
parts whose own entry moved are compared with the whole codebook.

Every row carries its codes and distances from round to round, cached where it
lies.  A lost cache is made again from the saved vectors.  Tasks return sums for
each entry, and only codebooks reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odocheck.llm.tables import read_table, saved

#: Components are below this in magnitude, so that distances fit in 64 bits.
LARGEST = 65_536
#: Rows compared at once.
ROWS = 2048


def _numbers(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.int64).reshape(len(column), width)


def _distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of rows of whole numbers to entries."""
    return np.square(parts[:, None] - entries[None]).sum(axis=2)


def reassigned(parts: np.ndarray, entries: np.ndarray, moved: np.ndarray, codes: np.ndarray, far: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each row and its distance, from the last ones and which entries moved since; ties to the lower number."""
    codes, far = codes.copy(), far.copy()
    again = moved[codes]
    if again.any():
        near = _distances(parts[again], entries)
        codes[again] = near.argmin(axis=1)
        far[again] = near.min(axis=1)
    active, rest = np.flatnonzero(moved), ~again
    if len(active) and rest.any():
        near = _distances(parts[rest], entries[active])
        code, distance = active[near.argmin(axis=1)], near.min(axis=1)
        better = (distance < far[rest]) | ((distance == far[rest]) & (code < codes[rest]))
        codes[rest] = np.where(better, code, codes[rest])
        far[rest] = np.where(better, distance, far[rest])
    return codes, far


def _assigned(state: DataFrame, books: np.ndarray, moved: np.ndarray) -> DataFrame:
    """The state with codes and distances for these codebooks."""
    parts = len(books)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS):
                batch = whole.slice(start, ROWS)
                values = _numbers(batch["v"], books.shape[0] * books.shape[2]).reshape(batch.num_rows, parts, -1)
                codes, far = _numbers(batch["codes"], parts), _numbers(batch["far"], parts)
                for p in range(parts):
                    codes[:, p], far[:, p] = reassigned(values[:, p], books[p], moved[p], codes[:, p], far[:, p])
                ends = pa.array(np.arange(batch.num_rows + 1) * parts, pa.int32())
                yield pa.record_batch([batch["vec_id"], batch["label"], batch["v"],
                                       pa.ListArray.from_arrays(ends, pa.array(codes.ravel(), pa.int32())),
                                       pa.ListArray.from_arrays(ends, pa.array(far.ravel()))], batch.schema.names)

    return state.mapInArrow(work, state.schema)


def _means(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with every used entry at its parts' mean, rounded down."""
    parts, entries, width = books.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = np.zeros((parts, entries), np.int64), np.zeros((parts, entries, width), np.int64)
        for batch in batches:
            values, codes = _numbers(batch["v"], parts * width).reshape(-1, parts, width), _numbers(batch["codes"], parts)
            for p in range(parts):
                n[p] += np.bincount(codes[:, p], minlength=entries)
                np.add.at(total[p], codes[:, p], values[:, p])
        at = np.arange(total.size)
        yield pa.record_batch([pa.array(at), pa.array(np.repeat(n.ravel(), width)), pa.array(total.ravel())], ["at", "n", "total"])

    sums = (state.select("v", "codes").mapInArrow(add, "at long, n long, total long")
            .groupBy("at").agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect())
    new = books.copy()
    for row in sums:
        if row["n"]:
            new.flat[row["at"]] = int(row["total"]) // row["n"]
    return new


def compressed(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks by part, entry and position.

    ``vectors`` needs ``vec_id`` (an integer), ``embedding`` (an array of numbers) and
    ``label``; other columns are ignored.  A component x counts as floor(``scale`` x).
    Codebooks start as the parts of the vectors with the smallest ids; an entry that
    no part uses stays.  ``entries`` is at most 256.

    Returns one row per row with a complete vector of finite numbers: ``vec_id``,
    ``label``, ``codes`` (an entry for each part) and ``error`` (squared distances
    summed over the parts).  Rows whose vector is NULL or holds NULL or a non-finite
    number are left out.  Codes and error are NULL for a vector with a component of
    ``LARGEST`` or more, or of another length than most: the commonest length
    that the parts divide, the greater of equally common ones.  Fewer vectors than
    ``entries`` make as many entries.  Without vectors there are no codebooks.
    """
    x = F.col("embedding")
    complete = vectors.where(x.isNotNull() & F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < float("inf"))))
    fits = F.forall(x, lambda c: F.abs(c.cast("double")) < LARGEST)
    common = (complete.where(fits & (F.size(x) > 0) & (F.size(x) % parts == 0)).groupBy(F.size(x).alias("size"))
              .count().orderBy(F.desc("count"), F.desc("size")).first())
    size = common["size"] if common else 0
    whole = saved(complete.select(F.col("vec_id").cast("long"), "label", F.when(
        fits & (F.size(x) == size) & F.lit(size > 0), F.transform(x, lambda c: F.floor(c.cast("double") * scale).cast("int"))).alias("v")), "whole-vectors")
    kinds = "array<int>"
    plain = whole.where("v IS NULL").select("vec_id", "label", F.lit(None).cast(kinds).alias("codes"), F.lit(None).cast("long").alias("error"))
    if not size:
        return plain, np.zeros((parts, 0, 0), np.int64)
    coded = whole.where("v IS NOT NULL")
    first = coded.orderBy(F.col("vec_id").asc_nulls_last(), "v").limit(entries).collect()
    books = np.array([r["v"] for r in first], np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    state = coded.select("*", F.array_repeat(F.lit(0), parts).alias("codes"), F.array_repeat(F.lit(0).cast("long"), parts).alias("far"))
    moved, last = np.ones(books.shape[:2], bool), None
    for _ in range(rounds):
        state = _assigned(state, books, moved).persist()
        new = _means(state, books)
        if last is not None:
            last.unpersist()
        moved, books, last = (new != books).any(axis=2), new, state
    error = F.aggregate("far", F.lit(0).cast("long"), lambda total, d: total + d)
    done = saved(_assigned(state, books, moved).select("vec_id", "label", "codes", error.alias("error")), "vector-codes")
    if last is not None:
        last.unpersist()
    return done.unionByName(plain), books


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings as eight bytes, with errors by vector and by label, and a checksum of the codebooks."""
    codes, books = compressed(read_table(spark, tables_dir, "embeddings"))
    by_label = saved(codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    text = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return (codes.join(by_label, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", text.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
