"""Vector codes and clusters against plain rounds over all vectors; the test makes up the vectors."""

from __future__ import annotations

import hashlib

import numpy as np

from odocheck.llm import centroids, vector_codes

KIND = "vec_id long, embedding array<double>, label int, `a.b` int, cluster int, Code int"


def vectors(size: int, n: int = 300):
    rng = np.random.default_rng(8)
    rows = (rng.normal(size=(12, size))[rng.integers(12, size=n)] + rng.normal(size=(n, size)) * 0.3).round(3)
    rows[5], rows[40:60] = 0, rows[7]  # a zero vector, equal ones
    rows[60:80, : size // 2] = rows[7, : size // 2]
    return rows.tolist()


def odd(size: int):
    ones = [1.0] * (size - 1)
    return [None, [None, *ones], [float("nan"), *ones], [float("-inf"), *ones]]


def frame(spark, rows):
    return spark.createDataFrame([(i, v, None if i % 5 == 0 else i % 3, 0, 0, 0) for i, v in enumerate(rows)], KIND)


def test_codes_equal_full_rounds(spark):
    rows = vectors(16)
    extra = [[1.0] * 8, [], [1e9] * 16]
    codes, books = vector_codes.compressed(frame(spark, rows + extra + odd(16)), parts=4, entries=6, rounds=5, scale=64)
    v = np.floor(np.array(rows) * 64).astype(np.int64).reshape(len(rows), 4, 4)
    wanted = v[:6].transpose(1, 0, 2).copy()
    for k in range(6):
        far = np.square(v[:, :, None] - wanted[None]).sum(axis=3)
        near = far.argmin(axis=2)
        for p in range(4) if k < 5 else []:
            for e in range(6):
                if (near[:, p] == e).any():
                    wanted[p, e] = v[near[:, p] == e, p].sum(axis=0) // (near[:, p] == e).sum()
    got = {r.vec_id: (r.codes, r.error) for r in codes.collect()}
    assert got == {i: (near[i].tolist(), int(far[i].min(axis=1).sum())) for i in range(len(rows))} | \
        {len(rows) + i: (None, None) for i in range(3)}
    assert (books == wanted).all()


def test_codes_of_few_or_no_vectors(spark):
    codes, books = vector_codes.compressed(frame(spark, vectors(16)[:2]), parts=4, entries=6, rounds=2)
    assert [r.error for r in codes.collect()] == [0, 0] and books.shape == (4, 2, 4)
    codes, books = vector_codes.compressed(frame(spark, odd(16)), parts=4)
    assert codes.collect() == [] and books.size == 0


def test_active_entries_keep_lower_numbers_on_ties():
    parts, entries = np.array([[0], [10]]), np.array([[5], [-5], [5], [15]])
    codes, far = vector_codes.reassigned(parts, entries, np.array([True, False, True, False]), np.array([1, 3]), np.array([25, 25]))
    assert codes.tolist() == [0, 0] and far.tolist() == [25, 25]


def test_clusters_equal_full_rounds(spark):
    rows = vectors(10)
    got = centroids.clustered(frame(spark, rows + [[1.0] * 9, [], [1e9] * 10] + odd(10)), clusters=7, rounds=4, size=10, scale=32).collect()
    v = np.floor(np.array(rows) * 32).astype(np.int64)
    picked = sorted(range(len(v)), key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:7]
    wanted = v[picked].copy()
    for k in range(5):
        far = np.square(v[:, None] - wanted[None]).sum(axis=2)
        near = far.argmin(axis=1)
        for c in range(7) if k < 4 else []:
            if (near == c).any():
                wanted[c] = v[near == c].sum(axis=0) // (near == c).sum()
    least = far.min(axis=1)
    assert {r.vec_id: tuple(r)[1:] for r in got} == {
        i: (int(near[i]), int(least[i]), int(least[near == near[i]].sum()), int(least.sum()), wanted[near[i]].tolist()) for i in range(len(v))}
    assert centroids.clustered(frame(spark, odd(10)), size=10).collect() == []
    assert len(centroids.clustered(frame(spark, rows[:3]), clusters=7, size=10).collect()) == 3
