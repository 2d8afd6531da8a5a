"""Distributed row numbering against a brute-force numbering."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from odocheck.operators import presentation


def test_number_rows_matches_sorted_positions(spark):
    rng = random.Random(7)
    keys = {(rng.randrange(-10**12, 10**12), rng.choice(["a", "B", "-", "é", "a "])) for _ in range(3000)}
    rows = list(keys)
    df = spark.createDataFrame(rows, "user_id long, event_type string").repartition(13)
    got = presentation.number_rows(df, ["user_id", "event_type"], num_partitions=17).collect()
    expected = {k: i for i, k in enumerate(sorted(rows, key=lambda k: (k[0], k[1].encode("utf-8"))))}
    assert len(got) == len(rows)
    assert all(r.row_no == expected[(r.user_id, r.event_type)] for r in got)


def test_number_rows_restarts_per_group(spark):
    rows = [(g, u) for g in range(5) for u in range(g * 37)]
    df = spark.createDataFrame(rows, "g int, u long")
    got = presentation.number_rows(df, ["u"], group_cols=["g"], num_partitions=6).collect()
    assert sorted((r.g, r.u, r.row_no) for r in got) == sorted((g, u, u) for g, u in rows)


def test_empty_row_only_when_empty(spark):
    from odocheck.sources import schemas
    line = (7, "a@x", "Acme", "A", "B", 2, 1, "50.0%", 0, "0.0%", "Driving", "1", "50.0%")
    schema = "user_id long, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in schemas.REPORT.fields if f.name != "row_no")
    body = spark.createDataFrame([line], schema)
    full = presentation.with_empty_row(presentation.number_rows(body, ["user_id", "event_type"])).collect()
    assert [(r.row_no, r.email) for r in full] == [(0, "a@x")]
    none = presentation.with_empty_row(
        presentation.number_rows(body.where(F.lit(False)), ["user_id", "event_type"])).collect()
    assert [(r.row_no, r.email, r.logs, r.type_count) for r in none] == [(0, "-", 0, "0")]


def test_number_rows_with_adaptive_partition_sizes(spark):
    rng = random.Random(3)
    rows = list({(rng.randrange(0, 10**9), rng.choice(["x", "y", "z"])) for _ in range(5000)})
    df = spark.createDataFrame(rows, "user_id long, event_type string").repartition(9)
    # Small advisory sizes make adaptive execution merge the 64 ranges into several.
    settings = {"spark.sql.shuffle.partitions": "64",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
                "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    previous = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        numbered = presentation.number_rows(df, ["user_id", "event_type"])
        got = numbered.collect()
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)
    expected = {k: i for i, k in enumerate(sorted(rows))}
    assert sorted(r.row_no for r in got) == list(range(len(rows)))
    assert all(r.row_no == expected[(r.user_id, r.event_type)] for r in got)


def test_null_group_is_numbered_like_any_other(spark):
    rows = [(None, u) for u in range(30)] + [(5, u) for u in range(10)]
    df = spark.createDataFrame(rows, "g long, u long")
    for few in (True, False):
        got = presentation.number_rows(df, ["u"], group_cols=["g"], num_partitions=4, few_groups=few)
        assert sorted((r.g is None, r.u, r.row_no) for r in got.collect()) == \
            sorted((g is None, u, u) for g, u in rows)
