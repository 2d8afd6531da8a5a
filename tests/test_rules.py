"""Exception flags and percentage labels, case by case and exhaustively."""

from __future__ import annotations

from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from odocheck.functions import flags as rules
from odocheck.functions.labels import percent_label
from odocheck.operators import flags
from tests import fixtures

FLAG_CASES = [
    # reading, event_type, is_exception, is_below_zero
    (12.5, "Driving", 0, 0),
    (0.0, "Driving", 1, 0),
    (-0.0, "Driving", 1, 0),
    (-0.5, "Driving", 1, 1),
    (None, "Driving", 0, 0),
    (float("nan"), "Driving", 0, 0),
    (-0.5, "MalSyncClear", 0, 0),
    (-0.5, "DiagSyncClear", 0, 0),
    (0.0, "DiagMissingClear", 0, 0),
    (-0.5, "malsyncclear", 1, 1),       # the exemption is case-sensitive
    (-0.5, " DiagSyncClear", 1, 1),     # and compares the whole value
    (-0.5, "MalSyncClear||ack", 1, 1),  # an embedded separator is not cut off
    (-0.5, None, 1, 1),                 # a missing type becomes '-', not exempt
    (-1.0, "", 1, 1),
]


def test_flag_table(spark):
    schema = T.StructType([T.StructField("physical_odometer_km", T.DoubleType()),
                           T.StructField("event_type", T.StringType()),
                           T.StructField("odometer_km", T.DoubleType())])
    df = spark.createDataFrame([(r, e, 1.0) for r, e, _, _ in FLAG_CASES], schema)
    got = [(r.is_exception, r.is_below_zero) for r in flags.flag_exceptions(df).collect()]
    assert got == [(x, b) for _, _, x, b in FLAG_CASES]


FALLBACK_CASES = [
    # reading, event_type, odometer, is_exception, is_below_zero
    (None, "Driving", 0.0, 1, 1),
    (None, "MalSyncClear", -0.0, 1, 1),   # exempt types are judged too
    (float("nan"), "OnDuty", -3.0, 1, 1),
    (None, "Driving", 5.0, 0, 0),
    (None, "Driving", None, 0, 0),
    (None, "Driving", float("nan"), 0, 0),
    (-0.0, "Driving", -5.0, 1, 0),        # a present reading follows the usual rule
    (-2.0, "MalSyncClear", -5.0, 0, 0),
]


def test_fallback_flag_table(spark):
    schema = T.StructType([T.StructField("physical_odometer_km", T.DoubleType()),
                           T.StructField("event_type", T.StringType()),
                           T.StructField("odometer_km", T.DoubleType())])
    df = spark.createDataFrame([c[:3] for c in FALLBACK_CASES], schema)
    got = [(r.is_exception, r.is_below_zero)
           for r in flags.flag_exceptions(df, fallback=True).collect()]
    assert got == [(x, b) for *_, x, b in FALLBACK_CASES]


@pytest.mark.parametrize("n,d,label", [
    (0, 5, "0.0%"), (1, 3, "33.3%"), (2, 3, "66.7%"), (7, 100, "7.0%"), (1, 16, "6.3%"),
    (3, 80, "3.7%"), (5, 5, "100.0%"), (0, 0, "-"), (1, 8, "12.5%"), (1, 2000, "0.1%"),
    (1, 2001, "0.0%"), (123456789, 123456790, "100.0%"),
])
def test_percent_label_cases(spark, n, d, label):
    df = spark.createDataFrame([(n, d)], "n long, d long")
    assert df.select(percent_label(F.col("n"), F.col("d"))).first()[0] == label


def exact_label(n: int, d: int) -> str:
    if d == 0:
        return "-"
    tenths = int(1000 * Fraction(n / d) + Fraction(1, 2))
    return f"{tenths // 10}.{tenths % 10}%"


def test_percent_label_exhaustive(spark):
    pairs = spark.range(1, 1001).select(F.col("id").alias("d"), F.explode(F.expr("sequence(0, id)")).alias("n"))
    columns = pairs.select("n", "d", percent_label(F.col("n"), F.col("d")).alias("label")).toArrow().to_pydict()
    got = {(n, d): label for n, d, label in zip(*columns.values())}
    assert len(got) == sum(d + 1 for d in range(1, 1001))
    assert all(label == exact_label(n, d) for (n, d), label in got.items())


def test_exempt_list():
    assert rules.EXEMPT_EVENT_TYPES == ("DiagSyncClear", "DiagMissingClear", "MalSyncClear")


def test_percent_label_large_counts(spark):
    import random
    rng = random.Random(5)
    pairs = []
    for _ in range(3000):
        d = rng.randrange(1, 4 * 10**12)
        n = rng.choice([rng.randrange(0, d + 1), d, d - 1, 0, (d * rng.randrange(0, 1001)) // 1000])
        pairs.append((n, d))
    # Exact ties: n / d with a remainder of exactly half a tenth of a percent.
    pairs += [(k * 2 + 1, 2000) for k in range(0, 1000, 7)] + [(1, 16), (3, 80), (5, 400)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select("n", "d", percent_label(F.col("n"), F.col("d")).alias("label")).collect()
    assert all(r.label == exact_label(r.n, r.d) for r in got)


def test_percent_label_is_exact_on_counts_beyond_doubles(spark):
    from odocheck.functions.labels import percent_label
    pairs = [(10**13 * k + r, 8 * 10**13 + r) for k in range(1, 8) for r in (0, 1, 3)] + [(5, 0), (1, None)]
    rows = spark.createDataFrame(pairs, "n long, d long").select("n", "d", percent_label(F.col("n"), F.col("d")).alias("p")).collect()
    for n, d, label in rows:
        tenths = (2000 * n + d) // (2 * d) if d else None
        assert label == (f"{tenths // 10}.{tenths % 10}%" if d else "-")


def test_resent_logs_count_once_in_the_distinct_report(spark, scratch):
    from odocheck import jobs
    history, users, accounts = fixtures.tables(spark)
    zero = history.limit(1).withColumn("physical_odometer_km", F.lit(0.0)).withColumn("create_date", F.to_timestamp_ntz(F.lit("2024-03-09 01:02:03")))
    minus = zero.withColumn("physical_odometer_km", F.lit(-0.0))
    users.write.parquet(f"{scratch}/vt_user.parquet")
    accounts.write.parquet(f"{scratch}/accounts.parquet")
    base = history.unionByName(zero)
    for name, log in (("once", base), ("again", base.unionByName(base).unionByName(minus))):
        log.write.parquet(f"{scratch}/{name}/driver_history.parquet")
        users.write.parquet(f"{scratch}/{name}/vt_user.parquet")
        accounts.write.parquet(f"{scratch}/{name}/accounts.parquet")
    once, again = (sorted(jobs.exception_report_distinct_logs(spark, f"{scratch}/{n}", fixtures.RUN_DATE).collect()) for n in ("once", "again"))
    assert once == again


def test_zeros_of_either_sign_are_the_same_row(spark):
    from odocheck.operators import validation
    history, users, _ = fixtures.tables(spark)
    zero = history.limit(1).withColumn("physical_odometer_km", F.lit(0.0)).withColumn("create_date", F.to_timestamp_ntz(F.lit("2024-03-09 01:02:03")))
    both = zero.unionByName(zero.withColumn("physical_odometer_km", F.lit(-0.0)))
    assert [r.copies for r in validation.duplicate_log_rows(both).collect()] == [2]
