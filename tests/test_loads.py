"""Loading deliveries of the log: order, repeats, late rows and a stop halfway change nothing."""

from __future__ import annotations

import datetime as dt
import math
import random
import re

from pyspark.sql import functions as F

from odocheck.plans import loads
from odocheck.sources import schemas


def made_up_log(seed: int):
    rng = random.Random(seed)
    start = dt.datetime(2025, 3, 1)
    rows = []
    for _ in range(400):
        created = rng.choice([None, dt.datetime(1970, 1, 1)]) if rng.random() < 0.1 \
            else start + dt.timedelta(hours=rng.randrange(100))
        rows.append((rng.choice([1, 2, 3, None]), rng.choice(["Driving", "driving", None, "-"]), created,
                     rng.choice([0.0, -0.0, None, float("nan"), 5.0]), 1.0, rng.choice([None, start])))
    return rows


def key(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v + 0.0 if isinstance(v, float) else v for v in row)


def contents(spark, out):
    loaded = [key(tuple(r)) for r in loads.read_loaded(spark, f"{out}/log").collect()]
    aside = [key(tuple(r)) for r in loads.read_quarantine(spark, f"{out}/aside").collect()]
    return sorted(loaded, key=repr), sorted(aside, key=repr)


def load(spark, out, *deliveries):
    for rows in deliveries:
        loads.load_delivery(spark.createDataFrame(rows, schemas.HISTORY), f"{out}/log", f"{out}/aside")


def test_any_deliveries_give_the_same_table(spark, scratch):
    rows = made_up_log(3)
    a, b, c = rows[:200], rows[150:300], rows[300:]
    load(spark, f"{scratch}/1", rows)
    load(spark, f"{scratch}/2", c, a, b, a)
    distinct = {key(r) for r in rows}
    loaded = sorted(((r[2].date(), *r) for r in distinct if r[0] is not None and r[2] is not None), key=repr)
    reasons = {(True, True): "no driver, no event time", (True, False): "no driver", (False, True): "no event time"}
    aside = sorted(((*r, reasons[r[0] is None, r[2] is None]) for r in distinct if r[0] is None or r[2] is None), key=repr)
    assert contents(spark, f"{scratch}/1") == contents(spark, f"{scratch}/2") == (loaded, aside)


def test_a_repeated_delivery_writes_no_rows_and_a_lost_part_comes_back(spark, scratch):
    import glob
    import os
    rows = [r for r in made_up_log(4) if r[2]]
    load(spark, scratch, rows)
    before = contents(spark, scratch)
    day = sorted(glob.glob(f"{scratch}/log/log_day=*"))[-1]
    load(spark, scratch, rows)
    assert contents(spark, scratch) == before
    for part in glob.glob(f"{day}/*.parquet"):  # as if stopped before this day's files were in place
        os.remove(part)
    load(spark, scratch, rows)
    assert contents(spark, scratch) == before


def test_no_rows_give_an_empty_table(spark, scratch):
    load(spark, scratch, [])
    assert contents(spark, scratch) == ([], [])
    assert loads.read_loaded(spark, f"{scratch}/log").columns == loads.LOADED.fieldNames()


def test_only_the_days_of_a_delivery_are_read(spark, scratch):
    load(spark, scratch, made_up_log(5))
    one_day = loads.read_loaded(spark, f"{scratch}/log").where(F.col("log_day").isin([dt.date(2025, 3, 2)]))
    assert re.search(r"PartitionFilters: \[[^]]*log_day", one_day._jdf.queryExecution().toString())
