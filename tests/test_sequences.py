"""Odometer regressions against a brute-force walk over each driver's readings."""

from __future__ import annotations

import datetime as dt
import math
import random

from odocheck.plans import sequences
from odocheck.sources import schemas


def brute_force(rows):
    usable = [r for r in rows if r[0] is not None and r[2] is not None and r[3] is not None
              and not math.isnan(r[3]) and r[3] > 0]
    far = dt.datetime(9999, 12, 31)
    out = []
    for user in {r[0] for r in usable}:
        seq = sorted((r for r in usable if r[0] == user), key=lambda r: (r[2], r[5] or far, r[3]))
        for prev, cur in zip(seq, seq[1:]):
            if cur[3] < prev[3]:
                out.append((user, cur[1] if cur[1] is not None else "-", cur[2], cur[3], prev[3], prev[2],
                            prev[3] - cur[3]))
    return sorted(out, key=repr)


def test_regressions_match_brute_force(spark):
    # Made-up readings: one busy device across many hours, quiet drivers, odd values.
    rng = random.Random(11)
    start = dt.datetime(2025, 3, 1)
    rows = []
    for i in range(1500):
        user = 1 if rng.random() < 0.5 else rng.choice([2, 3, 4, None])
        created = None if rng.random() < 0.02 else start + dt.timedelta(minutes=rng.randrange(0, 60 * 72))
        reading = rng.choice([None, float("nan"), 0.0, -1.0, 1e7]) if rng.random() < 0.1 \
            else 1000.0 + rng.randrange(0, 500) / 10
        upload = None if created is None or rng.random() < 0.05 else created + dt.timedelta(seconds=30)
        rows.append((user, rng.choice(["Driving", None, "OnDuty"]), created, reading, 5.0, upload))
    rows += rows[:30]
    df = spark.createDataFrame(rows, schemas.HISTORY)
    got = sorted((tuple(r) for r in sequences.odometer_regressions(df).collect()), key=repr)
    assert got == brute_force(rows)
    assert any(r[2].hour != (r[5].hour if r[5] else None) for r in got)  # drops across hour borders


def episodes_by_hand(rows):
    moments = {}
    for user, kind, at, km, *_ in rows:
        if user is not None and at is not None:
            bad = km is not None and km <= 0 and kind not in ("DiagSyncClear", "DiagMissingClear", "MalSyncClear")
            exceptions, works = moments.get((user, at), (0, False))
            moments[user, at] = exceptions + bad, works or (km is not None and km > 0)
    out, open_one = [], {}
    for (user, at), (exceptions, works) in sorted(moments.items()):
        if exceptions:
            first, _, n = open_one.get(user, (at, at, 0))
            open_one[user] = first, at, n + exceptions
        elif works and user in open_one:
            first, last, n = open_one.pop(user)
            out.append((user, first, last, at, n))
    return sorted(out + [(u, a, b, None, n) for u, (a, b, n) in open_one.items()], key=repr)


def test_fault_episodes_match_a_walk_over_each_driver(spark):
    # Made-up readings: many within one minute, tied and repeated logs, moments that say nothing.
    rng = random.Random(12)
    start = dt.datetime(2025, 3, 1)
    rows = []
    for _ in range(2500):
        user = 1 if rng.random() < 0.5 else rng.choice([2, 3, 4, None])
        at = None if rng.random() < 0.02 else start + dt.timedelta(seconds=rng.choice([20, 3600]) * rng.randrange(300))
        km = rng.choice([None, float("nan"), 0.0, -0.0, -1.0, -1.0, 7.5, 8.5])
        rows.append((user, rng.choice(["Driving", None, "MalSyncClear", "Driving"]), at, km, 5.0, at))
    rows += rows[:50]
    got = sorted((tuple(r) for r in sequences.odometer_fault_episodes(spark.createDataFrame(rows, schemas.HISTORY)).collect()), key=repr)
    assert got == episodes_by_hand(rows) and len(got) > 100
    assert any(r[3] is None for r in got)


def test_sent_and_final_figures_of_daily_reports(spark):
    from odocheck.plans import corrections
    from tests import fixtures
    noon, sent = dt.datetime(2025, 3, 4, 12), dt.datetime(2025, 3, 5, 6)
    after = sent + dt.timedelta(microseconds=1)
    # Made-up logs: one held just in time, one a microsecond late, one without upload time, drivers in one version only.
    rows = [(1, "Driving", noon, -1.0, 1.0, sent), (1, "Driving", noon, 0.0, 1.0, after), (1, "OnDuty", noon, 5.0, 1.0, None),
            (2, "Driving", noon, 5.0, 1.0, sent), (7, "Driving", noon, -3.0, 1.0, after), (None, "Driving", noon, -3.0, 1.0, after)]
    _, users, accounts = fixtures.tables(spark)
    got = corrections.daily_report_corrections(spark.createDataFrame(rows, schemas.HISTORY), users, accounts, "2025-03-05", "2025-03-05")
    day = dt.date(2025, 3, 5)
    assert sorted(tuple(r) for r in got.collect()) == [
        (day, 1, "ann@example.com", "Acme Freight", 1, 1, 1, "100.0%", 3, 2, 1, "66.7%"),
        (day, 7, None, None, 0, 0, 0, "-", 1, 1, 1, "100.0%")]
