"""Duty hours and driverless logs against brute force on small made-up logs."""

from __future__ import annotations

import datetime as dt
import random

from odocheck.plans import assignment, duty
from odocheck.sources import schemas

START = dt.datetime(2025, 3, 8)
STATUS = {"Driving": 0, "OnDuty": 1, "YardMove": 1, "OffDuty": 2, "PersonalUse": 2, "Sleeper": 3}
US = dt.timedelta(microseconds=1)


def hours_by_hand(rows, end):
    held = {}
    for user, kind, at, _, _, uploaded in rows:
        if user is not None and at is not None and START <= at < end and kind in STATUS:
            held[user, at] = max(held.get((user, at), (dt.datetime.min, "")), (uploaded or dt.datetime.min, kind))
    out = {}
    for user in {u for u, _ in held}:
        times = sorted(at for u, at in held if u == user)
        for at, until in zip(times, times[1:] + [end]):
            status = STATUS[held[user, at][1]]
            while at < until:
                midnight = dt.datetime.combine(at.date() + dt.timedelta(days=1), dt.time())
                stop = min(midnight, until)
                out.setdefault((user, at.date()), [0, 0, 0, 0])[status] += (stop - at) // US
                at = stop
    return sorted((u, day, *[n / 3_600_000_000 for n in micros]) for (u, day), micros in out.items())


def test_duty_hours_match_a_walk_over_each_driver(spark):
    rng = random.Random(21)
    end = START + dt.timedelta(days=4)
    rows = []
    for _ in range(1500):
        user = 1 if rng.random() < 0.6 else rng.choice([2, 3, None])
        at = START + dt.timedelta(seconds=rng.randrange(-3600, 86_400 * 4 + 3600) // 20 * 20, microseconds=rng.choice([0, 0, 1, 999_999]))
        uploaded = rng.choice([None, at, at + dt.timedelta(days=1)])
        rows.append((user, rng.choice([*STATUS, None, "driving", "Login"]), rng.choice([at, at, at, None]), 1.0, 1.0, uploaded))
    # One driver with a single log just before midnight, and one whose tied logs differ in upload time and type.
    last_moment = START + dt.timedelta(days=1) - US
    rows += [(8, "Sleeper", last_moment, 1.0, 1.0, None), (9, "Driving", START, 1.0, 1.0, None),
             (9, "OffDuty", START, 1.0, 1.0, START), (9, "OnDuty", START, 1.0, 1.0, START)]
    rows += rows[:200]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Chicago")  # clocks there change on 2025-03-09
        got = duty.duty_hours(spark.createDataFrame(rows, schemas.HISTORY), "2025-03-08", "2025-03-11").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert sorted(tuple(r) for r in got) == hours_by_hand(rows, end)
    firsts = {}
    for user, day, *_ in sorted(got):
        firsts.setdefault(user, day)
    assert all(abs(sum(r[2:]) - 24) < 1e-9 for r in got if r[1] > firsts[r[0]])
    assert [tuple(r) for r in got if r[0] == 8 and r[1].day == 8] == [(8, START.date(), 0, 0, 0, 1 / 3_600_000_000)]
    assert (9, START.date(), 0, 24, 0, 0) in [tuple(r) for r in got]


def matches_by_hand(rows, end):
    def usable(at, km):
        return at is not None and START <= at < end and km is not None and 0 < km < float("inf")
    drivers = {}
    for user, _, at, _, km, _ in rows:
        if user is not None and usable(at, km):
            drivers.setdefault(user, []).append((at, km))
    out = []
    for user, kind, at, _, km, uploaded in rows:
        if user is not None:
            continue
        found = []
        for driver, logs in drivers.items() if usable(at, km) else []:
            before, after = [log for log in logs if log[0] <= at], [log for log in logs if log[0] >= at]
            if before and after:
                t1, t2 = max(before)[0], min(after)[0]
                low, high = min(k for t, k in before if t == t1), max(k for t, k in after if t == t2)
                if low <= km <= high:
                    expected = km if t1 == t2 else low + (high - low) * ((at - t1) / (t2 - t1))
                    found.append((abs(expected - km), driver, expected))
        _, likely, expected = min(found, default=(None, None, None))
        out.append((kind, at, str(km), uploaded, likely, expected and round(expected, 6), len(found)))
    return sorted(out, key=repr)


def test_driverless_logs_match_a_comparison_with_every_driver(spark):
    rng = random.Random(22)
    end = START + dt.timedelta(days=4)
    odd = [None, float("nan"), float("inf"), 0.0, -5.0, 1e300]
    rows = []
    for user in range(1, 13):
        km = rng.choice([50.0, 60.0, 900.0])
        for _ in range(400 if user == 1 else 25):
            at = START + dt.timedelta(minutes=rng.randrange(-60, 4 * 1440 + 60))
            driven = km + (at - START).total_seconds() / 3600 * rng.choice([5, 5, 5, 6])
            rows.append((user, "Driving", at, 1.0, rng.choice(odd) if rng.random() < 0.05 else driven, at))
    for _ in range(400):
        at = START + dt.timedelta(minutes=rng.randrange(-60, 4 * 1440 + 60))
        km = rng.choice(odd) if rng.random() < 0.1 else rng.uniform(40, 1500)
        rows.append((None, rng.choice(["Login", None]), rng.choice([at, at, at, None]), 1.0, km, None))
    own = [r for r in rows if r[0] and r[4]][:40]
    rows += [(None, "Login", at, 1.0, km, None) for _, _, at, _, km, _ in own]  # exactly at a driver's log
    rows += rows[-60:]
    got = assignment.driverless_log_matches(spark.createDataFrame(rows, schemas.HISTORY), "2025-03-08", "2025-03-11").collect()
    got = sorted(((kind, at, str(km), up, user, expected and round(expected, 6), n) for kind, at, km, up, user, expected, n in got), key=repr)
    assert got == matches_by_hand(rows, end)
    assert max(r[-1] for r in got) > 2 and sum(r[-1] == 0 for r in got) > 20


def test_shifts_of_one_driver(spark):
    def at(day, hour, minute=0):
        return START + dt.timedelta(days=day, hours=hour, minutes=minute)
    # Made-up days: 12 hours driven; a rest a minute too short joins two spells; driving after the 14th hour.
    logs = [(1, "Driving", at(0, 0)), (1, "Sleeper", at(0, 12)), (1, "OffDuty", at(0, 15)), (1, "OnDuty", at(0, 22)),
            (1, "Driving", at(0, 23)), (1, "OffDuty", at(1, 1)), (1, "Driving", at(1, 10, 59)), (1, "Sleeper", at(1, 13)),
            (2, "OffDuty", at(0, 3)), (3, "YardMove", at(3, 20))]
    rows = [(user, kind, when, 1.0, 1.0, when) for user, kind, when in logs] * 2
    got = duty.driver_shifts(spark.createDataFrame(rows, schemas.HISTORY), "2025-03-08", "2025-03-11").collect()
    late = 61 / 60
    assert sorted((*r[:3], *[round(h, 9) for h in r[3:6]], r[6]) for r in got) == [
        (1, at(0, 0), at(0, 12), 12, 0, 0, True),
        (1, at(0, 22), at(1, 13), round(3 + late, 9), 1, 1, True),
        (3, at(3, 20), at(4, 0), 0, 4, 0, False)]
