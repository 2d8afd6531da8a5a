"""Exact edges: day windows at microsecond precision and the late-log cut-offs."""

from __future__ import annotations

import datetime as dt

from odocheck.operators import windows
from odocheck.plans import summaries
from odocheck.sources import schemas


def log(created, uploaded, reading=5.0, event_type="Driving"):
    return (1, event_type, created, reading, reading, uploaded)


def test_previous_day_window_edges(spark):
    # Made-up logs around the edges of 2025-03-19.
    times = [dt.datetime(2025, 3, 18, 23, 59, 59, 999999), dt.datetime(2025, 3, 19),
             dt.datetime(2025, 3, 19, 23, 59, 59, 999999), dt.datetime(2025, 3, 20), None]
    df = spark.createDataFrame([log(t, t) for t in times], schemas.HISTORY)
    kept = sorted(r.create_date for r in windows.filter_previous_day(df, "2025-03-20").collect())
    assert kept == [times[1], times[2]]
    trailing = sorted(r.create_date for r in windows.filter_trailing_window(df, "2025-03-20").collect())
    assert trailing == times[:4]


def test_late_log_cutoffs_are_strict(spark):
    day = dt.datetime(2025, 3, 10, 12)
    daily_run = dt.datetime(2025, 3, 11, 6)
    last_run = dt.datetime(2025, 3, 18, 6)
    micro = dt.timedelta(microseconds=1)
    rows = [log(day, daily_run),                              # in time for the daily report
            log(day, daily_run + micro),                      # just missed it
            log(day, daily_run + micro, reading=-1.0),        # missed, and an exception
            log(day, daily_run + micro, reading=-1.0, event_type="MalSyncClear"),  # exempt
            log(day, last_run),                               # seen by the last trailing report
            log(day, last_run + micro),                       # seen by none
            log(day, None),                                   # no upload time: not counted
            log(None, daily_run)]                             # no event time: not counted
    df = spark.createDataFrame(rows, schemas.HISTORY)
    [r] = summaries.late_logs(df).collect()
    assert (r.log_day, r.logs, r.missed_daily, r.missed_all, r.missed_exceptions) == \
        (dt.date(2025, 3, 10), 6, 5, 1, 1)


def test_day_over_day_change(spark):
    # Made-up logs: driver 1 gets worse, driver 2 only logs on D-2, driver 3 only on D-3.
    rows = [(1, "Driving", dt.datetime(2025, 3, 18, 9), 5.0, 5.0, None),
            (1, "Driving", dt.datetime(2025, 3, 19, 9), 0.0, 5.0, None),
            (1, "OnDuty", dt.datetime(2025, 3, 19, 23, 59, 59, 999999), -2.0, 5.0, None),
            (2, "Driving", dt.datetime(2025, 3, 18, 0), -1.0, 5.0, None),
            (3, "Driving", dt.datetime(2025, 3, 17, 23, 59, 59), -1.0, 5.0, None),
            (None, "Driving", dt.datetime(2025, 3, 19, 9), -1.0, 5.0, None)]
    df = spark.createDataFrame(rows, schemas.HISTORY)
    got = {r.user_id: tuple(r)[1:] for r in summaries.exception_change_day_over_day(df, "2025-03-20").collect()}
    assert got == {1: (1, 0, 2, 2, 2), 2: (1, 1, 0, 0, -1)}
