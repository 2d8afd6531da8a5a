"""Invariants of the report and of the approximate summaries, on the test tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from odocheck import jobs
from odocheck.functions import dates
from odocheck.operators import dimensions, flags, metrics, windows
from odocheck.plans import reports, summaries
from odocheck.sources import readers


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return readers.read_tables(spark, f"{data_root}/odd")


def test_counts_are_nested_and_types_sum_to_exceptions(spark, tables):
    history, _, _ = tables
    flagged = flags.flag_exceptions(windows.filter_trailing_window(history, jobs.RUN_DATE))
    totals = {r.user_id: r for r in metrics.user_totals(flagged).collect()}
    assert all(r.below_zero <= r.exceptions <= r.logs for r in totals.values())
    by_type = metrics.exceptions_by_type(flagged).groupBy("user_id").agg(F.sum("exceptions").alias("s"))
    assert all(totals[r.user_id].exceptions == r.s for r in by_type.collect())


def test_report_keys_are_unique_and_numbered_densely(spark, tables):
    history, users, accounts = tables
    first, last = dates.trailing_range(jobs.RUN_DATE)
    body = reports.report_body(windows.filter_days(history, first, last), users, accounts)
    keys = [(r.user_id, r.event_type) for r in body.select("user_id", "event_type").collect()]
    assert len(keys) == len(set(keys))
    report = reports.trailing_report(history, users, accounts, jobs.RUN_DATE)
    assert sorted(r.row_no for r in report.collect()) == list(range(len(keys)))


def test_report_does_not_depend_on_partitioning(spark, tables):
    history, users, accounts = tables
    base = sorted(reports.trailing_report(history, users, accounts, jobs.RUN_DATE).collect(), key=repr)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        again = reports.trailing_report(history.repartition(7), users.repartition(2), accounts,
                                        jobs.RUN_DATE)
        assert sorted(again.collect(), key=repr) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def test_range_report_equals_trailing_and_daily(spark, tables):
    history, users, accounts = tables
    t_first, t_last = dates.trailing_range(jobs.RUN_DATE)
    d_first, d_last = dates.previous_day_range(jobs.RUN_DATE)
    pairs = [(reports.exception_report(history, users, accounts, t_first, t_last),
              reports.trailing_report(history, users, accounts, jobs.RUN_DATE)),
             (reports.exception_report(history, users, accounts, d_first, d_last),
              reports.daily_report(history, users, accounts, jobs.RUN_DATE))]
    for a, b in pairs:
        assert sorted(a.collect(), key=repr) == sorted(b.collect(), key=repr)


def test_approx_distinct_drivers_within_five_percent(spark, tables):
    history, _, _ = tables
    exact = {r.log_day: r.exception_drivers for r in summaries.daily_exception_trend(history).collect()
             if r.exception_drivers > 0}
    est = {r.log_day: r.exception_drivers_est for r in
           summaries.approx_daily_exception_users(history).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_approx_quantiles_are_shares_of_near_rank(spark, tables):
    history, users, accounts = tables
    totals = metrics.user_totals(flags.flag_exceptions(
        windows.filter_trailing_window(history, jobs.RUN_DATE)))
    per_user = totals.join(dimensions.user_dimension(users, accounts).select("user_id", "account_id"),
                           "user_id", "left").collect()
    shares = {}
    for r in per_user:
        shares.setdefault(r.account_id, []).append(r.exceptions / r.logs)
    for r in summaries.approx_exception_rate_quantiles(history, users, accounts, jobs.RUN_DATE).collect():
        values = sorted(shares[r.account_id])
        assert r.drivers == len(values)
        slack = max(1, math.ceil(0.01 * len(values)))
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_results_do_not_depend_on_the_session_time_zone(spark, tables):
    history, users, accounts = tables
    previous = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            report = reports.report_as_of(history, users, accounts, jobs.RUN_DATE,
                                          "2025-03-20 06:00:00")
            results.append(sorted(report.collect(), key=repr))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert results[0] == results[1] == results[2]
