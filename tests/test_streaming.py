"""Streaming jobs: final results equal the batch results, across a stop and restart."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from odocheck import jobs
from odocheck.operators import dimensions, flags, metrics
from odocheck.plans import reports
from odocheck.sources import schemas
from odocheck.streaming import alerts, common, daily_report, tables, totals, watermark
from tests import fixtures

# A second delivery: a repeated row, a late row for an old day and a new day.
LATER = [
    (1, "Driving", "2024-03-09 08:00:00", -5.0, 110.0),
    (2, "OnDuty", "2024-03-04 11:00:00", -3.0, 282.0),
    (9, None, "2024-03-12 09:00:00", 0.0, 7.0),
    (None, "Driving", "2024-03-12 10:00:00", -1.0, 1.0),
    (5, "Driving", None, -2.0, 3.0),
]


def ordered(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def deliver(spark, landing, rows):
    spark.createDataFrame(fixtures.history_rows(rows), schemas.HISTORY) \
        .coalesce(1).write.mode("append").parquet(landing)


def all_rows(spark, *batches):
    rows = [r for b in batches for r in fixtures.history_rows(b)]
    return spark.createDataFrame(rows, schemas.HISTORY)


def test_alerts_survive_restart(spark, scratch):
    _, users, accounts = fixtures.tables(spark)
    landing, out, ck = f"{scratch}/in", f"{scratch}/alerts", f"{scratch}/ck"
    deliver(spark, landing, fixtures.HISTORY)
    first = alerts.run_exception_alerts(spark, common.read_history_stream(spark, landing, 1),
                                        users, accounts, out, ck).count()
    deliver(spark, landing, LATER)
    final = alerts.run_exception_alerts(spark, common.read_history_stream(spark, landing, 1),
                                        users, accounts, out, ck)
    expected = flags.filter_exception_rows(flags.flag_exceptions(all_rows(spark, fixtures.HISTORY, LATER)))
    assert first < final.count() == expected.count()
    key = ["user_id", "event_type", "create_date", "physical_odometer_km", "upload_date"]
    assert ordered(final.select(*key).collect()) == ordered(expected.select(*key).collect())


def test_user_day_totals_survive_restart(spark, scratch):
    landing, table, ck = f"{scratch}/in", f"{scratch}/totals", f"{scratch}/ck"
    deliver(spark, landing, fixtures.HISTORY)
    totals.run_user_day_totals(spark, common.read_history_stream(spark, landing, 1), table, ck).collect()
    deliver(spark, landing, LATER)
    got = totals.run_user_day_totals(spark, common.read_history_stream(spark, landing, 1), table, ck)
    expected = metrics.user_daily_totals(flags.flag_exceptions(all_rows(spark, fixtures.HISTORY, LATER)))
    assert ordered(got.collect()) == ordered(expected.select(*totals.TOTALS_COLUMNS).collect())


def test_daily_reports_survive_restart(spark, scratch):
    _, users, accounts = fixtures.tables(spark)
    landing, table, ck = f"{scratch}/in", f"{scratch}/counts", f"{scratch}/ck"
    deliver(spark, landing, fixtures.HISTORY)
    daily_report.run_daily_reports(spark, common.read_history_stream(spark, landing, 1),
                                   users, accounts, table, ck).collect()
    deliver(spark, landing, LATER)
    got = daily_report.run_daily_reports(spark, common.read_history_stream(spark, landing, 1),
                                         users, accounts, table, ck).collect()
    history = all_rows(spark, fixtures.HISTORY, LATER)
    days = sorted({r.log_day for r in got})
    for day in days:
        batch = reports.daily_report(history, users, accounts, day + dt.timedelta(days=1))
        expected = ordered(tuple(r)[1:] for r in batch.collect())
        assert ordered(tuple(r)[2:] for r in got if r.log_day == day) == expected, day


def test_watermark_drops_logs_later_than_the_limit(spark, scratch):
    landing, out, ck = f"{scratch}/in", f"{scratch}/days", f"{scratch}/ck"
    early = [(1, "Driving", f"2024-03-0{d} 12:00:00", 0.0, 1.0) for d in (1, 2, 3)]
    deliver(spark, landing, early)
    watermark.run_watermarked_day_counts(spark, common.read_history_stream(spark, landing, 1),
                                         out, ck, lateness="1 hour").collect()
    late = [(1, "Driving", "2024-03-01 13:00:00", 0.0, 1.0), (1, "Driving", "2024-03-06 12:00:00", 5.0, 1.0)]
    deliver(spark, landing, late)
    got = {r.log_day: (r.logs, r.exceptions) for r in watermark.run_watermarked_day_counts(
        spark, common.read_history_stream(spark, landing, 1), out, ck, lateness="1 hour").collect()}
    assert got[dt.date(2024, 3, 1)] == (1, 1)   # the late log for a closed day was dropped
    assert dt.date(2024, 3, 6) not in got       # the newest day is still open
    assert set(got) >= {dt.date(2024, 3, 1), dt.date(2024, 3, 2)}


def test_watermark_keeps_logs_without_upload_time_and_sets_clocks_ahead_aside(spark, scratch):
    landing, out, ck = f"{scratch}/in", f"{scratch}/days", f"{scratch}/ck"
    at, noon = dt.datetime(2024, 3, 1, 13), dt.datetime(2024, 3, 1, 12)
    # Made-up logs: one without an upload time, two with clocks years ahead, one that closes the day.
    rows = [(1, "Driving", noon, 0.0, 1.0, None), (1, "Driving", dt.datetime(2131, 1, 1), 0.0, 1.0, at),
            (2, "Driving", dt.datetime(2131, 1, 1), 0.0, 1.0, None),
            (1, "Driving", dt.datetime(2024, 3, 9), 5.0, 1.0, dt.datetime(2024, 3, 9, 1))]
    for row in rows:
        spark.createDataFrame([row], schemas.HISTORY).coalesce(1).write.mode("append").parquet(landing)
    got = watermark.run_watermarked_day_counts(spark, common.read_history_stream(spark, landing, 1), out, ck)
    assert [tuple(r) for r in got.collect()] == [(dt.date(2024, 3, 1), 1, 1, 1 - 1)]
    assert sorted(r.user_id for r in spark.read.parquet(f"{out}-clock-ahead").collect()) == [1, 2]


def test_second_delivery_of_normal_logs_is_counted_once(spark, scratch):
    _, users, accounts = fixtures.tables(spark)
    landing, table, ck = f"{scratch}/in", f"{scratch}/counts", f"{scratch}/ck"
    early = [(1, "Driving", "2024-03-09 08:00:00", 5.0, 1.0), (2, "Driving", "2024-03-09 08:00:00", -5.0, 1.0)]
    late = [(1, "Driving", "2024-03-09 09:00:00", 6.0, 1.0), (2, "Driving", "2024-03-09 09:00:00", 6.0, 1.0),
            (None, "Driving", "2024-03-09 09:00:00", 6.0, 1.0)]
    for rows in (early, late, late):
        deliver(spark, landing, rows)
        got = daily_report.run_daily_reports(spark, common.read_history_stream(spark, landing, 1), users, accounts, table, ck).collect()
    batch = reports.daily_report(all_rows(spark, early, late, late), users, accounts, "2024-03-10").collect()
    assert ordered(tuple(r)[2:] for r in got) == ordered(tuple(r)[1:] for r in batch)


def test_a_stop_while_overwriting_loses_nothing(spark, scratch):
    import shutil
    table = f"{scratch}/totals"

    def merge(logs, batch_id):
        batch = spark.createDataFrame([(u, dt.date(2024, 3, 1), n, 0, 0) for u, n in logs], totals.TOTALS_SCHEMA)
        tables.upsert_partitions(batch, table, ["user_id", "log_day"], "log_day", batch_id, f"{scratch}/ck")

    merge([(u, 1) for u in range(20)], 0)
    merge([(3, 2)], 1)
    merge([], 2)
    bucket = spark.range(1).select(tables.user_bucket(F.lit(3).cast("long"))).first()[0]
    shutil.rmtree(f"{table}/log_day=2024-03-01/user_bucket={bucket}")  # as if stopped after the delete and before the write
    merge([(3, 2)], 1)
    merge([(4, 5)], 3)
    got = {r.user_id: r.logs for r in tables.read_table(spark, table, totals.TOTALS_SCHEMA).collect()}
    assert got == {u: {3: 2, 4: 5}.get(u, 1) for u in range(20)}


def test_a_stream_without_its_checkpoint_counts_all_logs_anew(spark, scratch):
    landing, table = f"{scratch}/in", f"{scratch}/totals"
    deliver(spark, landing, fixtures.HISTORY)
    totals.run_user_day_totals(spark, common.read_history_stream(spark, landing), table, f"{scratch}/first").collect()
    deliver(spark, landing, LATER)
    got = totals.run_user_day_totals(spark, common.read_history_stream(spark, landing), table, f"{scratch}/second")
    expected = metrics.user_daily_totals(flags.flag_exceptions(all_rows(spark, fixtures.HISTORY, LATER)))
    assert ordered(got.collect()) == ordered(expected.select(*totals.TOTALS_COLUMNS).collect())


def test_jobs_return_empty_results_before_any_input(spark, scratch):
    import os
    _, users, accounts = fixtures.tables(spark)
    landing = f"{scratch}/in"
    os.makedirs(landing)

    def stream():
        return common.read_history_stream(spark, landing, 1)

    results = [
        alerts.run_exception_alerts(spark, stream(), users, accounts, f"{scratch}/a", f"{scratch}/ca"),
        totals.run_user_day_totals(spark, stream(), f"{scratch}/t", f"{scratch}/ct"),
        daily_report.run_daily_reports(spark, stream(), users, accounts, f"{scratch}/d", f"{scratch}/cd"),
        watermark.run_watermarked_day_counts(spark, stream(), f"{scratch}/w", f"{scratch}/cw"),
    ]
    assert [r.count() for r in results] == [0, 0, 0, 0]
    assert results[1].columns == totals.TOTALS_COLUMNS
    assert results[2].columns[:2] == ["log_day", "user_id"]


def test_late_batch_rewrites_only_touched_buckets(spark, scratch):
    import glob
    import os
    landing, table, ck = f"{scratch}/in", f"{scratch}/totals", f"{scratch}/ck"
    # Made-up logs: many drivers on one day, then one late log of one driver.
    deliver(spark, landing, [(u, "Driving", "2024-03-01 10:00:00", 1.0, 1.0) for u in range(1, 200)])
    totals.run_user_day_totals(spark, common.read_history_stream(spark, landing, 1), table, ck).collect()
    before = {p: os.listdir(p) for p in glob.glob(f"{table}/log_day=2024-03-01/user_bucket=*")}
    deliver(spark, landing, [(7, "Driving", "2024-03-01 11:00:00", -1.0, 1.0)])
    got = totals.run_user_day_totals(spark, common.read_history_stream(spark, landing, 1), table, ck)
    after = {p: os.listdir(p) for p in glob.glob(f"{table}/log_day=2024-03-01/user_bucket=*")}
    changed = [p for p in before if sorted(before[p]) != sorted(after[p])]
    assert len(before) > 1 and len(changed) == 1
    seven = [r for r in got.collect() if r.user_id == 7][0]
    assert (seven.logs, seven.exceptions, seven.below_zero) == (2, 1, 1)
    assert got.count() == 199


def backlog(spark, scratch):
    """The folder of the three tables, the log in four files."""
    for name, table in zip(("driver_history", "vt_user", "accounts"), fixtures.tables(spark)):
        table.repartition(4 if name == "driver_history" else 1).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def batches_with_files(checkpoint):
    return len([name for name in os.listdir(f"{checkpoint}/sources/0") if not name.startswith(".")])


def test_day_counts_take_a_backlog_of_small_files_at_once(spark, scratch):
    jobs.streaming_watermarked_day_counts(spark, backlog(spark, scratch), f"{scratch}/out").collect()
    assert batches_with_files(f"{scratch}/out/_checkpoint") == 1


def test_daily_reports_take_a_backlog_of_small_files_at_once(spark, scratch):
    jobs.streaming_daily_report(spark, backlog(spark, scratch), f"{scratch}/out").collect()
    assert batches_with_files(f"{scratch}/out/_checkpoint") == 1


def test_user_day_totals_take_a_backlog_of_small_files_at_once(spark, scratch):
    jobs.streaming_user_day_totals(spark, backlog(spark, scratch), f"{scratch}/out").collect()
    assert batches_with_files(f"{scratch}/out/_checkpoint") == 1


def test_alerts_take_a_backlog_of_small_files_at_once(spark, scratch):
    jobs.streaming_exception_alerts(spark, backlog(spark, scratch), f"{scratch}/out").collect()
    assert batches_with_files(f"{scratch}/out/_checkpoint") == 1


def test_daily_reports_take_a_backlog_of_any_size_at_once(spark, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "STREAM_BATCH_BYTES", 1)
    jobs.streaming_daily_report(spark, backlog(spark, scratch), f"{scratch}/out").collect()
    assert batches_with_files(f"{scratch}/out/_checkpoint") == 1


def test_user_day_totals_take_a_backlog_of_any_size_at_once(spark, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "STREAM_BATCH_BYTES", 1)
    jobs.streaming_user_day_totals(spark, backlog(spark, scratch), f"{scratch}/out").collect()
    assert batches_with_files(f"{scratch}/out/_checkpoint") == 1


def test_alerts_read_each_log_once(spark, scratch, monkeypatch):
    runs = []
    monkeypatch.setattr(alerts, "run_available", lambda *args: runs.append(common.run_available(*args)))
    jobs.streaming_exception_alerts(spark, backlog(spark, scratch), f"{scratch}/out").collect()
    assert sum(p.numInputRows for p in runs[0].recentProgress) == len(fixtures.HISTORY)


def test_alerts_join_each_driver_once(spark):
    history, users, accounts = fixtures.tables(spark)
    joined = alerts.with_details(alerts.exceptions_of(history), dimensions.user_directory(users, accounts))
    assert "Generate" not in joined._jdf.queryExecution().optimizedPlan().toString()
