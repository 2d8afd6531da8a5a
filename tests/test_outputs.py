"""Written outputs: snapshots read back unchanged, reruns replace, backfills per run date."""

from __future__ import annotations

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from odocheck.plans import backfill, bundle
from odocheck.sources import csv_files, schemas
from tests import fixtures

# Values that CSV writers commonly mangle; all made up for the test.
TRICKY_USERS = [
    (1, "  padded  ", "O'Neil", 'say "hi"', 10),
    (2, "", None, "a,b@example.com", None),
    (3, "multi\nline", "Ñoño", "ДРАЙВЕР", 9_000_000_000),
    (4, "\ttab", "全角", "", 20),
]


def test_snapshot_round_trip(spark, scratch):
    df = spark.createDataFrame(TRICKY_USERS, schemas.USERS)
    csv_files.write_csv(df, f"{scratch}/users")
    back = csv_files.read_csv(spark, f"{scratch}/users", schemas.USERS)
    assert sorted(back.collect()) == sorted(df.collect())


def test_history_snapshot_keeps_microseconds_nan_and_signed_zero(spark, scratch):
    rows = [(1, "Driving", dt.datetime(2025, 3, 1, 23, 59, 59, 999999), float("nan"), -0.0, None),
            (None, None, None, None, 0.0, dt.datetime(1970, 1, 1))]
    df = spark.createDataFrame(rows, schemas.HISTORY)
    csv_files.write_csv(df, f"{scratch}/history")
    back = csv_files.read_csv(spark, f"{scratch}/history", schemas.HISTORY).collect()
    first = [r for r in back if r.user_id == 1][0]
    assert first.create_date == rows[0][2]
    assert first.physical_odometer_km != first.physical_odometer_km
    assert str(first.odometer_km) == "-0.0"
    assert [r for r in back if r.user_id is None][0].event_type is None


def test_nightly_run_writes_five_outputs_and_reruns(spark, scratch):
    tables = fixtures.tables(spark)
    result = bundle.nightly_run(*tables, fixtures.RUN_DATE, scratch)
    first = sorted(result.collect())
    assert {r.report for r in first} == {"trailing", "daily"}
    paths = list(bundle.snapshot_paths(scratch).values()) + list(
        bundle.report_paths(scratch, fixtures.RUN_DATE).values())
    assert all(glob.glob(f"{p}/part-*") for p in paths)
    again = bundle.nightly_run(*tables, fixtures.RUN_DATE, scratch)
    assert sorted(again.collect()) == first
    for p in bundle.report_paths(scratch, fixtures.RUN_DATE).values():
        assert csv_files.read_report_csv(spark, p).count() < len(first)
    counts = {r.snapshot_name: r.row_count for r in
              bundle.write_snapshots(bundle.take_extract(*tables, fixtures.RUN_DATE), scratch).collect()}
    assert counts == {"vt_user": 5, "account": 3, "history": 13}


def test_daily_part_of_bundle_matches_daily_report(spark, scratch):
    from odocheck.plans import reports
    tables = fixtures.tables(spark)
    result = bundle.nightly_run(*tables, fixtures.RUN_DATE, scratch)
    daily = result.where(F.col("report") == "daily").drop("report")
    assert sorted(daily.collect()) == sorted(reports.daily_report(*tables, fixtures.RUN_DATE).collect())


def test_backfill_rerun_replaces_only_its_run_date(spark, scratch):
    tables = fixtures.tables(spark)
    out = f"{scratch}/backfill"
    full = backfill.trailing_report_backfill(*tables, "2024-03-08", "2024-03-12")
    backfill.write_backfill(full, out)
    days = sorted(os.listdir(out))
    assert [d for d in days if d.startswith("run_date=")] == [
        f"run_date=2024-03-{d:02d}" for d in range(8, 13)]
    before = {d: sorted(os.listdir(f"{out}/{d}")) for d in days if d.startswith("run_date=")}
    one = backfill.trailing_report_backfill(*tables, "2024-03-10", "2024-03-10")
    backfill.write_backfill(one, out)
    after = {d: sorted(os.listdir(f"{out}/{d}")) for d in os.listdir(out) if d.startswith("run_date=")}
    assert set(after) == set(before)
    assert all(after[d] == before[d] for d in before if d != "run_date=2024-03-10")


def test_backfill_rows_equal_single_reports(spark):
    from odocheck.plans import reports
    tables = fixtures.tables(spark)
    filled = backfill.trailing_report_backfill(*tables, "2024-03-01", "2024-03-12").collect()
    for day in range(1, 13):
        run = dt.date(2024, 3, day)
        expected = sorted(tuple(r) for r in reports.trailing_report(*tables, run).collect())
        got = sorted(tuple(r)[1:] for r in filled if r.run_date == run)
        assert got == expected, run
    daily = backfill.daily_report_backfill(*tables, "2024-03-09", "2024-03-11").collect()
    for day in (9, 10, 11):
        run = dt.date(2024, 3, day)
        expected = sorted(tuple(r) for r in reports.daily_report(*tables, run).collect())
        assert sorted(tuple(r)[1:] for r in daily if r.run_date == run) == expected


def test_command_line_runs_the_nightly_job_and_a_backfill(spark, scratch):
    from odocheck.__main__ import main
    history, users, accounts = fixtures.tables(spark)
    tables = f"{scratch}/tables"
    history.write.parquet(f"{tables}/driver_history.parquet")
    users.write.parquet(f"{tables}/vt_user.parquet")
    accounts.write.parquet(f"{tables}/accounts.parquet")
    main(["nightly", "--tables", tables, "--out", f"{scratch}/out", "--run-date", fixtures.RUN_DATE])
    main(["backfill", "--tables", tables, "--out", f"{scratch}/out", "--kind", "daily",
          "--first", "2024-03-09", "--last", "2024-03-10"])
    main(["report", "--tables", tables, "--out", f"{scratch}/out", "--start", "2024-03-02",
          "--end", "2024-03-10"])
    main(["carriers", "--tables", tables, "--out", f"{scratch}/out", "--run-date", fixtures.RUN_DATE])
    assert glob.glob(f"{scratch}/out/carriers/{fixtures.RUN_DATE}/part-*")
    paths = list(bundle.report_paths(f"{scratch}/out", fixtures.RUN_DATE).values())
    paths += [f"{scratch}/out/daily/run_date=2024-03-09", f"{scratch}/out/2024-03-02_2024-03-10"]
    assert all(glob.glob(f"{p}/part-*") for p in paths)
    with open(glob.glob(f"{scratch}/out/2024-03-02_2024-03-10/part-*")[0], encoding="utf-8") as fh:
        assert fh.read().splitlines() == fixtures.EXPECTED_TRAILING


def test_snapshots_of_dirty_tables_read_back_unchanged(spark, scratch, data_root):
    import math

    from odocheck.sources import readers
    tables = readers.read_tables(spark, f"{data_root}/odd")
    extract = bundle.take_extract(*tables, "2025-03-20", extract_dir=f"{scratch}/extract")
    bundle.write_snapshots(extract, scratch)
    paths = bundle.snapshot_paths(scratch)
    read_schemas = {"vt_user": schemas.USERS, "account": schemas.ACCOUNTS,
                    "history": extract.history.schema}
    frames = {"vt_user": extract.users, "account": extract.accounts, "history": extract.history}

    def normal(rows):
        return sorted((tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r)
                       for r in rows), key=repr)

    for name, df in frames.items():
        back = csv_files.read_csv(spark, paths[name], read_schemas[name])
        assert normal(back.collect()) == normal(df.collect()), name


def test_carrier_reports_hold_the_fleet_report_split_by_account(spark, scratch):
    from odocheck.plans import carriers, reports
    tables = fixtures.tables(spark)
    split = carriers.carrier_reports(*tables, fixtures.RUN_DATE)
    fleet = reports.trailing_report(*tables, fixtures.RUN_DATE)
    assert sorted((tuple(r)[2:] for r in split.collect()), key=repr) == \
        sorted((tuple(r)[1:] for r in fleet.collect()), key=repr)
    by_account = {}
    for r in split.collect():
        by_account.setdefault(r.account_id, []).append(r.row_no)
    assert all(sorted(v) == list(range(len(v))) for v in by_account.values())
    assert set(by_account) == {10, 20, 30, None}   # user 3's account does not exist, user 9 is unknown
    carriers.write_carrier_reports(split, f"{scratch}/carriers")

    def written():
        rows = spark.read.options(**csv_files.READ_OPTIONS).csv(f"{scratch}/carriers").collect()
        return {int(r[0]) if r[0] else None for r in rows}

    assert written() == set(by_account)
    carriers.write_carrier_reports(split.where("account_id = 10"), f"{scratch}/carriers")
    assert written() == {10}                       # a rerun leaves nothing of the accounts that are gone


def test_exported_report_reads_back_in_order(spark, scratch, data_root):
    from odocheck import jobs
    tables = f"{data_root}/sf0.001"
    back = jobs.export_report_csv(spark, tables, out_dir=scratch).collect()
    report = sorted(jobs.exception_report_trailing(spark, tables).collect())
    assert [r.row_no for r in sorted(back)] == [r.row_no for r in report]
    assert [[v or None for v in r[1:5]] for r in sorted(back)] == [[v or None for v in r[1:5]] for r in report]
    shown = jobs.project_report_columns(spark, tables)
    assert shown.columns == [schemas.REPORT_HEADERS[c] for c in schemas.REPORT_COLUMNS]
    ordered = jobs.sort_report(spark, tables)
    keys = [(r.user_id is not None, r.user_id, r.event_type) for r in ordered.collect()] if "user_id" in ordered.columns else []
    assert keys == sorted(keys)
