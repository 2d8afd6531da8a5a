"""The hand-worked trailing, daily and empty reports, compared byte for byte as CSV."""

from __future__ import annotations

import glob

import pytest

from odocheck.plans import reports
from odocheck.sources import csv_files
from tests import fixtures


def exported_lines(report, path):
    csv_files.write_report_csv(report, path)
    files = sorted(glob.glob(f"{path}/part-*.csv"))
    parts = []
    for name in files:
        with open(name, encoding="utf-8") as fh:
            parts.append(fh.read().splitlines())
    assert len({p[0] for p in parts}) == 1  # every part has the header
    return parts[0][:1] + [line for p in parts for line in p[1:]]


@pytest.mark.parametrize("builder,run_date,expected", [
    (reports.trailing_report, fixtures.RUN_DATE, fixtures.EXPECTED_TRAILING),
    (reports.daily_report, fixtures.RUN_DATE, fixtures.EXPECTED_DAILY),
    (reports.trailing_report, "2023-06-01", fixtures.EXPECTED_EMPTY),
    (reports.daily_report, "2023-06-01", fixtures.EXPECTED_EMPTY),
])
def test_report_csv_matches_golden(spark, scratch, builder, run_date, expected):
    report = builder(*fixtures.tables(spark), run_date)
    assert exported_lines(report, f"{scratch}/report") == expected


def test_rerun_replaces_export(spark, scratch):
    path = f"{scratch}/report"
    exported_lines(reports.trailing_report(*fixtures.tables(spark), "2023-06-01"), path)
    lines = exported_lines(reports.trailing_report(*fixtures.tables(spark), fixtures.RUN_DATE), path)
    assert lines == fixtures.EXPECTED_TRAILING


def test_report_reads_back(spark, scratch):
    report = reports.trailing_report(*fixtures.tables(spark), fixtures.RUN_DATE)
    path = f"{scratch}/report"
    csv_files.write_report_csv(report, path)
    back = csv_files.read_report_csv(spark, path)
    assert sorted(back.collect()) == sorted(report.collect())


def test_missing_type_exceptions_count_but_show_dashes(spark):
    # Made-up logs: a driver whose exceptions include ones without an event type.
    rows = [(7, None, "2024-03-09 01:00:00", -1.0, 1.0), (7, None, "2024-03-09 02:00:00", 0.0, 1.0),
            (7, "Driving", "2024-03-09 03:00:00", 0.0, 1.0), (7, "OnDuty", "2024-03-09 04:00:00", 5.0, 1.0),
            (8, None, "2024-03-09 05:00:00", -2.0, 1.0)]
    history, users, accounts = fixtures.tables(spark, history=rows)
    got = {r.row_no: r for r in reports.trailing_report(history, users, accounts, fixtures.RUN_DATE).collect()}
    assert sorted(got) == [0, 1, 2]
    seven_dash, seven_driving, eight = got[0], got[1], got[2]
    assert (seven_dash.event_type, seven_dash.logs, seven_dash.exceptions, seven_dash.below_zero,
            seven_dash.type_count, seven_dash.type_pct) == ("-", 4, 3, 1, "-", "-")
    assert (seven_driving.event_type, seven_driving.type_count, seven_driving.type_pct,
            seven_driving.exception_pct) == ("Driving", "1", "25.0%", "75.0%")
    assert (eight.event_type, eight.exceptions, eight.type_count) == ("-", 1, "-")
