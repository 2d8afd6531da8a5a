"""Each job against its SQL statement, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math

import duckdb
import pytest

from odocheck import jobs
from odocheck.functions import dates
from odocheck.operators import dimensions, flags, metrics, validation, windows
from odocheck.plans import assignment, backfill, carriers, corrections, duty, loads, reports, sequences, summaries
from odocheck.streaming import alerts, daily_report

D = jobs.RUN_DATE
T_FIRST, T_LAST = dates.trailing_range(D)
P_FIRST, P_LAST = dates.previous_day_range(D)
TRAILING = dates.in_days_sql("create_date", T_FIRST, T_LAST)
FLAGGED = flags.flagged_sql(TRAILING)

CASES = {
    "exception_report_trailing": (jobs.exception_report_trailing, reports.trailing_report_sql(D)),
    "exception_report_daily": (jobs.exception_report_daily, reports.daily_report_sql(D)),
    "exception_report_range": (jobs.exception_report_range, reports.exception_report_sql(
        dates.in_days_sql("create_date", "2025-03-10", "2025-03-16"))),
    "exception_report_full_history": (jobs.exception_report_full_history,
                                      reports.exception_report_sql("TRUE")),
    "exception_report_with_fallback": (jobs.exception_report_with_fallback,
                                       reports.trailing_report_sql(D, fallback=True)),
    "report_as_of_upload": (jobs.report_as_of_upload, reports.exception_report_sql(
        f"{TRAILING} AND upload_date <= TIMESTAMP '{jobs.AS_OF}'")),
    "empty_report_placeholder": (jobs.empty_report_placeholder,
                                 reports.trailing_report_sql("2025-02-01")),
    "trailing_report_backfill": (jobs.trailing_report_backfill,
                                 backfill.report_backfill_sql("2025-03-01", "2025-03-31", 0, 8)),
    "daily_report_backfill": (jobs.daily_report_backfill,
                              backfill.report_backfill_sql("2025-03-02", "2025-04-01", 1, 1)),
    "exception_report_bundle": (jobs.exception_report_bundle, reports.report_bundle_sql(D)),
    "history_trailing_extract": (jobs.history_trailing_extract, windows.extract_sql(T_FIRST, T_LAST)),
    "history_previous_day": (jobs.history_previous_day, windows.extract_sql(P_FIRST, P_LAST)),
    "flag_logs": (jobs.flag_logs, FLAGGED),
    "user_totals": (jobs.user_totals, metrics.user_totals_sql(FLAGGED)),
    "exceptions_by_type": (jobs.exceptions_by_type, metrics.exceptions_by_type_sql(FLAGGED)),
    "user_daily_totals": (jobs.user_daily_totals,
                          metrics.user_daily_totals_sql(flags.flagged_sql("TRUE"))),
    "user_directory": (jobs.user_directory, dimensions.USER_DIRECTORY_SQL),
    "user_totals_enriched": (jobs.user_totals_enriched, reports.user_totals_enriched_sql(D)),
    "users_missing_account": (jobs.users_missing_account, dimensions.USERS_MISSING_ACCOUNT_SQL),
    "account_exception_summary": (jobs.account_exception_summary,
                                  summaries.account_exception_summary_sql(D)),
    "event_type_exception_summary": (jobs.event_type_exception_summary,
                                     summaries.event_type_exception_summary_sql(D)),
    "top_exception_users": (jobs.top_exception_users, summaries.top_exception_users_sql(D)),
    "inactive_users": (jobs.inactive_users, summaries.inactive_users_sql(D)),
    "daily_active_users_by_account": (jobs.daily_active_users_by_account,
                                      summaries.daily_active_users_by_account_sql()),
    "daily_exception_trend": (jobs.daily_exception_trend, summaries.daily_exception_trend_sql()),
    "exception_change_day_over_day": (jobs.exception_change_day_over_day,
                                      summaries.exception_change_day_over_day_sql(D)),
    "late_logs": (jobs.late_logs, summaries.late_logs_sql()),
    "user_record_conflicts": (jobs.user_record_conflicts, validation.USER_RECORD_CONFLICTS_SQL),
    "account_id_conflicts": (jobs.account_id_conflicts, validation.ACCOUNT_ID_CONFLICTS_SQL),
    "history_quality_audit": (jobs.history_quality_audit, validation.history_quality_audit_sql()),
    "unknown_user_logs": (jobs.unknown_user_logs, validation.unknown_user_logs_sql()),
    "duplicate_log_rows": (jobs.duplicate_log_rows, validation.DUPLICATE_LOG_ROWS_SQL),
    "fill_event_type": (jobs.fill_event_type, jobs.fill_event_type_sql()),
    "flag_exception": (jobs.flag_exception, jobs.flag_exception_sql()),
    "flag_below_zero": (jobs.flag_below_zero, jobs.flag_below_zero_sql()),
    "filter_exception_rows": (jobs.filter_exception_rows, jobs.filter_exception_rows_sql()),
    "calendar_day_keys": (jobs.calendar_day_keys, jobs.calendar_day_keys_sql()),
    "percent_label_of_totals": (jobs.percent_label_of_totals, jobs.percent_label_of_totals_sql()),
    "type_share_labels": (jobs.type_share_labels, jobs.type_share_labels_sql()),
    "sort_report": (jobs.sort_report, jobs.sort_report_sql()),
    "number_report_rows": (jobs.number_report_rows, jobs.number_report_rows_sql()),
    "join_totals_users": (jobs.join_totals_users, jobs.join_totals_users_sql()),
    "join_totals_exceptions": (jobs.join_totals_exceptions, jobs.join_totals_exceptions_sql()),
    "join_users_accounts": (jobs.join_users_accounts, jobs.JOIN_USERS_ACCOUNTS_SQL),
    "agg_user_attributes": (jobs.agg_user_attributes, jobs.AGG_USER_ATTRIBUTES_SQL),
    "extract_snapshots": (jobs.extract_snapshots, jobs.extract_snapshots_sql()),
    "odometer_regressions": (jobs.odometer_regressions, sequences.ODOMETER_REGRESSIONS_SQL),
    "odometer_fault_episodes": (jobs.odometer_fault_episodes, sequences.ODOMETER_FAULT_EPISODES_SQL),
    "daily_report_corrections": (jobs.daily_report_corrections,
                                 corrections.daily_report_corrections_sql("2025-03-02", "2025-04-01")),
    "driver_log_load": (jobs.driver_log_load, loads.LOADED_LOG_SQL),
    "duty_hours": (jobs.duty_hours, duty.duty_hours_sql(jobs.LOG_FIRST, jobs.LOG_LAST)),
    "driver_shifts": (jobs.driver_shifts, duty.driver_shifts_sql(jobs.LOG_FIRST, jobs.LOG_LAST)),
    "driverless_log_matches": (jobs.driverless_log_matches,
                               assignment.driverless_log_matches_sql(jobs.LOG_FIRST, jobs.LOG_LAST)),
    "carrier_reports": (jobs.carrier_reports, carriers.carrier_reports_sql(D)),
    "streaming_exception_alerts": (jobs.streaming_exception_alerts, alerts.exception_alerts_sql()),
    "streaming_user_day_totals": (jobs.streaming_user_day_totals,
                                  metrics.user_daily_totals_sql(flags.flagged_sql("TRUE"))),
    "streaming_daily_report": (jobs.streaming_daily_report, daily_report.daily_reports_sql()),
}


def normal(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else round(value, 9)
    return value


def rows(records):
    return sorted((tuple(normal(v) for v in r) for r in records), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables_dir(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def duck(tables_dir):
    con = duckdb.connect()
    for table in ("accounts", "vt_user", "driver_history"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{tables_dir}/{table}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, tables_dir, duck, scratch, name):
    job, sql = CASES[name]
    kwargs = {"out_dir": scratch} if "out_dir" in job.__code__.co_varnames else {}
    got = rows(job(spark, tables_dir, **kwargs).collect())
    assert got == rows(duck.sql(sql).fetchall())
