"""Ready-to-run jobs over a folder of the three Parquet tables.

Each job takes a session and the folder holding ``driver_history``,
``vt_user`` and ``accounts`` (as ``<name>.parquet``), reads what it needs with
declared types and returns its result as a DataFrame.  Jobs that write files
take an ``out_dir``; without one they write under a new folder inside the
session's shared checkpoint folder.  Dates default to the run of
2025-03-20 over the March 2025 log; pass ``run_date`` for any other run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odocheck.functions import dates
from odocheck.functions.labels import (percent_label, percent_label_sql, type_count_label,
                                       type_share_label)
from odocheck.operators import dimensions, flags, metrics, presentation, validation, windows
from odocheck.plans import (assignment, backfill, bundle, carriers, corrections, duty, loads, reports, sequences,
                            summaries)
from odocheck.session import scratch_path
from odocheck.sources import csv_files, readers, schemas
from odocheck.streaming import alerts, common, daily_report, totals, watermark

RUN_DATE = "2025-03-20"
AS_OF = "2025-03-20 06:00:00"
STREAM_BATCH_BYTES = 1 << 30  # of log files taken into one micro-batch
LOG_FIRST, LOG_LAST = "2025-03-01", "2025-03-31"  # other dates in the log are clock errors


def _tables(spark: SparkSession, tables_dir: str):
    return readers.read_tables(spark, tables_dir)


def _history(spark, tables_dir):
    return readers.read_history(spark, readers.table_path(tables_dir, "driver_history"))


def _users(spark, tables_dir):
    return readers.read_users(spark, readers.table_path(tables_dir, "vt_user"))


def _accounts(spark, tables_dir):
    return readers.read_accounts(spark, readers.table_path(tables_dir, "accounts"))


def _out(spark, out_dir, name):
    return out_dir or scratch_path(spark, name)


def _extract(df: DataFrame) -> DataFrame:
    return df.select(*schemas.HISTORY_EXTRACT_COLUMNS)


# --- reports -----------------------------------------------------------------

def exception_report_trailing(spark, tables_dir, run_date=RUN_DATE) -> DataFrame:
    """The report over the nine days D-8 to D."""
    return reports.trailing_report(*_tables(spark, tables_dir), run_date)


def exception_report_distinct_logs(spark, tables_dir, run_date=RUN_DATE) -> DataFrame:
    """The report over the nine days D-8 to D, with re-sent uploads counted once."""
    history, users, accounts = _tables(spark, tables_dir)
    window = windows.filter_trailing_window(history, run_date)
    return reports.trailing_report(window.dropDuplicates(schemas.HISTORY.fieldNames()), users, accounts, run_date)


def exception_report_daily(spark, tables_dir, run_date=RUN_DATE) -> DataFrame:
    """The report over the day D-1."""
    return reports.daily_report(*_tables(spark, tables_dir), run_date)


def exception_report_range(spark, tables_dir, start="2025-03-10", end="2025-03-16") -> DataFrame:
    """The report over an inclusive range of calendar days."""
    return reports.exception_report(*_tables(spark, tables_dir), start, end)


def exception_report_full_history(spark, tables_dir) -> DataFrame:
    """The report over every log, whatever its date."""
    return reports.full_history_report(*_tables(spark, tables_dir))


def exception_report_with_fallback(spark, tables_dir, run_date=RUN_DATE) -> DataFrame:
    """The trailing report judging missing physical readings by the device odometer."""
    return reports.report_with_fallback(*_tables(spark, tables_dir), run_date)


def report_as_of_upload(spark, tables_dir, run_date=RUN_DATE, cutoff=AS_OF) -> DataFrame:
    """The trailing report as a run at ``cutoff`` saw it."""
    return reports.report_as_of(*_tables(spark, tables_dir), run_date,
                                dt.datetime.fromisoformat(cutoff))


def empty_report_placeholder(spark, tables_dir, run_date="2025-02-01") -> DataFrame:
    """The report of a run date whose window has no logs: the single placeholder row."""
    return reports.trailing_report(*_tables(spark, tables_dir), run_date)


def exception_report_bundle(spark, tables_dir, run_date=RUN_DATE, out_dir=None) -> DataFrame:
    """The nightly run: extract, snapshots, both reports written and returned with a label."""
    out = _out(spark, out_dir, "nightly")
    return bundle.nightly_run(*_tables(spark, tables_dir), run_date, out)


def extract_snapshots(spark, tables_dir, run_date=RUN_DATE, out_dir=None) -> DataFrame:
    """Write the run's three CSV snapshots and return their row counts, read back."""
    out = _out(spark, out_dir, "snapshots")
    extract = bundle.take_extract(*_tables(spark, tables_dir), run_date)
    return bundle.write_snapshots(extract, out)


def export_report_csv(spark, tables_dir, run_date=RUN_DATE, out_dir=None) -> DataFrame:
    """Export the trailing report as CSV with display headers, and read it back."""
    out = _out(spark, out_dir, "report")
    path = bundle.report_paths(out, run_date)["trailing"]
    csv_files.write_report_csv(exception_report_trailing(spark, tables_dir, run_date), path)
    return csv_files.read_report_csv(spark, path)


def trailing_report_backfill(spark, tables_dir, first_run="2025-03-01", last_run="2025-03-31",
                             out_dir=None) -> DataFrame:
    """Trailing reports of every run date of a period, written one folder per run date."""
    result = backfill.trailing_report_backfill(*_tables(spark, tables_dir), first_run, last_run)
    backfill.write_backfill(result, _out(spark, out_dir, "trailing-backfill"))
    return result


def daily_report_backfill(spark, tables_dir, first_run="2025-03-02", last_run="2025-04-01",
                          out_dir=None) -> DataFrame:
    """Daily reports of every run date of a period, written one folder per run date."""
    result = backfill.daily_report_backfill(*_tables(spark, tables_dir), first_run, last_run)
    backfill.write_backfill(result, _out(spark, out_dir, "daily-backfill"))
    return result


# --- extracts and flags ------------------------------------------------------

def history_trailing_extract(spark, tables_dir, run_date=RUN_DATE) -> DataFrame:
    """The five extracted columns of every log in the trailing window."""
    return _extract(windows.filter_trailing_window(_history(spark, tables_dir), run_date))


def history_previous_day(spark, tables_dir, run_date=RUN_DATE) -> DataFrame:
    """The five extracted columns of every log of the day before the run date."""
    return _extract(windows.filter_previous_day(_history(spark, tables_dir), run_date))


def _trailing_flagged(spark, tables_dir, run_date):
    return flags.flag_exceptions(history_trailing_extract(spark, tables_dir, run_date))


def flag_logs(spark, tables_dir, run_date=RUN_DATE) -> DataFrame:
    """Trailing-window logs with is_exception and is_below_zero."""
    return _trailing_flagged(spark, tables_dir, run_date)


def fill_event_type(spark, tables_dir, run_date=RUN_DATE) -> DataFrame:
    """Trailing-window logs with a missing event type shown as ``-``."""
    return flags.fill_event_type(history_trailing_extract(spark, tables_dir, run_date))


def flag_exception(spark, tables_dir, run_date=RUN_DATE) -> DataFrame:
    """Trailing-window logs with their is_exception flag."""
    return _trailing_flagged(spark, tables_dir, run_date).drop("is_below_zero")


def flag_below_zero(spark, tables_dir, run_date=RUN_DATE) -> DataFrame:
    """Trailing-window logs with their is_below_zero flag."""
    return _trailing_flagged(spark, tables_dir, run_date).drop("is_exception")


def filter_exception_rows(spark, tables_dir, run_date=RUN_DATE) -> DataFrame:
    """The flagged trailing-window logs that are exceptions, all flag columns kept."""
    return flags.filter_exception_rows(_trailing_flagged(spark, tables_dir, run_date))


def exception_logs(spark, tables_dir, run_date=RUN_DATE) -> DataFrame:
    """The individual exceptions of the trailing window, for drill-down."""
    return filter_exception_rows(spark, tables_dir, run_date).select(
        "user_id", "event_type", "create_date", "physical_odometer_km", "is_below_zero")


def calendar_day_keys(spark, tables_dir, run_date=RUN_DATE) -> DataFrame:
    """Per calendar day of the log: its ``yyyy-MM-dd`` key, logs, and which windows of D hold it."""
    history = _history(spark, tables_dir).where(F.col("create_date").isNotNull())
    t_first, t_last = dates.trailing_range(run_date)
    d_first, _ = dates.previous_day_range(run_date)
    day = dates.log_day(F.col("create_date"))
    per_day = history.groupBy(day.alias("log_day")).agg(F.count(F.lit(1)).alias("logs"))
    return per_day.select(
        "log_day", F.date_format("log_day", "yyyy-MM-dd").alias("day_key"), "logs",
        F.col("log_day").between(F.lit(t_first), F.lit(t_last)).alias("in_trailing"),
        (F.col("log_day") == F.lit(d_first)).alias("in_daily"))


# --- per-user metrics ----------------------------------------------------------

def user_totals(spark, tables_dir, run_date=RUN_DATE) -> DataFrame:
    """Per driver in the trailing window: logs, exceptions, below zero."""
    return metrics.user_totals(_trailing_flagged(spark, tables_dir, run_date))


def exceptions_by_type(spark, tables_dir, run_date=RUN_DATE) -> DataFrame:
    """Per driver and event type in the trailing window: the exceptions."""
    return metrics.exceptions_by_type(_trailing_flagged(spark, tables_dir, run_date))


def join_totals_exceptions(spark, tables_dir, run_date=RUN_DATE) -> DataFrame:
    """Each driver's totals once per exception type, or once with type ``-``."""
    flagged = _trailing_flagged(spark, tables_dir, run_date)
    return metrics.join_totals_exceptions(metrics.user_totals(flagged),
                                          metrics.exceptions_by_type(flagged))


def user_daily_totals(spark, tables_dir) -> DataFrame:
    """Per driver and calendar day over the whole log: logs, exceptions, below zero."""
    return metrics.user_daily_totals(flags.flag_exceptions(_history(spark, tables_dir)))


def user_totals_enriched(spark, tables_dir, run_date=RUN_DATE) -> DataFrame:
    """Per driver in the trailing window: totals, details, account and labels."""
    return reports.user_totals_enriched(*_tables(spark, tables_dir), run_date)


def percent_label_of_totals(spark, tables_dir, run_date=RUN_DATE) -> DataFrame:
    """Per driver in the trailing window: totals with both percentage labels."""
    t = user_totals(spark, tables_dir, run_date)
    return t.select("user_id", "logs", "exceptions",
                    percent_label(F.col("exceptions"), F.col("logs")).alias("exception_pct"),
                    "below_zero",
                    percent_label(F.col("below_zero"), F.col("logs")).alias("below_zero_pct"))


def type_share_labels(spark, tables_dir, run_date=RUN_DATE) -> DataFrame:
    """Per driver and exception type: the per-type count and share labels of the report."""
    lines = metrics.report_lines(_trailing_flagged(spark, tables_dir, run_date))
    return lines.select(
        "user_id", "event_type", "logs",
        type_count_label(F.col("event_type"), F.col("type_exceptions")).alias("type_count"),
        type_share_label(F.col("event_type"), F.col("type_exceptions"), F.col("logs"))
        .alias("type_pct"))


def number_report_rows(spark, tables_dir, run_date=RUN_DATE) -> DataFrame:
    """The trailing report's lines with their user id, event type and row number."""
    history, users, accounts = _tables(spark, tables_dir)
    first, last = dates.trailing_range(run_date)
    body = reports.report_body(windows.filter_days(history, first, last), users, accounts)
    return presentation.number_rows(body, ["user_id", "event_type"]).select(
        "row_no", "user_id", "event_type")


def sort_report(spark, tables_dir, run_date=RUN_DATE) -> DataFrame:
    """The trailing report's lines ordered by user id and event type."""
    history, users, accounts = _tables(spark, tables_dir)
    first, last = dates.trailing_range(run_date)
    body = reports.report_body(windows.filter_days(history, first, last), users, accounts)
    return presentation.sort_report(body)


def project_report_columns(spark, tables_dir, run_date=RUN_DATE) -> DataFrame:
    """The trailing report under its display headers."""
    return presentation.project_report_columns(exception_report_trailing(spark, tables_dir, run_date))


# --- dimensions ------------------------------------------------------------------

def scan_users(spark, tables_dir) -> DataFrame:
    """Every user record, five declared columns."""
    return _users(spark, tables_dir)


def scan_accounts(spark, tables_dir) -> DataFrame:
    """Every account row, two declared columns."""
    return _accounts(spark, tables_dir)


def join_users_accounts(spark, tables_dir) -> DataFrame:
    """Every user row with its account name (``-`` when it has no account)."""
    return dimensions.join_users_accounts(_users(spark, tables_dir), _accounts(spark, tables_dir)) \
        .select("id", "first_name", "last_name", "email", "account_id", "account_name")


def user_directory(spark, tables_dir) -> DataFrame:
    """One clean row per user id with the details and account name the reports show."""
    return dimensions.user_directory(_users(spark, tables_dir), _accounts(spark, tables_dir))


def agg_user_attributes(spark, tables_dir) -> DataFrame:
    """One row per user id: greatest details, account name and matched account id."""
    return dimensions.user_dimension(_users(spark, tables_dir), _accounts(spark, tables_dir))


def join_totals_users(spark, tables_dir, run_date=RUN_DATE) -> DataFrame:
    """Per-driver trailing totals with the driver's details (NULL for unknown drivers)."""
    return dimensions.join_totals_users(user_totals(spark, tables_dir, run_date),
                                        user_directory(spark, tables_dir))


def users_missing_account(spark, tables_dir) -> DataFrame:
    """Users whose account reference is empty or names no account."""
    return dimensions.users_missing_account(_users(spark, tables_dir), _accounts(spark, tables_dir))


# --- summaries -------------------------------------------------------------------

def account_exception_summary(spark, tables_dir, run_date=RUN_DATE) -> DataFrame:
    """Per carrier account in the trailing window."""
    return summaries.account_exception_summary(*_tables(spark, tables_dir), run_date)


def event_type_exception_summary(spark, tables_dir, run_date=RUN_DATE) -> DataFrame:
    """Per event type in the trailing window."""
    return summaries.event_type_exception_summary(_history(spark, tables_dir), run_date)


def top_exception_users(spark, tables_dir, run_date=RUN_DATE) -> DataFrame:
    """The twenty drivers with the most exceptions in the trailing window."""
    return summaries.top_exception_users(*_tables(spark, tables_dir), run_date)


def inactive_users(spark, tables_dir, run_date=RUN_DATE) -> DataFrame:
    """Users without a log in the trailing window, with their last earlier log."""
    return summaries.inactive_users(*_tables(spark, tables_dir), run_date)


def daily_active_users_by_account(spark, tables_dir) -> DataFrame:
    """Per day and account: logs, active drivers, drivers with exceptions."""
    history, users, accounts = _tables(spark, tables_dir)
    return summaries.daily_active_users_by_account(history, users, accounts)


def daily_exception_trend(spark, tables_dir) -> DataFrame:
    """Fleet-wide daily logs, exceptions and drivers affected."""
    return summaries.daily_exception_trend(_history(spark, tables_dir))


def exception_change_day_over_day(spark, tables_dir, run_date=RUN_DATE) -> DataFrame:
    """Per driver: exceptions on D-1 against D-2."""
    return summaries.exception_change_day_over_day(_history(spark, tables_dir), run_date)


def late_logs(spark, tables_dir) -> DataFrame:
    """Per event day: logs that arrived too late for the daily and for every trailing report."""
    return summaries.late_logs(_history(spark, tables_dir))


def approx_daily_exception_users(spark, tables_dir) -> DataFrame:
    """Per day, an estimate of the distinct drivers with an exception."""
    return summaries.approx_daily_exception_users(_history(spark, tables_dir))


def approx_exception_rate_quantiles(spark, tables_dir, run_date=RUN_DATE) -> DataFrame:
    """Per account, approximate median and 90th percentile of drivers' exception shares."""
    return summaries.approx_exception_rate_quantiles(*_tables(spark, tables_dir), run_date)


# --- validation ------------------------------------------------------------------

def user_record_conflicts(spark, tables_dir) -> DataFrame:
    """User ids with more than one record."""
    return validation.user_record_conflicts(_users(spark, tables_dir))


def account_id_conflicts(spark, tables_dir) -> DataFrame:
    """Account ids with more than one row."""
    return validation.account_id_conflicts(_accounts(spark, tables_dir))


def history_quality_audit(spark, tables_dir) -> DataFrame:
    """One row of defect counts over the event log."""
    return validation.history_quality_audit(_history(spark, tables_dir), _users(spark, tables_dir))


def unknown_user_logs(spark, tables_dir) -> DataFrame:
    """Driver ids of the log without a user record."""
    return validation.unknown_user_logs(flags.flag_exceptions(_history(spark, tables_dir)),
                                        _users(spark, tables_dir))


def duplicate_log_rows(spark, tables_dir) -> DataFrame:
    """Log rows stored more than once."""
    return validation.duplicate_log_rows(_history(spark, tables_dir))


# --- streaming ---------------------------------------------------------------------

def _log_stream(spark, tables_dir, max_bytes=None):
    # The table is one Parquet file or folder; the glob lets the file source accept either.
    return common.read_history_stream(spark, readers.table_path(tables_dir, "driver_history") + "*",
                                      max_bytes_per_trigger=max_bytes)


def streaming_exception_alerts(spark, tables_dir, out_dir=None) -> DataFrame:
    """Stream the log into exception alerts with the driver's details."""
    out = _out(spark, out_dir, "alerts")
    return alerts.run_exception_alerts(spark, _log_stream(spark, tables_dir, STREAM_BATCH_BYTES),
                                       _users(spark, tables_dir), _accounts(spark, tables_dir),
                                       f"{out}/alerts", f"{out}/_checkpoint")


def streaming_user_day_totals(spark, tables_dir, out_dir=None) -> DataFrame:
    """Stream the log into per-driver daily totals kept in a table.

    Every micro-batch rewrites the totals of the days it touches, so a backlog is taken in one.
    """
    out = _out(spark, out_dir, "user-day-totals")
    return totals.run_user_day_totals(spark, _log_stream(spark, tables_dir), f"{out}/totals",
                                      f"{out}/_checkpoint")


def streaming_daily_report(spark, tables_dir, out_dir=None) -> DataFrame:
    """Stream the log into the daily report of every day.

    Every micro-batch rewrites the counts of the days it touches, so a backlog is taken in one.
    """
    out = _out(spark, out_dir, "daily-reports")
    return daily_report.run_daily_reports(spark, _log_stream(spark, tables_dir),
                                          _users(spark, tables_dir), _accounts(spark, tables_dir),
                                          f"{out}/counts", f"{out}/_checkpoint")


def streaming_watermarked_day_counts(spark, tables_dir, out_dir=None, lateness="1 day") -> DataFrame:
    """Stream the log into per-day counts emitted once each day closes."""
    out = _out(spark, out_dir, "day-counts")
    return watermark.run_watermarked_day_counts(spark, _log_stream(spark, tables_dir, STREAM_BATCH_BYTES),
                                                f"{out}/days", f"{out}/_checkpoint", lateness)


# --- SQL statements of the composed jobs above, over accounts, vt_user and driver_history ----

def _trailing_sql_filter(run_date=RUN_DATE) -> str:
    first, last = dates.trailing_range(run_date)
    return dates.in_days_sql("create_date", first, last)


def fill_event_type_sql(run_date=RUN_DATE) -> str:
    """SQL of :func:`fill_event_type`."""
    return ("SELECT user_id, coalesce(event_type, '-') AS event_type, create_date, "
            f"physical_odometer_km, odometer_km FROM driver_history WHERE {_trailing_sql_filter(run_date)}")


def flag_exception_sql(run_date=RUN_DATE) -> str:
    """SQL of :func:`flag_exception`."""
    return (f"SELECT * EXCLUDE (is_below_zero) FROM ({flags.flagged_sql(_trailing_sql_filter(run_date))}) f")


def flag_below_zero_sql(run_date=RUN_DATE) -> str:
    """SQL of :func:`flag_below_zero`."""
    return (f"SELECT * EXCLUDE (is_exception) FROM ({flags.flagged_sql(_trailing_sql_filter(run_date))}) f")


def filter_exception_rows_sql(run_date=RUN_DATE) -> str:
    """SQL of :func:`filter_exception_rows`."""
    return f"SELECT * FROM ({flags.flagged_sql(_trailing_sql_filter(run_date))}) f WHERE is_exception = 1"


def calendar_day_keys_sql(run_date=RUN_DATE) -> str:
    """SQL of :func:`calendar_day_keys`."""
    t_first, t_last = dates.trailing_range(run_date)
    d_first, _ = dates.previous_day_range(run_date)
    return f"""
SELECT CAST(create_date AS DATE) AS log_day, strftime(CAST(create_date AS DATE), '%Y-%m-%d') AS day_key,
       CAST(count(*) AS BIGINT) AS logs,
       CAST(create_date AS DATE) BETWEEN DATE '{t_first}' AND DATE '{t_last}' AS in_trailing,
       CAST(create_date AS DATE) = DATE '{d_first}' AS in_daily
FROM driver_history WHERE create_date IS NOT NULL GROUP BY CAST(create_date AS DATE)
"""


def _trailing_totals_sql(run_date=RUN_DATE) -> str:
    return metrics.user_totals_sql(flags.flagged_sql(_trailing_sql_filter(run_date)))


def percent_label_of_totals_sql(run_date=RUN_DATE) -> str:
    """SQL of :func:`percent_label_of_totals`."""
    return (f"SELECT user_id, logs, exceptions, {percent_label_sql('exceptions', 'logs')} AS exception_pct, "
            f"below_zero, {percent_label_sql('below_zero', 'logs')} AS below_zero_pct "
            f"FROM ({_trailing_totals_sql(run_date)}) t")


def _trailing_body_sql(run_date=RUN_DATE) -> str:
    return reports.exception_report_sql(_trailing_sql_filter(run_date), numbered=False)


def type_share_labels_sql(run_date=RUN_DATE) -> str:
    """SQL of :func:`type_share_labels`."""
    return f"SELECT user_id, event_type, logs, type_count, type_pct FROM ({_trailing_body_sql(run_date)}) b"


def sort_report_sql(run_date=RUN_DATE) -> str:
    """SQL of :func:`sort_report` (as a set of rows)."""
    return _trailing_body_sql(run_date)


def number_report_rows_sql(run_date=RUN_DATE) -> str:
    """SQL of :func:`number_report_rows`."""
    return ("SELECT CAST(row_number() OVER (ORDER BY user_id, event_type) - 1 AS BIGINT) AS row_no, "
            f"user_id, event_type FROM ({_trailing_body_sql(run_date)}) b")


def join_totals_users_sql(run_date=RUN_DATE) -> str:
    """SQL of :func:`join_totals_users`."""
    return (f"SELECT t.user_id, t.logs, t.exceptions, t.below_zero, d.email, d.account_name, "
            f"d.first_name, d.last_name FROM ({_trailing_totals_sql(run_date)}) t "
            f"LEFT JOIN ({dimensions.USER_DIRECTORY_SQL}) d ON t.user_id = d.user_id")


def join_totals_exceptions_sql(run_date=RUN_DATE) -> str:
    """SQL of :func:`join_totals_exceptions`."""
    flagged = flags.flagged_sql(_trailing_sql_filter(run_date))
    return (f"SELECT t.user_id, t.logs, t.exceptions, t.below_zero, coalesce(b.event_type, '-') AS event_type, "
            f"b.exceptions AS type_exceptions FROM ({metrics.user_totals_sql(flagged)}) t "
            f"LEFT JOIN ({metrics.exceptions_by_type_sql(flagged)}) b ON t.user_id = b.user_id")


# Every user row with its account name; '-' when no account has its account_id.
JOIN_USERS_ACCOUNTS_SQL = """
SELECT u.id, u.first_name, u.last_name, u.email, u.account_id,
       CASE WHEN a.id IS NULL THEN '-' ELSE a.name END AS account_name
FROM vt_user u LEFT JOIN (SELECT id, max(name) AS name FROM accounts GROUP BY id) a ON u.account_id = a.id
"""

# One row per user id with its greatest details, account name and matched account id.
AGG_USER_ATTRIBUTES_SQL = """
SELECT u.id AS user_id, max(u.email) AS email,
       max(CASE WHEN a.id IS NULL THEN '-' ELSE a.name END) AS account_name,
       max(u.first_name) AS first_name, max(u.last_name) AS last_name, max(a.id) AS account_id
FROM vt_user u LEFT JOIN (SELECT id, max(name) AS name FROM accounts GROUP BY id) a ON u.account_id = a.id
GROUP BY u.id
"""


def extract_snapshots_sql(run_date=RUN_DATE) -> str:
    """SQL of :func:`extract_snapshots`: the rows each snapshot holds."""
    return ("SELECT 'vt_user' AS snapshot_name, CAST(count(*) AS BIGINT) AS row_count FROM vt_user "
            "UNION ALL SELECT 'account', CAST(count(*) AS BIGINT) FROM accounts "
            "UNION ALL SELECT 'history', CAST(count(*) AS BIGINT) FROM driver_history "
            f"WHERE {_trailing_sql_filter(run_date)}")


def odometer_regressions(spark, tables_dir) -> DataFrame:
    """Logs whose physical reading fell below the driver's previous reading."""
    return sequences.odometer_regressions(_history(spark, tables_dir))


def carrier_reports(spark, tables_dir, run_date=RUN_DATE, out_dir=None) -> DataFrame:
    """The trailing report split by carrier account, written as CSV in the order of accounts."""
    result = carriers.carrier_reports(*_tables(spark, tables_dir), run_date)
    carriers.write_carrier_reports(result, _out(spark, out_dir, "carrier-reports"))
    return result


def odometer_fault_episodes(spark, tables_dir) -> DataFrame:
    """Each driver's unbroken spells of odometer exceptions, from start to recovery."""
    return sequences.odometer_fault_episodes(_history(spark, tables_dir))


def daily_report_corrections(spark, tables_dir, first_run="2025-03-02", last_run="2025-04-01") -> DataFrame:
    """Drivers whose figures in a sent daily report later logs changed."""
    return corrections.daily_report_corrections(*_tables(spark, tables_dir), first_run, last_run)


def driver_log_load(spark, tables_dir, cutoff=AS_OF, out_dir=None) -> DataFrame:
    """Load the log into a table by event day and return the table.

    Two deliveries are loaded: what the server had received by ``cutoff``, then
    everything else, whose late logs join their old days.  With an ``out_dir``
    that holds a table, both add to it.
    """
    history, out = _history(spark, tables_dir), _out(spark, out_dir, "driver-log")
    early = F.coalesce(F.col("upload_date") <= dates.ntz_literal(cutoff), F.lit(False))
    for delivery in (history.where(early), history.where(~early)):
        loads.load_delivery(delivery, f"{out}/log", f"{out}/quarantine")
    return loads.read_loaded(spark, f"{out}/log")


def duty_hours(spark, tables_dir, first=LOG_FIRST, last=LOG_LAST) -> DataFrame:
    """Each driver's hours driving, on duty, off duty and in the sleeper berth, by calendar day."""
    return duty.duty_hours(_history(spark, tables_dir), first, last)


def driver_shifts(spark, tables_dir, first=LOG_FIRST, last=LOG_LAST) -> DataFrame:
    """Each driver's shifts between long rests, and whether they drove longer than allowed."""
    return duty.driver_shifts(_history(spark, tables_dir), first, last)


def driverless_log_matches(spark, tables_dir, first=LOG_FIRST, last=LOG_LAST) -> DataFrame:
    """Every log without a driver, with the driver whose odometer it continues best."""
    return assignment.driverless_log_matches(_history(spark, tables_dir), first, last)
