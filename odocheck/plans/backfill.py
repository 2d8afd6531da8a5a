"""Backfills: the report of every run date of a past period in one job.

Instead of running the report once per run date, the logs are counted once
per (user, day, exception kind); each daily count is then fanned out to the
run dates whose window covers its day (nine for the trailing report, one
for the daily report) and summed.  The fan-out multiplies the small
pre-aggregated rows, never the log itself.  Row numbers restart at 0 for
every run date, and a run date without logs gets its own placeholder row.
:func:`windowed_reports` applies the same idea to any set of named windows,
such as the trailing and daily reports of one nightly run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odocheck.functions import dates
from odocheck.functions.flags import EXEMPT_EVENT_TYPES
from odocheck.operators import dimensions, flags, metrics, presentation, windows
from odocheck.plans.reports import exception_report_sql
from odocheck.sources import csv_files, schemas


def run_dates(spark: SparkSession, first, last) -> DataFrame:
    """One row per run date from ``first`` to ``last``, generated by Spark."""
    return spark.range(1).select(F.explode(F.sequence(
        F.lit(dates.as_date(first)), F.lit(dates.as_date(last)))).alias("run_date"))


def report_backfill(history: DataFrame, users: DataFrame, accounts: DataFrame,
                    first_run, last_run, nearest_back: int, farthest_back: int,
                    exempt=EXEMPT_EVENT_TYPES) -> DataFrame:
    """Reports of run dates ``first_run``..``last_run``, run date D covering days
    D-``farthest_back`` to D-``nearest_back``; columns ``run_date`` then the report's.
    """
    first_run, last_run = dates.as_date(first_run), dates.as_date(last_run)
    lo = first_run - dt.timedelta(days=farthest_back)
    hi = last_run - dt.timedelta(days=nearest_back)
    flagged = (flags.flag_exceptions(windows.filter_days(history, lo, hi), exempt)
               .withColumn("log_day", dates.log_day(F.col("create_date"))))
    # Partitioned by user once, the fanned-out counts need no further shuffle:
    # the per-run-date sums and the per-user window both group within a user.
    per_day = metrics.exception_kind_counts(flagged, ["log_day"]).repartition("user_id")
    offsets = F.sequence(F.lit(nearest_back), F.lit(farthest_back))
    fanned = (per_day.withColumn("_back", F.explode(offsets))
              .withColumn("run_date", F.date_add(F.col("log_day"), F.col("_back")))
              .where(F.col("run_date").between(F.lit(first_run), F.lit(last_run))))
    per_run = fanned.groupBy("run_date", "user_id", "kind").agg(
        F.sum("n").cast("long").alias("n"), F.sum("below").cast("long").alias("below"))
    lines = metrics.lines_from_kind_counts(per_run, ["run_date"])
    directory = dimensions.user_directory(users, accounts)
    body = presentation.label_report(dimensions.join_totals_users(lines, directory), keep=["run_date"])
    numbered = presentation.number_rows(body, ["user_id", "event_type"], group_cols=["run_date"])
    spark = history.sparkSession
    return presentation.with_empty_rows(numbered, run_dates(spark, first_run, last_run), ["run_date"])


def trailing_report_backfill(history, users, accounts, first_run, last_run,
                             days_back: int = dates.TRAILING_DAYS_BACK) -> DataFrame:
    """The trailing report (days D-8 to D) of every run date of a period."""
    return report_backfill(history, users, accounts, first_run, last_run, 0, days_back)


def daily_report_backfill(history, users, accounts, first_run, last_run,
                          days_back: int = dates.DAILY_DAYS_BACK) -> DataFrame:
    """The daily report (day D-1) of every run date of a period."""
    return report_backfill(history, users, accounts, first_run, last_run, days_back, days_back)


def write_backfill(backfill: DataFrame, path: str) -> None:
    """Write one report folder per run date (``run_date=yyyy-MM-dd``) under ``path``.

    Only the run dates present in ``backfill`` are replaced, so rerunning one
    run date leaves the others untouched.
    """
    ordered = backfill.repartitionByRange("run_date", "row_no").sortWithinPartitions("run_date", "row_no")
    csv_files.write_csv(ordered.select("run_date", *schemas.REPORT_COLUMNS), path,
                        partition_by=["run_date"], dynamic=True, options=csv_files.REPORT_OPTIONS)


def report_backfill_sql(first_run, last_run, nearest_back: int, farthest_back: int) -> str:
    """SQL of :func:`report_backfill`: every run date's report, each numbered on its own."""
    a, b = dates.as_date(first_run), dates.as_date(last_run) + dt.timedelta(days=1)
    run_dates_sql = (f"SELECT CAST(range AS DATE) AS run_date FROM "
                     f"range(DATE '{a.isoformat()}', DATE '{b.isoformat()}', INTERVAL 1 DAY)")
    source = (f"(SELECT r.run_date, h.* FROM driver_history h JOIN ({run_dates_sql}) r "
              f"ON h.create_date >= CAST(r.run_date AS TIMESTAMP) - INTERVAL '{farthest_back} days' "
              f"AND h.create_date < CAST(r.run_date AS TIMESTAMP) + INTERVAL '{1 - nearest_back} days')")
    return exception_report_sql("TRUE", source=source, group="run_date", groups=run_dates_sql)


def windowed_reports(history: DataFrame, users: DataFrame, accounts: DataFrame,
                     report_windows: dict, group_col: str = "report",
                     exempt=EXEMPT_EVENT_TYPES) -> DataFrame:
    """Several reports over named day windows from one pass over the logs.

    ``report_windows`` maps a report name to its inclusive (first, last) days.
    Each (driver, day, type) count goes to every report whose window covers
    its day; the user directory is built once, and each report gets its own
    row numbers and its own empty-window row.  Columns: ``group_col`` then the
    report's.
    """
    spans = {name: (dates.as_date(a), dates.as_date(b)) for name, (a, b) in report_windows.items()}
    lo = min(a for a, _ in spans.values())
    hi = max(b for _, b in spans.values())
    flagged = (flags.flag_exceptions(windows.filter_days(history, lo, hi), exempt)
               .withColumn("log_day", dates.log_day(F.col("create_date"))))
    per_day = metrics.exception_kind_counts(flagged, ["log_day"]).repartition("user_id")
    spec = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(a).alias("first"), F.lit(b).alias("last"))
                     for name, (a, b) in spans.items()])
    covering = F.filter(spec, lambda w: (F.col("log_day") >= w["first"]) & (F.col("log_day") <= w["last"]))
    fanned = (per_day.withColumn("_window", F.explode(covering))
              .withColumn(group_col, F.col("_window").getField("name")))
    per_report = fanned.groupBy(group_col, "user_id", "kind").agg(
        F.sum("n").cast("long").alias("n"), F.sum("below").cast("long").alias("below"))
    lines = metrics.lines_from_kind_counts(per_report, [group_col])
    directory = dimensions.user_directory(users, accounts)
    body = presentation.label_report(dimensions.join_totals_users(lines, directory), keep=[group_col])
    numbered = presentation.number_rows(body, ["user_id", "event_type"], group_cols=[group_col])
    names = history.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(n) for n in spans])).alias(group_col))
    return presentation.with_empty_rows(numbered, names, [group_col])
