"""The trailing report split by carrier account, as each carrier would receive it.

Each account gets the report rows of its drivers (a driver belongs to the
greatest of its account references that names an existing account; drivers
without one, unknown drivers included, form the NULL account), numbered from
0 within the account.  The rows come from the same report lines as the
fleet-wide report, so the per-account reports together hold exactly its
rows.  There can be very many accounts, so the numbering joins its
per-partition counts instead of broadcasting them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odocheck.functions import dates
from odocheck.operators import dimensions, flags, metrics, presentation, windows
from odocheck.plans.reports import exception_report_sql
from odocheck.sources import csv_files, schemas


def carrier_reports(history: DataFrame, users: DataFrame, accounts: DataFrame, run_date,
                    days_back: int = dates.TRAILING_DAYS_BACK) -> DataFrame:
    """Columns ``account_id`` then the report's, numbered within each account."""
    flagged = flags.flag_exceptions(windows.filter_trailing_window(history, run_date, days_back))
    lines = metrics.report_lines(flagged)
    dimension = dimensions.user_dimension(users, accounts)
    enriched = lines.join(dimension, "user_id", "left")
    body = presentation.label_report(enriched, keep=["account_id"])
    numbered = presentation.number_rows(body, ["user_id", "event_type"], group_cols=["account_id"],
                                        few_groups=False)
    return numbered.select("account_id", *schemas.REPORT_COLUMNS)


def write_carrier_reports(reports: DataFrame, path: str) -> None:
    """CSV files in the order of account and row, the account in a column of its own, replacing ``path``.

    An account of any size spreads over as many files as it fills.
    """
    ordered = reports.repartitionByRange("account_id", "row_no").sortWithinPartitions("account_id", "row_no")
    csv_files.write_csv(ordered.select("account_id", *[F.col(c).alias(schemas.REPORT_HEADERS[c])
                                                       for c in schemas.REPORT_COLUMNS]),
                        path, options=csv_files.REPORT_OPTIONS)


def carrier_reports_sql(run_date) -> str:
    """SQL of :func:`carrier_reports`: the report lines numbered within each account."""
    first, last = dates.trailing_range(run_date)
    body = exception_report_sql(dates.in_days_sql("create_date", first, last), numbered=False)
    return f"""
WITH b AS ({body}),
ua AS ({dimensions.USER_ACCOUNT_SQL})
SELECT ua.account_id,
       CAST(row_number() OVER (PARTITION BY ua.account_id ORDER BY b.user_id, b.event_type) - 1 AS BIGINT)
         AS row_no,
       b.email, b.account_name, b.first_name, b.last_name, b.logs, b.exceptions, b.exception_pct,
       b.below_zero, b.below_zero_pct, b.event_type, b.type_count, b.type_pct
FROM b LEFT JOIN ua ON b.user_id = ua.user_id
"""
