"""The driver odometer exception report.

One row per driver and event type with at least one exception, or one ``-``
row for a driver without exceptions, for every driver with logs in the
window (unknown driver ids included, with NULL details).  Per-driver totals
repeat on each of the driver's rows.  Rows are numbered from 0 in
(user id, event type) order; a window without logs yields one placeholder
row of dashes and zeros.

Plan shape: window filter pushed into the scan, flags and partial
aggregation per (user, exception type), one shuffle of the partial
aggregates, window sums for the per-user totals, a left join to the user
dimension on the same key, labels, and distributed row numbering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odocheck.functions import dates
from odocheck.functions.flags import EXEMPT_EVENT_TYPES
from odocheck.functions import flags as rules
from odocheck.functions.labels import percent_label, percent_label_sql
from odocheck.operators import dimensions, flags, metrics, presentation, windows
from odocheck.sources import schemas


def report_body(logs: DataFrame, users: DataFrame, accounts: DataFrame,
                exempt=EXEMPT_EVENT_TYPES, fallback: bool = False) -> DataFrame:
    """Labelled report lines with ``user_id`` kept and no row numbers."""
    flagged = flags.flag_exceptions(logs, exempt, fallback)
    lines = metrics.report_lines(flagged)
    directory = dimensions.user_directory(users, accounts)
    return presentation.label_report(dimensions.join_totals_users(lines, directory))


def finish_report(body: DataFrame) -> DataFrame:
    """Number the labelled lines and add the empty-window row when there are none."""
    numbered = presentation.number_rows(body, ["user_id", "event_type"])
    return presentation.with_empty_row(numbered).select(*schemas.REPORT_COLUMNS)


def exception_report(history: DataFrame, users: DataFrame, accounts: DataFrame,
                     first=None, last=None, *, uploaded_by=None,
                     exempt=EXEMPT_EVENT_TYPES, fallback: bool = False) -> DataFrame:
    """The report over logs dated ``first`` to ``last`` (inclusive days).

    Without ``first``/``last`` every log counts, whatever its date.  With
    ``uploaded_by``, only logs the server had received by that moment count.
    With ``fallback``, a missing physical reading is judged by ``odometer_km``.
    """
    if (first is None) != (last is None):
        raise ValueError("give both first and last day, or neither")
    logs = history
    if first is not None:
        logs = windows.filter_days(logs, first, last)
    if uploaded_by is not None:
        logs = windows.filter_uploaded_by(logs, uploaded_by)
    return finish_report(report_body(logs, users, accounts, exempt, fallback))


def trailing_report(history, users, accounts, run_date,
                    days_back: int = dates.TRAILING_DAYS_BACK, **kw) -> DataFrame:
    """The report over the trailing window of ``run_date`` (D-8 to D by default)."""
    first, last = dates.trailing_range(run_date, days_back)
    return exception_report(history, users, accounts, first, last, **kw)


def daily_report(history, users, accounts, run_date,
                 days_back: int = dates.DAILY_DAYS_BACK, **kw) -> DataFrame:
    """The report over the day before ``run_date``."""
    first, last = dates.previous_day_range(run_date, days_back)
    return exception_report(history, users, accounts, first, last, **kw)


def full_history_report(history, users, accounts, **kw) -> DataFrame:
    """The report over every log, whatever its date (NULL and far-off dates included)."""
    return exception_report(history, users, accounts, **kw)


def report_as_of(history, users, accounts, run_date, cutoff,
                 days_back: int = dates.TRAILING_DAYS_BACK) -> DataFrame:
    """The trailing report as a run at ``cutoff`` saw it: only logs uploaded by then."""
    return trailing_report(history, users, accounts, run_date, days_back,
                           uploaded_by=cutoff)


def report_with_fallback(history, users, accounts, run_date,
                         days_back: int = dates.TRAILING_DAYS_BACK) -> DataFrame:
    """The trailing report judging a missing physical reading by the device odometer."""
    return trailing_report(history, users, accounts, run_date, days_back, fallback=True)


def user_totals_enriched(history, users, accounts, run_date,
                         days_back: int = dates.TRAILING_DAYS_BACK) -> DataFrame:
    """Per driver in the trailing window: totals, details, account and percentage labels."""
    flagged = flags.flag_exceptions(windows.filter_trailing_window(history, run_date, days_back))
    totals = metrics.user_totals(flagged)
    directory = dimensions.user_directory(users, accounts)
    joined = dimensions.join_totals_users(totals, directory)
    c = F.col
    return joined.select(
        "user_id", "email", "account_name", "first_name", "last_name", "logs", "exceptions",
        percent_label(c("exceptions"), c("logs")).alias("exception_pct"), "below_zero",
        percent_label(c("below_zero"), c("logs")).alias("below_zero_pct"))


# The report stated in SQL, in the staged shape: totals per user, exceptions
# per user and type, the user directory, then the one-to-many expansion.
# ``{log_filter}`` selects the logs; ``{exception_rule}`` and ``{below_rule}``
# are the flag rules; ``{group}`` optionally names a grouping column such as
# a run date, carried through every step.
EXCEPTION_REPORT_SQL = """
WITH logs AS (
  SELECT {group_select} user_id, coalesce(event_type, '-') AS event_type,
         physical_odometer_km, odometer_km, {exception_flag} AS exc, {below_flag} AS bz
  FROM {source}
  WHERE user_id IS NOT NULL AND {log_filter}
),
totals AS (
  SELECT {group_select} user_id, CAST(count(*) AS BIGINT) AS logs,
         CAST(sum(exc) AS BIGINT) AS exceptions, CAST(sum(bz) AS BIGINT) AS below_zero
  FROM logs GROUP BY {group_by} user_id
),
by_type AS (
  SELECT {group_select} user_id, event_type, CAST(count(*) AS BIGINT) AS n
  FROM logs WHERE exc = 1 GROUP BY {group_by} user_id, event_type
),
acc AS (SELECT id, max(name) AS name FROM accounts GROUP BY id),
dir AS (
  SELECT u.id AS user_id, max(u.email) AS email,
         max(CASE WHEN a.id IS NULL THEN '-' ELSE a.name END) AS account_name,
         max(u.first_name) AS first_name, max(u.last_name) AS last_name
  FROM vt_user u LEFT JOIN acc a ON u.account_id = a.id
  GROUP BY u.id
),
lines AS (
  SELECT {t_group_select} t.user_id, t.logs, t.exceptions, t.below_zero,
         coalesce(b.event_type, '-') AS event_type, b.n
  FROM totals t LEFT JOIN by_type b ON t.user_id = b.user_id {group_join}
),
body AS (
  SELECT {l_group_select} l.user_id, d.email, d.account_name, d.first_name, d.last_name,
         l.logs, l.exceptions, {exception_pct} AS exception_pct,
         l.below_zero, {below_zero_pct} AS below_zero_pct, l.event_type,
         CASE WHEN l.event_type = '-' THEN '-' ELSE CAST(l.n AS VARCHAR) END AS type_count,
         CASE WHEN l.event_type = '-' THEN '-' ELSE {type_pct} END AS type_pct
  FROM lines l LEFT JOIN dir d ON l.user_id = d.user_id
)
{final}"""

# Numbered report rows, then the empty-window row of every group without rows.
_NUMBERED_SQL = """SELECT {group_select}
       CAST(row_number() OVER ({partition} ORDER BY user_id, event_type) - 1 AS BIGINT) AS row_no,
       email, account_name, first_name, last_name, logs, exceptions, exception_pct,
       below_zero, below_zero_pct, event_type, type_count, type_pct
FROM body
UNION ALL
SELECT {empty_group_select} CAST(0 AS BIGINT), '-', '-', '-', '-', CAST(0 AS BIGINT), CAST(0 AS BIGINT),
       '-', CAST(0 AS BIGINT), '-', '-', '0', '-'
FROM {empty_groups}
WHERE NOT EXISTS (SELECT 1 FROM body {empty_match})
"""


def exception_report_sql(log_filter: str, fallback: bool = False, source: str = "driver_history",
                         group: str | None = None, groups: str | None = None,
                         numbered: bool = True) -> str:
    """:data:`EXCEPTION_REPORT_SQL` for one selection of logs.

    With ``group``, ``source`` must provide that column and ``groups`` is a
    relation of all its values, each getting its own numbering and its own
    empty row.  Without ``numbered``, the labelled lines are returned as they
    are, with ``user_id`` and no empty rows.
    """
    exc = rules.FALLBACK_EXCEPTION_RULE_SQL if fallback else rules.EXCEPTION_RULE_SQL
    below = rules.FALLBACK_BELOW_ZERO_RULE_SQL if fallback else rules.BELOW_ZERO_RULE_SQL
    g = {
        "group_select": f"{group}," if group else "",
        "group_by": f"{group}," if group else "",
        "t_group_select": f"t.{group}," if group else "",
        "l_group_select": f"l.{group}," if group else "",
        "group_join": f"AND t.{group} = b.{group}" if group else "",
        "partition": f"PARTITION BY {group}" if group else "",
        "empty_group_select": f"g.{group}," if group else "",
        "empty_groups": f"({groups}) g" if group else "(SELECT 1) g",
        "empty_match": f"WHERE body.{group} = g.{group}" if group else "",
    }
    final = _NUMBERED_SQL.format(**g) if numbered else "SELECT * FROM body"
    return EXCEPTION_REPORT_SQL.format(
        final=final, source=source, log_filter=log_filter,
        exception_flag=rules.flag_sql(exc), below_flag=rules.flag_sql(below),
        exception_pct=percent_label_sql("l.exceptions", "l.logs"),
        below_zero_pct=percent_label_sql("l.below_zero", "l.logs"),
        type_pct=percent_label_sql("l.n", "l.logs"), **g)


def trailing_report_sql(run_date, days_back: int = dates.TRAILING_DAYS_BACK, **kw) -> str:
    """SQL of :func:`trailing_report`."""
    first, last = dates.trailing_range(run_date, days_back)
    return exception_report_sql(dates.in_days_sql("create_date", first, last), **kw)


def daily_report_sql(run_date, days_back: int = dates.DAILY_DAYS_BACK) -> str:
    """SQL of :func:`daily_report`."""
    first, last = dates.previous_day_range(run_date, days_back)
    return exception_report_sql(dates.in_days_sql("create_date", first, last))


def user_totals_enriched_sql(run_date, days_back: int = dates.TRAILING_DAYS_BACK) -> str:
    """SQL of :func:`user_totals_enriched`."""
    first, last = dates.trailing_range(run_date, days_back)
    window = dates.in_days_sql("create_date", first, last)
    return f"""
WITH t AS (
  SELECT user_id, CAST(count(*) AS BIGINT) AS logs,
         CAST(sum({rules.flag_sql(rules.EXCEPTION_RULE_SQL)}) AS BIGINT) AS exceptions,
         CAST(sum({rules.flag_sql(rules.BELOW_ZERO_RULE_SQL)}) AS BIGINT) AS below_zero
  FROM driver_history WHERE user_id IS NOT NULL AND {window} GROUP BY user_id
),
d AS ({dimensions.USER_DIRECTORY_SQL})
SELECT t.user_id, d.email, d.account_name, d.first_name, d.last_name, t.logs, t.exceptions,
       {percent_label_sql('t.exceptions', 't.logs')} AS exception_pct, t.below_zero,
       {percent_label_sql('t.below_zero', 't.logs')} AS below_zero_pct
FROM t LEFT JOIN d ON t.user_id = d.user_id
"""


def report_bundle_sql(run_date) -> str:
    """SQL of the two labelled reports of a nightly run."""
    return (f"SELECT 'trailing' AS report, * FROM ({trailing_report_sql(run_date)}) a "
            f"UNION ALL SELECT 'daily' AS report, * FROM ({daily_report_sql(run_date)}) b")
