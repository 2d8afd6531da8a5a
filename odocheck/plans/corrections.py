"""Daily reports that later logs have changed.

The daily report of run date D covers the day D-1 and is sent early on D.  A log
that the server receives afterwards changes the day's figures.  Both versions of
a driver's figures come from one grouped pass over the log: a log counts for the
sent version if it had been received by then, and always for the final one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odocheck.functions import dates
from odocheck.functions import flags as rules
from odocheck.functions.labels import percent_label, percent_label_sql
from odocheck.operators import dimensions, flags, windows

#: When the daily report is sent, after midnight of the run date.
SENT_AT = dt.timedelta(hours=6)


def daily_report_corrections(history: DataFrame, users: DataFrame, accounts: DataFrame,
                             first_run, last_run, sent_at: dt.timedelta = SENT_AT) -> DataFrame:
    """Drivers whose figures in a sent daily report later logs changed, with the sent and the final figures.

    One row per run date and driver with a log that the report did not hold.
    A log without an upload time was never held.  A driver missing from the sent
    report has zeros and the percentage ``-``.
    """
    one_day = dt.timedelta(days=1)
    logs = flags.flag_exceptions(windows.filter_days(
        history, dates.as_date(first_run) - one_day, dates.as_date(last_run) - one_day)).where("user_id IS NOT NULL")
    run_date = F.date_add(dates.log_day(F.col("create_date")), 1)
    sent = run_date.cast("timestamp_ntz") + F.lit(sent_at)
    held = F.when(F.col("upload_date") <= sent, 1).otherwise(0)
    counted = {"logs": F.lit(1), "exceptions": F.col("is_exception"), "below_zero": F.col("is_below_zero")}
    figures = (logs.groupBy(run_date.alias("run_date"), "user_id")
               .agg(*[F.sum(one * held).cast("long").alias(f"{name}_sent") for name, one in counted.items()],
                    *[F.sum(one).cast("long").alias(f"{name}_final") for name, one in counted.items()])
               .where("logs_sent < logs_final"))
    named = dimensions.join_totals_users(figures, dimensions.user_directory(users, accounts))

    def version(name: str) -> list:
        return [f"logs_{name}", f"exceptions_{name}", f"below_zero_{name}",
                percent_label(F.col(f"exceptions_{name}"), F.col(f"logs_{name}")).alias(f"exception_pct_{name}")]

    return named.select("run_date", "user_id", "email", "account_name", *version("sent"), *version("final"))


def daily_report_corrections_sql(first_run, last_run) -> str:
    """SQL of :func:`daily_report_corrections` with reports sent at six o'clock."""
    first, last = (dates.as_date(d) - dt.timedelta(days=1) for d in (first_run, last_run))
    return f"""
WITH logs AS (
  SELECT user_id, CAST(create_date AS DATE) + 1 AS run_date,
         {rules.flag_sql(rules.EXCEPTION_RULE_SQL)} AS e, {rules.flag_sql(rules.BELOW_ZERO_RULE_SQL)} AS b,
         coalesce(upload_date <= CAST(create_date AS DATE) + INTERVAL 30 HOUR, FALSE) AS held
  FROM driver_history WHERE user_id IS NOT NULL AND {dates.in_days_sql('create_date', first, last)}
),
totals AS (
  SELECT run_date, user_id, count(*) FILTER (held) AS ls, coalesce(sum(e) FILTER (held), 0) AS es,
         coalesce(sum(b) FILTER (held), 0) AS bs, count(*) AS lf, sum(e) AS ef, sum(b) AS bf
  FROM logs GROUP BY run_date, user_id
)
SELECT t.run_date, t.user_id, d.email, d.account_name, t.ls, CAST(t.es AS BIGINT), CAST(t.bs AS BIGINT),
       {percent_label_sql('t.es', 't.ls')}, t.lf, CAST(t.ef AS BIGINT), CAST(t.bf AS BIGINT), {percent_label_sql('t.ef', 't.lf')}
FROM totals t LEFT JOIN ({dimensions.USER_DIRECTORY_SQL}) d ON t.user_id = d.user_id
WHERE t.ls < t.lf
"""
