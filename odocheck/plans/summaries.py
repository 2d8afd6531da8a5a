"""Summaries around the report: by account, by event type, by day, rankings.

Distinct driver counts are exact and computed in two levels, first per
(day or key, user), then per key, so no ``count(DISTINCT)`` expansion is
needed and both levels aggregate partially before their shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from odocheck.functions import dates
from odocheck.functions import flags as rules
from odocheck.functions.labels import percent_label, percent_label_sql
from odocheck.operators import dimensions, flags, metrics, windows
from odocheck.plans import reports


def _count() -> F.Column:
    return F.count(F.lit(1))


def _trailing_flagged(history: DataFrame, run_date, days_back=dates.TRAILING_DAYS_BACK) -> DataFrame:
    return flags.flag_exceptions(windows.filter_trailing_window(history, run_date, days_back))


def _user_accounts(users: DataFrame, accounts: DataFrame) -> DataFrame:
    return dimensions.user_dimension(users, accounts).select("user_id", "account_id")


def account_exception_summary(history, users, accounts, run_date,
                              days_back=dates.TRAILING_DAYS_BACK) -> DataFrame:
    """Per carrier account: drivers, drivers with exceptions, logs, exceptions, below zero.

    A user belongs to the greatest of its account references that names an
    existing account; users without one (unknown users included) form the
    NULL account.
    """
    totals = metrics.user_totals(_trailing_flagged(history, run_date, days_back))
    per_user = totals.join(_user_accounts(users, accounts), "user_id", "left")
    per_account = per_user.groupBy("account_id").agg(
        _count().alias("drivers"),
        F.sum(F.when(F.col("exceptions") >= 1, 1).otherwise(0)).cast("long").alias("exception_drivers"),
        F.sum("logs").cast("long").alias("logs"),
        F.sum("exceptions").cast("long").alias("exceptions"),
        F.sum("below_zero").cast("long").alias("below_zero"))
    names = dimensions.account_names(accounts).withColumnRenamed("name", "account_name")
    return (per_account.join(names, "account_id", "left")
            .select("account_id", "account_name", "drivers", "exception_drivers", "logs",
                    "exceptions", "below_zero",
                    percent_label(F.col("exceptions"), F.col("logs")).alias("exception_pct")))


def event_type_exception_summary(history, run_date, days_back=dates.TRAILING_DAYS_BACK,
                                 exempt=rules.EXEMPT_EVENT_TYPES) -> DataFrame:
    """Per event type in the trailing window: logs, bad readings, exceptions, drivers.

    ``bad_readings`` counts zero and negative readings whether or not the
    type is exempt, so ``bad_readings - exceptions`` is what the exemption
    removes.
    """
    flagged = _trailing_flagged(history, run_date, days_back)
    bad = F.when(F.col("physical_odometer_km") <= 0, 1).otherwise(0)
    per_user = flagged.groupBy("event_type", "user_id").agg(
        _count().alias("logs"), F.sum(bad).cast("long").alias("bad_readings"),
        F.sum("is_exception").cast("long").alias("exceptions"),
        F.sum("is_below_zero").cast("long").alias("below_zero"))
    return (per_user.groupBy("event_type").agg(
        F.sum("logs").cast("long").alias("logs"),
        F.sum("bad_readings").cast("long").alias("bad_readings"),
        F.sum("exceptions").cast("long").alias("exceptions"),
        F.sum("below_zero").cast("long").alias("below_zero"),
        F.count("user_id").alias("drivers"))
        .select("event_type", rules.is_exempt(F.col("event_type"), exempt).alias("exempt"),
                "logs", "bad_readings", "exceptions", "below_zero", "drivers"))


def top_exception_users(history, users, accounts, run_date, top: int = 20,
                        days_back=dates.TRAILING_DAYS_BACK) -> DataFrame:
    """The ``top`` drivers by exceptions (then logs, then lowest id), ranked from 1.

    The ranking runs on the per-driver totals alone (``orderBy().limit()`` is a
    per-partition top-k and a merge of ``top`` rows per partition); only the
    chosen drivers are then looked up in the user directory, which is first cut
    down to them by a semi-join against those ``top`` ids.
    """
    totals = metrics.user_totals(_trailing_flagged(history, run_date, days_back))
    order = [F.col("exceptions").desc(), F.col("logs").desc(), F.col("user_id").asc()]
    best = totals.where(F.col("exceptions") >= 1).orderBy(*order).limit(top)
    directory = dimensions.user_directory(users, accounts)
    chosen = directory.join(F.broadcast(best.select("user_id")), "user_id", "left_semi")
    ranked = best.join(chosen.select("user_id", "email", "account_name"), "user_id", "left")
    return ranked.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank_no"),
        "user_id", "email", "account_name", "logs", "exceptions",
        percent_label(F.col("exceptions"), F.col("logs")).alias("exception_pct"))


def inactive_users(history, users, accounts, run_date,
                   days_back=dates.TRAILING_DAYS_BACK) -> DataFrame:
    """Users without a log in the trailing window, with their last log before it.

    One partial aggregation per driver over a single scan of the log yields
    both facts: whether the driver logged in the window, and the latest log
    before the window starts.
    """
    first, last = dates.trailing_range(run_date, days_back)
    created = F.col("create_date")
    per_user = (history.where(F.col("user_id").isNotNull() & created.isNotNull())
                .groupBy("user_id")
                .agg(F.max(F.when(dates.in_days(created, first, last), F.lit(1))).alias("_active"),
                     F.max(F.when(created < dates.midnight(first), created)).alias("last_log")))
    directory = dimensions.user_directory(users, accounts)
    return (directory.join(per_user, "user_id", "left")
            .where(F.col("_active").isNull())
            .select("user_id", "email", "account_name", "last_log"))


def _dated_flagged(history: DataFrame) -> DataFrame:
    return (flags.flag_exceptions(history.where(F.col("create_date").isNotNull()))
            .withColumn("log_day", dates.log_day(F.col("create_date"))))


def daily_active_users_by_account(history, users, accounts) -> DataFrame:
    """Per day and account: logs, active drivers and drivers with an exception."""
    flagged = _dated_flagged(history).where(F.col("user_id").isNotNull())
    per_user_day = flagged.groupBy("user_id", "log_day").agg(
        _count().alias("logs"), F.max("is_exception").alias("any_exception"))
    joined = per_user_day.join(_user_accounts(users, accounts), "user_id", "left")
    return joined.groupBy("log_day", "account_id").agg(
        F.sum("logs").cast("long").alias("logs"),
        _count().alias("active_drivers"),
        F.sum("any_exception").cast("long").alias("exception_drivers"))


def daily_exception_trend(history) -> DataFrame:
    """Fleet-wide per day: logs, exceptions, below zero, drivers, drivers with exceptions."""
    per_user_day = _dated_flagged(history).groupBy("log_day", "user_id").agg(
        _count().alias("logs"), F.sum("is_exception").cast("long").alias("exceptions"),
        F.sum("is_below_zero").cast("long").alias("below_zero"),
        F.max("is_exception").alias("any_exception"))
    per_day = per_user_day.groupBy("log_day").agg(
        F.sum("logs").cast("long").alias("logs"),
        F.sum("exceptions").cast("long").alias("exceptions"),
        F.sum("below_zero").cast("long").alias("below_zero"),
        F.count("user_id").alias("drivers"),
        F.sum(F.when(F.col("user_id").isNotNull(), F.col("any_exception")).otherwise(0))
        .cast("long").alias("exception_drivers"))
    return per_day.withColumn("exception_pct", percent_label(F.col("exceptions"), F.col("logs")))


def exception_change_day_over_day(history, run_date) -> DataFrame:
    """Per driver: logs and exceptions on D-2 and on D-1, and the change in exceptions."""
    d = dates.as_date(run_date)
    prev, last = d - dt.timedelta(days=2), d - dt.timedelta(days=1)
    flagged = (flags.flag_exceptions(windows.filter_days(history, prev, last))
               .where(F.col("user_id").isNotNull()))
    on_last = dates.log_day(F.col("create_date")) == F.lit(last)

    def tally(cond, value):
        return F.sum(F.when(cond, value).otherwise(0)).cast("long")

    out = flagged.groupBy("user_id").agg(
        tally(~on_last, F.lit(1)).alias("logs_prev"),
        tally(~on_last, F.col("is_exception")).alias("exceptions_prev"),
        tally(on_last, F.lit(1)).alias("logs_last"),
        tally(on_last, F.col("is_exception")).alias("exceptions_last"))
    return out.withColumn("exception_change", F.col("exceptions_last") - F.col("exceptions_prev"))


def late_logs(history, report_hour: int = 6, days_back=dates.TRAILING_DAYS_BACK) -> DataFrame:
    """Per event day X: logs, and those uploaded after the daily (X+1) and last trailing (X+8) runs.

    Reports run at ``report_hour`` o'clock on their run date.
    """
    rows = _dated_flagged(history.where(F.col("upload_date").isNotNull()))

    def run_moment(offset_days: int) -> F.Column:
        day = F.date_add(F.col("log_day"), offset_days)
        return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day),
                                    F.lit(report_hour), F.lit(0), F.lit(0))

    missed_daily = F.col("upload_date") > run_moment(1)
    missed_all = F.col("upload_date") > run_moment(days_back)

    def flag(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    return rows.groupBy("log_day").agg(
        _count().alias("logs"), flag(missed_daily).alias("missed_daily"),
        flag(missed_all).alias("missed_all"),
        flag(missed_daily & (F.col("is_exception") == 1)).alias("missed_exceptions"))


def approx_daily_exception_users(history, rsd: float = 0.01) -> DataFrame:
    """Per day with an exception, an estimate of the distinct drivers with one (HyperLogLog++)."""
    exc = _dated_flagged(history).where(F.col("user_id").isNotNull() & (F.col("is_exception") == 1))
    return exc.groupBy("log_day").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("exception_drivers_est"))


def approx_exception_rate_quantiles(history, users, accounts, run_date, accuracy: int = 10000,
                                    days_back=dates.TRAILING_DAYS_BACK) -> DataFrame:
    """Per account: drivers, and approximate median and 90th percentile of exception shares."""
    totals = metrics.user_totals(_trailing_flagged(history, run_date, days_back))
    per_user = (totals.join(_user_accounts(users, accounts), "user_id", "left")
                .withColumn("share", F.col("exceptions") / F.col("logs")))
    q = F.percentile_approx("share", [0.5, 0.9], accuracy)
    return (per_user.groupBy("account_id").agg(_count().alias("drivers"), q.alias("_q"))
            .select("account_id", "drivers", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


# --- the same summaries stated in SQL --------------------------------------------

def _flagged_all_sql(where: str = "TRUE") -> str:
    return (f"SELECT *, coalesce(event_type, '-') AS et, "
            f"{rules.flag_sql(rules.EXCEPTION_RULE_SQL)} AS exc, "
            f"{rules.flag_sql(rules.BELOW_ZERO_RULE_SQL)} AS bz "
            f"FROM driver_history WHERE {where}")


def _trailing_totals_sql(run_date, days_back=dates.TRAILING_DAYS_BACK) -> str:
    first, last = dates.trailing_range(run_date, days_back)
    return (f"SELECT user_id, CAST(count(*) AS BIGINT) AS logs, CAST(sum(exc) AS BIGINT) AS exceptions, "
            f"CAST(sum(bz) AS BIGINT) AS below_zero "
            f"FROM ({_flagged_all_sql(dates.in_days_sql('create_date', first, last))}) f "
            f"WHERE user_id IS NOT NULL GROUP BY user_id")


def account_exception_summary_sql(run_date) -> str:
    """SQL of :func:`account_exception_summary`."""
    return f"""
WITH t AS ({_trailing_totals_sql(run_date)}),
ua AS ({dimensions.USER_ACCOUNT_SQL}),
per AS (
  SELECT ua.account_id, t.* FROM t LEFT JOIN ua ON t.user_id = ua.user_id
)
SELECT p.account_id, n.name AS account_name, CAST(count(*) AS BIGINT) AS drivers,
       CAST(sum(CASE WHEN exceptions >= 1 THEN 1 ELSE 0 END) AS BIGINT) AS exception_drivers,
       CAST(sum(logs) AS BIGINT) AS logs, CAST(sum(exceptions) AS BIGINT) AS exceptions,
       CAST(sum(below_zero) AS BIGINT) AS below_zero,
       {percent_label_sql('sum(exceptions)', 'sum(logs)')} AS exception_pct
FROM per p LEFT JOIN (SELECT id, max(name) AS name FROM accounts GROUP BY id) n ON p.account_id = n.id
GROUP BY p.account_id, n.name
"""


def event_type_exception_summary_sql(run_date) -> str:
    """SQL of :func:`event_type_exception_summary`."""
    first, last = dates.trailing_range(run_date)
    exempt = ", ".join(f"'{t}'" for t in rules.EXEMPT_EVENT_TYPES)
    return f"""
SELECT et AS event_type, et IN ({exempt}) AS exempt, CAST(count(*) AS BIGINT) AS logs,
       CAST(sum(CASE WHEN physical_odometer_km <= 0 THEN 1 ELSE 0 END) AS BIGINT) AS bad_readings,
       CAST(sum(exc) AS BIGINT) AS exceptions, CAST(sum(bz) AS BIGINT) AS below_zero,
       CAST(count(DISTINCT user_id) AS BIGINT) AS drivers
FROM ({_flagged_all_sql(dates.in_days_sql('create_date', first, last))}) f
GROUP BY et
"""


def top_exception_users_sql(run_date, top: int = 20) -> str:
    """SQL of :func:`top_exception_users`."""
    return f"""
WITH e AS ({reports.user_totals_enriched_sql(run_date)})
SELECT CAST(row_number() OVER (ORDER BY exceptions DESC, logs DESC, user_id) AS INTEGER) AS rank_no,
       user_id, email, account_name, logs, exceptions, exception_pct
FROM e WHERE exceptions >= 1
ORDER BY exceptions DESC, logs DESC, user_id
LIMIT {top}
"""


def inactive_users_sql(run_date) -> str:
    """SQL of :func:`inactive_users`."""
    first, last = dates.trailing_range(run_date)
    return f"""
WITH d AS ({dimensions.USER_DIRECTORY_SQL})
SELECT d.user_id, d.email, d.account_name,
       (SELECT max(h.create_date) FROM driver_history h
         WHERE h.user_id = d.user_id AND h.create_date < TIMESTAMP '{first.isoformat()} 00:00:00') AS last_log
FROM d
WHERE NOT EXISTS (SELECT 1 FROM driver_history h
                  WHERE h.user_id = d.user_id AND {dates.in_days_sql('h.create_date', first, last)})
"""


DAILY_ACTIVE_USERS_BY_ACCOUNT_SQL = """
WITH f AS ({flagged}),
ua AS ({user_account})
SELECT CAST(f.create_date AS DATE) AS log_day, ua.account_id, CAST(count(*) AS BIGINT) AS logs,
       CAST(count(DISTINCT f.user_id) AS BIGINT) AS active_drivers,
       CAST(count(DISTINCT CASE WHEN f.exc = 1 THEN f.user_id END) AS BIGINT) AS exception_drivers
FROM f LEFT JOIN ua ON f.user_id = ua.user_id
WHERE f.user_id IS NOT NULL AND f.create_date IS NOT NULL
GROUP BY CAST(f.create_date AS DATE), ua.account_id
"""


def daily_active_users_by_account_sql() -> str:
    """SQL of :func:`daily_active_users_by_account`."""
    return DAILY_ACTIVE_USERS_BY_ACCOUNT_SQL.format(flagged=_flagged_all_sql(),
                                                    user_account=dimensions.USER_ACCOUNT_SQL)


def daily_exception_trend_sql() -> str:
    """SQL of :func:`daily_exception_trend`."""
    return f"""
SELECT CAST(create_date AS DATE) AS log_day, CAST(count(*) AS BIGINT) AS logs,
       CAST(sum(exc) AS BIGINT) AS exceptions, CAST(sum(bz) AS BIGINT) AS below_zero,
       CAST(count(DISTINCT user_id) AS BIGINT) AS drivers,
       CAST(count(DISTINCT CASE WHEN exc = 1 THEN user_id END) AS BIGINT) AS exception_drivers,
       {percent_label_sql('sum(exc)', 'count(*)')} AS exception_pct
FROM ({_flagged_all_sql('create_date IS NOT NULL')}) f
GROUP BY CAST(create_date AS DATE)
"""


def exception_change_day_over_day_sql(run_date) -> str:
    """SQL of :func:`exception_change_day_over_day`."""
    d = dates.as_date(run_date)
    prev, last = d - dt.timedelta(days=2), d - dt.timedelta(days=1)
    window = dates.in_days_sql("create_date", prev, last)
    is_last = f"CAST(create_date AS DATE) = DATE '{last.isoformat()}'"
    return f"""
SELECT user_id,
       CAST(sum(CASE WHEN NOT ({is_last}) THEN 1 ELSE 0 END) AS BIGINT) AS logs_prev,
       CAST(sum(CASE WHEN NOT ({is_last}) THEN exc ELSE 0 END) AS BIGINT) AS exceptions_prev,
       CAST(sum(CASE WHEN {is_last} THEN 1 ELSE 0 END) AS BIGINT) AS logs_last,
       CAST(sum(CASE WHEN {is_last} THEN exc ELSE 0 END) AS BIGINT) AS exceptions_last,
       CAST(sum(CASE WHEN {is_last} THEN exc ELSE 0 END)
            - sum(CASE WHEN NOT ({is_last}) THEN exc ELSE 0 END) AS BIGINT) AS exception_change
FROM ({_flagged_all_sql(window)}) f
WHERE user_id IS NOT NULL
GROUP BY user_id
"""


def late_logs_sql(report_hour: int = 6, days_back=dates.TRAILING_DAYS_BACK) -> str:
    """SQL of :func:`late_logs`."""
    def moment(days):
        return f"(CAST(CAST(create_date AS DATE) AS TIMESTAMP) + INTERVAL '{days} days' + INTERVAL '{report_hour} hours')"
    return f"""
SELECT CAST(create_date AS DATE) AS log_day, CAST(count(*) AS BIGINT) AS logs,
       CAST(sum(CASE WHEN upload_date > {moment(1)} THEN 1 ELSE 0 END) AS BIGINT) AS missed_daily,
       CAST(sum(CASE WHEN upload_date > {moment(days_back)} THEN 1 ELSE 0 END) AS BIGINT) AS missed_all,
       CAST(sum(CASE WHEN upload_date > {moment(1)} AND exc = 1 THEN 1 ELSE 0 END) AS BIGINT)
         AS missed_exceptions
FROM ({_flagged_all_sql('create_date IS NOT NULL AND upload_date IS NOT NULL')}) f
GROUP BY CAST(create_date AS DATE)
"""
