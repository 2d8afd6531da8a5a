"""Per-user metrics of flagged logs.

Logs with a NULL ``user_id`` belong to no driver and are left out of every
per-user metric.  All counts are over rows, so repeated rows each count.

The report uses :func:`report_lines`, which reads the flagged logs once: it
groups by user and *exception type* (the event type of an exception, NULL
for every other log), a grouping Spark aggregates partially before the
shuffle, so even a device holding a large share of all logs sends only one
row per type and map task across the network.  The per-user totals are then
window sums over that small result.  :func:`user_totals`,
:func:`exceptions_by_type` and :func:`join_totals_exceptions` are the same
steps as separate operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from odocheck.functions import dates
from odocheck.functions.flags import MISSING


def _drivers(flagged: DataFrame) -> DataFrame:
    return flagged.where(F.col("user_id").isNotNull())


def _count() -> F.Column:
    return F.count(F.lit(1))


def user_totals(flagged: DataFrame) -> DataFrame:
    """Per user: ``logs``, ``exceptions`` and ``below_zero``."""
    return (_drivers(flagged).groupBy("user_id")
            .agg(_count().alias("logs"),
                 F.sum("is_exception").cast("long").alias("exceptions"),
                 F.sum("is_below_zero").cast("long").alias("below_zero")))


def exceptions_by_type(flagged: DataFrame) -> DataFrame:
    """Per user and (filled) event type with at least one exception: ``exceptions``."""
    return (_drivers(flagged).where(F.col("is_exception") == 1)
            .groupBy("user_id", "event_type").agg(_count().alias("exceptions")))


def join_totals_exceptions(totals: DataFrame, by_type: DataFrame) -> DataFrame:
    """Each user's totals once per exception type; a clean user gets one ``-`` row."""
    typed = by_type.withColumnRenamed("exceptions", "type_exceptions")
    return (totals.join(typed, "user_id", "left")
            .withColumn("event_type", F.coalesce(F.col("event_type"), F.lit(MISSING))))


def exception_kind_counts(flagged: DataFrame, group_cols=()) -> DataFrame:
    """Per group, user and exception kind: ``n`` logs and ``below`` below-zero readings.

    The kind is the event type of an exception and NULL for every other log.
    """
    kind = F.when(F.col("is_exception") == 1, F.col("event_type"))
    return (_drivers(flagged).groupBy(*group_cols, "user_id", kind.alias("kind"))
            .agg(_count().alias("n"), F.sum("is_below_zero").cast("long").alias("below")))


def lines_from_kind_counts(per_kind: DataFrame, group_cols=()) -> DataFrame:
    """Report lines from :func:`exception_kind_counts`, within each group."""
    user = Window.partitionBy(*group_cols, "user_id")
    counted = per_kind.select(
        *group_cols, "user_id", "kind", "n",
        F.sum("n").over(user).alias("logs"),
        F.sum(F.when(F.col("kind").isNotNull(), F.col("n")).otherwise(F.lit(0))).over(user)
        .cast("long").alias("exceptions"),
        F.sum("below").over(user).cast("long").alias("below_zero"))
    return (counted.where(F.col("kind").isNotNull() | (F.col("exceptions") == 0))
            .select(*group_cols, "user_id",
                    F.coalesce(F.col("kind"), F.lit(MISSING)).alias("event_type"),
                    F.col("logs").cast("long").alias("logs"), "exceptions", "below_zero",
                    F.when(F.col("kind").isNotNull(), F.col("n")).alias("type_exceptions")))


def report_lines(flagged: DataFrame, group_cols=()) -> DataFrame:
    """Report lines: one per user and exception type, or one ``-`` line for a clean user.

    Columns: the ``group_cols``, user_id, event_type, logs, exceptions,
    below_zero and type_exceptions (the exceptions of that type; NULL on a
    clean user's line).
    """
    return lines_from_kind_counts(exception_kind_counts(flagged, group_cols), group_cols)


def user_daily_totals(flagged: DataFrame) -> DataFrame:
    """Per user and calendar day of ``create_date``: logs, exceptions and below_zero."""
    logs = _drivers(flagged).where(F.col("create_date").isNotNull())
    return (logs.groupBy("user_id", dates.log_day(F.col("create_date")).alias("log_day"))
            .agg(_count().alias("logs"),
                 F.sum("is_exception").cast("long").alias("exceptions"),
                 F.sum("is_below_zero").cast("long").alias("below_zero")))


def user_totals_sql(flagged: str) -> str:
    """SQL of :func:`user_totals` over a flagged relation given as SQL."""
    return ("SELECT user_id, CAST(count(*) AS BIGINT) AS logs, "
            "CAST(sum(is_exception) AS BIGINT) AS exceptions, "
            "CAST(sum(is_below_zero) AS BIGINT) AS below_zero "
            f"FROM ({flagged}) f WHERE user_id IS NOT NULL GROUP BY user_id")


def exceptions_by_type_sql(flagged: str) -> str:
    """SQL of :func:`exceptions_by_type` over a flagged relation given as SQL."""
    return ("SELECT user_id, event_type, CAST(count(*) AS BIGINT) AS exceptions "
            f"FROM ({flagged}) f WHERE user_id IS NOT NULL AND is_exception = 1 "
            "GROUP BY user_id, event_type")


def user_daily_totals_sql(flagged: str) -> str:
    """SQL of :func:`user_daily_totals` over a flagged relation given as SQL."""
    return ("SELECT user_id, CAST(create_date AS DATE) AS log_day, CAST(count(*) AS BIGINT) AS logs, "
            "CAST(sum(is_exception) AS BIGINT) AS exceptions, "
            "CAST(sum(is_below_zero) AS BIGINT) AS below_zero "
            f"FROM ({flagged}) f WHERE user_id IS NOT NULL AND create_date IS NOT NULL "
            "GROUP BY user_id, CAST(create_date AS DATE)")
