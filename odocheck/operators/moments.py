"""Neighbours in time of each driver's logs.

One device may hold a large share of the log, so its rows are never put in
order as a whole.  They are ordered within (driver, minute) pieces, and the last
moment of a piece takes its successor from one summary row for each of the
driver's minutes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from odocheck.functions import dates

MICROS_PER_MINUTE = 60_000_000
#: Logs that a task puts in order, on average.
TASK_LOGS = 250_000


def parts_of(history: DataFrame) -> int:
    """Into how many parts to deal the log's driver-minutes, so that a task's memory doesn't grow with the log.

    Spark would merge parts by their compressed size, and logs compress well.
    """
    return max(history.sparkSession.sparkContext.defaultParallelism, history.count() // TASK_LOGS + 1)


def wall_clock_micros(ts: Column) -> Column:
    """Microseconds from 1970 to a wall-clock timestamp, whatever the session's time zone."""
    return F.unix_micros(dates.wall_clock_instant(ts))


def wall_clock(micros: Column) -> Column:
    """The wall-clock timestamp of :func:`wall_clock_micros`."""
    seconds = (micros.cast("decimal(19,0)") / 1_000_000).cast("decimal(18,6)")
    return dates.midnight("1970-01-01") + F.make_dt_interval(secs=seconds)


def with_next_moment(moments: DataFrame, parts: int) -> DataFrame:
    """``moments`` with ``following``, a struct of all columns of the driver's next moment.

    ``moments`` has one row for each ``user_id`` and ``at`` (microseconds).
    ``following`` is NULL at a driver's last moment.  ``parts`` is how many parts
    they are dealt to (:func:`parts_of`).  As both sides of the join
    need all columns, they share one shuffle of the moments.
    """
    # The join would add the filter to one side only, and the sides would no longer be alike.
    pieces = (moments.withColumn("_minute", F.floor(F.col("at") / MICROS_PER_MINUTE))
              .where("user_id IS NOT NULL AND _minute IS NOT NULL").repartition(parts, "user_id", "_minute"))
    this = F.struct(*moments.columns)
    within = Window.partitionBy("user_id", "_minute").orderBy("at")
    minutes = pieces.groupBy("user_id", "_minute").agg(F.min_by(this, "at").alias("_first"))
    later = minutes.select("user_id", "_minute", F.lead("_first").over(
        Window.partitionBy("user_id").orderBy("_minute")).alias("_later"))
    return (pieces.withColumn("_next", F.lead(this).over(within)).join(later, ["user_id", "_minute"])
            .select(*moments.columns, F.coalesce("_next", "_later").alias("following")))
