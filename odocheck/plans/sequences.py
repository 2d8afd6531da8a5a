"""Sequence checks on each driver's readings in event order.

An odometer regression is a log whose physical reading is lower than the
driver's previous usable reading (present, not NaN, above zero; zero and
negative readings are exceptions and are reported elsewhere).  Logs are
ordered by event time, then upload time (missing last), then reading, then event type.

Comparing neighbours needs the driver's rows in order, and one device may
hold a large share of the log.  The rows are therefore ordered within
(driver, minute) pieces only; the first row of a piece takes the last reading
of the driver's previous non-empty minute, found from one summary row per
(driver, minute).  No task ever holds more than one driver-minute of rows.

A fault episode is an unbroken spell of odometer exceptions.  What ends it is
a good reading, so the number of good moments that a driver had before a moment
names its episode.  That number is counted within the same pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from odocheck.functions import dates
from odocheck.functions import flags as rules
from odocheck.operators import flags
from odocheck.operators.moments import parts_of

_LAST_UPLOAD = "9999-12-31 00:00:00"


def _minute() -> F.Column:
    """The number of the minute of ``create_date``."""
    day, hour, minute = F.unix_date(F.to_date("create_date")).cast("long"), F.hour("create_date"), F.minute("create_date")
    return ((day * 24 + hour) * 60 + minute).alias("_minute")


def _usable(history: DataFrame) -> DataFrame:
    reading = F.col("physical_odometer_km")
    return (history.where(F.col("user_id").isNotNull() & F.col("create_date").isNotNull()
                          & reading.isNotNull() & ~F.isnan(reading) & (reading > 0))
            .select("user_id", rules.filled_event_type(F.col("event_type")).alias("event_type"),
                    "create_date", "physical_odometer_km",
                    F.coalesce(F.col("upload_date"), dates.ntz_literal(_LAST_UPLOAD)).alias("_uploaded"),
                    _minute()))


def odometer_regressions(history: DataFrame) -> DataFrame:
    """Logs whose reading fell below the driver's previous reading, with that reading and the drop."""
    logs = _usable(history)
    order = ["create_date", "_uploaded", "physical_odometer_km", "event_type"]
    within = Window.partitionBy("user_id", "_minute").orderBy(*order)
    seq = logs.select(
        "*",
        F.lag("physical_odometer_km").over(within).alias("_prev_km"),
        F.lag("create_date").over(within).alias("_prev_at"))
    last_key = F.struct(*[F.col(c) for c in order])
    minutes = (logs.groupBy("user_id", "_minute")
             .agg(F.max_by(F.struct("physical_odometer_km", "create_date"), last_key).alias("_last")))
    earlier = minutes.select(
        "user_id", "_minute",
        F.lag("_last").over(Window.partitionBy("user_id").orderBy("_minute")).alias("_before"))
    joined = seq.join(earlier, ["user_id", "_minute"])
    previous_km = F.coalesce(F.col("_prev_km"), F.col("_before.physical_odometer_km"))
    previous_at = F.when(F.col("_prev_km").isNotNull(), F.col("_prev_at")) \
        .otherwise(F.col("_before.create_date"))
    return (joined.select("user_id", "event_type", "create_date", "physical_odometer_km",
                          previous_km.alias("previous_km"), previous_at.alias("previous_create_date"))
            .where(F.col("physical_odometer_km") < F.col("previous_km"))
            .withColumn("drop_km", F.col("previous_km") - F.col("physical_odometer_km")))


# The same check stated in SQL, with one window over each driver's whole sequence.
ODOMETER_REGRESSIONS_SQL = f"""
WITH logs AS (
  SELECT user_id, coalesce(event_type, '-') AS event_type, create_date, physical_odometer_km,
         coalesce(upload_date, TIMESTAMP '{_LAST_UPLOAD}') AS uploaded
  FROM driver_history
  WHERE user_id IS NOT NULL AND create_date IS NOT NULL AND physical_odometer_km IS NOT NULL
    AND NOT isnan(physical_odometer_km) AND physical_odometer_km > 0
),
seq AS (
  SELECT *,
         lag(physical_odometer_km) OVER w AS previous_km,
         lag(create_date) OVER w AS previous_create_date
  FROM logs
  WINDOW w AS (PARTITION BY user_id ORDER BY create_date, uploaded, physical_odometer_km, event_type)
)
SELECT user_id, event_type, create_date, physical_odometer_km, previous_km, previous_create_date,
       previous_km - physical_odometer_km AS drop_km
FROM seq WHERE physical_odometer_km < previous_km
"""


def odometer_fault_episodes(history: DataFrame) -> DataFrame:
    """Each driver's unbroken spells of odometer exceptions: start, end, exceptions and recovery.

    All logs of a driver at one time are one moment.  It is bad if it holds an
    exception, else good if it holds a physical reading above zero, else ignored.
    An episode lasts until the driver's next good moment, ``recovered_at``, which
    is NULL while there is none.  Logs without a driver or a time are left out.
    """
    reading = F.col("physical_odometer_km")
    logs = (flags.flag_exceptions(history).where("user_id IS NOT NULL AND create_date IS NOT NULL")
            .select("user_id", _minute(), "create_date", "is_exception",
                    ((reading > 0) & ~F.isnan(reading)).alias("_works")))
    # Dealt by driver and minute once: the moments, their order and the minutes' sums all keep to that.
    moments = (logs.where("is_exception = 1 OR _works").repartition(parts_of(history), "user_id", "_minute")
               .groupBy("user_id", "_minute", "create_date").agg(F.sum("is_exception").alias("exceptions"))
               .withColumn("_good", F.when(F.col("exceptions") == 0, 1).otherwise(0)))
    earlier_minutes = Window.partitionBy("user_id").orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = (moments.groupBy("user_id", "_minute").agg(F.sum("_good").alias("_good"))
               .select("user_id", "_minute", F.coalesce(F.sum("_good").over(earlier_minutes), F.lit(0)).alias("_before")))
    earlier_moments = (Window.partitionBy("user_id", "_minute").orderBy("create_date")
                       .rowsBetween(Window.unboundedPreceding, -1))
    within = F.coalesce(F.sum("_good").over(earlier_moments), F.lit(0))
    numbered = moments.withColumn("_within", within).join(minutes, ["user_id", "_minute"])
    bad, at = F.col("_good") == 0, F.col("create_date")
    return (numbered.groupBy("user_id", (F.col("_before") + F.col("_within")).alias("_episode"))
            .agg(F.min(F.when(bad, at)).alias("first_exception"), F.max(F.when(bad, at)).alias("last_exception"),
                 F.max(F.when(~bad, at)).alias("recovered_at"), F.sum("exceptions").cast("long").alias("exceptions"))
            .where("exceptions > 0")
            .select("user_id", "first_exception", "last_exception", "recovered_at", "exceptions"))


# The same episodes in SQL: bad moments grouped by the driver's latest good moment before them.
ODOMETER_FAULT_EPISODES_SQL = f"""
WITH moments AS (
  SELECT user_id, create_date, count(*) FILTER ({rules.EXCEPTION_RULE_SQL}) AS exceptions,
         coalesce(bool_or(physical_odometer_km > 0 AND NOT isnan(physical_odometer_km)), FALSE) AS works
  FROM driver_history WHERE user_id IS NOT NULL AND create_date IS NOT NULL GROUP BY user_id, create_date
),
placed AS (
  SELECT *, max(CASE WHEN exceptions = 0 AND works THEN create_date END) OVER (PARTITION BY user_id ORDER BY create_date) AS good_before,
         min(CASE WHEN exceptions = 0 AND works THEN create_date END) OVER (
           PARTITION BY user_id ORDER BY create_date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS good_after
  FROM moments
)
SELECT user_id, min(create_date) AS first_exception, max(create_date) AS last_exception, good_after AS recovered_at,
       CAST(sum(exceptions) AS BIGINT) AS exceptions
FROM placed WHERE exceptions > 0 GROUP BY user_id, good_before, good_after
"""
