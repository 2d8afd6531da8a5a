"""Hours of service: how long each driver was in each duty status, by calendar day and by shift.

A status holds from the log that sets it to the driver's next duty log.  Logs
of other kinds (logins, diagnostics) change no status.

A shift is the work between two long rests.  The rules for drivers of goods in
the United States set the default limits: after ten hours of rest, a driver may
drive eleven hours, and only within fourteen hours of the shift's start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odocheck.functions import dates
from odocheck.operators.moments import parts_of, wall_clock, wall_clock_micros, with_next_moment

# The event types that set each status of a driver's daily log.
STATUSES = {
    "driving": ["Driving"],
    "on_duty": ["OnDuty", "YardMove"],
    "off_duty": ["OffDuty", "PersonalUse"],
    "sleeper": ["Sleeper"],
}
_DUTY_TYPES = [kind for kinds in STATUSES.values() for kind in kinds]
_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _day_number(micros):
    """Days from 1970 to a moment, in whole numbers throughout."""
    return ((micros - F.pmod(micros, F.lit(_DAY))) / _DAY).cast("int")


def status_spans(history: DataFrame, first, last) -> DataFrame:
    """How long each duty log's status holds: ``user_id``, ``kind``, ``at`` and ``until`` in microseconds.

    Only duty logs dated ``first`` to ``last`` count; the last status holds to
    the end of ``last``.  Of a driver's duty logs at one time, the one uploaded
    last holds (a missing upload time is earliest), then the greatest event type.
    Repeated logs change nothing, and logs without a driver are left out.
    """
    logs = history.where(F.col("user_id").isNotNull() & dates.in_days(F.col("create_date"), first, last)
                         & F.col("event_type").isin(_DUTY_TYPES))
    moments = (logs.groupBy("user_id", "create_date")
               .agg(F.max(F.struct("upload_date", "event_type")).alias("_held"))
               .select("user_id", wall_clock_micros(F.col("create_date")).alias("at"), F.col("_held.event_type").alias("kind")))
    end = (dates.as_date(last) - dates.as_date("1970-01-01")).days * _DAY + _DAY
    return with_next_moment(moments, parts_of(history)).select("user_id", "kind", "at", F.coalesce("following.at", F.lit(end)).alias("until"))


def duty_hours(history: DataFrame, first, last) -> DataFrame:
    """Each driver's hours by status on every day from their first duty log to ``last``; see :func:`status_spans`."""
    days = F.sequence(_day_number(F.col("at")), _day_number(F.col("until") - 1))
    spans = status_spans(history, first, last).select("*", F.explode(days).alias("_day"))
    midnight = F.col("_day").cast("long") * _DAY
    held = F.least("until", midnight + _DAY) - F.greatest("at", midnight)
    hours = [(F.sum(F.when(F.col("kind").isin(kinds), held).otherwise(0)) / _MICROS_PER_HOUR).alias(f"{status}_hours")
             for status, kinds in STATUSES.items()]
    return (spans.groupBy("user_id", "_day").agg(*hours)
            .select("user_id", F.date_from_unix_date("_day").alias("log_day"), *[f"{s}_hours" for s in STATUSES]))


def _in_sql(kinds: list[str]) -> str:
    return "event_type IN (" + ", ".join(f"'{kind}'" for kind in kinds) + ")"


def _status_spans_sql(first, last) -> str:
    """The spans in SQL, with one window over each driver's whole sequence."""
    return f"""
held_logs AS (
  SELECT user_id, create_date, event_type FROM driver_history
  WHERE user_id IS NOT NULL AND {dates.in_days_sql("create_date", first, last)} AND {_in_sql(_DUTY_TYPES)}
  QUALIFY row_number() OVER (PARTITION BY user_id, create_date ORDER BY upload_date DESC NULLS LAST, event_type DESC) = 1
),
spans AS (
  SELECT *, lead(create_date, 1, TIMESTAMP '{dates.as_date(last)} 00:00:00' + INTERVAL 1 DAY)
              OVER (PARTITION BY user_id ORDER BY create_date) AS until
  FROM held_logs
)"""


def duty_hours_sql(first, last) -> str:
    """:func:`duty_hours` in SQL."""
    sums = ",\n       ".join(
        f"coalesce(sum(held) FILTER ({_in_sql(kinds)}), 0) / {_MICROS_PER_HOUR}.0::DOUBLE AS {status}_hours"
        for status, kinds in STATUSES.items())
    return f"""
WITH {_status_spans_sql(first, last)},
days AS (
  SELECT day, epoch_us(day) AS midnight
  FROM generate_series(TIMESTAMP '{dates.as_date(first)} 00:00:00', TIMESTAMP '{dates.as_date(last)} 00:00:00', INTERVAL 1 DAY) d(day)
),
parts AS (
  SELECT user_id, event_type, CAST(day AS DATE) AS log_day,
         least(epoch_us(until), midnight + {_DAY}) - greatest(epoch_us(create_date), midnight) AS held
  FROM spans JOIN days ON create_date < day + INTERVAL 1 DAY AND until > day
)
SELECT user_id, log_day,
       {sums}
FROM parts GROUP BY user_id, log_day
"""


def driver_shifts(history: DataFrame, first, last, rest_hours: float = 10, driving_limit: float = 11,
                  window_limit: float = 14) -> DataFrame:
    """Each driver's shifts, with the hours driven and those driven against the limits.

    Work is driving or other duty.  A shift starts with the first work after
    ``rest_hours`` or more without any, or with the driver's first work, and ends
    with the last work before the next such rest.  ``late_driving_hours`` are those
    driven more than ``window_limit`` hours after the start.  ``over_limit`` tells
    whether there are any, or more than ``driving_limit`` hours were driven in all.
    Logs count as in :func:`status_spans`; drivers who never worked have no shift.
    """
    work = status_spans(history, first, last).where(F.col("kind").isin(STATUSES["driving"] + STATUSES["on_duty"]))
    followed = with_next_moment(work, parts_of(history))
    rested = F.col("following.at") - F.col("until") >= int(rest_hours * _MICROS_PER_HOUR)
    # A driver has few starts, as each but the first takes a long rest.
    starts = followed.groupBy("user_id").agg(
        F.array_append(F.collect_list(F.when(rested, F.col("following.at"))), F.min("at")).alias("starts"))
    start = F.array_max(F.filter("starts", lambda s: s <= F.col("at")))
    driving, window_end = F.col("kind").isin(STATUSES["driving"]), F.col("start") + int(window_limit * _MICROS_PER_HOUR)
    held, late = F.col("until") - F.col("at"), F.greatest(F.col("until") - F.greatest("at", window_end), F.lit(0))

    def hours(micros):
        return F.sum(micros) / _MICROS_PER_HOUR

    return (work.join(starts, "user_id").withColumn("start", start)
            .groupBy("user_id", "start")
            .agg(F.max("until").alias("end"), hours(F.when(driving, held).otherwise(0)).alias("driving_hours"),
                 hours(F.when(driving, 0).otherwise(held)).alias("on_duty_hours"),
                 hours(F.when(driving, late).otherwise(0)).alias("late_driving_hours"))
            .select("user_id", wall_clock(F.col("start")).alias("shift_start"), wall_clock(F.col("end")).alias("shift_end"),
                    "driving_hours", "on_duty_hours", "late_driving_hours",
                    ((F.col("driving_hours") > driving_limit) | (F.col("late_driving_hours") > 0)).alias("over_limit")))


def driver_shifts_sql(first, last) -> str:
    """:func:`driver_shifts` with its default limits, in SQL."""
    return f"""
WITH {_status_spans_sql(first, last)},
work AS (
  SELECT *, {_in_sql(STATUSES["driving"])} AS driving,
         coalesce(create_date - lag(until) OVER (PARTITION BY user_id ORDER BY create_date) >= INTERVAL 10 HOUR, TRUE) AS starts
  FROM spans WHERE {_in_sql(STATUSES["driving"] + STATUSES["on_duty"])}
),
numbered AS (
  SELECT *, max(CASE WHEN starts THEN create_date END) OVER (PARTITION BY user_id ORDER BY create_date) AS shift_start FROM work
),
shifts AS (
  SELECT user_id, shift_start, max(until) AS shift_end,
         coalesce(sum(epoch_us(until) - epoch_us(create_date)) FILTER (driving), 0) / {_MICROS_PER_HOUR}.0::DOUBLE AS driving_hours,
         coalesce(sum(epoch_us(until) - epoch_us(create_date)) FILTER (NOT driving), 0) / {_MICROS_PER_HOUR}.0::DOUBLE AS on_duty_hours,
         coalesce(sum(epoch_us(until) - epoch_us(greatest(create_date, shift_start + INTERVAL 14 HOUR)))
                  FILTER (driving AND until > shift_start + INTERVAL 14 HOUR), 0) / {_MICROS_PER_HOUR}.0::DOUBLE AS late_driving_hours
  FROM numbered GROUP BY user_id, shift_start
)
SELECT *, driving_hours > 11 OR late_driving_hours > 0 AS over_limit FROM shifts
"""
