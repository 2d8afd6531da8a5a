"""Whose odometer a log without a driver continues.

Between two neighbouring logs of a driver, the odometer passes all readings
between theirs.  Each such step is a rectangle of time and reading, and a
driverless log is a point: the drivers whose rectangles hold it are its candidates.

Points and rectangles meet in cells of a grid.  A rectangle goes into the grid
whose cells are just wider and higher than itself, where it touches four cells at
most; a point, of which there are few, looks into its cell of every grid.  So the
work follows the number of logs and of candidates, not logs times drivers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odocheck.functions import dates
from odocheck.operators.moments import parts_of, wall_clock_micros, with_next_moment

# Cell sizes of the grids; a longer or higher step meets all points of the last one.
_HOURS = [0.25, 1.0, 4.0, 16.0, 64.0, float("inf")]
_WIDTHS = [hours * 3_600_000_000 for hours in _HOURS]
_HEIGHTS = [4.0, 16.0, 64.0, 256.0, 1024.0, 4096.0, float("inf")]  # km
_CELL = ["width", "height", "column", "row"]


def _usable(history: DataFrame, first, last) -> DataFrame:
    reading = F.col("odometer_km")
    return history.where(dates.in_days(F.col("create_date"), first, last) & (reading > 0) & (reading < float("inf")))


def _size(span: Column, sizes: list[float]) -> Column:
    """The smallest of ``sizes`` that ``span`` fits into."""
    return F.coalesce(*[F.when(span <= size, F.lit(size)) for size in sizes])


def _steps(logs: DataFrame, parts: int) -> DataFrame:
    """Each driver's steps from one moment up to the next, in the cells that they touch."""
    moments = (logs.groupBy("user_id", "create_date")
               .agg(F.min("odometer_km").alias("least"), F.max("odometer_km").alias("greatest"))
               .select("user_id", wall_clock_micros(F.col("create_date")).alias("at"), "least", "greatest"))
    steps = (with_next_moment(moments, parts)
             .select("user_id", "at", "least", "greatest", F.coalesce("following.at", "at").alias("until"),
                     F.coalesce("following.greatest", "greatest").alias("reached"))
             .withColumn("top", F.greatest("greatest", "reached")))
    width, height = _size(F.col("until") - F.col("at"), _WIDTHS), _size(F.col("top") - F.col("least"), _HEIGHTS)
    return (steps.withColumns({"width": width, "height": height})
            .select("*", F.explode(F.sequence(F.floor(F.col("at") / F.col("width")), F.floor(F.col("until") / F.col("width")))).alias("column"))
            .select("*", F.explode(F.sequence(F.floor(F.col("least") / F.col("height")), F.floor(F.col("top") / F.col("height")))).alias("row"))
            .drop("top"))


def _points(logs: DataFrame) -> DataFrame:
    """The different times and readings of ``logs``, in their cell of every grid."""
    grids = F.array(*[F.struct(F.lit(w).alias("width"), F.lit(h).alias("height")) for w in _WIDTHS for h in _HEIGHTS])
    return (logs.select("create_date", "odometer_km").distinct()
            .select("*", wall_clock_micros(F.col("create_date")).alias("moment"), F.inline(grids))
            .withColumns({"column": F.floor(F.col("moment") / F.col("width")), "row": F.floor(F.col("odometer_km") / F.col("height"))}))


def driverless_log_matches(history: DataFrame, first, last) -> DataFrame:
    """Every log without a driver, with the driver whose odometer it continues best.

    A driver is a candidate if the log's reading lies between those of the
    driver's neighbouring logs, the earlier one the lower; both are needed.  Of
    several logs at one time, the least reading counts before, the greatest after.
    The likely driver is the one whose reading, on a straight line in time between
    the two, is nearest (then the smallest id).  At a driver's own log time, the
    expected reading is the log's own.

    Logs dated outside ``first`` to ``last`` or without a finite reading above zero
    match nothing: they have no candidates, like logs that no driver's odometer
    passes.  Repeated logs stay.
    """
    usable = _usable(history, first, last)
    driverless = history.where("user_id IS NULL")
    at, until, moment, reading = F.col("at"), F.col("until"), F.col("moment"), F.col("odometer_km")
    own_time = moment == at
    passed = (own_time & (reading <= F.col("greatest"))) | ((moment > at) & (moment < until) & (reading <= F.col("reached")))
    line = F.col("least") + (F.col("reached") - F.col("least")) * ((moment - at) / (until - at))
    matches = (_points(usable.where("user_id IS NULL")).join(_steps(usable.where("user_id IS NOT NULL"), parts_of(history)), _CELL)
               .where((reading >= F.col("least")) & passed)
               .withColumn("expected_km", F.when(own_time, reading).otherwise(line))
               .groupBy("create_date", "odometer_km")
               .agg(F.min(F.struct(F.abs(F.col("expected_km") - reading).alias("off"), "user_id", "expected_km")).alias("best"),
                    F.count("*").alias("candidates")))
    return (driverless.join(matches, ["create_date", "odometer_km"], "left")
            .select("event_type", "create_date", "odometer_km", "upload_date", F.col("best.user_id").alias("likely_user_id"),
                    "best.expected_km", F.coalesce("candidates", F.lit(0)).alias("candidates")))


def driverless_log_matches_sql(first, last) -> str:
    """The same matches in SQL, comparing each driverless log with all logs before and after it."""
    usable = f"{dates.in_days_sql('create_date', first, last)} AND odometer_km > 0 AND isfinite(odometer_km)"
    return f"""
WITH moments AS (
  SELECT user_id, create_date AS moment, min(odometer_km) AS least, max(odometer_km) AS greatest
  FROM driver_history WHERE user_id IS NOT NULL AND {usable} GROUP BY user_id, create_date
),
driverless AS (SELECT row_number() OVER () AS n, * EXCLUDE (user_id) FROM driver_history WHERE user_id IS NULL),
points AS (SELECT n, create_date, odometer_km FROM driverless WHERE {usable}),
earlier AS (
  SELECT n, user_id, max(moment) AS moment, arg_max(least, moment) AS km FROM points JOIN moments ON moment <= create_date GROUP BY n, user_id
),
later AS (
  SELECT n, user_id, min(moment) AS moment, arg_min(greatest, moment) AS km FROM points JOIN moments ON moment >= create_date GROUP BY n, user_id
),
candidates AS (
  SELECT n, user_id, odometer_km, CASE WHEN e.moment = l.moment THEN odometer_km ELSE
           e.km + (l.km - e.km) * ((epoch_us(create_date) - epoch_us(e.moment)) / (epoch_us(l.moment) - epoch_us(e.moment))) END AS expected_km
  FROM points JOIN earlier e USING (n) JOIN later l USING (n, user_id) WHERE odometer_km BETWEEN e.km AND l.km
),
best AS (
  SELECT *, count(*) OVER (PARTITION BY n) AS candidates FROM candidates
  QUALIFY row_number() OVER (PARTITION BY n ORDER BY abs(expected_km - odometer_km), user_id) = 1
)
SELECT event_type, create_date, d.odometer_km, upload_date, user_id AS likely_user_id, expected_km,
       coalesce(candidates, 0) AS candidates
FROM driverless d LEFT JOIN best USING (n)
"""
