"""Per-day counts emitted once a day closes, with a lateness limit.

Event time is ``create_date``.  A day's counts are written once the
watermark (latest event time seen minus the allowed lateness) passes the
end of the day; logs arriving after that are dropped by design.  Logs whose
device clock is far ahead (an event time more than ``clock_skew`` after the
upload, or after now where no upload time was stored) are set aside in an
output of their own, since a single one would otherwise push the watermark
past every open day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from odocheck.functions import dates
from odocheck.operators import flags
from odocheck.streaming.common import read_output, run_available


DAY_COUNTS_SCHEMA = T.StructType([
    T.StructField("log_day", T.DateType()),
    T.StructField("logs", T.LongType()),
    T.StructField("exceptions", T.LongType()),
    T.StructField("below_zero", T.LongType()),
])


def clock_ahead(clock_skew: str = "1 hour") -> F.Column:
    """Whether a log's event time is later than it can have arrived."""
    arrived = F.coalesce(F.col("upload_date"), F.localtimestamp())
    return F.col("create_date") > arrived + F.expr(f"INTERVAL {clock_skew}")


def watermarked_day_counts(log_stream: DataFrame, lateness: str = "1 day",
                           clock_skew: str = "1 hour") -> DataFrame:
    """Streaming per-day logs, exceptions and below-zero readings, in append mode."""
    plausible = log_stream.where(~clock_ahead(clock_skew))
    flagged = (flags.flag_exceptions(plausible)
               .withColumn("event_time", dates.wall_clock_instant(F.col("create_date")))
               .withWatermark("event_time", lateness))
    return (flagged.groupBy(F.window("event_time", "1 day").alias("day"))
            .agg(F.count(F.lit(1)).alias("logs"),
                 F.sum("is_exception").cast("long").alias("exceptions"),
                 F.sum("is_below_zero").cast("long").alias("below_zero"))
            .select(dates.instant_day(F.col("day.start")).alias("log_day"), "logs", "exceptions",
                    "below_zero"))


def run_watermarked_day_counts(spark: SparkSession, log_stream: DataFrame, out_dir: str,
                               checkpoint: str, lateness: str = "1 day") -> DataFrame:
    """Process the available logs and return the days closed so far.

    Logs from clocks far ahead go to ``out_dir`` with the ending ``-clock-ahead``.
    """
    ahead = log_stream.where(clock_ahead())
    run_available(ahead.writeStream.format("parquet").outputMode("append"), f"{checkpoint}-clock-ahead", f"{out_dir}-clock-ahead")
    counts = watermarked_day_counts(log_stream, lateness)
    run_available(counts.writeStream.format("parquet").outputMode("append"), checkpoint, out_dir)
    return read_output(spark, out_dir, DAY_COUNTS_SCHEMA)
