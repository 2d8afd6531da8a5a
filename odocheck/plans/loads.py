"""Loading deliveries of the driver log into a table by event day.

A delivery is any part of the log, and may repeat rows of itself or of earlier
deliveries.  The table holds every distinct usable row once, whatever the
order of the deliveries and however often one comes.  Rows that no report can
place, since they name no driver or no event time, are set aside with the reason.

Loading only ever appends the rows that the table lacks.  After a stop halfway,
loading the same delivery again adds the rest.  Load one delivery at a time:
two at once could both add a row that both hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from odocheck.functions import dates
from odocheck.sources import schemas
from odocheck.streaming.common import read_output

LOG_COLUMNS = schemas.HISTORY.fieldNames()
LOADED = T.StructType([T.StructField("log_day", T.DateType()), *schemas.HISTORY.fields])
QUARANTINED = T.StructType([*schemas.HISTORY.fields, T.StructField("reason", T.StringType())])


def quarantine_reason() -> F.Column:
    """Why a log row can't be placed; NULL if it can."""
    reasons = F.concat_ws(", ", F.when(F.col("user_id").isNull(), "no driver"),
                          F.when(F.col("create_date").isNull(), "no event time"))
    return F.nullif(reasons, F.lit(""))


def _new_rows(rows: DataFrame, present: DataFrame) -> DataFrame:
    """Distinct rows that are not present yet; NULL equals NULL, NaN equals NaN and 0.0 equals -0.0."""
    there = present.select(*[F.col(c).alias(f"_{c}") for c in rows.columns])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in rows.columns]
    return rows.dropDuplicates().join(there, same, "left_anti")


def load_delivery(delivery: DataFrame, table: str, quarantine: str) -> None:
    """Add a delivery of log rows to the table by ``log_day``, and its unusable rows to the quarantine.

    Only the days that the delivery has rows for are read from the table.  The
    days are listed for that, one value for each partition that will be written.
    """
    spark = delivery.sparkSession
    rows = delivery.select(*LOG_COLUMNS).withColumn("reason", quarantine_reason())
    usable = rows.where("reason IS NULL").select(dates.log_day(F.col("create_date")).alias("log_day"), *LOG_COLUMNS)
    days = [r.log_day for r in usable.select("log_day").distinct().collect()]
    present = read_loaded(spark, table).where(F.col("log_day").isin(days))
    # Rebalancing gathers a day's rows in few files, and splits a large day over several tasks.
    (_new_rows(usable, present).hint("rebalance", "log_day")
     .write.mode("append").partitionBy("log_day").parquet(table))
    aside = rows.where("reason IS NOT NULL")
    _new_rows(aside, read_quarantine(spark, quarantine)).hint("rebalance").write.mode("append").parquet(quarantine)


def read_loaded(spark: SparkSession, table: str) -> DataFrame:
    """The loaded rows with their ``log_day``; empty before the first delivery."""
    return read_output(spark, table, LOADED)


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    """The rows set aside, each with its reason; empty before the first delivery."""
    return read_output(spark, quarantine, QUARANTINED)


# The loaded table: every distinct row with a driver and an event time.
LOADED_LOG_SQL = """
SELECT DISTINCT CAST(create_date AS DATE) AS log_day, user_id, event_type, create_date,
       physical_odometer_km + 0.0 AS physical_odometer_km, odometer_km + 0.0 AS odometer_km, upload_date
FROM driver_history WHERE user_id IS NOT NULL AND create_date IS NOT NULL
"""
