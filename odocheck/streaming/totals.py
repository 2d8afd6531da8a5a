"""Per-driver daily totals kept current as logs arrive, late ones included.

No watermark is set, so a late log for an old day still updates that day;
the state holds one row per (driver, day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from odocheck.functions import dates
from odocheck.operators import flags
from odocheck.streaming.common import run_available
from odocheck.streaming.tables import read_table, upsert_partitions

TOTALS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("log_day", T.DateType()),
    T.StructField("logs", T.LongType()),
    T.StructField("exceptions", T.LongType()),
    T.StructField("below_zero", T.LongType()),
])
TOTALS_COLUMNS = TOTALS_SCHEMA.fieldNames()


def user_day_totals_stream(log_stream: DataFrame) -> DataFrame:
    """Streaming aggregation of logs, exceptions and below-zero readings per driver and day."""
    flagged = (flags.flag_exceptions(log_stream)
               .where(F.col("user_id").isNotNull() & F.col("create_date").isNotNull()))
    return (flagged.groupBy("user_id", dates.log_day(F.col("create_date")).alias("log_day"))
            .agg(F.count(F.lit(1)).alias("logs"),
                 F.sum("is_exception").cast("long").alias("exceptions"),
                 F.sum("is_below_zero").cast("long").alias("below_zero")))


def run_user_day_totals(spark: SparkSession, log_stream: DataFrame, table: str,
                        checkpoint: str) -> DataFrame:
    """Fold the available logs into the totals table at ``table`` and return it."""
    totals = user_day_totals_stream(log_stream)

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_partitions(batch, table, ["user_id", "log_day"], "log_day", batch_id, checkpoint)

    run_available(totals.writeStream.outputMode("update").foreachBatch(merge), checkpoint)
    return read_table(spark, table, TOTALS_SCHEMA)
