"""Exception alerts: every odometer exception with the driver's details, as logs arrive.

Each micro-batch is flagged and reduced to its exceptions, which are held
while it is written, so that its logs are read once.  The user directory is
computed once per run and checkpointed; every batch then cuts it down to the
drivers the batch mentions (a semi-join the optimizer can broadcast, as a
batch names few drivers) and joins its exceptions to that small slice, so
the directory is never shuffled per batch.  Each batch is written to its own
``batch_id`` folder in overwrite mode, so a batch replayed after a restart
replaces its earlier output instead of repeating it.  No row is dropped as
late: the job keeps no event-time state.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from odocheck.functions import flags as rules
from odocheck.operators import dimensions, flags
from odocheck.session import checkpoint_dir
from odocheck.streaming.common import read_output, run_available

ALERT_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("create_date", T.TimestampNTZType()),
    T.StructField("physical_odometer_km", T.DoubleType()),
    T.StructField("upload_date", T.TimestampNTZType()),
    T.StructField("email", T.StringType()),
    T.StructField("account_name", T.StringType()),
])
ALERT_COLUMNS = ALERT_SCHEMA.fieldNames()


def exceptions_of(logs: DataFrame) -> DataFrame:
    """The exceptions among ``logs`` (batch or stream), event type filled."""
    return flags.filter_exception_rows(flags.flag_exceptions(logs))


def with_details(exceptions: DataFrame, directory: DataFrame) -> DataFrame:
    """Exceptions with email and account name; NULL for unknown or NULL drivers.

    The drivers are read from the exceptions first, so pass rows that are
    held.  One device can have a large share of them; adaptive execution
    splits its part of the join where the slice is too large to broadcast.
    """
    known = exceptions.where(F.col("user_id").isNotNull())
    slice_ = (directory.join(known.select("user_id").distinct(), "user_id", "left_semi")
              .select("user_id", "email", "account_name"))
    without = (exceptions.where(F.col("user_id").isNull())
               .withColumns({"email": F.lit(None).cast("string"), "account_name": F.lit(None).cast("string")}))
    return known.join(slice_, "user_id", "left").select(*ALERT_COLUMNS).unionByName(without.select(*ALERT_COLUMNS))


def run_exception_alerts(spark: SparkSession, log_stream: DataFrame, users: DataFrame,
                         accounts: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    """Process the available logs into the alert folder and return all alerts so far."""
    checkpoint_dir(spark)
    directory = dimensions.user_directory(users, accounts).checkpoint(eager=True)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        exceptions = exceptions_of(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            with_details(exceptions, directory).write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")
        finally:
            exceptions.unpersist()

    run_available(log_stream.writeStream.foreachBatch(write_batch), checkpoint)
    return read_output(spark, out_dir, ALERT_SCHEMA)


def exception_alerts_sql() -> str:
    """SQL of the final alert rows: every exception of the log with the driver's details."""
    return f"""
SELECT h.user_id, coalesce(h.event_type, '-') AS event_type, h.create_date, h.physical_odometer_km,
       h.upload_date, d.email, d.account_name
FROM driver_history h LEFT JOIN ({dimensions.USER_DIRECTORY_SQL}) d ON h.user_id = d.user_id
WHERE {rules.EXCEPTION_RULE_SQL.replace('physical_odometer_km', 'h.physical_odometer_km').replace('event_type', 'h.event_type')}
"""
