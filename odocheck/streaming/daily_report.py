"""The daily exception report of every day, maintained as logs arrive.

The stream keeps, per (day, driver, exception kind), the number of logs and
of below-zero readings; those counts are merged into a day-partitioned
table.  The report of a day is derived from its counts with the same lines,
details and labels as the batch report, so a day's report is final once
its late logs are in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from odocheck.functions import dates
from odocheck.operators import dimensions, flags, metrics, presentation
from odocheck.plans.reports import exception_report_sql
from odocheck.sources import schemas
from odocheck.streaming.common import run_available
from odocheck.streaming.tables import read_table, upsert_partitions

COUNT_SCHEMA = T.StructType([
    T.StructField("log_day", T.DateType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("below", T.LongType()),
])


def kind_counts_stream(log_stream: DataFrame) -> DataFrame:
    """Streaming counts per (day, driver, exception kind); NULL kind for non-exceptions."""
    flagged = (flags.flag_exceptions(log_stream).where(F.col("create_date").isNotNull())
               .withColumn("log_day", dates.log_day(F.col("create_date"))))
    return metrics.exception_kind_counts(flagged, ["log_day"])


def reports_from_counts(counts: DataFrame, users: DataFrame, accounts: DataFrame) -> DataFrame:
    """Daily report rows of every day from the merged counts (no row numbers, no empty rows)."""
    lines = metrics.lines_from_kind_counts(counts, ["log_day"])
    directory = dimensions.user_directory(users, accounts)
    labelled = presentation.label_report(dimensions.join_totals_users(lines, directory),
                                         keep=["log_day"])
    return labelled.select("log_day", "user_id", *schemas.REPORT_COLUMNS[1:])


def run_daily_reports(spark: SparkSession, log_stream: DataFrame, users: DataFrame,
                      accounts: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Fold the available logs into the counts table and return every day's report."""
    counts = kind_counts_stream(log_stream)
    keys = ["log_day", "user_id", "kind"]

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_partitions(batch, table, keys, "log_day", batch_id, checkpoint)

    run_available(counts.writeStream.outputMode("update").foreachBatch(merge), checkpoint)
    return reports_from_counts(read_table(spark, table, COUNT_SCHEMA), users, accounts)


def daily_reports_sql() -> str:
    """SQL of the final rows: the daily report lines of every calendar day."""
    source = "(SELECT CAST(create_date AS DATE) AS log_day, * FROM driver_history)"
    return exception_report_sql("create_date IS NOT NULL", source=source, group="log_day",
                                numbered=False)
