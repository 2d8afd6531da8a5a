"""A Parquet table of running totals, kept current from a stateful stream.

The streaming aggregation keeps the running totals in its state store and, in
update mode, emits in each micro-batch the keys whose totals changed, with their
new absolute values.  :func:`upsert_partitions` writes them to a folder named by
the batch's number inside the stream's checkpoint folder.  It then rebuilds the
partitions that the batch touches, by day and by a bucket of driver ids, from the
latest totals of every key.

A batch that is replayed after a stop writes the same folder and the same
partitions again, so no row is lost and none counts twice.  Without its checkpoint
a stream starts over, and so do the totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from odocheck.streaming.common import read_output

#: Driver buckets of each day in a table.
USER_BUCKETS = 16


def user_bucket(user_id: F.Column) -> F.Column:
    """A stable bucket number of a driver id, for partitioning the totals tables."""
    return F.pmod(F.xxhash64(user_id), F.lit(USER_BUCKETS)).cast("int")


def upsert_partitions(batch: DataFrame, path: str, keys: list[str], day: str, batch_id: int, checkpoint: str) -> None:
    """Bring the totals of a batch's ``keys`` into the table at ``path``; NULL keys match NULL keys."""
    spark, parts, totals = batch.sparkSession, [day, "user_bucket"], f"{checkpoint}/totals"
    own = f"{totals}/batch={batch_id}"
    # The schema is the batch's: a batch without rows writes no partition from which Spark could tell the columns.
    rows = batch.withColumn("user_bucket", user_bucket(F.col("user_id")))
    rows.repartition(*parts).write.mode("overwrite").partitionBy(*parts).parquet(own)
    touched = F.broadcast(spark.read.schema(rows.schema).parquet(own).select(*parts).distinct())  # at most a row per day and bucket
    values = [c for c in rows.columns if c not in {*keys, *parts}]
    numbered = T.StructType([*rows.schema.fields, T.StructField("batch", T.LongType())])
    # Dealt by partition once, for the latest totals as for the files; a value at a time, so that no rows need sorting by key.
    latest = (spark.read.schema(numbered).parquet(totals).join(touched, parts, "left_semi").repartition(*parts)
              .groupBy(*keys, *[c for c in parts if c not in keys]).agg(*[F.max_by(c, "batch").alias(c) for c in values]))
    (latest.select(*rows.columns).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*parts).parquet(path))


def read_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """The current table with its declared columns; empty before the first batch."""
    return read_output(spark, path, schema)
