"""Typed readers of the users, accounts and event log tables.

Parquet is the primary format; each reader applies the declared schema and
selects only the columns the jobs use, so column pruning and filter pushdown
reach the scan.  The JDBC readers serve the same tables straight from an
operational database, with the log read in parallel slices of a numeric
column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from odocheck.sources import schemas


def _read_parquet(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_users(spark: SparkSession, path: str) -> DataFrame:
    """User records: id, first_name, last_name, email, account_id."""
    return _read_parquet(spark, path, schemas.USERS)


def read_accounts(spark: SparkSession, path: str) -> DataFrame:
    """Carrier accounts: id, name."""
    return _read_parquet(spark, path, schemas.ACCOUNTS)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The driver event log with its six columns."""
    return _read_parquet(spark, path, schemas.HISTORY)


def table_path(base_dir: str, table: str) -> str:
    """Path of one Parquet table inside a folder of tables."""
    return f"{base_dir.rstrip('/')}/{table}.parquet"


def read_tables(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(history, users, accounts) from a folder holding the three Parquet tables."""
    return (read_history(spark, table_path(base_dir, "driver_history")),
            read_users(spark, table_path(base_dir, "vt_user")),
            read_accounts(spark, table_path(base_dir, "accounts")))


def _jdbc(spark: SparkSession, url: str, table: str, schema, options: dict | None) -> DataFrame:
    reader = (spark.read.format("jdbc")
              .option("url", url)
              .option("dbtable", table)
              .option("preferTimestampNTZ", "true")
              .option("fetchsize", "10000"))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    df = reader.load()
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_users_jdbc(spark: SparkSession, url: str, table: str = "vt_user",
                    options: dict | None = None) -> DataFrame:
    """User records from a database table; ``options`` carries credentials and driver."""
    return _jdbc(spark, url, table, schemas.USERS, options)


def read_accounts_jdbc(spark: SparkSession, url: str, table: str = "account",
                       options: dict | None = None) -> DataFrame:
    """Carrier accounts from a database table."""
    return _jdbc(spark, url, table, schemas.ACCOUNTS, options)


def read_history_jdbc(spark: SparkSession, url: str, table: str = "driver_history",
                      partition_column: str | None = None, lower_bound: int | None = None,
                      upper_bound: int | None = None, num_partitions: int | None = None,
                      options: dict | None = None) -> DataFrame:
    """The event log from a database table, read in ``num_partitions`` parallel slices.

    Filters applied to the result (the report window) are pushed into each
    slice's WHERE clause by the JDBC source.
    """
    opts = dict(options or {})
    if partition_column:
        opts.update({"partitionColumn": partition_column, "lowerBound": str(lower_bound),
                     "upperBound": str(upper_bound), "numPartitions": str(num_partitions)})
    return _jdbc(spark, url, table, schemas.HISTORY, opts)
