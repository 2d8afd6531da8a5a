"""CSV snapshots and report exports.

Snapshots are written so that reading them back gives the same rows: no
trimming of leading or trailing spaces, quotes escaped by doubling, NULL
written as an empty field and the empty string as ``""``, and timestamps
with all six fractional digits.  Every write replaces the previous output
at its path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odocheck.operators.presentation import project_report_columns
from odocheck.sources import schemas

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
}

READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "mode": "FAILFAST"}


# Report exports follow the mail-attachment convention of one blank field for
# both NULL and the empty string, which also leaves the row-number header blank.
REPORT_OPTIONS = {**CSV_OPTIONS, "emptyValue": ""}


def write_csv(df: DataFrame, path: str, partition_by=(), dynamic: bool = False,
              options: dict | None = None) -> None:
    """Write ``df`` as a CSV folder with a header, replacing what was there.

    With ``partition_by`` and ``dynamic``, only the partitions present in
    ``df`` are replaced.
    """
    writer = df.write.mode("overwrite").options(**(options or CSV_OPTIONS))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.csv(path)


# Read in place of a quoted empty field, so that it is told apart from an
# unquoted empty field (NULL), then turned back into the empty string.
_EMPTY_MARK = "\u0001\u0002empty\u0002\u0001"


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a CSV folder written by :func:`write_csv` with the declared schema.

    NULL and the empty string both survive the round trip.
    """
    df = spark.read.schema(schema).options(**READ_OPTIONS).option("emptyValue", _EMPTY_MARK).csv(path)
    return df.select(*[
        F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if f.dataType.typeName() == "string" else F.col(f.name)
        for f in schema.fields])


def write_report_csv(report: DataFrame, path: str) -> None:
    """Export a report under its display headers, by many tasks; its part files are in row order."""
    write_csv(project_report_columns(report.orderBy("row_no")), path, options=REPORT_OPTIONS)


def read_report_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported report back under the report's column names.

    A blank field reads as NULL, so an empty-string detail comes back as NULL.
    """
    df = spark.read.options(**READ_OPTIONS).csv(path)
    typed = [F.col(df.columns[i]).cast(f.dataType).alias(f.name)
             for i, f in enumerate(schemas.REPORT.fields)]
    return df.select(*typed)
