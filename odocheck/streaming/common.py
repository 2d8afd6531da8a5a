"""Reading the event log as a stream and running a stream to completion."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from odocheck.sources import schemas


def read_history_stream(spark: SparkSession, path: str,
                        max_files_per_trigger: int | None = None,
                        max_bytes_per_trigger: int | None = None) -> DataFrame:
    """The event log as a stream of Parquet files arriving under ``path``.

    ``path`` is a folder (or glob) where files land; files are taken in
    arrival order, ``max_files_per_trigger`` or about ``max_bytes_per_trigger``
    at a time.  Every micro-batch has a price of its own, so a backlog of many
    files is best taken by bytes.
    """
    reader = spark.readStream.schema(schemas.HISTORY)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(path)


def run_available(writer: DataStreamWriter, checkpoint: str, path: str | None = None) -> StreamingQuery:
    """Start ``writer`` on the input available now, wait for it, and return the query."""
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    query = writer.start(path) if path else writer.start()
    query.awaitTermination()
    return query


def missing(error: AnalysisException) -> bool:
    """Whether reading failed because nothing has been written to the path yet."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_output(spark: SparkSession, path: str, schema) -> DataFrame:
    """A job's Parquet output with its declared columns; empty while nothing has arrived."""
    try:
        df = spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if not missing(error):
            raise
        return spark.createDataFrame([], schema)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
