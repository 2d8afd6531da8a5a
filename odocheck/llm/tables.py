"""Intermediate tables of the operators, in the folder all executors share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from odocheck.session import scratch_path


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a result once to the shared scratch folder and return it as read from there.

    Later steps neither repeat its work nor depend on the executors that did it,
    and Spark knows its size when it plans their joins.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the training-data folder."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def columns_of(df: DataFrame, leave_out: str | None = None) -> list[Column]:
    """All columns in order, whatever their names hold, but for one name in any case."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in df.columns if leave_out is None or name.lower() != leave_out.lower()]


def without_ids(docs: DataFrame, ids: DataFrame, name: str, many: bool = False) -> DataFrame:
    """The documents whose ``doc_id`` is not among the ids; a NULL id is never among them.

    The ids are saved first, so that Spark knows their size: a short list is
    broadcast and the texts stay where they are.  ``many`` says that the ids are a
    fair share of the documents, so that the join is a shuffle at every size.
    """
    left_out = saved(ids.select("doc_id"), name)
    return docs.join(left_out.hint("merge") if many else left_out, "doc_id", "left_anti").select(*columns_of(docs))
