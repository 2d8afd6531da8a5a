"""From raw documents to shards of a training mix.

``STAGES`` lists the steps in order.  Each takes the session, the documents that
the step before kept, and the folder of tables; all but the last return the
columns of ``documents``.  ``run`` applies them, writing each result to the
shared scratch folder, from where the next step reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from odocheck.llm.decontamination import without_leaks
from odocheck.llm.language_id import in_a_language
from odocheck.llm.mixing import mixed_documents
from odocheck.llm.near_duplicates import one_of_each_group
from odocheck.llm.sharding import place_on_shards
from odocheck.llm.tables import read_table, saved


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents in no known language."""
    return in_a_language(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return one_of_each_group(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that hold items of the benchmark."""
    return without_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    return mixed_documents(docs)


def place_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Name the shard of every document."""
    return place_on_shards(docs)


STAGES = [
    ("language identification", identify_language),
    ("near-duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("source mixing", mix_sources),
    ("sharding", place_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of the training mix with their shards."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
