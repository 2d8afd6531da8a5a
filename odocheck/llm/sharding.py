"""Placement of documents on shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a prime-sized
table, and the shards take turns claiming their next free slot.  A document's id
picks a slot, and the slot names the shard.  Shards get equal numbers of slots
(but for one), and when a shard is added or removed, few documents move between
the others.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odocheck.llm.tables import columns_of, read_table
from odocheck.session import scratch_path

#: Slots of the lookup table: a prime, over 500 times the usual number of shards.
SLOTS = 65_537
#: Shards of the jobs below.
SHARDS = tuple(f"shard-{i:05d}" for i in range(128))


def filled_table(shards: tuple[str, ...], slots: int = SLOTS) -> list[int]:
    """For each slot the position of its shard in ``shards``; ``slots`` must be a prime of at least their number."""
    if not 0 < len(shards) <= slots or slots < 2 or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError("the table needs a prime number of slots, and from one shard to as many as there are slots")
    digests = [hashlib.sha256(name.encode()).digest() for name in shards]
    place = [int.from_bytes(d[:8], "big") % slots for d in digests]
    step = [int.from_bytes(d[8:16], "big") % (slots - 1) + 1 for d in digests]
    table, free = [-1] * slots, slots
    while free:
        for shard in range(min(len(shards), free)):
            while table[place[shard]] >= 0:
                place[shard] = (place[shard] + step[shard]) % slots
            table[place[shard]] = shard
            free -= 1
    return table


def place_on_shards(docs: DataFrame, shards: tuple[str, ...] = SHARDS, slots: int = SLOTS, key: str = "doc_id") -> DataFrame:
    """The documents with their shard in the column ``shard``, which replaces one of that name in any case.

    The lookup table has ``slots`` rows, whatever the data, and is broadcast: the
    documents themselves are not shuffled.  Rows with the same key, and all rows
    without one, share a shard.  No documents give no rows.
    """
    names = F.split(F.lit(",".join(map(str, filled_table(shards, slots)))), ",")
    table = (docs.sparkSession.range(1)
             .select(F.posexplode(names).alias("slot", "position"))
             .select(F.col("slot").alias("_slot"), F.get(F.split(F.lit("\n".join(shards)), "\n"), F.col("position").cast("int")).alias("shard")))
    kept = docs.select(*columns_of(docs, leave_out="shard"))
    return kept.join(F.broadcast(table), F.pmod(F.xxhash64(kept[key]), F.lit(slots)) == table["_slot"]).select(*columns_of(kept), "shard")


def write_shards(placed: DataFrame, out_dir: str) -> None:
    """Write placed documents as one folder per shard, replacing ``out_dir``.

    The documents are dealt by shard; a small shard becomes one file, and a large
    one is split over several tasks and files.
    """
    placed.hint("rebalance", "shard").write.mode("overwrite").partitionBy("shard").parquet(out_dir)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents, whole, to their shards, and return ``doc_id``, ``source`` and ``shard`` as read from there."""
    placed, out_dir = place_on_shards(read_table(spark, tables_dir, "documents")), scratch_path(spark, "shards")
    write_shards(placed, out_dir)
    return spark.read.schema(placed.schema).parquet(out_dir).select("doc_id", "source", "shard")
