"""Presentation of the report: labels, ordering, row numbers, headers, empty row.

Row numbers are assigned without moving the report into one partition.
The rows are range-partitioned on the ordering keys and sorted inside each
partition; ``monotonically_increasing_id`` then encodes each row's partition
and position, and the tagged rows are checkpointed to the session's shared
checkpoint folder so every later read sees the same tags.  A second, tiny
aggregate counts the rows of each partition (at most one row per partition
and group, so its size is bounded by the partition count) and a running sum
over it gives each partition's offset.  The ordering keys must be unique
within a group, which makes the numbering deterministic when tasks are
retried.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from odocheck.functions import labels
from odocheck.functions.flags import MISSING
from odocheck.session import checkpoint_dir
from odocheck.sources import schemas

_POSITION_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33


def label_report(enriched: DataFrame, keep=()) -> DataFrame:
    """Add the percentage and per-type labels to enriched report lines.

    ``keep`` names extra columns (such as a run date) carried through.
    """
    c = F.col
    return enriched.select(
        *keep, "user_id", "email", "account_name", "first_name", "last_name", "logs", "exceptions",
        labels.percent_label(c("exceptions"), c("logs")).alias("exception_pct"),
        "below_zero",
        labels.percent_label(c("below_zero"), c("logs")).alias("below_zero_pct"),
        "event_type",
        labels.type_count_label(c("event_type"), c("type_exceptions")).alias("type_count"),
        labels.type_share_label(c("event_type"), c("type_exceptions"), c("logs")).alias("type_pct"))


def sort_report(report: DataFrame) -> DataFrame:
    """Order the report by user id, then event type (binary collation)."""
    return report.orderBy("user_id", "event_type")


def number_rows(df: DataFrame, order_cols, group_cols=(), name: str = "row_no",
                num_partitions: int | None = None, few_groups: bool = True) -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order_cols`` order within its group.

    ``group_cols`` restart the numbering; the number of distinct groups should
    be small (for instance one per run date), as the per-partition counts are
    broadcast: at most one row per partition and group, where partitions are at
    most ``num_partitions`` or ``spark.sql.shuffle.partitions``.  With many
    groups (one per carrier account, say), pass ``few_groups=False`` and the
    counts are joined like any other table.
    """
    order_cols, group_cols = list(order_cols), list(group_cols)
    keys = group_cols + order_cols
    mask = (1 << _POSITION_BITS) - 1
    checkpoint_dir(df.sparkSession)
    # The range shuffle samples its input in a job of its own; holding the
    # input while it is sampled and shuffled avoids computing it twice.
    level = df.storageLevel
    held = not (level.useMemory or level.useDisk)
    if held:
        df.persist(StorageLevel.MEMORY_AND_DISK)
    # Without a fixed count, adaptive execution sizes the range partitions; it
    # only merges neighbouring ranges, so the order across partitions holds.
    spread = (df.repartitionByRange(num_partitions, *keys) if num_partitions
              else df.repartitionByRange(*keys))
    ranged = spread.sortWithinPartitions(*keys).withColumn("_id", F.monotonically_increasing_id())
    # Materialise once: the counts and the numbered rows must see the very
    # same partitioning, which two separate range shuffles do not promise.
    try:
        tagged = (ranged.checkpoint(eager=True)
                  .withColumn("_part", F.shiftright(F.col("_id"), _POSITION_BITS))
                  .withColumn("_pos", F.col("_id").bitwiseAND(F.lit(mask))))
    finally:
        if held:
            df.unpersist()
    spans = tagged.groupBy("_part", *group_cols).agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_pos").alias("_first"))
    before = Window.partitionBy(*group_cols).orderBy("_part") if group_cols else Window.orderBy("_part")
    spans = spans.withColumn(
        "_offset",
        F.coalesce(F.sum("_cnt").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    renamed = {g: f"_group_{i}" for i, g in enumerate(group_cols)}
    offsets = spans.select(F.col("_part").alias("_span_part"),
                           *[F.col(g).alias(a) for g, a in renamed.items()], "_offset", "_first")
    if few_groups or not group_cols:
        offsets = F.broadcast(offsets)
    # A NULL group (such as drivers without an account) is a group like any other.
    match = [F.col("_part") == F.col("_span_part")] + [
        F.col(g).eqNullSafe(F.col(a)) for g, a in renamed.items()]
    numbered = tagged.join(offsets, match)
    return (numbered.withColumn(name, (F.col("_offset") + F.col("_pos") - F.col("_first")).cast("long"))
            .drop("_id", "_part", "_pos", "_offset", "_first", "_span_part", *renamed.values()))


def empty_report_row() -> list:
    """The columns of the row that stands for a window without logs."""
    lit = F.lit
    return [lit(0).cast("long").alias("row_no"), lit(MISSING).alias("email"),
            lit(MISSING).alias("account_name"), lit(MISSING).alias("first_name"),
            lit(MISSING).alias("last_name"), lit(0).cast("long").alias("logs"),
            lit(0).cast("long").alias("exceptions"), lit(MISSING).alias("exception_pct"),
            lit(0).cast("long").alias("below_zero"), lit(MISSING).alias("below_zero_pct"),
            lit(MISSING).alias("event_type"), lit("0").alias("type_count"),
            lit(MISSING).alias("type_pct")]


def with_empty_row(report: DataFrame) -> DataFrame:
    """The report, or the single placeholder row when it has no rows."""
    placeholder = (report.groupBy().agg(F.count(F.lit(1)).alias("_n"))
                   .where(F.col("_n") == 0).select(*empty_report_row()))
    return report.select(*schemas.REPORT_COLUMNS).unionByName(placeholder)


def with_empty_rows(report: DataFrame, groups: DataFrame, group_cols) -> DataFrame:
    """The grouped report plus one placeholder row for every group of ``groups`` without rows."""
    group_cols = list(group_cols)
    present = report.select(*group_cols).distinct()
    missing = groups.join(present, group_cols, "left_anti").select(*group_cols, *empty_report_row())
    return report.select(*group_cols, *schemas.REPORT_COLUMNS).unionByName(missing)


def project_report_columns(report: DataFrame) -> DataFrame:
    """The report columns in order, under their display headers."""
    return report.select(*[F.col(c).alias(schemas.REPORT_HEADERS[c]) for c in schemas.REPORT_COLUMNS])
