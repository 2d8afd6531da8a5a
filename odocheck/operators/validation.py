"""Validation of the inputs: defects the reports silently absorb.

Every check is an aggregation that Spark pre-aggregates on the map side, so
hot keys (a device with a large share of the log, a fleet with a large
share of the users) cost one partial row per map task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odocheck.functions import dates
from odocheck.functions import flags as rules
from odocheck.sources import schemas

# The month the event log is expected to cover, as inclusive days.
EXPECTED_SPAN = ("2025-03-01", "2025-03-31")


def _count() -> F.Column:
    return F.count(F.lit(1))


def _count_if(cond: F.Column) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def _row_groups(history: DataFrame) -> DataFrame:
    """Distinct log rows over all six columns with their number of copies.

    Values decide: NaN equals NaN and ``0.0`` equals ``-0.0``; of the latter a
    stored one is returned.
    """
    cols = schemas.HISTORY.fieldNames()
    readings = [c for c, kind in history.dtypes if kind == "double" and c in cols]
    return (history.groupBy(*[F.col(c).alias(f"_{c}") for c in cols])
            .agg(_count().alias("copies"), *[F.min(c).alias(c) for c in readings])
            .select(*[c if c in readings else F.col(f"_{c}").alias(c) for c in cols], "copies"))


def duplicate_log_rows(history: DataFrame) -> DataFrame:
    """Log rows stored more than once, with their number of ``copies``."""
    return _row_groups(history).where(F.col("copies") > 1)


def user_record_conflicts(users: DataFrame) -> DataFrame:
    """User ids with more than one record: records, distinct records, account ids."""
    cols = schemas.USERS.fieldNames()
    distinct_rows = users.groupBy(*cols).agg(_count().alias("_copies"))
    return (distinct_rows.groupBy(F.col("id").alias("user_id"))
            .agg(F.sum("_copies").cast("long").alias("records"),
                 _count().alias("distinct_records"),
                 F.count_distinct("account_id").alias("account_ids"))
            .where(F.col("records") > 1))


def account_id_conflicts(accounts: DataFrame) -> DataFrame:
    """Account ids with more than one row: records, distinct names, NULL names."""
    return (accounts.groupBy(F.col("id").alias("account_id"))
            .agg(_count().alias("records"),
                 F.count_distinct("name").alias("names"),
                 _count_if(F.col("name").isNull()).alias("null_names"))
            .where(F.col("records") > 1))


def unknown_user_logs(flagged: DataFrame, users: DataFrame) -> DataFrame:
    """Driver ids of the log without a user record: volume, exceptions, first and last log."""
    per_user = (flagged.where(F.col("user_id").isNotNull()).groupBy("user_id")
                .agg(_count().alias("logs"),
                     F.sum("is_exception").cast("long").alias("exceptions"),
                     F.min("create_date").alias("first_log"),
                     F.max("create_date").alias("last_log")))
    known = users.select(F.col("id").alias("user_id"))
    return per_user.join(known, "user_id", "left_anti")


def history_quality_audit(history: DataFrame, users: DataFrame,
                          expected_span=EXPECTED_SPAN, exempt=rules.EXEMPT_EVENT_TYPES) -> DataFrame:
    """One row of defect counts over the whole event log.

    The log is scanned twice: once aggregated per driver id (every row check
    is a per-driver sum, so the per-row checks and the unknown-driver count
    come from the same partially aggregated shuffle) and once grouped by whole
    rows for the repeated-row count.
    """
    c = F.col
    reading = c("physical_odometer_km")
    first, last = expected_span
    checks = {
        "null_event_type": c("event_type").isNull(),
        "exempt_event_type": c("event_type").isin(*exempt),
        "null_create_date": c("create_date").isNull(),
        "outside_span": c("create_date").isNotNull() & ~dates.in_days(c("create_date"), first, last),
        "null_upload_date": c("upload_date").isNull(),
        "null_reading": reading.isNull(),
        "nan_reading": F.isnan(reading),
        "zero_reading": reading == 0,
        "negative_reading": reading < 0,
    }
    per_user = history.groupBy("user_id").agg(
        _count().alias("rows"), *[_count_if(cond).alias(name) for name, cond in checks.items()])
    known = users.select(c("id").alias("user_id")).distinct().withColumn("known", F.lit(True))
    marked = per_user.join(known, "user_id", "left")
    row_checks = marked.agg(
        F.sum("rows").cast("long").alias("row_count"),
        F.sum(F.when(c("user_id").isNull(), c("rows")).otherwise(0)).cast("long").alias("null_user_id"),
        F.sum(F.when(c("user_id").isNotNull() & c("known").isNull(), c("rows")).otherwise(0))
        .cast("long").alias("unknown_user_id"),
        *[F.sum(name).cast("long").alias(name) for name in checks])
    repeated = (_row_groups(history)
                .agg(F.coalesce(F.sum(c("copies") - 1), F.lit(0)).cast("long").alias("repeated_rows")))
    # Both parts are single rows; stacking them and taking the maximum per
    # column yields one row without a join.
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [row_checks, repeated])
    order = ["row_count", "null_user_id", "unknown_user_id", *checks, "repeated_rows"]
    return stacked.agg(*[F.coalesce(F.max(x), F.lit(0)).cast("long").alias(x) for x in order])


USER_RECORD_CONFLICTS_SQL = """
SELECT id AS user_id, CAST(count(*) AS BIGINT) AS records,
       CAST(count(DISTINCT (first_name, last_name, email, account_id)) AS BIGINT) AS distinct_records,
       CAST(count(DISTINCT account_id) AS BIGINT) AS account_ids
FROM vt_user GROUP BY id HAVING count(*) > 1
"""

ACCOUNT_ID_CONFLICTS_SQL = """
SELECT id AS account_id, CAST(count(*) AS BIGINT) AS records,
       CAST(count(DISTINCT name) AS BIGINT) AS names,
       CAST(count(*) - count(name) AS BIGINT) AS null_names
FROM accounts GROUP BY id HAVING count(*) > 1
"""

DUPLICATE_LOG_ROWS_SQL = """
SELECT user_id, event_type, create_date, physical_odometer_km, odometer_km, upload_date,
       CAST(count(*) AS BIGINT) AS copies
FROM driver_history
GROUP BY user_id, event_type, create_date, physical_odometer_km, odometer_km, upload_date
HAVING count(*) > 1
"""


def unknown_user_logs_sql() -> str:
    """SQL of :func:`unknown_user_logs` over the whole log."""
    return f"""
SELECT user_id, CAST(count(*) AS BIGINT) AS logs,
       CAST(sum({rules.flag_sql(rules.EXCEPTION_RULE_SQL)}) AS BIGINT) AS exceptions,
       min(create_date) AS first_log, max(create_date) AS last_log
FROM driver_history
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM vt_user)
GROUP BY user_id
"""


def history_quality_audit_sql(expected_span=EXPECTED_SPAN) -> str:
    """SQL of :func:`history_quality_audit`."""
    first, last = expected_span
    exempt = ", ".join(f"'{t}'" for t in rules.EXEMPT_EVENT_TYPES)
    return f"""
SELECT CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count(user_id) AS BIGINT) AS null_user_id,
       CAST(sum(CASE WHEN user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM vt_user)
                THEN 1 ELSE 0 END) AS BIGINT) AS unknown_user_id,
       CAST(count(*) - count(event_type) AS BIGINT) AS null_event_type,
       CAST(sum(CASE WHEN event_type IN ({exempt}) THEN 1 ELSE 0 END) AS BIGINT) AS exempt_event_type,
       CAST(count(*) - count(create_date) AS BIGINT) AS null_create_date,
       CAST(sum(CASE WHEN create_date IS NOT NULL AND NOT {dates.in_days_sql('create_date', first, last)}
                THEN 1 ELSE 0 END) AS BIGINT) AS outside_span,
       CAST(count(*) - count(upload_date) AS BIGINT) AS null_upload_date,
       CAST(count(*) - count(physical_odometer_km) AS BIGINT) AS null_reading,
       CAST(sum(CASE WHEN isnan(physical_odometer_km) THEN 1 ELSE 0 END) AS BIGINT) AS nan_reading,
       CAST(sum(CASE WHEN physical_odometer_km = 0 THEN 1 ELSE 0 END) AS BIGINT) AS zero_reading,
       CAST(sum(CASE WHEN physical_odometer_km < 0 THEN 1 ELSE 0 END) AS BIGINT) AS negative_reading,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM driver_history) d) AS BIGINT)
         AS repeated_rows
FROM driver_history
"""
