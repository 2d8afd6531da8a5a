"""Flagging the logs: fill the event type, mark exceptions and below-zero readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odocheck.functions import flags as rules


def fill_event_type(history: DataFrame) -> DataFrame:
    """Replace a missing event type with ``-``."""
    return history.withColumn("event_type", rules.filled_event_type(F.col("event_type")))


def flag_exceptions(history: DataFrame, exempt=rules.EXEMPT_EVENT_TYPES,
                    fallback: bool = False) -> DataFrame:
    """Add ``is_exception`` and ``is_below_zero`` (int 0/1) after filling the event type.

    With ``fallback``, a log without a usable physical reading is judged by
    its device odometer (``odometer_km``) instead, whatever its type.
    """
    filled = fill_event_type(history)
    reading, event_type = F.col("physical_odometer_km"), F.col("event_type")
    backup = F.col("odometer_km") if fallback else None
    return (filled
            .withColumn("is_exception", rules.exception_flag(reading, event_type, exempt, backup))
            .withColumn("is_below_zero", rules.below_zero_flag(reading, event_type, exempt, backup)))


def filter_exception_rows(flagged: DataFrame) -> DataFrame:
    """The individual flagged logs that are exceptions."""
    return flagged.where(F.col("is_exception") == 1)


def flagged_sql(log_filter: str, source: str = "driver_history") -> str:
    """SQL of :func:`flag_exceptions` over the five extracted columns of selected logs."""
    return (f"SELECT user_id, coalesce(event_type, '-') AS event_type, create_date, "
            f"physical_odometer_km, odometer_km, "
            f"{rules.flag_sql(rules.EXCEPTION_RULE_SQL)} AS is_exception, "
            f"{rules.flag_sql(rules.BELOW_ZERO_RULE_SQL)} AS is_below_zero "
            f"FROM {source} WHERE {log_filter}")
