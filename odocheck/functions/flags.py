"""Odometer exception rules as column expressions.

A log is an *exception* when its physical odometer reading is present and
zero or negative (``-0.0`` included), unless its event type is one of the
three clearing events, which legitimately carry such readings.  It is
*below zero* under the same rule with a strict ``< 0``, so every below-zero
log is also an exception.  A NULL or NaN reading is never an exception
(NaN compares greater than every number in Spark SQL).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event types exempt from the exception rule, compared exactly (case-sensitive).
EXEMPT_EVENT_TYPES = ("DiagSyncClear", "DiagMissingClear", "MalSyncClear")

# Shown in place of a missing event type, account or label.
MISSING = "-"


def filled_event_type(event_type: Column) -> Column:
    """The stored event type, with NULL replaced by ``-`` (which is not exempt)."""
    return F.coalesce(event_type, F.lit(MISSING))


def is_exempt(event_type: Column, exempt=EXEMPT_EVENT_TYPES) -> Column:
    """True for the clearing event types; ``event_type`` must already be filled."""
    return event_type.isin(*exempt)


def _missing(reading: Column) -> Column:
    return reading.isNull() | F.isnan(reading)


def exception_flag(reading: Column, event_type: Column, exempt=EXEMPT_EVENT_TYPES,
                   fallback: Column | None = None) -> Column:
    """1 when the log is an odometer exception, else 0, as an int.

    ``event_type`` must be filled first (NULL NOT IN (...) is NULL).  With a
    ``fallback`` reading, a log whose reading is NULL or NaN is judged by the
    fallback instead, whatever its event type.
    """
    rule = (reading <= 0) & ~is_exempt(event_type, exempt)
    if fallback is not None:
        rule = F.when(_missing(reading), fallback <= 0).otherwise(rule)
    return F.when(rule, F.lit(1)).otherwise(F.lit(0))


def below_zero_flag(reading: Column, event_type: Column, exempt=EXEMPT_EVENT_TYPES,
                    fallback: Column | None = None) -> Column:
    """1 when the log is an exception with a strictly negative reading, else 0.

    With a ``fallback``, a missing reading counts as below zero exactly when
    the fallback makes it an exception.
    """
    rule = (reading < 0) & ~is_exempt(event_type, exempt)
    if fallback is not None:
        rule = F.when(_missing(reading), fallback <= 0).otherwise(rule)
    return F.when(rule, F.lit(1)).otherwise(F.lit(0))


# The same rules as SQL text over ``physical_odometer_km`` and ``event_type``,
# for stating query results in plain SQL (DuckDB or Spark SQL).
_EXEMPT_SQL = ", ".join(f"'{t}'" for t in EXEMPT_EVENT_TYPES)
EXCEPTION_RULE_SQL = (f"(physical_odometer_km <= 0 AND coalesce(event_type, '-') "
                      f"NOT IN ({_EXEMPT_SQL}))")
BELOW_ZERO_RULE_SQL = (f"(physical_odometer_km < 0 AND coalesce(event_type, '-') "
                       f"NOT IN ({_EXEMPT_SQL}))")
MISSING_READING_SQL = "(physical_odometer_km IS NULL OR isnan(physical_odometer_km))"
FALLBACK_EXCEPTION_RULE_SQL = (f"(CASE WHEN {MISSING_READING_SQL} THEN odometer_km <= 0 "
                               f"ELSE {EXCEPTION_RULE_SQL} END)")
FALLBACK_BELOW_ZERO_RULE_SQL = (f"(CASE WHEN {MISSING_READING_SQL} THEN odometer_km <= 0 "
                                f"ELSE {BELOW_ZERO_RULE_SQL} END)")


def flag_sql(rule: str) -> str:
    """A 0/1 integer column from a rule's SQL text."""
    return f"CAST(CASE WHEN {rule} THEN 1 ELSE 0 END AS INTEGER)"
