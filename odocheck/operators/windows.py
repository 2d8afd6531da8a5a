"""Day-window filters on the event log.

Each filter is a half-open range on ``create_date`` with ``TIMESTAMP_NTZ``
literals, so it shows up in the scan's ``PushedFilters`` and prunes row
groups; logs with a NULL ``create_date`` fall in no window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odocheck.functions import dates


def filter_days(history: DataFrame, first, last, ts: str = "create_date") -> DataFrame:
    """Logs dated on a calendar day from ``first`` to ``last``, both inclusive."""
    return history.where(dates.in_days(F.col(ts), first, last))


def filter_trailing_window(history: DataFrame, run_date,
                           days_back: int = dates.TRAILING_DAYS_BACK) -> DataFrame:
    """Logs of run date D and the ``days_back`` days before it (nine days by default)."""
    first, last = dates.trailing_range(run_date, days_back)
    return filter_days(history, first, last)


def filter_previous_day(history: DataFrame, run_date,
                        days_back: int = dates.DAILY_DAYS_BACK) -> DataFrame:
    """Logs of the day before the run date."""
    first, last = dates.previous_day_range(run_date, days_back)
    return filter_days(history, first, last)


def filter_uploaded_by(history: DataFrame, cutoff) -> DataFrame:
    """Logs the server had received by ``cutoff`` (a NULL upload time never counts)."""
    return history.where(F.col("upload_date") <= dates.ntz_literal(cutoff))


def extract_sql(first, last) -> str:
    """SQL of the five extracted columns of the logs dated ``first`` to ``last``."""
    return ("SELECT user_id, event_type, create_date, physical_odometer_km, odometer_km "
            f"FROM driver_history WHERE {dates.in_days_sql('create_date', first, last)}")
