"""Calendar-day arithmetic on wall-clock timestamps.

A log belongs to the calendar day of its ``create_date``.  Day windows are
expressed as half-open ranges of ``TIMESTAMP_NTZ`` literals, ``[first 00:00,
day after last 00:00)``, which Parquet and JDBC scans accept as pushed
filters, unlike a comparison of formatted date strings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default offsets of the nightly report: the trailing report covers run date
# D and the eight days before it (nine days), the daily report covers D-1.
TRAILING_DAYS_BACK = 8
DAILY_DAYS_BACK = 1


def as_date(value) -> dt.date:
    """A ``datetime.date`` from a date, a datetime or an ISO ``yyyy-MM-dd`` string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def ntz_literal(moment) -> Column:
    """A ``TIMESTAMP_NTZ`` literal of a wall-clock moment (datetime or ISO text).

    Built from text, so neither the session nor the Python time zone can
    shift it (a Python ``datetime`` literal would become a zoned TIMESTAMP).
    """
    if isinstance(moment, dt.datetime):
        text = moment.isoformat(sep=" ")
    elif isinstance(moment, dt.date):
        text = f"{moment.isoformat()} 00:00:00"
    else:
        text = str(moment)
    return F.lit(text).cast("timestamp_ntz")


def midnight(day) -> Column:
    """The ``TIMESTAMP_NTZ`` literal of 00:00:00 on ``day``."""
    return ntz_literal(as_date(day))


def trailing_range(run_date, days_back: int = TRAILING_DAYS_BACK) -> tuple[dt.date, dt.date]:
    """Inclusive (first, last) days of the trailing window of ``run_date``."""
    d = as_date(run_date)
    return d - dt.timedelta(days=days_back), d


def previous_day_range(run_date, days_back: int = DAILY_DAYS_BACK) -> tuple[dt.date, dt.date]:
    """Inclusive (first, last) days of the daily window of ``run_date``."""
    d = as_date(run_date) - dt.timedelta(days=days_back)
    return d, d


def in_days(ts: Column, first, last) -> Column:
    """True when ``ts`` falls on a calendar day from ``first`` to ``last``, inclusive.

    A NULL timestamp is on no day.
    """
    end = as_date(last) + dt.timedelta(days=1)
    return (ts >= midnight(first)) & (ts < midnight(end))


def log_day(ts: Column) -> Column:
    """Calendar date of a wall-clock timestamp."""
    return F.to_date(ts)


def date_range(first, last) -> list[dt.date]:
    """All days from ``first`` to ``last`` inclusive."""
    a, b = as_date(first), as_date(last)
    return [a + dt.timedelta(days=i) for i in range((b - a).days + 1)]


_MICROS_PER_DAY = 86_400_000_000


def wall_clock_instant(ts: Column) -> Column:
    """A ``TIMESTAMP`` whose UTC reading equals the wall-clock ``TIMESTAMP_NTZ`` value.

    Event-time operators (watermarks, time windows) need ``TIMESTAMP``;
    reading the wall clock as UTC keeps day windows on calendar days
    whatever the session time zone.
    """
    micros = (F.unix_date(F.to_date(ts)).cast("long") * F.lit(_MICROS_PER_DAY)
              + (F.hour(ts) * 3600 + F.minute(ts) * 60).cast("long") * F.lit(1_000_000)
              + (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("long"))
    return F.timestamp_micros(micros)


def instant_day(ts: Column) -> Column:
    """The UTC calendar date of a ``TIMESTAMP`` made by :func:`wall_clock_instant`."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def in_days_sql(column: str, first, last) -> str:
    """:func:`in_days` as SQL text."""
    end = as_date(last) + dt.timedelta(days=1)
    return (f"({column} >= TIMESTAMP '{as_date(first).isoformat()} 00:00:00' "
            f"AND {column} < TIMESTAMP '{end.isoformat()} 00:00:00')")
