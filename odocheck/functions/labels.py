"""Percentage and count labels of the report.

``percent_label(n, d)`` is the share ``n / d`` as a 64-bit float, rounded half
up to a thousandth and written as a percentage with one decimal (``6.3%``,
``100.0%``), or ``-`` when ``d`` is 0.  The tenths of a percent are computed in
integer arithmetic as ``floor((2000 n + d) / (2 d))``.  That equals the rounded
float but for exact ties, whose float may lie just below the tie: 3/80 gives
``3.7%``, 1/16 gives ``6.3%``.  Those ties are listed once, by exact fractions.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

from odocheck.functions.flags import MISSING

#: Tenths of a percent that a tie would round up to, while the float nearest to the tie lies below it.
TIES_ROUNDED_DOWN = [t for t in range(1, 1001) if Fraction((2 * t - 1) / 2000) < Fraction(2 * t - 1, 2000)]


def percent_label(n: Column, d: Column) -> Column:
    """A part ``n`` of ``d`` as a one-decimal percent string, or ``-`` when ``d`` is 0 or NULL."""
    n, d = n.cast("long"), d.cast("long")
    twice = F.nullif(d * 2, F.lit(0))
    tenths = F.call_function("div", n * 2000 + d, twice)
    tie = ((n * 2000 + d) % twice == 0) & tenths.isin(*TIES_ROUNDED_DOWN)
    tenths = tenths - F.when(tie, 1).otherwise(0)
    text = F.concat(F.call_function("div", tenths, F.lit(10)).cast("string"), F.lit("."),
                    (tenths % 10).cast("string"), F.lit("%"))
    return F.coalesce(text, F.lit(MISSING))


def type_count_label(event_type: Column, count: Column) -> Column:
    """The per-type exception count as text, or ``-`` on a ``-`` type row."""
    return F.when(event_type == MISSING, F.lit(MISSING)).otherwise(count.cast("string"))


def type_share_label(event_type: Column, count: Column, logs: Column) -> Column:
    """The per-type count as a share of all the user's logs, or ``-`` on a ``-`` type row."""
    return F.when(event_type == MISSING, F.lit(MISSING)).otherwise(percent_label(count, logs))


def percent_label_sql(n: str, d: str) -> str:
    """:func:`percent_label` as SQL text: rounds by the decimal digits of the float's exact value."""
    digits = f"format('{{:.40f}}', CAST({n} AS DOUBLE) / ({d}))"
    tenths = (f"(CAST(replace(left({digits}, 5), '.', '') AS BIGINT)"
              f" + CASE WHEN substr({digits}, 6, 1) >= '5' THEN 1 ELSE 0 END)")
    return (f"(CASE WHEN ({d}) = 0 OR ({d}) IS NULL THEN '-' "
            f"ELSE concat(CAST({tenths} // 10 AS VARCHAR), '.', CAST({tenths} % 10 AS VARCHAR), '%') END)")
