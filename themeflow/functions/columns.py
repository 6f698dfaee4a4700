"""Reusable column expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def by_ticker() -> WindowSpec:
    return Window.partitionBy("ticker").orderBy("trade_date")


def by_cluster() -> WindowSpec:
    return Window.partitionBy("cluster").orderBy("date")


def full_mean(col: str | Column, window: WindowSpec, n: int) -> Column:
    """Mean over the current and ``n - 1`` previous rows; null unless all ``n`` exist and are non-null."""
    c = F.col(col) if isinstance(col, str) else col
    frame = window.rowsBetween(-(n - 1), 0)
    return F.when(F.count(c).over(frame) == n, F.avg(c).over(frame))


def full_forward_sum(col: str | Column, window: WindowSpec, n: int) -> Column:
    """Sum over the next ``n`` rows, current row excluded; null unless all ``n`` exist and are non-null."""
    c = F.col(col) if isinstance(col, str) else col
    frame = window.rowsBetween(1, n)
    return F.when(F.count(c).over(frame) == n, F.sum(c).over(frame))


def surge(col: str | Column, window: WindowSpec, n: int) -> Column:
    """Value over its ``n``-row full-window mean (current row included); null on a zero mean."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_divide(c, full_mean(c, window, n))


def carried(col: str | Column, window: WindowSpec) -> Column:
    """Last non-null value up to and including the current row."""
    c = F.col(col) if isinstance(col, str) else col
    return F.last(c, ignorenulls=True).over(window.rowsBetween(Window.unboundedPreceding, 0))


def carried_before(col: str | Column, window: WindowSpec) -> Column:
    """Last non-null value strictly before the current row."""
    c = F.col(col) if isinstance(col, str) else col
    return F.last(c, ignorenulls=True).over(window.rowsBetween(Window.unboundedPreceding, -1))


def simple_return(now: Column, before: Column) -> Column:
    """``now / before - 1``; null when either side is missing or ``before`` is 0."""
    return F.try_divide(now, before) - F.lit(1.0)


def round_half_even(col: str | Column, digits: int) -> Column:
    """Half-to-even rounding on the exact binary value of a double.

    ``format_number`` rounds the double's exact value half to even, which is
    how Python's ``round`` behaves; ``bround`` instead rounds the shortest
    decimal form and disagrees on values such as 2.675.
    """
    c = F.col(col) if isinstance(col, str) else col
    pattern = "0." + "0" * digits if digits > 0 else "0"
    return F.call_function("format_number", c, F.lit(pattern)).cast("double")


def percent_text(col: str | Column, digits: int = 1) -> Column:
    """``x * 100`` with ``digits`` decimals (half to even) and a ``%`` sign; no grouping commas."""
    c = F.col(col) if isinstance(col, str) else col
    pattern = "0." + "0" * digits if digits > 0 else "0"
    return F.concat(F.call_function("format_number", c * 100, F.lit(pattern)), F.lit("%"))


def won_text(col: str | Column) -> Column:
    """An amount in won with comma thousands and the won suffix, e.g. ``1,234,567원``."""
    c = F.col(col) if isinstance(col, str) else col
    # Suffix character: the won sign used in Korean price labels.
    return F.concat(F.format_number(c, 0), F.lit("원"))


def week_ending_sunday(col: str | Column) -> Column:
    """The Sunday closing the Monday-to-Sunday week of a date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.next_day(F.date_sub(c, 1), "Sunday")


def utc_midnight(col: str | Column) -> Column:
    """00:00 UTC of a calendar date as a timestamp, independent of the session time zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_seconds(F.unix_date(c).cast("long") * F.lit(86400))

