"""Per-ticker daily measures: traded value, surges, returns and the institutional ratio.

Every window runs per ticker in date order and counts rows, not calendar
days. After cleaning there is one row per ticker and session, so a ticker's
window partition is bounded by the number of sessions in the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from themeflow.config import DEFAULTS, TOP_LEVEL_INVESTORS
from themeflow.functions.columns import by_ticker, carried, carried_before, simple_return, surge


def traded_value(close: str = "close", volume: str = "volume") -> Column:
    """Close times volume, a proxy for the value traded; null if either is missing."""
    return F.try_multiply(F.col(close), F.col(volume))


def institutional_ratio() -> Column:
    """(institution + foreign nets) over the sum of absolute top-level nets.

    Missing categories count as 0; a zero denominator gives null.
    """
    num = F.coalesce(F.col("institution"), F.lit(0)) + F.coalesce(F.col("foreign"), F.lit(0))
    den = None
    for inv in TOP_LEVEL_INVESTORS:
        term = F.coalesce(F.abs(F.col(inv)), F.lit(0))
        den = term if den is None else den + term
    return F.try_divide(num.cast("double"), den.cast("double"))


def flow_ratios(flow_days: DataFrame) -> DataFrame:
    """``(ticker, trade_date, net_ratio)`` for every ticker-day with flow rows."""
    return flow_days.select("ticker", "trade_date", institutional_ratio().alias("net_ratio"))


def bar_measures(clean_bars: DataFrame, window: int = DEFAULTS.surge_window, keep: tuple[str, ...] = ()) -> DataFrame:
    """Traded value, volume and value surges and the daily return of every clean bar.

    The return compares the last non-null close up to today with the last
    non-null close before today, so a missing close carries the previous one.
    Columns named in ``keep`` pass through unchanged.
    """
    w = by_ticker()
    tv = traded_value()
    return clean_bars.select(
        "ticker",
        "trade_date",
        tv.alias("trading_value"),
        surge("volume", w, window).alias("volume_surge"),
        surge(tv, w, window).alias("trading_value_surge"),
        simple_return(carried("close", w), carried_before("close", w)).alias("daily_return"),
        *keep,
    )


def ticker_daily_measures(clean_bars: DataFrame, flow_days: DataFrame, window: int = DEFAULTS.surge_window) -> DataFrame:
    """One row per clean bar with its measures and that day's institutional ratio.

    The ratio is joined before the windows: both sides come out of their
    cleaning aggregation partitioned by ``(ticker, trade_date)``, so the
    join needs no shuffle of its own, and a left join keeps exactly the bar
    rows the windows must see.
    """
    bars = clean_bars.select("ticker", "trade_date", "close", "volume")
    joined = bars.join(flow_ratios(flow_days), ["ticker", "trade_date"], "left")
    return bar_measures(joined, window, keep=("net_ratio",)).select(
        "ticker",
        "trade_date",
        "trading_value",
        "volume_surge",
        "trading_value_surge",
        "daily_return",
        "net_ratio",
    )
