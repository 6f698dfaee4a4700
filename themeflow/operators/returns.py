"""The market-wide return panel used for correlation clustering.

Prices are aligned on the shared calendar (every date with any clean bar).
From its first bar on, each ticker's close is carried forward over calendar
dates without a bar or a close, so gaps and dates after delisting give a
return of 0, while dates before listing have no row. The grid of
``(ticker, date)`` cells is generated per ticker with ``sequence`` over its
own span and matched to the calendar by an equi-join, so no cartesian
product is built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from themeflow.config import DEFAULTS
from themeflow.functions.columns import carried, simple_return
from themeflow.session import materialize


def session_calendar(clean_bars: DataFrame) -> DataFrame:
    """Distinct session dates; one row per date, so its size is bounded by the span of the data."""
    return clean_bars.select(F.col("trade_date").alias("date")).distinct()


def _calendar_returns(clean_bars: DataFrame) -> DataFrame:
    """The rows of ``aligned_returns`` and those of dates without any return."""
    calendar = session_calendar(clean_bars)
    last_date = calendar.select(F.max("date")).scalar()
    firsts = clean_bars.groupBy("ticker").agg(F.min("trade_date").alias("first_date"))
    grid = firsts.select("ticker", F.explode(F.sequence("first_date", last_date)).alias("date")).join(
        calendar, "date", "left_semi"
    )
    prices = clean_bars.select("ticker", F.col("trade_date").alias("date"), "close")
    panel = grid.join(prices, ["ticker", "date"], "left")
    w = Window.partitionBy("ticker").orderBy("date")
    filled = panel.select("ticker", "date", carried("close", w).alias("close_filled"))
    return filled.select(
        "ticker",
        "date",
        "close_filled",
        simple_return(F.col("close_filled"), F.lag("close_filled").over(w)).alias("ret"),
    )


def aligned_returns(clean_bars: DataFrame) -> DataFrame:
    """``(ticker, date, close_filled, ret)`` on the shared calendar from each ticker's first bar.

    Dates on which no ticker has a return are dropped.
    """
    rets = _calendar_returns(clean_bars)
    # A date has one row per ticker; counting on the rows themselves spares computing the panel twice.
    known = F.count("ret").over(Window.partitionBy("date"))
    return rets.withColumn("_known", known).where("_known > 0").select("ticker", "date", "close_filled", "ret")


def stored_returns(clean_bars: DataFrame) -> DataFrame:
    """``aligned_returns`` read from a stored table, for long histories.

    The dates with a return are found in the stored rows, which spares dealing and sorting the panel by date.
    """
    rets = materialize(_calendar_returns(clean_bars))
    dates = materialize(rets.where("ret IS NOT NULL").select("date").distinct())  # one row per session date
    return rets.join(F.broadcast(dates), "date", "left_semi").select(*rets.columns)


def recent_panel(clean_bars: DataFrame, window: int = DEFAULTS.correlation_window) -> DataFrame:
    """A stored return panel that holds the latest ``window`` dates of ``aligned_returns``, and all its tickers.

    Bars before the window count only by each ticker's last close. Should
    dates without any return leave too few, the whole panel is built.
    """
    latest = session_calendar(clean_bars).orderBy(F.desc("date")).limit(window + 1)
    edge = latest.agg(F.min("date"), F.count("*")).first()
    if edge[1] > window:
        known = F.when(F.col("close").isNotNull(), F.col("trade_date"))
        seeds = clean_bars.where(F.col("trade_date") <= edge[0]).groupBy("ticker").agg(F.lit(edge[0]).alias("trade_date"), F.max_by("close", known).alias("close"))
        inside = clean_bars.where(F.col("trade_date") > edge[0]).select("ticker", "trade_date", "close")
        panel = materialize(aligned_returns(materialize(inside.unionByName(seeds))))
        if panel.select("date").distinct().count() >= window:
            return panel
    return materialize(aligned_returns(clean_bars))


def recent_sessions(returns: DataFrame, window: int = DEFAULTS.correlation_window) -> DataFrame:
    """The latest ``window`` dates of the panel with ``age`` 1 for the newest.

    The panel's dates are a small distinct set; the top-``window`` cut runs
    as a take-ordered on that set.
    """
    dates = returns.select("date").distinct().orderBy(F.desc("date")).limit(window)
    return dates.select("date", F.row_number().over(Window.orderBy(F.desc("date"))).cast("int").alias("age"))


def market_residuals(returns: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return minus that date's equal-weight mean return, over the window dates.

    Only ticker-dates with a return appear; no weights or betas.
    """
    inside = returns.join(F.broadcast(sessions.select("date")), "date").where(F.col("ret").isNotNull())
    market = inside.groupBy("date").agg(F.avg("ret").alias("market_return"))
    return inside.join(F.broadcast(market), "date").select(
        "ticker", "date", "ret", "market_return", (F.col("ret") - F.col("market_return")).alias("residual")
    )
