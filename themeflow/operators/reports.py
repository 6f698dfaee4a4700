"""Display-ready reports: names, rankings, stock picks, heatmap and timeline tables.

Each report is a small DataFrame meant to be shown; charts are left to the
caller. Report date filters apply after all windows, so the warm-up rows a
window needs are never cut away.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from themeflow.config import DEFAULTS
from themeflow.functions.columns import (
    by_cluster,
    by_ticker,
    carried,
    full_forward_sum,
    percent_text,
    round_half_even,
    simple_return,
    surge,
    week_ending_sunday,
    won_text,
)
from themeflow.operators.measures import traded_value


def clean_code(col: str = "ticker"):
    """A typed ticker code without leading or trailing blanks."""
    return F.regexp_replace(F.col(col), r"^\s+|\s+$", "")


def latest_names(listings: DataFrame) -> DataFrame:
    """``(ticker, name)``: the name on each ticker's latest snapshot with a name.

    Names are kept exactly as listed; when that snapshot has several, the
    smallest is taken.
    """
    named = listings.where(F.col("name").isNotNull())
    pick = Window.partitionBy("ticker").orderBy(F.desc("as_of"), F.asc("name"))
    return named.select("ticker", "name", F.row_number().over(pick).alias("_rn")).where("_rn = 1").drop("_rn")


def with_names(tickers: DataFrame, names: DataFrame) -> DataFrame:
    """Attach names, falling back to the ticker itself."""
    return tickers.join(names, "ticker", "left").withColumn("name", F.coalesce(F.col("name"), F.col("ticker")))


def ticker_catalog(bars: DataFrame) -> DataFrame:
    """The distinct tickers having stored prices."""
    return bars.select("ticker").distinct()


def ticker_name_catalog(bars: DataFrame, listings: DataFrame) -> DataFrame:
    """Every ticker with stored prices and its name (or the ticker when unnamed)."""
    return with_names(ticker_catalog(bars), latest_names(listings)).select("ticker", "name")


def dedupe_watchlist(watchlist: DataFrame) -> DataFrame:
    """Distinct trimmed tickers at their first position, ranked by that position."""
    codes = watchlist.select(clean_code("ticker").alias("ticker"), "position").where(F.length("ticker") > 0)
    first = codes.groupBy("ticker").agg(F.min("position").alias("position"))
    # One row per distinct watchlist ticker, a hand-kept list.
    return first.select("ticker", "position", F.row_number().over(Window.orderBy("position", "ticker")).cast("int").alias("rank"))


def resolve_ticker_names(watchlist: DataFrame, listings: DataFrame) -> DataFrame:
    """Watchlist tickers with their names; unknown tickers are named by themselves."""
    tickers = dedupe_watchlist(watchlist).select("ticker")
    return with_names(tickers, latest_names(listings)).select("ticker", "name")


def ticker_snapshot(clean_bars: DataFrame, window: int = DEFAULTS.surge_window, min_history: int = DEFAULTS.min_history) -> DataFrame:
    """Latest surges, five-row return and close of every ticker with enough history.

    All measures are computed on the ticker's full series, then its last bar
    is picked with one grouped ``max_by``, which reuses the window's
    partitioning by ticker.
    """
    w = by_ticker()
    tv = traded_value()
    filled = carried("close", w)
    rows = clean_bars.select(
        "ticker",
        "trade_date",
        "close",
        surge(tv, w, window).alias("tv_surge"),
        surge("volume", w, window).alias("vol_surge"),
        filled.alias("_filled"),
    ).withColumn("ret_5d", simple_return(F.col("_filled"), F.lag("_filled", 5).over(w)))
    last = rows.groupBy("ticker").agg(
        F.count("*").alias("_bars"),
        F.max_by(F.struct("trade_date", "tv_surge", "vol_surge", "ret_5d", "close"), "trade_date").alias("_last"),
    )
    return last.where(F.col("_bars") >= min_history).select(
        "ticker",
        F.col("_last.trade_date").alias("trade_date"),
        round_half_even("_last.tv_surge", 2).alias("tv_surge"),
        round_half_even("_last.vol_surge", 2).alias("vol_surge"),
        F.col("_last.ret_5d").alias("ret_5d"),
        F.col("_last.close").alias("close"),
    )


def top_clusters(predictions: DataFrame, n: int = DEFAULTS.top_clusters) -> DataFrame:
    """``(rank, cluster, surge_prob)`` of the first ``n`` themes by descending probability."""
    top = predictions.select("cluster", "surge_prob").orderBy(F.desc("surge_prob"), "cluster").limit(n)
    # At most n rows remain, so the ranking window is tiny.
    order = Window.orderBy(F.desc("surge_prob"), "cluster")
    return top.select(F.row_number().over(order).cast("int").alias("rank"), F.col("cluster").cast("int").alias("cluster"), "surge_prob")


def cluster_roster(
    predictions: DataFrame, cluster_map: DataFrame, names: DataFrame, n: int = DEFAULTS.top_clusters
) -> DataFrame:
    """Probability, member count and ``name (ticker)`` list of each top theme."""
    top = top_clusters(predictions, n).select("cluster", "surge_prob")
    members = with_names(cluster_map.join(F.broadcast(top.select("cluster")), "cluster", "left_semi"), names)
    entry = F.concat(F.col("name"), F.lit(" ("), F.col("ticker"), F.lit(")"))
    listed = members.groupBy("cluster").agg(
        F.count("*").alias("members"),
        F.array_sort(F.collect_list(F.struct(F.col("ticker"), entry.alias("entry")))).alias("_entries"),
    )
    return top.join(listed, "cluster", "left").select(
        F.col("cluster").cast("int").alias("cluster"),
        "surge_prob",
        percent_text("surge_prob", 1).alias("prob_text"),
        F.coalesce(F.col("members"), F.lit(0)).cast("long").alias("members"),
        F.coalesce(F.array_join(F.transform("_entries", lambda e: e["entry"]), ", "), F.lit("")).alias("roster"),
    ).orderBy(F.desc("surge_prob"), "cluster")


def stock_recommendations(
    predictions: DataFrame,
    cluster_map: DataFrame,
    clean_bars: DataFrame,
    names: DataFrame,
    n: int = DEFAULTS.top_stocks,
    clusters: int = DEFAULTS.clusters_for_stocks,
) -> DataFrame:
    """The strongest traded-value surges among the members of the best-scored themes.

    Candidates are the members of the first ``clusters`` themes; only their
    bars are read into the snapshot windows.
    """
    best = top_clusters(predictions, clusters).select("cluster")
    candidates = cluster_map.join(F.broadcast(best), "cluster", "left_semi").select("ticker")
    snap = ticker_snapshot(clean_bars.join(candidates, "ticker", "left_semi"))
    picked = snap.orderBy(F.desc_nulls_last("tv_surge"), "ticker").limit(n)
    order = Window.orderBy(F.desc_nulls_last("tv_surge"), "ticker")
    return with_names(picked, names).select(
        F.row_number().over(order).cast("int").alias("rank"),
        "ticker",
        "name",
        "close",
        won_text("close").alias("price_text"),
        "tv_surge",
        "vol_surge",
        "ret_5d",
        percent_text("ret_5d", 1).alias("ret_text"),
    )


def date_range(signals: DataFrame, lo: dt.date | None, hi: dt.date | None, col: str = "date") -> DataFrame:
    """Inclusive date filter, applied only when both ends are given."""
    if lo is None or hi is None:
        return signals
    return signals.where(F.col(col).between(F.lit(lo), F.lit(hi)))


def signal_timeline(signals: DataFrame, lo: dt.date | None = None, hi: dt.date | None = None) -> DataFrame:
    """Theme-days in range where energy and quality fire together."""
    return date_range(signals, lo, hi).where("combined_signal").select(
        "date", "cluster", "trading_value_surge", "net_institutional"
    )


def daily_surge_cells(signals: DataFrame) -> DataFrame:
    """``(date, cluster, cell)``: mean value surge per theme-day, non-null cells only."""
    return (
        signals.groupBy("date", "cluster")
        .agg(F.avg("trading_value_surge").alias("cell"))
        .where(F.col("cell").isNotNull())
    )


def surge_pivot(signals: DataFrame) -> DataFrame:
    """Date-by-theme table of value surge, one ``cluster_<id>`` column per theme with data.

    The column set depends on which themes have any value; those ids are a
    handful (at most the cluster count) and are read to name the columns.
    """
    cells = daily_surge_cells(signals)
    ids = sorted(r[0] for r in cells.select("cluster").distinct().collect())
    wide = cells.groupBy("date").pivot("cluster", ids).agg(F.first("cell"))
    return wide.select("date", *[F.col(str(c)).alias(f"cluster_{c}") for c in ids])


def weekly_surge_heatmap(signals: DataFrame, lo: dt.date | None = None, hi: dt.date | None = None) -> DataFrame:
    """Weekly (Monday to Sunday) mean value surge per theme, empty weeks as nulls.

    Every theme with data gets one row per week from the first to the last
    week that holds any cell; each theme's spine is generated with
    ``sequence`` on its own row.
    """
    cells = daily_surge_cells(date_range(signals, lo, hi)).withColumn("week_end", week_ending_sunday("date"))
    weekly = cells.groupBy("cluster", "week_end").agg(F.avg("cell").alias("avg_surge"))
    first, last = cells.select(F.min("week_end")).scalar(), cells.select(F.max("week_end")).scalar()
    spine = cells.select("cluster").distinct().select(
        "cluster", F.explode(F.sequence(first, last, F.expr("INTERVAL 7 DAYS"))).alias("week_end")
    )
    return spine.join(weekly, ["cluster", "week_end"], "left").select(
        F.col("cluster").cast("int").alias("cluster"),
        "week_end",
        F.date_format("week_end", "yyyy-MM-dd").alias("week_label"),
        "avg_surge",
    )


def run_summary(clean_bars: DataFrame, returns: DataFrame, signals: DataFrame) -> DataFrame:
    """One row describing a run: panel tickers and dates, signal rows, combined signals and span."""
    spark = signals.sparkSession
    return spark.range(1).select(
        clean_bars.select(F.count_distinct("ticker")).scalar().alias("tickers"),
        returns.select(F.count_distinct("date")).scalar().alias("return_dates"),
        signals.select(F.count("*")).scalar().alias("signal_rows"),
        signals.select(F.count_if("combined_signal")).scalar().alias("combined_signals"),
        signals.select(F.min("date")).scalar().alias("first_date"),
        signals.select(F.max("date")).scalar().alias("last_date"),
    )


def theme_value_rotation(clean_bars: DataFrame, cluster_map: DataFrame) -> DataFrame:
    """Where traded value rotates: each theme's weekly share of all themed traded value.

    Per theme and Monday-to-Sunday week (labelled by the Sunday): the summed
    close x volume of its members, its share of that week's total over all
    themes, the change of that share from the previous calendar week (a
    week without member bars has share 0), and the theme's rank by that
    change within the week (1 = strongest inflow). Sums are exact decimals.
    """
    members = cluster_map.select("ticker", F.col("cluster").cast("int").alias("cluster"))
    value = (F.col("close").cast("decimal(38,0)") * F.col("volume").cast("decimal(38,0)")).cast("decimal(38,0)")
    daily = clean_bars.join(members, "ticker").select("cluster", week_ending_sunday("trade_date").alias("week_end"), value.alias("value"))
    weekly = daily.groupBy("cluster", "week_end").agg(F.sum("value").cast("decimal(38,0)").alias("traded_value"))
    first, last = weekly.select(F.min("week_end")).scalar(), weekly.select(F.max("week_end")).scalar()
    spine = weekly.select("cluster").distinct().select(
        "cluster", F.explode(F.sequence(first, last, F.expr("INTERVAL 7 DAYS"))).alias("week_end")
    )
    filled = spine.join(weekly, ["cluster", "week_end"], "left").withColumn(
        "traded_value", F.coalesce(F.col("traded_value"), F.lit(0).cast("decimal(38,0)"))
    )
    week = Window.partitionBy("week_end")
    shared = filled.withColumn(
        "share", F.try_divide(F.col("traded_value").cast("double"), F.sum("traded_value").over(week).cast("double"))
    )
    by_theme = Window.partitionBy("cluster").orderBy("week_end")
    changed = shared.withColumn("share_change", F.col("share") - F.lag("share").over(by_theme))
    return changed.select(
        "cluster",
        "week_end",
        "traded_value",
        "share",
        "share_change",
        F.when(
            F.col("share_change").isNotNull(),
            F.rank().over(Window.partitionBy("week_end").orderBy(F.desc_nulls_last("share_change"), "cluster")).cast("int"),
        ).alias("inflow_rank"),
    )


def theme_breadth(bar_rows: DataFrame, cluster_map: DataFrame, threshold: float = DEFAULTS.energy_threshold) -> DataFrame:
    """How broad a theme's volume surge is: the share of its members surging each day.

    Per theme and day with member bars: ``members`` = members with a bar,
    ``measured`` = those with a volume surge (a full 20-row window),
    ``surging`` = those whose surge reaches ``threshold``, and ``breadth`` =
    surging / measured (null when none is measured). A high theme-mean surge
    with low breadth means one or two stocks carry the theme.
    """
    members = cluster_map.select("ticker", F.col("cluster").cast("int").alias("cluster"))
    rows = bar_rows.join(members, "ticker")
    daily = rows.groupBy("cluster", F.col("trade_date").alias("date")).agg(
        F.count("*").alias("members"),
        F.count("volume_surge").alias("measured"),
        F.count_if(F.col("volume_surge") >= F.lit(threshold)).alias("surging"),
    )
    return daily.select(
        "cluster",
        "date",
        "members",
        "measured",
        "surging",
        F.try_divide(F.col("surging").cast("double"), F.col("measured").cast("double")).alias("breadth"),
    )


def signal_backtest(
    signals: DataFrame, lookahead: int = DEFAULTS.lookahead, threshold: float = DEFAULTS.label_threshold, counted: Column | None = None
) -> DataFrame:
    """Forward theme returns after combined-signal days against all days.

    For every theme-day whose next ``lookahead`` theme returns are all known,
    the forward return is their plain sum (the label's return). Per theme,
    and pooled over all themes in a row with a null ``cluster``: ``days``
    with a known forward return, ``signal_days`` among them, the mean
    forward return of all days and of signal days, ``edge`` = their
    difference, and the share of days (all, signal) whose forward return
    reaches ``threshold``. Signal means are null for a theme with no signal
    day. ``counted`` limits the days that are judged. One rollup aggregation
    yields both the theme rows and the pooled row.
    """
    fwd = full_forward_sum("cluster_return", by_cluster(), lookahead)
    rows = signals.withColumn("forward_return", fwd).where(F.col("forward_return").isNotNull())
    if counted is not None:
        rows = rows.where(counted)
    sig = F.col("combined_signal")
    hit = (F.col("forward_return") >= F.lit(threshold)).cast("double")
    totals = rows.rollup("cluster").agg(
        F.count("*").alias("days"),
        F.count_if(sig).alias("signal_days"),
        F.avg("forward_return").alias("forward_return"),
        F.avg(F.when(sig, F.col("forward_return"))).alias("signal_forward_return"),
        F.avg(hit).alias("hit_rate"),
        F.avg(F.when(sig, hit)).alias("signal_hit_rate"),
        F.grouping("cluster").alias("pooled"),
    )
    return totals.select(
        F.when(F.col("pooled") == 0, F.col("cluster")).alias("cluster"),
        "days",
        "signal_days",
        "forward_return",
        "signal_forward_return",
        (F.col("signal_forward_return") - F.col("forward_return")).alias("edge"),
        "hit_rate",
        "signal_hit_rate",
    )
