"""Daily theme signals: member means of the ticker measures and three flags.

A theme's day exists when any member has a bar or a flow row that day.
Price measures are averaged over members with bars, the institutional ratio
over members with flow rows, skipping missing values; it is a mean of
ratios, not a ratio of sums. A theme none of whose members has any flow row
gets a ratio of 0 on every day; a theme without any bar is dropped.

Flags: ``energy_signal`` when the volume surge reaches the energy threshold,
``quality_signal`` when the ratio reaches the quality threshold (or on every
row when no row of the whole table has a non-zero ratio), and
``combined_signal`` when both hold. Missing values never satisfy a flag.

The grouping is by ``(cluster, date)`` after a partial aggregation in each
map task, so a theme holding a large share of all tickers still ships at
most one partial row per day and task.

The cluster map is one snapshot of recent correlations applied to all of
history, so signals for early dates carry look-ahead in their grouping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from themeflow.config import DEFAULTS
from themeflow.operators.measures import bar_measures, flow_ratios


def attach_clusters(measures: DataFrame, cluster_map: DataFrame) -> DataFrame:
    """Ticker-day measures with their theme; tickers outside the map drop out."""
    members = cluster_map.select("ticker", F.col("cluster").cast("int").alias("cluster"))
    return measures.join(members, "ticker").select(
        "ticker", "trade_date", "cluster", "volume_surge", "trading_value_surge", "daily_return", "net_ratio"
    )


def cluster_day_means(bar_rows: DataFrame, flow_rows: DataFrame, cluster_map: DataFrame) -> DataFrame:
    """Per theme and day: member means and whether any member had a bar or a flow row.

    ``bar_rows`` carries per-ticker ``volume_surge``, ``trading_value_surge``
    and ``daily_return``; ``flow_rows`` carries per-ticker ``net_ratio``.
    """
    members = cluster_map.select("ticker", F.col("cluster").cast("int").alias("cluster"))
    null = F.lit(None).cast("double")
    prices = bar_rows.join(members, "ticker").select(
        "cluster",
        F.col("trade_date").alias("date"),
        "volume_surge",
        "trading_value_surge",
        "daily_return",
        null.alias("net_ratio"),
        F.lit(True).alias("is_bar"),
    )
    flows = flow_rows.join(members, "ticker").select(
        "cluster",
        F.col("trade_date").alias("date"),
        null.alias("volume_surge"),
        null.alias("trading_value_surge"),
        null.alias("daily_return"),
        "net_ratio",
        F.lit(False).alias("is_bar"),
    )
    return (
        prices.unionByName(flows)
        .groupBy("cluster", "date")
        .agg(
            F.avg("volume_surge").alias("volume_surge"),
            F.avg("trading_value_surge").alias("trading_value_surge"),
            F.avg("net_ratio").alias("net_ratio"),
            F.avg("daily_return").alias("cluster_return"),
            F.max(F.col("is_bar").cast("int")).alias("bar_rows"),
            F.max((~F.col("is_bar")).cast("int")).alias("flow_rows"),
        )
    )


def signals_from_day_means(
    daily: DataFrame,
    energy_threshold: float = DEFAULTS.energy_threshold,
    quality_threshold: float = DEFAULTS.quality_threshold,
) -> DataFrame:
    """Signals from per-theme day means: themes without bars dropped, ratio 0 without flows, flags added."""
    theme = Window.partitionBy("cluster")
    marked = daily.select(
        "*",
        (F.max("bar_rows").over(theme) > 0).alias("theme_has_bars"),
        (F.max("flow_rows").over(theme) > 0).alias("theme_has_flows"),
    ).where("theme_has_bars")
    shaped = marked.select(
        "date",
        F.col("cluster").cast("int").alias("cluster"),
        "volume_surge",
        "trading_value_surge",
        F.when(F.col("theme_has_flows"), F.col("net_ratio")).otherwise(F.lit(0.0)).alias("net_institutional"),
        "cluster_return",
    )
    flagged = add_flags(shaped, energy_threshold, quality_threshold)
    return flagged.select(
        "date",
        "cluster",
        "volume_surge",
        "trading_value_surge",
        "net_institutional",
        "cluster_return",
        "energy_signal",
        "quality_signal",
        "combined_signal",
    )


def add_flags(
    daily: DataFrame,
    energy_threshold: float = DEFAULTS.energy_threshold,
    quality_threshold: float = DEFAULTS.quality_threshold,
    energy_col: str = "volume_surge",
) -> DataFrame:
    """Energy, quality and combined flags; quality is true everywhere without investor data."""
    has_investor_data = daily.select(
        F.coalesce(F.sum(F.abs("net_institutional")), F.lit(0.0)) > F.lit(0.0)
    ).scalar()
    energy = F.coalesce(F.col(energy_col) >= F.lit(energy_threshold), F.lit(False))
    quality = F.when(
        has_investor_data, F.coalesce(F.col("net_institutional") >= F.lit(quality_threshold), F.lit(False))
    ).otherwise(F.lit(True))
    return (
        daily.withColumn("energy_signal", energy)
        .withColumn("quality_signal", quality)
        .withColumn("combined_signal", F.col("energy_signal") & F.col("quality_signal"))
    )


def cluster_signals_from_measures(
    bar_rows: DataFrame,
    flow_rows: DataFrame,
    cluster_map: DataFrame,
    energy_threshold: float = DEFAULTS.energy_threshold,
    quality_threshold: float = DEFAULTS.quality_threshold,
) -> DataFrame:
    """Signals from per-ticker bar measures and flow ratios (see the module notes)."""
    daily = cluster_day_means(bar_rows, flow_rows, cluster_map)
    return signals_from_day_means(daily, energy_threshold, quality_threshold)


def cluster_signals(
    clean_bars: DataFrame,
    flow_days: DataFrame,
    cluster_map: DataFrame,
    window: int = DEFAULTS.surge_window,
    energy_threshold: float = DEFAULTS.energy_threshold,
    quality_threshold: float = DEFAULTS.quality_threshold,
) -> DataFrame:
    """Theme signals from clean bars, top-level flow days and a ticker-to-theme map."""
    return cluster_signals_from_measures(
        bar_measures(clean_bars, window), flow_ratios(flow_days), cluster_map, energy_threshold, quality_threshold
    )
