"""Training features, labels and scoring inputs derived from theme signals.

Windows run per theme in date order and count rows, not calendar days. A
theme has one row per session, so a window partition is bounded by the
number of sessions. Training averages need full windows; scoring averages
accept partial ones, as the latest state of a theme may be young.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from themeflow.config import DEFAULTS, FEATURES
from themeflow.functions.columns import by_cluster, full_forward_sum, full_mean

MEASURES = ("volume_surge", "trading_value_surge", "net_institutional")
AVERAGES = ("surge_ma5", "tv_surge_ma5", "inst_ma5")


def rolling_features(signals: DataFrame, n: int = DEFAULTS.feature_window) -> DataFrame:
    """Five-row full-window means of the three measures, per theme."""
    w = by_cluster()
    return signals.select(
        "cluster",
        "date",
        *[full_mean(m, w, n).alias(a) for m, a in zip(MEASURES, AVERAGES)],
    )


def forward_return_label(
    signals: DataFrame, lookahead: int = DEFAULTS.lookahead, threshold: float = DEFAULTS.label_threshold
) -> DataFrame:
    """Plain sum of the next ``lookahead`` theme returns and the 0/1 surge label.

    An unknown forward return is labelled 0, so each theme's last rows are negatives.
    """
    fwd = full_forward_sum("cluster_return", by_cluster(), lookahead)
    return signals.select("cluster", "date", fwd.alias("forward_return")).withColumn(
        "label", F.coalesce(F.col("forward_return") >= F.lit(threshold), F.lit(False)).cast("int")
    )


def training_set(
    signals: DataFrame,
    n: int = DEFAULTS.feature_window,
    lookahead: int = DEFAULTS.lookahead,
    threshold: float = DEFAULTS.label_threshold,
    drop_unlabelled: bool = False,
) -> DataFrame:
    """Six features and the label per theme-day; rows missing any feature are dropped.

    With ``drop_unlabelled`` rows whose forward return is unknown are dropped
    too instead of counting as negatives.
    """
    w = by_cluster()
    fwd = full_forward_sum("cluster_return", w, lookahead)
    rows = signals.select(
        "cluster",
        "date",
        *MEASURES,
        *[full_mean(m, w, n).alias(a) for m, a in zip(MEASURES, AVERAGES)],
        fwd.alias("forward_return"),
    )
    rows = rows.dropna(subset=list(FEATURES))
    if drop_unlabelled:
        rows = rows.where(F.col("forward_return").isNotNull())
    label = F.coalesce(F.col("forward_return") >= F.lit(threshold), F.lit(False)).cast("int")
    return rows.select("cluster", "date", *FEATURES, label.alias("label"))


def ordered_positions(rows: DataFrame) -> DataFrame:
    """Stacked position of each row: themes ascending, dates ascending within a theme.

    A per-theme row number is offset by the running count of earlier themes;
    only the per-theme counts (one row per theme) need a global order.
    """
    per_theme = rows.select(
        "*", (F.row_number().over(Window.partitionBy("cluster").orderBy("date")) - 1).alias("_rn")
    )
    counts = rows.groupBy("cluster").agg(F.count("*").alias("_n"))
    offsets = counts.select(
        "cluster",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("cluster").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    return per_theme.join(F.broadcast(offsets), "cluster").withColumn(
        "position", (F.col("_offset") + F.col("_rn")).cast("long")
    ).drop("_rn", "_offset")


def latest_cluster_state(signals: DataFrame) -> DataFrame:
    """Each theme's last non-null value of every measure, possibly from different days."""
    cols = ("volume_surge", "trading_value_surge", "net_institutional", "cluster_return")
    return signals.groupBy("cluster").agg(
        F.max("date").alias("last_date"),
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("date"))).alias(c) for c in cols],
    )


def trailing_cluster_means(signals: DataFrame, n: int = DEFAULTS.feature_window) -> DataFrame:
    """Means of each theme's last ``n`` rows (or fewer), skipping missing values."""
    recent = signals.select(
        "cluster", *MEASURES, F.row_number().over(Window.partitionBy("cluster").orderBy(F.desc("date"))).alias("_rn")
    ).where(F.col("_rn") <= n)
    return recent.groupBy("cluster").agg(*[F.avg(m).alias(a) for m, a in zip(MEASURES, AVERAGES)])


def scoring_features(signals: DataFrame, n: int = DEFAULTS.feature_window) -> DataFrame:
    """The six model inputs of each theme's latest state, with missing inputs as 0.

    Also keeps the unfilled latest ``volume_surge`` and ``net_institutional``
    under ``raw_`` names for reporting.
    """
    latest = latest_cluster_state(signals)
    means = trailing_cluster_means(signals, n)
    joined = latest.join(means, "cluster", "left")
    return joined.select(
        "cluster",
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in FEATURES],
        F.col("volume_surge").alias("raw_volume_surge"),
        F.col("net_institutional").alias("raw_net_institutional"),
    )
