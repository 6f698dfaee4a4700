"""Theme signals as they were known on the evening of each session.

Late rows and corrections change past surges, so a signal in today's tables may
not have been there when it could have been acted on. Every delivery therefore
counts from the evening (UTC) by which it had arrived.

A ticker's surge looks back over a window of rows. Where all of them had
arrived in their final form by that evening, it equals the surge in today's
tables. Only the other evenings are computed anew, each from the rows known then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from themeflow.config import DEFAULTS, Settings
from themeflow.functions.columns import by_ticker, surge
from themeflow.operators.measures import flow_ratios
from themeflow.operators.signals import cluster_day_means
from themeflow.session import materialize
from themeflow.sources import vendor


def known_from() -> Column:
    """The first evening on which a delivered row was known, its own session's at the earliest."""
    arrived = F.date_from_unix_date(F.floor(F.unix_seconds("ingested_at") / 86400).cast("int"))
    return F.greatest("trade_date", arrived)


def known_surges(bars: DataFrame, window: int = DEFAULTS.surge_window) -> DataFrame:
    """``(ticker, trade_date, volume_surge)`` of every bar that came on its own day, as known that evening."""
    latest = bars.groupBy("ticker", "trade_date", known_from().alias("since")).agg(F.max_by("volume", "ingested_at").alias("volume"))
    replaced = F.lead("since").over(Window.partitionBy("ticker", "trade_date").orderBy("since"))
    versions = materialize(latest.withColumn("place", F.dense_rank().over(by_ticker())).withColumn("until", replaced))

    final = versions.groupBy("ticker", "trade_date", "place").agg(F.min("since").alias("first"), F.max("since").alias("settled"), F.max_by("volume", "since").alias("volume"))
    arrived = F.count("*").over(Window.partitionBy("ticker").orderBy("first"))
    evenings = materialize(
        final.select(
            "ticker", "trade_date", "place", "first",
            surge("volume", by_ticker(), window).alias("volume_surge"),
            (F.max("settled").over(by_ticker().rowsBetween(1 - window, 0)) > F.col("trade_date")).alias("unsettled"),
            (F.col("place") - arrived).alias("missing"),
        ).where(F.col("first") == F.col("trade_date"))
    )
    # The last rows known that evening lie at most as many places further back as rows were missing.
    oldest = F.greatest(F.lit(1), F.col("place") - F.col("missing") - (window - 1))
    back = evenings.where("unsettled").select("ticker", F.col("trade_date").alias("evening"), F.explode(F.sequence(oldest, "place")).alias("place"))
    seen = back.join(versions, ["ticker", "place"]).where("since <= evening AND (until IS NULL OR until > evening)")
    that_evening = Window.partitionBy("ticker", "evening").orderBy("trade_date")
    anew = seen.select("ticker", "trade_date", "evening", surge("volume", that_evening, window).alias("volume_surge")).where("trade_date = evening")
    return evenings.where("NOT unsettled").select("ticker", "trade_date", "volume_surge").union(anew.select("ticker", "trade_date", "volume_surge"))


def first_evenings(bars: DataFrame, flows: DataFrame, cluster_map: DataFrame) -> DataFrame:
    """Per theme, the evenings from which any bar, any flow and any non-zero institutional net were known."""
    priced = bars.groupBy("ticker").agg(F.min(known_from()).alias("bars_since"))
    net = F.sum(F.when(F.col("investor").isin("institution", "foreign"), vendor.filled_net(flows)))
    delivered = flows.groupBy("ticker", "trade_date", known_from().alias("since")).agg(net.alias("net"))
    traded = delivered.groupBy("ticker").agg(F.min("since").alias("flows_since"), F.min(F.when(F.col("net") != 0, F.col("since"))).alias("nets_since"))
    members = cluster_map.select("ticker", F.col("cluster").cast("int").alias("cluster")).join(priced, "ticker", "left").join(traded, "ticker", "left")
    return members.groupBy("cluster").agg(*[F.min(c).alias(c) for c in ("bars_since", "flows_since", "nets_since")]).where("bars_since IS NOT NULL")


def known_signals(bars: DataFrame, flows: DataFrame, cluster_map: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """``(date, cluster, volume_surge, net_institutional, combined_signal)`` as known on each date's evening.

    Takes all deliveries of bars and flows. The rules are those of the theme
    signals: the ratio is 0 while a theme has no flows, and every day has
    quality while no theme has a net other than 0.
    """
    null = F.lit(None).cast("double")
    surges = known_surges(bars, settings.surge_window).select("*", null.alias("trading_value_surge"), null.alias("daily_return"))
    ratios = flow_ratios(vendor.flow_days(flows.where(known_from() == F.col("trade_date"))))
    since = materialize(first_evenings(bars, flows, cluster_map))
    nets_since = since.select(F.min(F.greatest("nets_since", F.when(F.col("nets_since").isNotNull(), F.col("bars_since"))))).scalar()
    net = F.when(F.col("flows_since") <= F.col("date"), F.col("net_ratio")).otherwise(F.lit(0.0))
    days = cluster_day_means(surges, ratios, cluster_map).join(since, "cluster").where("bars_since <= date")
    energy = F.coalesce(F.col("volume_surge") >= settings.energy_threshold, F.lit(False))
    quality = F.when(nets_since <= F.col("date"), F.coalesce(F.col("net_institutional") >= settings.quality_threshold, F.lit(False))).otherwise(F.lit(True))
    return days.select("date", "cluster", "volume_surge", net.alias("net_institutional")).withColumn("combined_signal", energy & quality)


def beside_final(known: DataFrame, final: DataFrame) -> DataFrame:
    """Every row of the final signals with what was known of it that evening; nulls and no signal if nothing was."""
    names = ["volume_surge", "net_institutional", "combined_signal"]
    rows = final.select("date", "cluster", *[F.col(c).alias(f"final_{c}") for c in names]).join(known, ["date", "cluster"], "left")
    return rows.withColumn("combined_signal", F.coalesce("combined_signal", F.lit(False))).select("date", "cluster", *names, *[f"final_{c}" for c in names])
