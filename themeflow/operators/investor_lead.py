"""What stocks return after an investor category buys heavily."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from themeflow.config import DEFAULTS, TOP_LEVEL_INVESTORS
from themeflow.functions.columns import by_ticker, full_forward_sum


def investor_lead(
    returns: DataFrame,
    clean_flows: DataFrame,
    investor_types: DataFrame,
    lookahead: int = DEFAULTS.lookahead,
    heavy: float = DEFAULTS.quality_threshold,
    surge: float = DEFAULTS.label_threshold,
) -> DataFrame:
    """One row per investor category: forward returns after its heavy buying, beside those of all days.

    ``returns`` has ``(ticker, trade_date, daily_return)`` for every clean bar.
    A category buys heavily when its net is at least the share ``heavy`` of
    the absolute nets of all top-level categories. Days without a forward
    return or without any net are left out of both figures.
    """
    forward = returns.select("ticker", "trade_date", full_forward_sum("daily_return", by_ticker(), lookahead).alias("forward")).where("forward IS NOT NULL")
    size = F.sum(F.when(F.col("investor").isin(*TOP_LEVEL_INVESTORS), F.abs("net_value")))
    # At most one entry per investor category.
    days = clean_flows.groupBy("ticker", "trade_date").agg(size.alias("size"), F.collect_list(F.struct("investor", "net_value")).alias("nets")).where("size > 0")
    buyers = F.filter("nets", lambda n: n["net_value"] / F.col("size") >= heavy)["investor"]
    # Each day counts once for every heavy buyer, and once under null for all days.
    counted = forward.join(days, ["ticker", "trade_date"]).select("forward", F.explode(F.concat(F.array(F.lit(None).cast("string")), buyers)).alias("investor"))
    figures = counted.groupBy("investor").agg(
        F.count("*").alias("days"), F.avg("forward").alias("mean_return"), F.avg((F.col("forward") >= surge).cast("double")).alias("surge_share")
    )
    named = investor_types.where("investor <> 'total'").select("investor", "name_ko", F.lit(True).alias("named"))
    # At most one row per category and one for all days, so a single window over them is small.
    of_all = lambda figure: F.max(F.when(F.col("investor").isNull(), F.col(figure))).over(Window.partitionBy())
    beside = figures.join(named, "investor", "full").withColumns({"base_return": of_all("mean_return"), "base_share": of_all("surge_share")})
    return beside.where("named").select("investor", "name_ko", F.coalesce("days", F.lit(0)).alias("days"), "mean_return", "surge_share", "base_return", "base_share")
