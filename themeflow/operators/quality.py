"""Data-quality rules for delivered bars and flows, with quarantine of offenders.

Rules are column expressions over clean rows (latest delivery per key);
the reasons a row breaks are collected into an ordered array, and rows with
an empty array are valid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from themeflow.config import INSTITUTION_SUBTYPES, TOP_LEVEL_INVESTORS


def _reasons(*checks: tuple[str, Column]) -> Column:
    tagged = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks])
    return F.filter(tagged, lambda x: x.isNotNull())


def bar_reasons() -> Column:
    """Broken bar rules in order: null_close, null_volume, negative, range; a halt breaks none."""
    o, h, l, c, v = (F.col(x) for x in ("open", "high", "low", "close", "volume"))
    halt = (v == 0) & (o == 0) & (h == 0) & (l == 0)
    negative = (o < 0) | (h < 0) | (l < 0) | (c < 0) | (v < 0)
    in_range = (l <= F.least(o, c)) & (F.greatest(o, c) <= h)
    reasons = _reasons(
        ("null_close", c.isNull()),
        ("null_volume", v.isNull()),
        ("negative", negative),
        ("range", (v > 0) & c.isNotNull() & ~in_range),
    )
    return F.when(F.coalesce(halt, F.lit(False)), F.array().cast("array<string>")).otherwise(reasons)


def check_bars(clean_bars: DataFrame) -> DataFrame:
    """Clean bars with their ``reasons`` array (empty when valid)."""
    return clean_bars.withColumn("reasons", bar_reasons())


def flow_reasons(clean_flows: DataFrame) -> DataFrame:
    """``(ticker, trade_date, reasons)`` for every ticker-day with flows.

    Rules in order: net (a delivered net differs from buy minus sell),
    institution (its buy or sell differs from the sum of subtype rows, 0 when
    none), total (its buy or sell differs from the sum of the four other
    top-level categories), balance (total buys differ from total sells),
    missing (a top-level category has no row).
    """
    inv = F.col("investor")
    is_sub = inv.isin(*INSTITUTION_SUBTYPES)
    parts = inv.isin("institution", "other_corporation", "individual", "foreign")

    def pick(name: str, col: str) -> Column:
        return F.max(F.when(inv == name, F.col(col)))

    day = clean_flows.groupBy("ticker", "trade_date").agg(
        F.max(
            (F.col("net_value").isNotNull() & (F.col("net_value") != F.col("buy_value") - F.col("sell_value"))).cast("int")
        ).alias("bad_net"),
        F.coalesce(F.sum(F.when(is_sub, F.col("buy_value"))), F.lit(0)).alias("sub_buy"),
        F.coalesce(F.sum(F.when(is_sub, F.col("sell_value"))), F.lit(0)).alias("sub_sell"),
        F.coalesce(F.sum(F.when(parts, F.col("buy_value"))), F.lit(0)).alias("part_buy"),
        F.coalesce(F.sum(F.when(parts, F.col("sell_value"))), F.lit(0)).alias("part_sell"),
        pick("institution", "buy_value").alias("inst_buy"),
        pick("institution", "sell_value").alias("inst_sell"),
        pick("total", "buy_value").alias("total_buy"),
        pick("total", "sell_value").alias("total_sell"),
        F.count_distinct(F.when(inv.isin(*TOP_LEVEL_INVESTORS), inv)).alias("top_levels"),
    )
    c = F.col
    reasons = _reasons(
        ("net", c("bad_net") == 1),
        ("institution", (c("inst_buy") != c("sub_buy")) | (c("inst_sell") != c("sub_sell"))),
        ("total", (c("total_buy") != c("part_buy")) | (c("total_sell") != c("part_sell"))),
        ("balance", c("total_buy") != c("total_sell")),
        ("missing", c("top_levels") < len(TOP_LEVEL_INVESTORS)),
    )
    return day.select("ticker", "trade_date", reasons.alias("reasons"))
