"""Landed vendor tables: declared-schema readers and latest-delivery cleaning.

The vendor delivers rows more than once, corrects some of them later and
delivers others late. The clean form of a table keeps, per natural key, the
row with the latest ``ingested_at``. Rows sharing key and ``ingested_at`` are
identical copies, so the choice among them does not matter.

Cleaning is a single hash aggregation per key using ``max_by``; Spark runs
its partial (map-side) half before the shuffle, so a key delivered many
times is collapsed in each map task before it travels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from themeflow.config import TOP_LEVEL_INVESTORS
from themeflow.sources import schemas

BAR_KEY = ["ticker", "trade_date"]
FLOW_KEY = ["ticker", "trade_date", "investor"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bars", schemas.BARS)


def read_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flows", schemas.FLOWS)


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listings", schemas.LISTINGS)


def read_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "watchlist", schemas.WATCHLIST)


def read_investor_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "investor_types", schemas.INVESTOR_TYPES)


def latest_by_key(df: DataFrame, key: list[str], order_col: str = "ingested_at") -> DataFrame:
    """One row per ``key``: the values of the row with the largest ``order_col``."""
    values = [c for c in df.columns if c not in key and c != order_col]
    aggs = [F.max_by(c, order_col).alias(c) for c in values] + [F.max(order_col).alias(order_col)]
    return df.groupBy(*key).agg(*aggs).select(*df.columns)


def clean_bars(bars: DataFrame) -> DataFrame:
    """Latest delivery per ``(ticker, trade_date)``; nulls kept as delivered."""
    return latest_by_key(bars, BAR_KEY)


def filled_net(flows: DataFrame) -> Column:
    """The delivered net, or buy minus sell where the net is missing."""
    return F.coalesce(F.col("net_value"), F.col("buy_value") - F.col("sell_value"))


def clean_flows(flows: DataFrame) -> DataFrame:
    """Latest delivery per ``(ticker, trade_date, investor)`` with the net filled in."""
    latest = latest_by_key(flows, FLOW_KEY)
    return latest.withColumn("net_value", filled_net(latest))


def flow_days(flows: DataFrame) -> DataFrame:
    """One row per ticker-day with flows: the net of each top-level category.

    Cleaning and pivoting happen in one aggregation: for each category the
    latest row's filled net is taken with ``max_by`` restricted to that
    category's rows. A category without a row that day is null.
    """
    net = filled_net(flows)
    aggs = []
    for inv in TOP_LEVEL_INVESTORS:
        mine = F.col("investor") == F.lit(inv)
        aggs.append(F.max_by(F.when(mine, net), F.when(mine, F.col("ingested_at"))).alias(inv))
    return flows.groupBy("ticker", "trade_date").agg(*aggs)


def scan_bars(bars: DataFrame) -> DataFrame:
    """Clean bars of a non-empty input; an empty delivery is an error."""
    if bars.isEmpty():
        raise ValueError("no price bars found")
    return clean_bars(bars)


def scan_flows(flows: DataFrame) -> DataFrame:
    """Top-level nets per ticker-day; no flows gives a typed empty table."""
    return flow_days(flows)
