"""Declared schemas. Tables are never read with schema inference, so tickers
stay strings with their leading zeros and letters."""

from pyspark.sql import types as T

BARS = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("open", T.LongType()),
        T.StructField("high", T.LongType()),
        T.StructField("low", T.LongType()),
        T.StructField("close", T.LongType()),
        T.StructField("volume", T.LongType()),
        T.StructField("trading_value", T.LongType()),
        T.StructField("change_rate", T.DoubleType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

FLOWS = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("investor", T.StringType()),
        T.StructField("buy_value", T.LongType()),
        T.StructField("sell_value", T.LongType()),
        T.StructField("net_value", T.LongType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

LISTINGS = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("market", T.StringType()),
        T.StructField("as_of", T.DateType()),
        T.StructField("name", T.StringType()),
    ]
)

WATCHLIST = T.StructType(
    [
        T.StructField("position", T.LongType()),
        T.StructField("ticker", T.StringType()),
    ]
)

INVESTOR_TYPES = T.StructType(
    [
        T.StructField("investor", T.StringType()),
        T.StructField("name_ko", T.StringType()),
        T.StructField("parent", T.StringType()),
        T.StructField("top_level", T.BooleanType()),
    ]
)

CLUSTER_MAP = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("cluster", T.IntegerType()),
    ]
)

TICKER_NAMES = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("name", T.StringType()),
    ]
)

FLOW_DAYS = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("institution", T.LongType()),
        T.StructField("other_corporation", T.LongType()),
        T.StructField("individual", T.LongType()),
        T.StructField("foreign", T.LongType()),
        T.StructField("total", T.LongType()),
    ]
)

SIGNALS = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("cluster", T.IntegerType()),
        T.StructField("volume_surge", T.DoubleType()),
        T.StructField("trading_value_surge", T.DoubleType()),
        T.StructField("net_institutional", T.DoubleType()),
        T.StructField("cluster_return", T.DoubleType()),
        T.StructField("energy_signal", T.BooleanType(), False),
        T.StructField("quality_signal", T.BooleanType(), False),
        T.StructField("combined_signal", T.BooleanType(), False),
    ]
)

SIGNAL_COLUMNS = [f.name for f in SIGNALS.fields]
BAR_COLUMNS = [f.name for f in BARS.fields]
FLOW_COLUMNS = [f.name for f in FLOWS.fields]
