"""Readers for a per-ticker file layout: ``{ticker}_ohlcv.parquet`` and ``{ticker}_investor.parquet``.

This is the layout a pandas collector leaves behind: one Parquet file per
ticker and dataset, the vendor's Korean column labels, the session date as
the frame index, and the ticker in the file name. Each folder is read as one
distributed scan (a glob filter picks the dataset's files), the ticker is
taken from each row's file name, and the result has the same shape as the
clean landed tables, so every job runs on it unchanged.

pandas stores the date index as nanosecond timestamps, which Spark reads
only as plain longs; the session setting that allows this is switched on,
and dates are derived from the nanoseconds without any time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from themeflow.config import TOP_LEVEL_INVESTORS

# Vendor price labels and their column names.
PRICE_LABELS = {
    "시가": "open",
    "고가": "high",
    "저가": "low",
    "종가": "close",
    "거래량": "volume",
    "거래대금": "trading_value",
    "등락률": "change_rate",
}

# Vendor labels of the top-level investor categories (net purchases in won).
INVESTOR_LABELS = {
    "기관합계": "institution",
    "기타법인": "other_corporation",
    "개인": "individual",
    "외국인합계": "foreign",
    "전체": "total",
}

# Names pandas gives a date index: a named index, or its unnamed default.
DATE_INDEX_NAMES = ("날짜", "date", "__index_level_0__")

NANOS_PER_DAY = 86_400 * 1_000_000_000


def _read(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    return (
        spark.read.option("pathGlobFilter", f"*{suffix}.parquet")
        .option("mergeSchema", "true")
        .parquet(folder)
        .select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.file_modification_time").alias("_mtime"))
    )


def ticker_from_file(suffix: str, col: str = "_file") -> Column:
    """The ticker part of ``{ticker}{suffix}.parquet``."""
    return F.regexp_extract(F.col(col), rf"^(.*){suffix}\.parquet$", 1)


def _date(df: DataFrame, date_col: str | None) -> Column:
    names = [date_col] if date_col else [n for n in DATE_INDEX_NAMES if n in df.columns]
    if not names:
        raise ValueError("no date column found; pass date_col")
    parts = []
    for name in names:
        dtype = df.schema[name].dataType
        c = F.col(f"`{name}`")
        if isinstance(dtype, T.LongType):
            parts.append(F.date_from_unix_date(F.floor(c / F.lit(NANOS_PER_DAY)).cast("int")))
        elif isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
            parts.append(F.to_date(c.cast("timestamp_ntz")))
        else:
            parts.append(F.to_date(c))
    return F.coalesce(*parts)


def _labelled(df: DataFrame, label: str, dtype: str) -> Column:
    return F.col(f"`{label}`").cast(dtype) if label in df.columns else F.lit(None).cast(dtype)


def read_price_files(spark: SparkSession, folder: str, date_col: str | None = None, suffix: str = "_ohlcv") -> DataFrame:
    """Price files as a bar table; the file's modification time stands for the delivery time.

    A folder without any price file is an error.
    """
    df = _read(spark, folder, suffix)
    types = {"change_rate": "double"}
    return df.select(
        ticker_from_file(suffix).alias("ticker"),
        _date(df, date_col).alias("trade_date"),
        *[_labelled(df, label, types.get(name, "bigint")).alias(name) for label, name in PRICE_LABELS.items()],
        F.col("_mtime").alias("ingested_at"),
    )


def read_investor_files(spark: SparkSession, folder: str, date_col: str | None = None, suffix: str = "_investor") -> DataFrame:
    """Investor files as per-ticker-day top-level nets.

    A ticker has flows only if its file holds both institution and foreign
    values; the others are left out.
    No investor file at all gives a typed empty table.
    """
    try:
        df = _read(spark, folder, suffix)
    except Exception as err:
        if "UNABLE_TO_INFER_SCHEMA" in str(err) or "PATH_NOT_FOUND" in str(err):
            schema = "ticker string, trade_date date, " + ", ".join(f"{c} bigint" for c in TOP_LEVEL_INVESTORS)
            return spark.createDataFrame([], schema)
        raise
    out = df.select(
        ticker_from_file(suffix).alias("ticker"),
        _date(df, date_col).alias("trade_date"),
        *[_labelled(df, label, "bigint").alias(name) for label, name in INVESTOR_LABELS.items()],
    )
    both = out.groupBy("ticker").agg(F.count("institution").alias("i"), F.count("foreign").alias("f")).where("i > 0 AND f > 0")
    return out.join(both, "ticker", "left_semi").where(F.col("institution").isNotNull() | F.col("foreign").isNotNull())
