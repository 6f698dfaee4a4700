"""The names and markets of every company over time, delisted ones included."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def plain_name(name: str | None) -> str | None:
    """A listed name in composed form, without outer white space or a closing remark in brackets; null if nothing is left."""
    text = unicodedata.normalize("NFKC", name or "").strip()
    if text.endswith(")") and "(" in text:
        text = text[: text.rindex("(")].rstrip()
    return text or None


def clean_name(name: Column) -> Column:
    return F.pandas_udf(lambda names: pd.Series([plain_name(n) for n in names], dtype=object), "string")(name)


def listing_history(listings: DataFrame) -> DataFrame:
    """``(ticker, market, name, valid_from, last_seen, is_current)``, one row per run of snapshots under one name on one market.

    A missing name is that of the ticker's nearest earlier snapshot there, else
    of the nearest later one. A snapshot without the ticker ends its run.
    """
    in_time = Window.orderBy("as_of")  # one row per snapshot date
    snapshots = listings.select("as_of").distinct().select(
        "as_of", F.row_number().over(in_time).alias("place"), (F.max("as_of").over(Window.partitionBy()) == F.col("as_of")).alias("newest")
    )
    rows = listings.select("ticker", "market", "as_of", "name").distinct().withColumn("clean", clean_name(F.col("name"))).join(F.broadcast(snapshots), "as_of")
    own = Window.partitionBy("ticker", "market").orderBy("as_of")
    before, after = own.rowsBetween(Window.unboundedPreceding, 0), own.rowsBetween(0, Window.unboundedFollowing)
    filled = F.coalesce(F.last("clean", ignorenulls=True).over(before), F.first("clean", ignorenulls=True).over(after))
    named = rows.select("ticker", "market", "as_of", "place", "newest", filled.alias("name"))
    goes_on = (F.lag("place").over(own) == F.col("place") - 1) & F.lag("name").over(own).eqNullSafe(F.col("name"))
    runs = named.withColumn("starts", F.when(goes_on, 0).otherwise(1)).withColumn("run", F.sum("starts").over(before))
    return runs.groupBy("ticker", "market", "run").agg(
        F.first("name").alias("name"), F.min("as_of").alias("valid_from"), F.max("as_of").alias("last_seen"), F.max("newest").alias("is_current")
    ).drop("run")
