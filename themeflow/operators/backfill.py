"""Find the sessions that are missing inside each ticker's deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def backfill_requests(bars: DataFrame, flows: DataFrame, listings: DataFrame) -> DataFrame:
    """``(ticker, dataset, start_date, end_date, sessions)``: unbroken runs of missing sessions.

    A ticker is expected in both tables from its first delivered session to
    its last one, or to the last session of all while it is listed on the
    newest snapshot. Gaps are read off neighbouring delivered sessions, so no
    grid of expected rows is built.
    """
    delivered = bars.select("ticker", F.lit("bars").alias("dataset"), "trade_date").union(
        flows.select("ticker", F.lit("flows").alias("dataset"), "trade_date")
    ).distinct()
    # One row per session date, so its size is bounded by the span of the data.
    calendar = delivered.select("trade_date").distinct().select("trade_date", F.row_number().over(Window.orderBy("trade_date")).alias("session"))
    placed = delivered.join(F.broadcast(calendar), "trade_date").select("ticker", "dataset", "session")

    newest = listings.select(F.max("as_of")).scalar()
    listed = listings.where(F.col("as_of") == newest).select("ticker").distinct().withColumn("listed", F.lit(True))
    last_of_all = calendar.select(F.max("session")).scalar()
    spans = placed.groupBy("ticker").agg(F.min("session").alias("first"), F.max("session").alias("last")).join(listed, "ticker", "left")
    after = F.when(F.col("listed"), last_of_all).otherwise(F.col("last")) + 1
    edges = spans.select("ticker", F.explode(F.array(F.lit("bars"), F.lit("flows"))).alias("dataset"), F.array(F.col("first") - 1, after).alias("edge"))

    known = placed.union(edges.select("ticker", "dataset", F.explode("edge")))
    in_order = Window.partitionBy("ticker", "dataset").orderBy("session")
    gaps = known.withColumn("next", F.lead("session").over(in_order)).where(F.col("next") > F.col("session") + 1)
    starts = calendar.select(F.col("trade_date").alias("start_date"), (F.col("session") - 1).alias("session"))
    ends = calendar.select(F.col("trade_date").alias("end_date"), (F.col("session") + 1).alias("next"))
    return gaps.join(F.broadcast(starts), "session").join(F.broadcast(ends), "next").select(
        "ticker", "dataset", "start_date", "end_date", (F.col("next") - F.col("session") - 1).cast("long").alias("sessions")
    )
