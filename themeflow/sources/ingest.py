"""Universe selection and incremental collection of landed vendor data.

A collection run stores, per dataset, the rows of every requested ticker
not yet in the store. Tickers whose fetch returns nothing stay pending and
are tried again next run. Whether a ticker is stored is decided by its
presence, never by date coverage.

Each run first writes its status report, then publishes each dataset with
the new tickers in one final step, so a run stopped midway leaves every
dataset either fully appended or untouched, and a rerun never stores a ticker
twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from themeflow.config import DEFAULTS
from themeflow.operators.reports import dedupe_watchlist
from themeflow.sources import schemas
from themeflow.sources.versions import publish, read_published

DATASETS = {"prices": schemas.BARS, "investor": schemas.FLOWS}


def market_universe(listings: DataFrame, as_of: dt.date = DEFAULTS.universe_date, markets=DEFAULTS.universe_markets) -> DataFrame:
    """Listed tickers of each market as of a date, market by market in ticker order.

    A ticker listed on two markets that day appears twice. Positions are a
    per-market row number plus the sizes of the earlier markets.
    """
    order = F.create_map(*[x for i, m in enumerate(markets) for x in (F.lit(m), F.lit(i))])
    rows = listings.where((F.col("as_of") == F.lit(as_of)) & F.col("market").isin(*markets)).select(
        "ticker", "market", order[F.col("market")].alias("_m")
    )
    counts = rows.groupBy("_m").agg(F.count("*").alias("_n"))
    # One row per market: the running offset needs no distribution.
    offsets = counts.select(
        "_m",
        F.coalesce(F.sum("_n").over(Window.orderBy("_m").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
    )
    numbered = rows.select("ticker", "market", "_m", F.row_number().over(Window.partitionBy("_m").orderBy("ticker")).alias("_rn"))
    return numbered.join(F.broadcast(offsets), "_m").select(
        (F.col("_off") + F.col("_rn")).cast("int").alias("position"), "ticker", "market"
    )


def universe_tickers(listings: DataFrame, as_of: dt.date = DEFAULTS.universe_date, markets=DEFAULTS.universe_markets) -> DataFrame:
    """Distinct tickers of the market universe."""
    return (
        listings.where((F.col("as_of") == F.lit(as_of)) & F.col("market").isin(*markets)).select("ticker").distinct()
    )


def watchlist_tickers(watchlist: DataFrame) -> DataFrame:
    """Distinct trimmed watchlist tickers."""
    return dedupe_watchlist(watchlist).select("ticker")


def pending_tickers(universe: DataFrame, stored: dict[str, DataFrame]) -> DataFrame:
    """``(ticker, dataset)`` pairs of the universe not present in that dataset's store."""
    parts = []
    for name, table in stored.items():
        have = table.select("ticker").distinct()
        parts.append(universe.join(have, "ticker", "left_anti").select("ticker", F.lit(name).alias("dataset")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_store(spark: SparkSession, store: str) -> dict[str, DataFrame]:
    """The stored datasets; a dataset never written reads as an empty table."""
    return {name: read_published(spark, f"{store}/{name}", DATASETS[name]) for name in DATASETS}


def collect(
    spark: SparkSession,
    universe: DataFrame,
    landed: dict[str, DataFrame],
    store: str,
    start: dt.date = DEFAULTS.start_date,
    end: dt.date = DEFAULTS.end_date,
) -> DataFrame:
    """Append landed rows of not-yet-stored tickers; return ``(ticker, dataset, status, rows_written)``.

    ``landed`` maps each dataset name to its vendor table. Rows are taken
    as delivered (repeats kept) for trade dates in ``[start, end]``.
    """
    import uuid

    stored = read_store(spark, store)
    tickers = universe.select("ticker").distinct()
    report_parts = []
    for name in DATASETS:
        have = stored[name].select("ticker").distinct()
        todo = tickers.join(have, "ticker", "left_anti")
        window = landed[name].where(F.col("trade_date").between(F.lit(start), F.lit(end)))
        counts = window.join(todo, "ticker", "left_semi").groupBy("ticker").agg(F.count("*").alias("n"))
        report_parts.append(
            tickers.join(have.withColumn("_have", F.lit(True)), "ticker", "left")
            .join(counts, "ticker", "left")
            .select(
                "ticker",
                F.lit(name).alias("dataset"),
                F.when(F.col("_have"), F.lit("skipped"))
                .when(F.col("n") > 0, F.lit("stored"))
                .otherwise(F.lit("pending"))
                .alias("status"),
                F.when(F.col("_have"), F.lit(0)).otherwise(F.coalesce(F.col("n"), F.lit(0))).cast("long").alias("rows_written"),
            )
        )
    report = report_parts[0].unionByName(report_parts[1])
    report_path = f"{store}/_runs/{uuid.uuid4().hex}"
    report.write.parquet(report_path)
    report = spark.read.parquet(report_path)
    for name in DATASETS:
        chosen = report.where((F.col("dataset") == name) & (F.col("status") == "stored")).select("ticker")
        rows = landed[name].where(F.col("trade_date").between(F.lit(start), F.lit(end))).join(chosen, "ticker", "left_semi")
        publish(rows.select(*DATASETS[name].fieldNames()), f"{store}/{name}", append=True)
    return report
