"""Watch the price and flow feeds for sessions that were not delivered in time.

A session has to arrive before midnight UTC. From then on, every ticker that
was due and has not arrived has an alert. The alert is closed, by the time of
arrival, when its rows come, and withdrawn if the session turns out not to be
due, for example because the ticker has left the market.

Three tables are kept: the first arrival of every ticker session, each ticker's
first and last session, and the alerts. A batch changes alerts only from its
earliest session on, or from the last known session of a ticker that goes on
trading after a gap. Earlier alerts stay as they are. The spans are
published last, so a batch that is stopped and repeated finds the same changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from themeflow.functions.columns import utc_midnight
from themeflow.session import materialize, release
from themeflow.sources.versions import publish, read_published
from themeflow.streaming.jobs import landed_stream, run_until_caught_up
from themeflow.streaming.tables import MONTH, Store, month_of

KEY = ["dataset", "ticker", "trade_date"]
ARRIVALS = "dataset string, ticker string, trade_date date, arrived_at timestamp"
SPANS = "dataset string, ticker string, first date, last date, listed boolean"


def deadline():
    return utc_midnight(F.date_add("trade_date", 1))


def _spans(spark: SparkSession, store: Store, fresh: DataFrame, listed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The stored first and last session per dataset and ticker, and those with the new arrivals."""
    before = read_published(spark, store.path("spans"), SPANS)
    added = fresh.groupBy("dataset", "ticker").agg(F.min("trade_date").alias("first"), F.max("trade_date").alias("last"))
    merged = before.drop("listed").union(added).groupBy("dataset", "ticker").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    marked = merged.join(listed.select("ticker", F.lit(True).alias("listed")), "ticker", "left")
    return before, materialize(marked.select("dataset", "ticker", "first", "last", F.coalesce("listed", F.lit(False)).alias("listed")))


def _changed_since(fresh: DataFrame, before: DataFrame, after: DataFrame):
    """The earliest session whose alerts may change; None if none does."""
    ends = lambda spans: spans.groupBy("ticker").agg(F.max("last").alias("last"), F.max("listed").alias("listed"))
    now = ends(after).toDF("ticker", "new_last", "now_listed")
    moved = ends(before).join(now, "ticker").where("last <> new_last OR listed <> now_listed").select("last")
    return fresh.select("trade_date").union(moved).agg(F.min("trade_date")).first()[0]


def _absent(recent: DataFrame, spans: DataFrame, since) -> DataFrame:
    """Due sessions from ``since`` on of which nothing has arrived.

    A ticker is due from its first session in a dataset to its last one in
    any, or to the last of all while it is listed. Its sessions are held as one
    array, bounded by the number of session dates.
    """
    calendar = recent.select(F.collect_set("trade_date")).scalar()
    last_of_all = spans.select(F.max("last")).scalar()
    ends = spans.groupBy("ticker").agg(F.max("last").alias("end"))
    until = F.when(F.col("listed"), last_of_all).otherwise(F.col("end"))
    due = spans.join(ends, "ticker").select("dataset", "ticker", "first", until.alias("until")).where(F.col("until") >= F.lit(since))
    arrived = recent.groupBy("dataset", "ticker").agg(F.collect_set("trade_date").alias("arrived"))
    missing = F.array_except(calendar, F.coalesce("arrived", F.array().cast("array<date>")))
    absent = due.join(arrived, ["dataset", "ticker"], "left").select("dataset", "ticker", "first", "until", F.explode(missing).alias("trade_date"))
    return absent.where("trade_date BETWEEN first AND until").select(*KEY, F.lit(None).cast("timestamp").alias("arrived_at"))


def apply_arrivals(spark: SparkSession, store: Store, rows: DataFrame, listed: DataFrame) -> None:
    """Take in delivered rows (``dataset``, ``ticker``, ``trade_date``, ``ingested_at``) and bring the alerts up to date."""
    first = F.min("arrived_at").alias("arrived_at")
    fresh = materialize(rows.withColumnRenamed("ingested_at", "arrived_at").groupBy(*KEY).agg(first))
    months = [row[0] for row in fresh.select(month_of()).distinct().collect()]
    stored = lambda: read_published(spark, store.path("arrivals"), f"{ARRIVALS}, {MONTH} string")
    if months:
        merged = stored().where(F.col(MONTH).isin(months)).drop(MONTH).union(fresh).groupBy(*KEY).agg(first)
        publish(merged.withColumn(MONTH, month_of()), store.path("arrivals"), partition=MONTH)

    before, spans = _spans(spark, store, fresh, listed)
    since = _changed_since(fresh, before, spans)
    if since is not None:
        recent = stored().where((F.col(MONTH) >= since.strftime("%Y-%m")) & (F.col("trade_date") >= F.lit(since))).drop(MONTH)
        late = recent.where(F.col("arrived_at") >= deadline())
        kept = read_published(spark, store.path("alerts"), ARRIVALS).where(F.col("trade_date") < F.lit(since))
        publish(kept.union(late).union(_absent(recent, spans, since)), store.path("alerts"))
        publish(spans, store.path("spans"))
    release(fresh, spans)


def late_feed_alerts(spark: SparkSession, bars_path: str, flows_path: str, listings: DataFrame, store_dir: str, max_files: int | None = None) -> DataFrame:
    """``(dataset, ticker, trade_date, arrived_at)``: every ticker session that missed its deadline.

    Takes in what has landed since the last run with the same ``store_dir``.
    ``arrived_at`` is null while nothing has come. Repeats and corrections of
    a punctual row raise nothing.
    """
    store = Store(store_dir)
    newest = listings.select(F.max("as_of")).scalar()
    listed = materialize(listings.where(F.col("as_of") == newest).select("ticker").distinct())
    stream = landed_stream(spark, bars_path, flows_path, max_files)
    arrivals = stream.select(F.concat("kind", F.lit("s")).alias("dataset"), "ticker", "trade_date", "ingested_at")
    run_until_caught_up(arrivals, lambda batch, _: apply_arrivals(spark, store, batch, listed), store.path("_checkpoint/arrivals"))
    # A ticker may have left the market since the last run although nothing new has landed.
    apply_arrivals(spark, store, spark.createDataFrame([], arrivals.schema), listed)
    release(listed)
    return read_published(spark, store.path("alerts"), ARRIVALS).where(deadline() <= F.current_timestamp())
