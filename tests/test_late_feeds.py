"""Alerts for late sessions: raised, closed and withdrawn as deliveries arrive, whatever their order."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from tests.frames import bar, bars_df, day_flows, flows_df, sessions
from tests.helpers import rows_of
from themeflow.sources import schemas
from themeflow.streaming.late_feeds import  late_feed_alerts

DAYS = sessions(60)


def at(day, days_late=0):
    return dt.datetime.combine(day + dt.timedelta(days=days_late), dt.time(9), dt.timezone.utc)


class Feed:
    """Both feeds' landing folders, and the alerts after each delivery."""

    def __init__(self, spark, folder):
        self.spark, self.folder, self.n = spark, folder, 0
        for kind in ("bars", "flows", "store"):
            os.makedirs(f"{folder}/{kind}")

    def deliver(self, bars=None, flows=None):
        for kind, rows in (("bars", bars), ("flows", flows)):
            if rows is None:
                continue
            self.n += 1
            part = f"{self.folder}/part{self.n}"
            rows.coalesce(1).write.parquet(part)
            for name in os.listdir(part):
                if name.endswith(".parquet"):
                    os.link(f"{part}/{name}", f"{self.folder}/{kind}/{self.n}-{name}")

    def alerts(self, listings):
        return late_feed_alerts(self.spark, f"{self.folder}/bars", f"{self.folder}/flows", listings, f"{self.folder}/store", max_files=1)


def test_alerts_are_raised_closed_and_withdrawn(spark, scratch):
    feed = Feed(spark, scratch)
    listing = lambda *tickers: spark.createDataFrame([(t, "KOSPI", DAYS[-1], None) for t in tickers], schemas.LISTINGS)
    both = listing("A", "B")
    feed.deliver(bars_df(spark, [bar("A", DAYS[i], at=at(DAYS[i])) for i in range(4)] + [bar("B", DAYS[i], at=at(DAYS[i])) for i in (0, 2)]))
    assert rows_of(feed.alerts(both)) == [("bars", "B", DAYS[1], None), ("bars", "B", DAYS[3], None)]
    # One session arrives late and closes its alert. A repeat of a punctual one raises nothing.
    arrived = at(DAYS[1], 3)
    feed.deliver(bars_df(spark, [bar("B", DAYS[1], at=arrived), bar("A", DAYS[0], at=at(DAYS[0], 9))]))
    closed = ("bars", "B", DAYS[1], arrived.replace(tzinfo=None))
    assert rows_of(feed.alerts(both)) == [closed, ("bars", "B", DAYS[3], None)]
    # B has left the market, so its last session was not due; nothing new has landed.
    assert rows_of(feed.alerts(listing("A"))) == [closed]


def test_a_ticker_that_returns_was_due_in_between(spark, scratch):
    feed = Feed(spark, scratch)
    other = spark.createDataFrame([("A", "KOSPI", DAYS[-1], None)], schemas.LISTINGS)
    feed.deliver(bars_df(spark, [bar("A", d, at=at(d)) for d in DAYS]), flows_df(spark, day_flows("B", DAYS[0], 1, 2, 3, -6, at=at(DAYS[0]))))
    assert rows_of(feed.alerts(other)) == []
    # Months later B comes back in the other feed.
    feed.deliver(bars_df(spark, [bar("B", DAYS[50], at=at(DAYS[50]))]))
    assert rows_of(feed.alerts(other)) == [("flows", "B", d, None) for d in DAYS[1:51]]
