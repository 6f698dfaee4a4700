"""Themes as of past dates know nothing of what came later."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from themeflow.plans import jobs
from themeflow.sources import vendor


def test_snapshots_equal_clusterings_of_the_bars_up_to_their_dates(spark, sf001):
    history = jobs.theme_history(spark, sf001)
    dates = sorted(r["as_of"] for r in history.select("as_of").distinct().collect())
    assert len(dates) > 1
    bars = vendor.read_bars(spark, sf001)
    for as_of in (dates[0], dates[-1]):
        themes = jobs.theme_clusters(spark, bars.where(F.col("trade_date") <= as_of), 15)
        assert set(map(tuple, history.where(F.col("as_of") == as_of).select("ticker", "cluster").collect())) == set(map(tuple, themes.collect()))
