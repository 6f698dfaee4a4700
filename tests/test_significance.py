"""Intervals cover a planted edge and those of direct draws; themes are those known on each day."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tests.frames import sessions
from tests.helpers import rows_of
from themeflow.config import DEFAULTS
from themeflow.plans import jobs
from themeflow.sources import files, vendor

DAYS = "date date, energy_signal boolean, quality_signal boolean, combined_signal boolean, forward_return double"


def test_the_backtest_knows_no_later_themes(spark, sf001, scratch):
    dates = [r[0] for r in vendor.read_bars(spark, sf001).select("trade_date").distinct().orderBy("trade_date").collect()]
    cut, settings = dates[-31], DEFAULTS.with_(correlation_window=30)  # the last snapshot but one
    for name in ("bars", "flows"):
        vendor.read_table(spark, sf001, name, getattr(vendor.schemas, name.upper())).where(F.col("trade_date") <= cut).write.parquet(f"{scratch}/{name}.parquet")
    whole, before = [jobs.signal_backtest(spark, folder, settings=settings).cache() for folder in (sf001, scratch)]
    old = F.col("as_of") < cut
    # The last days before the cut have no known return in the shorter history, so only finished snapshots are alike.
    snapshots = sorted(r[0] for r in before.where(old).select("as_of").distinct().collect())
    same = F.col("as_of").isin(snapshots[:-1])
    assert rows_of(whole.where(same)) == rows_of(before.where(same)) != []
    assert before.where("as_of IS NULL").count() == 1 and whole.where("as_of IS NULL").first()["days"] > before.where("as_of IS NULL").first()["days"]


def test_a_model_loads_in_the_given_session(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(files.PipelineModel, "load", lambda path: seen.append((path, SparkSession.getActiveSession())))
    fresh = spark.newSession()
    files.load_model("somewhere", fresh)
    spark.createDataFrame([], "x int")
    files.load_model("elsewhere")
    same = lambda a, b: a._jsparkSession.equals(b._jsparkSession)
    assert same(seen[0][1], fresh) and not same(seen[0][1], spark) and same(seen[1][1], spark)
