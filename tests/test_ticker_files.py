"""Per-ticker pandas files read as the landed tables."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from themeflow.operators import signals
from themeflow.sources import schemas, ticker_files, vendor


@pytest.fixture()
def raw(scratch):
    days = pd.bdate_range("2024-01-01", periods=25)
    for i, ticker in enumerate(["005930", "000120", "0001A0"]):
        prices = pd.DataFrame(
            {"시가": 100 + i, "고가": 110 + i, "저가": 90 + i, "종가": range(100 + i, 125 + i), "거래량": [1000] * 24 + [5000]},
            index=days,
        )
        prices.index.name = "날짜" if i == 0 else None
        prices["ticker"] = ticker
        prices.to_parquet(f"{scratch}/{ticker}_ohlcv.parquet")
    flows = pd.DataFrame({"기관합계": [30] * 25, "기타법인": [-10] * 25, "개인": [-40] * 25, "외국인합계": [20] * 25, "전체": [0] * 25}, index=days)
    flows["ticker"] = "005930"
    flows.to_parquet(f"{scratch}/005930_investor.parquet")
    # A file without the institution and foreign labels: that ticker has no flows.
    pd.DataFrame({"개인": [5] * 25}, index=days).to_parquet(f"{scratch}/000120_investor.parquet")
    return scratch


def test_price_files_keep_tickers_and_dates(spark, raw):
    bars = ticker_files.read_price_files(spark, raw)
    assert sorted(r[0] for r in bars.select("ticker").distinct().collect()) == sorted(["005930", "000120", "0001A0"])
    first = bars.where("ticker = '005930'").orderBy("trade_date").first()
    assert first["trade_date"] == dt.date(2024, 1, 1) and first["close"] == 100 and first["open"] == 100
    assert bars.count() == 75


def test_investor_files_give_top_level_nets(spark, raw):
    flows = ticker_files.read_investor_files(spark, raw)
    assert [r[0] for r in flows.select("ticker").distinct().collect()] == ["005930"]
    row = flows.first()
    assert (row["institution"], row["foreign"], row["individual"]) == (30, 20, -40)


def test_signals_run_on_ticker_files(spark, raw):
    bars = vendor.clean_bars(ticker_files.read_price_files(spark, raw))
    flows = ticker_files.read_investor_files(spark, raw)
    cmap = spark.createDataFrame([("005930", 0), ("000120", 0), ("0001A0", 1)], schemas.CLUSTER_MAP)
    sig = signals.cluster_signals(bars, flows, cmap)
    last = sig.where("cluster = 0").orderBy("date").collect()[-1]
    assert last["volume_surge"] == pytest.approx(5000 / 1200)
    assert last["net_institutional"] == pytest.approx(0.5)
    assert all(r["net_institutional"] == 0.0 for r in sig.where("cluster = 1").collect())
