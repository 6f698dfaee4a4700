"""Round trips of stored artefacts, incremental ingest, streaming restarts and the model."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.frames import bar, bars_df, day_flows, flows_df, sessions
from tests.helpers import rows_of
from themeflow.plans import jobs
from themeflow.sources import files, ingest, schemas, vendor


def test_cluster_map_keeps_leading_zeros(spark, scratch):
    cmap = spark.createDataFrame([("005930", 1), ("0001A0", 0), ("000120", 2)], schemas.CLUSTER_MAP)
    files.write_cluster_map(cmap, f"{scratch}/map")
    back = files.read_cluster_map(spark, f"{scratch}/map")
    assert rows_of(back) == rows_of(cmap)
    header = open([os.path.join(f"{scratch}/map", p) for p in os.listdir(f"{scratch}/map") if p.endswith(".csv") and os.path.getsize(os.path.join(f"{scratch}/map", p)) > 0][0], encoding="utf-8").readline()
    assert header.strip() == ",cluster"


def test_names_file_has_a_byte_order_mark_and_round_trips(spark, scratch):
    # Company names made up for the test: decomposed Hangul, blanks, full-width letters.
    names = spark.createDataFrame([("000010", " 서윤게임즈  "), ("000020", "ＡＢＣ Co."), ("000030", "000030")], schemas.TICKER_NAMES)
    files.write_ticker_names(names, f"{scratch}/names")
    assert rows_of(files.read_ticker_names(spark, f"{scratch}/names")) == rows_of(names)
    assert files.names_header(spark, f"{scratch}/names")[0] == "ticker"
    part = [p for p in os.listdir(f"{scratch}/names") if p.endswith(".csv") and os.path.getsize(os.path.join(f"{scratch}/names", p)) > 0][0]
    assert open(os.path.join(f"{scratch}/names", part), "rb").read(3) == b"\xef\xbb\xbf"
    assert files.read_ticker_names(spark, f"{scratch}/absent").count() == 0


def test_signals_round_trip(spark, sf0001, scratch):
    bars, flows = vendor.read_bars(spark, sf0001), vendor.read_flows(spark, sf0001)
    cmap = spark.createDataFrame([(r[0], i % 3) for i, r in enumerate(bars.select("ticker").distinct().collect())], schemas.CLUSTER_MAP)
    stored = jobs.build_cluster_signals(spark, bars, flows, cmap, scratch)
    files.write_signals(stored, f"{scratch}/copy")
    back = files.read_signals(spark, f"{scratch}/copy")
    assert back.schema == stored.schema and rows_of(back) == rows_of(stored)


def test_signals_fail_without_any_priced_theme(spark, scratch):
    b = bars_df(spark, [bar("000010", d) for d in sessions(3)])
    cmap = spark.createDataFrame([("999999", 0)], schemas.CLUSTER_MAP)
    with pytest.raises(ValueError):
        jobs.build_cluster_signals(spark, b, flows_df(spark, []), cmap, scratch)


def test_ingest_twice_stores_nothing_twice(spark, scratch):
    days = sessions(3, dt.date(2024, 3, 4))
    b = bars_df(spark, [bar(t, d) for t in ("000010", "000020") for d in days] + [bar("000010", days[0])])
    f = flows_df(spark, [r for d in days for r in day_flows("000010", d, 1, 2, 3, 4)])
    universe = spark.createDataFrame([("000010",), ("000020",), ("000099",)], "ticker string")
    first = {(r["ticker"], r["dataset"]): (r["status"], r["rows_written"]) for r in ingest.collect(spark, universe, {"prices": b, "investor": f}, scratch).collect()}
    assert first[("000010", "prices")] == ("stored", 4)
    assert first[("000020", "investor")] == ("pending", 0)
    assert first[("000099", "prices")] == ("pending", 0)
    second = {(r["ticker"], r["dataset"]): (r["status"], r["rows_written"]) for r in ingest.collect(spark, universe, {"prices": b, "investor": f}, scratch).collect()}
    assert second[("000010", "prices")] == ("skipped", 0)
    assert second[("000020", "investor")] == ("pending", 0)
    stored = ingest.read_store(spark, scratch)
    assert stored["prices"].count() == 7 and stored["investor"].count() == 15


def _landing(spark, data_dir, folder, parts):
    """Split a landed table into several delivery files, last rows first."""
    bars = vendor.read_bars(spark, data_dir).withColumn("_k", F.xxhash64("ticker", "trade_date", "ingested_at"))
    for i in range(parts):
        bars.where(F.pmod("_k", F.lit(parts)) == parts - 1 - i).drop("_k").coalesce(1).write.parquet(f"{folder}/part{i}")
    return [f"{folder}/part{i}" for i in range(parts)]
