"""Runs stopped during a write: what was stored stays readable, and a rerun equals a clean run."""

import datetime as dt

import pytest

from tests import frames
from themeflow.operators import linkage
from themeflow.sources import ingest, schemas, versions

DAYS = frames.sessions(45)
TABLES = ["clean_bars", "first_dates", "clean_flows", "flow_days", "measures", "day_means", "cluster_signals"]


def market(spark, days):
    bars = [frames.bar(t, d, close=100 + d.day, volume=1000 * (d.day % 5 + 1)) for t in ("000010", "000020") for d in days]
    flows = [row for d in days for row in frames.day_flows("000010", d, 50, 20, 0, -70)]
    return frames.bars_df(spark, bars), frames.flows_df(spark, flows)


def stop_at(monkeypatch, module, name):
    """Fail in the last moment before the named table's new version is published."""
    publish = versions.publish

    def stopped(df, path, *args, **kwargs):
        if path.endswith(f"/{name}"):
            df.write.parquet(f"{path}/data/run=stopped")
            raise KeyboardInterrupt(name)
        publish(df, path, *args, **kwargs)

    monkeypatch.setattr(module, "publish", stopped)


def test_an_ingest_stopped_in_a_dataset_stores_every_ticker_once(spark, scratch, monkeypatch):
    bars, flows = market(spark, DAYS[:3])
    universe, landed = spark.createDataFrame([("000010",), ("000020",)], "ticker string"), {"prices": bars, "investor": flows}
    with monkeypatch.context() as patch:
        stop_at(patch, ingest, "investor")
        with pytest.raises(KeyboardInterrupt):
            ingest.collect(spark, universe, landed, scratch, dt.date(2024, 1, 1), dt.date(2024, 12, 31))
    ingest.collect(spark, universe, landed, scratch, dt.date(2024, 1, 1), dt.date(2024, 12, 31))
    stored = ingest.read_store(spark, scratch)
    assert (stored["prices"].count(), stored["investor"].count()) == (6, 15)


@pytest.mark.parametrize("distance", [0.1, 0.3])
def test_equal_distances_give_equal_heights(spark, distance):
    names = ["A", "B", "C", "D", "E"]
    pairs = spark.createDataFrame([(a, b, distance) for a in names for b in names if a < b], "ticker_a string, ticker_b string, distance double")
    steps = linkage.average_linkage(spark, pairs, spark.createDataFrame([(n,) for n in names], "ticker string")).orderBy("step").collect()
    assert [(r["left_min"], r["right_min"], r["height"]) for r in steps] == [("A", n, distance) for n in names[1:]]


def test_an_empty_table_reads_as_such(spark, scratch):
    assert versions.read_published(spark, scratch, schemas.SIGNALS).count() == 0
