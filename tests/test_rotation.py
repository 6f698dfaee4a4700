"""Weekly traded-value rotation between themes against a direct computation."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.frames import bar, bars_df, sessions
from themeflow.operators import reports
from themeflow.plans import jobs
from themeflow.sources import schemas, vendor


def test_rotation_shares_changes_and_ranks(spark):
    rnd = random.Random(3)
    days = sessions(15, dt.date(2024, 1, 1))
    rows = []
    for t in ("A", "B", "C", "D"):
        for d in days:
            if t == "D" and d < dt.date(2024, 1, 8):
                continue  # D lists in the second week
            if t == "C" and dt.date(2024, 1, 8) <= d <= dt.date(2024, 1, 14):
                continue  # C does not trade in the second week
            rows.append(bar(t, d, close=rnd.randint(90, 110), volume=rnd.randint(1, 1000)))
    bars = bars_df(spark, rows)
    cmap = spark.createDataFrame([("A", 0), ("B", 0), ("C", 1), ("D", 2)], schemas.CLUSTER_MAP)
    got = reports.theme_value_rotation(bars, cmap).toPandas()

    pdf = pd.DataFrame(rows, columns=schemas.BAR_COLUMNS)
    pdf["cluster"] = pdf["ticker"].map({"A": 0, "B": 0, "C": 1, "D": 2})
    pdf["week_end"] = pdf["trade_date"].map(lambda d: d + dt.timedelta(days=6 - d.weekday()))
    pdf["value"] = pdf["close"] * pdf["volume"]
    weekly = pdf.groupby(["cluster", "week_end"])["value"].sum().unstack(fill_value=0).stack().rename("v").reset_index()
    weekly["want_share"] = weekly["v"] / weekly.groupby("week_end")["v"].transform("sum")
    weekly = weekly.sort_values(["cluster", "week_end"])
    weekly["change"] = weekly.groupby("cluster")["want_share"].diff()

    merged = got.merge(weekly, on=["cluster", "week_end"], how="outer", indicator=True)
    assert (merged["_merge"] == "both").all() and len(merged) == 9
    assert (merged["traded_value"].astype(float) == merged["v"].astype(float)).all()
    assert merged["share"].to_numpy() == pytest.approx(merged["want_share"].to_numpy())
    for _, r in merged.iterrows():
        if pd.isna(r["change"]):
            assert pd.isna(r["share_change"])
        else:
            assert r["share_change"] == pytest.approx(r["change"])
    week2 = got[got["week_end"] == dt.date(2024, 1, 14)].sort_values("inflow_rank")
    assert list(week2["inflow_rank"]) == [1, 2, 3]
    assert week2.iloc[-1]["cluster"] == 1 and week2.iloc[-1]["traded_value"] == 0


def test_theme_breadth_counts_surging_members(spark):
    from themeflow.operators import measures

    days = sessions(21)
    rows = []
    for t, last in (("A", 900), ("B", 100), ("C", 500)):
        rows += [bar(t, d, close=10, volume=100 if i < 20 else last) for i, d in enumerate(days)]
    rows.append(bar("D", days[-1], close=10, volume=100))
    cmap = spark.createDataFrame([("A", 0), ("B", 0), ("C", 0), ("D", 0)], schemas.CLUSTER_MAP)
    got = reports.theme_breadth(measures.bar_measures(bars_df(spark, rows)), cmap).orderBy("date").collect()
    last = got[-1]
    # Surges on the last day: A 900/140 >= 2, B 1.0, C 500/120 >= 2; D has no full window.
    assert (last["members"], last["measured"], last["surging"]) == (4, 3, 2)
    assert last["breadth"] == pytest.approx(2 / 3)
    assert got[0]["measured"] == 0 and got[0]["breadth"] is None


def test_signal_backtest_matches_direct_computation(spark):
    rnd = random.Random(11)
    days = sessions(30)
    rows = []
    for cluster, n in ((0, 30), (1, 30), (2, 4)):
        for i, d in enumerate(days[:n]):
            ret = None if (cluster == 0 and i == 12) else rnd.uniform(-0.03, 0.04)
            fire = cluster == 0 and i % 3 == 0  # theme 1 never fires; theme 2 is too short for a forward window
            rows.append((d, cluster, 1.0, 1.0, 0.0, ret, fire, fire, fire))
    signals = spark.createDataFrame(rows, schemas.SIGNALS)
    got = {r["cluster"]: r for r in reports.signal_backtest(signals).collect()}

    pdf = pd.DataFrame(rows, columns=schemas.SIGNAL_COLUMNS).sort_values(["cluster", "date"])
    fwd = []
    for _, g in pdf.groupby("cluster"):
        r = list(g["cluster_return"])
        for i in range(len(r)):
            nxt = r[i + 1 : i + 6]
            fwd.append(sum(nxt) if len(nxt) == 5 and all(x is not None and not pd.isna(x) for x in nxt) else None)
    pdf["fwd"] = fwd
    known = pdf[pdf["fwd"].notna()].copy()
    known["fwd"] = known["fwd"].astype(float)

    def expect(part):
        sig = part[part["combined_signal"]]
        return (
            len(part),
            len(sig),
            part["fwd"].mean(),
            sig["fwd"].mean() if len(sig) else None,
            (part["fwd"] >= 0.03).mean(),
            (sig["fwd"] >= 0.03).mean() if len(sig) else None,
        )

    assert set(got) == {0, 1, None}  # theme 2 has no known forward return
    for key, part in ((0, known[known["cluster"] == 0]), (1, known[known["cluster"] == 1]), (None, known)):
        row = got[key]
        days_, sig_days, mean_all, mean_sig, hit_all, hit_sig = expect(part)
        assert (row["days"], row["signal_days"]) == (days_, sig_days)
        assert row["forward_return"] == pytest.approx(mean_all)
        assert row["hit_rate"] == pytest.approx(hit_all)
        if mean_sig is None:
            assert row["signal_forward_return"] is None and row["edge"] is None and row["signal_hit_rate"] is None
        else:
            assert row["signal_forward_return"] == pytest.approx(mean_sig)
            assert row["edge"] == pytest.approx(mean_sig - mean_all)
            assert row["signal_hit_rate"] == pytest.approx(hit_sig)


@pytest.mark.parametrize("job", [jobs.theme_rotation_flows, jobs.theme_breadth, jobs.theme_lead_lag, jobs.clustered_signals])
def test_themes_and_their_measures_share_one_cleaning_of_the_bars(spark, sf0001, monkeypatch, job):
    cleaned, clean = [], vendor.clean_bars
    monkeypatch.setattr(vendor, "clean_bars", lambda bars: cleaned.append(1) or clean(bars))
    two_themes = (F.crc32("ticker") % 2).cast("int").alias("cluster")
    monkeypatch.setattr(jobs, "_themes", lambda spark, closes, k, settings: closes.select("ticker", two_themes).distinct())
    assert job(spark, sf0001).count() > 0
    assert len(cleaned) == 1
