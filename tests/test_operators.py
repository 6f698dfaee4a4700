"""Operator semantics on tiny hand-built tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.frames import T0, bar, bars_df, day_flows, flow, flows_df, sessions
from themeflow.operators import features, measures, reports, returns, signals
from themeflow.sources import schemas, vendor


def ordered(df, *cols):
    return [tuple(r) for r in df.orderBy(*cols).collect()]


def surges(spark, volumes):
    days = sessions(len(volumes))
    df = bars_df(spark, [bar("000010", d, close=10, volume=v) for d, v in zip(days, volumes)])
    out = measures.bar_measures(df).orderBy("trade_date").select("volume_surge").collect()
    return [r[0] for r in out]


def test_surge_needs_twenty_rows_including_today(spark):
    got = surges(spark, [100] * 19 + [300])
    assert got[:19] == [None] * 19
    assert got[19] == pytest.approx(300 / 110)


def test_surge_of_zero_mean_is_null_then_recovers(spark):
    got = surges(spark, [0] * 20 + [50])
    assert got[19] is None
    assert got[20] == pytest.approx(20.0)


def test_surge_exactly_at_threshold_fires_energy(spark):
    days = sessions(20)
    b = bars_df(spark, [bar("000010", d, close=10, volume=90 if i < 19 else 190) for i, d in enumerate(days)])
    cmap = spark.createDataFrame([("000010", 0)], schemas.CLUSTER_MAP)
    sig = signals.cluster_signals(b, vendor.flow_days(flows_df(spark, [])), cmap).orderBy("date").collect()
    assert sig[-1]["volume_surge"] == 2.0 and sig[-1]["energy_signal"]


def test_latest_delivery_wins_and_copies_collapse(spark):
    d = dt.date(2024, 1, 2)
    later = T0 + dt.timedelta(days=3)
    rows = [bar("000010", d, close=100, at=T0), bar("000010", d, close=100, at=T0), bar("000010", d, close=105, at=later)]
    out = vendor.clean_bars(bars_df(spark, rows)).collect()
    assert len(out) == 1 and out[0]["close"] == 105


def test_institutional_ratio_cases(spark):
    d1, d2, d3 = sessions(3)
    rows = day_flows("000010", d1, 30, 20, -10, -40) + day_flows("000010", d2, 5, 0, 45, -50) + day_flows("000010", d3, 0, 0, 0, 0)
    got = dict((r["trade_date"], r["net_ratio"]) for r in measures.flow_ratios(vendor.flow_days(flows_df(spark, rows))).collect())
    assert got[d1] == pytest.approx(0.5)
    assert got[d2] == pytest.approx(0.05)
    assert got[d3] is None


def test_missing_net_counts_as_buy_minus_sell(spark):
    d = dt.date(2024, 1, 2)
    rows = [flow("000010", d, "institution", 70, 20, net=None), flow("000010", d, "total", 70, 70)]
    out = vendor.flow_days(flows_df(spark, rows)).collect()[0]
    assert out["institution"] == 50 and out["foreign"] is None


def test_theme_without_flows_gets_zero_ratio_and_no_quality(spark):
    days = sessions(3)
    b = bars_df(spark, [bar(t, d) for t in ("000010", "000020") for d in days])
    f = flows_df(spark, [r for d in days for r in day_flows("000010", d, 30, 20, -10, -40)])
    cmap = spark.createDataFrame([("000010", 0), ("000020", 1)], schemas.CLUSTER_MAP)
    sig = signals.cluster_signals(vendor.clean_bars(b), vendor.flow_days(f), cmap)
    theme1 = sig.where("cluster = 1").collect()
    assert all(r["net_institutional"] == 0.0 and not r["quality_signal"] for r in theme1)
    assert all(r["quality_signal"] for r in sig.where("cluster = 0").collect())


def test_no_investor_data_anywhere_makes_quality_true(spark):
    days = sessions(25)
    b = bars_df(spark, [bar("000010", d, volume=100 if i != 22 else 900) for i, d in enumerate(days)])
    cmap = spark.createDataFrame([("000010", 0)], schemas.CLUSTER_MAP)
    sig = signals.cluster_signals(b, vendor.flow_days(flows_df(spark, [])), cmap).collect()
    assert all(r["quality_signal"] for r in sig)
    assert all(r["combined_signal"] == r["energy_signal"] for r in sig)


def test_flow_only_day_survives_with_null_price_measures(spark):
    d1, d2 = sessions(2)
    b = bars_df(spark, [bar("000010", d1)])
    f = flows_df(spark, day_flows("000010", d2, 30, 20, -10, -40))
    cmap = spark.createDataFrame([("000010", 0)], schemas.CLUSTER_MAP)
    row = signals.cluster_signals(b, vendor.flow_days(f), cmap).where(F.col("date") == F.lit(d2)).collect()[0]
    assert row["volume_surge"] is None and row["net_institutional"] == pytest.approx(0.5)


def test_aligned_and_own_row_returns(spark):
    d1, d2, d3, d4 = sessions(4)
    rows = [bar("A", d1, close=100), bar("A", d3, close=110)] + [bar("B", d, close=50) for d in (d1, d2, d3, d4)]
    b = bars_df(spark, rows)
    panel = returns.aligned_returns(b).where("ticker = 'A'")
    assert [r["ret"] for r in panel.orderBy("date").collect()] == [0.0, pytest.approx(0.1), 0.0]
    own = measures.bar_measures(b).where("ticker = 'A'").orderBy("trade_date").collect()
    assert [r["daily_return"] for r in own] == [None, pytest.approx(0.1)]


def test_stored_returns_are_the_aligned_ones_without_sorting_by_date(spark):
    d1, d2, d3, d4 = sessions(4)
    # No ticker has a return on the first two sessions: closes start on the second one.
    rows = [bar("A", d1, close=None), bar("A", d2, close=100), bar("A", d4, close=110)] + [bar("B", d, close=50) for d in (d3, d4)]
    b = bars_df(spark, rows)
    stored = returns.stored_returns(b)
    assert ordered(stored, "ticker", "date") == ordered(returns.aligned_returns(b), "ticker", "date")
    assert {r["date"] for r in stored.collect()} == {d3, d4}
    assert "Window" not in stored._jdf.queryExecution().toString()


def test_return_after_zero_close_is_null(spark):
    d1, d2 = sessions(2)
    b = bars_df(spark, [bar("A", d1, close=0), bar("A", d2, close=100)])
    assert [r["daily_return"] for r in measures.bar_measures(b).orderBy("trade_date").collect()] == [None, None]


def test_missing_close_carries_previous(spark):
    d1, d2, d3 = sessions(3)
    b = bars_df(spark, [bar("A", d1, close=100), bar("A", d2, close=None, volume=0), bar("A", d3, close=120)])
    got = [r["daily_return"] for r in measures.bar_measures(b).orderBy("trade_date").collect()]
    assert got == [None, 0.0, pytest.approx(0.2)]


def test_recent_sessions_cut_after_returns(spark):
    days = sessions(70)
    b = bars_df(spark, [bar("A", d, close=100 + i) for i, d in enumerate(days)])
    panel = returns.aligned_returns(b)
    assert panel.where("ret IS NOT NULL").count() == 69
    recent = returns.recent_sessions(panel, 60)
    got = recent.orderBy("age").collect()
    assert len(got) == 60 and got[0]["date"] == days[-1] and got[-1]["date"] == days[10]


def test_forward_return_and_label(spark):
    days = sessions(7)
    rets = [None, 0.02, 0.02, 0.01, 0.0, 0.0, -0.01]
    sig = spark.createDataFrame([(0, d, r) for d, r in zip(days, rets)], "cluster int, date date, cluster_return double")
    got = features.forward_return_label(sig).orderBy("date").collect()
    assert got[0]["forward_return"] == pytest.approx(0.05)
    assert got[1]["forward_return"] == pytest.approx(0.02)
    assert [r["forward_return"] for r in got[2:]] == [None] * 5
    assert [r["label"] for r in got] == [1, 0, 0, 0, 0, 0, 0]


def test_gap_free_theme_of_thirty_sessions_gives_seven_training_rows(spark):
    days = sessions(30)
    b = bars_df(spark, [bar("000010", d, close=100 + i, volume=1000 + 10 * i) for i, d in enumerate(days)])
    f = flows_df(spark, [r for d in days for r in day_flows("000010", d, 30, 20, -10, -40)])
    cmap = spark.createDataFrame([("000010", 0)], schemas.CLUSTER_MAP)
    rows = features.training_set(signals.cluster_signals(b, vendor.flow_days(f), cmap)).orderBy("date").collect()
    assert len(rows) == 7
    assert [r["label"] for r in rows[-5:]] == [0] * 5


def test_ordered_positions_are_consecutive(spark):
    rows = spark.createDataFrame(
        [(c, d) for c in (2, 0, 1) for d in sessions(3 + c)], "cluster int, date date"
    )
    got = features.ordered_positions(rows).orderBy("cluster", "date").collect()
    assert [r["position"] for r in got] == list(range(len(got)))


def test_latest_state_and_trailing_means(spark):
    days = sessions(6)
    vals = [1.0, 2.0, 3.0, 4.0, 5.0, None]
    sig = spark.createDataFrame(
        [(0, d, v, v, v, v) for d, v in zip(days, vals)],
        "cluster int, date date, volume_surge double, trading_value_surge double, net_institutional double, cluster_return double",
    )
    latest = features.latest_cluster_state(sig).collect()[0]
    assert latest["volume_surge"] == 5.0 and latest["last_date"] == days[-1]
    assert features.trailing_cluster_means(sig).collect()[0]["surge_ma5"] == pytest.approx(3.5)


def test_min_history_filter(spark):
    rows = [bar("A", d) for d in sessions(19)] + [bar("B", d) for d in sessions(20)]
    got = reports.ticker_snapshot(bars_df(spark, rows)).collect()
    assert [r["ticker"] for r in got] == ["B"]


def test_display_formats(spark):
    df = spark.createDataFrame([(2.125, 1234567, 0.1234, 2.675)], "s double, c bigint, r double, t double")
    from themeflow.functions.columns import percent_text, round_half_even, won_text

    got = df.select(round_half_even("s", 2), won_text("c"), percent_text("r"), round_half_even("t", 2)).collect()[0]
    assert tuple(got) == (2.12, "1,234,567원", "12.3%", 2.67)


def test_weekly_heatmap_weeks_end_on_sunday_with_empty_weeks(spark):
    sig = spark.createDataFrame(
        [(0, dt.date(2024, 1, 6), 1.0), (0, dt.date(2024, 1, 7), 3.0), (0, dt.date(2024, 1, 15), 5.0)],
        "cluster int, date date, trading_value_surge double",
    )
    got = [(r["week_label"], r["avg_surge"]) for r in reports.weekly_surge_heatmap(sig).orderBy("week_end").collect()]
    assert got == [("2024-01-07", 2.0), ("2024-01-14", None), ("2024-01-21", 5.0)]


def test_watchlist_dedupe_keeps_first_seen_order(spark):
    # Hand-typed codes made up for the test, one with blanks around it.
    wl = spark.createDataFrame([(0, "B"), (1, "A"), (2, " B"), (3, "C ")], schemas.WATCHLIST)
    got = [r["ticker"] for r in reports.dedupe_watchlist(wl).orderBy("rank").collect()]
    assert got == ["B", "A", "C"]


def test_bar_rules(spark):
    d = sessions(5)
    rows = [
        bar("A", d[0], close=None, volume=10, open_=10, high=11, low=9),
        bar("A", d[1], close=10, volume=None, open_=10, high=11, low=9),
        bar("A", d[2], close=12, volume=10, open_=10, high=11, low=9),
        bar("A", d[3], close=10, volume=0, open_=0, high=0, low=0),
        bar("A", d[4], close=-1, volume=5, open_=1, high=0, low=-2),
    ]
    from themeflow.operators.quality import check_bars

    got = [list(r["reasons"]) for r in check_bars(bars_df(spark, rows)).orderBy("trade_date").collect()]
    assert got == [["null_close"], ["null_volume"], ["range"], [], ["negative", "range"]]
