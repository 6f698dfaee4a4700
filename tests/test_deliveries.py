"""Missing sessions and returns after heavy buying, on hand-worked cases."""

from __future__ import annotations

import pytest

from tests.frames import bar, bars_df, day_flows, flows_df, sessions
from themeflow.operators.backfill import backfill_requests
from themeflow.operators.investor_lead import investor_lead
from themeflow.sources import schemas, vendor

DAYS = sessions(8)


def test_missing_sessions_are_asked_for_until_delivered(spark):
    bars = [bar("A", DAYS[i]) for i in (0, 1, 4, 5)] + [bar("B", d) for d in DAYS]
    flows = [row for i in range(1, 5) for row in day_flows("A", DAYS[i], 1, 1, 1, -3)]
    listings = spark.createDataFrame([("A", "KOSPI", DAYS[0], None), ("B", "KOSPI", DAYS[7], None)], schemas.LISTINGS)
    ask = lambda: {tuple(r) for r in backfill_requests(bars_df(spark, bars), flows_df(spark, flows), listings).collect()}
    # A left the listing, so nothing is expected of it after its last session.
    assert ask() == {
        ("A", "bars", DAYS[2], DAYS[3], 2),
        ("A", "flows", DAYS[0], DAYS[0], 1),
        ("A", "flows", DAYS[5], DAYS[5], 1),
        ("B", "flows", DAYS[0], DAYS[7], 8),
    }
    bars += [bar("A", DAYS[i], close=None) for i in (2, 3)]
    flows += [row for t, days in (("A", (0, 5)), ("B", range(8))) for i in days for row in day_flows(t, DAYS[i], 0, 0, 0, 0)]
    assert ask() == set()


def test_returns_after_heavy_buying(spark):
    returns = spark.createDataFrame([("A", d, r) for d, r in zip(DAYS, [None, 0.0, 0.01, 0.01, 0.01, 0.01, 0.01, -0.05])], "ticker string, trade_date date, daily_return double")
    flows = day_flows("A", DAYS[0], 100, 1, -1, -100) + day_flows("A", DAYS[1], -50, 60, 0, -10) + day_flows("A", DAYS[7], 9, 0, 0, -9)
    types = spark.createDataFrame([(i, i, None, True) for i in ("institution", "foreign", "individual", "total")], schemas.INVESTOR_TYPES)
    found = {r["investor"]: tuple(r)[2:] for r in investor_lead(returns, vendor.clean_flows(flows_df(spark, flows)), types).collect()}
    near = lambda *values: tuple(pytest.approx(v) if v is not None else None for v in values)
    # After the first day prices gain 4 %, after the second 5 %; the last day has no known return.
    assert found == {"institution": near(1, 0.04, 1, 0.045, 1), "foreign": near(1, 0.05, 1, 0.045, 1), "individual": near(0, None, None, 0.045, 1)}
