"""Builders of tiny landed tables for operator tests."""

from __future__ import annotations

import datetime as dt

from themeflow.sources import schemas

T0 = dt.datetime(2024, 1, 1, 9, 0, tzinfo=dt.timezone.utc)


def sessions(n: int, start: dt.date = dt.date(2024, 1, 1)) -> list[dt.date]:
    """``n`` consecutive weekdays from ``start``."""
    out, d = [], start
    while len(out) < n:
        if d.weekday() < 5:
            out.append(d)
        d += dt.timedelta(days=1)
    return out


def bar(ticker, date, close=100, volume=1000, open_=None, high=None, low=None, at=T0):
    o = close if open_ is None else open_
    h = max(x for x in (o, close or 0) if x is not None) if high is None else high
    lo = min(x for x in (o, close or 0) if x is not None) if low is None else low
    return (ticker, date, o, h, lo, close, volume, None if close is None or volume is None else close * volume, 0.0, at)


def bars_df(spark, rows):
    return spark.createDataFrame(rows, schemas.BARS)


def flow(ticker, date, investor, buy, sell, net="auto", at=T0):
    return (ticker, date, investor, buy, sell, buy - sell if net == "auto" else net, at)


def flows_df(spark, rows):
    return spark.createDataFrame(rows, schemas.FLOWS)


def day_flows(ticker, date, inst, foreign, other, individual, at=T0):
    """Five top-level rows of one ticker-day with the given nets; total nets to 0."""
    base = 1_000_000
    rows = [
        flow(ticker, date, "institution", base + inst, base, at=at),
        flow(ticker, date, "foreign", base + foreign, base, at=at),
        flow(ticker, date, "other_corporation", base + other, base, at=at),
        flow(ticker, date, "individual", base + individual, base, at=at),
    ]
    total_buy = sum(r[3] for r in rows)
    rows.append(flow(ticker, date, "total", total_buy, total_buy, at=at))
    return rows
