"""Runs of listing snapshots against plain loops."""

from __future__ import annotations

import collections
import datetime as dt

from tests.helpers import rows_of
from themeflow.operators import listings
from themeflow.plans import jobs
from themeflow.sources import vendor


def by_hand(rows):
    """``rows`` are (ticker, market, date, name)."""
    dates = sorted({r[2] for r in rows})
    seen = collections.defaultdict(dict)
    for ticker, market, date, name in rows:
        seen[ticker, market][date] = listings.plain_name(name)
    for (ticker, market), names in seen.items():
        known = {d: n for d, n in names.items() if n}
        name_on = lambda d: known[max((x for x in known if x <= d), default=min(known))] if known else None
        run = []
        for date in [*dates, None]:
            if run and (date not in names or name_on(date) != name_on(run[0])):
                yield ticker, market, name_on(run[0]), run[0], run[-1], run[-1] == dates[-1]
                run = []
            if date in names:
                run.append(date)


def test_names_lose_what_is_no_part_of_them():
    # Made-up names: decomposed Hangul, full-width letters, remarks.
    names = {"가": "가", " ＡＢ Co ": "AB Co", "One (old) (was Two)": "One (old)", "(all)": None, "x)": "x)", "  ": None, None: None}
    assert {n: listings.plain_name(n) for n in names} == names


def test_runs_equal_plain_loops(spark, sf001):
    day = [dt.date(2024, m, 28) for m in range(1, 7)]
    rows = [("A", "KOSDAQ", d, n) for d, n in zip(day, [None, "Old", "", "Old (x)", "New", "New"])]
    rows += [("A", "KOSPI", day[5], "New"), ("B", "KOSPI", day[0], "B"), ("B", "KOSPI", day[2], "B"), ("C", "KOSPI", day[5], None)]
    for table in (spark.createDataFrame(rows, "ticker string, market string, as_of date, name string"), vendor.read_listings(spark, sf001)):
        given = [tuple(r) for r in table.select("ticker", "market", "as_of", "name").collect()]
        found = [tuple(r) for r in listings.listing_history(table).select("ticker", "market", "name", "valid_from", "last_seen", "is_current").collect()]
        assert sorted(found, key=str) == sorted(by_hand(given), key=str) != []
    assert rows_of(jobs.listing_history(spark, sf001)) == rows_of(listings.listing_history(vendor.read_listings(spark, sf001)))
