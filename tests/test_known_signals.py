"""What was known on an evening equals the signals of a table that ends with that evening's deliveries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.frames import bar, bars_df, day_flows, flows_df, sessions
from tests.helpers import rows_of
from themeflow.config import Settings
from themeflow.operators.known_signals import beside_final, known_signals
from themeflow.operators.signals import cluster_signals
from themeflow.sources import schemas, vendor

COLUMNS = ["date", "cluster", "volume_surge", "net_institutional", "combined_signal"]


def as_of(bars, flows, cmap, evening, settings):
    """The plain way: drop what came later, then build all signals."""
    seen = F.col("ingested_at") < dt.datetime.combine(evening + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
    found = cluster_signals(
        vendor.clean_bars(bars.where(seen)), vendor.flow_days(flows.where(seen)), cmap, settings.surge_window, settings.energy_threshold, settings.quality_threshold
    )
    return rows_of(found.where(F.col("date") == evening), COLUMNS)


def at(day, days_late=0):
    return dt.datetime.combine(day + dt.timedelta(days=days_late), dt.time(9), dt.timezone.utc)


def test_every_evening_of_a_small_table(spark):
    days = sessions(12)
    settings = Settings(surge_window=3, energy_threshold=1.1, quality_threshold=0.05)
    late = {("A", 3): 5, ("A", 4): 1, ("B", 5): 9, ("C", 0): 30, ("C", 1): 2}
    bars = [bar(t, d, volume=100 * (i % 4) + 10 * len(days) + ord(t), at=at(d, late.get((t, i), 0))) for t in "ABC" for i, d in enumerate(days)]
    # A corrected volume, one without any, and a repeated delivery.
    bars += [bar("A", days[6], volume=5000, at=at(days[6], 3)), bar("B", days[8], volume=None, at=at(days[8], 1)), bars[2]]
    # Flows start late, first with nets of 0; theme 1 gets its first ones afterwards.
    flows = [r for i, d in enumerate(days) if i > 1 for r in day_flows("A", d, 0 if i < 5 else 90 - 20 * i, 0, 7, -7, at=at(d, 4 if i == 7 else 0))]
    flows += [r for d in days[8:] for r in day_flows("C", d, 50, 1, 1, -52, at=at(d))]
    cmap = spark.createDataFrame([("A", 0), ("B", 0), ("C", 1), ("D", 2)], schemas.CLUSTER_MAP)
    b, f = bars_df(spark, bars), flows_df(spark, flows)
    known = rows_of(known_signals(b, f, cmap, settings), COLUMNS)
    want = [row for day in days for row in as_of(b, f, cmap, day, settings)]
    assert known == sorted(want, key=lambda r: r[:2]) and {r[4] for r in known} == {True, False}


def test_evenings_of_delivered_tables(spark, sf0001):
    bars, flows = vendor.read_bars(spark, sf0001), vendor.read_flows(spark, sf0001)
    settings = Settings()
    cmap = spark.createDataFrame([(r[0], i % 4) for i, r in enumerate(bars.select("ticker").distinct().orderBy("ticker").collect())], schemas.CLUSTER_MAP)
    known = known_signals(bars, flows, cmap, settings)
    days = sorted(r[0] for r in bars.select("trade_date").distinct().collect())
    for evening in days[22::12]:
        assert rows_of(known.where(F.col("date") == evening), COLUMNS) == as_of(bars, flows, cmap, evening, settings)


def test_days_of_which_nothing_had_arrived(spark):
    day = sessions(1)[0]
    final = spark.createDataFrame([(day, 0, 1.5, 0.1, True)], "date date, cluster int, volume_surge double, net_institutional double, combined_signal boolean")
    assert rows_of(beside_final(final.limit(0), final)) == [(day, 0, None, None, False, 1.5, 0.1, True)]
