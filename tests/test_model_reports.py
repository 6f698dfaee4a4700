"""Reports of the model and display tables against values worked out by hand."""

from __future__ import annotations

import pytest

from tests.frames import bar, bars_df, sessions
from themeflow.config import DEFAULTS, FEATURES
from themeflow.operators import reports, returns
from themeflow.sources import schemas

QUICK = DEFAULTS.with_(n_trees=3)


def training_rows(spark, labels):
    """One theme's rows whose first feature tells the label."""
    rows = [(0, d, float(y), *[0.0] * 5, y) for d, y in zip(sessions(len(labels)), labels)]
    return spark.createDataFrame(rows, "cluster int, date date, " + ", ".join(f"{f} double" for f in FEATURES) + ", label int")


def test_the_pivot_has_a_column_per_theme_with_data(spark):
    a, b = sessions(2)
    signal = lambda d, cluster, surge: (d, cluster, 1.0, surge, 0.0, 0.0, False, False, False)
    wide = reports.surge_pivot(spark.createDataFrame([signal(a, 2, 1.5), signal(a, 10, 0.5), signal(b, 2, None), signal(b, 10, 2.25), signal(b, 3, None)], schemas.SIGNALS))
    assert wide.columns == ["date", "cluster_2", "cluster_10"]
    assert [tuple(r) for r in wide.orderBy("date").collect()] == [(a, 1.5, 0.5), (b, None, 2.25)]


def test_the_recent_panel_equals_the_end_of_the_whole(spark):
    days = sessions(12)
    rows = [bar("A", d, close=100 + i) for i, d in enumerate(days)] + [bar("B", days[1], close=50), bar("C", days[2], close=None), bar("D", days[10], close=9), bar("D", days[11], close=18)]
    rows += [bar("B", days[9], close=60)]
    bars = bars_df(spark, rows)
    whole = returns.aligned_returns(bars)
    key = lambda r: (r[0], r[1])
    expected = sorted((tuple(r) for r in whole.collect() if r["date"] > days[6]), key=key)
    assert sorted(map(tuple, returns.recent_panel(bars, 5).collect()), key=key) == expected
    assert returns.recent_panel(bars, 60).count() == whole.count()
    assert whole._jdf.queryExecution().optimizedPlan().toString().count("explode(sequence") == 1
