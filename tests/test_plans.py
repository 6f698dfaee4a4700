"""Physical plans keep the work in the JVM and distributed."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from themeflow.operators import features, reports, signals
from themeflow.plans import jobs
from themeflow.sources import schemas, vendor


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("simple")
    return out.getvalue()


def signal_plan(spark, data_dir):
    bars, flows = vendor.read_bars(spark, data_dir), vendor.read_flows(spark, data_dir)
    cmap = spark.createDataFrame([("000010", 0)], schemas.CLUSTER_MAP)
    return signals.cluster_signals(vendor.clean_bars(bars), vendor.flow_days(flows), cmap)


@pytest.mark.parametrize(
    "build",
    [
        lambda spark, d: signal_plan(spark, d),
        lambda spark, d: features.training_set(signal_plan(spark, d)),
        lambda spark, d: features.scoring_features(signal_plan(spark, d)),
        lambda spark, d: reports.signal_backtest(signal_plan(spark, d)),
        lambda spark, d: jobs.ticker_daily_measures(spark, d),
        lambda spark, d: reports.ticker_snapshot(vendor.clean_bars(vendor.read_bars(spark, d))),
    ],
)
def test_no_python_udf_and_no_unpartitioned_window_on_fact_tables(spark, sf001, build):
    text = plan_text(build(spark, sf001))
    assert "EvalPython" not in text and "PythonUDF" not in text
    for window in re.findall(r"Window \[.*?\], \[(.*?)\]", text):
        assert window.strip(), "a window without partition keys moves all rows to one task"


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan_text(jobs.ticker_daily_measures(spark, sf001))
    bar_scan = [s for s in re.findall(r"FileScan parquet \[(.*?)\]", text) if "close" in s][0]
    assert "open" not in bar_scan and "change_rate" not in bar_scan


def test_cleaning_is_partially_aggregated_before_the_shuffle(spark, sf001):
    text = plan_text(vendor.clean_bars(vendor.read_bars(spark, sf001)))
    assert "partial_max_by" in text


def test_backtest_aggregates_partially_after_the_theme_window(spark, sf001):
    text = plan_text(reports.signal_backtest(signal_plan(spark, sf001)))
    assert "Expand" in text and "partial_avg" in text
