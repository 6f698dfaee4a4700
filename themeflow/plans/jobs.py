"""Whole jobs over a data folder holding ``bars``, ``flows``, ``listings``, ``watchlist``
and ``investor_types`` Parquet tables.

Every job takes ``(spark, data_dir)`` plus keyword parameters and returns a
DataFrame. Jobs that store artefacts write them under ``store`` (by default
a fresh folder under the session's shared checkpoint folder) and return
what they read back, so the result is what a later job would see.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from themeflow.config import DEFAULTS, Settings
from themeflow.operators import backfill, correlation, features, history, known_signals, lead_lag, linkage, listings, measures, model, quality, reports, returns, signals, significance, theme_counts, walk_forward
from themeflow.operators import investor_lead as lead
from themeflow.session import materialize, new_store
from themeflow.sources import files, ingest, vendor, versions


def _store(spark: SparkSession, store: str | None, name: str) -> str:
    return store or new_store(spark, name)


# ---------------------------------------------------------------- scans


def scan_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean price bars: one row per ticker and session, latest delivery kept."""
    return vendor.scan_bars(vendor.read_bars(spark, data_dir))


def scan_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level investor nets per ticker-day from the latest deliveries."""
    return vendor.scan_flows(vendor.read_flows(spark, data_dir))


def extract_bars(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = DEFAULTS.universe_date,
    start: dt.date = DEFAULTS.start_date,
    end: dt.date = DEFAULTS.end_date,
) -> DataFrame:
    """Clean bars of the market-universe tickers inside a date range."""
    universe = ingest.universe_tickers(vendor.read_listings(spark, data_dir), as_of)
    bars = vendor.read_bars(spark, data_dir).where(F.col("trade_date").between(F.lit(start), F.lit(end)))
    return vendor.clean_bars(bars.join(universe, "ticker", "left_semi"))


def extract_flows(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = DEFAULTS.universe_date,
    start: dt.date = DEFAULTS.start_date,
    end: dt.date = DEFAULTS.end_date,
) -> DataFrame:
    """Clean investor rows (net filled in) of the universe tickers inside a date range."""
    universe = ingest.universe_tickers(vendor.read_listings(spark, data_dir), as_of)
    flows = vendor.read_flows(spark, data_dir).where(F.col("trade_date").between(F.lit(start), F.lit(end)))
    return vendor.clean_flows(flows.join(universe, "ticker", "left_semi")).select(
        "ticker", "trade_date", "investor", "buy_value", "sell_value", "net_value"
    )


# ---------------------------------------------------------------- quality


def validate_bars(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Write valid clean bars and quarantined bars (with reasons); return the quarantine."""
    out = _store(spark, store, "validate-bars")
    checked = materialize(quality.check_bars(vendor.clean_bars(vendor.read_bars(spark, data_dir))))
    checked.where(F.size("reasons") == 0).drop("reasons").write.mode("overwrite").parquet(f"{out}/clean_bars")
    checked.where(F.size("reasons") > 0).select("ticker", "trade_date", "reasons").write.mode("overwrite").parquet(
        f"{out}/quarantine_bars"
    )
    return spark.read.parquet(f"{out}/quarantine_bars")


def validate_flows(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Write ticker-days whose flows break a consistency rule; return them."""
    out = _store(spark, store, "validate-flows")
    latest = vendor.latest_by_key(vendor.read_flows(spark, data_dir), vendor.FLOW_KEY)
    bad = quality.flow_reasons(latest).where(F.size("reasons") > 0)
    bad.write.mode("overwrite").parquet(f"{out}/quarantine_flows")
    return spark.read.parquet(f"{out}/quarantine_flows")


def backfill_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date ranges missing inside each ticker's prices and flows, to request again from the vendor."""
    return backfill.backfill_requests(vendor.read_bars(spark, data_dir), vendor.read_flows(spark, data_dir), vendor.read_listings(spark, data_dir))


# ---------------------------------------------------------------- measures and signals


def ticker_daily_measures(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Per clean bar: traded value, surges, return and the day's institutional ratio."""
    bars = vendor.clean_bars(vendor.read_bars(spark, data_dir))
    flows = vendor.flow_days(vendor.read_flows(spark, data_dir))
    return measures.ticker_daily_measures(bars, flows, settings.surge_window)


def investor_lead(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Five-session returns after each investor category's heavy buying, to see whose buying is worth following."""
    bars = measures.bar_measures(vendor.clean_bars(vendor.read_bars(spark, data_dir)), settings.surge_window)
    flows = vendor.clean_flows(vendor.read_flows(spark, data_dir))
    return lead.investor_lead(bars, flows, vendor.read_investor_types(spark, data_dir), settings.lookahead, settings.quality_threshold, settings.label_threshold)


def build_cluster_signals(
    spark: SparkSession,
    bars: DataFrame,
    flows: DataFrame,
    cluster_map: DataFrame,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute theme signals from landed bars and flows, overwrite the stored table, return it.

    Fails when no theme has price rows, and then leaves the stored table as it was.
    """
    return _stored_signals(spark, vendor.clean_bars(bars), flows, cluster_map, _store(spark, store, "signals"), settings)


def _stored_signals(spark: SparkSession, clean_bars: DataFrame, flows: DataFrame, cluster_map: DataFrame, out: str, settings: Settings) -> DataFrame:
    """``build_cluster_signals`` from bars that are already clean."""
    # The per-theme day means are small (themes x sessions); storing them first lets the
    # table-wide investor-data check read them instead of recomputing the ticker measures.
    day_means = materialize(
        signals.cluster_day_means(
            measures.bar_measures(clean_bars, settings.surge_window),
            measures.flow_ratios(vendor.flow_days(flows)),
            cluster_map,
        )
    )
    if day_means.where("bar_rows > 0").isEmpty():
        raise ValueError("no signal data built: no theme has price rows")
    sig = signals.signals_from_day_means(day_means, settings.energy_threshold, settings.quality_threshold)
    files.write_signals(sig, f"{out}/cluster_signals")
    return files.read_signals(spark, f"{out}/cluster_signals")


# ---------------------------------------------------------------- clustering


def aligned_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The return panel on the shared calendar, closes carried forward."""
    return returns.aligned_returns(vendor.clean_bars(vendor.read_bars(spark, data_dir)))


def recent_sessions(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """The latest dates of the return panel feeding the correlation snapshot."""
    return returns.recent_sessions(aligned_returns(spark, data_dir), settings.correlation_window)


def market_residuals(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Returns minus the equal-weight market return over the correlation window."""
    panel = materialize(aligned_returns(spark, data_dir))
    return returns.market_residuals(panel, returns.recent_sessions(panel, settings.correlation_window))


def _closes(bars: DataFrame, *columns: str) -> DataFrame:
    """Closes of the clean bars, stored, with those of their other columns that are named."""
    return materialize(vendor.clean_bars(bars).select("ticker", "trade_date", "close", *columns))


def _vectors(closes: DataFrame, settings: Settings) -> tuple[DataFrame, DataFrame]:
    """Each ticker's residuals over the correlation window, and all tickers, from ``_closes``."""
    panel = returns.recent_panel(closes, settings.correlation_window)
    sessions = materialize(returns.recent_sessions(panel, settings.correlation_window))
    residuals = returns.market_residuals(panel, sessions)
    tickers = materialize(panel.select("ticker").distinct())
    return materialize(correlation.residual_vectors(residuals, sessions, tickers)), tickers


def pairwise_correlation(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Residual correlation and distance for every ticker pair of the panel."""
    vectors, _ = _vectors(_closes(vendor.read_bars(spark, data_dir)), settings)
    return correlation.pairwise_correlation(vectors, settings.correlation_block_size)


def _merge_tree(spark: SparkSession, closes: DataFrame, settings: Settings) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The average-linkage merge tree, the distances it was built from as rows of a matrix, and all tickers."""
    vectors, tickers = _vectors(closes, settings)
    distances = materialize(correlation.distance_matrix(vectors, settings.correlation_block_size), distinct=True)
    return linkage.average_linkage(spark, distances, tickers), distances, tickers


def average_linkage(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """The full average-linkage merge tree over the ticker distances."""
    return _merge_tree(spark, _closes(vendor.read_bars(spark, data_dir)), settings)[0]


def theme_clusters(spark: SparkSession, bars: DataFrame, k: int, settings: Settings = DEFAULTS) -> DataFrame:
    """``(ticker, cluster)`` themes from bars: cut at ``k``, small themes dropped."""
    return _themes(spark, _closes(bars), k, settings)


def _themes(spark: SparkSession, closes: DataFrame, k: int, settings: Settings) -> DataFrame:
    steps, _, tickers = _merge_tree(spark, closes, settings)
    labels = linkage.cut_tree(spark, materialize(steps), tickers, k)
    return linkage.drop_small_clusters(linkage.number_clusters(labels), settings.min_cluster_size)


def build_theme_clusters(
    spark: SparkSession, data_dir: str, k: int = DEFAULTS.n_clusters, store: str | None = None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster tickers into themes, overwrite the stored cluster map and return it reloaded."""
    return _clustered(spark, data_dir, k, _store(spark, store, "clusters"), settings)[0]


def _clustered(spark: SparkSession, data_dir: str, k: int, out: str, settings: Settings, *columns: str) -> tuple[DataFrame, DataFrame]:
    """The cluster map of ``build_theme_clusters`` and the ``_closes`` it was made from, which spare cleaning the bars again."""
    bars = vendor.read_bars(spark, data_dir)
    if bars.isEmpty():
        raise ValueError("no price bars found")
    closes = _closes(bars, *columns)
    files.write_cluster_map(_themes(spark, closes, k, settings), f"{out}/cluster_map")
    return files.read_cluster_map(spark, f"{out}/cluster_map"), closes


def theme_history(spark: SparkSession, data_dir: str, k: int = DEFAULTS.n_clusters, store: str | None = None, settings: Settings = DEFAULTS) -> DataFrame:
    """Themes as of dates throughout history, stored with their dates, so that past days can be read without hindsight."""
    out = _store(spark, store, "theme-history")
    panel = returns.stored_returns(vendor.clean_bars(vendor.read_bars(spark, data_dir)))
    versions.publish(history.theme_history(spark, panel, k, settings), f"{out}/theme_history")
    return versions.read_published(spark, f"{out}/theme_history", "as_of date, ticker string, cluster int")


def theme_stability(spark: SparkSession, data_dir: str, k: int = DEFAULTS.n_clusters, store: str | None = None, settings: Settings = DEFAULTS) -> DataFrame:
    """How many tickers keep their theme from one snapshot to the next, to tell lasting themes from noise."""
    return history.theme_stability(theme_history(spark, data_dir, k, store, settings))


def _traded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closes and volumes of the clean bars, stored: all that backtests read of them."""
    return _closes(vendor.read_bars(spark, data_dir), "volume")


def _period_signals(spark: SparkSession, data_dir: str, bars: DataFrame, k: int, settings: Settings) -> walk_forward.PeriodSignals:
    """Signals of the themes known before each backtest period, from ``_traded`` bars."""
    spans = walk_forward.periods(bars, settings.n_folds)
    if not spans:
        raise ValueError("too few sessions for a backtest")
    themes = materialize(walk_forward.period_themes(spark, returns.stored_returns(bars), spans, k, settings))
    flows = measures.flow_ratios(vendor.flow_days(vendor.read_flows(spark, data_dir)))
    return walk_forward.period_signals(measures.bar_measures(bars, settings.surge_window), flows, themes, spans, k)


def walk_forward_run(spark: SparkSession, data_dir: str, k: int = DEFAULTS.n_clusters, settings: Settings = DEFAULTS) -> DataFrame:
    """Cluster, build signals and train as of five past dates, and set each prediction beside what the theme then gained."""
    return walk_forward.predictions(_period_signals(spark, data_dir, _traded(spark, data_dir), k, settings), settings)


def threshold_tuning(spark: SparkSession, data_dir: str, k: int = DEFAULTS.n_clusters, settings: Settings = DEFAULTS) -> DataFrame:
    """Thresholds of the combined signal chosen on past days and tested on the period that follows."""
    return walk_forward.threshold_tuning(_period_signals(spark, data_dir, _traded(spark, data_dir), k, settings), settings)


def recommendation_backtest(spark: SparkSession, data_dir: str, k: int = DEFAULTS.n_clusters, settings: Settings = DEFAULTS) -> DataFrame:
    """The daily stock recommendations replayed over past periods, each pick's five-session return beside the market's."""
    bars = _traded(spark, data_dir)
    found = _period_signals(spark, data_dir, bars, k, settings)
    return walk_forward.recommendation_backtest(walk_forward.predictions(found, settings), found.themes, bars, settings)


def theme_lead_lag(spark: SparkSession, data_dir: str, k: int = DEFAULTS.n_clusters, store: str | None = None, settings: Settings = DEFAULTS) -> DataFrame:
    """How strongly a surge in one theme's traded value is followed by one in another's, one to five sessions later."""
    cluster_map, bars = _clustered(spark, data_dir, k, _store(spark, store, "clusters"), settings, "volume")
    return lead_lag.theme_lead_lag(measures.bar_measures(bars, settings.surge_window), cluster_map, settings.lookahead)


def recluster_report(
    spark: SparkSession, data_dir: str, k: int = 5, store: str | None = None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebuild the themes with ``k`` clusters and count the members of each kept theme."""
    return linkage.cluster_membership_counts(build_theme_clusters(spark, data_dir, k, store, settings))


def theme_count_scores(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """How cleanly the tickers fall into 2 to 30 themes, to choose the number of themes by."""
    steps, distances, tickers = _merge_tree(spark, _closes(vendor.read_bars(spark, data_dir)), settings)
    return theme_counts.theme_count_scores(spark, distances, tickers, materialize(steps))


def clustered_signals(
    spark: SparkSession, data_dir: str, k: int = DEFAULTS.n_clusters, store: str | None = None, settings: Settings = DEFAULTS
) -> DataFrame:
    """A full run: cluster by correlation, store and reload the map, then build and store signals."""
    out = _store(spark, store, "full-run")
    cluster_map, bars = _clustered(spark, data_dir, k, out, settings, "volume")
    return _stored_signals(spark, bars, vendor.read_flows(spark, data_dir), cluster_map, out, settings)


def point_in_time_signals(
    spark: SparkSession, data_dir: str, k: int = DEFAULTS.n_clusters, store: str | None = None, settings: Settings = DEFAULTS
) -> DataFrame:
    """The signals of a full run beside what had been delivered of them by each evening, to see which could be acted on."""
    out = _store(spark, store, "point-in-time")
    final = clustered_signals(spark, data_dir, k, out, settings)
    cluster_map = files.read_cluster_map(spark, f"{out}/cluster_map")
    known = known_signals.known_signals(vendor.read_bars(spark, data_dir), vendor.read_flows(spark, data_dir), cluster_map, settings)
    return known_signals.beside_final(known, final)


# ---------------------------------------------------------------- model


def train_and_save(spark: SparkSession, rows: DataFrame, store: str, settings: Settings = DEFAULTS) -> PipelineModel:
    """Fit the classifier on training rows and save it under ``store``."""
    fitted = model.train_classifier(rows, settings)
    files.save_model(fitted, f"{store}/model")
    return fitted


def score_from_store(spark: SparkSession, store: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Score themes from the stored signals and model; fails when either is missing."""
    sig = files.read_signals(spark, f"{store}/cluster_signals")
    fitted = files.load_model(f"{store}/model")
    return model.score_clusters(features.scoring_features(sig, settings.feature_window), fitted)


# ---------------------------------------------------------------- universe, ingest and names


def market_universe(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULTS.universe_date) -> DataFrame:
    return ingest.market_universe(vendor.read_listings(spark, data_dir), as_of)


def pending_tickers(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULTS.universe_date) -> DataFrame:
    """Universe tickers absent from the landed prices or flows, per dataset."""
    universe = ingest.universe_tickers(vendor.read_listings(spark, data_dir), as_of)
    stored = {"prices": vendor.read_bars(spark, data_dir), "investor": vendor.read_flows(spark, data_dir)}
    return ingest.pending_tickers(universe, stored)


def ingest_market_data(
    spark: SparkSession, data_dir: str, store: str | None = None, as_of: dt.date = DEFAULTS.universe_date
) -> DataFrame:
    """Store prices and flows of every universe ticker not yet stored; report each ticker and dataset."""
    out = _store(spark, store, "ingest")
    universe = ingest.universe_tickers(vendor.read_listings(spark, data_dir), as_of)
    landed = {"prices": vendor.read_bars(spark, data_dir), "investor": vendor.read_flows(spark, data_dir)}
    return ingest.collect(spark, universe, landed, out)


def curated_collect(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Collect the deduplicated watchlist tickers not yet stored."""
    out = _store(spark, store, "curated")
    universe = ingest.watchlist_tickers(vendor.read_watchlist(spark, data_dir))
    landed = {"prices": vendor.read_bars(spark, data_dir), "investor": vendor.read_flows(spark, data_dir)}
    return ingest.collect(spark, universe, landed, out)


def ticker_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.ticker_catalog(vendor.read_bars(spark, data_dir))


def ticker_name_catalog(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Name every ticker with prices, write the names file, return the names."""
    out = _store(spark, store, "names")
    names = reports.ticker_name_catalog(vendor.read_bars(spark, data_dir), vendor.read_listings(spark, data_dir))
    files.write_ticker_names(names, f"{out}/ticker_names")
    return names


def ticker_names_io(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Write the names file and reload it as text."""
    out = _store(spark, store, "names-io")
    ticker_name_catalog(spark, data_dir, out)
    return files.read_ticker_names(spark, f"{out}/ticker_names")


def listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every company's names and markets with their dates, delisted ones included."""
    return listings.listing_history(vendor.read_listings(spark, data_dir))


def dedupe_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.dedupe_watchlist(vendor.read_watchlist(spark, data_dir))


def resolve_ticker_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.resolve_ticker_names(vendor.read_watchlist(spark, data_dir), vendor.read_listings(spark, data_dir))


def ticker_snapshot(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return reports.ticker_snapshot(vendor.clean_bars(vendor.read_bars(spark, data_dir)), settings.surge_window, settings.min_history)


# ---------------------------------------------------------------- streaming


def streaming_bar_ingest(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Stream the landed bars into the clean price table; returns the table after catching up."""
    from themeflow.streaming import jobs as streams

    out = _store(spark, store, "bar-stream")
    return streams.streaming_bar_ingest(spark, vendor.table_path(data_dir, "bars"), out).select(*vendor.schemas.BAR_COLUMNS)


def streaming_flow_ingest(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Stream the landed flows into the per-ticker-day flow table; returns it after catching up."""
    from themeflow.streaming import jobs as streams

    out = _store(spark, store, "flow-stream")
    return streams.streaming_flow_ingest(spark, vendor.table_path(data_dir, "flows"), out)


def streaming_ticker_measures(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Stream bars and flows into the stored ticker measures; returns them after catching up."""
    from themeflow.streaming import jobs as streams

    out = _store(spark, store, "measure-stream")
    return streams.streaming_ticker_measures(
        spark, vendor.table_path(data_dir, "bars"), vendor.table_path(data_dir, "flows"), out
    )


def late_feed_alerts(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Stream bars and flows and list every ticker whose session was not delivered by the end of its day."""
    from themeflow.streaming import late_feeds

    out = _store(spark, store, "late-feeds")
    return late_feeds.late_feed_alerts(
        spark, vendor.table_path(data_dir, "bars"), vendor.table_path(data_dir, "flows"), vendor.read_listings(spark, data_dir), out
    )


# ---------------------------------------------------------------- a whole run


def rotation_run(
    spark: SparkSession, data_dir: str, k: int = DEFAULTS.n_clusters, store: str | None = None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster, build signals, validate, train and score, storing every artefact on the way.

    Writes the cluster map, the signal table, the label distribution, the
    fold report and the model under ``store``, then returns the themes
    ranked by surge probability. Later scoring or report jobs can start
    from the stored artefacts.
    """
    out = _store(spark, store, "rotation-run")
    signals_table = clustered_signals(spark, data_dir, k, out, settings)
    rows = materialize(features.training_set(signals_table, settings.feature_window, settings.lookahead, settings.label_threshold))
    model.label_distribution(rows).write.mode("overwrite").parquet(f"{out}/label_distribution")
    model.cross_validate(rows, settings).write.mode("overwrite").parquet(f"{out}/fold_report")
    train_and_save(spark, rows, out, settings)
    return score_from_store(spark, out, settings)


def retrain_from_map(spark: SparkSession, data_dir: str, map_path: str, store: str | None = None, settings: Settings = DEFAULTS) -> DataFrame:
    """Rebuild signals from a saved cluster map, retrain and save the model; returns the label distribution."""
    out = _store(spark, store, "retrain")
    cluster_map = files.read_cluster_map(spark, map_path)
    signals_table = build_cluster_signals(
        spark, vendor.read_bars(spark, data_dir), vendor.read_flows(spark, data_dir), cluster_map, out, settings
    )
    rows = materialize(features.training_set(signals_table, settings.feature_window, settings.lookahead, settings.label_threshold))
    summary = materialize(model.label_distribution(rows))
    train_and_save(spark, rows, out, settings)
    return summary


def theme_rotation_flows(
    spark: SparkSession, data_dir: str, k: int = DEFAULTS.n_clusters, store: str | None = None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Weekly traded-value shares of the correlation themes and their week-over-week shifts."""
    cluster_map, bars = _clustered(spark, data_dir, k, _store(spark, store, "clusters"), settings, "volume")
    return reports.theme_value_rotation(bars, cluster_map)


def theme_breadth(
    spark: SparkSession, data_dir: str, k: int = DEFAULTS.n_clusters, store: str | None = None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Daily share of each correlation theme's members whose volume surge passes the energy threshold."""
    cluster_map, bars = _clustered(spark, data_dir, k, _store(spark, store, "clusters"), settings, "volume")
    return reports.theme_breadth(measures.bar_measures(bars, settings.surge_window), cluster_map, settings.energy_threshold)


def _history_signals(spark: SparkSession, data_dir: str, k: int, store: str | None, settings: Settings) -> walk_forward.PeriodSignals:
    """Signals of every theme snapshot, each to be judged from the day after its date to the next snapshot's date."""
    themes = theme_history(spark, data_dir, k, store, settings)
    dates = [row[0] for row in themes.select("as_of").distinct().orderBy("as_of").collect()]  # one per 60 sessions
    day = dt.timedelta(days=1)
    spans = [walk_forward.Period(i, date + day, end) for i, (date, end) in enumerate(zip(dates, [*dates[1:], dt.date.max]), 1)]
    if not spans:
        raise ValueError(f"no date with at least {k} tickers to group into themes")
    place = F.array_position(F.array(*map(F.lit, dates)), F.col("as_of")).cast("int")
    bars = measures.bar_measures(vendor.clean_bars(vendor.read_bars(spark, data_dir)), settings.surge_window)
    flows = measures.flow_ratios(vendor.flow_days(vendor.read_flows(spark, data_dir)))
    return walk_forward.period_signals(bars, flows, themes.select(place.alias("period"), "ticker", "cluster"), spans, k)


def signal_backtest(
    spark: SparkSession, data_dir: str, k: int = DEFAULTS.n_clusters, store: str | None = None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forward theme returns after combined-signal days versus all days, with the themes known on each day.

    One row per snapshot (``as_of``) and theme, and one with nulls for all days together.
    """
    found = _history_signals(spark, data_dir, k, store, settings)
    rows = reports.signal_backtest(found.every, settings.lookahead, settings.label_threshold, found.inside())
    return found.named(rows).select(F.date_sub("span.start", 1).alias("as_of"), *rows.columns)


def signal_significance(spark: SparkSession, data_dir: str, k: int = DEFAULTS.n_clusters, store: str | None = None, settings: Settings = DEFAULTS) -> DataFrame:
    """The extra five-session theme return after each signal's days, with a 95% interval, on the themes known on each day."""
    return significance.signal_significance(materialize(walk_forward.judged_days(_history_signals(spark, data_dir, k, store, settings), settings)))
