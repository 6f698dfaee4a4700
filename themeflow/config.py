"""Default parameters of the rotation jobs, kept in one frozen record."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Settings:
    # Collection window and universe snapshot.
    start_date: dt.date = dt.date(2022, 1, 1)
    end_date: dt.date = dt.date(2024, 12, 31)
    universe_date: dt.date = dt.date(2024, 12, 29)
    universe_markets: tuple[str, ...] = ("KOSPI", "KOSDAQ")

    # Clustering.
    correlation_window: int = 60
    n_clusters: int = 15
    min_cluster_size: int = 2
    correlation_block_size: int = 256

    # Signals.
    surge_window: int = 20
    energy_threshold: float = 2.0
    quality_threshold: float = 0.05

    # Features, labels and the model.
    feature_window: int = 5
    lookahead: int = 5
    label_threshold: float = 0.03
    n_folds: int = 5
    n_trees: int = 100
    max_depth: int = 3
    learning_rate: float = 0.1
    seed: int = 42
    date_split_gap: int = 5

    # Reports.
    top_clusters: int = 10
    top_stocks: int = 5
    clusters_for_stocks: int = 2
    min_history: int = 20

    def with_(self, **changes) -> "Settings":
        return replace(self, **changes)


DEFAULTS = Settings()

# The six model inputs, in the order the model sees them.
FEATURES = (
    "volume_surge",
    "trading_value_surge",
    "net_institutional",
    "surge_ma5",
    "tv_surge_ma5",
    "inst_ma5",
)

# The five top-level investor categories of the flow feed.
TOP_LEVEL_INVESTORS = ("institution", "other_corporation", "individual", "foreign", "total")

# The seven institution subtypes; ``institution`` is their sum.
INSTITUTION_SUBTYPES = (
    "financial_investment",
    "insurance",
    "investment_trust",
    "private_equity",
    "bank",
    "other_financial",
    "pension_fund",
)
