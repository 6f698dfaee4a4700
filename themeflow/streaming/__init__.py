"""Incremental and streaming upkeep of the clean tables, ticker measures, signals and alerts."""
