"""Whole jobs: read the landed tables under a data folder, run the operators, store the results."""
