"""themeflow: sector-rotation analytics on Spark.

Daily price bars and investor flows go in; theme clusters, daily theme
signals, a surge classifier and display-ready reports come out. Every job
is a Spark DataFrame (or MLlib) plan over long ``(ticker, date)`` tables.
"""

from themeflow.config import Settings, DEFAULTS

__all__ = ["Settings", "DEFAULTS"]
