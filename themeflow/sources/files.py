"""Stored artefacts: cluster map CSV, ticker-name CSV, signal table and model.

All readers declare their schema, so tickers never lose leading zeros.
Writers overwrite earlier output at the same path.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from themeflow.sources import schemas
from themeflow.sources.versions import publish, read_published

# UTF-8 byte-order mark, written in front of the names file's first header cell.
BOM = "\ufeff"


def write_cluster_map(cluster_map: DataFrame, path: str) -> None:
    """CSV with a header whose first cell is empty and whose second is ``cluster``."""
    (
        cluster_map.select(F.col("ticker").alias(""), F.col("cluster").cast("int").alias("cluster"))
        .write.mode("overwrite")
        .option("header", True)
        .option("emptyValue", "")
        .csv(path)
    )


def read_cluster_map(spark: SparkSession, path: str) -> DataFrame:
    """Reload a cluster map with the ticker as text and the cluster as an integer."""
    return spark.read.schema(schemas.CLUSTER_MAP).option("header", True).option("enforceSchema", True).csv(path)


def write_ticker_names(names: DataFrame, path: str) -> None:
    """UTF-8 CSV with header ``ticker,name`` preceded by a byte-order mark."""
    (
        names.select(F.col("ticker").alias(BOM + "ticker"), F.col("name"))
        .write.mode("overwrite")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", "")
        .csv(path)
    )


def read_ticker_names(spark: SparkSession, path: str) -> DataFrame:
    """Reload the names file as text; an absent file is an empty lookup."""
    try:
        df = (
            spark.read.option("header", True)
            .option("encoding", "UTF-8")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .schema(schemas.TICKER_NAMES)
            .option("enforceSchema", True)
            .csv(path)
        )
        df.schema  # resolves the path now, so a missing file is caught here
        return df
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schemas.TICKER_NAMES)
        raise


def names_header(spark: SparkSession, path: str) -> list[str]:
    """Header cells of the names file as a CSV reader sees them."""
    return spark.read.option("header", True).option("encoding", "UTF-8").csv(path).columns


def write_signals(signals: DataFrame, path: str) -> None:
    """Replace the stored signal table; a stopped write leaves the old one."""
    publish(signals, path)


def read_signals(spark: SparkSession, path: str) -> DataFrame:
    """Reload the signal table; the flags are non-null by construction."""
    df = read_published(spark, path, schemas.SIGNALS)
    return df.select(
        *[F.col(c) for c in schemas.SIGNAL_COLUMNS[:6]],
        *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in ("energy_signal", "quality_signal", "combined_signal")],
    )


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(path: str, spark: SparkSession | None = None) -> PipelineModel:
    """Reload a saved model in the active session, or in ``spark``, which then becomes the active one."""
    if spark is not None:
        spark.createDataFrame([], "x int")  # a session that makes a table becomes the active one
    return PipelineModel.load(path)
