"""Steps that several corpus jobs share: reading tables, counting words, numbering rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from themeflow.session import materialize, release

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def word_count(text: Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` reads it."""
    return F.transform(F.array(value), use)[0]


def broadcast_if_small(df: DataFrame, rows: int, most: int = 500_000) -> DataFrame:
    """``df``, marked for broadcast if its known number of (narrow) rows allows it; else Spark joins by shuffle."""
    return F.broadcast(df) if rows <= most else df


def number_rows(df: DataFrame, order: list[str], name: str = "row") -> DataFrame:
    """Add each row's place from 0 in the order of the given columns, without one global sort task.

    Rows are range-partitioned and sorted within partitions; a row's number
    is its place there plus the rows of earlier partitions. Only rows equal
    in all ``order`` columns can swap numbers between runs. The result is a
    stored table.
    """
    stored = materialize(df)  # dealing by range reads its input twice
    placed = materialize(
        stored.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id())
    )
    release(stored)
    part, place = F.shiftright("_place", 33), F.col("_place").bitwiseAND((1 << 33) - 1)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the table.
    offsets = (
        placed.groupBy(part.alias("_part"))
        .agg(F.count("*").alias("_rows"))
        .select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    )
    return (
        placed.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_before") + place)
        .drop("_part", "_place", "_before")
    )
