"""Token counts of a corpus from the exact histogram of encoded lengths.

One pass encodes every document and counts documents by length. Sums over
the histogram then answer totals, quantiles and truncated totals for any
context limit, without reading a text again.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from themeflow.llm.common import table
from themeflow.llm.tokens import encoder, tokenizer_definition
from themeflow.session import ship_package


def length_histogram(docs: DataFrame, definition: str) -> DataFrame:
    """``tokens`` and ``documents``: how many texts encode to each length. Null counts as empty."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, seen = encoder(definition), Counter()
        for batch in batches:
            seen.update(len(ids) // 4 for ids in encode(batch.column(0).to_pylist()))
        yield pa.RecordBatch.from_pydict({"tokens": pa.array(list(seen), "int64"), "documents": pa.array(list(seen.values()), "int64")})

    counted = docs.select("text").mapInArrow(count, "tokens long, documents long")
    return counted.groupBy("tokens").agg(F.sum("documents").alias("documents"))


def context_totals(histogram: DataFrame) -> DataFrame:
    """For each length that occurs, taken as a context limit: what fits and what truncation keeps.

    ``documents_longer`` and ``tokens_longer`` count what exceeds the limit,
    ``share_within`` is the share of documents that fit, and ``tokens_kept``
    the total when longer documents are cut at the limit.
    """
    # One row per distinct length, so the windows see no more rows than the longest document has tokens.
    longer, every = Window.orderBy(F.desc("tokens")).rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    total = F.col("tokens") * F.col("documents")
    return (
        histogram.withColumn("documents_longer", F.coalesce(F.sum("documents").over(longer), F.lit(0)))
        .withColumn("tokens_longer", F.coalesce(F.sum(total).over(longer), F.lit(0)))
        .withColumn("share_within", 1 - F.col("documents_longer") / F.sum("documents").over(every))
        .withColumn("tokens_kept", F.sum(total).over(every) - F.col("tokens_longer") + F.col("tokens") * F.col("documents_longer"))
        .orderBy("tokens")
    )


def at_limit(totals: DataFrame, limit: int) -> DataFrame:
    """The answers for any context limit: those of the longest length within it, with longer documents cut at the limit.

    If every document is longer, all are cut, and ``documents``, the number at that longest length, is 0.
    """
    over = F.col("tokens") > limit
    nearest = totals.orderBy(over, F.abs(F.col("tokens") - limit)).limit(1)
    longer = F.col("documents_longer") + F.when(over, F.col("documents")).otherwise(0)
    return nearest.select(
        F.lit(limit).alias("tokens"),
        F.when(over, 0).otherwise(F.col("documents")).alias("documents"),
        longer.alias("documents_longer"),
        (F.col("tokens_longer") + F.when(over, F.col("tokens") * F.col("documents")).otherwise(0)).alias("tokens_longer"),
        F.when(over, 0.0).otherwise(F.col("share_within")).alias("share_within"),
        F.when(over, limit * longer).otherwise(F.col("tokens_kept") + (limit - F.col("tokens")) * longer).alias("tokens_kept"),
    )


def at_share(totals: DataFrame, share: float) -> DataFrame:
    """The smallest length within which at least this share of the documents lies."""
    return totals.filter(F.col("share_within") >= share - 1e-12).orderBy("tokens").limit(1)


def document_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Token totals of all documents for every context limit at which they change course."""
    ship_package(spark)
    return context_totals(length_histogram(table(spark, folder, "documents"), tokenizer_definition()))
