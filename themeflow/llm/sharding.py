"""Shuffle a corpus into shards by a permutation that can be computed for any row.

Rows are numbered in the order of their ids. A Feistel network permutes the
numbers; those it sends beyond the table's size walk on until they are back
within it. The permuted number gives shard and slot, and the inverse gives the
row of any slot, without a table of either.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from themeflow.llm.common import number_rows, table
from themeflow.session import ship_package

SHARDS = 8
ROUNDS = 6
KEY = 42


def mix(value: np.ndarray, turn: int, key: int) -> np.ndarray:
    """A hash of the value for one round."""
    value = value * np.uint64(0x9E3779B97F4A7C15) + np.uint64((key * 1000 + turn + 1) * 0xD1B54A32D192ED03 % (1 << 64))
    value = (value ^ value >> np.uint64(32)) * np.uint64(0xBF58476D1CE4E5B9)
    return value ^ value >> np.uint64(29)


def permute(rows: np.ndarray, n: int, key: int = KEY, back: bool = False) -> np.ndarray:
    """The places of row numbers below ``n`` in the shuffle, or with ``back`` the rows of places."""
    side = np.uint64(max(1, int(np.ceil(np.sqrt(n)))))
    while int(side) ** 2 < n:
        side += np.uint64(1)
    out = np.array(rows, np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] // side, out[walking] % side
        for turn in reversed(range(ROUNDS)) if back else range(ROUNDS):
            if back:
                left, right = (right + side - mix(left, turn, key) % side) % side, left
            else:
                left, right = right, (left + mix(right, turn, key) % side) % side
        out[walking] = left * side + right
        walking = walking[out[walking] >= n]
    return out.astype(np.int64)


def shard_rows(numbered: DataFrame, n: int, shards: int = SHARDS, key: int = KEY) -> DataFrame:
    """Add ``shard`` and ``slot`` to a table with ``row`` numbers below ``n``; shard sizes are at most one apart."""
    place = F.pandas_udf(lambda rows: pd.Series(permute(rows.to_numpy(), n, key)), "long")
    placed = numbered.withColumn("row", place("row"))
    return placed.withColumn("shard", (F.col("row") % shards).cast("int")).withColumn("slot", F.expr(f"row div {shards}")).drop("row")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, with size in bytes (plus one) and checksum of its text.

    Null texts count as empty. Rows are numbered by id, then checksum and
    size, so that only rows alike in all three can swap places between runs.
    """
    ship_package(spark)
    text = F.coalesce("text", F.lit(""))
    slim = table(spark, folder, "documents").select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    numbered = number_rows(slim, ["doc_id", "text_crc32", "size"])
    return shard_rows(numbered, numbered.count()).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
