"""Pack documents into training sequences as a cutting-stock problem.

Documents are cut at the sequence length; what remains is rounded up to a
multiple of a small unit, which leaves a bounded histogram of lengths. A
linear program over patterns, ways to fill a sequence, is solved on it by
column generation: a knapsack dynamic program prices new patterns. The
patterns are rounded to whole sequences and assigned to the pieces by rank.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from themeflow.llm.common import number_rows, table
from themeflow.llm.tokens import encoder, tokenizer_definition
from themeflow.session import ship_package

SEQUENCE = 4096
#: Closes every document.
END_ID = 2
#: Lengths are rounded up to a multiple of this for the choice of patterns.
UNIT = 8
#: The linear program stops so near to its bound, or after so many patterns.
GAP, MOST_PATTERNS = 0.002, 4000


def best_pattern(values: np.ndarray, sizes: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The most valuable way to fill a sequence, any size as often as it fits."""
    worth, last = np.zeros(room + 1), np.full(room + 1, -1)
    for space in range(1, room + 1):
        fitting = np.searchsorted(sizes, space, "right")
        worth[space], last[space] = worth[space - 1], -1
        if fitting:
            with_item = worth[space - sizes[:fitting]] + values[:fitting]
            item = int(with_item.argmax())
            if with_item[item] > worth[space] + 1e-12:
                worth[space], last[space] = with_item[item], item
    pattern, space = np.zeros(len(sizes), np.int64), room
    while space > 0:
        if last[space] < 0:
            space -= 1
        else:
            pattern[last[space]] += 1
            space -= sizes[last[space]]
    return float(worth[room]), pattern


def fractional_patterns(sizes: np.ndarray, demand: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns, as columns, and how often each is used in an almost optimal linear program."""
    patterns = np.diag(room // sizes).astype(float)
    inverse, used = np.diag(1 / np.diag(patterns)), demand / np.diag(patterns)
    for _ in range(MOST_PATTERNS):
        values = inverse.sum(0)
        worth, pattern = best_pattern(values, sizes, room)
        if worth <= 1 + GAP or used.sum() <= values @ demand / worth * (1 + GAP):
            break
        items = np.flatnonzero(pattern)
        change = inverse[:, items] @ pattern[items]
        steps = np.full(len(used), np.inf)
        np.divide(used, change, out=steps, where=change > 1e-9)
        out = int(steps.argmin())
        used -= steps[out] * change
        used[out] = steps[out]
        np.maximum(used, 0, out=used)
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
        patterns[:, out] = pattern
    return patterns.astype(np.int64), used


def whole_patterns(sizes: np.ndarray, demand: np.ndarray, room: int) -> list[tuple[np.ndarray, int]]:
    """Patterns and the number of sequences of each, which together take exactly the demand."""
    patterns, used = fractional_patterns(sizes, demand, room)
    left, chosen = demand.copy(), []

    def take(pattern: np.ndarray, times: int) -> None:
        fits = int((left[pattern > 0] // pattern[pattern > 0]).min())
        if times := min(times, fits):
            left[:] -= times * pattern
            chosen.append((pattern, times))

    for column in np.argsort(-used):
        take(patterns[:, column], int(used[column] + 1e-6))
    for column in np.argsort(-(used % 1)):
        if used[column] % 1 > 0.3:
            take(patterns[:, column], 1)
    while left.any():  # the rest, largest first
        pattern, space = np.zeros_like(left), room
        for size in np.flatnonzero(left)[::-1]:
            pattern[size] = min(left[size], space // sizes[size])
            space -= pattern[size] * sizes[size]
        take(pattern, int(left.max()))
    return chosen


def assignment(sizes: np.ndarray, demand: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of pieces, numbered by size: first number of each run, its first sequence, and pieces per sequence."""
    next_row = np.concatenate([[0], np.cumsum(demand)[:-1]])
    runs, sequence = [], 0
    for pattern, times in whole_patterns(sizes, demand, room):
        for size in np.flatnonzero(pattern):
            runs.append((next_row[size], sequence, pattern[size]))
            next_row[size] += pattern[size] * times
        sequence += times
    return tuple(np.array(sorted(runs), np.int64).reshape(-1, 3).T)


def cut_documents(docs: DataFrame, definition: str) -> DataFrame:
    """The pieces of every document's ids, with a checksum of each."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(definition), END_ID.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc, ids in zip(batch["doc_id"].to_pylist(), encode(batch["text"].to_pylist())):
                ids += end
                pieces = ((at, ids[4 * at : 4 * (at + SEQUENCE)]) for at in range(0, len(ids) // 4, SEQUENCE))
                rows += [(doc, at, len(piece) // 4, crc32(piece), len(ids) // 4) for at, piece in pieces]
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, "int64") for c in columns], ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def pack(pieces: DataFrame) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most a sequence's length."""
    units = F.ceil(F.col("length") / UNIT).cast("int")
    numbered = number_rows(pieces.withColumn("units", units), ["units", "length", "doc_id", "start", "ids_crc32"], "piece")
    # At most one row per multiple of the unit.
    histogram = sorted((r["units"], r["count"]) for r in numbered.groupBy("units").count().collect())
    sizes, demand = np.array(histogram, np.int64).reshape(-1, 2).T
    first, sequence, per_sequence = assignment(sizes, demand, SEQUENCE // UNIT) if len(sizes) else (np.zeros(0, np.int64),) * 3

    def place(numbers: pd.Series) -> pd.Series:
        run = np.searchsorted(first, numbers.to_numpy(), "right") - 1
        return pd.Series(sequence[run] + (numbers.to_numpy() - first[run]) // per_sequence[run])

    before = Window.partitionBy("sequence_id").orderBy(F.desc("piece")).rowsBetween(Window.unboundedPreceding, -1)
    placed = numbered.withColumn("sequence_id", F.pandas_udf(place, "long")("piece"))
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0))).drop("units", "piece")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of all documents with its sequence and offset."""
    return pack_stage(spark, table(spark, folder, "documents"), folder)


def pack_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of the given documents in sequences of at most 4096 tokens.

    Null texts count as empty; as every document is closed by an end token,
    each has at least one piece. Repeated rows are packed as often as they come.
    """
    ship_package(spark)
    return pack(cut_documents(docs, tokenizer_definition()))
