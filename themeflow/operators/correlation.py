"""Pairwise residual correlation between all tickers, computed in ticker blocks.

The output has one row per ticker pair and is quadratic by definition. The
work is split like a block matrix product: each ticker's window residuals
are packed into one dense array (one slot per window date, null when
missing), tickers are cut by name into ``B`` blocks of ``block_size``, and
each block pair ``(p, q)`` with ``p <= q`` is one group. Every ticker row is
copied to the ``B`` groups that involve its block, so a task holds at most
two blocks, and the pairs of a group are computed with NumPy in
``applyInPandas``. No date-level self-join and no cartesian product of the
ticker table is built.

Per pair, only dates where both tickers have a residual count. The
correlation is the two-pass Pearson formula over those dates; it is 0 when
fewer than two dates are shared or when either side is constant on them
(checked exactly with min and max, not with a near-zero variance).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.group import GroupedData

from themeflow.config import DEFAULTS
from themeflow.session import ship_package, spread

PAIR_SCHEMA = T.StructType(
    [
        T.StructField("ticker_a", T.StringType()),
        T.StructField("ticker_b", T.StringType()),
        T.StructField("n_common", T.LongType()),
        T.StructField("correlation", T.DoubleType()),
        T.StructField("distance", T.DoubleType()),
    ]
)

#: Products that are added up at a time, few enough for a processor's cache.
STRIP = 1 << 14

ROW_SCHEMA = "tree string, place int, first int, near int, gap double, far double, cells binary"


def residual_vectors(residuals: DataFrame, sessions: DataFrame, tickers: DataFrame) -> DataFrame:
    """``(ticker, vec)``: residuals ordered oldest to newest, null where missing.

    Every ticker in ``tickers`` gets a vector, all-null when it has no
    residual in the window. A ticker contributes at most one value per
    window date, so each group is bounded by the window length.
    """
    n = sessions.count()
    per_ticker = (
        residuals.join(F.broadcast(sessions), "date")
        .groupBy("ticker")
        .agg(F.map_from_entries(F.collect_list(F.struct("age", "residual"))).alias("by_age"))
    )
    slots = F.sequence(F.lit(n), F.lit(1), F.lit(-1)) if n > 0 else F.array().cast("array<int>")
    return (
        tickers.select("ticker")
        .distinct()
        .join(per_ticker, "ticker", "left")
        .select("ticker", F.transform(slots, lambda a: F.col("by_age")[a]).alias("vec"))
    )


def _by_slots(x: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """The filled slots that rows have in common, each with those rows; tickers listed on the same day share theirs."""
    filled = ~np.isnan(x)
    if filled.all():
        return [(np.ones(x.shape[1], dtype=bool), np.arange(len(x)))]
    slots, which = np.unique(filled, axis=0, return_inverse=True)
    return [(s, np.flatnonzero(which.ravel() == i)) for i, s in enumerate(slots)]


def _centred(x: np.ndarray, both: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Deviations from each row's mean over the slots ``both``, 0 elsewhere, and their sums of squares, NaN for constant rows."""
    inside = x[:, both]
    d = np.where(both, x - (np.where(both, x, 0.0).sum(axis=1) / both.sum())[:, None], 0.0)
    return d, np.where(inside.min(axis=1) == inside.max(axis=1), np.nan, (d * d).sum(axis=1))


def _dot_rows(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The dot product of every row of ``a`` with every row of ``b``.

    Slots are added in the order in which NumPy sums a short row, whatever block
    the rows are in, so identical tickers are at distance 0 and equally far from others.
    """
    a, b = np.ascontiguousarray(a.T)[:, :, None], np.ascontiguousarray(b.T)
    found, whole = np.empty((a.shape[1], b.shape[1])), len(a) // 8 * 8
    height = max(1, STRIP // max(1, b.shape[1]))
    for top in range(0, len(found), height):
        strip = a[:, top : top + height]
        product = np.empty((strip.shape[1], b.shape[1]))
        lanes = [np.zeros_like(product) for _ in range(8)]
        for lane, total in enumerate(lanes):
            for slot in range(lane, whole, 8):
                total += np.multiply(strip[slot], b[slot], out=product)
        while len(lanes) > 1:
            lanes = [x + y for x, y in zip(lanes[::2], lanes[1::2])]
        for slot in range(whole, len(a)):
            lanes[0] += np.multiply(strip[slot], b[slot], out=product)
        found[top : top + height] = lanes[0]
    return found


def correlate(xa: np.ndarray, xb: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shared slots and correlation of every row of ``xa`` with every row of ``xb``."""
    n, corr = np.zeros((len(xa), len(xb)), dtype=np.int64), np.zeros((len(xa), len(xb)))
    slots_b = _by_slots(xb)
    for in_a, rows_a in _by_slots(xa):
        for in_b, rows_b in slots_b:
            both = in_a & in_b
            n[np.ix_(rows_a, rows_b)] = both.sum()
            if both.sum() < 2:
                continue
            (da, sa), (db, sb) = _centred(xa[rows_a], both), _centred(xb[rows_b], both)
            with np.errstate(invalid="ignore", divide="ignore"):
                corr[np.ix_(rows_a, rows_b)] = _dot_rows(da, db) / np.sqrt(sa[:, None] * sb)
    return n, np.where(np.isfinite(corr), corr, 0.0)


def _distance(corr: np.ndarray) -> np.ndarray:
    return np.maximum(1.0 - corr, 0.0)


def _stack(vecs: pd.Series) -> np.ndarray:
    rows = [np.asarray(vec, dtype=float) if vec is not None else None for vec in vecs]
    width = max((len(r) for r in rows if r is not None), default=0)
    return np.vstack([r if r is not None else np.full(width, np.nan) for r in rows]) if rows else np.zeros((0, width))


def _blocks(key: tuple, pdf: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    """The two blocks of a group by ticker; one block twice if it is paired with itself."""
    pdf = pdf.sort_values("place")
    return pdf[pdf["block"] == key[0]], pdf[pdf["block"] == key[1]]


def _block_pairs(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
    left, right = _blocks(key, pdf)
    n, corr = correlate(_stack(left["vec"]), _stack(right["vec"]))
    i, j = np.triu_indices(len(left), 1) if key[0] == key[1] else (x.ravel() for x in np.indices(n.shape))
    a, b = left["ticker"].to_numpy(dtype=object)[i], right["ticker"].to_numpy(dtype=object)[j]
    return pd.DataFrame({"ticker_a": a, "ticker_b": b, "n_common": n[i, j], "correlation": corr[i, j], "distance": _distance(corr[i, j])})


def packed_rows(tree: str, places: np.ndarray, others: np.ndarray, distances: np.ndarray) -> pd.DataFrame:
    """Rows of a distance matrix as bytes, each with its nearest other ticker, the distance to it and the largest one."""
    apart = np.where(places[:, None] == others, np.inf, distances)
    at = apart.argmin(axis=1)
    return pd.DataFrame({
        "tree": tree, "place": places, "first": others[0], "near": others[at], "gap": apart.min(axis=1), "far": distances.max(axis=1),
        "cells": [row.tobytes() for row in distances],
    })


def unpacked(cells: str) -> Column:
    """The distances of a packed row as an array."""
    return F.pandas_udf(lambda rows: rows.map(np.frombuffer), "array<double>")(cells)


def _block_rows(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
    left, right = _blocks(key, pdf)
    distance = _distance(correlate(_stack(left["vec"]), _stack(right["vec"]))[1])
    sides = [(left, right, distance)] if key[0] == key[1] else [(left, right, distance), (right, left, distance.T)]
    return pd.concat([packed_rows(key[2], mine["place"].to_numpy(), other["place"].to_numpy(), d) for mine, other, d in sides], ignore_index=True)


def placed(tickers: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """The given rows, one per ticker, with ``tree`` (the columns ``within`` as text) and ``place``, numbered there from 0 by ticker."""
    tree = F.concat_ws(" ", *[F.col(c).cast("string") for c in within])
    by_name = Window.partitionBy("tree").orderBy("ticker")
    return tickers.withColumn("tree", tree).withColumn("place", F.row_number().over(by_name) - 1)


def _block_pair_groups(vectors: DataFrame, block_size: int, within: tuple[str, ...]) -> GroupedData:
    """The tickers of every pair of blocks; only tickers equal in the columns ``within`` meet."""
    ship_package(vectors.sparkSession)
    blocked = placed(vectors, within).select("tree", "ticker", "place", "vec", F.floor(F.col("place") / block_size).cast("int").alias("block"))
    counted = blocked.withColumn("last", F.max("block").over(Window.partitionBy("tree")))
    copies = counted.withColumn("other", F.explode(F.sequence(F.lit(0), "last"))).select(
        "tree", "ticker", "place", "vec", "block", F.least("block", "other").alias("lo"), F.greatest("block", "other").alias("hi")
    )
    blocks = blocked.groupBy("tree").agg((F.max("block") + 1).alias("n"))
    pairs = blocks.agg(F.sum(F.col("n") * (F.col("n") + 1) / 2)).first()[0] or 0
    return spread(copies, int(pairs), "lo", "hi", "tree").groupBy("lo", "hi", "tree")


def distance_matrix(vectors: DataFrame, block_size: int = DEFAULTS.correlation_block_size, within: tuple[str, ...] = ()) -> DataFrame:
    """The distances of ``pairwise_correlation`` as packed rows: ``(tree, place, first, near, gap, far, cells)``.

    ``cells`` are the distances of the ticker at ``place`` (see ``placed``) to the
    tickers of one block, which begins at ``first``; see ``packed_rows`` for the rest.
    """
    return _block_pair_groups(vectors, block_size, within).applyInPandas(_block_rows, schema=ROW_SCHEMA)


def pairwise_correlation(
    vectors: DataFrame, block_size: int = DEFAULTS.correlation_block_size, within: tuple[str, ...] = (), as_rows: bool = False
) -> DataFrame:
    """``(ticker_a, ticker_b, n_common, correlation, distance)`` for every pair ``ticker_a < ticker_b``.

    Only tickers equal in the columns ``within`` are paired. With ``as_rows``
    the same distances come as ``(tree, place, first, distances)``, the rows of ``distance_matrix`` as arrays.
    """
    if as_rows:
        return distance_matrix(vectors, block_size, within).select("tree", "place", "first", unpacked("cells").alias("distances"))
    return _block_pair_groups(vectors, block_size, within).applyInPandas(_block_pairs, schema=PAIR_SCHEMA)
