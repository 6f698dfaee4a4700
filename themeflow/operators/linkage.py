"""Average-linkage agglomerative clustering on the pair-distance table.

Spark has no agglomerative clustering, so the merge tree is built in
distributed rounds of mutual nearest neighbours. Average linkage is
reducible: once two clusters are each other's nearest neighbour, no later
merge can bring a third cluster closer to either, so every mutual pair can
merge at once and the tree equals the one-merge-at-a-time
result (see Sumengen et al., "Scaling Hierarchical Agglomerative Clustering
to Billion-sized Datasets", 2021).

The distances form a matrix with a row per cluster: the exact sums of its
members' distances to those of every cluster. A cluster is known by the
``place`` of its smallest ticker, counted by name, so pairs are totally ordered
by ``(mean distance, smaller place, larger place)``, which is the tie rule of
the sequential algorithm. Each round:

1. a table with one row per cluster says who merged and who is now nearest to whom.
   By it, rows are dealt to groups of at most about ``CELLS`` numbers: clusters that
   lead to the same mutual pair, from nearest to nearest, share a group;
2. a group first adds up the columns of merged clusters, then merges its own as long
   as two of them are mutual nearest neighbours among all clusters, those of other
   groups taken as they were when the round began.

Rounds are stored in the shared checkpoint folder, which cuts the lineage. Several
trees can grow in the same rounds; their tickers never meet.

The sequential merge order is recovered without replaying it: a merge's
effective key is the largest ordering key in its subtree, and sorting by
that key (then by round and place in it) puts every merge where the sequential algorithm would
make it.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from themeflow.operators.correlation import ROW_SCHEMA, packed_rows, placed
from themeflow.session import checkpoint_root, materialize, release, ship_package, shuffle_partitions, spread

SUM_TYPE = "decimal(38,18)"

#: Numbers of the distance matrix that one group holds.
CELLS = 1 << 20
#: Distances are whole numbers of at most 61 bits, so that sums never depend on their order; sums are held as ``high * 2**HALF + low``.
BITS, HALF = 61, 31
#: How they are stored, ``low`` being under ``2**HALF`` there.
STORED = {"high": np.int64, "low": np.uint32}
FAR = np.iinfo(np.int64).max

KEY = "struct<h: bigint, l: int, r: int>"
STATE = f"tree string, place int, into int, size bigint, near int, gap bigint, height bigint, seq bigint, ekey {KEY}, high binary, low binary"
MERGES = f"tree string, round int, seq bigint, into int, place int, height bigint, size bigint, ekey {KEY}"
PLAN = "tree string, place int, bin int, target array<int>, places array<int>, sizes array<bigint>"


def _means(high: np.ndarray, low: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    whole, rest = np.divmod(high, pairs)
    return (whole << HALF) + ((rest << HALF) + low) // pairs


def merge_mutual(rows: np.ndarray, sizes: np.ndarray, high: np.ndarray, low: np.ndarray) -> tuple[list[tuple[int, int, int]], np.ndarray, np.ndarray]:
    """Merge mutual nearest neighbours among some clusters until none are left.

    ``rows`` are their columns in the matrices, ``sizes`` the members of every
    column; sums and sizes are updated in place. Returns the merges as (row kept, row
    absorbed, distance), and each row's nearest column with its distance.

    A row's last known distance bounds all later ones from below, so it is
    looked up again only once it is the smallest of all.
    """
    every = np.arange(len(rows))
    row_of = np.full(len(sizes), -1)
    row_of[rows] = every
    gone = np.zeros(len(sizes), dtype=bool)
    mean = _means(high, low, sizes[rows][:, None] * sizes)
    mean[every, rows] = FAR
    near = mean.argmin(axis=1)
    gap = mean[every, near]
    open_gap, stale, merges = gap.copy(), np.zeros(len(rows), dtype=bool), []

    def look(x: int) -> None:
        near[x] = mean[x].argmin()
        gap[x] = open_gap[x] = mean[x, near[x]]
        stale[x] = False

    while open_gap[x := open_gap.argmin()] < FAR:
        if stale[x]:
            look(x)
            continue
        y = row_of[near[x]]
        if y >= 0 and stale[y]:
            look(y)
        if y < 0 or near[y] != rows[x]:
            open_gap[x] = FAR  # waits for a cluster of another group
            continue
        a, b = min(x, y), max(x, y)
        merges.append((int(a), int(b), int(gap[x])))
        into, absorbed = rows[a], rows[b]
        for sums in (high, low):
            sums[a] += sums[b]
            sums[:, into] += sums[:, absorbed]
            sums[:, absorbed] = 0
        sizes[into] += sizes[absorbed]
        gone[absorbed] = True
        mean[a] = np.where(gone, FAR, _means(high[a], low[a], sizes[into] * sizes))
        mean[:, into] = _means(high[:, into], low[:, into], sizes[rows] * sizes[into])
        mean[:, absorbed] = FAR
        mean[a, into] = FAR
        stale |= (near == into) | (near == absorbed)
        open_gap[b] = FAR
        look(a)
    return merges, near, gap


def _first_rows(pdf: pd.DataFrame, bits: int) -> pd.DataFrame:
    """Whole rows from the distances to each block, as the first round takes them."""
    out = []
    for place, parts in pdf.sort_values(["place", "first"]).groupby("place"):
        exact = np.rint(np.ldexp(np.frombuffer(b"".join(parts["cells"])), bits)).astype(np.int64)
        out.append((place, 1, None, (exact >> HALF).tobytes(), (exact & ((1 << HALF) - 1)).astype(STORED["low"]).tobytes()))
    return pd.DataFrame(out, columns=["place", "size", "ekey", "high", "low"])


def _sums(cells: pd.Series, target: np.ndarray, n: int) -> np.ndarray:
    """A matrix from stored rows, the columns of merged clusters added up."""
    rows = np.stack([np.frombuffer(c, dtype=STORED[cells.name]) for c in cells]).astype(np.int64, copy=False)
    if len(target) == n:
        return rows
    order = np.argsort(target, kind="stable")
    return np.add.reduceat(rows[:, order], np.searchsorted(target[order], np.arange(n)), axis=1)


def _round(tree: str, clusters: pd.DataFrame, target: np.ndarray, places: np.ndarray, sizes: np.ndarray) -> pd.DataFrame:
    """The clusters of one group after their merges; absorbed ones name the cluster that took them."""
    clusters = clusters.sort_values("place", ignore_index=True)
    rows, sizes = np.searchsorted(places, clusters["place"]), sizes.copy()
    high, low = (_sums(clusters[c], target, len(places)) for c in ("high", "low"))
    merges, near, gap = merge_mutual(rows, sizes, high, low)
    keys = [None if k is None else (k["h"], k["l"], k["r"]) for k in clusters["ekey"]]
    at = clusters["place"].to_numpy()
    into, height, seq, size = at.copy(), [None] * len(at), [None] * len(at), sizes[rows]
    members = clusters["size"].to_numpy(dtype=np.int64).copy()
    for i, (a, b, h) in enumerate(merges):
        members[a] += members[b]
        keys[a] = keys[b] = max(k for k in ((h, int(at[a]), int(at[b])), keys[a], keys[b]) if k)
        into[b], height[b], seq[b], size[b] = at[a], h, i, members[a]
    left = into == at
    high += low >> HALF
    low = (low & ((1 << HALF) - 1)).astype(STORED["low"])
    return pd.DataFrame({
        "tree": tree, "place": at, "into": into, "size": size, "near": places[near], "gap": gap,
        "height": pd.array(height, dtype="Int64"), "seq": pd.array(seq, dtype="Int64"),
        "ekey": [k and {"h": k[0], "l": k[1], "r": k[2]} for k in keys],
        "high": [r.tobytes() if ok else None for r, ok in zip(high, left)], "low": [r.tobytes() if ok else None for r, ok in zip(low, left)],
    })


def _next_round(key: tuple, pdf: pd.DataFrame, bits: int | None = None) -> pd.DataFrame:
    """A round from stored sums, or, with ``bits``, the first one from distances."""
    plan = pdf[pdf["target"].notna()].iloc[0]
    rows = pdf[pdf["target"].isna()]
    return _round(key[0], rows if bits is None else _first_rows(rows, bits), *(np.asarray(plan[c], dtype=np.int64) for c in ("target", "places", "sizes")))


def _plan(pdf: pd.DataFrame, tree: str, cells: int) -> pd.DataFrame:
    """Where the columns of one tree go, and the group of every cluster left: one row per group, then one per cluster."""
    pdf = pdf.sort_values("place")
    place = pdf["place"].to_numpy()
    root = np.searchsorted(place, pdf["into"])
    while (root[root] != root).any():
        root = root[root]
    left = np.flatnonzero(root == np.arange(len(root)))
    n = len(left)
    if n < 2:
        return pd.DataFrame(columns=[c.split()[0] for c in PLAN.split(", ")], dtype=object)
    target = np.searchsorted(left, root)
    near = target[np.searchsorted(place, pdf["near"].to_numpy()[left])]
    end = near[near]
    for _ in range(n.bit_length()):
        end = end[end]
    pair = np.minimum(end, near[end])
    width = max(2, cells // n)
    # The mutual pair comes first, so that it stays together where a group must be split.
    order = np.lexsort((pdf["gap"].to_numpy()[left], near[near] != np.arange(n), pair))
    begins = np.searchsorted(pair[order], pair[order])
    split = np.stack([begins // width, (np.arange(n) - begins) // width], axis=1)
    groups, group = np.unique(split, axis=0, return_inverse=True)
    columns = {"target": target.astype(np.int32), "places": place[left], "sizes": pdf["size"].to_numpy()[left]}
    shared = pd.DataFrame({"tree": tree, "place": None, "bin": range(len(groups)), **{c: [v] * len(groups) for c, v in columns.items()}})
    dealt = pd.DataFrame({"tree": tree, "place": place[left][order], "bin": group.ravel(), **dict.fromkeys(columns)})
    return pd.concat([shared.astype(object), dealt.astype(object)], ignore_index=True)


def distance_rows(distances: DataFrame, tickers: DataFrame) -> DataFrame:
    """Pairs ``(ticker_a, ticker_b, distance)`` as the packed rows of ``distance_matrix``, a whole one per ticker."""
    known = placed(tickers.select("ticker").distinct())
    a, b = (known.select(F.col("ticker").alias(f"ticker_{x}"), F.col("place").alias(x)) for x in "ab")
    pairs = distances.select("ticker_a", "ticker_b", "distance").join(a, "ticker_a").join(b, "ticker_b")
    ends = pairs.select(F.explode(F.array(F.struct(F.col("a").alias("place"), F.col("b").alias("other")), F.struct(F.col("b").alias("place"), F.col("a").alias("other")))).alias("end"), "distance")
    itself = known.select("place", F.col("place").alias("other"), F.lit(0.0).alias("distance"))

    def row(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("other")
        return packed_rows("", np.array(key), pdf["other"].to_numpy(), pdf["distance"].to_numpy()[None, :])

    return ends.select("end.place", "end.other", "distance").union(itself).groupBy("place").applyInPandas(row, ROW_SCHEMA)


def merge_rounds(spark: SparkSession, distances: DataFrame, tickers: DataFrame, within: tuple[str, ...] = (), cells: int = CELLS) -> DataFrame:
    """All merges of the tree: ``(round, seq, left_min, right_min, height, size, ekey)``.

    ``distances`` are pairs, or the stored rows of ``distance_matrix``;
    of these, tickers that differ in the columns ``within`` form trees of their own.
    """
    checkpoint_root(spark)
    ship_package(spark)
    names = materialize(placed(tickers.select(*within, "ticker").distinct(), within).select("tree", "place", "ticker"))
    made = [] if "cells" in distances.columns else [materialize(distance_rows(distances, tickers))]
    distances = made[0] if made else distances
    most = distances.agg(F.max("far")).first()[0] or 1.0
    if not math.isfinite(most):
        raise RuntimeError("distances must be finite numbers")
    bits = BITS - math.frexp(most)[1]
    nearest = distances.groupBy("tree", "place").agg(F.min(F.struct("gap", "near")).alias("to"))
    clusters = nearest.select("tree", "place", F.col("place").alias("into"), F.lit(1).alias("size"), "to.near", "to.gap")
    state, rounds, idle = distances.select("tree", "place", "first", "cells"), [], 0
    while True:
        left = {"clusters": F.count("place"), "groups": F.count("target")}
        plan = materialize(clusters.groupBy("tree").applyInPandas(lambda key, pdf: _plan(pdf, key[0], cells), PLAN), observe=left)
        made.append(plan)
        if not left["clusters"]:
            break
        if idle > 2:
            raise RuntimeError("no mutual nearest neighbours found; distances must be comparable numbers")
        columns = plan.where("place IS NULL").drop("place")
        dealt = state.join(F.broadcast(plan.where("place IS NOT NULL").select("tree", "place", "bin")), ["tree", "place"]).unionByName(columns, allowMissingColumns=True)
        merge = functools.partial(_next_round, bits=None if rounds else bits)
        seen = {"merges": F.count_if(F.col("into") != F.col("place"))}
        done = materialize(spread(dealt, left["groups"], "tree", "bin").groupBy("tree", "bin").applyInPandas(lambda key, pdf: merge(key, pdf), STATE), observe=seen, distinct=True)
        rounds.append(done)
        idle = 0 if seen["merges"] else idle + 1
        clusters = done.select("tree", "place", "into", "size", "near", "gap")
        state = done.where("into = place").select("tree", "place", "size", "ekey", "high", "low")
    merged = [m.where("into <> place").select("tree", F.lit(r).alias("round"), "seq", "into", "place", "height", "size", "ekey") for r, m in enumerate(rounds, 1)]
    every = functools.reduce(DataFrame.union, merged, spark.createDataFrame([], MERGES))
    kept, absorbed = (names.select("tree", F.col("place").alias(c), F.col("ticker").alias(f"{side}_min")) for c, side in (("into", "left"), ("place", "right")))
    merges = materialize(
        every.join(kept, ["tree", "into"]).join(absorbed, ["tree", "place"])
        .select("round", "seq", "left_min", "right_min", (F.col("height") / F.lit(2.0**bits)).alias("height"), "size", "ekey")
    )
    release(names, *made, *rounds)
    return merges


def order_merges(merges: DataFrame) -> DataFrame:
    """Number the merges in sequential order: ``(step, left_min, right_min, height, size)``.

    The tree has one merge fewer than tickers, a table bounded by the
    universe size, so a single ordered window over it is acceptable.
    """
    order = Window.orderBy("ekey", "round", "seq")
    return merges.select(
        F.row_number().over(order).cast("int").alias("step"),
        "left_min",
        "right_min",
        "height",
        F.col("size").cast("long").alias("size"),
    )


def average_linkage(spark: SparkSession, distances: DataFrame, tickers: DataFrame, cells: int = CELLS) -> DataFrame:
    """The full merge tree in merge order, one row per merge (N - 1 rows)."""
    return order_merges(merge_rounds(spark, distances, tickers, cells=cells))


def cut_tree(spark: SparkSession, steps: DataFrame, tickers: DataFrame, k: int) -> DataFrame:
    """``(ticker, root)`` after applying the first ``N - k`` merges; ``root`` is the smallest member."""
    checkpoint_root(spark)
    n = tickers.select("ticker").distinct().count()
    if n < k:
        raise ValueError(f"cannot cut {n} tickers into {k} clusters")
    return apply_merges(spark, steps.where(F.col("step") <= n - k), tickers, n)


def apply_merges(spark: SparkSession, merges: DataFrame, tickers: DataFrame, n: int) -> DataFrame:
    """``(ticker, root)`` for the ``n`` given tickers after the given merges; ``root`` is the smallest member."""
    applied = merges.select(F.col("right_min").alias("ticker"), F.col("left_min").alias("up"))
    with shuffle_partitions(spark, n):
        labels = materialize(
            tickers.select("ticker").distinct().join(applied, "ticker", "left").select(
                "ticker", F.coalesce("up", "ticker").alias("root")
            )
        )
        while True:
            hop = labels.select(F.col("ticker").alias("root"), F.col("root").alias("next"))
            moved = {"moved": F.count_if(F.col("root") != F.col("before"))}
            jumped = labels.join(hop, "root", "left").select(
                "ticker", F.coalesce("next", "root").alias("root"), F.col("root").alias("before")
            )
            labels = materialize(jumped, observe=moved).drop("before")
            if moved["moved"] == 0:
                return labels


def number_clusters(labels: DataFrame) -> DataFrame:
    """``(ticker, cluster)`` with clusters numbered from 0 by their smallest ticker.

    The set of roots has one row per cluster, bounded by ``k``.
    """
    roots = labels.select("root").distinct()
    numbered = roots.select("root", (F.row_number().over(Window.orderBy("root")) - 1).cast("int").alias("cluster"))
    return labels.join(F.broadcast(numbered), "root").select("ticker", "cluster")


def drop_small_clusters(cluster_map: DataFrame, min_size: int = 2) -> DataFrame:
    """Keep tickers of clusters with at least ``min_size`` members; ids are not renumbered."""
    sizes = cluster_map.groupBy("cluster").count().where(F.col("count") >= min_size).select("cluster")
    return cluster_map.join(sizes, "cluster", "left_semi").select("ticker", F.col("cluster").cast("int").alias("cluster"))


def cluster_membership_counts(cluster_map: DataFrame) -> DataFrame:
    """``(cluster, members, n_clusters)`` in cluster id order."""
    counts = cluster_map.groupBy(F.col("cluster").cast("int").alias("cluster")).agg(F.count("*").alias("members"))
    n = counts.select(F.count("*")).scalar()
    return counts.select("cluster", "members", n.alias("n_clusters")).orderBy("cluster")
