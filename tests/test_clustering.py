"""Correlation and average-linkage clustering against brute-force versions."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pandas as pd
import pytest

from themeflow.operators import correlation, linkage

PAIR_COLS = "ticker_a string, ticker_b string, distance double"


def sequential_linkage(names, dist):
    """One merge at a time: the closest pair by (mean distance, smaller min, larger min)."""
    clusters = {n: [n] for n in names}
    out = []
    while len(clusters) > 1:
        best = None
        for a, b in itertools.combinations(sorted(clusters), 2):
            h = sum(dist[min(x, y), max(x, y)] for x in clusters[a] for y in clusters[b]) / (len(clusters[a]) * len(clusters[b]))
            if best is None or (h, a, b) < best:
                best = (h, a, b)
        h, a, b = best
        clusters[a] += clusters.pop(b)
        out.append((a, b, h, len(clusters[a])))
    return out


def spark_linkage(spark, names, dist):
    pairs = spark.createDataFrame([(a, b, float(d)) for (a, b), d in dist.items()], PAIR_COLS)
    tickers = spark.createDataFrame([(n,) for n in names], "ticker string")
    steps = linkage.average_linkage(spark, pairs, tickers).orderBy("step").collect()
    return [(r["left_min"], r["right_min"], r["height"], r["size"]) for r in steps], pairs, tickers


def cut(spark, steps_df_source, tickers, k):
    labels = linkage.cut_tree(spark, steps_df_source, tickers, k)
    groups = {}
    for r in labels.collect():
        groups.setdefault(r["root"], []).append(r["ticker"])
    return sorted(sorted(g) for g in groups.values())


def test_fixture_tree_heights_and_cut(spark):
    d = {("A", "B"): 0.1, ("C", "D"): 0.2, ("A", "C"): 0.8, ("A", "D"): 0.9, ("B", "C"): 0.7, ("B", "D"): 1.0}
    d.update({(x, "E"): 1.5 for x in "ABCD"})
    got, pairs, tickers = spark_linkage(spark, list("ABCDE"), d)
    assert [round(h, 9) for _, _, h, _ in got] == [0.1, 0.2, 0.85, 1.5]
    steps = linkage.average_linkage(spark, pairs, tickers)
    assert cut(spark, steps, tickers, 3) == [["A", "B"], ["C", "D"], ["E"]]
    kept = linkage.drop_small_clusters(linkage.number_clusters(linkage.cut_tree(spark, steps, tickers, 3)), 2)
    assert sorted((r["ticker"], r["cluster"]) for r in kept.collect()) == [("A", 0), ("B", 0), ("C", 1), ("D", 1)]


def test_cut_needs_the_whole_tree(spark):
    names = list("ABCDE")
    d = {p: 1.0 for p in itertools.combinations(names, 2)}
    d.update({("A", "B"): 0.1, ("A", "C"): 0.2, ("B", "C"): 0.2, ("D", "E"): 0.5})
    _, pairs, tickers = spark_linkage(spark, names, d)
    steps = linkage.average_linkage(spark, pairs, tickers)
    assert cut(spark, steps, tickers, 3) == [["A", "B", "C"], ["D"], ["E"]]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_matches_sequential_linkage_with_ties(spark, seed):
    rnd = random.Random(seed)
    names = [f"{i:06d}" for i in range(9)]
    # Few distinct values, so many pairs tie.
    d = {(a, b): rnd.choice([0.25, 0.5, 0.75, 1.0, 1.0]) for a, b in itertools.combinations(names, 2)}
    got, _, _ = spark_linkage(spark, names, d)
    want = sequential_linkage(names, d)
    assert [(a, b, s) for a, b, _, s in got] == [(a, b, s) for a, b, _, s in want]
    assert [round(h, 9) for *_, h, _ in [(a, b, h, s) for a, b, h, s in got]] == [round(h, 9) for _, _, h, _ in want]


def test_rounds_of_a_single_merge(spark):
    # Each ticker lies twice as far out as the one before, so only one pair is mutual at a time and most pairs stay as they are.
    names = [f"{i:06d}" for i in range(18)]
    d = {(a, b): float(2 ** int(b) - 2 ** int(a)) for a, b in itertools.combinations(names, 2)}
    got, _, _ = spark_linkage(spark, names, d)
    want = sequential_linkage(names, d)
    assert [(a, b, s) for a, b, _, s in got] == [(a, b, s) for a, b, _, s in want]
    assert [h for *_, h, _ in got] == pytest.approx([h for *_, h, _ in want])


@pytest.mark.parametrize("cells", [4, 60])
def test_any_size_of_groups_gives_the_same_tree(spark, cells):
    rnd = random.Random(cells)
    names = [f"{i:06d}" for i in range(14)]
    d = {(a, b): rnd.choice([0.0, 0.25, 0.5, 1.0, 1.0]) for a, b in itertools.combinations(names, 2)}
    pairs = spark.createDataFrame([(a, b, v) for (a, b), v in d.items()], PAIR_COLS)
    steps = linkage.average_linkage(spark, pairs, spark.createDataFrame([(n,) for n in names], "ticker string"), cells=cells)
    want = sequential_linkage(names, d)
    assert [(r["left_min"], r["right_min"], r["size"]) for r in steps.orderBy("step").collect()] == [(a, b, s) for a, b, _, s in want]


def test_equal_tickers_need_no_round_each(spark):
    # Delisted tickers have the same residuals, so all of them lie at distance 0 and point to the first.
    names = [f"{i:06d}" for i in range(12)]
    pairs = spark.createDataFrame([(a, b, 0.0) for a, b in itertools.combinations(names, 2)], PAIR_COLS)
    merges = linkage.merge_rounds(spark, pairs, spark.createDataFrame([(n,) for n in names], "ticker string")).collect()
    assert len(merges) == 11 and max(m["round"] for m in merges) <= 2


def test_distances_as_rows_equal_the_pairs(spark):
    rnd = random.Random(5)
    rows = [(f"{i:06d}", [None if j < i % 3 else rnd.random() for j in range(8)]) for i in range(7)]
    vectors = spark.createDataFrame(rows, "ticker string, vec array<double>")
    pairs = {(r["ticker_a"], r["ticker_b"]): r["distance"] for r in correlation.pairwise_correlation(vectors, 3).collect()}
    found = {}
    for r in correlation.pairwise_correlation(vectors, 3, as_rows=True).collect():
        found |= {(r["place"], r["first"] + j): d for j, d in enumerate(r["distances"])}
    assert len(found) == 49
    assert all(found[int(a), int(b)] == found[int(b), int(a)] == d for (a, b), d in pairs.items())


def test_heights_never_decrease(spark):
    rnd = random.Random(7)
    names = [f"T{i:02d}" for i in range(12)]
    d = {(a, b): rnd.random() for a, b in itertools.combinations(names, 2)}
    got, _, _ = spark_linkage(spark, names, d)
    heights = [h for _, _, h, _ in got]
    assert heights == sorted(heights) and len(got) == len(names) - 1


def test_fewer_tickers_than_clusters_is_an_error(spark):
    d = {("A", "B"): 0.5}
    _, pairs, tickers = spark_linkage(spark, ["A", "B"], d)
    with pytest.raises(ValueError):
        linkage.cut_tree(spark, linkage.average_linkage(spark, pairs, tickers), tickers, 3)


def brute_corr(x, y):
    m = ~np.isnan(x) & ~np.isnan(y)
    if m.sum() < 2:
        return m.sum(), 0.0
    a, b = x[m], y[m]
    if a.min() == a.max() or b.min() == b.max():
        return m.sum(), 0.0
    return m.sum(), float(np.corrcoef(a, b)[0, 1])


def test_pairwise_correlation_edge_cases_and_blocks(spark):
    nan = float("nan")
    vecs = {
        "A": [1, 2, 3, 9],
        "B": [1, 3, 2, nan],
        "C": [0.3, 0.3, 0.3, 0.3],
        "D": [nan, nan, nan, nan],
        "E": [5, nan, 1, 2],
        "F": [2, 4, 6, 8],
    }
    rows = [(t, [None if np.isnan(v) else float(v) for v in vec]) for t, vec in vecs.items()]
    df = spark.createDataFrame(rows, "ticker string, vec array<double>")
    for block in (1, 2, 64):
        got = {(r["ticker_a"], r["ticker_b"]): r for r in correlation.pairwise_correlation(df, block).collect()}
        assert len(got) == 15
        for a, b in itertools.combinations(sorted(vecs), 2):
            n, c = brute_corr(np.array(vecs[a], float), np.array(vecs[b], float))
            r = got[(a, b)]
            assert r["n_common"] == n and r["correlation"] == pytest.approx(c, abs=1e-12)
            assert r["distance"] == pytest.approx(max(1 - c, 0.0), abs=1e-12)
    assert got[("A", "B")]["correlation"] == pytest.approx(0.5)
    assert got[("A", "C")]["distance"] == 1.0
    assert got[("A", "D")]["n_common"] == 0 and got[("A", "D")]["distance"] == 1.0


def test_nearest_neighbours_far_apart_by_name_merge_in_the_first_round(spark):
    names = [f"{i:06d}" for i in range(12)]
    d = {(a, b): 0.1 if int(b) - int(a) == 6 else 1.0 for a, b in itertools.combinations(names, 2)}
    pairs = spark.createDataFrame([(a, b, v) for (a, b), v in d.items()], PAIR_COLS)
    merges = linkage.merge_rounds(spark, pairs, spark.createDataFrame([(n,) for n in names], "ticker string"), cells=24).collect()
    first = {(m["left_min"], m["right_min"]) for m in merges if m["round"] == 1}
    assert {(names[i], names[i + 6]) for i in range(6)} <= first and len(merges) == 11


def test_stored_sums_take_twelve_bytes_each():
    n = 4
    exact = np.array([[0, 5, 9, 9], [5, 0, 9, 9], [9, 9, 0, 7], [9, 9, 7, 0]]) * ((1 << 31) - 1)
    rows = pd.DataFrame({"place": range(n), "first": 0, "cells": [r.astype(float).tobytes() for r in exact]})
    left = linkage._round("", linkage._first_rows(rows, 0), np.arange(n), np.arange(n), np.ones(n, dtype=np.int64)).dropna(subset="high")
    assert [len(r["high"]) + len(r["low"]) for _, r in left.iterrows()] == [12 * n]


def test_all_dot_products_of_two_blocks_equal_those_of_single_rows():
    rows = np.random.default_rng(5).normal(size=(40, 60))
    a, b = rows[:25], rows[10:]
    expected = np.array([(x * b).sum(axis=1) for x in a])
    assert (correlation._dot_rows(a, b) == expected).all()
    assert (correlation._distance(correlation.correlate(a, b)[1])[range(10, 25), range(15)] == 0).all()


def test_strips_of_any_height_give_the_same_dot_products(monkeypatch):
    a, b = np.random.default_rng(6).normal(size=(2, 30, 61))
    whole = np.array([(x * b).sum(axis=1) for x in a])
    for cells in (1, 210, 1 << 14):
        monkeypatch.setattr(correlation, "STRIP", cells)
        assert np.allclose(correlation._dot_rows(a, b), whole, rtol=0, atol=1e-12)
        assert (correlation._dot_rows(a, b) == correlation._dot_rows(b, a).T).all()
