"""Ranked search against the score of every document, written out."""

import collections
import math
import random
import re

import pytest

from themeflow.llm import ranking


def by_hand(docs, items, best):
    """All scores by plain loops, the best of each item as (item, rank, id, score)."""
    terms = lambda text: re.findall(ranking.TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    counts = [(i, collections.Counter(terms(text))) for i, text in docs]
    total, length = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    holding = collections.Counter(t for _, c in counts for t in c)
    asked = collections.defaultdict(set)
    for item, text in items:
        asked[item] |= set(terms(text))
    for item, wanted in asked.items():
        found = []
        for i, c in counts:
            share = 50 + 50 * c.total() * total // length
            weight = lambda t: math.floor(1000 * math.log((2 * total + 2) / (2 * holding[t] + 1)))
            score = sum(weight(t) * (1000000000 * c[t] // (1000 * c[t] + 20 * share)) for t in wanted)
            if score > 0:
                found.append((-score, i is None, i))
        for rank, (score, _, i) in enumerate(sorted(found, key=lambda x: (x[0], x[1], x[2] or 0))[:best], 1):
            yield item, rank, i, -score


@pytest.mark.parametrize("cells, positions, block", [(1 << 24, 32, 4000), (3000, 1, 4000), (3000, 2, 5)])
def test_ranks_equal_brute_force(spark, monkeypatch, cells, positions, block):
    monkeypatch.setattr(ranking, "ITEMS", block)
    rng = random.Random(6)
    words = [f"w{int(200 * rng.random() ** 3)}" for _ in range(4000)] + ["Größe", "É", "x.Y", "N°7"]
    text = lambda n: rng.choice([" ", "_", ", "]).join(rng.choices(words, k=n)).upper()
    docs = [(i, text(rng.randint(1, 120))) for i in range(700)]
    docs += [(1000 + i, docs[5][1]) for i in range(70)] + [(2000, None), (2001, ""), (2002, "?!"), (None, docs[5][1]), (5, docs[5][1]), (2003, "w1 " * 9000)]
    items = [(i, text(rng.randint(1, 30))) for i in range(20)] + [(50, None), (51, "unheard of"), (52, docs[5][1]), (3, "w7 more"), (None, "w1")]
    frame = spark.createDataFrame([(*row, "x", 1) for row in docs], "doc_id long, text string, terms string, n int").repartition(5)
    # Tasks of executors import the module anew, so the sizes of a search go with the function.
    run = ranking.search

    def small(*args):
        inner = run(*args)

        def with_sizes(batches):
            ranking.CELLS, ranking.FIRST_POSITIONS = cells, positions
            yield from inner(batches)

        return with_sizes

    monkeypatch.setattr(ranking, "search", small)
    found = ranking.rank_documents(frame, spark.createDataFrame(items, "item_id long, text string"), 50).collect()
    key = lambda row: tuple(-1 if x is None else x for x in row)
    assert sorted(map(tuple, found), key=key) == sorted(by_hand(docs, items, 50), key=key)


def test_empty_tables_give_empty_results(spark):
    docs, items = spark.createDataFrame([(1, "a")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranking.rank_documents(docs.limit(0), items).count() == 0
    assert ranking.rank_documents(docs, items.limit(0)).count() == 0
