"""Rank all documents for each item of a query set by the words they share.

Every task holds a block of documents as impact lists: for each term the
documents that hold it, highest impact first. The best position algorithm reads
an item's lists from the top, looks up each document it meets in all of them,
and knows how far each list has been seen without a gap. No document beyond
these positions can score more than the impacts there add up to; the search
stops once that is strictly below the last score among the best.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from themeflow.llm.common import table
from themeflow.session import materialize, release, ship_package

#: A term is a run of ASCII letters, digits and characters beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Bytes as terms see them: in lower case, and blank between terms.
TERM_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()
BEST = 50
#: Items are taken in blocks of about so many, whose terms every task knows. Each block reads the documents once.
ITEMS = 4000
#: Impacts that a task holds at once: so many terms times documents.
CELLS = 1 << 24
#: Positions of each list that the first round of a search reads; every further round reads as many as all before.
FIRST_POSITIONS = 32
#: Takes the place of a missing id, which comes last among equal scores.
NO_ID = (1 << 63) - 1


def item_terms(items: DataFrame) -> DataFrame:
    """``item_id`` and its distinct ``terms``; rows that share an id are one item."""
    found = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(f"({TERM})"))
    return items.groupBy("item_id").agg(F.array_distinct(F.flatten(F.collect_list(found))).alias("terms"))


def count_terms(vocabulary: dict[bytes, int]) -> Callable[[pa.Array], pa.Array]:
    """A function of texts that gives their number of terms, and those of the vocabulary with their occurrences."""

    def count(texts: pa.Array) -> pa.Array:
        n, known, times, ends = [], [], [], [0]
        for text in texts.to_pylist():
            terms = (text or "").encode().translate(TERM_BYTES).split()
            found = Counter(map(vocabulary.get, terms))
            found.pop(None, None)
            n.append(len(terms))
            known.extend(found)
            times.extend(found.values())
            ends.append(len(known))
        lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int32())) for values in (known, times)]
        return pa.StructArray.from_arrays([pa.array(n, pa.int64()), *lists], ["n", "terms", "times"])

    return count


class ImpactLists:
    """A block of documents: the impact of each term in each document, and each term's documents in falling order of it."""

    def __init__(self, docs: pa.RecordBatch, terms: int, documents: int, length: int):
        self.ids = docs["doc_id"].to_numpy(zero_copy_only=False)
        n = docs["n"].to_numpy(zero_copy_only=False)
        held = np.repeat(np.arange(len(n)), np.diff(docs["terms"].offsets.to_numpy()))
        term, times = (docs[name].flatten().to_numpy(zero_copy_only=False).astype(np.int64) for name in ("terms", "times"))
        share = 50 + 50 * n * documents // max(length, 1)
        impact = 1_000_000_000 * times // (1000 * times + 20 * share[held])
        self.impact = np.zeros((terms, len(n)), np.int32)  # an impact is below a million
        self.impact[term, held] = impact
        order = np.lexsort((-impact, term))
        self.documents = held[order]
        self.starts = np.searchsorted(term[order], np.arange(terms + 1))

    def best(self, terms: np.ndarray, weights: np.ndarray, floor: int, best: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of all documents that may be among the ``best``, which so far end at a score of ``floor``."""
        sizes = self.starts[terms + 1] - self.starts[terms]
        terms, weights, sizes = terms[sizes > 0], weights[sizes > 0], sizes[sizes > 0]
        if not len(terms):
            return self.ids[:0], np.empty(0, np.int64)
        lists = np.concatenate([self.documents[self.starts[t] : self.starts[t + 1]] for t in terms])
        ends = np.cumsum(sizes)
        position = np.arange(len(lists)) - np.repeat(ends - sizes, sizes)
        seen = np.zeros(len(self.ids), bool)
        scores = np.zeros(len(self.ids), np.int64)
        read = FIRST_POSITIONS
        while True:
            met = np.zeros(len(seen), bool)
            met[lists[position < read]] = True
            new = np.flatnonzero(met & ~seen)
            scores[new] = weights @ self.impact[terms[:, None], new]
            seen |= met
            if seen.sum() >= best:
                floor = max(floor, np.partition(scores, -best)[-best])
            # The first position of each list whose document has not been met; the list's end if all have.
            gap = np.minimum.reduceat(np.where(seen[lists], len(lists), np.arange(len(lists))), ends - sizes)
            open_ = gap < ends
            if self.impact[terms[open_], lists[gap[open_]]] @ weights[open_] < floor or not open_.any():
                chosen = np.flatnonzero(seen & (scores >= floor))
                return self.ids[chosen], scores[chosen]
            read *= 2


def search(items: list[tuple[int | None, np.ndarray]], weights: np.ndarray, documents: int, length: int, best: int):
    """A function that gives the ``best`` documents of a task for each item."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(items)
        rows = max(1, CELLS // max(1, len(weights)))
        for batch in batches:
            for start in range(0, len(batch), rows):
                block = ImpactLists(batch.slice(start, rows), len(weights), documents, length)
                for i, (_, terms) in enumerate(items):
                    ids, scores = found[i]
                    more = block.best(terms, weights[terms], scores[-1] if len(ids) == best else 1, best)
                    ids, scores = np.concatenate([ids, more[0]]), np.concatenate([scores, more[1]])
                    order = np.lexsort((ids, -scores))[:best]
                    found[i] = ids[order], scores[order]
        for (item, _), (ids, scores) in zip(items, found):
            yield pa.RecordBatch.from_arrays([pa.array([item] * len(ids), pa.int64()), pa.array(ids), pa.array(scores)], ["item_id", "doc_id", "score"])

    return run


def first_ranks(found: DataFrame, best: int, *keys: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)


def rank_block(docs: DataFrame, items: list[tuple[int | None, list[str]]], best: int) -> DataFrame:
    """``rank_documents`` for a block of items."""
    vocabulary = {term.encode(): i for i, term in enumerate(sorted({t for _, terms in items for t in terms}))}
    count = F.arrow_udf(count_terms(vocabulary), "n long, terms array<int>, times array<int>")
    total = {"documents": F.count_if(F.col("n") > 0), "length": F.coalesce(F.sum("n"), F.lit(0))}
    counted = materialize(docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), count("text").alias("found")).select("doc_id", "found.*"), observe=total)
    holding = np.zeros(len(vocabulary))
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # no more rows than the block has terms
        holding[row["term"]] = row["count"]
    weights = np.floor(1000 * np.log((2 * total["documents"] + 2) / (2 * holding + 1))).astype(np.int64)
    numbered = [(item, np.array([vocabulary[t.encode()] for t in terms], np.int64)) for item, terms in items]
    found = counted.mapInArrow(search(numbered, weights, total["documents"], total["length"], best), "item_id long, doc_id long, score long")
    # A group holds the findings of a thousand tasks, and leaves as many as one of them.
    grouped = first_ranks(found.withColumn("group", F.floor(F.spark_partition_id() / 1000)), best, "item_id", "group")
    ranked = materialize(first_ranks(grouped, best, "item_id"))
    release(counted)
    return ranked.select("item_id", F.col("rank").cast("int").alias("rank"), F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")


def rank_documents(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents for each item: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    A score adds up, over the item's distinct terms, the term's weight (higher
    the fewer documents hold it) times its impact (higher the more often it
    occurs in the document, and the shorter that is). Documents that share no term
    with an item aren't ranked. Null texts have no terms. Equal scores go by id, missing ids last; repeated rows are documents of their own.
    """
    ship_package(docs.sparkSession)
    asked = materialize(item_terms(items))
    blocks = max(1, -(-asked.count() // ITEMS))
    part = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    ranked = [rank_block(docs, [tuple(row) for row in asked.filter(part == block).collect()], best) for block in range(blocks)]
    release(asked)
    result = ranked[0]
    for more in ranked[1:]:
        result = result.union(more)
    return result


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 best documents for every benchmark item."""
    return rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
