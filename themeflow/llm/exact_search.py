"""Exact top-k search by term-at-a-time accumulation.

Vectors are sparse rows of integer weights. For each term, the postings of a
block are weighted by every query that has the term and added to dense score
arrays; each query's best rows are then selected and merged over the blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from themeflow.llm.blocks import matrix, nearest_by_block, usable
from themeflow.llm.common import table
from themeflow.session import materialize, ship_package

#: Integer steps per unit of a component.
SCALE = 256
NEIGHBOURS, QUERY_EVERY = 5, 50


def accumulate(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Integer inner products of all queries and vectors, one term after the other."""
    scores = np.zeros((len(queries), len(vectors)), np.int64)
    for term in range(vectors.shape[1]):
        asking, posting = np.flatnonzero(queries[:, term]), np.flatnonzero(vectors[:, term])
        weights = vectors[posting, term]
        for query in asking:
            if len(posting) == len(vectors):
                scores[query] += queries[query, term] * weights
            else:
                scores[query, posting] += queries[query, term] * weights
    return scores


def all_scores(asked: pa.Table, there: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    everyone = np.arange(len(there))
    for scores in accumulate(matrix(asked["embedding"]), matrix(there["embedding"])):
        yield everyone, scores


def integer_weights(vectors: DataFrame) -> DataFrame:
    """A stored table of all usable vectors, each component ``x`` as floor(256 x)."""
    weights = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    return materialize(usable(vectors).select("vec_id", weights.alias("embedding")))


def highest_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 highest integer inner products for every vector whose id is divisible by 50.

    Vectors that are null or hold null or non-finite components take no part,
    nor do rows without id. Vectors are compared with those of their own length.
    """
    ship_package(spark)
    return nearest_by_block(integer_weights(table(spark, folder, "embeddings")), QUERY_EVERY, NEIGHBOURS, "int64", all_scores)
