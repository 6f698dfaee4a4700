"""Compare a query set with all vectors of a table, block by block."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a block. A task holds one block of vectors, one of queries, and the scores between them.
VECTOR_ROWS, QUERY_ROWS = 8192, 1024


def usable(vectors: DataFrame) -> DataFrame:
    """``(vec_id, embedding)`` of the rows with an id and a vector of finite components only."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return vectors.select("vec_id", "embedding").filter(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def top(scores: np.ndarray, n: int) -> np.ndarray:
    """Positions of the ``n`` highest scores, ties to the first positions."""
    if len(scores) <= n:
        return np.arange(len(scores))
    floor = np.partition(scores, -n)[-n]
    above = np.flatnonzero(scores > floor)
    return np.concatenate([above, np.flatnonzero(scores == floor)[: n - len(above)]])


def nearest_by_block(
    vectors: DataFrame, every: int, best: int, score_type: str, compare: Callable[[pa.Table, pa.Table], Iterator[tuple[np.ndarray, np.ndarray]]]
) -> DataFrame:
    """The ``best`` rows for each query, a row whose id is divisible by ``every``, highest scores first.

    ``compare(queries, vectors)`` gets a block of either, all with embeddings of
    one length, and yields for each query positions of vectors and their
    scores, the query's best of the block among them. Each pair of blocks is a
    task's group, so a task's work and memory are bounded; only the best rows
    of each block are merged. Ties go to the smaller id.
    """
    queries = vectors.filter(F.col("vec_id") % every == 0)
    n, asked = vectors.count(), queries.count()
    blocks, query_blocks = max(1, -(-n // VECTOR_ROWS)), max(1, -(-asked // QUERY_ROWS))
    part = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    all_of = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    keyed = lambda df, *keys: df.select(*keys, F.size("embedding").alias("length"), *df.columns)
    left = keyed(queries, part(query_blocks).alias("q"), all_of(blocks).alias("v"))
    right = keyed(vectors, part(blocks).alias("v"), all_of(query_blocks).alias("q"))

    def block(asked: pa.Table, there: pa.Table) -> pa.Table:
        found: list[pa.Table] = []
        if len(asked) and len(there):
            there = there.sort_by("vec_id")
            ids = there["vec_id"].to_numpy()
            for query, (rows, scores) in zip(asked["vec_id"].to_pylist(), compare(asked, there)):
                others = ids[rows] != query
                rows, scores = rows[others], scores[others]
                chosen = top(scores, best)
                found.append(pa.table({"query_id": np.full(len(chosen), query), "vec_id": ids[rows[chosen]], "score": scores[chosen]}))
        return pa.concat_tables(found) if found else pa.table({"query_id": pa.array([], "int64"), "vec_id": pa.array([], "int64"), "score": pa.array([], score_type)})

    keys = ("q", "v", "length")
    kind = {"double": "double", "int64": "long"}[score_type]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(block, f"query_id long, vec_id long, score {kind}")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= best).select("query_id", "rank", "vec_id", "score")
