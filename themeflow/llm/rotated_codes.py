"""Approximate nearest neighbours by randomly rotated one-bit codes.

A vector's direction is rotated at random, and only the signs of its
components are kept, packed, beside its length and the inner product of
direction and signs. These estimate its inner product with any query,
within a known error. The estimates choose the vectors whose exact inner
products are computed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from themeflow.llm.blocks import matrix, nearest_by_block, usable
from themeflow.llm.common import table
from themeflow.session import materialize, ship_package

#: Neighbours of a query, and the spacing of the ids that are queries.
NEIGHBOURS, QUERY_EVERY = 20, 20
#: Width of the error bound in standard deviations of the estimate. A wider one misses fewer neighbours and scores more vectors.
BOUND = 1.5
#: Vectors scored first, as a multiple of the neighbours sought; the best of them set the floor for all others.
FIRST = 8


@cache
def rotation(length: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(42).standard_normal((length, length)))[0]


def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``code``, ``norm`` and ``fit``, the share of the direction that its signs keep."""
    for batch in batches:
        lengths = np.diff(batch["embedding"].offsets.to_numpy())
        for length in np.unique(lengths):
            rows = batch.filter(pa.array(lengths == length))
            vectors = matrix(pa.chunked_array([rows["embedding"]])).astype(float)
            norm = np.linalg.norm(vectors, axis=1)
            turned = vectors @ rotation(int(length)) / norm[:, None]
            code = np.packbits(turned > 0, axis=1)
            fit = np.abs(turned).sum(1) / np.sqrt(length)
            packed = pa.array([c.tobytes() for c in code], pa.binary())
            yield pa.RecordBatch.from_arrays([rows["vec_id"], rows["embedding"], packed, pa.array(norm), pa.array(fit)], ["vec_id", "embedding", "code", "norm", "fit"])


def build_index(vectors: DataFrame) -> DataFrame:
    """A stored index of all usable vectors but zero ones."""
    kept = usable(vectors).filter(F.exists("embedding", lambda x: x != 0))
    kind = kept.schema["embedding"].dataType.simpleString()
    return materialize(kept.mapInArrow(encode, f"vec_id long, embedding {kind}, code binary, norm double, fit double"))


def estimated_best(best: int):
    """Compare blocks by estimates, and exactly where the error bound leaves room among the best."""

    def compare(asked: pa.Table, there: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        queries, vectors = matrix(asked["embedding"]).astype(float), matrix(there["embedding"]).astype(float)
        length = vectors.shape[1]
        packed = np.frombuffer(b"".join(there["code"].to_pylist()), np.uint8).reshape(len(vectors), -1)
        signs = np.unpackbits(packed, axis=1, count=length).astype(np.float32) * 2 - 1
        norm, fit = there["norm"].to_numpy(), there["fit"].to_numpy()
        estimates = (queries @ rotation(length)).astype(np.float32) @ signs.T * (norm / fit / np.sqrt(length)).astype(np.float32)
        error = BOUND * norm * np.sqrt(np.maximum(1 - fit**2, 0) / max(length - 1, 1)) / fit
        ids, first = there["vec_id"].to_numpy(), min(len(vectors), FIRST * best)
        for own, query, estimate in zip(asked["vec_id"].to_pylist(), queries, estimates):
            likely = np.argpartition(-estimate, first - 1)[:first]
            exact = np.where(ids[likely] == own, -np.inf, (vectors[likely] * query).sum(1))
            floor = np.partition(exact, -best)[-best] if first >= best else -np.inf
            chosen = np.flatnonzero(estimate + error * np.linalg.norm(query) >= floor - 1e-6 * abs(floor))
            chosen = np.union1d(chosen, likely)
            yield chosen, (vectors[chosen] * query).sum(1)

    return compare


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors of largest inner product for every vector whose id is divisible by 20.

    Vectors that are null, zero or hold null or non-finite components take
    no part, nor do rows without id. Vectors are compared with those of their own length.
    """
    ship_package(spark)
    return nearest_by_block(build_index(table(spark, folder, "embeddings")), QUERY_EVERY, NEIGHBOURS, "double", estimated_best(NEIGHBOURS))
