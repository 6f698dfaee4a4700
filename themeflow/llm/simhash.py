"""Near-duplicate documents by 64-bit SimHash, compared at the anchors of a covering code.

Fingerprints that differ in at most three bits differ in at most one within
one of their 31-bit halves (a bit of each half is left out, which loses no
link). The code words of the Hamming code of length 31 cover all halves
within one bit, so they serve as anchors: a half is sent to every anchor
within two bits, the covering radius plus the half's threshold, and fingerprints are
compared where one of them has its nearest anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from themeflow.llm.common import table
from themeflow.llm.components import connected
from themeflow.session import materialize, ship_package

SHINGLE_WORDS = 3
HASH_SEED = 42
MOST_BITS = 3
#: Anchors with more fingerprints than this are compared by equal 16-bit quarters, of which close fingerprints share one.
CROWD = 2000


def simhash(text: str | None) -> int:
    """Each bit is set if it is set in over half of the hashes of the text's word shingles; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - SHINGLE_WORDS + 1)
    counts = np.zeros(64, np.uint64)
    for at in range(0, n, 1 << 16):
        part = words[at : at + (1 << 16) + SHINGLE_WORDS - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(SHINGLE_WORDS)))) if n > 1 or len(words) == SHINGLE_WORDS else [b" ".join(words)]
        hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<i8")[0])


def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in batches:
        yield pd.Series([simhash(t) for t in batch], dtype="int64")


def anchors(half: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For 31-bit values: positions, anchors within two bits, and whether it is the value's nearest anchor."""
    syndrome = np.zeros_like(half)
    for bit in range(1, 32):
        syndrome ^= np.where(half >> (bit - 1) & 1, bit, 0)
    flip = lambda place: np.where(place > 0, 1 << np.maximum(place - 1, 0), 0)
    rows = np.arange(len(half))
    found = [(rows, half ^ flip(syndrome), np.ones(len(half), bool))]
    for bit in range(1, 32):  # the other code words near a value that is none differ from it in two bits
        other = syndrome ^ bit
        near = (syndrome > 0) & (bit < other)
        found.append((rows[near], (half ^ flip(other) ^ (1 << (bit - 1)))[near], np.zeros(near.sum(), bool)))
    return tuple(np.concatenate(x) for x in zip(*found))


def to_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False)
        for half in (0, 1):
            row, anchor, home = anchors(prints >> (32 * half) & 0x7FFFFFFF)
            yield pa.RecordBatch.from_arrays([pa.array(anchor | half << 31), pa.array(home), pa.array(prints[row])], ["anchor", "home", "fingerprint"])


class Joined:
    """Which rows of a block are connected so far, to report no more links than connect them."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def new(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Mask of the pairs that were not connected before this call; connects them."""
        fresh = self.root[a] != self.root[b]
        a, b = a[fresh], b[fresh]
        while len(a):
            x, y = self.root[a], self.root[b]
            np.minimum.at(self.root, np.maximum(x, y), np.minimum(x, y))
            while (up := self.root[self.root]).tobytes() != self.root.tobytes():
                self.root = up
            apart = self.root[a] != self.root[b]
            a, b = a[apart], b[apart]
        return fresh


def close_pairs(key: np.ndarray, home: np.ndarray, prints: np.ndarray) -> list[np.ndarray]:
    """Links among rows of equal, sorted key: each row against the next, the next but one, and so on."""
    found, joined, row, step = [], Joined(len(key)), np.arange(len(key)), 1
    while len(row := row[row + step < len(key)]) and len(row := row[key[row] == key[row + step]]):
        a, b = row, row + step
        close = (home[a] | home[b]) & (np.bitwise_count(prints[a] ^ prints[b]) <= MOST_BITS)
        a, b = a[close], b[close]
        fresh = joined.new(a, b)
        found.append(np.stack([prints[a[fresh]], prints[b[fresh]]]))
        step += 1
    return found


def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the fingerprints of each anchor; rows arrive sorted by anchor."""
    held: list[tuple[np.ndarray, ...]] = []

    def links(key: np.ndarray, home: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        prints = prints.view(np.uint64)
        _, group, size = np.unique(key, return_inverse=True, return_counts=True)
        crowded = size[group] > CROWD
        found = close_pairs(key[~crowded], home[~crowded], prints[~crowded])
        if crowded.any():
            group, home, prints = group[crowded], home[crowded], prints[crowded]
            for shift in (0, 16, 32, 48):
                quarter = group << 16 | (prints >> np.uint64(shift) & np.uint64(0xFFFF)).astype(np.int64)
                order = np.argsort(quarter, kind="stable")
                found += close_pairs(quarter[order], home[order], prints[order])
        pairs = np.concatenate([np.empty((2, 0), np.uint64), *found], axis=1).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

    for batch in batches:
        key, home, prints = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        if not len(key):
            continue
        last = np.searchsorted(key, key[-1])  # the last anchor may go on in the next batch
        if last or held and held[-1][0][-1] != key[0]:
            yield links(*map(np.concatenate, zip(*held, (key[:last], home[:last], prints[:last]))))
            held = []
        held.append((key[last:], home[last:], prints[last:]))
    if held:
        yield links(*map(np.concatenate, zip(*held)))


def link_fingerprints(prints: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``fingerprint`` values at most three bits apart."""
    sent = prints.mapInArrow(to_anchors, "anchor long, home boolean, fingerprint long")
    return sent.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id``, the smallest id among the documents linked to it.

    Null and empty texts have fingerprint 0 and are linked like any other.
    Rows without id keep their fingerprint and join the component of the
    others, whose id is null only if no member has one.
    """
    ship_package(docs.sparkSession)
    fingerprint = F.pandas_udf(fingerprints, "long")
    prints = materialize(docs.select("doc_id", fingerprint("text").alias("fingerprint")))
    firsts = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    roots = materialize(connected(link_fingerprints(firsts.select("fingerprint"))))
    linked = firsts.join(roots, firsts["fingerprint"] == roots["node"])
    smallest = linked.groupBy("root").agg(F.min("first").alias("smallest"))
    named = roots.join(smallest, "root").select("node", "smallest")
    ids = firsts.join(named, firsts["fingerprint"] == named["node"], "left").select("fingerprint", F.coalesce("smallest", "first").alias("component_id"))
    return prints.join(ids, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint, as 16 hexadecimal digits, and near-duplicate group of every document."""
    hexadecimal: Column = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return near_duplicates(table(spark, folder, "documents")).withColumn("fingerprint", hexadecimal)


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group, that of the smallest id.

    Rows that repeat an id and text count once; rows without id can't be
    named as members of a group and stay.
    """
    kept = near_duplicates(docs.filter("doc_id IS NOT NULL")).filter("doc_id = component_id").select("doc_id").distinct()
    named = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return named.select(docs.columns).unionByName(docs.filter("doc_id IS NULL"))
