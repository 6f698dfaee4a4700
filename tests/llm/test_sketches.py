"""Fingerprints and likenesses against sets of paragraphs."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from themeflow.llm import sketches


@pytest.mark.parametrize("dealings", [3, 1, 0])
def test_differences_equal_those_of_sets(spark, monkeypatch, dealings):
    monkeypatch.setattr(sketches, "DEALINGS", dealings)
    rng = random.Random(2)
    rows = []
    for only_a, only_b, both in [(0, 0, 0), (0, 0, 9), (1, 0, 0), (0, 3, 500), (5, 5, 5), (9, 30, 2), (300, 0, 1), (40, 700, 60)] * 3:
        new = lambda n: [rng.getrandbits(64) - 2**63 for _ in range(n)]
        shared = new(both)
        rows.append((only_a, only_b, new(only_a) + shared, shared + new(only_b)))
    digests = [F.transform(name, sketches.digest).alias(name) for name in ("a", "b")]
    pairs = spark.createDataFrame(rows, "x int, y int, a array<long>, b array<long>").select("x", "y", *digests)
    found = pairs.select("x", "y", sketches.differences(F.col("a"), F.col("b")).alias("d")).collect()
    assert [(r["x"], r["y"]) for r in found] == [tuple(r["d"]) for r in found]


def test_small_differences_need_one_table(spark):
    rng = random.Random(3)
    values = [[rng.getrandbits(64) - 2**63 for _ in range(1004)] for _ in range(100)]
    cells = sketches.peel(sketches.subtract(sketches.sketch(F.col("a")), sketches.sketch(F.slice("a", 5, 1000))))
    digests = F.transform("a", sketches.digest).alias("a")
    found = spark.createDataFrame([(v,) for v in values], "a array<long>").select(digests).select(cells.alias("left")).select("left.added", "left.lacked").collect()
    assert sum(tuple(r) == (4, 0) for r in found) > 95


def test_documents_beside_their_edited_texts(spark, tmp_path):
    rng = random.Random(4)
    line = lambda: " ".join(rng.choices("stone river Brook window morning größe 日本".split(), k=6)) + rng.choice([". ", ".\n", "\n\n"])
    texts = ["".join(line() for _ in range(rng.choice([0, 1, 2, 5, 20, 90]))) for _ in range(60)]
    rows = [(i * 7 % 61, text, "x") for i, text in enumerate(texts)] + [(100, None, "x"), (101, "", "x"), (102, "x" * 5000, "x"), (103, texts[5], "x"), (104, texts[5], "x")]
    repeated = [rows[3], rows[3]]
    spark.createDataFrame(rows + repeated, "doc_id long, text string, next string").repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    found = sketches.document_fingerprints(spark, str(tmp_path)).collect()
    assert len(found) == len(rows) + 2
    by_id = {r["doc_id"]: r for r in found}
    ordered = sorted((i, text or "") for i, text, _ in rows)
    parts = lambda text: {p for p in re.split(sketches.PARAGRAPH_END, text) if p}
    like = lambda a, b: len(parts(a) & parts(b)) / len(parts(a) | parts(b)) if parts(a) | parts(b) else 1
    for (i, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1]):
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        row = by_id[i]
        assert (row["n_chars"], row["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert row["near_next"] == pytest.approx(like(text, following)) and row["near_edited"] == pytest.approx(like(text, edited))
    assert by_id[103]["fingerprint"] == by_id[104]["fingerprint"] and by_id[103]["near_next"] == 1
    assert by_id[100]["fingerprint"] == by_id[101]["fingerprint"] != by_id[102]["fingerprint"]


def test_an_empty_table_and_a_single_document(spark, tmp_path):
    docs = spark.createDataFrame([(1, "one. two. three. four.")], "doc_id long, text string")
    docs.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    docs.write.parquet(f"{tmp_path}/one/documents.parquet")
    assert sketches.document_fingerprints(spark, f"{tmp_path}/none").count() == 0
    only = sketches.document_fingerprints(spark, f"{tmp_path}/one").first()
    assert only["near_next"] == 1 and only["edited_sha256"] == hashlib.sha256(b"one. two. tone. two. t").hexdigest()
