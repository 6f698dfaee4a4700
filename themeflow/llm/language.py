"""Tell the language of a text by which language's sample compresses it best.

Each language has a zstandard dictionary of raw sample text. A text's words
are encoded once with every dictionary; the smallest code names its language,
and the gap to the runner-up is the margin by which doubtful texts are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import regex
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from themeflow.llm.common import table
from themeflow.session import ship_package

#: A dictionary is made of so many different texts at most, and of so many characters from the start of each.
SAMPLE_TEXTS, SAMPLE_CHARS = 160, 600
#: So many languages are compared at a time, as each needs a few MB for its coder.
GROUP_LANGUAGES = 100
#: Texts are encoded in short blocks, so that a long text leans on the dictionary throughout.
BLOCK_BYTES = 512
#: Closes each block: a block that saves nothing is stored as it is, which would make all languages equal on short texts.
PADDING = b" " * 64
LEVEL = 5
#: A text is rejected when the runner-up's code is not longer by this share.
LEAST_MARGIN = 0.005


def words(text: str) -> bytes:
    """The lower-case letters of a text, with a blank for whatever stands between them."""
    return (" " + regex.sub(r"\P{L}+", " ", text.lower()) + " ").encode()


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, by a checksum of the id, is kept from learning."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def learn(docs: DataFrame) -> dict[str, bytes]:
    """A dictionary for each language from a bounded sample of the labelled texts outside the held-out quarter.

    The sample is of different texts, those with the smallest hashes, so that copies take no other text's place.
    """
    known = docs.filter(F.col("lang").isNotNull() & ~held_out(F.col("doc_id"))).select("lang", F.substring("text", 1, SAMPLE_CHARS).alias("text"))
    known = known.filter(F.col("text").rlike(r"\p{L}")).withColumn("hash", F.xxhash64("text"))
    smallest = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    chosen = known.select("lang", "hash").distinct().withColumn("place", smallest).filter(F.col("place") <= SAMPLE_TEXTS).drop("place")
    texts: dict[str, list[str]] = {}
    for row in known.join(F.broadcast(chosen), ["lang", "hash"]).select("lang", "text").distinct().orderBy("lang", "text").collect():
        texts.setdefault(row["lang"], []).append(row["text"])
    return {lang: b"".join(map(words, t)) for lang, t in sorted(texts.items())}


def classify(text: Column, dictionaries: dict[str, bytes]) -> Column:
    """``lang`` and ``margin`` (0 to 1) of each text; ``und`` and 0 for null and for texts without a letter."""

    def coder(content: bytes) -> zstandard.ZstdCompressor:
        sample = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        sample.precompute_compress(level=LEVEL)
        return zstandard.ZstdCompressor(level=LEVEL, dict_data=sample, write_content_size=False)

    def blocks(text: str | None) -> list[bytes]:
        if text is None or not any(map(str.isalpha, text)):
            return []
        data = words(text)
        return [data[i : i + BLOCK_BYTES] + PADDING for i in range(0, len(data), BLOCK_BYTES)]

    def name(sizes: list[tuple[int, str]]) -> tuple[str, float]:
        if not sizes:
            return "und", 0.0
        return sizes[0][1], 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0

    @F.pandas_udf("lang string, margin double")
    def smallest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        langs = list(dictionaries)
        groups = [langs[i : i + GROUP_LANGUAGES] for i in range(0, len(langs), GROUP_LANGUAGES)]
        coders, ready = {}, None
        for batch in batches:
            best: list[list[tuple[int, str]]] = [[] for _ in batch]
            for group in groups:
                if ready != group:
                    coders.clear()
                    coders.update((lang, coder(dictionaries[lang])) for lang in group)
                    ready = group
                for i, text in enumerate(batch):
                    if parts := blocks(text):
                        best[i] = sorted(best[i] + [(sum(len(c.compress(b)) for b in parts), lang) for lang, c in coders.items()])[:2]
            yield pd.DataFrame([name(sizes) for sizes in best], columns=["lang", "margin"])

    return smallest(text)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, its margin as score, and whether the margin suffices.

    Null texts and texts without a letter are ``und`` with score 0. With no
    labelled text to learn from, so is every document.
    """
    ship_package(spark)
    docs = table(spark, folder, "documents")
    found = docs.select("doc_id", classify(F.col("text"), learn(docs)).alias("found"))
    return found.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("found.lang").alias("lang_pred"),
        F.col("found.margin").alias("score"), (F.col("found.margin") >= LEAST_MARGIN).alias("accepted"),
    )


def language_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents whose language is clear; those without letters or with a narrow margin go."""
    ship_package(spark)
    dictionaries = learn(docs)
    return docs.filter(classify(F.col("text"), dictionaries)["margin"] >= LEAST_MARGIN) if dictionaries else docs.limit(0)
