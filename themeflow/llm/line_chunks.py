"""Remove passages of several lines that the corpus has seen before.

Every line opens a chunk: a hash rolls over the hashes of each line and the
next, and a line of many words is a chunk by itself. A chunk depends on its own
lines only, so of any passage that two texts share, whatever surrounds it, all
chunks are found in both. Only hashes and places are shuffled to find the chunks that
occur more than once; their texts are then fetched and compared byte by byte.
Repeated chunks that touch grow into one passage, and all but its first occurrence are removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from themeflow.llm.common import let, table, word_count
from themeflow.session import materialize, release

#: A line ends after a newline or a sentence, and keeps its end and the empty lines that follow.
LINE_END = r"(?<=[\n ])(?<=\n|[.!?] )(?=[^\r\n])"
#: The last character of the same lines.
LAST_OF_LINE = r"[\n ](?<=\n|[.!?] )(?=[^\r\n])"
#: Repeated lines with fewer characters than this are no passage, and stay.
LEAST_CHARS = 80
#: A line of more words than this, parted by blanks, is a chunk by itself.
LONG_LINE_WORDS = 50


def bare_lines(text: Column) -> Column:
    """The lines of a text without the white space at their ends, as a passage may end its text or go on."""
    more = lambda line: line.endswith("\n") | line.endswith(" ") | line.endswith("\r")
    return F.transform(F.split(text, LAST_OF_LINE), lambda line: F.when(more(line), F.rtrim(line, F.lit(" \t\r\n"))).otherwise(line))


def hash_lines(texts: DataFrame) -> DataFrame:
    """``doc_id``, ``version`` and number (``first``) of every line, the hash of it and the next (``pair``), and of many words alone (``alone``)."""
    lines = texts.select("doc_id", "version", bare_lines(F.col("text")).alias("lines"))
    following = F.slice("lines", F.lit(2), F.size("lines"))
    both = lines.select("doc_id", "version", F.posexplode(F.arrays_zip(F.col("lines").alias("line"), following.alias("next"))).alias("first", "both"))
    line = F.col("both.line")
    # Counting words is slow; only a line with many bytes and blanks can have many.
    blanks = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "), F.lit("")))
    long = (F.octet_length(line) > 2 * LONG_LINE_WORDS) & (blanks >= LONG_LINE_WORDS) & (word_count(line) > LONG_LINE_WORDS)
    return both.select(
        "doc_id", "version", "first",
        F.when(F.col("both.next").isNotNull(), F.xxhash64("both.line", "both.next")).alias("pair"), F.when(long, F.xxhash64(line)).alias("alone"),
    )


def chunks(hashes: DataFrame) -> DataFrame:
    """``doc_id``, ``version``, ``first`` and ``last`` line and ``digest`` of every chunk."""
    pairs = hashes.filter("pair IS NOT NULL").selectExpr("doc_id", "version", "first", "first + 1 AS last", "pair AS digest")
    return pairs.union(hashes.filter("alone IS NOT NULL").selectExpr("doc_id", "version", "first", "first", "alone"))


def same_document(a: DataFrame, b: DataFrame) -> Column:
    return a["doc_id"].eqNullSafe(b["doc_id"]) & (a["version"] == b["version"])


def unlike_chunks(texts: DataFrame, repeated: DataFrame) -> DataFrame:
    """The digests that chunks of different bytes share."""
    places = repeated.groupBy("doc_id", "version").agg(F.collect_list(F.struct("first", "last", "digest")).alias("places"))
    there = texts.join(places, same_document(texts, places)).select("places", bare_lines(F.col("text")).alias("lines"))
    content = lambda p: F.concat(F.get("lines", p["first"]), F.lit("\n"), F.get("lines", p["last"]))
    read = there.select(F.inline(F.transform("places", lambda p: F.struct(p["digest"].alias("digest"), content(p).alias("content")))))
    return read.distinct().groupBy("digest").count().filter("count > 1").select("digest")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``version`` (a hash of the text) and ``passages``, the ``first`` and ``last`` lines of runs of chunks seen before.

    Of a chunk's occurrences the one in the smallest id, nearest to its start, stays.
    """
    texts = docs.filter("text IS NOT NULL").select("doc_id", F.xxhash64("text").alias("version"), "text")
    hashes = materialize(hash_lines(texts))
    places = chunks(hashes)
    firsts = places.groupBy("digest").agg(F.min(F.struct("doc_id", "version", "first")).alias("kept"), F.count("*").alias("times")).filter("times > 1")
    repeated = materialize(places.join(firsts.drop("times"), "digest"))
    release(hashes)
    unlike = materialize(unlike_chunks(texts, repeated))
    # Where a chunk overlaps its own first occurrence, only what lies behind that goes.
    same = F.col("doc_id").eqNullSafe(F.col("kept.doc_id")) & (F.col("version") == F.col("kept.version"))
    behind = F.when(same, F.greatest("first", F.col("kept.first") + F.col("last") - F.col("first") + 1)).otherwise(F.col("first"))
    again = repeated.join(unlike, "digest", "left_anti").withColumn("first", behind).filter("first <= last")
    lines = F.sort_array(F.array_union(F.collect_list("first"), F.collect_list("last")))  # a chunk has two lines at most
    found = materialize(again.groupBy("doc_id", "version").agg(lines.alias("lines")))
    release(repeated, unlike)
    edge = lambda step: F.filter("lines", lambda line, i: ~F.get("lines", i + step).eqNullSafe(line + step))
    return found.select("doc_id", "version", F.arrays_zip(edge(-1).alias("first"), edge(1).alias("last")).alias("passages"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """The documents as ``document``, with ``kept``, the text without passages seen before, and ``removed``, their ``first`` and ``last`` lines.

    ``removed`` is empty where nothing went. Null texts stay null. Rows that
    repeat an id and text count as one document, and are treated alike.
    """
    seen = repeated_passages(docs)
    rows = docs.select(F.struct(*docs.columns).alias("document"), "text", "doc_id", F.xxhash64("text").alias("version"))
    joined = rows.join(seen, same_document(rows, seen), "left").select("document", "text", "passages")
    part = lambda lines, first, last: F.array_join(F.slice(lines, first + 1, last - first + 1), "")

    def cut(lines: Column) -> Column:
        long = F.filter("passages", lambda p: F.length(part(lines, p["first"], p["last"])) >= LEAST_CHARS)
        return let(long, lambda gone: F.struct(rest(lines, gone).alias("kept"), gone.alias("removed")))

    def rest(lines: Column, gone: Column) -> Column:
        """The lines between each passage and the one before, and those after the last."""
        before = lambda i: F.coalesce(F.get(gone, i - 1)["last"], F.lit(-1))
        between = F.transform(gone, lambda p, i: part(lines, before(i) + 1, p["first"] - 1))
        return F.concat(F.array_join(between, ""), part(lines, before(F.size(gone)) + 1, F.size(lines) - 1))

    result = joined.select("document", "text", F.when(F.col("passages").isNotNull(), let(F.split("text", LINE_END), cut)).alias("cut"))
    return result.select("document", F.coalesce("cut.kept", "text").alias("kept"), F.coalesce("cut.removed", F.array()).alias("removed"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without passages that stand in an earlier document, and how many passages and lines went."""
    lines = F.aggregate("removed", F.lit(0), lambda n, p: n + p["last"] - p["first"] + 1)
    return without_repeats(table(spark, folder, "documents")).select(
        "document.doc_id", F.col("kept").alias("text"), F.size("removed").alias("removed_chunks"), lines.alias("removed_lines")
    )


def line_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their texts cut; those of which nothing is left go."""
    rest = without_repeats(docs).filter("size(removed) = 0 OR trim(kept) <> ''")
    changed = {"text": F.col("kept")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.size("removed") == 0, F.col("document.n_chars")).otherwise(F.length("kept"))
    return rest.select(*[changed.get(name, F.col("document")[name]).alias(name) for name in docs.columns])
