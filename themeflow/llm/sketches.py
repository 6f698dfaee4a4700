"""Fingerprints of documents that tell how much two texts share.

A fingerprint is an invertible Bloom lookup table of the text's paragraphs.
Each paragraph's digest goes into three cells, which keep a count and the XOR of
their digests. Subtracting two tables cell by cell leaves only the digests that
one text has and the other lacks. Cells with one digest give it away; taking
it out of its other cells bares more, until all are known. Where too many
differ for this, the paragraphs are dealt over several tables, and these again where one fails.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from themeflow.llm.common import let, number_rows, table
from themeflow.llm.line_chunks import same_document
from themeflow.session import materialize

#: A paragraph ends with its line, and where a sentence follows that starts with one of these letters. Such
#: cuts depend on the text around them only, and give texts of one line several paragraphs.
PARAGRAPH_END = r"\s*\n\s*|(?<=[.!?]) +(?=[A-C])"
#: A table has three rows of eight cells; three bits of a digest choose its cell in each row.
ROWS, ROW_CELLS, ROW_BITS = 3, 8, 3
#: The lowest bits of a digest are a check of the others. The bits that choose its cells start at the second number.
CHECK_BITS, CELL_BITS = 16, 48
#: A table that fails is dealt over as many as get about so many digests each, but no more than the second number.
#: Those that fail are dealt out again, so often in all; what still fails is compared directly.
TABLE_DIGESTS, MOST_TABLES, DEALINGS = 8, 256, 3
#: Rounds of taking digests out of cells; with as many cells as here, few are needed.
ROUNDS = 6


def checksum(digest: Column) -> Column:
    return F.hash(F.shiftright(digest, CHECK_BITS)).bitwiseAND((1 << CHECK_BITS) - 1).cast("long")


def check(digest: Column) -> Column:
    """Whether a number is one digest: XORs of several hardly ever match their check."""
    return checksum(digest) == digest.bitwiseAND((1 << CHECK_BITS) - 1)


def digest(value: Column) -> Column:
    high = F.xxhash64(value).bitwiseAND(-1 << CHECK_BITS)
    return let(high, lambda h: h.bitwiseOR(checksum(h)))


def paragraphs(text: Column) -> Column:
    """Digests of a text's distinct paragraphs."""
    return F.transform(F.array_distinct(F.filter(F.split(text, PARAGRAPH_END), lambda part: part != "")), digest)


def xor(values: Column, of: Callable[[Column], Column] = lambda value: value) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda sum, value: sum.bitwiseXOR(of(value)))


def cell(n: Column, digest: Column) -> Column:
    return F.struct(n.cast("int").alias("n"), digest.alias("digest"))


def each_cell(value: Callable[[Callable[[Column], Column], Column], Column]) -> Column:
    """An array of ``value(holds, place)`` for every cell, where ``holds(digest)`` tells whether a digest belongs there."""

    def row(number: int) -> Column:
        shift = CELL_BITS + number * ROW_BITS
        chosen = F.array(*[F.lit(c << shift).cast("long") for c in range(ROW_CELLS)])
        holds = lambda bits: lambda digest: digest.bitwiseAND((ROW_CELLS - 1) << shift) == bits
        return F.transform(chosen, lambda bits, i: value(holds(bits), i + number * ROW_CELLS))

    return F.concat(*map(row, range(ROWS)))


def sketch(digests: Column) -> Column:
    """The table of an array of digests."""
    return each_cell(lambda holds, _: let(F.filter(digests, holds), lambda held: cell(F.size(held), xor(held))))


def subtract(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: cell(x["n"] - y["n"], x["digest"].bitwiseXOR(y["digest"])))


def peel(difference: Column) -> Column:
    """``cells`` left over, and how many digests were found that only the first (``added``) or second text (``lacked``) has."""

    def step(state: Column) -> Column:
        found = F.array_distinct(F.filter(state["cells"], lambda c: (F.abs(c["n"]) == 1) & check(c["digest"])))
        return let(found, lambda out: F.when(F.size(out) == 0, state).otherwise(without(state, out)))

    def without(state: Column, out: Column) -> Column:
        def rest(holds, place: Column) -> Column:
            less = lambda old, held: cell(old["n"] - F.aggregate(held, F.lit(0), lambda sum, d: sum + d["n"]), old["digest"].bitwiseXOR(xor(held, lambda d: d["digest"])))
            old = state["cells"][place]
            return let(F.filter(out, lambda d: holds(d["digest"])), lambda held: F.when(F.size(held) == 0, old).otherwise(less(old, held)))

        count = lambda n: F.size(F.filter(out, lambda d: d["n"] == n))
        return F.struct(each_cell(rest).alias("cells"), (state["added"] + count(1)).alias("added"), (state["lacked"] + count(-1)).alias("lacked"))

    start = F.struct(difference.alias("cells"), F.lit(0).alias("added"), F.lit(0).alias("lacked"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, lambda state, _: step(state))


def differences(a: Column, b: Column, difference: Column | None = None, dealt: int = 0) -> Column:
    """How many digests only ``a`` has (``added``), and how many only ``b`` (``lacked``)."""
    counts = lambda added, lacked: F.struct(added.alias("added"), lacked.alias("lacked"))
    if dealt == DEALINGS:
        return counts(F.size(F.array_except(a, b)), F.size(F.array_except(b, a)))

    def over(tables: Column) -> Column:
        # Each dealing reads the digests from another bit on.
        part = lambda digests, i: F.filter(digests, lambda d: F.pmod(F.shiftright(d, CHECK_BITS + 8 * dealt), tables) == i)
        within = lambda i: let(part(a, i), lambda x: let(part(b, i), lambda y: differences(x, y, dealt=dealt + 1)))
        add = lambda sum, i: let(within(i), lambda more: counts(sum["added"] + more["added"], sum["lacked"] + more["lacked"]))
        return F.aggregate(F.sequence(F.lit(0), tables - 1), counts(F.lit(0), F.lit(0)), add)

    def retry() -> Column:
        return let(F.least(F.lit(MOST_TABLES), F.greatest(F.lit(2), F.ceil((F.size(a) + F.size(b)) / TABLE_DIGESTS).cast("int"))), over)

    done = lambda left: F.forall(left["cells"], lambda c: (c["n"] == 0) & (c["digest"] == 0))
    tried = peel(subtract(sketch(a), sketch(b)) if difference is None else difference)
    return let(tried, lambda left: F.when(done(left), counts(left["added"], left["lacked"])).otherwise(retry()))


def likeness(a: Column, b: Column, difference: Column) -> Column:
    """The share of two texts' distinct paragraphs that both have; 1 if neither has any."""
    shared = lambda d: (F.size(a) - d["added"]) / (F.size(a) + d["lacked"])
    return let(differences(a, b, difference), lambda d: F.when(F.size(a) + d["lacked"] > 0, shared(d)).otherwise(F.lit(1.0)))


def as_text(cells: Column) -> Column:
    """A table as a string of fixed length."""
    digits = lambda value, n: F.substring(F.lpad(F.hex(value), 16, "0"), 17 - n, n)
    return F.base64(F.unhex(F.array_join(F.transform(cells, lambda c: F.concat(digits(c["n"].cast("long"), 8), digits(c["digest"], 16))), "")))


def neighbours(texts: DataFrame) -> DataFrame:
    """``doc_id`` and ``version`` of every document, and those and the length of the one before it by id; before the first comes the last."""
    numbered = number_rows(texts.select("doc_id", "version", F.length("text").alias("n_chars")).distinct(), ["doc_id", "version"])
    following = F.pmod(F.col("row") + 1, F.lit(max(1, numbered.count())))
    before = numbered.select(following.alias("row"), F.struct("doc_id", "version", "n_chars").alias("before"))
    return materialize(numbered.join(before, "row").select("doc_id", "version", "before"))


def edited_pairs(docs: DataFrame) -> DataFrame:
    """Every document with an edited text, and the digests of its own, the edited and the next document's paragraphs.

    The edit replaces the last half of a text by the start of the next
    document, by ascending id. Null texts count as empty. Rows that repeat an id and text are one document to their neighbours.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("version", F.xxhash64("text"))
    links = neighbours(texts)
    known = texts.join(links, same_document(texts, links)).select(texts["doc_id"], texts["version"], "text", "before")
    half = F.floor(F.col("before.n_chars") / 2).cast("int")
    heads = known.select("before.doc_id", "before.version", F.struct(F.left("text", half).alias("head"), paragraphs(F.col("text")).alias("digests")).alias("next"))
    heads = heads.groupBy("doc_id", "version").agg(F.any_value("next").alias("next"))
    n = F.length("text")
    edited = F.concat(F.left("text", (n - F.floor(n / 2)).cast("int")), "next.head")
    own = texts.join(heads, same_document(texts, heads)).select(texts["doc_id"], "text", edited.alias("edited"), F.col("next.digests").alias("next"))
    return own.select("doc_id", n.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), paragraphs(F.col("text")).alias("own"), paragraphs(F.col("edited")).alias("edited"), "next")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, and how alike its own is to that and to the next document's."""
    pairs = edited_pairs(table(spark, folder, "documents"))
    made = pairs.select("*", *[sketch(F.col(name)).alias(f"{name}_cells") for name in ("own", "edited", "next")])
    like = lambda other: likeness(F.col("own"), F.col(other), subtract(F.col("own_cells"), F.col(f"{other}_cells")))
    return made.select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("own_cells")).alias("fingerprint"), as_text(F.col("edited_cells")).alias("edited_fingerprint"),
        like("edited").alias("near_edited"), like("next").alias("near_next"),
    )
