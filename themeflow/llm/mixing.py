"""Mix sources to target shares by Pareto order sampling.

Every source gets a target number of words. Its documents expect a share of
that target which grows with their length class; whole expected copies are
certain, and the remaining fractions are inclusion odds. Documents are then
ranked by random odds divided by inclusion odds, and the first ones are taken
until the source's target is reached. The ranking variable depends on the
document alone, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from themeflow.llm.common import table, word_count
from themeflow.session import materialize

#: Weights of the sources in code-point order of their names, repeated as often as needed.
SOURCE_WEIGHTS = (5, 2, 1)
#: A source, and each of its documents, is repeated at most so often.
MOST_COPIES = 3
#: Slices of the ranking variable; the cut is first found between slices, then within one.
SLICES = 1024
SEED = 42


def fill(df: DataFrame, group: list[str], weight: str, cap: str, total: str, name: str) -> DataFrame:
    """Split ``total`` by ``weight`` within each group, giving no row more than ``cap``.

    What a capped row leaves goes to the others by weight. Rows are taken in
    order of cap over weight: a row is capped if the share per weight that
    is left when its turn comes would lift it above its cap.
    """
    turn = Window.partitionBy(*group).orderBy(F.col(cap) / F.col(weight), *[c for c in df.columns if c not in group])
    before, whole = turn.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(*group)
    zero = F.lit(0.0)
    df = df.withColumn("_cap", F.coalesce(F.sum(cap).over(before), zero)).withColumn("_weight", F.coalesce(F.sum(weight).over(before), zero))
    left = (F.col(total) - F.col("_cap")) / (F.sum(weight).over(whole) - F.col("_weight"))
    df = df.withColumn("_full", F.col(cap) <= F.col(weight) * left)
    open_weight = F.sum(F.when(~F.col("_full"), F.col(weight))).over(whole)
    given = F.coalesce(F.sum(F.when(F.col("_full"), F.col(cap))).over(whole), zero)
    share = F.when(F.col("_full"), F.col(cap)).otherwise(F.col(weight) * (F.col(total) - given) / open_weight)
    return df.withColumn(name, share.cast("double")).drop("_cap", "_weight", "_full")


def length_class(size: Column) -> Column:
    """Documents of similar length, by doubling; also their weight, so that longer documents are preferred mildly."""
    return F.floor(F.log2(size + 1)).cast("int")


def measure(docs: DataFrame, *keep: Column) -> DataFrame:
    """What the mix needs to know of each document, beside the columns to keep."""
    return docs.select(*keep, "source", word_count(F.col("text")).alias("size"), F.xxhash64(F.lit(SEED), "doc_id", "text").alias("chance"))


def rank(chance: Column, odds: Column) -> Column:
    """Pareto ranking variable: the random odds of a 64-bit hash over the inclusion odds."""
    share = (F.shiftrightunsigned(chance, 12) + F.lit(0.5)) / F.lit(float(1 << 52))
    return share / (1 - share) / odds


def plan_mix(sizes: DataFrame, weights=SOURCE_WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Decide the mix of a stored table of measured documents.

    Returns a row per source and length class: ``source``, ``class``,
    ``source_size``, ``target``, certain ``copies``, ``odds`` of one more, and
    the source's ``cut``: documents whose random odds over inclusion odds lie
    below it are taken once more. ``extra`` is the rank of one document beyond the cut which
    brings the total nearest to the target, where one does.
    """
    classes = sizes.groupBy("source", length_class(F.col("size")).alias("class")).agg(F.sum("size").cast("double").alias("words"))
    # One row per source, then one per source and length class: both small whatever the number of documents.
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    shares = F.array(*[F.lit(float(w)) for w in weights])
    sources = (
        classes.groupBy("source").agg(F.sum("words").alias("source_size"))
        .withColumn("weight", F.element_at(shares, ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")))
        .withColumn("cap", F.col("source_size") * most)
        .withColumn("total", F.sum("source_size").over(Window.partitionBy()))
    )
    sources = fill(sources, [], "weight", "cap", "total", "target").select("source", "source_size", "target")
    classes = (
        classes.filter("words > 0").join(sources, classes["source"].eqNullSafe(sources["source"])).drop(sources["source"])
        .withColumn("weight", F.col("words") * F.col("class")).withColumn("cap", F.col("words") * most)
    )
    expected = F.col("share") / F.col("words")
    classes = (
        fill(classes, ["source"], "weight", "cap", "target", "share")
        .withColumn("copies", F.least(F.floor(expected + 1e-9), F.lit(most)).cast("int"))
        .withColumn("odds", F.greatest(expected - F.col("copies"), F.lit(0.0)))
        .withColumn("odds", F.when(F.col("odds") > 1e-9, F.col("odds") / (1 - F.col("odds"))))
        .withColumn("rest", F.col("target") - F.sum(F.col("copies") * F.col("words")).over(Window.partitionBy("source")))
        .select("source", "class", "source_size", "target", "copies", "odds", "rest")
    )
    classes = materialize(classes.coalesce(1))
    ranked = _ranked(sizes, classes).filter("rank IS NOT NULL AND size > 0").select("source", "size", "rank", "rest")

    # The slice in which the running total passes what is left of the target.
    position = F.floor(F.col("rank") / (1 + F.col("rank")) * SLICES)
    upto = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (
        ranked.groupBy("source", position.alias("slice"), "rest").agg(F.sum("size").alias("words"))
        .withColumn("before", F.coalesce(F.sum("words").over(upto), F.lit(0)))
        .filter("before <= rest AND before + words > rest").select("source", "slice", "before")
    )
    slices = materialize(slices.coalesce(1))
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    inside = ranked.join(slices, same(ranked, slices) & (position == slices["slice"])).drop(slices["source"])
    # Equal ranks stand for equal rows, which are taken together.
    running = Window.partitionBy("source").orderBy("rank").rangeBetween(Window.unboundedPreceding, 0)
    cuts = (
        inside.withColumn("sum", F.col("before") + F.sum("size").over(running))
        .groupBy("source", "rest", "before")
        .agg(F.min(F.when(F.col("sum") > F.col("rest"), F.col("rank"))).alias("cut"), F.max(F.when(F.col("sum") <= F.col("rest"), F.col("sum"))).alias("sum"))
        .select("source", "cut", (F.col("rest") - F.coalesce("sum", "before")).alias("gap"))
    )
    cuts = materialize(cuts.coalesce(1))
    beyond = ranked.join(cuts, same(ranked, cuts) & (ranked["rank"] >= cuts["cut"])).drop(cuts["source"])
    nearest = beyond.groupBy("source").agg(F.min(F.struct(F.abs(F.col("gap") - F.col("size")).alias("off"), "rank")).alias("best"), F.first("gap").alias("gap"))
    nearest = nearest.filter("best.off < gap").select("source", F.col("best.rank").alias("extra"))
    decided = classes.join(cuts, same(classes, cuts), "left").drop(cuts["source"]).drop("gap", "rest")
    return materialize(decided.join(nearest, same(decided, nearest), "left").drop(nearest["source"]).coalesce(1))


def _ranked(sizes: DataFrame, classes: DataFrame) -> DataFrame:
    """Every document with the decisions on its source and length class, and its rank."""
    alike = sizes["source"].eqNullSafe(classes["source"]) & (length_class(sizes["size"]) == classes["class"])
    return sizes.join(classes, alike, "left").drop(classes["source"]).withColumn("rank", rank(F.col("chance"), F.col("odds")))


def apply_mix(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``times``, how often the mix takes each document: its certain copies, and one more up to the cut."""
    more = (F.col("rank") < F.coalesce("cut", F.lit(float("inf")))) | (F.col("rank") == F.col("extra"))
    times = F.coalesce("copies", F.lit(0)) + F.coalesce(more, F.lit(False)).cast("int")
    return _ranked(sizes, plan.drop("source_size", "target")).select(*sizes.columns, times.alias("times"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all documents takes from each, beside its size and its source's size and target.

    Null texts have size 0. Documents without words are never taken; a null
    source is a source of its own, the last. Rows alike in id, source and
    text are taken alike.
    """
    sizes = materialize(measure(table(spark, folder, "documents"), F.col("doc_id")))
    plan = plan_mix(sizes)
    sources = plan.select("source", "source_size", "target").distinct()
    mixed = apply_mix(sizes, plan)
    return mixed.join(sources, mixed["source"].eqNullSafe(sources["source"]), "left").select(
        "doc_id", "size", F.coalesce("source_size", F.lit(0)).cast("long").alias("source_size"),
        F.coalesce("target", F.lit(0.0)).alias("target"), (F.col("size") * F.col("times")).alias("taken"), mixed["source"], "times",
    )


def mix_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents of the mix, each repeated as often as it is taken."""
    plan = plan_mix(materialize(measure(docs)))
    mixed = apply_mix(measure(docs, F.struct(*docs.columns).alias("document")), plan).filter("times > 0")
    return mixed.select("document", F.explode(F.sequence(F.lit(1), "times"))).select("document.*")
