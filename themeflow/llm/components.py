"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from themeflow.session import materialize, release


def connected(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the links ``(a, b)``; ``root`` is the component's smallest node.

    Each round hangs every node's larger neighbours, then its smaller ones,
    on the smallest node it knows. The links of a component become a star in
    a logarithmic number of rounds. Rounds are stored, and only a count and a
    checksum of the links reach the driver.
    """
    count = {"links": F.count("*"), "sum": F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))}
    state = dict(count)
    stored = materialize(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), observe=state)
    while state["links"]:
        both = stored.union(stored.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("l"))
        after = dict(count)
        shorter = materialize(small.select("l.*").filter("a <> b").distinct(), observe=after)
        release(stored)
        stored = shorter
        if after == state:
            break
        state = after
    return stored.select(F.col("a").alias("node"), F.col("b").alias("root")).union(stored.select("b", "b").distinct())
