"""Turn trees of replies into training conversations.

Every message may have several replies. Repeated self-joins, each doubling
the distance covered, lead from all messages to their roots; branches are
ranked by their mean score, and the messages of each chosen branch are
formatted as one conversation with a loss mask over the assistant's texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from themeflow.llm.common import let
from themeflow.session import materialize

#: Control strings of the template. Inside texts and roles ``<|`` is written ``<||``, which none of them contains.
START, TEXT, END = "<|start|>", "<|text|>", "<|end|>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def branches(messages: DataFrame, best: int = 1) -> DataFrame:
    """``(tree, leaf, node, depth)`` for every message of each tree's best branches.

    ``messages`` has ``tree`` (never null), ``node``, ``parent`` and ``score``;
    ids are unique within a tree. A message whose parent is null or missing is a root.
    Branches rank by mean score (null: 0), then by length, then by the leaf's
    id. Messages in a cycle belong to no branch.
    """
    score = F.coalesce(F.col("score").cast("double"), F.lit(0.0))
    seen = {"open": F.count("up"), "rows": F.count("*")}
    state = dict(seen)
    steps = [materialize(messages.select("tree", "node", F.col("parent").alias("up"), F.lit(1).alias("depth"), score.alias("total")), observe=state)]
    while state["open"] and 1 << (len(steps) - 1) <= state["rows"]:
        above = steps[-1].select("tree", F.col("node").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"), F.col("total").alias("plus"))
        longer = steps[-1].join(above, ["tree", "up"], "left").select(
            "tree", "node", F.col("next").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), (F.col("total") + F.coalesce("plus", F.lit(0.0))).alias("total")
        )
        state = dict(seen)
        steps.append(materialize(longer, observe=state))
    rooted = steps[-1].filter("up IS NULL").drop("up")
    parents = messages.select("tree", F.col("parent").alias("node")).distinct()
    ranked = Window.partitionBy("tree").orderBy(F.desc(F.col("total") / F.col("depth")), F.desc("depth"), "node")
    leaves = rooted.join(parents, ["tree", "node"], "left_anti").withColumn("place", F.row_number().over(ranked)).filter(F.col("place") <= best)
    path = materialize(leaves.select("tree", F.col("node").alias("leaf"), "node"))
    for step in steps[:-1]:
        up = path.join(step.filter("up IS NOT NULL"), ["tree", "node"]).select("tree", "leaf", F.col("up").alias("node"))
        path = materialize(path.union(up))
    return path.join(rooted.select("tree", "node", "depth"), ["tree", "node"])


def format_conversations(messages: DataFrame, best: int = 1) -> DataFrame:
    """``tree``, ``leaf``, the formatted ``conversation`` and ``loss``, the spans of it that are learned.

    Null roles and texts count as empty, and messages without a tree as one tree. Spans have a ``start`` from 0 and a ``length``, in characters.
    """
    messages = messages.withColumn("tree", F.struct("tree"))  # equal to itself in joins, also around a null
    said = messages.select("tree", "node", *[escape(F.coalesce(c, F.lit(""))).alias(c) for c in ("role", "text")])
    turns = branches(messages, best).join(said, ["tree", "node"])
    head = F.concat(F.lit(START), F.col("role"), F.lit(TEXT))
    before = Window.partitionBy("tree", "leaf").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    turns = turns.withColumn("turn", F.concat(head, "text", F.lit(END))).withColumn("start", F.coalesce(F.sum(F.length("turn")).over(before), F.lit(0)) + F.length(head))
    span = F.struct("start", F.length("text").alias("length"))
    in_order = F.sort_array(F.collect_list(F.struct("depth", "turn", F.when(F.col("role") == LEARNED_ROLE, span).alias("span"))))
    return turns.groupBy("tree", "leaf").agg(in_order.alias("turns")).select(
        "tree.tree", "leaf", F.array_join("turns.turn", "").alias("conversation"), F.filter("turns.span", lambda s: s.isNotNull()).alias("loss")
    )


def read_turns(conversation: Column) -> Column:
    """The roles and texts of a formatted conversation, as they were before formatting."""
    parts = F.split(conversation, r"<\|end\|>")
    turn = lambda t: let(F.split(t, r"<\|text\|>"), lambda p: F.struct(unescape(F.substr(p[0], F.lit(len(START) + 1))).alias("role"), unescape(p[1]).alias("text")))
    return let(parts, lambda p: F.transform(F.slice(p, 1, F.size(p) - 1), turn))


def threads(rows: DataFrame) -> DataFrame:
    """Conversations of numbered turns as trees in which each turn replies to the one before.

    Null turns come last; turns of one number are ordered by role and text.
    """
    in_turn = Window.partitionBy("conv_id").orderBy(*[F.col(c).asc_nulls_last() for c in ("turn", "role", "text")])
    numbered = rows.select(F.col("conv_id").alias("tree"), F.row_number().over(in_turn).alias("node"), "role", "text")
    return numbered.withColumn("parent", F.when(F.col("node") > 1, F.col("node") - 1)).withColumn("score", F.lit(0.0))


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format all conversations, and describe each by what is read back from its formatted text and loss mask.

    Turns without a conversation's id are taken as one conversation.
    """
    formatted = format_conversations(threads(rows))
    turns = read_turns(F.col("conversation"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform("loss", lambda s: unescape(F.substr("conversation", s["start"] + 1, s["length"]))), "")
    read = formatted.select("tree", "conversation", turns.alias("turns"), learned.alias("learned"))
    return read.select(
        F.col("tree").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), F.length("conversation").cast("long").alias("formatted_chars"),
    )
