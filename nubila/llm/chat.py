"""Chat formatting of reply trees.

Messages form trees by their parents.  Repeated self-joins double the distance
that each message knows its ancestor at, so a thread of any length takes a few
rounds; the same tables then unroll the path from the root to each chosen leaf.
Branches are ranked by the mean score of their messages, and each chosen path
becomes one conversation in a template that marks turns::

    <|im_start|>role
    text<|im_end|>

Control strings inside a text are escaped with a backslash after ``<``, which
``read_turns`` takes away again.  The loss mask covers the assistant's texts.

Defined cases: a null role or text counts as empty; a message whose parent is
missing is a root; messages in a circle have no root and belong to no path; of
branches with equal scores the one with the smallest leaf goes first; repeated
rows of a conversation are turns of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nubila.llm.common import saved

START, END = "<|im_start|>", "<|im_end|>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _role(role: Column) -> Column:
    """A role fits on one line."""
    return escaped(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _plain_role(role: Column) -> Column:
    return F.replace(F.replace(unescaped(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def thread_of_turns(df: DataFrame, conversation: str = "conv_id", turn: str = "turn") -> DataFrame:
    """Messages ``tree, node, parent, role, text, score`` of conversations without branches."""
    order = Window.partitionBy("tree").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    rows = df.select(F.col(conversation).alias("tree"), F.col(turn).alias("turn"), "role", "text")
    rows = rows.withColumn("node", F.row_number().over(order).cast("long"))
    return rows.select(
        "tree", "node", F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"), "role", "text", F.lit(0.0).alias("score")
    )


def chosen_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """``tree, leaf, node, back`` for the ``branches`` best paths of each tree; ``back`` counts up from the leaf."""
    known = messages.select("tree", F.col("node").alias("parent")).distinct()
    with_parent = messages.select("tree", "node", "parent", "score").join(
        known.withColumn("known", F.lit(True)), ["tree", "parent"], "left"
    )
    step = with_parent.select(
        "tree", "node", F.when(F.col("known"), F.col("parent")).alias("up"), F.coalesce("score", F.lit(0.0)).alias("gain"), F.lit(1).cast("long").alias("length")
    )
    jumps, rounds = [saved(step, "ancestors")], messages.count().bit_length()
    while len(jumps) <= rounds and jumps[-1].where("up is not null").limit(1).count():
        far = jumps[-1].select("tree", F.col("node").alias("up"), F.col("up").alias("up2"), F.col("gain").alias("gain2"), F.col("length").alias("length2"))
        longer = jumps[-1].join(far, ["tree", "up"], "left").select(
            "tree",
            "node",
            F.col("up2").alias("up"),
            (F.col("gain") + F.coalesce("gain2", F.lit(0.0))).alias("gain"),
            (F.col("length") + F.coalesce("length2", F.lit(0))).alias("length"),
        )
        jumps.append(saved(longer, "ancestors"))
    parents = jumps[0].select("tree", F.col("up").alias("node")).where("node is not null").distinct()
    leaves = jumps[-1].where("up is null").join(parents, ["tree", "node"], "left_anti")
    best = Window.partitionBy("tree").orderBy(F.desc(F.col("gain") / F.col("length")), "node")
    path = leaves.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= branches)
    path = path.select("tree", F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("back"))
    for k in reversed(range(len(jumps) - 1)):
        above = path.join(jumps[k].where("up is not null").select("tree", "node", "up"), ["tree", "node"])
        longer = path.union(above.select("tree", "leaf", F.col("up").alias("node"), F.col("back") + (1 << k)))
        path = saved(longer, "paths")  # else the plan doubles each round
    return path


def formatted(messages: DataFrame, branches: int = 1) -> DataFrame:
    """``tree, leaf, text, loss`` for each chosen path; ``loss`` lists the spans that count for training.

    ``messages`` has ``tree, node, parent, role, text, score``, with ``node``
    unique in its tree.  Spans are in code points, the end exclusive.
    """
    messages = saved(messages.fillna("", ["role", "text"]), "messages")
    turns = chosen_paths(messages, branches).join(messages.select("tree", "node", "role", "text"), ["tree", "node"])
    head = F.concat(F.lit(START), _role(F.col("role")), F.lit("\n"))
    turns = turns.select("tree", "leaf", "back", "role", head.alias("head"), escaped(F.col("text")).alias("body"))
    turns = turns.withColumn("piece", F.concat("head", "body", F.lit(END + "\n")))
    before = Window.partitionBy("tree", "leaf").orderBy(F.desc("back")).rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("piece")).over(before), F.lit(0)) + F.length("head")
    turns = turns.withColumn("start", start)
    span = F.struct(F.col("start"), (F.col("start") + F.length("body")).alias("end"))
    pieces = F.sort_array(F.collect_list(F.struct((-F.col("back")).alias("place"), F.col("piece"))))
    return turns.groupBy("tree", "leaf").agg(
        F.array_join(F.transform(pieces, lambda x: x["piece"]), "").alias("text"),
        F.sort_array(F.collect_list(F.when(F.col("role") == "assistant", span))).alias("loss"),
    )


def read_turns(text: Column) -> Column:
    """The turns of a formatted conversation: an array of ``role`` and ``text`` as they were."""
    pieces = F.split(text, r"<\|im_end\|>\n")
    turn = F.slice(pieces, F.lit(1), F.size(pieces) - 1)

    def parsed(piece: Column) -> Column:
        parts = F.split(F.substring(piece, F.lit(len(START) + 1), F.length(piece)), "\n", 2)
        return F.struct(_plain_role(F.get(parts, F.lit(0))).alias("role"), unescaped(F.get(parts, F.lit(1))).alias("text"))

    return F.transform(turn, parsed)


def read_loss_texts(text: Column, loss: Column) -> Column:
    """The texts under the loss mask, as they were before escaping."""


    def cut(span: Column) -> Column:
        return F.substring(text, (span["start"] + 1).cast("int"), (span["end"] - span["start"]).cast("int"))

    return F.transform(loss, lambda span: unescaped(cut(span)))


def read_back(conversations: DataFrame) -> DataFrame:
    """Sizes and digests of written conversations, from what their text and loss mask say."""
    turns = F.transform(read_turns(F.col("text")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.array_join(read_loss_texts(F.col("text"), F.col("loss")), "")
    return conversations.select(
        F.col("tree").alias("conv_id"),
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
