"""Training conversations from reply trees, with DataFrame operations only.

Messages that answer one another form trees.  Every path from a root to a leaf
is one possible conversation; self-joins of the ancestor table, doubled in
reach each time, enumerate the paths in logarithmically many steps.  Branches
are ranked by the score of their messages and each chosen one is formatted as
one text, with a mask of the characters that a model learns to produce.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cardwatch.llm.texts import stored

# Control strings of the template; all begin with the same two characters, which no text keeps unescaped.
TURN, SAYS, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """Make control strings harmless: a backslash is doubled and stands between the two signs that open one."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def reply_paths(messages: DataFrame) -> DataFrame:
    """All (tree_id, leaf, node_id, above) where ``above`` is the distance of the node from its leaf.

    Needs ``tree_id``, ``node_id`` (unique in its tree) and ``parent_id``, null
    or unknown for a root.  Replies must not form a circle.
    """
    nodes = messages.select("tree_id", "node_id", "parent_id")
    known = nodes.select("tree_id", F.col("node_id").alias("parent_id"))
    jumps = stored(nodes.join(known, ["tree_id", "parent_id"]).select("tree_id", "node_id", F.col("parent_id").alias("up")), "reply-parents")
    leaves = nodes.join(jumps.select("tree_id", F.col("up").alias("node_id")), ["tree_id", "node_id"], "left_anti")
    paths = stored(leaves.select("tree_id", F.col("node_id").alias("leaf"), "node_id", F.lit(0).cast("long").alias("above")), "reply-leaves")
    reach = 1
    # Each step adds the ancestors that lie up to twice as far away.
    while not jumps.isEmpty():
        further = paths.join(jumps, ["tree_id", "node_id"]).select("tree_id", "leaf", F.col("up").alias("node_id"), (F.col("above") + reach).alias("above"))
        paths = stored(paths.unionByName(further), "reply-paths")
        second = jumps.select("tree_id", F.col("node_id").alias("up"), F.col("up").alias("top"))
        jumps = stored(jumps.join(second, ["tree_id", "up"]).select("tree_id", "node_id", F.col("top").alias("up")), "reply-jumps")
        reach *= 2
    return paths


def best_branches(paths: DataFrame, messages: DataFrame, branches: int) -> DataFrame:
    """Rank the paths of each tree by the mean score of their messages (null: 0; ties: smaller leaf first) and keep the first ones."""
    scored = paths.join(messages.select("tree_id", "node_id", "score"), ["tree_id", "node_id"])
    means = scored.groupBy("tree_id", "leaf").agg(F.avg(F.coalesce("score", F.lit(0.0))).alias("path_score"))
    order = Window.partitionBy("tree_id").orderBy(F.desc("path_score"), "leaf")
    return means.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= branches)


def format_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """One row per chosen path: ``tree_id``, ``leaf``, ``rank``, ``formatted``, ``n_turns`` and ``learned``.

    ``learned`` lists start and length, in characters of ``formatted``, of what
    assistants say.  Null roles and texts count as empty; ``messages`` without
    rows give no conversations; further columns are not read.  Messages with a
    null ``tree_id`` form one tree, like those of any other id.
    """
    # Joins match a struct that holds null, but not null itself.
    messages = messages.withColumn("tree_id", F.struct("tree_id"))
    paths = reply_paths(messages)
    chosen = best_branches(paths, messages, branches)
    said = messages.select("tree_id", "node_id", escape(F.coalesce("role", F.lit(""))).alias("role"), escape(F.coalesce("text", F.lit(""))).alias("text"))
    turns = paths.join(chosen, ["tree_id", "leaf"]).join(said, ["tree_id", "node_id"])
    head = F.concat(F.lit(TURN), "role", F.lit(SAYS))
    so_far = Window.partitionBy("tree_id", "leaf").orderBy(F.desc("above"))
    turns = turns.withColumn("turn", F.concat(head, "text", F.lit(END + "\n"))).withColumn("stop", F.sum(F.length("turn")).over(so_far))
    text_start = F.col("stop") - F.length("turn") + F.length(head)
    mask = F.when(F.col("role") == "assistant", F.struct(text_start.alias("start"), F.length("text").cast("long").alias("length")))
    ordered = F.array_sort(F.collect_list(F.struct((-F.col("above")).alias("place"), "turn", mask.alias("mask"))))
    rows = turns.groupBy("tree_id", "leaf", "rank").agg(ordered.alias("turns"))
    return rows.select(
        "tree_id.tree_id",
        "leaf",
        "rank",
        F.array_join("turns.turn", "").alias("formatted"),
        F.size("turns").cast("long").alias("n_turns"),
        F.filter("turns.mask", lambda m: m.isNotNull()).alias("learned"),
    )


def as_reply_trees(conversations: DataFrame) -> DataFrame:
    """Plain conversations as trees without branches: each turn answers the one before it.

    Rows are ordered by ``turn`` (null first), then role and text, so repeated turns have a fixed order.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = conversations.select("conv_id", "role", "text", F.row_number().over(order).cast("long").alias("node_id"))
    return numbered.select(F.col("conv_id").alias("tree_id"), "node_id", (F.col("node_id") - 1).alias("parent_id"), "role", "text", F.lit(0.0).alias("score"))


def read_back(formatted: DataFrame) -> DataFrame:
    """Parse formatted conversations again and digest what they say, to prove that formatting lost nothing.

    ``turns_sha256`` covers role, line feed, text, line feed of each turn;
    ``loss_sha256`` and ``loss_chars`` cover the text under the mask.
    """
    turns = F.filter(F.split("formatted", F.lit("<\\|im_start\\|>")), lambda _, place: place > 0)

    def spoken(turn: Column) -> Column:
        role = F.substring_index(turn, SAYS, 1)
        text = F.substring_index(F.substring_index(turn, SAYS, -1), END, 1)
        return F.concat(unescape(role), F.lit("\n"), unescape(text), F.lit("\n"))

    learned = F.array_join(F.transform("learned", lambda m: unescape(F.substring("formatted", m["start"].cast("int") + 1, m["length"].cast("int")))), "")
    return formatted.withColumn("_learned", learned).select(
        F.col("tree_id").alias("conv_id"),
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform(turns, spoken), ""), 256).alias("turns_sha256"),
        F.length("_learned").cast("long").alias("loss_chars"),
        F.sha2("_learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
