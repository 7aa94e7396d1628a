"""Format conversations as prefix trees for training.

Conversations that begin with the same turns share them: the turns of all
conversations form trees, written depth first, each turn once. A turn carries its
place in the output, its position in the conversation, and the interval of output
that may attend to it, which is the turn itself and all its continuations. A token
attends to exactly those earlier tokens whose interval holds it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .staging import staged, with_running_total

TURN_START, ROLE_END, TURN_END = "<|start|>", "<|text|>", "<|end|>"
LEARNED_ROLE = "assistant"

#: Control strings of common chat templates; none is left whole in a formatted text.
CONTROL = r"<\||\|>|<s>|</s>|<<SYS>>|<</SYS>>|\[INST\]|\[/INST\]|\[/?[A-Z_]+\]"


def escaped(text: Column) -> Column:
    """Double each backslash, and put one after the first character of each control string."""
    text = F.regexp_replace(text, r"\\", r"\\\\")
    return F.regexp_replace(text, rf"(?={CONTROL})(.)", r"$1\\")


def unescaped(text: Column) -> Column:
    """The text before ``escaped``."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _keyed(turns: DataFrame) -> DataFrame:
    """Number the turns of each conversation and key each by all turns up to it. Add the
    key of the turn before (parent) and of the conversation's last turn (last)."""
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    turns = turns.withColumn("depth", F.row_number().over(order))
    for name, salt in (("k1", 1), ("k2", 2)):
        turns = turns.withColumn(name, F.bit_xor(F.xxhash64(F.lit(salt), "depth", "role", "text")).over(so_far))
    key = F.concat(F.lpad(F.hex("k1"), 16, "0"), F.lpad(F.hex("k2"), 16, "0"))
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (turns.withColumn("key", key).withColumn("parent", F.lag("key").over(order))
            .withColumn("last", F.last("key").over(whole)).drop("k1", "k2"))


def _first_written(turns: DataFrame) -> DataFrame:
    """For each key, the number of the first conversation that holds it.

    Conversations are numbered in the order of their routes: the first turn and each
    turn that other conversations continue differently. Those that share turns are then
    neighbours, so trees come out depth first when each conversation adds its new turns.
    Turns without alternatives add nothing to a route, however long a conversation is.
    """
    # equal conversations end in the same key and count once
    steps = staged(turns.groupBy("last", "depth").agg(F.min("key").alias("key"), F.min("parent").alias("parent")), "steps")
    forks = steps.where("parent is not null").groupBy("parent").agg(F.min("key").alias("lo"), F.max("key").alias("hi"))
    # written first: the join then reads plain shuffles, and Spark splits a turn with very many continuations
    forks = staged(forks.where("lo < hi").select("parent"), "forks")
    choices = steps.where("parent is null").select("last", "depth", "key").unionByName(
        steps.join(forks, "parent").select("last", "depth", "key"))
    routes = choices.groupBy("last").agg(F.array_sort(F.collect_list(F.struct("depth", "key"))).alias("route"))
    routes = routes.select("last", F.col("route.key").alias("route"), F.lit(1).cast("long").alias("one"))
    numbers = staged(with_running_total(routes, [F.col("route"), F.col("last")], "one", "number").select("last", "number"), "routes")
    return steps.join(numbers, "last").groupBy("key").agg(F.min("number").alias("first"))


def prefix_trees(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the turns of the trees and which turns make up each conversation.

    Turns have key, depth, role, body (the escaped text), formatted, start and end in
    the output, position (characters before it in its conversation), attended_until,
    and learned, whether the loss counts the body. Members have conv_id, depth and key.

    A null text or role is empty. Turns are read in order of turn (null last), role and text; a
    repeated row is a turn of its own. Rows without a conv_id form one conversation.
    """
    turns = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    turns = staged(_keyed(turns), "turns")
    members = turns.select("conv_id", "depth", "key")
    formatted = F.concat(F.lit(TURN_START), escaped(F.col("role")), F.lit(ROLE_END), F.col("body"), F.lit(TURN_END))
    nodes = (turns.groupBy("key").agg(*[F.min(c).alias(c) for c in ("depth", "role", "text")])
             .join(_first_written(turns), "key")
             .withColumn("body", escaped(F.col("text"))).drop("text").withColumn("formatted", formatted)
             .withColumn("size", F.length("formatted").cast("long")))
    nodes = staged(with_running_total(nodes, [F.col("first"), F.col("depth")], "size", "start"), "nodes")
    # turns before and after one in its conversations tell its position and where its continuations end
    placed = members.join(nodes.select("key", "size", (F.col("start") + F.col("size")).alias("end")), "key")
    before = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    onward = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    placed = placed.select("key", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("position"),
                           F.max("end").over(onward).alias("until"))
    placed = placed.groupBy("key").agg(F.min("position").alias("position"), F.max("until").alias("attended_until"))
    nodes = nodes.join(placed, "key").select(
        "key", "depth", "role", "body", "formatted", "start", (F.col("start") + F.col("size")).alias("end"),
        "position", "attended_until", (F.col("role") == LEARNED_ROLE).alias("learned"))
    return nodes, members


def read_conversations(nodes: DataFrame, members: DataFrame) -> DataFrame:
    """Put each conversation together again from the trees: conv_id, its turns with
    role and text as given, its number of characters in the output, and the text under
    the loss mask."""
    body = F.regexp_extract("formatted", r"(?s)<\|text\|>(.*)<\|end\|>$", 1)
    role = F.regexp_extract("formatted", r"(?s)^<\|start\|>(.*?)<\|text\|>", 1)
    read = nodes.select("key", F.struct(unescaped(role).alias("role"), unescaped(body).alias("text"), "learned",
                                        (F.col("end") - F.col("start")).alias("size")).alias("t"))
    turns = F.transform(F.array_sort(F.collect_list(F.struct("depth", "t"))), lambda x: x["t"])
    together = members.join(read, "key").groupBy("conv_id").agg(turns.alias("turns"), F.sum("t.size").alias("formatted_chars"))
    learned = F.transform(F.filter("turns", lambda x: x["learned"]), lambda x: x["text"])
    return together.withColumn("loss_text", F.array_join(learned, ""))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, read them back from the trees and describe what was read."""
    read = read_conversations(*prefix_trees(conversations))
    lines = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
                       "formatted_chars")
