"""Conversations for training, from trees of replies.

Messages answer other messages, so a conversation is a tree, and each path from
its first message to one that nobody answered can be read as a dialogue. Paths
are found by joining the table of replies with itself: each round doubles the
distance over which a message knows its ancestors, so even very long threads
take few rounds. The best paths by mean score are formatted as text, with the
places of the assistant's words, from which a model learns.

Control strings inside a message are escaped by a backslash and come back when
the text is read. Null roles, texts and scores count as empty or 0. Everything
is made of DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.spans import blocks, bound, cut
from tarmac.llm.tables import stored

BEGIN, END, BREAK = "<|im_start|>", "<|im_end|>", "<|br|>"
LEARNT_ROLE = "assistant"


def escape(text: Column) -> Column:
    """No control string is left in the result: each ``<|``, with any backslashes between, gets one more."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def threads(turns: DataFrame) -> DataFrame:
    """Messages of plain conversations (conv_id, turn, role, text), where each turn answers the one before.

    Rows of equal turn follow each other by role and text; repeated rows are messages of their own.
    """
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")).cast("long")
    numbered = turns.select("conv_id", "role", "text", place.alias("message_id"))
    return numbered.select("conv_id", "message_id", F.when(F.col("message_id") > 1, F.col("message_id") - 1).alias("parent_id"), "role", "text", F.lit(0.0).alias("score"))


def paths(messages: DataFrame) -> DataFrame:
    """Rows (conv_id, leaf_id, message_id, height): the messages of every path, height counted from its last one.

    A message whose parent is unknown begins a path. Replies in a circle raise
    ValueError.
    """
    ids = messages.select("conv_id", "message_id")
    parents = messages.select("conv_id", "message_id", F.col("parent_id").alias("up")).join(ids.withColumnRenamed("message_id", "up"), ["conv_id", "up"], "left_semi")
    jumps, distance, most = [stored(parents.select("conv_id", "message_id", "up"), "replies")], 1, messages.count()
    while not jumps[-1].isEmpty():
        if distance > most:
            raise ValueError("some replies answer each other in a circle")
        last = jumps[-1]
        beyond = last.select("conv_id", F.col("message_id").alias("up"), F.col("up").alias("further"))
        jumps.append(stored(last.join(beyond, ["conv_id", "up"]).select("conv_id", "message_id", F.col("further").alias("up")), "replies"))
        distance *= 2
    answered = messages.where("parent_id is not null").select("conv_id", F.col("parent_id").alias("message_id"))
    leaves = ids.join(answered, ["conv_id", "message_id"], "left_anti")
    out = leaves.select("conv_id", F.col("message_id").alias("leaf_id"), "message_id", F.lit(0).cast("long").alias("height"))
    for k, jump in enumerate(jumps[:-1]):
        further = out.join(jump, ["conv_id", "message_id"]).select("conv_id", "leaf_id", F.col("up").alias("message_id"), F.col("height") + (1 << k))
        out = stored(out.union(further), "paths")
    return out


def rooted(messages: DataFrame) -> DataFrame:
    """The messages (conv_id, message_id, parent_id) that lead back to one without a parent, none missing on the way.

    Each round doubles the distance over which a message knows its ancestors. When a
    round settles no message, what is left answers itself in a circle.
    """
    known = stored(messages.select("conv_id", "message_id", F.col("parent_id").alias("up")), "ancestors")
    waiting = None
    while (left := known.where("up is not null").count()) and left != waiting:
        waiting = left
        above = known.select("conv_id", F.col("message_id").alias("up"), F.col("up").alias("further"), F.lit(True).alias("found"))
        # A missing ancestor leaves the message out from then on.
        met = known.join(above, ["conv_id", "up"], "left").where("up is null or found")
        known = stored(met.select("conv_id", "message_id", F.col("further").alias("up")), "ancestors")
    return messages.join(known.where("up is null").select("conv_id", "message_id"), ["conv_id", "message_id"], "left_semi")


def ranked_branches(messages: DataFrame) -> DataFrame:
    """One row for each path from a root to a message that none answers (conv_id, leaf_id, path, messages, branch_score, branch_rank).

    messages: conv_id, message_id, parent_id, score. The score is the mean over the
    path's messages that have one. Messages that don't lead back to a root are in no
    branch. Of branches with equal scores the one with the smaller leaf_id comes first.
    """
    tree = stored(rooted(messages.select("conv_id", "message_id", "parent_id", "score")).select("conv_id", "message_id", "parent_id", "score"), "trees")
    along = paths(tree).join(tree.select("conv_id", "message_id", "score"), ["conv_id", "message_id"])
    ids = F.transform(F.array_sort(F.collect_list(F.struct((-F.col("height")).alias("place"), "message_id"))), lambda m: m["message_id"])
    score = F.try_divide(F.sum("score"), F.count("score")).cast("double")
    out = along.groupBy("conv_id", "leaf_id").agg(ids.alias("path"), F.count("*").cast("int").alias("messages"), score.alias("branch_score"))
    return out.withColumn("branch_rank", F.row_number().over(Window.partitionBy("conv_id").orderBy(F.desc_nulls_last("branch_score"), "leaf_id")))


def format_conversations(messages: DataFrame, best: int | None = None) -> DataFrame:
    """Rows (conv_id, leaf_id, score, formatted, learnt), one for each path.

    messages: conv_id, message_id, parent_id, role, text, score. ``best`` keeps
    that many paths of each conversation, by mean score and then by leaf_id;
    without it all stay. learnt lists the places of assistant texts in formatted.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    head = F.concat(F.lit(BEGIN), F.replace(escape(role), F.lit("\n"), F.lit(BREAK)), F.lit("\n"))
    said = messages.select(
        "conv_id",
        "message_id",
        F.coalesce("score", F.lit(0.0)).alias("score"),
        F.concat(head, escape(text), F.lit(END + "\n")).alias("said"),
        F.char_length(head).alias("head_chars"),
        (role == LEARNT_ROLE).alias("is_learnt"),
    )
    along = paths(messages).join(said, ["conv_id", "message_id"])
    # Where each message ends in its path's text; adding up along a list inside one row would copy the list each time.
    end = F.sum(F.char_length("said")).over(Window.partitionBy("conv_id", "leaf_id").orderBy(F.desc("height")))
    learnt = F.struct((end - F.char_length("said") + F.col("head_chars")).cast("int").alias("start"), (end - len(END) - 1).cast("int").alias("end"))
    placed = along.select("conv_id", "leaf_id", "score", F.struct((-F.col("height")).alias("place"), "said", F.when(F.col("is_learnt"), learnt).alias("learnt")).alias("turn"))
    whole = placed.groupBy("conv_id", "leaf_id").agg(F.avg("score").alias("score"), F.array_sort(F.collect_list("turn")).alias("turns"))
    if best is not None:
        rank = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.desc("score"), "leaf_id"))
        whole = whole.withColumn("rank", rank).where(F.col("rank") <= best)
    places = F.filter("turns.learnt", lambda place: place.isNotNull())
    return whole.select("conv_id", "leaf_id", "score", F.array_join("turns.said", "").alias("formatted"), places.alias("learnt"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) list that a formatted conversation holds."""
    parts = F.split(formatted, r"<\|im_start\|>", -1)
    role = lambda part: unescape(F.replace(F.substring_index(part, "\n", 1), F.lit(BREAK), F.lit("\n")))
    head = lambda part: F.char_length(F.substring_index(part, "\n", 1)) + 1
    text = lambda part: unescape(F.substring(part, head(part) + 1, F.char_length(part) - head(part) - len(END) - 1))
    return F.transform(F.slice(parts, 2, F.size(parts)), lambda part: F.struct(role(part).alias("role"), text(part).alias("text")))


def read_learnt(formatted: Column, learnt: Column) -> Column:
    """The texts under the learnt places, end to end."""
    texts = lambda parts: F.transform(learnt, lambda s: unescape(cut(parts, s["start"], s["end"])))
    return F.array_join(bound(blocks(formatted), texts), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats plain conversations, reads them back, and returns counts and digests of what was read."""
    out = format_conversations(threads(turns))
    read = out.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), read_learnt(F.col("formatted"), F.col("learnt")).alias("learnt"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.char_length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
