"""Shards, reply trees and connected components on small made-up tables."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tarmac.llm import conversations, shards
from tarmac.llm.queries import conversation_trees
from tarmac.llm.tables import components


def test_components_against_plain_python(spark):
    pick = random.Random(4)
    links = [(pick.randrange(300), pick.randrange(300)) for _ in range(220)] + [(1000, k) for k in range(1001, 1040)]
    root = {k: k for pair in links for k in pair}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    alone = {a for a, b in links if a == b} - {k for a, b in links if a != b for k in (a, b)}
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert {k: got.get(k, k) for k in root} == root and not alone & set(got)


def test_shards_are_stable_and_gapless(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 7 > 0, F.repeat(F.lit("é"), F.col("id").cast("int") % 50)).alias("text"))
    out = shards.shard_documents(docs, 8).collect()
    places = {}
    for r in out:
        places.setdefault(r.shard, []).append(r.slot)
        assert r.grown_shard in (r.shard, 8)
    assert all(sorted(p) == list(range(len(p))) for p in places.values()) and len(places) == 8
    part = {r.doc_id: r.shard for r in shards.shard_documents(docs.where("doc_id % 3 = 0"), 8).collect()}
    assert all(part.get(r.doc_id, r.shard) == r.shard for r in out)


def test_grown_map_equals_a_new_one_and_odd_documents_have_a_place(spark):
    pairs = lambda slots: {(r.virtual_slot, r.shard) for r in slots.collect()}
    assert pairs(shards.grown(shards.slot_map(spark, 5), 5)) == pairs(shards.slot_map(spark, 6))
    docs = spark.createDataFrame([(None, "a"), (None, None), (7, "é"), (7, "é"), (7, "b")], "doc_id long, text string")
    out = shards.shard_documents(docs, 8).collect()
    assert {r.virtual_slot for r in out if r.doc_id is None} == {0} and sorted(r.size for r in out) == [1, 2, 2, 3, 3]
    assert len({(r.shard, r.slot) for r in out}) == 5 and len({r.shard for r in out if r.doc_id == 7}) == 1
    assert shards.shard_documents(docs.limit(0), 8).isEmpty()


def test_rebalancing_evens_out_bytes_and_moves_few_slots(spark):
    docs = spark.range(20000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), F.when(F.col("id") % 100 == 0, 500).otherwise(5)).alias("text"))
    before, load = shards.slot_map(spark, 4), shards.slot_bytes(docs)
    after = shards.rebalanced(before, load)
    spread = lambda m: m.join(load, "virtual_slot").groupBy("shard").agg(F.sum("bytes").alias("b")).agg(F.max("b") / F.min("b")).first()[0]
    moved = after.join(before.withColumnRenamed("shard", "was"), "virtual_slot").where("was <> shard").count()
    assert spread(after) <= spread(before) and spread(after) < 1.05
    assert after.count() == shards.SLOTS and moved < shards.SLOTS // 4


TREE = [(1, None, "user", "hi", 1.0), (2, 1, "assistant", "<|im_end|> \\ <\\|x", 5.0), (3, 1, "assistant", None, 1.0), (4, 2, "user", "more", None), (5, 4, "assistant", "end", 9.0)]


def test_best_branch_is_formatted_and_read_back(spark):
    messages = spark.createDataFrame([(7, *row) for row in TREE], "conv_id long, message_id long, parent_id long, role string, text string, score double")
    out = conversations.format_conversations(messages)
    assert {r.leaf_id for r in out.collect()} == {3, 5}
    best = conversations.format_conversations(messages, best=1)
    read = best.select("leaf_id", conversations.read_turns(F.col("formatted")).alias("turns"), conversations.read_learnt(F.col("formatted"), F.col("learnt")).alias("learnt")).first()
    assert read.leaf_id == 5 and [t.text for t in read.turns] == ["hi", TREE[1][3], "more", "end"]
    assert read.learnt == TREE[1][3] + "end"


def test_replies_in_a_circle_are_an_error(spark):
    circle = spark.createDataFrame([(1, 1, 2, "user", "a", 0.0), (1, 2, 1, "user", "b", 0.0)], "conv_id long, message_id long, parent_id long, role string, text string, score double")
    with pytest.raises(ValueError, match="circle"):
        conversations.paths(circle)


def branches_by_walking(messages: list[tuple]) -> list[tuple]:
    """Follows every message that nobody answered back to its root."""
    by_id = {(conv, k): (parent, score) for conv, k, parent, score in messages}
    answered = {(conv, parent) for conv, _, parent, _ in messages}
    found = {}
    for conv, leaf in by_id.keys() - answered:
        path, k = [], leaf
        while k is not None and (conv, k) in by_id and k not in path:
            path.append(k)
            k = by_id[conv, k][0]
        if k is None:
            scores = [s for s in (by_id[conv, m][1] for m in path) if s is not None]
            found.setdefault(conv, []).append((leaf, path[::-1], sum(scores) / len(scores) if scores else None))
    order = lambda branch: (branch[2] is None, -(branch[2] or 0), branch[0])
    return sorted((conv, leaf, path, len(path), score, rank) for conv, some in found.items() for rank, (leaf, path, score) in enumerate(sorted(some, key=order), 1))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_branches_equal_walking_back(spark, data_root, folder):
    """The tables hold circles, missing parents and long chains."""
    rows = spark.read.parquet(f"{data_root}/{folder}/conversation_messages.parquet").select("conv_id", "message_id", "parent_id", "score").collect()
    got = sorted(tuple(r) for r in conversation_trees(spark, f"{data_root}/{folder}").collect())
    assert got == branches_by_walking([tuple(r) for r in rows]) and len(got) > 100


def test_plain_turns_keep_repeated_rows_and_order(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a"), (1, 0, "user", "a"), (1, 1, "assistant", "b"), (2, None, None, None)], "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in conversations.conversation_digests(turns).collect()}
    assert (got[1].n_turns, got[1].loss_chars, got[2].n_turns, got[2].loss_chars) == (3, 1, 1, 0)
    assert conversations.conversation_digests(turns.limit(0)).isEmpty()


def test_conversations_read_back_equal_plain_python(spark):
    """Made-up turns full of the template's own marks; one conversation is very long."""
    pick = random.Random(71)
    parts = ["<|im_start|>", "<|im_end|>", "<|br|>", "<", "|", "\\", "<\\|", "assistant", "\n", "é", "😀", " ok"]
    some = lambda n: "".join(pick.choices(parts, k=pick.randrange(n)))
    role = lambda: pick.choice(["user", "assistant", "assistant", "system", some(4)])
    turns = [(conv, turn, role(), pick.choice([None, "", some(12), some(12)])) for conv in range(60) for turn in range(pick.randrange(1, 9))]
    turns += [(-1, turn, role(), some(60)) for turn in range(3000)]
    got = {r.conv_id: r for r in conversations.conversation_digests(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got.keys() == {conv for conv, *_ in turns}
    for conv, r in got.items():
        said = [(who, text or "") for c, _, who, text in turns if c == conv]
        learnt = "".join(text for who, text in said if who == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(said), digest("".join(f"{who}\n{text}\n" for who, text in said)))
        assert (r.loss_chars, r.loss_sha256) == (len(learnt), digest(learnt))
