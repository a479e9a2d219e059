"""A signed-off list of a dataset's records: one digest for all, and a proof for each record.

A record's digest is a leaf. Within each source the leaves stand in order of
doc_id, and every FANOUT consecutive ones are digested together, then their
digests, until one is left, the source's subroot. The subroots, in order of
their sources, are digested in the same way until the root is left. Whoever knows the root can check a single record
with the digests beside its path, and needs no other record.

A leaf's place in its source, written in digits to the base FANOUT, says which
nodes it belongs to. Leaves are dealt into blocks of FANOUT**DIGITS. Within a
block the digits are grouped away one after the other, and each group nests the
structs of its members; this takes one shuffle. The blocks' digests are rolled up
in the same way, as often as needed. On the way back each level is unfolded, with
the digests beside each member; nothing is joined but one row for each block with
the proof above it. No task or row holds more than a block or one source's part
of a partition, however large the source.

A null source is a source of its own and comes first. Records that share source
and doc_id stand in order of their leaves. A lone leaf is its source's subroot. An
empty table has no proofs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.tables import stored

FANOUT, DIGITS = 16, 3
PROOF = "array<struct<before:string,after:string>>"
_BLOCK = FANOUT**DIGITS


def record_digest(*values: Column) -> Column:
    """SHA-256 of the values, each as its length in bytes, a colon and its text; a null is a dash."""
    text = lambda v: v.cast("string")
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(text(v)), F.lit(":"), text(v)), F.lit("-")) for v in values)), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda own, step: F.sha2(F.concat(step["before"], own, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests in a proof, level by level."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def _beside(digests: Column, place: Column) -> Column:
    """The digests before and after one of them."""
    return F.struct(F.array_join(F.slice(digests, 1, place), "").alias("before"), F.array_join(F.slice(digests, place + 2, F.size(digests)), "").alias("after"))


def _placed(leaves: DataFrame) -> DataFrame:
    """Adds place, counted from 0 within the tree, and n_leaves, the tree's size."""
    ordered = leaves.repartitionByRange("tree", "doc_id").sortWithinPartitions("tree", "doc_id", "leaf")
    # The upper bits of this number name the partition, the lower ones count its rows.
    ordered = stored(ordered.withColumn("row", F.monotonically_increasing_id()), "ordered_leaves").withColumn("part", F.shiftright("row", 33))
    parts = ordered.groupBy("tree", "part").agg(F.count("*").alias("n"), F.min("row").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part")) - F.col("n")
    parts = parts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("n_leaves"))
    return ordered.join(parts, ["tree", "part"]).withColumn("place", F.col("row") + F.col("shift")).drop("row", "part", "shift")


def _rolled_up(nodes: DataFrame, level: int) -> DataFrame:
    """Blocks (tree, n_leaves, place, digest, members) of nodes (tree, n_leaves, place, digest, ...) that stand ``level`` levels above the leaves."""
    kept = [c for c in nodes.columns if c not in ("tree", "n_leaves", "place")]
    digits = [F.floor(F.col("place") / FANOUT**k) % FANOUT for k in range(DIGITS)]
    out = nodes.select("tree", "n_leaves", F.floor(F.col("place") / _BLOCK).alias("block"), *(d.alias(f"digit_{k}") for k, d in enumerate(digits)), F.struct(*kept).alias("node"))
    # Later groups have fewer keys of the same partitioning, so none of them shuffles again.
    out = out.repartition("tree", "block")
    for k in range(DIGITS):
        left = ["tree", "n_leaves", "block", *(f"digit_{j}" for j in range(k + 1, DIGITS))]
        members = F.transform(F.array_sort(F.collect_list(F.struct(f"digit_{k}", "node"))), lambda m: m["node"])
        out = out.groupBy(*left).agg(members.alias("members"))
        # A level with a single node is the tree's top already.
        together = F.sha2(F.array_join("members.digest", ""), 256)
        digest = F.when(F.col("n_leaves") > FANOUT ** (level + k), together).otherwise(F.col("members")[0]["digest"])
        out = out.select(*left, F.struct(digest.alias("digest"), "members").alias("node"))
    return out.select("tree", "n_leaves", F.col("block").alias("place"), "node.digest", "node.members")


def _unfolded(blocks: DataFrame, level: int) -> DataFrame:
    """The nodes that _rolled_up took in, each with its proof, from blocks with theirs."""
    out = blocks.withColumn("place", F.col("place").cast("long"))
    for k in range(DIGITS - 1, -1, -1):
        out = out.select("tree", "n_leaves", "place", "proof", F.col("members.digest").alias("digests"), F.posexplode("members").alias("digit", "node"))
        step = F.array(_beside(F.col("digests"), F.col("digit")))
        proof = F.when(F.col("n_leaves") > FANOUT ** (level + k), F.concat(step, "proof")).otherwise(F.col("proof"))
        out = out.select("tree", "n_leaves", (F.col("place") * FANOUT + F.col("digit")).alias("place"), proof.alias("proof"), "node.*")
    return out


def _storeys(leaves: DataFrame) -> list[DataFrame]:
    """Blocks of the leaves (tree, doc_id, leaf, ...), blocks of those blocks and so on, up to one block for each tree."""
    nodes, storeys = _placed(leaves).withColumnRenamed("leaf", "digest"), []
    while True:
        storeys.append(stored(_rolled_up(nodes, DIGITS * len(storeys)), "blocks"))
        nodes = storeys[-1].drop("members")
        if storeys[-1].where("place > 0").isEmpty():
            return storeys


def _proven(storeys: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves below the storeys, each with its proof, from the proofs (tree, proof) of the trees' tops."""
    above = tops.select("tree", F.lit(0).cast("long").alias("place"), "proof")
    for k in range(len(storeys) - 1, -1, -1):
        nodes = _unfolded(storeys[k].join(above, ["tree", "place"]), DIGITS * k)
        above = nodes.select("tree", "place", "proof")
    return nodes


def manifest(leaves: DataFrame) -> DataFrame:
    """Adds subroot, root and proof to the rows (doc_id, source, leaf, ...).

    proof lists, from the leaf up to the root, the digests before and after the
    record's own one, for each level with more than one node. Further columns are
    kept; none may be called tree, place or n_leaves.
    """
    # Sorts nulls first, and all other sources by their bytes.
    tree = F.coalesce(F.concat(F.lit("1"), "source"), F.lit("0"))
    kept = [F.col(c) for c in leaves.columns if c not in ("source", "leaf")]
    storeys = _storeys(leaves.select(tree.alias("tree"), "leaf", *kept))

    # The subroots are the leaves of one more tree, in order of their sources.
    every = _storeys(storeys[-1].select(F.lit("").alias("tree"), F.col("tree").alias("doc_id"), F.col("digest").alias("leaf")))
    root = every[-1].select("tree", F.col("digest").alias("root"), F.array().cast(PROOF).alias("proof"))
    tops = _proven(every, root).join(root.drop("proof"), "tree")
    tops = stored(tops.select(F.col("doc_id").alias("tree"), F.col("digest").alias("subroot"), "root", "proof"), "subroots")

    out = _proven(storeys, tops).join(tops.drop("proof"), "tree")
    source = F.when(F.col("tree") != "0", F.substring("tree", 2, 1 << 30))
    return out.select(*(source.alias(c) if c == "source" else F.col("digest").alias(c) if c == "leaf" else F.col(c) for c in leaves.columns), "subroot", "root", "proof")


def check_received(documents: DataFrame) -> DataFrame:
    """Whether each document's text, as received, is still the one that the manifest was made of.

    documents: doc_id, source, lang, n_chars, text, and received, the text to be
    checked. Returns the record's leaf, its source's subroot, the root, a digest of its
    proof, the root that the received text leads to, and verified: both are equal.
    """
    digest = lambda text: record_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), F.col(text))
    leaves = documents.select("doc_id", "source", digest("text").alias("leaf"), digest("received").alias("received"))
    proven = manifest(leaves).withColumn("folded_root", folded(F.col("received"), F.col("proof")))
    return proven.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
