"""The manifest against plain Python, over made-up records."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import functions as F

from tarmac.llm.manifest import FANOUT, check_received, folded, manifest

#: A source of several blocks, one that fills a block's groups exactly, a lone record, and one beyond a full group.
SIZES = {None: 3, "": 1, "a": 4100, "b": 256, "é": 17}


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def top(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [digest(*nodes[i : i + FANOUT]) for i in range(0, len(nodes), FANOUT)]
    return nodes[0]


def expected(leaves: dict) -> tuple[dict, str]:
    """Subroots by source, and the root."""
    subroots = {source: top(leaves[source]) for source in sorted(leaves, key=lambda s: (s is not None, (s or "").encode()))}
    return subroots, top(list(subroots.values()))


def test_every_proof_leads_to_the_root(spark):
    rows = [(k * 7, source, digest(f"{source}{k}"), "kept") for source, n in SIZES.items() for k in range(n)]
    leaves = {source: [r[2] for r in rows if r[1] == source] for source in SIZES}
    subroots, root = expected(leaves)
    table = spark.createDataFrame(rows, "doc_id long, source string, leaf string, digit string")
    out = manifest(table.orderBy(F.rand(1)))
    assert out.columns == ["doc_id", "source", "leaf", "digit", "subroot", "root", "proof"]
    got = out.withColumn("end", folded(F.col("leaf"), F.col("proof"))).collect()
    assert sorted(map(str, rows)) == sorted(str(tuple(r)[:4]) for r in got)
    assert {r.root for r in got} == {r.end for r in got} == {root}
    assert all(r.subroot == subroots[r.source] for r in got)
    # A lone record needs its source's neighbours only.
    assert {len(r.proof) for r in got if r.source == ""} == {1} and {len(r.proof) for r in got if r.source == "a"} == {5}


def test_many_sources_are_digested_in_groups(spark):
    # 300 subroots take three levels: 19 groups, two groups, the root.
    leaves = {None if k == 0 else f"s{k}": [digest(f"{k} {n}") for n in range(1 + k % 2)] for k in range(300)}
    subroots, root = expected(leaves)
    rows = [(n, source, leaf) for source, own in leaves.items() for n, leaf in enumerate(own)]
    got = manifest(spark.createDataFrame(rows, "doc_id long, source string, leaf string")).withColumn("end", folded(F.col("leaf"), F.col("proof"))).collect()
    assert sorted(map(str, rows)) == sorted(str(tuple(r)[:3]) for r in got)
    assert {r.root for r in got} == {r.end for r in got} == {root}
    assert all(r.subroot == subroots[r.source] and len(r.proof) == 2 + len(leaves[r.source]) for r in got)


def test_changed_texts_are_found(spark):
    rows = [(1, "s", "en", 2, "Hi", "Hi"), (2, "s", None, 2, "Hi", "hi"), (3, None, "en", None, None, None), (3, None, "en", None, None, ""), (4, "s", "en", 0, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string, received string")
    got = check_received(docs).collect()
    assert sorted((r.doc_id, r.verified) for r in got) == [(1, True), (2, False), (3, False), (3, True), (4, False)]
    first = next(r for r in got if r.doc_id == 1)
    assert first.leaf == digest("1:1", "1:s", "2:en", "1:2", "2:Hi")
    alone = check_received(docs.where("doc_id = 1")).first()
    assert alone.leaf == alone.subroot == alone.root and alone.proof_sha256 == digest("")
    assert check_received(docs.limit(0)).isEmpty()
