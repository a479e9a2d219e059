"""Documents that are near copies of each other.

A document is the set of its distinct runs of five words. Two documents are
linked if their sets overlap by at least a given percentage of their union, and
groups are the connected components of these links.

Equal sets are put together first. One hash for each run then gives a MinHash
signature by one-permutation hashing: the hash range is cut into bins, each bin
keeps its least hash, and an empty bin borrows from a bin that a fixed random
order names (optimal densification). Documents that agree on a whole band of
the signature share a bucket.

A bucket links its members to one centre only, so its candidate pairs grow with
its size and not with its square. Runs that no other document holds bound what a
document can share: they rule out most pairs before their sets are compared, and
the member with the fewest of them, which is mostly the text that the others were
copied from, is the centre. Turns with other centres follow while they find
links. At last all pairs that share a bucket, are in different groups and are not
ruled out are compared, so no such link is lost. Where very many documents come
close to the least overlap without reaching it, this step is the costly one.

Texts without a word have an empty set and are linked with nothing. Texts of one
to four words have their whole sequence as the only element.
"""

from __future__ import annotations

import math
from functools import cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import components, stored
from tarmac.llm.words import LOWER, Words, mix, slices, utf8

RUN = 5
#: Least overlap if none is given, in percent of the union.
OVERLAP_PCT = 85
#: Bins of a band, and the chance that a pair at the least overlap shares no bucket.
ROWS, MISSED = 6, 1e-6
#: Size of the bitmap that picks the texts to be read again: 4 MB, whatever the number of documents.
FILTER_BITS = 1 << 25


def band_count(overlap_pct: int) -> int:
    """The fewest bands with which a pair at this overlap is missed no more often than MISSED."""
    if not 0 < overlap_pct <= 100:
        raise ValueError(f"the least overlap must be above 0 and at most 100 percent, not {overlap_pct}")
    agree = (overlap_pct / 100) ** ROWS
    return math.ceil(math.log(MISSED) / math.log1p(-agree)) if agree < 1 else 1


@cache
def _borrow(bins: int) -> np.ndarray:
    """For each bin the order in which it asks the others for a hash."""
    return np.array([np.random.default_rng(i).permutation(bins) for i in range(bins)])


def _sets(part: pa.RecordBatch) -> list[np.ndarray]:
    """Per text of the batch its distinct runs as sorted 64-bit hashes."""
    data, at = utf8(part.column("text"))
    words = Words(LOWER[data], at)
    runs, first = words.runs(RUN)
    cut = np.searchsorted(first, words.first)
    out = []
    for k in range(len(part)):
        if 0 < words.first[k + 1] - words.first[k] < RUN:
            few = words.hashes[words.first[k] : words.first[k + 1]]
            out.append(_whole(few))
        else:
            out.append(np.unique(runs[cut[k] : cut[k + 1]]))
    return out


def _whole(hashes: np.ndarray) -> np.ndarray:
    """One hash for a whole sequence of words."""
    return np.frombuffer(blake2b(hashes.tobytes(), digest_size=8).digest(), np.uint64)


def _key(runs: np.ndarray) -> bytes | None:
    """128 bits that name a set; null if it is empty."""
    return blake2b(runs.tobytes(), digest_size=16).digest() if len(runs) else None


def _bands(own: np.ndarray, n_bands: int) -> np.ndarray:
    """The bucket keys of a non-empty set, one for each band."""
    n_bins = n_bands * ROWS
    bins = ((own >> np.uint64(32)) * np.uint64(n_bins)) >> np.uint64(32)
    start = np.flatnonzero(np.diff(bins, prepend=np.uint64(n_bins)))
    filled = np.zeros(n_bins, bool)
    least = np.zeros(n_bins, np.uint64)
    used = bins[start].astype(np.int64)
    filled[used], least[used] = True, own[start]
    empty = np.flatnonzero(~filled)
    if len(empty):
        order = _borrow(n_bins)[empty]
        least[empty] = least[order[np.arange(len(empty)), filled[order].argmax(1)]]
    key = np.arange(n_bands, dtype=np.uint64)
    for column in least.reshape(n_bands, ROWS).T:
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + column)
    return key.view(np.int64)


def signatures(documents: DataFrame, overlap_pct: int = OVERLAP_PCT) -> DataFrame:
    """Per document the size of its set, a 128-bit key of the set (null if empty) and its bucket keys."""
    n_bands = band_count(overlap_pct)

    def signed(batches):
        for part in slices(batches):
            sets = _sets(part)
            keys = [_key(s) for s in sets]
            bands = [_bands(s, n_bands) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(map(len, sets), pa.int64()), pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "set_key", "bands"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(signed, "doc_id long, n_shingles long, set_key binary, bands array<long>")


def _full_sets(documents: DataFrame) -> DataFrame:
    def full(batches):
        for part in slices(batches):
            sets = [s.view(np.int64) for s in _sets(part)]
            keys = [_key(s) for s in sets]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(keys, pa.binary()), pa.array(sets, pa.list_(pa.int64()))], names=["doc_id", "set_key", "runs"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(full, "doc_id long, set_key binary, runs array<long>")


def _among(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose doc_id is in ids, and few others, without moving any text.

    A bitmap of the ids' hashes is sent to the scan. It lets more other documents
    pass the more ids there are; callers must not mind them.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    block, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    bitmap = ids.groupBy(block.alias("block")).agg(F.bitmap_construct_agg(bit).alias("bits"))
    met = documents.withColumn("bit", bit).join(F.broadcast(stored(bitmap, "bitmap")), block == F.col("block"))
    byte = F.conv(F.hex(F.substring("bits", F.floor(F.col("bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return met.where(F.getbit(byte, F.col("bit") % 8) == 1).select(*documents.columns)


def _own_runs(sets: DataFrame) -> DataFrame:
    """Per set (key) the number of its runs that no other set holds; sets without any are absent."""
    runs = sets.select(F.xxhash64("set_key").alias("key"), F.explode("runs").alias("run"))
    holders = runs.groupBy("run").agg(F.min("key").alias("key"), F.max("key").alias("last"))
    return holders.where("key = last").groupBy("key").agg(F.count("*").alias("own"))


def _may_link(a: str, b: str, overlap_pct: int) -> Column:
    """Whether two members could overlap enough, sharing at most what each has in common with any other set."""
    most = f"least({a}.common, {b}.common)"
    return F.expr(f"{a}.root <> {b}.root and 100 * {most} >= {overlap_pct} * ({a}.n_shingles + {b}.n_shingles - {most})")


def _pairs(met: DataFrame) -> DataFrame:
    """Pairs (a, b), a < b, of the members x and y, and the roots of both."""
    x, y = F.struct("x.doc_id", "x.root"), F.struct("y.doc_id", "y.root")
    pairs = met.select(F.least(x, y).alias("a"), F.greatest(x, y).alias("b"))
    return pairs.select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b"), F.col("a.root").alias("root_a"), F.col("b.root").alias("root_b"))


def _mixed(members: DataFrame) -> DataFrame:
    """The rows (bucket, x) of buckets with members in different groups."""
    rows = members.select(F.explode("bands").alias("bucket"), F.struct("doc_id", "n_shingles", "common", "root", "bands").alias("x"))
    spread = rows.groupBy("bucket").agg(F.min("x.root").alias("least"), F.max("x.root").alias("most"))
    return rows.join(spread.where("least <> most").select("bucket"), "bucket")


def _stars(members: DataFrame, turn: int, overlap_pct: int) -> DataFrame:
    """Candidates of each bucket's centre with the members in other groups.

    In the first turn the centre has the smallest share of runs of its own; later each bucket draws one.
    """
    rows = members.select(F.explode("bands").alias("bucket"), F.struct("doc_id", "n_shingles", "common", "root").alias("x"))
    order = F.xxhash64("x.doc_id", "bucket", F.lit(turn)) if turn else -F.col("x.common") / F.col("x.n_shingles")
    centres = rows.groupBy("bucket").agg(F.min(F.struct(order.alias("order"), "x")).alias("c")).select("bucket", F.col("c.x").alias("y"))
    return _pairs(rows.join(centres, "bucket").where(_may_link("x", "y", overlap_pct))).distinct()


def _remaining(members: DataFrame, overlap_pct: int) -> DataFrame:
    """All candidates between groups, each from the first bucket that both members share."""
    rows = stored(_mixed(members), "mixed_buckets")
    met = rows.join(rows.withColumnRenamed("x", "y"), "bucket").where("x.doc_id < y.doc_id").where(_may_link("x", "y", overlap_pct))
    return _pairs(met.where("bucket = array_min(array_intersect(x.bands, y.bands))"))


def _confirmed(pairs: DataFrame, sets: DataFrame, overlap_pct: int) -> DataFrame:
    """The pairs (a, b) whose full sets overlap enough."""
    both = pairs.join(sets.select(F.col("doc_id").alias("b"), F.col("runs").alias("of_b")), "b")
    both = both.join(sets.select(F.col("doc_id").alias("a"), F.col("runs").alias("of_a")), "a")
    common = both.select(*pairs.columns, F.size(F.array_intersect("of_a", "of_b")).alias("n"), (F.size("of_a") + F.size("of_b")).alias("total"))
    return common.where(f"100 * n >= {overlap_pct} * (total - n)").select(*pairs.columns)


def near_copies(documents: DataFrame, overlap_pct: int = OVERLAP_PCT) -> DataFrame:
    """Per document: n_shingles (size of its set), component_id (least doc_id of its group) and kept (it is that one).

    Documents whose sets overlap by at least overlap_pct percent of their union are linked.
    """
    signed = stored(signatures(documents, overlap_pct), "signatures")
    filled = signed.where("n_shingles > 0")
    distinct = filled.groupBy("set_key").agg(F.min(F.struct("doc_id", "n_shingles")).alias("d"), F.first("bands").alias("bands"))
    distinct = stored(distinct.select("set_key", "d.doc_id", "d.n_shingles", "bands"), "distinct_sets")

    buckets = distinct.select("doc_id", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    shared = buckets.join(shared, "bucket").groupBy("doc_id").agg(F.collect_list("bucket").alias("bands"))
    members = stored(distinct.drop("bands").join(shared, "doc_id"), "members")
    sets = stored(_full_sets(_among(documents.select(F.col("doc_id").cast("long"), "text"), members.select("doc_id"))), "sets")

    # Sets with too many runs of their own are linked with nothing.
    members = members.withColumn("key", F.xxhash64("set_key")).join(_own_runs(sets), "key", "left").withColumn("common", F.expr("n_shingles - coalesce(own, 0)"))
    members = stored(members.where(f"100 * common >= {overlap_pct} * n_shingles").drop("own", "key", "set_key").withColumn("root", F.col("doc_id")), "members")
    sets = stored(sets.join(members.select("doc_id"), "doc_id", "left_semi").select("doc_id", "runs"), "sets")

    grouped, links, turn, last = members, None, 0, False
    while True:
        pairs = stored(_remaining(grouped, overlap_pct) if last else _stars(grouped, turn, overlap_pct), "pairs")
        found = stored(_confirmed(pairs, sets, overlap_pct), "links")
        links = links.union(found) if links else found
        if last:
            break
        last = found.isEmpty()
        if not last:
            joined = components(found.select(F.col("root_a").alias("a"), F.col("root_b").alias("b")))
            grouped = grouped.join(joined.select(F.col("node").alias("root"), F.col("root").alias("now")), "root", "left")
            grouped = stored(grouped.withColumn("root", F.coalesce("now", "root")).drop("now"), "grouped")
        turn += 1
    roots = components(links)

    heads = distinct.select("set_key", "doc_id").join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    heads = stored(heads.select("set_key", F.coalesce("root", "doc_id").alias("component_id")), "groups")
    out = filled.select("doc_id", "n_shingles", "set_key").join(heads, "set_key").select("doc_id", "n_shingles", "component_id")
    alone = signed.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return out.union(alone).withColumn("kept", F.col("doc_id") == F.col("component_id"))
