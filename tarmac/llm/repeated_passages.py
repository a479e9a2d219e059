"""Long passages that occur more than once, within a document or across documents.

A byte is removed if a string of LENGTH bytes that covers it also starts anywhere
else. Comparing every start with every other would move each text many times
over, so starts are handled in blocks:

1. Each start has an anchor: of the GRAM-byte strings within its LENGTH bytes, the
   one with the least hash. Equal strings have equal anchors at equal places.
   Neighbouring starts mostly share one, and these form a block.
2. Blocks are brought together by their anchors' hashes. If no other block has the
   anchor, nothing in the block repeats. If another has the same bytes
   throughout, everything does.
3. What is left are blocks at the edges of repeated passages. For their starts
   alone, and for one example of each block that they may match, the hashes of
   the LENGTH-byte strings are compared.

Hashes have 64 bits. Null, empty and shorter texts keep all their bytes. Rows that
share a doc_id are separate documents, each with a result of its own.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.tables import stored
from tarmac.llm.words import Sums, slices, utf8

LENGTH, GRAM = 200, 80
#: Low bits of a start's sort key that hold its place, so that of equal hashes the first counts.
_PLACE = np.uint64((1 << 30) - 1)


def _least(keys: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbours, from running minima of blocks of that width."""
    n = len(keys)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = keys
    blocks = padded.reshape(-1, width)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[: n - width + 1], forward[width - 1 : n])


def _blocks(documents: DataFrame) -> DataFrame:
    """Rows (doc_id, start, n, anchor, bytes): n starts from ``start`` on, and hashes of their anchor and of all their bytes."""

    def cut(batches):
        for part in slices(batches):
            data, at = utf8(part.column("text"))
            if len(data) < LENGTH:
                continue
            sums = Sums(data)
            grams = sums.hashes(np.arange(len(data) - GRAM + 1), GRAM)
            anchor = (_least((grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64), LENGTH - GRAM + 1) & _PLACE).astype(np.int64)
            doc = np.repeat(np.arange(len(part)), np.diff(at))[: len(anchor)]
            whole = np.arange(len(anchor)) + LENGTH <= at[doc + 1]
            new = whole.copy()
            new[1:] &= (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1]) | ~whole[:-1]
            start = np.flatnonzero(new)
            n = np.add.reduceat(whole, start, dtype=np.int64) if len(start) else start
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(doc[start])), pa.array((start - at[doc[start]]).astype(np.int32)), pa.array(n.astype(np.int32)),
                 pa.array(grams[anchor[start]].view(np.int64)), pa.array(sums.hashes(start, n + LENGTH - 1).view(np.int64))],
                names=["doc_id", "start", "n", "anchor", "bytes"],
            )

    return documents.mapInArrow(cut, "doc_id long, start int, n int, anchor long, bytes long")


def _windows(edges: DataFrame) -> DataFrame:
    """Rows (doc_id, start, string): a hash for each start in the open blocks of (doc_id, text, open)."""

    def hashed(batches):
        for part in slices(batches):
            data, at = utf8(part.column("text"))
            sums, lists = Sums(data), part.column("open")
            doc = np.repeat(np.arange(len(part)), lists.value_lengths().to_numpy(zero_copy_only=False))
            flat = lists.flatten()
            start, n = (flat.field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in (0, 1))
            own = np.repeat(start, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            doc = np.repeat(doc, n)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(doc)), pa.array(own.astype(np.int32)), pa.array(sums.hashes(at[doc] + own, LENGTH).view(np.int64))],
                names=["doc_id", "start", "string"],
            )

    return edges.mapInArrow(hashed, "doc_id long, start int, string long")


def _cut_out(texts: DataFrame) -> DataFrame:
    """Texts (doc_id, text, repeated: list of (start, n)) without the bytes of their repeated strings."""

    def kept(batches):
        for part in slices(batches):
            data, at = utf8(part.column("text"))
            rows = []
            for k, repeated in enumerate(part.column("repeated").to_pylist()):
                own = data[at[k] : at[k + 1]]
                marks = np.zeros(len(own) + 1, np.int64)
                for r in repeated:
                    marks[r["start"]] += 1
                    marks[r["start"] + r["n"] + LENGTH - 1] -= 1
                gone = np.cumsum(marks[:-1]) > 0
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                rows.append((len(own), int(gone.sum()), spans, own[~gone].tobytes()))
            n, removed, spans, left = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array([sha256(x).hexdigest() for x in left]), pa.array(left, pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
            )

    return texts.mapInArrow(kept, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def remove_repeated(documents: DataFrame) -> DataFrame:
    """Per document: n_bytes, n_removed, n_spans (removed runs), kept_sha256, and kept: the bytes that stay.

    kept is null where nothing was removed. A character whose bytes were only
    partly removed leaves bytes that are not UTF-8.
    """
    if documents.groupBy("doc_id").count().where("count > 1").isEmpty():
        return _remove_repeated(documents)
    rows = stored(documents.select("doc_id", "text", F.monotonically_increasing_id().alias("row")), "numbered_documents")
    found = _remove_repeated(rows.select(F.col("row").alias("doc_id"), "text")).withColumnRenamed("doc_id", "row")
    return rows.select(F.col("doc_id").cast("long"), "row").join(found, "row").drop("row")


def _remove_repeated(documents: DataFrame) -> DataFrame:
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    # Of a window's rows only those with company are kept, and these are few.
    by_anchor, alike = Window.partitionBy("anchor"), Window.partitionBy("anchor", "bytes")
    met = _blocks(texts).withColumn("near", F.count("*").over(by_anchor)).where("near > 1")
    met = met.withColumn("same", F.count("*").over(alike)).withColumn("turn", F.row_number().over(alike.orderBy("doc_id", "start")))
    met = stored(met.select("doc_id", "start", "n", (F.col("same") > 1).alias("whole"), F.expr("near > same and turn = 1").alias("open")), "blocks")

    place = F.struct("start", "n")
    lists = met.where("whole or open").groupBy("doc_id").agg(F.collect_list(F.when(F.col("open"), place)).alias("open"), F.collect_list(F.when(F.col("whole"), place)).alias("repeated"))
    lists = stored(lists, "block_lists")
    joined = texts.join(lists, "doc_id", "left")
    untouched = F.col("open").isNull()
    joined = joined.select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.when(untouched, F.sha2("text", 256)).alias("kept_sha256"), F.when(~untouched, F.col("text")).alias("text"), "open", "repeated"
    )
    joined = stored(joined, "met_texts")
    met_texts = joined.where("text is not null")

    again = _windows(met_texts.where("size(open) > 0").select("doc_id", "text", "open")).withColumn("times", F.count("*").over(Window.partitionBy("string"))).where("times > 1")
    more = again.groupBy("doc_id").agg(F.collect_list(F.struct("start", F.lit(1).alias("n"))).alias("more"))
    every = met_texts.join(more, "doc_id", "left").select("doc_id", "text", F.concat("repeated", F.coalesce("more", F.array().cast("array<struct<start:int,n:int>>"))).alias("repeated"))
    none = F.lit(0).cast("long")
    rest = joined.where("text is null").select("doc_id", "n_bytes", none.alias("n_removed"), none.alias("n_spans"), "kept_sha256", F.lit(None).cast("binary").alias("kept"))
    return _cut_out(every).union(rest)
