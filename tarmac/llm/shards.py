"""Shards of a corpus through fixed virtual slots.

A document's id decides its slot, one of a few thousand, for good. A small table
maps slots to shards. It is versioned: growing by a shard or evening out the
bytes edits some of its rows as a new version, and only the documents in those
slots move. Everything is made of DataFrame functions; the only data sent to all
executors is the slot table, whose size is fixed.

A null text counts as empty, and each document counts a byte more than its text,
so that empty ones have a size too. A document without an id goes to slot 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.tables import stored

SLOTS = 4096


def slot_of(doc_id: Column) -> Column:
    return F.when(doc_id.isNull(), 0).otherwise(F.pmod(F.xxhash64(doc_id), F.lit(SLOTS))).cast("int")


def slot_map(spark: SparkSession, shards: int) -> DataFrame:
    """The first version of a map, rows (version, virtual_slot, shard): each slot belongs to the shard that draws the highest number for it."""
    bids = F.array(*(F.struct(F.xxhash64("virtual_slot", F.lit(k)).alias("bid"), F.lit(k).alias("shard")) for k in range(shards)))
    slots = spark.range(SLOTS).select(F.lit(0).alias("version"), F.col("id").cast("int").alias("virtual_slot"))
    return slots.select("version", "virtual_slot", F.array_max(bids)["shard"].alias("shard"))


def grown(slots: DataFrame, shard: int) -> DataFrame:
    """The next version of a slot map, with one more shard.

    It takes the slots for which it draws a higher number than their shard. No slot
    moves between the shards that were there before.
    """
    outbid = F.xxhash64("virtual_slot", F.lit(shard)) > F.xxhash64("virtual_slot", "shard")
    return slots.select((F.col("version") + 1).alias("version"), "virtual_slot", F.when(outbid, F.lit(shard)).otherwise(F.col("shard")).alias("shard"))


def slot_bytes(documents: DataFrame) -> DataFrame:
    """Documents and bytes of each slot that has any."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    return documents.groupBy(slot_of(F.col("doc_id")).alias("virtual_slot")).agg(F.count("*").alias("documents"), F.sum(size).alias("bytes"))


def rebalanced(slots: DataFrame, load: DataFrame) -> DataFrame:
    """The next version of a slot map, with nearly equal bytes in each shard.

    Shards with more than their share give up the slots beyond it, and these
    fill the room in the others, in order. slots is one version of the map, and
    load is as slot_bytes returns it.
    """
    # These windows hold the fixed number of slots, not documents.
    everything, line = Window.partitionBy("version"), Window.partitionBy("version").rowsBetween(Window.unboundedPreceding, 0)
    full = slots.join(load, "virtual_slot", "left").withColumn("bytes", F.coalesce("bytes", F.lit(0)))
    full = full.withColumn("share", F.sum("bytes").over(everything) / F.size(F.collect_set("shard").over(everything)))
    upto = F.sum("bytes").over(Window.partitionBy("shard").orderBy("bytes", "virtual_slot").rowsBetween(Window.unboundedPreceding, 0))
    full = stored(full.withColumn("upto", upto), "slots")
    kept = F.sum(F.when(F.col("upto") <= F.col("share"), F.col("bytes")).otherwise(0))
    room = full.groupBy("version", "shard", "share").agg(kept.alias("kept")).withColumn("end", F.sum(F.col("share") - F.col("kept")).over(line.orderBy("shard")))
    room = room.groupBy("version").agg(F.array_sort(F.collect_list(F.struct("end", "shard"))).alias("room"))
    extra = full.where("upto > share").withColumn("at", F.sum("bytes").over(line.orderBy(F.desc("bytes"), "virtual_slot")) - F.col("bytes") / 2)
    to = F.get(F.filter("room", lambda r: r["end"] >= F.col("at")), F.lit(0))["shard"]
    goes = extra.join(room, "version").select("virtual_slot", to.alias("to"))
    return full.join(goes, "virtual_slot", "left").select((F.col("version") + 1).alias("version"), "virtual_slot", F.coalesce("to", "shard").alias("shard"))


def sharded(documents: DataFrame, slots: DataFrame) -> DataFrame:
    """Per document: size, text_crc32, virtual_slot, shard, and slot, its place in the shard, counted from 0 without gaps."""
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(
        F.col("doc_id"), (F.octet_length(text).cast("long") + 1).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), slot_of(F.col("doc_id")).alias("virtual_slot")
    )
    rows = stored(rows, "sizes")
    mapped = F.broadcast(slots.select("virtual_slot", "shard"))
    # Places are counted within each slot, after the documents of the shard's earlier slots.
    counts = rows.groupBy("virtual_slot").agg(F.count("*").alias("n")).join(mapped, "virtual_slot")
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("virtual_slot", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    place = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32"))
    return rows.withColumn("place", place).join(F.broadcast(first), "virtual_slot").select("doc_id", "size", "text_crc32", "virtual_slot", "shard", (F.col("first") + F.col("place") - 1).alias("slot"))


def shard_documents(documents: DataFrame, shards: int) -> DataFrame:
    """Places every document in one of the shards by its id alone, and shows where one more shard would leave it."""
    first = stored(slot_map(documents.sparkSession, shards), "slot_map")
    second = stored(grown(first, shards), "slot_map")
    after = second.join(slot_bytes(documents), "virtual_slot", "left").select("virtual_slot", F.col("shard").alias("grown_shard"), F.coalesce("bytes", F.lit(0)).alias("slot_bytes"))
    out = sharded(documents, first).join(F.broadcast(after), "virtual_slot")
    return out.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard", "virtual_slot", "slot_bytes")
