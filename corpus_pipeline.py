"""From raw documents to token ids for training.

Each stage takes (spark, docs, data folder) and returns what it keeps. All but
the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import benchmark_leaks, byte_pairs, personal_data, toxicity
from tarmac.llm.near_copies import near_copies
from tarmac.llm.queries import rank_file, table
from tarmac.llm.tables import stored


#: Percentage of shared runs of words from which documents are copies for training.
COPY_OVERLAP_PCT = 80


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a sentence that the labelled documents show to be toxic go."""
    weights = toxicity.learn(docs, table(spark, data_dir, "labels"))
    return toxicity.score(docs, weights).where(F.col("score") < toxicity.TOXIC_AT).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies stays, the one with the least doc_id.

    If rows share a doc_id, equal texts under it count once and different ones are judged each for itself.
    """
    if docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        copies = near_copies(docs, COPY_OVERLAP_PCT).where(~F.col("kept"))
        return docs.join(copies.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
    rows = stored(docs.dropDuplicates(["doc_id", "text"]).withColumn("_row", F.monotonically_increasing_id()), "numbered_documents")
    groups = near_copies(rows.select(F.col("_row").alias("doc_id"), "text"), COPY_OVERLAP_PCT).select(F.col("doc_id").alias("_row"), "component_id")
    first = rows.select("_row", "doc_id").join(groups, "_row").groupBy("component_id").agg(F.min(F.struct("doc_id", "_row")).alias("first"))
    return rows.join(first.select("first._row"), "_row", "left_semi").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item go."""
    leaks = benchmark_leaks.find_leaks(docs, table(spark, data_dir, "benchmark"))
    return docs.join(stored(leaks.select("doc_id").distinct(), "leaks"), "doc_id", "left_anti").select(*docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Personal data is replaced within the texts; n_chars follows."""
    return personal_data.sanitise(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids take the text's place."""
    return byte_pairs.encode_texts(docs, rank_file(), release=True).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", hide_personal_data),
    ("token_ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents table, each over the stored result of the one before."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
