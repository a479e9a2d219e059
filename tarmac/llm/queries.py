"""The corpus operators over a folder of tables, one function for each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import benchmark_leaks, byte_pairs, compression_bands, conversations, personal_data, repeated_passages, secrets, sentence_pieces, shards, toxicity
from tarmac.llm.near_copies import near_copies as group_near_copies

#: Shards of a corpus that is read by eight trainers.
SHARDS = 8


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def rank_file(folder: str | None = None) -> bytes:
    """The 50k byte-pair ranks in a folder of tokenizers, by default $TOKENIZER_DIR."""
    return byte_pairs.read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def byte_pair_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes every document, decodes it again, and returns counts and digests of both."""
    return byte_pairs.token_digests(table(spark, data_dir, "documents"), rank_file())


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data."""
    return personal_data.personal_data_digests(table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near copies of each other, and which one of each group stays."""
    return group_near_copies(table(spark, data_dir, "documents"), overlap_pct=85)


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return benchmark_leaks.find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of each document, and its shard after growing by one."""
    return shards.shard_documents(table(spark, data_dir, "documents"), SHARDS)


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, compression ratio and verdict for each document."""
    return compression_bands.measure(table(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds secrets."""
    return secrets.secret_digests(table(spark, data_dir, "documents"))


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without its repeated passages, as counts and a digest."""
    return repeated_passages.remove_repeated(table(spark, data_dir, "documents")).drop("kept")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for each document; a fifth of the labels is held out from learning."""
    documents, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    weights = toxicity.learn(documents, labels.where(~held_out))
    scored = toxicity.score(documents.select("doc_id", "text"), weights)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= toxicity.TOXIC_AT).cast("int").alias("predicted"), "offending")


def sentence_piece_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes every document into sentence pieces of the 32k vocabulary in $TOKENIZER_DIR, and decodes it again."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    return sentence_pieces.piece_digests(table(spark, data_dir, "documents"), model)


def conversation_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """The branches of every forked conversation, ranked by the scores of their messages."""
    return conversations.ranked_branches(table(spark, data_dir, "conversation_messages"))
