"""Intermediate tables and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written as Parquet below the shared checkpoint folder and read back.

    Cuts the lineage, so that a lost executor costs no recomputation of earlier steps.
    """
    spark: SparkSession = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


#: Links that one task handles in passing; more are shuffled.
FEW_LINKS = 500_000


def components(links: DataFrame) -> DataFrame:
    """Connected components of the links (a, b), as rows (node, root): root is the least node reachable.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, on to the least node that it knows. Paths
    shrink fast, and a node never gathers its neighbours in one place. Nodes
    without a link to another node are absent. Links must not hold nulls.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct()
    edges = stored(edges, "links")
    few = edges.count() <= FEW_LINKS
    # Rows in one partition are grouped and joined there, without a shuffle.
    packed = lambda df: df.coalesce(1) if few else df
    state = None
    while True:
        both = packed(edges.union(edges.select("v", "u")))
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        edges = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct()
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        handed = edges.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(packed(handed.union(least.select("u", "m"))).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = now
