"""File sinks: Parquet and headerless CSV datasets, text lines, and
single-file reports. Every writer replaces what was at its path before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def write_parquet(df: DataFrame, path: str) -> str:
    """Write a Parquet directory, replacing earlier output."""
    df.write.mode("overwrite").parquet(path)
    return path


def write_csv(df: DataFrame, path: str) -> str:
    """Write comma-separated text without a header, replacing earlier output.

    Values are written as they are: the writer's default of trimming edge
    white space is turned off, and an empty string is an empty field (not a
    quoted pair), which is also what the positional line reader expects.
    Reading the files back with the declared schema returns the same values,
    except that an empty string reads back as null.
    """
    (
        df.write.mode("overwrite")
        .option("header", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", "")
        .csv(path)
    )
    return path


def write_flight_dataset(spark: SparkSession, df: DataFrame, prefix: str) -> tuple[str, str]:
    """Store flight rows as ``<prefix>_parquet`` and ``<prefix>_csv``.

    The Parquet copy is written first and the CSV copy is derived from it, so
    the (possibly expensive) input is read and cleaned once, and both copies
    hold exactly the same rows even when the input is sampled.
    """
    parquet_path = write_parquet(df, f"{prefix}_parquet")
    csv_path = write_csv(spark.read.parquet(parquet_path), f"{prefix}_csv")
    return parquet_path, csv_path


def write_text(lines: DataFrame, path: str, column: str = "value") -> str:
    """Write one string column as text files, one line per row, replacing
    earlier output."""
    lines.select(F.col(column).alias("value")).write.mode("overwrite").text(path)
    return path


def write_single_text_file(
    spark: SparkSession, header: str, body: DataFrame, order: list[str | Column], path: str
) -> str:
    """Write ``header`` and then the ``line`` column of ``body`` sorted by
    ``order`` as exactly one text file in the directory ``path``, replacing
    earlier output.

    Meant for finished reports, whose size is bounded by their keys: the rows
    are gathered into the one writing task and sorted there, which avoids the
    sampling job of a distributed sort. The gathering is a shuffle (not a
    coalesce), so whatever computes ``body`` keeps its own parallelism and
    only finished rows reach the single task.
    """
    keys = [f"_k{i}" for i in range(len(order))]
    head = spark.createDataFrame([(header,)], "line string").select(
        F.lit(0).alias("_section"), *[F.lit(None).alias(k) for k in keys], "line"
    )
    rows = body.select(F.lit(1).alias("_section"), *[F.col(c) if isinstance(c, str) else c for c in order], "line")
    both = head.unionByName(rows.toDF("_section", *keys, "line"))
    both.repartition(1).sortWithinPartitions("_section", *keys).select("line").write.mode("overwrite").text(path)
    return path


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a single-file text output back as (line_no, line), numbered from
    1 in file order.

    The numbering is distributed: a line's position inside its read
    partition comes from its row id, and the offset of each partition is a
    running sum over the per-partition line counts, a table with one row per
    input split, which is small by construction and broadcast back. The
    splits of one file are read in file order, so this is the file's order.
    """
    raw = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_id"),
    )
    # The row id carries the partition in its upper bits and the position
    # inside the partition in its lower 33 bits.
    local = raw.select("line", "_part", (F.col("_id") - F.shiftleft(F.col("_part").cast("long"), 33)).alias("_pos"))
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = local.join(F.broadcast(offsets), "_part")
    return numbered.select((F.col("_offset") + F.col("_pos") + 1).cast("int").alias("line_no"), "line")
