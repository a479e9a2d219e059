"""Results of separate batches, each in a folder of its own below a store.

A batch that is written again, as after a failure, replaces what it wrote before,
so it never counts twice. Batches may come in any order.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def write_batch(df: DataFrame, store: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{store.rstrip('/')}/batch={batch_id}")


def read_batches(spark: SparkSession, store: str) -> DataFrame | None:
    """The rows of all batches, with their number as the column batch; None before the first one."""
    try:
        return spark.read.parquet(store)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
