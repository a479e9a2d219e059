"""Reports maintained by Structured Streaming while flights arrive.

Each micro-batch is reduced to the report's additive counters before anything is
stored (see :mod:`tarmac.streaming.upsert`). Progress lives in the checkpoint
folder and survives restarts, and every row counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tarmac.sources.lines import parse_flight_lines
from tarmac.streaming.upsert import read_stored_report, start_merging, start_upsert_stream


def start_band_report_stream(
    spark: SparkSession, landing_dir: str, store: str, checkpoint: str, *, max_files_per_trigger: int | None = None, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Maintain the band report over typed flight records landing as Parquet."""
    return start_upsert_stream(
        spark, landing_dir, store, checkpoint, "band", max_files_per_trigger=max_files_per_trigger, available_now=available_now, processing_time=processing_time
    )


def start_carrier_report_stream(
    spark: SparkSession, landing_dir: str, store: str, checkpoint: str, *, max_files_per_trigger: int | None = None, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Maintain the carrier report over headerless flight lines landing as text files; malformed lines are dropped."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return start_merging(parse_flight_lines(reader.text(landing_dir)), store, checkpoint, "carrier", available_now, processing_time)


def read_report(spark: SparkSession, store: str) -> DataFrame | None:
    """The report over everything taken in so far, or None before the first batch."""
    return read_stored_report(spark, store)
