"""Stored reports kept current by merging batches of new flight records.

A store holds the additive counters of each batch, at most one row for each key
of the report's finest grouping. The report is the sum over all batches, so means
and rates are exact, keys that a batch doesn't touch keep their values, and a
batch that is merged again after a failure replaces its own counters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tarmac.operators.bands import band_cause_partials, finish_band_report, merge_band_partials
from tarmac.operators.carriers import carrier_month_partials, finish_carrier_report, merge_carrier_partials
from tarmac.schema import FLIGHT_SCHEMA
from tarmac.sinks.batches import read_batches, write_batch
from tarmac.streaming.owner import start_owned


def merge_band_batch(store: str, batch: DataFrame, batch_id: int) -> None:
    """Merge typed flight records into a stored band report."""
    write_batch(band_cause_partials(batch), store, batch_id)


def merge_carrier_batch(store: str, batch: DataFrame, batch_id: int) -> None:
    """Merge typed flight records into a stored carrier report."""
    write_batch(carrier_month_partials(batch), store, batch_id)


def read_stored_report(spark: SparkSession, store: str) -> DataFrame | None:
    """The stored report over all merged batches, or None before the first one."""
    counters = read_batches(spark, store)
    if counters is None:
        return None
    if "cause" in counters.columns:
        return finish_band_report(merge_band_partials(counters))
    return finish_carrier_report(merge_carrier_partials(counters))


def start_merging(
    records: DataFrame, store: str, checkpoint: str, report: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Merge every micro-batch of a stream of typed records into a stored report, ``band`` or ``carrier``.

    The stream's batch ids make replays after a restart harmless.
    """
    merge = {"band": merge_band_batch, "carrier": merge_carrier_batch}[report]
    writer = records.writeStream.foreachBatch(lambda batch, batch_id: merge(store, batch, batch_id)).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return start_owned(records.sparkSession, store, checkpoint, writer.start)


def start_upsert_stream(
    spark: SparkSession, landing_dir: str, store: str, checkpoint: str, report: str = "band", *, max_files_per_trigger: int | None = None, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Keep a stored report current from typed records that land as Parquet."""
    reader = spark.readStream.schema(FLIGHT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return start_merging(reader.parquet(landing_dir), store, checkpoint, report, available_now, processing_time)
