"""Continuous cleaning of raw flight records as they land.

New files in a landing folder are read by a Structured Streaming file
source, cleaned with the batch cleaning policy, and appended to a Parquet
store and a headerless CSV store. Progress (which files were taken, and
which micro-batch committed) lives in the checkpoint folder, so a restarted
job resumes where it stopped.

Exactly once: every micro-batch is written to its own ``batch=<id>`` folder
with overwrite. If the job dies after writing but before committing a batch,
the restart replays that batch with the same id and the same files, and the
rewrite replaces the earlier attempt instead of duplicating it. No watermark
is used, so records that land months late are still taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tarmac.operators.cleaning import clean
from tarmac.schema import FLIGHT_COLUMNS, FLIGHT_SCHEMA
from tarmac.sinks.files import write_csv
from tarmac.sources.raw import select_flight_columns
from tarmac.streaming.owner import start_owned


def _batch_path(store: str, batch_id: int) -> str:
    return f"{store.rstrip('/')}/batch={batch_id}"


def start_clean_stream(
    spark: SparkSession,
    landing_dir: str,
    parquet_store: str,
    csv_store: str,
    checkpoint: str,
    *,
    schema: StructType,
    fmt: str = "parquet",
    policy: str = "strict",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the cleaning stream; returns the running query.

    ``schema`` is the raw export's schema (file streams need it up front).
    With ``available_now`` the query processes what has landed, in as many
    micro-batches as ``max_files_per_trigger`` implies, and stops; otherwise
    it runs on a ``processing_time`` trigger until stopped. A CSV file whose
    header differs from the schema, in order too, fails the stream. A store
    that another checkpoint filled is an error and stays as it is.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "parquet":
        raw = reader.parquet(landing_dir)
    elif fmt == "csv":
        raw = reader.option("header", True).option("enforceSchema", False).csv(landing_dir)
    else:
        raise ValueError(f"unsupported landing format {fmt!r}")
    cleaned = clean(select_flight_columns(raw), policy)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parquet_path = _batch_path(parquet_store, batch_id)
        batch.write.mode("overwrite").parquet(parquet_path)
        # Derive the text copy from the stored rows: one read of the input.
        write_csv(batch.sparkSession.read.parquet(parquet_path), _batch_path(csv_store, batch_id))

    writer = cleaned.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return start_owned(spark, parquet_store, checkpoint, writer.start)


def read_clean_store(spark: SparkSession, parquet_store: str) -> DataFrame:
    """All rows of the Parquet store, the nine columns in order."""
    return spark.read.parquet(parquet_store).select(*FLIGHT_COLUMNS)


def read_clean_csv_store(spark: SparkSession, csv_store: str) -> DataFrame:
    """All rows of the CSV store read by position, the nine columns in order."""
    return spark.read.schema(FLIGHT_SCHEMA).option("header", False).csv(csv_store).select(*FLIGHT_COLUMNS)
