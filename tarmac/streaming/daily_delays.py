"""Each airport's daily delay figures, published once, when they are final.

Records arrive for weeks after their flight. A flight day is closed once any
record has been loaded FINAL_DAYS or more days after it. Its figures are then
published and never revised. Records that come too late for their own day are set
aside unchanged.

Records must arrive in the order in which they were loaded; one that comes for a
day already published is set aside too. Each micro-batch writes its counters, its
late records and the days that it closed into folders of its own, all of which
follow from the batches up to it. A batch that is replayed after a restart
therefore writes the same again. Days are those of UTC.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tarmac.functions.predicates import is_cancelled, is_late
from tarmac.sinks.batches import read_batches, write_batch
from tarmac.streaming.owner import start_owned

FINAL_DAYS = 20


def _last_load(spark: SparkSession, store: str, before: int) -> date | None:
    """The latest load day of all batches before this one."""
    seen = read_batches(spark, f"{store}/loads")
    return None if seen is None else seen.where(F.col("batch") < before).agg(F.max("load_day")).first()[0]


def _take_in(store: str, batch: DataFrame, batch_id: int) -> None:
    spark = batch.sparkSession
    load_day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros("loaded_at") / 86_400_000_000).cast("int"))
    flight_day = F.col("fl_date").try_cast("date")
    closed = lambda last: F.coalesce(F.datediff(F.lit(last).cast("date"), flight_day) >= FINAL_DAYS, F.lit(False))
    batch = batch.persist()
    write_batch(batch.agg(F.max(load_day).alias("load_day")), f"{store}/loads", batch_id)
    before, now = _last_load(spark, store, batch_id), _last_load(spark, store, batch_id + 1)

    late = F.coalesce(F.datediff(load_day, flight_day) >= FINAL_DAYS, F.lit(False)) | closed(before)
    write_batch(batch.where(late), f"{store}/late", batch_id)
    delay = F.when(is_late(), F.col("arr_delay"))
    counters = batch.where(~late & F.col("origin").isNotNull() & F.col("cancelled").isNotNull()).groupBy("fl_date", "origin").agg(
        F.count("*").alias("flights"), F.count(delay).alias("delayed_flights"), F.sum(delay).alias("delay_sum"), F.count_if(is_cancelled()).alias("cancelled_flights")
    )
    write_batch(counters, f"{store}/counters", batch_id)
    batch.unpersist()

    final = read_batches(spark, f"{store}/counters").where((F.col("batch") <= batch_id) & closed(now) & ~closed(before))
    final = final.groupBy("fl_date", "origin").agg(*(F.sum(c).alias(c) for c in ("flights", "delayed_flights", "delay_sum", "cancelled_flights")))
    mean = F.coalesce(F.try_divide("delay_sum", "delayed_flights"), F.lit(0.0))
    rate = 100.0 * F.col("cancelled_flights") / F.col("flights")
    write_batch(final.select("fl_date", "origin", "flights", "delayed_flights", mean.alias("avg_delay"), rate.alias("cancel_rate_pct")), f"{store}/published", batch_id)


def start_daily_delays_stream(
    spark: SparkSession, landing_dir: str, store: str, checkpoint: str, *, schema: StructType, max_files_per_trigger: int | None = None, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Publish daily figures from raw records that land as Parquet; ``schema`` is theirs."""
    store = store.rstrip("/")
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(landing_dir).writeStream.foreachBatch(lambda batch, batch_id: _take_in(store, batch, batch_id)).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return start_owned(spark, store, checkpoint, writer.start)


def read_published(spark: SparkSession, store: str) -> DataFrame | None:
    """All figures published so far."""
    published = read_batches(spark, f"{store.rstrip('/')}/published")
    return None if published is None else published.drop("batch")


def read_late(spark: SparkSession, store: str) -> DataFrame | None:
    """The records that came too late, as they were."""
    late = read_batches(spark, f"{store.rstrip('/')}/late")
    return None if late is None else late.drop("batch")
