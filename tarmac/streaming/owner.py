"""Which stream a store belongs to.

A stream's progress lives in its checkpoint. With another checkpoint it would
take old files again and number its batches from 0, so rows would be replaced or
counted twice. A store therefore names the stream that fills it.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery


def _first_line(spark: SparkSession, path: str) -> str | None:
    try:
        row = spark.read.text(path).first()
    except AnalysisException:
        return None
    return row[0] if row else None


def start_owned(spark: SparkSession, store: str, checkpoint: str, start: Callable[[], StreamingQuery]) -> StreamingQuery:
    """Start a stream that fills ``store``; ValueError if the store belongs to another checkpoint."""
    mark = f"{store.rstrip('/')}/_stream"
    owner = _first_line(spark, mark)
    progress = _first_line(spark, f"{checkpoint.rstrip('/')}/metadata")
    if owner and (progress is None or json.loads(progress)["id"] != owner):
        raise ValueError(f"{store} is filled by a stream with another checkpoint than {checkpoint}")
    query = start()
    if not owner:
        spark.createDataFrame([(str(query.id),)], "id string").coalesce(1).write.mode("overwrite").text(mark)
    return query
