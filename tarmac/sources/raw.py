"""The raw flight export: read it, pick the nine report columns by name and
cast them once to their declared types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.schema import FLIGHT_COLUMNS, FLIGHT_SCHEMA


def read_raw_export(spark: SparkSession, path: str, fmt: str = "parquet", infer_types: bool = False) -> DataFrame:
    """Read the raw export at ``path``.

    ``fmt`` is ``"parquet"`` for a columnar export or ``"csv"`` for the
    comma-separated export with a header line. By default the CSV
    is read with every column as a string, so no type is guessed and no extra
    pass over the data is made; the nine report columns are then cast once
    by :func:`select_flight_columns`. ``infer_types=True`` lets Spark infer
    column types first, at the cost of that extra pass.
    """
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        return spark.read.option("header", True).option("inferSchema", infer_types).csv(path)
    raise ValueError(f"unsupported raw export format {fmt!r}")


def _typed(name: str, source_type: str, target: str) -> Column:
    """The column in its declared type; a value that does not fit fails the job."""
    c = F.col(name)
    if source_type == target:
        return c
    cast = _cast(c, source_type, target)
    message = F.concat(F.lit(f"{name} holds a value that is no {target}: "), c.cast("string"))
    return F.when(c.isNotNull() & cast.isNull(), F.raise_error(message)).otherwise(cast)


def _cast(c: Column, source_type: str, target: str) -> Column:
    if target == "int" and source_type in ("string", "double", "float"):
        # Whole numbers may be stored as doubles (flight numbers) or as text
        # such as "12.0": go through double, keep only whole values.
        d = c.try_cast("double")
        return F.when(d == F.floor(d), d.try_cast("int"))
    return c.try_cast(target)


def select_flight_columns(raw: DataFrame) -> DataFrame:
    """Keep the nine flight columns, in order, cast to the declared types.

    Values are otherwise untouched: strings keep their case, white space and
    empty values, nulls stay null, and no row is removed. A value that does not
    fit its type, such as a word for a month, raises an error, so that cleaning
    never takes it for a missing one. Columns are matched
    by name, so extra columns and any column order in the export are fine.
    """
    types = {f.name: f.dataType.simpleString() for f in raw.schema.fields}
    missing = [c for c in FLIGHT_COLUMNS if c not in types]
    if missing:
        raise ValueError(f"raw export lacks columns {missing}")
    return raw.select(
        *[
            _typed(f.name, types[f.name], f.dataType.simpleString()).alias(f.name)
            for f in FLIGHT_SCHEMA.fields
        ]
    )
