"""Typed flight records in Parquet or headerless CSV, and catalog access."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.schema import FLIGHT_COLUMNS, FLIGHT_SCHEMA


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet directory (or file) of flight records, nine columns."""
    return spark.read.parquet(path).select(*FLIGHT_COLUMNS)


def read_clean_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless comma-separated flight records by position, with the
    declared nine-column types. An empty field reads as null."""
    return spark.read.schema(FLIGHT_SCHEMA).option("header", False).option("mode", "PERMISSIVE").csv(path)


def register_view(df: DataFrame, name: str) -> str:
    """Name a DataFrame for SQL as a session-scoped temporary view."""
    df.createOrReplaceTempView(name)
    return name


def query_named(flights: DataFrame, name: str, statement: str) -> DataFrame:
    """Name a table for SQL and answer a statement over it.

    The statement can write the name out, or refer to it as IDENTIFIER(:flights). The
    name stays in use afterwards, for any other SQL text in the session.
    """
    return flights.sparkSession.sql(statement, args={"flights": register_view(flights, name)})


def register_external_table(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Declare ``name`` as an external Parquet table over ``location``.

    An earlier external table of the name is dropped first, which removes only
    the catalog entry and leaves its data files in place. A managed table owns
    its files, so one of this name is an error and stays as it is. The table carries the declared nine-column schema,
    which is applied when the files are read.
    """
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType == "MANAGED":
        raise ValueError(f"{name} is a managed table; choose another name or drop it first")
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", args={"name": name})
    spark.catalog.createTable(name, path=location, source="parquet", schema=FLIGHT_SCHEMA)
    return spark.table(name)
