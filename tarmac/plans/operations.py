"""Questions of those who run an airport, a fleet or the export, one function for each.

All read tables in the given folder: ``flights_raw``, ``aircraft_flights`` (flights
by which aircraft connect) and ``flight_deliveries`` (records delivered repeatedly).
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import deliveries, rotations, timetable
from tarmac.plans import spark_sql
from tarmac.sources.raw import read_raw_export
from tarmac.sources.records import query_named

#: The load days that export_changes compares, and the moment at which earliest_arrivals begins.
CHANGES = date(2024, 7, 1), date(2024, 8, 1)
DEPARTURE = datetime(2024, 7, 1)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_raw_export(spark, f"{data_dir.rstrip('/')}/{name}.parquet")


def punctuality_totals(spark: SparkSession, data_dir: str, name: str = "flights_raw_export") -> DataFrame:
    """One punctuality report with all subtotals by year, carrier and origin, as SQL over the table's name."""
    return query_named(_table(spark, data_dir, "flights_raw"), name, spark_sql.PUNCTUALITY_TOTALS)


def aircraft_on_ground(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most aircraft that stood at each airport at once, by day, to see where stands run short."""
    return rotations.aircraft_on_ground(_table(spark, data_dir, "aircraft_flights"))


def turnaround_time_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes between an aircraft's arrival and its next departure, to find stands that are held too long."""
    return rotations.turnaround_times(_table(spark, data_dir, "aircraft_flights"))


def delay_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flights where knock-on delays began, and how many later departures each held up."""
    return rotations.delay_origins(_table(spark, data_dir, "aircraft_flights"))


def export_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights added or changed in the export between two load days, so that published figures can be corrected."""
    return deliveries.changes_between(_table(spark, data_dir, "flight_deliveries"), *CHANGES)


def repeated_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many records of each load day repeat or correct an earlier delivery, to watch the export's quality."""
    return deliveries.repeated_deliveries(_table(spark, data_dir, "flight_deliveries"))


def earliest_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How soon a traveller from the busiest airport can be at every other one, changing planes as often as needed."""
    flights = _table(spark, data_dir, "flights_raw")
    # Without any flight no airport is within reach.
    return timetable.earliest_arrivals(flights, timetable.busiest_origin(flights) or "", DEPARTURE)
