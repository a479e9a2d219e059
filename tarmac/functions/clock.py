"""Local times as minutes since 1970, so that times of different days can be compared."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY = 1440


def minutes(day: str, clock: str) -> Column:
    """Minutes of the time in ``clock``, written hhmm, on the date in ``day``; null if there is no such date."""
    return F.datediff(F.col(day).try_cast("date"), F.lit("1970-01-01").cast("date")) * DAY + F.floor(F.col(clock) / 100) * 60 + F.col(clock) % 100


def arrival_minutes() -> Column:
    """Planned arrival of a flight: on the day after its departure if the clock says so."""
    return minutes("fl_date", "crs_arr_time") + F.when(F.col("crs_arr_time") < F.col("crs_dep_time"), DAY).otherwise(0)


def day_of(time: Column) -> Column:
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(time / DAY).cast("int"))


def clock_of(time: Column) -> Column:
    """The time of day, written hhmm."""
    minute = F.pmod(time, F.lit(DAY))
    return (F.floor(minute / 60) * 100 + minute % 60).cast("int")
