"""What a flight export delivered when, and what it changed.

A flight is one carrier, flight number, date and origin, compared exactly. Rows
that lack one of them belong to no flight. Days are those of UTC, whatever the
session's time zone.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FLIGHT = ("op_unique_carrier", "op_carrier_fl_num", "fl_date", "origin")
VALUES = ("dest", "dep_delay", "arr_delay", "cancelled", "cancellation_code")
_DAY_MICROS = 86_400_000_000


def _named() -> Column:
    return F.expr(" and ".join(f"{c} is not null" for c in FLIGHT))


def _end_of(day: date) -> Column:
    return F.timestamp_micros(F.lit(((day - date(1970, 1, 1)).days + 1) * _DAY_MICROS))


def changes_between(deliveries: DataFrame, first: date, second: date) -> DataFrame:
    """Flights added or changed from the end of one load day to the end of another, with their new and old values.

    A flight's state is its last delivered row; of rows delivered at the same
    moment the one with the greatest values, null being the lowest.
    """
    state = F.struct("loaded_at", *VALUES)
    states = deliveries.where(_named() & (F.col("loaded_at") < _end_of(second))).groupBy(*FLIGHT).agg(F.max(F.when(F.col("loaded_at") < _end_of(first), state)).alias("old"), F.max(state).alias("new"))
    same = F.col("old").isNotNull()
    for value in VALUES:
        same &= F.col(f"old.{value}").eqNullSafe(F.col(f"new.{value}"))
    return states.where(~same).select(
        "fl_date", "op_unique_carrier", F.col("op_carrier_fl_num").cast("int").alias("op_carrier_fl_num"), "origin", F.when(F.col("old").isNull(), "added").otherwise("changed").alias("change"),
        *(F.col(f"new.{v}") for v in VALUES), *(F.col(f"old.{v}").alias(f"old_{v}") for v in VALUES),
    )


def repeated_deliveries(deliveries: DataFrame) -> DataFrame:
    """Per load day: records, those that repeat an earlier delivery of their flight, and those that correct one."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros("loaded_at") / _DAY_MICROS).cast("int")).alias("load_day")
    once = deliveries.where(_named()).groupBy(*FLIGHT, *VALUES, "loaded_at").agg(F.count("*").alias("n"))
    earlier = lambda *keys: F.min("loaded_at").over(Window.partitionBy(*keys)) < F.col("loaded_at")
    judged = once.select(day, "n", earlier(*FLIGHT, *VALUES).alias("seen"), earlier(*FLIGHT).alias("known"))
    # Rows of no flight are only counted, and counted apart, as they have no key to be dealt by.
    judged = judged.groupBy("load_day").agg(F.sum("n").alias("records"), F.sum(F.col("n") - F.when(F.col("seen"), 0).otherwise(1)).alias("repeats"), F.count_if(F.expr("known and not seen")).alias("corrections"))
    nothing = F.lit(0).cast("long")
    nameless = deliveries.where(~_named()).groupBy(day).agg(F.count("*").alias("records")).select("load_day", "records", nothing.alias("repeats"), nothing.alias("corrections"))
    return judged.union(nameless).groupBy("load_day").agg(*(F.sum(c).alias(c) for c in ("records", "repeats", "corrections")))
