"""How soon a traveller gets anywhere by the timetable."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.clock import arrival_minutes, clock_of, day_of, minutes
from tarmac.session import shared_dir

#: Minutes between an arrival and the next departure.
CHANGE_MINUTES = 30


def busiest_origin(flights: DataFrame) -> str | None:
    """The airport from which most flights with a destination leave; the smallest code on a tie."""
    top = flights.where("origin is not null and dest is not null").groupBy("origin").count().orderBy(F.desc("count"), "origin").first()
    return top["origin"] if top else None


def earliest_arrivals(flights: DataFrame, start: str, moment: datetime) -> DataFrame:
    """Per other airport within reach: the earliest planned arrival (airport, arrival_date, arrival_time).

    Any flight that leaves ``start`` at the moment or later can be taken; elsewhere
    there must be CHANGE_MINUTES since the arrival. Delays and cancellations don't
    matter.

    Each round looks only at flights from airports that the round before reached
    earlier than known until then. It ends when there are none, after as many rounds
    as the longest useful journey has flights. What goes from round to round has one
    row for each airport.
    """
    shared_dir(flights.sparkSession)
    begin = int((moment - datetime(1970, 1, 1)).total_seconds() // 60)
    legs = flights.where("origin is not null and dest is not null").select("origin", F.col("dest").alias("airport"), minutes("fl_date", "crs_dep_time").alias("departure"), arrival_minutes().alias("arrival"))
    legs = legs.where((F.col("departure") >= begin) & (F.col("airport") != start))
    # Of flights that leave together for the same airport only the first to arrive matters.
    legs = legs.groupBy("origin", "airport", "departure").agg(F.min("arrival").alias("arrival")).checkpoint()

    reached = legs.where(F.col("origin") == start).groupBy("airport").agg(F.min("arrival").alias("arrival")).checkpoint()
    better = reached
    while not better.isEmpty():
        ready = better.select(F.col("airport").alias("origin"), (F.col("arrival") + CHANGE_MINUTES).alias("ready"))
        found = legs.join(ready, "origin").where("departure >= ready").groupBy("airport").agg(F.min("arrival").alias("found"))
        both = reached.join(found, "airport", "full").withColumn("sooner", F.expr("found is not null and (arrival is null or found < arrival)")).checkpoint()
        reached = both.select("airport", F.least("arrival", "found").alias("arrival"))
        better = both.where("sooner").select("airport", F.col("found").alias("arrival"))
    return reached.select("airport", day_of(F.col("arrival")).alias("arrival_date"), clock_of(F.col("arrival")).alias("arrival_time"))
