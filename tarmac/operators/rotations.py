"""What aircraft do between their flights.

All functions take flights with the columns fl_date, tail_num, origin, dest,
crs_dep_time, crs_arr_time, dep_delay, arr_delay, cancelled, diverted and
op_unique_carrier. Cancelled flights don't count, and repeated rows make no
difference. Codes are compared exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.clock import DAY, arrival_minutes, day_of, minutes


def stays(flights: DataFrame) -> DataFrame:
    """Rows (tail_num, airport, op_unique_carrier, arrival, departure): an aircraft on the ground, in minutes since 1970.

    A stay leads from an arrival to a later departure from the same airport, with
    no other arrival or departure of the aircraft in between. It carries the
    arriving flight's carrier.
    """
    flown = flights.where("cancelled = 0 and tail_num is not null")
    gone = flown.select("tail_num", (minutes("fl_date", "crs_dep_time") + F.col("dep_delay")).alias("time"), F.col("origin").alias("from"), F.lit(None).cast("struct<airport:string,op_unique_carrier:string>").alias("come"))
    come = flown.where("diverted = 0").select(
        "tail_num", (arrival_minutes() + F.col("arr_delay")).alias("time"), F.lit(None).cast("string").alias("from"), F.when(F.col("dest").isNotNull(), F.struct(F.col("dest").alias("airport"), "op_unique_carrier")).alias("come")
    )
    # One row for each moment at which an aircraft does anything; its next moment holds the departures that count.
    moments = gone.union(come).where("time is not null and (`from` is not null or come is not null)").groupBy("tail_num", "time").agg(F.collect_set("from").alias("from"), F.collect_set("come").alias("come"))
    following = F.lead(F.struct("time", "from")).over(Window.partitionBy("tail_num").orderBy("time"))
    met = moments.withColumn("next", following).select("tail_num", F.explode("come").alias("come"), F.col("time").alias("arrival"), "next")
    met = met.where(F.array_contains("next.from", F.col("come.airport")))
    return met.select("tail_num", "come.airport", "come.op_unique_carrier", "arrival", F.col("next.time").alias("departure"))


def turnaround_times(flights: DataFrame) -> DataFrame:
    """Per airport and arriving carrier: number of stays, and mean, median and greatest of their minutes."""
    minute = F.col("departure") - F.col("arrival")
    known = stays(flights).where("op_unique_carrier is not null")
    return known.groupBy("airport", "op_unique_carrier").agg(
        F.count("*").alias("turnarounds"), F.avg(minute).alias("avg_minutes"), F.median(minute).alias("median_minutes"), F.max(minute).alias("max_minutes")
    )


def aircraft_on_ground(flights: DataFrame) -> DataFrame:
    """Per airport and day the most aircraft that stood there in the same minute.

    A stay is cut at midnight, so that each day is counted on its own, and the
    changes of each minute are added up before they are put in order. However busy
    the airport, a day has no more than 1441 of them.
    """
    parked = stays(flights).select("tail_num", "airport", "arrival", "departure").distinct()
    # In the minute of its departure an aircraft no longer stands there.
    days = F.sequence(F.floor(F.col("arrival") / DAY), F.floor((F.col("departure") - 1) / DAY))
    parked = parked.withColumn("number", F.explode(days))
    begin, end = F.greatest("arrival", F.col("number") * DAY), F.least("departure", (F.col("number") + 1) * DAY)
    changes = F.array(F.struct(begin.alias("time"), F.lit(1).alias("change")), F.struct(end.alias("time"), F.lit(-1).alias("change")))
    changes = parked.select("airport", "number", F.explode(changes).alias("c")).groupBy("airport", "number", "c.time").agg(F.sum("c.change").alias("change"))
    standing = F.sum("change").over(Window.partitionBy("airport", "number").orderBy("time"))
    most = changes.withColumn("standing", standing).groupBy("airport", "number").agg(F.max("standing").cast("int").alias("max_on_ground"))
    return most.select("airport", day_of(F.col("number") * DAY).alias("day"), "max_on_ground")


def delay_origins(flights: DataFrame) -> DataFrame:
    """Flights that made later departures of the same aircraft late, with how many and by how much.

    A flight is held up if it leaves late and the aircraft's flight before it, on
    the same date, arrived late. Its delay began with the nearest earlier flight
    that was not held up itself. Of flights planned for the same minute the one that
    arrived latest counts.
    """
    values = ["arr_delay", "dep_delay", "op_unique_carrier", "origin", "dest"]
    flown = flights.where("cancelled = 0").dropna(subset=["tail_num", *values])
    flown = flown.groupBy("tail_num", "fl_date", "crs_dep_time").agg(F.max(F.struct(*values)).alias("f")).select("tail_num", "fl_date", "crs_dep_time", "f.*")
    day = Window.partitionBy("tail_num", "fl_date").orderBy("crs_dep_time")
    held_up = F.coalesce((F.col("dep_delay") > 0) & (F.lag("arr_delay").over(day) > 0), F.lit(False))
    free = F.when(~F.col("held_up"), F.struct("crs_dep_time", "op_unique_carrier", "origin", "dest", "arr_delay"))
    traced = flown.withColumn("held_up", held_up).withColumn("began", F.last(free, ignorenulls=True).over(day)).where("held_up")
    out = traced.groupBy("fl_date", "tail_num", "began").agg(F.count("*").alias("held_up_flights"), F.sum("dep_delay").alias("held_up_minutes"))
    return out.select("fl_date", "tail_num", "began.*", "held_up_flights", "held_up_minutes")
