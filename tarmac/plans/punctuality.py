"""Punctuality questions over the raw flight export, one function for each.

All read ``flights_raw.parquet`` in the given folder. Codes are compared exactly
as stored. Rows that a question sets aside go to a folder of their own, which
``spare`` names; without it they go below the session's scratch folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.predicates import is_cancelled, is_late
from tarmac.operators.cleaning import keep_condition
from tarmac.schema import REQUIRED_COLUMNS
from tarmac.session import scratch_path
from tarmac.sources.raw import read_raw_export

CAUSES = ("carrier", "weather", "nas", "security", "late_aircraft")
#: Records arriving this many days after the flight are late.
LATE_LOAD_DAYS = 20
#: Minutes between arrival and departure of a planned connection.
CONNECTION_MINUTES = (30, 120)
#: Flights before this date teach the forecast.
FORECAST_FROM = "2024-10-01"
#: A group's mean error counts fully only with many more flights than this.
FORECAST_CAUTION = 50


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_export(spark, f"{data_dir.rstrip('/')}/flights_raw.parquet")


def _sum(value: Column) -> Column:
    return F.coalesce(F.sum(value), F.lit(0.0))


def carrier_report_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The carrier report with a row for each year, so that equal months of two years stay apart."""
    late = F.when(is_late(), F.col("arr_delay"))
    zero = F.lit(0.0)
    return (
        _raw(spark, data_dir)
        .where(keep_condition("strict"))
        .groupBy("year", "op_unique_carrier", "origin")
        .agg(
            F.count("*").alias("flights"),
            F.count(late).alias("delayed_flights"),
            F.coalesce(F.min(late), zero).alias("min_delay"),
            F.coalesce(F.max(late), zero).alias("max_delay"),
            F.coalesce(F.avg(late), zero).alias("avg_delay"),
            (100.0 * F.count_if(is_cancelled()) / F.count("*")).alias("cancel_rate_pct"),
            F.array_sort(F.collect_set("month")).alias("months"),
        )
    )


def delay_causes_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes of late arrival by origin and month, split by cause; the rest is unattributed."""
    late = lambda c: F.when(is_late(), F.col(c))
    grouped = (
        _raw(spark, data_dir)
        .where(keep_condition("strict"))
        .groupBy("origin", "year", "month")
        .agg(F.count_if(is_late()).alias("late_flights"), _sum(late("arr_delay")).alias("late_minutes"), *(_sum(late(f"{c}_delay")).alias(f"{c}_minutes") for c in CAUSES))
    )
    return grouped.withColumn("unattributed_minutes", F.col("late_minutes") - sum(F.col(f"{c}_minutes") for c in CAUSES))


def load_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records received by load day (UTC), and how many came LATE_LOAD_DAYS or more after their flight."""
    # Whole days since 1970, whatever the session's time zone.
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros("loaded_at") / 86_400_000_000).cast("int"))
    flown = F.when(F.col("fl_date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.col("fl_date").try_cast("date"))
    late = F.count_if(F.datediff("load_day", flown) >= LATE_LOAD_DAYS)
    return _raw(spark, data_dir).withColumn("load_day", day).groupBy("load_day").agg(F.count("*").alias("records"), late.alias("late_records"))


def current_flights(spark: SparkSession, data_dir: str, spare: str | None = None) -> DataFrame:
    """The last delivered record of each flight; rows that name no flight are set aside unchanged."""
    key = ["op_unique_carrier", "op_carrier_fl_num", "fl_date", "origin"]
    raw = _raw(spark, data_dir)
    named = F.lit(True)
    for c in key:
        named &= F.col(c).isNotNull()
    raw.where(~named).write.mode("overwrite").parquet(spare or scratch_path(spark, "no_flight"))
    values = ["loaded_at", "month", "dest", "dep_delay", "arr_delay", "cancelled", "cancellation_code"]
    last = raw.where(named).groupBy(*key).agg(F.max(F.struct(*values)).alias("last"), F.count("*").alias("deliveries"))
    return last.select(
        "fl_date", "last.month", "op_unique_carrier", F.col("op_carrier_fl_num").cast("int").alias("op_carrier_fl_num"), "origin",
        "last.dest", "last.dep_delay", "last.arr_delay", "last.cancelled", "last.cancellation_code", "last.loaded_at", "deliveries",
    )


def _minutes(clock: str) -> Column:
    """Minutes since 1970 of a local time, from fl_date and an hhmm column."""
    return F.datediff(F.col("fl_date").try_cast("date"), F.lit("1970-01-01").cast("date")) * 1440 + F.floor(F.col(clock) / 100) * 60 + F.col(clock) % 100


def _marked(table: DataFrame) -> DataFrame:
    """Adds row, a SHA-256 digest that rows share if they are equal in every column."""
    values = []
    for name, kind in table.dtypes:
        value = F.col(name)
        if kind == "timestamp":
            value = F.unix_micros(value)
        elif kind in ("double", "float"):
            # Turns -0.0, which equals 0.0, into it.
            value = value + F.lit(0.0)
        values.append(value.alias(str(len(values))))
    return table.withColumn("row", F.unhex(F.sha2(F.to_json(F.struct(*values)), 256)))


def _once(marked: DataFrame, group: list[str], *order: str) -> DataFrame:
    """Keeps one of the rows with the same digest; these must agree in the columns of group and order.

    Groups are sorted, which a later window or join over the same group makes use
    of. No task gathers whole rows, as ``distinct`` does even before it shuffles.
    """
    before = F.lag("row").over(Window.partitionBy(*group).orderBy(*order, "row"))
    return marked.withColumn("before", before).where("before is null or before <> row").drop("before", "row")


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned connections within a carrier, by airport, and the share that failed."""
    flights = _marked(_raw(spark, data_dir)).where("op_unique_carrier is not null and origin is not null and dest is not null")
    least, most = CONNECTION_MINUTES
    overnight = F.when(F.col("crs_arr_time") < F.col("crs_dep_time"), 1440).otherwise(0)
    first = flights.select(
        "row", "op_unique_carrier", F.col("dest").alias("airport"), F.col("origin").alias("came_from"), (_minutes("crs_arr_time") + overnight).alias("arrival"),
        "arr_delay", (F.coalesce(F.col("cancelled") == 1, F.lit(False)) | F.coalesce(F.col("diverted") == 1, F.lit(False))).alias("lost"),
    )
    second = flights.select(
        "row", "op_unique_carrier", F.col("origin").alias("airport"), F.col("dest").alias("goes_to"), _minutes("crs_dep_time").alias("departure"), "dep_delay", F.coalesce(F.col("cancelled") == 1, F.lit(False)).alias("dropped")
    )
    # A connection's departure lies in one of the spans of ``most`` minutes that its window touches.
    spans = F.sequence(F.floor((F.col("arrival") + least) / most), F.floor((F.col("arrival") + most) / most))
    first, second = first.withColumn("span", F.explode(spans)), second.withColumn("span", F.floor(F.col("departure") / most))
    place = ["op_unique_carrier", "airport", "span"]
    met = _once(first, place).join(_once(second, place), place).where((F.col("departure") - F.col("arrival")).between(least, most) & (F.col("goes_to") != F.col("came_from")))
    late = F.col("departure") + F.col("dep_delay") < F.col("arrival") + F.col("arr_delay")
    missed = F.when(F.col("lost") | F.col("dropped"), True).otherwise(late)
    met = met.select("airport", "op_unique_carrier", missed.alias("missed")).where("missed is not null")
    out = met.groupBy("airport", "op_unique_carrier").agg(F.count("*").alias("connections"), F.count_if("missed").alias("missed"))
    return out.withColumn("missed_pct", 100.0 * F.col("missed") / F.col("connections"))


def delay_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often an aircraft that arrived late departs late next, by carrier."""
    flown = _marked(_raw(spark, data_dir)).where("cancelled = 0 and tail_num is not null and op_unique_carrier is not null and dep_delay is not null and arr_delay is not null")
    flown = _once(flown.select("row", "op_unique_carrier", "tail_num", "fl_date", "crs_dep_time", "dep_delay", "arr_delay"), ["tail_num", "fl_date"], "crs_dep_time")
    earlier = Window.partitionBy("tail_num", "fl_date").orderBy("crs_dep_time").rangeBetween(Window.unboundedPreceding, -1)
    last = F.max(F.struct("crs_dep_time", "arr_delay")).over(earlier)
    flown = flown.withColumn("last", last).where("last is not null")
    out = []
    for name, when in (("late", F.col("last.arr_delay") > 0), ("on_time", F.col("last.arr_delay") <= 0)):
        out += [
            F.count_if(when).alias(f"after_{name}"),
            F.count_if(when & (F.col("dep_delay") > 0)).alias(f"late_after_{name}"),
            F.coalesce(F.avg(F.when(when, F.col("dep_delay"))), F.lit(0.0)).alias(f"avg_dep_after_{name}"),
        ]
    return flown.groupBy("op_unique_carrier").agg(*out)


def arrival_delay_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """An estimate of each later flight's arrival delay from what is known at its departure.

    A straight line over the departure delay is fitted to earlier flights, then
    corrected by the mean error of the flight's carrier and of its route's ends.
    """
    base = _raw(spark, data_dir).where(keep_condition("strict")).where("cancelled = 0")
    past, later = base.where(F.col("fl_date") < FORECAST_FROM), base.where(F.col("fl_date") >= FORECAST_FROM)
    fit = past.agg(F.regr_slope("arr_delay", "dep_delay").alias("slope"), F.regr_intercept("arr_delay", "dep_delay").alias("start"), F.avg("arr_delay").alias("mean")).first()
    slope, start = (fit["slope"], fit["start"]) if fit["slope"] is not None else (0.0, fit["mean"] or 0.0)
    guess = start + slope * F.col("dep_delay")
    for column in ("op_unique_carrier", "origin", "dest"):
        error = F.sum(F.col("arr_delay") - guess) / (F.count("*") + FORECAST_CAUTION)
        means = past.groupBy(column).agg(error.alias(f"{column}_error"))
        past, later = past.join(means, column), later.join(means, column, "left")
        guess = guess + F.coalesce(f"{column}_error", F.lit(0.0))
    return later.select("fl_date", "op_unique_carrier", F.col("op_carrier_fl_num").cast("int").alias("op_carrier_fl_num"), "origin", "dest", "dep_delay", "arr_delay", guess.alias("predicted_arr_delay"))


def route_carrier_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The carriers of each route by their share of flights that arrived on time."""
    on_time = F.count_if((F.col("arr_delay") <= 0) & ~F.col("cancelled").eqNullSafe(1))
    routes = _raw(spark, data_dir).where("op_unique_carrier is not null and origin is not null and dest is not null")
    routes = routes.groupBy("origin", "dest", "op_unique_carrier").agg(F.count("*").alias("flights"), on_time.alias("on_time_flights"))
    routes = routes.withColumn("on_time_pct", 100.0 * F.col("on_time_flights") / F.col("flights"))
    return routes.withColumn("route_rank", F.rank().over(Window.partitionBy("origin", "dest").orderBy(F.desc("on_time_pct"))))


def delay_by_departure_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival delays by origin and scheduled departure hour."""
    hour = (F.floor(F.col("crs_dep_time") / 100) % 24).cast("int")
    exact = lambda share: F.expr(f"percentile_disc({share}) within group (order by arr_delay)")
    return (
        _raw(spark, data_dir)
        .where("cancelled = 0 and origin is not null and arr_delay is not null")
        .groupBy("origin", hour.alias("departure_hour"))
        .agg(F.count("*").alias("flights"), (100.0 * F.count_if(F.col("arr_delay") > 0) / F.count("*")).alias("late_pct"), exact(0.5).alias("median_delay"), exact(0.9).alias("p90_delay"))
    )


def cleaning_loss_report(spark: SparkSession, data_dir: str, spare: str | None = None) -> DataFrame:
    """What strict cleaning removes, by the required values that are missing; the removed rows are set aside."""
    missing = F.concat_ws(",", *(F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED_COLUMNS))
    raw = _raw(spark, data_dir).withColumn("missing_columns", missing)
    raw.where("missing_columns <> ''").write.mode("overwrite").parquet(spare or scratch_path(spark, "incomplete"))
    cause = is_cancelled() & F.col("cancellation_code").isNotNull() & (F.col("cancellation_code") != "")
    return raw.groupBy("missing_columns").agg(F.count("*").alias("records"), F.count_if(is_cancelled()).alias("cancelled_flights"), F.count_if(cause).alias("with_cause"))
