"""The carrier report: one row per operating carrier and origin airport.

Measures: all flights (cancelled included), late flights (not cancelled and
arr_delay > 0), the minimum, maximum and mean arrival delay of the late
flights (0.0 when there are none), the share of cancelled flights in percent,
and the months with any flight, ascending.

Plan: the rows are first reduced to one row per (carrier, origin, month) with
additive counters only (counts, sums, minima, maxima), which Spark computes
with a hash aggregate that combines on the map side before the shuffle. A hot
carrier or airport therefore ships one partial row per task, not its rows.
The second step folds the months of each pair into the final row; its input
is bounded by the number of distinct pairs times months, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.predicates import is_cancelled, is_late
from tarmac.schema import CARRIER_KEY, CARRIER_REPORT_SCHEMA


def carrier_month_partials(flights: DataFrame) -> DataFrame:
    """Additive carrier-report counters per (carrier, origin, month).

    The counters merge by plain sums, minima and maxima, so partials of
    different inputs (batches, streams) combine into the partials of their
    union.
    """
    late = is_late()
    late_delay = F.when(late, F.col("arr_delay"))
    return flights.groupBy(*CARRIER_KEY, "month").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(late).alias("delayed_flights"),
        F.sum(late_delay).alias("delay_sum"),
        F.min(late_delay).alias("delay_min"),
        F.max(late_delay).alias("delay_max"),
        F.count_if(is_cancelled()).alias("cancelled_flights"),
    )


def merge_carrier_partials(partials: DataFrame) -> DataFrame:
    """Combine partial counters that share (carrier, origin, month)."""
    return partials.groupBy(*CARRIER_KEY, "month").agg(
        F.sum("flights").alias("flights"),
        F.sum("delayed_flights").alias("delayed_flights"),
        F.sum("delay_sum").alias("delay_sum"),
        F.min("delay_min").alias("delay_min"),
        F.max("delay_max").alias("delay_max"),
        F.sum("cancelled_flights").alias("cancelled_flights"),
    )


def finish_carrier_report(partials: DataFrame) -> DataFrame:
    """The carrier report from per-month partial counters."""
    g = partials.groupBy(*CARRIER_KEY).agg(
        F.sum("flights").alias("flights"),
        F.sum("delayed_flights").alias("delayed_flights"),
        F.sum("delay_sum").alias("delay_sum"),
        F.min("delay_min").alias("delay_min"),
        F.max("delay_max").alias("delay_max"),
        F.sum("cancelled_flights").alias("cancelled_flights"),
        F.array_sort(F.collect_list("month")).alias("months"),
    )
    zero = F.lit(0.0)
    return g.select(
        *CARRIER_KEY,
        F.col("flights").cast("bigint").alias("flights"),
        F.col("delayed_flights").cast("bigint").alias("delayed_flights"),
        F.coalesce("delay_min", zero).alias("min_delay"),
        F.coalesce("delay_max", zero).alias("max_delay"),
        F.coalesce(F.try_divide("delay_sum", "delayed_flights"), zero).alias("avg_delay"),
        F.coalesce(F.try_divide("cancelled_flights", "flights") * 100.0, zero).alias("cancel_rate_pct"),
        F.col("months").cast(CARRIER_REPORT_SCHEMA["months"].dataType).alias("months"),
    )


def carrier_report(flights: DataFrame) -> DataFrame:
    """The carrier report over typed flight rows; repeats count each time.

    Grouping is on the carrier and origin values exactly as stored, so a
    lower-case carrier code is a carrier of its own. Rows are not ordered;
    use :func:`tarmac.sinks.preview.carrier_preview` or ``orderBy`` for a
    fixed order.
    """
    return finish_carrier_report(carrier_month_partials(flights))
