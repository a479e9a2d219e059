"""The delay-band report: one row per origin airport and month.

Operated flights (flag exactly 0) fall in three departure-delay bands: low
below 15 minutes (early and on-time included), medium 15 to 60 inclusive,
high above 60. Each band has a flight count, the mean departure delay of its
flights that left late (dep_delay > 0), and the mean arrival delay of its
flights that arrived late (arr_delay > 0). An empty mean is 0.0 and every
mean is rounded to two decimals, halves up. The report ends with the most
frequent usable cancellation cause (cancelled flag 1, code neither null nor
empty), the smallest code on a tie, or 'N/A'.

A group made only of cancelled flights still appears, with zero bands.

Two plans compute the same rows:

* :func:`band_report` scans once. It aggregates to one row per (origin,
  month, cause) with additive counters, where cause is null for every row
  that is not a usable cancellation. That first aggregate is a hash
  aggregate with map-side combining, so a hot airport costs one partial row
  per task. The second aggregate folds the handful of causes per group and
  picks the top one; its input is bounded by groups times distinct codes.
* :func:`band_report_ranked` counts and ranks causes separately and joins
  the rank-1 cause back to the band statistics with a left join, so groups
  without a cause survive. Both sides are small aggregates partitioned by
  (origin, month); adaptive execution picks the join strategy from their
  measured sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.predicates import cancellation_cause, in_band, is_valid_cancellation
from tarmac.functions.text import round_half_up
from tarmac.schema import BAND_KEY, BAND_REPORT_COLUMNS, BAND_STATS_COLUMNS, BANDS, NO_CAUSE


def _band_counters() -> list[Column]:
    """Additive counters of each band: flights, sum and count of positive
    departure delays, sum and count of positive arrival delays."""
    out = []
    for band in BANDS:
        member = in_band(band)
        dep = F.when(member & (F.col("dep_delay") > 0), F.col("dep_delay"))
        arr = F.when(member & (F.col("arr_delay") > 0), F.col("arr_delay"))
        out += [
            F.count_if(member).alias(f"n_{band}"),
            F.sum(dep).alias(f"dep_sum_{band}"),
            F.count(dep).alias(f"dep_n_{band}"),
            F.sum(arr).alias(f"arr_sum_{band}"),
            F.count(arr).alias(f"arr_n_{band}"),
        ]
    return out


COUNTER_COLUMNS: tuple[str, ...] = tuple(
    f"{kind}_{band}" for band in BANDS for kind in ("n", "dep_sum", "dep_n", "arr_sum", "arr_n")
)


def _mean(total: str, count: str) -> Column:
    return round_half_up(F.coalesce(F.try_divide(F.col(total), F.col(count)), F.lit(0.0)))


def _band_measures() -> list[Column]:
    out = []
    for band in BANDS:
        out += [
            F.col(f"n_{band}").cast("bigint").alias(f"flights_{band}"),
            _mean(f"dep_sum_{band}", f"dep_n_{band}").alias(f"avg_dep_{band}"),
            _mean(f"arr_sum_{band}", f"arr_n_{band}").alias(f"avg_arr_{band}"),
        ]
    return out


def band_cause_partials(flights: DataFrame) -> DataFrame:
    """Additive band counters per (origin, month, cause).

    ``cause`` is the usable cancellation code or null; ``cause_flights``
    counts the rows carrying that cause. Partials of different inputs merge
    by summing (see :func:`merge_band_partials`).
    """
    return flights.groupBy(*BAND_KEY, cancellation_cause().alias("cause")).agg(
        *_band_counters(), F.count(cancellation_cause()).alias("cause_flights")
    )


def merge_band_partials(partials: DataFrame) -> DataFrame:
    """Combine partial counters that share (origin, month, cause)."""
    return partials.groupBy(*BAND_KEY, "cause").agg(
        *[F.sum(c).alias(c) for c in (*COUNTER_COLUMNS, "cause_flights")]
    )


def _top_cause() -> Column:
    # Smallest (-count, code) is the most frequent code, smallest on a tie.
    # The null-cause partial has count 0 and loses to any real cause.
    order = F.struct((-F.col("cause_flights")).alias("rank_key"), F.col("cause").alias("code"))
    return F.coalesce(F.min_by(F.col("cause"), order), F.lit(NO_CAUSE))


def finish_band_report(partials: DataFrame) -> DataFrame:
    """The band report from (origin, month, cause) partial counters."""
    g = partials.groupBy(*BAND_KEY).agg(
        *[F.sum(c).alias(c) for c in COUNTER_COLUMNS], _top_cause().alias("top_cancel_cause")
    )
    return g.select(*BAND_KEY, *_band_measures(), "top_cancel_cause")


def band_report(flights: DataFrame) -> DataFrame:
    """The delay-band report over typed flight rows, in one scan.

    Rows are not ordered; sort by (origin, month) for a fixed order, as the
    sinks and previews do.
    """
    return finish_band_report(band_cause_partials(flights))


def band_stats(flights: DataFrame) -> DataFrame:
    """The three-band statistics per (origin, month), without the cause."""
    g = flights.groupBy(*BAND_KEY).agg(*_band_counters())
    return g.select(*BAND_KEY, *_band_measures())


def valid_cancellations(flights: DataFrame) -> DataFrame:
    """Cancelled flights (flag 1) whose code is neither null nor empty."""
    return flights.where(is_valid_cancellation())


def cause_counts(flights: DataFrame) -> DataFrame:
    """Usable cancellations per (origin, month, cancellation_code)."""
    return (
        valid_cancellations(flights)
        .groupBy(*BAND_KEY, "cancellation_code")
        .agg(F.count(F.lit(1)).alias("flights"))
    )


def rank_causes(counts: DataFrame) -> DataFrame:
    """Number the causes of each (origin, month) 1, 2, 3 ... by flights, most
    first; equal counts go by code in code-point order, so ranks are distinct.
    The window holds one row per code of a group, never the flights."""
    w = Window.partitionBy(*BAND_KEY).orderBy(F.desc("flights"), F.asc("cancellation_code"))
    return counts.withColumn("rank", F.row_number().over(w))


def cause_ranking(flights: DataFrame) -> DataFrame:
    """Cause counts with their rank inside each (origin, month)."""
    return rank_causes(cause_counts(flights))


def top_cancel_cause(flights: DataFrame) -> DataFrame:
    """The most frequent usable cause per (origin, month), or 'N/A'.

    Every (origin, month) of the input appears, operated-only groups too.
    """
    partials = flights.groupBy(*BAND_KEY, cancellation_cause().alias("cause")).agg(
        F.count(cancellation_cause()).alias("cause_flights")
    )
    return partials.groupBy(*BAND_KEY).agg(_top_cause().alias("top_cancel_cause"))


def _join_top_cause(stats: DataFrame, counts: DataFrame) -> DataFrame:
    """Band statistics left-joined to the rank-1 cause of their group."""
    top = (
        rank_causes(counts)
        .where(F.col("rank") == 1)
        .select(*[F.col(k).alias(f"_top_{k}") for k in BAND_KEY], F.col("cancellation_code"))
    )
    # Null-safe keys: text input may yield a null origin, which is a group too.
    on = [F.col(k).eqNullSafe(F.col(f"_top_{k}")) for k in BAND_KEY]
    joined = stats.join(top, on=on, how="left")
    cause = F.coalesce("cancellation_code", F.lit(NO_CAUSE))
    return joined.select(*BAND_STATS_COLUMNS, cause.alias("top_cancel_cause")).select(*BAND_REPORT_COLUMNS)


def band_report_ranked(flights: DataFrame) -> DataFrame:
    """The delay-band report as band statistics left-joined to the rank-1
    cause of each group; equal, row for row, to :func:`band_report`."""
    return _join_top_cause(band_stats(flights), cause_counts(flights))


def band_report_ranked_from_partials(partials: DataFrame) -> DataFrame:
    """The ranked-cause report from (origin, month, cause) partial counters
    (see :func:`band_cause_partials`): the statistics sum the partials over
    the causes, and the causes are the partial rows that carry one. With the
    partials stored first, the input is read once for both sides."""
    stats = (
        partials.groupBy(*BAND_KEY)
        .agg(*[F.sum(c).alias(c) for c in COUNTER_COLUMNS])
        .select(*BAND_KEY, *_band_measures())
    )
    counts = partials.where(F.col("cause").isNotNull()).select(
        *BAND_KEY, F.col("cause").alias("cancellation_code"), F.col("cause_flights").alias("flights")
    )
    return _join_top_cause(stats, counts)
