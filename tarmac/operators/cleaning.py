"""Cleaning: drop flight rows that miss a required value.

Two policies exist. ``strict`` requires all eight required columns, which
also removes most cancelled flights because they carry no delays.
``keep_cancelled`` waives the two delay checks on cancelled flights (flag
exactly 1), so cancellation statistics have rows to work on.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.schema import DELAY_COLUMNS, FLIGHT_COLUMNS, REQUIRED_COLUMNS

POLICIES = ("strict", "keep_cancelled")


def _all_present(cols) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def keep_condition(policy: str = "strict") -> Column:
    """The row filter of a cleaning policy, as a pushable predicate."""
    if policy == "strict":
        return _all_present(REQUIRED_COLUMNS)
    if policy == "keep_cancelled":
        always = [c for c in REQUIRED_COLUMNS if c not in DELAY_COLUMNS]
        return _all_present(always) & ((F.col("cancelled") == 1) | _all_present(DELAY_COLUMNS))
    raise ValueError(f"unknown cleaning policy {policy!r}; expected one of {POLICIES}")


def clean(flights: DataFrame, policy: str = "strict") -> DataFrame:
    """Keep the rows a policy accepts, with the nine columns in order.

    ``flights`` must already carry the typed nine columns (see
    :func:`tarmac.sources.raw.select_flight_columns`). Values are copied
    unchanged and repeated rows stay repeated.
    """
    return flights.select(*FLIGHT_COLUMNS).where(keep_condition(policy))
