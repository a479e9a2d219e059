"""Row-level flight predicates, as Spark column expressions.

They are plain built-in comparisons, so they compile into the surrounding
whole-stage code and, used as filters, reach the Parquet scan as pushed
filters. Used as a filter, in ``when`` or in ``count_if``, a null result acts
as false; :func:`is_late` alone is made null-free because it is output as a
flag column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.schema import MEDIUM_BAND_END, MEDIUM_BAND_START


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_late(cancelled: str | Column = "cancelled", arr_delay: str | Column = "arr_delay") -> Column:
    """True when the flight was not cancelled (any flag but 1) and arrived late.

    A null flag is not 1. A null arrival delay is not late, and the result is
    never null.
    """
    cond = ~_col(cancelled).eqNullSafe(1) & (_col(arr_delay) > 0)
    return F.coalesce(cond, F.lit(False))


def is_cancelled(cancelled: str | Column = "cancelled") -> Column:
    """True for a cancelled flight (flag exactly 1)."""
    return _col(cancelled) == 1


def is_operated(cancelled: str | Column = "cancelled") -> Column:
    """True for an operated flight (flag exactly 0)."""
    return _col(cancelled) == 0


def in_band(band: str, cancelled: str | Column = "cancelled", dep_delay: str | Column = "dep_delay") -> Column:
    """True when an operated flight falls in the given departure-delay band.

    low is dep_delay < 15, medium 15 <= dep_delay <= 60, high dep_delay > 60.
    A null delay or a flag other than 0 is in no band.
    """
    dep = _col(dep_delay)
    if band == "low":
        cond = dep < MEDIUM_BAND_START
    elif band == "medium":
        cond = (dep >= MEDIUM_BAND_START) & (dep <= MEDIUM_BAND_END)
    elif band == "high":
        cond = dep > MEDIUM_BAND_END
    else:
        raise ValueError(f"unknown band {band!r}")
    return is_operated(cancelled) & cond


def departure_band(cancelled: str | Column = "cancelled", dep_delay: str | Column = "dep_delay") -> Column:
    """'low', 'medium' or 'high' for an operated flight; null otherwise."""
    return (
        F.when(in_band("low", cancelled, dep_delay), F.lit("low"))
        .when(in_band("medium", cancelled, dep_delay), F.lit("medium"))
        .when(in_band("high", cancelled, dep_delay), F.lit("high"))
    )


def is_valid_cancellation(
    cancelled: str | Column = "cancelled", code: str | Column = "cancellation_code"
) -> Column:
    """True for a cancelled flight whose cause code is neither null nor empty.

    Codes are compared exactly: a code of spaces is usable.
    """
    c = _col(code)
    return is_cancelled(cancelled) & c.isNotNull() & (c != "")


def cancellation_cause(cancelled: str | Column = "cancelled", code: str | Column = "cancellation_code") -> Column:
    """The usable cause code of a cancelled flight, else null."""
    return F.when(is_valid_cancellation(cancelled, code), _col(code))
