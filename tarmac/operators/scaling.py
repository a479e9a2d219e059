"""Scaling a cleaned flight table to a test size.

Sizes at most 100 percent are a Bernoulli sample without replacement; sizes
above are whole copies of every row. Both run in a single pass over the
input: the sample is a per-partition filter, and the copies come from one
generator over the scanned rows instead of a union that would scan the input
once per copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.schema import SAMPLE_SEED, SUPPORTED_PERCENTAGES


def check_percentage(pct: int) -> int:
    """Reject sizes the scaling job does not make."""
    if isinstance(pct, bool) or pct not in SUPPORTED_PERCENTAGES:
        allowed = ", ".join(str(p) for p in SUPPORTED_PERCENTAGES)
        raise ValueError(f"unsupported size {pct!r}; supported sizes are {allowed} percent")
    return int(pct)


def sample_flights(flights: DataFrame, pct: int, seed: int = SAMPLE_SEED) -> DataFrame:
    """Keep each row independently with probability pct/100.

    The same seed and input layout give the same rows, and a smaller size
    keeps a sub-bag of a larger one. 100 keeps every row.
    """
    if not 0 < pct <= 100:
        raise ValueError("a sample keeps between 1 and 100 percent of the rows")
    if pct == 100:
        return flights
    return flights.sample(withReplacement=False, fraction=pct / 100.0, seed=seed)


def replicate_flights(flights: DataFrame, copies: int) -> DataFrame:
    """Every row ``copies`` times, duplicates kept."""
    if copies < 1:
        raise ValueError("copies must be at least 1")
    if copies == 1:
        return flights
    cols = flights.columns
    return flights.select(*cols, F.explode(F.sequence(F.lit(1), F.lit(copies))).alias("_copy")).select(*cols)


def scale_flights(flights: DataFrame, pct: int, seed: int = SAMPLE_SEED) -> DataFrame:
    """A sample (pct <= 100) or whole copies (pct > 100) of a cleaned table."""
    pct = check_percentage(pct)
    if pct <= 100:
        return sample_flights(flights, pct, seed)
    return replicate_flights(flights, pct // 100)
