"""Report previews: the first rows in key order.

``orderBy(...).limit(n)`` plans as a distributed top-k (each task keeps its
n best rows, the driver merges them), so a preview never sorts the whole
report on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tarmac.schema import BAND_KEY, CARRIER_KEY, PREVIEW_ROWS


def preview(report: DataFrame, keys, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` rows of ``report`` ordered by ``keys`` (all rows if fewer)."""
    return report.orderBy(*keys).limit(n)


def band_preview(report: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """First rows of the band report by origin, then month as a number."""
    return preview(report, list(BAND_KEY), n)


def carrier_preview(report: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """First rows of the carrier report by carrier, then origin."""
    return preview(report, list(CARRIER_KEY), n)
