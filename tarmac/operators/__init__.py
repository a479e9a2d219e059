"""Relational operators of the reports: cleaning, scaling and aggregation."""

from tarmac.operators.bands import (
    band_report,
    band_report_ranked,
    band_stats,
    cause_counts,
    cause_ranking,
    top_cancel_cause,
    valid_cancellations,
)
from tarmac.operators.carriers import carrier_report
from tarmac.operators.cleaning import clean
from tarmac.operators.scaling import replicate_flights, sample_flights, scale_flights

__all__ = [
    "band_report",
    "band_report_ranked",
    "band_stats",
    "carrier_report",
    "cause_counts",
    "cause_ranking",
    "clean",
    "replicate_flights",
    "sample_flights",
    "scale_flights",
    "top_cancel_cause",
    "valid_cancellations",
]
