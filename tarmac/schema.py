"""The flight record, the report schemas and the constants that define them."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine columns of a cleaned flight record, in storage order.
FLIGHT_COLUMNS: tuple[str, ...] = (
    "month",
    "op_unique_carrier",
    "op_carrier_fl_num",
    "origin",
    "dest",
    "dep_delay",
    "arr_delay",
    "cancelled",
    "cancellation_code",
)

FLIGHT_SCHEMA = T.StructType(
    [
        T.StructField("month", T.IntegerType()),
        T.StructField("op_unique_carrier", T.StringType()),
        T.StructField("op_carrier_fl_num", T.IntegerType()),
        T.StructField("origin", T.StringType()),
        T.StructField("dest", T.StringType()),
        T.StructField("dep_delay", T.DoubleType()),
        T.StructField("arr_delay", T.DoubleType()),
        T.StructField("cancelled", T.IntegerType()),
        T.StructField("cancellation_code", T.StringType()),
    ]
)

# A cleaned row must carry every column but the cancellation code, which is
# legitimately null on operated flights.
REQUIRED_COLUMNS: tuple[str, ...] = FLIGHT_COLUMNS[:8]

# Columns whose null check the keep_cancelled policy waives on cancelled rows.
DELAY_COLUMNS: tuple[str, ...] = ("dep_delay", "arr_delay")

# Departure-delay band edges in minutes: low is below 15, medium is 15 to 60
# inclusive, high is above 60.
MEDIUM_BAND_START = 15
MEDIUM_BAND_END = 60
BANDS: tuple[str, ...] = ("low", "medium", "high")

# Code reported when an airport and month has no usable cancellation cause.
NO_CAUSE = "N/A"

# Seed of the Bernoulli sample used for reduced data sets.
SAMPLE_SEED = 42

# Data-set sizes, in percent of the cleaned table, that the scaling job makes:
# at most 100 is a sample, above 100 a whole number of copies.
SUPPORTED_PERCENTAGES: tuple[int, ...] = (10, 30, 50, 100, 200, 300)

# Rows shown by a report preview.
PREVIEW_ROWS = 10

CARRIER_KEY: tuple[str, ...] = ("op_unique_carrier", "origin")
BAND_KEY: tuple[str, ...] = ("origin", "month")

CARRIER_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("op_unique_carrier", T.StringType()),
        T.StructField("origin", T.StringType()),
        T.StructField("flights", T.LongType()),
        T.StructField("delayed_flights", T.LongType()),
        T.StructField("min_delay", T.DoubleType()),
        T.StructField("max_delay", T.DoubleType()),
        T.StructField("avg_delay", T.DoubleType()),
        T.StructField("cancel_rate_pct", T.DoubleType()),
        T.StructField("months", T.ArrayType(T.IntegerType())),
    ]
)


def band_columns() -> list[str]:
    """The nine per-band measure names, band by band."""
    cols = []
    for band in BANDS:
        cols += [f"flights_{band}", f"avg_dep_{band}", f"avg_arr_{band}"]
    return cols


BAND_STATS_COLUMNS: tuple[str, ...] = (*BAND_KEY, *band_columns())
BAND_REPORT_COLUMNS: tuple[str, ...] = (*BAND_STATS_COLUMNS, "top_cancel_cause")
