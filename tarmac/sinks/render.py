"""Text layouts of the reports and of flight records.

All rendering is done with built-in string expressions on the executors; the
driver never formats a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.text import decimal_text, two_decimals
from tarmac.schema import BAND_REPORT_COLUMNS, BANDS, FLIGHT_COLUMNS

# Labels of the carrier report's text lines: total flights, late flights,
# minimum, maximum and mean late-arrival delay, cancellation rate, months.
CARRIER_LINE_LABELS = ("VoliTotali", "VoliInRitardo", "DelayMin", "DelayMax", "DelayAvg", "TassoCanc", "Mesi")

# Header of the delay-band report file: origin, month, then flights, mean
# departure delay and mean arrival delay of the low (basso), medium (medio)
# and high (alto) bands, then the most frequent cancellation cause.
BAND_REPORT_HEADER = (
    "origin", "month",
    "voli_basso", "avg_dep_basso", "avg_arr_basso",
    "voli_medio", "avg_dep_medio", "avg_arr_medio",
    "voli_alto", "avg_dep_alto", "avg_arr_alto",
    "causa_canc_piu_frequente",
)

# Header of the same report when produced through the external catalog table.
BAND_REPORT_HEADER_UPPER = (
    "ORIGIN", "MONTH",
    "VOLI_BASSO", "AVG_DEP_BASSO", "AVG_ARR_BASSO",
    "VOLI_MEDIO", "AVG_DEP_MEDIO", "AVG_ARR_MEDIO",
    "VOLI_ALTO", "AVG_DEP_ALTO", "AVG_ARR_ALTO",
    "CAUSA_CANC_FREQ",
)


def _text(c: Column) -> Column:
    # A null is an empty field; concat_ws would otherwise drop it and shift
    # the fields that follow.
    return F.coalesce(c, F.lit(""))


def carrier_report_lines(report: DataFrame, labels: tuple[str, ...] = CARRIER_LINE_LABELS) -> DataFrame:
    """One labelled tab-separated line per carrier-report row, column ``line``.

    Counts are plain integers; the minimum and maximum are shortest decimals
    (9.0, 12.5), or 0 when the pair has no late flight; the mean and the rate
    have exactly two decimals rounded from the exact binary value, ties to
    even; the rate ends in % and the months are written as [1,2,10].
    """
    flights, delayed, dmin, dmax, davg, rate, months = labels
    no_late = F.col("delayed_flights") == 0

    def extreme(c: str) -> Column:
        return F.when(no_late, F.lit("0")).otherwise(decimal_text(F.col(c)))

    line = F.concat_ws(
        "\t",
        _text(F.col("op_unique_carrier")),
        _text(F.col("origin")),
        F.concat(F.lit(f"{flights}:"), F.col("flights").cast("string")),
        F.concat(F.lit(f"{delayed}:"), F.col("delayed_flights").cast("string")),
        F.concat(F.lit(f"{dmin}:"), extreme("min_delay")),
        F.concat(F.lit(f"{dmax}:"), extreme("max_delay")),
        F.concat(F.lit(f"{davg}:"), two_decimals(F.col("avg_delay"))),
        F.concat(F.lit(f"{rate}:"), two_decimals(F.col("cancel_rate_pct")), F.lit("%")),
        F.concat(F.lit(f"{months}:["), F.array_join(F.col("months").cast("array<string>"), ","), F.lit("]")),
    )
    return report.select(line.alias("line"))


def band_report_line() -> Column:
    """The twelve band-report values joined by tabs: integers plainly, means
    as shortest decimals with a fractional part (16.1, 0.0), then the cause."""
    values = [F.col("origin"), F.col("month").cast("string")]
    for band in BANDS:
        values += [
            F.col(f"flights_{band}").cast("string"),
            decimal_text(F.col(f"avg_dep_{band}")),
            decimal_text(F.col(f"avg_arr_{band}")),
        ]
    values.append(F.col("top_cancel_cause"))
    return F.concat_ws("\t", *[_text(v) for v in values])


def band_report_body(report: DataFrame) -> DataFrame:
    """Report rows as (origin, month, line), for sorted single-file output."""
    return report.select(*BAND_REPORT_COLUMNS[:2], band_report_line().alias("line"))


def records_to_lines(records: DataFrame) -> DataFrame:
    """Flight records as headerless comma-separated lines, column ``value``.

    Values keep column order; integers are written plainly and doubles as
    shortest decimals with a fractional part (12.0, -5.0). A null, and an
    empty code, is an empty field. Parsing the lines by position gives the
    records back, except that empty codes become null.
    """
    types = dict(records.dtypes)
    parts = []
    for name in FLIGHT_COLUMNS:
        c = F.col(name)
        if types[name] == "double":
            c = decimal_text(c)
        elif types[name] != "string":
            c = c.cast("string")
        parts.append(_text(c))
    return records.select(F.concat_ws(",", *parts).alias("value"))
