"""Headerless comma-separated flight lines, read by position.

Field order is the storage order of a flight record: month, carrier, flight
number, origin, destination, departure delay, arrival delay, cancelled flag
and cancellation code. There is no quoting. The reader is lenient: blank
lines and lines with fewer than nine fields are skipped, fields past the
ninth are ignored, an unparsable delay is treated as missing, and a line
whose month or flag is not an integer is set aside (as a reject) instead of
failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.text import (
    EDGE_WHITESPACE,
    INTEGER_PATTERN,
    empty_to_null,
    parse_finite_double,
    parse_int,
    strip_blanks,
    strip_edges,
)
from tarmac.schema import FLIGHT_COLUMNS

FIELD_COUNT = len(FLIGHT_COLUMNS)

# A well-formed line: after any edge white space, an integer month (field 0)
# and an integer flag (field 7), each possibly padded with spaces and tabs,
# and at least nine fields. One regular expression decides this in a single
# pass over the raw line, before the line is split.
# Possessive quantifiers (*+, ++) keep the match linear in the line length.
_EDGE_CLASS = "[" + "".join(f"\\u{ord(ch):04x}" for ch in EDGE_WHITESPACE) + "]"
_INT_THEN_BLANKS = r"[+-]?[0-9]++[ \t]*+"
WELL_FORMED_LINE = rf"^{_EDGE_CLASS}*+{_INT_THEN_BLANKS},(?:[^,]*+,){{6}}[ \t]*+{_INT_THEN_BLANKS},"

# Fields past the ninth are ignored, so a line is cut into at most ten
# pieces: the nine fields and the unread rest.
_SPLIT_LIMIT = FIELD_COUNT + 1

# Reasons a line is rejected, in the order they are tested.
REJECT_REASONS = ("blank", "short", "bad_month", "bad_flag")


def read_lines(spark: SparkSession, path: str, fmt: str = "text") -> DataFrame:
    """Read flight lines as a single string column ``value``.

    ``fmt="text"`` reads plain text files, one line per row; ``fmt="parquet"``
    reads a columnar table that already holds one line per row in ``value``.
    """
    if fmt == "text":
        return spark.read.text(path)
    if fmt == "parquet":
        return spark.read.parquet(path).select("value")
    raise ValueError(f"unsupported line format {fmt!r}")


def _classified(lines: DataFrame) -> DataFrame:
    """Lines with their trimmed fields and the first reason to reject them."""
    stripped = strip_edges("value")
    fields = F.split(stripped, ",", _SPLIT_LIMIT)
    month_text = strip_blanks(F.get(fields, 0))
    flag_text = strip_blanks(F.get(fields, 7))
    reason = (
        F.when(stripped == "", F.lit("blank"))
        .when(F.size(fields) < FIELD_COUNT, F.lit("short"))
        .when(~month_text.rlike(INTEGER_PATTERN), F.lit("bad_month"))
        .when(~flag_text.rlike(INTEGER_PATTERN), F.lit("bad_flag"))
    )
    return lines.select("value", reason.alias("reason"))


def parse_flight_lines(lines: DataFrame) -> DataFrame:
    """Typed nine-column flight rows from the well-formed lines.

    Each field loses its edge spaces and tabs. Month and flag are integers
    (lines where they are not are dropped; one too large for a 32-bit
    integer reads as null); the flight number is an integer or null; delays
    are finite numbers or null; an empty text field is null. Repeated lines
    give repeated rows.

    The line test is one regular expression, so each line is split only
    once, after it passed. Removing the line's edge white space can only
    change the start of field 0 and the end of the last field, so those two
    are edge-trimmed after the split instead of trimming the whole line.
    """
    kept = lines.where(F.col("value").rlike(WELL_FORMED_LINE))
    c = kept.select(F.split("value", ",", _SPLIT_LIMIT).alias("_fields"))
    edges = F.lit(EDGE_WHITESPACE)

    def field(i: int):
        raw = F.get(F.col("_fields"), i)
        if i == 0:
            raw = F.ltrim(raw, edges)
        elif i == FIELD_COUNT - 1:
            raw = F.when(F.size("_fields") == FIELD_COUNT, F.rtrim(raw, edges)).otherwise(raw)
        return strip_blanks(raw)

    return c.select(
        parse_int(field(0)).alias("month"),
        empty_to_null(field(1)).alias("op_unique_carrier"),
        parse_int(field(2)).alias("op_carrier_fl_num"),
        empty_to_null(field(3)).alias("origin"),
        empty_to_null(field(4)).alias("dest"),
        parse_finite_double(field(5)).alias("dep_delay"),
        parse_finite_double(field(6)).alias("arr_delay"),
        parse_int(field(7)).alias("cancelled"),
        empty_to_null(field(8)).alias("cancellation_code"),
    )


def flight_line_rejects(lines: DataFrame) -> DataFrame:
    """The lines the positional reader drops, unchanged, with the reason.

    Together with :func:`parse_flight_lines` this accounts for every input
    line exactly once (a line has a reason exactly when it fails
    ``WELL_FORMED_LINE``), so malformed input can be kept in quarantine.
    """
    # Most lines are well formed and need no look at their fields.
    malformed = lines.where(~F.coalesce(F.col("value").rlike(WELL_FORMED_LINE), F.lit(False)))
    return _classified(malformed).where(F.col("reason").isNotNull()).select("value", "reason")


def read_flight_lines(spark: SparkSession, path: str, fmt: str = "text") -> DataFrame:
    """Read and parse flight lines in one step."""
    return parse_flight_lines(read_lines(spark, path, fmt))
