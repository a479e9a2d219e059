"""Text parsing and number formatting, as Spark column expressions.

Parsing follows the rules of the positional flight-line reader: edge white
space is removed, fields are cut on commas without quoting, and a number that
does not parse becomes null instead of failing the job (ANSI casts raise).
Formatting reproduces the report files: shortest round-trip decimals, two
fixed decimals rounded from the exact binary value, and half-up rounding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Python's str.strip() removes by default (str.isspace):
# tab, line feed, vertical tab, form feed, carriage return, the four
# information separators 0x1c-0x1f, space, next line, no-break space, ogham
# space mark, the en quad to hair space run U+2000-U+200A, line separator,
# paragraph separator, narrow no-break space, medium mathematical space and
# ideographic space.
EDGE_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# What a positional field loses at both ends: spaces and tabs.
FIELD_BLANKS = " \t"

# Patterns end in \z, the absolute end of the text: a $ would also match
# before a final line terminator and accept "0\r" as an integer.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_edges(c: str | Column) -> Column:
    """Remove leading and trailing white space of every kind."""
    return F.trim(_col(c), F.lit(EDGE_WHITESPACE))


def strip_blanks(c: str | Column) -> Column:
    """Remove leading and trailing spaces and tabs."""
    return F.trim(_col(c), F.lit(FIELD_BLANKS))


def parse_int(c: str | Column) -> Column:
    """The integer written in a string (optional sign, digits only), else
    null; also null when it does not fit a 32-bit integer."""
    s = _col(c)
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast("int"))


def parse_finite_double(c: str | Column) -> Column:
    """The finite decimal number written in a string, else null.

    'nan', 'inf', words and empty strings give null, and so does a number too
    large for a double.
    """
    s = _col(c)
    v = s.try_cast("double")
    return F.when(s.rlike(_DECIMAL) & (F.abs(v) < F.lit(float("inf"))), v)


def empty_to_null(c: str | Column) -> Column:
    """Null for an empty string, the value otherwise."""
    return F.nullif(_col(c), F.lit(""))


def decimal_text(c: str | Column) -> Column:
    """A double as the shortest decimal that reads back to it, never in
    exponent form and always with a fractional part: 12.0, -5.0, 16.1.

    Spark writes doubles from 1e-3 up to 1e7 in plain form; outside that range
    it writes 1.0E7 style (one digit, a fraction, an exponent), which is
    expanded here by moving the decimal point. Null stays null.
    """
    s = _col(c).cast("string")
    mantissa = F.substring_index(s, "E", 1)
    exp = F.substring_index(s, "E", -1).try_cast("int")
    sign = F.when(mantissa.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    # Significant digits without sign and point; "1.0E7" has the single digit 1.
    digits = F.rtrim(F.replace(F.replace(mantissa, F.lit("-"), F.lit("")), F.lit("."), F.lit("")), F.lit("0"))
    n = F.length(digits)
    point = exp + 1
    big = F.when(point >= n, F.concat(digits, F.repeat(F.lit("0"), point - n), F.lit(".0"))).otherwise(
        F.concat(F.substr(digits, F.lit(1), point), F.lit("."), F.substr(digits, point + 1))
    )
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits)
    expanded = F.concat(sign, F.when(exp >= 0, big).otherwise(small))
    return F.when(F.instr(s, "E") > 0, expanded).otherwise(s)


def two_decimals(c: str | Column) -> Column:
    """A double with exactly two decimals, as Python's '.2f' writes it: the
    exact binary value rounded to nearest, ties to even (1.125 gives 1.12,
    0.575 gives 0.57). No grouping separators."""
    return F.call_function("format_number", _col(c), F.lit("0.00"))


def round_half_up(c: str | Column, scale: int = 2) -> Column:
    """Round a double to ``scale`` decimals, halves away from zero, on its
    shortest decimal form (23/40 gives 0.58, 9/8 gives 1.13)."""
    return F.round(_col(c), scale)
