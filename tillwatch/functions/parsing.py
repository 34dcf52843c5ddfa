"""Strict parsers for numbers and CSV fields.

Spark's casts are too permissive for monetary data: they accept ``40.5d`` and ``0x1p3`` as numbers. Each
parser here validates the format first and returns null for invalid input.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_replace,
    replace,
    split,
    substr,
    trim,
    when,
)

from tillwatch.functions.arithmetic import as_column

# Strings that represent a missing value in the exports.
MISSING_MARKERS = ("", "NA", "N/A", "NaN", "null", "NULL")

_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
_INFINITY_PATTERN = r"\A *+[+-]?(?i:inf|infinity) *+\z"

# Possessive quantifiers prevent backtracking, which keeps matching linear and avoids stack overflows on long lines.
_STRICT_FIELD_PATTERN = r'(?:"((?:[^"]++|"")*+)"|([^",]*+))'
_STRICT_LINE_PATTERN = rf"\A{_STRICT_FIELD_PATTERN}(?:,{_STRICT_FIELD_PATTERN})*+\z"
_LENIENT_FIELD_PATTERN = r'(?:"((?:[^"]++|"")*+)")?+([^,]*+)'
_BALANCED_QUOTES_PATTERN = r'\A[^"]*+(?:"[^"]*+"[^"]*+)*+\z'


def is_number(text: Column) -> Column:
    """Return whether the text is a decimal number or an infinity literal."""
    return text.rlike(_DECIMAL_PATTERN) | text.rlike(_INFINITY_PATTERN)


def parse_integer(text: Column | str, integer_type: str = "int") -> Column:
    """Parse an optionally signed integer. Return null if it overflows ``integer_type``."""
    text = as_column(text)
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(integer_type))


def parse_label(text: Column | str) -> Column:
    """Parse a binary label (0 or 1)."""
    digit = trim(text)
    return when(digit == "0", 0).when(digit == "1", 1)


def parse_decimal(text: Column | str) -> Column:
    """Parse a number with optional sign, decimal point and exponent as a double. Overflow yields infinity."""
    text = as_column(text)
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def parse_decimal_or_infinity(text: Column | str) -> Column:
    """Like :func:`parse_decimal`, but also accept ``inf`` and ``infinity``."""
    text = as_column(text)
    return parse_decimal(text).when(
        text.rlike(_INFINITY_PATTERN),
        when(text.contains("-"), -math.inf).otherwise(math.inf),
    )


def null_if_marked_missing(text: Column) -> Column:
    """Replace the text with null if it exactly matches a missing-value marker."""
    return when(~text.isin(*MISSING_MARKERS), text)


def split_csv_line(line: Column | str) -> Column:
    """Split a CSV line (RFC 4180) into unquoted fields. Return null if the quoting is malformed."""
    return _split_csv_line(as_column(line), _STRICT_FIELD_PATTERN, _STRICT_LINE_PATTERN)


def split_loose_csv_line(line: Column | str) -> Column:
    """Like :func:`split_csv_line`, but only require balanced quotes. Mid-field quotes are treated as literal text."""
    return _split_csv_line(
        as_column(line), _LENIENT_FIELD_PATTERN, _BALANCED_QUOTES_PATTERN
    )


def _split_csv_line(line: Column, field_pattern: str, line_pattern: str) -> Column:
    # A line never contains a newline, so it is a safe field delimiter once the quotes are stripped.
    delimited = regexp_replace(concat(lit(","), line), f",{field_pattern}", "\n$1$2")
    unquoted_fields = split(
        replace(substr(delimited, lit(2)), lit('""'), lit('"')), "\n"
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(line_pattern), unquoted_fields
    )
