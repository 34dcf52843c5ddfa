"""Locale-independent formatting of values for display."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    coalesce,
    concat,
    format_number,
    lit,
    replace,
    when,
)

from tillwatch.functions.arithmetic import as_column


def _format_decimal(value: Column, decimals: int) -> Column:
    # Cast to eight decimal places first to remove floating-point error, so 2.675 is an exact tie and rounds half-even.
    rounded = bround(value.try_cast("decimal(38,8)"), decimals)
    return coalesce(format_number(rounded, decimals), format_number(value, decimals))


def format_currency(value: Column) -> Column:
    """Format an amount as currency, e.g. ``$1,234.50``."""
    return concat(lit("$"), _format_decimal(value, 2))


def format_percent(fraction: Column, decimals: int) -> Column:
    """Format a fraction as a percentage without thousands separators, e.g. ``12.30%``."""
    return concat(
        replace(_format_decimal(fraction * 100, decimals), lit(",")), lit("%")
    )


def format_count(value: Column) -> Column:
    """Format a count with thousands separators, e.g. ``12,345``."""
    return format_number(value, 0)


def fraud_label(label: Column | str = "isfraud") -> Column:
    """Map a 0/1 fraud label to the display name used in reports."""
    return when(as_column(label) == 1, "Fraud").otherwise("Non-Fraud")
