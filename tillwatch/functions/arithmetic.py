"""Safe arithmetic helpers that avoid runtime errors and NaN results."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint, try_divide, when


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return col(value) if isinstance(value, str) else value


def safe_ratio(
    numerator: Column | str, denominator: Column | str, fill: float | None = 0.0
) -> Column:
    """Divide as doubles. Return ``fill`` if the denominator is zero; otherwise nulls propagate."""
    quotient = try_divide(numerator, denominator)
    if fill is None:
        return quotient
    return when(as_column(denominator) == 0, float(fill)).otherwise(quotient)


def finite_or_null(value: Column | str) -> Column:
    """Replace positive and negative infinity and NaN (which Spark orders above infinity) with null."""
    return when(F.abs(value) < math.inf, as_column(value))


def int_or_null(value: Column | str) -> Column:
    """Cast to int if the value is a whole number that fits in 32 bits, otherwise return null."""
    value = as_column(value)
    return when(value == rint(value), value.try_cast("int"))


def is_true(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return coalesce(condition, lit(False))


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true, otherwise 0."""
    return when(condition, 1).otherwise(0)


def total(value: Column | str) -> Column:
    """Sum the values, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))
