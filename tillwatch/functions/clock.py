"""Calendar arithmetic on ``step``, the ledger's 1-based hour counter."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import floor, pmod

from tillwatch.functions.arithmetic import as_column

HOURS_PER_DAY = 24


def _elapsed_hours(step: Column | str) -> Column:
    return as_column(step).cast("bigint") - 1


def hour_of_day(step: Column | str = "step") -> Column:
    """Return the hour of the day, from 1 to 24."""
    return (pmod(_elapsed_hours(step), HOURS_PER_DAY) + 1).cast("int")


def day_index(step: Column | str = "step") -> Column:
    """Return the zero-based day index."""
    return floor(_elapsed_hours(step) / HOURS_PER_DAY).cast("int")
