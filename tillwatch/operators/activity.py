"""Additive measures used by the monitoring reports.

A report built on additive measures gives the same result from transactions as from the output of
:func:`build_rollup`. A job that builds many reports scans the ledger once to create the rollup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, try_divide, when

from tillwatch.functions.arithmetic import indicator, safe_ratio, total

ROLLUP_KEYS = ("step", "type", "isfraud", "isflaggedfraud")
_ROLLUP_MEASURES = ("_rows", "_amounts", "_amount_sum")


def _with_rollup_measures(activity: DataFrame) -> DataFrame:
    if set(_ROLLUP_MEASURES) <= set(activity.columns):
        return activity
    return activity.withColumns(
        {
            "_rows": lit(1),
            "_amounts": indicator(isnotnull("amount")),
            "_amount_sum": col("amount"),
        }
    )


def build_rollup(transactions: DataFrame) -> DataFrame:
    """Aggregate row counts and amounts by hour, type and both fraud labels."""
    return (
        _with_rollup_measures(transactions)
        .groupBy(*ROLLUP_KEYS)
        .agg(*(F.sum(name).alias(name) for name in _ROLLUP_MEASURES))
    )


def totals(activity: DataFrame, *group_by: Column | str) -> DataFrame:
    """Compute all standard measures per group, from transactions or a rollup.

    Reports select the measures they need; Spark prunes the rest, along with their source columns.
    """
    is_fraud = col("isfraud") == 1
    is_flagged = col("isflaggedfraud") == 1
    row_count = col("_rows")
    txn_count = total(row_count)
    fraud_count = total(when(is_fraud, row_count))
    return (
        _with_rollup_measures(activity)
        .groupBy(*group_by)
        .agg(
            txn_count.alias("txn_count"),
            fraud_count.alias("fraud_count"),
            safe_ratio(fraud_count, txn_count).alias("fraud_rate"),
            total(when(is_flagged, row_count)).alias("flagged_count"),
            total(when(is_flagged & is_fraud, row_count)).alias("flagged_fraud_count"),
            total("_amount_sum").alias("total_amount"),
            try_divide(F.sum("_amount_sum"), F.sum("_amounts")).alias("avg_amount"),
            total(when(is_fraud, col("_amount_sum"))).alias("fraud_amount"),
            F.min("step").alias("first_step"),
            F.max("step").alias("last_step"),
        )
    )
