"""Bounded-size summaries of an account's transaction history.

An *entry* is a partial aggregate over some of one account's transactions: their count, total amount and
first step, plus the step, id and amount of the latest one. A single transaction is also an entry. Entries
can be merged in any order, so the same format works for slices of skewed accounts and for streaming state.

A *digest* holds one entry for each of an account's latest active steps, plus one for all earlier steps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    isnotnull,
    least,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from tillwatch.schema import EVENT_ORDER

_LAST_ROW_COLUMNS = ("step", "row_id", "amount")
ENTRY_TOTAL_COLUMNS = ("entry_first_step", "entry_count", "entry_sum")


def entry_schema(account_col: str) -> str:
    return (
        f"{account_col} string, step int, row_id bigint, amount double, "
        "entry_first_step int, entry_count bigint, entry_sum double"
    )


def with_entry_totals(transactions: DataFrame) -> DataFrame:
    """Add the entry total columns to each transaction, keeping its other columns. A null amount counts as 0."""
    return transactions.withColumns(
        {
            "entry_first_step": col("step"),
            "entry_count": lit(1).cast("bigint"),
            "entry_sum": coalesce("amount", lit(0.0)),
        }
    )


def to_entries(transactions: DataFrame, account_col: str) -> DataFrame:
    """Convert transactions with a non-null account to entries, dropping all other columns."""
    return with_entry_totals(transactions.filter(isnotnull(account_col))).select(
        account_col, *_LAST_ROW_COLUMNS, *ENTRY_TOTAL_COLUMNS
    )


def merge_entries(
    entries: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Merge entries into one per value of ``keys``, using ``order`` to determine the latest.

    Spark uses hash aggregation when ``order`` has a single column, and sort aggregation otherwise.
    """
    sort_key = struct(*order) if len(order) > 1 else col(order[0])
    return entries.groupBy(*keys).agg(
        *(
            max_by(name, sort_key).alias(name)
            for name in _LAST_ROW_COLUMNS
            if name not in keys
        ),
        F.min("entry_first_step").alias("entry_first_step"),
        F.sum("entry_count").alias("entry_count"),
        F.sum("entry_sum").alias("entry_sum"),
    )


def _with_recency_rank(entries: DataFrame, account_col: str) -> DataFrame:
    return entries.withColumn(
        "_recency",
        row_number().over(Window.partitionBy(account_col).orderBy(desc("step"))),
    )


def digest(
    entries: DataFrame,
    account_col: str,
    steps: int = 0,
    order: Sequence[str] = EVENT_ORDER,
) -> DataFrame:
    """Compact each account to at most ``steps + 1`` entries. A custom ``order`` is only supported when ``steps`` is 0.

    Updating a digest incrementally, even with late-arriving rows, gives the same result as a full recompute:
    a step that ends up among the latest was always among the latest, so it was never merged with older steps.
    """
    if steps == 0:
        return merge_entries(entries, [account_col], order)
    ranked_steps = _with_recency_rank(
        merge_entries(entries, [account_col, "step"], ["row_id"]), account_col
    )
    bucketed_steps = ranked_steps.withColumn(
        "_recency", least("_recency", lit(steps + 1))
    )
    return merge_entries(bucketed_steps, [account_col, "_recency"], ["step"]).drop(
        "_recency"
    )


def build_account_profiles(
    digests: DataFrame, account_col: str, windows: Sequence[int]
) -> DataFrame:
    """Return one row per account with its totals, last transaction and activity in the latest N active steps.

    The digests must retain at least ``max(windows)`` steps.
    """
    recency = col("_recency")
    window_aggs = [
        F.sum(when(recency <= length, col(source_col))).alias(f"{name}_last_{length}")
        for length in windows
        for name, source_col in (
            ("txn_count", "entry_count"),
            ("amount_sum", "entry_sum"),
        )
    ]
    return (
        _with_recency_rank(digests, account_col)
        .groupBy(account_col)
        .agg(
            F.sum("entry_count").alias("txn_count"),
            F.sum("entry_sum").alias("amount_sum"),
            F.min("entry_first_step").alias("first_step"),
            F.max("step").alias("last_step"),
            F.max(when(recency == 1, col("amount"))).alias("last_amount"),
            *window_aggs,
        )
    )
