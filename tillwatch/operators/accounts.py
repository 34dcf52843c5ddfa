"""Per-account reports. All metrics are partially aggregated, so a hot account shuffles only one row per task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, try_subtract

from tillwatch.operators.activity import totals
from tillwatch.operators.ordering import get_top_n_rows
from tillwatch.operators.reshape import union_all
from tillwatch.schema import ACCOUNT_COLUMN_BY_SIDE
from tillwatch.sources.scratch import materialize

TOP_ACCOUNTS = 20

_AMOUNT_COLUMN_BY_SIDE = {"sender": "total_sent", "receiver": "total_received"}
_TOP_ACCOUNT_METRICS = (
    "txn_count",
    "fraud_count",
    "fraud_rate",
    "total_amount",
    "avg_amount",
    "first_step",
    "last_step",
)


def _aggregate_by_account(transactions: DataFrame, side: str) -> DataFrame:
    account_col = ACCOUNT_COLUMN_BY_SIDE[side]
    return totals(transactions.filter(isnotnull(account_col)), account_col)


def account_summary(transactions: DataFrame, side: str) -> DataFrame:
    """Return activity, amount and fraud metrics per account for one side, ``sender`` or ``receiver``."""
    return _aggregate_by_account(transactions, side).select(
        ACCOUNT_COLUMN_BY_SIDE[side],
        "txn_count",
        col("total_amount").alias(_AMOUNT_COLUMN_BY_SIDE[side]),
        "avg_amount",
        "fraud_count",
        "first_step",
        "last_step",
        "fraud_rate",
        try_subtract("last_step", "first_step").alias("active_span_steps"),
    )


def top_fraud_accounts(transactions: DataFrame, limit: int = TOP_ACCOUNTS) -> DataFrame:
    """Return the top senders and receivers by fraud count, breaking ties by transaction count."""
    return _get_top_accounts(transactions, col("fraud_count"), col("txn_count"), limit)


def get_top_active_accounts(
    transactions: DataFrame, limit: int = TOP_ACCOUNTS
) -> DataFrame:
    """Return the top senders and receivers by transaction count, breaking ties by total amount rounded to cents."""
    return _get_top_accounts(
        transactions, col("txn_count"), F.round("total_amount", 2), limit
    )


def _get_top_accounts(
    transactions: DataFrame, metric: Column, tiebreaker: Column, limit: int
) -> DataFrame:
    order_by = [metric.desc(), tiebreaker.desc(), "account"]

    def rank_accounts(side: str) -> DataFrame:
        accounts = _aggregate_by_account(transactions, side).withColumnRenamed(
            ACCOUNT_COLUMN_BY_SIDE[side], "account"
        )
        ranked = get_top_n_rows(
            materialize(accounts.select("account", *_TOP_ACCOUNT_METRICS)),
            order_by,
            -metric,
            limit,
            "place",
        )
        return ranked.select(
            lit(side).alias("side"),
            col("place").cast("int"),
            "account",
            *_TOP_ACCOUNT_METRICS,
        )

    return union_all(map(rank_accounts, ACCOUNT_COLUMN_BY_SIDE))
