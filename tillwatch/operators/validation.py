"""Row-level validation rules for transactions. They support both batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from tillwatch.functions.arithmetic import is_true
from tillwatch.schema import BALANCE_FIELDS

# An absolute balance error above this tolerance is flagged as a mismatch.
BALANCE_TOLERANCE = 0.001
MERCHANT_PREFIX = "M"

VALIDATION_FLAGS = (
    "flag_amount_negative",
    "flag_amount_zero",
    *(f"flag_{balance_col}_negative" for balance_col in BALANCE_FIELDS),
    "flag_sender_balance_mismatch",
    "flag_dest_balance_mismatch",
    "flag_org_balance_zero_before_nonzero_amount",
    "flag_dest_balance_zero_before_nonzero_amount",
    "flag_dest_is_merchant",
)
# Zero amounts, zero balances and merchant destinations are normal, so those flags are excluded.
SUSPICIOUS_FLAGS = tuple(
    flag for flag in VALIDATION_FLAGS if flag.endswith(("_negative", "_mismatch"))
)


def with_validation_flags(
    transactions: DataFrame, tolerance: float = BALANCE_TOLERANCE
) -> DataFrame:
    """Add the two balance error columns and the eleven validation flags. Checks on null values evaluate to false.

    The same balance equations apply to every transaction type, so deposits are flagged as mismatches.
    """
    amount = col("amount")
    old_sender_balance = col("oldbalanceorg")
    old_dest_balance = col("oldbalancedest")
    errors = {
        "sender_balance_error": F.abs(
            old_sender_balance - amount - col("newbalanceorig")
        ),
        "dest_balance_error": F.abs(old_dest_balance + amount - col("newbalancedest")),
    }
    checks = {
        "flag_amount_negative": amount < 0,
        "flag_amount_zero": amount == 0,
        **{
            f"flag_{balance_col}_negative": col(balance_col) < 0
            for balance_col in BALANCE_FIELDS
        },
        "flag_sender_balance_mismatch": errors["sender_balance_error"] > tolerance,
        "flag_dest_balance_mismatch": errors["dest_balance_error"] > tolerance,
        "flag_org_balance_zero_before_nonzero_amount": (old_sender_balance == 0)
        & (amount > 0),
        "flag_dest_balance_zero_before_nonzero_amount": (old_dest_balance == 0)
        & (amount > 0),
        "flag_dest_is_merchant": col("namedest").startswith(MERCHANT_PREFIX),
    }
    return transactions.withColumns(
        errors | {flag: is_true(checks[flag]) for flag in VALIDATION_FLAGS}
    )


def filter_suspicious_rows(
    transactions: DataFrame, tolerance: float = BALANCE_TOLERANCE
) -> DataFrame:
    """Return rows with a balance mismatch or a negative amount or balance, with the number of failed checks."""
    failed_checks = sum(col(flag).cast("int") for flag in SUSPICIOUS_FLAGS)
    return (
        with_validation_flags(transactions, tolerance)
        .withColumn("failed_checks", failed_checks)
        .drop(*VALIDATION_FLAGS)
        .filter("failed_checks > 0")
    )


def filter_suspicious_fraud_rows(
    transactions: DataFrame, tolerance: float = BALANCE_TOLERANCE
) -> DataFrame:
    """Return the suspicious rows that are labeled as fraud."""
    return filter_suspicious_rows(transactions.filter("isfraud = 1"), tolerance).drop(
        "failed_checks"
    )


def compute_flag_rates_by_segment(
    transactions: DataFrame, tolerance: float = BALANCE_TOLERANCE
) -> DataFrame:
    """Compute each flag's rate by type and label, to separate fraud signals from behavior normal for a type."""
    return (
        with_validation_flags(transactions.filter("type IS NOT NULL"), tolerance)
        .groupBy("type", "isfraud")
        .agg(
            count("*").alias("txn_count"),
            *(avg(col(flag).cast("int")).alias(flag) for flag in VALIDATION_FLAGS),
        )
    )
