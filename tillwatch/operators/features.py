"""Feature engineering: time features, balance ratios and point-in-time account history.

To prevent leakage, no feature depends on a later transaction or on any label.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, try_divide, try_subtract

from tillwatch.functions.arithmetic import indicator
from tillwatch.functions.clock import day_index, hour_of_day
from tillwatch.operators.history import LookbackSpec, with_history
from tillwatch.operators.reshape import union_all
from tillwatch.schema import BALANCE_FIELDS, FIELDS, require_columns

ACTIVITY_WINDOWS = (1, 6, 24)

SENDER = LookbackSpec("nameorig", "orig")
RECEIVER = LookbackSpec("namedest", "dest")

TIME_FEATURES = ("hour", "day", "is_transfer", "is_cash_out")
SENDER_HISTORY_FEATURES = (
    "orig_txn_count_prior",
    "orig_amount_prior_sum",
    "orig_avg_amount_prior",
    "orig_prev_step",
    "orig_time_since_prev",
    "orig_prev_amount",
)
BALANCE_RATIO_FEATURES = (
    "orig_amount_to_oldbalance_ratio",
    "orig_balance_drop",
    "orig_balance_drop_ratio",
)
RECEIVER_HISTORY_FEATURES = (
    "dest_txn_count_prior",
    "dest_amount_prior_sum",
    "dest_avg_amount_prior",
    "dest_prev_step",
    "dest_time_since_prev",
    "amount_vs_dest_prior_avg",
)
# Model inputs that are only available after the transaction completes.
POST_AUTHORIZATION_COLUMNS = (
    "newbalanceorig",
    "newbalancedest",
    "orig_balance_drop",
    "orig_balance_drop_ratio",
)

_AMOUNT_VS_AVG_COLUMNS = {
    SENDER.prefix: "orig_amount_vs_prior_avg",
    RECEIVER.prefix: "amount_vs_dest_prior_avg",
}


def velocity_feature_names(windows: Sequence[int] = ACTIVITY_WINDOWS) -> list[str]:
    """Return the names of the sender's count and amount features for each activity window."""
    return [
        f"{SENDER.prefix}_{measure}"
        for measure in replace(SENDER, windows=windows).window_measures
    ]


def sender_feature_names(windows: Sequence[int] = ACTIVITY_WINDOWS) -> list[str]:
    """Return the names of the features derived from the sender's history."""
    return [
        *SENDER_HISTORY_FEATURES,
        "orig_amount_vs_prior_avg",
        *velocity_feature_names(windows),
    ]


def engineered_feature_names(windows: Sequence[int] = ACTIVITY_WINDOWS) -> list[str]:
    """Return the engineered feature names in column order (22 with the default windows)."""
    return [
        *SENDER_HISTORY_FEATURES,
        *BALANCE_RATIO_FEATURES,
        "orig_amount_vs_prior_avg",
        *RECEIVER_HISTORY_FEATURES,
        *velocity_feature_names(windows),
    ]


def infer_activity_windows(features: DataFrame) -> list[int]:
    """Infer the activity window lengths from a feature table's column names."""
    suffixes = {
        name.rpartition("_last_")[2]
        for name in features.columns
        if name.startswith(SENDER.prefix)
    }
    return sorted(int(suffix) for suffix in suffixes if suffix.isdigit())


def resolve_model_inputs(
    features: DataFrame, input_cols: Sequence[str] | None = None
) -> list[str]:
    """Validate and return ``input_cols``, defaulting to all known inputs in the table (up to 32 with the default windows)."""
    if input_cols:
        require_columns(features, input_cols, "the feature table")
        return list(input_cols)
    base_cols = [
        "step",
        "hour",
        "day",
        "amount",
        *BALANCE_FIELDS,
        "is_transfer",
        "is_cash_out",
    ]
    return [
        name
        for name in base_cols
        + engineered_feature_names(infer_activity_windows(features))
        if name in features.columns
    ]


def with_time_features(transactions: DataFrame) -> DataFrame:
    """Add the hour of day, the day index, and 0/1 indicators for the two transaction types in which fraud occurs."""
    return transactions.withColumns(
        {
            "hour": hour_of_day(),
            "day": day_index(),
            "is_transfer": indicator(col("type") == "TRANSFER"),
            "is_cash_out": indicator(col("type") == "CASH_OUT"),
        }
    )


def with_balance_ratios(transactions: DataFrame) -> DataFrame:
    """Add the sender's balance drop, and the amount and drop as ratios of the old balance (null if it is zero)."""
    balance_drop = col("oldbalanceorg") - col("newbalanceorig")
    return transactions.withColumns(
        {
            "orig_amount_to_oldbalance_ratio": try_divide("amount", "oldbalanceorg"),
            "orig_balance_drop": balance_drop,
            "orig_balance_drop_ratio": try_divide(balance_drop, "oldbalanceorg"),
        }
    )


def with_history_comparisons(
    history: DataFrame, lookbacks: Sequence[LookbackSpec]
) -> DataFrame:
    """For each lookback, add the prior average amount, the amount's ratio to it, and the hours since the previous transaction."""
    columns = {}
    for prefix in (lookback.prefix for lookback in lookbacks):
        prior_avg = try_divide(
            f"{prefix}_amount_prior_sum", f"{prefix}_txn_count_prior"
        )
        columns[f"{prefix}_avg_amount_prior"] = prior_avg
        columns[_AMOUNT_VS_AVG_COLUMNS[prefix]] = try_divide("amount", prior_avg)
        columns[f"{prefix}_time_since_prev"] = try_subtract(
            "step", f"{prefix}_prev_step"
        )
    return history.withColumns(columns)


def build_features(
    transactions: DataFrame,
    windows: Sequence[int] = ACTIVITY_WINDOWS,
    *,
    sender_opening: DataFrame | None = None,
    receiver_opening: DataFrame | None = None,
    keep: Sequence[str] = (),
    slice_rows: int | None = None,
) -> DataFrame:
    """Build the feature table with one row per transaction: 38 columns with the default windows, then those in ``keep``.

    ``sender_opening`` and ``receiver_opening`` are digests of earlier transactions. They provide the initial
    state for an incremental run, so the full history does not have to be read again.
    """
    # Process the receiver side first: it adds fewer columns, so the second shuffle moves less data.
    lookbacks = [
        replace(RECEIVER, opening=receiver_opening),
        replace(SENDER, windows=windows, opening=sender_opening),
    ]
    history = with_history(
        transactions.select("row_id", *FIELDS, *keep), lookbacks, slice_rows=slice_rows
    )
    features = with_time_features(
        with_balance_ratios(with_history_comparisons(history, lookbacks))
    )
    return features.select(
        *FIELDS, "row_id", *TIME_FEATURES, *engineered_feature_names(windows), *keep
    )


def zero_fill_velocity(features: DataFrame) -> DataFrame:
    """Fill null velocity features with 0, so a sender with no earlier active steps counts as inactive rather than unknown."""
    return features.fillna(0, velocity_feature_names(infer_activity_windows(features)))


def find_repeat_activity(transactions: DataFrame) -> DataFrame:
    """Return one row per transaction and side (sender or receiver) whose account has prior transactions on that side."""

    def find_repeats_for_side(side: str, lookback: LookbackSpec) -> DataFrame:
        history = with_history_comparisons(
            with_history(transactions, [lookback]), [lookback]
        )
        return history.select(
            "row_id",
            lit(side).alias("side"),
            col(lookback.account).alias("account"),
            "step",
            "amount",
            col(f"{lookback.prefix}_txn_count_prior").alias("prior_count"),
            col(f"{lookback.prefix}_time_since_prev").alias("time_since_prev"),
        ).filter("prior_count > 0")

    return union_all(
        [
            find_repeats_for_side("sender", SENDER),
            find_repeats_for_side("receiver", RECEIVER),
        ]
    )
