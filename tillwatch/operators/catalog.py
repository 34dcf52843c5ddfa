"""Data dictionary for the engineered features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, element_at, lit

from tillwatch.functions.arithmetic import safe_ratio
from tillwatch.operators.features import (
    POST_AUTHORIZATION_COLUMNS,
    engineered_feature_names,
    infer_activity_windows,
)
from tillwatch.operators.profiling import value_counts

# Feature name -> (what it measures, why it might indicate fraud).
_FEATURE_DESCRIPTIONS = {
    "orig_txn_count_prior": (
        "How many transactions the sender had made before this one.",
        "A sender with no track record gives nothing to check a large payment against.",
    ),
    "orig_amount_prior_sum": (
        "The money that the sender had sent before this transaction.",
        "A payment that dwarfs all the account ever moved is out of character.",
    ),
    "orig_avg_amount_prior": (
        "The sender's earlier total divided by its earlier count.",
        "It is the yardstick by which an outsized amount stands out.",
    ),
    "orig_prev_step": (
        "The hour in which the sender last made a transaction.",
        "Accounts that fell silent long ago are easy to take over unnoticed.",
    ),
    "orig_time_since_prev": (
        "The hours that have passed since the sender's last transaction.",
        "Both a sudden return and payments in quick succession fit a takeover.",
    ),
    "orig_prev_amount": (
        "What the sender moved in its last transaction.",
        "Thieves often try a small amount before they take a large one.",
    ),
    "orig_amount_to_oldbalance_ratio": (
        "The amount as a share of what the sender held beforehand.",
        "A share near one is an attempt to empty the account.",
    ),
    "orig_balance_drop": (
        "The sender's balance before the transaction minus its balance after.",
        "It is the loss if the transaction turns out to be theft.",
    ),
    "orig_balance_drop_ratio": (
        "The share of the sender's balance that is gone after the transaction.",
        "Owners tend to leave something in an account, and thieves do not.",
    ),
    "orig_amount_vs_prior_avg": (
        "The amount as a multiple of the sender's earlier mean.",
        "A high multiple suggests that someone else is in control of the account.",
    ),
    "dest_txn_count_prior": (
        "How many transactions the receiver had taken in before this one.",
        "Stolen money tends to go to fresh accounts or to a few collecting ones.",
    ),
    "dest_amount_prior_sum": (
        "The money that the receiver had taken in before this transaction.",
        "A private account with a large intake may be collecting for others.",
    ),
    "dest_avg_amount_prior": (
        "The receiver's earlier total divided by its earlier count.",
        "Mule accounts receive few but large amounts.",
    ),
    "dest_prev_step": (
        "The hour in which the receiver last took in a transaction.",
        "An account that lay idle may have been sold for use as a mule.",
    ),
    "dest_time_since_prev": (
        "The hours that have passed since the receiver's last incoming transaction.",
        "Several payments within a short time can be several victims of one scheme.",
    ),
    "amount_vs_dest_prior_avg": (
        "The amount as a multiple of the receiver's earlier mean.",
        "A high multiple means that the account is being put to a new use.",
    ),
}


def describe_features(windows: Sequence[int]) -> dict[str, tuple[str, str]]:
    """Return each feature's definition and fraud risk rationale, in feature table column order."""
    descriptions = dict(_FEATURE_DESCRIPTIONS)
    for window_size in windows:
        window_text = (
            "its last active hour"
            if window_size == 1
            else f"its last {window_size} active hours"
        )
        descriptions[f"orig_txn_count_last_{window_size}"] = (
            f"How many transactions the sender made in {window_text} before this one, however long ago.",
            "Many transactions packed into few hours point to automation or haste.",
        )
        descriptions[f"orig_amount_sum_last_{window_size}"] = (
            f"The money that the sender moved in {window_text} before this one, however long ago.",
            "A theft that is split into small payments still shows in their total.",
        )
    return {name: descriptions[name] for name in engineered_feature_names(windows)}


def build_feature_catalog(features: DataFrame) -> DataFrame:
    """Return one row per engineered feature with its description, point-in-time availability and coverage."""
    descriptions = describe_features(infer_activity_windows(features))
    feature_names = list(descriptions)
    definitions, rationales = map(list, zip(*descriptions.values()))
    feature_name = col("column_name")
    position = array_position(lit(feature_names), feature_name).cast("int")
    return value_counts(features, feature_names).select(
        feature_name.alias("feature_name"),
        element_at(lit(definitions), position).alias("what_it_measures"),
        element_at(lit(rationales), position).alias("why_it_might_indicate_risk"),
        lit(True).alias("strictly_past_only"),
        lit(True).alias("safe_for_modeling"),
        feature_name.isin(*POST_AUTHORIZATION_COLUMNS).alias("needs_balance_after"),
        "value_count",
        safe_ratio("value_count", "row_count").alias("coverage"),
    )
