"""Queries for account history features and the feature table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import catalog, features, profiling
from tillwatch.operators.features import ACTIVITY_WINDOWS, RECEIVER, SENDER
from tillwatch.operators.history import LookbackSpec, with_history
from tillwatch.operators.money_trail import link_cash_outs
from tillwatch.plans.features import (
    CATALOG_REPORT,
    FEATURE_TABLE,
    run_clean_feature_build,
    run_feature_build,
)
from tillwatch.queries import inputs
from tillwatch.sources.reports import write_report
from tillwatch.sources.scratch import create_scratch_folder


def feature_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the 38-column feature table and its catalog, and return the saved rows."""
    return run_feature_build(
        inputs.transactions(spark, data_dir), create_scratch_folder(spark, "features")
    )[FEATURE_TABLE]


def clean_feature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the untyped extract, then build, check and save its features, and return the saved rows."""
    extract_df = inputs.load_untyped_extract(spark, data_dir)
    return run_clean_feature_build(
        extract_df, create_scratch_folder(spark, "features")
    )[FEATURE_TABLE]


def time_helpers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's hour of day, day, and transfer and cash-out flags."""
    df = features.with_time_features(inputs.transactions(spark, data_dir))
    return df.select("row_id", "step", *features.TIME_FEATURES)


def balance_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's amount and balance drop relative to the sender's opening balance."""
    return features.with_balance_ratios(inputs.transactions(spark, data_dir)).select(
        "row_id", *features.BALANCE_RATIO_FEATURES
    )


def _build_side_features(
    spark: SparkSession, data_dir: str, lookback: LookbackSpec, columns: Sequence[str]
) -> DataFrame:
    history_df = with_history(inputs.transactions(spark, data_dir), [lookback])
    return features.with_history_comparisons(history_df, [lookback]).select(
        "row_id", lookback.account, "step", *columns
    )


def sender_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with the count, sum, mean and most recent of its sender's prior transactions."""
    return _build_side_features(
        spark, data_dir, SENDER, features.SENDER_HISTORY_FEATURES
    )


def receiver_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with its receiver's history and its amount relative to that receiver's prior average."""
    return _build_side_features(
        spark, data_dir, RECEIVER, features.RECEIVER_HISTORY_FEATURES
    )


def sender_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sender's transaction count and total amount over its previous 1, 6 and 24 active hours."""
    return _build_side_features(
        spark,
        data_dir,
        replace(SENDER, windows=ACTIVITY_WINDOWS),
        features.velocity_feature_names(),
    )


def sender_velocity_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sender's transaction count and total amount over the preceding 1, 6 and 24 clock hours."""
    lookback = replace(SENDER, windows=ACTIVITY_WINDOWS, by_clock=True)
    return _build_side_features(
        spark, data_dir, lookback, features.velocity_feature_names()
    )


def repeat_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions whose sender or receiver has prior activity, with the hours since its previous transaction."""
    return features.find_repeat_activity(inputs.transactions(spark, data_dir))


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null rate, range, spread and exact quartiles of each engineered feature."""
    return profiling.profile_features(
        inputs.features(spark, data_dir), features.engineered_feature_names()
    )


def feature_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null rate and infinite value count of each engineered feature in a single pass."""
    features_df = features.build_features(inputs.transactions(spark, data_dir))
    return profiling.feature_health(features_df, features.engineered_feature_names())


def feature_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the feature data dictionary, including each feature's non-null coverage."""
    features_df = features.build_features(inputs.transactions(spark, data_dir))
    return write_report(
        catalog.build_feature_catalog(features_df),
        create_scratch_folder(spark, "catalog"),
        CATALOG_REPORT,
    )


def transfer_cash_out_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each cash-out to the latest prior transfer into its account, so investigators can trace funds."""
    return link_cash_outs(inputs.transactions(spark, data_dir))
