"""Queries for dataset splitting, preprocessing, model training and backtesting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.models.isolation_forest import IsolationForest, read_nodes
from tillwatch.models.logistic import LogisticModel
from tillwatch.models.preparation import FeaturePreprocessor
from tillwatch.models.random_forest import RandomForest
from tillwatch.models.training import TrainingSet
from tillwatch.operators import splits
from tillwatch.operators.features import resolve_model_inputs
from tillwatch.operators.sampling import UndersamplingConfig
from tillwatch.operators.splits import TimeSplit
from tillwatch.plans import anomaly, modeling
from tillwatch.plans.promotion import PromotedModel
from tillwatch.plans.repairs import impute_medians
from tillwatch.queries import inputs
from tillwatch.sources.scratch import create_scratch_folder


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each transaction to the train, validation or test split, and include both cutoffs."""
    transactions_df = inputs.transactions(spark, data_dir)
    return splits.with_split(
        transactions_df.select("row_id", "step"), TimeSplit.of(transactions_df)
    )


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, fraud rate and time range of each split used in the backtests."""
    split = TimeSplit.of(inputs.transactions(spark, data_dir))
    return splits.summarize_splits(spark, split, UndersamplingConfig.of_session(spark))


def training_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training rows, marking all fraud rows and an exact-size random subset of the rest as sampled."""
    transactions_df = inputs.transactions(spark, data_dir).select(
        "row_id", "step", "isfraud"
    )
    return splits.mark_training_sample(
        transactions_df,
        TimeSplit.of(transactions_df),
        UndersamplingConfig.of_session(spark),
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balanced class weights for the full training set and for its sample."""
    split = TimeSplit.of(inputs.transactions(spark, data_dir))
    return splits.compute_class_weights(
        spark, split, UndersamplingConfig.of_session(spark)
    )


def _load_features_and_split(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, TimeSplit]:
    features_df = inputs.features(spark, data_dir)
    return features_df, TimeSplit.of(features_df)


def median_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing inputs with fit-period medians, save the result, and report the effect on each input."""
    return impute_medians(
        inputs.features(spark, data_dir), create_scratch_folder(spark, "filled")
    ).report


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's 32 model inputs, imputed and standardized using fit-period statistics."""
    features_df, split = _load_features_and_split(spark, data_dir)
    preprocessor = FeaturePreprocessor.fit(
        features_df.filter(split.in_fit), resolve_model_inputs(features_df)
    )
    return features_df.select(
        "row_id", split.fit_or_test.alias("split"), *preprocessor.standardized()
    )


def _fit_and_save_forest(features_df: DataFrame, split: TimeSplit) -> str:
    model_dir = create_scratch_folder(features_df.sparkSession, "forest")
    anomaly.fit_isolation_forest(features_df, split).save(
        features_df.sparkSession, model_dir
    )
    return model_dir


def isolation_forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the isolation forest, and return its nodes."""
    return read_nodes(
        spark, _fit_and_save_forest(*_load_features_and_split(spark, data_dir))
    )


def anomaly_cutoff_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score transactions with a saved isolation forest and flag those above the fit period's 99th percentile."""
    features_df, split = _load_features_and_split(spark, data_dir)
    return anomaly.flag_anomalies(
        features_df,
        split,
        IsolationForest.load(spark, _fit_and_save_forest(features_df, split)),
    )


def anomaly_detection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the isolation forest, save its four reports, and return the ranked test transactions."""
    return anomaly.run_anomaly_backtest(
        inputs.features(spark, data_dir), create_scratch_folder(spark, "anomaly")
    ).ranking


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the logistic regression on the full training set and return its coefficients."""
    features_df, split = _load_features_and_split(spark, data_dir)
    return LogisticModel.fit(
        TrainingSet.whole(features_df, resolve_model_inputs(features_df), split)
    ).terms(spark)


def logistic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic baseline's predicted probability and label for each validation and test transaction."""
    features_df = inputs.features(spark, data_dir)
    return modeling.train_and_score(
        LogisticModel.fit, features_df, sampling=UndersamplingConfig.of_session(spark)
    )


def random_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's predicted probability and label for each validation and test transaction."""
    features_df = inputs.features(spark, data_dir)
    return modeling.train_and_score(
        RandomForest.fit, features_df, sampling=UndersamplingConfig.of_session(spark)
    )


def supervised_modeling_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest both classifiers, save their three reports, and return the leaderboard."""
    features_df = inputs.features(spark, data_dir)
    output_dir = create_scratch_folder(spark, "modeling")
    return modeling.run_model_backtest(
        features_df, output_dir, sampling=UndersamplingConfig.of_session(spark)
    ).leaderboard


def model_promotion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the best classifier from the backtest, reload it, and use it to score every delivered transaction."""
    features_df = inputs.features(spark, data_dir)
    output_dir = create_scratch_folder(spark, "promotion")
    backtest = modeling.run_model_backtest(
        features_df,
        f"{output_dir}/backtest",
        sampling=UndersamplingConfig.of_session(spark),
    )
    PromotedModel.winner_of(backtest).save(spark, f"{output_dir}/model")
    transactions_df = inputs.transactions(spark, data_dir)
    feed_df = inputs.load_feed(spark, data_dir)
    return PromotedModel.load(spark, f"{output_dir}/model").score_deliveries(
        transactions_df, feed_df, f"{output_dir}/scored"
    )


def pre_authorization_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest both classifiers with and without post-transaction balances, which are unknown at authorization."""
    features_df = inputs.features(spark, data_dir)
    return modeling.run_pre_authorization_backtest(
        features_df, sampling=UndersamplingConfig.of_session(spark)
    )
