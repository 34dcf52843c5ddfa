import math
from functools import partial

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Observation
from pyspark.sql.functions import array, col, count, expr, lit

from tests.support import assert_matches_sql, assert_same_rows, roc_auc
from tillwatch.models.isolation_forest import ForestSettings
from tillwatch.models.logistic import LogisticModel
from tillwatch.models.preparation import MedianImputer, FeaturePreprocessor
from tillwatch.models.random_forest import RandomForest
from tillwatch.models.training import MissingClassError, TrainingSet
from tillwatch.operators.features import build_features
from tillwatch.operators.sampling import MAX_SAMPLE_ROWS_CONF, UndersamplingConfig
from tillwatch.operators.splits import TimeSplit
from tillwatch.plans.modeling import (
    run_pre_authorization_backtest,
    run_model_backtest,
    train_and_score,
)
from tillwatch.plans.promotion import PromotedModel
from tillwatch.queries import inputs, learning, updates_sql
from tillwatch.sources.scratch import checkpoint, create_local_dataframe
from tillwatch.streaming.detection import RiskModels

FEATURES = ["signal", "long_tail", "constant"]
SMALL_FOREST = partial(RandomForest.fit, trees=10, max_depth=4)


@pytest.fixture(scope="module")
def examples(spark):
    rng = np.random.default_rng(0)
    records = [
        {
            "row_id": row_id,
            "step": row_id // 20,
            "isfraud": int(is_fraud),
            "signal": None if row_id % 50 == 0 else rng.normal(3 * is_fraud),
            "long_tail": math.inf if row_id == 7 else rng.lognormal(0, 3),
            "constant": 1.0,
        }
        for row_id, is_fraud in enumerate(rng.random(2_000) < 0.04)
    ]
    return create_local_dataframe(
        spark,
        records,
        "row_id bigint, step int, isfraud int, signal double, long_tail double, constant double",
    )


@pytest.fixture(scope="module")
def training(examples):
    return TrainingSet.sampled(examples, FEATURES, TimeSplit.of(examples))


@pytest.fixture(scope="module")
def logistic(training):
    return LogisticModel.fit(training)


def test_imputes_interpolated_median_and_scales_by_population_stddev(spark):
    records = [
        {"x": x, "empty": None, "label": "kept"}
        for x in (1.0, 2.0, 3.0, 10.0, None, math.nan, -math.inf)
    ]
    df = create_local_dataframe(spark, records, "x double, empty double, label string")
    imputed = [1.0, 2.0, 3.0, 10.0, 2.5, 2.5, 2.5]
    assert_same_rows(
        MedianImputer.fit(df, ["x", "empty"]).transform(df),
        [(x, 0.0, "kept") for x in imputed],
    )
    standardized_df = df.select(
        *FeaturePreprocessor.fit(df, ["x", "empty"]).standardized()
    )
    assert_same_rows(
        standardized_df,
        [(float((x - np.mean(imputed)) / np.std(imputed)), 0.0) for x in imputed],
    )


def test_logistic_fit_matches_mllib(training, logistic):
    vectors_df = training.rows.select(
        array_to_vector(array(*training.preparation.standardized())).alias("features"),
        col("isfraud").alias("label"),
        training.weight.alias("weight"),
    )
    estimator = LogisticRegression(
        regParam=1 / training.row_count,
        standardization=False,
        weightCol="weight",
        tol=1e-12,
    )
    mllib_model = estimator.fit(vectors_df.coalesce(1))
    assert logistic.converged
    assert [logistic.intercept, *logistic.coefficients] == pytest.approx(
        [mllib_model.intercept, *mllib_model.coefficients], abs=1e-5
    )
    assert logistic.objective == pytest.approx(
        mllib_model.summary.objectiveHistory[-1] * training.row_count
    )


def test_logistic_fit_reports_non_convergence_at_max_iterations(training, caplog):
    assert not LogisticModel.fit(training, max_iterations=1).converged
    assert "did not converge" in caplog.text


def test_predictions_are_unchanged_after_save_and_load(
    spark, training, logistic, examples, tmp_path
):
    for model in (logistic, SMALL_FOREST(training)):
        model_dir = str(tmp_path / type(model).__name__)
        model.save(spark, model_dir)
        original_df, reloaded_df = (
            classifier.transform(examples).select("predicted_probability")
            for classifier in (model, model.load(spark, model_dir))
        )
        assert original_df.collect() == reloaded_df.collect()


def test_single_class_training_set_is_rejected(examples):
    no_train_fraud_df = examples.withColumn(
        "isfraud", expr("IF(step > 90, isfraud, 0)")
    )
    for build_training_set in (TrainingSet.sampled, TrainingSet.whole):
        with pytest.raises(MissingClassError, match="0 fraud"):
            build_training_set(
                no_train_fraud_df, FEATURES, TimeSplit.of(no_train_fraud_df)
            )


@pytest.mark.parametrize(
    "learner", [LogisticModel.fit, SMALL_FOREST], ids=["logistic", "forest"]
)
def test_probabilities_are_independent_of_future_labels_and_partitioning(
    examples, learner
):
    altered_df = examples.withColumn(
        "isfraud", expr("IF(step > 70, 1 - isfraud, isfraud)")
    ).repartition(3, "step")
    expected_df, actual_df = (
        train_and_score(learner, df, FEATURES).select("row_id", "predicted_probability")
        for df in (examples, altered_df)
    )
    assert_same_rows(actual_df, expected_df)


def test_backtest_saves_consistent_reports(examples, tmp_path):
    renamed_df = examples.withColumnRenamed("isfraud", "chargeback")
    backtest = run_model_backtest(
        renamed_df,
        str(tmp_path),
        FEATURES,
        "chargeback",
        learners={"forest": SMALL_FOREST},
    )
    (metrics,), scored = (
        backtest.leaderboard.collect(),
        backtest.reports["model_test_scored_rows"].collect(),
    )
    alert_labels = [row.isfraud for row in scored if row.predicted_label]
    assert metrics.roc_auc == pytest.approx(
        roc_auc((row.predicted_probability, row.isfraud) for row in scored)
    )
    assert (metrics.precision, metrics.recall) == pytest.approx(
        (sum(alert_labels) / len(alert_labels), sum(alert_labels) / metrics.test_fraud)
    )
    split_sizes = dict(
        backtest.reports["model_split_summary"].select("split", "row_count").collect()
    )
    assert split_sizes == {
        "train_full": 1_420,
        "train_sample": metrics.sample_rows,
        "validation": 300,
        "test": len(scored),
    }


@pytest.mark.parametrize(
    "query", [learning.logistic_scores, learning.random_forest_scores]
)
def test_models_detect_held_out_fraud_and_use_best_validation_f1_threshold(
    spark, data_dir, query
):
    rows = query(spark, data_dir).collect()
    assert (
        roc_auc(
            (row.predicted_probability, row.isfraud)
            for row in rows
            if row.split == "test"
        )
        >= 0.85
    )
    scores, labels = np.array(
        [
            (row.predicted_probability, row.isfraud)
            for row in rows
            if row.split == "validation"
        ]
    ).T
    best_threshold = max(
        np.unique(scores),
        key=lambda threshold: labels[scores >= threshold].sum()
        / ((scores >= threshold).sum() + labels.sum()),
    )
    assert all(
        row.threshold == best_threshold
        and row.predicted_label == (row.predicted_probability >= best_threshold)
        for row in rows
    )


def test_both_models_meet_min_auc_without_post_transaction_balances(spark, data_dir):
    rows = learning.pre_authorization_backtest(spark, data_dir).collect()
    feature_sets = sorted((row.feature_set, row.feature_count) for row in rows)
    assert feature_sets == [("all", 32)] * 2 + [("pre_authorization", 28)] * 2
    assert all(row.roc_auc >= 0.85 for row in rows)


def test_post_transaction_balances_do_not_leak_into_pre_authorization_models(
    spark, awkward_dir
):
    ledger_df = inputs.transactions(spark, awkward_dir)
    leaky_ledger_df = ledger_df.withColumns(
        {name: col("isfraud") * 1e6 for name in ("newbalanceorig", "newbalancedest")}
    )
    baseline_metrics_df, leaky_metrics_df = (
        run_pre_authorization_backtest(
            checkpoint(build_features(df)), {"forest": SMALL_FOREST}
        )
        for df in (ledger_df, leaky_ledger_df)
    )
    pre_auth_filter = "feature_set = 'pre_authorization'"
    assert_same_rows(
        leaky_metrics_df.where(pre_auth_filter),
        baseline_metrics_df.where(pre_auth_filter),
    )
    assert leaky_metrics_df.where("feature_set = 'all'").first().roc_auc == 1


def test_leaderboard_ranks_both_models_and_reports_split_sizes(spark, awkward_dir):
    best, second = (
        learning.supervised_modeling_job(spark, awkward_dir).orderBy("place").collect()
    )
    assert {best.model, second.model} == {"logistic_regression", "random_forest"}
    assert best.average_precision >= second.average_precision
    split_sizes = dict(
        learning.split_summary(spark, awkward_dir)
        .select("split", "row_count")
        .collect()
    )
    reported_sizes = [
        best.train_rows,
        best.sample_rows,
        best.validation_rows,
        best.test_rows,
    ]
    assert reported_sizes == [
        split_sizes[name]
        for name in ("train_full", "train_sample", "validation", "test")
    ]


def test_reported_coefficients_minimize_loss_on_full_training_split(spark, awkward_dir):
    terms = (
        learning.logistic_coefficients(spark, awkward_dir).toPandas().set_index("term")
    )
    features_df = inputs.features(spark, awkward_dir)
    train_pdf = features_df.where(TimeSplit.of(features_df).in_train).toPandas()
    coefficients = terms.coefficient.drop("intercept")
    imputed = train_pdf[coefficients.index].fillna(
        train_pdf[coefficients.index].median()
    )
    scaled = (imputed - imputed.mean()) / imputed.std(ddof=0).replace(0, 1)
    signs = 2 * train_pdf.isfraud - 1
    weights = len(train_pdf) / (
        2 * train_pdf.groupby("isfraud").isfraud.transform("size")
    )
    margins = signs * (scaled @ coefficients + terms.coefficient["intercept"])
    assert terms.objective.iloc[0] == pytest.approx(
        weights @ np.logaddexp(0, -margins) + coefficients @ coefficients / 2
    )
    assert (
        np.abs(
            coefficients - scaled.T @ (weights * signs / (1 + np.exp(margins)))
        ).max()
        < 1e-6
    )
    assert (len(terms), terms.train_rows.iloc[0]) == (33, len(train_pdf))


@pytest.mark.parametrize(
    "train",
    [
        lambda df, sampling: train_and_score(LogisticModel.fit, df, sampling=sampling),
        lambda df, sampling: train_and_score(SMALL_FOREST, df, sampling=sampling),
        lambda df, sampling: run_pre_authorization_backtest(
            df, {"forest": SMALL_FOREST}, sampling
        ),
        lambda df, sampling: RiskModels.learn(
            df, TimeSplit.of(df), ForestSettings(trees=5), sampling
        ),
    ],
    ids=["logistic", "forest", "pre-authorization", "stream scoring"],
)
def test_increasing_max_rows_allows_training_when_fraud_fills_sample(examples, train):
    df = examples.withColumnRenamed("signal", "amount")
    with pytest.raises(MissingClassError, match="raise Undersampling.max_rows"):
        train(df, UndersamplingConfig(max_rows=30))
    assert train(df, UndersamplingConfig(max_rows=300))


def test_forest_scores_in_session_with_observed_metrics(spark, examples, training):
    spark.range(1).observe(Observation(), count("*")).collect()
    assert len(SMALL_FOREST(training).transform(examples).collect()) == 2_000


def test_named_queries_read_sample_limit_from_session_conf(spark, awkward_dir):
    spark.conf.set(MAX_SAMPLE_ROWS_CONF, 3)
    try:
        with pytest.raises(MissingClassError, match="fill its 3 rows"):
            learning.logistic_scores(spark, awkward_dir)
    finally:
        spark.conf.unset(MAX_SAMPLE_ROWS_CONF)


def test_promoted_model_scores_feed_using_current_account_history(
    spark, data_dir, tmp_path
):
    learners = {"logistic_regression": LogisticModel.fit, "random_forest": SMALL_FOREST}
    backtest = run_model_backtest(
        inputs.features(spark, data_dir), f"{tmp_path}/backtest", learners=learners
    )
    PromotedModel.winner_of(backtest).save(spark, f"{tmp_path}/model")
    promoted = PromotedModel.load(spark, f"{tmp_path}/model")
    best = backtest.leaderboard.where("place = 1").first()
    ledger_df = inputs.transactions(spark, data_dir)
    feed_df = inputs.load_feed(spark, data_dir)
    scored_df = promoted.score_deliveries(ledger_df, feed_df, f"{tmp_path}/scored")

    assert scored_df.select("model", "threshold").distinct().collect() == [
        (best.model, best.threshold)
    ]
    columns = [
        "row_id",
        "step",
        "isfraud",
        "orig_txn_count_prior",
        "dest_txn_count_prior",
    ]
    feed_features_sql = f"({updates_sql.CURRENT_FEATURES_SQL}) SEMI JOIN transaction_feed USING (row_id)"
    assert_matches_sql(
        scored_df.select(*columns),
        f"SELECT {', '.join(columns)} FROM {feed_features_sql}",
        data_dir,
    )
    new_rows_df = scored_df.join(ledger_df, "row_id", "left_anti")
    assert (
        roc_auc(new_rows_df.select("predicted_probability", "isfraud").collect())
        >= 0.85
    )
    relabeled_df = promoted.score_deliveries(
        ledger_df, feed_df.withColumn("isfraud", lit(1)), f"{tmp_path}/relabeled"
    )
    assert_same_rows(relabeled_df.drop("isfraud"), scored_df.drop("isfraud"))
