import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from tests.support import assert_same_rows, roc_auc
from tillwatch.models.isolation_forest import (
    ForestSettings,
    IsolationForest,
    draw_tree_samples,
)
from tillwatch.plans.anomaly import run_anomaly_backtest
from tillwatch.queries import inputs, learning
from tillwatch.schema import LABEL_FIELDS
from tillwatch.sources.scratch import create_local_dataframe

FEATURES = ["x", "y", "constant"]
SMALL_FOREST_SETTINGS = ForestSettings(trees=40, rows_per_tree=64)
OUTLIERS = {0: (9.0, -9.0), 1: (-12.0, 8.0)}


@pytest.fixture(scope="module")
def points(spark):
    points_by_id = (
        dict(enumerate(np.random.default_rng(0).normal(size=(1_500, 2)).tolist()))
        | OUTLIERS
    )
    points_by_id |= {2: (None, 0.0), 3: (math.inf, math.nan)}
    records = [
        {"row_id": row_id, "x": x, "y": y, "constant": 3}
        for row_id, (x, y) in points_by_id.items()
    ]
    return create_local_dataframe(
        spark, records, "row_id bigint, x double, y double, constant int"
    )


@pytest.fixture(scope="module")
def forest(points):
    return IsolationForest.fit(points, FEATURES, SMALL_FOREST_SETTINGS)


def assert_well_formed(nodes, trees, sample_size):
    nodes_by_id = {(node.tree_id, node.node_id): node for node in nodes}
    assert [nodes_by_id[tree_id, 1].sample_count for tree_id in range(trees)] == [
        sample_size
    ] * trees
    for (tree_id, node_id), node in nodes_by_id.items():
        child_counts = [
            nodes_by_id[key].sample_count
            for key in ((tree_id, 2 * node_id), (tree_id, 2 * node_id + 1))
            if key in nodes_by_id
        ]
        assert (
            node.depth == node_id.bit_length() - 1 <= math.ceil(math.log2(sample_size))
        )
        assert (
            (node.split_feature is None)
            == (node.split_value is None)
            == (not child_counts)
        )
        assert not child_counts or (
            len(child_counts) == 2
            and min(child_counts) > 0
            and sum(child_counts) == node.sample_count
        )


def test_injected_outliers_score_highest(forest, points):
    assert {
        row.row_id
        for row in forest.transform(points).orderBy(desc("anomaly_score")).take(2)
    } == set(OUTLIERS)


def test_scores_match_reference_tree_traversal(spark, forest, points):
    nodes_by_id = {
        (node.tree_id, node.node_id): node
        for node in forest.node_table(spark).collect()
    }

    def average_path_length(n):
        return (
            {1: 0, 2: 1}.get(n)
            if n < 3
            else 2 * (math.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n
        )

    def path_length(row, tree_id):
        node = nodes_by_id[tree_id, 1]
        while node.split_feature:
            node = nodes_by_id[
                tree_id,
                2 * node.node_id + (row[f"z_{node.split_feature}"] > node.split_value),
            ]
        return node.depth + average_path_length(node.sample_count)

    for row in (
        forest.transform(points)
        .select("anomaly_score", *forest.preparation.standardized())
        .take(100)
    ):
        mean_length = (
            sum(
                path_length(row, tree_id)
                for tree_id in range(SMALL_FOREST_SETTINGS.trees)
            )
            / SMALL_FOREST_SETTINGS.trees
        )
        assert row.anomaly_score == pytest.approx(
            2 ** (-mean_length / average_path_length(64)), rel=1e-12
        )


def test_constant_feature_is_never_split(spark, forest):
    assert {node.split_feature for node in forest.node_table(spark).collect()} == {
        "x",
        "y",
        None,
    }


def test_fit_is_independent_of_partitioning(spark, forest, points, many_partitions):
    refit_forest = IsolationForest.fit(
        points.repartition(5, "y"), FEATURES, SMALL_FOREST_SETTINGS
    )
    assert_same_rows(refit_forest.node_table(spark), forest.node_table(spark))


def test_save_load_round_trip_preserves_scores(spark, forest, points, tmp_path):
    forest.save(spark, str(tmp_path))
    loaded_forest = IsolationForest.load(spark, str(tmp_path))
    assert loaded_forest.preparation == forest.preparation
    original_scores, loaded_scores = (
        model.transform(points).select("anomaly_score").collect()
        for model in (forest, loaded_forest)
    )
    assert loaded_scores == original_scores


@pytest.mark.parametrize("row_count", [10, 1_000, 200_000])
def test_each_tree_samples_uniformly_without_replacement(spark, row_count):
    sampled_rows = draw_tree_samples(
        spark.range(row_count).toDF("row_id"), row_count, SMALL_FOREST_SETTINGS
    ).collect()
    sample_size = min(row_count, 64)
    assert len(set(sampled_rows)) == len(sampled_rows)
    assert Counter(row.tree_id for row in sampled_rows) == dict.fromkeys(
        range(40), sample_size
    )
    quintile_counts = Counter(row.row_id * 5 // row_count for row in sampled_rows)
    assert [quintile_counts[quintile] for quintile in range(5)] == pytest.approx(
        [8 * sample_size] * 5, rel=0.2
    )


@pytest.mark.parametrize("row_count", [1, 5])
def test_identical_rows_produce_root_only_trees_and_valid_scores(spark, row_count):
    df = spark.range(row_count).selectExpr("id AS row_id", "1.5D AS x")
    forest = IsolationForest.fit(df, ["x"], ForestSettings(trees=3))
    assert forest.nodes.num_rows == 3
    assert 0 < forest.transform(df).first().anomaly_score <= 1


def test_settings_reject_forest_too_large_to_broadcast():
    with pytest.raises(ValueError, match="trees times rows"):
        ForestSettings(trees=10_000, rows_per_tree=10_000)


def test_forest_fit_on_transactions_has_300_well_formed_trees(spark, awkward_dir):
    assert_well_formed(
        learning.isolation_forest_fit(spark, awkward_dir).collect(),
        trees=300,
        sample_size=256,
    )


def test_cutoff_flags_top_one_percent_of_training_rows(spark, awkward_dir):
    rows = learning.anomaly_cutoff_flags(spark, awkward_dir).collect()
    cutoff = np.quantile(
        [row.anomaly_score for row in rows if row.split == "fit"], 0.99
    )
    assert len(rows) == 633
    assert all(
        row.cutoff == pytest.approx(cutoff)
        and row.is_anomaly == (row.anomaly_score > row.cutoff)
        for row in rows
    )


def test_backtest_ranks_held_out_fraud_high(spark, data_dir):
    rows = learning.anomaly_detection_job(spark, data_dir).collect()
    assert roc_auc((row.anomaly_score, row.isfraud) for row in rows) >= 0.7
    descending_rows = sorted(
        rows, key=lambda row: (-row.anomaly_score, row.step, row.row_id)
    )
    assert [row.anomaly_rank for row in descending_rows] == list(
        range(1, len(rows) + 1)
    )
    ascending_rows = sorted(
        rows, key=lambda row: (row.anomaly_score, row.step, row.row_id)
    )
    assert [row.alert_decile for row in ascending_rows] == [
        f"D{max(1, -(-10 * n // (len(rows) - 1)))}" for n in range(len(rows))
    ]


def test_scores_ignore_labels_and_saved_alerts_keep_raw_features(
    spark, awkward_dir, tmp_path
):
    features_df = inputs.features(spark, awkward_dir)
    flipped_df = features_df.withColumns(
        {label: 1 - col(label) for label in LABEL_FIELDS}
    )
    flipped_result, original_result = (
        run_anomaly_backtest(df, str(tmp_path), None, SMALL_FOREST_SETTINGS, 20)
        for df in (flipped_df, features_df)
    )
    assert_same_rows(
        flipped_result.ranking.drop("isfraud"), original_result.ranking.drop("isfraud")
    )
    top_alerts_df = original_result.ranking.filter("is_top_alert").select(
        "row_id", "anomaly_score", "anomaly_rank"
    )
    saved_df = original_result.reports["anomaly_top_alerts"]
    assert saved_df.count() == 20
    assert_same_rows(
        saved_df, features_df.join(top_alerts_df, "row_id").select(*saved_df.columns)
    )
