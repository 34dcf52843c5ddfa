import math
import os

import numpy as np
import pandas as pd
import pytest

from tests.support import assert_same_rows
from tillwatch.operators import evaluation, sketches
from tillwatch.queries import estimates, scoring
from tillwatch.schema import ACCOUNT_COLUMN_BY_SIDE


@pytest.fixture(params=["large", "awkward"])
def folder(request, data_root, awkward_dir):
    """Return the directory of a dataset that exceeds sketch capacity or contains edge-case values."""
    return os.path.join(data_root, "sf0.1") if request.param == "large" else awkward_dir


@pytest.fixture
def transactions(folder):
    return pd.read_parquet(f"{folder}/transactions.parquet")


def assert_within_rank_error(estimate, value_count, values, level):
    values = np.sort(values.dropna())
    last_index = len(values) - 1
    assert value_count == len(values)
    if value_count == 0:
        assert estimate is None
    else:
        assert (
            values[math.floor((level - 0.001) * last_index)]
            <= estimate
            <= values[math.ceil((level + 0.001) * last_index)]
        )


def assert_close_to_exact(estimated_df, exact_df):
    joined_rows = estimated_df.join(
        exact_df, ["model", "scored_count", "fraud_count"]
    ).collect()
    assert len(joined_rows) == estimated_df.count() == exact_df.count()
    for row in joined_rows:
        assert row.roc_auc_estimate == pytest.approx(row.roc_auc, abs=0.005)
        assert row.average_precision_estimate == pytest.approx(
            row.average_precision, abs=0.01
        )


def test_approx_amount_quantiles_are_within_rank_error(spark, folder, transactions):
    rows = estimates.approx_amount_quantiles(spark, folder).collect()
    assert len(rows) == 7 * (transactions.type.nunique() + 1)
    for row in rows:
        group = (
            transactions
            if row.is_total
            else transactions[transactions.type == row.type]
        )
        assert_within_rank_error(
            row.estimate, row.value_count, group.amount, row.quantile
        )


def test_approx_medians_are_within_rank_error_and_means_are_exact(
    spark, folder, transactions
):
    rows = estimates.approx_fraud_profile(spark, folder).collect()
    assert len(rows) == 12
    for row in rows:
        values = transactions[transactions.isfraud == (row.fraud_label == "Fraud")][
            row.column_name
        ]
        assert_within_rank_error(row.median_estimate, row.value_count, values, 0.5)
        assert row.mean == pytest.approx(values.mean())


def test_approx_distinct_accounts_are_within_five_percent(spark, folder, transactions):
    rows = estimates.approx_distinct_accounts(spark, folder).collect()
    days = (transactions.step - 1) // 24
    assert len(rows) == 2 * days.nunique()
    for row in rows:
        accounts = transactions[ACCOUNT_COLUMN_BY_SIDE[row.side]]
        assert row.txn_count == accounts[days == row.day].count()
        assert row.day_accounts == pytest.approx(
            accounts[days == row.day].nunique(), rel=0.05
        )
        assert row.accounts_so_far == pytest.approx(
            accounts[days <= row.day].nunique(), rel=0.05
        )


def test_heavy_hitters_include_frequent_accounts_and_exclude_infrequent_ones(
    spark, folder, transactions
):
    rows = estimates.approx_busy_accounts(spark, folder).collect()
    for side, column in ACCOUNT_COLUMN_BY_SIDE.items():
        counts, heavy_hitters = transactions[column].value_counts(), [
            row for row in rows if row.side == side
        ]
        assert {row.account for row in heavy_hitters} >= set(
            counts[counts >= 0.01 * counts.sum()].index
        )
        for row in heavy_hitters:
            assert (
                row.side_rows == counts.sum()
                and counts[row.account] >= 0.005 * counts.sum()
            )
            assert abs(row.txn_estimate - counts[row.account]) <= 0.001 * counts.sum()


def test_approx_ranking_metrics_are_close_to_exact(spark, folder):
    assert_close_to_exact(
        estimates.approx_ranking_metrics(spark, folder),
        scoring.ranking_metrics(spark, folder),
    )


def test_approx_ranking_metrics_handle_common_fraud_rare_fraud_and_clustered_scores(
    spark,
):
    scored_df = spark.range(300_000).selectExpr(
        "elt(int(id % 3) + 1, 'common', 'rare', 'crowded') AS model",
        "int(IF(model = 'rare', id < 15, rand(1) < 0.2)) AS isfraud",
        "0.999 + 1e-9 * (rand(2) + isfraud / 2) AS crowded_score",
        "IF(model = 'crowded', crowded_score, pow(rand(3), IF(isfraud = 1, 0.001, 1))) AS score",
    )
    exact_df = evaluation.compute_ranking_metrics(
        evaluation.compute_threshold_curve(scored_df)
    )
    assert_close_to_exact(sketches.approx_ranking_metrics(scored_df), exact_df)


def test_approx_distinct_count_ignores_duplicates_and_row_order(spark):
    original_df = spark.range(0, 30_000, numPartitions=1).selectExpr(
        "int(sqrt(id) / 2) + 1 AS step",
        "concat('C', id) AS nameorig",
        "concat('M', id % 2000) AS namedest",
    )
    duplicated_df = original_df.union(original_df).repartition(5)
    expected_df, result_df = (
        sketches.approx_distinct_accounts(df).drop("txn_count")
        for df in (original_df, duplicated_df)
    )
    assert_same_rows(result_df, expected_df)
