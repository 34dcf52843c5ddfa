"""Tests for the physical plan properties that let queries scale to a very large ledger."""

import re

import pytest

from tests import support
from tests.support import assert_same_rows
from tillwatch.operators.features import build_features, resolve_model_inputs
from tillwatch.operators.splits import TimeSplit
from tillwatch.plans.monitoring import run_monitoring
from tillwatch.queries import inputs, loading, monitoring, quality, scoring
from tillwatch.streaming.detection import RiskModels


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def no_automatic_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (monitoring.spike_hours, "step:int,isfraud:int"),
        (monitoring.flagged_fraud_evaluation, "isfraud:int,isflaggedfraud:int"),
        (quality.class_balance, "isfraud:int"),
    ],
)
def test_reports_with_shared_aggregates_prune_unused_columns(
    spark, data_dir, query, columns
):
    assert re.findall(
        r"ReadSchema: struct<(.*)>", get_executed_plan(query(spark, data_dir))
    ) == [columns]


def test_label_and_period_filters_are_pushed_down(spark, data_dir):
    ledger_df = inputs.transactions(spark, data_dir)
    assert "EqualTo(isfraud,1)" in get_executed_plan(
        quality.suspicious_fraud_rows(spark, data_dir)
    )
    assert "GreaterThan(step," in get_executed_plan(
        ledger_df.filter(TimeSplit.of(ledger_df).in_test)
    )


def test_features_shuffle_rows_once_per_account_side_with_or_without_slicing(
    spark, data_dir, no_automatic_broadcast
):
    ledger_df = inputs.transactions(spark, data_dir)
    unsliced_plan = get_executed_plan(build_features(ledger_df))
    assert (unsliced_plan.count("Exchange "), unsliced_plan.count("Sort ")) == (2, 2)
    plan_lines = get_executed_plan(
        build_features(ledger_df, slice_rows=100)
    ).splitlines()
    shuffle_inputs = [
        next_line
        for line, next_line in zip(plan_lines, plan_lines[1:])
        if "Exchange hashpartitioning" in line
    ]
    assert len(shuffle_inputs) > 2
    assert len([operator for operator in shuffle_inputs if "type#" in operator]) == 2


@pytest.mark.parametrize(
    "query",
    [
        monitoring.overall_summary,
        monitoring.log_amount_histogram,
        scoring.precision_at_k,
        scoring.detector_overlap,
        loading.coerce_numeric,
    ],
)
def test_reports_avoid_cross_joins_and_python_udfs(spark, data_dir, query):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Arrow", get_executed_plan(query(spark, data_dir))
    )


def test_top_n_queries_avoid_global_sort(spark, data_dir):
    for query in (
        monitoring.top_fraud_accounts,
        loading.first_rows_preview,
        scoring.precision_at_k,
    ):
        plan = get_executed_plan(query(spark, data_dir))
        assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_feature_table_supports_column_pruning_and_predicate_pushdown(spark, data_dir):
    features_df = inputs.features(spark, data_dir)
    plan = get_executed_plan(
        features_df.filter(TimeSplit.of(features_df).in_test)
        .groupBy("step")
        .sum("isfraud")
    )
    assert (
        "ReadSchema: struct<step:int,isfraud:int>" in plan
        and "GreaterThan(step," in plan
    )


def test_monitoring_reports_share_five_scans_and_match_standalone_queries(
    spark, awkward_dir, tmp_path
):
    ledger_df = inputs.transactions(spark, awkward_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    reports = run_monitoring(
        ledger_df.mapInArrow(count_rows, ledger_df.schema), str(tmp_path)
    )
    assert rows_read.value == 5 * ledger_df.count()
    for name in (
        "fraud_profile",
        "type_summary",
        "overall_summary",
        "amount_distribution_summary",
        "amount_by_fraud",
    ):
        assert_same_rows(reports[name], getattr(monitoring, name)(spark, awkward_dir))


def test_training_columns_keep_model_inputs_and_drop_strings(spark):
    features_df = build_features(
        support.ledger(spark, support.make_messy_transactions(50))
    )
    training_df = RiskModels.learning_columns(features_df)
    assert_same_rows(
        training_df,
        features_df.select("row_id", "isfraud", *resolve_model_inputs(features_df)),
    )
    assert (
        resolve_model_inputs(training_df) == resolve_model_inputs(features_df)
        and "string" not in dict(training_df.dtypes).values()
    )
