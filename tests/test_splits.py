import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from tillwatch.operators.sampling import UndersamplingConfig, compute_balanced_weights
from tillwatch.operators.splits import TimeSplit, mark_training_sample, summarize_splits
from tillwatch.queries.learning import training_sample


def create_hourly_df(spark, num_hours):
    return spark.range(1, num_hours + 1).selectExpr(
        "id AS row_id", "int(id) AS step", "0 AS isfraud"
    )


@pytest.mark.parametrize(
    ("count", "cuts"),
    [(743, (521, 632)), (720, (504, 613)), (6, (5, 6)), (1, (1, 1)), (0, (None, None))],
)
def test_split_cutoffs_use_distinct_steps_and_double_precision(spark, count, cuts):
    split = TimeSplit.of(create_hourly_df(spark, count))
    assert (split.train_cut, split.validation_cut) == cuts


def test_empty_split_has_zero_counts_and_null_step_range(spark):
    summary_df = summarize_splits(spark, TimeSplit.of(create_hourly_df(spark, 6)))
    assert tuple(summary_df.filter("split = 'test'").first()) == (
        "test",
        0,
        0,
        0.0,
        None,
        None,
    )


@pytest.mark.parametrize(
    ("frauds", "others", "quota"),
    [
        (5_795, 6_000_000, 115_900),
        (10, 50, 50),
        (100_000, 10**7, 200_000),
        (400_000, 10**7, 0),
        (0, 9, 0),
    ],
)
def test_quota_respects_ratio_available_rows_and_max_sample_size(frauds, others, quota):
    assert UndersamplingConfig().quota(frauds, others) == quota


def test_class_weights_balance_non_empty_classes():
    assert compute_balanced_weights({0: 90, 1: 10}) == {0: 100 / 180, 1: 5.0}
    assert compute_balanced_weights({0: 90, 1: 0}) == {0: 1.0}


def test_sample_has_exact_size_and_is_uniform_and_independent_of_partitioning(spark):
    df = spark.range(100_000).selectExpr(
        "id * 1024 AS row_id", "int(id / 1000) AS step", "int(id % 250 = 0) AS isfraud"
    )
    split = TimeSplit.of(df)

    def sample_non_fraud_ids(source_df, seed=42):
        marked_df = mark_training_sample(
            source_df, split, UndersamplingConfig(seed=seed)
        )
        return {
            row.row_id
            for row in marked_df.filter("in_sample AND isfraud = 0").collect()
        }

    sampled_ids = sample_non_fraud_ids(df)
    assert len(sampled_ids) == 20 * split.train.fraud_count
    assert sample_non_fraud_ids(df.repartition(3, "step")) == sampled_ids
    assert len(sample_non_fraud_ids(df, seed=7) & sampled_ids) < len(sampled_ids) / 8
    deciles = [row_id // 1024 * 10 // split.train.row_count for row_id in sampled_ids]
    assert [deciles.count(decile) for decile in range(10)] == pytest.approx(
        [len(sampled_ids) / 10] * 10, rel=0.15
    )


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_sample_size_matches_quota_for_each_class(spark, request, tables):
    marked_df = training_sample(spark, request.getfixturevalue(tables))
    count_exprs = F.count("*").alias("size"), count_if("in_sample").alias("drawn")
    non_fraud, fraud = (
        marked_df.groupBy("isfraud", "class_quota")
        .agg(*count_exprs)
        .orderBy("isfraud")
        .collect()
    )
    assert fraud.drawn == fraud.class_quota == fraud.size
    assert (
        non_fraud.drawn == non_fraud.class_quota == min(non_fraud.size, 20 * fraud.size)
    )
