import pytest
from pyspark.sql.functions import col, explode, lit, raise_error, when

from tests.support import assert_matches_sql, assert_same_rows
from tillwatch.operators import alerts, evaluation
from tillwatch.operators.splits import TimeSplit
from tillwatch.queries import inputs, scoring, scoring_sql
from tillwatch.sources.scratch import create_local_dataframe

SCORES_AND_LABELS = [
    (0.9, 1),
    (0.8, 0),
    (0.8, 1),
    (0.6, 0),
    (0.4, 1),
    (0.4, 0),
    (0.2, 0),
    (0.1, 0),
]


@pytest.fixture
def scored(spark):
    records = [
        {"model": "m", "row_id": row_id, "step": 1, "score": score, "isfraud": label}
        for row_id, (score, label) in enumerate(SCORES_AND_LABELS)
    ]
    return create_local_dataframe(
        spark,
        records,
        "model string, row_id bigint, step int, score double, isfraud int",
    )


def test_roc_auc_counts_ties_as_half_and_average_precision_is_not_interpolated(scored):
    assert_same_rows(
        evaluation.compute_ranking_metrics(evaluation.compute_threshold_curve(scored)),
        [("m", 8, 3, 0.8, 13 / 18)],
    )


def test_best_threshold_breaks_ties_by_lowest_threshold(scored):
    assert_same_rows(
        evaluation.find_best_thresholds(scored), [("m", 0.4, 6, 0.5, 1.0, 2 / 3)]
    )


def test_best_f1_distinguishes_values_beyond_double_precision(spark):
    n = 10**9
    points = [
        {
            "threshold": 0.9,
            "frauds": n,
            "running_frauds": n,
            "running_others": n - 2,
            "all_frauds": n + 1,
        },
        {
            "threshold": 0.1,
            "frauds": 1,
            "running_frauds": n + 1,
            "running_others": n,
            "all_frauds": n + 1,
        },
    ]
    assert n / (3 * n - 1) == (n + 1) / (3 * n + 2)
    curve_df = create_local_dataframe(
        spark,
        points,
        "threshold double, frauds long, running_frauds long, running_others long, all_frauds long",
    )
    assert evaluation.find_best_f1_points(curve_df, by=()).first().threshold == 0.9


def test_precision_at_k_divides_by_k_when_k_exceeds_row_count(scored):
    result_df = alerts.precision_at_k(
        scored.withColumnRenamed("score", "anomaly_score"), (2, 100)
    )
    assert_same_rows(result_df, [(2, 1, 0.5, 1 / 3), (100, 3, 0.03, 1.0)])


@pytest.mark.parametrize(
    ("count", "sizes"),
    [
        (1, {1: 1}),
        (3, {1: 1, 5: 1, 10: 1}),
        (89_458, {band: 8_945 if band in (4, 7) else 8_946 for band in range(1, 11)}),
    ],
)
def test_score_bands_distribute_remainder_evenly(spark, count, sizes):
    df = spark.range(count).selectExpr(
        "id AS row_id", "1 AS step", "0.5D AS anomaly_score"
    )
    band_counts_df = alerts.with_score_band(df).groupBy("alert_decile").count()
    assert_same_rows(
        band_counts_df, [(f"D{band}", size) for band, size in sizes.items()]
    )


def test_leaderboard_matches_sql_when_models_span_multiple_partitions(
    spark, awkward_dir, many_partitions
):
    assert_matches_sql(
        scoring.model_leaderboard(spark, awkward_dir),
        scoring_sql.LEADERBOARD_SQL,
        awkward_dir,
    )


def test_leaderboard_breaks_ties_by_model_name(spark, data_dir, many_partitions):
    challenger_df = (
        inputs.classifier_scores(spark, data_dir)
        .filter("model = 'challenger'")
        .distinct()
    )
    tied_models_df = challenger_df.withColumn("model", explode(lit(list("edcba"))))
    leaderboard_df = evaluation.leaderboard(
        tied_models_df, TimeSplit.of(inputs.transactions(spark, data_dir))
    )
    assert_same_rows(leaderboard_df.select("place", "model"), enumerate("abcde", 1))


def test_best_f1_evaluates_only_candidate_thresholds(scored):
    """Thresholds 0.8 and 0.4 tie at F1 = 2/3, so the lower one is selected."""
    curve_df = evaluation.compute_threshold_curve(scored)
    guarded_threshold = when(
        col("threshold").isin(0.6, 0.2), raise_error("weighed")
    ).otherwise(col("threshold"))
    assert (
        evaluation.find_best_f1_points(
            curve_df.withColumn("threshold", guarded_threshold)
        )
        .first()
        .threshold
        == 0.4
    )
    no_fraud_curve_df = evaluation.compute_threshold_curve(scored.filter("isfraud = 0"))
    assert evaluation.find_best_f1_points(no_fraud_curve_df).first().threshold == 0.1
