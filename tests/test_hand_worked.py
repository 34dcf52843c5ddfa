"""Tests against hand-computed results for a few synthetic transactions, independent of the reference SQL."""

import pytest
from pyspark.sql.functions import col, get, lit

from tests.support import (
    LEDGER_SCHEMA,
    assert_matches_sql,
    assert_same_rows,
    ledger,
    make_messy_transactions,
    make_transaction,
)
from tillwatch.operators import (
    accounts,
    audit,
    evaluation,
    periods,
    summaries,
    validation,
)
from tillwatch.operators.costs import backtest_costs
from tillwatch.operators.features import build_features
from tillwatch.operators.money_trail import link_cash_outs
from tillwatch.operators.overlap import compute_detector_overlap
from tillwatch.operators.splits import SplitStats, TimeSplit
from tillwatch.queries.features_sql import CASH_OUT_LINKS_SQL
from tillwatch.schema import LEDGER_TYPES
from tillwatch.sources.scratch import create_local_dataframe

# Covers same-step rows, long gaps, a day boundary, a duplicate, a late-arriving row, and zero and negative values.
SAMPLE_ROWS = [
    (0, 1, "PAYMENT", 10, "C1", 100, 90, "M1", 0, 0, 0, 0),
    (1, 1, "TRANSFER", 30, "C1", 90, 60, "C9", 0, 30, 0, 0),
    (2, 2, "CASH_IN", 50, "C2", 0, 50, "C9", 80, 30, 0, 0),
    (3, 24, "TRANSFER", 60, "C1", 60, 0, "C9", 30, 90, 1, 1),
    (4, 25, "CASH_OUT", 50, "C2", 50, 0, "C8", 5, 55, 1, 0),
    (5, 100, "DEBIT", 0, "C1", 0, 0, "C8", 55, 55, 0, 1),
    (6, 100, "DEBIT", 0, "C1", 0, 0, "C8", 55, 55, 0, 1),
    (7, 3, "PAYMENT", -5, "C3", -1, 4, "M1", 0, 0, 0, 0),
]
SCORES = [0.1, 0.7, 0.2, 0.6, 0.65, 0.65, 0.3, 0.5]
# Train: rows 0 and 1. Validation: rows 2, 3 and 7. Test: rows 4 to 6.
SPLIT = TimeSplit(
    SplitStats(2, 0, 2, 1, 1), SplitStats(3, 1, 2, 2, 24), SplitStats(3, 1, 2, 25, 100)
)


@pytest.fixture(scope="module")
def rows(spark):
    return create_local_dataframe(
        spark, [dict(zip(LEDGER_TYPES, row)) for row in SAMPLE_ROWS], LEDGER_SCHEMA
    )


@pytest.fixture(scope="module")
def scores(rows):
    score = get(lit(SCORES), col("row_id").cast("int"))
    return rows.select(
        lit("m").alias("model"), "row_id", "step", "isfraud", score.alias("score")
    )


def test_validation_flags(rows):
    flagged_rows = validation.with_validation_flags(rows).orderBy("row_id").collect()
    row_ids_by_flag = {
        flag: row_ids
        for flag in validation.VALIDATION_FLAGS
        if (row_ids := [row.row_id for row in flagged_rows if row[flag]])
    }
    assert row_ids_by_flag == {
        "flag_amount_negative": [7],
        "flag_amount_zero": [5, 6],
        "flag_oldbalanceorg_negative": [7],
        "flag_sender_balance_mismatch": [2],
        "flag_dest_balance_mismatch": [0, 2, 7],
        "flag_org_balance_zero_before_nonzero_amount": [2],
        "flag_dest_balance_zero_before_nonzero_amount": [0, 1],
        "flag_dest_is_merchant": [0, 7],
    }
    assert (
        flagged_rows[2].sender_balance_error,
        flagged_rows[2].dest_balance_error,
    ) == (100, 100)


def test_suspicious_rows(rows):
    assert_same_rows(
        validation.filter_suspicious_rows(rows).select("row_id"), [(0,), (2,), (7,)]
    )
    assert validation.filter_suspicious_fraud_rows(rows).count() == 0
    relabeled_df = rows.drop("isfraud").selectExpr("*", "int(row_id > 1) AS isfraud")
    assert_same_rows(
        validation.filter_suspicious_fraud_rows(relabeled_df).select("row_id"),
        [(2,), (7,)],
    )


def test_rule_flag_confusion_matrix_and_rates(rows):
    counts = {
        "true_positives": 1,
        "false_positives": 2,
        "false_negatives": 1,
        "true_negatives": 4,
    }
    rates = {
        "precision": 1 / 3,
        "recall": 1 / 2,
        "false_positive_rate": 1 / 3,
        "alert_rate": 3 / 8,
    }
    assert dict(summaries.flagged_fraud_evaluation(rows).collect()) == pytest.approx(
        counts | rates
    )


def test_sender_history_features(rows):
    feature_columns = [
        "orig_txn_count_prior",
        "orig_amount_prior_sum",
        "orig_time_since_prev",
    ]
    feature_columns += [
        f"orig_{measure}_last_{steps}"
        for steps in (1, 6)
        for measure in ("txn_count", "amount_sum")
    ]
    assert_same_rows(
        build_features(rows)
        .filter("nameorig = 'C1'")
        .select("row_id", "hour", "day", *feature_columns),
        [
            (0, 1, 0, 0, 0.0, None, None, None, None, None),
            (1, 1, 0, 1, 10.0, 0, None, None, None, None),
            (3, 24, 0, 2, 40.0, 23, 2, 40.0, 2, 40.0),
            (5, 4, 4, 3, 100.0, 76, 1, 60.0, 3, 100.0),
            (6, 4, 4, 4, 100.0, 0, 1, 60.0, 3, 100.0),
        ],
    )


def test_account_summaries_and_top_accounts(rows):
    assert_same_rows(
        accounts.account_summary(rows, "sender"),
        [
            ("C1", 5, 100.0, 20.0, 1, 1, 100, 0.2, 99),
            ("C2", 2, 100.0, 50.0, 1, 2, 25, 0.5, 23),
            ("C3", 1, -5.0, -5.0, 0, 3, 3, 0.0, 0),
        ],
    )
    receivers_df = accounts.account_summary(rows, "receiver").select(
        "namedest", "txn_count", "total_received"
    )
    assert_same_rows(receivers_df, [("M1", 2, 5.0), ("C9", 3, 140.0), ("C8", 3, 50.0)])

    def collect_ranked_accounts(top_accounts_df):
        return [
            row.account for row in top_accounts_df.orderBy("side", "place").collect()
        ]

    assert collect_ranked_accounts(accounts.top_fraud_accounts(rows, 2)) == [
        "C8",
        "C9",
        "C1",
        "C2",
    ]
    assert collect_ranked_accounts(accounts.get_top_active_accounts(rows, 2)) == [
        "C9",
        "C8",
        "C1",
        "C2",
    ]


def test_duplicate_is_counted_in_its_own_chunk(rows):
    assert audit.count_duplicate_rows(rows).first()[0] == 1
    expected = [
        (3, 0, 3, 0, 2, 1, 2, 0, 0, 0),
        (3, 1, 3, 3, 5, 24, 100, 2, 0, 0),
        (3, 2, 2, 6, 7, 3, 100, 0, 0, 1),
    ]
    assert_same_rows(audit.audit_by_chunk(rows, [3]), expected)


def test_daily_metrics_use_validation_threshold(scores):
    expected_days = [
        ("m", 0, 0.6, 5, 1, 2, 0.5, 1.0, 0.4, 0.75),
        ("m", 1, 0.6, 1, 1, 1, 1.0, 1.0, 1.0, None),
    ]
    assert_same_rows(
        evaluation.compute_daily_metrics(scores, SPLIT),
        [*expected_days, ("m", 4, 0.6, 2, 0, 1, 0.0, 0.0, 0.5, None)],
    )


def test_detector_overlap_on_test_split(rows, scores):
    anomaly_scores_df = rows.selectExpr("row_id", "double(row_id) AS score")
    expected_patterns = [
        ("m", False, False, True, 1, 1, 50.0),
        ("m", True, False, True, 1, 0, 0.0),
    ]
    overlap_df = compute_detector_overlap(
        rows, anomaly_scores_df, scores, SPLIT, reviewed_alerts=1
    )
    assert_same_rows(
        overlap_df, [*expected_patterns, ("m", True, True, False, 1, 0, 0.0)]
    )


def test_cost_backtest_alerts_only_when_review_cost_is_below_fraud_loss(rows, scores):
    low_cost_row = ("m", 10, 0.6, 10.0, 3, 2, 0, 0.0, 20.0, 70.0)
    break_even_row = ("m", 60, None, 60.0, 3, 0, 1, 50.0, 50.0, 170.0)
    assert_same_rows(
        backtest_costs(rows, scores.union(scores), SPLIT, [10, 60], rows_per_alert=3),
        [low_cost_row, break_even_row],
    )
    assert (
        backtest_costs(rows, scores, SPLIT, [10], rows_per_alert=4).first().threshold
        is None
    )


def test_detects_fraud_spike_against_prior_days(spark):
    frauds_by_day = [1, 2, 3, 6]
    days_and_labels = [
        (day, int(index < fraud_count))
        for day, fraud_count in enumerate(frauds_by_day)
        for index in range(10)
    ]
    df = ledger(
        spark,
        [
            make_transaction(n, step=24 * day + 1, isfraud=label)
            for n, (day, label) in enumerate(days_and_labels)
        ],
    )
    daily_rows = periods.detect_spikes_vs_prior_periods(df).orderBy("day").collect()
    assert [row.spike_flag for row in daily_rows] == [False, False, False, True]
    assert (
        daily_rows[3].baseline_mean,
        daily_rows[3].baseline_std,
        daily_rows[3].zscore,
    ) == pytest.approx((0.2, 0.1, 4))


def test_cash_out_is_linked_to_latest_prior_transfer(spark):
    transfers = [
        (1, 5, "A", 40.0),
        (9, 2, "A", 7.0),
        (4, 6, "A", 0.0),
        (7, 1, None, 1.0),
    ]
    cash_outs = [
        (2, 5, "A"),
        (3, 6, "A"),
        (5, 6, "A"),
        (6, 1, "A"),
        (8, 9, None),
        (10, 9, "B"),
    ]
    records = [
        make_transaction(n, step=step, namedest=receiver, amount=amount)
        for n, step, receiver, amount in transfers
    ]
    records += [
        make_transaction(n, step=step, type="CASH_OUT", nameorig=account)
        for n, step, account in cash_outs
    ]
    links_df = link_cash_outs(ledger(spark, records))
    expected = [
        (2, 1, 0, 0.25),
        (3, 1, 1, 0.25),
        (5, 4, 0, None),
        *((n, None, None, None) for n in (6, 8, 10)),
    ]
    assert_same_rows(
        links_df.select(
            "row_id", "transfer_row_id", "hours_since_transfer", "cash_out_ratio"
        ),
        expected,
    )


def test_cash_out_links_span_slices_of_skewed_account(spark, many_partitions):
    df = ledger(spark, make_messy_transactions(3_000)).replace("M0", "C0", "namedest")
    assert_matches_sql(
        link_cash_outs(df, slice_rows=20), CASH_OUT_LINKS_SQL, transactions=df
    )
