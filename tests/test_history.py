from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    ledger,
    make_messy_transactions,
    make_transaction,
)
from tillwatch.operators import digests, history
from tillwatch.operators.busy_accounts import (
    SLICE_KEY_COLUMNS,
    find_slice_boundaries,
    with_slice_keys,
)
from tillwatch.operators.features import RECEIVER, SENDER, build_features
from tillwatch.operators.history import with_history, with_history_for_subset
from tillwatch.queries.features_sql import FEATURE_TABLE_SQL
from tillwatch.schema import EVENT_ORDER, FIELDS

RECORDS = make_messy_transactions(700)


def brute_force_history(row, lookback, order):
    """Compute the expected history of a row by scanning all records."""
    if row[lookback.account] is None:
        return (row["row_id"], *[None] * (4 + 2 * len(lookback.windows)))

    def sort_key(record):
        return [record[name] for name in order]

    def count_and_sum(records):
        return len(records), sum((record["amount"] or 0.0 for record in records), 0.0)

    account_records = (
        other for other in RECORDS if other[lookback.account] == row[lookback.account]
    )
    prior_records = sorted(
        (other for other in account_records if sort_key(other) < sort_key(row)),
        key=sort_key,
    )
    lag_values = (
        (prior_records[-1]["step"], prior_records[-1]["amount"])
        if prior_records
        else (None, None)
    )
    active_steps = sorted({other["step"] for other in prior_records} - {row["step"]})
    window_aggregates = []
    for length in lookback.windows:
        steps = (
            range(row["step"] - length, row["step"])
            if lookback.by_clock
            else active_steps[-length:]
        )
        window_aggregates += (
            count_and_sum([other for other in prior_records if other["step"] in steps])
            if steps
            else (None, None)
        )
    return (
        row["row_id"],
        *count_and_sum(prior_records),
        *lag_values,
        *window_aggregates,
    )


@pytest.mark.parametrize("slice_rows", [None, 7, 1])
@pytest.mark.parametrize(
    ("lookback", "order"),
    [
        (replace(SENDER, windows=(1, 3, 24)), EVENT_ORDER),
        (replace(SENDER, windows=(1, 6), by_clock=True), EVENT_ORDER),
        (RECEIVER, ("row_id",)),
    ],
    ids=["active steps", "clock hours", "arrival order"],
)
def test_history_matches_brute_force_for_any_slice_size(
    spark, lookback, order, slice_rows
):
    result_df = with_history(
        ledger(spark, RECORDS), [lookback], order, slice_rows
    ).drop(*FIELDS)
    assert_same_rows(
        result_df, [brute_force_history(row, lookback, order) for row in RECORDS]
    )


def test_slicing_senders_and_receivers_does_not_change_features(spark, many_partitions):
    df = ledger(spark, RECORDS)
    assert_matches_sql(
        build_features(df, slice_rows=40), FEATURE_TABLE_SQL, transactions=df
    )


def test_slice_size_is_bounded_with_hot_key_and_null_key_skew(spark):
    df = spark.range(90_000).selectExpr(
        "id * id AS row_id",
        "IF(id < 30000, 5, int(id / 100)) AS step",
        "CASE WHEN id < 30000 THEN 'M0' WHEN id < 60000 THEN string(id) END AS namedest",
    )
    boundaries = find_slice_boundaries(df, ["namedest"], EVENT_ORDER, slice_rows=1_000)[
        "namedest"
    ]
    slice_sizes_df = (
        with_slice_keys(df, "namedest", EVENT_ORDER, boundaries)
        .groupBy("namedest", *SLICE_KEY_COLUMNS)
        .count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 2_000
    assert {row.namedest for row in boundaries.table.collect()} == {"M0"}


def test_window_counts_active_steps_regardless_of_time_gaps(spark):
    steps_and_amounts = [(1, 10.0), (1, 30.0), (24, 60.0), (100, 0.0)]
    df = ledger(
        spark,
        (
            make_transaction(n, step=step, amount=amount)
            for n, (step, amount) in enumerate(steps_and_amounts)
        ),
    )
    result_df = build_features(df).select(
        "row_id",
        "orig_txn_count_last_1",
        "orig_amount_sum_last_1",
        "orig_amount_sum_last_6",
    )
    assert_same_rows(
        result_df,
        [
            (0, None, None, None),
            (1, None, None, None),
            (2, 2, 40.0, 40.0),
            (3, 1, 60.0, 100.0),
        ],
    )


def test_month_long_window_matches_brute_force(spark):
    lookback = replace(SENDER, windows=(720,))
    result_df = with_history(ledger(spark, RECORDS), [lookback]).drop(*FIELDS)
    assert_same_rows(
        result_df, [brute_force_history(row, lookback, EVENT_ORDER) for row in RECORDS]
    )


@pytest.mark.parametrize("slice_rows", [None, 400])
def test_long_windows_sum_each_step_exactly_once(spark, slice_rows):
    window_lengths = (31, 32, 33, 720, 1024, 1090)
    amounts = [float(n**2) for n in range(2400)]
    df = ledger(
        spark,
        (
            make_transaction(n, step=1 + n // 2 * 3, amount=amount)
            for n, amount in enumerate(amounts)
        ),
    )
    result_df = with_history(
        df, [replace(SENDER, windows=window_lengths)], slice_rows=slice_rows
    )
    expected = [
        (
            n,
            *(
                sum(amounts[: n - n % 2][-2 * length :]) if n > 1 else None
                for length in window_lengths
            ),
        )
        for n in range(len(amounts))
    ]
    assert_same_rows(
        result_df.select(
            "row_id", *(f"orig_amount_sum_last_{length}" for length in window_lengths)
        ),
        expected,
    )


def test_features_do_not_leak_future_rows(spark):
    df = ledger(spark, RECORDS)
    assert_same_rows(
        build_features(df).filter("step <= 50"), build_features(df.filter("step <= 50"))
    )


@pytest.mark.parametrize("slice_rows", [None, 20])
def test_history_resumes_from_digests_mid_step(spark, slice_rows):
    df = ledger(spark, RECORDS)
    same_step_ids = [
        row["row_id"] for row in RECORDS if (row["nameorig"], row["step"]) == ("C0", 60)
    ]
    is_past = expr(
        f"step < 60 OR (step = 60 AND row_id < {same_step_ids[len(same_step_ids) // 2]})"
    )
    sender_digest_df = digests.digest(
        digests.to_entries(df.filter(is_past), "nameorig"), "nameorig", steps=7
    )
    receiver_digest_df = digests.digest(
        digests.to_entries(df.filter(is_past), "namedest"), "namedest"
    )
    assert sender_digest_df.filter("nameorig = 'C0'").count() == 8
    incremental_df = build_features(
        df.filter(~is_past),
        (1, 6),
        sender_opening=sender_digest_df,
        receiver_opening=receiver_digest_df,
        slice_rows=slice_rows,
    )
    assert_same_rows(incremental_df, build_features(df, (1, 6)).filter(~is_past))


@pytest.mark.parametrize("max_cuts", [1_000, 10])
def test_subset_history_matches_full_history(spark, monkeypatch, max_cuts):
    monkeypatch.setattr(history, "MAX_CUTS", max_cuts)
    subset = RECORDS[::9]
    lookback = replace(SENDER, windows=(2,))
    result_df = with_history_for_subset(
        ledger(spark, subset), len(subset), ledger(spark, RECORDS), [lookback]
    ).drop(*FIELDS)
    assert_same_rows(
        result_df, [brute_force_history(row, lookback, EVENT_ORDER) for row in subset]
    )


def test_windows_require_positive_lengths_and_event_order(spark):
    with pytest.raises(ValueError, match="positive"):
        replace(SENDER, windows=(0,))
    with pytest.raises(ValueError, match="starts with step"):
        with_history(
            ledger(spark, []), [replace(SENDER, windows=(1,))], order=("row_id",)
        )
