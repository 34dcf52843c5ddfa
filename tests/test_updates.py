import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, spark_partition_id

from tests.support import assert_matches_sql, assert_same_rows, ledger, make_transaction
from tillwatch.operators import corrections
from tillwatch.operators.audit import merge_running_counts
from tillwatch.operators.busy_accounts import skew_join_account_stats
from tillwatch.operators.corrections import (
    get_latest_deliveries,
    recompute_affected_features,
)
from tillwatch.operators.features import build_features
from tillwatch.plans.audit import IncrementalAudit
from tillwatch.plans.features import FeatureStore
from tillwatch.plans.ledger import Ledger, IncrementalTypeReport
from tillwatch.queries import inputs, updates, updates_sql
from tillwatch.queries.features_sql import FEATURE_TABLE_SQL
from tillwatch.sources import files
from tillwatch.sources.batches import BatchLog
from tillwatch.sources.scratch import create_local_dataframe, materialize


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


def crash_after_writes(num_writes, monkeypatch, action):
    """Run ``action`` and simulate a crash after ``num_writes`` successful batch writes."""
    original_append = BatchLog.append
    remaining_writes = iter(range(num_writes))

    def append_or_crash(log, batch, df):
        if next(remaining_writes, None) is None:
            raise SimulatedCrash
        original_append(log, batch, df)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(BatchLog, "append", append_or_crash)
        action()


def get_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*")}


@pytest.mark.parametrize(
    ("job_class", "sql"),
    [
        (Ledger, updates_sql.CURRENT_LEDGER_SQL),
        (IncrementalTypeReport, updates_sql.CURRENT_HOURLY_BY_TYPE_SQL),
    ],
    ids=["ledger", "report"],
)
def test_merge_handles_out_of_order_interrupted_and_replayed_batches(
    spark, awkward_dir, tmp_path, monkeypatch, job_class, sql
):
    transactions_df = inputs.transactions(spark, awkward_dir)
    feed_df = inputs.load_feed(spark, awkward_dir)

    def run_job(deliveries_df):
        job = job_class(spark, str(tmp_path))
        job.start(transactions_df)
        job.merge(deliveries_df)
        return job.rows()

    run_job(feed_df.filter("batch_no = 10"))
    crash_after_writes(1, monkeypatch, lambda: run_job(feed_df))
    assert_matches_sql(run_job(feed_df), sql, awkward_dir)
    mtimes_before = get_file_mtimes(tmp_path)
    run_job(feed_df)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_incremental_audit_resumes_and_ignores_replays(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def run_audit():
        audit = IncrementalAudit(spark, str(tmp_path))
        audit.start(inputs.transactions(spark, awkward_dir))
        audit.add(inputs.load_feed(spark, awkward_dir))
        return audit.history()

    crash_after_writes(2, monkeypatch, run_audit)
    run_audit()
    assert_matches_sql(run_audit(), updates_sql.RUNNING_AUDIT_SQL, awkward_dir)


def test_merge_running_counts_treats_missing_counter_as_zero(spark):
    totals_df = create_local_dataframe(
        spark,
        [{"counter": "old", "running_count": 4}],
        "counter string, running_count bigint",
    )
    batch_df = create_local_dataframe(
        spark,
        [{"counter": "new", "batch_count": 2}],
        "counter string, batch_count bigint",
    )
    assert_same_rows(
        merge_running_counts(totals_df, batch_df), [("old", 0, 4), ("new", 2, 2)]
    )


def test_retraction_of_extreme_amounts_keeps_precision_and_drops_empty_groups(
    spark, tmp_path
):
    report = IncrementalTypeReport(spark, str(tmp_path))
    bad_rows = [
        make_transaction(2, amount=1e17),
        make_transaction(3, amount=1e200),
        make_transaction(4, step=9),
    ]
    report.start(ledger(spark, [make_transaction(1, amount=0.01), *bad_rows]))
    corrections_df = ledger(
        spark, [make_transaction(row["row_id"], amount=None) for row in bad_rows]
    )
    report.merge(
        corrections_df.selectExpr("*", "row_id AS delivery_id", "1 AS batch_no")
    )
    assert [tuple(row) for row in report.rows().collect()] == [
        (1, "TRANSFER", 4, 0, 0.01, 0.0)
    ]


def test_feature_store_refresh_is_crash_safe_and_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch
):
    store = FeatureStore(spark, str(tmp_path))
    latest_df = get_latest_deliveries(inputs.load_feed(spark, awkward_dir))
    store.save(build_features(inputs.transactions(spark, awkward_dir)))

    def crash(*_):
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(files, "move", crash)
        store.refresh(latest_df)
    assert_matches_sql(store.load(), FEATURE_TABLE_SQL, awkward_dir)
    store.refresh(latest_df)
    mtimes_before = get_file_mtimes(tmp_path)
    store.refresh(latest_df)
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert_matches_sql(
        spark.read.parquet(store.path), updates_sql.CURRENT_FEATURES_SQL, awkward_dir
    )


def test_refresh_recomputes_only_rows_affected_by_correction(spark, tmp_path):
    senders = {1: "A", 2: "A", 3: "A", 4: "B", 5: "C"}
    rows = {
        n: make_transaction(n, step=n, nameorig=sender, namedest=f"M{n}")
        for n, sender in senders.items()
    }
    store = FeatureStore(spark, str(tmp_path))
    materialized_dfs = []
    store.save(build_features(ledger(spark, rows.values())))
    rows[2]["nameorig"] = "B"
    latest_df = ledger(spark, [rows[2], rows[5]])
    recomputed_df = recompute_affected_features(
        store.load(),
        latest_df,
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    assert_same_rows(recomputed_df.select("row_id"), [(2,), (3,), (4,)])
    assert {row.nameorig for row in materialized_dfs[-1].collect()} == {"A", "B"}
    store.refresh(latest_df)
    assert_same_rows(store.load(), build_features(ledger(spark, rows.values())))


def test_skew_join_balances_hot_key_when_stats_are_too_large_to_broadcast(
    spark, tiny_broadcasts, many_partitions
):
    df = spark.range(300_000).selectExpr(
        "id AS row_id", "elt(int(id % 3) + 1, 'busy', NULL, string(id)) AS account"
    )
    stats_df = (
        df.filter("account IS NOT NULL AND row_id < 3000")
        .groupBy("account")
        .agg(F.max("row_id").alias("fact"))
    )
    joined_df = skew_join_account_stats(df, stats_df, "account", typical=df).withColumn(
        "task", spark_partition_id()
    )
    expected_expr = "CASE WHEN account = 'busy' THEN 2997 WHEN account IS NOT NULL AND row_id < 3000 THEN row_id END"
    partition_counts = (
        joined_df.groupBy("task")
        .agg(count("*"), count_if(expr(f"fact <=> {expected_expr}")))
        .collect()
    )
    assert (
        sum(num_correct for *_, num_correct in partition_counts)
        == sum(size for _, size, _ in partition_counts)
        == 300_000
    )
    assert max(size for _, size, _ in partition_counts) < 60_000


def test_incremental_report_matches_full_rebuild_for_extreme_amounts(spark, tmp_path):
    report = IncrementalTypeReport(spark, str(tmp_path))
    rows = [
        make_transaction(1, amount=2e18),
        make_transaction(2, amount=1e200),
        make_transaction(3, step=2, amount=4e-9),
    ]
    report.start(ledger(spark, rows))
    report.merge(
        ledger(spark, [make_transaction(2, amount=5.0)]).selectExpr(
            "*", "1L AS delivery_id", "1 AS batch_no"
        )
    )
    assert sorted(report.rows().select("hour", "total_amount").collect()) == [
        (1, 2e18),
        (2, 4e-9),
    ]


def test_ledger_read_does_not_shuffle_initial_snapshot(spark, awkward_dir):
    plan = (
        updates.ledger_upsert(spark, awkward_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "FullOuter" not in plan and "SortMergeJoin" not in plan


def test_large_batch_refresh_does_not_shuffle_stored_features(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(corrections, "MAX_FEW_DELIVERIES", 2)
    store = FeatureStore(spark, str(tmp_path))
    latest_df = get_latest_deliveries(inputs.load_feed(spark, awkward_dir))
    store.save(build_features(inputs.transactions(spark, awkward_dir)))
    refreshed_df = corrections.refresh_feature_table(
        store.load(), latest_df, materialize
    )
    assert (
        refreshed_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hashpartitioning")
        == 2
    )
    store.refresh(latest_df)
    assert_matches_sql(store.load(), updates_sql.CURRENT_FEATURES_SQL, awkward_dir)
    mtimes_before = get_file_mtimes(tmp_path)
    store.refresh(latest_df)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_small_and_large_batch_refresh_agree_on_duplicate_and_null_ids(
    spark, monkeypatch
):
    rows = [
        make_transaction(n, step=n, nameorig=f"C{n}", namedest=f"M{n}")
        for n in (1, 1, 2, 2, 3, 4)
    ]
    rows[-1]["row_id"] = None
    stored_df = materialize(build_features(ledger(spark, rows)))
    latest_df = ledger(
        spark,
        [
            rows[0] | {"amount": 7.0},
            rows[2],
            make_transaction(9, step=9, nameorig="C3", namedest=None),
        ],
    )
    small_batch_result = corrections.refresh_feature_table(
        stored_df, latest_df, materialize
    )
    monkeypatch.setattr(corrections, "MAX_FEW_DELIVERIES", 2)
    assert_same_rows(
        corrections.refresh_feature_table(stored_df, latest_df, materialize),
        small_batch_result,
    )
