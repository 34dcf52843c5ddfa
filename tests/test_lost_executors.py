"""Tests that results stay correct when a simulated executor loss drops shuffle output and cached blocks mid-job."""

import threading

import pytest

from tests.support import assert_matches_sql, assert_same_rows
from tillwatch.queries import (
    learning,
    loading,
    loading_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
)
from tillwatch.sources.scratch import checkpoint

NUM_EXECUTOR_LOSSES = 6


def run_with_executor_losses(spark, query, data_dir):
    """Materialize a query while repeatedly dropping shuffle output and cached blocks during active stages."""
    sc = spark.sparkContext
    query_done = threading.Event()
    loss_stage_ids = []
    spark_env = sc._jsc.sc().env()

    def simulate_executor_losses():
        while len(loss_stage_ids) < NUM_EXECUTOR_LOSSES and not query_done.wait(0.005):
            active_stage_ids = sc.statusTracker().getActiveStageIds()
            if (
                active_stage_ids
                and max(active_stage_ids) > max(loss_stage_ids, default=-1) + 2
            ):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                for rdd_id in sc._jsc.getPersistentRDDs():
                    spark_env.blockManager().master().removeRdd(rdd_id, False)
                loss_stage_ids.append(max(active_stage_ids))

    thread = threading.Thread(target=simulate_executor_losses)
    thread.start()
    try:
        result_df = checkpoint(query(spark, data_dir))
    finally:
        query_done.set()
        thread.join()
    assert loss_stage_ids
    return result_df


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (loading.event_order, loading_sql.EVENT_ORDER_SQL),
        (loading.csv_ingest_job, loading_sql.ACCEPTED_ROWS_SQL),
        (scoring.precision_recall_points, scoring_sql.PRECISION_RECALL_POINTS_SQL),
        (streams.stream_sender_profiles, streams_sql.SENDER_PROFILES_SQL),
    ],
    ids=["positions", "line numbers", "running totals", "stream state"],
)
def test_row_numbering_and_state_survive_executor_loss(
    spark, data_dir, many_partitions, query, sql
):
    assert_matches_sql(run_with_executor_losses(spark, query, data_dir), sql, data_dir)


def test_training_sample_is_deterministic_under_executor_loss(spark, data_dir):
    expected_df = learning.training_sample(spark, data_dir)
    assert_same_rows(
        run_with_executor_losses(spark, learning.training_sample, data_dir), expected_df
    )
