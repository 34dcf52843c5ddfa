import os
import threading

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import count, lit

from tests.support import assert_matches_sql, assert_same_rows, roc_auc
from tillwatch.queries import (
    inputs,
    learning,
    loading_sql,
    quality_sql,
    streams,
    streams_sql,
)
from tillwatch.schema import FIELDS
from tillwatch.schema import FIELDS
from tillwatch.sources.batches import BatchLog
from tillwatch.sources.tables import read_transactions
from tillwatch.streaming.accounts import ReceiverHistory
from tillwatch.streaming.detection import AlertQueue
from tillwatch.streaming.hours import FinalizedHourlyTotals
from tillwatch.streaming.intake import ExportIngest
from tillwatch.streaming.job import StreamJob
from tillwatch.streaming.replay import ReplaySource, replay


@pytest.fixture
def killed_job(monkeypatch):
    """Kill a job right after the first table write of its second micro-batch, then restart it.

    Yields a function that returns the job, so tests can inspect its other tables.
    """
    original_append = BatchLog.append
    original_start = StreamJob.start
    lock = threading.Lock()
    written_logs, killed_jobs = [], []

    def append_then_fail(log, batch, rows):
        if batch != 1 or killed_jobs:
            return original_append(log, batch, rows)
        with lock:
            if not written_logs:
                original_append(log, batch, rows)
                written_logs.append(log)
        raise RuntimeError("killed for the test")

    def start_with_retry(job, *sources):
        try:
            query = original_start(job, *sources)
            query.awaitTermination()
        except StreamingQueryException as error:
            assert "killed for the test" in str(error)
            killed_jobs.append(job)
            query = original_start(job, *sources)
        return query

    monkeypatch.setattr(BatchLog, "append", append_then_fail)
    monkeypatch.setattr(StreamJob, "start", start_with_retry)
    yield lambda: killed_jobs[0]
    assert len(killed_jobs) == 1


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (streams.stream_deduplicate, streams_sql.DISTINCT_TRANSACTIONS_SQL),
        (streams.stream_hourly_monitoring, streams_sql.HOURLY_ALARMS_SQL),
        (streams.stream_sender_profiles, streams_sql.SENDER_PROFILES_SQL),
        (streams.stream_receiver_history, streams_sql.RECEIVER_HISTORY_BY_ARRIVAL_SQL),
        (streams.stream_alert_queue, streams_sql.ALERT_QUEUE_SQL),
    ],
    ids=["copies", "hours", "senders", "receivers", "alerts"],
)
def test_restarted_job_processes_rows_exactly_once(
    spark, awkward_dir, killed_job, query, sql
):
    assert_matches_sql(query(spark, awkward_dir), sql, awkward_dir)


def test_restarted_ingest_writes_each_line_exactly_once(spark, awkward_dir, killed_job):
    assert_matches_sql(
        streams.stream_csv_ingest(spark, awkward_dir),
        streams_sql.LOAD_RECORDS_SQL,
        awkward_dir,
    )
    loaded_df = read_transactions(
        spark, killed_job().transactions.path, ("row_id", "file_name", *FIELDS)
    )
    assert_matches_sql(loaded_df, loading_sql.ACCEPTED_ROWS_SQL, awkward_dir)
    quarantine_counts_df = (
        killed_job()
        .quarantine.read()
        .groupBy("file_name", "reason")
        .agg(count("*").alias("line_count"))
    )
    assert_matches_sql(
        quarantine_counts_df, loading_sql.QUARANTINE_SUMMARY_SQL, awkward_dir
    )


def test_restarted_audit_emits_each_suspicious_row_exactly_once(
    spark, awkward_dir, killed_job
):
    assert_matches_sql(
        streams.stream_quality_audit(spark, awkward_dir),
        quality_sql.FLAG_COUNTS_SQL,
        awkward_dir,
    )
    assert_matches_sql(
        killed_job().review.read(), quality_sql.SUSPICIOUS_ROWS_SQL, awkward_dir
    )


def test_closed_hours_are_published_once_and_late_rows_are_stored_separately(
    spark, awkward_dir, killed_job
):
    hourly_df = streams.stream_closed_hours(spark, awkward_dir)
    assert_matches_sql(hourly_df, streams_sql.CLOSED_HOURS_SQL, awkward_dir)
    finalized_df = hourly_df.filter("is_closed AND delivery_count > 0").drop(
        "late_count", "is_closed"
    )
    assert_same_rows(killed_job().published.read(), finalized_df)
    late_counts_df = killed_job().late.read().groupBy("step").count()
    assert_same_rows(
        late_counts_df, hourly_df.filter("late_count > 0").select("hour", "late_count")
    )


def test_closed_hours_are_unchanged_when_feed_arrives_in_one_micro_batch(
    spark, data_dir, tmp_path
):
    single_batch_source = ReplaySource.numbered(
        inputs.load_feed(spark, data_dir), lit(0)
    )
    assert_matches_sql(
        replay(FinalizedHourlyTotals(spark, str(tmp_path)), single_batch_source),
        streams_sql.CLOSED_HOURS_SQL,
        data_dir,
    )


def test_bounded_alert_queue_evicts_lower_ranked_alerts(spark, awkward_dir, tmp_path):
    transaction_source = ReplaySource.ordered(
        inputs.transactions(spark, awkward_dir), "row_id", increments=2
    )
    score_source = ReplaySource.shuffled(inputs.outlier_scores(spark, awkward_dir))
    queue_df = replay(
        AlertQueue(spark, str(tmp_path), length=150), transaction_source, score_source
    )
    assert_matches_sql(
        queue_df,
        f"{streams_sql.ALERT_QUEUE_SQL} WHERE anomaly_rank <= 150",
        awkward_dir,
    )


def test_matched_rows_are_evicted_from_join_state(spark, awkward_dir, killed_job):
    streams.stream_alert_queue(spark, awkward_dir)
    unmatched_sql = """
    SELECT row_id FROM (SELECT row_id FROM transactions UNION ALL SELECT row_id FROM outlier_scores WHERE score NOTNULL)
    GROUP BY row_id HAVING count(*) = 1
    """
    assert_matches_sql(
        killed_job().waiting.rows().select("row_id"), unmatched_sql, awkward_dir
    )


def test_receiver_history_rejects_out_of_order_rows(spark, awkward_dir, tmp_path):
    with pytest.raises(
        StreamingQueryException, match="OutOfOrderError: increment 1 starts at"
    ):
        replay(
            ReceiverHistory(spark, str(tmp_path)),
            ReplaySource.shuffled(inputs.transactions(spark, awkward_dir)),
        )


def test_running_ingest_loads_plain_csv_files(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job = ExportIngest(spark, str(tmp_path / "job"), str(landing_dir))
    (landing_dir / "monday.csv").write_text(
        f"{','.join(FIELDS)}\n1,PAYMENT,2.5,C1,9,6.5,M1,0,0,1,0\n\ncut\n"
    )
    query = job.start(every="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(job.result(), [("monday.csv", 4, 1, 1, 1, 1, 2.5)])


def test_ingest_loads_file_with_old_modification_time(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job = ExportIngest(spark, str(tmp_path / "job"), str(landing_dir))
    (landing_dir / "new.csv").write_text(",".join(FIELDS))
    job.start().awaitTermination()
    (landing_dir / "old.csv").write_text(",".join(FIELDS))
    old_mtime = (landing_dir / "new.csv").stat().st_mtime - 365 * 86_400
    os.utime(landing_dir / "old.csv", (old_mtime, old_mtime))
    job.start().awaitTermination()
    assert_same_rows(job.result().select("file_name"), [("new.csv",), ("old.csv",)])


def test_streaming_scores_match_batch_scores_and_meet_auc_thresholds(
    spark, data_dir, killed_job
):
    stream_scores_df = streams.stream_risk_scoring(spark, data_dir)
    batch_scores_df = (
        learning.logistic_scores(spark, data_dir)
        .join(
            learning.anomaly_detection_job(spark, data_dir).select(
                "row_id", "anomaly_score"
            ),
            "row_id",
        )
        .join(inputs.features(spark, data_dir).drop("step", "isfraud"), "row_id")
    )
    assert_same_rows(
        stream_scores_df, batch_scores_df.select(*stream_scores_df.columns)
    )
    assert roc_auc(stream_scores_df.select("anomaly_score", "isfraud").collect()) >= 0.7
    assert (
        roc_auc(stream_scores_df.select("predicted_probability", "isfraud").collect())
        >= 0.85
    )
