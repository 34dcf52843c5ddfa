import csv
from decimal import ROUND_HALF_EVEN, Decimal

import pytest

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    ledger,
    make_messy_transactions,
    make_transaction,
)
from tillwatch.operators import periods, summaries
from tillwatch.plans.audit import run_audit
from tillwatch.plans.monitoring import run_monitoring, with_saved_period_risk
from tillwatch.queries import monitoring_sql
from tillwatch.queries.monitoring import formatted_summaries
from tillwatch.queries.quality_sql import unpivot_metrics_sql


def read_report_column(report_dir, report_name, column):
    """Return a column of a saved report as floats, in part-file and row order."""
    part_files = sorted((report_dir / report_name).glob("*.csv"))
    return [
        float(row[column])
        for path in part_files
        for row in csv.DictReader(path.read_text().splitlines())
    ]


def create_ledger_with_final_fraud(spark, steps):
    return ledger(
        spark,
        (
            make_transaction(step, step=step, isfraud=int(step == steps[-1]))
            for step in steps
        ),
    )


def test_hourly_spike_sets_rate_and_count_flags_across_gaps(spark):
    (spike,) = periods.filter_spike_hours(
        periods.hourly_monitoring(
            create_ledger_with_final_fraud(spark, range(1, 200, 5))
        )
    ).collect()
    assert spike.fraud_rate_zscore_like == pytest.approx(23 / 24**0.5)
    assert spike.fraud_rate_spike_flag and spike.fraud_count_spike_flag


def test_daily_spike_is_not_flagged_when_baseline_includes_current_day(spark):
    last_day = periods.build_daily_monitoring(
        create_ledger_with_final_fraud(spark, range(1, 24 * 7, 24))
    ).collect()[-1]
    assert last_day.fraud_rate_zscore_like == pytest.approx(6 / 7**0.5)
    assert not last_day.fraud_rate_spike_flag


def test_constant_fraud_rate_has_zero_std_and_zscore(spark):
    df = ledger(
        spark,
        (
            make_transaction(n, step=1 + n // 3, isfraud=int(n % 3 == 0))
            for n in range(90)
        ),
    )
    result_df = periods.hourly_monitoring(df).select(
        "fraud_rate_roll_std_24", "fraud_rate_zscore_like"
    )
    assert set(map(tuple, result_df.collect())) == {(0.0, 0.0)}


def test_histogram_widens_range_for_label_with_single_amount(spark):
    histogram_df = summaries.build_log_amount_histogram(
        ledger(
            spark, [make_transaction(1, amount=0.0), make_transaction(2, amount=-1.0)]
        ),
        2,
    )
    assert_same_rows(
        histogram_df, [("Non-Fraud", 1, -0.5, 0.0, 0), ("Non-Fraud", 2, 0.0, 0.5, 1)]
    )


def test_formatted_summaries_match_decimal_rounding(spark, awkward_dir):
    def format_value(row):
        if row.value is None:
            return None
        if row.metric == "fraud_rate" or row.metric.startswith("share_of_"):
            precision = Decimal("0.0001" if row.report == "overall_summary" else "0.01")
            return f"{Decimal(f'{row.value * 100:.8f}').quantize(precision, ROUND_HALF_EVEN)}%"
        if row.metric.endswith("_amount"):
            return f"${Decimal(f'{row.value:.8f}').quantize(Decimal('0.01'), ROUND_HALF_EVEN):,}"
        return f"{row.value:,.0f}"

    formatted_df = formatted_summaries(spark, awkward_dir)
    expected_sql = f"""
    SELECT 'overall_summary' AS report, 'all' AS subject, * FROM ({monitoring_sql.OVERALL_SUMMARY_SQL})
    UNION ALL SELECT 'type_summary', * FROM ({unpivot_metrics_sql(monitoring_sql.TYPE_SUMMARY_SQL, "type")})
    """
    assert_matches_sql(formatted_df.drop("display_value"), expected_sql, awkward_dir)
    rows = formatted_df.collect()
    assert [row.display_value for row in rows] == [format_value(row) for row in rows]


def test_reports_from_shared_rollup_match_sql_and_are_sorted(
    spark, tmp_path, many_partitions
):
    df = ledger(spark, make_messy_transactions(400))
    reports = run_monitoring(df, str(tmp_path))
    sql_by_report = {
        "overall_summary": monitoring_sql.OVERALL_SUMMARY_SQL,
        "type_summary": monitoring_sql.TYPE_SUMMARY_SQL,
        "amount_by_fraud": monitoring_sql.AMOUNT_BY_FRAUD_SQL,
        "flag_vs_actual_counts": monitoring_sql.FLAG_VS_ACTUAL_SQL,
        "flagged_fraud_evaluation": monitoring_sql.RULE_FLAG_EVALUATION_SQL,
        "origin_account_summary": monitoring_sql.SENDER_SUMMARY_SQL,
        "hourly_monitoring": monitoring_sql.HOURLY_MONITORING_SQL,
        "daily_type_monitoring": monitoring_sql.DAILY_BY_TYPE_SQL,
    }
    for name, sql in sql_by_report.items():
        assert_matches_sql(reports[name], sql, transactions=df)
    rates = read_report_column(tmp_path, "type_summary", "fraud_rate")
    hours = read_report_column(tmp_path, "hourly_type_monitoring", "hour")
    assert rates == sorted(rates, reverse=True)
    assert hours == sorted(hours)


def test_audit_rerun_overwrites_reports_and_sorts_counts_descending(spark, tmp_path):
    run_audit(ledger(spark, [make_transaction(1)]), str(tmp_path))
    run_audit(
        ledger(spark, make_messy_transactions(300)), str(tmp_path), chunk_rows=100
    )
    assert read_report_column(tmp_path, "audit_summary", "value")[:2] == [300, 3]
    for report_name, column in (
        ("missing_values", "missing_count"),
        ("flag_summary", "flag_count"),
    ):
        counts = read_report_column(tmp_path, report_name, column)
        assert len(counts) == 11 and counts == sorted(counts, reverse=True)


def test_period_risk_defaults_to_zero_for_missing_report_or_period(
    spark, tmp_path, caplog
):
    run_monitoring(
        ledger(spark, [make_transaction(1, step=30, isfraud=1)]),
        str(tmp_path),
        "hourly_monitoring",
    )
    result_df = with_saved_period_risk(
        ledger(spark, [make_transaction(1, step=30), make_transaction(2, step=6)]),
        str(tmp_path),
    )
    assert_same_rows(
        result_df.select("row_id", "hour_risk_rate", "day_risk_rate"),
        [(1, 1.0, 0.0), (2, 0.0, 0.0)],
    )
    assert "daily_monitoring is absent" in caplog.text
