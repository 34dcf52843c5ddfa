from types import SimpleNamespace

import pytest

from tests.support import assert_matches_sql
from tillwatch.__main__ import main
from tillwatch.operators.sampling import UndersamplingConfig
from tillwatch.plans import phases
from tillwatch.plans.business import build_business_summary
from tillwatch.plans.phases import Workflow
from tillwatch.queries import inputs, loading_sql, monitoring_sql
from tillwatch.sources.reports import read_report, write_report


def fail(*_):
    raise RuntimeError("this phase must not run")


def test_resume_skips_completed_phases(
    spark, awkward_dir, tmp_path, monkeypatch, caplog
):
    source = inputs.unpack_export_archive(spark, awkward_dir)
    output_dir = str(tmp_path)
    with pytest.raises(FileNotFoundError, match="audit_summary"):
        build_business_summary(spark, output_dir)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(phases, "run_anomaly_backtest", fail)
        Workflow(spark, source, output_dir).run()
    assert {
        row.section for row in build_business_summary(spark, output_dir).collect()
    } == {"audit", "type", "rule_flag"}
    assert "model_metrics is absent" in caplog.text

    for completed_step in (
        "read_transactions",
        "run_audit",
        "run_monitoring",
        "run_feature_build",
    ):
        monkeypatch.setattr(phases, completed_step, fail)
    artifacts_df = Workflow(spark, source, output_dir).run(resume=True)
    assert (
        build_business_summary(spark, output_dir).select("section").distinct().count()
        == 5
    )

    row_counts = {row.artifact: row.row_count for row in artifacts_df.collect()}
    fit_split, test_split = (
        read_report(spark, f"{output_dir}/anomaly", "anomaly_split_summary")
        .orderBy("split")
        .collect()
    )
    assert len(row_counts) == 29
    assert row_counts["model_features"] == fit_split.row_count + test_split.row_count
    assert (row_counts["anomaly_top_alerts"], row_counts["model_test_scored_rows"]) == (
        test_split.row_count,
        2 * test_split.row_count,
    )
    expected_counts = {
        "audit_summary": 5,
        "feature_inventory": 22,
        "anomaly_decile_summary": 10,
        "model_split_summary": 4,
        "model_metrics": 2,
    }
    assert expected_counts.items() <= row_counts.items()
    expected_monitoring_sql = f"""
    WITH transactions AS ({loading_sql.ACCEPTED_ROWS_SQL})
    SELECT 'monitoring' AS phase, report AS artifact, row_count FROM ({monitoring_sql.CONTROL_TOTALS_SQL})
    """
    assert_matches_sql(
        artifacts_df.filter("phase = 'monitoring'"),
        expected_monitoring_sql,
        awkward_dir,
    )


def test_row_limit_applies_to_all_phases_except_audit(spark, awkward_dir, tmp_path):
    workflow = Workflow(
        spark, f"{awkward_dir}/transactions.parquet", str(tmp_path), row_limit=100
    )
    workflow.run("audit")
    workflow.run("anomaly")
    assert read_report(spark, f"{tmp_path}/audit", "audit_summary").first().value == 633
    splits_df = read_report(spark, f"{tmp_path}/anomaly", "anomaly_split_summary")
    assert sum(row.row_count for row in splits_df.collect()) == 100
    assert sorted(path.name for path in tmp_path.iterdir()) == ["anomaly", "audit"]


def test_rejects_unknown_phase(spark, tmp_path):
    with pytest.raises(ValueError, match="unknown phase 'eda'"):
        Workflow(spark, "anywhere", str(tmp_path)).run("eda")


def test_cli_resume_reruns_phase_when_row_limit_changes(
    spark, awkward_dir, tmp_path, capsys
):
    argv = [
        "run",
        f"{awkward_dir}/transactions.parquet",
        str(tmp_path),
        "--phase",
        "features",
        "--resume",
    ]
    main([*argv, "--row-limit", "57"])
    assert "|57 " in capsys.readouterr().out
    main(argv)
    assert "|633 " in capsys.readouterr().out


def test_full_run_does_not_reuse_features_from_row_limited_run(
    spark, awkward_dir, tmp_path
):
    source = f"{awkward_dir}/transactions.parquet"
    Workflow(spark, source, str(tmp_path), row_limit=100).run("features")
    Workflow(spark, source, str(tmp_path)).run("anomaly")
    splits_df = read_report(spark, f"{tmp_path}/anomaly", "anomaly_split_summary")
    assert sum(row.row_count for row in splits_df.collect()) == 633


def test_resume_reruns_modeling_when_sampling_config_changes(
    spark, awkward_dir, tmp_path, monkeypatch
):
    recorded_limits = []

    def fake_backtest(features, output_dir, sampling):
        recorded_limits.append(sampling.max_rows)
        return SimpleNamespace(
            reports={
                "model_metrics": write_report(
                    spark.range(1), output_dir, "model_metrics"
                )
            }
        )

    monkeypatch.setattr(phases, "run_model_backtest", fake_backtest)
    for limit in (500, 500, 900):
        source, sampling = f"{awkward_dir}/transactions.parquet", UndersamplingConfig(
            limit
        )
        Workflow(spark, source, str(tmp_path), sampling=sampling).run(
            "modeling", resume=True
        )
    assert recorded_limits == [500, 900]
