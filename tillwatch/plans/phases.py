"""Orchestration of the end-to-end workflow, from raw input to the saved reports and feature table."""

from __future__ import annotations

import json
import logging
from dataclasses import asdict
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tillwatch.operators.reshape import union_all
from tillwatch.operators.sampling import UndersamplingConfig
from tillwatch.plans.anomaly import run_anomaly_backtest
from tillwatch.plans.audit import run_audit
from tillwatch.plans.features import FEATURE_TABLE, FeatureStore, run_feature_build
from tillwatch.plans.modeling import run_model_backtest
from tillwatch.plans.monitoring import run_monitoring
from tillwatch.sources import files
from tillwatch.sources.reports import read_report
from tillwatch.sources.tables import read_transactions

log = logging.getLogger(__name__)

PHASES = ("audit", "monitoring", "features", "anomaly", "modeling")
ALL_PHASES = "all"


class Workflow:
    """Run phases on ``source`` (a Parquet table or CSV exports), writing each to its own directory under ``output``.

    ``row_limit`` restricts every phase except the audit to the first rows, for development runs. Stored features
    are reused only by runs with the same source and limit.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output: str,
        row_limit: int | None = None,
        sampling: UndersamplingConfig = UndersamplingConfig(),
    ):
        self.spark = spark
        self.source = source
        self.output = output
        self.row_limit = row_limit
        self.sampling = sampling
        self._store = FeatureStore(spark, f"{output}/features")

    def run(self, phase: str = ALL_PHASES, resume: bool = False) -> DataFrame:
        """Run one or all phases, overwriting their artifacts, and return ``(phase, artifact, row_count)``.

        With ``resume``, skip phases that the last run completed with the same input and settings.
        """
        if phase not in (*PHASES, ALL_PHASES):
            raise ValueError(
                f"unknown phase {phase!r}; choose one of {', '.join((*PHASES, ALL_PHASES))}"
            )
        requested_phases = PHASES if phase == ALL_PHASES else (phase,)
        pending_phases = [
            name for name in requested_phases if not (resume and self._artifacts(name))
        ]
        # Reset the completion markers first, so stale output is not treated as complete after an interrupted run.
        for name in pending_phases:
            self._record(name, [])
        for name in pending_phases:
            log.info("running the %s phase", name)
            self._record(name, list(self._run_phase(name)))
        return union_all(
            self._row_count(name, artifact)
            for name in requested_phases
            for artifact in self._artifacts(name)
        )

    def _run_phase(self, phase: str) -> dict[str, DataFrame]:
        phase_dir = f"{self.output}/{phase}"
        match phase:
            case "audit":
                return run_audit(self._all_transactions, phase_dir)
            case "monitoring":
                return run_monitoring(self._transactions, phase_dir)
            case "features":
                return run_feature_build(
                    self._transactions, phase_dir, origin=self._settings("features")
                )
            case "anomaly":
                return run_anomaly_backtest(self._features(), phase_dir).reports
            case _:
                return run_model_backtest(
                    self._features(), phase_dir, sampling=self.sampling
                ).reports

    @cached_property
    def _all_transactions(self) -> DataFrame:
        return read_transactions(self.spark, self.source)

    @cached_property
    def _transactions(self) -> DataFrame:
        if self.row_limit is None:
            return self._all_transactions
        return read_transactions(self.spark, self.source, row_limit=self.row_limit)

    def _features(self) -> DataFrame:
        return self._store.load_or_build(
            lambda: self._transactions, origin=self._settings("features")
        )

    def _settings(self, phase: str) -> dict:
        """Return the source and settings that a phase's artifacts depend on."""
        settings = {
            "source": self.source,
            "row_limit": None if phase == "audit" else self.row_limit,
        }
        return settings | (
            {"sampling": asdict(self.sampling)} if phase == "modeling" else {}
        )

    def _record(self, phase: str, artifacts: list[str]) -> None:
        manifest = {**self._settings(phase), "artifacts": artifacts}
        files.write_text(
            self.spark, self._record_path(phase), json.dumps(manifest, indent=2)
        )

    def _artifacts(self, phase: str) -> list[str]:
        """Return a phase's artifact names, or an empty list if it has not completed with this input and settings."""
        if not files.exists(self.spark, self._record_path(phase)):
            return []
        try:
            manifest = json.loads(
                files.read_bytes(self.spark, self._record_path(phase))
            )
        except json.JSONDecodeError:
            return []
        artifacts = manifest.pop("artifacts")
        return artifacts if manifest == self._settings(phase) else []

    def _record_path(self, phase: str) -> str:
        return f"{self.output}/{phase}/_finished.json"

    def _row_count(self, phase: str, artifact: str) -> DataFrame:
        phase_dir = f"{self.output}/{phase}"
        artifact_df = (
            self._store.load()
            if artifact == FEATURE_TABLE
            else read_report(self.spark, phase_dir, artifact)
        )
        key_cols = lit(phase).alias("phase"), lit(artifact).alias("artifact")
        return artifact_df.agg(*key_cols, count("*").alias("row_count"))
