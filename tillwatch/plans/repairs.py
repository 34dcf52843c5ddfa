"""Jobs that repair non-finite and missing values for modeling, save the result and report the changes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillwatch.models.preparation import MedianImputer
from tillwatch.operators.cleaning import nullify_non_finite
from tillwatch.operators.features import resolve_model_inputs
from tillwatch.operators.profiling import count_non_finite_values
from tillwatch.operators.splits import TimeSplit
from tillwatch.sources.files import save_table


@dataclass(frozen=True)
class RepairResult:
    """The repaired rows as saved, and a report with one row per feature."""

    rows: DataFrame
    report: DataFrame


def remove_infinities(
    df: DataFrame, feature_cols: Sequence[str], output_dir: str
) -> RepairResult:
    """Replace infinite and NaN feature values with null and save the result as ``finite_rows``."""
    saved_df = save_table(
        nullify_non_finite(df, feature_cols), f"{output_dir}/finite_rows", "overwrite"
    )
    return RepairResult(saved_df, count_non_finite_values(df, feature_cols))


def impute_medians(
    features_df: DataFrame, output_dir: str, input_cols: Sequence[str] | None = None
) -> RepairResult:
    """Impute missing model inputs with medians from before the test period and save the result as ``filled_rows``."""
    split = TimeSplit.of(features_df)
    imputer = MedianImputer.fit(
        features_df.filter(split.in_fit), resolve_model_inputs(features_df, input_cols)
    )
    saved_df = save_table(
        imputer.transform(features_df), f"{output_dir}/filled_rows", "overwrite"
    )
    return RepairResult(saved_df, imputer.report(features_df, split.in_fit))
