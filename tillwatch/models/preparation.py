"""Feature imputation and standardization, using statistics from the training data only.

MLlib's own stages differ in ways that matter here: its imputer takes an approximate median without
interpolation and fails on an empty column, and its scaler divides by the sample standard deviation.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, count_if, expr, get, lit, when

from tillwatch.functions.arithmetic import finite_or_null
from tillwatch.operators.quantiles import MEDIAN, compute_exact_quantiles
from tillwatch.operators.reshape import lookup_column_name, unpivot_numeric_columns
from tillwatch.sources import files

_PREPROCESSOR_FILE = "preparation.json"


@dataclass(frozen=True)
class MedianImputer:
    """Replaces null, NaN and infinite values with each feature's exact median, or with 0 if it had no values."""

    fill_values: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> MedianImputer:
        """Compute the medians of ``df``, which should contain only the fit period."""
        medians = dict(
            compute_exact_quantiles(df, features, MEDIAN)
            .select("column_name", "median")
            .collect()
        )
        return cls({name: medians.get(name, 0.0) for name in features})

    def formula(self, name: str) -> str:
        """Return the imputed feature as a SQL expression of type double."""
        return f"IF(abs(double(`{name}`)) < double('inf'), double(`{name}`), {self.fill_values[name]!r}D)"

    def transform(self, df: DataFrame) -> DataFrame:
        """Impute the missing feature values in ``df``."""
        return df.withColumns(
            {name: expr(self.formula(name)) for name in self.fill_values}
        )

    def report(self, df: DataFrame, in_fit: Column) -> DataFrame:
        """Report each feature's fill value, with its imputed count and post-imputation mean in fit and test rows."""
        features = list(self.fill_values)
        fill_value = get(lit(list(self.fill_values.values())), "column_no")
        value = finite_or_null("value")
        period_filters = {"fit": col("in_fit"), "test": ~col("in_fit")}
        return (
            unpivot_numeric_columns(
                df.withColumn("in_fit", in_fit), features, ["in_fit"]
            )
            .groupBy("column_no")
            .agg(
                lookup_column_name(features).alias("feature"),
                fill_value.alias("fill_value"),
                *(
                    count_if(in_period & value.isNull()).alias(f"{period}_filled")
                    for period, in_period in period_filters.items()
                ),
                *(
                    avg(when(in_period, coalesce(value, fill_value))).alias(
                        f"{period}_mean_after"
                    )
                    for period, in_period in period_filters.items()
                ),
            )
            .drop("column_no")
        )


@dataclass(frozen=True)
class FeaturePreprocessor:
    """Median imputation, then centering and scaling by the population standard deviation (1 for a constant feature)."""

    imputer: MedianImputer
    means: dict[str, float]
    scales: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> FeaturePreprocessor:
        """Compute each feature's median, mean and scale.

        Imputation only adds copies of the median, so the imputed moments follow from the raw ones without another scan.
        """
        fill_values = dict.fromkeys(features, 0.0)
        means = dict.fromkeys(features, 0.0)
        scales = dict.fromkeys(features, 1.0)
        for stats in compute_exact_quantiles(
            df, features, MEDIAN, moments=True
        ).collect():
            name = stats.column_name
            row_count = stats.value_count + stats.missing_count
            missing_rate = stats.missing_count / row_count
            delta = stats.median - stats.mean
            fill_values[name] = stats.median
            means[name] = stats.mean + missing_rate * delta
            scales[name] = (
                math.sqrt(
                    stats.squares / row_count
                    + missing_rate * (1 - missing_rate) * delta * delta
                )
                or 1.0
            )
        return cls(MedianImputer(fill_values), means, scales)

    @property
    def features(self) -> list[str]:
        return list(self.imputer.fill_values)

    def only(self, features: Sequence[str]) -> FeaturePreprocessor:
        """Return a preprocessor for a subset of the features. Each is processed independently, so no refit is needed."""
        fill_values, means, scales = (
            {name: values[name] for name in features}
            for values in (self.imputer.fill_values, self.means, self.scales)
        )
        return FeaturePreprocessor(MedianImputer(fill_values), means, scales)

    def filled(self) -> list[Column]:
        """Return an imputed column for each feature."""
        return [expr(self.imputer.formula(name)) for name in self.features]

    def standardized(self) -> list[Column]:
        """Return an imputed and standardized column for each feature, aliased as ``z_<feature>``."""
        return [
            expr(
                f"({self.imputer.formula(name)} - double('{self.means[name]!r}')) / double('{self.scales[name]!r}')"
                f" AS `z_{name}`"
            )
            for name in self.features
        ]

    def save(self, spark: SparkSession, folder: str) -> None:
        files.write_text(
            spark, f"{folder}/{_PREPROCESSOR_FILE}", json.dumps(asdict(self), indent=2)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> FeaturePreprocessor:
        state = json.loads(files.read_bytes(spark, f"{folder}/{_PREPROCESSOR_FILE}"))
        return cls(MedianImputer(**state["imputer"]), state["means"], state["scales"])
