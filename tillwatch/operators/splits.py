"""Chronological splits, so that a model is always evaluated on data later than its training data."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, lit, row_number, when

from tillwatch.functions.arithmetic import safe_ratio
from tillwatch.operators.sampling import UndersamplingConfig, compute_balanced_weights
from tillwatch.sources.scratch import create_local_dataframe

TRAIN_FRACTION = 0.7
VALIDATION_FRACTION = 0.15


@dataclass(frozen=True)
class SplitStats:
    """Counts and step range of one split. ``other_count`` counts rows labeled 0; unlabeled rows are in neither class."""

    row_count: int = 0
    fraud_count: int = 0
    other_count: int = 0
    min_step: int | None = None
    max_step: int | None = None

    @property
    def class_counts(self) -> dict[int, int]:
        return {0: self.other_count, 1: self.fraud_count}


@dataclass(frozen=True)
class TimeSplit:
    """Consecutive train, validation and test periods. Filters on ``step`` are plain comparisons to allow pushdown."""

    train: SplitStats = SplitStats()
    validation: SplitStats = SplitStats()
    test: SplitStats = SplitStats()

    @classmethod
    def of(
        cls,
        df: DataFrame,
        train_fraction: float = TRAIN_FRACTION,
        validation_fraction: float = VALIDATION_FRACTION,
    ) -> TimeSplit:
        """Split by distinct steps, not rows, so no hour spans two periods. A cutoff belongs to the earlier period."""
        if (
            train_fraction <= 0
            or validation_fraction < 0
            or train_fraction + validation_fraction > 1
        ):
            raise ValueError(
                "the train share must be positive, and with the validation share at most 1"
            )
        step_counts_df = df.groupBy("step").agg(
            count("*").alias("row_count"),
            count_if(col("isfraud") == 1).alias("fraud_count"),
            count_if(col("isfraud") == 0).alias("other_count"),
        )
        # An unpartitioned window is safe here: only one row per hour remains, regardless of data volume.
        step_window = Window.orderBy("step")
        step_index = row_number().over(step_window) - 1
        num_steps = count("*").over(
            step_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )
        split_name = (
            when(step_index <= floor(num_steps * float(train_fraction)), "train")
            .when(
                step_index
                <= floor(num_steps * float(train_fraction + validation_fraction)),
                "validation",
            )
            .otherwise("test")
        )
        stats_df = (
            step_counts_df.withColumn("part", split_name)
            .groupBy("part")
            .agg(
                F.sum("row_count"),
                F.sum("fraud_count"),
                F.sum("other_count"),
                F.min("step"),
                F.max("step"),
            )
        )
        return cls(**{name: SplitStats(*stats) for name, *stats in stats_df.collect()})

    @property
    def train_cut(self) -> int | None:
        return self.train.max_step

    @property
    def validation_cut(self) -> int | None:
        return self.validation.max_step if self.validation.row_count else self.train_cut

    @property
    def fit(self) -> SplitStats:
        """Combined train and validation stats: the training set for models that need no threshold tuning."""
        return SplitStats(
            self.train.row_count + self.validation.row_count,
            self.train.fraud_count + self.validation.fraud_count,
            self.train.other_count + self.validation.other_count,
            self.train.min_step,
            self.validation_cut,
        )

    def sample(self, sampling: UndersamplingConfig) -> SplitStats:
        """Return stats for the undersampled training set. Its step range depends on the sampled rows and is left unset."""
        fraud_count = self.train.fraud_count
        non_fraud_count = sampling.quota(fraud_count, self.train.other_count)
        return SplitStats(fraud_count + non_fraud_count, fraud_count, non_fraud_count)

    @property
    def in_train(self) -> Column:
        return col("step") <= self.train_cut

    @property
    def in_fit(self) -> Column:
        return col("step") <= self.validation_cut

    @property
    def in_validation(self) -> Column:
        return self.in_fit & ~self.in_train

    @property
    def in_test(self) -> Column:
        return ~self.in_fit

    @property
    def period(self) -> Column:
        """Each row's split name: ``train``, ``validation`` or ``test``."""
        return (
            when(self.in_train, "train")
            .when(self.in_fit, "validation")
            .otherwise("test")
        )

    @property
    def fit_or_test(self) -> Column:
        return when(self.in_fit, "fit").otherwise("test")


def with_split(df: DataFrame, split: TimeSplit) -> DataFrame:
    """Add each row's split name and the train and validation cutoffs."""
    return df.withColumns(
        {
            "split": split.period,
            "train_cut": lit(split.train_cut).cast("int"),
            "validation_cut": lit(split.validation_cut).cast("int"),
        }
    )


def mark_training_sample(
    df: DataFrame,
    split: TimeSplit,
    sampling: UndersamplingConfig = UndersamplingConfig(),
) -> DataFrame:
    """Return the training rows with their ``class_quota`` and an ``in_sample`` flag."""
    train_df = df.filter(split.in_train)
    sample_stats = split.sample(sampling)
    class_quota = when(col("isfraud") == 1, sample_stats.fraud_count).otherwise(
        sample_stats.other_count
    )
    return train_df.withColumns(
        {
            "class_quota": class_quota.cast("bigint"),
            "in_sample": sampling.membership(
                train_df, split.train.fraud_count, split.train.other_count
            ),
        }
    )


def summarize_splits(
    spark: SparkSession,
    split: TimeSplit,
    sampling: UndersamplingConfig = UndersamplingConfig(),
) -> DataFrame:
    """Return the size, fraud rate and time range of the five datasets that the backtests train or evaluate on."""
    stats_by_split = {
        "train_full": split.train,
        "train_sample": split.sample(sampling),
        "validation": split.validation,
        "fit": split.fit,
        "test": split.test,
    }
    records = [
        {"split": name, **asdict(stats)} for name, stats in stats_by_split.items()
    ]
    schema = (
        "split string, row_count bigint, fraud_count bigint, min_step int, max_step int"
    )
    stats_df = create_local_dataframe(spark, records, schema).coalesce(1)
    fraud_rate = safe_ratio("fraud_count", "row_count").alias("fraud_rate")
    return stats_df.select(
        "split", "row_count", "fraud_count", fraud_rate, "min_step", "max_step"
    )


def compute_class_weights(
    spark: SparkSession,
    split: TimeSplit,
    sampling: UndersamplingConfig = UndersamplingConfig(),
) -> DataFrame:
    """Compute balanced class weights for the full and the undersampled training set."""
    records = [
        {
            "split": name,
            "isfraud": label,
            "class_count": stats.class_counts[label],
            "weight": weight,
        }
        for name, stats in (
            ("train_full", split.train),
            ("train_sample", split.sample(sampling)),
        )
        for label, weight in compute_balanced_weights(stats.class_counts).items()
    ]
    return create_local_dataframe(
        spark, records, "split string, isfraud int, class_count bigint, weight double"
    )
