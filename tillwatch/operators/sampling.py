"""Undersampling and class weights to handle the class imbalance between fraud and non-fraud."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    get,
    lit,
    sort_array,
    when,
    xxhash64,
)

MAX_SAMPLE_ROWS_CONF = "spark.tillwatch.maxSampleRows"

_HASH_MIN, _HASH_MAX = -(2**63), 2**63 - 1
_MARGIN_STDDEVS = 8


@dataclass(frozen=True)
class UndersamplingConfig:
    """Keep all fraud rows, plus up to ``ratio`` non-fraud rows for each while the sample stays within ``max_rows``."""

    max_rows: int = 300_000
    ratio: int = 20
    seed: int = 42

    @classmethod
    def of_session(cls, spark: SparkSession) -> UndersamplingConfig:
        """Return the default config, reading ``max_rows`` from :data:`MAX_SAMPLE_ROWS_CONF` if the session sets it."""
        return cls(int(spark.conf.get(MAX_SAMPLE_ROWS_CONF, str(cls.max_rows))))

    def quota(self, fraud_count: int, non_fraud_count: int) -> int:
        """Return the number of non-fraud rows to sample."""
        remaining_capacity = max(self.max_rows - fraud_count, 0)
        return min(non_fraud_count, self.ratio * fraud_count, remaining_capacity)

    def membership(
        self, df: DataFrame, fraud_count: int, non_fraud_count: int
    ) -> Column:
        """Return a predicate that matches exactly the sampled rows, given both class counts in ``df``.

        Each row's sample key is a seeded hash of its id, and the rows with the lowest keys are selected. The
        sample is therefore uniform, exact in size, and deterministic regardless of partitioning or task retries.
        """
        quota = self.quota(fraud_count, non_fraud_count)
        is_fraud = col("isfraud") == 1
        is_non_fraud = col("isfraud") == 0
        if quota == 0:
            return is_fraud
        if quota == non_fraud_count:
            return is_fraud | is_non_fraud
        # XXH64 is a bijection on 64-bit integers, so distinct ids never collide.
        sample_key = xxhash64(lit(self.seed), col("row_id").cast("bigint"))
        max_sample_key = _nth_smallest_sample_key(
            df.filter(is_non_fraud).select(sample_key.alias("lot")),
            quota,
            non_fraud_count,
        )
        return is_fraud | (is_non_fraud & (sample_key <= max_sample_key))


def _nth_smallest_sample_key(
    sample_keys_df: DataFrame, rank: int, row_count: int
) -> int:
    """Find the key at ``rank``. Keys are uniform, so only O(sqrt(rank)) keys near its expected value are sorted."""
    sample_key = col("lot")
    margin = _MARGIN_STDDEVS * (math.isqrt(rank) + 1)
    while True:
        low = _HASH_MIN + (_HASH_MAX - _HASH_MIN) * max(rank - margin, 0) // row_count
        high = (
            _HASH_MIN
            + (_HASH_MAX - _HASH_MIN) * min(rank + margin, row_count) // row_count
        )
        candidate_keys = sort_array(
            collect_list(when(sample_key.between(low, high), sample_key))
        )
        nth_key = sample_keys_df.agg(
            get(candidate_keys, (rank - 1 - count_if(sample_key < low)).try_cast("int"))
        ).first()[0]
        if nth_key is not None:
            return nth_key
        if margin >= row_count:
            raise ValueError(
                f"expected {row_count} rows to draw from, but there are fewer than {rank}"
            )
        margin *= 4


def compute_balanced_weights(class_counts: Mapping[int, int]) -> dict[int, float]:
    """Return class weights that give each non-empty class equal total weight and sum to the row count over all rows."""
    nonzero_counts = {label: count for label, count in class_counts.items() if count}
    row_count = sum(nonzero_counts.values())
    return {
        label: row_count / (len(nonzero_counts) * count)
        for label, count in nonzero_counts.items()
    }
