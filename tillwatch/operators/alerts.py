"""Build the review queue from transactions with an ``anomaly_score`` and measure how much fraud it detects.

Score ties are broken by event order, so ranks and cutoffs are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    inline,
    length,
    lit,
    struct,
    try_divide,
)

from tillwatch.functions.arithmetic import safe_ratio
from tillwatch.operators.features import RECEIVER, SENDER, with_history_comparisons
from tillwatch.operators.history import with_history_for_subset
from tillwatch.operators.ordering import SortOrder, get_top_n_rows, with_row_number
from tillwatch.schema import EVENT_ORDER
from tillwatch.sources.scratch import checkpoint, broadcast_if_small

QUEUE_LENGTH = 5_000
TOP_K_VALUES = (100, 500, 1_000, 5_000)
NUM_SCORE_BANDS = 10

QUEUE_COLUMNS = (
    "anomaly_rank",
    "row_id",
    "step",
    "type",
    "amount",
    "nameorig",
    "namedest",
    "isfraud",
    "anomaly_score",
)
_EXPLANATION_COLUMNS = (
    "orig_time_since_prev",
    "orig_amount_vs_prior_avg",
    "amount_vs_dest_prior_avg",
)


def _queue_order() -> SortOrder:
    return [desc("anomaly_score"), *EVENT_ORDER]


def join_anomaly_scores(transactions: DataFrame, scores: DataFrame) -> DataFrame:
    """Inner-join non-null scores on ``row_id`` as ``anomaly_score``. Both inputs may be streaming DataFrames."""
    non_null_scores = scores.filter("score IS NOT NULL").select(
        "row_id", col("score").alias("anomaly_score")
    )
    return transactions.join(non_null_scores, "row_id")


def with_anomaly_rank(scored: DataFrame) -> DataFrame:
    """Add a unique ``anomaly_rank``, starting at 1 for the highest score."""
    return with_row_number(scored, _queue_order(), "anomaly_rank", start=1)


def get_top_alerts(scored: DataFrame, limit: int = QUEUE_LENGTH) -> DataFrame:
    """Return the ``limit`` highest-scoring rows, with all columns plus ``anomaly_rank``."""
    return get_top_n_rows(
        scored, _queue_order(), -col("anomaly_score"), limit, "anomaly_rank"
    )


def build_review_queue(
    scored: DataFrame, transactions: DataFrame, limit: int = QUEUE_LENGTH
) -> DataFrame:
    """Return the top alerts, enriched with sender and receiver history from the full ledger."""
    queue = checkpoint(get_top_alerts(scored, limit).select(*QUEUE_COLUMNS))
    history = with_history_for_subset(queue, limit, transactions, [SENDER, RECEIVER])
    return with_history_comparisons(history, [SENDER, RECEIVER]).select(
        *QUEUE_COLUMNS, *_EXPLANATION_COLUMNS
    )


def precision_at_k(
    scored: DataFrame, k_values: Sequence[int] = TOP_K_VALUES
) -> DataFrame:
    """Compute precision and recall over the top k alerts. Precision divides by k even if the queue is shorter.

    An existing ``anomaly_rank`` column is reused.
    """
    projected = scored.select(*EVENT_ORDER, "isfraud", "anomaly_score")
    ranked_frauds = (
        scored
        if "anomaly_rank" in scored.columns
        else get_top_alerts(projected, max(k_values))
    ).filter("isfraud = 1")
    hits = [
        struct(
            lit(k).alias("top_k"),
            count_if(col("anomaly_rank") <= k).alias("fraud_hits"),
        )
        for k in k_values
    ]
    total_fraud_count = scored.filter("isfraud = 1").agg(count("*")).scalar()
    return (
        ranked_frauds.agg(array(*hits).alias("hits"))
        .select(inline("hits"))
        .withColumn("precision_at_k", safe_ratio("fraud_hits", "top_k"))
        .withColumn(
            "recall_at_k",
            coalesce(try_divide("fraud_hits", total_fraud_count), lit(0.0)),
        )
    )


def with_score_band(scored: DataFrame, num_bands: int = NUM_SCORE_BANDS) -> DataFrame:
    """Add ``alert_decile``: equal-frequency score bands, starting at ``D1`` for the lowest scores.

    The boundaries are interpolated quantiles of the rank, so the smaller bands are spread out and do not all
    come last as they would with ``ntile``.
    """
    ranked = with_row_number(
        scored, ["anomaly_score", *EVENT_ORDER], "_lower", count_as="_rows"
    )
    return ranked.withColumn("alert_decile", _band_label("_lower", num_bands)).drop(
        "_lower", "_rows"
    )


def _band_label(position_expr: str, num_bands: int) -> Column:
    return expr(
        f"'D' || IF({position_expr} <= 0, 1, (({position_expr}) * {num_bands:d} - 1) div (_rows - 1) + 1)"
    )


def with_rank_and_band(
    scored: DataFrame, num_bands: int = NUM_SCORE_BANDS
) -> DataFrame:
    """Add the columns of :func:`with_anomaly_rank` and :func:`with_score_band` using a single sort.

    Reversing the queue gives ascending score order, except that tied scores must stay in event order. This
    matters only for the few scores at a band boundary, so ranks are reversed only within those tie groups.
    """
    ranked = with_row_number(
        scored, _queue_order(), "anomaly_rank", start=1, count_as="_rows"
    )
    is_band_start = _band_label("_rows - anomaly_rank", num_bands) != _band_label(
        "_rows - anomaly_rank - 1", num_bands
    )
    boundary_scores = broadcast_if_small(
        ranked.filter(is_band_start).select("anomaly_score")
    )
    boundary_rows = ranked.join(boundary_scores, "anomaly_score", "left_semi")
    tie_groups = boundary_rows.groupBy("anomaly_score").agg(
        (F.min("anomaly_rank") + F.max("anomaly_rank")).alias("_mirror")
    )
    band = _band_label(
        "_rows - coalesce(_mirror - anomaly_rank, anomaly_rank)", num_bands
    ).alias("alert_decile")
    return ranked.join(broadcast_if_small(tie_groups), "anomaly_score", "left").select(
        *scored.columns, "anomaly_rank", band
    )


def summarize_score_bands(banded: DataFrame) -> DataFrame:
    """Return the row count, fraud count and rate, mean score and mean amount per band, highest band first."""
    return (
        banded.groupBy("alert_decile")
        .agg(
            count("*").alias("txn_count"),
            count_if(col("isfraud") == 1).alias("fraud_count"),
            avg("anomaly_score").alias("avg_anomaly_score"),
            avg("amount").alias("avg_amount"),
        )
        .withColumn("fraud_rate", safe_ratio("fraud_count", "txn_count"))
        .orderBy(length("alert_decile").desc(), desc("alert_decile"))
    )
