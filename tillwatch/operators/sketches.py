"""Approximate aggregations with known error bounds, using fixed-size sketches that merge across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    posexplode,
    try_divide,
    when,
    xxhash64,
)

from tillwatch.functions.arithmetic import is_true, safe_ratio
from tillwatch.functions.clock import day_index
from tillwatch.functions.formatting import fraud_label
from tillwatch.operators.binning import BinEdges, with_bin_index
from tillwatch.operators.reshape import explode_labeled_rows
from tillwatch.operators.summaries import (
    AMOUNT_PERCENTILES,
    PROFILED_FIELDS,
    TOTAL_LABEL,
)
from tillwatch.schema import ACCOUNT_COLUMN_BY_SIDE
from tillwatch.sources.scratch import settle

# A KLL sketch of this size has a normalized rank error under 0.025% with 99% confidence.
KLL_SKETCH_SIZE = 12_000
# 2^14 registers give a standard error of 0.8% and use at most 16 KB.
HLL_PRECISION = 14
HEAVY_HITTER_MIN_SHARE = 0.01
FRAUD_SCORE_BINS = 2_000


def _estimate_quantiles(
    sketch: Column, value_count: Column, levels: float | list[float]
) -> Column:
    return when(value_count > 0, kll_sketch_get_quantile_double(sketch, lit(levels)))


def approx_amount_quantiles(
    transactions: DataFrame,
    levels: Sequence[float] = tuple(AMOUNT_PERCENTILES.values()),
    sketch_size: int = KLL_SKETCH_SIZE,
) -> DataFrame:
    """Estimate amount quantiles per type and overall in one scan, merging the per-type sketches for the total."""
    sketches_df = transactions.groupBy("type").agg(
        count("amount").alias("amounts"),
        kll_sketch_agg_double("amount", sketch_size).alias("sketch"),
    )
    value_count = F.sum("amounts")
    is_total = col("is_total")
    return (
        sketches_df.withColumn("is_total", explode(lit([False, True])))
        .filter(is_total | isnotnull("type"))
        .groupBy(
            when(is_total, TOTAL_LABEL).otherwise(col("type")).alias("type"), "is_total"
        )
        .agg(
            value_count.alias("value_count"),
            _estimate_quantiles(
                kll_merge_agg_double("sketch", sketch_size), value_count, list(levels)
            ).alias("estimates"),
        )
        .select("*", posexplode(lit(list(levels))).alias("number", "quantile"))
        .select(
            "type",
            "is_total",
            "quantile",
            "value_count",
            get("estimates", "number").alias("estimate"),
        )
    )


def approx_fraud_profile(
    transactions: DataFrame, sketch_size: int = KLL_SKETCH_SIZE
) -> DataFrame:
    """Compute the exact count and mean and an approximate median per fraud label and column, in one scan."""

    def build_column_aggs(name: str) -> dict[str, Column]:
        sketch = kll_sketch_agg_double(col(name).cast("double"), sketch_size)
        value_count = count(name)
        return {
            "value_count": value_count,
            "mean": avg(name),
            "median_estimate": _estimate_quantiles(sketch, value_count, 0.5),
        }

    grouped_by_label = transactions.groupBy(fraud_label().alias("fraud_label"))
    return grouped_by_label.agg(
        explode_labeled_rows(
            "column_name", {name: build_column_aggs(name) for name in PROFILED_FIELDS}
        )
    )


def _estimate_distinct_count(sketch: Column) -> Column:
    """Estimate cardinality after a self-union, since an unmerged sketch's estimate depends on its update order."""
    return hll_sketch_estimate(hll_union(sketch, sketch))


def approx_distinct_accounts(
    transactions: DataFrame, precision: int = HLL_PRECISION
) -> DataFrame:
    """Estimate daily and cumulative distinct senders and receivers from one HyperLogLog sketch per day and side."""

    def build_daily_aggs(account_column: str) -> dict:
        # Hash the account names, because the sketch would ignore an empty string.
        account_hash = when(isnotnull(account_column), xxhash64(account_column))
        return {
            "txn_count": count(account_column),
            "sketch": hll_sketch_agg(account_hash, precision),
        }

    side_aggs = explode_labeled_rows(
        "side",
        {
            side: build_daily_aggs(account_column)
            for side, account_column in ACCOUNT_COLUMN_BY_SIDE.items()
        },
    )
    cumulative_window = Window.partitionBy("side").orderBy("day")
    return (
        transactions.groupBy(day_index().alias("day"))
        .agg(side_aggs)
        .select(
            "day",
            "side",
            "txn_count",
            _estimate_distinct_count(col("sketch")).alias("day_accounts"),
            _estimate_distinct_count(
                hll_union_agg("sketch").over(cumulative_window)
            ).alias("accounts_so_far"),
        )
    )


def approx_busy_accounts(
    transactions: DataFrame, min_share: float = HEAVY_HITTER_MIN_SHARE
) -> DataFrame:
    """Find heavy hitters: every account with at least ``min_share`` of its side's rows, and none below half of that.

    A frequent-items sketch that tracks k items has a count error of at most 3.5 / k of the rows, which here
    is under a tenth of ``min_share``.
    """
    top_k = round(2 / min_share)
    max_items_tracked = round(40 / min_share)
    aggs_by_side = {
        side: {
            "side_rows": count(account_column),
            "top": expr(
                f"approx_top_k({account_column}, {top_k}, {max_items_tracked})"
            ),
        }
        for side, account_column in ACCOUNT_COLUMN_BY_SIDE.items()
    }
    return (
        transactions.agg(explode_labeled_rows("side", aggs_by_side))
        .select("side", "side_rows", inline("top"))
        .filter(
            isnotnull("item") & (col("count") >= 0.75 * min_share * col("side_rows"))
        )
        .select(
            "side",
            col("item").alias("account"),
            "side_rows",
            col("count").alias("txn_estimate"),
        )
    )


def approx_ranking_metrics(
    scored_df: DataFrame, num_bins: int = FRAUD_SCORE_BINS
) -> DataFrame:
    """Estimate each model's ROC AUC and average precision from a histogram, without sorting the scores.

    Bin edges are quantiles of the *fraud* scores, and a score equal to an edge gets its own bin. A bin with
    unknown internal order therefore holds only about 1 / ``num_bins`` of the fraud rows, however rare fraud is.
    ROC AUC is accurate to about 1 / ``num_bins``, and average precision to ln(rows) / (2 * ``num_bins``).
    """
    scored_df = scored_df.filter("score IS NOT NULL")
    levels_sql = f"array({', '.join(f'{i / num_bins}D' for i in range(num_bins + 1))})"
    quantiles = expr(
        f"array_distinct(percentile_approx(score, {levels_sql}, {10 * num_bins}))"
    )
    model_edges_df = (
        scored_df.filter("isfraud = 1")
        .groupBy("model")
        .agg(posexplode(quantiles).alias("index", "edge"))
    )
    edges = BinEdges.measure(
        settle(model_edges_df.selectExpr("model", "index + 1 AS edge_no", "edge")),
        "model",
    )

    histogram_df = (
        with_bin_index(scored_df, edges, col("score"), "edge_no")
        .join(broadcast(edges.table), ["model", "edge_no"], "left")
        .groupBy(
            "model",
            col("edge_no").alias("bin"),
            is_true(col("score") == col("edge")).alias("on_edge"),
        )
        .agg(
            count_if(col("isfraud") == 1).alias("frauds"),
            count_if(col("isfraud") == 0).alias("others"),
        )
    )

    score_desc_window = Window.partitionBy("model").orderBy(desc("bin"), "on_edge")
    positives = col("frauds")
    negatives = col("others")
    positives_above = F.sum(positives).over(score_desc_window) - positives
    negatives_above = F.sum(negatives).over(score_desc_window) - negatives
    # Rows on an edge are tied and cross the threshold together. Between edges, a fraud row ranks mid-bin on average.
    true_positives = positives_above + when(col("on_edge"), positives).otherwise(
        (positives + 1) / 2
    )
    false_positives = negatives_above + when(col("on_edge"), negatives).otherwise(
        negatives / 2
    )
    return (
        histogram_df.withColumns(
            {
                "pairs_won": negatives * (positives_above + positives / 2),
                "precision": safe_ratio(
                    true_positives, true_positives + false_positives
                ),
            }
        )
        .groupBy("model")
        .agg(
            F.sum(positives + negatives).alias("scored_count"),
            F.sum(positives).alias("fraud_count"),
            try_divide(
                F.sum("pairs_won"), F.sum(positives).cast("double") * F.sum(negatives)
            ).alias("roc_auc_estimate"),
            safe_ratio(F.sum(positives * col("precision")), F.sum(positives)).alias(
                "average_precision_estimate"
            ),
        )
    )
