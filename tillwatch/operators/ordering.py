"""Row numbers and running totals over a global sort order, without moving all rows to a single partition.

Rows are range-partitioned and checkpointed so that their partition assignment is stable. Each partition
is then processed independently and offset by the totals of the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
    xxhash64,
)

from tillwatch.operators.reshape import join_null_safe
from tillwatch.session import get_shuffle_partitions
from tillwatch.sources.scratch import checkpoint, broadcast_if_small

SortOrder = Sequence[Column | str]

PREVIEW_ROWS = 10_000

# Maximum number of rows to rank in a single task.
MAX_ROWS_RANKED_AT_ONCE = 100_000


def with_row_number(
    df: DataFrame,
    order: SortOrder,
    name: str,
    start: int = 0,
    count_as: str | None = None,
) -> DataFrame:
    """Add consecutive row numbers beginning at ``start``. ``order`` should have no ties.

    If ``count_as`` is set, also add the total row count in a column of that name.
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {"_slice": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    # One row per shuffle partition, regardless of table size.
    partition_stats = partitioned_df.groupBy("_slice").agg(
        F.count("*").alias("rows"), F.min("_serial").alias("first")
    )
    ordered_window = Window.orderBy("_slice")
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = partition_stats.select(
        "_slice",
        (F.sum("rows").over(ordered_window) - col("rows") - col("first") + start).alias(
            "_shift"
        ),
        *([F.sum("rows").over(unbounded_window).alias(count_as)] if count_as else []),
    )
    return (
        partitioned_df.join(broadcast(offsets), "_slice")
        .withColumn(name, col("_serial") + col("_shift"))
        .drop("_slice", "_serial", "_shift")
    )


def with_running_totals(
    df: DataFrame, by: Sequence[str], order: SortOrder, counts: Sequence[str]
) -> DataFrame:
    """Add ``running_<count>`` (cumulative, including the current row) and ``all_<count>`` (the total) per group.

    Groups can be arbitrarily large. ``order`` should have no ties within a group.
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(*by, *order).withColumn("_slice", spark_partition_id())
    )
    keys = [*by, "_slice"]

    # At most one row per group and shuffle partition.
    partition_totals = partitioned_df.groupBy(*keys).agg(
        *(F.sum(count).alias(count) for count in counts)
    )
    ordered_window = Window.partitionBy(*by).orderBy("_slice")
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = partition_totals.select(
        *keys,
        *(
            (F.sum(count).over(ordered_window) - col(count)).alias(f"running_{count}")
            for count in counts
        ),
        *(
            F.sum(count).over(unbounded_window).alias(f"all_{count}")
            for count in counts
        ),
    )

    local_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_sums = {f"_own_{count}": F.sum(count).over(local_window) for count in counts}
    # Repartition by id: hash collisions would combine some partitions and leave other tasks idle.
    local_sums_df = partitioned_df.repartitionById(
        get_shuffle_partitions(df.sparkSession), "_slice"
    ).withColumns(local_sums)
    running_totals = {
        f"running_{count}": col(f"running_{count}") + col(f"_own_{count}")
        for count in counts
    }
    return (
        join_null_safe(local_sums_df, broadcast_if_small(offsets), keys)
        .withColumns(running_totals)
        .drop("_slice", *local_sums)
    )


def get_top_n_rows(
    df: DataFrame, order: SortOrder, pruning_key: Column, count: int, name: str
) -> DataFrame:
    """Return the first ``count`` rows by ``order``, ranked from 1 in the column ``name``.

    ``order`` must end with the name of a unique column, and ``pruning_key`` must be numeric and non-decreasing along
    it. Rows are hashed into ``2 * count`` buckets, and the ``count``-th smallest bucket minimum is used as a cutoff.
    At least ``count`` rows meet the cutoff and, barring ties, not many more. Only those rows are ranked.
    """
    bucket = pmod(xxhash64(order[-1]), lit(2 * max(count, 1)))
    bucket_minimums = (
        df.groupBy(bucket)
        .agg(F.min(pruning_key).alias("lead"))
        .orderBy(asc_nulls_last("lead"))
        .limit(count)
    )
    num_buckets, cutoff = bucket_minimums.agg(F.count("lead"), F.max("lead")).first()
    candidates = checkpoint(
        df.filter((pruning_key <= cutoff) | pruning_key.isNull())
        if num_buckets == count
        else df
    )
    if candidates.count() > MAX_ROWS_RANKED_AT_ONCE:
        return with_row_number(candidates, order, name, start=1).filter(
            col(name) <= count
        )
    rank = row_number().over(Window.orderBy(*order)).cast("bigint")
    return candidates.orderBy(*order).limit(count).withColumn(name, rank)


def get_first_n_rows(transactions: DataFrame, count: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``count`` rows in arrival order. This is a prefix of the log, not a random sample."""
    return get_top_n_rows(
        transactions, ["row_id"], col("row_id"), count, "_place"
    ).drop("_place")
