"""Mitigate data skew by splitting the rows of hot accounts into slices that fit in one task.

A window processes each account in a single task, and adaptive query execution does not split it. A small
sample is therefore used to identify hot accounts and choose slice boundaries along their sort order. The
sample only affects load balancing: any set of boundaries gives the same results.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from tillwatch.operators.binning import MAX_EDGES, BinEdges, with_bin_index
from tillwatch.sources.scratch import fits_broadcast, broadcast_if_small, settle

MIN_SLICE_ROWS = 50_000
MAX_SLICE_ROWS = 250_000
# The slice size is increased as needed to keep the expected number of boundaries per side within this limit.
MAX_CUTS = MAX_EDGES // 2
_SAMPLES_PER_SLICE = 32
_SLICES_PER_CORE = 2

SLICE_KEY_COLUMNS = ("_slice_step", "_slice_no")


def find_slice_boundaries(
    transactions: DataFrame,
    account_cols: Sequence[str],
    order_by: Sequence[str],
    slice_rows: int | None = None,
) -> dict[str, BinEdges]:
    """Return slice boundaries for each account column in which some account exceeds roughly ``slice_rows`` rows.

    By default, slices are sized so that every core gets several.
    """
    row_count = transactions.count()
    if slice_rows is None:
        num_cores = transactions.sparkSession.sparkContext.defaultParallelism
        slice_rows = min(
            max(row_count // (_SLICES_PER_CORE * num_cores), MIN_SLICE_ROWS),
            MAX_SLICE_ROWS,
        )
    slice_rows = max(slice_rows, math.ceil(row_count / MAX_CUTS))
    if row_count <= slice_rows:
        return {}

    samples_per_slice = min(_SAMPLES_PER_SLICE, slice_rows)
    sample = transactions.sample(samples_per_slice / slice_rows, seed=0)
    unpivoted = sample.unpivot(list(order_by), list(account_cols), "side", "account")
    boundaries = settle(
        _boundaries_every_n_rows(
            samples_per_slice, unpivoted, ["side", "account"], order_by
        )
    )
    tables = {
        name: boundaries.filter(col("side") == name).withColumnRenamed("account", name)
        for name in account_cols
    }
    return {
        name: BinEdges.measure(table, name)
        for name, table in tables.items()
        if not table.isEmpty()
    }


def boundaries_from_rows(
    boundary_rows: DataFrame, account_col: str, order_by: Sequence[str]
) -> BinEdges:
    """Return boundaries that start a new slice at each of the given rows."""
    return BinEdges.measure(
        settle(_boundaries_every_n_rows(1, boundary_rows, [account_col], order_by)),
        account_col,
    )


def _boundaries_every_n_rows(
    n: int, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return a boundary at every ``n``-th row of each account."""
    return (
        df.dropna(subset=list(keys))
        .withColumn(
            "number", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        )
        .filter(col("number") % n == 0)
        .select(
            *keys,
            (col("number") / n).cast("int").alias("edge_no"),
            struct(*order_by).alias("edge"),
        )
    )


def with_slice_keys(
    df: DataFrame,
    account_col: str,
    order_by: Sequence[str],
    boundaries: BinEdges | None,
    how: str = "left",
) -> DataFrame:
    """Add the :data:`SLICE_KEY_COLUMNS`. With ``how="inner"``, keep only rows of accounts that have boundaries.

    A regular account forms one slice. A hot account is split at its boundaries, and also by step if
    ``order_by`` starts with ``step``. Each row with a null account gets its own slice.
    """
    default_slice_no = when(isnull(account_col), col("row_id")).otherwise(-1)
    if boundaries is None:
        return df.withColumns({"_slice_step": lit(0), "_slice_no": default_slice_no})
    slice_step = (
        when(isnotnull("_slice_no"), col("step")).otherwise(0)
        if order_by[0] == "step"
        else lit(0)
    )
    return with_bin_index(
        df, boundaries, struct(*order_by), "_slice_no", how
    ).withColumns(
        {
            "_slice_step": slice_step,
            "_slice_no": coalesce("_slice_no", default_slice_no),
        }
    )


def skew_join_account_stats(
    df: DataFrame, stats: DataFrame, account_col: str, typical: DataFrame
) -> DataFrame:
    """Left-join ``stats``, which has one row per account, without sending a hot account's rows to a single task.

    If ``stats`` is too large to broadcast, only the stats of accounts that are hot in ``typical`` are broadcast.
    Rows with a hot or null account are then salted with their ``row_id`` in the shuffle join.
    """
    stats = settle(stats)
    if fits_broadcast(stats):
        return df.join(broadcast(stats), account_col, "left")
    stat_cols = [name for name in stats.columns if name != account_col]
    packed_stats = stats.select(account_col, struct(*stat_cols).alias("_facts"))
    boundaries = find_slice_boundaries(typical, [account_col], ["row_id"]).get(
        account_col
    )
    hot_accounts = (
        (boundaries.table if boundaries else stats.limit(0))
        .select(account_col, lit(True).alias("_is_busy"))
        .distinct()
    )
    hot_stats = broadcast_if_small(
        hot_accounts.join(
            packed_stats.withColumnRenamed("_facts", "_busy_facts"), account_col, "left"
        )
    )
    salt = when(col("_is_busy") | isnull(account_col), col("row_id")).otherwise(
        xxhash64(account_col)
    )
    return (
        df.join(hot_stats, account_col, "left")
        .withColumn("_route", salt)
        .join(
            packed_stats.withColumn("_route", xxhash64(account_col)),
            [account_col, "_route"],
            "left",
        )
        .select(
            *df.columns,
            *(
                coalesce("_busy_facts", "_facts")[name].alias(name)
                for name in stat_cols
            ),
        )
    )
