"""Point-in-time account history, as of just before each transaction.

Each side (sender or receiver) requires one shuffle of the rows. Windows are partitioned by account, or by slice
for skewed accounts (see :mod:`tillwatch.operators.busy_accounts`). The history that a slice inherits from
earlier slices is computed by running the same windows over one partial aggregate (entry) per slice.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, when

from tillwatch.operators import digests
from tillwatch.operators.binning import BinEdges
from tillwatch.operators.busy_accounts import (
    MAX_CUTS,
    SLICE_KEY_COLUMNS,
    boundaries_from_rows,
    find_slice_boundaries,
    with_slice_keys,
)
from tillwatch.schema import EVENT_ORDER

_OWN, _INHERITED = "_own", "_inherited"
# Long windows are summed hierarchically: blocks of this many steps, blocks of this many blocks, and so on.
_STEPS_PER_BLOCK = 32


@dataclass(frozen=True)
class LookbackSpec:
    """Specification of the history columns for one side of a transaction, each prefixed with ``prefix``.

    The columns are ``txn_count_prior`` and ``amount_prior_sum`` over all earlier rows of the account,
    ``prev_step`` and ``prev_amount`` from the previous row, and ``txn_count_last_N`` and
    ``amount_sum_last_N`` for each N in ``windows``. All are null where the account is null.

    A window covers the account's N latest active steps before the current step, and is null if there are
    none; its cost grows with log N. With ``by_clock`` it covers the preceding N hours, and is 0 if they
    have no activity.

    ``opening`` is the initial state: a digest of earlier transactions that are not in the input.
    """

    account: str
    prefix: str
    windows: Sequence[int] = ()
    by_clock: bool = False
    opening: DataFrame | None = None

    def __post_init__(self) -> None:
        if any(length < 1 for length in self.windows):
            raise ValueError(f"window lengths must be positive: {list(self.windows)}")

    @property
    def window_measures(self) -> list[str]:
        return [
            f"{measure}_last_{length}"
            for length in self.windows
            for measure in ("txn_count", "amount_sum")
        ]


def with_history(
    transactions: DataFrame,
    lookbacks: Sequence[LookbackSpec],
    order: Sequence[str] = EVENT_ORDER,
    slice_rows: int | None = None,
) -> DataFrame:
    """Add the history columns for each lookback. ``order`` is the event order and must start with ``step`` to use windows.

    The input is scanned more than once, so materialize it first if it is expensive to compute.
    """
    if order[0] != "step" and any(lookback.windows for lookback in lookbacks):
        raise ValueError("windows over steps need an order that starts with step")
    boundaries = find_slice_boundaries(
        transactions, [lookback.account for lookback in lookbacks], order, slice_rows
    )
    df = transactions
    for lookback in lookbacks:
        df = _with_side_history(
            df, transactions, lookback, order, boundaries.get(lookback.account)
        )
    return df


def with_history_for_subset(
    subset: DataFrame,
    row_count: int,
    transactions: DataFrame,
    lookbacks: Sequence[LookbackSpec],
) -> DataFrame:
    """Compute :func:`with_history` for a subset of at most ``row_count`` transactions, without shuffling the rest.

    Each row of the subset starts a slice, so its history is exactly what that slice inherits. Falls back
    to computing the full history if ``row_count`` exceeds ``MAX_CUTS``.
    """
    if row_count > MAX_CUTS:
        history = with_history(transactions, lookbacks)
        return subset.join(
            history.drop(*(name for name in transactions.columns if name != "row_id")),
            "row_id",
        )
    df = subset
    for lookback in lookbacks:
        account_col = lookback.account
        boundaries = boundaries_from_rows(subset, account_col, EVENT_ORDER)
        inherited_history = _inherited(transactions, lookback, EVENT_ORDER, boundaries)
        joined_df = with_slice_keys(df, account_col, EVENT_ORDER, boundaries).join(
            inherited_history, [account_col, *SLICE_KEY_COLUMNS], "left"
        )
        df = joined_df.select(
            *df.columns, *_combine_history_parts(lookback, [_INHERITED])
        )
    return df


def _with_side_history(
    df: DataFrame,
    transactions: DataFrame,
    lookback: LookbackSpec,
    order: Sequence[str],
    boundaries: BinEdges | None,
) -> DataFrame:
    keys = [lookback.account, *SLICE_KEY_COLUMNS]
    entries = with_slice_keys(
        _build_entries(df, lookback), lookback.account, order, boundaries
    )
    entries = _with_prior_aggregates(entries, keys, order, lookback, _OWN)
    parts = [_OWN]
    if boundaries is not None:
        # The join keys match the window's partition keys, so the rows are not shuffled again.
        entries = entries.join(
            _inherited(transactions, lookback, order, boundaries), keys, "left"
        )
        parts.append(_INHERITED)
    return entries.filter("_is_row").select(
        *df.columns, *_combine_history_parts(lookback, parts)
    )


def _build_entries(df: DataFrame, lookback: LookbackSpec) -> DataFrame:
    entries = digests.with_entry_totals(df).withColumn("_is_row", lit(True))
    return (
        entries
        if lookback.opening is None
        else entries.unionByName(lookback.opening, allowMissingColumns=True)
    )


def _inherited(
    transactions: DataFrame,
    lookback: LookbackSpec,
    order: Sequence[str],
    boundaries: BinEdges,
) -> DataFrame:
    """Compute the history at the start of each slice of a skewed account, using one entry per step and slice boundary."""
    account_col = lookback.account
    skewed_entries = with_slice_keys(
        _build_entries(transactions, lookback), account_col, order, boundaries, "inner"
    )
    order_within_slice = order[1:] if order[0] == "step" else order
    slice_totals = digests.merge_entries(
        skewed_entries, [account_col, *SLICE_KEY_COLUMNS], order_within_slice
    )
    history = _with_prior_aggregates(
        slice_totals, [account_col], order, lookback, _INHERITED
    )
    return history.select(
        account_col,
        *SLICE_KEY_COLUMNS,
        *(name for name in history.columns if name.startswith(_INHERITED)),
    )


def _with_prior_aggregates(
    entries: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    lookback: LookbackSpec,
    part: str,
) -> DataFrame:
    """Add aggregates over the preceding entries with the same ``keys``; null if there are none."""
    ordered_window = Window.partitionBy(*keys).orderBy(*order)
    prior_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    entries = entries.withColumns(
        {
            f"{part}_txn_count_prior": F.sum("entry_count").over(prior_window),
            f"{part}_amount_prior_sum": F.sum("entry_sum").over(prior_window),
            f"{part}_prev_step": lag("step").over(ordered_window),
            f"{part}_prev_amount": lag("amount").over(ordered_window),
        }
    )
    if not lookback.windows:
        return entries
    if lookback.by_clock:
        return _with_hourly_windows(entries, ordered_window, lookback.windows, part)
    return _with_active_step_windows(
        entries, keys, ordered_window, lookback.windows, part
    )


def _with_hourly_windows(
    entries: DataFrame, ordered_window: WindowSpec, windows: Sequence[int], part: str
) -> DataFrame:
    window_cols = {}
    for length in windows:
        range_window = ordered_window.orderBy("step").rangeBetween(-length, -1)
        window_cols[f"{part}_txn_count_last_{length}"] = F.sum("entry_count").over(
            range_window
        )
        window_cols[f"{part}_amount_sum_last_{length}"] = F.sum("entry_sum").over(
            range_window
        )
    return entries.withColumns(window_cols)


def _with_active_step_windows(
    entries: DataFrame,
    keys: Sequence[str],
    ordered_window: WindowSpec,
    windows: Sequence[int],
    part: str,
) -> DataFrame:
    """Add the transaction count and amount over the previous N active steps, for each N in ``windows``.

    Only the last entry of each step holds the step's totals, so a lag that ignores nulls moves back by whole steps.

    A range frame over a dense rank would need a second sort. Spark cannot spill that sort to free memory
    for the preceding window, so tasks under memory pressure would fail.
    """
    step_window = Window.partitionBy(*keys, "step")
    is_last_in_step = col("row_id") == F.max("row_id").over(step_window)
    running_count = F.expr(f"coalesce({part}_txn_count_prior, 0) + entry_count")
    totals_df = entries.withColumns(
        {
            "_count_so_far": when(is_last_in_step, running_count),
            "_sum_of_1": when(is_last_in_step, F.sum("entry_sum").over(step_window)),
        }
    )

    def build_lag_columns(lag_specs: Iterable[tuple[str, int]]) -> dict[str, Column]:
        return {
            f"{name}_{offset}": F.expr(f"lag({name}, {offset}) IGNORE NULLS").over(
                ordered_window
            )
            for name, offset in lag_specs
        }

    block_size = 1
    while block_size * _STEPS_PER_BLOCK <= max(windows):
        prior_blocks = build_lag_columns(
            (f"_sum_of_{block_size}", offset)
            for offset in range(block_size, block_size * _STEPS_PER_BLOCK, block_size)
        )
        block_sum = _add_nullable_terms(f"_sum_of_{block_size}", *prior_blocks)
        block_size *= _STEPS_PER_BLOCK
        totals_df = (
            totals_df.withColumns(prior_blocks)
            .withColumn(f"_sum_of_{block_size}", block_sum)
            .drop(*prior_blocks)
        )

    lag_cols = build_lag_columns(
        ("_count_so_far", length + 1) for length in (0, *windows)
    )
    window_cols = {}
    for length in windows:
        # Sum amounts directly: subtracting running sums would carry rounding error from the entire history.
        block_sums = build_lag_columns(
            (f"_sum_of_{block_size}", offset)
            for block_size, offset in _split_window_into_blocks(length)
        )
        lag_cols |= block_sums
        window_cols[f"{part}_txn_count_last_{length}"] = F.expr(
            f"_count_so_far_1 - coalesce(_count_so_far_{length + 1}, 0)"
        )
        window_cols[f"{part}_amount_sum_last_{length}"] = _add_nullable_terms(
            *block_sums
        )
    return (
        totals_df.withColumns(lag_cols)
        .withColumns(window_cols)
        .select(*entries.columns, *window_cols)
    )


def _split_window_into_blocks(length: int) -> Iterator[tuple[int, int]]:
    """Yield ``(block_size, offset)`` for each block of a window, latest first. A block ends ``offset`` steps back."""
    block_size, offset = 1, 1
    while length:
        length, num_blocks = divmod(length, _STEPS_PER_BLOCK)
        yield from ((block_size, offset + block_size * i) for i in range(num_blocks))
        block_size, offset = (
            block_size * _STEPS_PER_BLOCK,
            offset + block_size * num_blocks,
        )


def _add_nullable_terms(first: str, *others: str) -> Column:
    """Sum the columns, treating nulls in ``others`` as 0. The result is null only where ``first`` is null."""
    return F.expr(
        _balanced_sum_expr([first, *(f"coalesce({name}, 0)" for name in others)])
    )


def _balanced_sum_expr(terms: Sequence[str]) -> str:
    """Build a SQL sum as a balanced binary tree to limit expression depth."""
    mid = len(terms) // 2
    return (
        f"({_balanced_sum_expr(terms[:mid])} + {_balanced_sum_expr(terms[mid:])})"
        if mid
        else terms[0]
    )


def _combine_history_parts(
    lookback: LookbackSpec, parts: Sequence[str]
) -> list[Column]:
    """Combine a row's partial histories into the output columns. ``parts`` must be ordered most recent first."""

    def sum_expr(measure: str) -> str:
        return _balanced_sum_expr([f"coalesce({part}_{measure}, 0)" for part in parts])

    def latest_expr(measure: str) -> str:
        return f"CASE {' '.join(f'WHEN {part}_prev_step IS NOT NULL THEN {part}_{measure}' for part in parts)} END"

    def window_expr(measure: str) -> str:
        # A slice of a skewed account never spans multiple steps, so only one part can cover earlier steps.
        return f"coalesce({', '.join(f'{part}_{measure}' for part in parts)}, {0 if lookback.by_clock else 'NULL'})"

    measure_exprs = {
        **{
            measure: sum_expr(measure)
            for measure in ("txn_count_prior", "amount_prior_sum")
        },
        **{measure: latest_expr(measure) for measure in ("prev_step", "prev_amount")},
        **{measure: window_expr(measure) for measure in lookback.window_measures},
    }
    return [
        F.expr(
            f"IF(`{lookback.account}` IS NULL, NULL, {expr}) AS {lookback.prefix}_{measure}"
        )
        for measure, expr in measure_exprs.items()
    ]
