"""Link cash-outs to preceding inbound transfers, the two transaction types in which fraud occurs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from tillwatch.operators.busy_accounts import (
    SLICE_KEY_COLUMNS,
    find_slice_boundaries,
    with_slice_keys,
)
from tillwatch.schema import EVENT_ORDER
from tillwatch.sources.scratch import broadcast_if_small


def link_cash_outs(transactions: DataFrame, slice_rows: int | None = None) -> DataFrame:
    """Join each cash-out to the latest prior transfer into its account, with no time limit; nulls if there is none.

    The as-of join is implemented as a single window over both transaction types. Skewed accounts are split into
    slices, and the latest transfer from earlier slices is carried forward into each one.
    """
    is_transfer = col("type") == "TRANSFER"
    account = (
        when(is_transfer, col("namedest")).otherwise(col("nameorig")).alias("account")
    )
    event_cols = [*EVENT_ORDER, "nameorig", "amount", "isfraud"]
    events = transactions.filter(col("type").isin("TRANSFER", "CASH_OUT")).select(
        account, "type", *event_cols
    )
    boundaries = find_slice_boundaries(
        events, ["account"], EVENT_ORDER, slice_rows
    ).get("account")

    keys = ["account", *SLICE_KEY_COLUMNS]
    latest_transfer = F.max(when(is_transfer, struct(*event_cols)))
    prior_window = (
        Window.partitionBy(*keys)
        .orderBy(*EVENT_ORDER)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    linked_events = with_slice_keys(
        events, "account", EVENT_ORDER, boundaries
    ).withColumn("link", latest_transfer.over(prior_window))
    if boundaries:
        prior_slices_window = (
            Window.partitionBy("account")
            .orderBy(*SLICE_KEY_COLUMNS)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        skewed_events = with_slice_keys(
            events, "account", EVENT_ORDER, boundaries, "inner"
        )
        inherited_transfers = skewed_events.groupBy(*keys).agg(
            F.max(latest_transfer).over(prior_slices_window).alias("handed")
        )
        linked_events = linked_events.join(
            broadcast_if_small(inherited_transfers), keys, "left"
        ).withColumn("link", coalesce("link", "handed"))
    return linked_events.filter(~is_transfer).selectExpr(
        "row_id",
        "step",
        "nameorig",
        "amount",
        "isfraud",
        "link.row_id AS transfer_row_id",
        "link.nameorig AS transfer_sender",
        "link.amount AS transfer_amount",
        "link.isfraud AS transfer_isfraud",
        "try_subtract(step, link.step) AS hours_since_transfer",
        "try_divide(amount, link.amount) AS cash_out_ratio",
    )
