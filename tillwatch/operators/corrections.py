"""Incrementally update derived tables with new, late-arriving and corrected transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    expr,
    inline,
    isnotnull,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from tillwatch.operators.busy_accounts import skew_join_account_stats
from tillwatch.operators.features import (
    RECEIVER,
    RECEIVER_HISTORY_FEATURES,
    SENDER,
    build_features,
    sender_feature_names,
    infer_activity_windows,
)
from tillwatch.schema import FIELDS
from tillwatch.sources.scratch import MAX_LOCAL_ROWS, Materializer

# A delivery affects up to two accounts per side, so the affected accounts can be broadcast up to this many deliveries.
MAX_FEW_DELIVERIES = MAX_LOCAL_ROWS // 2

_IDS_PER_MASK = 8
_MAX_MASKS = 2**20


def get_latest_deliveries(feed: DataFrame) -> DataFrame:
    """Return the record with the highest ``delivery_id`` per ``row_id``, keeping that id as ``last_delivery_id``."""
    delivery = struct(*FIELDS, col("delivery_id").alias("last_delivery_id"))
    return (
        feed.groupBy("row_id")
        .agg(max_by(delivery, "delivery_id").alias("latest"))
        .select("row_id", "latest.*")
    )


def refresh_feature_table(
    existing: DataFrame, updates: DataFrame, materializer: Materializer
) -> DataFrame | None:
    """Return the full feature table after upserting ``updates`` by ``row_id``, or None if no transaction changes.

    A small batch recomputes only the affected accounts. For a large batch, finding those accounts' rows would shuffle
    the whole wide table several times, so it is merged into the base transactions and every account is recomputed.
    """
    updates = materializer(updates.select("row_id", *FIELDS))
    if (update_count := updates.count()) <= MAX_FEW_DELIVERIES:
        if (
            recomputed := recompute_affected_features(existing, updates, materializer)
        ) is None:
            return None
        recomputed = materializer(recomputed)
        return (
            existing.join(recomputed, "row_id", "left_anti")
            .select(*existing.columns)
            .unionByName(recomputed)
        )

    candidates, unmatched = _split_by_bloom_filter(
        existing.select("row_id", *FIELDS), updates, update_count, materializer
    )
    changes = materializer(_detect_changes(candidates, updates))
    if changes.isEmpty():
        return None
    merged = materializer(
        candidates.join(changes, "row_id", "left_anti").unionByName(
            changes.select("row_id", "new.*")
        )
    )
    return build_features(
        unmatched.unionByName(merged), infer_activity_windows(existing)
    ).select(*existing.columns)


def recompute_affected_features(
    existing: DataFrame, updates: DataFrame, materializer: Materializer
) -> DataFrame | None:
    """Return the feature rows to write when upserting ``updates`` by ``row_id``, or None if no transaction changes.

    A changed row affects its old and new accounts from its step onward, and only those accounts'
    histories are recomputed. A row affected on only one side keeps its existing features for the
    other side, whose history is not read.
    """
    windows = infer_activity_windows(existing)
    changes = materializer(_detect_changes(existing, updates))
    if changes.isEmpty():
        return None

    merged = existing.join(changes, "row_id", "left_anti").unionByName(
        changes.select("row_id", "new.*", lit(True).alias("is_stale")),
        allowMissingColumns=True,
    )
    features_by_side = {
        SENDER.account: sender_feature_names(windows),
        RECEIVER.account: RECEIVER_HISTORY_FEATURES,
    }
    preserved_cols = {
        account_col: f"kept_{account_col}" for account_col in features_by_side
    }
    for account_col, feature_names in features_by_side.items():
        first_affected_step = col("touched_since")
        merged = (
            skew_join_account_stats(
                merged,
                _get_affected_accounts(changes, account_col),
                account_col,
                typical=existing,
            )
            .withColumn(
                "is_stale", col("is_stale") | (col("step") >= first_affected_step)
            )
            .withColumn(
                preserved_cols[account_col],
                when(first_affected_step.isNull(), struct(*feature_names)),
            )
            .drop("touched_since")
        )
    passthrough_cols = ["is_stale", *preserved_cols.values()]
    is_needed = " OR ".join(
        ["is_stale", *(f"{name} IS NULL" for name in preserved_cols.values())]
    )
    recompute_input = materializer(
        merged.filter(is_needed).select("row_id", *FIELDS, *passthrough_cols)
    )

    feature_exprs = {
        name: expr(
            f"IF({preserved_cols[account_col]} IS NULL, {name}, {preserved_cols[account_col]}.{name})"
        )
        for account_col, feature_names in features_by_side.items()
        for name in feature_names
    }
    return (
        build_features(recompute_input, windows, keep=passthrough_cols)
        .filter("is_stale")
        .withColumns(feature_exprs)
        .select(*existing.columns)
    )


def _detect_changes(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the ``old`` and ``new`` field values of each inserted or modified transaction."""
    old_records = existing.select("row_id", struct(*FIELDS).alias("old"))
    new_records = updates.select("row_id", struct(*FIELDS).alias("new"))
    return new_records.join(old_records, "row_id", "left").filter(
        "new IS DISTINCT FROM old"
    )


def _split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key_count: int, materializer: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose ``row_id`` may be in ``keys_df`` and rows that cannot match.

    Each key sets two bits in one of a bounded number of bitmasks, as in a blocked Bloom filter. Saturated masks
    only add false positives to the first result.
    """
    mask_index = pmod(xxhash64("_id"), min(key_count // _IDS_PER_MASK + 1, _MAX_MASKS))
    bits = expr(
        "shiftleft(1L, hash(_id) & 63) | shiftleft(1L, shiftright(hash(_id), 6) & 63)"
    )

    def with_hash_bits(table: DataFrame) -> DataFrame:
        return table.withColumn("_id", col("row_id").cast("bigint")).withColumns(
            {"_mask_no": mask_index, "_bits": bits}
        )

    masks = materializer(
        with_hash_bits(keys_df).groupBy("_mask_no").agg(bit_or("_bits").alias("_mask"))
    )
    joined = with_hash_bits(df).join(broadcast(masks), "_mask_no", "left")
    might_match = expr("(coalesce(_mask, 0) & _bits) = _bits")
    return joined.filter(might_match).select(*df.columns), joined.filter(
        ~might_match
    ).select(*df.columns)


def _get_affected_accounts(changes: DataFrame, account_col: str) -> DataFrame:
    """Return the earliest step at which each account has a transaction added, removed or modified."""
    versions = changes.select(inline(array("old", "new"))).filter(
        isnotnull(account_col)
    )
    return versions.groupBy(account_col).agg(F.min("step").alias("touched_since"))
