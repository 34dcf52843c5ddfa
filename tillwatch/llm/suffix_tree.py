"""Language-model scoring with a probabilistic suffix tree (Ron, Singer and Tishby, 1996).

The tree's states are variable-length word contexts. A context is retained only if it is frequent and predicts the
next token differently from its own suffix. Contexts and their next-token counts both grow with the corpus, so both
are stored in tables. The tables are built level by level, and each block looks up only the entries it needs.

The next-token counts of a context are aggregated together and stored as arrays in a row. Spark therefore stores, joins
and shuffles rows per context rather than per count.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    isnull,
    lit,
    log,
    shiftright,
    when,
)

from tillwatch.llm.arrays import (
    GOLDEN_RATIO_64,
    factorize,
    lookup_hash_indices,
    to_list_array,
    mix64,
    lookup_indices,
    enable_memory_reuse,
    row_sums,
    run_offsets,
    stable_argsort,
)
from tillwatch.llm.blocks import Block, BlockStore
from tillwatch.llm.contexts import (
    END_SYMBOL,
    LINK_FIELDS,
    TreeLevel,
    TokenizedTexts,
    get_shard_address,
    iter_levels,
    get_shard_count,
)
from tillwatch.llm.parcels import MESSAGE_SCHEMA, ShuffleChannel, get_bin_count
from tillwatch.llm.tasks import (
    BATCH_BYTES,
    Columns,
    ddl_to_arrow_schema,
    setting,
    persist_and_clean_shuffle,
)
from tillwatch.llm.texts import TextArray
from tillwatch.sources import files
from tillwatch.sources.scratch import materialize, create_scratch_folder

# One shard of a node. ``repeats`` holds its counts above 1, and ``in_parent`` the parent's counts for the same symbols.
# The ``leading`` symbols transition to the nodes in ``targets``. In the root, ``numbers`` holds an ID for every symbol.
SHARD_SCHEMA = (
    "depth int, node long, parent long, address long, total long, followers long, singles long, "
    "symbols array<long>, counts array<long>, repeats array<long>, in_parent array<long>, "
    "leading array<long>, targets array<long>, numbers array<long>"
)
SCORE_SCHEMA = (
    "n_tokens long, n_known long, base_score double, score double, mean_context double"
)
# Used only to size bins: per level, a block sends at most about one request per this many bytes of prose.
_BYTES_PER_REQUEST = 8
_RECORDS_PER_BIN = 1_000_000
_LEVEL_MESSAGE_SCHEMA = f"{MESSAGE_SCHEMA}, is_link boolean"
_REQUEST_FIELDS = {
    "node": np.int64,
    "symbol": np.int64,
    "block": np.int32,
    "slot": np.int32,
}
_REPORT_FIELDS = _REQUEST_FIELDS | {
    "parent": np.int64,
    "lane": np.int32,
    "count": np.int32,
    "in_parent": np.int64,
}
# ``followers`` is the number of distinct next symbols of the transition's target state, or 0 if there is no such state.
_RESPONSE_FIELDS = {
    "depth": np.int16,
    "slot": np.int32,
    "count": np.int64,
    "followers": np.int64,
}
# The Parquet reader loads thousands of rows at once, so small row groups are the only bound on its memory use.
_LEVEL_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": False,
    "parquet.block.size": BATCH_BYTES,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 16,
}


@dataclass(frozen=True)
class SuffixTreeModel:
    """A fitted probabilistic suffix tree.

    ``lanes`` holds each node's next-symbol counts as :data:`SHARD_SCHEMA` rows. The root has ``root_lanes`` shards.

    ``contexts`` has one row per node, with its ``depth``, training token count (``total``), number of distinct next
    symbols (``followers``) and ``divergence`` from its ``parent`` in nats per token. Only ``retained`` nodes are
    states, and the parent of a state is always a state. The model's ``depth`` is the length of its longest state.
    """

    contexts: DataFrame
    lanes: DataFrame
    root_lanes: int
    training_tokens: int
    distinct_tokens: int
    depth: int
    discount: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        max_depth: int = 4,
        min_count: int = 20,
        min_divergence: float = 0.02,
        min_evidence: float = 7.0,
        discount: float = 0.9,
    ) -> SuffixTreeModel:
        """Fit the model on all tokens of ``text``: its words, with A to Z lowercased, and an end-of-text token.

        A context of up to ``max_depth`` tokens is retained, with all its suffixes, if it precedes at least
        ``min_count`` tokens and diverges from its suffix by at least ``min_divergence`` nats per token and
        ``min_evidence`` nats in total, which rarely happens by chance. Words are identified by 64-bit hashes.
        A model fitted on no documents treats all tokens as unknown.
        """
        if not (max_depth >= 0 and 0 < discount < 1 and min_count >= 2):
            raise ValueError(
                "discount must lie in (0, 1), max_depth must be at least 0 and min_count at least 2"
            )
        levels, num_root_shards = _count_levels(
            docs.select("text"), max_depth, min_count
        )
        shards = _union_all(levels)
        nodes = _compute_kl_divergences(shards, discount)
        is_informative = (col("divergence") >= min_divergence) & (
            col("divergence") * col("total") >= min_evidence
        )
        contexts = _with_ancestors(
            nodes.withColumn("retained", is_informative | (col("node") == 0)),
            len(levels),
        )
        # No node has more tokens or followers than the root, so those two maxima are the root's values.
        maxima = (
            contexts.filter("retained")
            .agg(F.max("total"), F.max("followers"), F.max("depth"))
            .first()
        )
        return cls(
            contexts,
            shards,
            num_root_shards,
            *(value or 0 for value in maxima),
            discount,
        )

    @property
    def counts(self) -> DataFrame:
        """One row per node and symbol. Below the root, a symbol is identified by its ID instead of its hash."""
        explode_expr = "inline(arrays_zip(symbols, counts)) AS (symbol, count)"
        return self.lanes.selectExpr("depth", "node", "parent", explode_expr)

    def score(
        self, docs: DataFrame, block_bytes: int = BATCH_BYTES, keep_text: bool = True
    ) -> DataFrame:
        """Add the :data:`SCORE_SCHEMA` columns to every document. A null or empty text has only the end-of-text token.

        ``base_score`` is the log10 probability under the root alone, with add-one smoothing. ``score``
        predicts each token from the longest state that ends before it, smoothed by absolute discounting toward that
        state's parent. ``mean_context`` is the mean length of those states.

        If ``keep_text`` is false, ``text`` is dropped from the result and no copy of the texts is stored.
        """
        max_depth = self.depth
        discount = self.discount
        smoothed_total = self.training_tokens + self.distinct_tokens + 1
        blocks = _build_tokenized_blocks(
            docs,
            create_scratch_folder(docs.sparkSession, "tokens"),
            block_bytes,
            keep_text,
        )
        level_messages = []
        link_channel = _create_slot_channel(blocks.limit, LINK_FIELDS)
        response_channel = _create_slot_channel(blocks.limit, _RESPONSE_FIELDS)
        transitions_per_depth = dict(
            self.contexts.groupBy("depth").agg(F.sum("followers")).collect()
        )
        for depth in range(max_depth + 1):
            prior_links = [messages.filter("is_link") for messages in level_messages]
            level_messages.append(
                persist_and_clean_shuffle(
                    _lookup_transition_counts(
                        blocks,
                        prior_links,
                        self.root_lanes,
                        self._facts(depth),
                        transitions_per_depth.get(depth, 0),
                    )
                )
            )

        def score_block(block: Block, received: pa.Table) -> Columns:
            tokens = _unpack_tokens(block)
            links = link_channel.open(received.filter(received["is_link"]))
            responses = response_channel.open(
                received.filter(pc.invert(received["is_link"]))
            )

            levels = iter_levels(tokens, links, max_depth)
            counts, followers = _unpack_responses(next(levels), responses)
            codes = tokens.codes.astype(np.intp)
            is_known = counts > 0
            base_probs = (counts + 1) / smoothed_total
            probs = base_probs.take(codes)
            context_lengths = np.zeros(len(codes), np.int16)
            for level in levels:
                # A node's total is the count of its incoming transition.
                incoming_slots = links.slot[level.reached]
                node_totals = counts.take(incoming_slots)
                node_followers = followers.take(incoming_slots)
                counts, followers = _unpack_responses(level, responses)
                node_sizes = level.node_sizes
                is_state = node_followers > 0
                in_state = is_state.repeat(node_sizes)
                node_sizes = node_sizes * is_state
                positions = level.positions[in_state]
                level_probs = probs.take(positions)
                level_probs *= (discount * node_followers).repeat(node_sizes)
                level_probs += np.maximum(counts - discount, 0).repeat(
                    np.diff(level.runs)
                )[in_state]
                level_probs /= node_totals.repeat(node_sizes)
                probs[positions], context_lengths[positions] = level_probs, level.depth
            return {
                "n_tokens": np.diff(tokens.offsets),
                "n_known": row_sums(is_known.take(codes), tokens.offsets),
                "base_score": row_sums(
                    np.log10(base_probs).take(codes), tokens.offsets
                ),
                "score": row_sums(np.log10(probs), tokens.offsets),
                "mean_context": row_sums(context_lengths, tokens.offsets)
                / np.diff(tokens.offsets),
            }

        scored = blocks.annotate(
            _route_to_blocks(_union_all(level_messages), blocks.limit),
            score_block,
            SCORE_SCHEMA,
        )
        return scored if keep_text else scored.drop("text")

    def _facts(self, depth: int) -> DataFrame:
        """Return one level's counts and, as rows with a non-null ``target``, the transitions on a path to a state."""
        counts = self.lanes.filter(col("depth") == depth).select(
            "address", "node", "symbols", "counts", "numbers"
        )
        needed_nodes = self.contexts.filter((col("depth") == depth + 1) & col("needed"))
        followers_expr = "IF(retained, followers, 0) AS followers"
        targets = needed_nodes.selectExpr(
            "address",
            "prefix AS node",
            "symbol",
            "node AS target",
            "total",
            followers_expr,
        )
        return counts.unionByName(targets, allowMissingColumns=True)


def _key(nodes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    return nodes.astype(np.uint64) * GOLDEN_RATIO_64 + symbols.view(np.uint64)


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)


def _create_slot_channel(num_bins: int, fields: dict[str, type]) -> ShuffleChannel:
    return ShuffleChannel(num_bins, fields, rising=["slot"])


def _build_tokenized_blocks(
    docs: DataFrame,
    folder: str,
    block_bytes: int = BATCH_BYTES,
    keep_text: bool = False,
) -> BlockStore:
    """Build blocks that store their tokens, so that each text is tokenized once rather than at every level."""

    def tokenize_batch(rows: pa.RecordBatch) -> pa.RecordBatch:
        enable_memory_reuse()
        texts = rows["text"] if keep_text else pa.nulls(len(rows), rows["text"].type)
        return pa.record_batch(
            {"row": rows["row"], "text": texts},
            metadata=TokenizedTexts.of(TextArray.of(rows["text"])).pack(),
        )

    return BlockStore.bucketed(docs, f"{folder}/rows", block_bytes, tokenize_batch)


def _unpack_tokens(block: Block) -> TokenizedTexts:
    enable_memory_reuse()
    return TokenizedTexts.unpack(block.rows.schema.metadata)


def _unpack_responses(
    level: TreeLevel, responses: SimpleNamespace
) -> tuple[np.ndarray, np.ndarray]:
    """Return the level's counts and followers indexed by slot, with 0 for slots that received no response."""
    (counts, followers), level_indices = np.zeros(
        (2, len(level)), np.int64
    ), np.flatnonzero(responses.depth == level.depth)
    slots = responses.slot.take(level_indices).astype(np.intp)
    counts[slots], followers[slots] = responses.count.take(
        level_indices
    ), responses.followers.take(level_indices)
    return counts, followers


def _build_requests(
    blocks: BlockStore,
    prior_messages: list[DataFrame],
    num_root_shards: int,
    channel: ShuffleChannel,
    get_extra_columns: Callable[..., Columns],
) -> DataFrame:
    """Build requests for the transitions on the level after ``prior_messages``, with fields from ``get_extra_columns``.

    Each block deduplicates its transitions, so a frequent word costs no more than a rare one.
    """
    depth = len(prior_messages)
    link_channel = _create_slot_channel(blocks.limit, LINK_FIELDS)

    def build_block_requests(
        block: Block, received: pa.Table | None = None
    ) -> pa.RecordBatch:
        tokens = _unpack_tokens(block)
        links = (
            link_channel.open(received.filter(received["is_link"])) if depth else None
        )
        levels = deque(iter_levels(tokens, links, depth), maxlen=2)
        columns = levels[-1].transitions(
            tokens, links, num_root_shards
        ) | get_extra_columns(tokens, levels, links, received)
        dest_bins = (
            get_shard_address(columns["node"], columns["lane"]) * channel.bins >> 32
        )
        slots = np.arange(len(dest_bins), dtype=np.int32)
        return channel.send(
            dest_bins, block=np.full_like(slots, block.number), slot=slots, **columns
        )

    if not depth:
        return channel.deliver(blocks.scan(build_block_requests, MESSAGE_SCHEMA))
    messages = _route_to_blocks(_union_all(prior_messages), blocks.limit)
    return channel.deliver(
        blocks.revisit(
            messages,
            lambda block, received: pa.table(build_block_requests(block, received)),
            MESSAGE_SCHEMA,
        )
    )


def _route_to_blocks(messages: DataFrame, block_limit: int) -> DataFrame:
    """Key link and response messages by the number of their destination block."""
    return _union_all(
        [
            _create_slot_channel(block_limit, fields)
            .deliver(messages.filter(col("is_link") == is_link))
            .withColumn("is_link", lit(is_link))
            for fields, is_link in ((LINK_FIELDS, True), (_RESPONSE_FIELDS, False))
        ]
    )


def _build_responses(
    channel: ShuffleChannel,
    depth: int,
    requests: SimpleNamespace,
    indices: np.ndarray,
    **payload: np.ndarray,
) -> pa.Table:
    """Build messages that send ``payload`` back to the blocks that made the requests at ``indices``."""
    messages = channel.send(
        requests.block[indices],
        depth=np.full(len(indices), depth, np.int16),
        slot=requests.slot[indices],
        **payload,
    )
    return pa.table(messages).append_column(
        "is_link", pa.repeat("target" in payload, len(messages))
    )


def _count_levels(
    docs: DataFrame, max_depth: int, min_count: int
) -> tuple[list[DataFrame], int]:
    """Return the shards of all contexts with at least ``min_count`` occurrences, per depth, and the root's shard count.

    Pruning level by level misses no context, because dropping a context's last token never lowers its count.
    """
    spark = docs.sparkSession
    temp_folders = [create_scratch_folder(spark, "tokens")]
    try:
        blocks = _build_tokenized_blocks(docs, temp_folders[0])
        levels, level_messages, num_records = [], [], blocks.size / _BYTES_PER_REQUEST
        num_root_shards = get_shard_count(1 + int(num_records))
        while num_records:
            path = f"{create_scratch_folder(spark, 'level')}/rows"
            level_df = _count_level(
                blocks,
                level_messages,
                num_root_shards,
                num_records,
                max_depth,
                min_count,
            )
            level_df = persist_and_clean_shuffle(level_df, partial(_save_level, path))
            temp_folders += [f"{path}/kind=links", f"{path}/kind=answers"]
            shards = level_df.filter("kind = 'lanes'")
            levels.append(shards.select(ddl_to_arrow_schema(SHARD_SCHEMA).names))
            level_messages = [messages.filter("is_link") for messages in level_messages]
            level_messages.append(
                level_df.filter("kind <> 'lanes'").selectExpr(
                    "bin", "parcel", "kind = 'links' AS is_link"
                )
            )
            num_records = shards.agg(F.sum("going_on")).first()[0]
        return levels, num_root_shards
    finally:
        for folder in temp_folders:
            files.remove_own(spark, folder)


def _save_level(path: str, rows: DataFrame) -> DataFrame:
    """Write a level partitioned by ``kind``, separating shards from the links and responses needed only for fitting."""
    spark = rows.sparkSession
    kind = (
        when(isnull("bin"), "lanes").when(col("is_link"), "links").otherwise("answers")
    )
    # With enough concurrent writers, Spark skips sorting the rows by the partition column.
    with setting(spark, "spark.sql.maxConcurrentOutputFileWriters", 4):
        rows = rows.withColumn("kind", kind).drop("is_link")
        rows.write.options(**_LEVEL_WRITE_OPTIONS).parquet(path, partitionBy="kind")
    return spark.read.schema(rows.schema).parquet(path)


def _count_level(
    blocks: BlockStore,
    prior_messages: list[DataFrame],
    num_root_shards: int,
    num_records: float,
    max_depth: int,
    min_count: int,
) -> DataFrame:
    """Return the next level's :data:`SHARD_SCHEMA` rows, plus messages that send the blocks its targets and counts above 1.

    ``going_on`` is the number of a shard's tokens that continue to the following level.
    """
    depth = len(prior_messages)
    num_bins = get_bin_count(blocks.table.sparkSession, num_records, _RECORDS_PER_BIN)
    report_channel = _create_slot_channel(num_bins, _REPORT_FIELDS)
    schema = ddl_to_arrow_schema(f"{SHARD_SCHEMA}, going_on long")
    link_channel = _create_slot_channel(blocks.limit, LINK_FIELDS)
    response_channel = _create_slot_channel(blocks.limit, _RESPONSE_FIELDS)
    depth_bits = (max_depth - 1).bit_length()
    # Round up to whole bytes, which are then constant within a link message and take no space.
    origin_bits = 8 * math.ceil((num_bins.bit_length() + depth_bits) / 8)

    def aggregate_reports(messages: pa.Table) -> pa.Table:
        reports = report_channel.open(messages)
        keys, codes = factorize(mix64(_key(reports.node, reports.symbol)))
        report_indices = np.zeros(len(keys), np.int64)
        report_indices[codes] = np.arange(len(codes))
        counts = np.bincount(codes, reports.count).astype(np.int64)
        is_expanded = (counts >= min_count) & (depth < max_depth)
        if depth:
            is_expanded[is_expanded] = (
                reports.symbol[report_indices[is_expanded]] != END_SYMBOL
            )
        # Assign target IDs that are unique across bins and levels, with the smallest going to the most frequent targets.
        has_target = is_expanded | (depth == 0)
        target_ids = np.zeros(len(keys), np.int64)
        origin = int(reports.to[0]) << depth_bits | depth
        rarest_first = np.flatnonzero(has_target)[stable_argsort(counts[has_target])]
        target_ids[rarest_first] = (
            np.arange(len(rarest_first), 0, -1) << origin_bits | origin
        )
        if not depth:
            # The end-of-text symbol's ID equals its hash, so it can be recognized at every level.
            target_ids[reports.symbol[report_indices] == END_SYMBOL] = END_SYMBOL

        link_indices = np.flatnonzero(has_target.take(codes))
        repeat_indices = np.flatnonzero((counts > 1).take(codes))
        payload = {
            "target": target_ids.take(codes[link_indices]),
            "lanes": get_shard_count((counts * is_expanded).take(codes[link_indices])),
        }
        outgoing = [
            _build_responses(link_channel, depth, reports, link_indices, **payload)
        ]
        if depth < max_depth:
            payload = {
                "count": counts.take(codes[repeat_indices]),
                "followers": np.zeros_like(repeat_indices),
            }
            outgoing.append(
                _build_responses(
                    response_channel, depth, reports, repeat_indices, **payload
                )
            )
        shards = pa.table(
            _group_into_shards(
                depth, reports, report_indices, counts, target_ids, is_expanded
            ),
            schema,
        )
        return pa.concat_tables([shards, *outgoing], promote_options="default")

    def compute_block_counts(
        tokens: TokenizedTexts,
        levels: deque[TreeLevel],
        links: SimpleNamespace,
        received: pa.Table,
    ) -> Columns:
        parent_level, level = levels[0], levels[-1]
        if not depth:
            counts = np.bincount(tokens.codes, minlength=len(level))
            return {
                "count": counts,
                "parent": np.zeros_like(counts),
                "in_parent": np.zeros_like(counts),
            }
        responses = response_channel.open(
            received.filter(pc.invert(received["is_link"]))
        )
        counts = np.diff(level.runs)
        parent_slots = level.slots_in(parent_level, len(tokens.codes))
        return {
            "count": counts,
            "parent": parent_level.nodes(links)[parent_slots],
            "in_parent": _unpack_responses(parent_level, responses)[0][parent_slots],
        }

    reports_df = _build_requests(
        blocks, prior_messages, num_root_shards, report_channel, compute_block_counts
    )
    return reports_df.groupBy("bin").applyInArrow(
        aggregate_reports, f"{SHARD_SCHEMA}, going_on long, {_LEVEL_MESSAGE_SCHEMA}"
    )


def _group_into_shards(
    depth: int,
    reports: SimpleNamespace,
    report_indices: np.ndarray,
    counts: np.ndarray,
    target_ids: np.ndarray,
    is_expanded: np.ndarray,
) -> Columns:
    """Group the distinct transitions by node and shard. ``report_indices`` points to one representative report for each."""
    shard_keys = (reports.node * (int(reports.lane.max()) + 1) + reports.lane)[
        report_indices
    ]
    order = stable_argsort(shard_keys)
    offsets = run_offsets(shard_keys[order])
    report_indices = report_indices[order]
    counts = counts[order]
    target_ids = target_ids[order]
    first_indices = report_indices[offsets[:-1]]
    symbols = reports.symbol[report_indices]
    is_expanded = is_expanded[order]
    repeat_indices = np.flatnonzero(counts > 1)
    expanded_indices = np.flatnonzero(is_expanded)
    repeat_offsets = np.searchsorted(repeat_indices, offsets)
    expanded_offsets = np.searchsorted(expanded_indices, offsets)
    return {
        "depth": np.full(len(first_indices), depth),
        "node": reports.node[first_indices],
        "parent": reports.parent[first_indices],
        "address": get_shard_address(
            reports.node[first_indices], reports.lane[first_indices]
        ),
        "total": row_sums(counts, offsets),
        "followers": np.diff(offsets),
        "singles": np.diff(offsets - repeat_offsets),
        "symbols": to_list_array(symbols, offsets),
        "counts": to_list_array(counts, offsets),
        "repeats": to_list_array(counts[repeat_indices], repeat_offsets),
        "in_parent": to_list_array(
            reports.in_parent[report_indices[repeat_indices]], repeat_offsets
        ),
        "leading": to_list_array(symbols[expanded_indices], expanded_offsets),
        "targets": to_list_array(target_ids[expanded_indices], expanded_offsets),
        "numbers": (
            [None] * len(first_indices) if depth else to_list_array(target_ids, offsets)
        ),
        "going_on": row_sums(counts[expanded_indices], expanded_offsets),
    }


def _lookup_transition_counts(
    blocks: BlockStore,
    prior_messages: list[DataFrame],
    num_root_shards: int,
    lookup_df: DataFrame,
    num_transitions: int,
) -> DataFrame:
    """Look up each block's transitions on the next level, and return their counts and links as separate messages."""
    depth = len(prior_messages)
    num_records = blocks.size / _BYTES_PER_REQUEST + num_transitions
    num_bins = get_bin_count(lookup_df.sparkSession, num_records, _RECORDS_PER_BIN)
    request_channel = _create_slot_channel(num_bins, _REQUEST_FIELDS)
    link_channel = _create_slot_channel(blocks.limit, LINK_FIELDS)
    response_channel = _create_slot_channel(blocks.limit, _RESPONSE_FIELDS)

    def resolve_requests(messages: pa.Table, model_rows: pa.Table) -> pa.Table:
        requests = request_channel.open(messages)
        target_rows = model_rows.filter(pc.is_valid(model_rows["target"]))
        symbols, counts, symbol_ids = (
            _flatten_to_numpy(model_rows[name])
            for name in ("symbols", "counts", "numbers")
        )
        lengths = pc.list_value_length(model_rows["symbols"]).fill_null(0).to_numpy()
        model_keys = _key(model_rows["node"].to_numpy().repeat(lengths), symbols)
        model_indices = lookup_hash_indices(
            _key(requests.node, requests.symbol), model_keys
        )
        matched_indices = np.flatnonzero(model_indices >= 0)
        model_indices = model_indices.take(matched_indices).astype(np.intp)
        # Only counted transitions can have a target, so look up each once, regardless of how many blocks request it.
        target_indices = lookup_indices(
            model_keys,
            _key(target_rows["node"].to_numpy(), target_rows["symbol"].to_numpy()),
        ).take(model_indices)
        link_indices = np.flatnonzero(target_indices >= 0) if depth else slice(None)
        # The appended 0 is the default for transitions that lead to no state.
        target_ids, totals, followers = (
            np.append(target_rows[name].to_numpy(), 0)
            for name in ("target", "total", "followers")
        )
        target_ids = (
            target_ids.take(target_indices[link_indices])
            if depth
            else symbol_ids.take(model_indices)
        )
        return pa.concat_tables(
            [
                _build_responses(
                    link_channel,
                    depth,
                    requests,
                    matched_indices[link_indices],
                    target=target_ids,
                    lanes=get_shard_count(totals).take(target_indices[link_indices]),
                ),
                _build_responses(
                    response_channel,
                    depth,
                    requests,
                    matched_indices,
                    count=counts.take(model_indices),
                    followers=followers.take(target_indices),
                ),
            ]
        )

    requests_by_bin = _build_requests(
        blocks, prior_messages, num_root_shards, request_channel, lambda *_: {}
    ).groupBy("bin")
    lookup_by_bin = lookup_df.withColumn(
        "bin", shiftright(col("address") * num_bins, 32)
    ).groupBy("bin")
    return requests_by_bin.cogroup(lookup_by_bin).applyInArrow(
        resolve_requests, _LEVEL_MESSAGE_SCHEMA
    )


def _flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def _compute_kl_divergences(shards: DataFrame, discount: float) -> DataFrame:
    """Return each node with the Kullback-Leibler divergence of its next-symbol distribution from its parent's.

    Every token is scored with leave-one-out counts. Raw counts would make any context look informative, since
    most words follow it only once.
    """
    count = col("count")
    followers = col("followers")
    total = col("total")
    sum_exprs = [F.sum(name).alias(name) for name in ("total", "followers", "singles")]
    nodes = persist_and_clean_shuffle(
        shards.groupBy("node", "parent", "depth").agg(*sum_exprs), materialize
    )
    leave_one_out_total = greatest(total - 1, lit(1))
    node_totals = nodes.join(
        nodes.select(col("node").alias("parent"), leave_one_out_total.alias("above")),
        "parent",
    )
    repeats = (
        shards.filter("node > 0")
        .select("node", "repeats", "in_parent")
        .join(node_totals, "node")
    )
    explode_expr = "inline(arrays_zip(repeats, in_parent)) AS (count, parent_count)"
    exploded_repeats = repeats.selectExpr(
        "node", "total", "followers", "above", explode_expr
    )
    parent_prob = (col("parent_count") - 1) / col("above")
    log_ratio = log(
        ((count - 1 - discount) / parent_prob + discount * followers)
        / leave_one_out_total
    )
    gains = exploded_repeats.groupBy("node").agg(F.sum(count * log_ratio).alias("gain"))
    singleton_gain = col("singles") * log(
        discount * greatest(followers - 1, lit(1)) / leave_one_out_total
    )
    divergence = (coalesce("gain", lit(0.0)) + singleton_gain) / total
    incoming_transitions = shards.selectExpr(
        "node AS prefix",
        "address",
        "inline(arrays_zip(targets, leading)) AS (node, symbol)",
    )
    enriched_nodes = nodes.join(gains, "node", "left").join(
        incoming_transitions, "node", "left"
    )
    return persist_and_clean_shuffle(
        enriched_nodes.withColumn("divergence", divergence).drop("gain", "singles"),
        materialize,
    )


def _with_ancestors(nodes: DataFrame, num_levels: int) -> DataFrame:
    """Retain the suffixes of all retained nodes, and mark the nodes traversed to reach them as ``needed``."""
    processed_levels = []
    for depth in reversed(range(num_levels)):
        level = nodes.filter(col("depth") == depth).withColumn(
            "needed", col("retained")
        )
        if processed_levels:
            needed_children = processed_levels[-1].filter("needed")
            ancestors = needed_children.selectExpr(
                "stack(2, parent, retained, prefix, false) AS (node, kept)"
            )
            level = level.join(
                ancestors.groupBy("node").agg(F.max("kept").alias("kept")),
                "node",
                "left",
            )
            flag_columns = {
                "retained": expr("retained OR kept IS TRUE"),
                "needed": expr("needed OR kept IS NOT NULL"),
            }
            level = level.withColumns(flag_columns).drop("kept")
        processed_levels.append(level)
    return persist_and_clean_shuffle(_union_all(processed_levels), materialize)
