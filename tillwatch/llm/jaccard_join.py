"""Exact Jaccard similarity self-join on word shingle sets, using a token-group matrix (Li, Yu and Koudas, 2021).

1. Count shingles across the corpus. A document with too many shingles unique to it cannot match any other.
2. Collapse sets that have the same size and the same shared shingles, since they are equally similar to every other
   set. This handles any number of exact duplicates, and of templates that differ only in a name or a date. Then
   put similar sets into groups of bounded size, each stored with its union.
3. Generate candidates by prefix filtering: two matching sets must share one of their few rarest shingles. The
   token-group matrix over those shingles identifies the groups that can contain a match, so shared boilerplate
   produces no candidate pairs.
4. Verify candidates. A set's overlap with a group's union gives an upper bound on its similarity to every member.
   Only groups that pass are compared member by member, and their matches are emitted as edge summaries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from tillwatch.llm.arrays import (
    count_pairs,
    factorize,
    to_list_array,
    offsets_to_row_indices,
    row_sums,
)
from tillwatch.llm.blocks import Block, BlockStore, DistributedCounter
from tillwatch.llm.components import EDGE_SUMMARY_SCHEMA, label_components
from tillwatch.llm.parcels import MESSAGE_SCHEMA
from tillwatch.llm.tasks import (
    BATCH_BYTES,
    ddl_to_arrow_schema,
    persist_and_clean_shuffle,
)
from tillwatch.llm.texts import TextArray, EncodedWords
from tillwatch.llm.token_groups import TOKEN_GROUP_SCHEMA, TokenGroup

# A node id packs a document's block number and row index. The last four fields are null if it cannot have a match.
_SHINGLE_SET_SCHEMA = "node long, doc_id long, n_shingles long, digest binary, family long, shared array<long>, probes array<long>"
# Estimate used only for sizing bins.
_BYTES_PER_SHINGLE = 6


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``percent``.

    Words are split on ASCII whitespace, with A to Z lowercased. A text with fewer than ``width`` words has a single
    shingle containing all of them; a null text, or one without words, has no shingles and matches nothing. Shingles
    are compared by 64-bit hash. Groups are capped at roughly ``group_members`` sets and ``group_shingles`` shingles;
    these limits and ``block_bytes`` affect only how the work is partitioned.
    """

    width: int = 5
    percent: int = 80
    group_members: int = 1024
    group_shingles: int = 2**18
    block_bytes: int = BATCH_BYTES

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "width must be positive, and percent above 0 and at most 100"
            )

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id``, ``n_links`` and ``kept`` for every row.

        ``component_id`` is the smallest id in the row's connected component, and is null only if all its ids are.
        ``n_links`` counts the directly linked rows. Exactly one row per component, with that smallest id, is marked
        ``kept``, even if ids are duplicated.
        """
        return self._classes(
            BlockStore.of(docs.select("doc_id", "text"), self.block_bytes)
        ).drop("node")

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Return the rows that :meth:`classes` marks as ``kept``, with all their columns."""
        blocks = BlockStore.of(docs, self.block_bytes)
        location_cols = [
            shiftright("node", 32).alias("bin"),
            col("node").bitwiseAND(0xFFFFFFFF).alias("place"),
        ]
        return blocks.without(
            persist_and_clean_shuffle(
                self._classes(blocks).filter("NOT kept").select(*location_cols)
            )
        )

    def _classes(self, blocks: BlockStore) -> DataFrame:
        shingle_sets = persist_and_clean_shuffle(self._sets(blocks))
        candidates = shingle_sets.filter("digest IS NOT NULL")
        sort_key = struct(col("doc_id").isNull().alias("nameless"), "doc_id", "node")
        nodes = persist_and_clean_shuffle(
            candidates.groupBy("digest").agg(
                F.min("node").alias("node"),
                count("*").alias("copies"),
                F.min(sort_key).alias("leader"),
                F.min("family").alias("family"),
                F.min("n_shingles").alias("size"),
                F.min(size("shared")).alias("overlap"),
            )
        )
        groups = persist_and_clean_shuffle(self._groups(candidates, nodes))
        # Collapsed sets overlap only in their shared shingles, which may be too few for them to match each other.
        below_threshold = expr(
            f"100L * overlap < {self.percent:d} * (2 * size - overlap)"
        )
        n_links = col("n_links") - when(below_threshold, col("copies") - 1).otherwise(0)
        labels = label_components(nodes, self._links(groups)).select(
            "digest", "leader", n_links.alias("n_links")
        )
        doc_cols = ["node", "doc_id", "n_shingles"]
        singletons = shingle_sets.filter("digest IS NULL").select(
            *doc_cols, sort_key.alias("leader"), lit(0).alias("n_links")
        )
        leader = (
            when(col("n_links") > 0, col("leader")).otherwise(sort_key).alias("leader")
        )
        labeled = (
            candidates.join(persist_and_clean_shuffle(labels), "digest")
            .select(*doc_cols, leader, "n_links")
            .union(singletons)
        )
        is_leader = col("node") == col("leader.node")
        return labeled.select(
            *doc_cols,
            col("leader.doc_id").alias("component_id"),
            "n_links",
            is_leader.alias("kept"),
        )

    def _sets(self, blocks: BlockStore) -> DataFrame:
        counter = DistributedCounter.over(blocks, blocks.size / _BYTES_PER_SHINGLE)
        schema = ddl_to_arrow_schema(_SHINGLE_SET_SCHEMA)

        def request_counts(block: Block) -> pa.RecordBatch:
            tokens, codes, _ = self._shingle_sets(block.texts)
            return counter.ask(
                block.number, np.arange(len(tokens)), np.bincount(codes), tokens
            )

        def build_set_rows(block: Block, messages: pa.Table) -> pa.Table:
            (tokens, codes, offsets), responses = self._shingle_sets(
                block.texts
            ), counter.answers.open(messages)
            doc_freqs = np.bincount(responses.slot, responses.total, len(tokens))[codes]
            sizes = np.diff(offsets)
            signatures = [(None,) * 4] * len(sizes)
            for doc_index in np.flatnonzero(
                (sizes > 0)
                & (100 * row_sums(doc_freqs > 1, offsets) >= self.percent * sizes)
            ):
                doc_slice = slice(offsets[doc_index], offsets[doc_index + 1])
                signatures[doc_index] = self._describe_set(
                    tokens[codes[doc_slice]].view(np.int64), doc_freqs[doc_slice]
                )
            nodes = (block.number << 32) + np.arange(len(sizes))
            doc_ids = block.rows["row"].field("doc_id").cast(pa.int64())
            return pa.table(
                [nodes, doc_ids, sizes, *map(list, zip(*signatures, strict=True))],
                schema=schema,
            )

        return blocks.revisit(
            counter.repeated(blocks.scan(request_counts, MESSAGE_SCHEMA)),
            build_set_rows,
            _SHINGLE_SET_SCHEMA,
        )

    def _shingle_sets(
        self, texts: TextArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted distinct shingles, each text's set as indices into them, and the per-set offsets."""
        shingles, offsets = EncodedWords.of(texts.lower()).shingles(self.width)
        tokens, codes = factorize(shingles)
        text_indices, codes, _ = count_pairs(offsets_to_row_indices(offsets), codes)
        return tokens, codes, np.searchsorted(text_indices, np.arange(len(offsets)))

    def _describe_set(
        self, tokens: np.ndarray, doc_freqs: np.ndarray
    ) -> tuple[bytes, int, np.ndarray, np.ndarray]:
        """Return a set's digest, family, shared tokens and probes.

        The probes are the shared tokens in its prefix: its rarest tokens, one more than a matching set can be missing.
        The family is a bucketing key: a max-hash of the remaining tokens, which similar sets are likely to share.
        """
        rarest_first = np.argsort(doc_freqs, kind="stable")
        max_missing = len(tokens) * (100 - self.percent) // 100
        prefix = rarest_first[: max_missing + 1]
        shared = tokens[doc_freqs > 1]
        probes = tokens[prefix[doc_freqs[prefix] > 1]]
        return (
            xxhash.xxh3_128_digest(shared, seed=len(tokens)),
            tokens[rarest_first[max_missing:]].max(),
            shared,
            probes,
        )

    def _groups(self, shingle_sets: DataFrame, nodes: DataFrame) -> DataFrame:
        """Return one row per group, salting large families to split them into several groups."""

        def build_group(members: pa.Table) -> pa.Table:
            fields = {
                **vars(TokenGroup.of(members)),
                "probes": pc.list_flatten(members["probes"]).unique(),
            }
            return pa.table(
                {
                    name: to_list_array(values, [0, len(values)])
                    for name, values in fields.items()
                }
            )

        n_parts = ceil(
            greatest(
                count("*") / self.group_members, F.sum("size") / self.group_shingles
            )
        )
        large_families = persist_and_clean_shuffle(
            nodes.groupBy("family").agg(n_parts.alias("parts")).filter("parts > 1")
        )
        salt = pmod(xxhash64("digest"), coalesce("parts", lit(1))).alias("part")
        salted_nodes = nodes.join(large_families, "family", "left").select(
            "node", "copies", "family", salt
        )
        members = salted_nodes.join(
            shingle_sets.select("node", "n_shingles", "shared", "probes"), "node"
        )
        groups = members.groupBy("family", "part").applyInArrow(
            build_group, f"{TOKEN_GROUP_SCHEMA}, probes array<long>"
        )
        content = struct(*groups.drop("probes").columns)
        return groups.select(
            array_min("nodes").alias("group"), "probes", content.alias("content")
        )

    def _links(self, groups: DataFrame) -> DataFrame:
        def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if summaries := list(
                    filter(None, map(self._search_pair, batch["left"], batch["right"]))
                ):
                    yield pa.concat_batches(summaries)

        def alias_groups(side: str) -> DataFrame:
            return groups.select(
                col("group").alias(f"{side}_group"), col("content").alias(side)
            )

        size_bounds = [
            array_min("content.sizes").alias("least"),
            array_max("content.sizes").alias("most"),
        ]
        matrix = (
            groups.select("group", *size_bounds, "probes")
            .withColumn("token", explode("probes"))
            .drop("probes")
        )
        candidates = (
            matrix.alias("a")
            .join(matrix.alias("b"), "token")
            .filter(col("a.group") < col("b.group"))
            .filter(
                100 * least("a.most", "b.most")
                >= self.percent * greatest("a.least", "b.least")
            )
            .select(
                col("a.group").alias("left_group"), col("b.group").alias("right_group")
            )
            .distinct()
        )
        cross_group = (
            candidates.join(alias_groups("left"), "left_group")
            .join(alias_groups("right"), "right_group")
            .select("left", "right")
        )
        within_group = (
            alias_groups("left").filter(size("left.nodes") > 1).select("left")
        )
        return cross_group.unionByName(
            within_group, allowMissingColumns=True
        ).mapInArrow(verify_pairs, EDGE_SUMMARY_SCHEMA)

    def _search_pair(
        self, left: pa.StructScalar, right: pa.StructScalar
    ) -> pa.RecordBatch | None:
        if right.is_valid:
            return TokenGroup.read(left).links_to(TokenGroup.read(right), self.percent)
        return TokenGroup.read(left).inner_links(self.percent)
