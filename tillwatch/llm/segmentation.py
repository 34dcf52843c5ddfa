"""SentencePiece encoding by sampling without replacement, for subword regularization, and decoding.

Adding Gumbel noise to the log probability of every segmentation and taking the top k yields a sample without
replacement (Kool, van Hoof and Welling, 2019). A* search finds them top-down (Maddison, Tarlow and Minka, 2014):
the score of a set of paths is its maximum perturbed score, which can be sampled from the set's total probability alone.
"""

from __future__ import annotations

import heapq
import itertools
import math
import random
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit, make_valid_utf8, struct, xxhash64

from tillwatch.llm.arrays import slice_by_size, to_list_array, mix64, lengths_to_offsets
from tillwatch.llm.lattice import PROBABILITY_SCALE, Lattice, Vocabulary, vocabulary_for
from tillwatch.llm.tasks import (
    ddl_to_arrow_schema,
    rebatch_by_size,
    ship_package,
    text_bytes,
    unpack_row,
)
from tillwatch.llm.texts import TextArray

SAMPLE_SCHEMA = "sample int, ids array<int>, log_prob double, log_inclusion double"


class _Path(NamedTuple):
    """A path through the lattice. ``surprisals[i]`` is the negative log probability of the first ``i`` edges."""

    edges: np.ndarray
    surprisals: np.ndarray

    @property
    def log_prob(self) -> float:
        return -self.surprisals.item(-1)


class _Subtree(NamedTuple):
    """All paths that start with the edges in ``prefix``, which end at ``position``."""

    log_mass: float
    prefix: list[int]
    position: int


class _PathDeviations(NamedTuple):
    """All paths that first deviate from an already sampled ``path`` at an edge index in ``[low, high)``."""

    path: _Path
    low: int
    high: int

    @property
    def share(self) -> float:
        """The probability of these paths, conditional on following ``path`` up to ``low``."""
        return -math.expm1(
            self.path.surprisals.item(self.low) - self.path.surprisals.item(self.high)
        )

    @property
    def log_mass(self) -> float:
        return (
            math.log(share) - self.path.surprisals.item(self.low)
            if (share := self.share) > 0
            else -math.inf
        )


class _AStarSearch:
    """Gumbel-perturbed A* search for one text. The priority queue holds disjoint sets of paths, each keyed by its
    cost: the negated perturbed score of its best path.

    The best path of a subtree is an ordinary random completion of its prefix. Completions are precomputed for the
    whole batch as ``walks``, so the search itself takes only a few steps per sample.
    """

    def __init__(self, lattice: Lattice, text: int, walks: list[np.ndarray], seed: int):
        self._lattice = lattice
        self._walks = walks
        self._random = random.Random(seed)
        self._start, self._stop = lattice.offsets[text : text + 2].tolist()
        self._agenda, self._serial = [], itertools.count()

    def run(self) -> tuple[list[_Path], float]:
        """Return up to one path per walk, best first, and the perturbed score of the best unsampled path."""
        sampled_paths = []
        self._add_worse(_Subtree(0.0, [], self._start), than=-math.inf)
        while self._agenda:
            cost, _, path_set = heapq.heappop(self._agenda)
            if isinstance(path_set, _PathDeviations) and not (
                path_set := self._narrow(path_set, cost)
            ):
                continue
            if len(sampled_paths) == len(self._walks):
                return sampled_paths, -cost
            sampled_paths.append(
                path := self._complete(path_set, self._walks[len(sampled_paths)])
            )
            self._add_worse(
                _PathDeviations(path, len(path_set.prefix), len(path.edges)), than=cost
            )
        return sampled_paths, -math.inf

    def _add_worse(self, path_set: _Subtree | _PathDeviations, than: float) -> None:
        """Enqueue a path set with a cost sampled from a truncated Gumbel distribution, bounded below by ``than``."""
        if (log_mass := path_set.log_mass) > -math.inf:
            low, high = sorted([than, -self._gumbel(log_mass)])
            heapq.heappush(
                self._agenda,
                (high + math.log1p(math.exp(low - high)), next(self._serial), path_set),
            )

    def _narrow(self, deviations: _PathDeviations, cost: float) -> _Subtree | None:
        """Sample the subtree containing the best deviation, weighted by probability mass, and requeue the rest."""
        lattice, (path, low, high) = self._lattice, deviations
        surprisal = path.surprisals.item(low) - math.log1p(
            -self._random.random() * deviations.share
        )
        depth = (
            min(int(path.surprisals.searchsorted(surprisal, side="right")), high) - 1
        )
        *prefix, original_edge = path.edges[: depth + 1].tolist()
        position = self._start + sum(map(lattice.length.item, prefix))
        prefix_log_prob = -path.surprisals.item(depth)
        subtrees = [
            _Subtree(
                prefix_log_prob + lattice.log_chance.item(edge),
                [*prefix, edge],
                position + lattice.length.item(edge),
            )
            for edge in lattice.edges_at(position)
            if edge != original_edge
        ]
        best = max(
            subtrees, key=lambda subtree: self._gumbel(subtree.log_mass), default=None
        )
        for path_set in (
            _PathDeviations(path, low, depth),
            _PathDeviations(path, depth + 1, high),
            *subtrees,
        ):
            if path_set is not best:
                self._add_worse(path_set, than=cost)
        return best

    def _complete(self, subtree: _Subtree, walk: np.ndarray) -> _Path:
        """Extend the prefix with random edges until it joins ``walk``, by the next word at the latest, then follow the walk."""
        lattice, edges, position = self._lattice, list(subtree.prefix), subtree.position
        while position < self._stop and walk.item(position) < 0:
            uniform = self._random.randrange(PROBABILITY_SCALE)
            edges.append(
                next(
                    edge
                    for edge in lattice.edges_at(position)
                    if uniform < lattice.limit.item(edge)
                )
            )
            position += lattice.length.item(edges[-1])
        walk_suffix = walk[position : self._stop]
        path = np.concatenate(
            [np.array(edges, np.int32), walk_suffix.compress(walk_suffix >= 0)]
        )
        surprisals = np.zeros(len(path) + 1)
        np.negative(lattice.log_chance.take(path).cumsum(), out=surprisals[1:])
        return _Path(path, surprisals)

    def _gumbel(self, location: float) -> float:
        return location - math.log(self._random.expovariate() or math.ulp(0))


def _log_inclusion_prob(log_prob: float, threshold: float) -> float:
    """Return the log probability that a path's perturbed score exceeds the threshold."""
    gap = log_prob - threshold
    return gap if gap < -30 else math.log(-math.expm1(-math.exp(min(gap, 30))))


@dataclass(frozen=True)
class Segmenter:
    """Sample and decode segmentations. ``model_path`` is a local SentencePiece model with byte fallback; it is
    serialized with the tasks.

    A segmentation's probability is proportional to the product of its pieces' probabilities raised to ``alpha``.
    """

    model_path: str
    samples: int = 2
    alpha: float = 0.5
    seed: int = 0

    def encode(self, docs: DataFrame, verify: bool = False) -> DataFrame:
        """Return one row per sampled segmentation of each full text, replacing ``text`` with :data:`SAMPLE_SCHEMA`.

        A text's samples are distinct and numbered from 1; there are fewer than requested only if no more exist.
        Weighting a sample by ``exp(log_prob - log_inclusion)`` gives unbiased estimates over all segmentations.
        Samples depend only on ``seed``, ``doc_id`` and the text, so retries and duplicate rows give identical results.
        A null or empty text has one sample with no ids. With ``verify``, a ``decodes_to_text`` column indicates
        whether the sample round-trips to the original text.
        """
        if self.samples < 1:
            raise ValueError("samples must be positive")
        ddl = f"{SAMPLE_SCHEMA}, decodes_to_text boolean" if verify else SAMPLE_SCHEMA
        model = self._model(docs.sparkSession)
        sample_schema = ddl_to_arrow_schema(ddl)

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_size(batches, "text"):
                vocabulary = vocabulary_for(model)
                texts = TextArray.of(batch["text"])
                text_indices, *columns = self._sample(
                    vocabulary, texts, batch["seed"].to_numpy()
                )
                if verify:
                    columns.append(
                        pc.equal(
                            vocabulary.spell(columns[1]),
                            texts.to_arrow().take(text_indices),
                        )
                    )
                yield pa.record_batch(columns, schema=sample_schema).add_column(
                    0, "row", batch["row"].take(text_indices)
                )

        passthrough = struct("*").dropFields("text").alias("row")
        input_df = docs.select(
            passthrough,
            text_bytes().alias("text"),
            xxhash64(lit(self.seed), "doc_id").alias("seed"),
        )
        return unpack_row(
            input_df.mapInArrow(
                encode_batches, f"{input_df.select('row').schema.toDDL()}, {ddl}"
            )
        )

    def decode(self, spark: SparkSession, ids: Column | str) -> Column:
        """Decode an array of ids to text, returning null for a null array. Control, unknown and null ids are skipped.

        Decoding a sample reproduces its text exactly. Invalid UTF-8 bytes become replacement characters.
        """
        model = self._model(spark)

        def decode_batch(id_lists: pa.Array) -> pa.Array:
            lengths = id_lists.value_lengths().fill_null(0).to_numpy()
            return pa.concat_arrays(
                [
                    vocabulary_for(model).spell(id_lists[chunk])
                    for chunk in slice_by_size(lengths, 2**20)
                ]
            )

        return make_valid_utf8(arrow_udf(decode_batch, "binary")(ids).cast("string"))

    def _model(self, spark: SparkSession) -> bytes:
        """Read and validate the model on the driver, so that an unsupported one fails before any task starts."""
        ship_package(spark)
        model = Path(self.model_path).read_bytes()
        vocabulary_for(model)
        return model

    def _sample(
        self, vocabulary: Vocabulary, texts: TextArray, seeds: np.ndarray
    ) -> list:
        """Sample segmentations and return their text indices, followed by the :data:`SAMPLE_SCHEMA` columns."""
        if vocabulary.prefix:
            non_empty = texts.lengths > 0
            texts = TextArray(
                np.insert(texts.data, texts.offsets[:-1][non_empty], 0x20),
                lengths_to_offsets(texts.lengths + non_empty),
            )
        lattice = Lattice(vocabulary, texts, self.alpha)
        rows = []
        walks = [
            lattice.walk(mix64(seeds + sample_index))
            for sample_index in range(self.samples)
        ]
        for text_index, seed in enumerate(seeds.view(np.uint64).tolist()):
            paths, threshold = _AStarSearch(lattice, text_index, walks, seed).run()
            for rank, path in enumerate(paths, 1):
                ids = lattice.piece.take(path.edges)
                rows.append(
                    (
                        text_index,
                        rank,
                        ids,
                        path.log_prob,
                        _log_inclusion_prob(path.log_prob, threshold),
                    )
                )
        text_indices, ranks, ids, log_probs, log_inclusions = map(
            list, zip(*rows, strict=True)
        )
        return [
            text_indices,
            ranks,
            to_list_array(np.concatenate(ids), lengths_to_offsets([*map(len, ids)])),
            log_probs,
            log_inclusions,
        ]
