"""URL allowlists and blocklists, indexed as a memory-mapped, sorted array of 64-bit xxhash digests."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    left,
    lit,
    octet_length,
    pmod,
    raise_error,
    regexp_count,
    regexp_extract,
    struct,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)

from tillwatch.llm.arrays import concat_ranges, run_offsets
from tillwatch.llm.tasks import (
    ship_package,
    persist_and_clean_shuffle,
    pack_row,
    unpack_row,
)
from tillwatch.sources.files import resolve_hadoop_path
from tillwatch.sources.scratch import create_local_dataframe, create_scratch_folder

ALLOW, BLOCK = "allow", "block"
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"
# Fixed overhead per rule: a digest, a string offset and a verdict.
_BYTES_PER_RULE = 13
_ARROW_MAGIC = "ARROW1"


class DigestArray:
    """A memory-mapped index shard. Its pages are loaded on demand and shared by all Python workers on a machine."""

    def __init__(self, path: str):
        entries = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
        self._digests = entries["digest"].to_numpy()
        self._rules = entries["rule"]
        self._allows = entries["allows"]

    def find(
        self, digests: np.ndarray, keys: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the keys that match a rule, and whether each matched rule is an allow rule.

        Digest matches are verified against the rule text to rule out hash collisions.
        """
        starts = np.searchsorted(self._digests, digests, side="left")
        match_counts = np.searchsorted(self._digests, digests, side="right") - starts
        key_indices = np.repeat(np.arange(len(digests)), match_counts)
        entry_indices = concat_ranges(starts, match_counts)
        is_match = pc.equal(
            keys.take(key_indices), self._rules.take(entry_indices)
        ).to_numpy(zero_copy_only=False)
        return key_indices[is_match], self._allows.take(
            entry_indices[is_match]
        ).to_numpy(zero_copy_only=False)


def create_rules_df(spark: SparkSession, rules: Iterable[tuple[str, str]]) -> DataFrame:
    """Create a DataFrame for :meth:`UrlFilter.build` from pairs such as ``("block", "example.com/ads/")``."""
    records = [{"verdict": verdict, "rule": rule} for verdict, rule in rules]
    return create_local_dataframe(spark, records, "verdict string, rule string")


@dataclass(frozen=True)
class UrlFilter:
    """A rule index: files keyed by digest modulo shard count, plus the rules' distinct host depths and path lengths."""

    files: dict[int, str]
    shards: int
    host_depths: list[int]
    path_lengths: list[int]

    @classmethod
    def build(
        cls,
        rules_df: DataFrame,
        file_bytes: int = 64 * 2**20,
        max_index_bytes: int | None = None,
    ) -> UrlFilter:
        """Index a DataFrame of ``verdict`` (allow or block) and ``rule`` (a host with an optional path prefix).

        Tasks hash and sort the rules, and write them to the shared folder as files of about ``file_bytes``.
        Spark copies all files to every machine's disk, so an index larger than ``max_index_bytes`` (if given) is
        rejected. Rows without a host are ignored. If a rule is listed with both verdicts, block takes precedence.
        """
        host = substring_index("rule", "/", 1)
        path = regexp_extract("rule", "(?s)/.*", 0)
        is_allowed = when(
            col("verdict").isin(ALLOW, BLOCK), col("verdict") == ALLOW
        ).otherwise(
            raise_error(
                concat(lit("the verdict must be allow or block in the rule "), "rule")
            )
        )
        normalized_df = rules_df.filter(host != "").select(
            concat(_ascii_lower(host), path).alias("rule"), is_allowed.alias("allows")
        )
        entries_df = persist_and_clean_shuffle(
            normalized_df.groupBy("rule").agg(F.min("allows").alias("allows"))
        )
        index_bytes, host_depths, path_lengths = entries_df.agg(
            coalesce(F.sum(octet_length("rule") + _BYTES_PER_RULE), lit(0)),
            collect_set(_host_depth(host)),
            collect_set(F.length(path)),
        ).first()
        if max_index_bytes is not None and index_bytes > max_index_bytes:
            raise ValueError(
                f"the rules need {index_bytes} bytes of disk on every executor; raise max_index_bytes"
            )
        num_shards = index_bytes // file_bytes + 1
        return cls(
            _distribute_index_files(entries_df, num_shards),
            num_shards,
            sorted(host_depths),
            sorted(path_lengths),
        )

    def judge(self, pages_df: DataFrame, default: str = ALLOW) -> DataFrame:
        """Add the ``host`` and ``path`` of each ``url``, the matching ``rule`` (or null) and the ``verdict``.

        The host spans from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path
        follows it, up to a ``?`` or ``#``. Both are empty for a null URL or one without ``://``. A rule matches its
        host and all subdomains when its path is a prefix of the URL's path. The longest rule takes precedence, with
        ties broken by the longer host. If no rule matches, the verdict is ``default``. Rows are evaluated
        independently, with no shuffle.
        """
        if default not in (ALLOW, BLOCK):
            raise ValueError("the default verdict must be allow or block")
        ship_package(pages_df.sparkSession)

        def match_rules(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            digest_arrays = {
                shard: DigestArray(SparkFiles.get(file_name))
                for shard, file_name in self.files.items()
            }
            return (
                self._longest_rules(digest_arrays, candidates) for candidates in batches
            )

        url = coalesce(col("url").cast("string"), lit(""))
        host = _ascii_lower(regexp_extract(url, _URL_PARTS_PATTERN, 1))
        path = regexp_extract(url, _URL_PARTS_PATTERN, 2)
        parsed_df = pages_df.select(pack_row(), host.alias("host"), path.alias("path"))
        # Spark cannot plan a Python UDF whose argument contains lambdas; explode() keeps them in separate operators.
        candidates_df = parsed_df.withColumn(
            "candidates", explode(array(self._candidates()))
        )
        match = arrow_udf(
            match_rules, "rule string, allows boolean"
        ).asNondeterministic()("candidates")
        verdict = (
            when(col("match.allows"), ALLOW)
            .when(~col("match.allows"), BLOCK)
            .otherwise(default)
        )
        result_df = candidates_df.withColumn("match", match).select(
            *parsed_df.columns, "match.rule", verdict.alias("verdict")
        )
        return unpack_row(result_df)

    def _candidates(self) -> Column:
        """Build a lookup key (host suffix plus path prefix) and digest for each indexed host depth and path length.

        Keys with shorter hosts come first.
        """
        host, path = col("host"), col("path")
        depths = F.filter(
            lit(self.host_depths).cast("array<int>"),
            lambda depth: depth <= _host_depth(host),
        )
        lengths = F.filter(
            lit(self.path_lengths).cast("array<int>"),
            lambda length: length <= F.length(path),
        )

        def build_keys(depth: Column) -> Column:
            suffix = call_function("substring_index", host, lit("."), -depth)
            return transform(lengths, lambda length: concat(suffix, left(path, length)))

        candidates = flatten(transform(depths, build_keys))
        return transform(
            candidates,
            lambda key: struct(xxhash64(key).alias("digest"), key.alias("key")),
        )

    def _longest_rules(
        self, digest_arrays: dict[int, DigestArray], candidates: pa.ListArray
    ) -> pa.Array:
        digests, keys = candidates.flatten().flatten()
        digests = digests.to_numpy()
        is_match, is_allowed = np.zeros((2, len(keys)), bool)
        for shard, digest_array in digest_arrays.items():
            key_indices = np.flatnonzero(digests % self.shards == shard)
            shard_hits, verdicts = digest_array.find(
                digests[key_indices], keys.take(key_indices)
            )
            is_match[key_indices[shard_hits]], is_allowed[key_indices[shard_hits]] = (
                True,
                verdicts,
            )
        hits = np.flatnonzero(is_match)
        row_indices = np.repeat(
            np.arange(len(candidates)), candidates.value_lengths().to_numpy()
        )[hits]
        longest_hits = np.lexsort(
            [pc.utf8_length(keys.take(hits)).to_numpy(), row_indices]
        )[run_offsets(row_indices)[1:] - 1]
        best_indices = np.full(len(candidates), -1)
        best_indices[row_indices[longest_hits]] = hits[longest_hits]
        best_indices = pa.array(best_indices, mask=best_indices < 0)
        return pa.StructArray.from_arrays(
            [keys.take(best_indices), pa.array(is_allowed).take(best_indices)],
            ["rule", "allows"],
        )


def _ascii_lower(text: Column) -> Column:
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _host_depth(host: Column) -> Column:
    return regexp_count(host, lit(r"\.")) + 1


def _distribute_index_files(entries_df: DataFrame, num_shards: int) -> dict[int, str]:
    """Distribute one uncompressed Arrow file per shard to all current and future executors, and return the file names.

    Spark's text writer is used because it supports any file system and commits only one attempt per task.
    Each file is written as a single line, and the line separator supplies the trailing Arrow magic bytes.
    """
    spark, file_names = entries_df.sparkSession, {}

    def serialize_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_file(sink, batches[0].schema) as writer:
                writer.write_batch(pa.concat_batches(batches))
            yield pa.record_batch(
                {"line": [sink.getvalue()[: -len(_ARROW_MAGIC)].to_pybytes()]}
            )

    hashed_df = entries_df.withColumn("digest", xxhash64("rule"))
    folder = f"{create_scratch_folder(spark, 'index')}/shards"
    sharded_df = hashed_df.repartitionById(
        num_shards, pmod("digest", lit(num_shards)).cast("int")
    ).sortWithinPartitions("digest")
    lines_df = sharded_df.mapInArrow(serialize_shard, "line binary").select(
        col("line").cast("string")
    )
    lines_df.write.text(folder, compression="none", lineSep=_ARROW_MAGIC)
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    for status in file_system.listStatus(hadoop_path):
        if (file_name := status.getPath().getName()).startswith(
            "part-"
        ) and status.getLen():
            spark.sparkContext.addFile(status.getPath().toString())
            file_names[int(file_name.split("-")[1])] = file_name
    return file_names
