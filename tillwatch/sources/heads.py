"""Head samples of CSV exports, for previewing the data without a full scan.

Spark cannot stop a scan at a byte offset, so the leading bytes are copied and then read as regular exports.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import unquote

from pyspark.sql import SparkSession

from tillwatch.sources import exports, files
from tillwatch.sources.scratch import create_local_dataframe, create_scratch_folder

# The copy runs on the driver. Above this size, a full parallel scan is more efficient.
MAX_SAMPLE_BYTES = 128 * 2**20
_GROWTH_FACTOR = 4
_COMPRESSED_EXTENSIONS = (".gz", ".bz2", ".deflate", ".lz4", ".snappy", ".zst", ".zstd")


def iter_head_samples(
    spark: SparkSession, path: str, sample_bytes: int
) -> Iterator[str]:
    """Yield folders of increasingly large head samples, starting at about ``sample_bytes``, then ``path`` itself."""
    root = exports.get_scan_root(spark, path)
    file_records = [
        {"file_path": name} for name in exports.scan_text(spark.read, path).inputFiles()
    ]
    files_df = create_local_dataframe(spark, file_records, "file_path string").select(
        *exports.export_file_columns(root), "file_path"
    )
    sorted_paths = [file_path for *_, file_path in sorted(files_df.collect())]
    while sample_bytes <= MAX_SAMPLE_BYTES and (
        sample_dir := _copy_head_sample(spark, sorted_paths, root, sample_bytes)
    ):
        yield sample_dir
        sample_bytes *= _GROWTH_FACTOR
    yield path


def _copy_head_sample(
    spark: SparkSession, file_paths: list[str], root: str, sample_bytes: int
) -> str | None:
    """Copy about ``sample_bytes`` to a scratch folder, truncating at a line boundary. Compressed files are copied whole.

    Return the folder, or None if the entire input fits in ``sample_bytes`` or a compressed file is too large to copy.
    """
    file_sizes = {}
    for file_path in file_paths:
        fs, hadoop_path = files.resolve_hadoop_path(spark, unquote(file_path))
        file_sizes[file_path] = fs.getFileStatus(hadoop_path).getLen()
        if (excess_bytes := sum(file_sizes.values()) - sample_bytes) > 0:
            break
    else:
        return None
    last_path = file_path
    can_truncate = not file_path.endswith(_COMPRESSED_EXTENSIONS)
    if not can_truncate and file_sizes[last_path] > MAX_SAMPLE_BYTES:
        return None
    sample_dir = create_scratch_folder(spark, "head")
    for file_path, file_size in file_sizes.items():
        should_truncate = can_truncate and file_path == last_path
        content = files.read_bytes(
            spark,
            unquote(file_path),
            file_size - excess_bytes if should_truncate else file_size,
        )
        content = content[: content.rfind(b"\n") + 1] if should_truncate else content
        files.write_bytes(
            spark, f"{sample_dir}/{unquote(file_path.partition(root)[2])}", content
        )
    return sample_dir
