"""File operations on any Hadoop-compatible file system (local, HDFS, object stores)."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

# Spark writes this marker once every task has committed.
SUCCESS_MARKER = "_SUCCESS"
# Metadata and temporary files written by Spark and Hadoop, plus the schema file of a report.
_SPARK_METADATA_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|_(common_)?metadata|_(committed|started)_.*|\.spark-staging.*|\..*\.crc"
    r"|_schema\.json"
)

_PARQUET_OPTIONS = {
    # Some clusters disable the success marker by default.
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
    # Each write task buffers one row group in memory that Spark cannot spill.
    "parquet.block.size": 32 * 2**20,
    # Smaller pages make page skipping more effective for filters on sorted columns.
    "parquet.page.row.count.limit": 5_000,
    # Dictionary encoding costs time and saves no space on ID and monetary columns.
    "parquet.enable.dictionary": False,
    "parquet.enable.dictionary#type": True,
    "parquet.enable.dictionary#file_name": True,
}


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_input(spark: SparkSession, path: str) -> None:
    if not exists(spark, path):
        raise FileNotFoundError(f"the input path does not exist: {path}")


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the folder has the success marker of a completed Spark write."""
    return exists(spark, f"{path}/{SUCCESS_MARKER}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_completed_folders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the subfolders that have a success marker."""
    fs, marker_glob = resolve_hadoop_path(spark, f"{folder}/*/{SUCCESS_MARKER}")
    return sorted(
        status.getPath().getParent().getName()
        for status in fs.globStatus(marker_glob) or []
    )


def find_first_data_file(spark: SparkSession, path: str) -> str | None:
    """Return the first file found at or under ``path`` that Spark would read, or None if there is none."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    statuses = fs.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        status = statuses.next()
        if not status.getPath().getName().startswith(("_", ".")):
            child = status.getPath().toString()
            if data_file := (
                child if status.isFile() else find_first_data_file(spark, child)
            ):
                return data_file
    return None


def list_hidden(spark: SparkSession, path: str) -> list[str]:
    """List the relative paths at or under ``path`` that Spark skips as hidden, excluding its own metadata files."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if fs.isFile(hadoop_path):
        return [name for name in [hadoop_path.getName()] if _is_hidden(name)]
    escaped_path, hidden_paths, depth = (
        re.sub(r"[][*?{}\\]", r"\\\g<0>", path.rstrip("/")),
        [],
        1,
    )

    def glob_at_depth(pattern: str) -> list:
        return (
            fs.globStatus(
                resolve_hadoop_path(
                    spark, f"{escaped_path}/{'*/' * (depth - 1)}{pattern}"
                )[1]
            )
            or []
        )

    while len(glob_at_depth("*")):
        for status in glob_at_depth("[_.]*"):
            *parents, name = status.getPath().toString().split("/")[-depth:]
            if (
                _is_hidden(name)
                and not _SPARK_METADATA_PATTERN.fullmatch(name)
                and not any(map(_is_hidden, parents))
            ):
                hidden_paths.append("/".join([*parents, name]))
        depth += 1
    return sorted(hidden_paths)


def _is_hidden(name: str) -> bool:
    return name.startswith(".") or (name.startswith("_") and "=" not in name)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. The target must not already exist."""
    fs, source_path = resolve_hadoop_path(spark, source)
    if exists(spark, target) or not fs.rename(
        source_path, resolve_hadoop_path(spark, target)[1]
    ):
        raise OSError(f"cannot move {source} to {target}")


def remove_own(spark: SparkSession, own_folder: str) -> None:
    """Recursively delete a folder. Use only for folders that the caller created in this run."""
    fs, hadoop_path = resolve_hadoop_path(spark, own_folder)
    fs.cancelDeleteOnExit(hadoop_path)
    fs.delete(hadoop_path, True)


def write_parquet(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by: str | None = None,
    compression: str | None = None,
) -> None:
    """Write a DataFrame as Parquet with a success marker."""
    df.write.options(**_PARQUET_OPTIONS).parquet(path, mode, partition_by, compression)


def save_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write a DataFrame as Parquet and read it back."""
    write_parquet(df, path, mode)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small metadata file."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str, count: int | None = None) -> bytes:
    """Read a small metadata file, or the first ``count`` bytes of any file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(
            stream.readAllBytes() if count is None else stream.readNBytes(count)
        )
    finally:
        stream.close()
