"""Utilities for running vectorized Python on size-bounded batches of rows inside Spark tasks."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tillwatch
from tillwatch.llm.arrays import slice_by_size
from tillwatch.sources import files
from tillwatch.sources.scratch import Materializer, checkpoint, create_scratch_folder

BATCH_BYTES = 4 * 2**20
# Added to every row's size, so that a batch of empty texts is also bounded.
ROW_OVERHEAD_BYTES = 64

_SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_contexts_with_package = WeakSet()

# Result columns by name.
Columns = Mapping[str, np.ndarray | pa.Array | list]


def write_shared_file(spark: SparkSession, suffix: str, content: bytes) -> str:
    """Write a uniquely named file to the shared scratch folder and return its fully qualified path."""
    path = f"{create_scratch_folder(spark, 'file')}/{uuid.uuid4().hex}{suffix}"
    files.write_bytes(spark, path, content)
    file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors once per application, so that it need not be installed there."""
    if spark.sparkContext in _contexts_with_package:
        return
    package_root = Path(tillwatch.__file__).parent
    buffer = io.BytesIO()
    if package_root.is_dir():
        with zipfile.ZipFile(buffer, "w") as archive:
            for module_path in package_root.rglob("*.py"):
                archive.writestr(
                    module_path.relative_to(package_root.parent).as_posix(),
                    module_path.read_bytes(),
                )
        spark.sparkContext.addPyFile(
            write_shared_file(spark, ".zip", buffer.getvalue())
        )
    _contexts_with_package.add(spark.sparkContext)


@contextmanager
def setting(spark: SparkSession, name: str, value: int | bool) -> Iterator[None]:
    """Temporarily override a Spark session config, restoring the previous value on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def persist_and_clean_shuffle(
    df: DataFrame, materializer: Materializer = checkpoint
) -> DataFrame:
    """Materialize a DataFrame in the shared scratch folder and let Spark clean up its upstream shuffle files."""
    with setting(df.sparkSession, _SHUFFLE_CLEANUP_CONFIG_KEY, True):
        # Spark reads this config when a DataFrame is created, so create a new one with select("*").
        return materializer(df.select("*"))


def text_bytes() -> Column:
    return col("text").cast("string").cast("binary")


def pack_row() -> Column:
    """Pack all columns into a single ``row`` struct to avoid name collisions with an operator's temporary columns."""
    return struct("*").alias("row")


def unpack_row(df: DataFrame) -> DataFrame:
    """Reverse :func:`pack_row`. Other columns are appended after the struct's fields and replace any of the same name."""
    added_columns = [name for name in df.columns if name != "row"]
    passthrough_columns = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_columns
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in passthrough_columns), *added_columns
    )


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _estimate_row_sizes(strings: pa.Array) -> np.ndarray:
    return (
        pc.binary_length(strings).fill_null(0).to_numpy().astype(np.int64)
        + ROW_OVERHEAD_BYTES
    )


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches that hold up to ``max_bytes`` of ``column``, or a single oversized value."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        row_sizes = _estimate_row_sizes(batch[column])
        for chunk in slice_by_size(row_sizes, max_bytes // 8):
            chunk_bytes = row_sizes[chunk].sum()
            if buffer and buffered_bytes + chunk_bytes > max_bytes:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
            buffer.append(batch[chunk])
            buffered_bytes += chunk_bytes
    if buffer:
        yield pa.concat_batches(buffer)
    # The Python worker outlives its task and would otherwise hold on to its peak memory while idle.
    pa.default_memory_pool().release_unused()


def annotate(
    docs: DataFrame, compute: Callable[[pa.Array], Columns], ddl: str
) -> DataFrame:
    """Add the columns that ``compute`` derives from a batch of UTF-8 texts. Other columns stay in the JVM."""
    ship_package(docs.sparkSession)
    schema = ddl_to_arrow_schema(ddl)

    def annotate_batch(texts: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(compute(texts[chunk]), schema)
            for chunk in slice_by_size(_estimate_row_sizes(texts), BATCH_BYTES)
        ]
        return pa.concat_batches(batches).to_struct_array()

    # Mark the UDF as nondeterministic so that a filter on its result does not evaluate it a second time.
    annotate_udf = arrow_udf(annotate_batch, ddl).asNondeterministic()
    return unpack_row(
        docs.select(pack_row(), annotate_udf(text_bytes()).alias("added")).select(
            "row", "added.*"
        )
    )
