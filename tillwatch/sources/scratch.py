"""Scratch storage for intermediate results that must survive executor loss.

All files are stored under the shared folder configured in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, struct, to_json
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch.session import is_local
from tillwatch.sources import files

MAX_LOCAL_ROWS = 50_000

# Computes a DataFrame once, stores it, and returns a DataFrame backed by the stored data.
Materializer = Callable[[DataFrame], DataFrame]


def get_scratch_root(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only a local session may fall back to a temporary folder."""
    context = spark.sparkContext
    checkpoint_dir = context.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = f"file://{tempfile.mkdtemp(prefix='tillwatch-')}"
        _remove_at_exit(spark, root)
    if not checkpoint_dir:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder under the scratch root. It is deleted when the application exits."""
    folder = f"{get_scratch_root(spark)}/{purpose}-{uuid.uuid4().hex}"
    files.make_folder(spark, folder)
    _remove_at_exit(spark, folder)
    return folder


def _remove_at_exit(spark: SparkSession, own_folder: str) -> None:
    file_system, hadoop_path = files.resolve_hadoop_path(spark, own_folder)
    file_system.deleteOnExit(hadoop_path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to truncate its lineage."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet so that later scans can prune columns and skip row groups."""
    return files.save_table(
        rows, f"{create_scratch_folder(rows.sparkSession, 'table')}/rows"
    )


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a :func:`materialize` variant whose tables are deleted on exit, for jobs that run repeatedly."""
    folder = create_scratch_folder(spark, "tables")
    try:
        yield lambda rows: files.save_table(rows, f"{folder}/{uuid.uuid4().hex}")
    finally:
        files.remove_own(spark, folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame within the context. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_local_dataframe(
    spark: SparkSession, records: list[dict], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which is embedded in the plan and needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def settle(rows: DataFrame) -> DataFrame:
    """Compute a typically small DataFrame once. Return a local relation if it is small, otherwise its checkpoint."""
    if rows.isLocal():
        return rows
    checkpointed_df = checkpoint(rows)
    head_rows = checkpointed_df.coalesce(1).take(MAX_LOCAL_ROWS + 1)
    if len(head_rows) > MAX_LOCAL_ROWS:
        return checkpointed_df
    return create_local_dataframe(
        rows.sparkSession,
        [row.asDict(recursive=True) for row in head_rows],
        rows.schema,
    )


def fits_broadcast(materialized_df: DataFrame) -> bool:
    """Return whether a materialized DataFrame is a local relation or within the session's broadcast threshold."""
    threshold = (
        materialized_df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return materialized_df.isLocal() or _measure_json_size(materialized_df) <= threshold


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint only if it is small; otherwise the join shuffles."""
    materialized_df = settle(rows)
    return (
        broadcast(materialized_df)
        if fits_broadcast(materialized_df)
        else materialized_df
    )


def _measure_json_size(rows: DataFrame) -> int:
    """Return the size in bytes as JSON. Unlike the planner's estimates, this accounts for long strings and arrays."""
    return rows.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
