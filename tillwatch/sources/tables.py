"""Read transactions from a Parquet table, a streaming job's output or CSV files with a header."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillwatch.operators.ordering import get_first_n_rows
from tillwatch.schema import LEDGER_TYPES, MONEY_FIELDS, require_columns
from tillwatch.sources import exports, files
from tillwatch.sources.batches import BatchLog, is_batch_log
from tillwatch.sources.heads import iter_head_samples
from tillwatch.sources.scratch import broadcast_if_small, materialize

log = logging.getLogger(__name__)

_PARQUET_MAGIC = b"PAR1"
# Initial estimate; the head sample is extended if it contains too few rows.
_BYTES_PER_LINE = 160


def read_table(
    spark: SparkSession, path: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Read a Parquet table, optionally selecting ``columns``. Raise a clear error if the path or a column is missing."""
    files.require_input(spark, path)
    df = spark.read.parquet(path)
    require_columns(df, columns, path)
    return df.select(*columns) if columns else df


def read_transactions(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = tuple(LEDGER_TYPES),
    row_limit: int | None = None,
) -> DataFrame:
    """Read transactions in the ledger schema, with NaN replaced by null. ``row_limit`` keeps the earliest arrivals.

    If ``row_id`` is missing, it is assigned from 0 in file order. CSV is parsed and numbered once, and with a limit
    only as far as needed. Malformed lines are dropped with a warning; the ingest job quarantines them instead.
    """
    files.require_input(spark, path)
    if is_batch_log(spark, path):
        df = BatchLog(spark, path).read()
    else:
        df = (
            spark.read.parquet(path)
            if _is_parquet(spark, path)
            else _read_exports(spark, path, row_limit)
        )
    require_columns(df, [name for name in columns if name != "row_id"], path)
    if "row_id" not in map(str.lower, df.columns):
        df = _add_row_ids(df)
    if row_limit is not None:
        df = materialize(get_first_n_rows(df, row_limit))
    cast_exprs = {
        name: f"CAST({name} AS {data_type})" for name, data_type in LEDGER_TYPES.items()
    }
    cast_exprs |= {name: f"nanvl({cast_exprs[name]}, NULL)" for name in MONEY_FIELDS}
    return df.selectExpr(
        *(
            f"{cast_exprs[name]} AS {name}" if name in cast_exprs else f"`{name}`"
            for name in columns
        )
    )


def _add_row_ids(df: DataFrame) -> DataFrame:
    """Add ``row_id`` in source export order if those columns are present, otherwise in the table's own file order.

    Only the per-file row counts are shuffled.
    """
    has_export_columns = {"file_name", "record_no"} <= set(df.columns)
    file_col, index_col = (
        ("file_name", "record_no")
        if has_export_columns
        else ("_metadata.file_path", "_metadata.row_index")
    )
    indexed_df = df.withColumns({"_file": col(file_col), "row_id": col(index_col)})
    row_count = count("*")
    offsets_df = indexed_df.groupBy("_file").agg(
        (F.sum(row_count).over(Window.orderBy("_file")) - row_count).alias("_start")
    )
    return indexed_df.join(broadcast_if_small(offsets_df), "_file").withColumn(
        "row_id", col("row_id") + col("_start")
    )


def _is_parquet(spark: SparkSession, path: str) -> bool:
    if path.rstrip("/").endswith(".parquet"):
        return True
    data_file = files.find_first_data_file(spark, path)
    return (
        data_file is not None
        and files.read_bytes(spark, data_file, len(_PARQUET_MAGIC)) == _PARQUET_MAGIC
    )


def _read_exports(spark: SparkSession, path: str, row_limit: int | None) -> DataFrame:
    for source in (
        [path]
        if row_limit is None
        else iter_head_samples(spark, path, _BYTES_PER_LINE * (row_limit + 1))
    ):
        parsed_df = exports.parse_lines(exports.read_lines(spark, source))
        status_counts = dict(parsed_df.groupBy("status").count().collect())
        if status_counts.get("accepted", 0) >= (row_limit or 0):
            break
    if "rejected" in status_counts:
        log.warning(
            "%d lines of %s cannot be read and are left out",
            status_counts["rejected"],
            path,
        )
    exports.log_rejected_files(
        exports.refused_files(parsed_df)
        .unionByName(exports.find_hidden_files(spark, path))
        .hint("rebalance")
    )
    return materialize(exports.get_accepted_rows(parsed_df))
