"""Line-level parsing of CSV exports with header rows.

Spark's CSV source assumes one column order for all files and silently repairs malformed quoting. Exports
have different headers and every line must be accounted for, so they are scanned as text and split with
built-in functions. Large files are still read in parallel.

An export is either a single file or an ``export=<encoded name>.pieces`` folder of consecutive part files. A
line's position is ``(block, line_no)``: its input split and an ID that increases within that split. Positions
are only comparable within one scan, so lines are materialized before positions are used across steps.
"""

from __future__ import annotations

import logging
import string
from collections.abc import Callable, Sequence

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    Observation,
    SparkSession,
    Window,
)
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    array_remove,
    array_size,
    base64,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    first,
    format_string,
    get,
    instr,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    replace,
    size,
    struct,
    substr,
    substring_index,
    transform,
    translate,
    trim,
    unbase64,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from tillwatch.functions.arithmetic import finite_or_null, total
from tillwatch.functions.parsing import (
    is_number,
    null_if_marked_missing,
    parse_decimal,
    parse_integer,
    parse_label,
    split_csv_line,
    split_loose_csv_line,
)
from tillwatch.schema import (
    FIELDS,
    LABEL_FIELDS,
    MONEY_FIELDS,
    REQUIRED_FIELDS,
    TEXT_FIELDS,
)
from tillwatch.sources import files
from tillwatch.sources.scratch import (
    Materializer,
    fits_broadcast,
    create_local_dataframe,
    broadcast_if_small,
    materialize,
    settle,
)

log = logging.getLogger(__name__)

INFERENCE_SAMPLE_SIZE = 1_000

_HIDDEN_FILE_REASON = "name starts with _ or ., which hides it from Spark"
_LINE_POSITION_COLUMNS = ("file_name", "block", "line_no")
_PIECES_COLUMN = "export"
_PIECES_SUFFIX = ".pieces"
# Ordered from narrowest to widest; a column gets the widest type required by any of its values.
_INFERRED_TYPES = ("bigint", "double", "string")


def _encode_folder_name(name: Column) -> Column:
    """Encode a name as URL-safe Base64, which needs no escaping in paths or URIs and keeps non-ASCII names short."""
    return translate(base64(name.cast("binary")), "+/=\r\n", "-_")


def _decode_folder_name(encoded: Column) -> Column:
    return unbase64(translate(encoded, "-_", "+/")).cast("string")


def restore_exports(
    archive_df: DataFrame, folder: str, partition_by: str | None = None
) -> None:
    """Write an archive of ``(file_name, line_id, line_text)`` back to CSV exports in a new or empty folder.

    Each export is written as part files, so that large exports are spread across multiple tasks.
    """
    partition_cols = [*([partition_by] if partition_by else []), _PIECES_COLUMN]
    (
        archive_df.withColumn(
            _PIECES_COLUMN,
            concat(_encode_folder_name(col("file_name")), lit(_PIECES_SUFFIX)),
        )
        .repartitionByRange(*partition_cols, "line_id")
        .sortWithinPartitions(*partition_cols, "line_id")
        .select(*partition_cols, "line_text")
        .write.mode("append")
        .option("maxRecordsPerFile", 0)
        .partitionBy(*partition_cols)
        .text(folder)
    )


def scan_text(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read the raw lines of all files at or under ``path``, with each line's source file and split offset."""
    # By default, a stream silently skips files that are more than a week older than the newest file.
    text_df = reader.options(
        lineSep="\n", recursiveFileLookup=True, maxFileAge="36500d"
    ).text(path)
    return text_df.select("value", "_metadata.file_path", "_metadata.file_block_start")


def get_scan_root(spark: SparkSession, path: str) -> str:
    """Return the root directory of the scanned files, URL-encoded and without the scheme."""
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    folder = hadoop_path.getParent() if fs.isFile(hadoop_path) else hadoop_path
    return fs.makeQualified(folder).toUri().getRawPath().rstrip("/") + "/"


def export_file_columns(root: str) -> list[Column]:
    """Derive ``file_name`` and ``piece`` from ``file_path``. A plain file is named by its path relative to ``root``."""
    file_path = col("file_path")

    def extract_between(prefix: str, suffix: str) -> Column:
        return substring_index(substring_index(file_path, prefix, -1), suffix, 1)

    is_part_file = file_path.contains(f"{_PIECES_SUFFIX}/part-")
    multipart_name = _decode_folder_name(
        extract_between(f"/{_PIECES_COLUMN}=", f"{_PIECES_SUFFIX}/")
    )
    relative_path = substr(file_path, instr(file_path, root) + len(root))
    plain_name = url_decode(replace(relative_path, lit("+"), lit("%2B")))
    return [
        when(is_part_file, multipart_name).otherwise(plain_name).alias("file_name"),
        when(is_part_file, extract_between("/part-", "-").try_cast("int"))
        .otherwise(0)
        .alias("piece"),
    ]


class ExportLines:
    """Raw export lines from a batch or micro-batch of :func:`scan_text` over ``path``."""

    def __init__(self, scanned_df: DataFrame, path: str):
        self._root = get_scan_root(scanned_df.sparkSession, path)
        value = col("value")
        self._rows = scanned_df.select(
            "file_path",
            "file_block_start",
            monotonically_increasing_id().alias("line_no"),
            when(value.endswith("\r"), left(value, length(value) - 1))
            .otherwise(value)
            .alias("line_text"),
        )

    def headers(self, split: Callable[[str], Column] = split_csv_line) -> DataFrame:
        """Return one row per physical file with its export name, part number and the export's raw and parsed header."""
        return (
            self._rows.filter("file_block_start = 0")
            .groupBy("file_path")
            .agg(
                *export_file_columns(self._root),
                min_by("line_text", "line_no").alias("header_text"),
            )
            .withColumn(
                "header_text",
                first("header_text").over(
                    Window.partitionBy("file_name").orderBy("piece")
                ),
            )
            .withColumn("header", split("header_text"))
            .withColumn("header_width", array_size("header"))
        )

    def split(
        self, headers_df: DataFrame, split: Callable[[str], Column] = split_csv_line
    ) -> DataFrame:
        """Return each line with its position, its parsed ``fields`` and its file's columns from ``headers_df``.

        The lines of an input split stay contiguous and ordered, even when the headers are too large to broadcast.
        """
        headers_df = settle(headers_df)
        split_keys = ["file_path", "file_block_start"]
        if fits_broadcast(headers_df):
            lines_df = self._rows.join(broadcast(headers_df), "file_path")
        else:
            shuffled_df = self._rows.join(headers_df, "file_path").repartition(
                *split_keys
            )
            lines_df = shuffled_df.sortWithinPartitions(*split_keys, "line_no")
        return lines_df.withColumns(
            {
                "block": struct("piece", "file_block_start"),
                "fields": split("line_text"),
                "equals_header": col("line_text") == col("header_text"),
            }
        )


def read_lines(spark: SparkSession, path: str) -> ExportLines:
    """Read the lines of the export at ``path``, or of all exports under it."""
    files.require_input(spark, path)
    return ExportLines(scan_text(spark.read, path), path)


def _mark_headers(materialized_df: DataFrame) -> DataFrame:
    """Add ``is_header``, which is true only for the first line of each export that matches its header text."""
    position = struct("block", "line_no")
    header_positions_df = (
        materialized_df.filter("equals_header")
        .groupBy("file_name")
        .agg(F.min(position).alias("start"))
    )
    marked_df = materialized_df.join(
        broadcast_if_small(header_positions_df), "file_name"
    ).withColumn("is_header", position == col("start"))
    return marked_df.drop("equals_header", "start")


def _ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters. Field names are ASCII, and Spark's ``lower`` takes seconds to load Unicode tables."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _map_header_columns(
    headers_df: DataFrame, required: Sequence[str] = FIELDS
) -> DataFrame:
    """Add each field's header index, and a ``refusal`` reason if a required field is missing or any is duplicated."""
    header_names = coalesce(
        transform("header", lambda name: _ascii_lower(trim(name))), array()
    )
    expected = lit(list(FIELDS))
    missing = array_except(lit(list(required)), header_names)
    duplicated = F.filter(
        expected,
        lambda field: size(header_names) - size(array_remove(header_names, field)) > 1,
    )

    def format_error(verb: str, fields: Column) -> Column:
        return when(
            size(fields) > 0, concat(lit(f"header {verb} "), array_join(fields, ", "))
        )

    return headers_df.withColumns(
        {
            "indexes": transform(
                expected,
                lambda field: array_position(header_names, field).cast("int") - 1,
            ),
            "refusal": coalesce(
                format_error("lacks", missing), format_error("repeats", duplicated)
            ),
        }
    )


def _extract_raw_fields() -> dict[str, Column]:
    """Return each field's raw string, or null if it is a missing-value marker or the field is not in the header."""
    return {
        name: null_if_marked_missing(get("fields", get("indexes", index)))
        for index, name in enumerate(FIELDS)
    }


def _add_typed_fields(split: DataFrame) -> DataFrame:
    """Add each field's raw string as ``text_<field>`` and its typed value, which is null if parsing fails."""
    raw_cols = {f"text_{name}": text for name, text in _extract_raw_fields().items()}
    typed_cols = {
        "step": parse_integer("text_step"),
        **{name: col(f"text_{name}") for name in TEXT_FIELDS},
        **{name: parse_decimal(f"text_{name}") for name in MONEY_FIELDS},
        **{name: parse_label(f"text_{name}") for name in LABEL_FIELDS},
    }
    finite_money_cols = {name: finite_or_null(name) for name in MONEY_FIELDS}
    return (
        split.withColumns(raw_cols)
        .withColumns(typed_cols)
        .withColumns(finite_money_cols)
    )


def _rejection_reason() -> Column:
    """Return the first validation error for a line, or null if it is valid."""
    field_count = array_size("fields")
    expected_count = col("header_width")
    return coalesce(
        "refusal",
        when(isnull("fields"), "malformed quoting"),
        when(
            field_count != expected_count,
            format_string("%d fields instead of %d", field_count, expected_count),
        ),
        when(isnull("step"), "step is not a 32-bit integer"),
        *(when(isnull(name), f"{name} is not 0 or 1") for name in LABEL_FIELDS),
        *(
            when(
                isnotnull(f"text_{name}") & isnull(name),
                f"{name} is not a finite number",
            )
            for name in MONEY_FIELDS
        ),
    )


def parse_lines(
    lines: ExportLines,
    materializer: Materializer = materialize,
    observation: Observation | None = None,
) -> DataFrame:
    """Parse and validate each line, assigning a ``status``: ``header``, ``empty``, ``accepted`` or ``rejected``.

    Accepted lines have the eleven typed fields; rejected ones have ``line_text`` and a ``reason``.
    ``observation`` records the input line count as the ``lines`` metric, without an extra scan.
    """
    split_df = lines.split(_map_header_columns(lines.headers()))
    split_df = (
        split_df.observe(observation, count("*").alias("lines"))
        if observation
        else split_df
    )
    validated_df = _add_typed_fields(split_df).withColumn("reason", _rejection_reason())
    text = col("line_text")
    has_error = isnotnull("reason")
    status_cols = {
        "status": when(text == "", "empty")
        .when(has_error, "rejected")
        .otherwise("accepted"),
        "line_text": when(has_error, text),
        "serial": _index_within_split(~has_error),
    }
    materialized_df = materializer(
        validated_df.withColumns(status_cols).select(
            *_LINE_POSITION_COLUMNS, "equals_header", *status_cols, "reason", *FIELDS
        )
    )
    status = when(col("is_header"), "header").otherwise(col("status"))
    return _mark_headers(materialized_df).withColumn("status", status).drop("is_header")


def _index_within_split(condition: Column) -> Column:
    """Assign consecutive IDs to the matching lines of an input split. The counter only advances when evaluated."""
    return when(condition, monotonically_increasing_id())


def _number_lines(materialized_df: DataFrame, per_file: bool) -> DataFrame:
    """Convert ``serial`` to a zero-based ``number`` in file order. Only per-split aggregates are shuffled."""
    block_keys = ["file_name", "block"]
    block_window = Window.partitionBy(["file_name"] if per_file else []).orderBy(
        *block_keys
    )
    line_count = count("*")
    offsets_df = materialized_df.groupBy(*block_keys).agg(
        (F.sum(line_count).over(block_window) - line_count - F.min("serial")).alias(
            "shift"
        )
    )
    return materialized_df.join(broadcast_if_small(offsets_df), block_keys).withColumn(
        "number", col("serial") + col("shift")
    )


def get_accepted_rows(parsed: DataFrame) -> DataFrame:
    """Return the accepted rows with a zero-based ``row_id`` assigned by file name, then line position."""
    numbered_df = _number_lines(parsed.filter("status = 'accepted'"), per_file=False)
    return numbered_df.select(col("number").alias("row_id"), "file_name", *FIELDS)


def get_accepted_records(parsed: DataFrame) -> DataFrame:
    """Return the accepted rows with a zero-based ``record_no`` per export, so a later job can assign global IDs."""
    numbered_df = _number_lines(parsed.filter("status = 'accepted'"), per_file=True)
    return numbered_df.select("file_name", col("number").alias("record_no"), *FIELDS)


def read_extract(
    lines: ExportLines, materializer: Materializer = materialize
) -> tuple[DataFrame, DataFrame]:
    """Return the exports as an untyped extract, plus the :func:`refused_files`. Headers need only the required fields.

    Each well-formed data line yields a sequential ``row_id``, its ``file_name`` and the eleven fields as strings.
    """
    split_df = lines.split(_map_header_columns(lines.headers(), REQUIRED_FIELDS))
    is_record = isnull("refusal") & (array_size("fields") == col("header_width"))
    columns = {
        **_extract_raw_fields(),
        "reason": col("refusal"),
        "serial": _index_within_split(is_record),
    }
    marked_df = _mark_headers(
        materializer(
            split_df.withColumns(columns).select(
                *_LINE_POSITION_COLUMNS, "equals_header", *columns
            )
        )
    )
    records_df = _number_lines(
        marked_df.filter("serial IS NOT NULL AND NOT is_header"), per_file=False
    )
    rejected_files_df = marked_df.filter("is_header AND reason IS NOT NULL").select(
        "file_name", "reason"
    )
    return (
        records_df.select(col("number").alias("row_id"), "file_name", *FIELDS),
        rejected_files_df,
    )


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their file name, raw text and rejection reason."""
    return parsed.filter("status = 'rejected'").select(
        "file_name", "line_text", "reason"
    )


def refused_files(parsed: DataFrame) -> DataFrame:
    """Return the exports rejected for an invalid header, with the ``reason``."""
    return parsed.filter("status = 'header' AND reason LIKE 'header %'").select(
        "file_name", "reason"
    )


def find_hidden_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the hidden files and folders under ``path`` that Spark skips, in the schema of :func:`refused_files`."""
    records = [
        {"file_name": name, "reason": _HIDDEN_FILE_REASON}
        for name in files.list_hidden(spark, path)
    ]
    return create_local_dataframe(spark, records, "file_name string, reason string")


def log_rejected_files(rejected_files_df: DataFrame) -> None:
    """Log a warning for each rejected file, fetching one partition at a time to the driver."""
    for file_name, reason in rejected_files_df.toLocalIterator():
        log.warning("%s is refused: its %s", file_name, reason)


def summarize_load(parsed: DataFrame) -> DataFrame:
    """Summarize each export: line counts by status, plus the fraud count and total amount of accepted lines."""
    status = col("status")
    return parsed.groupBy("file_name").agg(
        count("*").alias("line_count"),
        *(
            count_if(status == name).alias(f"{name}_count")
            for name in ("empty", "accepted", "rejected")
        ),
        count_if((status == "accepted") & (col("isfraud") == 1)).alias("fraud_count"),
        total(when(status == "accepted", col("amount"))).alias("total_amount"),
    )


def _narrowest_type_index(value: Column) -> Column:
    """Return the index of the narrowest inferred type that fits a value. Missing values are inferred as double."""
    fits_double = isnull(null_if_marked_missing(value)) | is_number(value)
    return (
        when(isnotnull(parse_integer(value, "bigint")), 0)
        .when(fits_double, 1)
        .otherwise(2)
    )


def _aggregate_column_types(records_df: DataFrame, name: str) -> DataFrame:
    exploded_df = records_df.select(
        "file_name", posexplode("types").alias("index", "type")
    )
    widest_type = get(lit(list(_INFERRED_TYPES)), F.max("type"))
    return exploded_df.groupBy("file_name", "index").agg(
        widest_type.alias(name), count("*").alias("record_count")
    )


def infer_column_types(
    lines: ExportLines, sample_size: int = INFERENCE_SAMPLE_SIZE
) -> DataFrame:
    """Infer each column's type per export, both from all records and from the first ``sample_size`` records."""
    headers_df = settle(lines.headers(split_loose_csv_line))
    is_record = (col("line_text") != "") & (array_size("fields") == col("header_width"))
    types = when(is_record, transform("fields", _narrowest_type_index)).alias("types")
    serial = _index_within_split(is_record).alias("serial")
    materialized_df = materialize(
        lines.split(headers_df, split_loose_csv_line).select(
            *_LINE_POSITION_COLUMNS, "equals_header", types, serial
        )
    )
    records_df = _mark_headers(materialized_df).filter(
        "types IS NOT NULL AND NOT is_header"
    )
    sample_df = _number_lines(records_df, per_file=True).filter(
        col("number") < sample_size
    )

    join_keys = ["file_name", "index"]
    return (
        headers_df.select(
            "file_name", posexplode("header").alias("index", "column_name")
        )
        .distinct()
        .join(_aggregate_column_types(records_df, "full_type"), join_keys, "left")
        .join(
            _aggregate_column_types(sample_df, "probe_type").drop("record_count"),
            join_keys,
            "left",
        )
        .fillna({"record_count": 0, "probe_type": "string", "full_type": "string"})
        .withColumn("column_no", col("index") + 1)
        .select(
            "file_name",
            "column_no",
            "column_name",
            "record_count",
            "probe_type",
            "full_type",
        )
    )
