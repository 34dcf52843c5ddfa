"""Read and write reports as CSV with a header, with lossless round trips.

A report is a folder of CSV part files named after the report. Its schema is stored alongside the part files.
The schema file is written last, so a partially written report is treated as missing.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwatch.session import run_concurrently
from tillwatch.sources import files

log = logging.getLogger(__name__)

SCHEMA_FILE = "_schema.json"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # By default, the reader treats a NUL character next to a quote as an escape and drops it.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Null is written as an empty field and an empty string as "". Spark distinguishes them on read only if
# nullValue is not the empty string, so use a sequence of Unicode noncharacters as a sentinel.
_READ_NULL_SENTINEL = "\ufdd0\ufdd1\ufdd2"


def write_report(report_df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a report, overwriting any existing one, and read it back. Part file names preserve any sort order."""
    path = f"{folder}/{name}"
    report_df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)
    files.write_text(
        report_df.sparkSession, f"{path}/{SCHEMA_FILE}", report_df.schema.json()
    )
    return _read_part_files(report_df.sparkSession, path, report_df.schema)


def write_reports(
    spark: SparkSession, builders: Mapping[str, Callable[[], DataFrame]], folder: str
) -> dict[str, DataFrame]:
    """Build and write several reports concurrently, and return the written reports keyed by name."""

    def build_and_write(name: str) -> DataFrame:
        return write_report(builders[name](), folder, name)

    return dict(
        zip(
            builders,
            run_concurrently(
                spark, [partial(build_and_write, name) for name in builders]
            ),
        )
    )


def has_report(spark: SparkSession, folder: str, name: str) -> bool:
    return files.exists(spark, f"{folder}/{name}/{SCHEMA_FILE}")


def read_report(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a report using its saved schema."""
    if not has_report(spark, folder, name):
        raise FileNotFoundError(f"the report {name} is absent from {folder}")
    path = f"{folder}/{name}"
    schema = StructType.fromJson(
        json.loads(files.read_bytes(spark, f"{path}/{SCHEMA_FILE}"))
    )
    return _read_part_files(spark, path, schema)


def _read_part_files(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine=True, nullValue=_READ_NULL_SENTINEL)
        .csv(path)
    )


def read_optional_report(
    spark: SparkSession, folder: str, name: str
) -> DataFrame | None:
    """Read a report if it exists; otherwise log a warning and return None."""
    if has_report(spark, folder, name):
        return read_report(spark, folder, name)
    log.warning(
        "the optional report %s is absent from %s; going on without it", name, folder
    )
    return None
