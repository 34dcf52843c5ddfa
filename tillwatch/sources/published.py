"""A plain Parquet table that is replaced only after its new version is fully written."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillwatch.sources import files

_VERSION_FILE = "_version.json"
_STAGED, _RETIRED = "staged", "retired"


class PublishedTable:
    """A single-writer table whose current version is readable at ``path`` by any Parquet reader.

    A new version is staged in the sibling ``_<name>.versions`` folder and then swapped with the old one. The old
    version is deleted if this instance published it. Otherwise it is retained in that folder for rollback.
    """

    def __init__(self, spark: SparkSession, folder: str, name: str):
        self.spark = spark
        self.path = f"{folder}/{name}"
        self._versions = f"{folder}/_{name}.versions"
        self._last_published = None

    def location(self) -> str | None:
        """Return the current version's path, or that of the latest retired version if a swap was interrupted."""
        if files.is_complete(self.spark, self.path):
            return self.path
        versions = files.list_completed_folders(self.spark, self._versions)
        retired_versions = [name for name in versions if name.startswith(_RETIRED)]
        has_staged_version = any(name.startswith(_STAGED) for name in versions)
        return (
            f"{self._versions}/{retired_versions[-1]}"
            if retired_versions and has_staged_version
            else None
        )

    def read(self) -> DataFrame:
        if not (location := self.location()):
            raise FileNotFoundError(f"there is no complete table at {self.path}")
        return self.spark.read.parquet(location)

    def notes(self) -> dict:
        """Return the custom metadata stored with the current version."""
        return self._description().get("notes", {})

    def publish(self, df: DataFrame, metadata: dict | None = None) -> None:
        """Replace the table with ``df``, which may be derived from the current version."""
        version = uuid.uuid4().hex
        staged_path = f"{self._versions}/{_STAGED}-{version}"
        files.write_parquet(df, staged_path, compression="zstd")
        files.write_text(
            self.spark,
            f"{staged_path}/{_VERSION_FILE}",
            json.dumps({"version": version, "notes": metadata or {}}),
        )

        retired_versions = [
            name
            for name in files.list_names(self.spark, self._versions)
            if name.startswith(_RETIRED)
        ]
        retired_path = f"{self._versions}/{_RETIRED}-{int(retired_versions[-1].rpartition('-')[2]) + 1 if retired_versions else 0:09d}"
        owns_current_version = (
            self._last_published is not None
            and self._description().get("version") == self._last_published
        )
        if files.exists(self.spark, self.path):
            files.move(self.spark, self.path, retired_path)
        files.move(self.spark, staged_path, self.path)
        self._last_published = version
        if owns_current_version:
            files.remove_own(self.spark, retired_path)

    def _description(self) -> dict:
        location = self.location()
        if location is None or not files.exists(
            self.spark, f"{location}/{_VERSION_FILE}"
        ):
            return {}
        return json.loads(files.read_bytes(self.spark, f"{location}/{_VERSION_FILE}"))
