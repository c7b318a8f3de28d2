"""Atomic commits of a job's output tables on plain files.

A job writes to new folders under ``parts/`` and then creates a manifest under ``_versions/`` that lists each table's
folders and their sizes. Readers use the latest manifest, so they see either all of a job's output or none of it, and
a job that fails midway leaves the previous version intact. Files are never overwritten. Each location supports a
single writer at a time.
"""

import json
import logging
from collections.abc import Callable
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from dossier.sources.folders import Folder, is_within_folder
from dossier.sources.inputs import parse_catalog_name, empty_dataframe

log = logging.getLogger(__name__)

VERSIONS_FOLDER = "_versions"
_METADATA_KEY = "_notes"

# Appends trigger compaction to keep a table within this many folders.
MAX_PARTS = 16


class VersionedStore:
    """A snapshot of the tables at a location, as of the given version or the latest one when opened.

    ``replace``, ``append``, ``assign`` and ``clear`` affect this instance immediately and become visible to other
    readers on ``publish``. The same applies to ``notes``, small metadata values stored in the manifest.
    """

    # On documents, the lowest zstd level is as fast as Spark's default codec and gives far smaller files.
    parquet_options = {"compression": "zstd", "parquet.compression.codec.zstd.level": 1}

    def __init__(self, spark: SparkSession, location: str, version: int | None = None):
        if parse_catalog_name(location):
            raise ValueError(
                f"{location} is a catalog table, which can only be read. Name a folder instead."
            )
        self.spark = spark
        self.folder = Folder(spark, location)
        self.version = self._newest_version() if version is None else version
        manifest = (
            json.loads(self.folder.read_text(_get_manifest_path(self.version)))
            if self.version
            else {}
        )
        self.notes: dict = manifest.pop(_METADATA_KEY, {})
        self._tables: dict[str, dict[str, int]] = manifest

    def __str__(self) -> str:
        table_lines = (f"  {name}: {self.size(name):,} bytes" for name in self.names())
        return "\n".join(
            [f"{self.folder.location()}, version {self.version}", *table_lines]
        )

    @classmethod
    def existing(cls, spark: SparkSession, location: str) -> Self:
        """Open an existing store or raise, so that a mistyped location isn't treated as an empty store."""
        store = cls(spark, location)
        if not store.version:
            raise FileNotFoundError(
                f"Nothing is published at {store.folder.location()}"
            )
        return store

    def names(self) -> list[str]:
        """Return the sorted table names."""
        return sorted(self._tables)

    def has(self, name: str) -> bool:
        """Return whether the table exists, even if it is empty."""
        return name in self._tables

    def locations(self, name: str) -> list[str]:
        """Return a table's data folders, oldest first."""
        return [self.folder.location(part) for part in self._tables.get(name, [])]

    def size(self, name: str) -> int:
        """Return the total size of a table's files in bytes."""
        return sum(self._tables.get(name, {}).values())

    def read(self, name: str, columns: str | None = None) -> DataFrame:
        """Read a Parquet table. If ``columns`` gives a DDL schema, a missing table reads as empty."""
        if self.has(name):
            reader = self.spark.read.schema(columns) if columns else self.spark.read
            return reader.parquet(*self.locations(name))
        if columns is None:
            raise LookupError(
                f"{self.folder.location()} has no table {name}, only: {', '.join(self.names())}"
            )
        return empty_dataframe(self.spark, columns)

    def new_part(self, name: str) -> str:
        """Return a new output folder path. After writing to it, register it with ``assign``."""
        return self.folder.fresh(f"parts/{name}/{self.version + 1:06d}")

    def assign(self, name: str, *locations: str) -> None:
        """Point a table at existing files, inside or outside the store, without copying them."""
        known_sizes = self._tables.get(name, {})
        root_prefix = self.folder.location() + "/"
        parts = [location.removeprefix(root_prefix) for location in locations]
        self._tables[name] = {
            part: known_sizes[part] if part in known_sizes else self.folder.size(part)
            for part in parts
        }

    def clear(self, *names: str) -> None:
        """Drop tables from the manifest. Their files are retained for readers of earlier versions."""
        for name in names:
            self._tables.pop(name, None)

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Replace a table's contents with ``rows`` and return the written rows."""
        return self._write(name, rows, after=[])

    def append(
        self,
        name: str,
        rows: DataFrame,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        columns: str | None = None,
    ) -> DataFrame:
        """Append ``rows`` to a table and return the written rows.

        The newest folders are periodically compacted into one so that a long-running stream doesn't accumulate small
        files. They are read with the ``columns`` schema, or else that of ``rows``, and passed to ``merge`` if given.
        To limit write amplification, an older folder is compacted only once the newer ones together reach its size.
        """
        parts = self.locations(name)
        if len(parts) >= MAX_PARTS:
            sizes = list(self._tables[name].values())
            start = next(
                (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
                len(parts) - 2,
            )
            recent_df = self.spark.read.schema(columns or rows.schema).parquet(
                *parts[start:]
            )
            self._write(
                name, merge(recent_df) if merge else recent_df, after=parts[:start]
            )
            parts = self.locations(name)
        return self._write(name, rows, after=parts)

    def publish(self) -> None:
        """Commit all pending changes atomically. Raises FileExistsError if another job has committed first."""
        manifest_json = json.dumps(
            {**self._tables, _METADATA_KEY: self.notes}, indent=1
        )
        self.folder.write_once(_get_manifest_path(self.version + 1), manifest_json)
        self.version += 1
        log.info("Published version %d of %s", self.version, self.folder.location())

    def retired_parts(self) -> list[str]:
        """Return folders this version doesn't reference. They can be deleted once no job or reader is running."""
        referenced = [
            location for name in self._tables for location in self.locations(name)
        ]
        return [
            part
            for part in self.folder.matching("parts/*/*")
            if not any(is_within_folder(path, part) for path in referenced)
        ]

    def _write(self, name: str, rows: DataFrame, after: list[str]) -> DataFrame:
        part = self.new_part(name)
        rows.write.options(**self.parquet_options).parquet(part)
        self.assign(name, *after, part)
        return self.spark.read.schema(rows.schema).parquet(part)

    def _newest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no file listing is needed."""
        latest, step = 0, 1
        while step:
            if self.folder.exists(_get_manifest_path(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest


def is_published(spark: SparkSession, location: str) -> bool:
    """Return whether a location is a versioned store rather than plain files or a catalog table."""
    return not parse_catalog_name(location) and Folder(spark, location).exists(
        VERSIONS_FOLDER
    )


def _get_manifest_path(version: int) -> str:
    return f"{VERSIONS_FOLDER}/{version:010d}.json"
