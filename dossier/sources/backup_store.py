"""Backup storage: one directory per backup, named after it, and a catalog published atomically with the backups."""

from collections.abc import Collection
from datetime import datetime
from typing import override

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, coalesce, col, isnull, lit

from dossier.functions.measures import as_utc, timestamp_literal
from dossier.operators.catalog import (
    BACKUP_PREFIX,
    Backups,
    BackupTables,
    backup_name,
    collect_catalog_entries,
)
from dossier.schema import (
    BACKUP_CATALOG_SCHEMA,
    BACKUP_ROWS_SCHEMA,
    WIDE_SCHEMA,
    WIDE_COLUMNS,
)
from dossier.session import run_concurrently
from dossier.sources.inputs import empty_dataframe
from dossier.sources.store import VersionedStore

CATALOG, UNLISTED = "catalog", "unlisted"


class BackupStore(VersionedStore, Backups):
    """Store that publishes a backup and its catalog entry in one version, so incomplete backups are never listed."""

    @override
    def catalog(self) -> DataFrame:
        return self.read(CATALOG, BACKUP_CATALOG_SCHEMA)

    @override
    def rows_of(self, name: str | None) -> DataFrame:
        return (
            self.read(name, WIDE_SCHEMA)
            if name
            else empty_dataframe(self.spark, WIDE_SCHEMA)
        )

    @override
    def uncounted_rows(self) -> DataFrame:
        uncounted_names = collect_catalog_entries(
            self.entries().where(isnull("record_count"))
        )["table_name"].to_pylist()
        paths = [path for name in uncounted_names for path in self.locations(name)]
        return (
            self.spark.read.schema(BACKUP_ROWS_SCHEMA).parquet(*paths)
            if paths
            else empty_dataframe(self.spark, BACKUP_ROWS_SCHEMA)
        )

    def add(self, df: DataFrame, created_at: datetime) -> tuple[str, int]:
        """Back up wide rows and return the backup name and record count. A completed backup is never overwritten."""
        name = backup_name(created_at)
        if self.has(CATALOG) and self.lists(name):
            return name, self.rows_of(name).count()
        record_count = self.replace(
            name, df.select(lit(name).alias("backup_name"), *WIDE_COLUMNS)
        ).count()
        entry_df = self.spark.range(1, numPartitions=1).select(
            lit(name).alias("table_name"),
            lit(
                f"Backup of profiles_flat created on {as_utc(created_at):%Y-%m-%d %H:%M:%S}"
            ).alias("description"),
            timestamp_literal(created_at).alias("created_at"),
            lit(record_count).cast("bigint").alias("record_count"),
        )
        self.append(CATALOG, entry_df)
        self.publish()
        return name, record_count

    def copy_from(self, backups: BackupTables) -> None:
        """Populate a new store from a single backups table, partitioning by backup in one pass without a shuffle."""
        names = collect_catalog_entries(backups.entries())["table_name"].to_pylist()
        backup_index = coalesce(
            array_position(lit(names).cast("array<string>"), col("backup_name")), lit(0)
        )
        output_path = self.new_part("copied")
        writer = (
            backups.rows.withColumn("slot", backup_index)
            .write.options(**self.parquet_options)
            .partitionBy("slot")
        )
        run_concurrently(
            self.spark,
            lambda: writer.parquet(output_path),
            lambda: self.replace(CATALOG, backups.catalog()),
        )
        for index, name in enumerate([UNLISTED, *names]):
            if self.folder.exists(f"{output_path}/slot={index}"):
                self.assign(name, f"{output_path}/slot={index}")
        self.publish()

    def drop(self, names: Collection[str]) -> None:
        """Atomically drop backups and their catalog entries. Non-backup tables are never dropped.

        The same commit marks their directories as expired, so none is orphaned if the job is interrupted.
        """
        names = [name for name in names if name.startswith(BACKUP_PREFIX)]
        self.notes["expired"] = self.expired_folders() + [
            path for name in names for path in self.locations(name)
        ]
        self.replace(CATALOG, self.catalog().where(~col("table_name").isin(names)))
        self.clear(*names)
        self.publish()

    def expired_folders(self) -> list[str]:
        """Return the directories of dropped backups that still exist on disk."""
        return [
            path for path in self.notes.get("expired", []) if self.folder.exists(path)
        ]

    def discard_expired(self) -> list[str]:
        """Delete expired directories written by this run and return the rest, which need manual cleanup."""
        for path in self.expired_folders():
            self.folder.discard(path)
        return self.expired_folders()
