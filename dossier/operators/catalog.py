"""Backup queries over the table catalog and the backed-up rows."""

from abc import ABC, abstractmethod
from datetime import date, datetime, timedelta
from typing import override

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    regexp_extract,
    row_number,
    translate,
    when,
)

from dossier.functions.measures import as_utc
from dossier.schema import WIDE_COLUMNS

MAX_BACKUPS = 100_000
BACKUP_PREFIX = "profiles_flat_backup_"


def backup_name(taken_at: datetime) -> str:
    """Return the backup name for a timestamp. Names sort chronologically, so the greatest is the latest."""
    return f"{BACKUP_PREFIX}{as_utc(taken_at):%Y_%m_%d_%H_%M_%S}"


class Backups(ABC):
    """Storage-independent interface to a set of backups."""

    @abstractmethod
    def catalog(self) -> DataFrame:
        """Return one row per stored table, including non-backups. ``record_count`` is null if it wasn't recorded."""

    @abstractmethod
    def rows_of(self, name: str | None) -> DataFrame:
        """Return the wide rows of the named backup, or an empty DataFrame if ``name`` is None."""

    @abstractmethod
    def uncounted_rows(self) -> DataFrame:
        """Return rows with their ``backup_name``, covering at least all backups with a null ``record_count``."""

    def entries(self) -> DataFrame:
        """Return the catalog entries for backups of the wide table."""
        return self.catalog().where(col("table_name").startswith(BACKUP_PREFIX))

    def lists(self, name: str) -> bool:
        """Check whether a backup with this name exists. Non-backup tables in the catalog are ignored."""
        return not self.entries().where(col("table_name") == name).isEmpty()

    def newest(self) -> str | None:
        """Return the name of the latest backup by sort order, or None if there are no backups."""
        latest = self.entries().orderBy(desc("table_name")).first()
        return latest.table_name if latest else None

    def sized(self) -> DataFrame:
        """Return each backup with its description and row count."""
        counts = (
            self.uncounted_rows()
            .groupBy(col("backup_name").alias("table_name"))
            .count()
        )
        record_count = coalesce("record_count", "count", lit(0)).alias("record_count")
        return (
            self.entries()
            .join(counts, "table_name", "left")
            .select("table_name", "description", record_count)
        )

    def listing(self) -> DataFrame:
        """Return the backups numbered newest first. The unpartitioned window sorts only one row per backup."""
        return self.sized().withColumn(
            "position", row_number().over(Window.orderBy(desc("table_name")))
        )

    def retention(self, today: date, days_to_keep: int) -> DataFrame:
        """Return each backup's retention ``action``: dropped, kept, or unparsable (no date in its name; also kept)."""
        date_str = regexp_extract("table_name", r"backup_(\d{4}_\d{2}_\d{2})", 1)
        backup_date = when(
            ~date_str.startswith("0000"), translate(date_str, "_", "-").try_cast("date")
        )
        action = (
            when(backup_date.isNull(), "unparsable")
            .when(backup_date < today - timedelta(days=days_to_keep), "dropped")
            .otherwise("kept")
        )
        return self.sized().select(
            "table_name",
            backup_date.alias("backup_date"),
            action.alias("action"),
            "record_count",
        )


class BackupTables(Backups):
    """Backups stored in two tables: the catalog, and the rows of all backups tagged with ``backup_name``."""

    def __init__(self, catalog: DataFrame, rows: DataFrame):
        self._catalog, self.rows = catalog, rows

    @override
    def catalog(self) -> DataFrame:
        return self._catalog

    @override
    def rows_of(self, name: str | None) -> DataFrame:
        return self.rows.where(col("backup_name") == lit(name)).select(*WIDE_COLUMNS)

    @override
    def uncounted_rows(self) -> DataFrame:
        return self.rows


def collect_catalog_entries(entries: DataFrame) -> pa.Table:
    """Collect catalog entries to the driver as an Arrow table. Raises ValueError above ``MAX_BACKUPS`` rows."""
    table = entries.limit(MAX_BACKUPS + 1).toArrow()
    if len(table) > MAX_BACKUPS:
        raise ValueError(f"The catalog lists more than {MAX_BACKUPS} backups.")
    return table
