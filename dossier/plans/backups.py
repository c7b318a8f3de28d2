"""Create, restore and expire backups of the wide table. A restore replaces the entire table atomically."""

import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from dossier.functions.measures import timestamp_literal
from dossier.operators.catalog import Backups, collect_catalog_entries
from dossier.operators.changes import MIN_SEQ
from dossier.operators.quality import integrity_checks
from dossier.operators.reconcile import compare_with_backup
from dossier.operators.search import with_search_coverage, with_search_vectors
from dossier.plans.catch_up import merge_changes
from dossier.plans.followers import publish_write
from dossier.session import run_concurrently, utc_now
from dossier.sources.backup_store import BackupStore
from dossier.sources.profiles import read_changes
from dossier.sources.wide_table import WideTable, read_wide

log = logging.getLogger(__name__)

INTEGRITY_CHECKS = "integrity_checks"


class BackupNotFoundError(LookupError):
    """Raised when the requested backup is not in the catalog."""


@dataclass(frozen=True)
class Restored:
    """The result of a restore. ``backup_name`` and ``restored_count`` are None if no backup was available."""

    backup_name: str | None
    restored_count: int | None
    previous_count: int
    message: str

    def __str__(self) -> str:
        return self.message


def create_backup(
    spark: SparkSession, target: str, backups: str, now: datetime | None = None
) -> tuple[str, int]:
    """Back up the wide table under a name derived from ``now``. Return the backup name and record count."""
    name, count = BackupStore(spark, backups).add(
        read_wide(spark, target), now or utc_now()
    )
    log.info("Backup %s holds %d records", name, count)
    return name, count


def changes_since(
    spark: SparkSession, backups: Backups, name: str, target: str
) -> DataFrame:
    """List the keys added, removed or changed since the named backup, which is what restoring it would undo."""
    if not backups.lists(name):
        raise BackupNotFoundError(f"The catalog lists no backup named {name}")
    return compare_with_backup(backups.rows_of(name), read_wide(spark, target))


def restore(
    spark: SparkSession,
    backups: Backups,
    name: str,
    target: str,
    stop_words: Collection[str],
    now: datetime | None = None,
) -> Restored:
    """Replace the wide table with the named backup.

    Raises ``BackupNotFoundError`` and leaves the table unchanged if the backup does not exist.
    """
    if not backups.lists(name):
        raise BackupNotFoundError(
            f"Restore refused: the catalog lists no backup named {name}"
        )
    table = WideTable(spark, target)
    previous_rows = table.rows()
    backup_rows = with_search_vectors(backups.rows_of(name), stop_words)
    table.forget_changes()
    previous_count, restored_count = run_concurrently(
        spark, previous_rows.count, lambda: table.rewrite(backup_rows).count()
    )
    publish_write(table, "restore", now)
    message = f"Restored {restored_count} records from {name} (previous count: {previous_count})"
    log.info(message)
    return Restored(name, restored_count, previous_count, message)


def emergency_restore(
    spark: SparkSession, backups: Backups, target: str, stop_words: Collection[str]
) -> Restored:
    """Restore the latest backup, or leave the table unchanged if there are no backups."""
    name = backups.newest()
    if name is None:
        return Restored(
            None,
            None,
            read_wide(spark, target).count(),
            "No backup tables found for emergency restore",
        )
    result = restore(spark, backups, name, target, stop_words)
    message = f"Emergency restore completed using {name}: {result.message}"
    return Restored(name, result.restored_count, result.previous_count, message)


def recover_to_time(
    spark: SparkSession,
    backups: Backups,
    feed: str,
    moment: datetime,
    target: str,
    stop_words: Collection[str],
) -> DataFrame:
    """Rebuild and return the wide table from the latest backup and the changes committed up to ``moment``.

    The result is published once, with its integrity checks, so readers never see the backup before the changes
    are replayed.
    """
    table = WideTable(spark, target)
    table.forget_changes()
    committed_changes = read_changes(spark, feed).where(
        col("changed_at") <= timestamp_literal(moment)
    )
    table.rewrite(with_search_vectors(backups.rows_of(backups.newest()), stop_words))
    merge_changes(table, committed_changes, lit(MIN_SEQ), stop_words)
    table.replace(
        INTEGRITY_CHECKS,
        integrity_checks(with_search_coverage(table.rows(), stop_words)),
    )
    publish_write(table, "recover")
    return table.rows()


def expire_backups(
    store: BackupStore, today: date, retention_days: int = 30
) -> DataFrame:
    """Drop backups dated more than ``retention_days`` before ``today``. Return each backup's retention decision.

    Jobs never delete files written by earlier runs, so every run warns about expired folders still on disk.
    """
    retention = store.retention(today, retention_days)
    decisions = collect_catalog_entries(retention)
    expired_names = [
        decision["table_name"]
        for decision in decisions.to_pylist()
        if decision["action"] == "dropped"
    ]
    if expired_names:
        store.drop(expired_names)
    log.info(
        "Dropped %d backups older than %d days", len(expired_names), retention_days
    )
    if remaining_folders := store.discard_expired():
        log.warning(
            "Expired backups are still on disk. Delete these folders: %s",
            " ".join(remaining_folders),
        )
    return store.spark.createDataFrame(decisions, retention.schema)
