"""Queries that create, list, compare, restore and expire backups."""

import logging
from dataclasses import asdict
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from dossier.operators import quality
from dossier.operators.catalog import BackupTables
from dossier.operators.reconcile import compare_with_backup
from dossier.plans import backups
from dossier.queries.workspace import EXPORTED_AT, rows_of, create_working_table
from dossier.schema import BACKUP_ROWS_SCHEMA, TEXT_COLUMNS, WIDE_SCHEMA, WIDE_COLUMNS
from dossier.session import new_scratch_path
from dossier.sources.backup_store import BackupStore
from dossier.sources.inputs import (
    empty_dataframe,
    read_table,
    load_dataset_stop_words,
    table_location,
)
from dossier.sources.wide_table import read_wide

log = logging.getLogger(__name__)


def _read_backup_tables(spark: SparkSession, data_dir: str) -> BackupTables:
    return BackupTables(
        read_table(spark, data_dir, "backup_catalog"),
        read_table(spark, data_dir, "profile_backups"),
    )


def backup_create(
    spark: SparkSession, data_dir: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Back up the wide table under a timestamped name, then read the backup and return its rows."""
    backup_dir = new_scratch_path(spark, "backups")
    backup_name, record_count = backups.create_backup(
        spark, table_location(data_dir, "profiles_flat"), backup_dir, now
    )
    backup_df = BackupStore(spark, backup_dir).read(backup_name, BACKUP_ROWS_SCHEMA)
    return backup_df.select(
        "backup_name",
        lit(record_count).cast("bigint").alias("record_count"),
        *WIDE_COLUMNS,
    )


def backup_restore(
    spark: SparkSession,
    data_dir: str,
    backup_name: str = "profiles_flat_backup_2025_02_14_02_00_00",
) -> DataFrame:
    """Restore the wide table from the named backup and return it. Returns no rows if the name is not in the catalog."""
    target = create_working_table(spark, data_dir)
    try:
        result = backups.restore(
            spark,
            _read_backup_tables(spark, data_dir),
            backup_name,
            target,
            load_dataset_stop_words(spark, data_dir),
        )
    except backups.BackupNotFoundError as exc:
        log.warning("%s", exc)
        return empty_dataframe(spark, f"{WIDE_SCHEMA}, previous_count bigint")
    previous_count = lit(result.previous_count).cast("bigint").alias("previous_count")
    return read_wide(spark, target).select(*WIDE_COLUMNS, previous_count)


def emergency_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find and restore the latest backup, and return a summary of the restore."""
    target = create_working_table(spark, data_dir)
    result = backups.emergency_restore(
        spark,
        _read_backup_tables(spark, data_dir),
        target,
        load_dataset_stop_words(spark, data_dir),
    )
    report_sql = """SELECT string(:backup_name) AS backup_name, bigint(:restored_count) AS restored_count,
                       bigint(:previous_count) AS previous_count, :message AS message"""
    return spark.sql(report_sql, args=asdict(result))


def recover_to_time(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2025, 3, 8)
) -> DataFrame:
    """Return the wide table after point-in-time recovery: the latest backup plus changes committed up to ``as_of``."""
    feed_path = table_location(data_dir, "profile_changes")
    target = new_scratch_path(spark, "wide")
    stop_words = load_dataset_stop_words(spark, data_dir)
    recovered_df = backups.recover_to_time(
        spark,
        _read_backup_tables(spark, data_dir),
        feed_path,
        as_of,
        target,
        stop_words,
    )
    return recovered_df.select(*TEXT_COLUMNS, "last_seq")


def backup_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the backups with their description and row count, ranked newest first."""
    return _read_backup_tables(spark, data_dir).listing()


def backup_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each backup's row count, data quality issues and latest update, to help choose one before restoring."""
    backup_tables = _read_backup_tables(spark, data_dir)
    return quality.compute_backup_health(backup_tables.entries(), backup_tables.rows)


def backup_cleanup(
    spark: SparkSession,
    data_dir: str,
    today: date = EXPORTED_AT.date(),
    retention_days: int = 30,
) -> DataFrame:
    """Drop expired backups from a working copy of the backups and catalog, and return the action for each backup."""
    store = BackupStore(spark, new_scratch_path(spark, "backups"))
    store.copy_from(_read_backup_tables(spark, data_dir))
    return backups.expire_backups(store, today, retention_days)


def backup_diff(
    spark: SparkSession,
    data_dir: str,
    backup_name: str = "profiles_flat_backup_2025_02_27_02_00_00",
) -> DataFrame:
    """Return the keys added, removed or changed since the backup, showing what a restore would revert."""
    return compare_with_backup(
        _read_backup_tables(spark, data_dir).rows_of(backup_name),
        rows_of(spark, data_dir),
    )
