"""Tests for backup creation, restore, point-in-time recovery and expiry."""

from datetime import date, datetime
from pathlib import Path

import pytest

from dossier.operators.catalog import BackupTables
from dossier.plans import backups, catch_up
from dossier.schema import TEXT_COLUMNS, WIDE_COLUMNS
from dossier.sources.backup_store import BackupStore
from dossier.sources.inputs import read_table
from dossier.sources.wide_table import WideTable, read_wide
from tests import awkward, model
from tests.awkward import STOP_WORDS
from tests.support import assert_fresh_vectors, assert_same_rows, collect_dicts, only

JANUARY = datetime(2025, 1, 5, 2)
MARCH = datetime(2025, 3, 1)


@pytest.fixture
def vault(tmp_path):
    return str(tmp_path / "backups")


def get_backup_row_counts(spark, backup_path):
    return {
        row.table_name: row.record_count
        for row in BackupStore(spark, backup_path).listing().collect()
    }


def assert_has_original_rows(spark, target):
    assert_same_rows(
        collect_dicts(read_wide(spark, target).select(*WIDE_COLUMNS)),
        only(awkward.WIDE_ROWS, *WIDE_COLUMNS),
    )


def test_incomplete_backup_is_not_listed(spark, target, vault, stopped):
    with stopped():
        backups.create_backup(spark, target, vault, MARCH)
    assert get_backup_row_counts(spark, vault) == {}


def test_restore_rolls_back_later_changes_and_allows_replay(
    spark, given, target, vault
):
    name, count = backups.create_backup(spark, target, vault, MARCH)
    catch_up.apply_backlog(spark, given["profile_changes"], target, STOP_WORDS)
    replayed = model.replay_changes(awkward.WIDE_ROWS, awkward.CHANGES)

    result = backups.emergency_restore(
        spark, BackupStore(spark, vault), target, STOP_WORDS
    )
    assert (result.backup_name, result.restored_count, result.previous_count) == (
        name,
        count,
        len(replayed),
    )
    assert_has_original_rows(spark, target)
    assert_fresh_vectors(read_wide(spark, target), STOP_WORDS)

    catch_up.apply_backlog(spark, given["profile_changes"], target, STOP_WORDS)
    assert_same_rows(
        collect_dicts(read_wide(spark, target).select(*TEXT_COLUMNS, "last_seq")),
        replayed,
    )


@pytest.fixture
def given_backups(spark, data_dirs):
    tables = (
        read_table(spark, data_dirs["awkward"], name)
        for name in ("backup_catalog", "profile_backups")
    )
    return BackupTables(*tables)


@pytest.mark.parametrize("name", ["unlisted", "profiles_flat"])
def test_restore_rejects_unknown_backup_name(spark, given_backups, target, name):
    with pytest.raises(backups.BackupNotFoundError):
        backups.restore(spark, given_backups, name, target, STOP_WORDS)
    assert_has_original_rows(spark, target)


def test_recovery_publishes_atomically_with_integrity_checks(
    spark, given, given_backups, target, stopped
):
    def recover():
        return backups.recover_to_time(
            spark, given_backups, given["profile_changes"], MARCH, target, STOP_WORDS
        )

    with stopped():
        recover()
    assert_has_original_rows(spark, target)
    recovered_df = recover()
    checks = dict(
        WideTable(spark, target)
        .read(backups.INTEGRITY_CHECKS)
        .select("check_name", "row_count")
        .collect()
    )
    assert len(checks) == 5 and checks["Record Count"] == recovered_df.count()
    assert_fresh_vectors(read_wide(spark, target), STOP_WORDS)


def test_interrupted_expiry_completes_on_rerun_and_retires_earlier_files(
    spark, target, vault, stopped
):
    old_name, _ = backups.create_backup(spark, target, vault, JANUARY)
    new_backup = backups.create_backup(spark, target, vault, MARCH)
    (old_folder,) = BackupStore(spark, vault).locations(old_name)

    def expire():
        decisions_df = backups.expire_backups(BackupStore(spark, vault), MARCH.date())
        return {row.table_name: row.action for row in decisions_df.collect()}

    with stopped():
        expire()
    assert expire() == {old_name: "dropped", new_backup[0]: "kept"}
    assert expire() == {new_backup[0]: "kept"}
    assert get_backup_row_counts(spark, vault) == dict([new_backup])
    assert old_folder in BackupStore(spark, vault).retired_parts()


def test_expiry_deletes_files_written_by_current_run(spark, given_backups, vault):
    store = BackupStore(spark, vault)
    store.copy_from(given_backups)
    folders = {
        name: Path(store.locations(name)[0].removeprefix("file:"))
        for name in store.names()
    }
    decisions = (
        backups.expire_backups(store, date(2025, 3, 1))
        .where("record_count > 0")
        .collect()
    )
    assert {row.action for row in decisions} == {"dropped", "kept", "unparsable"}
    for decision in decisions:
        assert folders[decision.table_name].exists() == (decision.action != "dropped")
    assert (
        BackupStore(spark, vault)
        .catalog()
        .where("table_name = 'profiles_flat'")
        .count()
        == 1
    )


def test_expiry_interrupted_after_publish_tracks_all_expired_folders(
    spark, target, vault, stopped, caplog
):
    earlier_name, _ = backups.create_backup(spark, target, vault, JANUARY)
    store = BackupStore(spark, vault)
    current_name, _ = store.add(read_wide(spark, target), JANUARY.replace(second=59))
    earlier_folders = store.locations(earlier_name)
    current_folders = store.locations(current_name)
    with stopped(published=True):
        backups.expire_backups(store, MARCH.date())
    assert sorted(BackupStore(spark, vault).expired_folders()) == sorted(
        earlier_folders + current_folders
    )
    backups.expire_backups(store, MARCH.date())
    assert (
        BackupStore(spark, vault).expired_folders() == earlier_folders
        and earlier_folders[0] in caplog.text
    )
