"""Commits are atomic, and scratch directories are created in the location configured on the session."""

import pytest

from dossier.operators.skew import materialize, removing_steps
from dossier.session import new_scratch_path
from dossier.sources import store
from dossier.sources.folders import Folder
from dossier.sources.store import VersionedStore


def ids(versioned_store, table_name):
    return sorted(
        row.id for row in versioned_store.read(table_name, "id bigint").collect()
    )


def test_readers_see_only_committed_snapshots(spark, tmp_path):
    writer = VersionedStore(spark, tmp_path)
    writer.replace("a", spark.range(1))
    writer.replace("b", spark.range(2))
    assert VersionedStore(spark, tmp_path).names() == []
    writer.publish()

    reader = VersionedStore(spark, tmp_path)
    writer.replace("a", spark.range(3))
    writer.publish()
    assert (ids(reader, "a"), ids(reader, "b")) == ([0], [0, 1])
    assert ids(VersionedStore(spark, tmp_path), "a") == [0, 1, 2]
    assert writer.retired_parts() == reader.locations("a")


def test_conflicting_concurrent_commit_is_rejected(spark, tmp_path):
    first_writer = VersionedStore(spark, tmp_path)
    second_writer = VersionedStore(spark, tmp_path)
    first_writer.replace("a", spark.range(1))
    second_writer.replace("a", spark.range(2))
    first_writer.publish()
    with pytest.raises(FileExistsError):
        second_writer.publish()
    assert ids(VersionedStore(spark, tmp_path), "a") == [0]


def test_store_opens_at_latest_version(spark, tmp_path):
    for version in range(20):
        versioned_store = VersionedStore(spark, tmp_path)
        assert versioned_store.version == version
        versioned_store.publish()


def test_appends_are_compacted_to_stay_within_max_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "MAX_PARTS", 4)
    versioned_store = VersionedStore(spark, tmp_path)
    for i in range(12):
        versioned_store.append("log", spark.range(i, i + 1, numPartitions=1))
        assert len(versioned_store.locations("log")) <= 4
    assert ids(versioned_store, "log") == list(range(12))


def test_unknown_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(LookupError, match="no table rows"):
        VersionedStore(spark, tmp_path).read("rows")


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark, "step")
    second_path = new_scratch_path(spark, "step")
    assert first_path != second_path and first_path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cleanup_scope_removes_own_intermediates_except_result(spark):
    def check_exists(*file_lists):
        return [Folder(spark, files[0]).exists() for files in file_lists]

    existing_files = materialize(spark.range(1)).frame.inputFiles()
    with removing_steps():
        with removing_steps(but_the_last=True):
            intermediate_files, result_files = (
                materialize(spark.range(1)).frame.inputFiles() for _ in range(2)
            )
        assert check_exists(existing_files, intermediate_files, result_files) == [
            True,
            False,
            True,
        ]
    assert check_exists(existing_files, result_files) == [True, False]
