"""Tests for the timestamps, search vectors and quarantined rows that batch jobs publish, including on reruns."""

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from dossier.plans import catch_up, maintenance
from dossier.schema import TEXT_COLUMNS, WIDE_COLUMNS
from dossier.sources.store import VersionedStore
from dossier.sources.wide_table import REJECTED_CHANGES, WideTable, read_wide
from tests import awkward, model
from tests.awkward import STOP_WORDS
from tests.support import assert_fresh_vectors, assert_same_rows, collect_dicts, only

NOW = datetime(2025, 3, 9, 2, 30)


def texts(df):
    return collect_dicts(df.select(*TEXT_COLUMNS))


def test_apply_backlog_matches_replay_and_is_idempotent(spark, given, target):
    maintenance.compact(spark, target, STOP_WORDS)
    snapshots = []
    for _ in range(2):
        effects = collect_dicts(
            catch_up.apply_backlog(spark, given["profile_changes"], target, STOP_WORDS)
        )
        table = WideTable(spark, target)
        snapshots.append(
            effects
            + collect_dicts(table.rows())
            + collect_dicts(table.read(REJECTED_CHANGES))
        )
    assert effects
    assert_same_rows(*snapshots)
    replayed = model.replay_changes(awkward.WIDE_ROWS, awkward.CHANGES)
    assert_same_rows(
        collect_dicts(table.rows().select(*TEXT_COLUMNS, "last_seq")), replayed
    )
    assert_fresh_vectors(table.rows(), STOP_WORDS)


def test_refresh_vectors_applies_new_stop_words_and_preserves_other_columns(
    spark, target
):
    maintenance.compact(spark, target, STOP_WORDS)
    maintenance.refresh_vectors(spark, target, {"name", "skills"})
    df = read_wide(spark, target)
    assert_fresh_vectors(df, {"name", "skills"})
    assert_same_rows(
        collect_dicts(df.select(*WIDE_COLUMNS)), only(awkward.WIDE_ROWS, *WIDE_COLUMNS)
    )
