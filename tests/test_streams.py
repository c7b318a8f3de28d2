"""Streams are independent of micro-batch boundaries and recover from an interruption before or after a commit."""

import json
import random
import uuid
from datetime import datetime
from itertools import product

import pytest

from dossier.operators.index import summarize_lexemes
from dossier.operators.search import with_search_vectors
from dossier.plans import maintenance
from dossier.queries import changes_sql, queue, search_sql
from dossier.schema import TEXT_COLUMNS, WIDE_COLUMNS
from dossier.sources import store, wide_table
from dossier.sources.landing import LandingZone
from dossier.sources.wide_table import WideTable
from dossier.streaming import logs, sync, views
from dossier.streaming.feed import TriggerConfig
from tests import awkward, model
from tests.awkward import STOP_WORDS
from tests.support import (
    assert_fresh_vectors,
    assert_same_rows,
    collect_by_key,
    normalize_json_column,
    collect_dicts,
    make_input_df,
    load_table,
    only,
    run_duckdb_query,
    write_parquet,
)

ONE_FILE_PER_TRIGGER = TriggerConfig(max_files=1)


@pytest.fixture(autouse=True)
def early_merges(monkeypatch):
    """Lower MAX_PARTS so that a few micro-batches trigger compaction of appended directories."""
    monkeypatch.setattr(store, "MAX_PARTS", 3)


@pytest.fixture
def feed(tmp_path):
    """Write the edge-case changes, which are out of order and contain duplicates, to a four-file change feed."""
    for i in range(4):
        write_parquet(
            tmp_path / f"feed/{i}.parquet", "profile_changes", awkward.CHANGES[i::4]
        )
    return str(tmp_path / "feed")


@pytest.fixture
def despite_stops(stopped):
    """Return a runner that interrupts a stream once before and once after a micro-batch commit, then completes it."""

    def run_with_restarts(job):
        for committed in (False, True):
            with stopped(nth=2, published=committed):
                job()
        return job()

    return run_with_restarts


def query_expected_rows(statement, data_dirs):
    return run_duckdb_query(statement, data_dirs["awkward"])[-1]


def test_sync(spark, feed, target, despite_stops):
    synced_df = despite_stops(
        lambda: sync.sync(spark, feed, target, STOP_WORDS, ONE_FILE_PER_TRIGGER)
    )
    assert_same_rows(
        collect_dicts(synced_df.select(*TEXT_COLUMNS, "last_seq")),
        model.replay_changes(awkward.WIDE_ROWS, awkward.CHANGES),
    )
    assert_fresh_vectors(synced_df, STOP_WORDS)

    quarantined_seqs = [
        row.seq
        for row in WideTable(spark, target).read(wide_table.REJECTED_CHANGES).collect()
    ]
    inapplicable_seqs = {
        change["seq"]
        for change in awkward.CHANGES
        if not model.is_applicable_change(change)
    }
    assert sorted(quarantined_seqs) == sorted(inapplicable_seqs)


def test_outcome_log(spark, feed, tmp_path, data_dirs, despite_stops):
    log_df = despite_stops(
        lambda: logs.log_outcomes(
            spark, feed, str(tmp_path / "log"), ONE_FILE_PER_TRIGGER
        )
    )
    assert_same_rows(
        collect_dicts(log_df),
        query_expected_rows(changes_sql.SYNC_OUTCOME_LOG, data_dirs),
    )


def test_hourly_activity(spark, feed, tmp_path, data_dirs, despite_stops):
    counts_df = despite_stops(
        lambda: logs.count_activity(
            spark, feed, str(tmp_path / "activity"), ONE_FILE_PER_TRIGGER
        )
    )
    assert_same_rows(
        collect_dicts(counts_df),
        query_expected_rows(changes_sql.SYNC_ACTIVITY_STREAM, data_dirs),
    )


def test_company_ranking(spark, feed, target, tmp_path, data_dirs, despite_stops):
    ranking_df = despite_stops(
        lambda: views.rank_companies(
            spark, feed, target, str(tmp_path / "ranking"), ONE_FILE_PER_TRIGGER
        )
    )
    assert_same_rows(
        collect_dicts(ranking_df),
        query_expected_rows(changes_sql.TOP_COMPANIES_STREAM, data_dirs),
    )


def test_search_index(spark, feed, target, tmp_path, data_dirs, despite_stops):
    index_path = str(tmp_path / "index")
    index_df = despite_stops(
        lambda: views.maintain_index(
            spark, feed, target, index_path, STOP_WORDS, ONE_FILE_PER_TRIGGER
        )
    )
    summary_df = summarize_lexemes(index_df).where("field = 'document'").drop("field")
    assert_same_rows(
        collect_dicts(summary_df),
        query_expected_rows(search_sql.SEARCH_INDEX_STREAM, data_dirs),
    )


def assert_one_job_per_synced_change(queued_jobs, changes):
    job_ids_by_seq = {job["seq"]: job["job_id"] for job in queued_jobs}
    assert len({uuid.UUID(job_id) for job_id in job_ids_by_seq.values()}) == len(
        queued_jobs
    )
    expected = [
        {
            "seq": seq,
            "job_id": job_ids_by_seq.get(seq),
            "profile_id": (key := model.flatten(change)["original_id"]),
            "status": "pending",
            "created_at": change["changed_at"],
            "updated_at": change["changed_at"],
            "log_message": f"Vectorization job queued for profile: {key}",
            "channel": "vectorization_request",
            "payload": json.dumps(
                {
                    "profile_id": key,
                    "job_id": job_ids_by_seq.get(seq),
                    "action": "vectorize",
                }
            ),
        }
        for seq, change in {change["seq"]: change for change in changes}.items()
        if change["op"] != "DELETE" and model.is_applicable_change(change)
    ]
    assert_same_rows(
        normalize_json_column(queued_jobs, "payload"),
        normalize_json_column(expected, "payload"),
    )


def test_vector_queue(spark, feed, tmp_path, despite_stops):
    jobs_df = despite_stops(
        lambda: logs.queue_vector_jobs(
            spark, feed, str(tmp_path / "queue"), ONE_FILE_PER_TRIGGER
        )
    )
    assert_one_job_per_synced_change(collect_dicts(jobs_df), awkward.CHANGES)
    assert_same_rows(
        collect_dicts(jobs_df),
        collect_dicts(
            logs.queue_vector_jobs(spark, feed, str(tmp_path / "in one batch"))
        ),
    )


def test_vector_queue_query(spark, data_dir):
    queued_jobs = collect_dicts(queue.vector_queue_stream(spark, data_dir))
    assert_one_job_per_synced_change(
        queued_jobs, load_table(data_dir, "profile_changes")
    )


def test_watch_dumps(spark, tmp_path, despite_stops):
    landing_path = str(tmp_path / "landing")
    target = str(tmp_path / "wide")
    dumps = awkward.TABLES["profile_dumps"]
    LandingZone(spark, landing_path).deliver(
        make_input_df(spark, "profile_dumps", dumps)
    )
    synced_df = despite_stops(
        lambda: sync.watch_dumps(
            spark, landing_path, target, STOP_WORDS, TriggerConfig(max_files=6)
        )
    )

    actual_df = synced_df.select(
        *TEXT_COLUMNS, "last_dump.file_name", "last_dump.position"
    )
    expected = only(model.get_latest_dump_elements(dumps), *actual_df.columns)
    assert_same_rows(
        normalize_json_column(collect_dicts(actual_df), "full_json"),
        normalize_json_column(expected, "full_json"),
    )
    assert_fresh_vectors(synced_df, STOP_WORDS)
    rejected_df = (
        WideTable(spark, target)
        .read(sync.REJECTED_ELEMENTS)
        .where("status = 'bad_file'")
    )
    bad_files = [
        file["file_name"] for file in dumps if model.parse_dump_elements(file) is None
    ]
    assert sorted(row.file_name for row in rejected_df.collect()) == sorted(bad_files)


def test_restart_skips_initial_load(spark, given, feed, tmp_path, data_dirs, stopped):
    target = str(tmp_path / "live")
    with stopped(nth=2):
        sync.load_then_sync(spark, given["profiles"], feed, target, STOP_WORDS)
    synced_df = sync.load_then_sync(
        spark, str(tmp_path / "source is gone"), feed, target, STOP_WORDS
    )
    assert_same_rows(
        collect_dicts(synced_df.select(*TEXT_COLUMNS, "last_seq")),
        query_expected_rows(changes_sql.LOAD_THEN_SYNC, data_dirs),
    )


def make_march_timestamp(day):
    return datetime(2025, 3, day)


@pytest.mark.parametrize(
    "fold_share", [0, 1000], ids=["folded after every batch", "never folded"]
)
def test_timestamps_and_deletes_persist_across_batches(
    spark, tmp_path, monkeypatch, fold_share
):
    monkeypatch.setattr(wide_table, "FOLD_SHARE", fold_share)
    initial_rows = [
        {"original_id": key, "created_at": make_march_timestamp(1)}
        for key in ("updated", "reborn", "deleted")
    ]
    target = str(tmp_path / "wide")
    maintenance.adopt(
        spark,
        write_parquet(tmp_path / "stored.parquet", "profiles_flat", initial_rows),
        target,
    )
    batches = [
        [
            (3, "UPDATE", "updated"),
            (4, "DELETE", "reborn"),
            (5, "INSERT", "new"),
            (20, "DELETE", "deleted"),
        ],
        [(7, "UPDATE", "updated"), (8, "INSERT", "reborn")],
        [
            (6, "UPDATE", "updated"),
            (9, "UPDATE", "reborn"),
            (10, "UPDATE", "new"),
            (19, "UPDATE", "deleted"),
        ],
    ]
    for batch_id, batch in enumerate(batches):
        changes = [
            {
                "seq": seq,
                "op": op,
                "id": key,
                "profile": "[]",
                "changed_at": make_march_timestamp(seq),
            }
            for seq, op, key in batch
        ]
        write_parquet(tmp_path / f"feed/{batch_id}.parquet", "profile_changes", changes)
        synced_df = sync.sync(spark, str(tmp_path / "feed"), target, STOP_WORDS)
    assert {
        key: (row["created_at"], row["last_updated"])
        for key, row in collect_by_key(synced_df).items()
    } == {
        "updated": (make_march_timestamp(1), make_march_timestamp(7)),
        "reborn": (make_march_timestamp(8), make_march_timestamp(9)),
        "new": (make_march_timestamp(5), make_march_timestamp(10)),
    }


def test_delete_then_upsert_in_one_batch_resets_created_at(spark, tmp_path):
    histories = {
        "inserted": [(1, "UPDATE"), (3, "DELETE"), (5, "INSERT"), (7, "UPDATE")],
        "only updated": [(2, "INSERT"), (4, "DELETE"), (6, "UPDATE")],
    }
    changes = [
        {
            "seq": seq,
            "op": op,
            "id": key,
            "profile": "[]",
            "changed_at": make_march_timestamp(seq),
        }
        for key, history in histories.items()
        for seq, op in history
    ]
    feed = write_parquet(tmp_path / "feed.parquet", "profile_changes", changes)
    synced_df = sync.sync(spark, feed, str(tmp_path / "wide"), STOP_WORDS)
    assert {
        key: row["created_at"] for key, row in collect_by_key(synced_df).items()
    } == {"inserted": make_march_timestamp(5), "only updated": make_march_timestamp(6)}


@pytest.mark.parametrize(
    ("batches", "fold_share", "size"),
    [(1, 99, ""), (5, 99, ""), (3, 0, ""), (3, 99, "large")],
)
def test_all_columns_are_independent_of_arrival_order(
    spark, tmp_path, monkeypatch, request, batches, fold_share, size
):
    monkeypatch.setattr(wide_table, "FOLD_SHARE", fold_share)
    if size == "large":
        request.getfixturevalue("nothing_is_small")
    histories = [
        (is_stored, ops)
        for is_stored in (True, False)
        for ops in product(["UPDATE", "DELETE"], repeat=5)
    ] * 4
    initial_rows = [
        {"original_id": str(key), "created_at": make_march_timestamp(1)}
        for key, history in enumerate(histories)
        if history[0]
    ]
    expected = {row["original_id"]: row for row in initial_rows}
    changes = []
    rng = random.Random(batches)
    for key, (_, ops) in enumerate(histories):
        for op in ops:
            change = {
                "seq": len(changes),
                "op": op,
                "id": str(key),
                "changed_at": make_march_timestamp(rng.randint(2, 28)),
            }
            changes.append(
                change | {"profile": f'{{"name": "{len(changes)}"}}', "label": None}
            )
            created_at = expected.pop(str(key), {}).get(
                "created_at", change["changed_at"]
            )
            if op != "DELETE":
                timestamps = {
                    "created_at": created_at,
                    "last_updated": change["changed_at"],
                }
                expected[str(key)] = model.flatten(changes[-1]) | timestamps
    deliveries = rng.sample(changes + changes[::9], len(changes) + len(changes[::9]))
    for batch_id in range(batches):
        write_parquet(
            tmp_path / f"feed/{batch_id}.parquet",
            "profile_changes",
            deliveries[batch_id::batches],
        )
    snapshot_path = write_parquet(
        tmp_path / "stored.parquet", "profiles_flat", initial_rows
    )
    maintenance.adopt(spark, snapshot_path, str(tmp_path / "wide"))
    synced_df = sync.sync(
        spark,
        str(tmp_path / "feed"),
        str(tmp_path / "wide"),
        STOP_WORDS,
        ONE_FILE_PER_TRIGGER,
    )
    assert_same_rows(
        collect_dicts(synced_df.select(*WIDE_COLUMNS)),
        only(expected.values(), *WIDE_COLUMNS),
    )


def test_vectors_written_by_sync_are_visible_on_adopted_table(spark, given, target):
    synced_df = sync.sync(spark, given["profile_changes"], target, STOP_WORDS)
    assert_fresh_vectors(synced_df.where("last_seq IS NOT NULL"), STOP_WORDS)
    assert_fresh_vectors(with_search_vectors(synced_df, STOP_WORDS), STOP_WORDS)


def test_unchanged_company_rises_in_ranking_when_top_headcounts_drop(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(views, "CONTENDERS_PER_PLACE", 2)
    headcounts = {"a": 5, "b": 4, "c": 3, "d": 1}
    employees = [
        {"original_id": f"{company}{i}", "current_company": company}
        for company in headcounts
        for i in range(headcounts[company])
    ]
    target = write_parquet(tmp_path / "staff.parquet", "profiles_flat", employees)
    ranking_path = str(tmp_path / "ranking")
    for batch_id, (deleted_ids, expected_top) in enumerate(
        [("a0 a1", ("b", 4)), ("a2 b0 b1", ("c", 3)), ("c0", ("a", 2))]
    ):
        changes = [
            {"seq": 10 * batch_id + i, "op": "DELETE", "id": key}
            for i, key in enumerate(deleted_ids.split())
        ]
        write_parquet(tmp_path / f"feed/{batch_id}.parquet", "profile_changes", changes)
        assert views.rank_companies(
            spark, str(tmp_path / "feed"), target, ranking_path, limit=1
        ).collect() == [expected_top]
    assert spark.read.parquet(
        store.VersionedStore(spark, ranking_path).locations(views.HEADCOUNTS)[-1]
    ).collect() == [("c", -1)]
