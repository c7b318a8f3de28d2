"""Test that the queue worker embeds each pending profile once and closes each job once. All profiles are synthetic."""

from collections import Counter
from functools import partial

import numpy as np
import pytest

from dossier.operators.embedding import DIMENSIONS, hashed_embedding
from dossier.plans import vectorize
from dossier.queries.queue import vector_store_stream, vectorize_profiles
from dossier.schema import TEXT_COLUMNS
from dossier.streaming.feed import TriggerConfig
from dossier.streaming.logs import queue_vector_jobs
from dossier.streaming.sync import sync
from dossier.streaming.vectors import sync_and_vectorize
from tests import awkward, model
from tests.awkward import STOP_WORDS
from tests.support import collect_by_key, make_input_df, load_table, only, write_parquet


def test_every_pending_job_is_closed(spark, data_dir):
    pending_counts = Counter(
        job["profile_id"]
        for job in load_table(data_dir, "vector_jobs")
        if job["status"] == "pending"
    )
    stored_ids = {
        row["original_id"] for row in load_table(data_dir, "profiles_flat")
    } - {None}
    results = vectorize_profiles(spark, data_dir).collect()
    assert len(results) == len(pending_counts)
    for result in results:
        assert result.jobs_closed == pending_counts[result.profile_id]
        if result.profile_id in stored_ids:
            assert (result.status, len(result.embedding)) == ("completed", DIMENSIONS)
        else:
            assert (result.status, result.embedding) == ("failed", None)


def test_similar_roles_have_similar_embeddings_regardless_of_name_or_gender(spark):
    rows = [
        {
            "full_name": "Ansa Brill",
            "gender": "female",
            "current_title": "Welding engineer",
            "skills": "Roofing",
        },
        {
            "full_name": "Tovo Rask",
            "gender": "male",
            "current_title": "ENGINEERS, welds",
            "skills": "roofs",
        },
        {"current_title": "Site engineer", "skills": "Roofing"},
        {"current_title": "Midwife", "skills": "Night shifts"},
        {},
    ]
    embedded_rows = hashed_embedding(
        make_input_df(spark, "profiles_flat", rows)
    ).collect()
    welder, welder_variant, site_engineer, midwife, empty = (
        np.array(row.embedding) for row in embedded_rows
    )
    assert welder @ welder_variant == pytest.approx(1)
    assert welder @ site_engineer > 0.5 > welder @ midwife
    assert not empty.any()


def test_incremental_runs_process_only_new_jobs_and_update_their_vectors(
    spark, tmp_path, stopped
):
    destination = str(tmp_path / "vectors")

    def run_worker(title, *job_ids):
        profiles = [{"original_id": key, "current_title": title} for key in "ab"]
        target = write_parquet(tmp_path / f"{title}.parquet", "profiles_flat", profiles)
        pending_jobs = [
            {"job_id": job_id, "profile_id": job_id[0], "status": "pending"}
            for job_id in job_ids
        ]
        queue_df = make_input_df(spark, "vector_jobs", pending_jobs)
        processed_df = vectorize.process_queue(spark, queue_df, target, destination)
        return queue_df, {
            row.profile_id: row.embedding for row in processed_df.collect()
        }

    with stopped():
        run_worker("tutor", "a1", "b1", "x1")
    _, first_run = run_worker("tutor", "a1", "b1", "x1")
    queue_df, second_run = run_worker("welder", "a1", "b1", "x1", "a2")

    assert (
        set(first_run) == set("abx")
        and set(second_run) == {"a"}
        and second_run["a"] != first_run["a"]
    )
    vectors = {
        row.profile_id: row.embedding
        for row in vectorize.read_current_vectors(spark, destination).collect()
    }
    assert vectors == {"a": second_run["a"], "b": first_run["b"]}
    job_statuses = sorted(
        (job.job_id, job.status)
        for job in vectorize.read_queue_state(spark, queue_df, destination).collect()
    )
    assert job_statuses == [
        ("a1", "completed"),
        ("a2", "completed"),
        ("b1", "completed"),
        ("x1", "failed"),
    ]


def assert_latest_vectors(spark, result_df, initial_rows, changes):
    upserts_by_seq = {
        change["seq"]: change
        for change in changes
        if change["op"] != "DELETE" and model.is_applicable_change(change)
    }
    job_counts = Counter(
        model.flatten(change)["original_id"] for change in upserts_by_seq.values()
    )
    expected_rows = model.replay_changes(initial_rows, changes)
    embedded_by_id = collect_by_key(
        hashed_embedding(
            make_input_df(spark, "profiles_flat", only(expected_rows, *TEXT_COLUMNS))
        )
    )
    latest_vectors = {
        row["original_id"]: (
            row["last_seq"],
            embedded_by_id[row["original_id"]]["embedding"],
        )
        for row in expected_rows
    }
    assert result_df.columns == [
        "original_id",
        "job_count",
        "closed_jobs",
        "vector_seq",
        "embedding",
    ]
    assert sorted(result_df.collect()) == sorted(
        (key, n, n, *latest_vectors.get(key, (None, None)))
        for key, n in job_counts.items()
    )


def test_sync_queue_and_worker_end_to_end(spark, data_dir):
    tables = (
        load_table(data_dir, name) for name in ("profiles_flat", "profile_changes")
    )
    assert_latest_vectors(spark, vector_store_stream(spark, data_dir), *tables)


def test_pipeline_recovers_from_interruption_at_any_commit(
    spark, target, tmp_path, stopped
):
    for file_index in range(3):
        write_parquet(
            tmp_path / f"feed/{file_index}.parquet",
            "profile_changes",
            awkward.CHANGES[file_index::3],
        )
    feed_path, queue_path, vectors_path = (
        str(tmp_path / name) for name in ("feed", "queue", "vectors")
    )
    run_pipeline = partial(
        sync_and_vectorize,
        spark,
        feed_path,
        target,
        queue_path,
        vectors_path,
        STOP_WORDS,
        TriggerConfig(max_files=1),
    )
    for commit_number, after_commit in ((5, False), (3, False), (3, True)):
        with stopped(commit_number, after_commit):
            run_pipeline()
    assert_latest_vectors(spark, run_pipeline(), awkward.WIDE_ROWS, awkward.CHANGES)
