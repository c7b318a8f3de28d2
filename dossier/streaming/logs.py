"""Streaming jobs that record each change exactly once: the outcome log, hourly activity and the vectorization queue."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, zeroifnull

from dossier.functions.measures import hour_start
from dossier.operators.changes import (
    earliest,
    filter_unrecorded_entries,
    outcome,
    outcomes,
)
from dossier.operators.queue import build_jobs_for_changes
from dossier.operators.screening import screen
from dossier.schema import KEY
from dossier.sources.job_queue import JobQueue
from dossier.sources.store import VersionedStore
from dossier.streaming.feed import TriggerConfig, consume_feed

OUTCOMES = "outcomes"
EVENTS = "events"
HOURLY = "hourly"

SCHEMAS = {
    OUTCOMES: (
        f"seq bigint, op string, {KEY} string, outcome string, reason string, full_name string, label_note string"
    ),
    EVENTS: f"seq bigint, hour_start timestamp_ntz, outcome string, {KEY} string",
    HOURLY: "hour_start timestamp_ntz, outcome string, changes bigint, profile_count bigint",
}


def log_outcomes(
    spark: SparkSession,
    feed: str,
    destination: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append each change's sync outcome to the ``outcomes`` table and return the table."""

    def process_batch(batch: DataFrame, since: Column) -> None:
        store = VersionedStore(batch.sparkSession, destination)
        _append_new(store, OUTCOMES, outcomes(batch), since)
        store.publish()

    consume_feed(spark, feed, destination, process_batch, pace)
    return read_log(VersionedStore(spark, destination), OUTCOMES)


def count_activity(
    spark: SparkSession,
    feed: str,
    destination: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain and return the ``hourly`` table of change and distinct key counts per hour and outcome.

    Counts are incremental: each micro-batch adds its changes and any keys not yet seen for that hour and outcome.
    """

    def process_batch(batch: DataFrame, since: Column) -> None:
        store = VersionedStore(batch.sparkSession, destination)
        existing_events_df = read_log(store, EVENTS)
        hour = hour_start("changed_at").alias("hour_start")
        events_df = screen(batch).select("seq", hour, outcome().alias("outcome"), KEY)
        new_events_df = _append_new(store, EVENTS, events_df.distinct(), since)
        store.replace(
            HOURLY,
            _update_hourly_counts(
                read_log(store, HOURLY), new_events_df, existing_events_df
            ),
        )
        store.publish()

    consume_feed(spark, feed, destination, process_batch, pace)
    return read_log(VersionedStore(spark, destination), HOURLY)


def queue_vector_jobs(
    spark: SparkSession,
    feed: str,
    destination: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Atomically append a job, a log row and a notification for every synced change.

    Return the jobs with their ``log_message``, ``channel`` and ``payload``.
    """
    consume_feed(
        spark, feed, destination, partial(queue_batch, destination=destination), pace
    )
    return JobQueue(spark, destination).announced().drop("stage")


def queue_batch(batch: DataFrame, since: Column, destination: str) -> None:
    """Publish jobs for the changes in a micro-batch that have none yet. ``since`` is a lower bound on ``seq``."""
    queue = JobQueue(batch.sparkSession, destination)
    queue.add(
        filter_unrecorded_entries(build_jobs_for_changes(batch), queue.jobs(), since)
    )
    queue.publish()


def read_log(store: VersionedStore, name: str) -> DataFrame:
    """Read a log table using its declared schema."""
    return store.read(name, SCHEMAS[name])


def _append_new(
    store: VersionedStore, name: str, entries_df: DataFrame, since: Column
) -> DataFrame:
    """Append and return the entries whose ``seq`` is not already in the table."""
    return store.append(
        name, filter_unrecorded_entries(entries_df, read_log(store, name), since)
    )


def _update_hourly_counts(
    hourly_df: DataFrame, new_events_df: DataFrame, existing_events_df: DataFrame
) -> DataFrame:
    group_cols = ["hour_start", "outcome"]
    recent_events_df = existing_events_df.where(
        col("hour_start") >= earliest(new_events_df, "hour_start")
    )
    keys_df = new_events_df.where(isnotnull(KEY)).select(*group_cols, KEY).distinct()
    new_keys_df = keys_df.join(
        recent_events_df.select(*group_cols, KEY).distinct(),
        [*group_cols, KEY],
        "left_anti",
    )
    counts_df = hourly_df
    for df, count_col in ((new_events_df, "changes"), (new_keys_df, "profile_count")):
        counts_df = counts_df.unionByName(
            df.select(*group_cols, lit(1).alias(count_col)), allowMissingColumns=True
        )
    return counts_df.groupBy(*group_cols).agg(
        F.sum("changes").alias("changes"),
        zeroifnull(F.sum("profile_count")).alias("profile_count"),
    )
