"""Change feed queries: batch audits, and streaming jobs that run until all available changes are processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from dossier.operators import history, identity, statistics
from dossier.operators.changes import effective_changes, compute_net_changes
from dossier.plans.catch_up import apply_backlog
from dossier.plans.maintenance import compact
from dossier.queries.workspace import changes_of, rows_of, create_working_table
from dossier.schema import KEY, SEARCH_VECTOR, TEXT_COLUMNS
from dossier.session import new_scratch_path
from dossier.sources.inputs import read_table, load_dataset_stop_words, table_location
from dossier.sources.wide_table import read_wide
from dossier.streaming import logs, sync, views


def _change_feed_location(data_dir: str) -> str:
    return table_location(data_dir, "profile_changes")


def sync_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream inserts, updates and deletes into the wide table and return each row with the seq of its last change."""
    synced_df = sync.sync(
        spark,
        _change_feed_location(data_dir),
        create_working_table(spark, data_dir),
        load_dataset_stop_words(spark, data_dir),
    )
    return synced_df.select(*TEXT_COLUMNS, "last_seq")


def load_then_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap the wide table with an initial load of the source, apply the change stream, and return its rows."""
    source = table_location(data_dir, "profiles")
    target = new_scratch_path(spark, "wide")
    synced_df = sync.load_then_sync(
        spark,
        source,
        _change_feed_location(data_dir),
        target,
        load_dataset_stop_words(spark, data_dir),
    )
    return synced_df.select(*TEXT_COLUMNS, "last_seq")


def sync_outcome_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sync outcome of each change (synced, deleted, skipped or failed) and any skip or failure reason."""
    return logs.log_outcomes(
        spark, _change_feed_location(data_dir), new_scratch_path(spark, "outcomes")
    )


def sync_activity_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes and distinct profiles by hour and outcome, for monitoring the sync."""
    return logs.count_activity(
        spark, _change_feed_location(data_dir), new_scratch_path(spark, "activity")
    )


def top_companies_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank current companies, updating the ranking as profiles change jobs or are deleted."""
    target = table_location(data_dir, "profiles_flat")
    return views.rank_companies(
        spark,
        _change_feed_location(data_dir),
        target,
        new_scratch_path(spark, "companies"),
    )


def table_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the change feed, compact the wide table, and return its rows.

    Compaction preserves existing values and ensures that every row has a search vector.
    """
    target = create_working_table(spark, data_dir)
    stop_words = load_dataset_stop_words(spark, data_dir)
    sync.sync(spark, _change_feed_location(data_dir), target, stop_words)
    compact(spark, target, stop_words)
    return read_wide(spark, target).select(
        *TEXT_COLUMNS, "last_seq", isnotnull(SEARCH_VECTOR).alias("has_vector")
    )


def cdc_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest effective change per key, which is enough to bootstrap a new consumer."""
    net_changes_df = compute_net_changes(effective_changes(changes_of(spark, data_dir)))
    return net_changes_df.select(KEY, "last_seq", "deleted", "profile", "label")


def cdc_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the entire change feed in a single merge and return the net effect per key."""
    return apply_backlog(
        spark,
        _change_feed_location(data_dir),
        create_working_table(spark, data_dir),
        load_dataset_stop_words(spark, data_dir),
    )


def cdc_changed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit trail of wide table updates, each with its changed columns and the change it superseded."""
    return history.changed_columns(
        changes_of(spark, data_dir), rows_of(spark, data_dir)
    )


def cdc_label_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count profile transitions between batch labels, including how many changed only the label."""
    return history.count_label_transitions(
        changes_of(spark, data_dir), rows_of(spark, data_dir)
    )


def cdc_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inserts of existing keys and updates or deletes of missing keys, which indicate lost change events."""
    return history.find_conflicts(changes_of(spark, data_dir), rows_of(spark, data_dir))


def profile_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each synced profile version with its validity interval (SCD Type 2), for point-in-time queries."""
    return history.versions(changes_of(spark, data_dir))


def sync_stale_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find wide table rows that the sync leaves stale because a later update was invalid or changed the ID."""
    return history.find_stale_keys(
        changes_of(spark, data_dir), rows_of(spark, data_dir)
    )


def key_rename_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each ID change to the profile's final ID, so that rows stored under old IDs can be traced."""
    return identity.resolve_rename_chains(
        read_table(spark, data_dir, "profile_changes")
    )


def feed_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily median, tail and maximum latency for changes to reach the feed."""
    return statistics.estimate_feed_lag_quantiles(
        read_table(spark, data_dir, "profile_changes")
    )
