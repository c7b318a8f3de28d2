"""Keep a wide table's followers (search indexes and vectorization queues) in sync with its writes.

Followers are registered on the table, and each one records the last write it processed. A job publishes the table
and then updates the followers. If it is interrupted in between, the next write or ``update_followers`` completes
the sync. Until then, a stale index rejects queries.
"""

import logging
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from dossier.operators.index import build_posting_lists
from dossier.operators.queue import build_jobs_for_rows
from dossier.operators.skew import measure_size
from dossier.schema import KEY
from dossier.session import utc_now
from dossier.sources.job_queue import JobQueue
from dossier.sources.search_index import SearchIndex
from dossier.sources.store import VersionedStore
from dossier.sources.wide_table import WideTable

log = logging.getLogger(__name__)

INDEXES, QUEUES = "indexes", "queues"


def publish_write(table: WideTable, job_name: str, now: datetime | None = None) -> None:
    """Publish the named job's write to the table and propagate it to the followers."""
    table.note_write(job_name, now or utc_now())
    table.publish()
    _update_followers(table)


def update_followers(spark: SparkSession, target: str) -> None:
    """Bring the wide table's indexes and queues up to date, for example after an interrupted write."""
    _update_followers(WideTable.existing(spark, target))


def attach_queue(spark: SparkSession, target: str, queue: str) -> None:
    """Register a queue to receive a vectorization job for every row that future batch jobs write to the wide table."""
    table = WideTable.existing(spark, target)
    job_queue = JobQueue(spark, queue)
    if job_queue.notes.get("table") != table.folder.location():
        job_queue.notes |= {"table": table.folder.location(), "write": table.version}
        job_queue.publish()
    register_follower(table, QUEUES, job_queue)


def register_follower(
    table: WideTable, follower_type: str, follower: VersionedStore
) -> None:
    """Add a follower to the table's metadata if it is not already registered."""
    if follower.folder.location() not in table.notes.setdefault(follower_type, []):
        table.notes[follower_type].append(follower.folder.location())
        table.publish()


def _update_followers(table: WideTable) -> None:
    """Update the registered followers, skipping any that were deleted or reassigned to another table."""
    for follower_type, follower_class, update in (
        (INDEXES, SearchIndex, _update_index),
        (QUEUES, JobQueue, _update_queue),
    ):
        for location in table.notes.get(follower_type, []):
            follower = follower_class(table.spark, location)
            if follower.notes.get("table") == table.folder.location():
                update(table, follower)
            else:
                log.warning(
                    "%s no longer follows %s", location, table.folder.location()
                )


def _update_index(table: WideTable, index: SearchIndex) -> None:
    """Reindex only the keys written since the last sync, or rebuild the index if the table was rewritten."""
    pending_snapshots = table.written_since(index.notes["write"])
    if not pending_snapshots:
        return
    index.notes["write"], index_settings = table.version, (
        frozenset(index.notes["stop_words"]),
        index.notes["fields"],
    )
    if any(snapshot.last_write().rewrote for snapshot in pending_snapshots):
        index.rebuild(build_posting_lists(table.rows(), *index_settings))
        return
    changed_rows = reduce(
        DataFrame.union, (snapshot.written_rows() for snapshot in pending_snapshots)
    )
    keys = changed_rows.select(KEY).dropna().distinct()
    rows = (
        changed_rows.where("NOT deleted")
        if len(pending_snapshots) == 1
        else table.rows(having=measure_size(keys))
    )
    index.update(keys, build_posting_lists(rows, *index_settings))


def _update_queue(table: WideTable, queue: JobQueue) -> None:
    """Enqueue jobs for pending batch writes. Feed changes are enqueued from the feed itself, one job per change."""
    pending_snapshots = table.written_since(queue.notes["write"], batch_jobs_only=True)
    for snapshot in pending_snapshots:
        write = snapshot.last_write()
        queue.add(
            build_jobs_for_rows(
                snapshot.written_rows(), write.name, datetime.fromisoformat(write.at)
            )
        )
    if pending_snapshots:
        queue.notes["write"] = table.version
        queue.publish()
