"""Worker for the vectorization queue.

The worker never writes to the queue, so the sync can keep appending to it. Closed jobs, log entries and vectors go to
a separate store and are published atomically, so a job is never marked completed without its vector.
"""

from collections.abc import Callable
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from dossier import schema
from dossier.functions.measures import timestamp_literal
from dossier.operators.changes import earliest
from dossier.operators.embedding import hashed_embedding
from dossier.operators.merge import get_distinct_keys
from dossier.operators.queue import COMPLETED, FAILED, pending_jobs
from dossier.operators.skew import lookup_join, measure_size
from dossier.schema import KEY
from dossier.session import utc_now
from dossier.sources.inputs import empty_dataframe
from dossier.sources.store import VersionedStore, is_published
from dossier.sources.wide_table import WideTable, read_wide

VECTORS = "vectors"
CLOSED_JOBS = "closed_jobs"
WORKER_LOG = "log"
VECTOR_SCHEMA = "profile_id string, embedding array<float>, vector_seq bigint, embedded_at timestamp_ntz, run int"


def process_queue(
    spark: SparkSession,
    jobs_df: DataFrame,
    target: str,
    destination: str,
    embed: Callable[[DataFrame], DataFrame] = hashed_embedding,
    now: datetime | None = None,
) -> DataFrame:
    """Compute one embedding per profile with pending jobs, and close those jobs.

    A job with a change ``seq`` stays pending until that change is applied to the wide table. It then completes if its
    profile is in the table and fails otherwise. ``embed`` adds an ``embedding`` column to wide table rows. Vectors of
    deleted profiles are removed. Returns one row per processed profile: ``status``, ``jobs_closed`` and ``embedding``.
    """
    store = VersionedStore(spark, destination)
    run_timestamp = timestamp_literal(now or utc_now())
    table = WideTable(spark, target) if is_published(spark, target) else None
    pending_df = pending_jobs(jobs_df).join(
        store.read(CLOSED_JOBS, schema.JOBS_SCHEMA), "job_id", "left_anti"
    )
    if table and "seq" in jobs_df.columns:
        applied_df = table.history().where(col("seq") >= earliest(pending_df, "seq"))
        pending_df = pending_df.where(isnull("seq")).unionByName(
            pending_df.join(applied_df, "seq", "left_semi")
        )

    keys = get_distinct_keys(pending_df.withColumnRenamed("profile_id", KEY))
    profiles_df = (
        table.rows(keys)
        if table
        else read_wide(spark, target, keys).withColumn("last_seq", lit(None))
    )
    embeddings_df = embed(profiles_df.dropDuplicates([KEY])).select(
        col(KEY).alias("profile_id"),
        col("embedding").cast("array<float>"),
        col("last_seq").cast("bigint").alias("vector_seq"),
    )
    if table:
        embeddings_df = embeddings_df.unionByName(
            _find_deleted_since_last_run(store, table), allowMissingColumns=True
        )
        store.notes["write"] = table.version
    versioned_df = embeddings_df.withColumns(
        {"embedded_at": run_timestamp, "run": lit(store.version + 1)}
    )
    vectors = store.append(VECTORS, versioned_df, merge=_get_latest_vectors).where(
        isnotnull("embedding")
    )

    joined_df = lookup_join(
        pending_df,
        measure_size(vectors.select("profile_id", "run")),
        ["profile_id"],
        "left",
        ["job_id"],
    )
    status = when(isnotnull("run"), COMPLETED).otherwise(FAILED).alias("status")
    closed_df = store.append(
        CLOSED_JOBS,
        joined_df.select(
            "job_id",
            "profile_id",
            status,
            "created_at",
            run_timestamp.alias("updated_at"),
        ),
    )
    message = when(col("status") == COMPLETED, "Vector stored").otherwise(
        "Profile not found"
    )
    store.append(
        WORKER_LOG,
        closed_df.select(
            "job_id", message.alias("message"), run_timestamp.alias("created_at")
        ),
    )
    store.publish()

    job_counts_df = closed_df.groupBy("profile_id", "status").agg(
        count("*").alias("jobs_closed")
    )
    return job_counts_df.join(
        vectors.select("profile_id", "embedding"), "profile_id", "left"
    )


def read_queue_state(
    spark: SparkSession, jobs_df: DataFrame, destination: str
) -> DataFrame:
    """Return the queue with each closed job updated to the final status recorded by the worker."""
    closed_df = VersionedStore(spark, destination).read(CLOSED_JOBS, schema.JOBS_SCHEMA)
    return (
        jobs_df.join(closed_df, "job_id", "left_anti")
        .select(*closed_df.columns)
        .unionByName(closed_df)
    )


def read_current_vectors(spark: SparkSession, destination: str) -> DataFrame:
    """Return the latest vector for each profile. ``vector_seq`` identifies the change that wrote the embedded row."""
    return (
        _get_latest_vectors(
            VersionedStore(spark, destination).read(VECTORS, VECTOR_SCHEMA)
        )
        .where(isnotnull("embedding"))
        .drop("run")
    )


def _find_deleted_since_last_run(store: VersionedStore, table: WideTable) -> DataFrame:
    """Return the IDs of deleted profiles that may still have a vector. The caller writes null vectors as tombstones."""
    snapshots = (
        table.written_since(store.notes.get("write", 0)) if store.has(VECTORS) else []
    )
    if not snapshots:
        return empty_dataframe(store.spark, "profile_id string")
    if any(snapshot.last_write().rewrote for snapshot in snapshots):
        candidate_keys = get_distinct_keys(
            store.read(VECTORS, VECTOR_SCHEMA).withColumnRenamed("profile_id", KEY)
        )
    else:
        candidate_keys = get_distinct_keys(
            reduce(
                DataFrame.union,
                (snapshot.written_rows().where("deleted") for snapshot in snapshots),
            )
        )
    return candidate_keys.frame.join(table.rows(candidate_keys), KEY, "left_anti").toDF(
        "profile_id"
    )


def _get_latest_vectors(vectors: DataFrame) -> DataFrame:
    latest_record = max_by(
        struct("embedding", "vector_seq", "embedded_at", "run"), "run"
    ).alias("newest")
    return (
        vectors.groupBy("profile_id")
        .agg(latest_record)
        .select("profile_id", "newest.*")
    )
