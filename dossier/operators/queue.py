"""Build and audit the vectorization queue's jobs, log rows and notifications."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    uuid,
    when,
)

from dossier.functions.measures import name_based_uuid, timestamp_literal
from dossier.operators.changes import syncs
from dossier.operators.screening import screen
from dossier.schema import KEY

# Queue consumers depend on these exact strings.
PENDING = "pending"
PROCESSING = "processing"
COMPLETED = "completed"
FAILED = "failed"
QUEUED_MESSAGE = "Vectorization job queued for profile: "
CHANNEL = "vectorization_request"
ACTION = "vectorize"


def build_jobs_for_changes(changes: DataFrame) -> DataFrame:
    """Build one pending job per distinct synced change. Job ids are deterministic, so they are stable across retries."""
    synced = screen(changes).where(syncs()).select("seq", KEY, "changed_at").distinct()
    job_name = concat_ws(
        " ", col("seq").cast("string"), col("changed_at").cast("string"), KEY
    )
    return synced.select(
        "seq",
        name_based_uuid(job_name).alias("job_id"),
        col(KEY).alias("profile_id"),
        lit(PENDING).alias("status"),
        col("changed_at").alias("created_at"),
        col("changed_at").alias("updated_at"),
    )


def build_jobs_for_rows(rows: DataFrame, stage: str, now: datetime) -> DataFrame:
    """Build one pending job per wide row written by a batch job, including rows with null or duplicate keys.

    Job ids are non-deterministic, so write the result before using it.
    """
    return rows.select(
        lit(stage).alias("stage"),
        uuid().alias("job_id"),
        col(KEY).alias("profile_id"),
        lit(PENDING).alias("status"),
        *(timestamp_literal(now).alias(name) for name in ("created_at", "updated_at")),
    )


def build_enqueue_log_rows(jobs: DataFrame) -> DataFrame:
    """Build one log row per job, recording that it was enqueued."""
    return jobs.select(
        "job_id",
        concat(lit(QUEUED_MESSAGE), "profile_id").alias("message"),
        "created_at",
    )


def notifications(jobs: DataFrame) -> DataFrame:
    """Build one worker notification per job, with a channel and a JSON payload."""
    payload = to_json(
        struct("profile_id", "job_id", lit(ACTION).alias("action")),
        {"ignoreNullFields": "false"},
    )
    return jobs.select(
        "job_id", lit(CHANNEL).alias("channel"), payload.alias("payload")
    )


def pending_jobs(jobs: DataFrame) -> DataFrame:
    """Return the jobs that no worker has claimed."""
    return jobs.where(col("status") == PENDING)


def summarize_backlog(jobs: DataFrame, rows: DataFrame) -> DataFrame:
    """Summarize pending jobs per profile and flag whether the profile still exists in the wide table.

    When picking the oldest job, null timestamps sort last and ties go to the smaller job id.
    """
    sort_key = struct(isnull("created_at"), "created_at", "job_id")
    per_profile = (
        pending_jobs(jobs).where(isnotnull("profile_id")).groupBy("profile_id")
    )
    backlog = per_profile.agg(
        count("*").alias("pending_jobs"), F.min(sort_key).alias("oldest")
    )
    existing_profiles = (
        rows.select(col(KEY).alias("profile_id"))
        .distinct()
        .withColumn("is_stored", lit(True))
    )
    return backlog.join(existing_profiles, "profile_id", "left").select(
        "profile_id",
        "pending_jobs",
        col("oldest.job_id").alias("oldest_job_id"),
        col("oldest.created_at").alias("oldest_created_at"),
        isnotnull("is_stored").alias("profile_exists"),
    )


def find_vector_gaps(jobs: DataFrame, rows: DataFrame) -> DataFrame:
    """Return profiles with a missing or stale vector and no pending or processing job.

    ``gap`` is never_queued (e.g. after a bulk load), never_completed, or outdated (the row was updated after its
    last completed job was enqueued).
    """
    status = col("status")
    per_profile = jobs.groupBy(col("profile_id").alias(KEY)).agg(
        bool_or(status.isin(PENDING, PROCESSING)).alias("is_open"),
        count_if(status == COMPLETED).alias("completed_jobs"),
        F.max(when(status == COMPLETED, col("created_at"))).alias("embedded_as_of"),
    )
    gap = (
        when(isnull("completed_jobs"), "never_queued")
        .when(col("completed_jobs") == 0, "never_completed")
        .when(col("embedded_as_of") < col("last_updated"), "outdated")
    )
    return (
        rows.where(isnotnull(KEY))
        .join(per_profile, KEY, "left")
        .where(gap.isNotNull() & ~col("is_open").eqNullSafe(True))
        .select(KEY, gap.alias("gap"), "last_updated", "embedded_as_of")
    )


def audit_job_log(jobs: DataFrame, log: DataFrame) -> DataFrame:
    """Return job ids that don't have exactly one enqueue log row, or that appear only in the log."""
    per_job = log.where(isnotnull("job_id")).groupBy("job_id")
    log_counts = per_job.agg(
        count("*").alias("log_rows"),
        count_if(col("message").startswith(QUEUED_MESSAGE)).alias("queued_rows"),
    )
    problem = (
        when(isnull("is_known"), "unknown_job")
        .when(col("queued_rows") == 0, "not_logged")
        .when(col("queued_rows") > 1, "logged_twice")
    )
    return (
        jobs.select("job_id", "profile_id", lit(True).alias("is_known"))
        .join(log_counts, "job_id", "full")
        .fillna(0, ["log_rows", "queued_rows"])
        .select(
            "job_id", problem.alias("problem"), "profile_id", "log_rows", "queued_rows"
        )
        .where(isnotnull("problem"))
    )
