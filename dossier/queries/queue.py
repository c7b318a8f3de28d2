"""Queries that populate, monitor and process the vectorization queue."""

from pyspark.sql import DataFrame, SparkSession

from dossier.operators.queue import audit_job_log, summarize_backlog, find_vector_gaps
from dossier.plans.vectorize import process_queue
from dossier.queries.workspace import EXPORTED_AT, rows_of, create_working_table
from dossier.session import new_scratch_path
from dossier.sources.inputs import read_table, load_dataset_stop_words, table_location
from dossier.streaming.logs import queue_vector_jobs
from dossier.streaming.vectors import sync_and_vectorize


def vector_queue_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the job, log message and notification that the stream writes for each synced change."""
    return queue_vector_jobs(
        spark,
        table_location(data_dir, "profile_changes"),
        new_scratch_path(spark, "queue"),
    )


def queue_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate pending jobs into one work item per profile, since each profile only needs to be embedded once."""
    return summarize_backlog(
        read_table(spark, data_dir, "vector_jobs"), rows_of(spark, data_dir)
    )


def queue_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find profiles that need a new vector but have no open job, so processing the queue would miss them."""
    return find_vector_gaps(
        read_table(spark, data_dir, "vector_jobs"), rows_of(spark, data_dir)
    )


def queue_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find jobs that weren't logged exactly once when enqueued, and log rows that reference an unknown job."""
    return audit_job_log(
        read_table(spark, data_dir, "vector_jobs"),
        read_table(spark, data_dir, "vector_logs"),
    )


def vectorize_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the queue and return the outcome, closed jobs and vector for each pending profile."""
    jobs_df = read_table(spark, data_dir, "vector_jobs")
    target_path = table_location(data_dir, "profiles_flat")
    return process_queue(
        spark, jobs_df, target_path, new_scratch_path(spark, "vectors"), now=EXPORTED_AT
    )


def vector_store_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync, enqueue and vectorize the change feed. Return each queued key's jobs and the vector of its latest row."""
    feed_path = table_location(data_dir, "profile_changes")
    target_path = create_working_table(spark, data_dir)
    queue_path = new_scratch_path(spark, "queue")
    vectors_path = new_scratch_path(spark, "vectors")
    return sync_and_vectorize(
        spark,
        feed_path,
        target_path,
        queue_path,
        vectors_path,
        load_dataset_stop_words(spark, data_dir),
    )
