"""Versioned storage for the vectorization job queue, its log and its notifications."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from dossier import schema
from dossier.operators.queue import notifications, build_enqueue_log_rows
from dossier.session import run_concurrently
from dossier.sources.store import VersionedStore

QUEUE = "queue"
QUEUE_LOG = "log"
NOTIFICATIONS = "notifications"

# A job originates from either a change event (identified by ``seq``) or a batch job (identified by ``stage``).
JOB_QUEUE_SCHEMA = f"seq bigint, stage string, {schema.JOBS_SCHEMA}"
NOTIFICATION_SCHEMA = "job_id string, channel string, payload string"


class JobQueue(VersionedStore):
    """Queue that publishes each job, its log row and its notification in the same version."""

    def jobs(self) -> DataFrame:
        """Return all jobs as originally enqueued."""
        return self.read(QUEUE, JOB_QUEUE_SCHEMA)

    def add(self, jobs_df: DataFrame) -> None:
        """Append jobs, with a log row and a notification for each, without publishing."""
        enqueued_df = self.append(QUEUE, jobs_df, columns=JOB_QUEUE_SCHEMA)
        run_concurrently(
            self.spark,
            lambda: self.append(QUEUE_LOG, build_enqueue_log_rows(enqueued_df)),
            lambda: self.append(NOTIFICATIONS, notifications(enqueued_df)),
        )

    def announced(self) -> DataFrame:
        """Return jobs joined with their ``log_message`` and their notification's ``channel`` and ``payload``."""
        messages_df = self.read(QUEUE_LOG, schema.JOB_LOG_SCHEMA).select(
            "job_id", col("message").alias("log_message")
        )
        joined_df = (
            self.jobs()
            .join(messages_df, "job_id")
            .join(self.read(NOTIFICATIONS, NOTIFICATION_SCHEMA), "job_id")
        )
        return joined_df.select(
            *self.jobs().columns, "log_message", "channel", "payload"
        )
