"""Run the sync, the vectorization queue and its worker in a single streaming query."""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from dossier.operators.embedding import hashed_embedding
from dossier.operators.queue import COMPLETED, FAILED
from dossier.plans.vectorize import (
    read_current_vectors,
    read_queue_state,
    process_queue,
)
from dossier.schema import KEY
from dossier.session import run_concurrently
from dossier.sources.job_queue import JobQueue
from dossier.streaming.feed import TriggerConfig, consume_feed
from dossier.streaming.logs import queue_batch
from dossier.streaming.sync import sync_batch


def sync_and_vectorize(
    spark: SparkSession,
    feed: str,
    target: str,
    queue: str,
    destination: str,
    stop_words: Collection[str],
    pace: TriggerConfig = TriggerConfig(),
    embed: Callable[[DataFrame], DataFrame] = hashed_embedding,
) -> DataFrame:
    """Sync the wide table, enqueue vectorization jobs and embed the latest row of each changed profile.

    All three steps are idempotent, so a micro-batch can be retried after a failure at any point.
    Returns one row per queued key with its ``job_count``, ``closed_jobs``, and stored ``vector_seq`` and
    ``embedding``.
    """

    def process_batch(batch: DataFrame, since: Column) -> None:
        session = batch.sparkSession
        run_concurrently(
            session,
            lambda: sync_batch(batch, since, target, stop_words),
            lambda: queue_batch(batch, since, queue),
        )
        process_queue(
            session, JobQueue(session, queue).jobs(), target, destination, embed
        )

    consume_feed(spark, feed, destination, process_batch, pace)
    jobs = read_queue_state(spark, JobQueue(spark, queue).jobs(), destination)
    job_counts = jobs.groupBy("profile_id").agg(
        count("*").alias("job_count"),
        count_if(col("status").isin(COMPLETED, FAILED)).alias("closed_jobs"),
    )
    vectors = read_current_vectors(spark, destination).select(
        "profile_id", "vector_seq", "embedding"
    )
    return job_counts.join(vectors, "profile_id", "left").withColumnRenamed(
        "profile_id", KEY
    )
