"""Sync the wide table from the change feed or from a landing folder of dump files."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, max_by, struct, when

from dossier.functions.documents import DOCUMENT_COLUMN
from dossier.operators.changes import earliest, filter_newer_changes
from dossier.operators.flatten import flatten
from dossier.operators.merge import get_distinct_keys, build_upsert_rows
from dossier.operators.screening import is_usable, screen
from dossier.plans.catch_up import merge_changes
from dossier.plans.exchange import mark_files_processed, seen_files
from dossier.plans.followers import publish_write
from dossier.plans.load import rebuild
from dossier.plans.maintenance import write_layer
from dossier.schema import KEY
from dossier.session import cached, run_concurrently
from dossier.sources.dumps import propagate_file_errors, is_bad_file, split_dumps
from dossier.sources.inputs import empty_dataframe
from dossier.sources.landing import RAW_FILE_SCHEMA, LandingZone
from dossier.sources.large_files import JSON_ELEMENTS
from dossier.sources.wide_table import FEED_WRITE, WideTable
from dossier.streaming.feed import TriggerConfig, run_stream, consume_feed

REJECTED_ELEMENTS = "rejected_elements"


def sync(
    spark: SparkSession,
    feed: str,
    target: str,
    stop_words: Collection[str],
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Apply inserts, updates and deletes to the wide table, publishing after every micro-batch. Return the table.

    Every change is validated, but only the latest change per key in a micro-batch is written.
    """
    consume_feed(
        spark,
        feed,
        target,
        partial(sync_batch, target=target, stop_words=stop_words),
        pace,
    )
    return WideTable(spark, target).rows()


def sync_batch(
    batch: DataFrame, since: Column, target: str, stop_words: Collection[str]
) -> None:
    """Apply and publish one micro-batch of changes. ``since`` is a lower bound on ``seq``."""
    table = WideTable(batch.sparkSession, target)
    merge_changes(table, batch, since, stop_words)
    publish_write(table, FEED_WRITE)


def load_then_sync(
    spark: SparkSession,
    source: str,
    feed: str,
    target: str,
    stop_words: Collection[str],
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Run the initial load, then sync. The load creates the first version, so a restart skips it if one exists."""
    if not WideTable(spark, target).version:
        rebuild(spark, source, target, stop_words)
    return sync(spark, feed, target, stop_words, pace)


def watch_dumps(
    spark: SparkSession,
    landing: str,
    target: str,
    stop_words: Collection[str],
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert the latest valid document per key from the dump files into the wide table and return the table.

    Empty files and files with a leading underscore don't trigger a micro-batch. They are processed with the next one,
    or at the end of the run.
    """

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        session = batch.sparkSession
        table = WideTable(session, target)
        files_df = LandingZone(session, landing).described(
            batch, seen_files(table), JSON_ELEMENTS
        )
        with cached(screen(split_dumps(files_df)).drop(DOCUMENT_COLUMN)) as screened_df:
            elements_df = propagate_file_errors(screened_df).where(
                isnotnull("position")
            )
            table.append(REJECTED_ELEMENTS, _get_rejected_elements(elements_df))
            existing_df = table.rows(
                having=get_distinct_keys(elements_df.where(is_usable()))
            )
            changes_df = filter_newer_changes(
                _get_latest_elements(elements_df),
                existing_df,
                earliest(elements_df, _build_element_sort_key()),
                order="last_dump",
            )
            upserts_df = flatten(
                build_upsert_rows(changes_df, existing_df).drop("action")
            )
            run_concurrently(
                session,
                lambda: write_layer(table, upserts_df, stop_words),
                lambda: mark_files_processed(table, screened_df),
            )
        publish_write(table, "dumps")

    run_stream(
        LandingZone(spark, landing).arrivals(pace.source_options()),
        process_batch,
        f"{target}/_checkpoints/dumps",
        pace,
    )
    if LandingZone(spark, landing).has_overlooked(seen_files(WideTable(spark, target))):
        process_batch(empty_dataframe(spark, RAW_FILE_SCHEMA), 0)
    return WideTable(spark, target).rows()


def _get_rejected_elements(elements_df: DataFrame) -> DataFrame:
    status = when(is_bad_file(), "bad_file").otherwise(col("status")).alias("status")
    return elements_df.where(~is_usable()).select(
        "file_name", "position", KEY, status, "profile", "label"
    )


def _build_element_sort_key() -> Column:
    """Build a sort key that orders elements by landing time (nulls first), then file name, then position."""
    return struct("landed_at", "file_name", "position")


def _get_latest_elements(elements_df: DataFrame) -> DataFrame:
    """Return the latest valid element for each key as a net change."""
    sort_key = _build_element_sort_key()
    grouped = elements_df.where(is_usable()).groupBy(KEY)
    return grouped.agg(
        F.max(sort_key).alias("last_dump"),
        F.min("landed_at").alias("created_at"),
        F.max("landed_at").alias("last_updated"),
        *(max_by(name, sort_key).alias(name) for name in ("profile", "label")),
    )
