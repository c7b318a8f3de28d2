"""Queries that run batch jobs on the wide table or reconcile it with its source."""

from pyspark.sql import DataFrame, SparkSession

from dossier.operators.reconcile import compare_with_source
from dossier.plans import load
from dossier.queries.workspace import (
    EXPORTED_AT,
    rows_of,
    source_of,
    create_working_table,
)
from dossier.schema import TEXT_COLUMNS
from dossier.session import new_scratch_path
from dossier.sources.inputs import load_dataset_stop_words, table_location


def bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the entire source and return the wide table with the action applied to each row."""
    source = table_location(data_dir, "profiles")
    target = create_working_table(spark, data_dir)
    loaded_df = load.bulk_load(
        spark, source, target, load_dataset_stop_words(spark, data_dir), EXPORTED_AT
    )
    return loaded_df.select(*TEXT_COLUMNS, "action")


def bulk_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a wide table from the source alone, as an initial load or a full refresh."""
    source = table_location(data_dir, "profiles")
    target = new_scratch_path(spark, "wide")
    return load.rebuild(
        spark, source, target, load_dataset_stop_words(spark, data_dir), EXPORTED_AT
    ).select(*TEXT_COLUMNS)


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bulk load and return its row counts and overall status."""
    source = table_location(data_dir, "profiles")
    target = create_working_table(spark, data_dir)
    load.bulk_load(
        spark, source, target, load_dataset_stop_words(spark, data_dir), EXPORTED_AT
    )
    return load.load_report(spark, source, target)


def label_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing labels from the source and return the wide table."""
    source = table_location(data_dir, "profiles")
    target = create_working_table(spark, data_dir)
    return load.backfill_labels(spark, source, target, EXPORTED_AT).select(
        *TEXT_COLUMNS, "backfilled"
    )


def upsert_partial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert manual edits to names and documents, leaving other columns unchanged, and return the wide table."""
    edits_path = table_location(data_dir, "profile_edits")
    target = create_working_table(spark, data_dir)
    edited_df = load.apply_edits(
        spark, edits_path, target, load_dataset_stop_words(spark, data_dir), EXPORTED_AT
    )
    return edited_df.select(*TEXT_COLUMNS, "action")


def reconcile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the source and wide table by key, reporting which rows are missing, orphaned, drifted or in sync."""
    return compare_with_source(source_of(spark, data_dir), rows_of(spark, data_dir))


def reconcile_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a sync gap by upserting the source and deleting rows absent from it, and return the wide table."""
    source = table_location(data_dir, "profiles")
    target = create_working_table(spark, data_dir)
    repaired_df = load.repair(
        spark, source, target, load_dataset_stop_words(spark, data_dir), EXPORTED_AT
    )
    return repaired_df.select(*TEXT_COLUMNS, "action")
