"""Queries that export the wide table to files or ingest files from a landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, when

from dossier.operators.flatten import scalar
from dossier.operators.screening import is_usable, screen
from dossier.plans import exchange
from dossier.queries.workspace import (
    EXPORTED_AT,
    create_landing_folder,
    create_working_table,
)
from dossier.schema import KEY, SOURCE_SCHEMA, TEXT_COLUMNS
from dossier.session import new_scratch_path
from dossier.sources.csv_files import read_csv
from dossier.sources.inputs import load_dataset_stop_words, table_location
from dossier.sources.json_files import read_json
from dossier.streaming.sync import watch_dumps


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the wide table as CSV and return the rows read back. The round trip is lossless."""
    export_dir = exchange.export_csv(
        spark, table_location(data_dir, "profiles_flat"), new_scratch_path(spark, "csv")
    )
    return read_csv(spark, export_dir)


def export_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the wide table as compressed JSON and return the rows read back, with the exported record count."""
    target = table_location(data_dir, "profiles_flat")
    export_dir, record_count = exchange.export_json(
        spark, target, new_scratch_path(spark, "json")
    )
    return read_json(spark, export_dir).withColumn(
        "record_count", lit(record_count).cast("bigint")
    )


def import_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import each pending CSV file atomically. A rejected file is reported as a single row at position 0."""
    landing_dir = create_landing_folder(spark, data_dir, "csv_files")
    destination = new_scratch_path(spark, "imported")
    store = exchange.import_csv(
        spark, landing_dir, destination, load_dataset_stop_words(spark, data_dir)
    )
    imported_df = store.read(exchange.IMPORTED_ROWS, exchange.IMPORTED_SCHEMA)
    rejected_files_df = store.read(exchange.REFUSED_FILES, "file_name string")
    records_df = imported_df.select(
        "file_name", "position", lit("imported").alias("status"), *TEXT_COLUMNS
    )
    rejections_df = rejected_files_df.withColumns(
        {"position": lit(0), "status": lit("refused")}
    )
    return records_df.unionByName(rejections_df, allowMissingColumns=True)


def import_csv_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the accepted records from the pending CSV files and return the resulting wide table."""
    stop_words = load_dataset_stop_words(spark, data_dir)
    staging_dir = new_scratch_path(spark, "imported")
    exchange.import_csv(
        spark,
        create_landing_folder(spark, data_dir, "csv_files"),
        staging_dir,
        stop_words,
    )
    merged_df = exchange.merge_imported(
        spark,
        staging_dir,
        create_working_table(spark, data_dir),
        stop_words,
        EXPORTED_AT,
    )
    return merged_df.select(*TEXT_COLUMNS)


def ingest_dump_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the dump files as source rows and return each row with its validation status.

    A rejected file is reported as a single row at position 0.
    """
    landing_dir = create_landing_folder(spark, data_dir, "profile_dumps")
    store = exchange.ingest_dumps(spark, landing_dir, new_scratch_path(spark, "source"))
    source_df = store.read(
        exchange.PROFILES, f"file_name string, position int, {SOURCE_SCHEMA}"
    )
    rejected_files_df = store.read(
        exchange.REFUSED_FILES, "file_name string, label string, reason string"
    )
    full_name = when(is_usable(), scalar("full_name")).alias("full_name")
    records_df = screen(source_df).select(
        "file_name", "position", KEY, "status", full_name, "label", "profile"
    )
    rejections_df = rejected_files_df.withColumn("position", lit(0)).withColumnRenamed(
        "reason", "status"
    )
    return records_df.unionByName(rejections_df, allowMissingColumns=True)


def dump_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream dump files into the wide table and return each key's latest document with its source file and position."""
    landing_dir = create_landing_folder(spark, data_dir, "profile_dumps")
    target = new_scratch_path(spark, "wide")
    wide_df = watch_dumps(
        spark, landing_dir, target, load_dataset_stop_words(spark, data_dir)
    )
    return wide_df.select(*TEXT_COLUMNS, "last_dump.file_name", "last_dump.position")
