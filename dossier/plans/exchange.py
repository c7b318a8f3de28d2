"""Jobs that export profiles to files and import them from files.

Exports are published like tables: each run writes a new folder and then points the export location at it.
Imports track the names of processed files, so a rerun picks up only new files.
"""

import logging
from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, max_by, struct

from dossier.operators.merge import (
    get_distinct_keys,
    with_audit_timestamps,
    build_upsert_rows,
)
from dossier.operators.search import with_search_vectors
from dossier.operators.skew import lookup_join, measure_size
from dossier.plans.followers import publish_write
from dossier.plans.maintenance import write_layer
from dossier.schema import KEY, SEARCH_VECTOR, VALUE_COLUMNS, WIDE_SCHEMA
from dossier.session import cached, run_concurrently, utc_now
from dossier.sources.csv_files import parse_csv_files, find_rejected_files, write_csv
from dossier.sources.dumps import propagate_file_errors, is_bad_file, split_dumps
from dossier.sources.json_files import write_json
from dossier.sources.landing import LandingZone
from dossier.sources.large_files import CSV_RECORDS, JSON_ELEMENTS
from dossier.sources.profiles import PROFILES
from dossier.sources.store import VersionedStore
from dossier.sources.wide_table import WideTable, read_wide

log = logging.getLogger(__name__)

EXPORT, IMPORTED_ROWS = "export", "rows"
SEEN_FILES = "seen_files"
REFUSED_FILES = "refused_files"
REJECTED_RECORDS = "rejected_records"
IMPORTED_SCHEMA = (
    f"file_name string, position int, {WIDE_SCHEMA}, {SEARCH_VECTOR} array<string>"
)


def export_csv(spark: SparkSession, target: str, destination: str) -> str:
    """Export the wide table as CSV files with headers and return the output folder."""
    store = VersionedStore(spark, destination)
    folder = store.new_part(EXPORT)
    write_csv(read_wide(spark, target), folder)
    store.assign(EXPORT, folder)
    store.publish()
    return folder


def export_json(spark: SparkSession, target: str, destination: str) -> tuple[str, int]:
    """Export the wide table as compressed JSON Lines and return the output folder and record count."""
    store = VersionedStore(spark, destination)
    observation = Observation()
    folder = store.new_part(EXPORT)
    write_json(
        read_wide(spark, target).observe(observation, count("*").alias("records")),
        folder,
    )
    store.assign(EXPORT, folder)
    store.publish()
    log.info("Exported %d records to %s", observation.get["records"], folder)
    return folder, observation.get["records"]


def get_latest_export_path(spark: SparkSession, destination: str) -> str:
    """Return the folder of the latest completed export."""
    return VersionedStore.existing(spark, destination).locations(EXPORT)[0]


def ingest_dumps(spark: SparkSession, landing: str, destination: str) -> VersionedStore:
    """Append documents from new dump files to the ``profiles`` source table. Record bad files in ``refused_files``."""
    store = VersionedStore(spark, destination)
    files = LandingZone(spark, landing).files(JSON_ELEMENTS, seen_files(store))
    with cached(split_dumps(files)) as raw_elements:
        elements = propagate_file_errors(raw_elements)
        store.append(PROFILES, elements.where(~is_bad_file()))
        rejected_files = elements.where(is_bad_file()).select(
            "file_name", "label", lit("bad_file").alias("reason")
        )
        run_concurrently(
            spark,
            lambda: store.append(REFUSED_FILES, rejected_files),
            lambda: mark_files_processed(store, raw_elements),
        )
    store.publish()
    return store


def import_csv(
    spark: SparkSession, landing: str, destination: str, stop_words: Collection[str]
) -> VersionedStore:
    """Append records from new CSV files to the ``rows`` table.

    A file with any error is rejected entirely and recorded in ``refused_files``.
    """
    store = VersionedStore(spark, destination)
    files = LandingZone(spark, landing).files(CSV_RECORDS, seen_files(store))
    with cached(parse_csv_files(files)) as records:
        rejected_files = measure_size(
            store.append(REFUSED_FILES, find_rejected_files(records)).select(
                "file_name"
            )
        )
        data_rows = records.where(col("position") > 0).drop("problem")
        valid_rows = with_search_vectors(
            lookup_join(
                data_rows, rejected_files, ["file_name"], "left_anti", ["position"]
            ),
            stop_words,
        )
        run_concurrently(
            spark,
            lambda: store.append(IMPORTED_ROWS, valid_rows),
            lambda: mark_files_processed(store, records),
        )
    store.publish()
    return store


def merge_imported(
    spark: SparkSession,
    imported: str,
    target: str,
    stop_words: Collection[str],
    now: datetime | None = None,
    add_keyless: bool = False,
) -> DataFrame:
    """Upsert the records accepted by CSV imports into the wide table and return the table.

    Records are deduplicated by key, keeping the one whose file name sorts last. Records with a null key are
    quarantined, since a rerun would insert them twice. Set ``add_keyless`` to insert them, but only if the job is
    guaranteed to run once.
    """
    table = WideTable(spark, target)
    records = VersionedStore.existing(spark, imported).read(
        IMPORTED_ROWS, IMPORTED_SCHEMA
    )
    latest_record = max_by(struct(*VALUE_COLUMNS, SEARCH_VECTOR), "file_name")
    null_key_rows = records.where(isnull(KEY))
    deduplicated = (
        records.where(isnotnull(KEY))
        .groupBy(KEY)
        .agg(latest_record.alias("winner"))
        .select(KEY, "winner.*")
    )
    now = now or utc_now()
    null_key_inserts = with_audit_timestamps(
        null_key_rows.where(lit(add_keyless)).select(*deduplicated.columns), now
    )
    upserts = build_upsert_rows(
        with_audit_timestamps(deduplicated, now),
        table.rows(having=get_distinct_keys(records)),
    ).drop("action")
    run_concurrently(
        spark,
        lambda: write_layer(table, upserts.unionByName(null_key_inserts), stop_words),
        lambda: table.replace(
            REJECTED_RECORDS, null_key_rows.where(lit(not add_keyless))
        ),
    )
    publish_write(table, "import", now)
    return table.rows()


def seen_files(store: VersionedStore) -> DataFrame | None:
    """Return the names of the files already processed into this store, or None on the first run."""
    return store.read(SEEN_FILES, "file_name string") if store.has(SEEN_FILES) else None


def mark_files_processed(store: VersionedStore, records: DataFrame) -> None:
    """Mark the source files of these records as processed."""
    store.append(SEEN_FILES, records.select("file_name").distinct())
