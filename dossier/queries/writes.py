"""Queries that run load, edit, CSV import and restore stages on the wide table, with a downstream consumer attached.

Pass the ``workspace`` of an interrupted run to resume it after the last published stage.
"""

import logging
from collections.abc import Iterator
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from dossier.operators.catalog import BackupTables
from dossier.plans import backups, exchange, followers, load
from dossier.plans.maintenance import adopt
from dossier.plans.search import build_index, run_text_searches
from dossier.queries.workspace import create_landing_folder
from dossier.session import new_scratch_path
from dossier.sources.inputs import read_table, load_dataset_stop_words, table_location
from dossier.sources.job_queue import JobQueue
from dossier.sources.store import VersionedStore
from dossier.sources.wide_table import WideTable

log = logging.getLogger(__name__)

WRITTEN_AT = datetime(2025, 3, 15)
RESTORED_BACKUP = "profiles_flat_backup_2025_02_14_02_00_00"


def search_after_writes(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Return the results of the saved full-text searches after each stage, using an index updated on every write."""
    workspace = workspace or new_scratch_path(spark, "writes")
    stop_words = load_dataset_stop_words(spark, data_dir)
    target = _prepare_initial_table(spark, data_dir, workspace)
    index_path = f"{workspace}/index"
    if not WideTable(spark, target).last_write():
        build_index(spark, target, index_path, stop_words)
    result_store = VersionedStore(spark, f"{workspace}/answers")
    requests_path = table_location(data_dir, "search_requests")
    for stage in _run_stages(spark, data_dir, target):
        results_df = run_text_searches(
            spark, requests_path, index_path, f"{workspace}/matches", stop_words
        )
        result_store.replace(stage, results_df.select(lit(stage).alias("stage"), "*"))
        result_store.publish()
    return reduce(DataFrame.union, map(result_store.read, result_store.names()))


def vector_queue_writes(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Return the job, log message and notification for every row that each stage writes."""
    workspace = workspace or new_scratch_path(spark, "writes")
    target = _prepare_initial_table(spark, data_dir, workspace)
    queue_path = f"{workspace}/queue"
    followers.attach_queue(spark, target, queue_path)
    for stage in _run_stages(spark, data_dir, target):
        log.info("The rows of the %s are queued", stage)
    return JobQueue(spark, queue_path).announced().drop("seq")


def _prepare_initial_table(spark: SparkSession, data_dir: str, workspace: str) -> str:
    target = f"{workspace}/wide"
    if not WideTable(spark, target).version:
        adopt(spark, table_location(data_dir, "profiles_flat"), target)
    return target


def _run_stages(spark: SparkSession, data_dir: str, target: str) -> Iterator[str]:
    """Yield the name of the last completed stage, if any, then run each remaining stage and yield its name."""
    stop_words = load_dataset_stop_words(spark, data_dir)

    def import_files() -> None:
        staging_path = new_scratch_path(spark, "imported")
        exchange.import_csv(
            spark,
            create_landing_folder(spark, data_dir, "csv_files"),
            staging_path,
            stop_words,
        )
        exchange.merge_imported(
            spark, staging_path, target, stop_words, WRITTEN_AT, add_keyless=True
        )

    def restore() -> None:
        backup_tables = BackupTables(
            *(
                read_table(spark, data_dir, name)
                for name in ("backup_catalog", "profile_backups")
            )
        )
        try:
            backups.restore(
                spark, backup_tables, RESTORED_BACKUP, target, stop_words, WRITTEN_AT
            )
        except backups.BackupNotFoundError as exc:
            log.warning("%s", exc)

    source_path = table_location(data_dir, "profiles")
    edits_path = table_location(data_dir, "profile_edits")
    stages = {
        "load": lambda: load.bulk_load(
            spark, source_path, target, stop_words, WRITTEN_AT
        ),
        "edit": lambda: load.apply_edits(
            spark, edits_path, target, stop_words, WRITTEN_AT
        ),
        "import": import_files,
        "restore": restore,
    }
    remaining = list(stages)
    if last_write := WideTable(spark, target).last_write():
        followers.update_followers(spark, target)
        remaining = remaining[remaining.index(last_write.name) + 1 :]
        yield last_write.name
    for stage in remaining:
        stages[stage]()
        yield stage
