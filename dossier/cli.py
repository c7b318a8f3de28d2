"""Command-line interface: one subcommand per job, with options derived from the job's parameters."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Collection, Sequence
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from dossier.operators.catalog import Backups
from dossier.operators.search import FullTextQuery, search_substring
from dossier.plans import (
    catch_up,
    exchange,
    followers,
    load,
    maintenance,
    search,
    validation,
    vectorize,
)
from dossier.plans.backups import (
    changes_since,
    create_backup,
    emergency_restore,
    expire_backups,
    recover_to_time,
    restore,
)
from dossier.plans.fetch import fetch_rows
from dossier.queries import get_query
from dossier.schema import DERIVED_COLUMNS, KEY
from dossier.session import build_session, utc_now
from dossier.sources.backup_store import BackupStore
from dossier.sources.inputs import english_stop_words, read_input, read_stop_words
from dossier.sources.job_queue import JobQueue
from dossier.sources.store import VersionedStore
from dossier.sources.wide_table import read_wide
from dossier.sql import run_statement
from dossier.streaming import logs, sync, vectors, views
from dossier.streaming.feed import TriggerConfig


def _search(
    spark: SparkSession,
    target: str,
    stop_words: Collection[str],
    all_of: str | None = None,
    any_of: str | None = None,
    none_of: str = "",
    index: str | None = None,
) -> DataFrame:
    """Find profiles whose document matches the given all-of, any-of and none-of search terms."""
    matches_df = search.find_profiles(
        spark, target, FullTextQuery(all_of, any_of, none_of), stop_words, index
    )
    return matches_df.select(KEY, *DERIVED_COLUMNS, "label")


def _find(spark: SparkSession, target: str, column: str, text: str) -> DataFrame:
    """Find profiles by case-insensitive substring match on a column, such as the company."""
    return search_substring(read_wide(spark, target), column, text).select(
        KEY, *DERIVED_COLUMNS, "label"
    )


def _list_backups(spark: SparkSession, backups: str) -> DataFrame:
    """List the backups, newest first."""
    return BackupStore.existing(spark, backups).listing().orderBy("position")


def _expire_backups(
    spark: SparkSession, backups: str, today: date | None = None, days_to_keep: int = 30
) -> DataFrame:
    """Expire backups that are older than the retention period."""
    return expire_backups(
        BackupStore.existing(spark, backups), today or utc_now().date(), days_to_keep
    )


def _expired_folders(spark: SparkSession, backups: str) -> str:
    """List the folders of expired backups that are pending deletion."""
    return "\n".join(BackupStore.existing(spark, backups).expired_folders())


def _vectorize(
    spark: SparkSession, queue: str, target: str, destination: str
) -> DataFrame:
    """Embed the profiles with pending jobs in the queue, and close those jobs."""
    return vectorize.process_queue(
        spark, JobQueue.existing(spark, queue).jobs(), target, destination
    )


def _fetch(
    spark: SparkSession, target: str, key: Sequence[str] = (), keys: str | None = None
) -> DataFrame:
    """Show the stored rows for the given keys, or for all keys in a table, in key order."""
    if bool(key) == bool(keys):
        raise ValueError("Give either --key or --keys.")
    return fetch_rows(
        spark, target, key or read_input(spark, keys, f"{KEY} string")
    ).orderBy("position")


def _tables(spark: SparkSession, store: str) -> VersionedStore:
    """List the tables in a store with their sizes."""
    return VersionedStore.existing(spark, store)


def _show(spark: SparkSession, store: str, table: str) -> DataFrame:
    """Show a side output published by a job, such as a quarantine table or a report."""
    return VersionedStore.existing(spark, store).read(table)


def _list_obsolete_folders(spark: SparkSession, store: str) -> str:
    """List the folders that the latest version of a store no longer references."""
    return "\n".join(VersionedStore.existing(spark, store).retired_parts())


def _query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a predefined query over a folder of input tables."""
    return get_query(name)(spark, data_dir)


COMMANDS: dict[str, Callable] = {
    "adopt": maintenance.adopt,
    "rebuild": load.rebuild,
    "load": load.bulk_load,
    "load-report": load.load_report,
    "repair": load.repair,
    "screen": load.screen_source,
    "flatten-one": load.flatten_profile,
    "backfill-labels": load.backfill_labels,
    "apply-edits": load.apply_edits,
    "catch-up": catch_up.apply_backlog,
    "sync": sync.sync,
    "go-live": sync.load_then_sync,
    "watch-dumps": sync.watch_dumps,
    "log-outcomes": logs.log_outcomes,
    "count-activity": logs.count_activity,
    "rank-companies": views.rank_companies,
    "queue-jobs": logs.queue_vector_jobs,
    "queue-writes": followers.attach_queue,
    "vectorize": _vectorize,
    "sync-vectors": vectors.sync_and_vectorize,
    "fetch": _fetch,
    "search": _search,
    "find": _find,
    "sql": run_statement,
    "build-index": search.build_index,
    "maintain-index": views.maintain_index,
    "update-followers": followers.update_followers,
    "text-searches": search.run_text_searches,
    "pattern-searches": search.run_pattern_searches,
    "validate": validation.validate,
    "report": validation.report,
    "reconcile": validation.reconcile,
    "verify": validation.verify_integrity,
    "backup": create_backup,
    "list-backups": _list_backups,
    "expire-backups": _expire_backups,
    "expired-folders": _expired_folders,
    "diff-backup": changes_since,
    "restore": restore,
    "emergency-restore": emergency_restore,
    "recover": recover_to_time,
    "export-csv": exchange.export_csv,
    "export-json": exchange.export_json,
    "import-csv": exchange.import_csv,
    "merge-imported": exchange.merge_imported,
    "ingest-dumps": exchange.ingest_dumps,
    "compact": maintenance.compact,
    "refresh-vectors": maintenance.refresh_vectors,
    "tables": _tables,
    "show": _show,
    "retired": _list_obsolete_folders,
    "query": _query,
}

# Job parameters exposed as CLI options, with their type and help text. Other parameters keep their defaults.
OPTIONS: dict[str, tuple[Callable[[str], object], str]] = {
    "source": (str, "rows of id, profile and label, as Parquet or table:NAME"),
    "feed": (str, "changes to the source, as Parquet or table:NAME"),
    "edits": (str, "hand edits, as Parquet or table:NAME"),
    "requests": (str, "saved searches, as Parquet or table:NAME"),
    "parquet": (str, "existing Parquet rows of a wide table"),
    "landing": (str, "landing folder, with the delivered files under files/"),
    "data_dir": (str, "folder with one NAME.parquet per input table"),
    "target": (str, "location of the wide table"),
    "index": (str, "location of the search index"),
    "backups": (str, "location of the backups"),
    "queue": (str, "location of the vectorization queue"),
    "imported": (str, "location that import-csv writes to"),
    "store": (str, "location that a job has published to"),
    "destination": (str, "where to publish the output"),
    "quarantine": (str, "where to publish the unusable rows"),
    "reports": (str, "where to publish the reports"),
    "results": (str, "where to publish the matching keys"),
    "stop_words": (
        str,
        "stop list with the column word, as Parquet or table:NAME; English if left out",
    ),
    "name": (str, "name of the backup, report or query"),
    "statement": (str, "a Spark SQL query"),
    "table": (str, "name of the table"),
    "key": (str, "one or more keys"),
    "keys": (str, "keys in the column original_id, as Parquet or table:NAME"),
    "profile_id": (str, "id of the source row"),
    "column": (str, "name of a text column"),
    "text": (str, "what the column must contain"),
    "all_of": (str, "words that must all occur"),
    "any_of": (str, "words of which one must occur"),
    "none_of": (str, "words that must not occur"),
    "limit": (int, "length of the ranking"),
    "days_to_keep": (int, "retention period in days"),
    "today": (date.fromisoformat, "the date to count from; today if left out"),
    "now": (
        datetime.fromisoformat,
        "the time to record, in UTC; the present if left out",
    ),
    "moment": (datetime.fromisoformat, "the commit time to recover to, in UTC"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, deriving subcommands and help text from the jobs' signatures and docstrings."""
    parser = argparse.ArgumentParser(
        prog="dossier", description="Keep a wide table of JSON profiles, on Spark."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.split(".")[0], description=description
        )
        parameters = inspect.signature(job).parameters
        for parameter in (
            parameters[option] for option in parameters if option in OPTIONS
        ):
            arg_type, help_text = OPTIONS[parameter.name]
            required = (
                parameter.default is parameter.empty and parameter.name != "stop_words"
            )
            flag = f"--{parameter.name.replace('_', '-')}"
            nargs = "+" if parameter.default == () else None
            subparser.add_argument(
                flag, type=arg_type, nargs=nargs, required=required, help=help_text
            )
        if "pace" in parameters:
            subparser.add_argument(
                "--interval",
                help='keep running and look for input this often, e.g. "1 minute"',
            )
            subparser.add_argument(
                "--max-files", type=int, help="files per micro-batch"
            )
        subparser.add_argument(
            "--preview", type=int, default=20, help="how many rows of a result to print"
        )
        subparser.add_argument(
            "--output", help="write the whole result to this new Parquet folder instead"
        )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the selected job, print or write its result, and return the exit code."""
    job = COMMANDS[args.command]
    try:
        result = job(spark, **_job_arguments(spark, job, args))
    except (LookupError, ValueError, OSError, AnalysisException) as error:
        print(f"dossier {args.command}: {error}", file=sys.stderr)
        return 1
    if isinstance(result, DataFrame) and args.output:
        result.write.parquet(args.output)
    elif isinstance(result, DataFrame):
        result.show(args.preview, truncate=60)
    elif result is not None:
        print(*(result if isinstance(result, tuple) else [result]))
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    """Entry point of the ``dossier`` command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("dossier").setLevel(logging.INFO)
    with build_session(dict(setting.split("=", 1) for setting in args.conf)) as spark:
        return run(spark, args)


def _job_arguments(
    spark: SparkSession, job: Callable, args: argparse.Namespace
) -> dict[str, object]:
    parameters = inspect.signature(job).parameters
    kwargs = {
        name: value
        for name, value in vars(args).items()
        if name in parameters and value is not None
    }
    if "stop_words" in parameters:
        stop_words_source = kwargs.get("stop_words")
        kwargs["stop_words"] = (
            read_stop_words(spark, stop_words_source)
            if stop_words_source
            else english_stop_words()
        )
    if "backups" in parameters and parameters["backups"].annotation is Backups:
        kwargs["backups"] = BackupStore.existing(spark, kwargs["backups"])
    if "pace" in parameters:
        kwargs["pace"] = TriggerConfig(max_files=args.max_files, interval=args.interval)
    return kwargs
