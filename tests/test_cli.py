"""End-to-end tests for the command-line interface."""

import inspect

import pytest

from dossier import cli
from dossier.queries import changes_sql
from dossier.schema import TEXT_COLUMNS
from dossier.sources.wide_table import read_wide
from tests.support import assert_same_rows, collect_dicts, only, run_duckdb_query


@pytest.fixture
def dossier(spark, capsys):
    """Return a function that runs a command with keyword options, checks its exit status and returns its output."""

    def run(command, status=0, **options):
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        assert (
            cli.run(spark, cli.build_parser().parse_args([command, *flags])) == status
        )
        return "".join(capsys.readouterr())

    return run


@pytest.mark.parametrize("job", cli.COMMANDS.values(), ids=cli.COMMANDS)
def test_every_required_parameter_has_cli_option(job):
    required = [
        name
        for name, param in inspect.signature(job).parameters.items()
        if param.default is param.empty
    ]
    assert required[0] == "spark" and set(required[1:]) <= set(cli.OPTIONS)


def test_table_lifecycle(spark, dossier, given, data_dirs, tmp_path):
    table_opts = {"target": tmp_path / "wide"}
    backup_opts = {"backups": tmp_path / "backups"}
    dossier(
        "go-live",
        **table_opts,
        source=given["profiles"],
        feed=given["profile_changes"],
        max_files=1,
    )
    assert "Software ENGINEERS" in dossier(
        "search", **table_opts, all_of="engineering", none_of="trainee"
    )
    assert "Software ENGINEERS" in dossier(
        "find", **table_opts, column="current_title", text="WARE engineers"
    )
    assert "profiles_flat_backup_2025_03_15_00_00_00" in dossier(
        "backup", **table_opts, **backup_opts, now="2025-03-15"
    )
    dossier(
        "apply-edits",
        **table_opts,
        edits=given["profile_edits"],
        stop_words=given["stop_words"],
    )
    assert "full_json" in dossier(
        "diff-backup",
        **table_opts,
        **backup_opts,
        name="profiles_flat_backup_2025_03_15_00_00_00",
    )

    assert "Restore refused" in dossier(
        "restore", status=1, **table_opts, **backup_opts, name="nothing"
    )
    assert "Emergency restore completed" in dossier(
        "emergency-restore", **table_opts, **backup_opts
    )
    assert "Record Count" in dossier("verify", **table_opts)
    assert "kept" in dossier("expire-backups", **backup_opts, today="2025-03-16")
    expected = only(
        run_duckdb_query(changes_sql.LOAD_THEN_SYNC, data_dirs["awkward"])[-1],
        *TEXT_COLUMNS,
    )
    assert_same_rows(
        collect_dicts(
            read_wide(spark, str(table_opts["target"])).select(*TEXT_COLUMNS)
        ),
        expected,
    )

    dossier(
        "validate", **table_opts, source=given["profiles"], reports=tmp_path / "reports"
    )
    assert "top_companies: " in dossier("tables", store=tmp_path / "reports")
    assert "employee_count" in dossier(
        "show", store=tmp_path / "reports", table="top_companies"
    )


def test_nonexistent_paths_are_rejected(dossier, given, target, tmp_path):
    missing_path = tmp_path / "typo"
    assert "Nothing is published" in dossier("compact", status=1, target=missing_path)
    assert "does not exist" in dossier(
        "backup", status=1, target=missing_path, backups=tmp_path / "backups"
    )
    recovery_opts = {
        "feed": given["profile_changes"],
        "moment": "2025-03-08",
        "target": target,
    }
    assert "Nothing is published" in dossier(
        "recover", status=1, backups=missing_path, **recovery_opts
    )
    assert not missing_path.exists()


def test_search_with_index(dossier, target, tmp_path):
    index_opts = {"target": target, "index": tmp_path / "index"}
    dossier("build-index", **index_opts)
    assert "Software ENGINEERS" in dossier("search", **index_opts, all_of="engineering")
    assert "requires some word" in dossier(
        "search", status=1, **index_opts, none_of="trainee"
    )


def test_worker_processes_queued_jobs(dossier, given, target, tmp_path):
    dossier("queue-jobs", feed=given["profile_changes"], destination=tmp_path / "queue")
    worker_opts = {
        "queue": tmp_path / "queue",
        "target": target,
        "destination": tmp_path / "out",
    }
    assert "completed" not in dossier("vectorize", **worker_opts)
    dossier("sync", feed=given["profile_changes"], target=target)
    assert "completed" in dossier("vectorize", **worker_opts)
    dossier("queue-writes", target=target, queue=tmp_path / "queue")
    dossier("apply-edits", edits=given["profile_edits"], target=target)
    assert "completed" in dossier("vectorize", **worker_opts)


def test_fetch_by_single_key_or_key_table(dossier, given, target):
    assert "Software ENGINEERS" in dossier(
        "fetch", target=target, keys=given["profiles_flat"], preview=1000
    )
    dossier("load", source=given["profiles"], target=target)
    assert "tie" in dossier("fetch", target=target, key="tie")
    assert "either" in dossier("fetch", status=1, target=target)


def test_reports_and_sql_run_on_published_table(dossier, given, target):
    assert "distinct_count" in dossier("report", name="column_profile", target=target)
    assert "top_skills" in dossier(
        "report", status=1, name="best_skills", target=target
    )
    mismatches = dossier(
        "reconcile", source=given["profiles"], target=target, preview=1000
    )
    assert "orphan" in mismatches and "in_sync" not in mismatches
    statement = "SELECT current_title FROM profiles_flat WHERE matches(search_vector, 'engineer')"
    assert "Software ENGINEERS" in dossier("sql", statement=statement, target=target)


def test_accepts_catalog_tables_as_inputs(spark, dossier, given, data_dirs, tmp_path):
    source_df = spark.read.parquet(given["profiles"])
    source_df.selectExpr("label", "1 AS unknown", "profile", "id").write.saveAsTable(
        "crawled"
    )
    spark.read.parquet(given["profile_changes"]).drop("logged_at").write.saveAsTable(
        "crawled_changes"
    )
    dossier(
        "go-live",
        source="table:crawled",
        feed="table:crawled_changes",
        target=tmp_path / "wide",
    )

    expected = only(
        run_duckdb_query(changes_sql.LOAD_THEN_SYNC, data_dirs["awkward"])[-1],
        *TEXT_COLUMNS,
    )
    assert_same_rows(
        collect_dicts(read_wide(spark, str(tmp_path / "wide")).select(*TEXT_COLUMNS)),
        expected,
    )
    assert "can only be read" in dossier(
        "rebuild", status=1, source="table:crawled", target="table:wide"
    )
