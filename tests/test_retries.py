"""Jobs produce the same result when every task that reads their input fails midway and is retried."""

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit

from dossier.operators import history, identity, skew
from dossier.operators.changes import MIN_SEQ
from dossier.plans.catch_up import merge_changes
from dossier.schema import TEXT_COLUMNS
from dossier.session import overridden
from dossier.sources.landing import LandingZone
from dossier.sources.large_files import CSV_RECORDS
from dossier.sources.wide_table import WideTable
from tests import awkward, model
from tests.support import assert_same_rows, collect_dicts, make_input_df, only


@pytest.fixture
def flaky(spark):
    """Yield a factory for edge-case DataFrames whose tasks emit their rows and then fail on the first attempt."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    def make_flaky_df(table_name):
        df = make_input_df(spark, table_name, awkward.TABLES[table_name])
        return df.mapInArrow(fail_first_attempt, df.schema)

    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 5}):
        yield make_flaky_df


def test_merge_tolerates_task_retries(spark, flaky, target):
    table = WideTable(spark, target)
    merge_changes(table, flaky("profile_changes"), lit(MIN_SEQ), awkward.STOP_WORDS)
    merged = collect_dicts(table.rows().select(*TEXT_COLUMNS, "last_seq"))
    assert_same_rows(merged, model.replay_changes(awkward.WIDE_ROWS, awkward.CHANGES))


@pytest.mark.parametrize(
    ("operator", "table"),
    [(identity.identity_clusters, "profiles"), (history.versions, "profile_changes")],
)
def test_materializing_operators_tolerate_task_retries(spark, flaky, operator, table):
    assert_same_rows(
        collect_dicts(operator(flaky(table))),
        collect_dicts(operator(make_input_df(spark, table, awkward.TABLES[table]))),
    )


def test_salted_join_tolerates_task_retries(spark, flaky, nothing_is_small):
    changes_df, profiles_df = (
        make_input_df(spark, name, awkward.TABLES[name])
        for name in ("profile_changes", "profiles")
    )
    lookup = skew.measure_size(profiles_df.groupBy("id").count())
    joined_df = skew.lookup_join(
        flaky("profile_changes"),
        lookup,
        ["id"],
        "left",
        spread_by=[skew.input_split_id()],
    )
    assert_same_rows(
        collect_dicts(joined_df),
        collect_dicts(changes_df.join(lookup.frame, "id", "left")),
    )


def test_file_delivery_tolerates_task_retries(spark, flaky, tmp_path):
    landing = LandingZone(spark, tmp_path)
    landing.deliver(flaky("csv_files"))
    expected = [
        file | {"content": file["content"] or ""}
        for file in awkward.TABLES["csv_files"]
    ]
    assert_same_rows(
        only(collect_dicts(landing.files(CSV_RECORDS)), "file_name", "content"),
        expected,
    )
