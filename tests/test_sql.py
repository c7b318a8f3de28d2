"""Ad-hoc SQL over the views returns the same results as the DataFrame operators."""

import pytest

from dossier.operators.search import FullTextQuery, search_column, search_documents
from dossier.plans.maintenance import compact
from dossier.schema import TEXT_COLUMNS
from dossier.sources.inputs import english_stop_words, load_dataset_stop_words
from dossier.sources.wide_table import read_wide
from dossier.sql import run_statement
from tests import awkward, model
from tests.awkward import STOP_WORDS
from tests.support import assert_same_rows, collect_dicts, get_executed_plan, only

COLUMNS = ", ".join(TEXT_COLUMNS)


@pytest.mark.parametrize("stored_vectors", [False, True])
def test_full_text_search(spark, target, stored_vectors):
    if stored_vectors:
        compact(spark, target, STOP_WORDS)
    for query_text, expect_matches in (
        ("ENGINEERING of software", True),
        ("the of", False),
    ):
        statement = f"SELECT {COLUMNS} FROM profiles_flat WHERE matches(search_vector, '{query_text}')"
        actual = collect_dicts(run_statement(spark, statement, target, STOP_WORDS))
        expected_df = search_documents(
            read_wide(spark, target), FullTextQuery(query_text), STOP_WORDS
        )
        assert bool(actual) == expect_matches
        assert_same_rows(actual, collect_dicts(expected_df.select(*TEXT_COLUMNS)))


def test_single_column_search_prunes_document_column(spark, target):
    statement = (
        "SELECT skills FROM profiles_flat WHERE matches(lexemes(skills), 'JavaScript')"
    )
    actual_df = run_statement(spark, statement, target, STOP_WORDS)
    expected = collect_dicts(
        search_column(
            read_wide(spark, target), "skills", FullTextQuery("JavaScript"), STOP_WORDS
        )
    )
    assert expected and "full_json" not in get_executed_plan(actual_df)
    assert_same_rows(collect_dicts(actual_df), only(expected, "skills"))


def test_profiles_screened_view_matches_reference_model(spark, given, target):
    statement = (
        f"SELECT status, {COLUMNS} FROM profiles_screened WHERE status = 'usable'"
    )
    actual_df = run_statement(spark, statement, target, STOP_WORDS, given["profiles"])
    assert_same_rows(
        collect_dicts(actual_df),
        [
            row
            for row in map(model.flatten, awkward.PROFILES)
            if row["status"] == "usable"
        ],
    )


def test_default_stop_words_match_sample_dataset(spark, data_dirs):
    assert english_stop_words() == load_dataset_stop_words(spark, data_dirs["sample"])
