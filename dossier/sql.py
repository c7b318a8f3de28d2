"""Views and functions for ad-hoc Spark SQL over the wide table and its source.

    SELECT full_name FROM profiles_flat WHERE matches(search_vector, 'software engineer')
    SELECT full_name FROM profiles_flat WHERE matches(lexemes(skills), 'JavaScript') AND location ILIKE '%vale%'
    SELECT status, current_company FROM profiles_screened WHERE id = '17'

A view of a published table is pinned to the latest version at the time it was registered.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from dossier.functions.text import make_lexeme_udf
from dossier.operators.flatten import flatten
from dossier.operators.screening import screen
from dossier.operators.search import with_search_vectors
from dossier.sources.profiles import read_source
from dossier.sources.wide_table import read_wide

_MATCHES_FUNCTION_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION matches(vector ARRAY<STRING>, words STRING) RETURNS BOOLEAN
RETURN size(lexemes(words)) > 0 AND size(array_except(lexemes(words), vector)) = 0"""


def register_functions(spark: SparkSession, stop_words: Collection[str]) -> None:
    """Register ``lexemes(text)`` to build a search vector and ``matches(vector, words)`` to match all query terms."""
    spark.udf.register("lexemes", make_lexeme_udf(stop_words))
    spark.sql(_MATCHES_FUNCTION_SQL)


def register_wide_table(
    spark: SparkSession, target: str, stop_words: Collection[str]
) -> None:
    """Register the ``profiles_flat`` view. Missing search vectors are computed only if a query references them."""
    with_search_vectors(read_wide(spark, target), stop_words).createOrReplaceTempView(
        "profiles_flat"
    )


def register_source(spark: SparkSession, source: str) -> None:
    """Register the ``profiles`` view, and ``profiles_screened`` with each row's key, status and wide columns."""
    profiles_df = read_source(spark, source)
    profiles_df.createOrReplaceTempView("profiles")
    flatten(screen(profiles_df)).createOrReplaceTempView("profiles_screened")


def run_statement(
    spark: SparkSession,
    statement: str,
    target: str,
    stop_words: Collection[str],
    source: str | None = None,
) -> DataFrame:
    """Run Spark SQL over the view profiles_flat and, given a source, over profiles and profiles_screened.

    The functions lexemes(text) and matches(vector, words) are available for full-text search.
    """
    register_functions(spark, stop_words)
    register_wide_table(spark, target, stop_words)
    if source:
        register_source(spark, source)
    return spark.sql(statement)
