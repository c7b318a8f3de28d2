"""Build the search index and run ad hoc searches or batches of saved searches."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from dossier import schema
from dossier.operators.index import (
    summarize_matches,
    filter_full_text_requests,
    find_index_matches,
)
from dossier.operators.patterns import match_patterns, filter_pattern_requests
from dossier.operators.search import FullTextQuery, search_documents, search_index
from dossier.operators.skew import measure_size, removing_steps
from dossier.plans.followers import INDEXES, register_follower
from dossier.sources.inputs import read_input
from dossier.sources.search_index import SearchIndex
from dossier.sources.store import VersionedStore, is_published
from dossier.sources.wide_table import WideTable, read_wide

MATCHES = "matches"


def build_index(
    spark: SparkSession, target: str, index: str, stop_words: Collection[str]
) -> DataFrame:
    """Index the wide table's documents and skills, replacing any existing index, and return the posting lists.

    If the table is published, every subsequent job that writes to it also updates the index.
    """
    store = SearchIndex(spark, index)
    store.build(target, stop_words)
    if is_published(spark, target):
        register_follower(WideTable(spark, target), INDEXES, store)
    return store.lists()


def find_profiles(
    spark: SparkSession,
    target: str,
    query: FullTextQuery,
    stop_words: Collection[str],
    index: str | None = None,
) -> DataFrame:
    """Return the wide table rows whose document matches the query.

    With an ``index``, search vectors are not read and rows with a null key are excluded.
    """
    if index is None:
        return search_documents(read_wide(spark, target), query, stop_words)
    matched_keys_df = search_index(
        SearchIndex.existing(spark, index).lists(), query, stop_words
    )
    return read_wide(spark, target, having=measure_size(matched_keys_df))


def run_text_searches(
    spark: SparkSession,
    requests: str,
    index: str,
    results: str,
    stop_words: Collection[str],
) -> DataFrame:
    """Run full-text requests against the index, publish all matching keys, and return one row per request."""
    requests_df = filter_full_text_requests(
        read_input(spark, requests, schema.SEARCH_REQUESTS_SCHEMA)
    )
    with removing_steps():
        matches_df = find_index_matches(
            SearchIndex.existing(spark, index).lists(), requests_df, stop_words
        )
        return summarize_matches(
            requests_df, _publish_matches(spark, results, matches_df)
        )


def run_pattern_searches(
    spark: SparkSession, requests: str, target: str, results: str
) -> DataFrame:
    """Run wildcard requests against the wide table, publish all matching keys, and return one row per request."""
    requests_df = filter_pattern_requests(
        read_input(spark, requests, schema.SEARCH_REQUESTS_SCHEMA)
    )
    with removing_steps():
        return summarize_matches(
            requests_df,
            _publish_matches(
                spark, results, match_patterns(read_wide(spark, target), requests_df)
            ),
        )


def _publish_matches(
    spark: SparkSession, results: str, matches_df: DataFrame
) -> DataFrame:
    store = VersionedStore(spark, results)
    written_df = store.replace(MATCHES, matches_df)
    store.publish()
    return written_df
