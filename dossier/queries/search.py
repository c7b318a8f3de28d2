"""Search queries over the wide table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dossier.functions.text import lexeme_positions
from dossier.operators import search
from dossier.operators.index import summarize_lexemes
from dossier.operators.rankings import compute_facets
from dossier.operators.search import FullTextQuery
from dossier.operators.skew import rebalance_scan
from dossier.plans.fetch import fetch_rows
from dossier.plans.search import build_index, run_pattern_searches, run_text_searches
from dossier.queries.workspace import rows_of
from dossier.schema import KEY, SEARCH_VECTOR
from dossier.session import new_scratch_path
from dossier.sources.inputs import read_table, load_dataset_stop_words, table_location
from dossier.streaming.views import maintain_index

HIT_COLUMNS = (KEY, "full_name", "current_title", "current_company")


def _search_profiles(
    spark: SparkSession, data_dir: str, query: FullTextQuery
) -> DataFrame:
    return search.search_documents(
        rows_of(spark, data_dir), query, load_dataset_stop_words(spark, data_dir)
    )


def search_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each profile's English search vector: the distinct stems in its document, excluding stop words."""
    vectors_df = search.with_search_vectors(
        rebalance_scan(rows_of(spark, data_dir)),
        load_dataset_stop_words(spark, data_dir),
    )
    return vectors_df.select(KEY, col(SEARCH_VECTOR).alias("lexemes"))


def search_vectors_full_grammar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return positional search vectors that also treat email addresses, URLs, versions and compounds as tokens."""
    vector = lexeme_positions("full_json", load_dataset_stop_words(spark, data_dir))
    vectors_df = rebalance_scan(rows_of(spark, data_dir)).withColumn("vector", vector)
    return vectors_df.select(
        KEY, col("vector.lexeme").alias("lexemes"), "vector.positions"
    )


def search_fulltext(
    spark: SparkSession, data_dir: str, query: str = "software engineer postgresql"
) -> DataFrame:
    """Find profiles whose document contains all query terms after stemming, in any order."""
    return _search_profiles(spark, data_dir, FullTextQuery(query)).select(*HIT_COLUMNS)


def search_phrase(
    spark: SparkSession, data_dir: str, phrase: str = "software engineer"
) -> DataFrame:
    """Find profiles whose document contains the phrase. Unlike an AND search, this requires adjacent terms."""
    return search.search_phrase(
        rows_of(spark, data_dir), phrase, load_dataset_stop_words(spark, data_dir)
    ).select(*HIT_COLUMNS)


def search_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a boolean (AND, OR, NOT) search for Python or JavaScript engineers who aren't trainees."""
    query = FullTextQuery(
        all_of="engineer", any_of="python javascript", none_of="trainee"
    )
    return _search_profiles(spark, data_dir, query).select(*HIT_COLUMNS)


def search_facets(
    spark: SparkSession, data_dir: str, query: str = "software engineer"
) -> DataFrame:
    """Return company, location and skill facet counts for a full-text search."""
    return compute_facets(_search_profiles(spark, data_dir, FullTextQuery(query)))


def search_skills_fts(
    spark: SparkSession, data_dir: str, query: str = "JavaScript"
) -> DataFrame:
    """Find profiles whose skills contain the query terms as whole words."""
    matches_df = search.search_column(
        rows_of(spark, data_dir),
        "skills",
        FullTextQuery(query),
        load_dataset_stop_words(spark, data_dir),
    )
    return matches_df.select(KEY, "full_name", "skills")


def search_company(
    spark: SparkSession, data_dir: str, text: str = "quorvanix"
) -> DataFrame:
    """Find profiles by case-insensitive substring match on current company."""
    return search.search_substring(
        rows_of(spark, data_dir), "current_company", text
    ).select(*HIT_COLUMNS)


def search_skills_like(
    spark: SparkSession, data_dir: str, text: str = "JavaScript"
) -> DataFrame:
    """Find profiles by case-insensitive substring match on skills, including matches inside longer words."""
    matches_df = search.search_substring(rows_of(spark, data_dir), "skills", text)
    return matches_df.select(KEY, "full_name", "current_company", "skills")


def search_location(
    spark: SparkSession, data_dir: str, text: str = "New Velmarsk"
) -> DataFrame:
    """Find profiles by case-insensitive substring match on location."""
    matches_df = search.search_substring(rows_of(spark, data_dir), "location", text)
    return matches_df.select(KEY, "full_name", "current_title", "location")


def search_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the inverted index over documents and skills, and return each lexeme's profile count and key range."""
    target_path = table_location(data_dir, "profiles_flat")
    index_path = new_scratch_path(spark, "index")
    return summarize_lexemes(
        build_index(
            spark, target_path, index_path, load_dataset_stop_words(spark, data_dir)
        )
    )


def search_by_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the index and run all saved full-text searches against it in one batch."""
    stop_words = load_dataset_stop_words(spark, data_dir)
    index_path = new_scratch_path(spark, "index")
    build_index(
        spark, table_location(data_dir, "profiles_flat"), index_path, stop_words
    )
    requests_path = table_location(data_dir, "search_requests")
    return run_text_searches(
        spark, requests_path, index_path, new_scratch_path(spark, "results"), stop_words
    )


def search_pattern_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all saved wildcard searches on company, skills and location in one scan."""
    requests_path = table_location(data_dir, "search_requests")
    target_path = table_location(data_dir, "profiles_flat")
    return run_pattern_searches(
        spark, requests_path, target_path, new_scratch_path(spark, "results")
    )


def search_index_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the document index from the change feed, and return each lexeme's count and key range."""
    feed_path = table_location(data_dir, "profile_changes")
    target_path = table_location(data_dir, "profiles_flat")
    index_path = new_scratch_path(spark, "index")
    postings_df = maintain_index(
        spark,
        feed_path,
        target_path,
        index_path,
        load_dataset_stop_words(spark, data_dir),
        fields=["document"],
    )
    return summarize_lexemes(postings_df).drop("field")


def fetch_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the stored rows targeted by the manual edits, numbered in key order, to preview what will change."""
    return fetch_rows(
        spark,
        table_location(data_dir, "profiles_flat"),
        read_table(spark, data_dir, "profile_edits"),
    )
