"""Build an inverted index over documents and skills, and run batches of saved searches against it.

An index is a DataFrame of ``field``, ``lexeme`` and ``original_ids``, a posting list of the keys whose field contains
the lexeme. Posting lists have a maximum length, so a frequent lexeme spans multiple rows.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    isnotnull,
    size,
    when,
    zeroifnull,
)

from dossier.functions.text import build_inverted_index, lexemes
from dossier.operators.skew import lookup_join, materialize
from dossier.schema import KEY

KEYS_COLUMN = "original_ids"

# The source column of each index field, and the field that each request kind searches.
FIELD_TO_COLUMN = {"document": "full_json", "skills": "skills"}
KIND_TO_FIELD = {"fulltext": "document", "skills_text": "skills"}
FIELDS = tuple(FIELD_TO_COLUMN)

# Maximum number of search terms to push down to the index scan as a filter.
MAX_PUSHDOWN_TERMS = 1000


def build_posting_lists(
    rows: DataFrame, stop_words: Collection[str], fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Build the inverted index for wide rows with a non-null key, without a shuffle."""
    texts = rows.where(isnotnull(KEY)).select(
        KEY, *(col(FIELD_TO_COLUMN[field]).alias(field) for field in fields)
    )
    return build_inverted_index(
        texts, stop_words, raw_documents=["document"]
    ).withColumnRenamed("keys", KEYS_COLUMN)


def summarize_lexemes(index: DataFrame) -> DataFrame:
    """Return the profile count and the minimum and maximum key for each field and lexeme."""
    # Spark uses sort-based aggregation for strings, which is much faster with the higher-cardinality column first.
    summary = index.groupBy("lexeme", "field").agg(
        F.sum(size(KEYS_COLUMN)).alias("profile_count"),
        F.min(array_min(KEYS_COLUMN)).alias("first_id"),
        F.max(array_max(KEYS_COLUMN)).alias("last_id"),
    )
    return summary.select("field", "lexeme", "profile_count", "first_id", "last_id")


def filter_full_text_requests(requests: DataFrame) -> DataFrame:
    """Return the saved searches that can be served from the index."""
    return requests.where(col("kind").isin(*KIND_TO_FIELD))


def find_index_matches(
    index: DataFrame, requests: DataFrame, stop_words: Collection[str]
) -> DataFrame:
    """Return the (``request_id``, key) pairs where the profile contains all of the request's lexemes."""
    field = coalesce(
        *(when(col("kind") == kind, name) for kind, name in KIND_TO_FIELD.items())
    )
    analyzed = filter_full_text_requests(requests).withColumns(
        {"field": field, "wanted": lexemes("query_text", stop_words)}
    )
    terms = materialize(
        analyzed.select(
            "request_id",
            "field",
            size("wanted").alias("needed"),
            explode("wanted").alias("lexeme"),
        )
    )
    if terms.rows <= MAX_PUSHDOWN_TERMS and terms.fits_broadcast:
        index = index.where(
            col("lexeme").isin(sorted({term.lexeme for term in terms.frame.collect()}))
        )
    posting_lists = lookup_join(
        index, terms, ["field", "lexeme"], "inner", spread_by=[KEYS_COLUMN]
    )
    # Duplicate keys in the table produce duplicate postings, so count distinct lexemes.
    postings = posting_lists.select(
        "request_id", "needed", "lexeme", explode(KEYS_COLUMN).alias(KEY)
    )
    lexeme_counts = postings.groupBy("request_id", KEY, "needed").agg(
        count_distinct("lexeme").alias("count")
    )
    return lexeme_counts.where(col("count") == col("needed")).select("request_id", KEY)


def summarize_matches(requests: DataFrame, matches: DataFrame) -> DataFrame:
    """Return one row per request with its match count (possibly 0) and its minimum and maximum matching key."""
    match_stats = matches.groupBy("request_id").agg(
        count("*").alias("matches"),
        F.min(KEY).alias("first_id"),
        F.max(KEY).alias("last_id"),
    )
    return requests.join(match_stats, "request_id", "left").select(
        "request_id",
        "kind",
        zeroifnull("matches").alias("match_count"),
        "first_id",
        "last_id",
    )
