"""Single-query search over wide table rows or their inverted index.

Rows from a published table already have search vectors. For other rows, vectors are computed on the fly, and only
for rows that pass a cheap prefilter with no false negatives.
"""

import re
from collections.abc import Callable, Collection, Iterable
from dataclasses import astuple, dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    array_size,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    lit,
    lower,
    transform,
    when,
)

from dossier.functions.text import has_lexeme, lexeme_positions, lexemes
from dossier.functions.words import lexeme_prefix, grammar_lexemes, plain_lexemes
from dossier.operators.index import KEYS_COLUMN
from dossier.schema import KEY, SEARCH_VECTOR, MISSING_VECTORS_METADATA

# These are the only two ASCII letters that can result from lowercasing a non-ASCII character.
_UNICODE_CASE_PATTERNS = {
    "i": "[i\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}]",
    "k": "[k\N{KELVIN SIGN}]",
}


@dataclass(frozen=True)
class FullTextQuery:
    """A full-text query. A match has every word in ``all_of``, at least one in ``any_of`` and none in ``none_of``.

    Matching ignores case and inflection. Stop words are removed, so a required clause with only stop words matches
    nothing.
    """

    all_of: str | None = None
    any_of: str | None = None
    none_of: str = ""


def with_search_vectors(rows: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Fill in missing ``search_vector`` values with the lexemes of the full document."""
    if _has_all_vectors(rows):
        return rows
    stored = _stored_vector(rows)
    derived = lexemes(
        when(stored.isNull(), col("full_json")), stop_words, json_escapes=True
    )
    return rows.withColumn(SEARCH_VECTOR, coalesce(stored, derived))


def with_search_coverage(rows: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Add an ``is_searchable`` column that flags the rows full-text search can find."""
    is_searchable = array_size(_stored_vector(rows)) > 0
    if not _has_all_vectors(rows):
        is_searchable = coalesce(is_searchable, has_lexeme("full_json", stop_words))
    return rows.withColumn("is_searchable", is_searchable)


def search_documents(
    rows: DataFrame, query: FullTextQuery, stop_words: Collection[str]
) -> DataFrame:
    """Return the rows whose full document, including JSON field names, matches the query."""
    if not _has_all_vectors(rows):
        stored = _stored_vector(rows)
        text_prefilter = when(
            stored.isNull(), _may_match(col("full_json"), query, stop_words)
        )
        rows = rows.where(text_prefilter.otherwise(_matches(stored, query, stop_words)))
    return with_search_vectors(rows, stop_words).where(
        _matches(col(SEARCH_VECTOR), query, stop_words)
    )


def search_index(
    index: DataFrame,
    query: FullTextQuery,
    stop_words: Collection[str],
    field: str = "document",
) -> DataFrame:
    """Return the keys that match the query in one index field, reading only the query terms' posting lists."""
    if query.all_of is None and query.any_of is None:
        raise ValueError("An index can only answer a query that requires some word.")
    query_terms = _query_lexemes(
        " ".join(text or "" for text in astuple(query)), stop_words
    )
    posting_lists = index.where(
        (col("field") == field) & col("lexeme").isin(query_terms)
    )
    terms_by_key = (
        posting_lists.select("lexeme", explode(KEYS_COLUMN).alias(KEY))
        .groupBy(KEY)
        .agg(collect_set("lexeme").alias("held"))
    )
    return terms_by_key.where(_matches(col("held"), query, stop_words)).select(KEY)


def search_column(
    rows: DataFrame, column: str, query: FullTextQuery, stop_words: Collection[str]
) -> DataFrame:
    """Return the rows where a text column, such as ``skills``, matches the query."""
    candidates = rows.where(_may_match(col(column), query, stop_words))
    return candidates.where(_matches(lexemes(column, stop_words), query, stop_words))


def search_phrase(
    rows: DataFrame, phrase: str, stop_words: Collection[str]
) -> DataFrame:
    """Return the rows whose document contains the phrase. A stop word inside the phrase matches any single word."""
    lexemes_by_offset = {
        offset: lexeme
        for offset, lexeme in enumerate(grammar_lexemes(phrase, stop_words))
        if lexeme
    }

    def phrase_starts(offset: int) -> Column:
        entry = get(
            F.filter(
                "positioned",
                lambda candidate: candidate["lexeme"] == lexemes_by_offset[offset],
            ),
            0,
        )
        return transform(entry["positions"], lambda position: position - offset)

    if not lexemes_by_offset:
        return rows.where(lit(False))
    return (
        rows.where(
            _all_of(
                _may_contain_lexeme(col("full_json"), lexeme)
                for lexeme in lexemes_by_offset.values()
            )
        )
        .withColumn("positioned", lexeme_positions("full_json", stop_words))
        .where(
            array_size(reduce(array_intersect, map(phrase_starts, lexemes_by_offset)))
            > 0
        )
        .drop("positioned")
    )


def search_substring(rows: DataFrame, column: str, text: str) -> DataFrame:
    """Return the rows where a column contains ``text`` as a case-insensitive substring."""
    return rows.where(lower(column).contains(lower(lit(text))))


def _has_all_vectors(rows: DataFrame) -> bool:
    return (
        SEARCH_VECTOR in rows.columns
        and rows.schema[SEARCH_VECTOR].metadata != MISSING_VECTORS_METADATA
    )


def _stored_vector(rows: DataFrame) -> Column:
    return (
        col(SEARCH_VECTOR)
        if SEARCH_VECTOR in rows.columns
        else lit(None).cast("array<string>")
    )


def _matches(
    vector: Column, query: FullTextQuery, stop_words: Collection[str]
) -> Column:
    def build_conditions(text: str) -> list[Column]:
        return [
            array_contains(vector, lexeme)
            for lexeme in _query_lexemes(text, stop_words)
        ]

    return _matches_required_terms(query, build_conditions) & ~_any_of(
        build_conditions(query.none_of)
    )


def _may_match(
    text: Column, query: FullTextQuery, stop_words: Collection[str]
) -> Column:
    return _matches_required_terms(
        query,
        lambda clause: [
            _may_contain_lexeme(text, lexeme)
            for lexeme in _query_lexemes(clause, stop_words)
        ],
    )


def _may_contain_lexeme(text: Column, lexeme: str) -> Column:
    """Build a prefilter that is false only if the text cannot contain the lexeme.

    Text with a Unicode escape always passes, because the escape may encode a letter.
    """
    if not lexeme.isascii():
        return lit(True)
    prefix_pattern = "".join(
        _UNICODE_CASE_PATTERNS.get(letter, re.escape(letter))
        for letter in lexeme_prefix(lexeme)
    )
    return text.rlike(f"(?i){prefix_pattern}") | text.contains("\\u")


def _matches_required_terms(
    query: FullTextQuery, build_conditions: Callable[[str], list[Column]]
) -> Column:
    matches_all = (
        lit(True) if query.all_of is None else _all_of(build_conditions(query.all_of))
    )
    return (
        matches_all
        if query.any_of is None
        else matches_all & _any_of(build_conditions(query.any_of))
    )


def _query_lexemes(text: str, stop_words: Collection[str]) -> list[str]:
    """Return the distinct lexemes, longest first, since longer ones tend to be more selective."""
    return sorted(
        set(plain_lexemes(text, stop_words)) - {None},
        key=lambda lexeme: (-len(lexeme), lexeme),
    )


def _all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. The result is false if there are no conditions."""
    return reduce(and_, list(conditions) or [lit(False)])


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))
