"""Run a batch of wildcard searches in one scan of the wide table.

Small batches of patterns are inlined into the query. Large batches are joined to the distinct values without a cross
join: a match must contain the pattern's literal text and meet its minimum length. Each such condition is an anchor
and serves as a join key. A pattern is joined on its most selective anchor, and only those candidates are checked.

Spark's LIKE backtracks, which can take minutes with a few ``%`` on a repetitive value. To avoid that, the segments
between ``%`` wildcards are matched left to right at their first occurrence, which is linear in the value's length.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    col,
    concat,
    explode,
    flatten,
    format_string,
    isnotnull,
    lit,
    lower,
    min_by,
    regexp_extract_all,
    regexp_replace,
    replace,
    right,
    rlike,
    sequence,
    sha2,
    size,
    struct,
    transform,
    unhex,
    when,
)

from dossier.operators.skew import (
    lookup_join,
    materialize,
    measure_size,
    input_split_id,
)
from dossier.schema import KEY

# The column that each kind of wildcard request searches.
COLUMN_BY_KIND = {
    "company": "current_company",
    "skills": "skills",
    "location": "location",
}

MAX_INLINED_PATTERNS = 200
ANCHOR_LENGTH = 3

# Spark optimizes a LIKE of this form into an equality or substring check.
_SIMPLE_LIKE_PATTERN = re.compile(r"%?[^%_\\]+%?")


def filter_pattern_requests(requests: DataFrame) -> DataFrame:
    """Return the saved searches that are wildcard patterns."""
    return requests.where(col("kind").isin(*COLUMN_BY_KIND))


def match_patterns(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Return ``request_id`` and key for each wide row whose value fully matches the request's pattern, ignoring case.

    ``%`` matches any sequence of characters and ``_`` matches exactly one. A backslash escapes the next character,
    and a pattern that ends in an unescaped backslash matches nothing.
    """
    has_dangling_escape = replace("query_text", lit("\\\\")).endswith("\\")
    patterns = (
        filter_pattern_requests(requests)
        .where(~has_dangling_escape)
        .withColumn("pattern", lower("query_text"))
    )
    patterns = patterns.select(
        "request_id", "kind", "pattern", _like_to_regex("pattern").alias("regex")
    )
    values = rows.select(
        KEY, *(lower(column).alias(kind) for kind, column in COLUMN_BY_KIND.items())
    )

    pattern_rows = patterns.take(MAX_INLINED_PATTERNS + 1)
    if len(pattern_rows) > MAX_INLINED_PATTERNS:
        return _join_on_anchors(values, patterns)
    matched_ids = array(
        *(
            when(_matches_pattern(col(kind), *pattern), request_id)
            for request_id, kind, *pattern in pattern_rows
        )
    )
    return values.select(
        explode(array_compact(matched_ids.cast("array<bigint>"))).alias("request_id"),
        KEY,
    )


def _matches_pattern(value: Column, pattern: str, regex: str) -> Column:
    return (
        value.like(pattern)
        if _SIMPLE_LIKE_PATTERN.fullmatch(pattern)
        else value.rlike(regex)
    )


def _tokenize_pattern(pattern: str) -> Column:
    """Split a pattern into single characters and escape sequences."""
    return regexp_extract_all(pattern, lit(r"(?s)\\?."), 0)


def _like_to_regex(pattern: str) -> Column:
    """Convert a LIKE pattern to a regex. Each ``%`` opens an atomic group, so matched segments never backtrack."""

    def translate_token(token: Column) -> Column:
        literal = concat(lit(r"\Q"), right(token, lit(1)), lit(r"\E"))
        return when(token == "%", ")(?>.*?").when(token == "_", ".").otherwise(literal)

    return concat(
        lit(r"(?s)\A(?>"),
        array_join(transform(_tokenize_pattern(pattern), translate_token), ""),
        lit(r"\z)"),
    )


def _join_on_anchors(values: DataFrame, patterns: DataFrame) -> DataFrame:
    """Match patterns by joining on anchors. Values are referenced by digest to avoid copying them once per anchor."""
    unpivoted = values.unpivot(KEY, list(COLUMN_BY_KIND), "kind", "value").where(
        isnotnull("value")
    )
    unpivoted = unpivoted.withColumn(
        "digest", unhex(sha2(concat("kind", "value"), 256))
    )
    distinct_values = materialize(unpivoted.drop(KEY).distinct())
    join_keys = ["kind", "anchor"]
    value_anchors = distinct_values.frame.select(
        "digest", "kind", explode(_value_anchors("value")).alias("anchor")
    )
    pattern_anchors = materialize(
        patterns.withColumn("anchor", explode(_pattern_anchors("pattern")))
    )
    distinct_anchors = measure_size(pattern_anchors.frame.select(join_keys).distinct())
    postings = materialize(
        lookup_join(value_anchors, distinct_anchors, join_keys, "left_semi", ["digest"])
    ).frame

    anchor_counts = lookup_join(
        pattern_anchors.frame,
        measure_size(postings.groupBy(join_keys).count()),
        join_keys,
        "inner",
        ["request_id"],
    )
    rarest_anchor = min_by("anchor", struct("count", "anchor")).alias("anchor")
    indexed_patterns = materialize(
        anchor_counts.groupBy("request_id", "kind", "regex").agg(rarest_anchor)
    )
    candidates = lookup_join(
        postings, indexed_patterns, join_keys, "inner", ["digest"]
    ).join(distinct_values.for_join(), "digest")
    matched_values = materialize(
        candidates.where(rlike("value", "regex")).select("digest", "request_id")
    )
    matches = lookup_join(
        unpivoted.select(KEY, "digest"),
        matched_values,
        ["digest"],
        "inner",
        spread_by=[KEY, input_split_id()],
    )
    return matches.select("request_id", KEY)


def _ngrams(text: Column | str, length: int) -> Column:
    return regexp_extract_all(text, lit(f"(?s)(?=(.{{{length}}}))"))


def _length_anchor(binary_digits: Column) -> Column:
    """Build the anchor for "length + 1 has at least ``binary_digits`` bits". It is too long to collide with an n-gram."""
    return format_string("digits %d", binary_digits)


def _value_anchors(value: str) -> Column:
    length_anchors = transform(
        sequence(lit(1), F.length(F.bin(F.length(value) + 1))), _length_anchor
    )
    return array_distinct(
        concat(
            length_anchors,
            *(_ngrams(value, length) for length in range(1, ANCHOR_LENGTH + 1)),
        )
    )


def _pattern_anchors(pattern: str) -> Column:
    escaped_literals = regexp_extract_all(pattern, lit(r"(?s)(?:[^%_\\]|\\.)++"), 0)
    literals = transform(
        escaped_literals, lambda literal: regexp_replace(literal, r"(?s)\\(.)", "$1")
    )
    ngrams = transform(
        literals,
        lambda literal: array_append(
            _ngrams(literal, ANCHOR_LENGTH), literal.substr(1, ANCHOR_LENGTH)
        ),
    )
    min_length = size(array_remove(_tokenize_pattern(pattern), "%"))
    return array_distinct(
        array_append(flatten(ngrams), _length_anchor(F.length(F.bin(min_length + 1))))
    )
