"""Strict JSON parsing and member access.

Documents are parsed into VARIANT, the only JSON representation in Spark that distinguishes a missing member from
an explicit null. ``with_document`` adds the parsed column, and ``member`` reads from it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    contains,
    explode_outer,
    from_json,
    is_variant_null,
    lit,
    regexp_replace,
    rlike,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

DOCUMENT_COLUMN = "doc"

# Boolean literals accepted in a document, ignoring case and surrounding whitespace.
TRUE_LITERALS = ("1", "on", "t", "tr", "tru", "true", "y", "ye", "yes")
FALSE_LITERALS = ("0", "of", "off", "f", "fa", "fal", "fals", "false", "n", "no")

JSON_WHITESPACE = r"[ \t\r\n]*"
_BROKEN_UNICODE_ESCAPE = r"\\(?<!\\\\)(?:\\\\)*+u(?![0-9a-fA-F]{4})"

# Spark builds variants recursively, so limit the nesting depth to avoid overflowing a task's stack.
MAX_DEPTH = 2000

_RELAXED_LIMIT_OPTIONS = {
    "maxStringLen": str(2**31 - 1),
    "maxNestingDepth": str(MAX_DEPTH + 1),
}
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches the start of a number that may lose precision: variants hold 38 digits and store exponent notation as doubles.
_LONG_NUMBER_PREFIX = r"-?+(?:[\d.]{39}|[\d.]{16,}+[eE]|[\d.]++[eE][-+]?+\d{3})"
_NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?+\d++)?+"
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NEXT_LONG_NUMBER_PATTERN = rf'\G((?:[^"\d-]++|{_STRING}|(?!{_LONG_NUMBER_PREFIX}){_NUMBER})*+)({_NUMBER})(?={JSON_WHITESPACE}[,\]}}])'

# The parser rejects keys longer than 50,000 UTF-16 code units, and the limit is not configurable.
_CHARACTER = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{XDigit}{4})'
_LONG_KEY = rf'("{_CHARACTER}{{25000}}+){_CHARACTER}*+"(?={JSON_WHITESPACE}:)'
_NEXT_LONG_KEY_PATTERN = rf'\G((?:[^"]++|(?!{_LONG_KEY}){_STRING})*+){_LONG_KEY}'


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. Spark only exposes this as a session config."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def wrap_with_checksum(text: Column | str) -> Column:
    """Wrap the text as ``[text, [checksum]]``, where the checksum is the text's hash; see ``is_strict_json``."""
    return concat(lit("["), text, lit(",["), xxhash64(text).cast("string"), lit("]]"))


def is_strict_json(text: Column | str, parsed_checksum: Column) -> Column:
    """Check whether the text is exactly one JSON value, given the checksum parsed from ``wrap_with_checksum(text)``.

    Spark's parsers ignore anything after the first JSON value, so they would accept ``{"a": 1} junk``. The checksum
    only stays in position for a single, complete value. They also accept some non-ASCII characters as hex digits.
    """
    has_broken_escape = contains(text, lit("\\u")) & rlike(
        text, lit(_BROKEN_UNICODE_ESCAPE)
    )
    return (parsed_checksum == xxhash64(text)) & ~has_broken_escape


def parse_large_json(text: Column, as_type: str) -> Column:
    """Parse strict JSON with relaxed limits on string length and nesting depth."""
    return from_json(text, as_type, _STRICT_JSON_OPTIONS | _RELAXED_LIMIT_OPTIONS)


def _parse_variant_array(text: Column) -> Column:
    """Parse a JSON array as a variant, with a slower fallback for rare inputs the default parser would reject or round.

    The fallback reads long numbers as strings and truncates oversized keys.
    """
    fast_path = when(
        ~text.rlike(rf"[:,\[]{JSON_WHITESPACE}+{_LONG_NUMBER_PREFIX}"),
        try_parse_json(text),
    )
    sanitized = regexp_replace(
        regexp_replace(text, _NEXT_LONG_NUMBER_PATTERN, '$1"$2"'),
        _NEXT_LONG_KEY_PATTERN,
        '$1$3"',
    )
    return coalesce(fast_path, parse_large_json(sanitized, "variant"))


def with_document(df: DataFrame, text: Column | str) -> DataFrame:
    """Add the parsed ``text`` as the column ``doc``; it is null unless the text is exactly one JSON value.

    The value passes through a generator, which stops the optimizer from inlining the parse into every filter.
    """
    allow_duplicate_json_keys(df.sparkSession)
    parsed_df = df.withColumn("pair", _parse_variant_array(wrap_with_checksum(text)))
    is_valid = is_strict_json(text, try_variant_get("pair", "$[1][0]", "bigint"))
    return parsed_df.withColumn(
        DOCUMENT_COLUMN, explode_outer(when(is_valid, array("pair")))
    ).drop("pair")


def member(path: str = "", as_type: str = "string") -> Column:
    """Extract the value at a dotted path of ``doc``, or the whole document; null if it can't be cast to ``as_type``.

    As a string, a JSON string returns its content, JSON null returns null and anything else returns compact JSON.
    As a variant, the value is null only if the member is missing. The same rules apply to each field of a struct.
    """
    return try_variant_get(DOCUMENT_COLUMN, f"$[0].{path}" if path else "$[0]", as_type)


def get_variant_member(
    variant: Column, path: str = "", as_type: str = "string"
) -> Column:
    """Like ``member``, but read from a variant already extracted from a document."""
    return try_variant_get(variant, f"$.{path}" if path else "$", as_type)


def is_object(variant: Column) -> Column:
    """Check whether a variant is a JSON object."""
    return get_variant_member(variant, as_type="struct<>").isNotNull()


def is_empty_object(text: Column) -> Column:
    """Check whether the text is ``{}``, ignoring whitespace. Avoids parsing, and skips the regex for most documents."""
    return ~text.startswith('{"') & text.rlike(
        rf"\A{JSON_WHITESPACE}\{{{JSON_WHITESPACE}\}}{JSON_WHITESPACE}\z"
    )


def json_type(variant: Column) -> Column:
    """Return a variant's JSON type. Objects and arrays are detected by a cast to avoid nested schema inference."""
    scalar_type = schema_of_variant(variant)
    return (
        when(is_object(variant), "object")
        .when(
            get_variant_member(variant, as_type="array<struct<>>").isNotNull(), "array"
        )
        .when(scalar_type == "STRING", "string")
        .when(scalar_type == "BOOLEAN", "boolean")
        .when(is_variant_null(variant), "null")
        .otherwise("number")
    )


def matches_any_literal(text: Column, literals: tuple[str, ...]) -> Column:
    """Check whether the text matches any literal, ignoring case and surrounding whitespace; null for null input."""
    return text.rlike(rf"(?i)\A\s*(?:{'|'.join(literals)})\s*\z")
