"""Row-level key resolution and validation of source rows ``(id, profile, label)``."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, exists, isnotnull, isnull, lit, when

from dossier.functions.documents import (
    DOCUMENT_COLUMN,
    FALSE_LITERALS,
    TRUE_LITERALS,
    is_empty_object,
    member,
    matches_any_literal,
    with_document,
)
from dossier.schema import KEY


def resolve_keys(source: DataFrame) -> DataFrame:
    """Add the key column ``original_id``, and ``key_source`` to record where the key was found.

    Documents are parsed only for rows with a null id.
    """
    candidates = _key_candidates()
    key_source = coalesce(
        *(when(value.isNotNull(), name) for name, value in candidates.items()),
        lit("none"),
    )
    parsed = with_document(source, when(isnull("id"), col("profile")))
    return parsed.withColumns(
        {KEY: coalesce(*candidates.values()), "key_source": key_source}
    ).drop(DOCUMENT_COLUMN)


def screen(source: DataFrame) -> DataFrame:
    """Add the parsed ``doc``, the key, and a ``status`` of either ``usable`` or the first rejection reason."""
    keyed_source = with_document(source, "profile").withColumn(
        KEY, coalesce(*_key_candidates().values())
    )
    return keyed_source.withColumn("status", _screening_status())


def usable_rows(source: DataFrame) -> DataFrame:
    """Return the screened rows that pass validation for the wide table."""
    return screen(source).where(is_usable())


def rejected_rows(source: DataFrame) -> DataFrame:
    """Return the rows that fail validation, with their original columns plus key and status, for quarantine."""
    return screen(source).where(~is_usable()).drop(DOCUMENT_COLUMN)


def is_usable() -> Column:
    """Return whether a screened row passed validation."""
    return col("status") == "usable"


def has_content() -> Column:
    """Return whether a source row's document is neither null nor an empty JSON object."""
    return isnotnull("profile") & ~is_empty_object(col("profile"))


def experience_list(element_type: str) -> Column:
    """Extract a document's work history as an array of ``element_type``, or null if there is no such array.

    If present, ``workexp`` takes precedence over ``work_experience``, even when it is null or not an array.
    """
    array_type = f"array<{element_type}>"
    legacy_experience = when(
        member("workexp", "variant").isNull(), member("work_experience", array_type)
    )
    return coalesce(member("workexp", array_type), legacy_experience)


@cache
def _key_candidates() -> dict[str, Column]:
    """Return the candidate key expressions by source name, in order of precedence."""
    return {
        "column": col("id"),
        "document_id": member("id"),
        "document_original_id": member("original_id"),
    }


@cache
def _screening_status() -> Column:
    experience = experience_list("struct<duration: struct<to_present: string>>")
    has_invalid_boolean = exists(
        experience,
        lambda item: ~matches_any_literal(
            item["duration"]["to_present"], TRUE_LITERALS + FALSE_LITERALS
        ),
    )
    return (
        when(isnull(KEY), "no_key")
        .when(isnull("profile"), "null_profile")
        .when(isnull(DOCUMENT_COLUMN), "malformed_json")
        .when(is_empty_object(col("profile")), "empty_profile")
        .when(has_invalid_boolean, "bad_boolean")
        .otherwise("usable")
    )
