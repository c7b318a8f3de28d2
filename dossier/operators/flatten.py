"""Flatten profile documents in the nested or legacy layout into wide rows.

Each document is parsed once and processed with built-in expressions, with no Python UDFs or shuffles.
Rows validated by ``screen`` already include the parsed document; other rows are parsed here.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    isnotnull,
    lit,
    nullif,
    posexplode_outer,
    struct,
    transform,
    when,
)

from dossier.functions.documents import (
    DOCUMENT_COLUMN,
    TRUE_LITERALS,
    member,
    get_variant_member,
    matches_any_literal,
    with_document,
)
from dossier.operators.screening import experience_list
from dossier.schema import KEY

# Source fields for each scalar column: (field of the nested layout's ``candidate``, legacy fallback field).
SCALAR_MEMBERS = {
    "full_name": ("full_name", "name"),
    "current_title": ("title", "headline"),
    "location": ("location_raw", "location"),
    "about_me": ("about_me", "summary"),
    "linkedin": ("linkedin", "linkedin"),
    "gender": ("gender", "gender"),
}

# Keywords in a legacy end date that mark a job as current.
ONGOING_WORDS = ("current", "present", "ongoing")

# Read schema for a work history item. Fields remain variants where their type or presence matters.
_EXPERIENCE_ITEM_SCHEMA = """struct<
    company: variant, title: string, start_date: string, end_date: string, duration: variant,
    projects: array<struct<role_and_group: struct<title: string>>>>"""


def flatten(df: DataFrame) -> DataFrame:
    """Add the ten derived columns and rename ``profile`` to ``full_json``; other columns pass through.

    Company and title come from the first current job in the list. Later current jobs neither fill in its missing
    values nor count as past jobs. Columns that a query doesn't select are pruned and never computed.
    """
    parts = _document_parts()
    derived = _ensure_parsed(df).withColumns(parts).withColumns(_derived_columns())
    return derived.drop(DOCUMENT_COLUMN, *parts).withColumnRenamed(
        "profile", "full_json"
    )


def scalar(column: str) -> Column:
    """Extract one scalar column from a validated row without flattening the whole document."""
    nested, legacy = SCALAR_MEMBERS[column]
    return coalesce(member(f"candidate.{nested}"), member(legacy))


def with_jobs(df: DataFrame) -> DataFrame:
    """Add ``jobs``: the work history in list order, with both layouts normalized to one schema."""
    return _ensure_parsed(df).withColumn("jobs", _document_parts()["jobs"])


def experience_items(df: DataFrame) -> DataFrame:
    """Explode each keyed document into one row per job, with a 1-based ``position``."""
    job = col("job")

    def get_date(name: str) -> Column:
        return (
            when(job["is_nested"], get_variant_member(job["duration"], f"{name}.$date"))
            .otherwise(job[name])
            .alias(name)
        )

    # With a non-outer explode, Spark would infer a filter on the array size and evaluate the array twice.
    items = with_jobs(df).select(KEY, posexplode_outer("jobs").alias("offset", "job"))
    return items.where(isnotnull("offset")).select(
        KEY,
        (col("offset") + 1).alias("position"),
        when(job["is_nested"], "nested").otherwise("legacy").alias("layout"),
        "job.company",
        "job.title",
        get_date("start_date"),
        get_date("end_date"),
        "job.is_current",
    )


def _ensure_parsed(df: DataFrame) -> DataFrame:
    return df if DOCUMENT_COLUMN in df.columns else with_document(df, "profile")


@cache
def _document_parts() -> dict[str, Column]:
    """Return expressions for a document's scalar fields, jobs and skills. Scalar fields are extracted in one pass."""
    nested, legacy = (
        ", ".join(f"{name}: string" for name in names)
        for names in zip(*SCALAR_MEMBERS.values())
    )
    return {
        "members": member(
            as_type=f"struct<candidate: struct<{nested}>, {legacy}, current_company: string>"
        ),
        "jobs": transform(experience_list(_EXPERIENCE_ITEM_SCHEMA), _normalize_job),
        "skill_list": member("skills", "array<string>"),
    }


@cache
def _derived_columns() -> dict[str, Column]:
    members = col("members")
    skill_list = col("skill_list")
    scalars = {
        column: coalesce(members["candidate"][nested], members[legacy])
        for column, (nested, legacy) in SCALAR_MEMBERS.items()
    }
    has_skills = array_max(skill_list).isNotNull()
    skills = when(skill_list.isNull(), member("skills")).when(
        has_skills, array_join(skill_list, ", ")
    )
    current_job = get(F.filter("jobs", lambda job: job["is_current"]), 0)
    past_entries = transform(
        F.filter("jobs", lambda job: ~job["is_current"]), _format_past_job
    )
    return {
        **scalars,
        "skills": skills,
        "current_company": coalesce(current_job["company"], members["current_company"]),
        "current_title_from_workexp": coalesce(
            current_job["title"], scalars["current_title"]
        ),
        "past_experience": nullif(array_join(past_entries, "; "), lit("")),
    }


def _normalize_job(item: Column) -> Column:
    """Normalize a work history item. An item uses the nested layout if it has a ``duration``, even a JSON null.

    A nested job is current if ``to_present`` is true or ``end_date`` is absent; a JSON null doesn't count as absent.
    """
    duration = item["duration"]
    end_date = item["end_date"]
    is_nested = duration.isNotNull()
    is_ongoing = coalesce(
        matches_any_literal(get_variant_member(duration, "to_present"), TRUE_LITERALS),
        lit(False),
    )
    nested = {
        "company": get_variant_member(item["company"], "name"),
        "title": get(item["projects"], 0)["role_and_group"]["title"],
        "is_current": is_ongoing
        | get_variant_member(duration, "end_date", "variant").isNull(),
    }
    legacy = {
        "company": get_variant_member(item["company"]),
        "title": item["title"],
        "is_current": end_date.isNull()
        | (end_date == "")
        | end_date.rlike(f"(?i){'|'.join(ONGOING_WORDS)}"),
    }
    return struct(
        *(
            when(is_nested, nested[name]).otherwise(legacy[name]).alias(name)
            for name in nested
        ),
        is_nested.alias("is_nested"),
        item["start_date"].alias("start_date"),
        end_date.alias("end_date"),
        duration.alias("duration"),
    )


def _format_past_job(job: Column) -> Column:
    """Format a job as ``title at company``, appending the date range for legacy jobs with a start date."""
    dates = concat(lit(" ("), job["start_date"], lit(" - "), job["end_date"], lit(")"))
    return concat_ws(
        "", job["title"], lit(" at "), job["company"], when(~job["is_nested"], dates)
    )
