"""Data quality metrics and reports for the source and the wide table.

Values are never trimmed: whitespace counts as a value, and an empty string counts as missing only where a rule says so.
"""

from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    format_string,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    substring_index,
    when,
)

from dossier.functions.documents import member, with_document
from dossier.functions.measures import percentage
from dossier.operators.flatten import flatten
from dossier.operators.screening import (
    has_content,
    is_usable,
    rejected_rows,
    resolve_keys,
    screen,
)
from dossier.operators.skew import lookup_join, materialize, input_split_id
from dossier.schema import KEY

# Maps each completeness metric to the column it measures.
COMPLETENESS_COLUMNS = {
    "pct_with_name": "full_name",
    "pct_with_title": "current_title",
    "pct_with_location": "location",
    "pct_with_about_me": "about_me",
    "pct_with_linkedin": "linkedin",
    "pct_with_skills": "skills",
}


def is_populated(column: str) -> Column:
    """Return whether a column is non-null. For ``skills`` only, it must also be non-empty."""
    return col(column) != "" if column == "skills" else isnotnull(column)


def is_name_missing() -> Column:
    """Return whether a wide row's name, its only required value, is null or empty."""
    return isnull("full_name") | (col("full_name") == "")


@cache
def table_measures() -> dict[str, Column]:
    """Return the wide table's aggregate metrics by name. Search text metrics require ``with_search_coverage``."""
    total = count("*")
    return {
        "total_profiles": total,
        "missing_essential": count_if(is_name_missing()),
        "missing_document": total - count("full_json"),
        "latest_update": F.max("last_updated"),
        "with_name": count("full_name"),
        "with_current_company": count("current_company"),
        "with_current_title": count("current_title_from_workexp"),
        "with_skills": count_if(is_populated("skills")),
        "duplicates": total - count_distinct(KEY),
        "with_search_text": count_if("is_searchable"),
        "without_search_text": total - count_if("is_searchable"),
        "profiles_with_labels": count("label"),
        "profiles_without_labels": total - count("label"),
        **{
            name: percentage(count_if(is_populated(column)), total)
            for name, column in COMPLETENESS_COLUMNS.items()
        },
    }


def compute_table_metrics(rows: DataFrame, *metric_names: str) -> DataFrame:
    """Compute the named ``table_measures`` as a single row, in one scan of only the required columns."""
    return rows.agg(*(table_measures()[name].alias(name) for name in metric_names))


def completeness(rows: DataFrame) -> DataFrame:
    """Compute the percentage of populated values in each main column."""
    return compute_table_metrics(rows, "total_profiles", *COMPLETENESS_COLUMNS)


def compute_backup_health(
    backup_entries: DataFrame, backup_rows: DataFrame
) -> DataFrame:
    """Report each listed backup's data freshness and the quality issues that restoring it would reintroduce."""
    count_metrics = [
        "total_profiles",
        "duplicates",
        "missing_essential",
        "missing_document",
    ]
    metrics = [
        table_measures()[name].alias(name) for name in (*count_metrics, "latest_update")
    ]
    per_backup = backup_rows.groupBy(col("backup_name").alias("table_name")).agg(
        *metrics
    )
    return (
        backup_entries.select("table_name")
        .join(per_backup, "table_name", "left")
        .fillna(0, count_metrics)
    )


def cross_join_metrics(*metric_dfs: DataFrame) -> DataFrame:
    """Combine the columns of single-row DataFrames into one row."""
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        metric_dfs,
    )
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))


def compare_row_counts(source: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the count of source rows with a document, the count of wide rows, and their difference."""
    counts = cross_join_metrics(
        source.agg(count("profile").alias("source_count")),
        rows.agg(count("*").alias("target_count")),
    )
    return counts.withColumn("difference", col("source_count") - col("target_count"))


def missing_rows(source: DataFrame, rows: DataFrame) -> DataFrame:
    """Return non-empty source rows whose key is missing from the wide table. Null keys in that table have no effect.

    Keys are compared first. If the missing keys can be broadcast, as in a healthy table of any size, only their
    documents are parsed for a name. Otherwise all names are extracted before the join to avoid shuffling documents.
    """

    def extract_names(profiles: DataFrame) -> DataFrame:
        return with_document(profiles, "profile").select(
            KEY, member("name").alias("profile_name")
        )

    keyed_source = resolve_keys(source.where(has_content())).where(isnotnull(KEY))
    missing_keys = materialize(
        keyed_source.select(KEY)
        .distinct()
        .join(rows.select(KEY).distinct(), KEY, "left_anti")
    )
    if missing_keys.fits_broadcast:
        missing = extract_names(
            keyed_source.join(missing_keys.for_join(), KEY, "left_semi")
        )
    else:
        names = materialize(extract_names(keyed_source)).frame
        missing = lookup_join(
            names, missing_keys, [KEY], "left_semi", spread_by=[input_split_id()]
        )
    return missing.select(col(KEY).alias("missing_original_id"), "profile_name")


def nameless_rows(rows: DataFrame) -> DataFrame:
    """Return rows with a null or empty name, along with other identifying columns."""
    return rows.where(is_name_missing()).select(
        KEY, "full_name", "current_company", "current_title_from_workexp"
    )


def work_experience_rows(rows: DataFrame) -> DataFrame:
    """Return rows with a current company or past jobs, flagged by whether they have past jobs."""
    has_past_experience = isnotnull("past_experience")
    flag = when(has_past_experience, "Yes").otherwise("No").alias("has_past_experience")
    return rows.where(isnotnull("current_company") | has_past_experience).select(
        KEY, "full_name", "current_company", "current_title_from_workexp", flag
    )


def label_status(rows: DataFrame) -> DataFrame:
    """Return each row with a ``label_status`` string that shows its batch label, if any."""
    status = coalesce(concat(lit("Has Label: "), "label"), lit("No Label"))
    return rows.select(
        KEY,
        "full_name",
        "current_company",
        "skills",
        "label",
        status.alias("label_status"),
    )


def summarize_quality_by_label(source: DataFrame) -> DataFrame:
    """Return the count and completeness of usable rows for each source batch."""
    metric_columns = {
        "pct_with_name": "full_name",
        "pct_with_company": "current_company",
        "pct_with_past_experience": "past_experience",
        "pct_with_skills": "skills",
    }
    usable = is_usable()
    flags = flatten(screen(source)).select(
        "label",
        when(usable, col(KEY)).alias("usable_key"),
        *(
            (usable & is_populated(column)).alias(name)
            for name, column in metric_columns.items()
        ),
    )
    return flags.groupBy("label").agg(
        count("*").alias("source_rows"),
        count("usable_key").alias("usable_rows"),
        count_distinct("usable_key").alias("distinct_keys"),
        *(
            percentage(count_if(name), count("usable_key")).alias(name)
            for name in metric_columns
        ),
    )


def summarize_rejections_by_label(source: DataFrame) -> DataFrame:
    """Count rejected source rows by batch and reason, with the minimum key as an example."""
    groups = rejected_rows(source).groupBy("label", "status")
    return groups.agg(count("*").alias("rejected_rows"), F.min(KEY).alias("example_id"))


def build_load_report(
    source: DataFrame, rejected: DataFrame, rows: DataFrame
) -> DataFrame:
    """Build the post-load report, which warns if the source has more non-empty rows than the table has rows."""
    counts = cross_join_metrics(
        source.agg(count_if(has_content()).alias("source_count")),
        rejected.agg(count("*").alias("rejected_count")),
        compute_table_metrics(
            rows, "total_profiles", "with_name", "with_current_company"
        ),
    )
    failed_count = col("source_count") - col("total_profiles")
    return counts.select(
        "source_count",
        col("total_profiles").alias("target_count"),
        failed_count.alias("failed_count"),
        when(failed_count > 0, "WARN").otherwise("OK").alias("verdict"),
        "rejected_count",
        col("with_name").alias("profiles_with_names"),
        col("with_current_company").alias("profiles_with_companies"),
    )


def integrity_checks(rows: DataFrame) -> DataFrame:
    """Run five pass/warn/fail checks on a restored table in one scan. Requires ``with_search_coverage``."""
    totals = rows.agg(
        count("*").alias("records"),
        count_if(isnull(KEY) | is_name_missing()).alias("incomplete"),
        count_if(~col("is_searchable")).alias("unsearchable"),
        count_if(isnull("full_json")).alias("undocumented"),
        substring_index(F.max("last_updated").cast("string"), ".", 1).alias("latest"),
    )

    def build_check(
        name: str,
        count_column: str,
        condition: Column,
        failure_status: str,
        details: Column,
    ) -> Column:
        status = when(condition, "PASS").otherwise(failure_status)
        fields = {
            "check_name": lit(name),
            "status": status,
            "row_count": col(count_column),
            "details": details,
        }
        return struct(*(value.alias(field) for field, value in fields.items()))

    def build_completeness_check(
        name: str, count_column: str, failure_status: str, description: str
    ) -> Column:
        return build_check(
            name,
            count_column,
            col(count_column) == 0,
            failure_status,
            format_string(f"%s profiles missing {description}", count_column),
        )

    has_rows = col("records") > 0
    latest_update_message = concat(
        lit("Latest update: "), coalesce("latest", lit("No records"))
    )
    checks = array(
        build_check(
            "Record Count",
            "records",
            has_rows,
            "FAIL",
            format_string("%s records found", "records"),
        ),
        build_completeness_check(
            "Essential Fields", "incomplete", "FAIL", "essential data"
        ),
        build_completeness_check(
            "Search Vectors", "unsearchable", "WARN", "search vectors"
        ),
        build_completeness_check(
            "Original Data", "undocumented", "WARN", "original data"
        ),
        build_check(
            "Recent Activity", "records", has_rows, "WARN", latest_update_message
        ),
    )
    return totals.select(inline(checks))
