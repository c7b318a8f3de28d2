"""Validate the wide table against its source and run individual reports on either."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from dossier.operators import labels, quality, rankings, statistics
from dossier.operators.reconcile import compare_with_source
from dossier.operators.search import with_search_coverage
from dossier.session import run_concurrently
from dossier.sources.profiles import read_source
from dossier.sources.store import VersionedStore
from dossier.sources.wide_table import read_wide

TABLE_COUNTS = (
    "missing_essential",
    "with_name",
    "with_current_company",
    "with_current_title",
    "with_skills",
    "duplicates",
    "with_search_text",
    "without_search_text",
)

# Reports that need only the wide table, keyed by output table name.
TABLE_REPORTS = {
    "nameless_rows": quality.nameless_rows,
    "work_experience": quality.work_experience_rows,
    "top_skills": rankings.top_skills,
    "top_companies": rankings.top_companies,
    "top_locations": rankings.top_locations,
    "completeness": quality.completeness,
}

# All wide table reports. Those that validate() does not include run only on demand.
REPORTS = {
    **TABLE_REPORTS,
    "label_status": quality.label_status,
    "label_suggestions": labels.suggest_with_holdout,
    "column_profile": statistics.column_profile,
    "column_top_values": statistics.column_top_values,
    "column_estimates": statistics.approximate_column_profile,
    "common_values": statistics.approximate_common_values,
}


def report(spark: SparkSession, name: str, target: str) -> DataFrame:
    """Run one report on the wide table, such as top_skills or column_profile. Nothing is published."""
    if name not in REPORTS:
        raise LookupError(
            f"There is no report named {name}. Choose from: {', '.join(REPORTS)}"
        )
    return REPORTS[name](read_wide(spark, target))


def reconcile(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Return the keys that are out of sync between the wide table and its source, with the type of mismatch."""
    comparison_df = compare_with_source(
        read_source(spark, source), read_wide(spark, target)
    )
    return comparison_df.where(col("state") != "in_sync")


def verify_integrity(
    spark: SparkSession, target: str, stop_words: Collection[str]
) -> DataFrame:
    """Run the five post-restore integrity checks. Each reports pass, warn or fail."""
    return quality.integrity_checks(
        with_search_coverage(read_wide(spark, target), stop_words)
    )


def validate(
    spark: SparkSession,
    source: str,
    target: str,
    reports: str,
    stop_words: Collection[str],
) -> DataFrame:
    """Publish the counts, row-level reports and rankings together at ``reports`` and return the counts.

    The reports run concurrently, and each reads only the columns it needs.
    """
    source_df = read_source(spark, source)
    wide_df = read_wide(spark, target)
    store = VersionedStore(spark, reports)

    def write_counts() -> DataFrame:
        missing_df = store.replace(
            "missing_rows", quality.missing_rows(source_df, wide_df)
        )
        metrics_df = quality.cross_join_metrics(
            quality.compare_row_counts(source_df, wide_df),
            missing_df.agg(count("*").alias("missing_count")),
            quality.compute_table_metrics(
                with_search_coverage(wide_df, stop_words), *TABLE_COUNTS
            ),
        )
        return store.replace("counts", metrics_df)

    def write_report(name: str) -> None:
        store.replace(name, TABLE_REPORTS[name](wide_df))

    counts_df, *_ = run_concurrently(
        spark, write_counts, *(partial(write_report, name) for name in TABLE_REPORTS)
    )
    store.publish()
    return counts_df
