"""Reports on the wide table: data quality, rankings, labels and column statistics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from dossier.operators import labels, quality, rankings, statistics
from dossier.operators.search import with_search_coverage
from dossier.plans.validation import validate, verify_integrity
from dossier.queries.workspace import EXPORTED_AT, rows_of, source_of
from dossier.schema import KEY
from dossier.session import new_scratch_path
from dossier.sources.inputs import load_dataset_stop_words, table_location


def validation_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the wide table against the source, write the reports and return the summary counts."""
    source_path = table_location(data_dir, "profiles")
    target_path = table_location(data_dir, "profiles_flat")
    return validate(
        spark,
        source_path,
        target_path,
        new_scratch_path(spark, "reports"),
        load_dataset_stop_words(spark, data_dir),
    )


def restore_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five post-restore integrity checks, each reporting pass, warn or fail."""
    return verify_integrity(
        spark,
        table_location(data_dir, "profiles_flat"),
        load_dataset_stop_words(spark, data_dir),
    )


def dq_source_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the source document count with the wide table row count as a quick check for sync lag."""
    return quality.compare_row_counts(
        source_of(spark, data_dir), rows_of(spark, data_dir)
    )


def dq_missing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source profiles that are missing from the wide table."""
    return quality.missing_rows(source_of(spark, data_dir), rows_of(spark, data_dir))


def dq_missing_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count source profiles that are missing from the wide table."""
    return dq_missing_rows(spark, data_dir).agg(count("*").alias("missing_count"))


def dq_missing_essential_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose name is null or empty."""
    return quality.nameless_rows(rows_of(spark, data_dir))


def dq_work_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with any work experience, flagging those with past jobs."""
    return quality.work_experience_rows(rows_of(spark, data_dir))


def dq_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completeness percentage of each main column."""
    return quality.completeness(rows_of(spark, data_dir))


def dq_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count populated names, current companies, current titles and skills, plus rows missing a name."""
    presence_metrics = (
        "with_name",
        "with_current_company",
        "with_current_title",
        "with_skills",
    )
    return quality.compute_table_metrics(
        rows_of(spark, data_dir),
        "total_profiles",
        *presence_metrics,
        "missing_essential"
    )


def dq_skills_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of rows with skills."""
    return quality.compute_table_metrics(
        rows_of(spark, data_dir), "with_skills", "total_profiles", "pct_with_skills"
    )


def dq_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and duplicate keys, computed as total rows minus distinct non-null keys."""
    return quality.compute_table_metrics(
        rows_of(spark, data_dir), "total_profiles", "duplicates"
    )


def dq_search_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with and without searchable text."""
    coverage_df = with_search_coverage(
        rows_of(spark, data_dir), load_dataset_stop_words(spark, data_dir)
    )
    return quality.compute_table_metrics(
        coverage_df, "total_profiles", "with_search_text", "without_search_text"
    )


def top_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most common skills."""
    return rankings.top_skills(rows_of(spark, data_dir))


def top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most common current companies."""
    return rankings.top_companies(rows_of(spark, data_dir))


def top_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most common locations."""
    return rankings.top_locations(rows_of(spark, data_dir))


def label_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's label status and batch label, if any."""
    return quality.label_status(rows_of(spark, data_dir))


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with and without a batch label."""
    label_metrics = (
        "total_profiles",
        "profiles_with_labels",
        "profiles_without_labels",
    )
    return quality.compute_table_metrics(rows_of(spark, data_dir), *label_metrics)


def label_filter(
    spark: SparkSession, data_dir: str, label: str = "Platform hiring round"
) -> DataFrame:
    """Return all profiles with the given batch label."""
    return (
        rows_of(spark, data_dir)
        .where(col("label") == label)
        .select(KEY, "full_name", "current_title", "label")
    )


def label_suggest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a batch label for each unlabelled profile, and for a labelled holdout set used for validation."""
    return labels.suggest_with_holdout(rows_of(spark, data_dir))


def sync_latency(
    spark: SparkSession, data_dir: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Return the number of rows updated in the last hour and their mean latency from creation to update."""
    return statistics.compute_recent_update_latency(rows_of(spark, data_dir), now)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null, empty and exact distinct counts for each text column."""
    return statistics.column_profile(rows_of(spark, data_dir))


def column_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most common repeated values in each text column."""
    return statistics.column_top_values(rows_of(spark, data_dir))


def column_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts for each text column. Cheap enough to run routinely."""
    return statistics.approximate_column_profile(rows_of(spark, data_dir))


def common_values_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent titles, locations, genders, companies and labels in a single cheap pass."""
    return statistics.approximate_common_values(rows_of(spark, data_dir))
