"""Reconcile the wide table by key against its source or a backup."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
)

from dossier.functions.measures import fingerprint, matching_condition_names
from dossier.operators.flatten import flatten
from dossier.operators.merge import build_candidate_struct
from dossier.operators.screening import is_usable, screen
from dossier.schema import DERIVED_COLUMNS, KEY, VALUE_COLUMNS


def compare_with_source(source: DataFrame, rows: DataFrame) -> DataFrame:
    """Return each key's ``state``: missing, orphan, unusable_source, drifted (with differing columns) or in_sync."""
    compared_columns = (*DERIVED_COLUMNS, "label")
    best_candidate = F.min(
        when(is_usable(), build_candidate_struct("full_json", DERIVED_COLUMNS))
    )
    keyed_source = flatten(screen(source)).where(isnotnull(KEY))
    source_by_key = keyed_source.groupBy(KEY).agg(
        best_candidate.alias("expected"), lit(True).alias("in_source")
    )
    target_by_key = rows.where(isnotnull(KEY)).select(
        KEY, struct(*compared_columns).alias("stored")
    )

    expected = col("expected")
    actual = col("stored")
    differing_columns = matching_condition_names(
        {name: ~expected[name].eqNullSafe(actual[name]) for name in compared_columns}
    )
    state = (
        when(actual.isNull(), "missing")
        .when(isnull("in_source"), "orphan")
        .when(expected.isNull(), "unusable_source")
        .when(size("differing_columns") > 0, "drifted")
        .otherwise("in_sync")
    )
    return (
        source_by_key.join(target_by_key, KEY, "full")
        .where(expected.isNotNull() | actual.isNotNull())
        .withColumn(
            "differing_columns",
            when(expected.isNull() | actual.isNull(), array()).otherwise(
                differing_columns
            ),
        )
        .select(KEY, state.alias("state"), "differing_columns")
    )


def compare_with_backup(backup: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the keys added, removed or changed since a backup, along with the changed columns.

    Fingerprints from both sides are unioned and aggregated once: a column has changed if it has more than one
    distinct value for a key. This also handles duplicate keys in the backup.
    """
    fingerprints = [fingerprint(name).alias(name) for name in VALUE_COLUMNS]
    unioned = backup.select(
        KEY, lit(True).alias("backed_up"), *fingerprints
    ).unionByName(rows.select(KEY, lit(False).alias("backed_up"), *fingerprints))
    change_type = (
        when(bool_and("backed_up"), "removed")
        .when(bool_or("backed_up"), "changed")
        .otherwise("added")
    )
    differing_columns = matching_condition_names(
        {name: F.min(name) != F.max(name) for name in VALUE_COLUMNS}
    )
    per_key = unioned.where(isnotnull(KEY)).groupBy(KEY)
    diff = per_key.agg(
        change_type.alias("change"),
        when(change_type == "changed", differing_columns)
        .otherwise(array())
        .alias("changed_columns"),
    )
    return diff.where((col("change") != "changed") | (size("changed_columns") > 0))
