"""Steps of an upsert by key: deduplicate incoming rows, build the rows to write, and select the unchanged rows.

Upserted and unchanged rows are separate DataFrames. A job can therefore write the upserts first and then anti-join
the target table on their keys, which avoids shuffling its wide rows as long as the keys can be broadcast.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from dossier.functions.measures import timestamp_literal
from dossier.operators.skew import Measured, lookup_join, measure_size
from dossier.schema import DERIVED_COLUMNS, KEY, SEARCH_VECTOR

MAX_PUSHDOWN_KEYS = 200

# Narrow columns used to salt wide rows with duplicate or null keys.
_SALT_COLUMNS = ("created_at", "last_updated", "full_name")


def build_candidate_struct(document_column: str, carry: Sequence[str] = ()) -> Column:
    """Build a struct that sorts by document text, then by label with nulls last. Deduplication keeps the minimum."""
    return struct(document_column, isnull("label").alias("unlabelled"), "label", *carry)


def deduplicate_by_key(
    rows: DataFrame,
    document_column: str = "full_json",
    carry: Sequence[str] = DERIVED_COLUMNS,
) -> DataFrame:
    """Return one row per key, with the ``carry`` columns and the key's input row count as ``candidates``.

    Using an aggregate reduces hot keys map-side, before the shuffle.
    """
    deduplicated = rows.groupBy(KEY).agg(
        F.min(build_candidate_struct(document_column, carry)).alias("winner"),
        count("*").alias("candidates"),
    )
    return deduplicated.select(KEY, "winner.*", "candidates").drop("unlabelled")


def with_audit_timestamps(rows: DataFrame, now: datetime) -> DataFrame:
    """Set ``created_at`` and ``last_updated`` to ``now``."""
    return rows.withColumns(
        {"created_at": timestamp_literal(now), "last_updated": timestamp_literal(now)}
    )


def build_upsert_rows(incoming: DataFrame, target: DataFrame) -> DataFrame:
    """Return the ``incoming`` rows (one per key) with ``action`` set to inserted or updated.

    Updates preserve the existing row's ``created_at``. Only the key and that timestamp are read from the
    target table.
    """
    existing = target.groupBy(KEY).agg(
        F.min("created_at").alias("stored_at"), lit(True).alias("was_stored")
    )
    is_update = col("was_stored")
    merged = incoming.join(existing, KEY, "left").withColumns(
        {
            "created_at": when(is_update, col("stored_at")).otherwise(
                col("created_at")
            ),
            "action": when(is_update, "updated").otherwise("inserted"),
        }
    )
    return merged.drop("stored_at", "was_stored")


def exclude_keys(target: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Anti-join ``target`` with ``exclusions`` on the key, keeping null keys. ``exclusions`` is read twice."""
    return lookup_join(
        target, measure_size(exclusions.select(KEY)), [KEY], "left_anti", _SALT_COLUMNS
    )


def filter_by_keys(
    target: DataFrame, keys: Measured, spread_by: Sequence[str] = _SALT_COLUMNS
) -> DataFrame:
    """Return the target rows whose key is in ``keys``. Small key sets are pushed down to the scan as a filter."""
    if keys.rows <= MAX_PUSHDOWN_KEYS and keys.fits_broadcast:
        return target.where(
            col(KEY).isin([row[KEY] for row in keys.frame.dropna().collect()])
        )
    return lookup_join(target, keys, [KEY], "left_semi", spread_by)


def get_distinct_keys(rows: DataFrame) -> Measured:
    """Return the distinct keys. The input is read once to count them and again on every use."""
    return measure_size(rows.select(KEY).distinct())


def build_edited_rows(
    target_rows: DataFrame, edits: DataFrame, columns: Sequence[str], now: datetime
) -> DataFrame:
    """Build the rows to write by applying each key's latest edit (highest ``edit_id``) to ``columns``.

    ``target_rows`` holds the existing rows for the edited keys and supplies the remaining columns. The search vector
    is dropped because it may be stale.
    """
    edited_at = coalesce("edited_at", timestamp_literal(now)).alias("last_updated")
    latest_edit_expr = max_by(struct(edited_at, *columns), "edit_id")
    latest_edits = (
        edits.where(isnotnull(KEY)).groupBy(KEY).agg(latest_edit_expr.alias("edit"))
    )
    existing = target_rows.withColumn("was_stored", lit(True))
    edit = col("edit")
    is_update = col("was_stored")
    merged = latest_edits.join(existing, KEY, "left").withColumns(
        {
            **{name: edit[name] for name in (*columns, "last_updated")},
            "created_at": when(is_update, col("created_at")).otherwise(
                edit["last_updated"]
            ),
            "action": when(is_update, "updated").otherwise("inserted"),
        }
    )
    return merged.drop("edit", "was_stored", SEARCH_VECTOR)


def build_label_backfill_rows(
    target: DataFrame, usable_source: DataFrame, now: datetime
) -> DataFrame:
    """Backfill null target labels from the deduplicated source, returning only the updated rows."""
    source_labels = (
        deduplicate_by_key(usable_source, "profile", carry=())
        .where(isnotnull("label"))
        .select(KEY, "label")
    )
    unlabelled = target.where(isnull("label")).drop("label")
    return unlabelled.join(source_labels, KEY).withColumn(
        "last_updated", timestamp_literal(now)
    )
