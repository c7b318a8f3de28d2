"""Audits that replay the change feed over the stored table: what each update changed, and what was left stale."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from dossier.functions.measures import fingerprint, matching_condition_names
from dossier.operators.changes import (
    MIN_SEQ,
    deletes,
    effective_changes,
    descending_seq_key,
)
from dossier.operators.flatten import flatten
from dossier.operators.screening import is_usable, screen
from dossier.operators.skew import materialize, with_previous_value
from dossier.schema import KEY, VALUE_COLUMNS


def replay_changes(
    changes: DataFrame, rows: DataFrame, watched: Mapping[str, Column]
) -> DataFrame:
    """One row per effective change: the key, the change as ``after``, and the key's event ``before`` it, if any.

    Both are structs of ``seq``, ``op`` and the ``watched`` values. Stored rows enter the replay as inserts without a
    ``seq``, ahead of all changes.
    """
    values = [value.alias(name) for name, value in watched.items()]
    written = flatten(effective_changes(changes)).select(KEY, "seq", "op", *values)
    stored = rows.where(isnotnull(KEY)).select(KEY, lit("INSERT").alias("op"), *values)
    events = materialize(
        written.distinct().unionByName(stored, allowMissingColumns=True)
    )
    states = events.select(KEY, struct("seq", "op", *watched).alias("after"))
    replayed = with_previous_value(
        states, "after", "before", KEY, order=coalesce("after.seq", lit(MIN_SEQ))
    )
    return replayed.where(isnotnull("after.seq"))


def replay_updates(
    changes: DataFrame, rows: DataFrame, watched: Mapping[str, Column]
) -> DataFrame:
    """The part of the ``replay`` in which a change overwrites a row."""
    return replay_changes(changes, rows, watched).where(
        _row_exists_after("before") & _row_exists_after("after")
    )


def _row_exists_after(event: str) -> Column:
    return coalesce(col(event)["op"] != "DELETE", lit(False))


def find_conflicts(changes: DataFrame, rows: DataFrame) -> DataFrame:
    """The changes that don't fit the table they meet: inserts onto a row, and updates or deletes without one.

    The sync takes them all the same, but each shows that an earlier change was lost or unusable, or that the table
    was already out of step. ``previous_seq`` is the key's effective change before it, if any.
    """
    had_row = _row_exists_after("before")
    inserts = col("after.op") == "INSERT"
    conflict = when(had_row, "row_exists").otherwise("row_missing").alias("conflict")
    unfitting = replay_changes(changes, rows, {}).where(had_row == inserts)
    return unfitting.select(
        "after.seq", KEY, "after.op", conflict, col("before.seq").alias("previous_seq")
    )


def changed_columns(changes: DataFrame, rows: DataFrame) -> DataFrame:
    """For every update of a wide row, the columns it changed. Only fingerprints of the values are shuffled."""
    before, after = col("before"), col("after")
    differing = matching_condition_names(
        {name: before[name] != after[name] for name in VALUE_COLUMNS}
    )
    return replay_updates(
        changes, rows, {name: fingerprint(name) for name in VALUE_COLUMNS}
    ).select(
        "after.seq",
        KEY,
        before["seq"].alias("previous_seq"),
        differing.alias("changed_columns"),
    )


def count_label_transitions(changes: DataFrame, rows: DataFrame) -> DataFrame:
    """Per pair of labels: the updates that moved a row between them, and those that left its document alone."""
    replayed = replay_updates(
        changes, rows, {"label": col("label"), "document": fingerprint("full_json")}
    )
    before, after = col("before"), col("after")
    moves = replayed.where(~before["label"].eqNullSafe(after["label"]))
    return moves.groupBy(
        before["label"].alias("old_label"), after["label"].alias("new_label")
    ).agg(
        count("*").alias("moves"),
        count_distinct(KEY).alias("profile_count"),
        count_if(before["document"] == after["document"]).alias("label_only_moves"),
    )


def versions(changes: DataFrame) -> DataFrame:
    """Every row that the feed wrote, with its job, its label and the time for which it was the current one.

    ``valid_to`` is the commit time of the key's next effective change, and ``ended_by`` says whether that was an
    update or a deletion. Both are null for a row that is still current.
    """
    kept = ("current_company", "current_title_from_workexp", "label")
    effective = flatten(effective_changes(changes))
    ending = struct(
        "changed_at", when(deletes(), "deletion").otherwise("update").alias("kind")
    )
    events = materialize(
        effective.select(KEY, "seq", "op", "changed_at", *kept)
        .distinct()
        .withColumn("own", ending)
    )
    followed = with_previous_value(
        events, "own", "next", KEY, order=descending_seq_key()
    )
    return followed.where(~deletes()).select(
        KEY,
        "seq",
        *kept,
        col("changed_at").alias("valid_from"),
        col("next.changed_at").alias("valid_to"),
        col("next.kind").alias("ended_by"),
    )


def find_stale_keys(changes: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows that survive the sync although a later update of theirs was unusable or gave them another id.

    Only the latest event of each kind matters to a key, so this is a single aggregation and no join.
    """

    def event(key: Column, kind: Column) -> Column:
        return struct(key.alias(KEY), kind.alias("kind"))

    def latest(kind: str) -> Column:
        return F.max(when(col("kind") == kind, col("seq")))

    own = event(
        col(KEY),
        when(deletes(), "removal")
        .when(is_usable(), "write")
        .otherwise("unusable_update"),
    )
    left_behind = event(
        when(~deletes() & (col("id") != col("old_id")), col("old_id")),
        lit("id_changed"),
    )
    events = screen(changes).select("seq", inline(array(own, left_behind)))
    events = events.unionByName(
        rows.select(KEY, lit("stored").alias("kind")), allowMissingColumns=True
    )

    exists = bool_or(col("kind").isin("stored", "write"))
    stale_seq = greatest(latest("unusable_update"), latest("id_changed"))
    per_key = events.where(isnotnull(KEY)).groupBy(KEY)
    verdicts = per_key.agg(
        latest("write").alias("last_seq"),
        stale_seq.alias("stale_seq"),
        when(stale_seq == latest("id_changed"), "id_changed")
        .otherwise("unusable_update")
        .alias("reason"),
        when(latest("removal").isNull(), exists)
        .otherwise(latest("write") > latest("removal"))
        .alias("survives"),
    )
    is_outdated = col("stale_seq") > coalesce("last_seq", lit(MIN_SEQ))
    return verdicts.where(col("survives") & is_outdated).drop("survives")
