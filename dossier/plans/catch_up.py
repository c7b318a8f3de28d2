"""Merge changes into the wide table from a streaming micro-batch or a full backlog."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from dossier import schema
from dossier.functions.documents import DOCUMENT_COLUMN
from dossier.operators.changes import (
    change_events,
    summarize_changes_by_key,
    first_seq,
    is_effective,
    filter_unrecorded_entries,
    resolve_row_state,
)
from dossier.operators.flatten import flatten
from dossier.operators.screening import screen
from dossier.operators.search import with_search_vectors
from dossier.operators.skew import (
    Measured,
    lookup_join,
    materialize,
    input_split_id,
    removing_steps,
)
from dossier.plans.followers import publish_write
from dossier.plans.maintenance import write_layer
from dossier.schema import KEY
from dossier.session import run_concurrently
from dossier.sources.inputs import read_input
from dossier.sources.profiles import read_changes
from dossier.sources.wide_table import FEED_WRITE, REJECTED_CHANGES, WRITTEN, WideTable

EFFECTS = "effects"
EFFECT_SCHEMA = f"{KEY} string, effect string, last_seq bigint, effective_changes bigint, full_name string, label string"


def apply_backlog(
    spark: SparkSession, feed: str, target: str, stop_words: Collection[str]
) -> DataFrame:
    """Merge an entire change feed into the wide table in one batch and return the net effect on each key.

    Keys whose latest change was already applied, by this job or by the stream, are skipped. The effects are
    published with the table, so a rerun with no new changes returns them again.
    """
    table = WideTable(spark, target)
    sequence_numbers = read_input(spark, feed, schema.CHANGES_SCHEMA).select("seq")
    has_written = merge_changes(
        table, read_changes(spark, feed), first_seq(sequence_numbers), stop_words
    )
    if has_written:
        table.assign(EFFECTS, *table.locations(WRITTEN))
    publish_write(table, FEED_WRITE)
    effects = table.read(EFFECTS, EFFECT_SCHEMA).where(isnotnull("effect"))
    return (
        effects
        if has_written
        else effects.join(sequence_numbers, col("last_seq") == col("seq"), "left_semi")
    )


def merge_changes(
    table: WideTable, changes: DataFrame, start_seq: Column, stop_words: Collection[str]
) -> bool:
    """Write an unpublished layer of the rows changed from ``start_seq`` onward. Return whether any change was new.

    Changes are read and validated once. Those with no effect are quarantined. The rest are appended, without their
    documents, to the table's history, which determines each key's final state. Only the latest change for each key
    is flattened into a row.
    """
    with removing_steps():
        validated = materialize(screen(changes).drop(DOCUMENT_COLUMN)).frame
        effective_changes = validated.where(is_effective())
        history = table.history().where(col("seq") >= start_seq)
        quarantine = table.read(REJECTED_CHANGES, "seq bigint")
        rejected = filter_unrecorded_entries(
            validated.where(~is_effective()).distinct(), quarantine, start_seq
        )
        new_events, _ = run_concurrently(
            table.spark,
            lambda: table.remember(
                filter_unrecorded_entries(
                    change_events(effective_changes), history, start_seq
                )
            ),
            lambda: table.append(REJECTED_CHANGES, rejected),
        )
        key_summaries = materialize(summarize_changes_by_key(new_events, history))
        if not key_summaries.rows:
            return False
        row_states = resolve_row_state(
            key_summaries,
            new_events.unionByName(history),
            table.rows(having=key_summaries.select(KEY)),
        )
        row_states = materialize(row_states, flag="is_redated")
        rows = with_search_vectors(
            _flatten_latest_changes(effective_changes, row_states), stop_words
        )
        if row_states.flagged:
            rows = rows.unionByName(
                _correct_created_at(table, row_states, stop_words),
                allowMissingColumns=True,
            )
        write_layer(table, rows, stop_words)
    return True


def _flatten_latest_changes(
    effective_changes: DataFrame, row_states: Measured
) -> DataFrame:
    payload_columns = (
        when(col("op") != "DELETE", col(name)).alias(name)
        for name in ("profile", "label")
    )
    payloads = effective_changes.select(col("seq").alias("last_seq"), *payload_columns)
    latest_changes = lookup_join(
        payloads,
        row_states.where(isnotnull("effect")),
        ["last_seq"],
        "inner",
        [input_split_id()],
    )
    return flatten(latest_changes.drop("is_redated").distinct())


def _correct_created_at(
    table: WideTable, row_states: Measured, stop_words: Collection[str]
) -> DataFrame:
    """Return corrected rows for keys where a late-arriving change alters ``created_at`` without replacing the row."""
    corrections = row_states.where(col("is_redated")).select(
        KEY, "created_at", "first_seq", "deleted"
    )
    existing_rows = with_search_vectors(
        table.rows(having=corrections.select(KEY)), stop_words
    )
    return existing_rows.drop("created_at", "first_seq").join(
        corrections.for_join(), KEY
    )
