"""The rules of the sync: which changes count, what became of each, and their net effect per key.

``seq`` alone orders changes, and rows with the same ``seq`` are copies. Since the change with the greatest ``seq``
decides a key, arrival order, lateness and repeated deliveries don't alter the result. Conditions that depend on
the document expect changes that went through ``screen``.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    when,
)

from dossier.operators.flatten import scalar
from dossier.operators.screening import is_usable, screen
from dossier.operators.skew import Measured, lookup_join
from dossier.schema import KEY

MIN_SEQ = -(2**63)


@cache
def deletes() -> Column:
    """Whether a change is a deletion. Any other operation is a write."""
    return col("op") == "DELETE"


@cache
def syncs() -> Column:
    """Whether a change writes a wide row."""
    return ~deletes() & is_usable()


@cache
def is_effective() -> Column:
    """Whether a change writes or deletes. A deletion needs only a key, whatever its document holds."""
    return isnotnull(KEY) & (deletes() | is_usable())


@cache
def outcome() -> Column:
    """What the sync does with a change. One with nothing to sync is skipped; one with a faulty document failed."""
    return (
        when(isnull(KEY), "skipped")
        .when(deletes(), "deleted")
        .when(is_usable(), "synced")
        .when(col("status").isin("null_profile", "empty_profile"), "skipped")
        .otherwise("failed")
    )


def descending_seq_key() -> Column:
    """A number that falls as ``seq`` rises. Unlike a negation, it can't overflow."""
    return bitwise_not("seq")


def effective_changes(changes: DataFrame) -> DataFrame:
    """The changes that write or delete, with their key. Leaving out the others first, none can hide a good one."""
    return screen(changes).where(is_effective())


def compute_net_changes(
    effective: DataFrame, carry: Sequence[str] = ("profile", "label")
) -> DataFrame:
    """One row per key: whether it ends up ``deleted``, and else the ``carry`` columns of its last effective change.

    As an aggregate, this reduces a key that changes very often in the map tasks.
    """
    return effective.groupBy(KEY).agg(
        F.max("seq").alias("last_seq"),
        max_by(deletes(), "seq").alias("deleted"),
        *(max_by(when(~deletes(), col(name)), "seq").alias(name) for name in carry),
    )


def change_events(effective: DataFrame) -> DataFrame:
    """The distinct effective changes without their documents."""
    return effective.select(
        KEY, "seq", deletes().alias("deleted"), "changed_at"
    ).distinct()


def summarize_changes_by_key(new: DataFrame, earlier: DataFrame) -> DataFrame:
    """For each key with ``new`` events: their number, its last event and whether that is new, and its last deletion."""
    events = new.withColumn("is_new", lit(True)).unionByName(
        earlier.withColumn("is_new", lit(False))
    )
    tallies = events.groupBy(KEY).agg(
        count_if("is_new").alias("effective_changes"),
        F.max("seq").alias("last_seq"),
        max_by("changed_at", "seq").alias("last_updated"),
        *(max_by(name, "seq").alias(name) for name in ("deleted", "is_new")),
        F.max(when(col("deleted"), col("seq"))).alias("deleted_by"),
    )
    return tallies.where(col("effective_changes") > 0)


def resolve_row_state(
    tallies: Measured, events: DataFrame, stored: DataFrame
) -> DataFrame:
    """Give the tallied keys their ``created_at``, and the ``effect`` of their last event if that is new.

    A row dates from the first write after its key's last deletion, which is its ``first_seq``; one that no change
    created or deleted keeps its date. ``events`` need reach back only to the oldest new one, since the ``stored`` row
    sums up what came before. A row ``is_redated`` if a late event alters nothing but its date.
    """
    writes = lookup_join(
        events.where("NOT deleted"),
        tallies.select(KEY, "deleted_by"),
        [KEY],
        "inner",
        ["seq"],
    )
    births = writes.where("deleted_by IS NULL OR seq > deleted_by").groupBy(KEY)
    births = births.agg(
        F.min("seq").alias("born_by"), min_by("changed_at", "seq").alias("born_at")
    )
    before = stored.groupBy(KEY).agg(
        F.min("created_at").alias("stored_at"),
        F.min("first_seq").alias("stored_by"),
        lit(True).alias("was_stored"),
    )
    deleted = col("deleted")
    was_stored = col("was_stored")
    is_new = col("is_new")
    outlives_deletions = isnull("deleted_by") | (col("stored_by") > col("deleted_by"))
    is_first = isnull("stored_by") | (col("stored_by") <= col("born_by"))
    keeps_date = (was_stored & outlives_deletions & is_first).eqNullSafe(True)
    effect = (
        when(deleted & was_stored, "deleted")
        .when(deleted, "none")
        .when(was_stored, "updated")
        .otherwise("inserted")
    )
    joined = tallies.frame.join(births, KEY, "left").join(before, KEY, "left")
    return joined.select(
        *(KEY, "effective_changes", "last_seq", "last_updated", "deleted"),
        when(keeps_date, col("stored_at"))
        .otherwise(col("born_at"))
        .alias("created_at"),
        when(keeps_date, col("stored_by")).otherwise(col("born_by")).alias("first_seq"),
        when(is_new, effect).alias("effect"),
        (~is_new & ~deleted & was_stored & ~keeps_date).alias("is_redated"),
    )


def outcomes(changes: DataFrame) -> DataFrame:
    """One log entry per distinct change: synced, deleted, skipped or failed, and why."""
    entries = screen(changes).select(
        "seq",
        "op",
        KEY,
        outcome().alias("outcome"),
        when(~is_effective(), col("status")).alias("reason"),
        when(syncs(), scalar("full_name")).alias("full_name"),
        when(syncs(), coalesce("label", lit("none"))).alias("label_note"),
    )
    return entries.distinct()


def earliest(arrivals: DataFrame, order: Column | str) -> Column:
    """The smallest ``order`` among the arrivals, as a bound on what they need to be compared with.

    Such a bound reaches the Parquet scan of a written log, so the cost of recognising repeats follows how late
    changes are and not how long the log has grown.
    """
    return arrivals.agg(F.min(order)).scalar()


def first_seq(changes: DataFrame) -> Column:
    """The ``earliest`` of some changes as a constant, so that a job which uses it often computes it once."""
    return lit(changes.agg(F.min("seq")).first()[0]).cast("bigint")


def filter_unrecorded_entries(
    entries: DataFrame, recorded: DataFrame, since: Column
) -> DataFrame:
    """The entries, none of them older than ``since``, whose ``seq`` a written log lacks."""
    return entries.join(
        recorded.where(col("seq") >= since).select("seq"), "seq", "left_anti"
    )


def filter_newer_changes(
    changes: DataFrame, applied: DataFrame, since: Column, order: str = "last_seq"
) -> DataFrame:
    """The net changes, none older than ``since``, that come later by ``order`` than all ``applied`` to their key."""
    rivals = (
        applied.where(col(order) >= since)
        .select(KEY, order)
        .toDF("applied_key", "applied_order")
    )
    is_outranked = (col(KEY) == col("applied_key")) & (
        col(order) <= col("applied_order")
    )
    return changes.join(rivals, is_outranked, "left_anti")
