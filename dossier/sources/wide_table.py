"""The published wide table.

A job that changes most rows rewrites the table. One that changes few, such as a sync micro-batch, only appends a delta
layer with those rows, including their timestamps. Layers are merged on read: their keys are removed from the base and
their rows are added. Once large enough, they are compacted into the base. Merging never shuffles the base, because it
is bucketed as soon as the layers' keys are too large to broadcast.
"""

from datetime import datetime
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from dossier.functions.measures import as_utc
from dossier.operators.merge import filter_by_keys
from dossier.operators.skew import Measured, measure_size
from dossier.schema import (
    KEY,
    SEARCH_VECTOR,
    STORED_SCHEMA,
    WIDE_SCHEMA,
    MISSING_VECTORS_METADATA,
)
from dossier.sources.folders import Folder
from dossier.sources.inputs import read_input
from dossier.sources.keyed_store import BucketedStore
from dossier.sources.store import is_published

ROWS = "rows"
BARE_ROWS = "bare_rows"
LAYERS = "layers"
HISTORY = "history"
WRITTEN = "written"
REJECTED_CHANGES = "rejected_changes"
LAYER_SCHEMA = f"{STORED_SCHEMA}, deleted boolean, layer int"
HISTORY_SCHEMA = f"{KEY} string, seq bigint, deleted boolean, changed_at timestamp_ntz"

# The name of a write that applies the change feed. Any other name identifies a batch job.
FEED_WRITE = "feed"

# Layers are compacted into the base once they reach this fraction of its size.
FOLD_SHARE = 0.5


class WriteMetadata(NamedTuple):
    """Metadata for one write to the table. ``follows`` is the version of the preceding batch write, or 0."""

    version: int
    name: str
    at: str
    rewrote: bool
    follows: int


class WideTable(BucketedStore):
    """A store of base ``rows``, uncompacted delta ``layers`` and quarantine tables.

    ``history`` logs applied changes, without their documents, so that a late-arriving change can neither overwrite a
    row nor restore a deleted one. ``written`` points to the rows of the last write. A base without search vectors,
    such as one imported by ``adopt``, is stored as ``bare_rows``.
    """

    def __init__(self, spark: SparkSession, location: str, version: int | None = None):
        super().__init__(spark, location, version)
        if not self.version and (
            self.folder.is_file() or self.folder.matching("*.parquet")
        ):
            raise ValueError(
                f"{location} holds plain Parquet. Adopt it into a new location to write to it."
            )
        self._is_rewritten = self._has_new_layer = False

    def adopt(self, parquet: str) -> None:
        """Create a table from existing Parquet files, which are never copied or modified."""
        if self.version:
            raise FileExistsError(f"{self.folder.location()} already holds a table.")
        source_folder = Folder(self.spark, parquet)
        if not source_folder.exists():
            raise FileNotFoundError(source_folder.location())
        self.assign(BARE_ROWS, source_folder.location())
        self.publish()

    def rows(self, having: Measured | None = None) -> DataFrame:
        """Return current rows, optionally filtered to the keys in ``having``. ``bare_rows`` lack ``search_vector``."""
        lacks_vectors = self.has(BARE_ROWS)
        delta_keys = self._layered_keys()
        base_df = self.read_keyed(
            BARE_ROWS if lacks_vectors else ROWS,
            STORED_SCHEMA,
            having,
            lacking=delta_keys,
        )
        if not delta_keys:
            return base_df.drop(SEARCH_VECTOR) if lacks_vectors else base_df
        delta_df = self.read_keyed(LAYERS, LAYER_SCHEMA, having)
        if len(self.locations(LAYERS)) > 1:
            delta_df = _merge_layers(delta_df, delta_keys.fits_broadcast)
        delta_df = delta_df.where(~col("deleted")).select(*base_df.columns)
        if lacks_vectors:
            return delta_df.unionByName(base_df.drop(SEARCH_VECTOR), True).withMetadata(
                SEARCH_VECTOR, MISSING_VECTORS_METADATA
            )
        return base_df.unionByName(delta_df)

    def history(self) -> DataFrame:
        """Return the effective changes applied to the table."""
        return self.read(HISTORY, HISTORY_SCHEMA)

    def remember(self, events_df: DataFrame) -> DataFrame:
        """Append change events to the history and return the written rows."""

        def sort_by_seq(rows: DataFrame) -> DataFrame:
            return rows.sortWithinPartitions("seq")

        return self.append(HISTORY, sort_by_seq(events_df), merge=sort_by_seq)

    def forget_changes(self) -> None:
        """Clear layers, history and rejected changes before a rewrite that resets the history, such as a restore."""
        self.clear(LAYERS, HISTORY, REJECTED_CHANGES)

    def rewrite(self, rows: DataFrame) -> DataFrame:
        """Replace the table with ``rows``, which must include search vectors, and return the written rows."""
        self.clear(LAYERS, BARE_ROWS)
        written_df, self._is_rewritten = self.replace(ROWS, rows), True
        self.assign(WRITTEN, *self.locations(ROWS))
        return written_df

    def extend(self, rows: DataFrame) -> DataFrame:
        """Append unchanged rows, with their search vectors, after a rewrite and return the written rows."""
        return self.append(ROWS, rows, columns=STORED_SCHEMA)

    def add_layer(self, rows: DataFrame) -> DataFrame:
        """Append a layer that upserts ``rows`` by key, or deletes those marked ``deleted``. Return the written rows."""
        existing_keys = self._layered_keys()
        is_deleted = col("deleted") if "deleted" in rows.columns else lit(False)
        layer_df = rows.withColumns(
            {"deleted": is_deleted, "layer": lit(self.version + 1)}
        )
        written_df = self.append(
            LAYERS, layer_df, merge=_merge_layers, columns=LAYER_SCHEMA
        )
        key_stats = list(
            filter(None, [existing_keys, measure_size(written_df.select(KEY))])
        )
        self.notes["layered keys"] = [
            sum(stats.rows for stats in key_stats),
            sum(stats.size for stats in key_stats),
        ]
        self._has_new_layer = True
        if self._is_rewritten:
            self.clear(WRITTEN)
        else:
            self.assign(WRITTEN, self.locations(LAYERS)[-1])
        return written_df

    def fold(self, rows: DataFrame) -> None:
        """Compact the current ``rows``, with search vectors, into a bucketed base. This isn't recorded as a write."""
        self.replace_in_buckets(ROWS, rows)
        self.clear(LAYERS, BARE_ROWS)

    def needs_folding(self) -> bool:
        """Return whether the layers are large enough to justify compaction."""
        return self.has(LAYERS) and self.size(LAYERS) >= FOLD_SHARE * (
            self.size(ROWS) + self.size(BARE_ROWS)
        )

    def needs_buckets(self) -> bool:
        """Return whether the base needs bucketing to avoid a shuffle on read."""
        return (
            self.has(LAYERS)
            and not self._layered_keys().fits_broadcast
            and not self.buckets(ROWS)
        )

    def note_write(self, name: str, written_at: datetime) -> None:
        """Record the next version as a write by the named job, if it rewrote the table or added a layer."""
        if self._is_rewritten or self._has_new_layer:
            previous = self.last_write()
            last_batch_version = (
                (previous.follows if previous.name == FEED_WRITE else previous.version)
                if previous
                else 0
            )
            self.notes["write"] = WriteMetadata(
                self.version + 1,
                name,
                as_utc(written_at).isoformat(),
                self._is_rewritten,
                last_batch_version,
            )

    def last_write(self) -> WriteMetadata | None:
        """Return the latest write's metadata, or None if the table has only been imported by ``adopt``."""
        return WriteMetadata(*self.notes["write"]) if "write" in self.notes else None

    def written_rows(self) -> DataFrame:
        """Return the rows from the last write, including the keys it marked as ``deleted``."""
        return self.read(WRITTEN, LAYER_SCHEMA) if self.has(WRITTEN) else self.rows()

    def written_since(self, version: int, batch_jobs_only: bool = False) -> list[Self]:
        """Return a table snapshot for each write after ``version``, oldest first."""
        snapshots, snapshot = [], self
        while (write := snapshot.last_write()) and write.version > version:
            if not (batch_jobs_only and write.name == FEED_WRITE):
                snapshots.insert(0, self._as_of(write.version))
            snapshot = self._as_of(
                write.follows if batch_jobs_only else write.version - 1
            )
        return snapshots

    def _as_of(self, version: int) -> Self:
        return type(self)(self.spark, self.folder.location(), version)

    def _layered_keys(self) -> Measured | None:
        if not self.has(LAYERS):
            return None
        return Measured(self.read(LAYERS, f"{KEY} string"), *self.notes["layered keys"])


def read_wide(
    spark: SparkSession, location: str, having: Measured | None = None
) -> DataFrame:
    """Read a published, plain Parquet or catalog wide table, optionally filtered to the keys in ``having``."""
    if is_published(spark, location):
        return WideTable(spark, location).rows(having)
    wide_df = read_input(spark, location, WIDE_SCHEMA)
    return filter_by_keys(wide_df, having) if having else wide_df


def _merge_layers(layers: DataFrame, keys_fit_broadcast: bool = False) -> DataFrame:
    """Deduplicate across layers, keeping the rows from each key's latest layer."""
    grouped = layers.groupBy(col(KEY).alias("repeated_key"))
    layer_ranges_df = grouped.agg(
        F.min("layer").alias("first"), F.max("layer").alias("last")
    )
    duplicates_df = layer_ranges_df.where(col("first") < col("last")).drop("first")
    is_superseded = (col(KEY) == col("repeated_key")) & (col("layer") < col("last"))
    return layers.join(
        broadcast(duplicates_df) if keys_fit_broadcast else duplicates_df,
        is_superseded,
        "left_anti",
    )
