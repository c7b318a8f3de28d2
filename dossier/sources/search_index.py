"""The published inverted index.

Every file is sorted by lexeme, so searches can skip data using Parquet page statistics. The index stays sharded by
document: writes need no shuffle, and high-frequency terms are spread evenly across shards.

An update appends the changed documents' posting lists under a new version and writes tombstones that mask their keys
in older lists. Once the tombstones are too large to broadcast and updates make up ``PRUNE_RATIO`` of the index, the
lists are compacted and the tombstones dropped, so that read cost doesn't grow with the full change history.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, explode, get, lit

from dossier.operators.changes import filter_newer_changes
from dossier.operators.index import FIELDS, KEYS_COLUMN, build_posting_lists
from dossier.operators.skew import Measured, measure_size
from dossier.schema import KEY
from dossier.sources.store import VersionedStore, is_published
from dossier.sources.wide_table import WideTable, read_wide

POSTINGS = "postings"
HIDDEN = "hidden"
APPLIED = "applied"
POSTING_SCHEMA = (
    f"field string, lexeme string, {KEYS_COLUMN} array<string>, version int"
)
TOMBSTONE_SCHEMA = f"{KEY} string, version int"
APPLIED_SCHEMA = f"{KEY} string, last_seq bigint"

PRUNE_RATIO = 0.05


class StaleIndexError(LookupError):
    """Raised when the wide table has been written to since it was last indexed."""


class SearchIndex(VersionedStore):
    """A store of ``postings``, tombstones (``hidden``) and, if it consumes the feed, each key's ``applied`` change."""

    # Each key appears about a hundred times per file, so the dictionary page must be large enough for all keys.
    parquet_options = {
        **VersionedStore.parquet_options,
        "parquet.dictionary.page.size": 16 * 1024 * 1024,
    }

    def lists(self) -> DataFrame:
        """Return current postings as ``field``, ``lexeme`` and ``original_ids``. Raises StaleIndexError if stale."""
        if target := self.notes.get("table"):
            if WideTable(self.spark, target).written_since(
                self.notes["write"], batch_jobs_only=self.has(APPLIED)
            ):
                raise StaleIndexError(
                    f"The index is behind {target}. Update the table's followers or build it again."
                )
        if not self.has(HIDDEN):
            return self.read(POSTINGS, POSTING_SCHEMA).drop("version")
        *older_parts, latest_part = self.locations(POSTINGS)
        read_postings = self.spark.read.schema(POSTING_SCHEMA).parquet
        live_df = self._surviving(read_postings(*older_parts)).select(
            "field", "lexeme", array(KEY).alias(KEYS_COLUMN)
        )
        return live_df.unionByName(read_postings(latest_part).drop("version"))

    def build(
        self, target: str, stop_words: Collection[str], fields: Sequence[str] = FIELDS
    ) -> None:
        """Build and publish an index of a wide table's current rows. For a published table, record its version."""
        self.notes = {
            "stop_words": sorted(filter(None, stop_words)),
            "fields": list(fields),
        }
        if is_published(self.spark, target):
            table = WideTable(self.spark, target)
            self.notes |= {"table": table.folder.location(), "write": table.version}
        self.rebuild(
            build_posting_lists(read_wide(self.spark, target), stop_words, fields)
        )

    def rebuild(self, postings_df: DataFrame) -> None:
        """Replace the entire index with the given posting lists and publish it."""
        self.clear(HIDDEN, APPLIED)
        self.replace(
            POSTINGS, self._versioned(postings_df).sortWithinPartitions("lexeme")
        )
        self.publish()

    def unapplied(self, changes_df: DataFrame, min_seq: Column) -> DataFrame:
        """Return the net changes newer than their key's indexed version. No input change may precede ``min_seq``."""
        return (
            filter_newer_changes(
                changes_df, self.read(APPLIED, APPLIED_SCHEMA), min_seq
            )
            if self.has(APPLIED)
            else changes_df
        )

    def update(self, changed_keys_df: DataFrame, postings_df: DataFrame) -> None:
        """Replace the changed keys' postings with ``postings_df`` and publish. Deleted keys have no new postings.

        Changes from the feed include ``last_seq``, which is recorded as applied.
        """
        if "last_seq" in changed_keys_df.columns:
            self.append(
                APPLIED, changed_keys_df.select(KEY, "last_seq"), merge=_get_max_per_key
            )
        self.append(
            HIDDEN, self._versioned(changed_keys_df.select(KEY)), merge=_get_max_per_key
        )
        self.append(
            POSTINGS,
            self._versioned(postings_df).sortWithinPartitions("lexeme"),
            merge=self._pruned,
        )
        update_ratio = 1 - self.folder.size(self.locations(POSTINGS)[0]) / self.size(
            POSTINGS
        )
        if update_ratio >= PRUNE_RATIO and not self._hidden().fits_broadcast:
            self.replace(POSTINGS, self._pruned(self.read(POSTINGS, POSTING_SCHEMA)))
            self.clear(HIDDEN)
        self.publish()

    def _versioned(self, df: DataFrame) -> DataFrame:
        return df.withColumn("version", lit(self.version + 1))

    def _hidden(self) -> Measured:
        return measure_size(
            self.read(HIDDEN, TOMBSTONE_SCHEMA).toDF("updated_key", "updated_in")
        )

    def _surviving(self, postings_df: DataFrame) -> DataFrame:
        """Explode posting lists to one row per key, dropping keys tombstoned by a later version."""
        is_stale = (col(KEY) == col("updated_key")) & (
            col("version") < col("updated_in")
        )
        exploded_df = postings_df.withColumn(KEY, explode(KEYS_COLUMN)).drop(
            KEYS_COLUMN
        )
        return exploded_df.join(self._hidden().for_join(), is_stale, "left_anti")

    def _pruned(self, postings_df: DataFrame) -> DataFrame:
        """Remove stale keys from posting lists. Each list is re-aggregated separately, so none ever grows."""
        live_df = self._surviving(
            postings_df.withColumn("list_name", get(KEYS_COLUMN, 0))
        )
        pruned_df = live_df.groupBy("lexeme", "field", "version", "list_name").agg(
            collect_set(KEY).alias(KEYS_COLUMN)
        )
        return pruned_df.drop("list_name").sortWithinPartitions("lexeme")


def _get_max_per_key(marks: DataFrame) -> DataFrame:
    return marks.groupBy(KEY).agg(F.max(marks.columns[1]).alias(marks.columns[1]))
