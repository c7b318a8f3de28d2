"""Wide table maintenance: register existing data, compact layers, and refresh search vectors."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from dossier.operators.search import with_search_vectors
from dossier.schema import SEARCH_VECTOR
from dossier.sources.wide_table import WideTable


def adopt(spark: SparkSession, parquet: str, target: str) -> None:
    """Initialize a wide table from existing Parquet files, which are referenced in place and never modified."""
    WideTable(spark, target).adopt(parquet)


def compact(spark: SparkSession, target: str, stop_words: Collection[str]) -> None:
    """Compact the wide table and backfill missing search vectors. Existing values are unchanged."""
    table = WideTable.existing(spark, target)
    fold(table, stop_words)
    table.publish()


def fold(table: WideTable, stop_words: Collection[str]) -> None:
    """Compact the layers into the base without publishing. Backfills search vectors for an external Parquet base."""
    table.fold(with_search_vectors(table.rows(), stop_words))


def write_layer(
    table: WideTable, df: DataFrame, stop_words: Collection[str]
) -> DataFrame:
    """Write the rows and their search vectors as a new layer, compacting the table when needed."""
    if table.needs_folding():
        fold(table, stop_words)
    written_df = table.add_layer(with_search_vectors(df, stop_words))
    if table.needs_buckets():
        fold(table, stop_words)
    return written_df


def refresh_vectors(
    spark: SparkSession, target: str, stop_words: Collection[str]
) -> None:
    """Recompute all stored search vectors. Required after the stop word list changes."""
    table = WideTable.existing(spark, target)
    table.fold(with_search_vectors(table.rows().drop(SEARCH_VECTOR), stop_words))
    table.publish()
