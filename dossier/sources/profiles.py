"""Read the source table and its change feed for jobs that parse their documents."""

from pyspark.sql import DataFrame, SparkSession

from dossier import schema
from dossier.operators.skew import rebalance_scan
from dossier.sources.inputs import read_input
from dossier.sources.store import VersionedStore, is_published

PROFILES = "profiles"


def read_source(spark: SparkSession, location: str) -> DataFrame:
    """Read ``id``, ``profile`` and ``label`` from an input table or a store published by dump ingestion."""
    if not is_published(spark, location):
        return rebalance_scan(read_input(spark, location, schema.SOURCE_SCHEMA))
    store = VersionedStore(spark, location)
    if not store.has(PROFILES):
        raise LookupError(f"{location} holds no source table.")
    return rebalance_scan(store.read(PROFILES, schema.SOURCE_SCHEMA))


def read_changes(spark: SparkSession, location: str) -> DataFrame:
    """Read the entire change feed as a batch DataFrame."""
    return rebalance_scan(read_input(spark, location, schema.CHANGES_SCHEMA))
