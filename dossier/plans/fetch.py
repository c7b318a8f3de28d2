"""Look up wide table rows by key, for example to verify a write."""

from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from dossier.operators.merge import get_distinct_keys
from dossier.operators.skew import with_row_numbers
from dossier.schema import KEY, WIDE_COLUMNS
from dossier.sources.wide_table import read_wide


def fetch_rows(
    spark: SparkSession, target: str, keys: str | Collection[str | None] | DataFrame
) -> DataFrame:
    """Return the rows for the given keys, with a ``position`` column numbering them in key order.

    ``keys`` is a single key, a collection of keys or a DataFrame with an ``original_id`` column. Keys are
    deduplicated and must match exactly. Null and unknown keys return no rows.
    """
    if not isinstance(keys, DataFrame):
        keys = spark.createDataFrame(
            pa.table(
                {KEY: pa.array([keys] if isinstance(keys, str) else keys, pa.string())}
            )
        )
    lookup_keys = get_distinct_keys(keys.dropna(subset=KEY))
    rows = read_wide(spark, target, having=lookup_keys)
    return with_row_numbers(rows, "position", KEY, like=lookup_keys).select(
        "position", *WIDE_COLUMNS
    )
