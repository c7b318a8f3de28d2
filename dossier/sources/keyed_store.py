"""Published tables that can be filtered by key sets without shuffling the table.

Small key sets are broadcast. Large ones require a bucketed table, so that only the keys are shuffled. Spark supports
bucketing only for catalog tables, so the directory is temporarily registered under a random table name while a read
or write is set up. The table is external, so dropping it does not delete the files.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from dossier.operators.merge import filter_by_keys
from dossier.operators.skew import (
    Measured,
    find_hot_keys,
    is_hot_key,
    lookup_join,
    get_shuffle_partitions,
)
from dossier.schema import KEY
from dossier.sources.inputs import empty_dataframe
from dossier.sources.store import VersionedStore


class BucketedStore(VersionedStore):
    """Store that records each bucketed table's directory and bucket count in its ``notes`` metadata."""

    def replace_in_buckets(self, table_name: str, df: DataFrame) -> None:
        """Overwrite the table with ``df``, bucketed by key.

        Hot keys, including null, are written to a separate unbucketed directory to avoid bucket skew.
        """
        hot_keys = find_hot_keys(df, [KEY])
        path = self.new_part(table_name)
        num_buckets = get_shuffle_partitions(df)
        writer = (
            df.where(~is_hot_key([KEY], hot_keys))
            .repartition(num_buckets, KEY)
            .write.bucketBy(num_buckets, KEY)
            .sortBy(KEY)
        )
        with _temporary_table(self.spark) as temp_table:
            writer.saveAsTable(temp_table, "parquet", path=path, **self.parquet_options)
        self.assign(table_name, path)
        self.notes[f"buckets of {table_name}"] = [path.rpartition("/")[2], num_buckets]
        if hot_keys:
            self.append(table_name, df.where(is_hot_key([KEY], hot_keys)))

    def buckets(self, table_name: str) -> int:
        """Return the bucket count of the table's first directory, or 0 if it is not bucketed."""
        bucketed_dir, num_buckets = self.notes.get(
            f"buckets of {table_name}", (None, 0)
        )
        return (
            num_buckets
            if any(
                path.endswith(f"/{bucketed_dir}")
                for path in self.locations(table_name)[:1]
            )
            else 0
        )

    def read_keyed(
        self,
        table_name: str,
        schema_ddl: str,
        having: Measured | None = None,
        lacking: Measured | None = None,
    ) -> DataFrame:
        """Read the rows whose key is in ``having`` and not in ``lacking``. Both filters are optional."""
        key_filters = [
            (keys, join_type)
            for keys, join_type in ((having, "left_semi"), (lacking, "left_anti"))
            if keys
        ]
        paths = self.locations(table_name)
        dfs = [empty_dataframe(self.spark, schema_ddl)]
        if self.buckets(table_name) and not all(
            keys.fits_broadcast for keys, _ in key_filters
        ):
            df = self._read_buckets(paths.pop(0), schema_ddl, self.buckets(table_name))
            for keys, join_type in key_filters:
                df = df.join(
                    (
                        keys.for_join()
                        if keys.fits_broadcast
                        else keys.frame.hint("shuffle_hash")
                    ),
                    KEY,
                    join_type,
                )
            dfs.append(df)
        if paths:
            df = (
                self.spark.read.schema(schema_ddl)
                .parquet(*paths)
                .select("*", "_metadata.row_index")
            )
            if having:
                df = filter_by_keys(df, having, spread_by=["row_index"])
            if lacking:
                df = lookup_join(
                    df, lacking, [KEY], "left_anti", spread_by=["row_index"]
                )
            dfs.append(df.drop("row_index"))
        return reduce(DataFrame.unionByName, dfs[1:] or dfs)

    def _read_buckets(self, path: str, schema_ddl: str, num_buckets: int) -> DataFrame:
        escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
        with _temporary_table(self.spark) as temp_table:
            storage_clause = f"USING parquet CLUSTERED BY ({KEY}) INTO {num_buckets} BUCKETS LOCATION '{escaped_path}'"
            self.spark.sql(f"CREATE TABLE {temp_table} ({schema_ddl}) {storage_clause}")
            return self.spark.table(temp_table)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"dossier_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
