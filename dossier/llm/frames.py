"""DataFrame helpers shared by the corpus operators: checkpointing, Bloom-filtered joins and row numbering."""

import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    floor,
    lit,
    log2,
    make_valid_utf8,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from dossier.llm.arrays import iter_row_slices
from dossier.llm.bloom import build_bloom_filter
from dossier.operators.skew import (
    Measured,
    lookup_join,
    materialize,
    removing_steps,
    get_shuffle_partitions,
)
from dossier.session import overridden

_MIN_ROWS_PER_TASK = 64

Kernel = Callable[[pa.Array], pa.Array]


class CheckpointedTable(Measured):
    """A table with a known row count, stored in the shared checkpoint directory."""

    @property
    def fits_broadcast(self) -> bool:
        """Also apply the session's broadcast threshold, since executors hold text batches and Python workers too."""
        threshold = self.frame.sparkSession.conf.get(
            "spark.sql.autoBroadcastJoinThreshold"
        )
        number, unit = re.fullmatch(
            r"(-?\d+)([kmgtp]?)b?", threshold.strip().lower()
        ).groups()
        return super().fits_broadcast and self.size <= int(
            number
        ) * 1024 ** " kmgtp".index(unit or " ")

    @property
    def python_tasks(self) -> int:
        """Number of tasks for expensive per-row work. AQE would size the partitions by bytes alone."""
        return min(
            get_shuffle_partitions(self.frame), self.rows // _MIN_ROWS_PER_TASK + 1
        )


def written(df: DataFrame) -> CheckpointedTable:
    """Materialize a DataFrame to a checkpoint that survives executor loss."""
    with eager_shuffle_cleanup(df.sparkSession):
        return CheckpointedTable(**vars(materialize(df)))


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which writes delete their shuffle files on completion instead of waiting for GC."""
    return overridden(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def row_key() -> Column:
    """Build a join key for corpus rows that works even with null or duplicate ids."""
    return struct(
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def map_slices(
    values: Column, kernel_factory: Callable[[], Kernel], return_type: str
) -> Column:
    """Compute one result per non-null text or list, slice by slice. Each task calls ``kernel_factory`` once."""

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for batch in batches:
            yield from (
                kernel(batch[row_slice]) for row_slice in iter_row_slices(batch)
            )

    return arrow_udf(compute, return_type)(values)


def matching(
    df: DataFrame, table: Measured, on: str, spread_by: Sequence[str] = ()
) -> DataFrame:
    """Inner join that shuffles only the rows passing a Bloom filter, or none if ``table`` can be broadcast.

    Pass ``spread_by`` if the join key may be skewed; hot keys are then salted by these columns.
    """
    if not table.fits_broadcast:
        df, _ = build_bloom_filter(table, xxhash64(on)).split(df, xxhash64(on))
    return (
        lookup_join(df, table, [on], "inner", spread_by)
        if spread_by
        else df.join(table.for_join(), on)
    )


def prefiltered_join(
    df: DataFrame, table: Measured, on: str, how: str = "left"
) -> DataFrame:
    """Left or anti join that avoids shuffling most unmatched rows, at the cost of scanning ``df`` twice."""
    if table.fits_broadcast:
        return df.join(table.for_join(), on, how)
    candidates, unmatched = build_bloom_filter(table, xxhash64(on)).split(
        df, xxhash64(on)
    )
    return candidates.join(table.for_join(), on, how).unionByName(
        unmatched, allowMissingColumns=True
    )


def anti_join_keys(docs: DataFrame, key: Column, excluded: Measured) -> DataFrame:
    """Return the rows whose key is not in the single-column table ``excluded``, with all their columns."""
    keyed = docs.select(struct("*").alias("doc"), key.alias("key"))
    return prefiltered_join(
        keyed, excluded.select(excluded.frame[0].alias("key")), "key", "anti"
    ).select("doc.*")


def with_group_row_number(
    df: DataFrame, output_col: str, group_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Add a zero-based row number within each value of ``group_col``, a non-null integer column.

    Rows are range-partitioned, so a group can be of any size. Only the last group of a partition can continue into the
    next one, so just one count per partition is collected to the driver.
    """
    ranged = written(
        df.repartitionByRange(group_col, *order_by).withColumn(
            "range", spark_partition_id()
        )
    ).frame
    counts = ranged.groupBy("range", group_col).count()
    last_groups = sorted(
        counts.groupBy("range").agg(F.max(struct(group_col, "count"))).collect()
    )
    offset_rows, running_counts = [], Counter()
    for (_, (last_group, count)), (next_partition, _) in pairwise(last_groups):
        running_counts[last_group] += count
        offset_rows.append(
            {
                "range": next_partition,
                group_col: last_group,
                "carried": running_counts[last_group],
            }
        )
    schema = pa.schema(
        {"range": pa.int32(), group_col: pa.int64(), "carried": pa.int64()}
    )
    offsets = df.sparkSession.createDataFrame(pa.Table.from_pylist(offset_rows, schema))
    index = (
        zeroifnull("carried")
        + row_number().over(Window.partitionBy("range", group_col).orderBy(*order_by))
        - 1
    )
    return ranged.join(broadcast(offsets), ["range", group_col], "left").select(
        *df.columns, index.alias(output_col)
    )


def most_frequent(partial_counts: DataFrame, item_col: str, limit: int) -> pa.Array:
    """Return up to ``limit`` items with the highest total ``count``, excluding those that occur only once.

    A sort with a limit would send that many rows from every task to a single one. Instead, the totals are bucketed on a
    log scale, eight buckets per doubling, and as many whole buckets are selected as fit within the limit.
    """
    totals = (
        partial_counts.groupBy(item_col)
        .agg(F.sum("count").alias("count"))
        .where("count > 1")
    )
    with removing_steps():
        bucketed = written(
            totals.select(item_col, floor(8 * log2("count")).alias("class"))
        ).frame
        bucket_sizes = dict(
            sorted(bucketed.groupBy("class").count().collect(), reverse=True)
        )
        selected = [
            bucket
            for bucket, total in zip(bucket_sizes, accumulate(bucket_sizes.values()))
            if total <= limit
        ]
        return (
            bucketed.where(col("class").isin(selected))
            .toArrow()[item_col]
            .combine_chunks()
        )
