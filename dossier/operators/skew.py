"""Skew-resistant joins, windows and rankings for data where one key has a large share of the rows."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from functools import partial, reduce
from operator import add

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    greatest,
    isnotnull,
    last,
    lit,
    max_by,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from dossier.session import scratch_root
from dossier.sources.folders import Folder

# A DataFrame is broadcast only if its measured, uncompressed size is within this limit.
BROADCAST_BYTES = 64 * 1024 * 1024
_BYTES_PER_FIELD = 16

# A key with no more rows than this is never worth splitting.
MIN_HOT_ROWS = 1000

_SAMPLES_PER_HOT_KEY = 20
_SAMPLES_PER_RANGE = 100
_TASKS_PER_SPLIT = 8

_cleanup_callbacks: ContextVar[list[Callable[[], None]]] = ContextVar("removals")


@dataclass(frozen=True)
class Measured:
    """A DataFrame with its row count and size in bytes. ``flagged`` counts the rows that met a condition."""

    frame: DataFrame
    rows: int
    size: int
    flagged: int = 0

    @property
    def fits_broadcast(self) -> bool:
        """Whether the DataFrame is small enough to broadcast."""
        return self.size <= BROADCAST_BYTES

    def for_join(self) -> DataFrame:
        """Return the DataFrame with a broadcast hint if it is small, or a sort-merge join hint otherwise."""
        return (
            broadcast(self.frame) if self.fits_broadcast else self.frame.hint("merge")
        )

    def select(self, *columns: Column | str) -> "Measured":
        """Select and optionally rename a subset of the columns. The measured size remains an upper bound."""
        return replace(self, frame=self.frame.select(*columns))

    def where(self, condition: Column) -> "Measured":
        """Filter the rows. The measured counts and size remain upper bounds."""
        return replace(self, frame=self.frame.where(condition))


def measure_size(frame: DataFrame) -> Measured:
    """Measure the row count and size of a DataFrame that is cheap to recompute."""
    return Measured(frame, *frame.agg(*_size_metrics(frame)).first())


def materialize(frame: DataFrame, flag: str | None = None) -> Measured:
    """Write a DataFrame to the shared checkpoint folder to truncate its lineage, measuring it during the write.

    ``flag`` names a boolean column whose true values are also counted.
    """
    spark = frame.sparkSession
    observation = Observation()
    folder = Folder(spark, scratch_root(spark))
    location = folder.fresh("step")
    _cleanup_callbacks.get([]).append(partial(folder.discard, location))
    flag_metrics = [count_if(flag).alias("flagged")] if flag else []
    frame.observe(observation, *_size_metrics(frame), *flag_metrics).write.parquet(
        location, compression="zstd"
    )
    return Measured(
        spark.read.schema(frame.schema).parquet(location), **observation.get
    )


@contextmanager
def removing_steps(but_the_last: bool = False) -> Iterator[None]:
    """On exit, delete the checkpoints that this thread materialized inside the block.

    Set ``but_the_last`` to keep the final checkpoint as the block's result.
    """
    outer_callbacks = _cleanup_callbacks.get([])
    callbacks = []
    token = _cleanup_callbacks.set(callbacks)
    try:
        yield
        if but_the_last:
            outer_callbacks.append(callbacks.pop())
    finally:
        _cleanup_callbacks.reset(token)
        for cleanup in callbacks:
            cleanup()


def _size_metrics(frame: DataFrame) -> list[Column]:
    return [
        count("*").alias("rows"),
        zeroifnull(F.sum(_estimate_bytes(frame, frame.schema))).alias("size"),
    ]


def _estimate_bytes(value: Column | DataFrame, kind: DataType) -> Column:
    if isinstance(kind, StructType):
        return reduce(
            add, (_estimate_bytes(value[field.name], field.dataType) for field in kind)
        )
    if isinstance(kind, MapType):
        raise TypeError(f"Can't measure values of type {kind.simpleString()}")
    base_bytes = lit(_BYTES_PER_FIELD).cast("bigint")
    if isinstance(kind, ArrayType):
        if isinstance(kind.elementType, NumericType):
            return base_bytes * (1 + zeroifnull(array_size(value)))
        return coalesce(
            aggregate(
                value,
                base_bytes,
                lambda acc, item: acc + _estimate_bytes(item, kind.elementType),
            ),
            base_bytes,
        )
    return (
        base_bytes + zeroifnull(octet_length(value))
        if isinstance(kind, (StringType, BinaryType))
        else base_bytes
    )


def rebalance_scan(scan: DataFrame) -> DataFrame:
    """Repartition a plain scan if it would leave most cores idle during expensive processing.

    Documents compress so well that even a small split can be expensive to parse. Large inputs are left unchanged.
    """
    num_splits = scan.rdd.getNumPartitions()
    num_cores = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(min(num_cores, _TASKS_PER_SPLIT * num_splits))
        if 0 < num_splits <= num_cores / 4
        else scan
    )


def find_hot_keys(rows: DataFrame, on: Sequence[str]) -> dict[int, list[int]]:
    """Return the hashes of the hot keys, grouped by the number of salt buckets each key needs.

    A bucket holds a quarter of one task's share of the rows, so there are always fewer than four hot keys per task.
    Sampling is sufficient because the choice of hot keys affects only load balance, never results.
    """
    sample_fraction = min(1.0, _SAMPLES_PER_HOT_KEY / MIN_HOT_ROWS)
    counts = (
        rows.select(_key_hash(on).alias("key_hash"))
        .sample(sample_fraction, seed=0)
        .groupBy("key_hash")
        .count()
    )
    bucket_size = greatest(
        counts.agg(F.sum("count")).scalar() / (4 * get_shuffle_partitions(rows)),
        lit(sample_fraction * MIN_HOT_ROWS),
    )
    buckets_per_key = counts.select(
        "key_hash", ceil(col("count") / bucket_size).alias("pieces")
    )
    hot_keys = {}
    for key_hash, num_buckets in buckets_per_key.where(col("pieces") > 1).collect():
        hot_keys.setdefault(num_buckets, []).append(key_hash)
    return hot_keys


def _key_hash(on: Sequence[str]) -> Column:
    """Hash the key columns as strings, so that equal integers of different widths get the same hash."""
    return xxhash64(*(col(name).cast("string") for name in on))


def _pieces(on: Sequence[str], hot_keys: dict[int, list[int]]) -> Column:
    key_hash = _key_hash(on)
    return coalesce(
        *(
            when(key_hash.isin(hashes), num_buckets)
            for num_buckets, hashes in hot_keys.items()
        ),
        lit(1),
    )


def is_hot_key(on: Sequence[str], hot_keys: dict[int, list[int]]) -> Column:
    """Check whether a row's key is one of those returned by ``find_hot_keys``."""
    return _pieces(on, hot_keys) > 1


def input_split_id() -> Column:
    """Return the ID of a row's input split, which is stable across retries. Blocks pushdown of later filters."""
    return spark_partition_id()


def lookup_join(
    rows: DataFrame,
    table: Measured,
    on: Sequence[str],
    how: str,
    spread_by: Sequence[Column | str],
) -> DataFrame:
    """Join rows with possibly hot or null keys to a lookup table with few rows per key (inner, left, semi or anti).

    A small table is broadcast. Otherwise each side is shuffled once: rows with a hot key are salted by
    ``spread_by`` and the matching lookup rows are replicated for every salt value. Other keys are joined as usual.
    If ``rows`` may contain exact duplicates, add ``input_split_id()`` to ``spread_by``.
    """
    hot_keys = {} if table.fits_broadcast else find_hot_keys(rows, on)
    if not hot_keys:
        return rows.join(table.for_join(), list(on), how)
    num_buckets = _pieces(on, hot_keys)
    salted = rows.withColumn("salt", pmod(F.hash(*spread_by), num_buckets))
    replicated = table.frame.withColumn(
        "salt", explode(sequence(lit(0), num_buckets - 1))
    )
    return salted.join(replicated.hint("merge"), [*on, "salt"], how).drop("salt")


def with_previous_value(
    events: Measured, value: str, name: str, key: str, order: Column
) -> DataFrame:
    """Add column ``name`` with the last non-null ``value`` among earlier events with the same non-null ``key``.

    Partitioning the window by key alone would put a hot key's entire history in one task. Instead, that history is
    split into ranges of the numeric ``order``, and each range gets a carryover row with the last value from the
    preceding ranges. Carryover rows have a null ``rank``, so they sort first. All other keys use a single range.
    """
    rows = events.frame.withColumn("rank", order)
    hot_keys = find_hot_keys(rows, [key]) if events.rows > MIN_HOT_ROWS else {}
    if hot_keys:
        rows = _assign_ranges(rows, is_hot_key([key], hot_keys), events.rows)
        rows = rows.unionByName(
            _compute_range_carryover(
                rows.where(is_hot_key([key], hot_keys)), key, value
            ),
            allowMissingColumns=True,
        )
    else:
        rows = rows.withColumn("span", lit(0))
    preceding_window = (
        Window.partitionBy(key, "span")
        .orderBy("rank")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_previous = rows.withColumn(
        name, last(value, ignorenulls=True).over(preceding_window)
    )
    return with_previous.where(isnotnull("rank")).drop("rank", "span")


def _assign_ranges(rows: DataFrame, should_split: Column, row_count: int) -> DataFrame:
    """Bucket the selected rows by ``rank``. Boundaries are sampled, since they affect load balance but not results."""
    num_ranges = 4 * get_shuffle_partitions(rows)
    sample = (
        rows.where(should_split)
        .select("rank")
        .sample(min(1.0, _SAMPLES_PER_RANGE * num_ranges / row_count), seed=0)
    )
    boundaries = sample.approxQuantile(
        "rank", [i / num_ranges for i in range(1, num_ranges)], 0.25 / num_ranges
    )
    bucketizer = Bucketizer(
        splits=sorted({float("-inf"), 0.0, *boundaries, float("inf")}),
        inputCol="rank",
        outputCol="span",
    )
    return bucketizer.transform(rows).withColumn(
        "span", when(should_split, col("span").cast("int")).otherwise(0)
    )


def _compute_range_carryover(bucketed: DataFrame, key: str, value: str) -> DataFrame:
    last_value = max_by(value, when(isnotnull(value), col("rank")))
    last_per_range = bucketed.groupBy(key, "span").agg(last_value.alias(value))
    preceding_window = (
        Window.partitionBy(key)
        .orderBy("span")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return last_per_range.withColumn(
        value, last(value, ignorenulls=True).over(preceding_window)
    )


def with_row_numbers(rows: DataFrame, name: str, key: str, like: Measured) -> DataFrame:
    """Add row numbers starting at 1, ordered by a non-null key. Scans the input twice without materializing it.

    Keys are split into ranges, and cumulative row counts give each range its offset. The boundaries don't affect
    the result, so they are sampled from ``like``, a table with a key distribution similar to that of ``rows``.
    """
    num_ranges = min(get_shuffle_partitions(rows), like.rows // MIN_HOT_ROWS + 1)
    sample_size = _SAMPLES_PER_RANGE * num_ranges
    sample = (
        like.frame.select(key)
        .sample(min(1.0, sample_size / like.rows), seed=0)
        .take(2 * sample_size)
        if num_ranges > 1
        else []
    )
    boundaries = sorted(value for (value,) in sample)[:: len(sample) // num_ranges + 1]
    boundary_array = lit(boundaries).cast(ArrayType(rows.schema[key].dataType))
    step_sizes = lit(
        [1 << power for power in range(len(boundaries).bit_length(), -1, -1)]
    )

    def binary_search_step(index: Column, step: Column) -> Column:
        return when(
            get(boundary_array, index + step) <= col(key), index + step
        ).otherwise(index)

    range_id = aggregate(step_sizes, lit(0), binary_search_step)
    bucketed = rows.withColumn("span", range_id)
    preceding_window = Window.orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        bucketed.groupBy("span")
        .count()
        .select(
            "span", zeroifnull(F.sum("count").over(preceding_window)).alias("before")
        )
    )
    row_number = col("before") + F.row_number().over(
        Window.partitionBy("span").orderBy(key)
    )
    return (
        bucketed.join(broadcast(offsets), "span")
        .withColumn(name, row_number)
        .drop("span", "before")
    )


def top_n_per_group(
    counts: DataFrame, group_column: str, order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their row number in ``position``.

    Spark applies the limit in each map task before the shuffle, so no task has to collect an entire group.
    """
    position = F.row_number().over(Window.partitionBy(group_column).orderBy(*order))
    return counts.withColumn("position", position).where(col("position") <= limit)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
