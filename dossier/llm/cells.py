"""Candidate generation for a similarity join: group documents into *cells* so every similar pair shares at least one.

Documents with identical shingle sets are represented by their smallest ``doc_id``. Within a size band, similar sets
share a blocking key. All sets with a given key are assigned to the cell of the one with the smallest hash, so a group
of near-duplicates is compared in a few cells rather than once per key. These keys don't require shingle counts. Only
when a cell exceeds one block are its members' shingles counted, and new cells built from the rarest ones.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    dense_rank,
    explode,
    first,
    greatest,
    isnotnull,
    lit,
    max_by,
    pmod,
    xxhash64,
    zeroifnull,
)

from dossier.llm.arrays import Ragged, mix64, slice_batches, count_by_key
from dossier.llm.frames import map_slices, matching, most_frequent, written
from dossier.llm.shingles import (
    BAND_BITS,
    SimilarityConfig,
    blocking_keys,
    shingle_sets,
)
from dossier.operators.skew import lookup_join

# Approximate block capacity in shingles. Each document adds a fixed overhead on top of its shingle count.
BLOCK_WEIGHT = 500_000
WEIGHT_PER_DOCUMENT = 64

# The choice of common shingles affects which keys are used, but never which pairs are found.
MAX_COMMON_SHINGLES = 100_000
_COMMON_TABLE_SIZE = 1 << 21
_MIN_COMMON_COUNT_PER_BATCH = 4
_BATCH_BYTES = 1 << 24

# The columns that identify a shingle set.
SET_KEY_COLUMNS = ["hash", "second_hash", "size"]


class CandidateCells(NamedTuple):
    """Cell assignments. ``members`` has ``cell``, ``doc_id``, ``size`` and the number of ``blocks`` the cell needs.

    A large cell spans multiple blocks, and also records its ``smallest`` set size and most typical member (``hub``).
    """

    members: DataFrame
    has_large: bool


def sketch_sets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's ``doc_id``, shingle set fingerprint and blocking ``keys``."""
    is_common = texts.sparkSession.sparkContext.broadcast(
        _common_shingles(texts, similarity.words)
    )
    return _compute_sketches(
        texts,
        similarity.words,
        lambda sets: blocking_keys(sets, is_common.value, similarity),
    )


def build_candidate_cells(
    texts: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> CandidateCells:
    """Assign the sketched texts to candidate cells. Sets that share no key with another set are excluded."""
    cells = _group_into_cells(_explode_keys(sketches).withColumn("commonness", lit(0)))
    if not cells.has_large:
        return cells
    refined = _group_into_cells(
        _prefix_filter_keys(texts, cells.members.where("blocks > 1"), similarity)
    )
    return CandidateCells(
        cells.members.where("blocks = 1").unionByName(refined.members),
        refined.has_large,
    )


def weight() -> Column:
    """Return a member's contribution to the weight of its block."""
    return col("size") + WEIGHT_PER_DOCUMENT


def required_blocks(total_weight: Column) -> Column:
    """Return the number of blocks needed to hold ``total_weight``."""
    return ceil(total_weight / BLOCK_WEIGHT)


def _group_into_cells(keys: DataFrame) -> CandidateCells:
    hash_ranges_df = keys.groupBy("key").agg(
        F.min("hash").alias("first"), F.max("hash").alias("last")
    )
    cell = xxhash64("first", pmod("key", lit(1 << BAND_BITS)))
    shared_keys = written(
        hash_ranges_df.where(col("first") != col("last")).select(
            "key", cell.alias("cell")
        )
    )
    sets = matching(keys, shared_keys, "key", spread_by=["doc_id"]).groupBy(
        "cell", *SET_KEY_COLUMNS, "commonness"
    )
    members_df = written(
        sets.agg(F.min("doc_id").alias("doc_id")).select(
            "cell", "doc_id", "size", "commonness"
        )
    ).frame
    cell_stats_df = members_df.groupBy("cell").agg(
        required_blocks(F.sum(weight())).alias("blocks"),
        F.min("size").alias("smallest"),
        max_by("doc_id", "commonness").alias("hub"),
    )
    large_cells = written(cell_stats_df.where("blocks > 1"))
    return CandidateCells(
        lookup_join(members_df, large_cells, ["cell"], "left", ["doc_id"]).fillna(
            {"blocks": 1}
        ),
        large_cells.rows > 0,
    )


def _prefix_filter_keys(
    texts: DataFrame, large_cell_members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return prefix filter keys: just enough of each member's rarest shingles that any similar set must share one."""
    member_docs = written(
        large_cell_members.groupBy("doc_id").agg(F.min("smallest").alias("smallest"))
    )

    def to_unbanded_keys(sets: Ragged) -> Ragged:
        return Ragged(sets.values.view(np.int64) << BAND_BITS, sets.offsets)

    shingles_df = _explode_keys(
        _compute_sketches(
            matching(texts, member_docs, "doc_id"), similarity.words, to_unbanded_keys
        )
    )
    counts = written(shingles_df.groupBy("key").count().where("count > 1"))
    rarest_first = Window.partitionBy("doc_id", "hash").orderBy("count", "key")
    ranked_df = lookup_join(
        shingles_df, counts, ["key"], "left", spread_by=["doc_id"]
    ).withColumns(
        {
            "rank": dense_rank().over(rarest_first),
            "commonness": zeroifnull(first("count").over(rarest_first)),
        }
    )
    size, (numerator, denominator) = col("size"), similarity.ratio
    remaining = size - col("rank") + 1
    return ranked_df.where(
        remaining * (denominator + numerator)
        >= (size + greatest("smallest", remaining)) * numerator
    )


def _explode_keys(sketches: DataFrame) -> DataFrame:
    return (
        sketches.where(isnotnull("doc_id"))
        .withColumn("key", explode("keys"))
        .drop("keys")
    )


def _compute_sketches(
    texts: DataFrame, words: int, key_fn: Callable[[Ragged], Ragged]
) -> DataFrame:
    def sketch_slice(chunk: pa.Array) -> pa.Array:
        sets = shingle_sets(chunk, words)
        hashes = (
            sets.reduce(values, np.uint64).view(np.int64)
            for values in (sets.values, mix64(sets.values))
        )
        return pa.StructArray.from_arrays(
            [*hashes, sets.sizes, key_fn(sets).to_lists()], [*SET_KEY_COLUMNS, "keys"]
        )

    schema = (
        "struct<hash: bigint, second_hash: bigint, size: bigint, keys: array<bigint>>"
    )
    sketched_df = texts.withColumn(
        "set", map_slices(col("text"), lambda: sketch_slice, schema)
    )
    return written(sketched_df.select("*", "set.*").drop("text", "set")).frame


def _common_shingles(texts: DataFrame, words: int) -> np.ndarray:
    """Build a hash table flagging the shingles that recur most often within batches, across the whole corpus."""

    def count_frequent_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _BATCH_BYTES):
            sets = [
                shingle_sets(chunk["text"], words).values
                for chunk in slice_batches([batch], "text")
            ]
            shingles, counts = count_by_key(np.concatenate(sets).astype(np.uint32))
            is_frequent = counts >= _MIN_COMMON_COUNT_PER_BATCH
            yield pa.record_batch(
                {
                    "shingle": shingles[is_frequent].astype(np.int64),
                    "count": counts[is_frequent],
                }
            )

    counts_df = texts.select("text").mapInArrow(
        count_frequent_shingles, "shingle bigint, count bigint"
    )
    is_common = np.zeros(_COMMON_TABLE_SIZE, np.bool_)
    is_common[
        most_frequent(counts_df, "shingle", MAX_COMMON_SHINGLES).to_numpy()
        % _COMMON_TABLE_SIZE
    ] = True
    return is_common
