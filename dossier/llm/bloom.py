"""Bloom filters over 64-bit hashes, built and probed using only DataFrame functions.

Each hash maps to three cells (bits) in one 64-bit word. A filter is capped at ``MAX_WORDS``, so it can always be
broadcast: adding more hashes only raises the false positive rate and never causes false negatives.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    explode,
    floor,
    get,
    lit,
    map_from_entries,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    zeroifnull,
)

from dossier.operators.skew import Measured, materialize

MAX_WORDS = 1 << 22
PAGE_WORDS = 64

# The counting filter doesn't store empty cells, so it can use many more cells than a broadcast filter.
COUNTED_CELLS_PER_ROW = 256

_CELL_SHIFTS = (0, 6, 12)
_WORD_SHIFT = 18


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter of ``words`` 64-bit words, stored as numbered pages with empty pages omitted."""

    pages: DataFrame
    words: int

    def split(self, rows: DataFrame, hash_col: Column) -> tuple[DataFrame, DataFrame]:
        """Split rows by hash into possible matches and definite non-matches, without a shuffle."""
        wrapped_df = rows.select(struct("*").alias("row"), hash_col.alias("hash"))
        word = _word_index(col("hash"), self.words)
        mask = reduce(Column.bitwiseOR, map(_bit_mask, _bit_positions(col("hash"))))
        joined_df = wrapped_df.join(
            broadcast(self.pages), col("page") == floor(word / PAGE_WORDS), "left"
        )
        might_contain = (
            get("words", (word % PAGE_WORDS).cast("int"))
            .bitwiseAND(mask)
            .eqNullSafe(mask)
        )
        return joined_df.where(might_contain).select("row.*"), joined_df.where(
            ~might_contain
        ).select("row.*")

    def to_numpy(self) -> np.ndarray:
        """Collect the filter into a dense array of words for ``probe_filter``."""
        pages = self.pages.toArrow()
        words = np.zeros((self.words // PAGE_WORDS, PAGE_WORDS), np.int64)
        words[pages["page"].to_numpy()] = (
            pages["words"].combine_chunks().flatten().to_numpy().reshape(-1, PAGE_WORDS)
        )
        return words.ravel().view(np.uint64)


def build_bloom_filter(
    members: Measured, hash_col: Column, cells_per_row: int = 32
) -> BloomFilter:
    """Build a Bloom filter containing the hash of every row."""
    words = min(_required_words(members.rows * cells_per_row), MAX_WORDS)
    return _build_from_cells(_explode_cells(members.frame, hash_col, words), words)


def build_duplicate_filter(members: Measured, hash_col: Column) -> BloomFilter:
    """Build a Bloom filter of duplicate hashes from the counting filter cells that are hit at least twice."""
    words = _required_words(members.rows * COUNTED_CELLS_PER_ROW)
    counts_df = _explode_cells(members.frame, hash_col, words).groupBy("cell").count()
    return _build_from_cells(counts_df.where(col("count") > 1), min(words, MAX_WORDS))


def probe_filter(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the unsigned hashes that may be in the filter, for tasks that compute hashes in numpy."""
    probed_words = words[((hashes >> _WORD_SHIFT) & (len(words) - 1)).view(np.int64)]
    candidates = np.flatnonzero(probed_words)
    for shift in _CELL_SHIFTS:
        candidates = candidates[
            (probed_words[candidates] >> ((hashes[candidates] >> shift) & 63)) & 1 == 1
        ]
    return candidates


def _required_words(num_cells: int) -> int:
    return max(1 << (num_cells // 64).bit_length(), PAGE_WORDS)


def _word_index(hash_col: Column, words: int) -> Column:
    return shiftrightunsigned(hash_col, _WORD_SHIFT).bitwiseAND(words - 1)


def _bit_positions(hash_col: Column) -> list[Column]:
    return [
        shiftrightunsigned(hash_col, shift).bitwiseAND(63) for shift in _CELL_SHIFTS
    ]


def _bit_mask(cell: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("bigint"), cell.cast("int"))


def _explode_cells(rows: DataFrame, hash_col: Column, words: int) -> DataFrame:
    cells = (
        _word_index(col("hash"), words) * 64 + bit
        for bit in _bit_positions(col("hash"))
    )
    return rows.select(hash_col.alias("hash")).select(
        explode(array(*cells)).alias("cell")
    )


def _build_from_cells(cells_df: DataFrame, words: int) -> BloomFilter:
    """Set the cells in a filter of ``words`` words. Sizes are powers of two, so a larger filter's cells wrap around."""
    word = shiftright("cell", 6).bitwiseAND(words - 1)
    words_df = cells_df.groupBy(word.alias("word")).agg(
        bit_or(_bit_mask(col("cell") % 64)).alias("bits")
    )
    by_offset = map_from_entries(collect_list(struct(col("word") % PAGE_WORDS, "bits")))
    sparse_df = words_df.groupBy(floor(col("word") / PAGE_WORDS).alias("page")).agg(
        by_offset.alias("by_place")
    )
    dense = transform(
        sequence(lit(0), lit(PAGE_WORDS - 1)), lambda i: zeroifnull(col("by_place")[i])
    )
    return BloomFilter(
        materialize(sparse_df.select("page", dense.alias("words"))).frame, words
    )
