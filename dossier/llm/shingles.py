"""Word shingling, lossless blocking keys and pairwise Jaccard comparison of the shingle sets within a tile."""

import math
from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dossier.llm.arrays import (
    Ragged,
    to_ragged_bytes,
    is_any_of,
    mix64,
    sizes_to_offsets,
    skipgram_hashes,
    ranges,
    shift_values,
    word_hashes,
)

WORD_SEPARATORS = b" \t\n\v\f\r"

BITMAP_BITS_PER_SHINGLE = 2
BAND_BITS = 6

_PARTS_PER_KEY = 2
_RARE_SHINGLE_WEIGHT = 16


class SimilarityConfig(NamedTuple):
    """Shingle length (``words``) and the minimum Jaccard index (``threshold``) for two texts to count as similar."""

    words: int = 5
    threshold: float = 0.8

    @property
    def ratio(self) -> tuple[int, int]:
        """The decimal threshold as an integer ratio, so rounding cannot exclude pairs exactly at the threshold."""
        return Fraction(str(self.threshold)).limit_denominator().as_integer_ratio()

    def smallest_partner(self, sizes):
        """Return the minimum size of a similar set for each given set size."""
        numerator, denominator = self.ratio
        return -(-sizes * numerator // denominator)

    def most_differences(self, sizes):
        """Return the maximum size of the symmetric difference with a similar set for each given set size."""
        numerator, denominator = self.ratio
        return sizes * (denominator - numerator) // numerator


def shingle_sets(texts: pa.Array, shingle_size: int) -> Ragged:
    """Return the sorted, distinct 64-bit shingle hashes of each text.

    Texts are split on ASCII whitespace and ASCII letters are lowercased. A text with fewer than ``shingle_size`` words
    produces a single shingle; a text with no words produces none.
    """
    data = to_ragged_bytes(pc.ascii_lower(texts))
    tokens = word_hashes(data, ~is_any_of(data.values, WORD_SEPARATORS))
    counts = np.maximum(tokens.sizes - shingle_size + 1, np.minimum(tokens.sizes, 1))
    tokens = tokens.padded(shingle_size - 1)
    hashes = skipgram_hashes(tokens.values, list(range(shingle_size)))
    shingles = Ragged(
        hashes[ranges(tokens.offsets[:-1], counts)], sizes_to_offsets(counts)
    )
    for row in shingles.split():
        row.sort()
    is_first_occurrence = shingles.values != shift_values(shingles.values, -1)
    is_first_occurrence[shingles.offsets[:-1][counts > 0]] = True
    return shingles.keep(is_first_occurrence)


def blocking_keys(
    sets: Ragged, is_common: np.ndarray, similarity: SimilarityConfig
) -> Ragged:
    """Return blocking keys such that any two similar sets share at least one. The low bits encode the size band.

    Band ``b`` covers pairs where the smaller set's size has bit length ``b``. Within a band, every set is
    hash-partitioned into the same number of parts. Sets that differ in ``d`` shingles differ in at most ``d`` parts,
    so under a common ranking they share one of their first ``d + 1`` parts (prefix filtering). Parts with many shingles
    not flagged in ``is_common`` rank first, so texts that only share boilerplate rarely share a key.
    """
    set_indices, bands = _assign_size_bands(sets.sizes, similarity)
    banded_sets = sets.take(set_indices)
    max_set_sizes = (1 << bands) + similarity.most_differences(1 << bands)
    part_counts = _PARTS_PER_KEY * (similarity.most_differences(max_set_sizes) + 1)
    key_counts = similarity.most_differences(banded_sets.sizes) + 1
    parts, weights = _split_into_parts(banded_sets, part_counts, is_common)

    # Rank the parts of all sets in a single sort: by set, then by descending weight, then by position.
    ranked = np.sort(
        (parts.rows() << 8 | 255 - np.minimum(weights, 255)) << 32
        | np.arange(len(weights))
    )
    selected = ranked[ranges(parts.offsets[:-1], key_counts)] & 0xFFFFFFFF
    part_indices = selected - np.repeat(parts.offsets[:-1], key_counts)
    keys = (
        mix64(parts.values[selected] + part_indices.view(np.uint64)).view(np.int64)
        << BAND_BITS
    )
    keys |= np.repeat(bands, key_counts)
    return Ragged(
        keys,
        sizes_to_offsets(key_counts)[
            np.searchsorted(set_indices, np.arange(sets.height + 1))
        ],
    )


def _assign_size_bands(
    sizes: np.ndarray, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Pair the index of each non-empty set with its own size band and any lower band that may hold a similar set."""
    non_empty = np.flatnonzero(sizes)
    _, min_bands = np.frexp(similarity.smallest_partner(sizes[non_empty]))
    _, max_bands = np.frexp(sizes[non_empty])
    return np.repeat(non_empty, max_bands - min_bands + 1), ranges(
        min_bands, max_bands - min_bands + 1
    )


def _split_into_parts(
    sets: Ragged, part_counts: np.ndarray, is_common: np.ndarray
) -> tuple[Ragged, np.ndarray]:
    """Hash-partition each set and return the shingle hash sum and selectivity weight of each part."""
    offsets = sizes_to_offsets(part_counts)
    high_bits = (sets.values >> 32).view(np.int64)
    part_indices = np.repeat(offsets[:-1], sets.sizes) + (
        high_bits * np.repeat(part_counts, sets.sizes) >> 32
    )
    common_mask = is_common[(sets.values & (len(is_common) - 1)).view(np.int64)]
    sums = np.zeros(offsets[-1], np.uint64)
    weights = np.zeros(offsets[-1], np.int64)
    np.add.at(sums, part_indices, sets.values)
    np.add.at(weights, part_indices, np.where(common_mask, 1, _RARE_SHINGLE_WEIGHT))
    return Ragged(sums, offsets), weights


def find_similar_pairs_in_tile(
    sets: list[np.ndarray],
    sides: np.ndarray,
    similarity: SimilarityConfig,
    spanning: bool,
) -> Iterator[tuple[int, int, float]]:
    """Yield similar pairs with their Jaccard index. The sets must be non-empty and sorted by ascending size.

    Only sets whose ``sides`` sum to zero are compared. With ``spanning``, pairs already connected by earlier pairs are
    skipped, which preserves the connected components while yielding fewer pairs than there are sets.

    Candidates are pruned using bitmaps of the shingle hashes. Each bit that differs between two bitmaps implies a
    shingle found in only one of the sets, so the Hamming distance gives an upper bound on the overlap and few pairs
    need an exact intersection.
    """
    numerator, denominator = similarity.ratio
    sizes = np.array([len(shingles) for shingles in sets])
    bitmaps = _build_bitmaps(sets)
    components = np.arange(len(sets))
    for i, start in enumerate(
        np.searchsorted(sizes * denominator, sizes * numerator).tolist()
    ):
        candidates = start + np.flatnonzero(
            (sides[start:i] == -sides[i]) & (components[start:i] != components[i])
        )
        if not len(candidates):
            continue
        size_sums = sizes[i] + sizes[candidates]
        max_overlap = (
            size_sums
            - np.bitwise_count(bitmaps[candidates] ^ bitmaps[i]).sum(
                axis=1, dtype=np.int64
            )
        ) // 2
        candidates = candidates[
            max_overlap * (denominator + numerator) >= size_sums * numerator
        ]
        while len(candidates):
            j, candidates = candidates[0], candidates[1:]
            intersection_size = np.count_nonzero(
                sets[i].take(sets[i].searchsorted(sets[j]), mode="clip") == sets[j]
            )
            union_size = len(sets[i]) + len(sets[j]) - intersection_size
            if intersection_size * denominator >= union_size * numerator:
                yield i, j, intersection_size / union_size
                if spanning:
                    components[components == components[i]] = components[j]
                    candidates = candidates[components[candidates] != components[i]]


def _build_bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    width = max(64, 1 << math.ceil(math.log2(BITMAP_BITS_PER_SHINGLE * len(sets[-1]))))
    bits = np.zeros((len(sets), width), np.bool_)
    for row, shingles in zip(bits, sets):
        row[shingles & (width - 1)] = True
    return np.packbits(bits, axis=1).view(np.uint64)
