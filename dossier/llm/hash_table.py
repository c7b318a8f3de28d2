"""Open-addressing hash tables of non-negative integers, stored in flat arrays for vectorized lookups.

Linear probing runs downwards, so negative indexing handles the wraparound. Values are stored in parallel arrays.
"""

from collections.abc import Collection

import numpy as np

from dossier.llm.arrays import GOLDEN_RATIO_64

EMPTY_SLOT = -1


def build_table(keys: Collection[int]) -> list[int]:
    """Build a hash table with a load factor below 0.5. The keys must be distinct."""
    table = [EMPTY_SLOT] * (2 << len(keys).bit_length())
    for slot, key in zip(
        _initial_slots(np.fromiter(keys, np.int64), len(table)).tolist(), keys
    ):
        while table[slot] != EMPTY_SLOT:
            slot -= 1
        table[slot] = key
    return table


def find_slots(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the slot of each 64-bit key, or an empty slot if the key is missing."""
    slots = _initial_slots(keys, len(table))
    pending = np.flatnonzero(table[slots] != keys)
    while len(pending := pending[table[slots[pending]] != EMPTY_SLOT]):
        slots[pending] -= 1
        pending = pending[table[slots[pending]] != keys[pending]]
    return slots & (len(table) - 1)


def _initial_slots(keys: np.ndarray, size: int) -> np.ndarray:
    return (keys.view(np.uint64) * GOLDEN_RATIO_64 >> (65 - size.bit_length())).view(
        np.int64
    )
