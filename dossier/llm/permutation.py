"""A keyed pseudo-random permutation of ``0 .. size - 1``. Any task can evaluate any index without a lookup table."""

import hashlib
from typing import NamedTuple

import numpy as np

from dossier.llm.arrays import mix64

ROUNDS = 8


class Permutation(NamedTuple):
    """A Feistel network with cycle-walking.

    The network permutes all integers of an even bit width. It is reapplied to any result of ``size`` or more until
    that result is in range, which always terminates and takes fewer than four iterations on average.
    """

    size: int
    key: str

    def apply(self, indices: np.ndarray) -> np.ndarray:
        """Map each index to its permuted position."""
        return self._walk(indices, self._round_keys())

    def invert(self, indices: np.ndarray) -> np.ndarray:
        """Map each permuted position back to its original index."""
        return self._walk(indices, self._round_keys()[::-1])

    def _round_keys(self) -> np.ndarray:
        return np.frombuffer(
            hashlib.shake_128(self.key.encode()).digest(8 * ROUNDS), "<u8"
        )

    def _walk(self, indices: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        half_bits = max(((self.size - 1).bit_length() + 1) // 2, 1)
        mask = (1 << half_bits) - 1
        indices = np.array(indices).astype(np.uint64)
        if (indices >= self.size).any():
            raise ValueError(f"Only numbers from 0 to {self.size - 1} can be permuted.")
        pending = np.arange(len(indices))
        while len(pending):
            left = indices[pending] >> half_bits
            right = indices[pending] & mask
            for round_key in round_keys:
                left, right = right, left ^ (mix64(right ^ round_key) & mask)
            indices[pending] = right << half_bits | left
            pending = pending[indices[pending] >= self.size]
        return indices.view(np.int64)
