"""Build the suffix array and longest common prefix (LCP) array of one shard by external-memory induced sorting.

This is SA-IS (Nong, Zhang and Chan, 2009), with induced LCP values (Fischer, 2011) and priority queues in place of the
suffix array (Bingmann, Fischer and Osipov, 2013). A suffix is *S-type* if it is smaller than the next one and *L-type*
otherwise; an S-type suffix after an L-type one is *leftmost S-type* (LMS, stored in ``valleys``). Once the LMS suffixes
are sorted, an ascending scan sorts the L-type suffixes and a descending scan the S-type suffixes. The LMS suffixes are
sorted recursively, on a reduced text of at most half the length.

Everything that scales with the shard is stored in memory-mapped files: the queues, texts and tables. The heap holds
only a few blocks. These are anonymous temporary files in Spark's spill directory, so they are freed when the task ends.

A position's *kind* is its bucket id: twice its symbol, plus one if it is S-type. Kinds preserve symbol order. Prefixes
are compared by kind until the final step, so no LCP crosses the boundary between a symbol's L-type and S-type buckets.
"""

import mmap
import os
import tempfile
from collections.abc import Iterable, Iterator

import numpy as np

BLOCK = 1 << 16

# Suffix positions, and the LCP of each suffix with its predecessor.
SuffixTuples = tuple[np.ndarray, np.ndarray]


class SpillArray:
    """An array built by appending to an anonymous task-local file, which is then memory-mapped."""

    def __init__(self, dtype):
        self._file = tempfile.TemporaryFile(
            dir=os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
        )
        self._dtype, self.size = np.dtype(dtype), 0

    def append(self, values: np.ndarray) -> None:
        """Append values to the file."""
        self._file.write(np.ascontiguousarray(values, self._dtype))
        self.size += len(values)

    def mapped(self, zeros: int = 0) -> np.ndarray:
        """Memory-map the values, padded with ``zeros`` trailing zeros. The file lives as long as the array does."""
        with self._file as file:
            file.truncate(max((self.size + zeros) * self._dtype.itemsize, 1))
            return np.frombuffer(
                mmap.mmap(file.fileno(), 0), self._dtype, self.size + zeros
            )


def disk_array(size: int, max_value: int) -> np.ndarray:
    """Allocate a zero-filled array on disk, using the smallest dtype that holds ``max_value``."""
    return SpillArray(
        np.min_scalar_type(max_value) if max_value < 1 << 32 else np.int64
    ).mapped(zeros=size)


def blocks(size: int) -> list[slice]:
    """Split ``range(size)`` into slices of at most ``BLOCK`` elements."""
    return [slice(start, min(start + BLOCK, size)) for start in range(0, size, BLOCK)]


class DiskQueue:
    """A disk-backed monotone priority queue of suffix tuples, ordered by kind and then by insertion order.

    The number of tuples per kind is known in advance, so each kind has a preallocated bucket. A push appends to the
    buckets, and a pop reads from the head of the queue up to the first unfilled slot.
    """

    def __init__(
        self, capacities: np.ndarray, text_size: int, limit: int, descending: bool
    ):
        self._tails = disk_array(len(capacities), text_size)
        total = 0
        step = -1 if descending else 1
        for block in blocks(len(capacities)):
            ends = total + np.cumsum(capacities[::step][block], dtype=np.int64)
            self._tails[::step][block], total = ends - capacities[::step][block], int(
                ends[-1]
            )
        self._positions = disk_array(total, text_size)
        self._commons = disk_array(total + 1, limit + 1)
        self._arrived = disk_array(total + 1, 1).view(np.bool_)
        self.popped = 0

    def __bool__(self) -> bool:
        return bool(self._arrived[self.popped])

    def push(
        self, kinds: np.ndarray, positions: np.ndarray, lcps: np.ndarray | None
    ) -> None:
        """Add tuples, which must be sorted by kind. LCP values default to zero if ``lcps`` is None."""
        offsets = np.arange(len(kinds))
        offsets[1:] -= np.maximum.accumulate(offsets[1:] * (kinds[1:] != kinds[:-1]))
        slots = self._tails[kinds] + offsets
        self._positions[slots], self._arrived[slots], self._tails[kinds] = (
            positions,
            True,
            slots + 1,
        )
        if lcps is not None:
            self._commons[slots] = lcps

    def pop(self) -> SuffixTuples:
        """Pop up to one block of tuples from the head of the queue."""
        filled = self._arrived[self.popped : self.popped + BLOCK]
        block = slice(self.popped, self.popped + (int(filled.argmin()) or len(filled)))
        self.popped = block.stop
        return self._positions[block].astype(np.int64), self._commons[block]

    def backwards(self) -> Iterator[SuffixTuples]:
        """Iterate over all tuples in reverse pop order."""
        for block in blocks(len(self._positions)):
            yield self._positions[::-1][block].astype(np.int64), self._commons[:0:-1][
                block
            ]


class _LcpInducer:
    """Computes the LCP values of the tuples pushed during one scan.

    The LCP of two adjacent suffixes of the same kind is one more than that of the suffixes that induced them, which is
    the range minimum over the pops between those. Earlier pops only matter if their LCP is smaller than all later ones,
    so they are kept in a monotonic stack bounded by ``limit``.
    """

    def __init__(self, alphabet_size: int, text_size: int, limit: int):
        self._limit = limit
        self._beyond = np.array([limit + 1], np.min_scalar_type(limit + 1))
        self._last_induced_at = disk_array(alphabet_size, text_size)
        self._now, self._low_times, self._lows = (
            0,
            np.zeros(0, np.int64),
            self._beyond[:0],
        )

    def induce(
        self, lcps: np.ndarray, sources: np.ndarray, kinds: np.ndarray
    ) -> np.ndarray:
        """Record the popped ``lcps`` and return the LCPs induced by those at ``sources``. ``kinds`` must be sorted."""
        times = sources + (self._now + 1)
        prev_times = self._last_induced_at[kinds].astype(np.int64)
        np.copyto(prev_times[1:], times[:-1], where=kinds[1:] == kinds[:-1])
        self._last_induced_at[kinds] = times

        history = np.concatenate([self._lows, lcps, self._beyond])
        depth = len(self._lows)
        bounds = np.empty(2 * len(sources), np.int64)
        bounds[::2] = self._low_times.searchsorted(prev_times, "right") + np.maximum(
            prev_times - self._now, 0
        )
        bounds[1::2] = sources + (depth + 1)
        induced = np.minimum(
            np.minimum.reduceat(history, bounds)[::2] + 1, self._limit
        ) * (prev_times > 0)

        (minima,) = (
            history[:-1] < np.minimum.accumulate(history[:0:-1])[::-1]
        ).nonzero()
        num_kept = minima.searchsorted(depth)
        self._low_times = np.concatenate(
            [self._low_times[:num_kept], minima[num_kept:] + (self._now + 1 - depth)]
        )
        self._now, self._lows = self._now + len(lcps), history[minima]
        return induced


class _RecursionLevel:
    """One SA-IS recursion level: the kinds of a text, terminated by the unique smallest sentinel 0."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self.size = len(symbols) + 1
        self.alphabet = 2 * alphabet_size + 2
        self.kinds = disk_array(self.size, self.alphabet)
        for block in reversed(blocks(len(symbols))):
            l_kinds = 2 * symbols[block].astype(np.int64) + 2
            next_kinds = np.append(l_kinds[1:], self.kinds[block.stop])
            run_ends = np.append(
                np.flatnonzero(l_kinds[:-1] != l_kinds[1:]), len(l_kinds) - 1
            )
            self.kinds[block] = l_kinds + np.repeat(
                (l_kinds < next_kinds)[run_ends], np.diff(run_ends, prepend=-1)
            )

        # LMS positions are never adjacent, so position // 2 is a unique index. The sentinel counts as LMS.
        lms_positions, self.valley_number = (
            disk_array(self.size // 2 + 1, self.size) for _ in range(2)
        )
        self.ascending_room, self.descending_room = (
            disk_array(self.alphabet, self.size) for _ in range(2)
        )
        count = 0
        increment = self.ascending_room.dtype.type(1)
        for block in blocks(self.size):
            kinds = self.kinds[block]
            is_s_type = kinds & 1 == 1
            after_l_type = ~np.append(
                block.start == 0 or self.kinds[block.start - 1] & 1 == 1, is_s_type[:-1]
            )
            block_lms = (
                np.flatnonzero(is_s_type & after_l_type | (kinds == 0)) + block.start
            )
            lms_positions[count : count + len(block_lms)] = block_lms
            self.valley_number[block_lms // 2] = np.arange(
                count, count + len(block_lms)
            )
            count += len(block_lms)
            np.add.at(self.ascending_room, kinds[~is_s_type | after_l_type], increment)
            np.add.at(self.descending_room, kinds, increment)
        self.valleys = lms_positions[:count]

    def sorted_suffixes(self, limit: int) -> Iterator[SuffixTuples]:
        """Return all suffixes in ascending order, with LCPs computed over kinds and capped at ``limit``."""
        return self._induce(self.extended(self._sorted_valleys(limit), limit), limit)

    def extended(
        self, tuples: Iterable[SuffixTuples], limit: int, on_symbols: bool = False
    ) -> Iterator[SuffixTuples]:
        """Extend LCP lower bounds to exact values. The first tuple is the sentinel suffix and is left unchanged."""
        last = self.size - 1
        for positions, lcps in tuples:
            predecessors = np.append(last, positions[:-1])
            yield positions, self._common(
                positions,
                predecessors,
                lcps,
                np.full(len(positions), limit),
                on_symbols,
            )
            last = positions[-1]

    def _common(
        self,
        left: np.ndarray,
        right: np.ndarray,
        min_lcp,
        limits: np.ndarray,
        on_symbols: bool,
    ) -> np.ndarray:
        lcps = np.minimum(min_lcp, limits)
        active = np.flatnonzero((lcps < limits) & (left != right))
        while len(active):
            offsets = lcps[active]
            active = active[
                self.kinds[left[active] + offsets] ^ self.kinds[right[active] + offsets]
                <= on_symbols
            ]
            lcps[active] += 1
            active = active[lcps[active] < limits[active]]
        return lcps

    def _sorted_valleys(self, limit: int) -> Iterator[SuffixTuples]:
        """Return the sorted LMS suffixes with lower bounds on their LCPs."""
        reduced_text, sorted_lms, num_distinct = self._named_stretches()
        if num_distinct == len(reduced_text):
            return (
                (sorted_lms[block].astype(np.int64), 0)
                for block in blocks(len(sorted_lms))
            )
        return (
            (
                self.valleys[indices].astype(np.int64),
                self.valleys[indices + lcps] - self.valleys[indices],
            )
            for indices, lcps in _RecursionLevel(
                reduced_text, num_distinct
            ).sorted_suffixes(limit // 2 + 1)
        )

    def _named_stretches(self) -> tuple[np.ndarray, np.ndarray, int]:
        """Sort and rank the LMS substrings by inducing from the unsorted LMS positions.

        Returns the ranks in text order, the LMS positions sorted by substring, and the number of distinct ranks.
        """
        count = len(self.valleys)
        reduced_text = disk_array(count, count)
        sorted_lms = disk_array(count, self.size)
        unsorted_lms = (self.valleys[block].astype(np.int64) for block in blocks(count))
        start, num_distinct, last = 0, 0, self.size - 1
        for positions, _ in self._induce(
            ((chunk, np.zeros_like(chunk)) for chunk in unsorted_lms), 0
        ):
            indices = self.valley_number[positions // 2].astype(np.int64)
            is_lms = self.valleys[indices] == positions
            positions = positions[is_lms]
            indices = indices[is_lms]
            if len(positions):
                lengths = (
                    self.valleys[np.minimum(indices + 1, count - 1)] - positions + 1
                )
                differs = (
                    self._common(
                        positions, np.append(last, positions[:-1]), 0, lengths, False
                    )
                    < lengths
                )
                ranks = num_distinct + np.cumsum(differs & (indices < count - 1))
                reduced_text[indices], sorted_lms[start : start + len(positions)] = (
                    np.maximum(ranks - 1, 0),
                    positions,
                )
                start = start + len(positions)
                num_distinct = int(ranks[-1])
                last = positions[-1]
        return reduced_text[:-1], sorted_lms, num_distinct

    def _induce(
        self, lms_suffixes: Iterable[SuffixTuples], limit: int
    ) -> Iterator[SuffixTuples]:
        ascending = DiskQueue(self.ascending_room, self.size, limit, descending=False)
        for positions, lcps in lms_suffixes:
            self._fill(ascending, positions, lcps)
        self._sweep(ascending, 0, limit)
        descending = DiskQueue(self.descending_room, self.size, limit, descending=True)
        for positions, lcps in ascending.backwards():
            is_l_type = self.kinds[positions] & 1 == 0
            self._fill(descending, positions[is_l_type], lcps[is_l_type])
        self._sweep(descending, 1, limit)
        return descending.backwards()

    def _fill(self, queue: DiskQueue, positions: np.ndarray, lcps: np.ndarray) -> None:
        kinds = self.kinds[positions]
        order = kinds.argsort(kind="stable")
        queue.push(kinds[order], positions[order], lcps[order])

    def _sweep(self, queue: DiskQueue, suffix_type: int, limit: int) -> None:
        """Drain the queue. For each suffix i, push suffix i - 1 if it has ``suffix_type`` (0 for L, 1 for S)."""
        lcp_inducer = _LcpInducer(self.alphabet, self.size, limit)
        while queue:
            positions, lcps = queue.pop()
            positions -= 1
            kinds = self.kinds[positions]
            (sources,) = ((kinds & 1 == suffix_type) & (positions >= 0)).nonzero()
            sources = sources[kinds[sources].argsort(kind="stable")]
            kinds = kinds[sources].astype(np.int64)
            queue.push(
                kinds,
                positions[sources],
                lcp_inducer.induce(lcps, sources, kinds) if limit else None,
            )


def suffix_array(data: np.ndarray, limit: int) -> Iterator[SuffixTuples]:
    """Return the suffixes of a byte string in ascending order, block by block, starting with the empty suffix.

    Each suffix is paired with its LCP in bytes with the previous one, capped at ``limit``.
    """
    level = _RecursionLevel(data, 256)
    return level.extended(level.sorted_suffixes(limit), limit, on_symbols=True)
