"""Arrow batches of texts as flat numpy arrays, and the word splitting and hashing that tasks do on them."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Working arrays are several times the size of their text, so batches are worked off in slices that fit a CPU cache.
SLICE_BYTES = 1 << 20
SLICE_ROWS = 1 << 14

OTHER, LETTER, NUMBER, SPACE = range(4)

# Unicode's White_Space characters.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0" + "".join(
    map(chr, [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)

# The increment and the two multipliers of SplitMix64.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Ragged(NamedTuple):
    """Rows of different lengths: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def height(self) -> int:
        """The number of rows."""
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    def rows(self, dtype=np.int64) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(self.height, dtype=dtype), self.sizes)

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        """The rows in which the given values lie."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def split(self) -> list[np.ndarray]:
        """A view of each row."""
        bounds = self.offsets.tolist()
        return [self.values[start:end] for start, end in zip(bounds, bounds[1:])]

    def reduce(
        self, amounts: np.ndarray, dtype=np.int64, how: np.ufunc = np.add
    ) -> np.ndarray:
        """Combine one amount per value into one per row; an empty row gives 0."""
        filled = self.sizes > 0
        combined = np.zeros((self.height, *amounts.shape[1:]), dtype)
        combined[filled] = how.reduceat(amounts, self.offsets[:-1][filled], dtype=dtype)
        return combined

    def keep(self, wanted: np.ndarray) -> "Ragged":
        """The same rows with only the wanted values."""
        return Ragged(
            self.values[wanted], sizes_to_offsets(self.reduce(wanted, np.int32))
        )

    def take(self, rows: np.ndarray) -> "Ragged":
        """The given rows, in the given order."""
        sizes = self.offsets[rows + 1] - self.offsets[rows]
        return Ragged(
            self.values[ranges(self.offsets[rows], sizes)], sizes_to_offsets(sizes)
        )

    def padded(self, gap: int) -> "Ragged":
        """Each row followed by ``gap`` zeros."""
        offsets = self.offsets + gap * np.arange(self.height + 1)
        values = np.zeros(offsets[-1], self.values.dtype)
        values[ranges(offsets[:-1], self.sizes)] = self.values
        return Ragged(values, offsets)

    def to_lists(self) -> pa.Array:
        """The rows as Arrow lists."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self, kind: pa.DataType = pa.binary()) -> pa.Array:
        """The memory of each row as an Arrow binary value or string."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32())
        return pa.Array.from_buffers(
            kind, self.height, [None, offsets.buffers()[1], pa.py_buffer(self.values)]
        )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where rows of these sizes start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """The ranges ``start .. start + size - 1``, one after the other."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def iter_row_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut non-null texts or lists into ranges of rows of at most ``limit`` items. A longer row stands alone."""
    length = (
        pc.list_value_length if pa.types.is_nested(column.type) else pc.binary_length
    )
    offsets = sizes_to_offsets(length(column).to_numpy())
    start = 0
    while start < len(column):
        fitting = int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
        end = min(max(fitting, start + 1), start + SLICE_ROWS)
        yield slice(start, end)
        start = end


def slice_batches(
    batches: Iterator[pa.RecordBatch], by: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The rows of the batches in slices, measured on the named column."""
    return (
        batch[part] for batch in batches for part in iter_row_slices(batch[by], limit)
    )


def to_ragged_bytes(texts: pa.Array) -> Ragged:
    """The bytes of non-null strings or binary values, without a copy."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_ragged_items(lists: pa.Array, for_null: int) -> Ragged:
    """The items of non-null lists of numbers."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return Ragged(lists.flatten().fill_null(for_null).to_numpy(), offsets - offsets[0])


def is_any_of(data: np.ndarray, characters: bytes) -> np.ndarray:
    """Which bytes are among the given ones."""
    return np.frombuffer(
        data.tobytes().translate(bytes(byte in characters for byte in range(256))),
        np.bool_,
    )


def _classify_characters(characters: pa.Array) -> np.ndarray:
    tests = (
        pc.utf8_is_alpha(characters),
        pc.utf8_is_numeric(characters),
        pc.is_in(characters, pa.array([*WHITE_SPACE])),
    )
    return np.select(
        [np.asarray(test) for test in tests], [LETTER, NUMBER, SPACE], OTHER
    ).astype(np.uint8)


_ASCII_CLASSES = _classify_characters(pa.array(map(chr, range(128)))).tobytes() + bytes(
    128
)


def classify_utf8_bytes(data: np.ndarray) -> np.ndarray:
    """For each byte of valid UTF-8, whether its character is a LETTER, a NUMBER, a SPACE or some OTHER."""
    kinds = np.frombuffer(bytearray(data).translate(_ASCII_CLASSES), np.uint8)
    wide = np.flatnonzero(data >= 0x80)
    characters = Ragged(
        data[wide], np.append(np.flatnonzero(data[wide] >= 0xC0), len(wide))
    )
    kinds[wide] = np.repeat(
        _classify_characters(characters.to_binary(pa.string())), characters.sizes
    )
    return kinds


def shift_values(values: np.ndarray, by: int) -> np.ndarray:
    """At each position the value ``by`` places further on, or zero beyond the ends."""
    moved = np.zeros_like(values)
    if by > 0:
        moved[:-by] = values[by:]
    else:
        moved[-by:] = values[:by]
    return moved


def find_runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest runs of true values that cross no offset."""
    joined = np.zeros(len(inside) + 1, np.bool_)
    joined[1:-1] = inside[1:] & inside[:-1]
    joined[offsets] = False
    return (
        np.flatnonzero(inside & ~joined[:-1]),
        np.flatnonzero(inside & ~joined[1:]) + 1,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values, one to one."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """At each position the next eight bytes as one number, with zeros beyond the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of all bytes of each span."""
    loads, sizes = sliding_uint64(data), ends - starts
    hashes = mix64(loads[starts] & LOW_BYTE_MASKS[np.minimum(sizes, 8)])
    longer = np.flatnonzero(sizes > 8)
    further = (sizes[longer] - 1) // 8
    owners = np.repeat(longer, further)
    skips = 8 * ranges(1, further)
    chunks = (
        loads[starts[owners] + skips]
        & LOW_BYTE_MASKS[np.minimum(sizes[owners] - skips, 8)]
    )
    np.add.at(hashes, owners, mix64(mix64(chunks) + skips.view(np.uint64)))
    return mix64(hashes + sizes.view(np.uint64))


def word_hashes(texts: Ragged, in_word: np.ndarray) -> Ragged:
    """The hashes of each text's words, which are the runs of the bytes marked ``in_word``."""
    starts, ends = find_runs(in_word, texts.offsets)
    return Ragged(
        span_hashes(texts.values, starts, ends), np.searchsorted(starts, texts.offsets)
    )


def skipgram_hashes(words: np.ndarray, places: list[int]) -> np.ndarray:
    """At each position where they fit, one hash of the words that lie the given, ascending distances further on."""
    count = max(len(words) - places[-1], 0)
    hashes = np.zeros(count, np.uint64)
    for place in places:
        hashes *= GOLDEN_RATIO_64
        hashes ^= words[place : place + count]
    return mix64(hashes)


def count_by_key(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in ascending order, and how often each occurs."""
    keys = np.sort(keys)
    firsts = np.flatnonzero(np.append(len(keys) > 0, keys[1:] != keys[:-1]))
    return keys[firsts], np.diff(firsts, append=len(keys))
