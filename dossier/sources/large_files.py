"""Split large CSV files and JSON arrays on record boundaries, so that no task has to read an entire file.

Whether a newline or comma ends a record depends on the preceding quotes and brackets, which is why Spark's built-in
readers treat such files as non-splittable. Here, tasks first count the quotes and brackets in each block, and prefix
sums give the parser state at the start of each block. Each block is then scanned for record boundaries, and the file
is split at the last one in each block. Finally, every split is framed as a standalone file of the same format.
"""

import re
import sys
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, sequence, when, zeroifnull

from dossier.operators.skew import materialize, get_shuffle_partitions

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Splitting costs two extra passes, so files up to MAX_WHOLE_BYTES are read whole. Larger ones are read in blocks.
MAX_WHOLE_BYTES = 64 * 1024 * 1024
BLOCK_BYTES = 8 * 1024 * 1024

# The largest split a task can hold. If a split exceeds it and the file's quotes or brackets are unbalanced, an
# unmatched one has masked the record boundaries and the file is malformed. Otherwise the job fails, so that a valid
# file is never rejected because of its size.
MAX_PIECE_BYTES = 1024 * 1024 * 1024

RECORDS_BEFORE = "records_before"

_ARROW_TYPES = {"bigint": pa.int64(), "binary": pa.binary()}


class RecordFormat(NamedTuple):
    """Record delimiting rules: a record ends at an unquoted ``separator`` at the weighted bracket ``depth``."""

    separator: str
    brackets: Mapping[str, int]
    depth: int
    has_backslash_escapes: bool
    frame: Callable[[pa.NativeFile, dict, bytes], bytes | None]


def _prepend_header(file: pa.NativeFile, piece: dict, records: bytes) -> bytes:
    return file.read_at(piece["first_record_bytes"], 0) + records


def _wrap_as_json_array(
    _file: pa.NativeFile, piece: dict, elements: bytes
) -> bytes | None:
    """Wrap a split as a JSON array. Return None for an empty split next to a comma, which is malformed JSON."""
    is_first = piece["start"] == 0
    is_last = piece["stop"] == piece["length"]
    array = (b"" if is_first else b"[") + (
        elements if is_last else elements[:-1] + b"]"
    )
    return (
        array
        if (is_first and is_last) or not re.fullmatch(rb"\s*\[\s*\]\s*", array)
        else None
    )


CSV_RECORDS = RecordFormat(
    separator="\n",
    brackets={},
    depth=0,
    has_backslash_escapes=False,
    frame=_prepend_header,
)

# Braces have weight 2, so that a file containing a single top-level object is never split.
JSON_ELEMENTS = RecordFormat(
    separator=",",
    brackets={"[": 1, "]": -1, "{": 2, "}": -2},
    depth=1,
    has_backslash_escapes=True,
    frame=_wrap_as_json_array,
)


def is_large() -> Column:
    """Return a predicate for files that are large enough to split."""
    return col("length") > MAX_WHOLE_BYTES


def records_before(files_df: DataFrame) -> Column:
    """Return a split's record offset within its file, or 0 for an unsplit file."""
    return (
        zeroifnull(RECORDS_BEFORE).cast("int")
        if RECORDS_BEFORE in files_df.columns
        else lit(0)
    )


def pieces(
    files_df: DataFrame, folder: tuple[FileSystem, str], layout: RecordFormat
) -> DataFrame:
    """Split files, given by ``stored_as`` and ``length``, into rows with ``content`` and ``records_before``.

    The window functions process only one small row per block. A file is valid if and only if all of its splits are.
    """
    length = col("length")
    start = col("start")
    stop = col("stop")
    preceding_window = (
        Window.partitionBy("stored_as")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def aggregate_preceding(aggregate: Column) -> Column:
        return zeroifnull(aggregate.over(preceding_window))

    def read_ranges(
        ranges_df: DataFrame, read_fn: Callable, data_type: str, *columns: str
    ) -> DataFrame:
        return _read_byte_ranges(
            ranges_df,
            *folder,
            partial(read_fn, layout),
            dict.fromkeys(columns, data_type),
        )

    blocks_df = files_df.withColumn(
        "start", explode(sequence(lit(0), length - 1, lit(BLOCK_BYTES)))
    )
    blocks_df = blocks_df.withColumn("stop", least(start + BLOCK_BYTES, length))
    counts_df = read_ranges(
        blocks_df,
        _count_delimiters,
        "bigint",
        "quotes",
        "opened_if_unquoted",
        "opened_if_quoted",
    )

    depth_delta = when(col("is_quoted"), col("opened_if_quoted")).otherwise(
        col("opened_if_unquoted")
    )
    states_df = counts_df.withColumn(
        "is_quoted", aggregate_preceding(F.sum("quotes")) % 2 == 1
    )
    file_window = Window.partitionBy("stored_as")
    is_balanced = (F.sum("quotes").over(file_window) % 2 == 0) & (
        F.sum(depth_delta).over(file_window) == 0
    )
    states_df = states_df.withColumns(
        {"depth": aggregate_preceding(F.sum(depth_delta)), "is_balanced": is_balanced}
    )
    boundaries_df = read_ranges(
        states_df, _find_record_ends, "bigint", "records", "first_end", "last_end"
    )

    ranges_df = boundaries_df.select(
        *files_df.columns,
        "is_balanced",
        aggregate_preceding(F.max("last_end")).alias("start"),
        when(stop == length, length).otherwise(col("last_end")).alias("stop"),
        aggregate_preceding(F.min("first_end")).alias("first_record_bytes"),
        aggregate_preceding(F.sum("records")).alias(RECORDS_BEFORE),
    )
    return read_ranges(
        materialize(ranges_df.where(stop.isNotNull())).frame,
        _read_split,
        "binary",
        "content",
    )


def _read_byte_ranges(
    ranges_df: DataFrame,
    file_system: FileSystem,
    folder: str,
    read_fn: Callable,
    columns: Mapping[str, str],
) -> DataFrame:
    """Distribute byte ranges across tasks and append the columns ``read_fn`` returns, reading one range at a time."""

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, byte_range in enumerate(batch.to_pylist()):
                row = batch.slice(i, 1)
                with file_system.open_input_file(
                    f"{folder}/{byte_range['stored_as']}"
                ) as file:
                    for name, value in zip(columns, read_fn(file, byte_range)):
                        row = row.append_column(
                            name, pa.array([value], _ARROW_TYPES[columns[name]])
                        )
                yield row

    template_df = ranges_df.withColumns(
        {name: lit(None).cast(data_type) for name, data_type in columns.items()}
    )
    return ranges_df.repartition(get_shuffle_partitions(ranges_df)).mapInArrow(
        read_batches, template_df.schema
    )


class _Delimiters(NamedTuple):
    """The end offset, type and depth delta of each quote, bracket and separator in a block."""

    ends: np.ndarray
    is_quote: np.ndarray
    is_separator: np.ndarray
    opens: np.ndarray

    def unquoted(self, starts_quoted: bool) -> np.ndarray:
        """Return a boolean mask of the delimiters outside quotes."""
        return np.logical_xor.accumulate(self.is_quote) == starts_quoted


def _scan_delimiters(
    layout: RecordFormat, file: pa.NativeFile, block: dict
) -> _Delimiters:
    read_start = start = block["start"]
    while (
        layout.has_backslash_escapes
        and read_start
        and file.read_at(1, read_start - 1) == b"\\"
    ):
        read_start -= 1
    data = file.read_at(block["stop"] - read_start, read_start)
    if layout.has_backslash_escapes:
        data = data.replace(b"\\\\", b"__").replace(b'\\"', b"__")

    characters = [chr(code) for code in range(256)]
    is_delimiter = np.isin(characters, ['"', layout.separator, *layout.brackets])
    depth_deltas = np.array(
        [layout.brackets.get(character, 0) for character in characters]
    )
    codes = np.frombuffer(data, np.uint8)[start - read_start :]
    offsets = np.flatnonzero(is_delimiter[codes])
    matches = codes[offsets]
    return _Delimiters(
        start + offsets + 1,
        matches == ord('"'),
        matches == ord(layout.separator),
        depth_deltas[matches],
    )


def _count_delimiters(
    layout: RecordFormat, file: pa.NativeFile, block: dict
) -> tuple[int, int, int]:
    delims = _scan_delimiters(layout, file, block)
    return (
        delims.is_quote.sum(),
        delims.opens[delims.unquoted(False)].sum(),
        delims.opens[delims.unquoted(True)].sum(),
    )


def _find_record_ends(
    layout: RecordFormat, file: pa.NativeFile, block: dict
) -> tuple[int, int | None, int | None]:
    delims = _scan_delimiters(layout, file, block)
    is_unquoted = delims.unquoted(block["is_quoted"])
    depths = block["depth"] + np.cumsum(delims.opens * is_unquoted)
    record_ends = delims.ends[
        delims.is_separator & is_unquoted & (depths == layout.depth)
    ]
    return (
        (len(record_ends), record_ends[0], record_ends[-1])
        if len(record_ends)
        else (0, None, None)
    )


def _read_split(
    layout: RecordFormat, file: pa.NativeFile, piece: dict
) -> tuple[bytes | None]:
    size = piece["stop"] - piece["start"]
    if size + piece["first_record_bytes"] > MAX_PIECE_BYTES:
        if piece["is_balanced"]:
            raise ValueError(
                f"{piece['stored_as']} has a record too long to hold, after byte {piece['start']}."
            )
        return (None,)
    return (layout.frame(file, piece, file.read_at(size, piece["start"])),)
