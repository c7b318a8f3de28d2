"""Remove duplicate passages from a corpus (exact substring deduplication) using sharded suffix arrays.

A *window* is a fixed-length byte range of a UTF-8 text. A byte is removed if any window covering it also occurs at
another position, in the same document or a different one. All occurrences are removed, including the first.

Suffix arrays are built per shard, so identical windows must be co-located in the same shard:

1. A window's *anchor* (minimizer) is the minimum hash of its shorter substrings. Identical windows share an anchor, as
   do most adjacent windows, which form a *segment*. A segment with a unique anchor cannot contain a duplicate.
2. Each remaining anchor is assigned a bucket (the ``home`` column). A rare anchor uses the bucket of a block that
   contains it, so a copied passage is shuffled in long pieces. A frequent anchor gets its own bucket, so the many
   copies of its segments can be deduplicated.
3. All pieces in a bucket go to the same shard, whose suffix array identifies the duplicate windows.

Hashes are only used for candidate selection and partitioning. Window equality is always checked on the raw bytes.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from dossier.llm.arrays import (
    GOLDEN_RATIO_64,
    LOW_BYTE_MASKS,
    Ragged,
    to_ragged_bytes,
    sliding_uint64,
    mix64,
    ranges,
    find_runs,
    slice_batches,
)
from dossier.llm.frames import (
    CheckpointedTable,
    prefiltered_join,
    matching,
    row_key,
    written,
)
from dossier.llm.induced_sorting import SpillArray, blocks, suffix_array
from dossier.operators.skew import lookup_join, removing_steps, get_shuffle_partitions

WINDOW_BYTES = 200

# Shards can be any size but need about 25x their size on disk. Small shards fit in cache and sort fastest.
SHARD_BYTES = 1 << 20

# A bucket of rare anchors holds at most about BLOCK_WINDOWS * RARE_OCCURRENCES windows.
BLOCK_WINDOWS = 8192
RARE_OCCURRENCES = 12

_HASHED_BYTES = 1 << 17
_DIGEST = np.dtype("V32")
_OUTSIDE, _SINGLE, _REPEATED = range(3)


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the ``removed`` (start, end) byte spans and the ``kept`` bytes for each row.

    Spans are merged and sorted. A span boundary may split a multi-byte character, so ``kept`` is binary. Nothing is
    removed from texts that are null, empty or shorter than the window. Duplicate rows count as copies of each other,
    and ids may be null or non-unique. Long texts are not truncated, other columns are ignored, and empty input
    produces empty output.
    """
    texts = docs.select(
        "doc_id",
        row_key().alias("row"),
        coalesce("text", lit("")).cast("binary").alias("data"),
    )
    covered = struct(
        (col("key.offset") + col("first")).alias("start"),
        (col("key.offset") + col("last") + window).alias("end"),
    )
    with removing_steps(but_the_last=True):
        repeats = _find_repeated_windows(
            _split_into_blocks(texts, window), window, max(window // 3, 1), shard_bytes
        )
        spans_by_row = written(
            repeats.groupBy("key.row").agg(
                array_sort(collect_set(covered)).alias("covered")
            )
        )
    remove_udf = arrow_udf(
        _remove_spans,
        "struct<removed: array<struct<start: bigint, end: bigint>>, kept: binary>",
    )
    return (
        prefiltered_join(texts, spans_by_row, "row")
        .select(
            "doc_id",
            octet_length("data").cast("bigint").alias("n_bytes"),
            remove_udf("data", "covered").alias("cut"),
        )
        .select("doc_id", "n_bytes", "cut.*")
    )


def _split_into_blocks(texts: DataFrame, window: int) -> DataFrame:
    """Split texts into overlapping blocks so that each window is contained in exactly one block."""
    last_window_start = octet_length("data") - window
    offsets = when(
        last_window_start >= 0, sequence(lit(0), last_window_start, lit(BLOCK_WINDOWS))
    )
    block = substring("data", col("offset") + 1, BLOCK_WINDOWS + window - 1)
    key = struct("row", "offset")
    return texts.withColumn("offset", explode(offsets)).select(
        key.alias("key"), block.alias("data")
    )


def _find_repeated_windows(
    strings: DataFrame, window: int, anchor_bytes: int, shard_bytes: int
) -> DataFrame:
    """Return start offset ranges (``first .. last``) of duplicate windows in short (``key``, ``data``) strings."""
    pieces = written(_pieces(strings, window, anchor_bytes))
    distinct_pieces = written(
        pieces.frame.groupBy("home", "digest", "data").agg(F.count("*").alias("copies"))
    )
    repeats = _find_repeats_in_pieces(
        distinct_pieces, window, anchor_bytes, shard_bytes
    )
    ranges_by_digest = written(
        repeats.groupBy("digest").agg(
            collect_list(struct("first", "last")).alias("ranges")
        )
    )
    occurrences = pieces.frame.select("key", "start", "digest")
    joined = lookup_join(
        occurrences, ranges_by_digest, ["digest"], "inner", spread_by=["key", "start"]
    )
    piece_ranges = joined.select("key", "start", inline("ranges"))
    return piece_ranges.select(
        "key",
        *((col("start") + col(bound)).alias(bound) for bound in ("first", "last")),
    )


def _pieces(strings: DataFrame, window: int, anchor_bytes: int) -> DataFrame:
    """Extract the substrings with non-unique anchors, starting a new piece wherever the bucket changes."""
    schema = f"key {strings.schema['key'].dataType.simpleString()}, anchor bigint, first bigint, last bigint"
    segments = written(
        strings.mapInArrow(
            partial(_split_by_anchor, window=window, anchor_bytes=anchor_bytes), schema
        )
    ).frame
    anchor_stats = segments.groupBy("anchor").agg(
        F.count("*").alias("count"), F.min(xxhash64("key")).alias("holder")
    )
    bucket = when(col("count") <= RARE_OCCURRENCES, col("holder")).otherwise(
        col("anchor")
    )
    anchor_buckets = written(
        anchor_stats.where(col("count") > 1).select("anchor", bucket.alias("home"))
    )

    candidates = matching(
        segments, anchor_buckets, "anchor", spread_by=["key", "first"]
    )
    sorted_segments = sort_array(collect_set(struct("first", "last", "home", "anchor")))
    segments_by_key = candidates.groupBy("key").agg(sorted_segments.alias("segments"))
    merged = written(
        segments_by_key.select(
            "key", _merge_overlapping_segments("segments", window).alias("stretches")
        )
    )
    piece = substring(
        "data",
        (col("first") + 1).cast("int"),
        (col("last") - col("first") + window).cast("int"),
    )
    return (
        matching(strings, merged, "key")
        .select("key", "data", inline("stretches"))
        .select("key", col("first").alias("start"), "home", piece.alias("data"))
        .withColumn("digest", unhex(sha2("data", 256)))
    )


def _merge_overlapping_segments(segments_col: str, window: int) -> Column:
    """Merge segments in the same bucket whose byte ranges overlap.

    Repetitions within periodic text are left unmerged so that they can be deduplicated. Windows between two merged
    segments have unique anchors, so including them does not affect the result.
    """

    def is_boundary(left: Column, right: Column) -> Column:
        overlapping = (left["last"] + window >= right["first"]) & (
            left["home"] == right["home"]
        )
        return ~(overlapping & (left["anchor"] != right["anchor"])).eqNullSafe(True)

    starts = F.filter(
        segments_col, lambda segment, i: is_boundary(get(segments_col, i - 1), segment)
    )
    ends = F.filter(
        segments_col, lambda segment, i: is_boundary(segment, get(segments_col, i + 1))
    )
    return zip_with(
        starts,
        ends,
        lambda first, last: first.withField("last", last["last"]).dropFields("anchor"),
    )


def _find_repeats_in_pieces(
    distinct_pieces: CheckpointedTable, window: int, anchor_bytes: int, shard_bytes: int
) -> DataFrame:
    """Return the ranges of duplicate windows, keyed by piece ``digest``.

    A passage shared by many documents, each with different surrounding text, skews the buckets of its anchors. Pieces
    in skewed buckets are repartitioned using anchors almost as long as the window. If skew remains, the full window is
    used as the anchor, which leaves one distinct piece per anchor.
    """
    pieces = distinct_pieces.frame
    skewed_buckets = (
        _find_skewed_buckets(pieces, shard_bytes)
        if anchor_bytes < window and distinct_pieces.size > shard_bytes
        else []
    )
    repeats = _search_shards(
        distinct_pieces.where(~col("home").isin(skewed_buckets)), window, shard_bytes
    )
    if not skewed_buckets:
        return repeats
    copy_number = explode(sequence(lit(1), least("copies", lit(2))))
    skewed_pieces = pieces.where(col("home").isin(skewed_buckets)).withColumn(
        "copy", copy_number
    )
    strings = skewed_pieces.select(struct("digest", "copy").alias("key"), "data")
    next_anchor_bytes = (
        long_anchor_bytes
        if (long_anchor_bytes := window - window // 16) > anchor_bytes
        else window
    )
    skewed_repeats = _find_repeated_windows(
        strings, window, next_anchor_bytes, shard_bytes
    ).where(col("key.copy") == 1)
    return repeats.unionByName(skewed_repeats.select("key.digest", "first", "last"))


def _find_skewed_buckets(pieces: DataFrame, shard_bytes: int) -> list[int]:
    """Return buckets larger than both a shard and the average partition. Collects fewer rows than there are tasks."""
    bucket_sizes = pieces.groupBy("home").agg(F.sum(octet_length("data")).alias("load"))
    avg_task_bytes = bucket_sizes.agg(F.sum("load")).scalar() / get_shuffle_partitions(
        pieces
    )
    return [
        row.home
        for row in bucket_sizes.where(
            col("load") > greatest(avg_task_bytes, lit(shard_bytes))
        ).collect()
    ]


def _search_shards(
    pieces: CheckpointedTable, window: int, shard_bytes: int
) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shard_batches in groupby(
            _assign_shards(batches, shard_bytes), key=lambda pair: pair[0]
        ):
            yield from _search_shard((batch for _, batch in shard_batches), window)

    partitioned = pieces.frame.repartition(
        pieces.python_tasks, "home"
    ).sortWithinPartitions("home")
    return partitioned.mapInArrow(
        search_partition, "digest binary, first bigint, last bigint"
    )


def _split_by_anchor(
    batches: Iterator[pa.RecordBatch], window: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of windows that share an anchor. A run is split if its anchor recurs, so the anchor counts twice."""
    for batch in slice_batches(batches, "data", _HASHED_BYTES):
        strings = to_ragged_bytes(batch["data"])
        hashes = _substring_hashes(strings.values, anchor_bytes)
        anchors = _sliding_minimum(hashes, window - anchor_bytes + 1)
        start_limits = strings.offsets[1:] - window + 1
        anchor_changes = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
        splits = np.sort(
            np.concatenate([anchor_changes, strings.offsets[:-1], start_limits])
        )
        recurrences = (
            np.flatnonzero(hashes[len(hashes) - len(anchors) + 1 :] == anchors[:-1]) + 1
        )
        distances = (
            recurrences - splits[np.searchsorted(splits, recurrences, "right") - 1]
        )
        # One split per window length is enough, and avoids a segment per byte for runs of a single character.
        recurrences, interval_starts = (
            recurrences[distances > 0],
            (recurrences - distances % window)[distances > 0],
        )
        splits = np.sort(
            np.concatenate(
                [splits, recurrences[np.diff(interval_starts, prepend=-1) != 0]]
            )
        )
        rows = strings.row_at(splits[:-1])
        is_valid = (splits[:-1] < splits[1:]) & (splits[:-1] < start_limits[rows])
        rows = rows[is_valid]
        starts = splits[:-1][is_valid]
        ends = splits[1:][is_valid]
        columns = {
            "key": batch["key"].take(rows),
            "anchor": anchors[starts].view(np.int64),
            "first": starts - strings.offsets[rows],
            "last": ends - 1 - strings.offsets[rows],
        }
        yield pa.record_batch(columns)


def _doubling_steps(current_width: int, target_width: int) -> Iterator[int]:
    """Yield the increments that grow a span to ``target_width``, at most doubling it each time."""
    while step := min(current_width, target_width - current_width):
        yield step
        current_width += step


def _substring_hashes(data: np.ndarray, width: int) -> np.ndarray:
    initial_width = min(width, 8)
    hashes = (
        sliding_uint64(data)[: len(data) - initial_width + 1]
        & LOW_BYTE_MASKS[initial_width]
    )
    for step in _doubling_steps(initial_width, width):
        left = hashes[:-step] * (GOLDEN_RATIO_64 + np.uint64(2 * step))
        hashes = (left ^ (left >> 32)) + hashes[step:]
    return mix64(hashes)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    for step in _doubling_steps(1, width):
        values = np.minimum(values[:-step], values[step:])
    return values


def _assign_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split pieces sorted by bucket into shards. Each bucket is assigned to the shard containing its first byte."""
    bytes_seen, prev_bucket, prev_shard = 0, 0, 0
    for batch in batches:
        buckets = batch["home"].to_numpy()
        offsets = bytes_seen + to_ragged_bytes(batch["data"]).offsets
        is_bucket_start = buckets != np.append(prev_bucket, buckets[:-1])
        shards = np.maximum.accumulate(
            np.where(is_bucket_start, offsets[:-1] // shard_bytes, prev_shard)
        )
        for shard, start, count in zip(
            *np.unique(shards, return_index=True, return_counts=True)
        ):
            yield shard, batch.slice(start, count)
        bytes_seen = offsets[-1]
        prev_bucket = buckets[-1]
        prev_shard = shards[-1]


def _spill_shard(
    batches: Iterator[pa.RecordBatch], window: int
) -> tuple[Ragged, np.ndarray, np.ndarray]:
    """Spill a shard to disk and return its pieces, their digests and the window state at each position."""
    data = SpillArray(np.uint8)
    offsets = SpillArray(np.int64)
    digests = SpillArray(_DIGEST)
    states = SpillArray(np.uint8)
    offsets.append(np.zeros(1))
    for batch in slice_batches(batches, "data"):
        pieces = to_ragged_bytes(batch["data"])
        offsets.append(data.size + pieces.offsets[1:])
        data.append(pieces.values)
        digests.append(to_ragged_bytes(batch["digest"]).values.view(_DIGEST))
        initial_states = np.repeat(
            np.where(batch["copies"].to_numpy() > 1, _REPEATED, _SINGLE), pieces.sizes
        )
        states.append(
            np.where(
                ranges(-pieces.sizes, pieces.sizes) <= -window, initial_states, _OUTSIDE
            )
        )
    return (
        Ragged(data.mapped(), offsets.mapped()),
        digests.mapped(),
        states.mapped(zeros=1),
    )


def _search_shard(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the ranges of duplicate windows in one shard.

    Suffixes that start with the same window are adjacent in the suffix array, once windows that cross a piece
    boundary are filtered out.
    """
    shard, digests, states = _spill_shard(batches, window)
    group_offset, prev_start, prev_group = 0, 0, -1
    for positions, lcp in suffix_array(shard.values, window):
        groups = group_offset + np.cumsum(lcp < window)
        in_bounds = states[positions] != _OUTSIDE
        group_offset = groups[-1]
        starts = np.append(prev_start, positions[in_bounds])
        groups = np.append(prev_group, groups[in_bounds])
        duplicates = np.flatnonzero(groups[1:] == groups[:-1])
        states[starts[duplicates]] = states[starts[duplicates + 1]] = _REPEATED
        prev_start, prev_group = starts[-1], groups[-1]

    for block in blocks(len(shard.values)):
        boundaries = shard.offsets[
            slice(*np.searchsorted(shard.offsets, [block.start, block.stop]))
        ]
        starts, ends = (
            pos + block.start
            for pos in find_runs(states[block] == _REPEATED, boundaries - block.start)
        )
        rows = shard.row_at(starts)
        first = starts - shard.offsets[rows]
        last = ends - 1 - shard.offsets[rows]
        yield pa.record_batch(
            {
                "digest": pa.array(digests[rows].tolist(), pa.binary()),
                "first": first,
                "last": last,
            }
        )


def _remove_spans(texts: pa.Array, covered: pa.Array) -> pa.Array:
    """Merge each text's sorted spans where they overlap or are adjacent, and concatenate the remaining bytes."""
    removed, retained = [], []
    for text, spans in zip(to_ragged_bytes(texts).split(), covered.to_pylist()):
        merged = []
        for span in spans or []:
            if merged and span["start"] <= merged[-1]["end"]:
                merged[-1]["end"] = max(merged[-1]["end"], span["end"])
            else:
                merged.append(span)
        bounds = [0, *(bound for span in merged for bound in span.values()), len(text)]
        removed.append(merged)
        retained.append(
            b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
        )
    spans_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    return pa.StructArray.from_arrays(
        [pa.array(removed, spans_type), pa.array(retained, pa.binary())],
        ["removed", "kept"],
    )
