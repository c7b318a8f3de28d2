"""Detect benchmark passages in a corpus using spaced-seed hashing, tolerating word substitutions.

A seed hashes the tokens at the 1 positions of a mask and ignores those at the 0 positions. The seeds at every corpus
position are prefiltered with a Bloom filter of the benchmark's seeds. The few remaining candidates are joined to the
benchmark seeds, each with its surrounding tokens, and verified token by token. The corpus is tokenized once and its
texts are never shuffled, regardless of the benchmark size.

Tokens are lowercased runs of letters and digits, so punctuation and whitespace are ignored.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from dossier.llm.arrays import (
    LETTER,
    NUMBER,
    Ragged,
    to_ragged_bytes,
    classify_utf8_bytes,
    skipgram_hashes,
    slice_batches,
    word_hashes,
)
from dossier.llm.bloom import build_bloom_filter, probe_filter
from dossier.llm.frames import sanitize_text, row_key, anti_join_keys, written
from dossier.operators.skew import lookup_join, removing_steps

# The Bloom filter is probed at every corpus position, so it needs a much lower false positive rate than usual.
BLOOM_CELLS_PER_SEED = 512

_SEEDS_PER_BATCH = 1 << 15

# Alignment symbols for a token pair: match, substitution and out of bounds.
_SAME, _CHANGED, _BEYOND = "=x-"


@dataclass(frozen=True)
class OverlapRule:
    """A document overlaps an item if ``window`` consecutive tokens of both differ in at most ``substitutions`` places.

    An item shorter than the window must match exactly and in full. An item shorter than the solid (all-ones) mask is
    too short to indicate contamination and never matches. The masks are validated to be lossless: for any placement of
    the substitutions in a window, at least one mask avoids them all.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "111010111", "111000010111")

    def __post_init__(self):
        if "0" in min(self.masks, key=len) or any(
            mask.strip("0") != mask for mask in self.masks
        ):
            raise ValueError(
                "The shortest mask must be solid, and every mask must start and end with a 1."
            )
        seed_positions = [
            {start + offset for offset in offsets}
            for offsets in self.places
            for start in range(self.window - offsets[-1])
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(seed.isdisjoint(substituted) for seed in seed_positions):
                raise ValueError(
                    f"These masks would miss a window with substitutions at {substituted}."
                )

    @property
    def places(self) -> list[list[int]]:
        """The offsets of the ones in each mask."""
        return [
            [offset for offset, digit in enumerate(mask) if digit == "1"]
            for mask in self.masks
        ]

    @property
    def lead(self) -> int:
        """The maximum number of tokens that can precede a seed within a window."""
        return self.window - min(map(len, self.masks))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag and ``n_items``, the number of benchmark items it overlaps.

    The remaining columns describe the closest item, with ties broken by smallest id: its ``item_id``, the minimum
    ``substitutions`` in a window, and the zero-based ``first_token`` and ``last_token`` that its windows cover in the
    document. These are null for clean rows. Items are identified by id; those with a null id count as a single item,
    which sorts last. Null and empty texts on either side never match. Duplicate rows get the same result, and ids may
    be null. Long texts are searched in full and other columns are ignored. An empty benchmark leaves every row clean,
    and empty input produces empty output.
    """
    closest = F.min(
        struct(
            "substitutions", isnull("item_id"), "item_id", "first_token", "last_token"
        )
    )
    with removing_steps(but_the_last=True):
        contexts = written(_build_seed_contexts(benchmark, rule)).frame
        overlaps = _aggregate_overlaps_by_item(
            written(_find_overlaps(docs, contexts, rule)).frame, contexts
        )
        doc_matches = written(
            overlaps.groupBy("key").agg(
                count("*").alias("n_items"), closest.alias("closest")
            )
        )
    keys_df = docs.select("doc_id", row_key().alias("key"))
    return keys_df.join(doc_matches.for_join(), "key", "left").select(
        "doc_id",
        isnotnull("n_items").alias("contaminated"),
        zeroifnull("n_items").alias("n_items"),
        *(
            f"closest.{name}"
            for name in ("item_id", "substitutions", "first_token", "last_token")
        ),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, preserving all columns."""
    with removing_steps(but_the_last=True):
        contaminated = written(
            _find_overlaps(docs, _build_seed_contexts(benchmark, rule), rule)
            .select("key")
            .distinct()
        )
    return anti_join_keys(docs, row_key(), contaminated)


def _build_seed_contexts(benchmark: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return each distinct seed and token context, with the ``items`` that contain it and their hash as ``group``."""
    by_context = _extract_seeds(benchmark, col("item_id"), rule).groupBy(
        "seed", col("around").alias("expected"), "length"
    )
    items = sort_array(collect_set(struct(col("key").alias("item_id"))))
    # xxhash64 ignores nulls, so include the size to distinguish groups that contain an item with a null id.
    return by_context.agg(items.alias("items")).withColumn(
        "group", xxhash64("items", size("items"))
    )


def _find_overlaps(
    docs: DataFrame, contexts: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return one row per document and item ``group`` with a verified window. Shared contexts are compared once."""
    benchmark_seeds = written(contexts.drop("items"))
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        build_bloom_filter(
            benchmark_seeds, col("seed"), BLOOM_CELLS_PER_SEED
        ).to_numpy()
    )
    candidates_df = _extract_seeds(docs, row_key(), rule, bloom_filter).drop("length")
    if not benchmark_seeds.fits_broadcast:
        candidates_df = written(candidates_df).frame
    hits = lookup_join(
        candidates_df, benchmark_seeds, ["seed"], "inner", spread_by=["key", "position"]
    )
    per_group = _verify_windows(hits, rule).groupBy("key", "group")
    return per_group.agg(
        F.min("substitutions").alias("substitutions"),
        F.min("start").alias("first_token"),
        F.max(col("start") + col("length") - 1).alias("last_token"),
    )


def _aggregate_overlaps_by_item(overlaps: DataFrame, contexts: DataFrame) -> DataFrame:
    """Aggregate overlaps to one row per document and item, across all groups that contain the item."""
    groups = written(contexts.select("group", "items").dropDuplicates(["group"]))
    exploded_df = lookup_join(
        overlaps, groups, ["group"], "inner", spread_by=["key"]
    ).select("*", inline("items"))
    return exploded_df.groupBy("key", "item_id").agg(
        F.min("substitutions").alias("substitutions"),
        F.min("first_token").alias("first_token"),
        F.max("last_token").alias("last_token"),
    )


def _extract_seeds(
    texts: DataFrame,
    key: Column,
    rule: OverlapRule,
    bloom_filter: Broadcast | None = None,
) -> DataFrame:
    """Extract seeds with their ``position`` and the token hashes ``around`` them, zero-padded outside the text.

    ``length`` is the window length for the text.
    """
    window = rule.window
    lead = rule.lead
    masks = rule.places

    def generate_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in slice_batches(batches, "text"):
            data = to_ragged_bytes(pc.utf8_lower(chunk["text"]))
            classes = classify_utf8_bytes(data.values)
            tokens = word_hashes(
                data, (classes == LETTER) | (classes == NUMBER)
            ).padded(window)
            for mask_index, offsets in enumerate(masks):
                seeds = skipgram_hashes(tokens.values, offsets) + np.uint64(mask_index)
                candidates = (
                    np.arange(len(seeds))
                    if bloom_filter is None
                    else probe_filter(bloom_filter.value, seeds)
                )
                candidates = candidates[
                    (tokens.values[candidates] != 0)
                    & (tokens.values[candidates + offsets[-1]] != 0)
                ]
                for start in range(0, len(candidates), _SEEDS_PER_BATCH):
                    positions = candidates[start : start + _SEEDS_PER_BATCH]
                    rows = tokens.row_at(positions)
                    # Negative indices before the first text wrap around to the zero padding after the last text.
                    context = tokens.values.view(np.int64)[
                        positions[:, None] + np.arange(-lead, window)
                    ]
                    columns = {
                        "key": chunk["key"].take(rows),
                        "seed": seeds[positions].view(np.int64),
                        "position": positions - tokens.offsets[rows],
                        "around": Ragged(
                            context.ravel(),
                            np.arange(len(positions) + 1) * (lead + window),
                        ).to_lists(),
                        "length": np.minimum(tokens.sizes[rows] - window, window),
                    }
                    yield pa.record_batch(columns)

    keyed_df = texts.select(key.alias("key"), sanitize_text().alias("text"))
    key_type = keyed_df.schema["key"].dataType.simpleString()
    return keyed_df.mapInArrow(
        generate_seeds,
        f"key {key_type}, seed bigint, position bigint, around array<bigint>, length bigint",
    )


def _verify_windows(hits: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return the windows around each hit, by ``start``, that fit inside both texts and meet the substitution limit."""

    def compare_tokens(actual: Column, expected: Column) -> Column:
        return (
            when((actual == 0) | (expected == 0), _BEYOND)
            .when(actual == expected, _SAME)
            .otherwise(_CHANGED)
        )

    length = col("length")
    shift = col("shift")
    marks = col("marks")
    alignment = array_join(zip_with("around", "expected", compare_tokens), "").alias(
        "alignment"
    )
    aligned_df = hits.select("key", "group", "position", "length", alignment)
    windows_df = aligned_df.withColumn(
        "shift", explode(sequence(lit(0), lit(rule.lead)))
    ).withColumns(
        {
            "start": col("position") - rule.lead + shift,
            "marks": substr("alignment", shift + 1, length.cast("int")),
        }
    )
    substitutions = F.length(replace(marks, lit(_SAME)))
    scored_df = windows_df.where(~marks.contains(_BEYOND)).withColumn(
        "substitutions", substitutions
    )
    return scored_df.where(
        col("substitutions")
        <= when(length == rule.window, rule.substitutions).otherwise(0)
    )
