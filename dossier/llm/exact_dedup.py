"""Exact deduplication with a two-pass Bloom filter, using only DataFrame functions.

The first pass counts all text hashes into a Bloom filter and keeps the cells hit at least twice. The second probes
every row: only candidate duplicates are shuffled and compared by SHA-256, while the rest bypass the shuffle.

Texts are duplicates if they are identical after removing ASCII whitespace; null is treated as empty. The longest text
in each group is kept, with ties broken by the smallest ``doc_id``, nulls last. If rows still tie, exactly one is kept.
Long texts are hashed in full, other columns are ignored, and empty input produces an empty result.

The filter size is capped. Beyond roughly 30 million duplicated texts its false positive rate rises, which increases
the shuffle size but does not affect the result.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    length,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    replace,
    sha2,
    struct,
    unhex,
    xxhash64,
    zeroifnull,
)

from dossier.llm.bloom import build_duplicate_filter
from dossier.llm.frames import written
from dossier.operators.skew import lookup_join, removing_steps

IGNORED_CHARACTERS = " \t\n\v\f\r"


def find_exact_copies(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, its duplicate group's ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``."""
    rank = struct(*_dedup_sort_keys(), monotonically_increasing_id().alias("row"))
    hashes = written(docs.select(_digest().alias("digest"), rank.alias("rank")))
    candidates, unique = build_duplicate_filter(hashes, xxhash64("digest")).split(
        hashes.frame, xxhash64("digest")
    )
    groups = written(
        candidates.groupBy("digest").agg(
            F.min("rank").alias("best"), count("*").alias("group_size")
        )
    )
    grouped = lookup_join(candidates, groups, ["digest"], "inner", spread_by=["rank"])
    return grouped.unionByName(
        unique.withColumns({"best": col("rank"), "group_size": lit(1)})
    ).select(
        "rank.doc_id",
        col("best.doc_id").alias("keep_id"),
        "group_size",
        (col("rank.row") == col("best.row")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one row per duplicate group, with all its columns. Map-side aggregation reduces large groups."""
    with removing_steps(but_the_last=True):
        bloom = build_duplicate_filter(
            written(docs.select(xxhash64(_strip_whitespace()).alias("hash"))),
            col("hash"),
        )
    candidates, unique = bloom.split(docs, xxhash64(_strip_whitespace()))
    rank = struct(*_dedup_sort_keys())
    ranked = candidates.select(
        struct("*").alias("doc"), _digest().alias("digest"), rank.alias("rank")
    )
    return (
        ranked.groupBy("digest")
        .agg(min_by("doc", "rank").alias("doc"))
        .select("doc.*")
        .union(unique)
    )


def _strip_whitespace() -> Column:
    """Remove ASCII whitespace. Literal replacements operate on bytes and take half the time of a regex."""
    return reduce(replace, map(lit, IGNORED_CHARACTERS), coalesce("text", lit("")))


def _digest() -> Column:
    return unhex(sha2(_strip_whitespace(), 256))


def _dedup_sort_keys() -> list[Column]:
    return [
        (-zeroifnull(length("text"))).alias("shortness"),
        isnull("doc_id").alias("nameless"),
        col("doc_id"),
    ]
