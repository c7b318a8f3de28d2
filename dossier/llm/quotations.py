"""Reconstruct conversations for chat training from messages that quote each other, such as emails and forum posts.

No thread ids or reply headers are needed. Each message is split into unquoted text and quote levels, and then into
passages, which are hashed ignoring case, punctuation and line wrapping. A message's parent is the earlier message whose
unquoted text overlaps most with its shallowest matchable quote level. If the parent is missing from the archive, nested
quotes therefore still link it to the grandparent. Recency only breaks ties between candidates with equal overlap.

Parsing needs no shuffle. Linking shuffles only numbers and hashes, and quoted text is never shuffled.
"""

import re
import unicodedata
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    first,
    flatten,
    floor,
    format_string,
    inline,
    isnotnull,
    lit,
    max_by,
    monotonically_increasing_id,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from dossier.llm.arrays import (
    LETTER,
    NUMBER,
    Ragged,
    to_ragged_bytes,
    classify_utf8_bytes,
    is_any_of,
    mix64,
    ranges,
    shift_values,
    word_hashes,
)
from dossier.llm.frames import (
    CheckpointedTable,
    map_slices,
    with_group_row_number,
    sanitize_text,
    written,
)
from dossier.operators.graph import resolve_roots
from dossier.operators.skew import (
    Measured,
    lookup_join,
    measure_size,
    removing_steps,
    with_previous_value,
)

MAX_MESSAGES_PER_ROW = 64

# Format string for one ChatML turn; takes the role and the content.
CHAT_TURN_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"

# Minimum fraction of a quote level that a parent must match, so a shared greeting or signature doesn't imply a reply.
MIN_OVERLAP_RATIO = 0.3

_QUOTE_MARKS = re.compile(r"(?:[ \t]*>)+ ?|")
_ATTRIBUTION = re.compile(
    r"\b(?:wrote|writes|said|schrieb|a écrit|escribió)\b.{0,80}:\s*$", re.IGNORECASE
)

# A passage ends at ".", "!" or "?" before whitespace. Full-width terminators and blank lines are first replaced by ". ".
_STOPS, _SPACES = b".!?", b" \t\n\v\f\r"
_EXTRA_PASSAGE_DELIMITERS = re.compile(r"[。！？]|\n[ \t]*\n")

_PARSED_MESSAGE_SCHEMA = "struct<content: string, passages: array<struct<level: int, passage: bigint, size: int>>>"


def split_quote_levels(text: str) -> Iterator[tuple[int, str]]:
    """Yield ``(level, block)`` for each non-empty block of lines in a message, where level 0 is unquoted text.

    A line's quote level is its number of leading ``>``. Attribution lines like "Kim wrote:" before a quote are dropped.
    """
    prefixed_lines = (
        (_QUOTE_MARKS.match(line)[0], line)
        for line in text.replace("\r\n", "\n").split("\n")
    )
    by_level = groupby(prefixed_lines, key=lambda pair: pair[0].count(">"))
    blocks = [
        (level, "\n".join(line[len(prefix) :] for prefix, line in lines).strip())
        for level, lines in by_level
    ]
    for (level, block), (next_level, _) in zip(blocks, [*blocks[1:], (0, "")]):
        body, _, last_line = block.rpartition("\n")
        if (
            next_level > level
            and last_line.endswith(":")
            and _ATTRIBUTION.search(last_line)
        ):
            block = body.strip()
        if block:
            yield level, block


def hash_passages(blocks: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the block index, order-sensitive word hash and total word bytes of each passage that contains words."""
    normalized = [
        _EXTRA_PASSAGE_DELIMITERS.sub(
            ". ", unicodedata.normalize("NFC", block).casefold()
        )
        for block in blocks
    ]
    data = to_ragged_bytes(pa.array(normalized, pa.string()))
    ends = np.flatnonzero(
        is_any_of(data.values, _STOPS)
        & shift_values(is_any_of(data.values, _SPACES), 1)
    )
    passages = Ragged(data.values, np.union1d(data.offsets, ends))
    byte_classes = classify_utf8_bytes(data.values)
    in_word = (byte_classes == LETTER) | (byte_classes == NUMBER)
    words = word_hashes(passages, in_word)
    positions = ranges(np.zeros_like(words.sizes), words.sizes).astype(np.uint64)
    hashes = words.reduce(mix64(words.values + positions), np.uint64)
    sizes = passages.reduce(in_word, np.int32)
    return (
        data.row_at(passages.offsets[:-1][sizes > 0]),
        hashes[sizes > 0],
        sizes[sizes > 0],
    )


def parse_messages(texts: pa.Array) -> pa.Array:
    """Parse each message into unquoted ``content`` and distinct ``passages`` (``level``, ``passage``, ``size``)."""
    messages = [list(split_quote_levels(text)) for text in texts.to_pylist()]
    contents = pa.array(
        ["\n".join(block for level, block in msg if level == 0) for msg in messages],
        pa.string(),
    )
    block_idx, hashes, sizes = hash_passages(
        [block for msg in messages for _, block in msg]
    )
    block_keys = [(row, level) for row, msg in enumerate(messages) for level, _ in msg]
    rows, levels = np.array(block_keys, np.uint64).reshape(-1, 2)[block_idx].T
    unique_idx = np.sort(np.unique(mix64(hashes + rows) + levels, return_index=True)[1])
    fields = (
        levels[unique_idx].astype(np.int32),
        hashes[unique_idx].view(np.int64),
        sizes[unique_idx],
    )
    passages = pa.StructArray.from_arrays(fields, ["level", "passage", "size"])
    offsets = np.searchsorted(
        rows[unique_idx], np.arange(len(messages) + 1, dtype=np.uint64)
    ).astype(np.int32)
    return pa.StructArray.from_arrays(
        [contents, pa.ListArray.from_arrays(offsets, passages)], ["content", "passages"]
    )


def link_replies(
    messages: DataFrame, min_overlap: float = MIN_OVERLAP_RATIO
) -> DataFrame:
    """Assign each message (``message_id``, ``sent_at``, ``role``, ``text``) to a position in its conversation.

    Returns ``message_id``, ``role``, the unquoted ``content``, ``parent_id``, the ``depth`` below the root message, and
    ``turn``. Turns are ordered by depth and then by time, so a reply always follows its parent. ``conversation`` is a
    numeric id shared by all messages in a conversation, and is only meaningful within this result.

    Every row counts as a message, including duplicates and rows with nulls. A null ``sent_at`` sorts first, and ties
    are broken by id, role and text. Null text is treated as empty. A message with no matching parent starts a new
    conversation. Long texts are not truncated, extra columns are ignored, and empty input returns an empty DataFrame.
    """
    parsed = written(_parse_messages(messages)).frame
    with removing_steps(but_the_last=True):
        positions = written(_resolve_thread_positions(parsed, min_overlap))
    threaded = parsed.join(positions.for_join(), "row")
    return threaded.select(
        "conversation", "turn", "depth", "message_id", "parent_id", "role", "content"
    )


def build_conversations(
    messages: DataFrame,
    max_messages: int = MAX_MESSAGES_PER_ROW,
    min_overlap: float = MIN_OVERLAP_RATIO,
) -> DataFrame:
    """Aggregate the output of ``link_replies`` into ``messages`` arrays in reply order and ``chat`` text in ChatML.

    Conversations longer than ``max_messages`` are split into rows numbered by ``part``, with parent ids preserved.
    ``first_id`` is the id of a row's first message. In the chat text, a null role defaults to ``user``.
    """
    message = struct("turn", "message_id", "parent_id", "role", "content")
    part = floor(col("turn") / max_messages)
    parts = link_replies(messages, min_overlap).groupBy(
        "conversation", part.alias("part")
    )
    turns = transform(
        "messages",
        lambda msg: format_string(
            CHAT_TURN_TEMPLATE, coalesce(msg["role"], lit("user")), msg["content"]
        ),
    )
    return parts.agg(sort_array(collect_list(message)).alias("messages")).select(
        col("messages")[0]["message_id"].alias("first_id"),
        "part",
        F.size("messages").alias("n_messages"),
        "messages",
        array_join(turns, "").alias("chat"),
    )


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Parse messages into ``content`` and hashed ``passages``, adding a unique ``row`` id to distinguish duplicates."""
    texts = messages.select(
        "message_id", "sent_at", "role", sanitize_text().alias("text")
    )
    return texts.withColumn(
        "parsed",
        map_slices(col("text"), lambda: parse_messages, _PARSED_MESSAGE_SCHEMA),
    ).select(
        monotonically_increasing_id().alias("row"),
        "message_id",
        "sent_at",
        "role",
        xxhash64("text").alias("text_hash"),
        "parsed.*",
    )


def _resolve_thread_positions(parsed: DataFrame, min_overlap: float) -> DataFrame:
    """Compute ``parent_id``, ``conversation``, ``depth`` and ``turn`` for each ``row``."""
    ordered = parsed.orderBy("sent_at", "message_id", "role", "text_hash", "row")
    nodes = written(
        ordered.select(
            monotonically_increasing_id().alias("node"), "row", "message_id", "passages"
        )
    )
    parents = written(_find_parents(nodes.frame, min_overlap)).frame
    id_lookup = written(
        nodes.frame.select(
            col("node").alias("target"), col("message_id").alias("parent_id")
        )
    )
    parent_ids = lookup_join(
        parents, id_lookup, ["target"], "inner", spread_by=["node"]
    ).drop("target")
    tree = nodes.frame.join(resolve_roots(parents).frame, "node", "left").join(
        parent_ids, "node", "left"
    )
    conversation = coalesce("target", "node").alias("conversation")
    depth = zeroifnull("distance").alias("depth")
    tree = written(tree.select("node", "row", "parent_id", conversation, depth)).frame
    return with_group_row_number(tree, "turn", "conversation", ["depth", "node"]).drop(
        "node"
    )


def _find_parents(nodes: DataFrame, min_overlap: float) -> DataFrame:
    """Map each reply (``node``, a chronological id) to its parent (``target``), breaking ties by recency.

    Equivalent to comparing every quote level with every earlier message. The most recent source of each passage is
    scored first; other messages that contain the passage are scored only if one of them could still rank higher.
    """
    occurrences = nodes.select("node", inline("passages"))
    unquoted = occurrences.where("level = 0").withColumnRenamed("node", "original")
    shared_passages = written(
        unquoted.groupBy("passage")
        .agg(count("*").alias("holders"))
        .where("holders > 1")
    )
    passage_list = sort_array(
        collect_list(_encode_passage(col("passage"), col("size")))
    ).alias("held")
    source_passages = written(
        lookup_join(unquoted, shared_passages, ["passage"], "inner", ["original"])
        .groupBy("original")
        .agg(passage_list)
    )
    levels = _best_nearest_candidates(occurrences, shared_passages, source_passages)
    scores = (
        levels.select("node", "level", "total", "best.*")
        .where(_meets_min_overlap(min_overlap))
        .drop("total")
    )
    prefixes = written(_prefix_filter_passages(levels, min_overlap))
    if prefixes.rows:
        scores = scores.unionByName(
            _best_overall_candidates(
                prefixes.frame, levels, source_passages, min_overlap
            )
        )
    return scores.groupBy("node").agg(
        max_by("original", struct(-col("level"), "size", "original")).alias("target")
    )


def _best_nearest_candidates(
    occurrences: DataFrame,
    shared_passages: CheckpointedTable,
    source_passages: CheckpointedTable,
) -> DataFrame:
    """Return each quote level's ``total`` size and the ``best`` candidate among its passages' most recent sources.

    ``shared`` lists the matched passages that have multiple sources. Any other match counts toward its only source.
    """
    quotes = _with_nearest_original(measure_size(occurrences), "passage")
    if not shared_passages.fits_broadcast:
        quotes = written(quotes).frame
    quotes = lookup_join(
        quotes, shared_passages, ["passage"], "left", spread_by=["node"]
    )
    is_shared = isnotnull("holders") & isnotnull("original")
    window = Window.partitionBy("node", "level")
    by_source = quotes.repartition("node").groupBy("node", "level", "original")
    source_stats = by_source.agg(
        F.sum("size").alias("total"),
        zeroifnull(F.sum(when(~is_shared, col("size")))).alias("alone"),
        collect_list(
            when(is_shared, struct("passage", "size", "holders", "original"))
        ).alias("shared"),
    )
    level_aggs = {
        "total": F.sum("total").over(window),
        "shared": flatten(collect_list("shared").over(window)),
    }
    candidates = source_stats.withColumns(level_aggs).where(isnotnull("original"))
    if not source_passages.fits_broadcast:
        candidates = written(candidates).frame
    scored = lookup_join(
        candidates, source_passages, ["original"], "left", spread_by=["node"]
    )
    best = F.max(
        struct((col("alone") + _overlap_size()).alias("size"), "original")
    ).alias("best")
    return written(
        scored.groupBy("node", "level", "total").agg(
            best, first("shared").alias("shared")
        )
    ).frame


def _prefix_filter_passages(levels: DataFrame, min_overlap: float) -> DataFrame:
    """Return each level's rarest passages, at least one of which a candidate needs to outrank the current ``best``.

    A candidate's overlap is at most the size of its rarest passage plus all more frequent ones, and the candidate
    cannot be newer than that passage's most recent source.
    """
    frequency_window = Window.partitionBy("node", "level").orderBy(
        desc("holders"), "passage"
    )
    passages = levels.where(F.size("shared") > 1).select(
        "node", "level", "total", "best", inline("shared")
    )
    upper_bounds = passages.withColumn("size", F.sum("size").over(frequency_window))
    can_improve = _meets_min_overlap(min_overlap) & (
        struct("size", "original") > col("best")
    )
    return upper_bounds.where(can_improve).select("node", "level", "passage")


def _best_overall_candidates(
    prefixes: DataFrame,
    levels: DataFrame,
    source_passages: CheckpointedTable,
    min_overlap: float,
) -> DataFrame:
    """Return each level's top matches (``original``, overlap ``size``) among earlier sources of its prefix passages.

    Messages with identical shared passages form a group (``kind``), scored once and resolved to its nearest member.
    """
    members = source_passages.frame.withColumn("kind", xxhash64("held"))
    groups = written(
        members.groupBy("kind").agg(
            F.min("original").alias("earliest"), first("held").alias("held")
        )
    )
    passages = transform(
        "held", lambda encoded: substring_index(encoded, ":", 1).cast("bigint")
    )
    postings = written(
        groups.frame.select("kind", "earliest", explode(passages).alias("passage"))
    )
    matches = lookup_join(
        prefixes, postings, ["passage"], "inner", spread_by=["node"]
    ).where("earliest < node")
    pairs = (
        matches.select("node", "level", "kind")
        .repartition("node", "level")
        .distinct()
        .join(levels, ["node", "level"])
    )
    scored = lookup_join(pairs, groups, ["kind"], "inner", spread_by=["node"])
    scored = scored.select(
        "node", "level", "total", "kind", _overlap_size().alias("size")
    )
    ranked = scored.withColumn(
        "most", F.max("size").over(Window.partitionBy("node", "level"))
    )
    top_matches = ranked.where(
        _meets_min_overlap(min_overlap) & (col("size") == col("most"))
    ).drop("total", "most")
    sources = members.select(
        col("original").alias("node"), lit(0).alias("level"), "kind"
    )
    return _with_nearest_original(
        written(top_matches.unionByName(sources, allowMissingColumns=True)), "kind"
    ).drop("kind")


def _with_nearest_original(occurrences: Measured, key: str) -> DataFrame:
    """Return the quoted occurrences with ``original``, the most recent earlier node with the same key at level 0."""
    is_unquoted = col("level") == 0
    # Sort a message's quotes just before its unquoted passages to prevent self-matches.
    sort_key = 2 * col("node") + is_unquoted.cast("int")
    events = occurrences.select("*", when(is_unquoted, col("node")).alias("own"))
    return (
        with_previous_value(events, "own", "original", key, sort_key)
        .where(~is_unquoted)
        .drop("own")
    )


def _meets_min_overlap(min_overlap: float) -> Column:
    return col("size") / col("total") >= min_overlap


def _encode_passage(passage: Column, size: Column) -> Column:
    """Encode a passage hash and its size as one string, since Spark intersects arrays of structs in quadratic time."""
    return concat_ws(":", passage, size)


def _overlap_size() -> Column:
    """Sum the sizes of a level's ``shared`` passages that also appear in the candidate's ``held`` array."""
    common = array_intersect(
        transform("shared", lambda x: _encode_passage(x["passage"], x["size"])), "held"
    )
    sizes = transform(
        common, lambda encoded: substring_index(encoded, ":", -1).cast("bigint")
    )
    return zeroifnull(
        aggregate(sizes, lit(0).cast("bigint"), lambda total, size: total + size)
    )
