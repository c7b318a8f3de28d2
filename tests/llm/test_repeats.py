import hashlib
import random
import tracemalloc
from collections import Counter, defaultdict
from os.path import commonprefix
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dossier.llm import induced_sorting, queries, repeats
from dossier.llm.induced_sorting import suffix_array
from dossier.llm.repeats import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
)


def brute_force_remove_repeats(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(text[start : start + window])
        for text in texts
        for start in range(len(text) - window + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removed_mask = np.zeros(len(text), bool)
        for start in range(len(text) - window + 1):
            if window_counts[hash(text[start : start + window])] > 1:
                removed_mask[start : start + window] = True
        spans = (
            np.flatnonzero(np.diff(removed_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        yield doc_id, len(text), spans, np.frombuffer(text, np.uint8)[
            ~removed_mask
        ].tobytes()


def assert_matches_brute_force(spark, rows, window, **options):
    result_rows = remove_repeated_passages(
        make_corpus_df(spark, rows), window, **options
    ).collect()
    actual = (
        (row.doc_id, row.n_bytes, [list(span) for span in row.removed], bytes(row.kept))
        for row in result_rows
    )
    assert sort_rows(actual) == sort_rows(brute_force_remove_repeats(rows, window))


@settings(max_examples=150, deadline=None)
@given(
    st.text("ab\0\xff", max_size=25),
    st.integers(1, 6),
    st.sampled_from([1, 5, 255]),
    st.sampled_from([1, 7, 999]),
)
def test_suffix_and_lcp_arrays_match_naive_sort(
    pattern, n_repeats, max_lcp, block_size
):
    data = pattern.encode("latin-1") * n_repeats
    suffix_order = sorted(range(len(data) + 1), key=lambda start: data[start:])
    lcp_lengths = [
        0,
        *(
            min(len(commonprefix([data[left:], data[right:]])), max_lcp)
            for left, right in zip(suffix_order, suffix_order[1:])
        ),
    ]
    with mock.patch.object(induced_sorting, "BLOCK", block_size):
        actual = zip(*suffix_array(np.frombuffer(data, np.uint8), max_lcp))
    assert [np.concatenate(blocks).tolist() for blocks in actual] == [
        suffix_order,
        lcp_lengths,
    ]


def test_peak_heap_usage_stays_well_below_shard_size(monkeypatch):
    monkeypatch.setattr(induced_sorting, "BLOCK", 1024)
    data = np.frombuffer(generate_text(0, 100_000).encode() * 4, np.uint8)
    tracemalloc.start()
    try:
        position_sum = sum(
            int(positions.sum()) for positions, _ in suffix_array(data, 200)
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert position_sum == sum(range(len(data) + 1)) and peak_bytes < len(data) / 6


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.tuples(st.text("abc", min_size=1, max_size=9), st.integers(12, 40)),
        min_size=1,
    ),
    st.integers(1, 12),
)
def test_duplicate_windows_share_a_repeated_anchor(text_specs, anchor_bytes):
    texts = [(pattern * length)[:length].encode() for pattern, length in text_specs]
    batch = pa.record_batch({"key": range(len(texts)), "data": texts})
    segments = pa.Table.from_batches(
        repeats._split_by_anchor([batch], 12, anchor_bytes)
    ).to_pylist()
    anchor_counts = Counter(segment["anchor"] for segment in segments)
    anchors_by_window = defaultdict(list)
    for key, anchor, first, last in (segment.values() for segment in segments):
        for start in range(first, last + 1):
            anchors_by_window[texts[key][start : start + 12]].append(anchor)
    assert sum(map(len, anchors_by_window.values())) == sum(
        len(text) - 11 for text in texts
    )
    assert all(
        len(anchors) == 1 or len(set(anchors)) == 1 < anchor_counts[anchors[0]]
        for anchors in anchors_by_window.values()
    )


def test_edge_case_rows_and_window_boundaries(spark):
    passage = generate_text("passage", 100)
    rows = [
        (1, f"é{passage[:200]}1"),
        (2, f"©{passage[:200]}2"),
        (3, f"<{passage[300:499]}>"),
        (4, passage[300:499]),
    ]
    rows += [
        (5, "q" * 200),
        (6, "r" * 201),
        (7, "abc" * 67),
        (8, "def" * 68),
        (9, EDGE_CASE_ROWS[-2][1][8000:30_000]),
    ]
    assert_matches_brute_force(spark, [*rows, *EDGE_CASE_ROWS], 200)


@pytest.mark.parametrize("window", [1, 12, 40])
def test_random_overlaps_in_small_blocks_and_shards(spark, monkeypatch, window):
    monkeypatch.setattr(repeats, "BLOCK_WINDOWS", 97)
    rng = random.Random(window)
    source = "".join(rng.choices("abé", k=6000))
    start_offsets = (rng.randrange(6000) for _ in range(150))
    rows = [
        (n, source[start : start + rng.randrange(90)] * rng.choice([1, 1, 1, 4]))
        for n, start in enumerate(start_offsets)
    ]
    assert_matches_brute_force(spark, rows, window, shard_bytes=700)


@pytest.mark.parametrize("window, anchor_lengths", [(60, [20, 57]), (15, [5, 15])])
def test_skewed_shard_is_repartitioned_with_longer_anchors(
    spark, everything_is_large, window, anchor_lengths
):
    shared_text = generate_text("shared", 10)[: window - 2]
    rows = [
        (n, f"{n * 7919 % 1000:03}{shared_text}{n * 31 % 1000:03}") for n in range(600)
    ] * 2
    with mock.patch.object(repeats, "_pieces", wraps=repeats._pieces) as pieces_spy:
        assert_matches_brute_force(spark, rows[:700], window, shard_bytes=2000)
    assert [call.args[2] for call in pieces_spy.call_args_list] == anchor_lengths


def test_empty_table(spark):
    assert remove_repeated_passages(make_corpus_df(spark, [])).count() == 0


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = collect_sorted_tuples(
        queries.read_corpus_table(spark, sample_dir), "doc_id", "text"
    )
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in brute_force_remove_repeats(
            rows, 200
        )
    ]
    assert collect_sorted_tuples(
        queries.repeated_passages(spark, sample_dir)
    ) == sort_rows(expected)
